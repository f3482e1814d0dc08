"""Conversion counts and the conversion matrix, kept current as events arrive.

Favorites and purchases arrive as two streams; the catalog is a static table.
A purchase and an earlier favorite of the same user and plan form a pair
whichever arrives first and however far apart they are, so every event must
stay matchable. A streaming aggregation keeps the events of each user in Spark's state
store: most users have few events per plan, and a lookup costs more than the events
it brings. Each micro-batch appends the new counts of the users that it touches.
Counts only grow, so the largest count is the current one, and a batch that is
written twice changes nothing.

The matrix is a second stream over these counts. After each batch of them it
publishes the whole matrix, since every rate depends on the total of favorites.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import parse_int_or_null
from ..operators import conversion as conv
from ..operators.shopping import microseconds

CHANGES = (
    "user_id INT, unmatchable STRUCT<favorite_category_id: INT>, favorites ARRAY<STRUCT<favorite_category_id: INT, n: BIGINT>>,"
    " conversions ARRAY<STRUCT<purchase_category: STRING, n: BIGINT>>"
)
_STORE = "spark.sql.streaming.stateStore.providerClass"
_MATRIX = "batch BIGINT, favorite_category_id INT, purchase_category_id INT, total_rate DOUBLE"


def scoped_events(favorites: DataFrame, purchases: DataFrame, plans: DataFrame) -> DataFrame:
    """Favorites and matchable purchases of in-scope plans in one shape, streaming or not."""
    scope = conv.scope_products(plans).select("plan_id", "category_id")
    liked = favorites.select("user_id", "plan_id", "ts").join(scope, "plan_id")
    bought = purchases.select(
        parse_int_or_null("user_id", "int").alias("user_id"), parse_int_or_null("plan_id", "bigint").alias("plan_id"),
        "ts", F.col("category_id").alias("purchase_category"),
    )
    bought = bought.where("user_id IS NOT NULL AND ts IS NOT NULL").join(scope.select("plan_id"), "plan_id", "left_semi")
    return liked.select(
        "user_id", "plan_id", microseconds(F.col("ts")).alias("at"), F.lit(True).alias("liked"),
        F.col("category_id").alias("favorite_category_id"), F.lit(None).cast("string").alias("purchase_category"),
    ).unionByName(
        bought.select(
            "user_id", "plan_id", microseconds(F.col("ts")).alias("at"), F.lit(False).alias("liked"),
            F.lit(None).cast("int").alias("favorite_category_id"), "purchase_category",
        )
    )


def _favorites(events: Column) -> Column:
    """The number of favorites in ``events`` per category."""
    liked = F.transform(F.filter(events, lambda event: event["liked"]), lambda event: event["favorite_category_id"])

    def count(category: Column) -> Column:
        return F.struct(
            category.alias("favorite_category_id"),
            F.size(F.filter(liked, lambda other: other.eqNullSafe(category))).cast("long").alias("n"),
        )

    return F.transform(F.array_distinct(liked), count)


def _conversions(events: Column) -> Column:
    """Per raw purchase category of ``events``, by plan and time: purchases times earlier favorites of the plan."""
    none = F.lit(0).cast("long")

    def count(category: Column) -> Column:
        def add(seen: Column, event: Column) -> Column:
            earlier = F.when(seen["plan_id"] == event["plan_id"], seen["favorites"]).otherwise(none)
            bought = ~event["liked"] & event["purchase_category"].eqNullSafe(category)
            return F.struct(
                event["plan_id"].alias("plan_id"),
                (earlier + event["liked"].cast("long")).alias("favorites"),
                (seen["n"] + F.when(bought, earlier).otherwise(none)).alias("n"),
            )

        start = F.struct(F.lit(None).cast("long").alias("plan_id"), none.alias("favorites"), none.alias("n"))
        return F.struct(category.alias("purchase_category"), F.aggregate(events, start, add, lambda seen: seen["n"]).alias("n"))

    purchases = F.filter(events, lambda event: ~event["liked"])
    return F.transform(F.array_distinct(F.transform(purchases, lambda event: event["purchase_category"])), count)


def start_conversion_stream(
    favorites: DataFrame, purchases: DataFrame, plans: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start appending the counts that arriving events change to ``folder``.

    ``favorites`` and ``purchases`` are streaming DataFrames of the event
    tables' shapes; ``plans`` is the static catalog. ``conversion_counts`` gives
    the counts as of the last finished batch. The state keeps the times of
    all events, since a match has no time limit.
    """
    # Favorites without a user or time never match: they are counted apart by category, not kept.
    unmatchable = F.when(F.col("user_id").isNull() | F.col("at").isNull(), F.struct("favorite_category_id"))
    # At the same instant purchases come first, so that moment's favorites do not count.
    event = F.struct("plan_id", "at", "liked", "favorite_category_id", "purchase_category")
    history = scoped_events(favorites, purchases, plans).withColumn("unmatchable", unmatchable).groupBy("user_id", "unmatchable").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list(F.when(F.col("unmatchable").isNull(), event))).alias("events")
    )
    alone = F.array(F.struct(F.col("unmatchable.favorite_category_id"), "n"))
    counts = history.select(
        "user_id", "unmatchable",
        F.when(F.col("unmatchable").isNull(), _favorites(F.col("events"))).otherwise(alone).alias("favorites"),
        _conversions(F.col("events")).alias("conversions"),
    )

    def publish(batch: DataFrame, number: int) -> None:
        batch.write.mode("append").parquet(folder)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    # This state store keeps on disk what outgrows memory. A query keeps the settings it was started with.
    conf = favorites.sparkSession.conf
    before = conf.get(_STORE, None)
    conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        conf.set(_STORE, before) if before else conf.unset(_STORE)


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table in ``folder``; empty before the first batch was written."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def conversion_counts(changes: DataFrame) -> DataFrame:
    """Conversions per user and raw purchase category, from the changes so far."""
    found = changes.select("user_id", F.inline("conversions")).where("n > 0")
    return found.groupBy("user_id", "purchase_category").agg(F.max("n").alias("n"))


def conversion_matrix(changes: DataFrame) -> DataFrame:
    """The conversion matrix, from the changes so far."""
    liked = changes.select("user_id", "unmatchable", F.inline("favorites"))
    current = liked.groupBy("user_id", "unmatchable", "favorite_category_id").agg(F.max("n").alias("n"))
    counts = current.groupBy("user_id", "favorite_category_id").agg(F.sum("n").alias("n"))
    total = current.agg(F.sum("n").alias("total")).scalar()
    rates = conv.user_rates(counts, conversion_counts(changes), total)
    return conv.rate_matrix(rates).select("favorite_category_id", "purchase_category_id", "total_rate")


def current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts as of the last batch of the conversion stream that writes to ``folder``."""
    return conversion_counts(_read(spark, folder, CHANGES))


def start_matrix_stream(spark: SparkSession, changes: str, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start publishing the whole matrix to ``folder`` after each batch of ``changes``.

    A batch that runs again after a failure is published again with the same number.
    """

    def publish(batch: DataFrame, number: int) -> None:
        matrix = conversion_matrix(_read(spark, changes, CHANGES))
        matrix.select(F.lit(number).cast("long").alias("batch"), "*").coalesce(1).write.mode("append").parquet(folder)

    writer = spark.readStream.schema(CHANGES).parquet(changes).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix published last."""
    published = _read(spark, folder, _MATRIX)
    last = published.agg(F.max("batch").alias("last")).scalar()
    return published.where(F.col("batch") == last).drop("batch").dropDuplicates(["favorite_category_id", "purchase_category_id"])
