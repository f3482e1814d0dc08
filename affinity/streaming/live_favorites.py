"""Favorites per plan and hour, counted as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_COUNTS = "batch BIGINT, plan_id BIGINT, hour TIMESTAMP_NTZ, arrived TIMESTAMP, favorites BIGINT"


def start_live_favorites(
    favorites: DataFrame, folder: str, checkpoint: str, max_late: int = 7, disorder: str = "2 days", trigger: dict | None = None
) -> StreamingQuery:
    """Start counting a stream of favorites; ``current_favorites`` reads the counts.

    Favorites loaded more than ``max_late`` days after they were made are left
    out, as are those without plan or time. Each ``fav_id`` counts once. Counts are
    kept per load day (``dt``), which arrive in order, give or take
    ``disorder``: once a load day has passed, nothing can change its counts, and their
    state is dropped. So late favorites cost no state, and a replayed old file
    changes nothing.
    """
    counted = favorites.where("plan_id IS NOT NULL AND ts IS NOT NULL").where(F.date_diff(F.to_date("dt"), F.to_date("ts")) <= max_late)
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    days = counted.select("fav_id", "plan_id", hour.alias("hour"), F.to_timestamp("dt").alias("arrived")).withWatermark("arrived", disorder)
    counts = days.dropDuplicates(["fav_id", "arrived"]).groupBy("plan_id", "hour", "arrived").agg(F.count("*").alias("favorites"))

    def publish(batch: DataFrame, number: int) -> None:
        batch.select(F.lit(number).cast("long").alias("batch"), "*").write.mode("append").parquet(folder)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_favorites(spark: SparkSession, folder: str) -> DataFrame:
    """(plan_id, hour, favorites) as of the last batch: the newest count of each load day, added up."""
    newest = spark.read.schema(_COUNTS).parquet(folder).groupBy("plan_id", "hour", "arrived").agg(F.max_by("favorites", "batch").alias("favorites"))
    return newest.groupBy("plan_id", "hour").agg(F.sum("favorites").alias("favorites"))
