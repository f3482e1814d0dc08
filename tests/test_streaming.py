"""Incremental loads and conversion streams, including stops and restarts."""

import uuid
from collections import Counter

from pyspark.sql import functions as F

from affinity.plans import conversion as plan
from affinity.streaming import conversion_stream as stream
from affinity.streaming.incremental_load import append_new_rows, start_incremental_load

from .fixtures import shop_frames
from .support import data_dir


def _table(spark, name):
    return spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")


def _drops(df, folder, files):
    """Add ``files`` Parquet files of ``df`` to ``folder``, each a range of load dates."""
    df.repartitionByRange(files, "dt").write.mode("append").parquet(folder)


def test_load_survives_restart_and_skips_replays(spark, tmp_path):
    favorites = _table(spark, "favorites")
    drops = str(tmp_path / "drops")
    early = favorites.where(F.col("dt") < "2025-07-01")
    late = favorites.where(F.col("dt") >= "2025-07-01")
    _drops(early, drops, 3)
    table = f"fav_{uuid.uuid4().hex[:8]}"
    stream = spark.readStream.schema(favorites.schema).option("maxFilesPerTrigger", 1).parquet(drops)
    checkpoint = str(tmp_path / "checkpoint")
    start_incremental_load(stream, table, "fav_id", checkpoint, location=str(tmp_path / "table")).awaitTermination()
    first = spark.table(table).count()
    assert first == early.select("fav_id").distinct().count()
    # More drops arrive, one of them replaying earlier rows; then restart.
    _drops(late, drops, 3)
    _drops(early.limit(50), drops, 1)
    stream = spark.readStream.schema(favorites.schema).option("maxFilesPerTrigger", 2).parquet(drops)
    start_incremental_load(stream, table, "fav_id", checkpoint, location=str(tmp_path / "table")).awaitTermination()
    loaded = spark.table(table)
    assert loaded.count() == favorites.select("fav_id").distinct().count()
    assert loaded.select("fav_id").distinct().count() == loaded.count()
    expected = favorites.distinct()
    assert loaded.select(*favorites.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(loaded.select(*favorites.columns)).count() == 0


def test_rerunning_a_batch_adds_nothing(spark):
    favorites = _table(spark, "favorites")
    table = f"fav_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (fav_id BIGINT, user_id INT, plan_id BIGINT, ts TIMESTAMP_NTZ, dt STRING) USING parquet PARTITIONED BY (dt)")
    batch = favorites.limit(300)
    append_new_rows(batch, table, "fav_id")
    append_new_rows(batch, table, "fav_id")
    assert spark.table(table).count() == batch.select("fav_id").distinct().count()


def _same(a, b):
    return Counter(a.collect()) == Counter(b.collect())


def test_conversion_streams_equal_batch_after_a_restart(spark, tmp_path):
    plans, favorites, purchases = (_table(spark, t) for t in ("plans", "favorites", "purchases"))
    fav_drops, pur_drops, changes, matrix = (str(tmp_path / n) for n in ("f", "p", "changes", "matrix"))

    def run():
        f = spark.readStream.schema(favorites.schema).option("maxFilesPerTrigger", 1).parquet(fav_drops)
        p = spark.readStream.schema(purchases.schema).option("maxFilesPerTrigger", 1).parquet(pur_drops)
        stream.start_conversion_stream(f, p, plans, changes, str(tmp_path / "ck")).awaitTermination()
        stream.start_matrix_stream(spark, changes, matrix, str(tmp_path / "ck2")).awaitTermination()

    assert stream.current_counts(spark, changes).count() == stream.current_matrix(spark, matrix).count() == 0
    # Purchases of the first half of the year arrive before most favorites.
    early, late = F.col("dt") < "2025-07-01", F.col("dt") >= "2025-07-01"
    _drops(purchases.where(early), pur_drops, 2)
    _drops(favorites.where(late), fav_drops, 1)
    run()
    half = plan.conversion_frames(plans, favorites.where(late), purchases.where(early))
    assert _same(stream.current_counts(spark, changes), half.conversion_counts)
    _drops(favorites.where(early), fav_drops, 2)
    _drops(purchases.where(late), pur_drops, 2)
    run()
    whole = plan.conversion_frames(plans, favorites, purchases)
    assert _same(stream.current_counts(spark, changes), whole.conversion_counts)
    assert _same(stream.current_matrix(spark, matrix), whole.matrix.select("favorite_category_id", "purchase_category_id", "total_rate"))


def test_stream_counts_ties_repeats_and_missing_values(spark, tmp_path):
    plans, favorites, purchases = shop_frames(spark)
    favorites.write.parquet(f"{tmp_path}/f")
    purchases.write.parquet(f"{tmp_path}/p")
    f, p = (spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{n}") for t, n in ((favorites, "f"), (purchases, "p")))
    stream.start_conversion_stream(f, p, plans, f"{tmp_path}/changes", f"{tmp_path}/ck").awaitTermination()
    frames = plan.conversion_frames(plans, favorites, purchases)
    assert _same(stream.current_counts(spark, f"{tmp_path}/changes"), frames.conversion_counts)
    changes = spark.read.parquet(f"{tmp_path}/changes")
    assert _same(stream.conversion_matrix(changes), frames.matrix.select("favorite_category_id", "purchase_category_id", "total_rate"))
    # A batch that is written again after a failure changes nothing.
    assert _same(stream.conversion_counts(changes.union(changes)), frames.conversion_counts)


def test_state_grows_with_users_not_with_their_plans(spark, tmp_path):
    plans, favorites, purchases = (_table(spark, t) for t in ("plans", "favorites", "purchases"))
    favorites.coalesce(1).write.parquet(f"{tmp_path}/f")
    purchases.coalesce(1).write.parquet(f"{tmp_path}/p")
    f, p = (spark.readStream.schema(t.schema).parquet(f"{tmp_path}/{n}") for t, n in ((favorites, "f"), (purchases, "p")))
    stream.start_conversion_stream(f, p, plans, f"{tmp_path}/changes", f"{tmp_path}/ck").awaitTermination()
    kept = spark.read.parquet(f"{tmp_path}/changes").where("user_id IS NOT NULL AND unmatchable IS NULL")
    assert kept.count() == kept.select("user_id").distinct().count() > 0
