"""Incremental loads of event drops into partitioned warehouse tables.

Daily drops of favorites or purchases arrive as files. A Structured Streaming
query picks up new files, and each micro-batch appends only the rows whose
key was never loaded before: replayed rows (exact copies, same key and same
load date) are skipped, late rows are kept. Progress lives in the query's
checkpoint, so a stop and restart at any point gives the same table, with no
row lost or loaded twice.

Replays are recognized by an anti join on (key, load date) against the
table's partitions for the load dates present in the batch, so each batch
reads only the partitions it could collide with. The same anti join makes a
re-run of a batch after a crash a no-op for rows that were already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def ensure_table(spark: SparkSession, table: str, schema: StructType, partition_col: str, location: str | None) -> None:
    """Create the partitioned Parquet table if missing, and pick up partitions already on disk."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    existed = spark.catalog.tableExists(table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (`{partition_col}`){where}"
    )
    if not existed and location:
        # A restart in a new session re-registers a table whose files are
        # already there; a first start has nothing on disk yet.
        try:
            spark.catalog.recoverPartitions(table)
        except Exception as error:
            if "FileNotFoundException" not in str(error) and "does not exist" not in str(error):
                raise


def append_new_rows(batch: DataFrame, table: str, key: str, partition_col: str = "dt") -> None:
    """Append the rows of ``batch`` whose ``key`` is not yet in ``table``.

    Copies inside the batch collapse to one row. The load dates of the batch
    are collected to prune the table to the partitions that could hold a
    replay; their number is bounded by the calendar, not by the data.
    """
    spark = batch.sparkSession
    target = spark.table(table)
    fresh = batch.select(*target.columns).dropDuplicates([key])
    dates = [r[0] for r in fresh.select(partition_col).distinct().collect()]
    if not dates:
        return
    loaded = target.where(F.col(partition_col).isin(dates)).select(key, partition_col)
    new_rows = fresh.join(loaded, [key, partition_col], "left_anti").select(*target.columns)
    # Cluster by load date so a date is written by few tasks instead of one
    # small file per task and date; rebalancing lets adaptive execution split
    # a date that holds much of the batch over several tasks.
    new_rows.hint("rebalance", partition_col).write.insertInto(table)


def start_incremental_load(
    events: DataFrame,
    table: str,
    key: str,
    checkpoint: str,
    partition_col: str = "dt",
    location: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start loading the streaming ``events`` into ``table``, partitioned by ``partition_col``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes everything available and stops.
    """
    if not events.isStreaming:
        raise ValueError("events must be a streaming DataFrame (spark.readStream)")
    spark = events.sparkSession
    ordered = StructType(
        [f for f in events.schema.fields if f.name != partition_col]
        + [f for f in events.schema.fields if f.name == partition_col]
    )
    ensure_table(spark, table, ordered, partition_col, location)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_new_rows(batch, table, key, partition_col)
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
