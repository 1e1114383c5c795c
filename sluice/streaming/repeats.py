"""Pass on a stream's rows without those repeated within a delay.

A row is a repeat when an equal row landed before it, at most the delay earlier, whether or not
that one was passed on itself.  So a row that keeps being sent again stays silent until it has been
away for longer than the delay.  Spark's own ``dropDuplicatesWithinWatermark`` counts the delay from
the row that was passed on instead.

Between batches the stream remembers when each row was last seen, and forgets it after the delay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.streaming.landing import landed_stream, read_version, write_batch, write_version


@dataclass(frozen=True)
class RowsOnce:
    """Which rows are equal, for how long, and where the output, the memory and the progress go.

    ``parse`` returns ``line_id``, ``landed_at`` and the columns ``same``, which decide whether rows
    are equal.  The output has these columns.  Files must be taken in the order they landed.
    """

    landing: str
    output: str
    memory: str
    checkpoint: str
    parse: Callable[[DataFrame], DataFrame]
    same: Sequence[str]
    delay_hours: int
    files_per_batch: int = 1


def _writer(job: RowsOnce) -> Callable[[DataFrame, int], None]:
    delay = F.make_dt_interval(hours=F.lit(job.delay_hours))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Of equal rows that landed together only the first can pass, so a row sent a million times
        # in one file is one row from here on.
        rows = job.parse(batch).groupBy(*job.same, "landed_at").agg(F.min("line_id").alias("line_id"))
        if batch_id:
            rows = rows.unionByName(
                read_version(batch.sparkSession, job.memory, batch_id - 1, rows.schema.toDDL())
            )
        # Remembered rows have no line_id and come first among those of one time.
        before = F.lag("landed_at").over(Window.partitionBy(*job.same).orderBy("landed_at", "line_id"))
        rows = rows.withColumn("before", before).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            away = F.col("before").isNull() | (F.col("landed_at") > F.col("before") + delay)
            passed = rows.where(F.col("line_id").isNotNull() & away)
            write_batch(passed.select("line_id", "landed_at", *job.same), job.output, batch_id)
            newest = rows.agg(F.max("landed_at")).first()[0]
            last_seen = rows.groupBy(*job.same).agg(F.max("landed_at").alias("landed_at"))
            recent = last_seen.where(F.col("landed_at") + delay >= F.lit(newest))
            write_version(recent.withColumn("line_id", F.lit(None).cast("long")), job.memory, batch_id)
        finally:
            rows.unpersist()

    return write


def start_rows_once(spark: SparkSession, job: RowsOnce) -> StreamingQuery:
    """Start (or resume from its checkpoint) the stream that passes on each row once."""
    return (
        landed_stream(spark, job.landing, job.files_per_batch)
        .writeStream.foreachBatch(_writer(job))
        .option("checkpointLocation", job.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
