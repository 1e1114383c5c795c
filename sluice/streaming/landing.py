"""Continuous ingestion of landed files, resumable after any stop without loss or duplicates.

Landed files arrive in a landing folder, either as Parquet files of landed lines (the
landing-table layout of :mod:`sluice.sources.landed`, ``landing_format="lines"``) or as the
plain text files themselves (``landing_format="text"``, numbered per batch as in
:mod:`sluice.sources.text_files`).  A Structured Streaming query reads the folder with a
declared schema (no inference), takes whole files into each micro-batch, parses them with
the same parser as the batch jobs and appends the rows to an output table; lines the parser
flags also go to a quarantine table.

Exactly once: the stream's checkpoint records which files each batch holds, and a batch that
is replayed after a stop covers the same files.  Each batch writes its rows into its own
``batch_id`` partition with dynamic partition overwrite, so a replay replaces what an
interrupted attempt left instead of adding to it.  A file is never split across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.sources.text_files import BATCH_ID_STRIDE, file_columns, number_lines

BATCH = "batch_id"
# Versions of a table that are kept while a stream replaces it batch by batch: readers of a
# version have the time of this many batches to finish.
VERSIONS = 4
SLOT = "slot"


@dataclass(frozen=True)
class LandedIngest:
    """What to parse and where the output, the quarantine and the progress go."""

    landing: str
    output: str
    checkpoint: str
    parse: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    quarantine: str | None = None
    source: str = "landed"
    files_per_batch: int = 1
    landing_format: str = "lines"


def write_batch(df: DataFrame, path: str, batch_id: int, partition: str = BATCH) -> None:
    """Store what one batch adds to the table at ``path``; a replayed batch replaces its rows."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the whole table as of one batch in place of the version ``VERSIONS`` batches ago."""
    write_batch(df.withColumn(SLOT, F.lit(batch_id % VERSIONS)), path, batch_id, SLOT)


def read_version(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The table that :func:`write_version` stored for ``batch_id``, with the columns of ``schema``.

    An empty table writes nothing, so its slot may still hold an older version; the stored batch
    number tells them apart.
    """
    stored = spark.read.schema(f"{schema}, {BATCH} long, {SLOT} int").parquet(path)
    version = stored.where((F.col(SLOT) == batch_id % VERSIONS) & (F.col(BATCH) == batch_id))
    return version.drop(BATCH, SLOT)


def _batch_writer(job: LandedIngest) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        if job.landing_format == "text":
            batch = number_lines(batch, job.landing, id_base=batch_id * BATCH_ID_STRIDE)
        parsed = job.parse(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(parsed.select(*job.columns), job.output, batch_id)
            if job.quarantine:
                bad = parsed.where(F.col("corrupt").isNotNull()).select(
                    F.lit(job.source).alias("source"), "line_id", "file_name", "line_no", "value"
                )
                write_batch(bad, job.quarantine, batch_id)
        finally:
            parsed.unpersist()

    return write


def start_landed_ingest(
    spark: SparkSession, job: LandedIngest, *, available_now: bool = True
) -> StreamingQuery:
    """Start (or resume from its checkpoint) the ingest stream of ``job``."""
    reader = spark.readStream.option("maxFilesPerTrigger", job.files_per_batch)
    if job.landing_format == "lines":
        source = reader.schema(schemas.LANDED_LINE).parquet(job.landing)
    elif job.landing_format == "text":
        source = (
            reader.option("lineSep", "\n")
            .option("recursiveFileLookup", "true")
            .text(job.landing)
            .select(*file_columns())
        )
    else:
        raise ValueError(f"unknown landing format {job.landing_format!r}")
    writer = source.writeStream.foreachBatch(_batch_writer(job)).option(
        "checkpointLocation", job.checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last batch that the stream with this checkpoint has finished; -1 for none."""
    try:
        commits = spark.read.text(f"{checkpoint}/commits")
    except AnalysisException:  # the stream hasn't finished a batch yet
        return -1
    last = commits.agg(F.max(F.col("_metadata.file_name").try_cast("long"))).first()[0]
    return -1 if last is None else last


def read_output(
    spark: SparkSession, path: str, columns: Sequence[str], checkpoint: str | None = None
) -> DataFrame:
    """The rows appended so far, without the batch bookkeeping column.

    With the stream's ``checkpoint`` only finished batches count, so the table can be read while
    the stream runs or after it was stopped in the middle of a batch.
    """
    rows = spark.read.parquet(path)
    if checkpoint:
        rows = rows.where(F.col(BATCH) <= last_committed_batch(spark, checkpoint))
    return rows.select(*columns)


@dataclass(frozen=True)
class LatestRows:
    """A table that keeps the latest row of each ``key`` among those that ``parse`` returns.

    The latest has the greatest values of the columns ``order``, compared in turn.
    """

    landing: str
    output: str
    checkpoint: str
    parse: Callable[[DataFrame], DataFrame]
    key: str
    order: Sequence[str]
    columns: Sequence[str]
    files_per_batch: int = 1


def landed_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """Landed lines as a stream of whole files, oldest file first."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schemas.LANDED_LINE).parquet(landing)


def start_latest_rows(spark: SparkSession, job: LatestRows) -> StreamingQuery:
    """Start (or resume from its checkpoint) the stream that keeps ``job``'s table up to date.

    The stream's state holds one row per key.  Each batch stores the whole table as a version of
    its own, so a replayed batch replaces its version and readers never see half an update.  The
    last ``VERSIONS`` versions are kept.
    """
    lines = landed_stream(spark, job.landing, job.files_per_batch)
    rest = [c for c in job.columns if c not in (job.key, *job.order)]
    latest = job.parse(lines).groupBy(job.key).agg(F.max(F.struct(*job.order, *rest)).alias("latest"))
    table = latest.select(job.key, "latest.*").select(*job.columns)
    return (
        table.writeStream.outputMode("complete")
        .foreachBatch(lambda version, batch_id: write_version(version, job.output, batch_id))
        .option("checkpointLocation", job.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_rows(spark: SparkSession, job: LatestRows) -> DataFrame:
    """The table as of the last finished batch."""
    last = last_committed_batch(spark, job.checkpoint)
    versions = spark.read.parquet(job.output)
    return versions.where((F.col(SLOT) == last % VERSIONS) & (F.col(BATCH) == last)).select(*job.columns)
