"""Streaming jobs: text lines and weighted records read as they land.

Each job reads a landing folder of Parquet files with Structured Streaming
(a micro-batch is bounded by the size of its files, or by their number if the
caller gives one), runs a ``foreachBatch``
handler whose outputs and state are versioned per batch under ``work_dir``,
and keeps the stream checkpoint in ``work_dir/_checkpoint``. Calling a job
again with the same ``work_dir`` resumes where it stopped. The jobs return
the final tables once the available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrykm.plans.latest import latest_centres
from carrykm.session import scratch_path
from carrykm.sources import tables
from carrykm.streaming import chain as stream_chain
from carrykm.streaming import state as V
from carrykm.streaming.lines import COUNTS, POINTS, QUARANTINE, SCORES, LineStreamJob, run_stream
from carrykm.streaming.weighted import WeightedStreamJob

LINE_SCHEMA = "file_id long, line_no long, value string"
RECORD_SCHEMA = (
    "point_id long, dataset_id long, seq long, features array<double>, weight double, "
    "observed_at timestamp, received_at timestamp"
)
#: Bytes of files in a micro-batch. Each has a fixed cost, so their number must
#: follow the input's size, not how many small deliveries it came in.
BATCH_BYTES = 128 << 20


def landing_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    """Files of a landing folder as a stream, in landing order."""
    name, limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(name, limit).parquet(landing_dir)


def line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Text lines as a stream, read in landing order."""
    return landing_stream(spark, landing_dir, LINE_SCHEMA, files_per_trigger)


def run_lines(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_trigger: int | None = None,
    centres: DataFrame | None = None,
    chain: bool = False,
    counts: bool = False,
) -> LineStreamJob:
    work_dir = work_dir or scratch_path(spark, "line-stream")
    job = LineStreamJob(
        spark,
        tables.input_files(spark, tables_dir),
        tables.datasets(spark, tables_dir),
        work_dir,
        centres=centres,
        chain=chain,
        counts=counts,
    )
    run_stream(line_stream(spark, landing_dir, files_per_trigger), job, f"{work_dir}/_checkpoint")
    return job


def stream_ingest_point_lines(spark: SparkSession, landing_dir: str, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Numbered, windowed text points, exactly once across restarts and replays."""
    return run_lines(spark, landing_dir, tables_dir, work_dir).table("points", POINTS)


def stream_validate_lines(spark: SparkSession, landing_dir: str, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Invalid text lines with their reason, each quarantined once."""
    return run_lines(spark, landing_dir, tables_dir, work_dir).table("quarantine", QUARANTINE)


def stream_window_counts(spark: SparkSession, landing_dir: str, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Points received per count window of each feed, with the id range."""
    job = run_lines(spark, landing_dir, tables_dir, work_dir, counts=True)
    versions = V.committed_versions(spark, job.path("counts"))
    if not versions:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(f"{job.path('counts')}/batch_id={versions[-1]}")


def stream_score_lines(spark: SparkSession, landing_dir: str, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each streamed text point labelled with its nearest latest saved centre."""
    centres = latest_centres(spark, tables_dir).select("dataset_id", "prediction", "features")
    return run_lines(spark, landing_dir, tables_dir, work_dir, centres=centres).table("scores", SCORES)


def stream_incremental_kmeans(
    spark: SparkSession, landing_dir: str, tables_dir: str, work_dir: str | None = None, flush: bool = True
) -> DataFrame:
    """The deterministic window chain over text lines in landing order; the
    partial last window is summarized when ``flush`` is set (input ended)."""
    job = run_lines(spark, landing_dir, tables_dir, work_dir, chain=True)
    datasets = tables.datasets(spark, tables_dir)
    if flush:
        return stream_chain.flush(spark, job.work_dir, datasets)
    return stream_chain.all_summaries(spark, job.work_dir)


def record_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Weighted records as a stream, read in arrival order."""
    return landing_stream(spark, landing_dir, RECORD_SCHEMA, files_per_trigger)


def stream_incremental_kmeans_weighted(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_trigger: int | None = None,
    flush: bool = True,
) -> DataFrame:
    """The deterministic window chain over weighted records in arrival order."""
    work_dir = work_dir or scratch_path(spark, "record-stream")
    datasets = tables.datasets(spark, tables_dir)
    job = WeightedStreamJob(spark, datasets, work_dir)
    records = record_stream(spark, landing_dir, files_per_trigger).dropDuplicates(["point_id"])
    run_stream(records, job, f"{work_dir}/_checkpoint")
    if flush:
        return stream_chain.flush(spark, work_dir, datasets)
    return stream_chain.all_summaries(spark, work_dir)

