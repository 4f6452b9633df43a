"""Replay historical data through a streaming job in chunks, stopping and restarting the job between chunks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabtally.sources.replay import deliver_feed, deliver_lines, split_by_range
from cabtally.sources.scratch import create_scratch_folder
from cabtally.sources.tables import estimate_partition_count, read_table
from cabtally.streaming.job import SHUFFLE_PARTITIONS_SETTING, StreamJob

JobFactory = Callable[..., StreamJob]


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    job_factory: JobFactory,
    num_chunks: int = 2,
    order: str = "received_ts",
    input_ends: bool = True,
    table: str = "trip_feed",
) -> DataFrame:
    """Replay a message table from `data_dir`, ordered by the timestamp column `order`, and return the job's result."""
    job = _create_scratch_job(spark, job_factory, data_dir, table)
    feed = read_table(spark, data_dir, table).select(*job.FEED_COLUMNS)
    return run_deliveries(
        job, split_by_range(feed, order, num_chunks), deliver_feed, input_ends
    )


def replay_lines(
    spark: SparkSession, data_dir: str, job_factory: JobFactory, num_chunks: int = 3
) -> DataFrame:
    """Replay the `trip_lines` table from `data_dir` as text files and return the job's result."""
    chunks = split_by_range(
        read_table(spark, data_dir, "trip_lines"), "line_id", num_chunks
    )
    return run_deliveries(
        _create_scratch_job(spark, job_factory, data_dir, "trip_lines"),
        chunks,
        deliver_lines,
    )


def run_deliveries(
    job: StreamJob,
    chunks: Sequence[DataFrame],
    write_chunk: Callable[[DataFrame, str], None],
    input_ends: bool = True,
) -> DataFrame:
    """Run the job after writing each chunk and return its result. If `input_ends`, finalize it on the last chunk."""
    for chunk in chunks:
        write_chunk(chunk, job.input_dir)
        if input_ends and chunk is chunks[-1]:
            job.finish()
        else:
            job.catch_up()
    return job.result()


def _create_scratch_job(
    spark: SparkSession, job_factory: JobFactory, data_dir: str, table: str
) -> StreamJob:
    # Each state partition writes files in every micro-batch, so cap the partition count by the table's size.
    num_partitions = min(
        estimate_partition_count(spark, data_dir, table),
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )
    job_dir = create_scratch_folder(spark, "stream")
    return job_factory(
        spark,
        f"{job_dir}/input",
        f"{job_dir}/output",
        f"{job_dir}/checkpoint",
        state_partitions=num_partitions,
    )
