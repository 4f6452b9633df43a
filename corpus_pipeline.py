"""Build training sequences from raw documents: language ID, exact and near deduplication, source mixing and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve the
input columns, including extra columns of any name. Every stage processes texts of any length without truncation and
returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.exact_dedup import find_exact_duplicates
from cabtally.llm.language import filter_identified_documents, train_language_model
from cabtally.llm.mixing import assign_cyclic_weights, mix_sources
from cabtally.llm.packing import pack
from cabtally.llm.rows import row_key, replicate_documents, filter_kept_documents
from cabtally.llm.simhash import simhash_classes
from cabtally.llm.tables import read_documents
from cabtally.session import build_session
from cabtally.sources import files
from cabtally.sources.scratch import create_scratch_folder, short_lived
from cabtally.sources.tables import publish_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Records the run ID and data directory. Written to the output directory and to each completed stage's directory.
RUN_MARKER_FILE = "_run"


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or an ambiguous language.

    Null and empty texts are dropped, as are texts where two languages tie. Rows with a null `lang` are excluded from
    training but still classified. Duplicate rows are kept or dropped together. If there are no labels, every text
    containing a letter is kept.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping a single row with the largest ID even if that row is duplicated.

    Null and empty texts are treated as equal. A row with a null ID is kept only if none of its duplicates has an ID.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs, carry=[row_key()]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping a single row with the smallest ID in each cluster.

    Clusters link documents whose SimHashes over four-word shingles are within a Hamming distance of four. Null, empty
    and blank texts are duplicates of each other. A row with a null ID is kept only if no row in its cluster has an ID.
    """
    return filter_kept_documents(
        docs, simhash_classes(docs, shingle_words=4, radius=4, carry=[row_key()])
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2 and 3, with at most three copies of each.

    The null source is last in the cycle. Null and empty texts have zero size, and duplicate rows count separately.
    """
    return replicate_documents(
        docs,
        mix_sources(docs, assign_cyclic_weights(docs), carry=[row_key()]),
        F.col("copies"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences.

    Returns one row per chunk, with its token IDs and their CRC. A null or empty text yields one chunk containing only
    the end token. Rows with a null document ID are packed like any other.
    """
    return pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage's result is written as Parquet to a subdirectory of `output` named after the stage, then read back.
    Without `output`, it is written to a scratch directory and deleted as soon as the next stage is written.

    With `resume`, the most recently started run in `output` continues, skipping the stages it completed. Stage outputs
    from older runs are recomputed. Resuming with a different data directory raises `ValueError`.
    """
    if output is None:
        if resume:
            raise ValueError("Only a run with an output folder can be resumed")
        return _run_in_scratch(spark, sf_dir)
    docs = read_documents(spark, sf_dir)
    run_marker = _start_run(spark, sf_dir, output, resume)
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        resume = (
            resume
            and files.read_small_file(spark, f"{stage_dir}/{RUN_MARKER_FILE}")
            == run_marker
        )
        if resume:
            docs = spark.read.parquet(stage_dir)
        else:
            docs = _write_stage(stage, docs, sf_dir, stage_dir)
            files.write_small_file(spark, f"{stage_dir}/{RUN_MARKER_FILE}", run_marker)
    return docs


def _start_run(spark: SparkSession, sf_dir: str, output: str, resume: bool) -> str:
    """Return the marker of the run being resumed, or write and return a marker for a new run."""
    data_dir = sf_dir.rstrip("/")
    run_marker = (
        files.read_small_file(spark, f"{output}/{RUN_MARKER_FILE}") if resume else None
    )
    if run_marker is None:
        run_marker = f"{uuid4().hex} {data_dir}"
        files.write_small_file(spark, f"{output}/{RUN_MARKER_FILE}", run_marker)
    elif (previous_data_dir := run_marker.partition(" ")[2]) != data_dir:
        raise ValueError(
            f"The run in {output} read {previous_data_dir}, not {data_dir}"
        )
    return run_marker


def _run_in_scratch(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "corpus")
    cleanup_previous = lambda: None
    for name, stage in STAGES:
        stage_dir, cleanup = files.make_removable_folder(spark, scratch_dir, name)
        docs = _write_stage(stage, docs, sf_dir, stage_dir)
        cleanup_previous()
        cleanup_previous = cleanup
    return docs


def _write_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, stage_dir: str
) -> DataFrame:
    with short_lived(docs.sparkSession):
        return publish_table(stage(docs.sparkSession, docs, sf_dir), stage_dir)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Turn the documents of a data folder into packed training sequences, and say how many rows each stage wrote."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder that gets a table for each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that the last run finished",
    )
    args = parser.parse_args(arguments)
    spark = spark or build_session("corpus-pipeline")
    run(spark, args.data, args.output, args.resume)
    for name, _ in STAGES:
        row_count = spark.read.parquet(f"{args.output}/{name}").count()
        print(f"{name:20} {row_count:>15,} rows")


if __name__ == "__main__":
    main()
