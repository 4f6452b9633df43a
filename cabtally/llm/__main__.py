"""CLI for the corpus jobs. Run it with `python -m cabtally.llm`, or pass this file to `spark-submit`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabtally.llm import (
    exact_dedup,
    language,
    line_dedup,
    minhash,
    mixing,
    packing,
    quality,
    simhash,
    token_counts,
)
from cabtally.session import build_session
from cabtally.sources.parquet import write_parquet

JOBS = {
    job.__name__: job
    for job in (
        quality.document_quality,
        quality.page_quality,
        token_counts.token_length_histogram,
        language.document_languages,
        mixing.source_mix,
        packing.packed_pieces,
        simhash.simhash_components,
        exact_dedup.exact_duplicates,
        minhash.near_duplicates,
        line_dedup.pages_without_boilerplate,
    )
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one job, and show or write its result."""
    parser = argparse.ArgumentParser(
        prog="python -m cabtally.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name:27} {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data", help="folder that holds the corpus tables")
    parser.add_argument(
        "--output",
        help="write the result there as Parquet, instead of showing its first rows",
    )
    parser.add_argument(
        "--replace", action="store_true", help="replace an earlier result"
    )
    options = parser.parse_args(arguments)
    result = JOBS[options.job](spark or build_session("corpus-job"), options.data)
    if options.output:
        write_parquet(
            result, options.output, "overwrite" if options.replace else "error"
        )
    else:
        result.show()


if __name__ == "__main__":
    main()
