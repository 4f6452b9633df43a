"""Tests for running corpus jobs from the command line."""

import pytest
from pyspark.errors import AnalysisException

from cabtally.llm.__main__ import JOBS, main
from tests.builders import collect_sorted_rows
from tests.llm.corpus import corpus, prose, make_near_duplicate


def test_job_writes_output_and_overwrites_only_with_replace_flag(spark, tmp_path):
    texts = [prose(1, 300), prose(2, 300), make_near_duplicate(prose(1, 300), 9)]
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    path_args = [str(tmp_path), "--output", f"{tmp_path}/result"]
    main(["near_duplicates", *path_args], spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["packed_pieces", *path_args], spark)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id", "class_id"
    ) == [(0, 0), (1, 1), (2, 0)]

    main(["packed_pieces", *path_args, "--replace"], spark)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result").where("start = 0"), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
