"""Tests for each pipeline stage on a synthetic corpus with injected duplicates and edge cases."""

from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabtally.llm.rows import row_key, replicate_documents, filter_kept_documents
from tests.builders import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, corpus, prose, make_near_duplicate

CLEAN_IDS = range(40)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return its input and each stage's output, keyed by name."""
    langs = [[*SYLLABLES][doc_id % 4] for doc_id in CLEAN_IDS]
    clean_rows = [
        (n, prose(n, 3000 if n == 5 else 100, langs[n]), langs[n], "ab"[n > 30])
        for n in CLEAN_IDS
    ]
    injected_rows = [
        *[(50, None, "aa", "a"), (51, "1234 ...", None, None)],
        *[
            (52, *clean_rows[1][1:]),
            clean_rows[2],
            (53, make_near_duplicate(clean_rows[5][1], 9), "bb", "a"),
        ],
        (None, prose(99), None, None),
    ]
    ids, texts, langs, sources = zip(*clean_rows, *injected_rows)
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = corpus(spark, texts, ids, lang=langs, source=sources).withColumn(
        "odd.name", F.lit(1)
    )
    # One text deliberately ends in an invalid UTF-8 byte.
    corrupted_text = F.expr("IF(doc_id = 3, string(concat(binary(text), X'FF')), text)")
    documents.withColumn("text", corrupted_text).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    stage_outputs = {
        name: spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    return {"input": documents, **stage_outputs}


def ids_of(documents):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(documents, "doc_id"))


def test_each_filter_drops_only_expected_rows(stages):
    input_ids, language_filtered_ids, exact_dedup_ids, near_dedup_ids = map(
        ids_of, list(stages.values())[:4]
    )
    assert input_ids - language_filtered_ids == {50: 1, 51: 1}
    assert language_filtered_ids - exact_dedup_ids == {1: 1, 2: 1}
    assert exact_dedup_ids - near_dedup_ids == {53: 1}


def test_intermediate_stages_preserve_schema_and_row_values(stages):
    input_rows = set(collect_sorted_rows(stages["input"]))
    for documents in list(stages.values())[1:-1]:
        assert documents.dtypes == stages["input"].dtypes
        assert (
            set(collect_sorted_rows(documents.where("doc_id IS DISTINCT FROM 3")))
            <= input_rows
        )


def test_mixing_resamples_documents_and_packing_includes_every_copy(stages):
    mixed_ids = ids_of(stages["source_mixing"])
    assert set(mixed_ids) < set(ids_of(stages["simhash_near_dedup"]))
    assert mixed_ids[None] == mixed_ids[35] == 3
    assert ids_of(stages["packing"].where("start = 0")) == mixed_ids


def test_replication_sums_copy_counts_of_duplicate_rows(spark, as_if_huge):
    texts = ["a", "a", "b", "b", "c", "d", None]
    copies = ["3", "2", "0", "0", "1", "2", "1"]
    documents = corpus(spark, texts, [1, 1, 2, 2, None, None, None], wanted=copies)
    replicated_df = replicate_documents(
        documents, documents.select(row_key(), "wanted"), F.col("wanted").cast("int")
    )
    assert Counter(collect_sorted_rows(replicated_df, "text")) == {
        ("a",): 5,
        ("c",): 1,
        ("d",): 2,
        (None,): 1,
    }


def test_filter_preserves_kept_rows_with_or_without_shuffle(spark, as_if_huge):
    extra_cols = {
        "odd.name": F.lit(1),
        "_word": F.lit(2),
        "each": F.lit(3),
        "tags": F.create_map(F.lit("id"), "doc_id"),
    }
    documents = corpus(spark, [None, *map(prose, range(199))]).withColumns(extra_cols)
    is_kept = F.col("doc_id") % 10 > 0
    filtered_df = filter_kept_documents(
        documents, documents.select(row_key(), is_kept.alias("kept"))
    )
    assert filtered_df.dtypes == documents.dtypes
    assert (
        filtered_df.orderBy("doc_id").collect()
        == documents.where(is_kept).orderBy("doc_id").collect()
    )


def test_language_filter_keeps_valid_texts_in_unlabelled_corpus(spark, tmp_path):
    documents = corpus(
        spark, [prose(1), prose(2, lang="dd"), "1234 ...", "", None], lang=[None] * 5
    )
    filtered_df = corpus_pipeline.keep_clear_languages(spark, documents, str(tmp_path))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents.where("doc_id < 2")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", {}),
        ("exact_dedup", {2: 1, 3: 1}),
        ("simhash_near_dedup", {1: 1}),
        ("source_mixing", {}),
        ("packing", {None: 1, 1: 2, 2: 1, 3: 1}),
    ],
)
def test_each_stage_handles_null_and_blank_texts(spark, tmp_path, name, expected):
    documents = corpus(
        spark,
        [None, None, None, "", " "],
        [None, 1, 1, 2, 3],
        lang=[None] * 5,
        source=[None] * 5,
    )
    assert (
        ids_of(dict(corpus_pipeline.STAGES)[name](spark, documents, str(tmp_path)))
        == expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    corpus(spark, [], lang=[], source=[]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.fixture
def toy(spark, tmp_path, monkeypatch):
    """Stub the pipeline with three stages that each drop the lowest ID, record their calls and fail on demand."""
    state = SimpleNamespace(
        data=str(tmp_path), output=f"{tmp_path}/stages", called=[], failing=None
    )

    def drop_lowest_id(name, spark, docs, sf_dir):
        state.called.append(name)
        if name == state.failing:
            raise OSError(f"{name} was cut off")
        return docs.where(F.col("doc_id") > docs.agg(F.min("doc_id")).first()[0])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(drop_lowest_id, name)) for name in "abc"],
    )
    corpus(spark, ["ka"] * 5).write.parquet(f"{tmp_path}/documents.parquet")
    return state


def test_resume_skips_completed_stages_and_ignores_stale_output(spark, toy):
    corpus_pipeline.run(spark, toy.data, toy.output)
    corpus(spark, ["mo"] * 4, range(10, 14)).write.parquet(
        f"{toy.data}/documents.parquet", mode="overwrite"
    )
    toy.failing = "b"
    with pytest.raises(OSError, match="cut off"):
        corpus_pipeline.run(spark, toy.data, toy.output)

    toy.called, toy.failing = [], None
    assert ids_of(corpus_pipeline.run(spark, toy.data, toy.output, resume=True)) == {
        13: 1
    }
    assert ids_of(
        corpus_pipeline.run(spark, f"{toy.data}/", toy.output, resume=True)
    ) == {13: 1}
    assert toy.called == ["b", "c"]


def test_resume_requires_same_input_and_an_output_dir(spark, toy):
    corpus_pipeline.run(spark, toy.data, toy.output)
    corpus(spark, ["mo"]).write.parquet(f"{toy.data}/other/documents.parquet")
    with pytest.raises(ValueError, match="other"):
        corpus_pipeline.run(spark, f"{toy.data}/other", toy.output, resume=True)
    with pytest.raises(ValueError, match="output folder"):
        corpus_pipeline.run(spark, toy.data, resume=True)


def test_run_in_scratch_dir_keeps_only_final_stage_output(spark, toy, own_scratch):
    assert ids_of(corpus_pipeline.run(spark, toy.data)) == {3: 1, 4: 1}
    assert [
        marker.parent.name.partition("-")[0] for marker in own_scratch.rglob("_SUCCESS")
    ] == ["c"]


def test_cli_prints_row_count_per_stage(spark, toy, capsys):
    corpus_pipeline.main([toy.data, toy.output, "--resume"], spark)
    assert capsys.readouterr().out.split() == "a 4 rows b 3 rows c 2 rows".split()
