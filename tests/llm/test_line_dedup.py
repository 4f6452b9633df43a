"""Tests for visible text extraction and boilerplate removal on synthetic sites."""

import random
import re
from collections import Counter

import pytest

from cabtally.llm.line_dedup import pages_without_boilerplate, remove_boilerplate
from cabtally.llm.tables import read_pages
from cabtally.llm.web import extract_host, extract_section, extract_visible_text
from tests.builders import collect_sorted_rows
from tests.llm.corpus import corpus


def test_extracts_host_and_section_from_url(spark):
    expected_by_url = {
        "HTTPS://me:pw@Shop.Example.org:8080/news/a/1?x=/y/": (
            "shop.example.org",
            "news",
        ),
        "http://example.org/index.html#/a/": ("example.org", ""),
        "//[::1]/a/": ("[::1]", "a"),
        "not a url": (None, ""),
        None: (None, None),
    }
    actual = collect_sorted_rows(
        corpus(spark, list(expected_by_url)).select(
            "doc_id", extract_host("text"), extract_section("text")
        )
    )
    assert [row[1:] for row in actual] == list(expected_by_url.values())


def test_visible_text_has_one_line_per_block_and_excludes_hidden_content(spark):
    expected_by_html = {
        '<title>T</title><script>s = "</p>"</script><!-- <p>c --><P class="a">x <b>y</b><br/> z </p>': "x y\nz",
        "<ul><li>1 < 2 &amp;amp; &lt;b&gt;<li>&copy; me</ul><script>never closed<p>gone": "1 < 2 &amp; <b>\n© me",
        "<" * 100_000: "<" * 100_000,
        "": "",
        None: None,
    }
    actual = collect_sorted_rows(
        corpus(spark, list(expected_by_html)).select(
            "doc_id", extract_visible_text("text")
        )
    )
    assert [text for _, text in actual] == list(expected_by_html.values())


@pytest.mark.parametrize("is_huge", [False, True], ids=["broadcast", "salted"])
def test_matches_brute_force_line_counts_on_random_sites(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(1)
    hosts = rng.choices(["hot", "hot", "a", "b", "c", None], k=300)
    pages = [
        [f"line {int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, 30))]
        for _ in hosts
    ]
    page_counts = Counter(hosts)
    line_counts = Counter(
        (host, line) for host, lines in zip(hosts, pages) for line in set(lines)
    )
    expected_pages = [
        [
            line
            for line in lines
            if host is None or line_counts[host, line] / page_counts[host] <= 0.1
        ]
        for host, lines in zip(hosts, pages)
    ]
    cleaned_df = remove_boilerplate(
        corpus(spark, list(map("\n".join, pages)), host=hosts)
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "kept_lines", "dropped_lines"
    ) == [
        (doc_id, "\n".join(lines), len(lines), len(pages[doc_id]) - len(lines))
        for doc_id, lines in enumerate(expected_pages)
    ]


def test_handles_edge_cases_and_keeps_lines_at_ratio_threshold(spark):
    # Each row is (doc_id, host, text, expected text with ratio=0.5).
    rows = [
        *[
            (None, "a", " menu \r\n\nhalf", "\nhalf"),
            (1, "a", "menu\n\nhalf", "\nhalf"),
        ],
        *[
            (1, "a", "menu\n\nhalf", "\nhalf"),
            (2, "a", "own\nown\nown\nown\nmenu\n", "own\nown\nown\nown\n"),
        ],
        *[
            (3, "a", None, None),
            (4, "a", "", ""),
            (5, "small", "menu", "menu"),
            (6, "small", "menu", "menu"),
        ],
    ]
    ids, hosts, texts, expected = zip(*rows)
    cleaned_df = remove_boilerplate(corpus(spark, texts, ids, host=hosts), ratio=0.5)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(zip(ids, expected))


def test_removes_boilerplate_from_long_near_duplicate_pages(spark):
    boilerplate = "\n".join(map(str, range(60_000)))
    cleaned_df = remove_boilerplate(
        corpus(
            spark, [f"{boilerplate}\nown {page}" for page in range(3)], host=["a"] * 3
        )
    )
    assert collect_sorted_rows(cleaned_df, "text", "dropped_lines") == [
        (f"own {page}", 60_000) for page in range(3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(corpus(spark, [], host=[])).isEmpty()


def test_cleans_all_crawled_pages_without_python_udfs(spark, large_dir, capsys):
    cleaned_df = pages_without_boilerplate(spark, large_dir)
    cleaned_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert collect_sorted_rows(cleaned_df, "page_id") == collect_sorted_rows(
        read_pages(spark, large_dir), "page_id"
    )
    kept_lines, dropped_lines = (
        cleaned_df.groupBy().sum("kept_lines", "dropped_lines").first()
    )
    assert 0 < dropped_lines < kept_lines / 2
