"""Token statistics: hand-built edge lines and the error laws of the
approximate operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimscope.operators import words
from claimscope.queries import words as word_queries
from tests.helpers import odd_dir, scale_dir

EDGE_LINES = [(1, "a  b "), (2, ""), (3, "A a,")]


def edge_lines(spark):
    return spark.createDataFrame(EDGE_LINES, "line_id long, value string")


def test_empty_tokens_count(spark):
    counts = {r.word: r["count"] for r in words.word_count(edge_lines(spark)).collect()}
    assert counts == {"": 3, "a": 1, "b": 1, "A": 1, "a,": 1}
    assert words.distinct_word_count(edge_lines(spark)).first().distinct_words == 5


def test_tokenize_positions(spark):
    rows = sorted(tuple(r) for r in words.tokenize(edge_lines(spark)).collect())
    assert rows == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (2, 0, ""),
                    (3, 0, "A"), (3, 1, "a,")]


def test_tabs_and_unicode_forms_are_distinct(spark):
    # Composed and decomposed e-acute are different tokens.
    composed, decomposed = "caf\u00e9", "cafe\u0301"
    lines = spark.createDataFrame([(1, f"{composed} {decomposed} a\tb")],
                                  "line_id long, value string")
    counts = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert counts == {composed: 1, decomposed: 1, "a\tb": 1}


def test_counts_sum_to_tokens(spark):
    lines = word_queries._lines(spark, scale_dir("sf0.01"))
    total = lines.select(F.sum(F.size(F.split("value", " ", -1)))).first()[0]
    counted = words.word_count(lines).select(F.sum("count")).first()[0]
    assert total == counted


def test_top_words_ties_by_code_point(spark):
    lines = spark.createDataFrame([(1, "b a B b a c")], "line_id long, value string")
    rows = [tuple(r) for r in words.top_words(lines, k=3).collect()]
    assert rows == [(1, "a", 2), (2, "b", 2), (3, "B", 1)]


def test_approx_distinct_within_five_percent(spark):
    for folder in (scale_dir("sf0.01"), odd_dir()):
        exact = word_queries.distinct_word_count(spark, folder).first()[0]
        estimate = word_queries.approx_distinct_words(spark, folder).first()[0]
        assert abs(estimate - exact) <= 0.05 * exact


def check_heavy_hitters(spark, lines, support=0.01):
    exact = {r.word: r["count"] for r in words.word_count(lines).collect()}
    n = sum(exact.values())
    approx = {r.word: r.count_estimate
              for r in words.approx_top_words(lines, support=support).collect()}
    for word, count in exact.items():
        if count > n * support:
            assert word in approx, word
    for word, estimate in approx.items():
        assert exact[word] >= n / 1000, word
        assert abs(exact[word] - estimate) <= n / 1000, word


def test_approx_top_words_bounds(spark):
    for folder in (scale_dir("sf0.01"), odd_dir()):
        check_heavy_hitters(spark, word_queries._lines(spark, folder))


def test_approx_top_words_small_capacity_still_bounded(spark):
    lines = word_queries._lines(spark, scale_dir("sf0.01")).repartition(7)
    exact = {r.word: r["count"] for r in words.word_count(lines).collect()}
    n = sum(exact.values())
    approx = {r.word: r.count_estimate
              for r in words.approx_top_words(lines, capacity=50, support=0.03).collect()}
    for word, estimate in approx.items():
        assert estimate <= exact[word] <= estimate + n / 51 + 1


def test_index_by_word_and_file(spark):
    lines = spark.createDataFrame([("a", "x  y"), ("a", "x"), ("b", "x"), ("b", "")],
                                  "file_name string, value string")
    found = {(r.word, r.file_name): (r["count"], r.files, round(r.weight, 6))
             for r in words.word_index(lines).collect()}
    assert found == {("x", "a"): (2, 2, 0), ("x", "b"): (1, 2, 0), ("y", "a"): (1, 1, 0.693147),
                     ("", "a"): (1, 2, 0), ("", "b"): (1, 2, 0)}
