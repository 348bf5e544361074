import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, when

from drawhouse.llm import jobs, recipe
from drawhouse.llm.mixing import mix_sources, repetition_rates, source_sizes
from drawhouse.llm.words import word_count
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    assert_runs_no_python,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

DOCS = "doc_id bigint, source string, text string"
SOURCES = "source string, source_size bigint, weight double"
RATES = "source string, rate double"


def reference_targets(sizes: dict, weights: dict, max_rate: float) -> dict:
    """Compute target sizes iteratively: allocate by weight, cap, and redistribute the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            src: budget * weights[src] / sum(weights[other] for other in uncapped)
            for src in uncapped
        }
        newly_capped = {
            src: max_rate * sizes[src]
            for src in uncapped
            if shares[src] > max_rate * sizes[src]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    rng = random.Random(1)
    sizes = {f"s{i}": int(1.6**i) - 1 for i in range(25)}
    weights = {source: rng.randint(1, 9) for source in sizes}
    sources = create_df(
        spark, [(src, sizes[src], weights[src]) for src in sizes], SOURCES
    )
    targets = dict(collect_sorted_rows(repetition_rates(sources), "source", "target"))
    assert targets == pytest.approx(reference_targets(sizes, weights, 3))


def test_handles_invalid_weights_and_unreachable_total(spark):
    rows = [
        ("a", 10, 1.0),
        ("b", 10, None),
        ("c", 10, -1.0),
        ("d", 10, math.nan),
        ("e", 0, 5.0),
    ]
    rates = repetition_rates(create_df(spark, rows, SOURCES), total=1000, max_rate=2.5)
    assert collect_sorted_rows(rates, "source", "target", "rate") == [
        ("a", 25, 2.5),
        *((source, 0, 0) for source in "bcde"),
    ]


def test_copy_count_is_floor_of_rate_plus_bernoulli_sample(spark, either_plan):
    source = when(col("id") % 3 > 0, concat(lit("s"), col("id") % 3))
    docs = spark.range(9000).select(col("id").alias("doc_id"), source.alias("source"))
    rates = create_df(spark, [(None, 2.25), ("s1", 0.6), ("s2", 3.0)], RATES)

    mixed = mix_sources(docs, rates, copy_column="copy")
    counts = Counter(collect_sorted_rows(mixed, "source", "copy"))
    assert counts.pop((None, 2)) == pytest.approx(750, abs=90)
    assert counts.pop(("s1", 0)) == pytest.approx(1800, abs=100)
    assert counts == dict.fromkeys(
        [(None, 0), (None, 1), ("s2", 0), ("s2", 1), ("s2", 2)], 3000
    )
    assert collect_sorted_rows(mixed) == collect_sorted_rows(
        mix_sources(docs.repartition(7), rates, copy_column="copy")
    )
    assert collect_sorted_rows(mixed, "doc_id") != collect_sorted_rows(
        mix_sources(docs, rates, seed=1), "doc_id"
    )
    assert_runs_no_python(mixed)


def test_handles_nulls_duplicates_long_texts_and_clashing_columns(spark, either_plan):
    long_text = "word " * 100_000
    rows = [
        (None, "", None),
        (1, None, ""),
        (2, "a", long_text),
        (2, "a", long_text),
        (3, "unlisted", "x"),
    ]
    docs = with_clashing_columns(create_df(spark, rows, DOCS))
    sizes = source_sizes(docs, word_count(col("text")))
    assert collect_sorted_rows(sizes) == [
        ("", 0),
        ("a", 200_000),
        ("unlisted", 1),
        (None, 0),
    ]

    mixed = mix_sources(
        docs, create_df(spark, [("", 1.0), (None, 3.0), ("a", 2.0)], RATES)
    )
    assert mixed.columns == docs.columns
    assert collect_sorted_rows(mixed, "doc_id", "source", "text") == [rows[1]] * 3 + [
        rows[2]
    ] * 4 + [rows[0]]
    assert_clashing_columns_intact(mixed)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    docs = create_df(spark, rows, DOCS)
    assert mix_sources(
        docs, recipe.source_rates(docs, word_count(col("text")))
    ).isEmpty()


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "é", "\uffff", "😀", None]
    docs = create_df(spark, [(1, name, "x") for name in reversed(names)], DOCS)
    weights = dict(
        collect_sorted_rows(recipe.source_rates(docs, lit(1)), "source", "weight")
    )
    assert [weights[name] for name in names] == [1, 2, 3, 1, 2, 3]


def test_job_samples_each_source_close_to_target_size(spark, sample_dir):
    docs = {
        row[0]: row[1:]
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "source", "text")
    }
    rows_by_source = defaultdict(list)
    for row in jobs.source_mix(spark, sample_dir).collect():
        source, text = docs.pop(row.doc_id)
        assert (
            row.size == len(re.findall(r"[^\x20\x09-\x0D]+", text))
            and row.taken <= 3 * row.size
        )
        rows_by_source[source].append(row)
    assert not docs

    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = reference_targets(
        sizes, {src: i % 3 + 1 for i, src in enumerate(sorted(sizes))}, 3
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        max_stddev = math.sqrt(sum(row.size**2 for row in rows)) / 2
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], abs=3 * max_stddev
        )
