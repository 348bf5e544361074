import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from drawhouse.llm import golomb, jobs
from drawhouse.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from drawhouse.llm.exact_dedup import (
    Exchange,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    assert_matches_sql,
    documents,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def skewed_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [f"text {rng.randrange(4000)}" for _ in range(2000)] + ["hot"] * 1000
    return list(enumerate(rng.sample(texts, len(texts))))


@given(st.lists(st.integers(0, 5) | st.integers(0, 2**62)))
def test_golomb_codes_round_trip(values):
    encoded = golomb.encode(np.array(sorted(values), np.int64))
    assert golomb.decode(encoded).tolist() == sorted(values)


def test_golomb_code_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(1).integers(10_000 * 2**10, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7
    with pytest.raises(ValueError, match="sorted"):
        golomb.encode(values[::-1])


def test_duplicate_candidates_have_few_false_positives_regardless_of_partitioning(
    spark,
):
    rows = skewed_corpus()
    docs = documents(spark, rows)
    counts = Counter(text for _, text in rows)
    exchange = Exchange.run(docs, col("text"), spare_bits=10, owner_rows=500)

    def collect_candidates(df) -> set[str]:
        return {
            row.text for row in df.where(exchange.is_suspect(col("text"))).collect()
        }

    duplicates = {text for text in counts if counts[text] > 1}
    candidates = collect_candidates(docs)
    assert duplicates <= candidates and len(candidates - duplicates) < 10
    assert collect_candidates(docs.repartition(13)) == candidates


@pytest.mark.parametrize("spare_bits", [-6, 10])
def test_colliding_fingerprints_never_merge_different_texts(
    spark, either_plan, spare_bits
):
    rows = skewed_corpus()
    counts = Counter(text for _, text in rows)
    max_ids = {text: doc_id for doc_id, text in rows}
    result = exact_duplicate_groups(documents(spark, rows), spare_bits=spare_bits)
    assert collect_sorted_rows(result) == [
        (doc_id, text, max_ids[text], counts[text], doc_id == max_ids[text])
        for doc_id, text in rows
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_clashing_columns(spark):
    long_text = "x" * 500_000
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (4, "e\u0301"),
        (5, "É"),
        (6, "é "),
        (None, "é"),
    ]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, f"{long_text}y"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("kept", lit("mine"))

    assert collect_sorted_rows(
        exact_duplicate_groups(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        *((doc_id, doc_id, 1, True) for doc_id in (4, 5, 6)),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (None, 3, 2, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted_rows(deduped, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (2, 3, 4, 5, 6, 7, 8, None)
    ]
    assert_clashing_columns_intact(deduped)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.exact_dedup(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "documents", EXACT_DUPLICATE_GROUPS_SQL)
