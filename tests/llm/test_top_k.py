import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from drawhouse.llm import jobs
from drawhouse.llm.definitions import TOP_INNER_PRODUCTS_SQL
from drawhouse.llm.norm_buckets import Shard
from drawhouse.llm.top_k import quantize, top_k_inner_products
from tests.llm.corpus import assert_matches_sql, with_clashing_columns
from tests.support import create_df, get_query_plan, collect_sorted_rows

VECTORS = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, vectors, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, hit[1], -hit[0])
            for rank, hit in enumerate(scores[:k], start=1)
        ]
    return sorted(hits)


def make_synthetic_vectors(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 8))
    if distribution == "spread lengths":
        vectors *= rng.lognormal(sigma=1.5, size=(count, 1))
    elif distribution == "tight clusters":
        centroids = vectors[:40] / np.linalg.norm(vectors[:40], axis=1, keepdims=True)
        vectors = 10 * centroids[rng.integers(40, size=count)] + vectors / 20
    elif distribution == "ties and zeros":
        vectors = rng.integers(-1, 2, size=(count, 3)) / 100
    return np.round(vectors * 100).astype(np.int64)


@pytest.mark.parametrize(
    "shape, most_verified",
    [
        ("spread lengths", 0.1),
        ("tight clusters", 0.3),
        ("ties and zeros", 1),
        ("plain", 1),
    ],
)
def test_shard_search_prunes_candidates_and_returns_exact_top_k(shape, most_verified):
    vectors = make_synthetic_vectors(shape, 3000)
    ids = np.arange(len(vectors))
    shard, query_ids = Shard(ids, vectors), ids[::10]
    hits = shard.search(
        query_ids, vectors[query_ids], np.full(len(query_ids), -np.inf), 5
    )

    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -(2**62)
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert hits[:, 1].tolist() == expected_ids.ravel().tolist()
    assert (
        hits[:, 2].tolist()
        == np.take_along_axis(scores, expected_ids, 1).ravel().tolist()
    )
    assert shard.verified <= most_verified * scores.size


@pytest.mark.parametrize("shape", ["spread lengths", "ties and zeros"])
def test_multiple_shards_and_blocks_match_brute_force(spark, either_plan, shape):
    vectors = list(enumerate(make_synthetic_vectors(shape, 400).tolist()))
    df = create_df(spark, vectors, VECTORS)
    result = top_k_inner_products(
        df.where("vec_id % 7 = 0"), df, 5, shard_rows=30, block_rows=20
    )
    assert collect_sorted_rows(result) == brute_force_top_k(vectors[::7], vectors, 5)
    assert "Cartesian" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)


@pytest.mark.parametrize("k, shard_rows", [(3, 2), (50, 100)])
def test_handles_invalid_rows_negative_scores_and_fewer_than_k_candidates(
    spark, k, shard_rows
):
    big = 3 * 10**9
    valid_rows = [
        (1, [big, 1]),
        (2, [big, 2]),
        (3, [-1, -1]),
        (3, [-1, -1]),
        (4, []),
        (5, [0, 0, 7]),
    ]
    df = create_df(
        spark, [*valid_rows, (None, [9, 9]), (6, None), (7, [1, None])], VECTORS
    )
    df = with_clashing_columns(df).withColumn("length", lit("x"))
    result = top_k_inner_products(df, df, k, shard_rows=shard_rows)
    assert collect_sorted_rows(result) == brute_force_top_k(valid_rows, valid_rows, k)


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = create_df(spark, [(1, [1])], VECTORS)
    empty_df = create_df(spark, [], VECTORS)
    for queries, vectors in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert top_k_inner_products(queries, vectors).isEmpty()


def test_raises_when_score_overflows_int64(spark):
    df = create_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS)
    with pytest.raises(Exception, match="OverflowError"):
        top_k_inner_products(df, df).collect()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = [0.999, -0.001, None, math.nan, math.inf, -math.inf]
    df = create_df(
        spark, [(1, vector), (2, None)], "vec_id bigint, embedding array<float>"
    )
    quantized = df.select("vec_id", quantize(col("embedding")))
    assert collect_sorted_rows(quantized) == [
        (1, [255, -1, None, None, None, None]),
        (2, None),
    ]
    with pytest.raises(TypeError, match="quantize"):
        top_k_inner_products(df, df)


def test_job_matches_sql(spark, sample_dir):
    result = jobs.exact_top_k(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "embeddings", TOP_INNER_PRODUCTS_SQL)
