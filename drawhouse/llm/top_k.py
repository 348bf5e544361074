"""Exact top-k inner product search over vectors sharded by L2 norm.

The shard with the largest norms is searched first to set a score threshold for each query. A query
then probes only the shards whose norms are large enough to reach that threshold. Each task handles
one shard and one block of queries, and prunes further within the shard: see ``norm_buckets``.
"""

from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from drawhouse.llm.columns import named
from drawhouse.llm.norm_buckets import TOLERANCE, Shard
from drawhouse.llm.workers import prepare_workers
from drawhouse.operators.joins import Lookup, shuffle_partitions
from drawhouse.operators.numbering import number_rows
from drawhouse.sources.scratch import materialize

_HIT_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: float = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or to null if it isn't a finite number."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < inf, floor(value * scale))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    *,
    shard_rows: int = 2**15,
    block_rows: int = 2**15,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` highest inner products of each query.

    Both inputs hold ids and integer vectors (see ``quantize``). A query never matches its own id.
    Ties are broken by the smaller id, and all candidates are returned if there are fewer than ``k``.
    A task processes at most ``shard_rows`` vectors and about ``block_rows`` queries at a time.

    * Rows with a null id, vector or vector component are skipped.
    * Shorter vectors, including empty ones, are zero-padded.
    * Duplicate rows are treated as separate queries or candidates.
    * The result is empty if either input is empty. Other columns are ignored.
    * A score that overflows 64 bits raises an error instead of wrapping around.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    prepare_workers(vectors.sparkSession)
    candidates = _select_valid_vectors(vectors, id_column, vector_column)
    ranked_by_norm = number_rows(candidates, [desc("length"), "id"], "place")
    num_candidates = ranked_by_norm.count()
    shard_rows = min(
        shard_rows, max(k + 1, ceil(num_candidates / shuffle_partitions(vectors)))
    )
    sharded = ranked_by_norm.withColumn("shard", expr(f"place div {shard_rows}"))

    valid_queries = _select_valid_vectors(queries, id_column, vector_column)
    valid_queries = materialize(
        valid_queries.withColumn("query", monotonically_increasing_id())
    )
    num_blocks = max(1, ceil(valid_queries.count() / block_rows))

    initial_probes = valid_queries.withColumns(
        {"shard": lit(0).cast("bigint"), "threshold": lit(-inf)}
    )
    initial_hits = materialize(
        _search(initial_probes, sharded.where(col("place") < shard_rows), num_blocks, k)
    )

    valid_queries = _with_thresholds(valid_queries, initial_hits, k)
    (min_required_norm,) = valid_queries.agg(
        coalesce(F.min("needed_length"), lit(inf))
    ).first()
    remaining = sharded.where(
        (col("place") >= shard_rows) & (col("length") >= min_required_norm)
    )
    shard_max_norms = Lookup(
        remaining.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    shard_ids = sequence(
        lit(1).cast("bigint"), lit(max(1, (num_candidates - 1) // shard_rows))
    )
    probes = shard_max_norms.join(
        valid_queries.withColumn("shard", explode(shard_ids)), ["shard"], "query"
    )
    probes = probes.where("longest >= needed_length")

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    hits = initial_hits.unionByName(
        _search(probes, remaining, num_blocks, k)
    ).withColumn("rank", rank)
    return hits.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id, vector, length`` (the L2 norm) for rows with no null id, vector or component."""
    vector_type = df.select(named(vector_column)).dtypes[0][1]
    if vector_type not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(
            f"{vector_column} is {vector_type}; quantize it to integers first"
        )
    vector = col("vector")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    return (
        df.select(named(id_column).cast("bigint"), named(vector_column))
        .toDF("id", "vector")
        .where(col("id").isNotNull() & forall(vector, lambda value: value.isNotNull()))
        .withColumn("length", sqrt(squared_norm))
    )


def _with_thresholds(queries: DataFrame, initial_hits: DataFrame, k: int) -> DataFrame:
    """Add each query's score threshold and the minimum norm a candidate needs to reach it."""
    kth_best = when(count("*") == k, F.min("score").cast("double")).alias("threshold")
    joined = queries.join(initial_hits.groupBy("query").agg(kth_best), "query", "left")
    joined = joined.withColumn("threshold", coalesce("threshold", lit(-inf)))
    required_norm = try_divide("threshold", col("length") * (1 + TOLERANCE))
    return joined.withColumn("needed_length", coalesce(required_norm, lit(0.0)))


def _search(
    probes: DataFrame, sharded: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Return each query's top hits from every shard it probes."""

    def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (queries, vectors)
        )
        shard = Shard(
            vectors["id"].to_numpy(), _to_padded_matrix(vectors["vector"], dim)
        )
        ids = queries["id"].to_numpy()
        thresholds = queries["threshold"].to_numpy()
        indices, vec_ids, scores = shard.search(
            ids, _to_padded_matrix(queries["vector"], dim), thresholds, k
        ).T
        query_keys = queries["query"].to_numpy()
        return pa.table(
            {
                "query": query_keys[indices],
                "query_id": ids[indices],
                "vec_id": vec_ids,
                "score": scores,
            }
        )

    def group_by_tile(df: DataFrame, block: Column, *columns: str):
        df = df.select("shard", block.alias("block"), "id", "vector", *columns)
        # Tiles are small in bytes but compute-heavy, so Spark must not coalesce their partitions.
        df = df.repartition(shuffle_partitions(df), "shard", "block")
        return df.groupBy("shard", "block")

    query_block = pmod(F.hash("query"), lit(num_blocks))
    all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
    tiles = group_by_tile(probes, query_block, "query", "threshold").cogroup(
        group_by_tile(sharded, all_blocks)
    )
    return tiles.applyInArrow(search_tile, _HIT_SCHEMA)


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim), np.int64)
    mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
