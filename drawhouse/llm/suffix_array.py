"""Distributed suffix array construction and repeat detection over sequences of integer symbols.

Each sequence is a row of ``start, symbols``. The symbol at index ``i`` has the position
``at = start + i``, and no two sequences may share a position. Suffixes never cross sequence
boundaries. No step groups suffixes by prefix, so the input may be heavily skewed toward one symbol
or sequence.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    from_json,
    get,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from drawhouse.llm.arrays import common_prefix_length
from drawhouse.operators.numbering import number_rows
from drawhouse.operators.rows import union_by_name
from drawhouse.sources.scratch import Scratch

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33
_ENTRY_SCHEMA = "rank bigint, at bigint, lcp bigint, is_copy boolean"


def assign_key_ids(
    df: DataFrame,
    order_by: Sequence[str],
    key: Sequence[str],
    scratch: Scratch,
    drop_unique: bool = False,
) -> DataFrame:
    """Add a ``name`` column: an integer id that is equal for equal keys and increases with ``order_by``.

    The integer ``key`` columns must be equal if and only if the ``order_by`` columns are. Rows are
    range-partitioned and sorted, and each partition assigns ids to its runs of equal keys. A run
    that crosses a partition boundary keeps its first id; this requires collecting two rows per
    partition to the driver. With ``drop_unique``, nearly all rows with a unique key are dropped.
    """
    sorted_df = df.orderBy(*order_by, "at").withColumns(
        {"name": monotonically_increasing_id(), "is_border": lit(False)}
    )
    sorted_df = sorted_df.drop(*(column for column in order_by if column not in key))
    assign_ids = partial(_assign_run_ids, key=key, drop_unique=drop_unique)
    with_ids = scratch.keep(sorted_df.mapInArrow(assign_ids, sorted_df.schema))

    boundary_rows = sorted(
        set(with_ids.where("is_border").select("name", *key).collect())
    )
    inherited_ids = {}
    for (prev_id, *prev_key), (run_id, *run_key) in pairwise(boundary_rows):
        if run_key == prev_key:
            inherited_ids[run_id] = inherited_ids.get(prev_id, prev_id)
    num_partitions = (max(inherited_ids, default=0) >> _ROW_BITS) + 1
    inherited_ids_json = json.dumps(
        [inherited_ids.get(i << _ROW_BITS) for i in range(num_partitions)]
    )

    run_id = col("name")
    partition_id = shiftright(run_id, _ROW_BITS).cast("int")
    inherited_id = get(
        from_json(lit(inherited_ids_json), "array<bigint>"), partition_id
    )
    resolved_id = coalesce(when(run_id % 2**_ROW_BITS == 0, inherited_id), run_id)
    return with_ids.withColumn("name", resolved_id).drop("is_border", *key)


def suffix_array(sequences: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``rank, at, lcp`` for each suffix in a materialized DataFrame of sequences.

    ``rank`` is the zero-based lexicographic rank, with ties broken by position. ``lcp`` is the
    length of the longest common prefix with the previous suffix in rank order.
    """
    # The first prefix id decides most comparisons, and Spark sorts numbers faster than arrays.
    order_by = [col("names")[0], "names", "at"]
    ranked = number_rows(
        _double_prefixes(sequences, scratch), order_by, "rank", scratch=scratch
    )
    return scratch.keep(_with_lcp(ranked, sequences, scratch))


def longest_earlier_matches(
    suffixes: DataFrame, scratch: Scratch, fan_in: int = 1024
) -> DataFrame:
    """Return ``at, length`` for each suffix's longest prefix that also starts at an earlier position.

    ``suffixes`` is a materialized suffix array. Its LCP intervals are merged bottom-up. When two
    merge at a given depth, the later of their first positions is recorded as a match of that length,
    and the earlier one represents the merged interval. Each block of ``fan_in`` ranks is merged
    locally, then the few open intervals of every ``fan_in`` blocks are combined, until one block
    remains. Suffixes with no earlier match are omitted.
    """
    num_suffixes = suffixes.count()
    block_size = 1
    matches = []
    while not matches or block_size < num_suffixes:
        block_size *= fan_in
        merge = partial(_merge_intervals, closed=block_size >= num_suffixes)
        blocks = suffixes.select("rank", "at", "lcp").groupBy(
            expr(f"rank div {block_size}")
        )
        merged = scratch.keep(
            blocks.applyInArrow(lambda block: merge(block), _ENTRY_SCHEMA)
        )
        matches.append(merged.where("is_copy"))
        suffixes = merged.where("NOT is_copy")
    return union_by_name(matches).select("at", col("lcp").alias("length"))


def _double_prefixes(sequences: DataFrame, scratch: Scratch) -> DataFrame:
    """Run prefix doubling to compute ``names``: each suffix's prefix ids at lengths 1, 2, 4, ...

    The id arrays sort in the same order as the suffixes. A suffix is no longer sorted once a prefix
    covers all of it, so one very long sequence doesn't force extra passes over the others.
    """
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    active = sequences.select("*", posexplode("symbols")).select(
        "start",
        size("symbols").alias("size"),
        (col("start") + col("pos")).alias("at"),
        get("symbols", col("pos") - 1).alias("before"),
        array("col").alias("names"),
    )
    completed, prefix_length = [], 1
    while prefix_length < max_length:
        lead_ids = lead("names", prefix_length).over(
            Window.partitionBy("start").orderBy("at")
        )
        pairs = (
            union_by_name([*completed, active])
            .where(col("size") > prefix_length)
            .withColumn("ahead", lead_ids)
        )
        pairs = pairs.where("ahead IS NOT NULL").withColumns(
            {
                "own_name": element_at("names", -1),
                "ahead_name": element_at("ahead", -1),
                "ahead_level": size("ahead"),
            }
        )
        key = ["own_name", "ahead_name", "ahead_level"]
        doubled = assign_key_ids(pairs, ["own_name", "ahead"], key, scratch)
        completed.append(
            active.where(col("start") + col("size") - col("at") <= prefix_length)
        )
        active = doubled.withColumn("names", concat("names", array("name"))).drop(
            "name"
        )
        prefix_length *= 2
    return union_by_name([*completed, active])


def _with_lcp(ranked: DataFrame, sequences: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the LCP array (Kärkkäinen et al., "Permuted Longest-Common-Prefix Array", 2009).

    If two adjacent suffixes are preceded by the same symbol, their LCP is derived from the match
    that starts one position earlier. Only the remaining pairs are compared directly, up to the
    bound implied by their prefix ids.
    """
    predecessors = ranked.selectExpr(
        "rank + 1 AS rank", "struct(start, at, before, names) AS above"
    )
    is_reducible = coalesce(col("before") == col("above.before"), lit(False))
    matching_levels = coalesce(
        common_prefix_length(col("names"), col("above.names")), lit(0)
    )
    adjacent_pairs = scratch.keep(
        ranked.join(predecessors, "rank", "left").select(
            "rank",
            "start",
            "at",
            struct("above.start", "above.at").alias("above"),
            when(~is_reducible, F.pow(2, matching_levels).cast("int") - 1).alias(
                "at_most"
            ),
        )
    )

    sides = explode(array(struct("start", "at"), "above")).alias("side")
    suffixes_to_compare = adjacent_pairs.where("at_most > 0").select(
        "at", "at_most", sides
    )
    slice_start = (col("side.at") - col("start") + 1).cast("int")
    irreducible_lcps = (
        suffixes_to_compare.withColumn("start", col("side.start"))
        .join(sequences, "start")
        .groupBy("at")
        .agg(
            collect_list(F.slice("symbols", slice_start, col("at_most"))).alias("both")
        )
        .select(
            "at", common_prefix_length(col("both")[0], col("both")[1]).alias("measured")
        )
    )

    match_end = col("at") + coalesce("measured", "at_most")
    last_match_end = last(match_end, ignorenulls=True).over(
        Window.partitionBy("start").orderBy("at")
    )
    lcp = (last_match_end - col("at")).alias("lcp")
    return adjacent_pairs.join(irreducible_lcps, "at", "left").select("rank", "at", lcp)


def _assign_run_ids(
    batches: Iterator[pa.RecordBatch], key: Sequence[str], drop_unique: bool
) -> Iterator[pa.RecordBatch]:
    """Assign each row in a sorted partition its key's first id, and flag the partition's boundary rows."""
    last_key, last_id = None, -1
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        keys = np.column_stack([batch[column].to_numpy() for column in key])
        is_run_start = np.r_[
            not np.array_equal(keys[0], last_key), (keys[1:] != keys[:-1]).any(axis=1)
        ]
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, batch["name"].to_numpy(), last_id)
        )
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] |= last_key is None
        is_boundary[-1] |= next_batch is None
        last_key, last_id = keys[-1], run_ids[-1]

        with_ids = pa.record_batch(
            [*batch.columns[:-2], run_ids, is_boundary], schema=batch.schema
        )
        is_unique = is_run_start & np.r_[is_run_start[1:], False] & ~is_boundary
        yield with_ids.filter(~is_unique) if drop_unique else with_ids


def _merge_intervals(block: pa.Table, closed: bool) -> pa.Table:
    """Return a block's resolved matches and open intervals. ``closed`` means no block follows it."""
    block = block.sort_by("rank")
    ranks, positions, depths = (
        block[name].to_pylist() for name in ("rank", "at", "lcp")
    )
    next_depths = [*depths[1:], 0 if closed else inf]
    matches, stack = [], []
    for rank, position, depth, next_depth in zip(ranks, positions, depths, next_depths):
        while stack and depth >= max(stack[-1][2], next_depth):
            rank, other_position, outer_depth, _ = stack.pop()
            if depth:
                matches.append((rank, max(position, other_position), depth, True))
            position = min(position, other_position)
            depth = outer_depth
        stack.append((rank, position, depth, False))
    return pa.table(list(zip(*matches, *stack)), names=["rank", "at", "lcp", "is_copy"])
