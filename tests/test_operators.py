"""Tests comparing distributed operators with plain Python equivalents on skewed random input."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from drawhouse.functions.calendar import WEEK
from drawhouse.operators import sequences
from drawhouse.operators.components import connected_components
from drawhouse.operators.cooccurrence import count_cooccurrences
from drawhouse.operators.joins import Lookup, apply_bloom_filter
from drawhouse.operators.medians import exact_median
from drawhouse.operators.numbering import number_rows
from drawhouse.operators.rows import first_per_key
from drawhouse.operators.similar_text import (
    generate_candidate_pairs,
    find_similar_pairs,
)
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

EVENT_SCHEMA = "key int, timestamp bigint"


@pytest.fixture
def random() -> Random:
    return Random(7)


def generate_skewed_key(random: Random) -> int:
    return 0 if random.random() < 0.4 else random.randrange(40)


def events(random: Random, count: int) -> list[tuple[int, int]]:
    """Generate events clustered around week boundaries, leaving many weeks empty."""
    offsets = [-1801, -1800, -1, 0, 0, 1, 1799, 1800, 3601, 90_000]
    return [
        (
            generate_skewed_key(random),
            random.randrange(-2, 30) * WEEK + random.choice(offsets),
        )
        for _ in range(count)
    ]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in sorted(pairs):
        groups[key].append(value)
    return groups


def test_first_per_key_returns_whole_row_and_sorts_nulls_last(spark):
    rows = [
        (1, None, "a"),
        (1, 5, None),
        (1, 5, "é"),
        (1, 5, "z"),
        (1, 6, "a"),
        (2, None, None),
    ]
    for input_rows in (rows, rows[::-1]):
        df = create_df(spark, input_rows, "key int, number int, text string")
        result_df = first_per_key(df, ["key"], ["number", "text"], copies=F.count("*"))
        assert collect_sorted_rows(result_df) == [(1, 5, "z", 5), (2, None, None, 1)]


@pytest.mark.parametrize("count", [0, 1, 500])
def test_rows_are_numbered_in_order_without_gaps(spark, random, count):
    values = random.sample(range(10**6), count)
    numbered_df = number_rows(
        create_df(spark, zip(values), "value int"), ["value"], start=2**33
    )
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(sorted(values), start=2**33)
    )


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(spark, random):
    rows = [(random.choice([0, 0, 1, 2, None]), position) for position in range(400)]
    names = {0: "busy", 1: "quiet", 9: "unused"}
    lookup = Lookup(create_df(spark, names.items(), "key int, name string"))
    joined_df = lookup.join(
        create_df(spark, rows, "key int, place int"), ["key"], "place", "left"
    )

    result = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.place, row.name) for row in result) == [
        (n, names.get(k)) for k, n in rows
    ]
    hot_key_counts = Counter(row.task for row in result if row.key == 0)
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


@pytest.mark.parametrize(
    ("words", "most_strays"), [(1, 10_000), (100, 1000), (2**20, 0)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_strays
):
    keys_df = spark.range(0, 10_000, 10).select(col("id").cast("int"))
    passed = Counter(
        key
        for (key,) in apply_bloom_filter(spark.range(10_000), keys_df, words).collect()
    )
    assert all(passed[key] == 1 for key in range(0, 10_000, 10))
    assert passed.total() <= 1000 + most_strays


def test_median_is_exact_even_when_middle_values_span_bins(spark, random):
    rows = [
        (generate_skewed_key(random), random.randrange(-50, 50)) for _ in range(300)
    ]
    rows += [(100, -7), (100, 10**9)]
    df = create_df(spark, [*rows, (0, None), (101, None)], "key int, value bigint")
    medians_df = exact_median(df, ["key"], "value", "median", bin_width=8)
    assert dict(medians_df.collect()) == {
        key: median(values) for key, values in group_by_key(rows).items()
    }


def test_lag_and_lead_cross_week_boundaries(spark, random):
    rows = set(events(random, 400))
    result_df = sequences.with_lag_and_lead(
        create_df(spark, rows, EVENT_SCHEMA), ["key"]
    )
    assert collect_sorted_rows(
        result_df, "key", "place", "previous.timestamp", "timestamp", "next.timestamp"
    ) == [
        (key, position, *window)
        for key, times in group_by_key(rows).items()
        for position, window in enumerate(
            zip([None, *times], times, [*times[1:], None]), start=1
        )
    ]


def test_backward_asof_join_keeps_all_rows_with_unbounded_lookback(spark, random):
    left_rows = events(random, 300)
    right_rows = events(random, 150)
    result_df = sequences.asof_join_backward(
        create_df(spark, left_rows, EVENT_SCHEMA),
        create_df(spark, right_rows, EVENT_SCHEMA),
        ["key"],
        "latest",
    )
    times_by_key = group_by_key(right_rows)
    assert collect_sorted_rows(result_df) == [
        (
            key,
            as_of,
            max((time for time in times_by_key[key] if time <= as_of), default=None),
        )
        for key, as_of in sorted(left_rows)
    ]


def test_forward_asof_join_finds_first_event_at_or_after_anchor(spark, random):
    anchors = dict(events(random, 100))
    event_rows = events(random, 300)
    anchors_df = create_df(spark, anchors.items(), "key int, since bigint")
    result_df = sequences.asof_join_forward(
        anchors_df,
        create_df(spark, event_rows, EVENT_SCHEMA),
        ["key"],
        "since",
        "first",
    )
    times_by_key = group_by_key(event_rows)
    assert collect_sorted_rows(result_df) == [
        (
            key,
            since,
            min((time for time in times_by_key[key] if time >= since), default=None),
        )
        for key, since in sorted(anchors.items())
    ]


def test_intervals_merge_within_inclusive_max_gap(spark, random):
    intervals = [
        (key, ts, ts + random.choice([0, 0, 5000]), 1)
        for key, ts in events(random, 400)
    ]
    expected = []
    for key, start, end, count in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + 1800:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((key, start, end, count))

    df = create_df(
        spark, intervals, "key int, session_start bigint, session_end bigint, n bigint"
    )
    assert (
        collect_sorted_rows(sequences.merge_intervals(df, ["key"], 1800, "n"))
        == expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, random):
    nodes = random.sample(range(10**12), 260)
    chain = nodes[:120]
    star = nodes[120:250]
    ring = nodes[250:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star[1:]),
        *pairwise(ring + ring),
    ]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node > min(group)
    )


def test_cooccurrences_are_counted_across_tiles(spark, random):
    basket_items = [
        (generate_skewed_key(random), random.choice([63, random.randrange(150)]))
        for _ in range(500)
    ]
    expected = Counter(
        pair
        for items in group_by_key(set(basket_items)).values()
        for pair in combinations(items, 2)
    )
    counts_df = count_cooccurrences(
        create_df(spark, basket_items, "basket int, item bigint"), "basket", "item"
    )
    assert {(a, b): count for a, b, count in counts_df.collect()} == expected


def edit_distance(text_a: str, text_b: str) -> int:
    row = list(range(len(text_b) + 1))
    for i, char_a in enumerate(text_a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(text_b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("crowded", [0, 10_000])
def test_similar_pairs_match_brute_force_search(spark, random, crowded):
    texts = {""}
    for length in (1, 2, 3, 5, 8, 13, 47, 48, 49, 50, 51, 70):
        original = random.choices("abc😀", k=length)
        for _ in range(10):
            chars = list(original)
            for _ in range(random.randrange(3)):
                pos = random.randrange(length + 1)
                chars[pos : pos + random.randrange(2)] = random.choice(["", "a", "😀"])
            texts.add("".join(chars))
    pairs = [
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    ]

    df = create_df(
        spark, [(2, "a"), *((1, text) for text in texts)], "block int, text string"
    )
    assert collect_sorted_rows(find_similar_pairs(df, ["block"], crowded)) == [
        (1, *pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair)) <= 2
    ]


@pytest.mark.parametrize("layout", ["{shared}{0}{1}", "{0}{shared}{1}"])
def test_candidate_pairs_stay_bounded_for_texts_with_long_common_substring(
    spark, layout
):
    random = Random(3)
    alphabet = "abcdefghijklmnopqrstuvwxyz😀"
    shared = "".join(random.choices(alphabet, k=120))
    parts = [
        ["".join(random.choices(alphabet, k=5)) for _ in range(2)] for _ in range(1000)
    ]
    texts = [layout.format(*text_parts, shared=shared) for text_parts in parts]
    typos = {
        text: text[:pos] + "?" + text[pos:-1]
        for text, pos in zip(texts, (0, 3, 43, 60, 87, 127))
    }
    rows = [(1, text) for text in (*texts, *typos.values())]

    candidates_df = generate_candidate_pairs(
        create_df(spark, rows, "block int, text string"), ["block"]
    )
    pairs = [
        frozenset(pair)
        for pair in collect_sorted_rows(candidates_df, "text_a", "text_b")
    ]
    assert set(map(frozenset, typos.items())) <= set(pairs)
    assert len(pairs) < 20 * len(texts)
