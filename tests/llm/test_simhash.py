import random
import re
import string
from itertools import combinations, pairwise

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from drawhouse.llm import jobs, tables
from drawhouse.llm.links import EDGE_SCHEMA, component_stars
from drawhouse.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from drawhouse.llm.workers import prepare_workers
from drawhouse.sources.scratch import Scratch
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, get_query_plan, collect_sorted_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None, width: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingle_starts = range(max(len(words) - width + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_component_roots(fingerprints, max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component by comparing all pairs."""
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {value: min(component) for value, component in components.items()}


@given(st.text("aB É\n\t\xa0😀", max_size=60), st.integers(1, 5))
def test_fingerprints_match_reference(text, width):
    assert simhash(text.encode(), width) == reference_fingerprint(text, width)


def test_simhash_does_not_truncate_long_text():
    text = "same four words again " * 20_000 + "the longer ending wins " * 40_000
    assert (
        simhash(text.encode())
        == reference_fingerprint(text)
        != simhash(text[:400_000].encode())
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**11])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_fingerprints_within_hamming_distance_match_under_some_mask(count, distance):
    rng = random.Random(1)
    masks = block_masks(count, distance)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert count / 2 ** min(mask.bit_count() for mask in masks) < 2000


@pytest.mark.parametrize("slice_rows", [4, 1024])
def test_components_match_brute_force_for_chains_and_skewed_buckets(
    spark, either_plan, slice_rows
):
    rng = random.Random(2)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(200)]
    values += [flip_random_bits(values[0], rng.randint(1, 6)) for _ in range(400)]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], rng.choice([4] * 30 + [5])))
    signed_values = {value - 2**63 for value in values}

    prepare_workers(spark)
    with Scratch(spark) as scratch:
        df = create_df(
            spark, [(value,) for value in signed_values], "fingerprint bigint"
        )
        star_edges = collect_sorted_rows(
            component_stars(
                find_near_duplicate_edges(df, 4, slice_rows, scratch), scratch
            )
        )
    roots = brute_force_component_roots(signed_values, 4)
    assert star_edges == sorted(
        (value, root) for value, root in roots.items() if value != root
    )


def test_skewed_bucket_is_split_to_limit_pairwise_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    shared_block = block_masks(9000, 4)[0]
    values = [
        rng.getrandbits(63) & ~(shared_block if n % 3 == 0 else 0) for n in range(9000)
    ]
    df = create_df(spark, [(value,) for value in values], "fingerprint bigint")
    monkeypatch.setattr(type(df), "mapInArrow", lambda tiles, *_: tiles)
    with Scratch(spark) as scratch:
        tile_sizes = (
            find_near_duplicate_edges(df, 4, 32, scratch).groupBy("tile").count()
        )
        assert (
            tile_sizes.selectExpr("sum(count * (count - 1) / 2)").first()[0]
            < 3000**2 / 100
        )


def test_long_path_graph_converges_to_single_component(spark, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    nodes = random.Random(3).sample(range(600), 600)
    edges = create_df(
        spark, [(max(pair), min(pair)) for pair in pairwise(nodes)], EDGE_SCHEMA
    )
    prepare_workers(spark)
    with Scratch(spark) as scratch:
        assert collect_sorted_rows(component_stars(edges, scratch)) == [
            (node, 0) for node in range(1, 600)
        ]


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    roots = brute_force_component_roots(fingerprints.values(), 4)
    min_doc_id_by_root = {}
    expected = [
        (doc_id, f"{value:016x}", min_doc_id_by_root.setdefault(roots[value], doc_id))
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_sorted_rows(jobs.simhash_near_dedup(spark, sample_dir)) == expected
    assert len(min_doc_id_by_root) < len(roots) < len(docs)


def test_handles_nulls_duplicates_and_clashing_columns(spark, either_plan):
    rng = random.Random(4)
    long = random_text(rng, 5000)
    short = random_text(rng, 30)
    unique = random_text(rng, 30)
    rows = [
        (7, long),
        (7, long),
        (8, f"{long.translate(LOWER)} more"),
        (None, long),
        (7, short),
    ]
    rows += [(3, None), (2, ""), (4, " \n"), (None, unique)]
    docs = with_clashing_columns(documents(spark, rows))

    groups = collect_sorted_rows(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [
        (2, 2),
        (3, 2),
        (4, 2),
        *[(7, 7)] * 3,
        (8, 7),
        (None, 7),
        (None, None),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(2, ""), *sorted([(7, long), (7, short)]), (None, unique)]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected
    assert_clashing_columns_intact(deduped_df)


def test_drop_near_duplicates_shuffles_text_once(spark, sample_dir, as_if_large):
    plan = get_query_plan(
        drop_near_duplicates(tables.read(spark, sample_dir, "documents"))
    )
    assert len(re.findall(r"\) Exchange\nInput .*(?:_carried_|text)", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
