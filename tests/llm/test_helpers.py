import re
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql.functions import array, col, greatest, lit

from drawhouse.llm.arrays import (
    common_prefix_length,
    contains_sorted,
    prefix_scan,
    with_slicer,
)
from drawhouse.llm.columns import alias_input_columns, restore_input_columns
from drawhouse.llm.words import word_blocks, word_count
from drawhouse.llm.workers import file_system, rebatch_by_key
from tests.support import create_df, collect_sorted_rows


def test_prefix_scan_computes_running_sum_and_max_for_any_length(spark):
    arrays = [
        ([(7 * index) % 11 for index in range(size)],)
        for size in (*range(20), 100, 1001)
    ]
    results = create_df(spark, arrays, "numbers array<bigint>").select(
        "numbers",
        prefix_scan(col("numbers"), lambda acc, value: acc + value),
        prefix_scan(col("numbers"), lambda acc, value: greatest(acc, value)),
    )
    for numbers, sums, maxima in results.collect():
        assert (sums, maxima) == (
            list(accumulate(numbers)),
            list(accumulate(numbers, max)),
        )


def test_slicer_indexes_by_code_point_across_chunk_boundaries(spark):
    text = "aé😀\n" * 700
    spans = [
        (0, 0),
        (0, 5),
        (511, 513),
        (512, 1024),
        (100, 2700),
        (2790, 9000),
        (900, 20),
    ]
    slices = with_slicer(
        lit(text),
        lambda slicer: array(*(slicer(lit(start), lit(end)) for start, end in spans)),
    )
    assert spark.range(1).select(slices).first()[0] == [
        text[start:end] for start, end in spans
    ]


def test_binary_search_matches_list_membership(spark):
    cases = [
        (list(range(0, 2 * size, 2)), target)
        for size in range(10)
        for target in [None, *range(-1, 20)]
    ]
    df = create_df(spark, cases, "members array<int>, wanted int")
    results = df.select("*", contains_sorted(col("members"), col("wanted"))).collect()
    assert all(
        is_member is (target in members) for members, target, is_member in results
    )


def test_common_prefix_length(spark):
    cases = [
        ([], [], 0),
        ([1], [2], 0),
        ([1, 2], [1], 1),
        ([1, 2], [1, 2], 2),
        ([1, 2], [1, 3], 1),
    ]
    df = create_df(spark, cases, "one array<int>, other array<int>, expected int")
    assert df.where(
        common_prefix_length(col("one"), col("other")) != col("expected")
    ).isEmpty()


@given(st.text(" \t\n\x0b\x0c\r\x1c\xa0aé"), st.integers(1, 9))
def test_word_blocks_never_split_words(text, block_bytes):
    words = [
        word.decode()
        for block in word_blocks(text.encode(), block_bytes)
        for word in block
    ]
    assert words == re.findall(r"[^\x20\x09-\x0D]+", text)


def test_word_count_splits_only_on_ascii_whitespace(spark):
    df = create_df(spark, [(None,), ("",), (" \n",), ("a\xa0b\x0bc ",)], "text string")
    assert collect_sorted_rows(df.select(word_count(col("text")))) == [
        (0,),
        (0,),
        (0,),
        (2,),
    ]


@given(st.lists(st.integers(-3, 3)), st.integers(1, 4))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    table = pa.table(
        [pa.array(sorted(keys), pa.int64()), pa.arange(0, len(keys))], ["key", "value"]
    )
    batches = list(rebatch_by_key(table.to_batches(batch_size)))
    assert [value for _, values in batches for value in values] == list(
        range(len(keys))
    )
    assert sum(len(set(batch_keys)) for batch_keys, _ in batches) == len(set(keys))


def test_restores_input_columns_with_duplicate_names(spark):
    df = spark.sql("SELECT 1 AS twin, 2 AS twin, 3 AS `a.b`, 4 AS Score")
    result = restore_input_columns(
        alias_input_columns(df, twin=lit(9)), df, score=col("twin")
    )
    assert result.columns == ["twin", "twin", "a.b", "score"] and collect_sorted_rows(
        result
    ) == [(1, 2, 3, 9)]


def test_local_uris_are_not_percent_decoded():
    filesystem, path = file_system("file:/shared/two words/100%")
    assert (
        isinstance(filesystem, fs.LocalFileSystem) and path == "/shared/two words/100%"
    )
