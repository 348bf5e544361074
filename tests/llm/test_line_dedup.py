import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql.functions import lit

from drawhouse.llm import jobs
from drawhouse.llm.line_dedup import delete_repeated_lines
from drawhouse.llm.suffix_array import longest_earlier_matches, suffix_array
from drawhouse.llm.workers import prepare_workers
from drawhouse.sources.scratch import Scratch
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows


def brute_force_dedup(docs: list[tuple], min_lines: int, min_chars: int) -> list[tuple]:
    """Deduplicate runs of lines by comparing each suffix of lines with every earlier suffix."""
    line_counts = Counter(line for _, text in docs for line in text.split("\n"))

    def get_weighted_length(line: str) -> int:
        return len(line) * (line_counts[line] - 1 if line.strip() else 1)

    seen_suffixes, results = defaultdict(list), []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), set()
        for start, line in enumerate(lines if text else []):
            runs = (
                commonprefix([lines[start:], suffix]) for suffix in seen_suffixes[line]
            )
            run = max(runs, key=len, default=[])
            if (
                len(run) >= min_lines
                and sum(map(get_weighted_length, run)) >= min_chars
            ):
                removed_indices.update(range(start, start + len(run)))
            seen_suffixes[line].append(lines[start:])
        clean_lines = [line for i, line in enumerate(lines) if i not in removed_indices]
        results.append((doc_id, "\n".join(clean_lines), len(removed_indices)))
    return results


def test_suffix_array_lcps_and_longest_matches_equal_brute_force(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    sequences = [rng.choices([5, 5, 5, 8, -2], k=rng.randint(1, 16)) for _ in range(40)]
    sequences += [
        [5] * 29,
        [5, 8] * 9,
        sequences[0],
        sequences[0],
        sequences[1][1:] + [9],
    ]
    sequences_by_start = {100 * i: symbols for i, symbols in enumerate(sequences)}
    suffixes = sorted(
        (symbols[index:], start + index)
        for start, symbols in sequences_by_start.items()
        for index in range(len(symbols))
    )

    prepare_workers(spark)
    with Scratch(spark) as scratch:
        df = create_df(
            spark, sequences_by_start.items(), "start bigint, symbols array<bigint>"
        )
        suffix_array_df = suffix_array(df, scratch)
        assert collect_sorted_rows(suffix_array_df) == [
            (
                rank,
                pos,
                len(commonprefix([suffix, suffixes[rank - 1][0] if rank else []])),
            )
            for rank, (suffix, pos) in enumerate(suffixes)
        ]
        matches = dict(
            collect_sorted_rows(
                longest_earlier_matches(suffix_array_df, scratch, fan_in=5)
            )
        )
    for suffix, pos in suffixes:
        lcps = (
            len(commonprefix([suffix, other]))
            for other, other_pos in suffixes
            if other_pos < pos
        )
        assert matches.get(pos, 0) == max(lcps, default=0)


def test_removes_later_occurrences_of_maximal_runs(spark):
    long_line = "a line that is long enough to count as a repeat all by itself"
    docs = [
        (1, f"Hi\n{long_line}\nBye"),
        (2, f"other\nHi\n{long_line}\nBye\nend"),
        (3, "Hi\nBye"),
        (4, f"{long_line}\nbetween\n{long_line}\r\n{long_line}"),
    ]
    result = delete_repeated_lines(documents(spark, docs))
    assert collect_sorted_rows(
        result, "doc_id", "clean_text", "removed_lines", "removed_runs"
    ) == [
        (1, docs[0][1], 0, []),
        (2, "other\nend", 3, [(1, 3)]),
        (3, "Hi\nBye", 0, []),
        (4, f"between\n{long_line}\r", 2, [(0, 1), (3, 1)]),
    ]


def test_removes_frequent_short_lines_but_keeps_blank_and_rare_lines(spark):
    # The footers and surrounding text are synthetic.
    footers = ["Subscribe to our weekly letter"] * 300 + ["Top"] * 18 + ["Bye"] * 17
    footers += ["", "  "] * 100
    docs = [
        (n, f"opening {n}\n{footer}\nclosing {n}") for n, footer in enumerate(footers)
    ]
    modified_ids = {*range(1, 300), *range(301, 318)}

    result = delete_repeated_lines(documents(spark, docs))
    assert collect_sorted_rows(result, "doc_id", "clean_text", "removed_runs") == [
        (
            (n, f"opening {n}\nclosing {n}", [(1, 1)])
            if n in modified_ids
            else (n, text, [])
        )
        for n, text in docs
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(1, 12), (3, 0)])
def test_random_corpora_match_brute_force(spark, as_if_large, min_lines, min_chars):
    rng = random.Random(min_lines)

    def generate_line() -> str:
        return rng.choice(["", "hot", "hot", "é😀", "a longer line", f"{rng.random()}"])

    docs = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for n in range(150)
    ]
    docs += [(1000 + n, docs[3][1]) for n in range(70)]
    df = documents(spark, rng.sample(docs, len(docs)))
    result = delete_repeated_lines(df, min_lines=min_lines, min_chars=min_chars)
    expected = brute_force_dedup(docs, min_lines, min_chars)
    assert (
        collect_sorted_rows(result, "doc_id", "clean_text", "removed_lines") == expected
    )


def test_handles_nulls_ties_duplicates_long_texts_and_clashing_columns(spark):
    shared_line = "s" * 200_000
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, shared_line),
        (3, shared_line),
        (4, f"{long_text}\n{shared_line}"),
        (None, shared_line),
    ]
    rows += [(5, f"{'t' * 60}\n{last_line}") for last_line in "xy"]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "clean_text", lit(0)
    )

    result = delete_repeated_lines(docs)
    assert collect_sorted_rows(
        result.where("doc_id IS DISTINCT FROM 5"), "doc_id", "clean_text"
    ) == [
        *rows[:4],
        (4, long_text),
        (None, ""),
    ]
    assert collect_sorted_rows(result.where("doc_id = 5"), "removed_lines") == [
        (0,),
        (1,),
    ]
    assert_clashing_columns_intact(result)


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            delete_repeated_lines(documents(spark, rows)), "doc_id", "clean_text"
        )
        == rows
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 1, 50
    )
    assert (
        collect_sorted_rows(jobs.line_dedup(spark, sample_dir).drop("removed_runs"))
        == expected
    )
    assert any(removed_lines > 1 for *_, removed_lines in expected)
