"""Line deduplication: remove runs of lines that already occur earlier in the corpus.

Each line is assigned an id, and a suffix array is built over the documents' id sequences. Its LCP
intervals give the longest run starting at each line that also occurs earlier. A unique line can't
be part of a repeat, so only the segments between unique lines are indexed.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from drawhouse.llm.arrays import collect_in_order
from drawhouse.llm.columns import (
    alias_input_columns,
    document_key,
    named,
    restore_input_columns,
    text_or_empty,
)
from drawhouse.llm.suffix_array import (
    longest_earlier_matches,
    assign_key_ids,
    suffix_array,
)
from drawhouse.llm.workers import prepare_workers
from drawhouse.operators.joins import salted_join
from drawhouse.operators.numbering import number_rows
from drawhouse.sources.scratch import Scratch, materialize

# A line's position holds its line number in this many low bits, and its document number above them.
_LINE_BITS = 26
_RUN = pa.struct({"first_line": pa.int64(), "n_lines": pa.int64()})
_CLEANED = pa.struct({"text": pa.string(), "runs": pa.list_(_RUN)})


def delete_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_chars: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all rows of ``docs``, adding ``clean_text``, ``removed_lines`` and ``removed_runs``.

    A run of lines is removed if an identical run starts earlier, in the same document or one with a
    smaller id, and it has at least ``min_lines`` lines and ``min_chars`` characters, excluding line
    feeds. A non-blank line's length is weighted by its number of duplicates in the corpus. Short
    boilerplate is therefore removed even between unique lines, while blank lines and incidental
    repeats such as "Thanks." are removed only as part of a longer run. The first occurrence of
    every line is kept. Lines are split on line feeds and compared by 128-bit hash, without
    normalization. ``removed_runs`` lists ``(first_line, n_lines)``, with zero-based line numbers.

    * Null and empty texts are returned unchanged. Long texts are not truncated.
    * Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
      text are treated as one document, and all get the same result.
    * Empty input returns no rows. Other columns pass through unchanged, except that added columns
      overwrite existing ones with the same name.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    prepare_workers(docs.sparkSession)
    key = document_key(id_column, text_column)
    with Scratch(docs.sparkSession) as scratch:
        hashed_docs = _hash_document_lines(
            docs, key, text_or_empty(text_column), scratch
        )
        lines = _repeated_lines(hashed_docs, scratch)
        suffixes = suffix_array(_repeated_line_sequences(lines, scratch), scratch)
        matches = longest_earlier_matches(suffixes, scratch).where(
            col("length") >= min_lines
        )
        repeats = _maximal_runs(matches).join(hashed_docs, "document")
        repeats = repeats.join(_frequent_lines(lines), "document", "left")
        repeats = materialize(repeats.select("key", "repeats", "frequent"))

    df = alias_input_columns(docs, key=key, text=named(text_column)).join(
        repeats, "key", "left"
    )
    cleaned = _remove_repeats(col("text"), col("repeats"), col("frequent"), min_chars)
    df = df.withColumn("cleaned", cleaned)
    runs = col("cleaned.runs")
    return restore_input_columns(
        df,
        docs,
        clean_text=coalesce("cleaned.text", "text"),
        removed_lines=aggregate(
            runs, lit(0).cast("bigint"), lambda acc, x: acc + x.n_lines
        ),
        removed_runs=runs,
    )


def _hash_document_lines(
    docs: DataFrame, key: Column, text: Column, scratch: Scratch
) -> DataFrame:
    """Return ``document, key, digests``: each document's number in the corpus and line hashes."""

    def hash_line(line: Column) -> Column:
        return struct(
            xxhash64(lit(1), line).alias("high"), xxhash64(lit(2), line).alias("low")
        )

    hashed_docs = docs.where(text != "").select(
        key, transform(split(text, "\n"), hash_line)
    )
    distinct_docs = hashed_docs.toDF("key", "digests").distinct()
    return number_rows(distinct_docs, ["key"], "document", scratch=scratch)


def _repeated_lines(hashed_docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the position (``at``), id (``name``) and ``document`` of each non-unique line."""
    lines = hashed_docs.select("document", posexplode("digests")).select(
        (shiftleft("document", _LINE_BITS) + col("pos")).alias("at"),
        "col.high",
        "col.low",
    )
    lines = assign_key_ids(
        lines, ["high", "low"], ["high", "low"], scratch, drop_unique=True
    )
    return lines.withColumn("document", shiftright("at", _LINE_BITS))


def _frequent_lines(lines: DataFrame) -> DataFrame:
    """Return ``document, frequent``: ``[line, duplicate count]`` for lines with 2+ duplicates."""
    counts = (
        lines.groupBy("name").agg((count("*") - 1).alias("later")).where("later > 1")
    )
    lines_with_counts = salted_join(lines, counts, ["name"], spread_by="at")
    entry = array(col("at") % 2**_LINE_BITS, "later")
    return lines_with_counts.groupBy("document").agg(
        collect_list(entry).alias("frequent")
    )


def _repeated_line_sequences(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``start, symbols``: the line ids of each contiguous segment of non-unique lines."""
    segment_id = col("at") - row_number().over(
        Window.partitionBy("document").orderBy("at")
    )
    segments = (
        lines.withColumn("stretch", segment_id)
        .groupBy("document", "stretch")
        .agg(
            F.min("at").alias("start"),
            collect_in_order(col("name"), "at").alias("symbols"),
        )
    )
    return scratch.keep(segments.select("start", "symbols"))


def _maximal_runs(matches: DataFrame) -> DataFrame:
    """Return ``document, repeats``: line ranges ``[first, end)`` of matches not inside another."""
    first_line = col("at") % 2**_LINE_BITS
    runs = matches.select(
        shiftright("at", _LINE_BITS).alias("document"),
        first_line.alias("first"),
        (first_line + col("length")).alias("end"),
    ).repartition("document")
    maximal_runs = runs.groupBy("document", "end").agg(F.min("first").alias("first"))
    return maximal_runs.groupBy("document").agg(
        collect_in_order(array("first", "end"), "first").alias("repeats")
    )


def _remove_repeats(
    text: Column, repeats: Column, dup_counts: Column, min_chars: int
) -> Column:
    """Return the cleaned text and removed runs. Only texts with repeats are sent to Python."""

    @arrow_udf(from_arrow_type(_CLEANED))
    def remove_repeats_udf(
        texts: pa.Array, runs: pa.Array, counts: pa.Array
    ) -> pa.Array:
        rows = zip(texts, runs.to_pylist(), counts.to_pylist())
        return pa.array(
            [_delete_runs(text.as_py(), *args, min_chars) for text, *args in rows],
            _CLEANED,
        )

    return remove_repeats_udf(when(repeats.isNotNull(), text), repeats, dup_counts)


def _delete_runs(
    text: str | None,
    repeats: list[list[int]] | None,
    dup_counts: list[list[int]] | None,
    min_chars: int,
) -> tuple:
    if text is None:
        return None, []
    lines = text.split("\n")
    char_counts = [len(line) for line in lines]
    for line_number, dup_count in dup_counts or []:
        if lines[line_number].strip():
            char_counts[line_number] *= dup_count
    cumulative_chars = [0, *accumulate(char_counts)]
    output_lines, removed_runs, cursor = [], [], 0
    for start, end in repeats:
        if cumulative_chars[end] - cumulative_chars[start] < min_chars:
            continue
        if removed_runs and start <= cursor:
            start = removed_runs.pop()[0]
        output_lines += lines[cursor:start]
        removed_runs.append((start, end - start))
        cursor = end
    return "\n".join(output_lines + lines[cursor:]), removed_runs
