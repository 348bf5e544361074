"""Pack document pieces into training sequences using best-two-fit bin packing.

Best-two-fit (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991) fills a
bin greedily, then replaces its smallest piece with the two unpacked pieces that best fill the freed
space. Pieces of equal length are interchangeable, so it runs on the length histogram, which has one
counter per length regardless of corpus size. Spark then numbers the pieces of each length and
assigns them to slots. Packing is global, so no space is wasted at partition boundaries.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from drawhouse.llm.arrays import collect_in_order
from drawhouse.llm.columns import alias_input_columns, named, restore_input_columns
from drawhouse.operators.joins import Lookup
from drawhouse.operators.numbering import number_rows
from drawhouse.sources.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_place",
    "end_place",
    "first_bin",
    "bins",
    "first_offset",
)


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack ``histogram[length]`` pieces of each length from 1 to ``capacity``.

    Yields each packing pattern, as piece counts by length, with the number of bins that use it.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern = _fill_greedily(remaining, capacity)
        min_length = min(pattern)
        unpacked = remaining.copy()
        unpacked[list(pattern)] -= list(pattern.values())
        slack = capacity - sum(length * count for length, count in pattern.items())
        if pattern.total() > 1 and (
            pair := _find_best_fit_pair(unpacked, min_length, slack)
        ):
            pattern = pattern - Counter([min_length]) + Counter(pair)
        num_bins = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= [num_bins * count for count in pattern.values()]
        yield pattern, num_bins


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    key_columns: tuple[str, ...] = ("doc_id", "piece"),
    length_column: str = "length",
) -> DataFrame:
    """Return every row of ``pieces`` with its ``sequence_id`` and its ``offset`` in that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of
    equal length are assigned in order of a hash of their ``key_columns``, so the result is
    deterministic and adjacent input rows are spread across sequences.

    * Duplicate rows are packed separately. Null keys are treated like any other key.
    * A piece with a null or non-positive length takes no space and gets nulls. One that is longer
      than ``capacity`` raises a ``ValueError``: split documents with ``token_pieces`` first.
    * Empty input returns no rows. Other columns pass through unchanged, except that added columns
      overwrite existing ones with the same name.
    """
    df = alias_input_columns(
        pieces,
        length=named(length_column).cast("bigint"),
        lot=xxhash64(*map(named, key_columns)),
        row=monotonically_increasing_id(),
    )
    df = materialize(df)
    nonempty = df.where("length > 0").select("length", "lot", "row")
    histogram = dict(
        nonempty.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity} tokens"
        )

    slots = Lookup(
        pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    )
    joined = slots.join(
        number_rows(nonempty, nonempty.columns, "place"), ["length"], spread_by="place"
    )
    assignments = joined.where("place >= first_place AND place < end_place").selectExpr(
        "row",
        "first_bin + (place - first_place) % bins AS sequence_id",
        "first_offset + (place - first_place) div bins * length AS offset",
    )
    packed = df.join(assignments, "row", "left")
    return restore_input_columns(
        packed, pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``token_pieces`` into one row per sequence.

    Returns ``sequence_id, ids, lengths, doc_ids``. ``lengths`` gives a trainer the document
    boundaries.
    """
    sorted_pieces = collect_in_order(struct("ids", "length", "doc_id"), "offset").alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select("sequence_id", ids, "pieces.length", "pieces.doc_id").toDF(
        "sequence_id", "ids", "lengths", "doc_ids"
    )


def _fill_greedily(remaining: np.ndarray, capacity: int) -> Counter:
    """Fill one bin by repeatedly taking the longest remaining piece that fits."""
    lengths = np.flatnonzero(remaining).tolist()
    pattern = Counter()
    slack = capacity
    index = len(lengths)
    while index := bisect_right(lengths, slack, hi=index):
        index -= 1
        length = lengths[index]
        pattern[length] = min(int(remaining[length]), slack // length)
        slack -= pattern[length] * length
    return pattern


def _find_best_fit_pair(
    unpacked: np.ndarray, replaced_length: int, slack: int
) -> tuple[int, int] | None:
    """Find two unpacked lengths whose sum exceeds ``replaced_length`` the most, up to ``slack``."""
    for total in range(replaced_length + slack, replaced_length, -1):
        shorter = np.arange(1, total // 2 + 1)
        longer = total - shorter
        available = (unpacked[shorter] > (shorter == longer)) & (unpacked[longer] > 0)
        if available.any():
            return int(shorter[available][-1]), int(longer[available][-1])
    return None


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map index ranges ``[first_place, end_place)`` of length-sorted pieces to bins and offsets."""
    lengths = sorted(histogram)
    next_index = dict(
        zip(lengths, np.cumsum([0, *map(histogram.get, lengths)]).tolist())
    )
    slots, first_bin = [], 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_index = next_index[length]
            next_index[length] += count * num_bins
            slot = length, first_index, next_index[length], first_bin, num_bins, offset
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            offset += count * length
        first_bin += num_bins
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
