"""Near-duplicate detection using SimHash and pigeonhole blocking.

When split into ``b`` blocks, two fingerprints that differ in at most ``k`` bits match in at least
``b - k`` blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints are
bucketed by every combination of that many blocks, and candidate pairs are verified by Hamming distance.

Near-duplicates cause bucket skew. Very large buckets are split recursively using the same principle,
on the bits that vary within them. Other skewed buckets are split into slices and compared pairwise.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat, tee
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from drawhouse.llm.columns import (
    alias_input_columns,
    document_key,
    restore_input_columns,
    text_or_empty,
)
from drawhouse.llm.links import EDGE_SCHEMA, UnionFind, component_stars
from drawhouse.llm.words import word_blocks
from drawhouse.llm.workers import prepare_workers, rebatch_by_key
from drawhouse.operators.joins import Lookup, salted_join
from drawhouse.operators.rows import union_by_name
from drawhouse.sources.scratch import Scratch, materialize

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_STEP = 2**16 - 1
_COMPARISONS_PER_SHUFFLED_ROW = 200
_MAX_SLICES = 16


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute the unsigned SimHash fingerprint of UTF-8 text, lowercasing ASCII letters first.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words returns 0.
    """
    words = chain.from_iterable(word_blocks(text.lower()))
    first_shingle = list(islice(words, shingle_words))
    word_iters = tee(chain(first_shingle, words), len(first_shingle))
    shingles = zip(
        *(
            islice(word_iter, offset, None)
            for offset, word_iter in enumerate(word_iters)
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))

    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_rows: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, fingerprint, component_id`` for every row.

    Two documents share an edge if their fingerprints (returned as 16 hex digits) differ in at most
    ``max_distance`` bits. ``component_id`` is the smallest id in the connected component. No such
    pair is missed. At most about ``2 * slice_rows`` fingerprints are verified together; this setting
    affects the execution plan but not the result.

    * Null texts and texts with no words have fingerprint 0 and are matched like any other. Long
      texts are not truncated.
    * Duplicate rows and duplicate ids each produce an output row. Rows with a null id are clustered
      too, but ``component_id`` is null only if the component has no non-null id.
    * Empty input returns no rows. Other columns are ignored.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, slice_rows, id_column, text_column
    )
    return salted_join(
        members, _min_key_per_component(members), ["root"], spread_by="key"
    ).select(
        col("key.id").alias("doc_id"),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_rows: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` component.

    Exactly one row is kept per component, even with duplicate rows or ids. Columns are unchanged.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, slice_rows, id_column, text_column
    )
    # Cast to the exact type of the materialized keys so the join can reuse the window's shuffle.
    key = document_key(id_column, text_column).cast(members.schema["key"].dataType)
    keyed_docs = alias_input_columns(docs, key=key)
    # Spark also applies this window limit before the shuffle, so duplicate rows can't skew a task.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed_docs.withColumn("copy", row_number).where("copy = 1")
    return restore_input_columns(
        deduplicated.join(
            _min_key_per_component(members).selectExpr("first AS key"), "key"
        ),
        docs,
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    More blocks mean more masks, but also longer keys and therefore fewer random collisions. The
    number of blocks is chosen to minimize the estimated cost for ``num_fingerprints``.
    """

    def estimate_cost(num_blocks: int) -> float:
        expected_collisions = num_fingerprints / 2 ** (
            BITS * (num_blocks - max_distance) / num_blocks
        )
        return comb(num_blocks, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + expected_collisions / 2
        )

    num_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int, scratch: Scratch
) -> DataFrame:
    """Return edges that connect all pairs within ``max_distance``, directly or transitively.

    ``fingerprints`` must be distinct and materialized.
    """
    masks = [
        lit(_to_signed(mask))
        for mask in block_masks(fingerprints.count(), max_distance)
    ]
    entries = _assign_buckets(fingerprints.withColumn("bucket", lit(0)), array(*masks))
    tiles = []
    while True:
        skewed_buckets = scratch.keep(
            _find_skewed_buckets(entries, max_distance, slice_rows)
        )
        entries = Lookup(skewed_buckets).join(
            entries, ["bucket"], "fingerprint", "left"
        )
        tiles.append(_assign_tiles(entries.where("varying IS NULL")))
        if skewed_buckets.where("varying IS NOT NULL").isEmpty():
            break
        split_masks = _round_robin_masks(col("varying"), max_distance + 1)
        entries = scratch.keep(
            _assign_buckets(entries.where("varying IS NOT NULL"), split_masks)
        )

    verify = partial(_verify_tiles, max_distance=max_distance)
    return (
        union_by_name(tiles)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify, EDGE_SCHEMA)
    )


def _assign_buckets(entries: DataFrame, masks: Column) -> DataFrame:
    """Explode each entry into one row per mask and assign a sub-bucket by its masked bits."""
    masked = col("fingerprint").bitwiseAND(col("mask"))
    entries = entries.select("bucket", "fingerprint", explode(masks).alias("mask"))
    return entries.select(
        xxhash64("bucket", "mask", masked).alias("bucket"), "fingerprint"
    )


def _find_skewed_buckets(
    entries: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Find buckets with multiple ``slices``, adding ``varying`` bits for those to split recursively."""
    num_slices = ceil(count("*") / slice_rows)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    needs_split = (num_slices > _MAX_SLICES) & (bit_count(varying_bits) > max_distance)
    aggregations = [
        num_slices.alias("slices"),
        when(needs_split, varying_bits).alias("varying"),
    ]
    return entries.groupBy("bucket").agg(*aggregations).where("slices > 1")


def _round_robin_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""

    def assign_bit(masks: Column, position: Column) -> Column:
        bit = bits.bitwiseAND(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
        rotated = array(
            *(masks[i] for i in range(1, num_masks)), masks[0].bitwiseOR(bit)
        )
        return when(bit == 0, masks).otherwise(rotated)

    initial_masks = array_repeat(lit(0).cast("bigint"), num_masks)
    return aggregate(sequence(lit(0), lit(BITS - 1)), initial_masks, assign_bit)


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry to one tile per slice, so every pair in a bucket shares a tile."""
    num_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    entries = entries.withColumn("other", explode(sequence(lit(0), num_slices - 1)))
    tile = xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other"))
    return entries.select(tile.alias("tile"), "fingerprint")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    slice_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the ``root`` of its connected component."""
    if shingle_words < 1 or slice_rows < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingles and slices need a size, and the distance must be below {BITS}"
        )
    prepare_workers(docs.sparkSession)
    key = document_key(id_column, text_column).alias("key")
    fingerprint = _fingerprint(text_or_empty(text_column), shingle_words).alias(
        "fingerprint"
    )
    with Scratch(docs.sparkSession) as scratch:
        hashed_docs = scratch.keep(docs.select(key, fingerprint))
        fingerprints = scratch.keep(hashed_docs.select("fingerprint").distinct())
        parents = component_stars(
            find_near_duplicate_edges(fingerprints, max_distance, slice_rows, scratch),
            scratch,
        )
        parents = parents.withColumnRenamed("node", "fingerprint")
        hashed_docs = salted_join(
            hashed_docs, parents, ["fingerprint"], spread_by="key", how="left"
        )
        root = coalesce("parent", "fingerprint").alias("root")
        return materialize(hashed_docs.select("key", "fingerprint", root))


def _min_key_per_component(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("key").alias("first"))


def _fingerprint(text: Column, shingle_words: int) -> Column:
    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_to_signed(simhash(text.as_py(), shingle_words)) for text in texts],
            pa.int64(),
        )

    return fingerprint_udf(text.cast("binary"))


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints within each tile and yield a spanning forest of the matching pairs."""
    for tiles, fingerprints in rebatch_by_key(batches):
        forest = UnionFind(fingerprints)
        bits = fingerprints.view(np.uint64)
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        indices, offset = np.arange(len(tiles)), 1
        while len(indices := indices[indices + offset < tile_ends[indices]]):
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
            ]
            forest.link(matches, matches + offset)
            offset += 1
        yield forest.stars()


def _to_signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(BITS // 8), signed=True)
