"""String similarity join that finds all pairs within edit distance 2 without a cross join.

Texts are joined on signatures that any matching pair is guaranteed to share, and edit distance is
computed only for those candidates. Signatures are scoped to a ``_group`` and derived from
``_rest``, the part of a text that distinguishes it from the others in that group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bool_or,
    col,
    concat,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    substr,
    xxhash64,
    zip_with,
)

from drawhouse.functions.predicates import all_present
from drawhouse.operators.joins import salted_join, shuffle_partitions
from drawhouse.operators.rows import union_by_name
from drawhouse.sources.scratch import materialize

MAX_EDITS = 2

_LARGE_BLOCK_THRESHOLD = 256
_SHORT_TEXT_LENGTH = 48


def find_similar_pairs(
    texts: DataFrame,
    blocking_key: Sequence[str],
    large_block_threshold: int = _LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return each block's pairs of ``text`` values within two edits, with ``text_a < text_b``."""
    first = least("text_a", "text_b")
    second = greatest("text_a", "text_b")
    return (
        generate_candidate_pairs(texts, blocking_key, large_block_threshold)
        .select(*blocking_key, first.alias("text_a"), second.alias("text_b"))
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .where("distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(
    texts: DataFrame,
    blocking_key: Sequence[str],
    large_block_threshold: int = _LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return a superset of each block's similar pairs ``text_a, text_b``, possibly with duplicates.

    A segment (one third of a text) is a cheap signature, but is not selective enough in groups of
    more than ``large_block_threshold`` texts. Those groups use variants with up to two characters
    deleted, which only similar texts share. The variant count is quadratic in text length, so long
    texts are first regrouped and shortened until they are short or their group is small.
    """
    is_large_group = col("_size") > large_block_threshold
    length = F.length("_rest")
    texts = (
        texts.select(*blocking_key, "text").where(all_present(blocking_key)).distinct()
    )
    levels = [
        _drop_singleton_groups(
            texts.withColumns({"_group": xxhash64(*blocking_key), "_rest": col("text")})
        )
    ]
    while not (
        long_texts := levels[-1].where(is_large_group & (length > _SHORT_TEXT_LENGTH))
    ).isEmpty():
        levels.append(
            _drop_singleton_groups(_regroup_by_segment(long_texts, blocking_key))
        )

    short_texts = union_by_name(levels).where(
        is_large_group & (length <= _SHORT_TEXT_LENGTH + MAX_EDITS)
    )
    small_groups = union_by_name(levels).where(~is_large_group)
    # Each text explodes into hundreds of rows, so even a small input needs full parallelism.
    variants = _deletion_variants(
        short_texts.repartition(shuffle_partitions(texts), "text")
    )
    candidates = _join_on_signature(variants, variants, blocking_key).where(
        "text_a < text_b"
    )
    return candidates.union(
        _join_on_signature(
            _split_into_segments(small_groups),
            _generate_probe_segments(small_groups),
            blocking_key,
        ).where("text_a <> text_b")
    )


def _drop_singleton_groups(df: DataFrame) -> DataFrame:
    """Drop single-row groups, add the group size as ``_size`` and materialize the result."""
    group_sizes = df.groupBy("_group").agg(count("*").alias("_size")).where("_size > 1")
    return materialize(salted_join(df, group_sizes, ["_group"], spread_by="text"))


def _regroup_by_segment(df: DataFrame, blocking_key: Sequence[str]) -> DataFrame:
    """Regroup texts by shared segment, removing it and any adjacent text common to the group.

    Removing a substring that two texts have in common preserves their edit distance.
    """
    probes = _generate_probe_segments(df).withColumns(
        {
            "_backwards": reverse(F.left("_rest", "_start")),
            "_onwards": substr("_rest", col("_end") + 1),
        }
    )
    is_own_segment = (col("_length") == F.length("_rest")) & (col("_shift") == 0)
    segment_stats = probes.groupBy("_signature").agg(
        _common_prefix_length("_backwards").alias("_before"),
        _common_prefix_length("_onwards").alias("_after"),
        (bool_or(is_own_segment) & (count("*") > 1)).alias("_has_pairs"),
    )
    remainder = concat(
        reverse(substr("_backwards", col("_before") + 1)),
        substr("_onwards", col("_after") + 1),
    )
    members = salted_join(
        probes, segment_stats.where("_has_pairs"), ["_signature"], spread_by="text"
    )
    group_id = col("_signature").alias("_group")
    return members.select(
        *blocking_key, "text", group_id, remainder.alias("_rest")
    ).distinct()


def _common_prefix_length(text_col: str) -> Column:
    """Compute a group's longest common prefix length by comparing its min and max strings."""
    char_matches = zip_with(
        split(F.min(text_col), ""), split(F.max(text_col), ""), equal_null
    )
    return array_position(array_append(char_matches, False), False) - 1


def _join_on_signature(
    left: DataFrame, right: DataFrame, blocking_key: Sequence[str]
) -> DataFrame:
    left = left.select("_signature", *blocking_key, col("text").alias("text_a"))
    right = right.select("_signature", *blocking_key, col("text").alias("text_b"))
    # Force a sort-merge join: Spark underestimates the exploded rows and would broadcast them.
    return left.join(right.hint("merge"), ["_signature", *blocking_key]).drop(
        "_signature"
    )


def _with_signature(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.withColumn("_signature", xxhash64("_group", *columns))


def _deletion_variants(texts: DataFrame) -> DataFrame:
    """Generate a signature for every deletion of up to two characters; position 0 is a no-op."""

    def delete_char(text_col: str, pos_col: str) -> Column:
        return concat(
            F.left(text_col, col(pos_col) - 1), substr(text_col, col(pos_col) + 1)
        )

    variants = (
        texts.withColumn("_later", explode(sequence(lit(0), F.length("_rest"))))
        .withColumn("_shorter", delete_char("_rest", "_later"))
        .withColumn("_earlier", explode(expr("sequence(0, greatest(_later - 1, 0))")))
    )
    return _with_signature(variants, delete_char("_shorter", "_earlier"))


def _third(df: DataFrame, shift: Column) -> DataFrame:
    """Generate signatures at the three segment positions for ``_length``, offset by ``shift``."""
    df = df.withColumn("_third", explode(lit([0, 1, 2])))
    start, end = (
        expr(f"int((_third + {bound}) * _length div 3)") + shift for bound in (0, 1)
    )
    df = df.where(F.abs(shift) <= col("_third")).withColumns(
        {"_start": start, "_end": end}
    )
    return _with_signature(
        df, "_length", "_third", substr("_rest", start + 1, end - start)
    )


def _split_into_segments(texts: DataFrame) -> DataFrame:
    return _third(texts.withColumn("_length", F.length("_rest")), shift=lit(0))


def _generate_probe_segments(texts: DataFrame) -> DataFrame:
    """Generate the substrings that could match a segment of a text zero to two characters shorter.

    After two edits, some segment is intact and preceded by no more edits than segments
    (Li et al., "Pass-Join", 2011), which bounds how far that segment can have shifted.
    """
    lengths = sequence(F.length("_rest") - MAX_EDITS, F.length("_rest"))
    shifts = sequence(lit(-MAX_EDITS), lit(MAX_EDITS))
    probes = texts.withColumn("_length", explode(lengths)).withColumn(
        "_shift", explode(shifts)
    )
    return _third(probes, shift=col("_shift"))
