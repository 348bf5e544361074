"""Join strategies for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "spark.drawhouse.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
BLOOM_FILTER_LIMIT_SETTING = "spark.drawhouse.sieveBytes"
DEFAULT_BLOOM_FILTER_LIMIT = 512 * 2**20

_BYTES_PER_VALUE = 32
_MIN_SALTS = 64
_KEYS_PER_WORD = 2
_WORDS_PER_BLOCK = 4096


class Lookup:
    """A lookup table with one row per key, broadcast if its estimated size is within the limit.

    Larger tables fall back to ``salted_join``. Estimating the size evaluates the table an extra
    time, so it should be materialized or cheap to compute.
    """

    def __init__(self, table: DataFrame):
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self._table = table
        self.is_small = _estimate_size_bytes(table) <= int(limit)

    def join(
        self, df: DataFrame, key: Sequence[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup table on ``key``."""
        if self.is_small:
            return df.join(broadcast(self._table), list(key), how)
        return salted_join(df, self._table, key, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of any size, salting the join key by ``spread_by`` to mitigate skew.

    A lookup row is replicated only for the salts that occur with its key, so replicas never
    outnumber matches. The salt is a hash rather than a random number, so it is deterministic across
    task retries. ``how`` must be an inner join or any type of left join.
    """
    num_salts = max(_MIN_SALTS, shuffle_partitions(df))
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, num_words: int | None = None
) -> DataFrame:
    """Return the rows that may match ``keys``, using a Bloom filter to avoid shuffling ``df``.

    Each key sets three bits in one of ``num_words`` 64-bit words. By default the keys are counted
    and allocated four bytes each, for a false positive rate of 1 in 400. The broadcast is capped at
    ``spark.drawhouse.sieveBytes``. At the default cap, the rate is 1 in 20 with 500 million keys.
    There are no false negatives, however saturated the filter is.
    """
    return split_by_bloom_filter(df, keys, num_words)[0]


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, num_words: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches; see ``apply_bloom_filter``."""
    spark = df.sparkSession
    if num_words is None:
        max_bytes = int(
            spark.conf.get(BLOOM_FILTER_LIMIT_SETTING, str(DEFAULT_BLOOM_FILTER_LIMIT))
        )
        num_words = max(1, min(keys.count() // _KEYS_PER_WORD, max_bytes // 8))
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).cast(dtypes[name]) for name in keys.columns))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(_digest >> {shift} & 63))" for shift in (40, 46, 52)
    )

    def add_bit_positions(input_df: DataFrame) -> DataFrame:
        position_cols = {"_word": pmod("_digest", num_words), "_bits": expr(mask_sql)}
        return input_df.withColumn("_digest", key_hash).withColumns(position_cols)

    zero_words = spark.range(num_words).selectExpr("id AS _word", "0L AS _bits")
    bitset = add_bit_positions(keys).select(*zero_words.columns).union(zero_words)
    bitset = bitset.groupBy("_word").agg(bit_or("_bits").alias("_bits"))
    block_id = expr(f"_word div {_WORDS_PER_BLOCK}")
    sorted_words = sort_array(collect_list(struct("_word", "_bits")))["_bits"]
    blocks = bitset.groupBy(block_id.alias("_block")).agg(sorted_words.alias("_filled"))
    has_bits = expr(f"_filled[int(_word % {_WORDS_PER_BLOCK})] & _bits = _bits")

    # Avoid an inner join: Spark would push a later semi or anti join below it and shuffle all rows.
    def probe_filter(how: str) -> DataFrame:
        might_match = (block_id == col("_block")) & has_bits
        return (
            add_bit_positions(df)
            .join(broadcast(blocks), might_match, how)
            .select(*df.columns)
        )

    return probe_filter("left_semi"), probe_filter("left_anti")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of string and fixed-width data, erring on the high side."""
    row_size = lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_size += coalesce(octet_length(name), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0
