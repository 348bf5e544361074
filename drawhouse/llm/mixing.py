"""Mix sources to target weights by upsampling and downsampling their documents.

``source_sizes`` totals each source, the caller adds a ``weight``, ``repetition_rates`` converts the
weights to sampling rates, and ``mix_sources`` emits the copies. Sources are never collected to the
driver, so they can be high-cardinality, such as web hosts. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from drawhouse.llm.columns import alias_input_columns, named, restore_input_columns
from drawhouse.operators.joins import Lookup
from drawhouse.sources.scratch import materialize

_RANDOM_BITS = 53


def source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Return ``source, source_size``: the sum of ``size``, such as a token count, per source.

    Null is treated as its own source, and a null size counts as 0.
    """
    sizes = docs.select(
        named(source_column).alias("source"), size.cast("bigint").alias("size")
    )
    return sizes.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )


def repetition_rates(
    sources: DataFrame, total: float | None = None, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size and ``rate`` to rows of ``source, source_size, weight``.

    ``total``, by default the sum of the source sizes, is allocated in proportion to the weights.
    Each target is capped at ``max_rate`` times its source's size, and the excess is redistributed
    by weight until none exceeds its cap. If all sources are capped, the mix is smaller than
    ``total``. A source with no size, or a null, NaN or non-positive weight, has target and rate 0.
    """
    if not 0 < max_rate < math.inf:
        raise ValueError("max_rate must be positive and finite")
    size = col("source_size")
    weight = col("weight")
    clamped_weight = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    sources = materialize(
        sources.select("source", "source_size", clamped_weight.alias("weight"))
    )
    if total is None:
        total = sources.agg(F.sum(size)).first()[0] or 0

    is_eligible = (size > 0) & (weight > 0)
    share = _share_per_weight(sources.where(is_eligible), total, max_rate) * weight
    return sources.withColumns(
        {
            "target": when(is_eligible, least(share, size * float(max_rate))).otherwise(
                0.0
            ),
            "rate": when(is_eligible, least(share / size, lit(max_rate))).otherwise(
                0.0
            ),
        }
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    copy_column: str | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Emit each document ``floor(rate)`` times, plus once with probability ``rate - floor(rate)``.

    ``rates`` has one row of ``source, rate`` per source. The extra copy is sampled using a hash of
    ``seed``, source and id, so it is deterministic across reruns and task retries. The result has
    the columns of ``docs``, plus a zero-based copy index in ``copy_column`` if that is given.

    * Sources that are missing from ``rates`` or have a null rate are dropped.
    * Every row counts as a document, including duplicates. Rows with the same source and id,
      including nulls, get the same random draw.
    * Texts are never inspected, so null, empty and long ones pass through unchanged.
    * Empty input returns no rows. Only the column named by ``copy_column`` is overwritten.
    """
    digest = xxhash64(lit(seed), named(source_column), named(id_column))
    random_draw = shiftrightunsigned(digest, 64 - _RANDOM_BITS) / 2**_RANDOM_BITS
    df = alias_input_columns(
        docs, source=_source_key(named(source_column)), draw=random_draw
    )
    rate_lookup = Lookup(
        rates.select(_source_key(col("source")).alias("source"), "rate")
    )
    df = rate_lookup.join(df, ["source"], spread_by="draw")

    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("bigint")
    df = df.withColumn("copy", explode(when(copies > 0, sequence(lit(0), copies - 1))))
    return restore_input_columns(
        df, docs, **({copy_column: col("copy")} if copy_column else {})
    )


def _source_key(source: Column) -> Column:
    """Encode a source as a non-null string join key, so that the null source also gets its rate."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _share_per_weight(sources: DataFrame, total: float, max_rate: float) -> float:
    """Return the size allocated per unit of weight after redistributing capped sources' excess."""
    size_cap = col("source_size") * float(max_rate)
    weight = col("weight")
    share, prev_count = 0.0, None
    while True:
        is_capped = size_cap <= share * weight
        capped_count, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, size_cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if uncapped_weight is None:
            return math.inf
        if capped_count == prev_count:
            return share
        share = max(share, (total - (capped_size or 0)) / uncapped_weight)
        prev_count = capped_count
