"""Compare two stored warehouses by natural key, since their surrogate ids may differ."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from drawhouse.functions.predicates import failure_reasons
from drawhouse.model.facts import BOOKING_KEY, EVENT_KEY
from drawhouse.model.warehouse import FACTS, TABLES, Warehouse
from drawhouse.operators.joins import apply_bloom_filter
from drawhouse.operators.rows import union_by_name
from drawhouse.session import map_concurrently
from drawhouse.sources.scratch import materialize

KEY_COLUMNS = ("customernumber", "ticket_id", "website", "product", "timestamp")

# Each dimension's natural key, which is stable across loads, and its column name in the facts.
_NATURAL_KEYS = {
    "customers": ("id", "customernumber"),
    "websites": ("name", "website"),
    "tickets": ("id", "ticket_id"),
    "products": ("name", "product"),
    "times": ("timestamp", "timestamp"),
}
_ROWS_PER_BUCKET = 64


def diff_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return every row ``inserted``, ``updated`` or ``deleted`` between ``old`` and ``new``.

    Rows are matched on the ``KEY_COLUMNS`` that their table has; the others are null. Website and
    product ids are compared by name. ``changed_columns`` lists the columns that an update changed.
    """
    changes = union_by_name(
        map_concurrently(new.spark, lambda name: _diff_table(name, old, new), TABLES)
    )
    return changes.select("table_name", *KEY_COLUMNS, "change", "changed_columns")


def prune_matching_buckets(
    old_df: DataFrame, new_df: DataFrame, key: list[str], day_col: str
) -> list[DataFrame]:
    """Drop most unchanged rows from two versions of a table, each unique on ``key``.

    Each day's rows are hashed by key into small buckets. Stored rows are clustered by day, so
    little more than one 128-bit checksum per bucket is shuffled. A bucket is dropped from both
    versions or neither, and only if its checksums match. Each version is scanned three times.
    """
    combined_df = union_by_name(
        [old_df.withColumn("_sign", lit(-1)), new_df.withColumn("_sign", lit(1))]
    )
    row_count, day_count = combined_df.agg(
        count("*"), approx_count_distinct(day_col)
    ).first()
    buckets_per_day = 1 + row_count // (2 * max(day_count, 1) * _ROWS_PER_BUCKET)
    bucket = (
        col(day_col).cast("bigint") * buckets_per_day
        + pmod(xxhash64(*key), buckets_per_day)
    ).alias("_bin")

    # Spark's hash skips nulls, so hash null flags too. Sum 32-bit halves to avoid overflow.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in old_df.columns)
    hashes = {
        f"_hash{seed}": expr(f"xxhash64({seed}, {hash_inputs})") for seed in range(2)
    }
    terms = [
        "1",
        *(f"{name} {half}" for name in hashes for half in (">> 32", "& 4294967295")),
    ]
    checksum_differs = expr(
        " OR ".join(f"sum(_sign * ({term})) <> 0" for term in terms)
    )
    buckets = (
        combined_df.withColumns(hashes)
        .groupBy(bucket)
        .agg(checksum_differs.alias("_differs"))
    )
    changed_buckets = materialize(buckets.where("_differs").select("_bin"))
    return [
        apply_bloom_filter(df.select("*", bucket), changed_buckets).drop("_bin")
        for df in (old_df, new_df)
    ]


def _diff_table(table_name: str, old: Warehouse, new: Warehouse) -> DataFrame:
    (old_df, key_cols), (new_df, _) = _normalize_for_diff(
        old, table_name
    ), _normalize_for_diff(new, table_name)
    value_cols = [
        column for column in old_df.columns if column not in (*key_cols, "_day")
    ]
    if TABLES[table_name].dated_by:
        old_df, new_df = prune_matching_buckets(old_df, new_df, key_cols, "_day")

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *key_cols, struct(lit(True).alias("exists"), *value_cols).alias(alias)
        )

    changed_columns = failure_reasons(
        {
            name: ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
            for name in value_cols
        }
    )
    change_type = when(isnull("old"), "inserted").when(isnull("new"), "deleted")
    return (
        pack_values(old_df, "old")
        .join(pack_values(new_df, "new"), key_cols, "full")
        .where("old IS DISTINCT FROM new")
        .select(
            lit(table_name).alias("table_name"),
            *key_cols,
            change_type.otherwise("updated").alias("change"),
            when(change_type.isNull(), changed_columns).alias("changed_columns"),
        )
    )


def _normalize_for_diff(
    warehouse: Warehouse, table_name: str
) -> tuple[DataFrame, list[str]]:
    """Return a table's rows without surrogate ids, and its natural key columns.

    The rows keep the table's column order and include a ``_day`` column.
    """
    table = warehouse.definition(table_name)
    day = table.period().alias("_day")
    if table_name not in FACTS:
        dimension_key, fact_key = _NATURAL_KEYS[table_name]
        df = warehouse.read(table_name).select(*table.columns, day)
        return df.withColumnRenamed(dimension_key, fact_key).drop("id"), [fact_key]
    df = warehouse.named_fact(table_name)
    if table_name != "bookings":
        return df.select(*EVENT_KEY, day), list(EVENT_KEY)
    value_cols = (col("product").alias("product_id"), "currency", "amount")
    return df.select(*BOOKING_KEY, *value_cols, day), list(BOOKING_KEY)
