"""Check a warehouse against its table constraints. Failures are returned as rows, not raised."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from drawhouse.functions.calendar import WEEKDAYS
from drawhouse.functions.parsing import matches
from drawhouse.functions.predicates import all_present
from drawhouse.model.warehouse import FACTS, TABLES, Warehouse
from drawhouse.operators.rows import union_by_name
from drawhouse.rules import DEFAULT_RULES, Rules

EXPECTED_WEBSITE_COUNT = 10


def run_acceptance_checks(
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    websites: int = EXPECTED_WEBSITE_COUNT,
) -> DataFrame:
    """Return one row per table and check, with the ``observed`` count and a ``passed`` flag.

    Every table must be non-empty, with unique keys and no missing required values. Customer emails
    must be well-formed, and some columns must have an expected cardinality.
    """
    cardinality_checks = {
        "products": ("types", "type", 2),
        "times": ("weekdays", "weekday", len(WEEKDAYS)),
        **dict.fromkeys(FACTS, ("websites", "website_id", websites)),
    }

    def check_table(name: str) -> DataFrame:
        table = warehouse.definition(name)
        df = warehouse.table(name)
        row_checks = [
            _build_check("rows", count("*"), passed=count("*") > 0),
            _check_equals("missing_values", count_if(~all_present(table.required)), 0),
        ]
        if name == "customers":
            is_malformed = ~matches(col("email"), rules.email_pattern)
            row_checks.append(_check_equals("bad_emails", count_if(is_malformed), 0))
        if name in cardinality_checks:
            check_name, column, expected = cardinality_checks[name]
            row_checks.append(
                _check_equals(check_name, count_distinct(column), expected)
            )
        uniqueness_check = _check_equals("repeated_keys", count_if(col("count") > 1), 0)
        results = [
            df.agg(array(*row_checks).alias("checks")),
            df.groupBy(table.primary_key)
            .count()
            .agg(array(uniqueness_check).alias("checks")),
        ]
        return union_by_name(results).select(
            lit(name).alias("table_name"), inline("checks")
        )

    return union_by_name(check_table(name) for name in TABLES)


def count_orphans(warehouse: Warehouse) -> DataFrame:
    """Count the fact rows and distinct values with no dimension match, per declared foreign key."""

    def check_foreign_key(fact: str, column: str, dimension: str) -> DataFrame:
        primary_key = col(warehouse.definition(dimension).primary_key)
        dimension_keys = warehouse.table(dimension).select(
            primary_key.alias(column), lit(True).alias("found")
        )
        fact_keys = warehouse.table(fact).select(column, lit(1).alias("uses"))
        key_counts = union_by_name([fact_keys, dimension_keys]).groupBy(column)
        key_counts = key_counts.agg(
            count("uses").alias("uses"), count("found").alias("found")
        )
        is_orphan = col("found") == 0
        return key_counts.agg(
            lit(fact).alias("fact_table"),
            lit(column).alias("column_name"),
            coalesce(F.sum("uses"), lit(0)).alias("fact_rows"),
            coalesce(F.sum(when(is_orphan, col("uses"))), lit(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )

    return union_by_name(
        check_foreign_key(fact, column, dimension)
        for fact in FACTS
        for column, dimension in warehouse.definition(fact).refers_to.items()
    )


def _build_check(name: str, observed: Column, passed: Column) -> Column:
    check_name = lit(name).alias("check_name")
    return struct(check_name, observed.alias("observed"), passed.alias("passed"))


def _check_equals(name: str, observed: Column, expected: int) -> Column:
    return _build_check(name, observed, passed=observed == expected)
