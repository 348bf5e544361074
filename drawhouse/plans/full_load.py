"""Full warehouse loads, with support for resuming an interrupted load."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import TABLES, Warehouse
from drawhouse.plans.deliveries import (
    get_verified_feeds,
    fingerprint_deliveries,
    get_loaded_deliveries,
)
from drawhouse.plans.tables import load_tables, stage_feeds_for_load
from drawhouse.quality.rejects import quarantine_rejected_rows
from drawhouse.rules import DEFAULT_RULES, Rules
from drawhouse.session import run_concurrently
from drawhouse.sources.delimited import read_feed_files
from drawhouse.sources.feeds import Feeds, read_feeds
from drawhouse.sources.scratch import Scratch

AuditCallback = Callable[[str, DataFrame], None]


def load_warehouse(
    warehouse: Warehouse,
    raw: Feeds,
    rules: Rules = DEFAULT_RULES,
    audit: AuditCallback | None = None,
    quarantine: bool = False,
) -> None:
    """Rebuild all warehouse tables from the given feeds.

    Readers see the previous tables until all eight new ones are complete. ``audit`` is called with
    each table's name and written rows before it is marked complete, and can raise to abort the
    load. Audited tables are built sequentially to avoid wasted work if an audit fails.
    With ``quarantine``, rejected rows are added to the warehouse's quarantine. Rows previously
    released from quarantine are always loaded with their corrections.
    """
    warehouse.refresh()
    warehouse.reset()
    with Scratch(warehouse.spark, "staged") as scratch:
        fingerprints, staged = run_concurrently(
            warehouse.spark,
            lambda: fingerprint_deliveries(raw),
            lambda: stage_feeds_for_load(warehouse, raw, rules, scratch),
        )
        deliveries = {day: [fingerprint] for day, fingerprint in fingerprints.items()}
        warehouse.notes.update(deliveries=deliveries, finished={}, attempt=0)
        if quarantine:
            quarantine_rejected_rows(warehouse, raw, rules)
        _run_load_attempt(warehouse, staged, audit)


def load_warehouse_from_files(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    rules: Rules = DEFAULT_RULES,
    load_date: date | None = None,
) -> Warehouse:
    """Rebuild a warehouse from the delimited files in ``input_dir`` and its subdirectories.

    ``load_date`` defaults to the current UTC date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = read_feed_files(spark, input_dir, load_date or datetime.now(UTC).date())
    load_warehouse(warehouse, raw, rules)
    return warehouse


def load_temporary_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the feed tables in ``data_dir`` into a warehouse scoped to the Spark application."""
    warehouse = Warehouse.temporary(spark)
    load_warehouse(warehouse, read_feeds(spark, data_dir))
    return warehouse


def resume_load(
    warehouse: Warehouse,
    raw: Feeds,
    rules: Rules = DEFAULT_RULES,
    audit: AuditCallback | None = None,
) -> None:
    """Resume an interrupted load, keeping completed tables and rebuilding the rest.

    Days delivered since the load began are deferred to the next run, so all tables share the same
    input. Raises ``ChangedInputError`` if the rows for the original days have changed.
    """
    _open_interrupted_load(warehouse)
    if pending := _get_pending_tables(warehouse):
        raw = get_verified_feeds(warehouse, raw)
        with Scratch(warehouse.spark, "staged") as scratch:
            _run_load_attempt(
                warehouse,
                stage_feeds_for_load(warehouse, raw, rules, scratch, pending),
                audit,
            )


def resume_load_from_files(
    warehouse: Warehouse, input_dir: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Resume an interrupted load from the files in ``input_dir``, using the original load date."""
    _open_interrupted_load(warehouse)
    load_date = max(
        get_loaded_deliveries(warehouse), default=datetime.now(UTC).date().isoformat()
    )
    raw = read_feed_files(warehouse.spark, input_dir, date.fromisoformat(load_date))
    resume_load(warehouse, raw, rules)


def get_completed_table_attempts(warehouse: Warehouse) -> dict[str, int]:
    """Map each completed table in the latest full load to the attempt that wrote it."""
    return dict(warehouse.notes.get("finished", {}))


def _open_interrupted_load(warehouse: Warehouse) -> None:
    warehouse.refresh(drafts=True)
    if "finished" not in warehouse.notes:
        raise ValueError(f"no load has been started in {warehouse.root}")


def _get_pending_tables(warehouse: Warehouse) -> list[str]:
    return [name for name in TABLES if name not in warehouse.notes["finished"]]


def _run_load_attempt(
    warehouse: Warehouse, staged: Staged, audit: AuditCallback | None
) -> None:
    warehouse.keep_to(staged.rules)
    completed = warehouse.notes["finished"]
    pending = _get_pending_tables(warehouse)
    for table_name in pending:
        warehouse.drop(table_name)
        warehouse.create(TABLES[table_name])
    warehouse.notes["attempt"] += 1
    warehouse.publish(draft=True)

    def finalize_table(table_name: str) -> None:
        if audit:
            audit(table_name, warehouse.table(table_name))
        completed[table_name] = warehouse.notes["attempt"]
        warehouse.publish(draft=len(completed) < len(TABLES))

    load_tables(
        warehouse, staged, pending, on_written=finalize_table, in_turn=audit is not None
    )
