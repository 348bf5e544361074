"""Copy-on-write Parquet tables with atomic publishing.

Overwriting Parquet in place can't be rolled back if a job fails midway, and can't read from the
table being replaced. Every write therefore goes to a new folder, and a small versioned JSON
manifest lists the folders that make up each table::

    <root>/<table>/<write>/period=<yyyymm or yyyymmdd>/part-*.parquet
    <root>/_published/<version>.json

Small tables are partitioned by month to limit the number of files. Large tables are partitioned by
day, so that updating a row rewrites only that day's partition.

Readers use the latest manifest, so they see all of a job's changes or none. This module never
deletes files; ``unused_folders`` lists what a retention job may remove. Concurrent writers are not
supported.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from drawhouse.functions.calendar import (
    MIN_PARTITION_DATE,
    date_key,
    month_key,
    utc_date,
)
from drawhouse.operators.partitioning import get_input_sizes
from drawhouse.sources.folders import Folder
from drawhouse.sources.scratch import COMPACT_PARQUET

LARGE_TABLE_SETTING = "spark.drawhouse.largeTableBytes"
DEFAULT_LARGE_TABLE = 2**30

_PERIOD = "period"

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a requested table doesn't exist."""


class RequiredColumnError(ValueError):
    """Raised on a NOT NULL violation. ``nulls`` maps each violating column to its null count."""

    def __init__(self, table: str, nulls: Mapping[str, int]):
        violations = ", ".join(
            f"{column} ({count} rows)" for column, count in nulls.items()
        )
        super().__init__(
            f"nothing was written to {table}: it can't take nulls in {violations}"
        )
        self.table, self.nulls = table, dict(nulls)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        columns: Ordered mapping of column name to SQL type.
        key: Merge key columns that identify a row.
        dated_by: Date or epoch column used to partition the table by month or day.
        serial: Surrogate key column; new rows are assigned a unique id on write.
        required: Columns that data quality checks expect to be non-null.
        not_null: Columns enforced as NOT NULL; a single null rejects the whole write.
        refers_to: Mapping of foreign key column to referenced table.
        bookkeeping: Internal metadata columns needed only by later merges.
        compact: Whether to write files with the ``COMPACT_PARQUET`` options.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    dated_by: str | None = None
    serial: str | None = None
    required: Sequence[str] = ()
    not_null: Sequence[str] = ()
    refers_to: Mapping[str, str] = field(default_factory=dict)
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    compact: bool = False

    @property
    def primary_key(self) -> str:
        """The first column, which foreign keys in other tables reference."""
        return next(iter(self.columns))

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.bookkeeping}

    def period(self, by_day: bool = True) -> Column:
        """Return a row's partition value as ``yyyymmdd`` or ``yyyymm``, or 0 if it has no date."""
        if self.dated_by is None:
            return lit(0)
        is_date = self.stored_columns[self.dated_by] == "date"
        day = col(self.dated_by) if is_date else utc_date(self.dated_by)
        day = when(day < MIN_PARTITION_DATE, MIN_PARTITION_DATE).otherwise(day)
        return coalesce(date_key(day) if by_day else month_key(day), lit(0))

    def gather(self, df: DataFrame, by_day: bool) -> DataFrame:
        """Rebalance rows by period so that each table partition is written by only a few tasks."""
        if self.dated_by is None:
            return df
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        with_period = df.withColumn(_PERIOD, self.period(by_day))
        return with_period.hint("rebalance", _PERIOD).drop(_PERIOD)

    def periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct daily partition values in ``df``, at most one per calendar day."""
        return {row[0] for row in df.select(self.period()).distinct().collect()}


@dataclass(frozen=True)
class _TableState:
    table: Table
    folders: Mapping[str, int] = field(default_factory=dict)
    next_serial: int = 0
    written_bytes: int = 0


class TableStore:
    """The tables under one root folder. Changes are local to this instance until ``publish``.

    ``notes`` holds small JSON metadata values, such as job progress, that are published atomically
    with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.notes: dict = {}
        self._folder = Folder(spark, root)
        self._contents: dict[str, _TableState] = {}
        self._latest = 0
        self.refresh()

    def refresh(self, drafts: bool = False) -> None:
        """Discard unpublished changes and load the latest manifest, optionally including drafts."""
        # Versions are consecutive, so an exponential search finds the latest in few requests.
        step = 1
        while step:
            if self._folder.has(_manifest_path(self._latest + step)):
                self._latest, step = self._latest + step, step * 2
            else:
                step //= 2
        self._contents, self.notes = self._read_record(drafts)

    def publish(self, draft: bool = False) -> None:
        """Commit all changes atomically. A draft saves progress but is ignored by readers.

        Raises ``FileExistsError`` if another job has published since the last refresh or publish.
        """
        tables = [asdict(state) for state in list(self._contents.values())]
        manifest = json.dumps({"draft": draft, "notes": self.notes, "tables": tables})
        self._folder.write_text(_manifest_path(self._latest + 1), manifest)
        self._latest += 1
        if not draft:
            _log.info("published version %d of %s", self._latest, self.root)

    def names(self) -> list[str]:
        """Return the names of all tables."""
        return list(self._contents)

    def definition(self, name: str) -> Table:
        """Return a table's stored definition."""
        return self._of(name).table

    def folders(self, name: str) -> Mapping[str, int]:
        """Return a table's data folders, mapped to their partition values."""
        return self._of(name).folders

    def written_bytes(self, name: str) -> int:
        """Return the cumulative bytes written to a table, including files since replaced."""
        return self._of(name).written_bytes

    def is_large(self, name: str, extra_bytes: int = 0) -> bool:
        """Return whether ``written_bytes`` plus ``extra_bytes`` meets the large-table threshold."""
        threshold = int(
            self.spark.conf.get(LARGE_TABLE_SETTING, str(DEFAULT_LARGE_TABLE))
        )
        return self.written_bytes(name) + extra_bytes >= threshold

    def create(self, table: Table) -> None:
        """Create a table. An existing one keeps its rows; schema and partitioning must match."""
        state = self._contents.get(table.name, _TableState(table))
        existing = state.table
        if (existing.stored_columns, existing.dated_by) != (
            table.stored_columns,
            table.dated_by,
        ):
            raise ValueError(
                f"{table.name} in {self.root} has another layout; rebuild it"
            )
        self._contents[table.name] = replace(state, table=table)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its files."""
        self._contents.pop(name, None)

    def read(self, name: str, periods: Collection[int] | None = None) -> DataFrame:
        """Read all stored columns of a table, optionally pruning partitions to ``periods``.

        Periods are months or days. Requesting a day in a monthly partition returns the whole month.
        """
        folders = (
            self.folders(name)
            if periods is None
            else _prune_partitions(self.folders(name), periods)
        )
        return self._scan(self.definition(name), folders)

    def table(self, name: str, periods: Collection[int] | None = None) -> DataFrame:
        """Read a table without its internal ``bookkeeping`` columns."""
        return self.read(name, periods).drop(*self.definition(name).bookkeeping)

    def write(
        self,
        name: str,
        df: DataFrame,
        replacing: Collection[int] = (),
        gathered: bool = False,
    ) -> None:
        """Append rows to a table, replacing the partitions that ``read`` selects for ``replacing``.

        A null in a ``not_null`` column raises ``RequiredColumnError`` and leaves the table as is.
        Set ``gathered`` to skip the shuffle when ``df`` is already clustered by period.
        """
        state = self._of(name)
        table = state.table
        folder = f"{name}/{uuid4().hex}"
        by_day = self.is_large(name, max(get_input_sizes(df)))
        output_df = _prepare_for_write(df, table, state.next_serial, by_day, gathered)
        writer = output_df.write.options(**COMPACT_PARQUET if table.compact else {})
        if table.dated_by:
            writer.partitionBy(_PERIOD).parquet(f"{self.root}/{folder}")
            partition_paths = self._folder.find(f"{folder}/{_PERIOD}=*")
            added = {path: int(path.rpartition("=")[2]) for path in partition_paths}
        else:
            writer.parquet(f"{self.root}/{folder}")
            added = {folder: 0}
        max_serial = self._inspect(table, added)
        replaced = _prune_partitions(state.folders, replacing)
        retained = {
            path: period
            for path, period in state.folders.items()
            if path not in replaced
        }
        self._contents[name] = _TableState(
            table,
            {**retained, **added},
            max(state.next_serial, max_serial + 1),
            state.written_bytes + self._folder.size(folder),
        )
        _log.info(
            "%s: %d partitions written, %d replaced", name, len(added), len(replaced)
        )

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace all rows of a table. ``df`` may be derived from the table being overwritten."""
        self.write(name, df, replacing=set(self.folders(name).values()))

    def save(self, name: str, df: DataFrame) -> None:
        """Create or replace a table with the schema and rows of ``df``."""
        self.drop(name)
        self.create(Table(name, dict(df.dtypes)))
        self.write(name, df)

    def unused_folders(self) -> list[str]:
        """List data folders referenced by neither the latest published manifest nor a later draft.

        This includes a running job's unpublished output, so call it only when no job is running.
        """
        snapshots = [self._read_record(drafts)[0] for drafts in (False, True)]
        written, referenced = set(), set()
        for state in (state for snapshot in snapshots for state in snapshot.values()):
            partition_glob = f"/{_PERIOD}=*" if state.table.dated_by else ""
            written.update(self._folder.find(f"{state.table.name}/*{partition_glob}"))
            referenced.update(state.folders)
        return sorted(f"{self.root}/{folder}" for folder in written - referenced)

    def _of(self, name: str) -> _TableState:
        if name not in self._contents:
            raise MissingTableError(f"there is no table {name!r} in {self.root}")
        return self._contents[name]

    def _inspect(self, table: Table, folders: Collection[str]) -> int:
        """Enforce NOT NULL on the written folders and return their maximum surrogate key, or -1."""
        if not folders or not (table.serial or table.not_null):
            return -1
        max_expr = f"coalesce(max(`{table.serial}`), -1)" if table.serial else "-1"
        null_exprs = (f"count_if(`{column}` IS NULL)" for column in table.not_null)
        max_serial, *counts = (
            self._scan(table, folders).selectExpr(max_expr, *null_exprs).first()
        )
        if violations := {
            column: count for column, count in zip(table.not_null, counts) if count
        }:
            raise RequiredColumnError(table.name, violations)
        return max_serial

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        columns = table.stored_columns.items()
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(
            ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def _read_record(self, drafts: bool) -> tuple[dict[str, _TableState], dict]:
        for version in range(self._latest, 0, -1):
            manifest = json.loads(self._folder.read_text(_manifest_path(version)))
            if drafts or not manifest["draft"]:
                states = (
                    _TableState(Table(**entry.pop("table")), **entry)
                    for entry in manifest["tables"]
                )
                return {state.table.name: state for state in states}, manifest["notes"]
        return {}, {}


def _manifest_path(version: int) -> str:
    return f"_published/{version:010d}.json"


def _prune_partitions(
    folders: Mapping[str, int], periods: Collection[int]
) -> dict[str, int]:
    """Return the partition folders whose month or day overlaps any of ``periods``."""
    requested = set(periods)
    with_months = requested | {period // 100 for period in requested}
    return {
        folder: folder_period
        for folder, folder_period in folders.items()
        if folder_period in with_months or folder_period // 100 in requested
    }


def _prepare_for_write(
    df: DataFrame, table: Table, next_serial: int, by_day: bool, gathered: bool
) -> DataFrame:
    """Cast to the table schema, rebalance to avoid small files, and assign surrogate keys."""
    exprs = {
        name: f"CAST(`{name}` AS {dtype})"
        for name, dtype in table.stored_columns.items()
    }
    if table.dated_by:
        df = df if gathered else table.gather(df, by_day)
        df = df.withColumn(_PERIOD, table.period(by_day))
        exprs[_PERIOD] = _PERIOD
    if table.serial:
        # Ids are assigned after the last shuffle, so a retried task can't reuse another task's ids.
        old_id = f"`{table.serial}`" if table.serial in df.columns else "NULL"
        exprs[table.serial] = (
            f"coalesce({old_id}, monotonically_increasing_id() + {next_serial})"
        )
    return df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))
