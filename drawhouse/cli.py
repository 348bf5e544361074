"""Load, check and query the warehouse from a shell or a scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from drawhouse.catalog import STREAMS, all_jobs
from drawhouse.functions.calendar import EventDays
from drawhouse.model.staging import Staged
from drawhouse.model.star import StoredStar
from drawhouse.model.warehouse import Warehouse
from drawhouse.operators.merge import compact
from drawhouse.plans.deliveries import ChangedInputError
from drawhouse.plans.external import database_totals, load_database
from drawhouse.plans.full_load import (
    load_warehouse,
    resume_load,
    resume_load_from_files,
)
from drawhouse.plans.incremental import load_deliveries, quarantine_deliveries
from drawhouse.plans.readmission import CORRECTION_OUTCOMES, readmit
from drawhouse.quality.acceptance import EXPECTED_WEBSITE_COUNT, run_acceptance_checks
from drawhouse.quality.differences import diff_warehouses
from drawhouse.reports.charts import export_reports, read_chart_series
from drawhouse.reports.extract import build_denormalized_extract
from drawhouse.rules import Rules
from drawhouse.session import build_session
from drawhouse.sources.delimited import read_feed_files
from drawhouse.sources.feeds import DeliveryDays, Feeds, read_corrections, read_feeds
from drawhouse.sources.jdbc import SETTINGS_PREFIX, configured_database
from drawhouse.sources.scratch import materialize
from drawhouse.sources.store import MissingTableError, RequiredColumnError
from drawhouse.streaming import runner

_ROWS_SHOWN = 40


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("drawhouse").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (ChangedInputError, MissingTableError, RequiredColumnError) as error:
        raise SystemExit(str(error)) from error


def _jobs(_: Namespace) -> None:
    """List the jobs that `run` knows."""
    for job in all_jobs().values():
        print(f"{job.package:10} {job.name:33} {job.purpose}")


def _run(options: Namespace) -> None:
    """Run one job on a folder of feed tables, without touching any warehouse folder."""
    _write_or_show(all_jobs()[options.job].run(_spark(), options.tables), options)


def _reset(options: Namespace) -> None:
    """Replace the eight tables by empty ones."""
    warehouse = _warehouse(options)
    warehouse.reset()
    warehouse.publish()


def _load(options: Namespace) -> None:
    """Rebuild the eight tables from all deliveries."""
    warehouse = _warehouse(options)
    rules = _rules(options)
    if not options.resume:
        load_warehouse(warehouse, _feeds(options), rules, quarantine=options.quarantine)
    elif options.files:
        resume_load_from_files(warehouse, options.files, rules)
    else:
        resume_load(warehouse, _feeds(options), rules)
    warehouse.totals().show()


def _merge(options: Namespace) -> None:
    """Merge the deliveries that the warehouse hasn't seen yet."""
    days = DeliveryDays(options.since, options.before)
    warehouse = _warehouse(options)
    rules = _rules(options)
    merged = load_deliveries(
        warehouse, _feeds(options), days, rules, options.quarantine
    )
    print(f"delivery days merged: {len(merged)}")


def _quarantine(options: Namespace) -> None:
    """Add the deliveries' faulty rows, with their reasons, to the table `quarantine`."""
    days = DeliveryDays(options.since, options.before)
    quarantine_deliveries(_warehouse(options), _feeds(options), days, _rules(options))


def _readmit(options: Namespace) -> None:
    """Merge the quarantined rows that have been corrected, and count the corrections' outcomes."""
    warehouse, spark = _warehouse(options), _spark()
    raw = read_feeds(spark, options.tables)
    corrections = read_corrections(spark, options.tables)
    readmit(warehouse, raw, corrections, options.since, options.before)
    warehouse.table(CORRECTION_OUTCOMES.name).groupBy("outcome").count().show()


def _diff(options: Namespace) -> None:
    """List the rows that are inserted, updated or deleted from one warehouse to another."""
    old, new = (Warehouse(_spark(), root) for root in (options.old, options.new))
    _write_or_show(diff_warehouses(old, new), options)


def _query(options: Namespace) -> None:
    """Give the stored facts of some days as a flat extract, or a named report on them."""
    warehouse = _warehouse(options)
    days = EventDays(options.first_day, options.last_day)
    if options.report:
        _write_or_show(
            all_jobs()[options.report].run(_spark(), StoredStar(warehouse, days)),
            options,
        )
    else:
        _write_or_show(build_denormalized_extract(warehouse, days), options)


def _check(options: Namespace) -> int:
    """Test the stored tables; the exit code is 1 if a check fails."""
    checks = materialize(
        run_acceptance_checks(_warehouse(options), websites=options.websites)
    )
    _write_or_show(checks.orderBy("passed", "table_name", "check_name"), options)
    return 0 if checks.where("NOT passed").isEmpty() else 1


def _report(options: Namespace) -> None:
    """Store the six standard reports beside the tables, and show them as chart series."""
    warehouse = _warehouse(options)
    export_reports(StoredStar(warehouse), warehouse)
    _write_or_show(read_chart_series(warehouse), options)


def _sql(options: Namespace) -> None:
    """Run a Spark SQL query on the stored tables."""
    warehouse = _warehouse(options)
    warehouse.register_views(EventDays(options.first_day, options.last_day))
    _write_or_show(warehouse.spark.sql(options.query), options)


def _stream(options: Namespace) -> None:
    """Take the new files of an inbox into a stream's tables, once or at an interval."""
    stream = STREAMS[options.name]
    warehouse = _warehouse(options)
    pace = {"every": options.every, "files_per_batch": options.files_per_batch}
    runner.start(
        stream, warehouse, options.inbox, _rules(options), **pace
    ).awaitTermination()


def _compact(options: Namespace) -> None:
    """Gather each period's small files, and list the folders that are no longer needed."""
    warehouse = _warehouse(options)
    compact(warehouse, warehouse.names())
    warehouse.publish()
    for folder in warehouse.unused_folders():
        print(folder)


def _export(options: Namespace) -> None:
    """Rebuild the eight tables in the SQL database that spark.drawhouse.jdbc.url names."""
    if not _spark().conf.get(f"{SETTINGS_PREFIX}url", None):
        raise SystemExit(
            f"set {SETTINGS_PREFIX}url to the database that should be filled"
        )
    with configured_database(_spark()) as database:
        load_database(database, Staged(_feeds(options), _rules(options)))
        database_totals(database).show()


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(), options.warehouse)


def _feeds(options: Namespace) -> Feeds:
    if options.files:
        return read_feed_files(_spark(), options.files, options.delivered_on)
    return read_feeds(_spark(), options.tables)


def _rules(options: Namespace) -> Rules:
    missing_time = None if options.require_times else Rules.missing_time
    return Rules(missing_time=missing_time, lottery_time_unit=options.lottery_time_unit)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.save(options.output, format=options.format, header=True)
    else:
        rows.show(_ROWS_SHOWN, truncate=False)


def _parser() -> ArgumentParser:
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="folder or URI of the warehouse")

    rules = ArgumentParser(add_help=False)
    rules.add_argument(
        "--lottery-time-unit", choices=["ms", "s"], default=Rules.lottery_time_unit
    )
    rules.add_argument(
        "--require-times", action="store_true", help="reject rows without a time"
    )

    feeds = ArgumentParser(add_help=False, parents=[rules])
    source = feeds.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of the feeds as Parquet tables")
    source.add_argument(
        "--files", help="folder of one day's semicolon-separated feed files"
    )
    today = datetime.now(UTC).date()
    feeds.add_argument(
        "--delivered-on", default=today, help="day of --files (today)", **day
    )

    handed_in = ArgumentParser(add_help=False)
    handed_in.add_argument(
        "--since", help="first day of delivery or correction to take", **day
    )
    handed_in.add_argument("--before", help="first such day to leave for later", **day)

    rejects = ArgumentParser(add_help=False)
    rejects.add_argument(
        "--quarantine", action="store_true", help="also keep the rejected rows"
    )

    period = ArgumentParser(add_help=False)
    period.add_argument("--first-day", help="first UTC day whose facts are read", **day)
    period.add_argument("--last-day", help="last UTC day whose facts are read", **day)

    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new folder for all rows, instead of showing the first"
    )
    output.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = ArgumentParser(prog="drawhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_jobs)
    run = add(_run, output)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("tables", help="folder of the feeds as Parquet tables")
    add(_reset, warehouse)
    load = add(_load, warehouse, feeds, rejects)
    load.add_argument(
        "--resume", action="store_true", help="finish a load that was stopped"
    )
    add(_merge, warehouse, feeds, handed_in, rejects)
    add(_quarantine, warehouse, feeds, handed_in)
    corrected = add(_readmit, warehouse, handed_in)
    corrected.add_argument(
        "--tables", required=True, help="folder of the feeds and corrections"
    )
    check = add(_check, warehouse, output)
    check.add_argument(
        "--websites",
        type=int,
        default=EXPECTED_WEBSITE_COUNT,
        help="how many to expect",
    )
    add(_report, warehouse, output)
    reports = [name for name, job in all_jobs().items() if job.needs_only_the_star]
    query = add(_query, warehouse, period, output)
    query.add_argument(
        "--report", choices=reports, metavar="job", help="one of: %(choices)s"
    )
    add(_sql, warehouse, period, output).add_argument("query")
    diff = add(_diff, output)
    diff.add_argument("old", help="folder or URI of the earlier warehouse")
    diff.add_argument("new", help="folder or URI of the later warehouse")
    stream = add(_stream, warehouse, rules)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder with a subfolder of Parquet files per feed table"
    )
    stream.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files of a feed in one batch"
    )
    add(_compact, warehouse)
    add(_export, feeds)
    return parser
