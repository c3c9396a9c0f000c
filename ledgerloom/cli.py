"""The command line: one command for each job that an operator runs or schedules."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import datetime, time, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.days import days_between, month_start, parse_day
from ledgerloom.jobs import loads, revaluation, transfers
from ledgerloom.jobs.log_archive import archive_logs
from ledgerloom.jobs.month_close import close_month
from ledgerloom.operators.joins import except_distinct
from ledgerloom.plans.catalogue import discover_plans
from ledgerloom.rules import STANDARD, Rules
from ledgerloom.schemas import POSTINGS
from ledgerloom.scratch import release_scratch
from ledgerloom.session import build_session
from ledgerloom.sources.catalog import publish_marts
from ledgerloom.sources.ledger import Ledger, apply_declared_schema
from ledgerloom.sources.publishing import IncompleteExport, validate_export
from ledgerloom.sources.report_files import files_in_folder
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.feeds import REFRESH_INTERVAL, read_feed
from ledgerloom.streaming.marts import TrialBalanceRefresh


@dataclass
class Call:
    """One invocation: its session and options, and the tables that those name."""

    spark: SparkSession
    options: argparse.Namespace

    def folder(self, option: str) -> str:
        """The value of a folder option that this command cannot do without."""
        path = getattr(self.options, option)
        if not path:
            raise SystemExit(f"{self.options.command} needs --{option}")
        return path

    @cached_property
    def warehouse(self) -> Warehouse:
        """The marts and logs."""
        return Warehouse(self.spark, self.folder("warehouse"))

    @cached_property
    def ledger(self) -> Ledger:
        """The input tables."""
        if self.options.namespace:
            return Ledger.from_catalog(self.spark, self.options.namespace)
        # Opened on first use, so that a query on the marts alone needs no --sources.
        return Ledger(
            lambda n: Ledger.from_parquet(self.spark, self.folder("sources")).stored(n)
        )

    @property
    def rules(self) -> Rules:
        """The corrections that are switched on."""
        return Rules(
            **{rule.name: getattr(self.options, rule.name) for rule in fields(Rules)}
        )


def _turnover(call: Call) -> None:
    """Load the turnover of one day, or of a range of days."""
    days = days_between(call.options.first, call.options.last or call.options.first)
    correctable = call.options.correctable
    load = revaluation.load_correctable_turnover if correctable else loads.load_turnover
    for day, rows in load(call.warehouse, call.ledger, days, call.rules).items():
        print(day, rows)


def _correct_turnover(call: Call) -> None:
    """Carry changed accounts and rates into the stored turnover, and list the days that change."""
    ledger, options = call.ledger, call.options
    for name, path in (
        ("md_account_d", options.accounts),
        ("md_exchange_rate_d", options.rates),
    ):
        if path:
            ledger = ledger.with_table(
                name, apply_declared_schema(call.spark.read.parquet(path), name)
            )
    for day, rows in revaluation.correct_turnover(
        call.warehouse, ledger, call.rules
    ).items():
        print(day, rows)


def _backfill(call: Call) -> None:
    """Load the turnover of every posting day that no earlier backfill has finished."""
    days = loads.backfill_turnover(
        call.warehouse, call.ledger, call.rules, call.options.stop_after
    )
    print(f"loaded {len(days)} days")


def _trial_balance(call: Call) -> DataFrame:
    """Load the turnover and the trial balance of a report date's month."""
    loads.load_months(call.warehouse, call.ledger, [call.options.day], call.rules)
    return call.warehouse.report.read([month_start(call.options.day)])


def _rebuild_report(call: Call) -> DataFrame:
    """Rebuild one month's trial balance from the stored turnover, and show all stored months."""
    loads.load_reports(call.warehouse, call.ledger, [call.options.day], call.rules)
    return call.warehouse.report.read()


def _close_month(call: Call) -> DataFrame:
    """Load, export and verify a month, and show the control totals."""
    return close_month(call.warehouse, call.ledger, call.options.day, call.rules)


def _refresh(call: Call) -> None:
    """Keep both marts current from a folder in which Parquet files of postings arrive."""
    job = TrialBalanceRefresh(
        call.warehouse, call.ledger, call.rules, call.options.report_date
    )
    feed = read_feed(call.spark, call.options.feed, POSTINGS)
    if call.options.seed:
        job.seed(call.ledger.postings)
    every = timedelta(seconds=call.options.seconds)
    since = call.options.follow_since
    if call.options.once:
        job.catch_up(feed)
        for month in job.follow_sources(since) if since else ():
            print(f"restated {month:%Y-%m}")
    elif since:
        job.follow_while(job.start(feed, every), every, since)
    else:
        job.start(feed, every).awaitTermination()


def _export_report(call: Call) -> None:
    """Export the stored trial balances as CSV."""
    transfers.export_report(call.warehouse, call.options.path, call.options.one_file)


def _export_extremes(call: Call) -> None:
    """Export one day's smallest and largest credit and debit as CSV."""
    day = str(call.options.day)
    path = call.options.path
    one_file = call.options.one_file
    transfers.export_extremes(call.warehouse, call.ledger, day, path, one_file)


def _export_query(call: Call) -> None:
    """Export a SQL query over the input tables, marts and logs as CSV; :on_date is the date."""
    sql = call.options.sql
    path = call.options.path
    one_file = call.options.one_file
    values = {"on_date": call.options.day} if call.options.day else {}
    transfers.export_query(call.warehouse, call.ledger, sql, path, one_file, **values)


def _verify_export(call: Call) -> None:
    """Check that an exported folder, or a copy of it, has all its files at their full size."""
    try:
        receipt = validate_export(call.spark, call.options.path)
    except IncompleteExport as fault:
        raise SystemExit(str(fault)) from None
    if not receipt:
        raise SystemExit(f"{call.options.path} has no receipt to check it against")
    print(receipt)


def _import_report(call: Call) -> DataFrame:
    """Append an exported, perhaps edited, report to the clone and show the rows that differ."""
    warehouse = call.warehouse
    transfers.import_csv(warehouse, call.options.path, warehouse.report_clone)
    return except_distinct(warehouse.report_clone.read(), warehouse.report.read())


def _import_files(call: Call) -> DataFrame:
    """Import a folder of branch report files, each wholly or not at all, and show the refused."""
    known = call.warehouse.transfer_log.greatest("file_id")
    files = files_in_folder(call.spark, call.options.path, call.options.dialect, known)
    transfers.import_report_files(call.warehouse, files)
    return call.warehouse.refused_files.read().filter(f"file_id > {known}")


def _publish(call: Call) -> None:
    """Register the marts and logs as tables of a catalog namespace."""
    publish_marts(call.warehouse, call.options.target)


def _archive_logs(call: Call) -> None:
    """Move log entries from before a day to the monthly archives, and merge the logs' files."""
    archive_logs(call.warehouse, datetime.combine(call.options.day, time.min))


def _plan(call: Call) -> DataFrame | None:
    """Run a ready-made query; show its first rows or write all of them as Parquet."""
    plan = discover_plans()[call.options.name]
    arguments = {}
    given = {
        "--day": call.options.day,
        "corrections": call.rules != STANDARD and call.rules,
    }
    for what, value in given.items():
        if value:
            parameters = inspect.signature(plan).parameters.values()
            names = [each.name for each in parameters if each.annotation is type(value)]
            if len(names) != 1:
                raise SystemExit(f"{call.options.name} does not take {what}")
            arguments[names[0]] = value
    rows = plan(call.spark, call.folder("sources"), **arguments)
    return rows.write.parquet(call.options.output) if call.options.output else rows


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        "ledgerloom", description="Ledger analytics on Apache Spark."
    )
    parser.add_argument(
        "--sources", help="folder with the input tables as <name>.parquet"
    )
    parser.add_argument(
        "--namespace", help="catalog namespace to take the input tables from"
    )
    parser.add_argument("--warehouse", help="folder for the marts and logs")
    for rule in fields(Rules):
        flag = "--" + rule.name.replace("_", "-")
        parser.add_argument(flag, action="store_true", help="switch this correction on")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        own.set_defaults(action=action)
        for argument in positional:
            own.add_argument(
                argument, type=parse_day if argument in ("day", "first") else str
            )
        return own

    turnover = command(_turnover, "first")
    turnover.add_argument("last", type=parse_day, nargs="?")
    turnover.add_argument(
        "--correctable", action="store_true", help="keep the versions used"
    )
    correction = command(_correct_turnover)
    for table in ("--accounts", "--rates"):
        correction.add_argument(
            table, help="Parquet table to use in place of the input table"
        )
    command(_backfill).add_argument("--stop-after", type=parse_day)
    command(_trial_balance, "day")
    command(_rebuild_report, "day")
    command(_close_month, "day")
    refresh = command(_refresh, "feed")
    refresh.add_argument(
        "--once", action="store_true", help="stop when the feed is drained"
    )
    refresh.add_argument(
        "--seed", action="store_true", help="begin from the stored postings"
    )
    refresh.add_argument(
        "--seconds", type=float, default=REFRESH_INTERVAL.total_seconds()
    )
    refresh.add_argument("--report-date", type=parse_day, action="append", default=[])
    refresh.add_argument(
        "--follow-since",
        type=parse_day,
        help="carry changed sources into this and later months",
    )
    exports = [command(_export_report), command(_export_extremes, "day")]
    exports.append(query := command(_export_query, "sql"))
    query.add_argument("day", type=parse_day, nargs="?")
    for export in exports:
        export.add_argument("path")
        export.add_argument(
            "--one-file", action="store_true", help="write a file, not a folder"
        )
    command(_verify_export, "path")
    command(_import_report, "path")
    files = command(_import_files, "path")
    files.add_argument("--dialect", choices=["plain", "quoted"], default="plain")
    command(_publish, "target")
    command(_archive_logs, "day")
    plan = command(_plan)
    plan.add_argument(
        "name", choices=sorted(discover_plans()), metavar="name", help="%(choices)s"
    )
    plan.add_argument("--day", type=parse_day, help="for a query that takes one date")
    plan.add_argument("--output", help="new folder for the result")
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry out a parsed command in an existing session."""
    shown = options.action(Call(spark, options))
    if shown is not None:
        shown.show(truncate=False)


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line, run the command, and clear away its scratch tables."""
    options = build_parser().parse_args(arguments)
    with build_session() as spark:
        try:
            run(spark, options)
        finally:
            release_scratch(spark)
