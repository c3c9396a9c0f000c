"""Incrementally revalue stored turnover after account or exchange rate corrections.

Corrections overwrite the source tables, so the warehouse keeps its own *basis*: a monthly snapshot
of the account versions and rates used to value the turnover. Diffing the snapshot against the
corrected tables gives the accounts and days that need revaluation.

Each month has a manifest that lists the days valued with its snapshot and a digest of each day's
files. A day rewritten by another job, or left incomplete by a crash, no longer matches its digest
and is fully revalued. A new snapshot is written alongside the old one, and the manifest switches
to it only after the mart has been updated.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions.days import (
    days_of_month,
    each_day,
    month_end,
    month_start,
    in_dates,
)
from ledgerloom.jobs.loads import load_turnover, store_turnover
from ledgerloom.operators.joins import (
    is_small,
    broadcast_or_copartition,
    find_row_count_mismatches,
)
from ledgerloom.operators.postings import aggregate_daily_amounts
from ledgerloom.operators.turnover import (
    get_eligible_versions,
    find_revaluation_intervals,
    turnover_from_sums,
)
from ledgerloom.operators.versions import (
    END,
    START,
    split_versions_by_month,
    join_valid,
    valid_during,
)
from ledgerloom.rules import STANDARD, Rules
from ledgerloom.schemas import BIGINT, RATES, TEXT, VALIDITY_COLUMNS, build_schema
from ledgerloom.scratch import Scratch
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import (
    list_data_entries,
    digest,
    list_nested_entries,
    read_small_file,
    write_file,
)
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.tables import Partitioning, Table
from ledgerloom.sources.warehouse import Warehouse

_FOLDER = "turnover_basis"
_ACCOUNTS = build_schema(
    account_rk=BIGINT, currency_rk=BIGINT, **VALIDITY_COLUMNS, edition=TEXT
)
_RATES = build_schema(RATES, edition=TEXT)


class RevaluationScope(NamedTuple):
    """Turnover to revalue: all rows on ``whole`` days, and rows in ``spans`` on ``partly`` days.

    ``spans`` holds an account key and an inclusive date range, using the version column names.
    """

    whole: Collection[date] = frozenset()
    partly: Collection[date] = frozenset()
    spans: DataFrame | None = None

    @property
    def days(self) -> list[date]:
        """All days that need full or partial revaluation, sorted."""
        return sorted({*self.whole, *self.partly})

    def split(
        self, read: Callable[[Collection[date]], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the daily account rows from ``read`` into in-scope and out-of-scope rows."""
        full_df = read(self.whole)
        partial_df = read(self.partly)
        if not self.partly:
            return full_df, partial_df
        join_spans = partial(
            join_valid,
            *broadcast_or_copartition(partial_df, self.spans, "account_rk"),
            "account_rk",
        )
        return full_df.union(join_spans(how="left_semi")), join_spans(how="left_anti")

    def narrowed(self, ledger: Ledger) -> Ledger:
        """Filter ``ledger`` to the affected accounts, if few, to avoid shuffling the rest."""
        if self.whole or not self.partly or not is_small(self.spans):
            return ledger
        affected_accounts = ledger.accounts.join(
            self.spans.hint("broadcast"), "account_rk", "left_semi"
        )
        return ledger.with_accounts(affected_accounts)


class Basis:
    """Account and rate snapshots for ``months`` (month start dates) during one mart update.

    ``recorded`` holds the days listed in the manifests, and ``settled`` those whose digests still
    match. ``remarks`` holds the metadata last passed to ``settle`` for each month that has not
    been modified since.
    """

    def __init__(self, warehouse: Warehouse, months: Iterable[date], rules: Rules):
        self._warehouse = warehouse
        self._rules = rules
        self.months = set(months)
        by_edition = Partitioning("edition", TEXT)
        self._accounts = warehouse.table(f"{_FOLDER}/accounts", _ACCOUNTS, by_edition)
        self._rates = warehouse.table(f"{_FOLDER}/rates", _RATES, by_edition)
        self._editions = {}
        self.remarks = {}
        self.recorded = set()
        self.settled = set()
        for month in self.months:
            # A manifest without a trailing newline was truncated and is treated as missing.
            if (
                manifest_json := read_small_file(warehouse.spark, self._note(month))
            ).endswith("\n"):
                self._take_note(month, *json.loads(manifest_json))

    @classmethod
    def of_all_months(cls, warehouse: Warehouse, rules: Rules) -> "Basis":
        """Load the basis for every month that has stored turnover or a manifest."""
        manifest_names = list_data_entries(
            warehouse.spark, warehouse.path(f"{_FOLDER}/notes")
        )
        months = {
            *map(date.fromisoformat, manifest_names),
            *map(month_start, _list_partition_dates(warehouse)),
        }
        return cls(warehouse, months, rules)

    def applied_to(self, ledger: Ledger, months: Collection[date] = ()) -> Ledger:
        """Return ``ledger`` with the snapshot accounts and rates for ``months`` (default: all)."""
        editions = [self._editions[month] for month in months or self.months]
        accounts = self._accounts.read(editions)
        rates = self._rates.read(editions)
        return ledger.with_accounts(accounts).with_rates(rates)

    def renew(
        self, ledger: Ledger, months: Iterable[date], scratch: Scratch
    ) -> RevaluationScope:
        """Snapshot ``ledger`` for ``months`` and for any month that has no snapshot yet.

        Returns the resulting revaluation scope within the settled days, valid for the lifetime
        of ``scratch``.
        """
        if not (months := {*months, *(self.months - self._editions.keys())}):
            return RevaluationScope()
        months_to_compare = months.intersection(map(month_start, self.settled))
        before = (
            self.applied_to(ledger, months_to_compare) if months_to_compare else None
        )
        self._store(ledger, months)
        if not months_to_compare:
            return RevaluationScope()
        after = self.applied_to(ledger, months_to_compare)
        spans, count = scratch.save_counted(
            find_revaluation_intervals(before, after, self._rules)
        )
        if not count:
            return RevaluationScope()
        days = (
            spans.select(START, END).distinct().select(each_day(START, END)).distinct()
        )
        return RevaluationScope(
            partly=self.settled.intersection(day for (day,) in days.collect()),
            spans=spans,
        )

    def settle(
        self, days: Collection[date], metadata: Mapping[date, object] | None = None
    ) -> None:
        """Write manifests marking only ``days``, as currently stored, as valued with this basis.

        Each month's previous metadata is replaced by its entry in ``metadata``, or cleared.
        """
        for month in self.months:
            digests, month_metadata = self._digests(month), metadata and metadata.get(
                month
            )
            entries = {str(day): None for day in digests if day in self.recorded}
            entries |= {str(day): digests[day] for day in digests if day in days}
            manifest = [
                self._editions[month],
                entries,
                digest(*digests.values()),
                month_metadata,
            ]
            write_file(
                self._warehouse.spark,
                self._note(month),
                f"{json.dumps(manifest)}\n".encode(),
            )

    def _take_note(
        self,
        month: date,
        edition: str,
        days: dict,
        month_digest: str = "",
        metadata: object = None,
    ) -> None:
        self._editions[month], digests = edition, self._digests(month)
        self.recorded.update(map(date.fromisoformat, days))
        self.settled.update(
            day for day in digests if days.get(str(day)) == digests[day]
        )
        if metadata and month_digest == digest(*digests.values()):
            self.remarks[month] = metadata

    def _store(self, ledger: Ledger, months: set[date]) -> None:
        """Write each month's snapshot to its inactive edition (``a`` or ``b``)."""
        for month in months:
            edition_a = f"{month}a"
            self._editions[month] = (
                f"{month}b" if self._editions.get(month) == edition_a else edition_a
            )
        editions = [self._editions[month] for month in months]
        map_args = ", ".join(
            f"DATE'{month}', '{self._editions[month]}'" for month in months
        )

        def write_snapshot(table: Table, versions: DataFrame, key: str) -> None:
            monthly = split_versions_by_month(versions, key, months)
            snapshot = monthly.withColumn(
                "edition", expr(f"map({map_args})[month]")
            ).drop("month")
            table.replace(snapshot, editions)

        accounts = ledger.accounts.filter(
            valid_during(min(months), month_end(max(months)))
        )
        run_concurrently(
            self._warehouse.spark,
            partial(
                write_snapshot,
                self._accounts,
                get_eligible_versions(accounts, self._rules),
                "account_rk",
            ),
            partial(
                write_snapshot,
                self._rates,
                ledger.table("md_exchange_rate_d"),
                "currency_rk",
            ),
        )

    def _digests(self, month: date) -> dict[date, str]:
        """Return a digest per day of the rules and the file names, which change on every write."""
        mart = self._warehouse.turnover
        partition_files = defaultdict(list)
        partition_dir = mart.partitioning.folder
        month_glob = partition_dir(month).removesuffix("01") + "*"
        for entry in sorted(list_nested_entries(mart.spark, mart.path, month_glob)):
            partition_files[entry.partition("/")[0]].append(entry)
        rules = self._rules.symmetric_fx, self._rules.any_account_version
        return {
            day: digest(rules, partition_files[partition_dir(day)])
            for day in days_of_month(month)
        }

    def _note(self, month: date) -> str:
        return self._warehouse.path(f"{_FOLDER}/notes/{month}")


def load_correctable_turnover(
    warehouse: Warehouse,
    ledger: Ledger,
    days: Collection[date],
    rules: Rules = STANDARD,
) -> dict[date, int]:
    """Run ``load_turnover`` and save the basis, so even the first correction is incremental."""
    if not days:
        return {}
    basis = Basis(warehouse, map(month_start, days), rules)
    with Scratch(warehouse.spark) as scratch:
        stale_days = basis.renew(ledger, basis.months, scratch).partly
    row_counts = load_turnover(warehouse, basis.applied_to(ledger), sorted(days), rules)
    basis.settle(basis.settled.difference(stale_days).union(days))
    return row_counts


def correct_turnover(
    warehouse: Warehouse, ledger: Ledger, rules: Rules = STANDARD
) -> dict[date, int]:
    """Update stored turnover to match a full reload with the accounts and rates of ``ledger``.

    Supply corrected tables via ``Ledger.with_accounts`` and ``with_rates``. The postings must be
    unchanged since the load. Only accounts and days whose versions or rates differ from the basis
    are revalued; a day without a basis is fully revalued once. Only days with changed rows are
    overwritten and logged, and a failure preserves their old rows. Returns their new row counts.
    """
    basis = Basis.of_all_months(warehouse, rules)
    mart = warehouse.turnover
    days = basis.recorded | _list_partition_dates(warehouse)
    row_counts = {}
    with Scratch(warehouse.spark) as scratch:
        scope = basis.renew(ledger, basis.months, scratch)._replace(
            whole=days - basis.settled
        )
        if scope.days:
            sums, _ = scope.split(
                lambda dates: aggregate_daily_amounts(ledger.postings_on(dates))
            )
            scoped_ledger = scope.narrowed(basis.applied_to(ledger))
            revalued = turnover_from_sums(sums, scoped_ledger, scope.days, rules)
            revalued, (outdated, unaffected) = scratch.save(revalued), scope.split(
                mart.read
            )
            changed_days = mart.partitioning.values_in(
                find_row_count_mismatches(revalued, outdated)
            )
            corrected = revalued.union(unaffected).filter(
                in_dates("on_date", changed_days)
            )
            row_counts = store_turnover(warehouse, corrected, sorted(changed_days))
    basis.settle(days)
    return row_counts


def _list_partition_dates(warehouse: Warehouse) -> set[date]:
    partition_dirs = list_data_entries(warehouse.spark, warehouse.turnover.path)
    return {date.fromisoformat(name.partition("=")[2]) for name in partition_dirs}
