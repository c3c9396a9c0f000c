"""Incrementally refresh the turnover mart and the trial balance as postings arrive.

A batch revalues only its own accounts and days, and carries the other rows over unchanged. It uses
the month's stored valuation basis (see ``jobs.revaluation``), so a source table is not read while
its files are unchanged. When they change, the batch compares the source versions for its own months
and also revalues the accounts and days that differ. Other months are refreshed by their next
posting, or by ``follow_sources``.

The source fingerprints from a month's last refresh are stored as metadata in its basis, so they
survive a restart. They are valid only while the month's stored files match those they were recorded
for. After a crash, or a load by another job, the month is compared again.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from ledgerloom.functions.days import days_of_month, month_end, month_start
from ledgerloom.jobs.loads import store_reports, store_turnover
from ledgerloom.jobs.revaluation import Basis, RevaluationScope
from ledgerloom.operators.joins import (
    broadcast_if_small,
    join_skewed,
    broadcast_or_copartition,
)
from ledgerloom.operators.postings import aggregate_daily_amounts
from ledgerloom.operators.trial_balance import (
    ACCOUNT_FACTS,
    account_facts,
    corrected_facts,
    misstated_accounts,
    build_report_from_facts,
)
from ledgerloom.operators.turnover import turnover_from_sums
from ledgerloom.operators.versions import END, START
from ledgerloom.rules import STANDARD, Rules
from ledgerloom.schemas import BIGINT, DATE, build_schema
from ledgerloom.scratch import Scratch, scratch_scope
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import list_data_entries, digest, write_file
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.tables import Partitioning
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.feeds import REFRESH_INTERVAL, StreamingJob

_SUM = DecimalType(33, 8)
_DAILY_SUMS = build_schema(
    on_date=DATE, account_rk=BIGINT, credit_amount=_SUM, debet_amount=_SUM
)
_SEED_BATCH = -1

_TURNOVER_SOURCES = ("md_account_d", "md_exchange_rate_d")
_REPORT_SOURCES = (
    *_TURNOVER_SOURCES,
    "md_ledger_account_s",
    "md_currency_d",
    "ft_balance_f",
)

SourceFingerprints = dict[str, str | None]


class _PendingUpdate(NamedTuple):
    """An update to ``months``: within scope ``due``, ``revalued`` rows replace ``outdated`` ones.

    ``repriced`` is the part of that scope caused by changed account versions and exchange rates.
    """

    months: set[date]
    due: RevaluationScope
    revalued: DataFrame
    outdated: DataFrame
    carried: DataFrame
    repriced: RevaluationScope


class _SourceState(NamedTuple):
    """Source table fingerprints: current (``now``) and at each month's last refresh (``seen``)."""

    now: SourceFingerprints
    seen: dict[date, SourceFingerprints]

    def months_unchanged(self, tables: Iterable[str]) -> set[date]:
        """Return the months for which ``tables`` are known to be unchanged since last refresh."""
        return {
            month
            for month, previous in self.seen.items()
            if all(
                self.now[name] is not None and self.now[name] == previous[name]
                for name in tables
            )
        }


class TurnoverRefresh(StreamingJob):
    """Refreshes turnover for the accounts and days affected by each batch of postings.

    Only a batch's exact sums per day and account are stored. This takes fewer rows than the
    postings, and converting the total means amounts are rounded once, not per batch. A revalued row
    reflects only what the job has ingested, so postings that will not arrive on the stream must be
    passed to ``seed``. Accounts and rates may change at any time, even while the job is stopped.
    """

    _sources = _TURNOVER_SOURCES

    def __init__(self, warehouse: Warehouse, ledger: Ledger, rules: Rules = STANDARD):
        super().__init__(warehouse, "marts")
        self._ledger = ledger
        self._rules = rules
        self._inbox = self.inbox("inbox_daily_sums", _DAILY_SUMS, "on_date")
        self._own_months = warehouse.path("refreshed_months")
        self._writing = Lock()

    def seed(self, postings: DataFrame) -> "TurnoverRefresh":
        """Backfill the postings that predate the stream, unless the job has already started."""
        if not self.has_started():
            self.handle(postings, _SEED_BATCH)
        return self

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's daily sums and overwrite the affected days in the mart."""
        daily_sums = aggregate_daily_amounts(
            batch_df.filter("oper_date IS NOT NULL")
        ).drop("legs")
        write_sums = partial(self._inbox.land, daily_sums, batch_id)
        days, fingerprints = run_concurrently(
            self.warehouse.spark, write_sums, self._reopen_sources
        )
        if days:
            self._refresh(
                set(map(month_start, days)), fingerprints, set(days), batch_id
            )

    def follow_sources(
        self,
        since: date = date.min,
        ledger: Ledger | None = None,
        months_per_step: int = 12,
    ) -> list[date]:
        """Propagate source table changes to the marts without waiting for a posting.

        Covers the months for which the job has received postings, starting with the month of
        ``since``; earlier ones are treated as closed. If given, ``ledger`` replaces the job's
        ledger from now on. Each step compares its months in one pass over the sources, and an
        interruption loses at most one step. Only months affected by a change are written, logged
        and returned. If no source files have changed, no Spark job runs.
        """
        spark = self.warehouse.spark
        with self._writing, scratch_scope(spark):
            self._ledger = ledger or self._ledger
            fingerprints = self._reopen_sources()
            tracked_months = map(
                date.fromisoformat, list_data_entries(spark, self._own_months)
            )
            months = sorted(
                month for month in tracked_months if month >= month_start(since)
            )
            steps = map(set, batched(months, months_per_step))
            return [
                m
                for step in steps
                for m in sorted(self._refresh(step, fingerprints, set(), None))
            ]

    def follow_while(
        self,
        query: StreamingQuery,
        interval: timedelta = REFRESH_INTERVAL,
        since: date = date.min,
    ) -> None:
        """Periodically call ``follow_sources`` between batches until this job's ``query`` ends."""
        while not query.awaitTermination(interval.total_seconds()):
            self.follow_sources(since)

    def result(self) -> DataFrame:
        """Return the turnover mart."""
        return self.warehouse.turnover.read()

    def _start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        if self._inbox.table.is_new() and not self.warehouse.turnover.is_new():
            raise RuntimeError(
                "the mart holds turnover that the refresh would lose; seed it first"
            )
        return super()._start(stream_df, **trigger)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._writing:
            super()._take(batch_df, batch_id)

    def _reopen_sources(self) -> SourceFingerprints:
        self._ledger = self._ledger.reopened()
        return {name: self._ledger.stamp(name) for name in self._sources}

    def _refresh(
        self,
        months: set[date],
        fingerprints: SourceFingerprints,
        days: set[date],
        batch_id: int | None,
    ) -> set[date]:
        """Apply source changes and refresh any batch ``days``; return the months written."""
        spark = self.warehouse.spark
        basis = Basis(self.warehouse, months, self._rules)
        # Reseeding may remove postings, which running totals cannot reflect incrementally.
        metadata = {} if batch_id == _SEED_BATCH else basis.remarks
        last_seen = {
            m: previous
            for m, (previous, state) in metadata.items()
            if state == self._state(m)
        }
        sources = _SourceState(fingerprints, last_seen)
        if not days and sources.months_unchanged(self._sources) == months:
            return set()
        for month in months - last_seen.keys():
            write_file(spark, f"{self._own_months}/{month}", b"")
        with Scratch(spark) as scratch:
            months_to_check = months - sources.months_unchanged(_TURNOVER_SOURCES)
            repriced = basis.renew(self._ledger, months_to_check, scratch)
            updated_months = self._store(
                self._revision(batch_id, days, basis, repriced), sources, scratch
            )
        basis.settle(
            basis.recorded | days, {m: (fingerprints, self._state(m)) for m in months}
        )
        return updated_months

    def _state(self, month: date) -> str:
        """Return a digest of any state this job type stores for a month besides turnover."""
        return ""

    def _revision(
        self,
        batch_id: int | None,
        days: set[date],
        basis: Basis,
        repriced: RevaluationScope,
    ) -> _PendingUpdate:
        """Revalue batch and repriced accounts on settled days, and all accounts on other days."""
        settled_days = (
            basis.settled - days if batch_id == _SEED_BATCH else basis.settled
        )
        batch_spans = self._inbox.landed(batch_id, days & settled_days).selectExpr(
            "account_rk", f"on_date AS {START}", f"on_date AS {END}"
        )
        scope = RevaluationScope(
            whole=(days | basis.recorded) - settled_days,
            partly=days.union(repriced.partly) & settled_days,
            spans=batch_spans.union(repriced.spans) if repriced.partly else batch_spans,
        )
        (daily_sums, _), turnover_split, valuation_ledger = run_concurrently(
            self.warehouse.spark,
            partial(scope.split, self._inbox.read),
            partial(scope.split, self.warehouse.turnover.read),
            lambda: scope.narrowed(basis.applied_to(self._ledger)),
        )
        revalued_df = turnover_from_sums(
            daily_sums, valuation_ledger, scope.days, self._rules
        )
        return _PendingUpdate(
            basis.months, scope, revalued_df, *turnover_split, repriced
        )

    def _store(
        self, update: _PendingUpdate, sources: _SourceState, scratch: Scratch
    ) -> set[date]:
        if days := update.due.days:
            self.warehouse.turnover.replace(update.revalued.union(update.carried), days)
        return set(map(month_start, days))


class TrialBalanceRefresh(TurnoverRefresh):
    """Extends ``TurnoverRefresh`` to rebuild the affected months' reports and log each load.

    Reports are built from stored monthly facts per account. These are aggregated once, then updated
    incrementally from the rows each batch revalues. An account is reaggregated only if its
    versions, rates or opening balance have changed, and only for the affected months. A month is
    reported as of its last day unless ``report_dates`` specifies another day in that month.
    """

    _sources = _REPORT_SOURCES

    def __init__(
        self,
        warehouse: Warehouse,
        ledger: Ledger,
        rules: Rules = STANDARD,
        report_dates: Iterable[date] = (),
    ):
        super().__init__(warehouse, ledger, rules)
        self._report_dates = {month_start(day): day for day in report_dates}
        by_month = Partitioning("from_date", rebalanced=False)
        self._facts = warehouse.table("account_facts", ACCOUNT_FACTS, by_month)

    def result(self) -> DataFrame:
        """Return the report mart."""
        return self.warehouse.report.read()

    def _state(self, month: date) -> str:
        partition_path = f"{self._facts.path}/{self._facts.partitioning.folder(month)}"
        files = sorted(list_data_entries(self.warehouse.spark, partition_path))
        return digest(self._rules, self._dates([month]), files)

    def _store(
        self, update: _PendingUpdate, sources: _SourceState, scratch: Scratch
    ) -> set[date]:
        warehouse = self.warehouse
        days = update.due.days
        known_months = set(sources.seen)
        changes = update.revalued.selectExpr("*", "1 AS sign")
        changes, (accounts, restated_months) = run_concurrently(
            warehouse.spark,
            partial(scratch.save, changes.union(update.outdated.selectExpr("*", "-1"))),
            partial(self._to_restate, sources, update.repriced, scratch),
        )
        new_months = update.months - known_months
        if not (
            updated_months := {*map(month_start, days), *restated_months, *new_months}
        ):
            return updated_months
        updated_turnover = changes.filter("sign = 1").drop("sign").union(update.carried)

        def read_turnover(months: set[date]) -> DataFrame:
            other_days = {
                day for month in months for day in days_of_month(month)
            }.difference(days)
            return warehouse.turnover.read(other_days).union(updated_turnover)

        fact_dfs, existing_facts = [], self._facts.read(
            (updated_months & known_months) - restated_months
        )
        if restated_months:
            fact_dfs.append(
                self._facts_of(
                    accounts, read_turnover(restated_months), restated_months
                )
            )
            existing_facts = existing_facts.union(
                _filter_by_accounts(
                    self._facts.read(restated_months), accounts, "left_anti"
                )
            )
        if new_months:
            fact_dfs.append(
                account_facts(
                    self._ledger, read_turnover(new_months), self._dates(new_months)
                )
            )
        if update.due.partly:
            # Materialize first: carried-over rows come from files overwritten during the write.
            fact_dfs = list(map(scratch.save, fact_dfs))

        def write_facts() -> None:
            corrected_dfs = (
                [corrected_facts(existing_facts, changes)]
                if updated_months & known_months
                else []
            )
            self._facts.replace(
                reduce(DataFrame.union, fact_dfs + corrected_dfs), updated_months
            )

        write_turnover = partial(store_turnover, warehouse, updated_turnover, days)
        run_concurrently(warehouse.spark, write_turnover, write_facts)
        reports = build_report_from_facts(self._facts.read(updated_months), self._rules)
        store_reports(warehouse, reports, self._dates(updated_months))
        return updated_months

    def _to_restate(
        self, sources: _SourceState, repriced: RevaluationScope, scratch: Scratch
    ) -> tuple[DataFrame | None, set[date]]:
        """Return the accounts and months whose facts must be recomputed after source changes."""
        if not (
            months := sources.seen.keys() - sources.months_unchanged(self._sources)
        ):
            return None, set()
        accounts = misstated_accounts(
            self._facts.read(months), self._ledger, self._dates(months)
        )
        if repriced.partly:
            accounts = accounts.union(repriced.spans.selectExpr("account_rk", "NULL"))
        accounts, stale_months = scratch.save_measured(
            accounts.distinct(), collect_set("from_date")
        )
        return accounts.drop("from_date"), months & {
            *stale_months,
            *map(month_start, repriced.partly),
        }

    def _facts_of(
        self, accounts: DataFrame, turnover: DataFrame, months: set[date]
    ) -> DataFrame:
        ledger = self._ledger
        for name in ("md_account_d", "ft_balance_f"):
            ledger = ledger.with_table(
                name, _filter_by_accounts(ledger.table(name), accounts)
            )
        turnover, accounts = broadcast_or_copartition(turnover, accounts, "account_rk")
        filtered_turnover = turnover.join(accounts, "account_rk", "left_semi")
        return account_facts(ledger, filtered_turnover, self._dates(months))

    def _dates(self, months: Iterable[date]) -> list[date]:
        return [
            self._report_dates.get(month, month_end(month)) for month in sorted(months)
        ]


def _filter_by_accounts(
    rows: DataFrame, accounts: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_skewed(rows, broadcast_if_small(accounts), ["account_rk"], how)
