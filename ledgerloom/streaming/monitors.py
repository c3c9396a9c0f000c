"""Streaming metrics and alerts computed from the posting feed and the load log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.functions.days import ONE_DAY, in_dates, week_start
from ledgerloom.operators import intraday, logs
from ledgerloom.operators.joins import join_skewed, bloom_semi_join
from ledgerloom.operators.matching import (
    IS_TRANSFER,
    REVERSAL_WINDOW,
    mirror_pairs,
    find_reversal_candidates,
)
from ledgerloom.operators.postings import (
    EXTREMES,
    get_dated_legs,
    compute_daily_extremes,
)
from ledgerloom.schemas import BIGINT, DATE, MONEY, POSTINGS, TEXT, TIME, build_schema
from ledgerloom.scratch import Scratch
from ledgerloom.session import setting
from ledgerloom.sources.layers import sparse_update_resolver
from ledgerloom.sources.tables import Partitioning
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.feeds import StreamingJob
from ledgerloom.streaming.inbox import append_idempotent, get_batch_table

_EXTREMES = build_schema(
    transaction_date=DATE, **dict.fromkeys(EXTREMES, MONEY), posting_rows=BIGINT
)
_BOOKINGS = StructType([field for field in POSTINGS if field.name != "entered_at"])
_ACCOUNT_DAY = ("account_rk", "on_date")
_POSITIONS = build_schema(
    account_rk=BIGINT,
    on_date=DATE,
    lowest_position=MONEY,
    lowest_at=TIME,
    highest_position=MONEY,
    closing_position=MONEY,
)
_DEBITS = build_schema(
    posting_id=BIGINT, oper_date=TIME, debet_account_rk=BIGINT, debet_amount=MONEY
)
_BURSTS = build_schema(
    account_rk=BIGINT, window_start=TIME, postings=BIGINT, debet_amount=MONEY
)
_PAIRS = build_schema(original_id=BIGINT, reversal_id=BIGINT, delay_micros=BIGINT)
_LOAD_STEPS = build_schema(
    pid=BIGINT,
    backend_start=TIME,
    record_id=BIGINT,
    date_time=TIME,
    step=TEXT,
    load_date=DATE,
    rows_inserted=BIGINT,
)
_LOAD_ALERTS = build_schema(record_id=BIGINT, pid=BIGINT, started_at=TIME, alert=TEXT)


class DailyMinMax(StreamingJob):
    """Track the minimum and maximum credit and debit amounts per day.

    The state is only one row per calendar day, so it is kept in Spark's state store.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "daily_extremes")
        self.table = warehouse.table("daily_extremes", _EXTREMES, Partitioning.whole())

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with the aggregates as of this micro-batch."""
        self.table.replace(batch_df)

    def result(self) -> DataFrame:
        """Return one row for each day that has postings."""
        return self.table.read()

    def _start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        # Every micro-batch commits every state partition, and two are enough for this small state.
        with setting(stream_df.sparkSession, "spark.sql.shuffle.partitions", "2"):
            return super()._start(
                compute_daily_extremes(stream_df), "complete", **trigger
            )


class IntradayPositions(StreamingJob):
    """Track each account's lowest, highest and closing net inflow per day."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "intraday_positions")
        self._inbox = self.inbox(
            "inbox_intraday_positions", _BOOKINGS, "oper_date", rebalanced=False
        )
        resolver = sparse_update_resolver(_ACCOUNT_DAY)
        partitioning = Partitioning.by_week("on_date", rebalanced=False)
        self.table = self.maintain(
            warehouse.layered("intraday_positions", _POSITIONS, resolver, partitioning)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute each affected account-day, since a late leg shifts all later positions."""
        dated_df = batch_df.select(_BOOKINGS.names).filter("oper_date IS NOT NULL")
        posting_dates = self._inbox.land(dated_df, batch_id)
        affected_keys_df = get_dated_legs(batch_df).select(*_ACCOUNT_DAY).dropna()
        stored_legs_df = get_dated_legs(self._inbox.read(posting_dates)).drop(
            "other_account_rk"
        )
        is_new = col("batch_id") == batch_id
        with Scratch(self.warehouse.spark) as scratch:
            prior_legs_df = scratch.save(
                bloom_semi_join(stored_legs_df.filter(~is_new), affected_keys_df)
            )
            legs_df = stored_legs_df.filter(is_new).unionByName(prior_legs_df)
            self.table.add(intraday.intraday_positions(legs_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row for each account and day that has a posting leg."""
        return self.table.read()


class DebitVelocityMonitor(StreamingJob):
    """Alert on accounts with at least ``min_debits`` debits in a one-hour sliding window."""

    def __init__(self, warehouse: Warehouse, min_debits: int = 4):
        super().__init__(warehouse, "debit_bursts")
        self._at_least = min_debits
        self._inbox = self.inbox("inbox_debit_bursts", _DEBITS, "oper_date")
        self.table = warehouse.table(
            "debit_bursts", _BURSTS, Partitioning.by_week("window_start")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute windows for the accounts and window start dates affected by this batch."""
        debits_df = batch_df.select(_DEBITS.names).dropna(
            subset=["oper_date", "debet_account_rk"]
        )
        posting_dates = self._inbox.land(debits_df, batch_id)
        # A window may start on the day before a posting, and end on the day after its start.
        start_dates = {*posting_dates, *(day - ONE_DAY for day in posting_dates)}
        history_df = self._inbox.read(
            {*start_dates, *(day + ONE_DAY for day in start_dates)}
        )
        accounts_df = debits_df.select("debet_account_rk").distinct()
        account_debits_df = join_skewed(
            history_df, accounts_df, ["debet_account_rk"], "left_semi"
        )
        bursts_df = intraday.debit_bursts(account_debits_df, self._at_least)
        is_recomputed = in_dates("window_start", start_dates)
        is_replaced = is_recomputed & expr("account_rk = debet_account_rk")
        unchanged_df = self.table.read(map(week_start, start_dates)).join(
            accounts_df, is_replaced, "left_anti"
        )
        self.table.replace(unchanged_df.unionByName(bursts_df.filter(is_recomputed)))

    def result(self) -> DataFrame:
        """Return one alert per account and window."""
        return self.table.read()


class ReversalPairs(StreamingJob):
    """Match postings to reversals booked within seven days, regardless of arrival order."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "reversal_pairs")
        self._inbox = self.inbox(
            "inbox_reversal_pairs", _BOOKINGS, "oper_date", rebalanced=False
        )
        self.table = get_batch_table(warehouse, "reversal_pairs", _PAIRS)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append only the pairs completed by this batch, so each is emitted exactly once."""
        transfers_df = batch_df.select(_BOOKINGS.names).filter(IS_TRANSFER)
        posting_dates = self._inbox.land_unseen(transfers_df, batch_id, "posting_id")
        day_offsets = range(-REVERSAL_WINDOW.days, REVERSAL_WINDOW.days + 1)
        history_df = self._inbox.read(
            {day + timedelta(offset) for day in posting_dates for offset in day_offsets}
        )
        landed_df = history_df.filter(f"batch_id = {batch_id}")
        with Scratch(self.warehouse.spark) as scratch:
            candidates_df = scratch.save(
                find_reversal_candidates(history_df, of=batch_df)
            )
            new_df = scratch.save(find_reversal_candidates(landed_df, of=candidates_df))
            prior_df = candidates_df.filter(f"batch_id < {batch_id}")
            pairs_df = mirror_pairs(candidates_df, new_df).union(
                mirror_pairs(new_df, prior_df)
            )
            append_idempotent(self.table, pairs_df, batch_id)

    def result(self) -> DataFrame:
        """Return all reversal pairs found so far."""
        return self.table.read().drop("batch_id")


class UnfinishedLoads(StreamingJob):
    """Alert on loads that run longer than ``max_duration``, measured in the log's event time.

    A late-arriving row can complete a load or split one in two, so an alert may be retracted.
    """

    def __init__(
        self, warehouse: Warehouse, max_duration: timedelta = timedelta(minutes=5)
    ):
        super().__init__(warehouse, "unfinished_loads")
        self._allowed = max_duration
        self._inbox = self.inbox("inbox_load_steps", _LOAD_STEPS, "backend_start")
        self._clock = warehouse.table(
            "load_clock", build_schema(date_time=TIME), Partitioning.whole()
        )
        self._suspects = warehouse.table(
            "suspect_loads",
            build_schema(_LOAD_ALERTS, backend_start=TIME),
            Partitioning.by_week("backend_start"),
        )
        self.table = warehouse.table(
            "load_alerts", _LOAD_ALERTS, Partitioning.by_month("started_at")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-evaluate all sessions in the affected weekly partitions and advance event time."""
        session_dates = self._inbox.land(
            logs.parse_load_steps(batch_df).filter("step IN ('begin', 'end')"), batch_id
        )
        weeks = {day and week_start(day) for day in session_dates}
        runs_df = logs.summarise_load_runs(self._inbox.table.read(weeks))
        self._suspects.replace(logs.suspect_loads(runs_df, self._allowed), weeks)
        event_times_df = self._clock.read().union(batch_df.select("date_time"))
        self._clock.replace(event_times_df.agg(F.max("date_time").alias("date_time")))
        max_event_time = self._clock.read().first().date_time
        if max_event_time is not None:
            self.table.replace_all(
                logs.find_overdue_loads(
                    self._suspects.read(), max_event_time, self._allowed
                )
            )

    def result(self) -> DataFrame:
        """Return one alert per overdue load: 'slow' if it ended late, 'no_end' if unfinished."""
        return self.table.read()
