"""Exactly-once ingestion of postings, report files and account changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from ledgerloom import schemas
from ledgerloom.functions.days import to_calendar_date
from ledgerloom.operators import corrections
from ledgerloom.operators.editions import get_latest_editions
from ledgerloom.operators.postings import completeness_status
from ledgerloom.schemas import INT, TEXT, TIME, build_schema
from ledgerloom.scratch import Scratch
from ledgerloom.sources.layers import latest_batch_resolver
from ledgerloom.sources.report_files import check_files, refusals
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.feeds import StreamingJob
from ledgerloom.streaming.inbox import append_idempotent, get_batch_table

_VALIDATED_POSTINGS_SCHEMA = build_schema(schemas.POSTINGS, status=TEXT, days_late=INT)


class PostingIngestion(StreamingJob):
    """Deduplicates postings, stores complete ones by day and quarantines the rest with a reason."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "posting_intake")
        self.accepted = self.inbox(
            "accepted_postings", _VALIDATED_POSTINGS_SCHEMA, "oper_date", daily=True
        )
        self.quarantine = self.inbox(
            "quarantined_postings", _VALIDATED_POSTINGS_SCHEMA, "oper_date"
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate a batch and route new postings to the accepted or quarantine table."""
        days_late = datediff(
            to_calendar_date("entered_at"), to_calendar_date("oper_date")
        )
        validated_df = batch_df.withColumns(
            {"status": completeness_status(), "days_late": days_late}
        )
        self.accepted.land_unseen(
            validated_df.filter("status = 'accepted'"), batch_id, "posting_id"
        )
        self.quarantine.land_unseen(
            validated_df.filter("status <> 'accepted'"), batch_id, "posting_id"
        )

    def result(self) -> DataFrame:
        """Return all postings ingested so far, with their ``status`` and ``days_late``."""
        return self.accepted.read().unionByName(self.quarantine.read()).drop("batch_id")


def _resolve_latest_versions(layers: DataFrame) -> DataFrame:
    return get_latest_editions(latest_batch_resolver(["file_id"])(layers))


class ReportIngestion(StreamingJob):
    """Keeps the latest accepted edition of each branch report, and records rejected files.

    Each edition's header is stored as line 1, so an edition with no data lines still supersedes
    older editions that arrive after it.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "report_intake")
        schema = build_schema(
            build_schema(file_name=TEXT), schemas.IMPORTED_REPORT, sent_at=TIME
        )
        self.store = self.maintain(
            warehouse.layered("current_reports", schema, _resolve_latest_versions)
        )
        self.refused = get_batch_table(
            warehouse, "refused_arrivals", schemas.REJECTED_FILES
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's latest editions without reading or rewriting existing data."""
        with Scratch(self.warehouse.spark) as scratch:
            validation = check_files(batch_df, scratch)
            self.store.add(
                get_latest_editions(validation.accepted_with_headers), batch_id
            )
            append_idempotent(self.refused, refusals(validation.verdicts), batch_id)

    def result(self) -> DataFrame:
        """Return the data lines of the current editions."""
        return self.store.read().filter("line_no > 1").drop("sent_at")


class AccountIntake(StreamingJob):
    """Maintains the table of open accounts from an out-of-order change feed.

    Each account's latest change is retained. A closure acts as a tombstone, so an older update that
    arrives late cannot reopen the account.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "account_intake")
        schema = schemas.ACCOUNT_CHANGES
        resolver = corrections.deciding_changes
        self.decisions = self.maintain(
            warehouse.layered("account_states", schema, resolver)
        )

    def seed(self, accounts: DataFrame, as_of_date: date) -> "AccountIntake":
        """Load the account versions effective on ``as_of_date``, unless the job has started."""
        if not self.has_started():
            self.decisions.add(
                corrections.open_accounts_as_updates(accounts, as_of_date), -1
            )
        return self

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append each account's latest valid change without reading or rewriting existing data."""
        valid_df = corrections.validate_account_changes(batch_df, latest=None).filter(
            "reason IS NULL"
        )
        self.decisions.add(corrections.deciding_changes(valid_df), batch_id)

    def result(self) -> DataFrame:
        """Return the open accounts, each with the ID of its latest change."""
        open_accounts = self.decisions.read().filter(
            col("change_type") == corrections.UPDATE
        )
        return open_accounts.select(
            "account_rk", *schemas.ACCOUNT_ATTRIBUTES, "change_id"
        )
