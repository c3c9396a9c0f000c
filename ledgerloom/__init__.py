"""Ledger analytics on Apache Spark: turnover, trial balances, file exchange and controls."""

from ledgerloom.rules import CORRECTED, STANDARD, Rules
from ledgerloom.session import build_session
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.warehouse import Warehouse

__all__ = ["CORRECTED", "STANDARD", "Ledger", "Rules", "Warehouse", "build_session"]
