"""Accounting rules for computing turnover and trial balances."""

from dataclasses import dataclass

# Rouble currency codes: current and pre-1998.
DOMESTIC_CODES = ("643", "810")

# An account number starts with the code of its ledger account.
LEDGER_CODE_LENGTH = 5

# Account characteristics, as uppercase Latin letters. Debits increase assets and credits increase
# liabilities.
ASSET = "A"
LIABILITY = "P"


@dataclass(frozen=True)
class Rules:
    """Flags for three independent corrections to the standard calculation.

    symmetric_fx: convert debits the same way as credits. When disabled, a debit with a missing
        rate or a rate of exactly 1 has a null rouble amount, so domestic debit turnover is omitted.
    any_account_version: join legs to every valid account version. When disabled, only versions
        that start in the posting's month are included.
    opening_once: count each opening balance once. When disabled, it is counted once for each day
        on which the account has turnover.
    """

    symmetric_fx: bool = False
    any_account_version: bool = False
    opening_once: bool = False


STANDARD = Rules()
CORRECTED = Rules(symmetric_fx=True, any_account_version=True, opening_once=True)
