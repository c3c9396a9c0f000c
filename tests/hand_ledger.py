"""A synthetic bank ledger small enough to verify by hand.

Account 1 is a rouble asset and account 2 a dollar liability. Account 3 is a rouble asset whose
version took effect in December. The USD/RUB rate is 50 through 9 January and 60 afterwards.
"""

from tests.support import OPEN_END_DATE, make_ledger

SAMPLE_TABLES = {
    "md_currency_d": [
        (1, "643", "2000-01-01", OPEN_END_DATE),
        (2, "840", "2000-01-01", OPEN_END_DATE),
    ],
    "md_ledger_account_s": [
        (code, "А", "2000-01-01", OPEN_END_DATE) for code in (10001, 10002, 10003)
    ],
    "md_exchange_rate_d": [
        (2, 50, "2018-01-01", "2018-01-09"),
        (2, 60, "2018-01-10", "2018-01-31"),
    ],
    "md_account_d": [
        (1, "10001001", "A", 1, "2018-01-01", OPEN_END_DATE),
        (2, "10002001", "P", 2, "2018-01-01", OPEN_END_DATE),
        (3, "10003001", "A", 1, "2017-12-01", OPEN_END_DATE),
    ],
    "ft_balance_f": [
        ("2017-12-31", 1, 1000),
        ("2017-12-31", 2, 10),
        ("2017-12-31", 3, 70),
    ],
    "ft_posting_f": [
        (1, "2018-01-09 23:59:59.999999", 2, 1, 2, 100),
        (2, "2018-01-10 00:00:00", 1, 2, 180, 3),
        (3, "2018-01-10 12:00:00", 3, 9, 5, None),
    ],
}

EXPECTED_SAMPLE_TURNOVER = [
    ("2018-01-09", 1, None, None, 100, None),
    ("2018-01-09", 2, 2, 100, None, None),
    ("2018-01-10", 1, 180, 180, None, None),
    ("2018-01-10", 2, None, None, 3, 180),
]

# The rouble amount overflows the money type, so any load that includes this posting fails.
OVERFLOWING_POSTING = (9, "2018-01-10 09:00:00", 2, 1, 10**14, 1)


def make_sample_ledger(spark, **overrides):
    return make_ledger(spark, **{**SAMPLE_TABLES, **overrides})
