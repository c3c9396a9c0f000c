"""Generate small input tables with ties, nulls, duplicates, overlaps and boundary values.

All data is synthetic, including the deliberately malformed files and log lines.
Values are drawn from narrow ranges so that otherwise rare collisions occur frequently.
"""

from datetime import datetime, timedelta
from random import Random

from ledgerloom.schemas import REPORT, REPORT_LINE_KEYS, REPORT_PERIOD

_DATES = """1999-01-01 2017-11-30 2017-12-01 2017-12-31 2018-01-01 2018-01-01 2018-01-01 2018-01-14
    2018-01-15 2018-01-16 2018-01-31 2018-02-01 2018-02-28 2018-03-01""".split()
_ENDS = [*_DATES[1:], *["2050-12-31"] * 12, "9999-12-31"]
_BUSY_DAYS = (
    """2017-11-30 2017-12-01 2017-12-31 2018-01-01 2018-01-08 2018-01-14 2018-01-15
    2018-01-15 2018-01-16 2018-01-16 2018-01-17 2018-01-18 2018-01-22 2018-01-29 2018-01-30
    2018-01-31 2018-02-01 2018-02-17 2018-02-18 2018-02-28 2018-03-01""".split()
)
_TIMES = """00:00:00 00:00:00 00:00:30 00:01:00 00:02:00.000001 00:15:00 00:59:59.999999 23:10:00
    23:59:30 23:59:59.999999""".split()
_AMOUNTS = [
    *["100"] * 12,
    "250",
    "250",
    "0",
    "-40",
    "0.00000001",
    "1234567.12345678",
    "99000000",
]
_NUMBERS = [
    "10001001",
    "10001002",
    "10002001",
    "20002",
    "301",
    " 10001",
    "99999000",
    "ЖЖ📄📄📄📄",
]
_TYPES = [*"AAAAAAPPPPPP", "a", "А", "X"]
_TEXTS = [
    "А",
    "А",
    "A",
    "P",
    "P",
    " В",
    "A ",
    "NULL",
    'Б, "я"',
    "Д\\",
    '"',
    "#1",
    "x\ry",
    "📄",
]
_NUMBER_TEXTS = [
    "10.5",
    "10.50",
    "-3",
    " 7 ",
    "0E-8",
    "+1.5e+3",
    "5e-9",
    "-0.000000015",
    "1e-7",
]
_BAD_NUMBERS = [
    "1,5",
    "NaN",
    ".5",
    "5.",
    "1e15",
    "999999999999999.999999995",
    "\t1",
    " ",
    "١",
    "1e",
]
_DATE_TEXTS = ["2017-09-01", "2017-09-30", " 2017-09-30 ", "2017-12-31", "1500-02-28"]
_BAD_DATES = [
    "2017-02-29",
    "2017-9-01",
    "01.09.2017",
    "2017-09-01 00:00",
    "2017-09",
    "0000-01-01",
]
_RATES = ["1", "0.5", "57.12345678", "0.00000001", "60", "0"]
_REQUESTS = ["", " ", "a\nb", "📄" * 3999, "я" * 4000, "📄" * 4001, "📄" * 8001]
_FILE_NAMES = [*["hot"] * 5, "Hot", "", "#a\nb", *(f"branch_{n}" for n in range(15))]
_FILE_FAULTS = [
    *[None] * 14,
    "name",
    "twice",
    "short",
    "blank",
    "quote",
    "value",
    "value",
]
_TRANSFERS = [
    "Starting export operation",
    "Export operation completed",
    "Starting import operation",
    "Import operation completed",
    "starting export operation",
]
_LOG_TEXTS = [
    "[BEGIN] fill(i_OnDate => date '2018-01-15');",
    "[BEGIN] 2018-02-30 then 2018-01-01",
    "[BEGIN] 12018-01-155",
    " [BEGIN]",
    "insert",
    "insert ",
    "[END] inserted 007 rows.",
    "[END] inserted 1234567890123456789 rows.",
    "[END] inserted 5 rows.\n",
    "",
    "📄" * 2000,
    "[BEGIN]".ljust(4000),
    *["📄" * 4000] * 6,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    gen = _EdgeCaseRowGenerator(seed)
    return {
        "ft_posting_f": gen.with_copies(map(gen.posting, gen.ids(900))),
        "ft_balance_f": gen.with_copies(gen.balance() for _ in range(250)),
        "md_account_d": gen.with_copies(gen.account_versions()),
        "md_currency_d": gen.with_copies(gen.currency() for _ in range(20)),
        "md_exchange_rate_d": gen.with_copies(gen.rate() for _ in range(24)),
        "md_ledger_account_s": gen.with_copies(gen.ledger_account() for _ in range(20)),
        "stg_account_changes": gen.with_copies(map(gen.change, gen.ids(70))),
        "stg_balance_fixes": gen.with_copies(map(gen.fix, gen.ids(150))),
        "f101_files": list(map(gen.report_file, gen.ids(90))),
        "lg_messages": list(map(gen.log_row, gen.ids(400))),
        "lg_pending": list(map(gen.request, gen.ids(40))),
        "import_export_logs": list(map(gen.transfer, gen.ids(60))),
    }


class _EdgeCaseRowGenerator(Random):
    """Generate random rows for each input table, one row at a time."""

    def pick(self, values, nulls=0.05):
        return None if self.random() < nulls else self.choice(list(values))

    def ids(self, count):
        return self.sample(range(-count // 10, 5 * count), count)

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def account(self):
        return self.pick([1, 1, 1, 2, 2, 3] if self.random() < 0.7 else range(1, 41))

    def attributes(self):
        return self.pick(_NUMBERS), self.pick(_TYPES), self.pick(range(1, 7))

    def validity(self):
        return self.pick(_DATES), self.pick(_ENDS)

    def posting(self, posting_id):
        booked = self.pick([f"{self.choice(_BUSY_DAYS)} {self.choice(_TIMES)}"])
        entered = self.pick(
            [booked, booked, booked, "2018-01-31 23:59:59.999999", "2018-02-01"]
        )
        credit = self.pick(_AMOUNTS)
        debit = credit if self.random() < 0.8 else self.pick(_AMOUNTS)
        return (
            posting_id,
            booked,
            self.account(),
            self.account(),
            credit,
            debit,
            entered,
        )

    def balance(self):
        return (
            self.pick(_DATES[1:4] * 3 + _DATES),
            self.pick(range(1, 43)),
            self.pick(_AMOUNTS),
        )

    def account_versions(self):
        for key, account_type in [(1, "A"), (2, "P"), (3, "A")] * 3:
            yield key, f"1000{key}01", account_type, key + 1, *self.validity()
        for key in (None, *range(4, 37)):
            base_number, account_type, currency = self.attributes()
            for _ in range(self.randint(1, 4)):
                number = self.pick([base_number, base_number, self.pick(_NUMBERS)])
                yield key, number, account_type, self.pick(
                    [currency, currency, 3]
                ), *self.validity()

    def currency(self):
        code = self.pick(["643", "810", "840", "643 "], nulls=0.2)
        return self.pick(range(1, 6)), code, *self.validity()

    def rate(self):
        return (
            self.pick([2, 3, 3, 4, 5, 7]),
            self.pick(_RATES, nulls=0.15),
            *self.validity(),
        )

    def ledger_account(self):
        code = self.pick([10001, 10002, 10003, 20002, 301])
        return code, self.pick("АБA", nulls=0.2), *self.validity()

    def change(self, change_id):
        effective_date = self.pick([*_DATES, "2050-12-31", "2051-01-01"])
        key = self.pick(range(20, 45))
        change_type = self.pick("UUUUCCuX")
        return change_id, key, effective_date, change_type, *self.attributes()

    def fix(self, fix_id):
        amount = self.pick(
            [*_NUMBER_TEXTS * 3, *_BAD_NUMBERS, "", "999999999999999.999999994"]
        )
        return fix_id, self.account(), self.pick(_DATE_TEXTS * 4 + _BAD_DATES), amount

    def request(self, request_id):
        return request_id, self.pick(_REQUESTS), self.pick([1, 3])

    def transfer(self, log_id):
        return log_id, self.pick(_BUSY_DAYS[:6]), self.pick(_TRANSFERS)

    def log_row(self, record_id):
        offset = timedelta(seconds=self.choice([0, 0, 0, 0, 0, 300, 300.000001, 600]))
        log_ts = self.pick([datetime(2018, 2, 17, 23, 58) + offset])
        pid = self.pick([1, 1, 2], nulls=0.2)
        start_ts = self.pick(_BUSY_DAYS[-5:-3], nulls=0.2)
        return (
            record_id,
            log_ts,
            pid,
            self.pick(_LOG_TEXTS),
            1,
            None,
            None,
            None,
            None,
            start_ts,
        )

    def report_file(self, file_id):
        dialect = self.pick(["plain", "plain", "quoted", "quoted", "Quoted"])
        eol = self.choice(["\n", "\r\n"])
        text = eol.join(map(",".join, self.report_lines(dialect))) + self.choice(
            [eol, eol, ""]
        )
        sent_ts = self.pick(_BUSY_DAYS[:3], nulls=0.2)
        content = self.pick([text] * 30 + ["", "\n"])
        return file_id, self.choice(_FILE_NAMES), sent_ts, dialect, content

    def report_lines(self, dialect):
        fault = self.choice(_FILE_FAULTS)
        columns = self.sample(REPORT.names, self.choice([1, 20, 29, 29, 29]))
        lines = [
            [self.field(self.choice([col, col.upper()]), dialect) for col in columns]
        ]
        for _ in range(self.randint(0, 5)):
            bad_col = self.pick(columns, nulls=0.5) if fault == "value" else None
            lines.append(
                [self.field(self.cell(col, col == bad_col), dialect) for col in columns]
            )
        if fault == "name":
            lines[0].append(self.choice([" chapter", ""]))
        elif fault == "twice":
            lines[0].append(lines[0][0].swapcase())
        elif fault == "short":
            self.choice(lines).pop()
        elif fault == "blank":
            lines.append([])
        elif fault == "quote":
            self.choice(lines)[-1] = self.choice(['"open', 'a"b', '"a"b', ' "a"'])
        return lines

    def cell(self, col, invalid):
        if col in REPORT_LINE_KEYS:
            return self.pick(
                ["10001", "10002", "301"] if col == "ledger_account" else _TEXTS, 0.1
            )
        if col in REPORT_PERIOD:
            return self.pick(_BAD_DATES if invalid else _DATE_TEXTS, 0.1)
        return self.pick(_BAD_NUMBERS if invalid else _NUMBER_TEXTS, 0.1)

    def field(self, text, dialect):
        if text is None:
            return self.choice(["", '""', "NULL" if dialect == "quoted" else ""])
        needs_quotes = dialect == "quoted" or any(char in text for char in ',"')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text
