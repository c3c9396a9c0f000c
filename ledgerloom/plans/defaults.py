"""Default dates and shared setup for plans."""

from datetime import date

from pyspark.sql import SparkSession

from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.warehouse import Warehouse

# Trial balance date; its month is the reporting period.
REPORT_DATE = date(2018, 1, 15)

# Date used for posting-level analysis.
INSPECTION_DAY = date(2018, 1, 16)

# The quarter covered by statements, calendars and ageing reports.
QUARTER_START = date(2017, 12, 1)
QUARTER_END = date(2018, 2, 28)

# Log entries before this date are archived.
ARCHIVE_CUTOFF = date(2018, 2, 1)

# A month for which branch reports are available.
BRANCH_MONTH = date(2017, 9, 1)


def create_scratch_environment(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Ledger]:
    """Create an empty scratch warehouse and load the ledger from ``data_dir``."""
    return Warehouse.in_scratch(spark), Ledger.from_parquet(spark, data_dir)
