"""Graph analysis plans for the account network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import grouping, network
from ledgerloom.plans.defaults import INSPECTION_DAY
from ledgerloom.sources.ledger import Ledger


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by bidirectional transfers."""
    return grouping.two_way_groups(Ledger.from_parquet(spark, data_dir).postings)


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly post to each other."""
    return grouping.communities(Ledger.from_parquet(spark, data_dir).postings)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the posting graph."""
    return network.flow_rank(Ledger.from_parquet(spark, data_dir).postings)


def funds_trace(
    spark: SparkSession, data_dir: str, day: date = INSPECTION_DAY
) -> DataFrame:
    """Find accounts reachable from a day's ten largest postings, with earliest arrival times."""
    return network.trace_funds(Ledger.from_parquet(spark, data_dir).postings, day)
