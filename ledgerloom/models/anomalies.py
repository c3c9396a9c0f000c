"""Rank postings by anomaly score, with a reason that an auditor can verify.

The model is a set of histograms built from the postings themselves, one per feature. A posting's
*surprisal* for a feature is the negative log frequency of its value within its context, centred on
the context's mean. It is 0 for a typical posting and increases by 1 for each factor of e by which
a value is rarer. The anomaly score is the sum of the positive surprisals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.functions.days import to_calendar_date, micros_between
from ledgerloom.functions.text import ledger_code
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.operators.ordered import position, add_running_aggregates
from ledgerloom.operators.postings import TRANSFER, deduplicate_postings
from ledgerloom.operators.valuation import InForce
from ledgerloom.scratch import Scratch, materialize
from ledgerloom.sources.ledger import Ledger


def _magnitude_bin_sql(value: str) -> str:
    """Return SQL that bins a number by sign and base-4 order of magnitude."""
    return f"int(sign({value}) * ceil(log(4, 1 + abs({value}))))"


# Maps each feature to (context expressions to condition on, value expressions to count).
ANOMALY_FEATURES = {
    "amount": (
        ("debit_ledger", "debet_currency_rk"),
        (_magnitude_bin_sql("debet_amount"), "credit_amount IS NULL"),
    ),
    "time": (("weekday(oper_date) >= 5",), ("hour(oper_date)",)),
    "lateness": (("oper_date IS NULL",), (_magnitude_bin_sql("late_micros / 6e7"),)),
    "pair": (("debet_account_rk",), ("credit_account_rk",)),
}


def rank_anomalies(ledger: Ledger) -> DataFrame:
    """Return every posting with its 1-based ``anomaly_rank``, ``score`` and main ``reason``."""
    surprisal_cols = [f"{feature}_surprise" for feature in ANOMALY_FEATURES]
    score_sql = " + ".join(f"greatest({column}, 0)" for column in surprisal_cols)
    reasons_sql = ", ".join(
        f"struct({name}_surprise AS surprise, '{name}' AS aspect)"
        for name in ANOMALY_FEATURES
    )
    with Scratch(ledger.postings.sparkSession) as scratch:
        enriched = binned = scratch.save(_bin_postings(ledger))
        model = scratch.save(
            _compute_surprisal(scratch.save(_build_histograms(binned)))
        )
        for feature in ANOMALY_FEATURES:
            # Save each histogram separately so small ones can be broadcast even if one is large.
            join_keys = [f"{feature}_context", f"{feature}_value"]
            bins = model.filter(col("aspect") == feature).drop("aspect")
            lookup = scratch.save(bins.toDF(*join_keys, f"{feature}_surprise"))
            enriched = enriched.join(broadcast_if_small(lookup), join_keys, "left")
        result_exprs = (
            f"{score_sql} AS score",
            f"greatest({reasons_sql}).aspect AS reason",
        )
        scored = materialize(
            enriched.selectExpr("posting_id", *result_exprs, *surprisal_cols)
        )
    with_sort_key = scored.withColumn("falling", -col("score"))
    ranked = add_running_aggregates(
        with_sort_key, [], ["falling", "posting_id"], anomaly_rank=position()
    )
    return ranked.select(
        "posting_id", "anomaly_rank", "score", "reason", *surprisal_cols
    )


def _bin_postings(ledger: Ledger) -> DataFrame:
    """Return each posting's context and value for every feature, as 64-bit hashes."""

    def hash_sql(exprs: tuple[str, ...]) -> str:
        return f"xxhash64({', '.join(f'{expr}, ({expr}) IS NULL' for expr in exprs)})"

    postings = deduplicate_postings(
        ledger.postings, "oper_date", "entered_at", *TRANSFER
    )
    dated = postings.withColumn("on_date", to_calendar_date("oper_date"))
    enriched = InForce(ledger, "account_number", "currency_rk").attributes(
        dated, "debet_"
    )
    derived_cols = {
        "debit_ledger": ledger_code("debet_account_number"),
        "late_micros": micros_between("oper_date", "entered_at"),
    }
    return enriched.withColumns(derived_cols).selectExpr(
        "posting_id",
        *(
            f"{hash_sql(context)} AS {feature}_context"
            for feature, (context, _) in ANOMALY_FEATURES.items()
        ),
        *(
            f"{hash_sql(value)} AS {feature}_value"
            for feature, (_, value) in ANOMALY_FEATURES.items()
        ),
    )


def _build_histograms(binned: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{feature}', {feature}_context, {feature}_value"
        for feature in ANOMALY_FEATURES
    )
    unpivoted = binned.selectExpr(
        f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (aspect, context, value)"
    )
    return unpivoted.groupBy("aspect", "context", "value").count()


def _compute_surprisal(histograms: DataFrame) -> DataFrame:
    """Compute each bin's surprisal. Logs are summed as decimals to keep scores deterministic."""
    log_count_sql = "CAST(ln(count) AS decimal(8,6))"
    context_means = histograms.groupBy("aspect", "context").agg(
        F.expr(f"double(sum(count * {log_count_sql})) / sum(count) AS typical")
    )
    return join_skewed(histograms, context_means, ["aspect", "context"]).selectExpr(
        "aspect", "context", "value", f"round(typical - {log_count_sql}, 6) AS surprise"
    )
