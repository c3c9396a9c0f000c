"""Predict a posting's reversal probability with logistic regression on row-level features.

All features are low-cardinality categoricals, so counts per combination of levels are sufficient
statistics for the fit. Spark aggregates the postings into that bounded table in one pass. The
counts are integers, so the fit does not depend on how the data is partitioned.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, lit

from ledgerloom.functions.days import to_calendar_date
from ledgerloom.operators.matching import (
    IS_TRANSFER,
    REVERSAL_WINDOW,
    find_reversed_posting_ids,
)


class Feature(NamedTuple):
    """A categorical feature: SQL that maps a posting to a level from 0 to ``levels`` - 1."""

    level: str
    levels: int


def _is_multiple_of_100_sql(amount: str) -> str:
    return f"int(bigint({amount}) % 100 = 0 AND bigint({amount}) = {amount})"


FEATURES = {
    "hour": Feature("hour(oper_date)", 24),
    "weekend": Feature("int(weekday(oper_date) >= 5)", 2),
    "even_sums": Feature(
        f"{_is_multiple_of_100_sql('debet_amount')} + 2 * {_is_multiple_of_100_sql('credit_amount')}",
        4,
    ),
    "equal_sides": Feature("int(debet_amount = credit_amount)", 2),
    "digits": Feature("least(int(log10(greatest(debet_amount, 1))), 6)", 7),
    # Entry date: 0 = on or before the booking date, 1 = next day, 2 = later, 3 = unknown.
    "lateness": Feature(
        "nvl(int(sign(datediff(date(entered_at), date(oper_date)) - 1)) + 1, 3)", 4
    ),
}

_REG_PARAM = 1.0
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ReversalModel:
    """Log-odds model of a reversal, with an ``intercept`` and one weight per feature level."""

    intercept: float
    weights: list[list[float]]

    @classmethod
    def train(cls, postings: DataFrame, cutoff_date: date) -> "ReversalModel":
        """Train on postings whose outcome is known at the start of ``cutoff_date``."""
        history = postings.filter(IS_TRANSFER).filter(
            to_calendar_date("oper_date") < lit(cutoff_date)
        )
        feature_exprs = (
            f"{feature.level} AS {name}" for name, feature in FEATURES.items()
        )
        training_set = history.filter(
            to_calendar_date("oper_date") < lit(cutoff_date - REVERSAL_WINDOW)
        )
        reversed_ids = find_reversed_posting_ids(history).withColumn(
            "undone", lit(True)
        )
        counts = (
            training_set.selectExpr("posting_id", *feature_exprs)
            .dropDuplicates(["posting_id"])
            .join(reversed_ids, "posting_id", "left")
            .groupBy(array(*FEATURES))
            .agg(count("*"), count("undone"))
            .collect()
        )
        return cls._fit(sorted(counts))

    @classmethod
    def _fit(cls, counts: list) -> "ReversalModel":
        """Fit (levels, postings, reversals) rows using Newton's method with L2 regularization."""
        offsets = np.cumsum([1, *(feature.levels for feature in FEATURES.values())])
        design_matrix = np.zeros((len(counts), offsets[-1]))
        for row, (levels, _, _) in zip(design_matrix, counts, strict=True):
            row[[0, *(offsets[:-1] + levels)]] = 1
        num_postings, num_reversals = (
            np.array([group[1:] for group in counts], dtype=float).reshape(-1, 2).T
        )
        weights = np.zeros(offsets[-1])
        for _ in range(_MAX_NEWTON_STEPS):
            probs = 1 / (1 + np.exp(-design_matrix @ weights))
            gradient = (
                design_matrix.T @ (num_reversals - num_postings * probs)
                - _REG_PARAM * weights
            )
            hessian = (
                design_matrix.T * num_postings * probs * (1 - probs)
            ) @ design_matrix
            step = np.linalg.solve(
                hessian + _REG_PARAM * np.eye(len(weights)), gradient
            )
            weights += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        else:
            raise ArithmeticError(
                f"the fit did not converge in {_MAX_NEWTON_STEPS} steps"
            )
        intercept, *feature_weights = (
            part.tolist() for part in np.split(weights.round(6), offsets[:-1])
        )
        return cls(intercept[0], feature_weights)

    def score(self, postings: DataFrame) -> DataFrame:
        """Return each posting's reversal probability as ``risk``, or 0 if it is not reversible."""
        terms = (
            f"array({', '.join(f'{weight}D' for weight in weights)})[{feature.level}]"
            for feature, weights in zip(FEATURES.values(), self.weights, strict=True)
        )
        log_odds_sql = " + ".join([f"{self.intercept}D", *terms])
        risk_sql = f"if({IS_TRANSFER}, 1 / (1 + exp(-({log_odds_sql}))), 0D) AS risk"
        return postings.selectExpr("posting_id", risk_sql).distinct()
