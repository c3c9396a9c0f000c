"""Graph algorithms on the account network: PageRank centrality and temporal fund tracing.

Each iteration consists of joins and aggregations, with results saved to the shared scratch
directory. To limit skew, a hub account's edges are only processed in partial aggregates and in
joins that adaptive query execution can split.
"""

from datetime import date
from functools import reduce
from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit

from ledgerloom.functions.days import to_calendar_date, in_dates
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.operators.postings import ACCOUNT_PAIR, deduplicate_postings
from ledgerloom.scratch import Scratch, materialize

# Number of propagation steps to run in one Spark job before saving the result.
_STEPS_PER_JOB = 5


def build_flow_edges(postings: DataFrame) -> DataFrame:
    """Count the ``postings`` from each debited ``node`` to each credited ``neighbour``."""
    without_self_loops = postings.filter("debet_account_rk <> credit_account_rk")
    edges = (
        deduplicate_postings(without_self_loops, *ACCOUNT_PAIR)
        .groupBy(*ACCOUNT_PAIR)
        .count()
    )
    return edges.toDF("node", "neighbour", "postings")


def flow_rank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over postings, redistributing the scores of dangling (never debited) nodes.

    The uniform share that every account receives depends on a global sum, which would cost an extra
    job per iteration. Because scores are linear in these shares, one unit of mass per account is
    propagated instead, several steps per job, and a weighted sum of the steps is taken at the end.
    """
    with Scratch(postings.sparkSession) as scratch:
        edges = scratch.save(build_flow_edges(postings))
        transitions = broadcast_if_small(scratch.save(_normalize_edge_weights(edges)))
        accounts = edges.selectExpr(
            "explode(array(node, neighbour)) AS node"
        ).distinct()
        checkpoints = [
            scratch.save(accounts.selectExpr("node", "1D AS mass", "0 AS step"))
        ]
        for steps in batched(range(1, iterations + 1), _STEPS_PER_JOB):
            mass, step_results = checkpoints[-1].filter(f"step = {steps[0] - 1}"), []
            for step in steps:
                mass = _propagate_mass(mass, transitions)
                step_results.append(mass.selectExpr("*", f"{step} AS step"))
            checkpoints.append(scratch.save(reduce(DataFrame.union, step_results)))
        all_steps = reduce(DataFrame.union, checkpoints)
        mass_by_step = dict(all_steps.groupBy("step").sum("mass").collect())
        weights = lit(_compute_step_weights(mass_by_step, iterations, damping))
        score = F.sum(col("mass") * weights[col("step")]).alias("score")
        return materialize(
            all_steps.groupBy(col("node").alias("account_rk")).agg(score)
        )


def trace_funds(postings: DataFrame, day: date, num_origins: int = 10) -> DataFrame:
    """Find accounts reachable from a day's largest credits via successively later postings.

    ``reached_at`` is the earliest arrival time and ``hops`` the minimum number of postings; they
    may come from different paths. Each hop expands only the accounts whose earliest arrival time
    improved in the previous hop.
    """
    valid_postings = postings.dropna(subset=["oper_date", "credit_account_rk"])
    day_credits = valid_postings.filter(
        in_dates("oper_date", [day]) & col("credit_amount").isNotNull()
    )
    reached = (
        deduplicate_postings(
            day_credits, "oper_date", "credit_account_rk", "credit_amount"
        )
        .orderBy(desc("credit_amount"), "posting_id")
        .limit(num_origins)
        .groupBy(col("credit_account_rk").alias("account_rk"))
        .agg(F.min("oper_date").alias("reached_at"))
        .selectExpr("*", "1 AS hops", "true AS improved")
    )
    in_range = valid_postings.filter(to_calendar_date("oper_date") >= lit(day)).dropna(
        subset="debet_account_rk"
    )
    edges = in_range.selectExpr(
        "debet_account_rk AS account_rk", "credit_account_rk", "oper_date"
    )
    with Scratch(postings.sparkSession) as scratch:
        saved_edges = scratch.save(edges)
        for hop in count(2):
            expanded = _expand_frontier(reached, saved_edges, hop)
            reached, frontier_size = scratch.save_measured(
                expanded, count_if("improved")
            )
            if not frontier_size:
                return materialize(reached.drop("improved"))


def _expand_frontier(reached: DataFrame, edges: DataFrame, hop: int) -> DataFrame:
    """Extend ``reached`` by one hop from its frontier, the accounts flagged as ``improved``."""
    frontier_edges = join_skewed(
        edges, broadcast_if_small(reached.filter("improved")), ["account_rk"]
    )
    arrivals = frontier_edges.filter("oper_date > reached_at").selectExpr(
        "credit_account_rk AS account_rk", "oper_date AS at", "int(NULL) AS known_hops"
    )
    return (
        arrivals.union(reached.drop("improved"))
        .groupBy("account_rk")
        .agg(
            expr("min(at) AS reached_at"),
            expr(f"coalesce(min(known_hops), {hop}) AS hops"),
            expr(
                "NOT min(at) <=> min(at) FILTER (WHERE known_hops IS NOT NULL) AS improved"
            ),
        )
    )


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Compute each edge's ``share`` of its source node's outgoing postings."""
    outgoing_totals = edges.groupBy("node").agg(F.sum("postings").alias("sent"))
    with_totals = join_skewed(edges, outgoing_totals, ["node"])
    return with_totals.selectExpr("node", "neighbour", "postings / sent AS share")


def _propagate_mass(mass: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate mass one step along the weighted edges and sum it per destination node."""
    by_destination = join_skewed(mass, transitions, ["node"]).groupBy(
        col("neighbour").alias("node")
    )
    return by_destination.agg(expr("sum(mass * share) AS mass"))


def _compute_step_weights(
    mass_by_step: dict[int, float], iterations: int, damping: float
) -> list[float]:
    """Compute the weight of each propagation step in the final scores, starting with step 0.

    In each iteration the uniform share is chosen so that the scores sum to 1.
    """
    num_accounts = mass_by_step.get(0, 1.0)
    weights = [1 / num_accounts]
    for _ in range(iterations):
        damped_weights = [damping * weight for weight in weights]
        propagated_mass = sum(
            weight * mass_by_step.get(step, 0.0)
            for step, weight in enumerate(damped_weights, 1)
        )
        weights = [(1 - propagated_mass) / num_accounts, *damped_weights]
    return weights
