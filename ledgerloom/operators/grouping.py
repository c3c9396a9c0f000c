"""Connected components and communities of accounts, found by iterative graph contraction.

The graph shrinks at every level, and each level is saved to the shared scratch directory.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerloom.operators.joins import join_skewed
from ledgerloom.operators.network import build_flow_edges
from ledgerloom.scratch import Scratch, materialize

# Number of pointers each node follows when merging. Longer paths are left to the next level.
_POINTER_STEPS = 4

# One community in this many keeps its label at each level, which breaks up long merge chains.
_ANCHOR_SPACING = 16


def two_way_groups(postings: DataFrame) -> DataFrame:
    """Find connected components over two-way money flows, labelled by their smallest account key.

    At each level every node points to its neighbour with the lowest hash. The pointers soon lead to
    a pair that point at each other, and all nodes that end there merge. A star collapses at once
    and a chain shrinks by a constant factor, so the level count is logarithmic in component size.
    """
    canonical_edge = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    two_way_edges = (
        postings.selectExpr(
            "debet_account_rk AS node", "credit_account_rk AS neighbour"
        )
        .filter("node <> neighbour")
        .selectExpr(*canonical_edge, "node < neighbour AS upwards")
        .groupBy("node", "neighbour")
        .agg(expr("min(upwards) <> max(upwards) AS both"))
        .filter("both")
        .drop("both")
    )
    with Scratch(postings.sparkSession) as scratch:
        edges, edge_count = scratch.save_counted(two_way_edges)
        levels = []
        while edge_count or not levels:
            min_neighbour = expr(
                f"min_by(neighbour, xxhash64(neighbour, {len(levels)})) AS label"
            )
            paths = _follow_pointers(
                scratch.save(
                    _symmetrize_edges(edges).groupBy("node").agg(min_neighbour)
                )
            )
            levels.append(
                scratch.save(paths.selectExpr("node", "least(label, via) AS label"))
            )
            contracted = _relabel_edges(edges, levels[-1]).filter("node <> neighbour")
            edges, edge_count = scratch.save_counted(
                contracted.selectExpr(*canonical_edge).distinct()
            )
        members = materialize(_resolve_final_labels(levels))
    return _label_by_min_node(members).toDF("account_rk", "group_rk", "group_size")


def communities(postings: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Split accounts into high-modularity communities, labelled by their smallest account key.

    Whole communities are merged first, then individual accounts move to their best community. Each
    phase continues while a step raises modularity by the fraction ``min_gain``, and a step that
    lowers it is discarded. Ties are broken by hash or key, so the result is deterministic.
    """
    with Scratch(postings.sparkSession) as scratch:
        edges, leg_count = scratch.save_measured(
            _sum_edge_weights(_symmetrize_edges(build_flow_edges(postings))),
            F.sum("postings"),
        )
        search = _CommunitySearch(scratch, edges, leg_count or 1, min_gain)
        members = materialize(search.moved(search.merged()).labels)
    return _label_by_min_node(members).drop("size").toDF("account_rk", "community_rk")


class _CommunityAssignment(NamedTuple):
    """Community ``labels`` per account, ``volumes`` (leg counts) per community, and modularity."""

    labels: DataFrame
    volumes: DataFrame
    modularity: float


class _CommunitySearch:
    """The two phases of ``communities``, over ``edges`` that list each flow in both directions."""

    def __init__(
        self, scratch: Scratch, edges: DataFrame, leg_count: int, min_gain: float
    ):
        self._scratch = scratch
        self._edges = edges
        self._legs = leg_count
        self._min_gain = min_gain
        volumes, modularity = self._measure(edges)
        self._singles = _CommunityAssignment(
            volumes.selectExpr("node", "node AS label"), volumes, modularity
        )

    def merged(self) -> _CommunityAssignment:
        """Merge communities level by level, starting from one community per account."""
        best = self._singles
        edges = self._edges
        levels = []
        while True:
            pointers = self._scratch.save(
                self._best_merges(edges, best.volumes, len(levels))
            )
            levels.append(self._scratch.save(_follow_pointers(pointers).drop("via")))
            edges = self._scratch.save(
                _sum_edge_weights(_relabel_edges(edges, levels[-1]))
            )
            best, should_continue = self._judge(
                best,
                _CommunityAssignment(
                    _resolve_final_labels(levels), *self._measure(edges)
                ),
            )
            if not should_continue:
                return best

    def moved(self, best: _CommunityAssignment) -> _CommunityAssignment:
        """Move all accounts to their best communities at once, repeating until convergence."""
        while True:
            labels = self._scratch.save(self._best_moves(best))
            candidate = _CommunityAssignment(
                labels, *self._measure(_relabel_edges(self._edges, labels))
            )
            best, should_continue = self._judge(best, candidate)
            if not should_continue:
                return best

    def _judge(
        self, best: _CommunityAssignment, candidate: _CommunityAssignment
    ) -> tuple[_CommunityAssignment, bool]:
        """Return the better assignment and whether the gain justifies another iteration."""
        gain = candidate.modularity - best.modularity
        return candidate if gain > 0 else best, gain > self._min_gain * abs(
            candidate.modularity
        )

    def _measure(self, edges: DataFrame) -> tuple[DataFrame, float]:
        """Compute each community's ``volume`` in legs, and the modularity, from community edges."""
        community_stats = edges.groupBy("node").agg(
            expr("sum(postings) AS volume"),
            expr("sum(if(node = neighbour, postings, 0)) AS inside"),
        )
        exact_square = "CAST(volume AS decimal(18,0)) * CAST(volume AS decimal(18,0))"
        sums = expr(f"struct(nvl(sum(inside), 0), nvl(sum({exact_square}), 0))")
        saved, (internal_weight, sum_squares) = self._scratch.save_measured(
            community_stats, sums
        )
        return (
            saved.drop("inside"),
            internal_weight / self._legs - int(sum_squares) / self._legs**2,
        )

    def _best_merges(
        self, edges: DataFrame, volumes: DataFrame, seed: int
    ) -> DataFrame:
        """Point each community to its highest-gain neighbour, unless that one has less volume."""
        gain = (
            f"if(node = neighbour, 0, postings - volume / {self._legs} * other_volume)"
        )
        node_hash = f"xxhash64(node, {seed})"
        neighbour_hash = f"xxhash64(neighbour, {seed})"
        can_merge = f"""gain > 0 AND pmod({node_hash}, {_ANCHOR_SPACING}) > 0
            AND (volume < other_volume OR volume = other_volume AND {node_hash} < {neighbour_hash})"""
        return (
            _join_volumes(edges, volumes, volumes)
            .withColumn("gain", expr(gain))
            .withColumn("label", expr(f"if({can_merge}, neighbour, node)"))
            .groupBy("node")
            .agg(expr(f"max(struct(gain, {neighbour_hash}, label)).label AS label"))
        )

    def _best_moves(self, assignment: _CommunityAssignment) -> DataFrame:
        """Return each account's neighbouring community with the highest modularity gain."""
        community_edges = _sum_edge_weights(
            _relabel_edges(self._edges, assignment.labels, ends=["neighbour"])
        )
        accounts = self._singles.volumes.join(assignment.labels, "node")
        volume_without_node = "other_volume - if(neighbour = label, volume, 0)"
        gain = f"postings - volume / {self._legs} * ({volume_without_node})"
        return (
            _join_volumes(community_edges, accounts, assignment.volumes)
            .groupBy("node")
            .agg(
                expr(
                    f"max(struct({gain}, neighbour = label, neighbour)).neighbour AS label"
                )
            )
        )


def _join_volumes(
    edges: DataFrame, node_volumes: DataFrame, neighbour_volumes: DataFrame
) -> DataFrame:
    joined = join_skewed(
        edges, neighbour_volumes.toDF("neighbour", "other_volume"), ["neighbour"]
    )
    return join_skewed(joined, node_volumes, ["node"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    return edges.selectExpr(both_directions, *edges.columns[2:])


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(expr("sum(postings) AS postings"))


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """Return each node's ``label`` after a fixed number of hops, and the previous hop ``via``."""
    paths = pointers
    next_hops = pointers.toDF("label", "next")
    for _ in range(_POINTER_STEPS - 1):
        paths = paths.join(next_hops, "label").selectExpr(
            "node", "label AS via", "next AS label"
        )
    return paths


def _relabel_edges(
    edges: DataFrame, labels: DataFrame, ends: Sequence[str] = ("node", "neighbour")
) -> DataFrame:
    """Replace the given endpoints of ``edges`` with their labels."""
    for endpoint in ends:
        select_exprs = [
            f"label AS {endpoint}" if name == endpoint else name
            for name in edges.columns
        ]
        edges = edges.join(labels.toDF(endpoint, "label"), endpoint).selectExpr(
            *select_exprs
        )
    return edges


def _resolve_final_labels(levels: list[DataFrame]) -> DataFrame:
    """Compose the label mappings of successive levels, starting from the smallest tables."""

    def compose_labels(upper: DataFrame, lower: DataFrame) -> DataFrame:
        joined = lower.join(upper.toDF("label", "final"), "label", "left")
        return joined.selectExpr("node", "coalesce(final, label) AS label")

    return reduce(compose_labels, reversed(levels))


def _label_by_min_node(members: DataFrame) -> DataFrame:
    groups = members.groupBy("label").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    return join_skewed(members, groups, ["label"]).select("node", "name", "size")
