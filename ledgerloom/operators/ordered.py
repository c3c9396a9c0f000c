"""Skew-resistant running aggregates over ordered groups of any size.

A plain window sends a whole group to one task, and one settlement account can hold a third of all
postings. This module splits large groups into slices at boundaries (cuts) sampled from their rows.
The window runs within each slice, and a small table of slice totals supplies the offsets. Small
groups are rarely split. Sampling is hash-based, so a retried task picks the same boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import DecimalType, StructField

from ledgerloom.operators.joins import join_skewed
from ledgerloom.scratch import materialize

# One row in SLICE_ROWS is sampled as a boundary, up to MAX_CUTS; beyond that, slices get larger.
# Neither value affects results. MAX_CUTS bounds both broadcasts regardless of input size.
SLICE_ROWS = 4096
MAX_CUTS = 2**18

# Binary search for the number of boundaries at or before a row. The index is referenced only once,
# so that Spark keeps it as a single constant in the expression instead of copying it to every row.
_SLICE_NUMBER = """
    transform(array(_index), index -> aggregate(index.strides, 0, (found, stride) ->
        if(get(index.cuts, found + stride - 1) <= _row, found + stride, found)))[0]
"""
_STRIDES = "transform(sequence(int(log2(size(cuts) + 1)), 0), bit -> shiftleft(1, bit))"


class RunningAggregate(NamedTuple):
    """A 'sum' or 'max' of ``value`` over the frame ``rowsBetween(unboundedPreceding, reach)``."""

    aggregate: str
    value: Column
    reach: int


def position() -> RunningAggregate:
    """Define the 1-based row number within the group."""
    return running_sum(lit(1))


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate("sum", value, Window.currentRow)


def group_sum(value: Column) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate("sum", value, Window.unboundedFollowing)


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum that includes the current row."""
    return RunningAggregate("max", value, Window.currentRow)


def preceding_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows, which is null for a group's first row."""
    return RunningAggregate("max", value, -1)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates``, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Null keys form a group, and empty ``keys`` puts all rows in one group. ``order_by`` must be unique
    within a group; nulls sort first. ``rows`` is evaluated more than once and must be deterministic.
    """
    values = {name: spec.value for name, spec in aggregates.items()}
    sliced = _assign_slices(rows, keys, order_by).withColumns(values)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    partials = sliced.withColumns(
        {
            name: _build_aggregate_expr(name, spec).over(
                _with_cumulative_frame(slice_window, spec.reach)
            )
            for name, spec in aggregates.items()
        }
    )
    joined = _broadcast_left_join(
        partials, _compute_slice_offsets(sliced, keys, aggregates), [*keys, "_slice"]
    )
    return joined.selectExpr(
        *(name for name in rows.columns if name not in aggregates),
        *(
            f"{_combine_with_offset_sql(partials.schema[name], spec)} AS {name}"
            for name, spec in aggregates.items()
        ),
    )


def find_chained_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    link_condition: Column,
) -> DataFrame:
    """Return rows that are chained to the previous row in their group by ``link_condition``.

    The condition can reference the row's columns and the previous row's in the struct ``before``.
    The result includes both, plus the chain's first row as the struct ``first`` and the offset from
    that row as ``link_no``, starting at 1.
    """
    row_struct = struct(
        *order_by, *(name for name in rows.columns if name not in (*keys, *order_by))
    )
    with_previous = add_running_aggregates(
        rows, keys, order_by, _place=position(), before=preceding_max(row_struct)
    )
    links = materialize(with_previous.filter(link_condition))

    successors = links.selectExpr(
        *keys, "_place + 1 AS _place", "true AS _follows_link"
    )
    flagged = join_skewed(links, successors, [*keys, "_place"], "left")
    chain_start = expr(
        "CASE WHEN _follows_link IS NULL THEN struct(_place, before) END"
    )
    return add_running_aggregates(
        flagged, keys, order_by, _opening=running_max(chain_start)
    ).selectExpr(
        *rows.columns,
        "before",
        "_opening.before AS first",
        "_place - _opening._place + 1 AS link_no",
    )


def compute_exact_medians(
    rows: DataFrame, key: str, value_col: str, id_col: str
) -> DataFrame:
    """Compute the exact lower ``median`` of ``value_col`` and the row count (``terms``) per key.

    ``id_col`` is a unique tiebreaker, so that even a run of equal values can be split into slices.
    """
    ranked = add_running_aggregates(
        rows, [key], [value_col, id_col], place=position(), terms=group_sum(lit(1))
    )
    return ranked.filter("place = (terms + 1) DIV 2").selectExpr(
        key, f"{value_col} AS median", "terms"
    )


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Flag rows of split groups with ``_is_cut`` and assign ``_slice`` numbers in sort order."""
    sort_key = [*keys, *order_by]
    with_sort_key = rows.withColumn(
        "_row", struct(*sort_key) if len(sort_key) > 1 else col(order_by[0])
    )
    boundaries = (
        with_sort_key.filter(f"pmod(xxhash64({', '.join(order_by)}), {SLICE_ROWS}) = 0")
        .groupBy(expr(f"pmod(hash(_row), {MAX_CUTS})"))
        .agg(expr("min(struct(hash(_row), _row))._row AS cut"))
    )
    index = boundaries.agg(expr("sort_array(collect_list(cut)) AS cuts")).selectExpr(
        f"struct(cuts, {_STRIDES} AS strides)"
    )
    if keys:
        split_groups = boundaries.selectExpr(
            *(f"cut.{key}" for key in keys), "true AS _is_cut"
        ).distinct()
        flagged = _broadcast_left_join(with_sort_key, split_groups, keys)
    else:
        flagged = with_sort_key.withColumn("_is_cut", lit(True))
    return flagged.withColumn("_index", index.scalar()).selectExpr(
        *rows.columns, "_is_cut", f"if(_is_cut, {_SLICE_NUMBER}, NULL) AS _slice"
    )


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute each slice's offsets from its group's other slices; at most two rows per boundary."""
    slice_totals = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(
            *(
                _build_aggregate_expr(name, spec).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    # Without keys, partition by an always-true expression to suppress Spark's unpartitioned window
    # warning. This is safe because the window's input is bounded.
    group_window = Window.partitionBy(*keys or [expr("_slice >= 0")]).orderBy("_slice")

    def build_offset_expr(name: str, figure: RunningAggregate) -> Column:
        frame_end = figure.reach if figure.reach == Window.unboundedFollowing else -1
        return (
            _build_aggregate_expr(name, figure)
            .over(_with_cumulative_frame(group_window, frame_end))
            .alias(f"_carried_{name}")
        )

    return slice_totals.select(
        *keys, "_slice", *(build_offset_expr(*item) for item in aggregates.items())
    )


def _combine_with_offset_sql(field: StructField, figure: RunningAggregate) -> str:
    partial = field.name
    offset = f"_carried_{field.name}"
    if isinstance(field.dataType, DecimalType):
        # Adding decimals at the maximum precision of 38 would silently drop a decimal place.
        decimal_type = (
            f"decimal({min(field.dataType.precision, 37)},{field.dataType.scale})"
        )
        partial = f"CAST({partial} AS {decimal_type})"
        offset = f"CAST({offset} AS {decimal_type})"
    if figure.reach == Window.unboundedFollowing:
        return f"coalesce({offset}, {partial})"
    if figure.aggregate == "max":
        return f"greatest({offset}, {partial})"
    return f"coalesce({offset} + {partial}, {partial}, {offset})"


def _build_aggregate_expr(name: str, figure: RunningAggregate) -> Column:
    return expr(f"{figure.aggregate}({name})")


def _with_cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _broadcast_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_skewed(rows, lookup.hint("broadcast"), keys, "left")
