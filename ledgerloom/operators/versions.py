"""Date-versioned dimensions: point-in-time joins, effective values and interval maintenance.

A version is valid from its start date to its end date, inclusive, and is never valid if either is
null. Versions of a key may overlap. A point-in-time join keeps every match, while the *effective
value* on a day resolves overlaps: it is the valid non-null value with the latest start date, with
ties broken by the greatest value.

Window functions here run over a key's distinct dates, so partition size is bounded by the number
of dates rather than the row count.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    lag,
    last_day,
    lead,
    least,
    lit,
    trunc,
)

from ledgerloom.functions.days import month_end, in_dates
from ledgerloom.operators.joins import repartition_by_size

START = "data_actual_date"
END = "data_actual_end_date"

# Sentinel end date for open-ended versions.
OPEN_END = date(2050, 12, 31)

_NUM_DAY_BUCKETS = 32


def valid_on(day: date | Column) -> Column:
    """True for versions that are valid on ``day``."""
    return lit(day).between(col(START), col(END))


def valid_during(first: date, last: date) -> Column:
    """True for versions that overlap the period; used to prune a dimension before a join."""
    return expr(f"{START} <= DATE'{last}' AND {END} >= DATE'{first}'")


def started_in_month_of(day: date | Column) -> Column:
    """True for versions that start in ``day``'s month."""
    return trunc(START, "month") == trunc(lit(day), "month")


def clip_to_first_month(versions: DataFrame) -> DataFrame:
    """Cap each version's end date at the last day of the month in which it starts."""
    month_end = f"last_day({START})"
    return versions.withColumn(
        END, expr(f"if({END} > {month_end}, {month_end}, {END})")
    )


def join_valid(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    day: str = "on_date",
    how: str = "inner",
) -> DataFrame:
    """Join each row to every version of its ``key`` that is valid on the row's ``day``."""
    renamed = versions.withColumnsRenamed({key: "_key", START: "_start", END: "_end"})
    join_condition = expr(f"{key} = _key AND {day} >= _start AND {day} <= _end")
    return rows.join(renamed, join_condition, how).drop("_key", "_start", "_end")


def join_valid_daily(
    rows: DataFrame, versions: DataFrame, key: str, day: str
) -> DataFrame:
    """Like a left ``join_valid``, but optimised for keys versioned almost daily, such as rates.

    Dates are bucketed modulo a fixed count, and each version is replicated to the buckets it covers.
    A row is then compared only with the versions in its bucket, not with its key's full history.
    """
    covered_dates = f"sequence({START}, least({END}, {START} + {_NUM_DAY_BUCKETS - 1}))"
    bucketed_versions = (
        _filter_well_formed_versions(versions, key)
        .withColumn("_covered", expr(f"explode({covered_dates})"))
        .withColumnsRenamed({key: "_key", START: "_start", END: "_end"})
    )
    same_bucket = f"pmod(unix_date({day}), {_NUM_DAY_BUCKETS}) = pmod(unix_date(_covered), {_NUM_DAY_BUCKETS})"
    join_condition = expr(
        f"{key} = _key AND {same_bucket} AND {day} >= _start AND {day} <= _end"
    )
    return rows.join(bucketed_versions, join_condition, "left").drop(
        "_key", "_start", "_end", "_covered"
    )


def get_values_as_of(
    versions: DataFrame, key: str, columns: Sequence[str], day: date
) -> DataFrame:
    """Return one row per key with a version valid on ``day``, holding the effective values."""
    valid_versions = _filter_well_formed_versions(versions, key).filter(valid_on(day))
    return valid_versions.groupBy(key).agg(*map(_effective_value, columns))


def build_timeline(
    versions: DataFrame, key: str, columns: Sequence[str], greatest: bool = False
) -> DataFrame:
    """Build non-overlapping versions holding the effective values; at most two per input row.

    A join to a timeline matches at most one version, so facts need no re-aggregation. With
    ``greatest``, overlaps resolve to the greatest valid value, regardless of start date.
    """
    well_formed = repartition_by_size(
        _filter_well_formed_versions(versions, key), key, START, END
    )
    intervals = repartition_by_size(
        well_formed.groupBy(key, START, END).agg(*map(_max_value, columns)), key
    )
    next_boundary = lead("first_day").over(
        Window.partitionBy("_key").orderBy("first_day")
    )
    segments = (
        intervals.selectExpr(
            f"{key} AS _key", f"explode(array({START}, {END} + 1)) AS first_day"
        )
        .withColumn("last_day", date_sub(next_boundary, 1))
        .filter("first_day <= last_day")
    )
    return (
        segments.join(
            intervals, expr(f"_key = {key} AND first_day BETWEEN {START} AND {END}")
        )
        .groupBy("_key", "first_day", "last_day")
        .agg(*map(_max_value if greatest else _effective_value, columns))
        .toDF(key, START, END, *columns)
    )


def compact(versions: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent versions with equal attributes; count them in ``versions``."""
    group_keys = [key, *attributes]
    window = Window.partitionBy(*group_keys).orderBy(START)
    previous_max_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _filter_well_formed_versions(versions, key)
        .groupBy(*group_keys, START)
        .agg(F.max(END).alias(END), count("*").alias("versions"))
        .withColumn("after_gap", datediff(START, previous_max_end) > 1)
        .withColumn("period", count_if("after_gap").over(window))
        .groupBy(*group_keys, "period")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            F.sum("versions").alias("versions"),
        )
        .drop("period")
    )


def split_versions_by_month(
    versions: DataFrame, key: str, months: Collection[date]
) -> DataFrame:
    """Split versions across ``months``, adding each month's first day as the ``month`` column."""
    first, last = min(months), month_end(max(months))
    first_month = f"trunc(greatest({START}, DATE'{first}'), 'month')"
    max_offset = f"int(months_between(trunc(least({END}, DATE'{last}'), 'month'), {first_month}))"
    return (
        _filter_well_formed_versions(versions, key)
        .filter(valid_during(first, last))
        .withColumn("month", expr(f"explode(sequence(0, {max_offset}))"))
        .withColumn("month", expr(f"add_months({first_month}, month)"))
        .filter(in_dates("month", months))
        .withColumns(
            {START: F.greatest(START, "month"), END: least(END, last_day("month"))}
        )
    )


def find_changed_intervals(
    before: DataFrame, after: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Find the maximal date intervals per key in which two tables' valid versions differ.

    Versions are compared by ``attributes`` and count, so splitting a version is not a change but
    duplicating one is. Boundaries shared by both tables cancel out before the sweep-line pass.
    """
    group_keys = [key, *attributes]
    window = Window.partitionBy(*group_keys).orderBy(START)

    def to_boundary_events(versions: DataFrame, sign: int) -> DataFrame:
        events_sql = f"stack(2, {START}, {sign}, {END} + 1, {-sign}) AS ({START}, step)"
        return _filter_well_formed_versions(versions, key).selectExpr(
            *group_keys, events_sql
        )

    changed_intervals = (
        repartition_by_size(
            to_boundary_events(before, -1).union(to_boundary_events(after, 1)),
            *group_keys,
            START,
        )
        .groupBy(*group_keys, START)
        .agg(F.sum("step").alias("step"))
        .filter("step <> 0")
        .withColumn("surplus", F.sum("step").over(window))
        .withColumn(END, date_sub(lead(START).over(window), 1))
        .filter("surplus <> 0")
    )
    return compact(changed_intervals, key, []).drop("versions")


def validate_intervals(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each 'invalid' interval and each maximal 'overlap' or 'gap' interval.

    A sweep-line pass counts the versions valid between each key's consecutive interval boundaries.
    """
    is_well_formed = " AND ".join(
        [f"{START} <= {END}", *(f"{key} IS NOT NULL" for key in keys)]
    )
    invalid = (
        versions.filter(f"({is_well_formed}) IS NOT TRUE")
        .selectExpr(
            *keys, "'invalid' AS finding", f"{START} AS from_date", f"{END} AS to_date"
        )
        .distinct()
    )
    window = Window.partitionBy(*keys).orderBy("from_date")
    finding_sql = "CASE cover WHEN 0 THEN 'gap' WHEN 1 THEN 'sound' ELSE 'overlap' END"
    gaps_and_overlaps = (
        versions.filter(is_well_formed)
        .selectExpr(*keys, f"stack(2, {START}, 1, {END} + 1, -1) AS (from_date, step)")
        .groupBy(*keys, "from_date")
        .agg(F.sum("step").alias("step"))
        .withColumn("cover", F.sum("step").over(window))
        .withColumn("finding", expr(finding_sql))
        .withColumn("finding_before", lag("finding").over(window))
        .filter("finding IS DISTINCT FROM finding_before")
        .withColumn("to_date", date_sub(lead("from_date").over(window), 1))
        .filter("finding <> 'sound' AND to_date IS NOT NULL")
    )
    return invalid.unionByName(gaps_and_overlaps.select(invalid.columns))


def _filter_well_formed_versions(versions: DataFrame, key: str) -> DataFrame:
    return versions.filter(f"{key} IS NOT NULL AND {START} <= {END}")


def _max_value(column: str) -> Column:
    return expr(f"max({column}) AS {column}")


def _effective_value(column: str) -> Column:
    sort_key = f"CASE WHEN {column} IS NOT NULL THEN struct({START}, {column}) END"
    return expr(f"max({sort_key}).{column} AS {column}")
