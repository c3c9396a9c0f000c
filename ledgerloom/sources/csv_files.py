"""The CSV exchange format: UTF-8, a header row, CRLF line endings and minimal quoting.

An export is either a directory of part files, written and read in parallel, or a single file.
Strings are written byte for byte. Nulls and empty strings are both written as empty fields and
read back as null. An export replaces the previous one only once it is complete; see ``publishing``.
"""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)
from pyspark.sql import types as T
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CalendarIntervalType,
    DecimalType,
    MapType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)
from pyspark.sql.types import StructField, StructType

from ledgerloom.functions.text import parse_date_sql, parse_money_sql
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.schemas import (
    DATE,
    MONEY,
    TEXT,
    conform_to_schema,
    quoted,
    build_schema,
)
from ledgerloom.scratch import Scratch, materialize
from ledgerloom.sources.folders import list_data_entries, entries, exists, is_file
from ledgerloom.sources.publishing import validate_export, publish_file, publish_lines

RECORDS_PER_FILE = 1_000_000

_RECORD_END = "\r\n"
_READING = {"encoding": "UTF-8", "escape": '"', "mode": "FAILFAST"}
_PART_OF_AN_EXPORT = re.compile(r"\.?(part-.*\.(csv|txt)|_SUCCESS|_temporary)(\.crc)?")

# Running count of the records started in a block. A line starts a record if it follows an even
# number of quotes in its block, or an odd number if the block starts inside a quoted field.
_OPENED_IN_BLOCK = "if(starts_quoted, line_no - evens, evens)"

# SQL templates for serializing values where a plain cast is not enough. CSV cannot represent the
# types in the second mapping, so they are read back as strings.
_TIME_FORMS = {
    TimestampNTZType: "rpad(string({0}) || if(contains(string({0}), '.'), '', '.'), 26, '0')",
    TimestampType: "date_format({}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')",
}
_TEXT_FORMS = {
    **dict.fromkeys((ArrayType, MapType, T.StructType, VariantType), "to_json({})"),
    **dict.fromkeys((StringType, NullType, CalendarIntervalType), "string({})"),
    BinaryType: "hex({})",
}


def write_csv(rows: DataFrame, path: str) -> StructType:
    """Export ``rows`` to the directory ``path``, with a header in every part file.

    Overwrites a previous export unless evaluating ``rows`` fails. Raises ``FileExistsError`` if the
    path contains anything else. Returns the schema to pass to ``read_export``.
    """
    spark = rows.sparkSession
    header = _format_header(rows.columns)
    unexpected_entries = [
        name for name in entries(spark, path) if not _PART_OF_AN_EXPORT.fullmatch(name)
    ]
    if unexpected_entries or is_file(spark, path):
        raise FileExistsError(
            f"{path} is taken by something other than an earlier export"
        )
    # The lower 33 bits of the ID are the row index within the partition.
    is_first_in_file = monotonically_increasing_id() % 2**33 % RECORDS_PER_FILE == 0
    header_prefix = when(is_first_in_file, header + _RECORD_END).otherwise("")
    lines_df = _format_records(rows).select(concat(header_prefix, "record"))
    options = {"lineSep": _RECORD_END, "maxRecordsPerFile": str(RECORDS_PER_FILE)}
    publish_lines(
        lines_df, path, ".csv", if_empty=header, compression="none", **options
    )
    return _to_export_schema(rows.schema)


def write_csv_file(rows: DataFrame, path: str) -> StructType:
    """Export ``rows`` like ``write_csv``, but to a single file, preserving row order.

    Records are computed in parallel, but the part files are concatenated sequentially, so prefer
    ``write_csv`` for large results.
    """
    spark = rows.sparkSession
    if exists(spark, path) and not is_file(spark, path):
        raise IsADirectoryError(
            f"{path} is a folder, so it is not an earlier export to one file"
        )
    with Scratch(spark) as scratch:
        staging_dir = scratch.new_path()
        _format_records(rows).write.text(staging_dir, "none", _RECORD_END)
        part_names = sorted(
            list_data_entries(spark, staging_dir),
            key=lambda n: (int(n.split("-")[1]), n),
        )
        header = (_format_header(rows.columns) + _RECORD_END).encode()
        publish_file(
            spark,
            path,
            header,
            followed_by=[f"{staging_dir}/{name}" for name in part_names],
        )
    return _to_export_schema(rows.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, matching ``schema`` by name.

    Columns missing from the header are null. An unknown column, a wrong field count or a value
    that cannot be cast fails the read. ``line_breaks`` indicates whether any field is multiline,
    in which case records are reassembled from their lines. By default, an extra scan detects this.
    The files of an exported directory may have been edited, but not added or removed.
    """
    validate_export(spark, path, edited=True)
    raw_df = _read_as_strings(spark, path, schema, line_breaks, check_headers=True)
    conformed_df = conform_to_schema(
        raw_df, build_schema(**dict.fromkeys(schema.names, TEXT))
    )
    return conformed_df.selectExpr(
        *(_cast_field_sql(quoted(field.name), field) for field in schema)
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a complete, unmodified export by column position, allowing duplicate column names."""
    validate_export(spark, path)
    raw_df = _rename_by_position(
        _read_as_strings(spark, path, schema, None, check_headers=False)
    )
    return raw_df.selectExpr(*map(_cast_field_sql, raw_df.columns, schema))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as unparsed ``csv_record`` strings, deduplicating the per-file headers."""
    validate_export(spark, path, edited=True)
    records_df = read_numbered_records(spark, path).selectExpr(
        "csv_record", "record_no = 1 AS is_header"
    )
    return (
        records_df.filter("is_header")
        .distinct()
        .union(records_df.filter("NOT is_header"))
    )


def read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records without their line terminators as ``file_name``, ``record_no``, ``csv_record``.

    A record continues on the next line while the file's running count of double quotes is odd.
    Records are numbered within each file block, then offset by the totals of the preceding blocks.
    """
    block_keys = ["file_path", "file_block_start"]
    block_window = Window.partitionBy(*block_keys).orderBy("serial")
    quote_count = expr("""octet_length(value) - octet_length(replace(value, '"'))""")
    # Materialize, because a second scan may split the files into different blocks.
    lines_df = materialize(
        spark.read.text(path, lineSep="\n")
        .selectExpr("value", "_metadata.*", "monotonically_increasing_id() AS serial")
        .select(
            *block_keys, "file_name", "serial", "value", quote_count.alias("quotes")
        )
        .withColumn("line_no", row_number().over(block_window))
        .withColumn(
            "even", (F.sum("quotes").over(block_window) - col("quotes")) % 2 == 0
        )
        .withColumn("evens", count_if("even").over(block_window))
        .drop("serial", "even")
    )
    block_states_df = broadcast_if_small(
        materialize(_compute_block_start_states(lines_df))
    )
    sorted_lines_sql = (
        "sort_array(collect_list(struct(file_block_start, line_no, value)))"
    )
    record_sql = rf"array_join({sorted_lines_sql}.value, '\n')"
    return (
        join_skewed(lines_df, block_states_df, block_keys)
        .withColumn("record_no", expr(f"records_before + {_OPENED_IN_BLOCK}"))
        .groupBy("file_path", "file_name", "record_no")
        .agg(expr(rf"regexp_replace({record_sql}, r'\r\z', '') AS csv_record"))
        .drop("file_path")
    )


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's quote state (``starts_quoted``) and offset (``records_before``)."""
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")

    def sum_preceding(expression: str) -> Column:
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(expr(expression)).over(preceding_window), lit(0))

    agg_exprs = [
        "sum(quotes) AS quotes",
        "max(line_no) AS line_no",
        "max(evens) AS evens",
    ]
    return (
        lines_df.groupBy("file_path", "file_block_start")
        .agg(*map(expr, agg_exprs))
        .withColumn("starts_quoted", sum_preceding("quotes") % 2 == 1)
        .withColumn("records_before", sum_preceding(_OPENED_IN_BLOCK))
        .drop("quotes", "line_no", "evens")
    )


def _rename_by_position(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"_{position}" for position in range(len(rows.columns))))


def _to_export_schema(schema: StructType) -> StructType:
    data_types = (
        TEXT if type(field.dataType) in _TEXT_FORMS else field.dataType
        for field in schema
    )
    return StructType(list(map(StructField, schema.names, data_types)))


def _format_header(columns: Sequence[str]) -> str:
    needs_quotes = re.compile(r'[,"\r\n]|^\s*$').search
    return ",".join(
        '"' + c.replace('"', '""') + '"' if needs_quotes(c) else c for c in columns
    )


def _format_records(rows: DataFrame) -> DataFrame:
    positional_df = _rename_by_position(rows)
    fields_sql = ", ".join(
        f"coalesce({_format_field_sql(field)}, '')" for field in positional_df.schema
    )
    record_sql = f"concat_ws(',', {fields_sql})"
    if len(rows.columns) == 1:
        # Quote a single blank field, or it would become a blank line that readers skip.
        record_sql = rf"""regexp_replace({record_sql}, r'\A[\x00-\x20]*\z', '"$0"')"""
    return positional_df.selectExpr(f"{record_sql} AS record")


def _format_field_sql(field: StructField) -> str:
    name = field.name
    type_class = type(field.dataType)
    if type_class in _TEXT_FORMS:
        text = _TEXT_FORMS[type_class].format(name)
        return rf"""if({text} RLIKE '[,"\r\n]', '"' || replace({text}, '"', '""') || '"', {text})"""
    if type_class is DecimalType and field.dataType.scale > 6:
        # Magnitudes below 1e-6 use scientific notation, such as 0E-8.
        scientific_sql = (
            f"if({name} = 0, '0E-{field.dataType.scale}', to_csv(struct({name})))"
        )
        return f"if(abs({name}) < 0.000001, {scientific_sql}, string({name}))"
    return _TIME_FORMS.get(type_class, "string({})").format(name)


def _read_as_strings(
    spark: SparkSession,
    path: str,
    schema: StructType,
    breaks: bool | None,
    check_headers: bool,
) -> DataFrame:
    """Read all fields as strings, taking column names from the header."""
    if breaks is None and any(field.dataType == TEXT for field in schema):
        has_unbalanced_quotes = (
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
        )
        breaks = spark.read.text(path).filter(has_unbalanced_quotes).count() > 0
    if not breaks:
        return spark.read.csv(
            path, header=True, enforceSchema=not check_headers, **_READING
        )
    # Spark's multiline CSV reader would normalize the line endings inside values.
    records_df = read_numbered_records(spark, path)
    headers = records_df.filter("record_no = 1").select("csv_record").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"the files at {path} do not share one header")
    (columns,) = csv.reader(headers[0])
    schema_ddl = ", ".join(f"_{position} string" for position in range(len(columns)))
    parsed_fields = inline(array(from_csv("csv_record", schema_ddl, _READING)))
    return (
        records_df.filter("record_no > 1 AND csv_record <> ''")
        .select(parsed_fields)
        .toDF(*columns)
    )


def _cast_field_sql(text: str, field: StructField) -> str:
    name = quoted(field.name)
    type_name = field.dataType.simpleString()
    if field.dataType == TEXT:
        return f"{text} AS {name}"
    if field.dataType == DATE:
        cast_sql = parse_date_sql(text)
    elif field.dataType == MONEY:
        cast_sql = parse_money_sql(text)
    else:
        cast_sql = f"try_cast({text} AS {type_name})"
    error_sql = f"raise_error(concat('the CSV value \"', {text}, '\" does not fit {type_name}'))"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({cast_sql}, {error_sql}) END AS {name}"
