"""CSV sources: files on storage, or exported lines kept as a table.

Both paths use Spark's own CSV parser.  Files go through ``spark.read.csv``;
a table of physical lines (one row per line, with its file name and line
number) goes through ``from_csv``, which parses every line where it lies, so
the line's provenance stays attached and nothing passes through Python.

Quoting follows RFC 4180: a field in double quotes may hold commas, and a
doubled quote inside it is one quote.  The escape character is the quote
itself, so a backslash is plain data, even right before a closing quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A value that never occurs in the data: with it as the null marker an empty
# unquoted field reads as null while an empty quoted field stays ''.
_NULL_MARK = "\u0000"

BASE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def csv_options(keep_empty_quoted: bool = True, **extra: str) -> dict[str, str]:
    opts = dict(BASE_OPTIONS)
    if keep_empty_quoted:
        opts["nullValue"] = _NULL_MARK
    opts.update(extra)
    return opts


def all_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


# ---------------------------------------------------------------- files


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, **opts: str) -> DataFrame:
    """Reads CSV files with a header and a declared schema; bad values become null."""
    if schema is None:
        raise ValueError("a declared schema is required; use read_csv_inferred to infer types")
    return spark.read.options(**csv_options(**{"header": "true"} | opts)).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, **opts: str) -> DataFrame:
    """Reads CSV files and lets Spark infer the column types."""
    return spark.read.options(**csv_options(**{"header": "true", "inferSchema": "true"} | opts)).csv(path)


def read_csv_strings(spark: SparkSession, path: str, **opts: str) -> DataFrame:
    """Reads every column as text."""
    if str(opts.get("inferSchema", "false")).lower() == "true":
        raise ValueError("reading as strings cannot be combined with type inference")
    return spark.read.options(**csv_options(**{"header": "true", "inferSchema": "false"} | opts)).csv(path)


def read_csv_dialogue(
    spark: SparkSession, path: str, schema: T.StructType, escape: str = '"'
) -> DataFrame:
    """Typed read for dialogue text, where a backslash before a closing quote is data."""
    return read_csv_typed(spark, path, schema, escape=escape)


# ---------------------------------------------------------------- line tables


def data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Non-empty, non-header lines of the files whose name starts with ``prefix``."""
    return lines.where(
        F.col("file_name").startswith(prefix) & (F.col("line_no") > 1) & (F.col("line") != "")
    )


def check_header(lines: DataFrame, prefix: str, schema: T.StructType) -> None:
    """Raises if any matching file's first line does not name the declared columns.

    Only distinct unexpected header texts come back, at most a handful.
    """
    expected = ",".join(schema.fieldNames())
    bad = (
        lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") == 1)
                    & (F.col("line") != F.lit(expected)))
        .select("line").distinct().limit(3).collect()
    )
    if bad:
        raise ValueError(f"unexpected CSV header for {prefix!r} files: {bad[0]['line']!r}")


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    prefix: str,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    keep_empty_quoted: bool = True,
    verify_header: bool = True,
) -> DataFrame:
    """Parses CSV lines into typed columns, keeping each line's provenance.

    The header of every matching file is checked against the schema first.

    A field that is empty or does not parse as its type becomes null, and a
    line with too few fields gets nulls for the missing columns.
    """
    if verify_header:
        check_header(lines, prefix, schema)
    parsed = data_lines(lines, prefix).select(
        F.from_csv(F.col("line"), schema.simpleString(), csv_options(keep_empty_quoted)).alias("r"),
        *[F.col(k) for k in keep],
    )
    return parsed.select(*[F.col("r").getField(f.name).alias(f.name) for f in schema.fields],
                         *[F.col(k) for k in keep])


def header_columns(lines: DataFrame, prefix: str) -> DataFrame:
    """(position, column_name) of the header of the first matching file."""
    first_file = (
        lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") == 1))
        .orderBy("file_name")
        .limit(1)
    )
    return first_file.select(
        F.posexplode(F.split(F.col("line"), ",")).alias("pos", "column_name")
    ).select((F.col("pos") + 1).cast("int").alias("position"), "column_name")


def _parses_as(value: Column, type_name: str) -> Column:
    return value.isNull() | value.try_cast(type_name).isNotNull()


def infer_line_types(lines: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """Narrowest of int, bigint, double, string that every non-null field parses as.

    One aggregate pass computes, per column, whether all fields parse as each
    candidate type, and whether any field is non-null at all.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    fields = parse_lines(lines, schema, prefix, keep=(), keep_empty_quoted=False,
                         verify_header=False)
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.bool_and(_parses_as(v, "int")).alias(f"{c}__int"),
            F.bool_and(_parses_as(v, "bigint")).alias(f"{c}__bigint"),
            F.bool_and(_parses_as(v, "double")).alias(f"{c}__double"),
            F.bool_or(v.isNotNull()).alias(f"{c}__any"),
        ]
    flags = fields.agg(*aggs)
    rows = []
    for i, c in enumerate(columns, start=1):
        anyv = F.coalesce(F.col(f"{c}__any"), F.lit(False))
        inferred = (
            F.when(~anyv, "string")
            .when(F.col(f"{c}__int"), "int")
            .when(F.col(f"{c}__bigint"), "bigint")
            .when(F.col(f"{c}__double"), "double")
            .otherwise("string")
        )
        rows.append(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                             inferred.alias("inferred_type")))
    return flags.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- exports

# Edge white space is data.  A null is written as an empty field and an empty text as a quoted one.
EXACT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_exact(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Writes flat rows as CSV files that ``read_csv_exact`` reads back without loss.

    Texts may hold line breaks, so a file is read by one task; ``rows_per_file`` bounds its size.
    """
    options = {**BASE_OPTIONS, **EXACT, "nullValue": "", "emptyValue": '""', "maxRecordsPerFile": str(rows_per_file)}
    options.pop("mode")
    df.write.options(**options).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads files of ``write_csv_exact``; a value that doesn't fit its type is an error."""
    # The null marker occurs nowhere: an empty field is null without one, and '' stays ''.
    return read_csv_typed(spark, path, schema, **EXACT, multiLine="true", mode="FAILFAST", nullValue="\u0001null\u0002", emptyValue="")
