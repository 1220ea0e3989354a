"""CSV readers and writers, including line-by-line parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill.functions.cleaning import normalize_missing
from casemill.functions.columns import null_as_false
from casemill.functions.parsing import parse_csv_line
from casemill.operators.joins import lookup_join
from casemill.scratch import checkpoint

# Null markers commonly written by spreadsheets and export tools.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "NULL", "null")

# Standard CSV with a lossless round trip: leading and trailing whitespace, quotes and line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads a quoted empty field as null, unless nullValue is set to a string that never occurs in the data.
_NULL_SENTINEL = "\x00null"

# Match any complete fields followed by an unclosed quoted field. A quote in the middle of a field does not open one.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls become empty fields, and empty strings are quoted."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    lines = spark.read.text(path).filter(
        F.col("value").contains('"') & F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    return [
        file for (file,) in lines.select("_metadata.file_path").distinct().collect()
    ]


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a missing file, a header mismatch or a malformed value.

    Spark can split a large file across tasks only if no field contains a line break. If ``multi_line`` is None, a
    quick parallel scan detects which files have multiline fields.
    """

    def read(use_multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=use_multiline, nullValue=_NULL_SENTINEL
        )
        return reader.csv(path, schema, enforceSchema=False, mode="FAILFAST")

    if multi_line is not None or not (
        multiline_files := _find_multiline_files(spark, path)
    ):
        return read(bool(multi_line))
    is_multiline_file = F.col("_metadata.file_path").isin(multiline_files)
    return (
        read(False)
        .filter(~is_multiline_file)
        .union(read(True).filter(is_multiline_file))
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    missing: Sequence[str] = ("",),
) -> DataFrame:
    """Read CSV with every column as a raw string, converting the values in ``missing`` to null."""
    raw_df = read_typed_csv(
        spark, path, ", ".join(f"`{name}` string" for name in columns)
    )
    return raw_df.select(
        *[normalize_missing(raw_df[name], missing).alias(name) for name in columns]
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of text files as ``file_name``, 1-based ``line_no`` and ``line``.

    A large file is read in multiple splits. Lines are numbered within each split, then offset by the line count of
    the preceding splits.
    """
    lines = checkpoint(
        spark.read.text(directory).select(
            F.col("_metadata.file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "split",
            (cumulative_line_count - F.col("last_serial")).alias("shift"),
        )
    )
    file_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return lines.join(split_offsets, ["file_name", "split"]).select(
        file_name.alias("file_name"),
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "line",
    )


def parse_csv_records(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Parse each non-empty data line into ``fields`` and attach its file's ``header`` line.

    ``is_sound`` is true if the line is valid CSV with the same field count as its header. The ``named`` struct holds
    the requested ``columns``, matched to the header by case-insensitive name; missing or empty fields are null.
    """
    header_names = parse_csv_line(F.lower("line"))
    indices = F.array(
        *[F.array_position(header_names, name.lower()) - 1 for name in columns]
    ).cast("array<int>")
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").alias("header"),
        F.array_size(header_names).alias("width"),
        indices.alias("places"),
    )
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", "line"
    )
    named = [
        normalize_missing(F.get("fields", F.col("places")[i]), [""]).alias(name)
        for i, name in enumerate(columns)
    ]
    return (
        lookup_join(data_lines, headers, "file_name")
        .withColumn("fields", parse_csv_line("line"))
        .withColumns(
            {
                "is_sound": null_as_false(F.array_size("fields") == F.col("width")),
                "named": F.struct(*named),
            }
        )
        .drop("width", "places")
    )
