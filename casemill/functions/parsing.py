"""Parse strings into typed values. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName, as_column

# Accepted formats. Spark's casts are more lenient ('1e3', '2024-3-9', tabs), so input is validated before casting.
INTEGER_PATTERN = r"\A *[+-]?\d{1,18} *\z"
PLAIN_DECIMAL_PATTERN = r"\A *[+-]?\d{1,14}(?:\.\d+)? *\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
MONTH_NAME_TIMESTAMP_PATTERN = r"\A\d\d-[A-Za-z]{3}-(?!0000)\d{4} \d\d:\d\d\z"
MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

# Possessive quantifiers prevent backtracking, which keeps matching linear in the line length.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer of up to 18 digits as bigint, ignoring surrounding spaces."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``-36.5`` as decimal(18,4), ignoring surrounding spaces.

    Values such as ``NaN`` and ``1e3`` return null.
    """
    return _cast_if_matches(text, PLAIN_DECIMAL_PATTERN, "decimal(18,4)")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a string such as ``2024-03-09`` as a date."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a string such as ``2024-03-09 14:05:00`` as ``timestamp_ntz``."""
    return _cast_if_matches(text, ISO_TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_mixed_timestamp(
    text: ColumnOrName, extra_formats: Sequence[str] = ()
) -> Column:
    """``2024-03-09 14:05:00``, ``09-Mar-2024 14:05`` (month in any case) or one of Spark's ``extra_formats``.

    The second form is rearranged into the first and cast, which is far cheaper than a pattern-based parser that
    signals each mismatch with an exception.
    """
    text = as_column(text)
    month = F.find_in_set(F.upper(text.substr(4, 3)), F.lit(MONTH_NAMES)).cast("string")
    reformatted = F.concat(
        F.concat_ws("-", text.substr(8, 4), month, text.substr(1, 2)),
        text.substr(12, 6),
    )
    iso = F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(MONTH_NAME_TIMESTAMP_PATTERN), reformatted
    )
    fallbacks = [
        F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
        for pattern in extra_formats
    ]
    return F.coalesce(iso.try_cast("timestamp_ntz"), *fallbacks)


def parse_currency(text: ColumnOrName, currency_code: str) -> Column:
    """Parse an amount as a double after stripping ``currency_code`` and comma thousands separators."""
    amount_text = F.replace(
        F.replace(as_column(text), F.lit(currency_code)), F.lit(",")
    )
    return parse_decimal(amount_text).cast("double")


def parse_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, unquoted but otherwise unchanged. Return null if the quoting is malformed.

    Unlike ``from_csv``, this preserves the field count, so records with too few or too many fields can be detected.
    """
    line = as_column(line)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(fields, unquote)
    )
