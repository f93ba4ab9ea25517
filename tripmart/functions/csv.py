"""Comma-separated trip lines.

Rules (the same as reading CSV files with a declared schema in permissive mode): fields are
split at commas outside double quotes, quotes are removed, values bind to the 18 trip columns
by position, a missing, empty or unparsable field is NULL and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import CSV_TIMESTAMP_FORMAT, TRIP_COLUMNS, TRIP_FIELDS

# Options of the CSV reader and of from_csv for trip files.
TRIP_CSV_OPTIONS: dict[str, str] = {
    "mode": "PERMISSIVE",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",  # a carriage return inside a field is part of it
}

# The same 18 positions read as text, for validation.
_TEXT_SCHEMA = ", ".join(f"{n} string" for n in TRIP_COLUMNS)

# Patterns a non-empty field must match to parse as its column type.
INT_FIELD = r"^[+-]?[0-9]+\z"
DOUBLE_FIELD = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_FIELD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# The last field of a line may keep the carriage return of files written with \r\n.
_LAST_DOUBLE_FIELD = DOUBLE_FIELD.removesuffix(r"\z") + r"\r?\z"

# The trip columns as the CSV parser reads them: doubles as text, because it also takes NaN, 1.5d or 0x1p3.
CSV_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if isinstance(t, T.DoubleType) else t, True) for n, t in TRIP_FIELDS])


def typed_trip(fields: str = "") -> list[Column]:
    """The 18 typed columns of rows read with ``CSV_SCHEMA``; ``fields`` names the struct that holds them, if any."""
    columns = [(F.col(f"{fields}.{n}" if fields else n), n, t) for n, t in TRIP_FIELDS]
    return [
        (F.when(c.rlike(_LAST_DOUBLE_FIELD), c.try_cast("double")) if isinstance(t, T.DoubleType) else c).alias(n)
        for c, n, t in columns
    ]


def parse_trip_line(line: Column) -> Column:
    """Struct of the 18 trip fields parsed from one CSV line, for :func:`typed_trip`."""
    return F.from_csv(line, CSV_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " "), TRIP_CSV_OPTIONS)


def trip_line_fields(line: Column) -> Column:
    """Struct of the first 18 fields as text (quotes removed, empty as NULL)."""
    return F.from_csv(line, _TEXT_SCHEMA, {"mode": "PERMISSIVE", "quote": '"', "escape": '"'})


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: commas outside double-quoted sections, plus one."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + F.lit(1)


def field_is_valid(text: Column, type_name: str) -> Column:
    """Whether a field's text parses as the given trip column type (empty/NULL fields are valid)."""
    if type_name == "int":
        ok = text.rlike(INT_FIELD) & text.try_cast("int").isNotNull()
    elif type_name == "double":
        ok = text.rlike(DOUBLE_FIELD)
    elif type_name == "timestamp_ntz":
        ok = text.rlike(TIMESTAMP_FIELD) & F.try_to_timestamp(text, F.lit(CSV_TIMESTAMP_FORMAT)).isNotNull()
    else:
        return F.lit(True)
    return text.isNull() | ok


def record_is_malformed(line: Column, fields: Column | None = None) -> Column:
    """A record is malformed when it has other than 18 fields or a field that does not parse.

    ``fields`` is :func:`trip_line_fields` of the line when already computed in a column.
    """
    fields = trip_line_fields(line) if fields is None else fields
    valid = [field_is_valid(fields[name], dtype.simpleString()) for name, dtype in TRIP_FIELDS]
    all_valid = valid[0]
    for v in valid[1:]:
        all_valid = all_valid & v
    return (field_count(line) != F.lit(len(TRIP_FIELDS))) | ~all_valid
