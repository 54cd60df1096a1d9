"""Strict parsing of individual CSV lines, for inputs whose headers vary between files.

Spark's CSV reader requires one schema for all files and tolerates malformed quoting; these expressions do neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visionframe.functions.vectors import finite_or_null

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_csv_line(line: Column) -> Column:
    """Parse a line into an array of unquoted fields, or null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1),
        _unquote,
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"), fields
    )


def get_field_by_name(header: Column, fields: Column, name: str) -> Column:
    """Return the field for the first header column called ``name``, or null if there is none."""
    return F.get(fields, (F.array_position(header, name) - 1).cast("int"))


def decimal_or_null(value: Column) -> Column:
    """Parse a decimal string as a finite double. Anything else, such as ``nan``, ``inf`` or an empty string, is null."""
    return finite_or_null(
        F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
