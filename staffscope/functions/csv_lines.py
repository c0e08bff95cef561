"""Parse CSV text stored in a column, where the schema can vary by row.

`from_csv` is unsuitable because it requires a single schema for all rows and silently repairs malformed quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid regex stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_WELL_FORMED_LINE = rf"\A(?:(?:{_FIELD}),)*+(?:{_FIELD})\z"
_FIRST_NON_EMPTY_LINE = r"\A\ufeff?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def split_lines(content: Column) -> Column:
    """Split file content into lines, keeping empty lines and removing the byte order mark and line endings."""
    return F.split(F.regexp_replace(content, r"\A\ufeff", ""), r"\r?\n")


def extract_header_line(content: Column) -> Column:
    """Return the first non-empty line of a file, or null if there is none."""
    return F.nullif(F.regexp_extract(content, _FIRST_NON_EMPTY_LINE, 1), F.lit(""))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if a quoted field is unclosed or has trailing text."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), F.transform(fields, _unquote)
    )
