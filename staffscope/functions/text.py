"""Cleaning and normalization of string values and labels.

Most values are already clean, so the more expensive functions have a fast path that returns them unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers that spreadsheets and statistics packages write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholders produced when upstream tools convert a null label to a string.
MISSING_LABELS = ("", "nan", "None")

# Suffix that some sources append to authority names.
AUTHORITY_SUFFIX = "Health Authority"

_PADDING = r"\p{IsWhite_Space}*+"
_TITLE_CASE_ASCII = r"\A(?:[A-Z][a-z]*+(?:[ -@]++|\z))*+\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. The built-in `trim` only removes ASCII spaces."""
    first_char = F.ascii(text)
    last_char = F.ascii(F.substring(text, -1, 1))
    is_trimmed = first_char.between(ord("!"), ord("~")) & last_char.between(
        ord("!"), ord("~")
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def extract_trimmed_match(col: Column, pattern: str) -> Column:
    """Return the trimmed value if it fully matches the regex `pattern`, otherwise null."""
    return F.when(
        col.rlike(rf"\A{_PADDING}(?:{pattern}){_PADDING}\z"),
        F.btrim(col, F.lit(WHITE_SPACE)),
    )


def null_if_missing(col: Column) -> Column:
    """Replace values that exactly match a missing-value token with null."""
    return F.when(~col.isin(*MISSING_TOKENS), col)


def clean_text(col: Column) -> Column:
    """Trim a label and replace the placeholders in `MISSING_LABELS` with null."""
    label = strip(col.cast("string"))
    return F.when(~label.isin(*MISSING_LABELS), label)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, as in O'Neil, East/West and 3Rd.

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted before each run and then removed.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    titled = F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
    return F.when(text.rlike(_TITLE_CASE_ASCII), text).otherwise(titled)


def normalize_label(label: Column, remove: str = AUTHORITY_SUFFIX) -> Column:
    """Reduce a spelling such as "7 - North Health Authority" to the plain name, "North"."""
    without_code = F.regexp_replace(label, rf"\A{_PADDING}[0-9]++{_PADDING}-", "")
    return strip(F.replace(without_code, F.lit(remove)))


def snake_case(text: Column) -> Column:
    """Convert a string column to snake_case by lowercasing it and joining its alphanumeric runs with underscores."""
    return F.array_join(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), "_"
    )
