"""DuckDB expression builders for parsing and normalizing cell values, shared by the reference SQL modules."""

_WHITESPACE_PATTERN = r"[\s\x{0b}\x{85}\p{Z}]"

MISSING_TOKENS = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def strip_whitespace(cell: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(cell: str) -> str:
    """Parse a finite decimal number, or return null if invalid."""
    decimal_pattern = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    return finite_or_null(
        f"TRY_CAST(regexp_extract({strip_whitespace(cell)}, {decimal_pattern}) AS DOUBLE)"
    )


def parse_period(cell: str) -> str:
    """Parse a whole number, or return null if it is invalid or overflows INTEGER."""
    return (
        f"CASE WHEN {number(cell)} % 1 = 0 THEN TRY_CAST({number(cell)} AS INTEGER) END"
    )


def label(cell: str) -> str:
    """Strip whitespace and convert empty strings, 'nan' and 'None' to null."""
    return f"nullif(nullif(nullif({strip_whitespace(cell)}, ''), 'nan'), 'None')"


def to_title_case(text: str) -> str:
    """Convert to title case, treating each sequence of letters as a word."""
    tokens = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def to_snake_case(text: str) -> str:
    """Convert to snake case by lowercasing and joining alphanumeric sequences with underscores."""
    return rf"trim(regexp_replace(lower({text}), '[^\p{{L}}\p{{N}}]+', '_', 'g'), '_')"


def normalize_authority_name(cell: str) -> str:
    """An authority's spelling without its code and the words 'Health Authority'."""
    return strip_whitespace(
        f"replace(regexp_replace({strip_whitespace(cell)}, '^[0-9]+{_WHITESPACE_PATTERN}*-', ''), 'Health Authority', '')"
    )


def day(cell: str) -> str:
    """Parse a YYYY-MM-DD date, or return null if it is not a valid calendar date."""
    date_text = f"regexp_extract({strip_whitespace(cell)}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')"
    return f"CASE WHEN {date_text} >= '0001' THEN TRY_CAST({date_text} AS DATE) END"
