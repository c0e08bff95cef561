"""UTF-8 CSV with headers: lenient reading of external files and lossless round trips for our own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from staffscope.errors import InputError
from staffscope.functions.names import column
from staffscope.functions.numbers import CELL_TYPES, cell_type_rank
from staffscope.functions.text import strip
from staffscope.sources import files
from staffscope.sources.csv_records import CsvOptions
from staffscope.sources.csv_scan import refusing_malformed_csv, scan_csv

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as its null marker, and a quoted one as "". Using a Unicode
# noncharacter as the marker keeps nulls distinct from empty strings.
_NULL_MARKER = "\uffff"


def write_csv(df: DataFrame, path: str) -> bool:
    """Overwrite `path` with CSV part files and return whether any field is multiline. Empty tables keep their header."""
    string_cols = [
        column(field.name) for field in df.schema if field.dataType == StringType()
    ]
    multiline_observation = Observation()
    observed_df = df.observe(
        multiline_observation,
        F.count_if(F.concat_ws("", *string_cols).rlike("[\r\n]")).alias("rows"),
    )
    files.create_overwrite_writer(observed_df, path).options(
        **_CSV_OPTIONS, lineSep="\n"
    ).csv(path)
    return bool(multiline_observation.get["rows"]) or any(
        "\n" in name or "\r" in name for name in df.columns
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool
) -> DataFrame:
    """Read the output of `write_csv` losslessly, preserving whitespace, line breaks and empty strings.

    Files are split across tasks unless fields are multiline or the schema has a single column, in which case a record
    with a blank value could be mistaken for an empty line.
    """
    options = {
        "lineSep": "\n",
        "nullValue": _NULL_MARKER,
        "multiLine": multiline or len(schema) == 1,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    order_column: str | None = None,
    **options,
) -> DataFrame:
    """Read CSV using `scan_csv` and the given `CsvOptions`, with an eager validation pass that rejects malformed files.

    A `schema` assigns column names and types by position, and values that fail to cast become null. Without one,
    columns are strings; if `infer_types` is set, the same pass finds all-numeric columns and casts them.
    """
    df = scan_csv(spark, path, CsvOptions(**options), order_column)
    data_columns = df.columns[:-1] if order_column else df.columns
    with refusing_malformed_csv():
        if infer_types and schema is None:
            return _cast_numeric_columns(df, data_columns)
        df.count()
    if schema is None:
        return df
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if len(fields) != len(data_columns):
        raise InputError(
            f"{path} has {len(data_columns)} columns, and its schema {len(fields)}"
        )
    typed_cols = [
        column(name).try_cast(field.dataType).alias(field.name)
        for name, field in zip(data_columns, fields)
    ]
    return df.select(*typed_cols, *map(column, df.columns[len(data_columns) :]))


def _cast_numeric_columns(df: DataFrame, column_names: list[str]) -> DataFrame:
    type_ranks = df.agg(
        *[F.max(cell_type_rank(column(name))) for name in column_names]
    ).first()
    inferred_types = {
        name: CELL_TYPES[rank or 0] for name, rank in zip(column_names, type_ranks)
    }
    return df.withColumns(
        {
            name: strip(column(name)).cast(dtype)
            for name, dtype in inferred_types.items()
            if dtype in ("bigint", "double")
        }
    )
