"""Execution of user-supplied SQL against DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staffscope.errors import InputError
from staffscope.sources import files

# Temp views are session-scoped, so concurrent jobs must hold this lock to avoid name collisions.
_TEMP_VIEW_LOCK = Lock()


def read_sql_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a SQL file."""
    if not files.exists(spark, path):
        raise InputError(f"SQL file not found: {path}")
    return files.read_text(spark, path)


def run_sql(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run one Spark SQL statement against the named tables. Raise `InputError` for invalid SQL or unresolved names.

    The temp views are dropped afterwards, so a later statement can't resolve a table it wasn't given.
    """
    with _TEMP_VIEW_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        try:
            return spark.sql(sql)
        except AnalysisException as error:
            raise InputError(
                f"The SQL can't be run: {error.getMessage().strip()}"
            ) from None
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
