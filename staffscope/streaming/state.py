"""Skew-tolerant stateful operations that a single streaming aggregation can't express.

Spark partially aggregates rows before shuffling them for an aggregation, but shuffles every row for other stateful
operators. To handle hot keys, these operations first pre-aggregate by key within each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.names import quote_identifiers, column
from staffscope.operators.forecasting.series import (
    MIN_POINTS,
    SUPPLY_SPEC,
    SeriesSpec,
    filter_valid_rows,
)
from staffscope.operators.tables import union_by_name

# When enabled, Spark rejects chained aggregations, because a watermark could cause the second one to drop rows.
CORRECTNESS_CHECK_SETTING = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)

_PERIODS_PER_PAGE = 16
_BUCKETS_PER_PARTITION = 64


def pre_aggregate(
    df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Group by `keys` within each Arrow batch and sum `sum_columns`. Null keys are treated as equal."""
    key_aliases = [f"key{i}" for i in range(len(keys))]
    value_aliases = [f"value{i}" for i in range(len(sum_columns))]
    aggregations = [(name, "sum") for name in value_aliases]
    output_columns = [*key_aliases, *[f"{name}_sum" for name in value_aliases]]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.Table.from_batches([batch])
                .group_by(key_aliases, use_threads=False)
                .aggregate(aggregations)
            )
            yield from aggregated.select(output_columns).rename_columns(
                [*key_aliases, *value_aliases]
            ).to_batches()

    projected_df = df.select(*quote_identifiers([*keys, *sum_columns])).toDF(
        *key_aliases, *value_aliases
    )
    return projected_df.mapInArrow(aggregate_batches, projected_df.schema).toDF(
        *keys, *sum_columns
    )


def deduplicate_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears."""
    return pre_aggregate(stream_df, keys).dropDuplicates()


def build_streaming_series(
    stream_df: DataFrame, spec: SeriesSpec = SUPPLY_SPEC, min_points: int = MIN_POINTS
) -> DataFrame:
    """Streaming version of `build_series`: each micro-batch emits the series it updates, with their full history.

    The state for a series is one sum per period, regardless of row count, maintained by two chained aggregations.
    Neither groups by event time, so no row can be late. This function therefore disables `CORRECTNESS_CHECK_SETTING`
    on the session, downgrading the error to a warning. `TrendForecast` restores the setting once it has started.
    """
    keys = [f"key{i}" for i in range(len(spec.keys))]
    typed_columns = column(spec.time).cast("int"), column(spec.value).cast("double")
    observations_df = (
        filter_valid_rows(stream_df, spec)
        .select(*spec.key_columns, *typed_columns)
        .toDF(*keys, "period", "value")
    )
    stream_df.sparkSession.conf.set(CORRECTNESS_CHECK_SETTING, "false")
    series_df = _merge_pages(_aggregate_pages(observations_df, keys), keys)
    return series_df.filter(f"size(points) >= {min_points}").toDF(*spec.keys, "points")


def _aggregate_pages(observations_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all `points` of each series updated by the micro-batch, as one row per page of consecutive periods.

    An aggregation emits only the groups that received input. To re-emit every page of an updated series, track its
    pages in state and add a placeholder row for each.
    """
    offset_expr = f"pmod(period, {_PERIODS_PER_PAGE})"
    paged_df = observations_df.selectExpr(
        *keys, f"period - {offset_expr} AS page", f"{offset_expr} AS place", "value"
    )
    known_pages_df = (
        paged_df.groupBy(*keys)
        .agg(F.collect_set("page").alias("pages"))
        .selectExpr(*keys, "explode(pages) AS page")
    )
    points = [
        F.expr(
            f"named_struct('period', page + {offset}, 'value', sum(value) FILTER (WHERE place = {offset}))"
        )
        for offset in range(_PERIODS_PER_PAGE)
    ]
    non_null_points = F.filter(
        F.array(*points), lambda point: point["value"].isNotNull()
    )
    return (
        union_by_name([paged_df, known_pages_df])
        .groupBy(*keys, "page")
        .agg(non_null_points.alias("points"))
    )


def _merge_pages(pages_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the current micro-batch's pages into one row per series.

    A streaming aggregation would also retain pages from earlier batches, so this uses `applyInArrow`. Python call
    overhead far exceeds the work per series, so series are hashed into buckets and each call processes a whole bucket.
    """

    def collect_pages(bucket: pa.Table) -> pa.Table:
        indexed = bucket.select(keys).append_column(
            "row", pa.array(np.arange(len(bucket)))
        )
        series = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
        row_indices = series["row_list"].combine_chunks()
        points = bucket["points"].combine_chunks().take(row_indices.values)
        pages = pa.ListArray.from_arrays(
            row_indices.offsets,
            points,
            pa.list_(bucket.field("points").with_nullable(False)),
        )
        return series.select(keys).append_column("pages", pages)

    num_buckets = _BUCKETS_PER_PARTITION * int(
        pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    schema = pages_df.select(*keys, F.array("points").alias("pages")).schema
    bucketed = pages_df.withColumn(
        "lot", F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    ).groupBy("lot")
    return bucketed.applyInArrow(collect_pages, schema).select(
        *keys, F.sort_array(F.flatten("pages")).alias("points")
    )
