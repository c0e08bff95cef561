"""Micro-batch cost must scale with the keys updated: no stored table is read, and hot keys are pre-aggregated."""

import pytest
from staffscope.operators.forecasting.series import SeriesSpec, build_series
from staffscope.session import settings
from staffscope.sources import files
from staffscope.streaming.state import pre_aggregate, build_streaming_series
from tests.support import assert_same_rows, collect_rows

# SQL expressions that generate synthetic feed rows with a distinct key for each `id`.
CASE_REPORT_SELECT_SQL = """
    id AS case_id, format_string('%d-03-04', 2000 + id % 20) AS reported_date, concat('Area', id div 20) AS ha,
    timestamp_ntz'2021-01-01' AS received_at"""


def test_pre_aggregate_reduces_hot_keys_to_few_rows_per_partition(spark):
    df = spark.range(0, 90_000, 1, 3).selectExpr(
        "IF(id % 3 = 0, NULL, id % 2) AS `a.key`", "1D AS value"
    )
    aggregated_df = pre_aggregate(df, ["a.key"], ["value"]).toDF("key", "value")
    assert aggregated_df.count() <= 3 * 9
    assert_same_rows(
        aggregated_df.groupBy("key").sum("value"),
        [(None, 30_000.0), (0, 30_000.0), (1, 30_000.0)],
    )


def test_streaming_series_match_batch_result(spark, tmp_path):
    spec = SeriesSpec(("ward",), "month", "beds")
    schema = "ward bigint, month int, beds double"
    large_id, latest_series = 2**60 + 1, {}
    input_batches = [
        [
            (large_id, 3, 1.0),
            (large_id, 3, 2.0),
            (2, 1, 1.0),
            (None, 1, 1.0),
            (3, 1, 4.0),
            (3, 2, 4.0),
        ],
        [
            (large_id, 1, 5.0),
            (large_id, 3, 0.5),
            (2, None, 1.0),
            (2, 2, float("nan")),
            (2, 3, None),
        ],
    ]
    for rows in input_batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/feed")
    )
    writer = (
        build_streaming_series(stream_df, spec, min_points=2)
        .writeStream.outputMode("update")
        .trigger(availableNow=True)
    )
    collecting_writer = writer.foreachBatch(
        lambda batch_df, _: latest_series.update(collect_rows(batch_df))
    )
    collecting_writer.start(
        checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()

    assert latest_series == dict(
        collect_rows(
            build_series(spark.read.parquet(f"{tmp_path}/feed"), spec, min_points=2)
        )
    )
    assert set(latest_series) == {large_id, 3}


def test_streaming_series_emit_full_history_for_updated_keys_only(spark, tmp_path):
    spec = SeriesSpec(("a.ward",), "month", "beds")
    schema = "`a.ward` bigint, month int, beds double"
    months = [-(2**31), -17, -16, -1, 0, 15, 16, 2020, 2**31 - 1]
    batches = []
    history = [(ward, month, float(ward)) for ward in range(500) for month in months]
    for rows in (history, [(7, 15, 0.5), (8, 99, 0.0)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            writer = build_streaming_series(
                spark.readStream.schema(schema).parquet(f"{tmp_path}/feed"), spec
            ).writeStream
            collecting_writer = writer.outputMode("update").foreachBatch(
                lambda batch_df, _: batches.append(collect_rows(batch_df))
            )
            collecting_writer.trigger(availableNow=True).start(
                checkpointLocation=f"{tmp_path}/progress"
            ).awaitTermination()

    assert sorted(batches[0]) == [
        (ward, [(month, float(ward)) for month in months]) for ward in range(500)
    ]
    assert sorted(batches[1]) == [
        (7, [(month, 7.5 if month == 15 else 7.0) for month in months]),
        (8, sorted([(99, 0.0), *[(month, 8.0) for month in months]])),
    ]
