"""Streaming jobs must produce the same final tables regardless of micro-batch boundaries or crashes."""

import pytest
from staffscope.queries import intake_sql, streams_sql
from staffscope.sources.tables import SCHEMAS, read_table
from staffscope.streaming.planning import ForecastChecks, LatestRevisions
from staffscope.streaming.returns import FileIntake, FirstReturns
from tests.support import collect_rows

QUARANTINE_COUNT_QUERIES = {
    LatestRevisions: """
        SELECT count(*) FROM panel_revisions
        WHERE year IS NULL OR region IS NULL OR profession IS NULL
           OR (withdrawn OR isfinite(workforce_supply)) IS NOT TRUE
    """,
    FileIntake: f"SELECT count(*) FROM ({intake_sql.DELIVERED_RECORDS}) WHERE NOT accepted",
    ForecastChecks: f"SELECT sum(rejected_lines) FROM ({streams_sql.FORECAST_CHECK_COUNTS})",
}


def test_deduplication_keeps_late_arriving_row_with_lower_line_number(spark, tmp_path):
    def append_to_feed(line_no, supply):
        row = (line_no, "North", "Nurses", "2020", supply, None)
        df = spark.createDataFrame([row], SCHEMAS["workforce_returns"])
        df.coalesce(1).write.mode("append").parquet(feed_path)

    feed_path = str(tmp_path / "feed")
    job = FirstReturns(spark, str(tmp_path / "job"))
    append_to_feed(9, "5")
    query = job.start(feed_path, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_to_feed(2, "junk")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result()) == [(2, 2020, "North", "Nurses", None, 2)]
