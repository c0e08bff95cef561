"""Export the panel rows that match a dashboard filter selection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staffscope.operators.cleaning import parse_numbers
from staffscope.operators.dashboard import Selection, filter_panel
from staffscope.sources.outputs import OutputFolder

EXPORT = "filtered_panel"


def export_selection(
    panel: DataFrame, selection: Selection, out: OutputFolder
) -> DataFrame:
    """Overwrite the export and return the written table. Non-finite numbers become null, as spreadsheets expect."""
    return out.write(EXPORT, filter_panel(parse_numbers(panel), selection))
