"""Canonical column names of the workforce panel and their source aliases."""

LABEL_COLUMNS = ("region", "profession")
KEY_COLUMNS = ("year", *LABEL_COLUMNS)
COVARIATE_COLUMNS = ("population", "demand_indicator")
MEASURE_COLUMNS = ("workforce_supply", *COVARIATE_COLUMNS)
PANEL_COLUMNS = (*KEY_COLUMNS, *MEASURE_COLUMNS)

# Accepted aliases for each canonical column, in priority order.
ALIASES = {
    "year": ("fiscal_year", "reporting_year"),
    "region": ("health_authority", "ha", "authority"),
    "profession": ("occupation", "role", "discipline"),
    "workforce_supply": ("supply", "count", "fte"),
    "population": ("population_total", "pop"),
    "demand_indicator": ("demand_index", "service_demand"),
}

# The only header in the prepared tables and authority returns that `ALIASES` does not cover.
STANDARD_RENAMES = {"profession_name": "profession"}

# Required columns for model input, published panels and published forecasts.
MODEL_INPUT_REQUIRED_COLUMNS = ("year", "region", "workforce_supply")
PANEL_REQUIRED_COLUMNS = ("year", "region", "profession", "workforce_supply")
FORECAST_REQUIRED_COLUMNS = (
    "region",
    "profession",
    "year",
    "predicted_supply",
    "lower",
    "upper",
    "selected_model",
    "model_warning_count",
    "calibration_addon",
    "calibration_source",
    "interval_target",
    "uncertainty_width",
)

# Default for all rows when the model input has no profession column.
DEFAULT_PROFESSION = "Allied Health"

# Defaults for manifest entries that omit the dataset name or source type.
DEFAULT_DATASET_NAME = "dataset"
DEFAULT_SOURCE = "csv"
