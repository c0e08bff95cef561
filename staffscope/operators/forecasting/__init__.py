"""Forecast all series in a panel in parallel.

Two shuffles aggregate the panel into one row per series. Fitting, backtesting, model selection and forecasting are
then column expressions on that row, so they need no joins or further shuffles.
"""
