"""Forecast sales from raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.operators.warehouse.cleaning import clean_sales_lines
from tillstar.operators.warehouse.forecasting import ForecastSettings, forecast_sales
from tillstar.sources.exports import write_parquet


def write_market_forecasts(
    raw_lines: DataFrame, folder: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Write and return every country's monthly ``forecasts``."""
    forecasts = forecast_sales(clean_sales_lines(raw_lines), settings)
    return write_parquet(forecasts, f"{folder}/forecasts")
