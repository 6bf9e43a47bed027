"""Forecast monthly sales per country using exponential smoothing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.workspace import materialize

# Estimating seasonal effects requires at least two observations of each calendar month.
_SEASONAL_MONTHS = 24


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast horizon in months, smoothing factor, and minimum sales share of a large market."""

    horizon: int = 12
    smoothing: float = 0.3
    large_share: float = 0.05

    def __post_init__(self) -> None:
        if self.horizon < 1 or not 0 <= self.smoothing <= 1:
            raise ValueError(
                f"The horizon has to be positive and the smoothing in [0, 1]: {self}"
            )


def forecast_sales(
    sales_lines: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return (country, year, month, method, forecast) for the months following the latest sale.

    Each country's series spans the full date range, with missing months filled with 0. Large
    markets with at least two years of history get an additive seasonal effect per calendar month:
    that month's mean minus the series mean. The level is initialized to the series mean and
    smoothed over the deseasonalized sales. Each forecast is the final level plus the month's
    seasonal effect, floored at 0.
    """
    period = F.expr("12 * year(invoice_date) + month(invoice_date) - 1 AS period")
    monthly_sales = materialize(
        sales_lines.groupBy("country", period).agg(F.sum("total_sales").alias("sales"))
    )
    [(first_period, last_period, total_sales)] = (
        monthly_sales.selectExpr("min(period)", "max(period)", "sum(sales)")
        .fillna(0)
        .collect()
    )
    num_months = last_period - first_period + 1
    alpha = settings.smoothing

    is_large = F.sum("sales") >= settings.large_share * total_sales
    markets = monthly_sales.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "sales"))).alias(
            "by_period"
        ),
        (F.sum("sales") / num_months).alias("mean"),
        (is_large & F.lit(num_months >= _SEASONAL_MONTHS)).alias("seasonal"),
    )
    # Seasonal effects are indexed by the month's offset in the series, modulo 12.
    series = markets.selectExpr(
        "*",
        f"transform(sequence({first_period}, {last_period}), period -> nvl(by_period[period], 0)) AS sales",
        f"""transform(sequence(0, 11), place -> IF(seasonal,
                aggregate(sequence(place, {num_months - 1}, 12), 0D, (sum, i) -> sum + sales[i])
                    / (({num_months - 1} - place) DIV 12 + 1) - mean, 0)) AS effects""",
    )
    smoothed = series.selectExpr(
        "*",
        f"""aggregate(sequence(0, {num_months - 1}), mean, (level, i) ->
                {alpha}D * (sales[i] - effects[i % 12]) + (1 - {alpha}D) * level) AS level""",
    )
    future_periods = F.explode(
        F.sequence(F.lit(last_period + 1), F.lit(last_period + settings.horizon))
    )
    return smoothed.withColumn("period", future_periods).selectExpr(
        "country",
        "int(period DIV 12) AS year",
        "period % 12 + 1 AS month",
        "IF(seasonal, 'seasonal', 'smoothed') AS method",
        f"greatest(level + effects[(period - {first_period}) % 12], 0) AS forecast",
    )
