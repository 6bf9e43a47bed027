"""Sales and returns reports.

Each report takes denormalized facts containing the attributes it groups by: either a stored fact
table after ``star_join``, or cleaned lines after ``with_periods``. Amounts are summed exactly, so
the facts may also be pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.categories import ELECTRONICS_KEYWORDS, keyword_category
from tillstar.functions.dates import calendar_periods, quarter_label
from tillstar.functions.money import exact_sum, sum_to_cents
from tillstar.operators.relational.numbering import (
    number_rows,
    running_totals,
    top_rows,
    top_rows_per_group,
)

TOP_COUNTRIES = 12
PREVIEW_ROWS = 20
ALL_MEMBERS = "ALL"


def with_periods(lines: DataFrame) -> DataFrame:
    """Add the ``year``, ``quarter`` and ``month`` of each line's invoice date."""
    return lines.withColumns(calendar_periods("invoice_date"))


def sales_by(facts: DataFrame, *attributes: str) -> DataFrame:
    """Sum ``total_sales`` by the given attributes, rounded to cents."""
    return facts.groupBy(*attributes).agg(
        sum_to_cents("total_sales").alias("total_sales")
    )


def monthly_country_totals(facts: DataFrame) -> DataFrame:
    """Pre-aggregate unrounded sales by country and month, for use as input to most reports."""
    by_month = facts.groupBy("country", "year", "quarter", "month")
    return by_month.agg(exact_sum("total_sales").alias("total_sales"))


def sales_by_country_quarter(facts: DataFrame) -> DataFrame:
    """Roll up sales by country and quarter, largest first, without subtotals."""
    attributes = ["country", "year", "quarter"]
    return sales_by(facts, *attributes).orderBy(F.desc("total_sales"), *attributes)


def monthly_sales(facts: DataFrame, country: str) -> DataFrame:
    """Drill down to one country's unrounded monthly sales, in chronological order."""
    by_month = facts.where(F.col("country") == country).groupBy("year", "month")
    return by_month.agg(F.sum("total_sales").alias("monthly_sales")).orderBy(
        "year", "month"
    )


def sales_by_category(
    facts: DataFrame,
    product_dim: DataFrame | None = None,
    keywords: Sequence[str] = ELECTRONICS_KEYWORDS,
) -> DataFrame:
    """Slice sales by product category, largest first.

    Without a product dimension the category is derived from the facts' own ``description``.
    """
    if product_dim is None:
        categorised = facts.withColumn(
            "category", keyword_category("description", keywords)
        )
    else:
        product_sales = facts.groupBy("product_key").agg(
            exact_sum("total_sales").alias("total_sales")
        )
        categorised = product_sales.join(
            product_dim.select("product_key", "category"), "product_key"
        )
    return sales_by(categorised, "category").orderBy(F.desc("total_sales"), "category")


def top_countries(facts: DataFrame, count: int = TOP_COUNTRIES) -> DataFrame:
    """Rank the top countries by sales, breaking ties by ascending name."""
    return top_rows(
        sales_by(facts, "country"), [F.desc("total_sales"), "country"], count
    )


def top_products_per_country(facts: DataFrame, count: int = 5) -> DataFrame:
    """Rank each country's top products by sales, breaking ties by ascending stock code."""
    sales = sales_by(facts, "country", "stock_code")
    ranked = top_rows_per_group(
        sales, ["country"], [F.desc("total_sales"), "stock_code"], count
    )
    return ranked.select("country", "rank", "stock_code", "total_sales")


def sales_cube(facts: DataFrame) -> DataFrame:
    """Build a sales cube over country, quarter and category.

    Rolled-up columns hold "ALL". ``level`` is the grouping id, a bitmask of the rolled-up columns
    (country = 4, quarter = 2, category = 1).
    """
    attributes = ["country", "period", "category"]
    # The cube expands each row eightfold, so pre-aggregating is far cheaper than cubing raw facts.
    base_totals = facts.groupBy("country", "year", "quarter", "category").agg(
        exact_sum("total_sales").alias("total_sales")
    )
    cube = base_totals.withColumn("period", quarter_label()).cube(*attributes)
    totals = cube.agg(
        F.grouping_id().cast("int").alias("level"),
        sum_to_cents("total_sales").alias("total_sales"),
    )
    return totals.select("level", *attributes, "total_sales").fillna(
        ALL_MEMBERS, attributes
    )


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank all customers by sales and compute the cumulative share of revenue."""
    sales = F.round(exact_sum("total_sales"), 2).alias("sales")
    customer_sales = facts.groupBy("customer_id").agg(sales)
    order = [F.desc("sales"), "customer_id"]
    ranked = running_totals(customer_sales, order, rank=F.lit(1), sales_so_far="sales")
    total_revenue = ranked.agg(F.sum("sales").cast("double")).scalar()
    return ranked.select(
        "customer_id",
        F.col("sales").cast("double").alias("total_sales"),
        "rank",
        F.try_divide(F.col("sales_so_far").cast("double"), total_revenue).alias(
            "cumulative_share"
        ),
    )


def quarterly_totals(facts: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate returns star schema facts by the given attributes, quarter and ``is_return``."""
    return facts.groupBy(*attributes, "year", "quarter", "is_return").agg(
        F.sum("quantity").alias("quantity"),
        exact_sum("sales_amount").alias("sales_amount"),
    )


def gross_sales_by_category_quarter(facts: DataFrame) -> DataFrame:
    """Sum sales before returns, grouped and sorted by quarter and category."""
    attributes = ["year", "quarter", "category"]
    sales = facts.where("is_return = 0").withColumnRenamed(
        "sales_amount", "total_sales"
    )
    return sales_by(sales, *attributes).orderBy(*attributes)


def return_rate_by_category(facts: DataFrame) -> DataFrame:
    """Compute units returned / units sold per category, highest first; null if nothing was sold."""
    units = facts.groupBy("category").agg(
        F.expr(
            "coalesce(-sum(quantity) FILTER (WHERE is_return = 1), 0) AS units_returned"
        ),
        F.expr("coalesce(sum(quantity) FILTER (WHERE is_return = 0), 0) AS units_sold"),
    )
    exact_rate = F.try_divide(
        F.col("units_returned").cast("decimal(20,0)"), "units_sold"
    )
    rates = units.withColumn("return_rate", F.round(exact_rate, 4).cast("double"))
    return rates.orderBy(F.desc_nulls_last("return_rate"), "category")


def net_sales_by(facts: DataFrame, *attributes: str) -> DataFrame:
    """Compute ``net_sales`` (sales minus returns) by the given attributes, rounded to cents."""
    return facts.groupBy(*attributes).agg(
        sum_to_cents("sales_amount").alias("net_sales")
    )


def net_sales_by_geography(facts: DataFrame) -> DataFrame:
    """Compute net sales by country and quarter, numbering rows in that order as ``position``."""
    attributes = ["country", "year", "quarter"]
    report = number_rows(net_sales_by(facts, *attributes), attributes, "position")
    return report.withColumn("position", F.col("position").cast("int"))


def preview(report: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows of a report, ordered by its ``position`` column."""
    return report.orderBy("position").limit(num_rows)


def year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each country's monthly net sales with the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy("country", "month").orderBy("year").rangeBetween(-1, -1)
    )
    monthly_totals = net_sales_by(facts, "country", "year", "month")
    with_prior_sales = monthly_totals.withColumn(
        "prior_sales", F.max("net_sales").over(prior_year_window)
    )
    return with_prior_sales.selectExpr(
        "*", "try_divide(net_sales - prior_sales, abs(prior_sales)) AS change_rate"
    )
