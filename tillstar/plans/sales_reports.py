"""Standard OLAP reports for a stored sales star schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import require_columns, union_all
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.functions.dates import month_label, quarter_label
from tillstar.operators.relational.lookups import star_join
from tillstar.operators.warehouse import olap
from tillstar.plans.sanity import record_and_enforce_checks
from tillstar.schemas.stars import (
    CUSTOMER_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SALES_STAR,
    TIME_DIM,
)
from tillstar.sources.warehouse import Warehouse

HOME_COUNTRY = "United Kingdom"
_NON_EMPTY_REPORTS = ("rollup", "drilldown", "slice")


@dataclass(frozen=True)
class SalesReports:
    """Sales reports computed from a warehouse's tables."""

    warehouse: Warehouse

    @classmethod
    def open(cls, spark: SparkSession, candidate_paths: Sequence[str]) -> SalesReports:
        """Open the first path that exists. Only the product dimension is optional."""
        warehouse = Warehouse.open(spark, candidate_paths, SALES_STAR)
        warehouse.require(SALES_FACT, CUSTOMER_DIM, TIME_DIM)
        return cls(warehouse)

    def rollup(self) -> DataFrame:
        """Aggregate sales by country and quarter."""
        return olap.sales_by_country_quarter(self._facts_with_periods())

    def drilldown(self, country: str = HOME_COUNTRY) -> DataFrame:
        """Aggregate one country's sales by month."""
        return olap.monthly_sales(self._facts_with_periods(), country)

    def slice(self) -> DataFrame:
        """Aggregate sales by category, using fact descriptions if there is no product dimension."""
        if self.warehouse.has(PRODUCT_DIM):
            return olap.sales_by_category(
                *map(self.warehouse.read, (SALES_FACT, PRODUCT_DIM))
            )
        facts = self.warehouse.read_all_columns(SALES_FACT)
        require_columns(facts, ["description"])
        return olap.sales_by_category(facts)

    def top_countries(self, limit: int = olap.TOP_COUNTRIES) -> DataFrame:
        """Return the countries with the highest sales."""
        return olap.top_countries(self.warehouse.read(SALES_FACT), limit)

    def checked_overview(
        self, country: str = HOME_COUNTRY, strict: bool = True
    ) -> DataFrame:
        """Union all four reports as (report, member, period, total_sales) in two fact table scans.

        An empty roll-up, drill-down or slice, or a negative category total, raises
        ``QualityCheckError``, or is only logged if not ``strict``. Check results are always
        written to ``report_checks`` in the warehouse.
        """
        monthly_totals, category_totals = run_concurrently(
            self.warehouse.spark,
            lambda: materialize(
                olap.monthly_country_totals(self._facts_with_periods())
            ),
            lambda: materialize(self.slice()),
        )
        country_col = F.col("country")
        all_periods = F.lit("all")
        drilldown = olap.monthly_sales(monthly_totals, country)
        sections = [
            _to_overview_section(
                "rollup",
                olap.sales_by_country_quarter(monthly_totals),
                country_col,
                quarter_label(),
            ),
            _to_overview_section("drilldown", drilldown, F.lit(country), month_label()),
            _to_overview_section(
                "slice", category_totals, F.col("category"), all_periods
            ),
            _to_overview_section(
                "top_countries",
                olap.top_countries(monthly_totals),
                country_col,
                all_periods,
            ),
        ]
        overview = materialize(union_all(sections))
        min_sales = dict(overview.groupBy("report").min("total_sales").collect())
        checks = {
            f"the {name} has rows": name in min_sales for name in _NON_EMPTY_REPORTS
        }
        checks["no category total is negative"] = (min_sales.get("slice") or 0) >= 0
        checks_path = f"{self.warehouse.location}/report_checks"
        record_and_enforce_checks(self.warehouse.spark, checks, checks_path, strict)
        return overview

    def _facts_with_periods(self) -> DataFrame:
        periods = self.warehouse.read(TIME_DIM).select(
            "date_key", "year", "quarter", "month"
        )
        return star_join(self.warehouse.read(SALES_FACT), periods)


def _to_overview_section(
    name: str, report: DataFrame, member: Column, period: Column
) -> DataFrame:
    """Project a report onto the overview schema. Its last column must be the sales total."""
    section = report.select(
        F.lit(name), member, period, F.col(report.columns[-1]).cast("double")
    )
    return section.toDF("report", "member", "period", "total_sales")
