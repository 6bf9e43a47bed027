"""Full refresh of the returns star schema. Idempotent except for the load timestamps."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.frames import create_local_df
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.functions.dates import ISO_DATES, TextDates
from tillstar.operators.relational.lookups import star_join
from tillstar.operators.warehouse import olap
from tillstar.operators.warehouse.cleaning import (
    clean_lines_with_returns,
    cast_cells_strictly,
    with_iso_dates,
)
from tillstar.operators.warehouse.quality import check_facts
from tillstar.operators.warehouse.returns_star import build_returns_star
from tillstar.schemas.stars import (
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
    RETURNS_STAR,
    Table,
)
from tillstar.sources.exports import write_csv
from tillstar.sources.invoices import PARQUET, ExtractFormat, read_invoice_lines
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workbooks import read_workbook_folder

# Each dimension's join key and the attributes that the reports group by.
_DIMENSION_COLUMNS = {
    DIM_DATE.name: ("date_key", "year", "quarter"),
    DIM_GEOGRAPHY.name: ("geography_key", "country"),
    DIM_PRODUCT.name: ("product_key", "category"),
}


@dataclass(frozen=True)
class ReturnsReports:
    """Reports computed from a stored returns star schema."""

    warehouse: Warehouse

    def gross_sales(self) -> DataFrame:
        """Compute sales before returns by quarter and category."""
        return olap.gross_sales_by_category_quarter(
            self._facts_with(DIM_DATE, DIM_PRODUCT)
        )

    def return_rates(self) -> DataFrame:
        """Compute the ratio of units returned to units sold by category."""
        return olap.return_rate_by_category(self._facts_with(DIM_PRODUCT))

    def net_sales(self) -> DataFrame:
        """Compute sales net of returns by country and quarter."""
        return olap.net_sales_by_geography(self._facts_with(DIM_DATE, DIM_GEOGRAPHY))

    def quality(self) -> DataFrame:
        """Count amount, null-key and return-flag violations in the fact table."""
        return check_facts(self.warehouse.read(FACT_SALES))

    def export(self, output_dir: str) -> None:
        """Write all four reports as CSV. The first three share one join and one fact table scan."""
        facts = self._facts_with(DIM_DATE, DIM_GEOGRAPHY, DIM_PRODUCT)
        totals = materialize(olap.quarterly_totals(facts, "country", "category"))
        gross_sales = olap.gross_sales_by_category_quarter(totals)
        run_concurrently(
            self.warehouse.spark,
            lambda: write_csv(gross_sales, f"{output_dir}/gross_sales"),
            lambda: write_csv(
                olap.return_rate_by_category(totals), f"{output_dir}/return_rates"
            ),
            lambda: write_csv(
                olap.net_sales_by_geography(totals), f"{output_dir}/net_sales"
            ),
            lambda: write_csv(self.quality(), f"{output_dir}/quality"),
        )

    def _facts_with(self, *dimensions: Table) -> DataFrame:
        dimension_dfs = [
            self.warehouse.read(dim).select(*_DIMENSION_COLUMNS[dim.name])
            for dim in dimensions
        ]
        return star_join(self.warehouse.read(FACT_SALES), *dimension_dfs)


def load_returns_star(
    spark: SparkSession,
    input_path: str,
    location: str,
    extract_format: ExtractFormat = PARQUET,
) -> DataFrame:
    """Load the star schema from an invoice extract; fail before writing if a cell is invalid."""
    raw_lines = read_invoice_lines(spark, input_path, extract_format, strict=True)
    return refresh_returns_star(raw_lines, location)


def load_returns_star_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    location: str,
    date_formats: TextDates = ISO_DATES,
) -> DataFrame:
    """Load the star schema from workbooks; fail before writing on a bad file, header or cell."""
    workbooks = read_workbook_folder(spark, input_dir)
    workbooks.require_readable()
    workbooks.require_headers()
    raw_lines = materialize(
        cast_cells_strictly(with_iso_dates(workbooks.ordered_cells(), date_formats))
    )
    return refresh_returns_star(raw_lines, location)


def refresh_returns_star(
    raw_lines: DataFrame, location: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite the tables at ``location``, export reports, and return (table_name, row_count)."""
    warehouse = Warehouse(raw_lines.sparkSession, location, RETURNS_STAR)
    warehouse.refresh(
        build_returns_star(clean_lines_with_returns(raw_lines), loaded_at)
    )
    counts, _ = run_concurrently(
        warehouse.spark,
        warehouse.row_counts,
        lambda: ReturnsReports(warehouse).export(f"{location}/reports"),
    )
    return create_local_df(
        warehouse.spark, counts.items(), {"table_name": "string", "row_count": "bigint"}
    )
