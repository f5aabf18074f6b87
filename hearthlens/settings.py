"""Column roles, report parameters and output names.

Every report is written against *roles* (neighborhood, sale price, ...) rather than
hard-coded names, so a feed with different headers only needs another
``SalesColumns``. Parameters are plain frozen dataclasses; ``dataclasses.replace``
gives a variant without mutating the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SalesColumns:
    """Names of the columns that play each role in a sales table."""

    neighborhood: str = "Neighborhood"
    sale_price: str = "SalePrice"
    dwelling_type: str = "BldgType"
    dwelling_style: str = "HouseStyle"
    condition: str = "OverallCond"
    construction_year: str = "YearBuilt"
    bedrooms: str = "BedroomAbvGr"
    garage_area: str = "GarageArea"
    pool_area: str = "PoolArea"
    frontage: str = "LotFrontage"
    lot_config: str = "LotConfig"
    lot_area: str = "LotArea"
    lot_shape: str = "LotShape"
    year_sold: str = "YrSold"
    garage_cars: str = "GarageCars"
    month_sold: str = "MoSold"
    # Not needed by the eight reports, but used by deduplication and per-row rankings.
    sale_id: str = "Id"
    ingested_at: str = "ingested_at"
    source_file: str = "source_file"

    def required(self) -> tuple[str, ...]:
        """The 15 columns the eight reports read, in feed order."""
        return (
            self.neighborhood,
            self.sale_price,
            self.dwelling_type,
            self.dwelling_style,
            self.condition,
            self.construction_year,
            self.bedrooms,
            self.garage_area,
            self.pool_area,
            self.frontage,
            self.lot_config,
            self.lot_area,
            self.lot_shape,
            self.year_sold,
            self.garage_cars,
        )

    def integer_roles(self) -> tuple[str, ...]:
        """Required columns that hold whole numbers (the rest are text)."""
        return (
            self.sale_price,
            self.condition,
            self.construction_year,
            self.bedrooms,
            self.garage_area,
            self.pool_area,
            self.lot_area,
            self.year_sold,
            self.garage_cars,
        )


DEFAULT_COLUMNS = SalesColumns()


@dataclass(frozen=True)
class Household:
    """A household asking for a recommendation."""

    family_size: int = 5
    cars: int = 2
    budget: int = 170_000
    budget_margin_percent: int = 10


@dataclass(frozen=True)
class ReportParams:
    """Parameters shared by the eight reports; defaults are the job's defaults."""

    condition_threshold: int = 8
    garage_threshold: int = 1000
    most_expensive_k: int = 10
    least_expensive_k: int = 10
    kept_columns: tuple[str, ...] = (
        "SalePrice",
        "Neighborhood",
        "BldgType",
        "HouseStyle",
        "OverallCond",
        "YearBuilt",
        "BedroomAbvGr",
        "GarageArea",
        "PoolArea",
    )
    missing_frontage: str = "NA"
    household: Household = field(default_factory=Household)
    price_decimals: int = 0
    share_decimals: int = 2
    count_column: str = "count"
    avg_price_column: str = "AvgSalePrice"
    share_column: str = "GoodPercentageBigGarage"
    price_per_area_column: str = "AvgPricePerSquareFeet"


DEFAULT_PARAMS = ReportParams()

# Output name of each of the eight reports, in the order the suite writes them.
REPORT_OUTPUT_NAMES: tuple[str, ...] = (
    "neighborhoodDistribution",
    "neighborhoodAvgPrice",
    "mostExpensiveHouses",
    "leastExpensiveHouses",
    "goodPercentageBigGarage",
    "imputedFrontages",
    "salePriceEvolution",
    "neighborhoodRecommendation",
)
