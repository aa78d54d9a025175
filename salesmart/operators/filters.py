"""Filters for the dashboard's slicers and date picker."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_partition
from salesmart.schemas import MONTH_PARTITION

# Slicer option that means "no filter".
ALL = "All"

# Maps each slicer level to the analysis view column that it filters.
SLICER_COLUMNS = {
    "category": "categoryname",
    "product": "productname",
    "country": "country",
    "city": "city",
    "title": "title",
    "employee": "employeename",
}


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the order lines in a report.

    A slicer set to ``None`` is ignored; any other value must match exactly, so a category literally named
    "All" can still be selected. The date range is inclusive and applies only when both ``start`` and ``end``
    are set.
    """

    category: str | None = None
    product: str | None = None
    country: str | None = None
    city: str | None = None
    title: str | None = None
    employee: str | None = None
    start: date | None = None
    end: date | None = None

    @classmethod
    def from_choices(cls, **choices: str | date | None) -> Selection:
        """Build a selection from dashboard widget values, treating "All" as no filter."""
        return cls(
            **{name: choice for name, choice in choices.items() if choice != ALL}
        )

    @property
    def labels(self) -> dict[str, str]:
        """The active slicer filters, as a mapping of column name to required value."""
        slicer_values = {
            column: getattr(self, slicer) for slicer, column in SLICER_COLUMNS.items()
        }
        return {
            column: value
            for column, value in slicer_values.items()
            if value is not None
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selection, pruning month partitions on a stored fact table or its view."""
        for column, value in self.labels.items():
            df = df.filter(F.col(column) == value)
        if self.start is None or self.end is None:
            return df
        start, end = F.lit(self.start), F.lit(self.end)
        if MONTH_PARTITION in df.columns:
            df = df.filter(
                F.col(MONTH_PARTITION).between(
                    month_partition(start), month_partition(end)
                )
            )
        return df.filter(F.col("orderdate").between(start, end))


UNFILTERED = Selection()

# The dashboard's default date range.
DEFAULT_SELECTION = Selection(start=date(1996, 10, 11), end=date(1997, 12, 27))


def filter_shipped(lines: DataFrame) -> DataFrame:
    """Return the order lines with a non-null ``daystoship``."""
    return lines.filter(F.col("daystoship").isNotNull())
