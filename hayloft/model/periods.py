"""The shop's reporting calendar and default dates for the built-in queries."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that warehouse facts can reference."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The calendar ends on {self.last}, before its start {self.first}."
            )

    def spanning(self, other: "Calendar") -> "Calendar":
        """Return the smallest calendar that covers both date ranges."""
        return Calendar(min(self.first, other.first), max(self.last, other.last))

    def covers(self, *columns: str) -> Column:
        """Check that all given date columns are in range. Supports Parquet predicate pushdown."""
        return reduce(
            and_, [F.col(name).between(self.first, self.last) for name in columns]
        )


CALENDAR = Calendar(date(2021, 1, 1), date(2026, 12, 31))

CLOSE_OF_2024 = date(2024, 12, 31)
CLOSE_OF_2025 = date(2025, 12, 31)
REPORTING_DATE = date(2026, 6, 30)
LOAD_DATE = date(2026, 7, 31)
DORMANCY_CUTOFF = date(2023, 7, 1)
HOLDOUT_START = date(2025, 7, 1)
FORECAST_START = date(2026, 1, 1)
