"""Time series measures and the trailing horizons over which they are averaged."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

MEASURES = ("storage_volume", "percentage_full", "storage_inflow", "storage_release")
MEASURE_TYPE = "decimal(18,4)"
READING_KEY = ("dam_id", "date")


@dataclass(frozen=True)
class Horizon:
    """A named lookback window, measured in whole days."""

    name: str
    days: int

    def cutoff(self, as_of: dt.date) -> dt.date:
        """Return the inclusive start date of the horizon."""
        return as_of - dt.timedelta(days=self.days)


# A year is treated as 365 days, regardless of leap days.
HORIZONS = (
    Horizon("12_months", 365),
    Horizon("5_years", 1825),
    Horizon("20_years", 7300),
)


@dataclass(frozen=True)
class SeriesSpec:
    """The columns and horizons of a keyed daily time series; the defaults describe dam readings."""

    key: str = "dam_id"
    date: str = "date"
    measures: tuple[str, ...] = MEASURES
    horizons: tuple[Horizon, ...] = HORIZONS

    def __post_init__(self) -> None:
        if not self.measures or not self.horizons:
            raise ValueError("a series needs at least one measure and one horizon")
        if len({horizon.name for horizon in self.horizons}) < len(self.horizons):
            raise ValueError("horizon names must differ")

    @property
    def longest(self) -> Horizon:
        """The longest horizon, which covers all the others."""
        return max(self.horizons, key=lambda horizon: horizon.days)

    def pairs(self) -> Iterator[tuple[str, Horizon]]:
        """Yield every ``(measure, horizon)`` pair in output column order."""
        for measure in self.measures:
            for horizon in self.horizons:
                yield measure, horizon

    def columns(self, statistic: str) -> list[str]:
        """Return the column names for a statistic such as ``avg``, one per measure and horizon."""
        return [
            statistic_name(statistic, measure, horizon)
            for measure, horizon in self.pairs()
        ]


def statistic_name(statistic: str, measure: str, horizon: Horizon) -> str:
    """Build an output column name, for example ``avg_storage_volume_5_years``."""
    return f"{statistic}_{measure}_{horizon.name}"


def today() -> dt.date:
    """Return the current UTC date, the default analysis date for jobs."""
    return dt.datetime.now(dt.UTC).date()


DAM_SERIES = SeriesSpec()
AVERAGES = tuple(DAM_SERIES.columns("avg"))
