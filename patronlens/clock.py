"""Run timestamp helpers. Models never read the wall clock, so results are reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta
from typing import Literal

from patronlens.functions.expressions import literal

# Default daily run timestamp, used when the caller does not provide one.
DEFAULT_AS_OF = datetime(2025, 7, 1, 6)


def days_before(as_of: datetime, days: int) -> datetime:
    """Subtract ``days`` days from ``as_of``, preserving the time of day."""
    return as_of - timedelta(days=days)


def start_of_day(as_of: datetime) -> datetime:
    return datetime.combine(as_of.date(), time.min)


def month_start(as_of: datetime, months_back: int = 0) -> datetime:
    """Return the first of the month ``months_back`` months before ``as_of``, keeping the time."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months_back, 12)
    return as_of.replace(year=year, month=month + 1, day=1)


def run_label(as_of: datetime) -> str:
    """Return the label under which a run's tables are stored. Labels sort chronologically."""
    return f"{as_of:%Y%m%dT%H%M%S}"


@dataclass(frozen=True)
class RunSeries:
    """A zero-indexed series of daily or monthly runs, for reports that replay history."""

    first: datetime
    count: int
    step: Literal["day", "month"]

    @classmethod
    def daily(cls, last: datetime, count: int) -> RunSeries:
        return cls(days_before(last, count - 1), count, "day")

    @classmethod
    def monthly(cls, last: datetime, count: int) -> RunSeries:
        """Create a series of ``count`` month-start runs, ending in the month of ``last``."""
        return cls(month_start(last, count - 1), count, "month")

    @property
    def _time_of_day(self) -> str:
        return f"INTERVAL '{self.first.time().isoformat()}' HOUR TO SECOND"

    def first_run_from(self, timestamp: str) -> str:
        """Return SQL for the first run index at or after ``timestamp``; may be out of range."""
        prev_date = (
            f"CAST({timestamp} - {self._time_of_day} - INTERVAL 1 MICROSECOND AS DATE)"
        )
        if self.step == "day":
            prev_index = f"datediff({prev_date}, {literal(self.first.date())})"
        else:
            first_month = self.first.year * 12 + self.first.month
            prev_index = f"year({prev_date}) * 12 + month({prev_date}) - {first_month}"
        return f"greatest({prev_index} + 1, 0)"

    def date_of(self, run_index: str) -> str:
        """Return SQL for the date of the run at ``run_index``."""
        add_func = "date_add" if self.step == "day" else "add_months"
        return f"{add_func}({literal(self.first.date())}, {run_index})"

    def time_of(self, run_index: str) -> str:
        """Return SQL for the timestamp of the run at ``run_index``."""
        return f"CAST({self.date_of(run_index)} AS TIMESTAMP_NTZ) + {self._time_of_day}"
