"""Date helpers and the reporting period. Snapshots are ingested and overwritten by month."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

START_SETTING = "spark.lendlake.start"
END_SETTING = "spark.lendlake.end"


def as_date(day: date | str) -> date:
    """Convert a date, datetime or ``yyyy-MM-dd`` string to a date."""
    if isinstance(day, str):
        day = datetime.strptime(day, "%Y-%m-%d")
    return date(day.year, day.month, day.day)


def as_month_start(day: date | str) -> date:
    """Like :func:`as_date`, for a day that must be the first of its month."""
    month = as_date(day)
    if month.day != 1:
        raise ValueError(f"A snapshot is dated on the first of its month, not {month}.")
    return month


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` after the month of ``day``."""
    years, month = divmod(day.month - 1 + months, 12)
    return date(day.year + years, month + 1, 1)


def month_starts(start: date | str, end: date | str) -> list[date]:
    """Return the first day of each month from ``start`` through ``end``, inclusive.

    A mid-month ``start`` is truncated to the first of its month. A reversed range is empty.
    """
    start, end = as_date(start), as_date(end)
    n_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(start, offset) for offset in range(n_months)]


@dataclass(frozen=True)
class Period:
    """The months that a job covers: by default 2023 and 2024."""

    start: date = date(2023, 1, 1)
    end: date = date(2024, 12, 1)

    @classmethod
    def of(cls, spark: SparkSession) -> Period:
        """Read the period from ``spark.lendlake.start`` and ``spark.lendlake.end``."""
        start = spark.conf.get(START_SETTING, None) or cls.start
        end = spark.conf.get(END_SETTING, None) or cls.end
        return cls(as_date(start).replace(day=1), as_date(end).replace(day=1))

    @property
    def months(self) -> tuple[date, ...]:
        return tuple(month_starts(self.start, self.end))

    @property
    def cutoff(self) -> date:
        """The start of the last twelve months.

        Loans originated before this date have matured and are used for curves and model training.
        The earlier months are also the baseline for drift.
        """
        return shift_month(self.end, -11)


DEFAULT_PERIOD = Period()
FIRST_MONTH = DEFAULT_PERIOD.start
LAST_MONTH = DEFAULT_PERIOD.end
REPORTING_MONTHS = DEFAULT_PERIOD.months
COMPLETED_BEFORE = DEFAULT_PERIOD.cutoff
