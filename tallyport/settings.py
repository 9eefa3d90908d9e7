"""Feed constants and configurable run settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

# The two top-level folders of a bucket: one-off historical backfill and recurring deliveries.
HISTORY_FEED = "batch"
RECURRING_FEED = "auto_upload"
FEEDS = (HISTORY_FEED, RECURRING_FEED)

# Counts reported by the supplier. They are summed and are never part of a row key.
MEASURES = ("uniqueguids", "uniquevisitors", "pageviews")

# Ingestion metadata columns that record how and when a row arrived.
DELIVERY_COLUMNS = ("feed", "delivered_at")

# Candidate date columns, in order of preference.
DAY_COLUMNS = ("date", "udate")

# Reporting dimensions for completed checkouts.
AUDIENCE = ("countrycode", "platform", "gender", "age")

# Default columns for datasets with no sidecar, and the type for columns not in the dictionary.
DEFAULT_SIDECAR = (
    "date|domain|countrycode|platform|browsertype|gender|age|uniquevisitors|pageviews"
)
FALLBACK_TYPE = "varchar(3000)"

# The hour at which the daily run starts.
RUN_HOUR = 5

# Day-over-day changes exceeding this percentage in either direction are flagged.
VARIATION_THRESHOLD = 10

# Number of days the supplier has to deliver the data for a given date.
LAG_DAYS = 3


def run_start(run_date: date) -> datetime:
    """Return the start time of that date's run, the exclusive cutoff for deliveries it sees."""
    return datetime.combine(run_date, time(RUN_HOUR))


@dataclass(frozen=True)
class TextFormat:
    """Options for parsing delimited text and measuring field lengths.

    If ``quote`` is unset, quotes are literal text. Use ``count_bytes`` for targets whose varchar(n)
    holds n bytes rather than n characters. ``strip_bom`` removes the leading byte order mark
    (U+FEFF) that some editors add to a line or sidecar; otherwise it is kept as data.
    """

    delimiter: str = "|"
    null_marker: str = "\\N"
    quote: str | None = None
    count_bytes: bool = False
    strip_bom: bool = False


@dataclass(frozen=True)
class Selection:
    """The datasets that a run processes. An empty ``only`` selects all datasets."""

    only: tuple[str, ...] = ()
    skip_feeds: tuple[str, ...] = ()


@dataclass(frozen=True)
class CheckWindow:
    """The date range and variation threshold for a run's data quality checks."""

    run_date: date
    first_day: date = date(2014, 1, 2)
    lag_days: int = LAG_DAYS
    lookback_days: int = 1
    threshold: float = VARIATION_THRESHOLD

    @property
    def last_day(self) -> date:
        """The latest date for which data is expected."""
        return self.run_date - timedelta(days=self.lag_days)

    @property
    def first_recent_day(self) -> date:
        """The start date of the variation check's lookback window."""
        return self.last_day - timedelta(days=self.lookback_days - 1)

    @property
    def span(self) -> tuple[date, date]:
        return self.first_day, self.last_day

    @property
    def n_days(self) -> int:
        return max((self.last_day - self.first_day).days + 1, 0)
