"""UTC date, timestamp and cutoff helpers.

All accounting is in UTC. These functions work on epoch seconds, so their results do not depend on
the session time zone. A ``date`` cutoff means midnight at the start of that day, and a ``datetime``
cutoff means that exact instant (naive datetimes are treated as UTC).
"""

from collections.abc import Mapping
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.sql_text import case_when_sql, literal

Cutoff = date | datetime
WaveCutoff = Cutoff | Mapping[str, Cutoff]
"""A single cutoff, or cutoffs by launch wave with a ``default`` entry for plans in no listed wave."""

DEFAULT_WAVE = "default"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def instant(cutoff: Cutoff) -> datetime:
    """Convert a cutoff to a timezone-aware UTC datetime."""
    if not isinstance(cutoff, datetime):
        return datetime.combine(cutoff, time(), UTC)
    return cutoff.astimezone(UTC) if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)


def exclusive_upper_bound(cutoff: Cutoff) -> datetime:
    """The first instant past a cutoff: the next midnight for a day, else the next microsecond."""
    step = (
        timedelta(microseconds=1) if isinstance(cutoff, datetime) else timedelta(days=1)
    )
    return instant(cutoff) + step


def earliest_cutoff(cutoff: WaveCutoff) -> datetime:
    """The first instant that counts in any launch wave."""
    return min(map(instant, _cutoffs_by_wave(cutoff).values()))


def previous_month(day: date) -> tuple[date, date]:
    """Return the first and last day of the previous calendar month, relative to ``day``."""
    last_day = day.replace(day=1) - timedelta(days=1)
    return last_day.replace(day=1), last_day


def timestamp_literal_sql(cutoff: Cutoff) -> str:
    """Format a cutoff as a SQL timestamp literal."""
    return f"TIMESTAMP '{instant(cutoff).isoformat()}'"


def wave_cutoff_sql(cutoff: WaveCutoff) -> str:
    """Build SQL that selects each row's cutoff timestamp based on its ``launch_wave``."""
    wave_cutoffs = dict(_cutoffs_by_wave(cutoff))
    default = timestamp_literal_sql(wave_cutoffs.pop(DEFAULT_WAVE))
    rules = [
        (f"launch_wave = {literal(wave)}", timestamp_literal_sql(value))
        for wave, value in wave_cutoffs.items()
    ]
    return case_when_sql(rules, default)


def utc_day_sql(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


def midnight_sql(day: str) -> str:
    """Build SQL for the timestamp at the start of a UTC day."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_day_sql(timestamp))


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month. Group by this first to format fewer rows."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return F.expr(midnight_sql(utc_day_sql(timestamp)))


def epoch_hour(timestamp: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.expr(f"floor(unix_seconds({timestamp}) / {SECONDS_PER_HOUR})")


def on_or_after(timestamp: str, cutoff: WaveCutoff | None) -> Column:
    """Check whether a timestamp is on or after the cutoff; always true if ``cutoff`` is ``None``.

    The earliest cutoff is a separate comparison to allow predicate pushdown to the Parquet scan,
    even when the rest of the condition depends on the plan's launch wave.
    """
    if cutoff is None:
        return F.lit(True)
    wave_cutoffs = _cutoffs_by_wave(cutoff)
    condition = f"{timestamp} >= {timestamp_literal_sql(earliest_cutoff(wave_cutoffs))}"
    if len(wave_cutoffs) > 1:
        condition += f" AND {timestamp} >= {wave_cutoff_sql(wave_cutoffs)}"
    return F.expr(condition)


def on_or_before(timestamp: str, cutoff: WaveCutoff) -> Column:
    """Check whether a timestamp is on or before the cutoff; a date cutoff includes the entire day."""
    upper_bounds = {
        wave: exclusive_upper_bound(value)
        for wave, value in _cutoffs_by_wave(cutoff).items()
    }
    return F.expr(f"{timestamp} < {wave_cutoff_sql(upper_bounds)}")


def _cutoffs_by_wave(cutoff: WaveCutoff) -> Mapping[str, Cutoff]:
    if not isinstance(cutoff, Mapping):
        return {DEFAULT_WAVE: cutoff}
    if DEFAULT_WAVE not in cutoff:
        raise ValueError(
            f"cutoffs by launch wave need a {DEFAULT_WAVE!r} entry: {dict(cutoff)}"
        )
    return cutoff
