"""Text forms used when rules are published or reported."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Layout of the published created_at / updated_at columns.
PUBLISHED_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
PUBLISHED_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def utc_text(run_ts: datetime) -> str:
    """The run time as published, 'yyyy-MM-dd HH:mm:ss' in UTC.

    A naive datetime is taken as UTC.  The text is computed once per run so
    every row of one run carries the same time.
    """
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc).strftime(PUBLISHED_TIME_FORMAT)


def parse_published_time(text: Column) -> Column:
    """Published time text read back as a UTC instant; null if it does not parse.

    The offset is appended before parsing, so the result does not depend on
    the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(PUBLISHED_TIME_PATTERN + " XXX"))


def percent_text(fraction: Column) -> Column:
    """A fraction as a percentage with two decimals, e.g. 0.6667 -> '66.67%'."""
    return F.format_string("%.2f%%", fraction * 100)
