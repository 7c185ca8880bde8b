"""Date shaping for reports: cut to the day, coerce, format and stamp."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day-month-year, as the report spreadsheets show dates (``MM`` is month; ``mm`` would be minutes).
DISPLAY_DATE_FORMAT = "dd-MM-yyyy"
# Run dates label snapshot folders and rows as yyyyMMdd text.
RUN_DATE_FORMAT = "yyyyMMdd"
# Text accepted as a timestamp: ISO day, optionally with a time of day.
_ISO_TIMESTAMP = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def to_day(c: Column) -> Column:
    """The calendar date of a timestamp as stored, with no time-zone shift."""
    return c.cast("date")


def coerce_datetime(df: DataFrame, column: str = "case_date", fmt: str | None = None) -> DataFrame:
    """Make ``column`` a TIMESTAMP_NTZ when it exists; unreadable values become NULL.

    Dates give midnight of their day; text in ISO form ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss`` gives that moment (or, with ``fmt``, text in that
    pattern); impossible dates, words and empty text give NULL without failing.
    Old dates are kept.  A frame without the column comes back unchanged.
    """
    if column not in df.columns:
        return df
    source = df.schema[column].dataType
    c = F.col(column)
    if isinstance(source, T.TimestampNTZType):
        converted = c
    elif isinstance(source, (T.DateType, T.TimestampType)):
        converted = c.cast(T.TimestampNTZType())
    elif isinstance(source, T.StringType):
        if fmt is None:
            converted = F.when(
                c.rlike(_ISO_TIMESTAMP), c.try_cast(T.TimestampNTZType()))
        else:
            converted = F.try_to_timestamp(c, F.lit(fmt)).cast(T.TimestampNTZType())
    else:
        converted = F.lit(None).cast(T.TimestampNTZType())
    return df.withColumn(column, converted)


def format_dates(df: DataFrame, columns=("case_date", "decision_date", "closed_date"),
                 pattern: str = DISPLAY_DATE_FORMAT) -> DataFrame:
    """Render date columns as text in ``pattern`` (day-month-year by default); NULL stays NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.date_format(F.col(c), pattern) for c in present})


def run_date_text(run_date: _dt.date | str | None = None) -> Column:
    """The run date as yyyyMMdd text; today in the session time zone by default."""
    if run_date is None:
        day = F.current_date()
    elif isinstance(run_date, str):
        return F.lit(run_date_label(run_date))
    else:
        day = F.lit(run_date)
    return F.date_format(day, RUN_DATE_FORMAT)


def session_today(spark) -> _dt.date:
    """Today's date in the session time zone (``spark.sql.session.timeZone``)."""
    zone = spark.conf.get("spark.sql.session.timeZone", None)
    try:
        return _dt.datetime.now(ZoneInfo(zone)).date() if zone else _dt.date.today()
    except (ZoneInfoNotFoundError, ValueError):
        return _dt.date.today()


def run_date_label(run_date: _dt.date | str | None = None, spark=None) -> str:
    """The run date as yyyyMMdd text on the driver, for naming snapshot folders.

    Without a run date it is today, in the session time zone when a session
    is given, so folder names agree with ``stamp_run_date``.
    """
    if run_date is None:
        today = session_today(spark) if spark is not None else _dt.date.today()
        return today.strftime("%Y%m%d")
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date) if "-" in run_date else \
            _dt.datetime.strptime(run_date, "%Y%m%d").date()
    return run_date.strftime("%Y%m%d")


def stamp_run_date(df: DataFrame, run_date: _dt.date | str | None = None) -> DataFrame:
    """Label every row with the run date as yyyyMMdd text."""
    return df.withColumn("run_date", run_date_text(run_date))
