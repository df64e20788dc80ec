"""Hour directory naming: ``year=YYYY/month=MM/day=DD/hour=HH``."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, functions as F

YEAR_FIRST = ("year", "month", "day", "hour")
HOUR_FIRST = ("hour", "day", "month", "year")
_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}


def hour_partition_columns(ts: Column | str) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour text of a timestamp.

    Derived from epoch seconds, so the result does not depend on the
    session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(t)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    hour = F.lpad(F.pmod(F.floor(secs / F.lit(3600)), F.lit(24)).cast("string"), 2, "0")
    parts = {name: F.date_format(day, fmt) for name, fmt in _FORMATS.items() if name != "hour"}
    parts["hour"] = hour
    return parts


def with_hour_partition(df, ts: str = "log_hour", order=YEAR_FIRST, path_name: str = "hour_path"):
    """Add zero-padded ``year, month, day, hour`` text columns of ``ts`` and
    the relative hour folder in year-first or hour-first order."""
    return df.withColumns({**hour_partition_columns(ts), path_name: hour_path_column(ts, order)})


def hour_path_column(ts: Column | str, order=YEAR_FIRST) -> Column:
    """Relative hour directory of a timestamp, e.g. ``year=2027/month=03/...``."""
    parts = hour_partition_columns(ts)
    return F.concat_ws("/", *[F.concat(F.lit(f"{p}="), parts[p]) for p in order])


def as_utc_hour(hour: datetime | str) -> datetime:
    """Parse ``yyyy-MM-dd HH[:mm[:ss]]`` (or take a datetime) floored to the hour, UTC."""
    if isinstance(hour, str):
        text = hour.strip().replace("T", " ")
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d %H"):
            try:
                hour = datetime.strptime(text, fmt)
                break
            except ValueError:
                continue
        else:
            raise ValueError(f"not an hour: {text!r}")
    if hour.tzinfo is not None:
        hour = hour.astimezone(timezone.utc).replace(tzinfo=None)
    return hour.replace(minute=0, second=0, microsecond=0)


def hour_dir(hour: datetime | str, order=YEAR_FIRST, shift_hours: int = 0) -> str:
    """Relative directory of one hour, optionally shifted by whole hours."""
    h = as_utc_hour(hour) + timedelta(hours=shift_hours)
    values = {"year": f"{h.year:04d}", "month": f"{h.month:02d}",
              "day": f"{h.day:02d}", "hour": f"{h.hour:02d}"}
    return "/".join(f"{p}={values[p]}" for p in order)


def hour_key(hour: datetime | str) -> str:
    """``yyyyMMddHH`` text of an hour; compares like the hour itself."""
    return as_utc_hour(hour).strftime("%Y%m%d%H")


def partition_hour_key() -> Column:
    """``yyyyMMddHH`` text built from the hour partition columns."""
    return F.concat(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
