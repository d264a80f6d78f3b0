"""Path and snapshot-name expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """The path without its base name and trailing '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _session_tz() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp shifted so that rendering it in the session zone shows its UTC time."""
    tz = _session_tz()
    return ts if tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00") else F.to_utc_timestamp(ts, tz)


def snapshot_name(category: Column, ts: Column) -> Column:
    """`<category>_YYYYMMDD_HHMMSS.csv`, with ts rendered in UTC."""
    return F.concat(category, F.lit("_"), F.date_format(utc_wall_clock(ts), "yyyyMMdd_HHmmss"), F.lit(".csv"))


def name_time(name: Column) -> Column:
    """The UTC time written in a snapshot name (`_YYYYMMDD_HHMMSS.csv`), else NULL."""
    m = r"_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\.csv$"
    parts = [F.regexp_extract(name, m, i) for i in range(1, 7)]
    # make_timestamp would roll a second of 60 into the next minute; it is no valid time
    has = name.rlike(m) & (parts[5].cast("int") <= 59)
    return F.when(
        has,
        F.try_make_timestamp(
            parts[0].cast("int"),
            parts[1].cast("int"),
            parts[2].cast("int"),
            parts[3].cast("int"),
            parts[4].cast("int"),
            parts[5].cast("int").cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )
