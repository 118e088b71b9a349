"""Time helpers: UTC dates and the decision record's time text.

The record time text looks like ``Fri Jan 09 01:24:00 UTC 2026``.  Spark can
format weekday names but will not parse them, so parsing drops the weekday and
reads the rest with an explicit offset for the zone abbreviation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.schema import LEGACY_ZONE_OFFSETS

_RECORD_TIME_REGEX = r"^\S+ (\S+) (\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) (\d{4})\z"


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone:
    whole days since the epoch, counted from the instant's microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def record_time_text(ts: Column) -> Column:
    """Format an instant as ``EEE MMM dd HH:mm:ss UTC yyyy`` in UTC.

    Built from the UTC date and the seconds into that day, so no session time
    zone (and no daylight-saving fold) enters the text.
    """
    day = utc_date(ts)
    seconds = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "EEE MMM dd"), F.lit(" "),
        two(F.floor(seconds / 3600)), F.lit(":"), two(F.floor(F.pmod(seconds, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(seconds, F.lit(60))),
        F.lit(" UTC "), F.lpad(F.year(day).cast("string"), 4, "0"),
    )


def parse_record_time(text: Column) -> Column:
    """The instant a record time text denotes; null when it does not parse.

    Zones UTC and GMT are +0, CET +1 and CEST +2 hours; other zones give null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _RECORD_TIME_REGEX, i)

    zone = part(4)
    offset = F.lit(None).cast("string")
    for name, off in LEGACY_ZONE_OFFSETS.items():
        offset = F.when(zone == name, F.lit(off)).otherwise(offset)
    stamp = F.concat_ws(" ", part(5), part(1), part(2), part(3), offset)
    return F.when(
        text.rlike(_RECORD_TIME_REGEX) & offset.isNotNull(),
        F.try_to_timestamp(stamp, F.lit("yyyy MMM d HH:mm:ss XXX")),
    )
