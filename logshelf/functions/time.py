"""Time expressions: epoch unit detection, directory segments and text parsing.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and never leave the JVM. Wall-clock fields are computed with
timestamp-without-zone arithmetic, so results do not depend on the session's
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds that tell epoch units apart: at or above 10^18 a value is taken as
# nanoseconds, at or above 10^15 as microseconds, at or above 10^12 as
# milliseconds, and anything smaller (negatives included) as seconds.
NANOS_FROM = 10**18
MICROS_FROM = 10**15
MILLIS_FROM = 10**12

GRAINS = ("day", "hour", "minute")


def scale_epoch(t: Column) -> Column:
    """Epoch value of unknown unit to milliseconds.

    Milliseconds before September 2001 are read as seconds; that is the rule.
    """
    return (
        F.when(t >= F.lit(NANOS_FROM), exact_div(t, 10**6))
        .when(t >= F.lit(MICROS_FROM), exact_div(t, 1000))
        .when(t >= F.lit(MILLIS_FROM), t)
        .otherwise(F.try_multiply(t, F.lit(1000).cast("bigint")))
    )


def exact_div(t: Column, divisor: int) -> Column:
    """Integer division truncating toward zero, exact for every 64-bit value."""
    return (t.cast("decimal(20,0)") / F.lit(divisor).cast("decimal(20,0)")).cast("bigint")


def epoch_ms_to_wall(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds to the wall-clock time (timestamp_ntz) in zone ``tz``."""
    utc_wall = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def segment_pattern(grain: str = "hour", prefixes: tuple[str, str, str] = ("dt=", "hr=", "min=")) -> str:
    """A ``date_format`` pattern producing ``dt=yyyy-MM-dd[/hr=HH[/min=mm]]``.

    Minute grain always includes the hour level.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    day, hour, minute = (p.replace("'", "''") for p in prefixes)
    pattern = f"'{day}'yyyy-MM-dd"
    if grain in ("hour", "minute"):
        pattern += f"'/{hour}'HH"
    if grain == "minute":
        pattern += f"'/{minute}'mm"
    return pattern


def time_segments(ms: Column, grain: str = "hour", tz: str = "UTC",
                  prefixes: tuple[str, str, str] = ("dt=", "hr=", "min=")) -> Column:
    """Directory segments of an epoch-millisecond time, joined by ``/``."""
    return F.date_format(epoch_ms_to_wall(ms, tz), segment_pattern(grain, prefixes))


def broker_ms(ts: Column) -> Column:
    """Broker timestamp in epoch milliseconds (NULL stays NULL)."""
    return F.unix_millis(ts)


def fixed_now_ms(now: str) -> int:
    """Epoch milliseconds of an ISO instant such as ``2026-06-08T06:00:00Z``."""
    from datetime import datetime

    return int(datetime.fromisoformat(now.replace("Z", "+00:00")).timestamp() * 1000)


# XML Schema dateTime with a zone, and a date with a zone meaning its midnight.
ISO_DATETIME = r"^(-?\d{4,}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
ISO_DATE = r"^(-?\d{4,}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})$"


def iso8601_ms(text: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 instant with a zone; NULL when not one.

    Fractions of a second are truncated to milliseconds; ``2001-07-04Z`` is that
    day's midnight in the given zone. Impossible dates give NULL.
    """
    full = F.concat(
        F.regexp_extract(text, ISO_DATETIME, 1), F.lit("T"),
        F.regexp_extract(text, ISO_DATETIME, 2),
        F.substring(F.regexp_extract(text, ISO_DATETIME, 3), 1, 4),
        F.regexp_extract(text, ISO_DATETIME, 4),
    )
    date_only = F.concat(
        F.regexp_extract(text, ISO_DATE, 1), F.lit("T00:00:00"), F.regexp_extract(text, ISO_DATE, 2)
    )
    normalized = (
        F.when(text.rlike(ISO_DATETIME), full).when(text.rlike(ISO_DATE), date_only)
    )
    parsed = F.try_to_timestamp(F.regexp_replace(normalized, "Z$", "+00:00"),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"))
    return F.unix_millis(parsed)


def leading_datetime_ms(text: Column, tz: str = "UTC", skip_blanks: bool = True) -> Column:
    """Epoch milliseconds of a leading ``yyyy-MM-dd HH:mm:ss``, optionally after blanks.

    Text after the match is ignored; impossible dates and other layouts give NULL.
    """
    blanks = r"\s*" if skip_blanks else ""
    head = F.regexp_extract(text, rf"^{blanks}(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}})", 1)
    zoned = F.concat(F.nullif(head, F.lit("")), F.lit(" " + tz))
    return F.unix_millis(F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss VV")))


# Pattern letters that the strict parser reads in another form: full month
# names, the one-letter am/pm marker and the short era.
_PATTERN_FORMS = [("MMMMM", "MMMM"), ("aaa", "a"), ("GGG", "G")]


def pattern_datetime_ms(text: Column, pattern: str, tz: str = "UTC") -> Column:
    """Epoch milliseconds of text read with a date pattern in zone ``tz``; trailing text ignored.

    The whole text is tried first, then its prefix as long as the pattern's
    rendering of a sample date, so ``2006-01-02T15:04:05Z`` reads with
    ``yyyy-MM-dd'T'HH:mm:ss``. Impossible dates give NULL.
    """
    for old, new in _PATTERN_FORMS:
        pattern = pattern.replace(old, new)
    zone_pattern = pattern + " VV"
    width = F.length(F.date_format(F.lit("2001-11-22 13:44:55").cast("timestamp_ntz"), pattern))
    whole = F.try_to_timestamp(F.concat(text, F.lit(" " + tz)), F.lit(zone_pattern))
    head = F.try_to_timestamp(F.concat(text.substr(F.lit(1), width), F.lit(" " + tz)), F.lit(zone_pattern))
    return F.unix_millis(F.coalesce(whole, head))
