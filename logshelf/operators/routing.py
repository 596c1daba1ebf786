"""Routing: assign every message its directory segments.

Each router takes envelopes and returns them with four more columns:

``event_ms``  the event time in epoch milliseconds (NULL where none applies),
``segments``  the directory levels joined by ``/``,
``rejected``  true when the message is not archived,
``reason``    a short text naming the failure, NULL when accepted.

Rejected rows keep NULL ``event_ms`` and ``segments``. Bad input ends one of
two ways: *reject* (kept aside, not archived) or *epoch* (archived under
1970-01-01). Everything is a built-in expression over the row, so routing is a
narrow projection with no shuffle and runs the same on a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logshelf.functions.payload import (
    is_json_number_type,
    is_json_object,
    json_field,
    json_path,
    double_to_long,
    numeric_text_to_long,
    payload_text,
)
from logshelf.functions.time import (
    epoch_ms_to_wall,
    fixed_now_ms,
    iso8601_ms,
    leading_datetime_ms,
    pattern_datetime_ms,
    scale_epoch,
    time_segments,
)

ROUTED_COLUMNS = ["event_ms", "segments", "rejected", "reason"]

EPOCH_DAY = "1970-01-01"


def _finish(df: DataFrame, event_ms: Column, segments: Column, reason: Column) -> DataFrame:
    """Attach the routed columns; a non-NULL reason rejects the row. Drops ``_``-prefixed work columns."""
    staged = df.withColumns({"reason": reason, "_ms": event_ms.cast("bigint")})
    rejected = F.col("reason").isNotNull()
    out = staged.withColumns({
        "event_ms": F.when(~rejected, F.col("_ms")),
        "rejected": rejected,
    })
    out = out.withColumn("segments", F.when(~F.col("rejected"), segments))
    work = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.select(*[c for c in out.columns if c not in work and c not in ROUTED_COLUMNS],
                      "event_ms", "segments", "rejected", "reason")


def _stage(df: DataFrame, **columns: Column) -> DataFrame:
    """Add work columns one projection at a time.

    Each expression is computed once per row: the optimizer does not inline a
    costly expression into a later one that uses it more than once.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, expr)
    return df


def _json_state(df: DataFrame) -> DataFrame:
    """Add ``_text`` (payload as text), ``_empty``, ``_obj`` (a JSON object) and ``_unparsable``."""
    df = _stage(df, _text=payload_text(F.col("value")))
    df = _stage(df, _empty=F.col("value").isNull() | (F.length("value") == 0),
                _obj=is_json_object(F.col("_text")))
    return _stage(df, _unparsable=~F.col("_obj") & F.try_parse_json(F.col("_text")).isNull())


def route_topics(df: DataFrame, routes: Mapping[str, Callable[[DataFrame], DataFrame]],
                 others: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Route each topic named in ``routes`` by its own router, and all others by ``others``."""
    parts = [route(df.where(F.col("topic") == topic)) for topic, route in routes.items()]
    parts.append(others(df.where(~F.col("topic").isin(list(routes)))))
    return reduce(DataFrame.unionByName, [part.select(*df.columns, *ROUTED_COLUMNS) for part in parts])


def route_by_offset(df: DataFrame, width: int = 10_000_000, prefix: str = "offset=") -> DataFrame:
    """Raw-copy layout: ``offset=<(offset div width) * width>``. Never reads the payload."""
    bucket = F.col("offset") - F.pmod(F.col("offset"), F.lit(width).cast("bigint"))
    return _finish(df, F.lit(None).cast("bigint"), F.concat(F.lit(prefix), bucket.cast("string")),
                   F.lit(None).cast("string"))


def route_by_broker_time(df: DataFrame, grain: str = "hour", tz: str = "UTC") -> DataFrame:
    """Time directories from the envelope's broker timestamp.

    A NULL timestamp counts as -1, which the epoch unit rule turns into -1000.
    """
    t = F.coalesce(F.unix_millis(F.col("timestamp")), F.lit(-1).cast("bigint"))
    event_ms = scale_epoch(t)
    return _finish(df, event_ms, time_segments(event_ms, grain, tz), F.lit(None).cast("string"))


def route_by_arrival(df: DataFrame, now: str, grain: str = "hour", tz: str = "UTC") -> DataFrame:
    """Time directories from the processing clock, fixed once per batch so retries agree."""
    now_ms = F.lit(fixed_now_ms(now)).cast("bigint")
    return _finish(df, now_ms, time_segments(now_ms, grain, tz), F.lit(None).cast("string"))


def route_by_arrival_offset(df: DataFrame, now: str, width: int = 10_000_000, tz: str = "UTC") -> DataFrame:
    """Daily processing-time directory, then the offset bucket directory."""
    now_ms = F.lit(fixed_now_ms(now)).cast("bigint")
    bucket = F.col("offset") - F.pmod(F.col("offset"), F.lit(width).cast("bigint"))
    segments = F.concat(time_segments(now_ms, "day", tz), F.lit("/offset="), bucket.cast("string"))
    return _finish(df, now_ms, segments, F.lit(None).cast("string"))


def route_json_epoch(df: DataFrame, field: str = "timestamp", separator: str | None = None,
                     required: bool = False, grain: str = "hour", tz: str = "UTC") -> DataFrame:
    """Time directories from a numeric epoch field of JSON payloads.

    The field's text, number or string, is read as a 64-bit float, truncated,
    then scaled by the epoch unit rule. A missing or JSON-null field gives 0
    even when required. NULL or empty payloads, a top level other than an
    object, and non-numeric field text reject; an unparsable payload rejects
    when the field is required and gives 0 otherwise.
    """
    staged = _json_state(df)
    staged = _stage(staged, _raw=json_field(F.col("_text"), field, separator))
    staged = _stage(staged, _d=F.col("_raw").try_cast("double"))
    staged = _stage(staged, _t=double_to_long(F.col("_d")))
    staged = _stage(staged, _e=F.when(F.col("_raw").isNull(), F.lit(0).cast("bigint")).otherwise(scale_epoch(F.col("_t"))))
    reason = (
        F.when(F.col("_empty"), F.lit("empty payload"))
        .when(F.col("_unparsable"), F.lit("unparsable payload") if required else F.lit(None))
        .when(~F.col("_obj"), F.lit("not a JSON object"))
        .when(F.col("_raw").isNotNull() & F.col("_t").isNull(), F.lit("time field is not numeric"))
    )
    return _finish(staged, F.col("_e"), time_segments(F.col("_ms"), grain, tz), reason)


def route_json_iso(df: DataFrame, field: str = "@timestamp", separator: str | None = None,
                   required: bool = False, grain: str = "hour", tz: str = "UTC") -> DataFrame:
    """Time directories from an ISO-8601 text field of JSON payloads.

    Not required: anything missing or malformed gives 0. Required: it rejects.
    """
    staged = _stage(df, _text=payload_text(F.col("value")))
    staged = _stage(staged, _obj=is_json_object(F.col("_text")), _raw=json_field(F.col("_text"), field, separator))
    staged = _stage(staged, _iso=F.when(F.col("_obj"), iso8601_ms(F.col("_raw"))))
    reason = F.when(F.col("_iso").isNull(), F.lit("no valid ISO-8601 time") if required else F.lit(None))
    return _finish(staged, F.coalesce(F.col("_iso"), F.lit(0).cast("bigint")), time_segments(F.col("_ms"), grain, tz),
                   reason)


DEFAULT_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"


def route_json_date(df: DataFrame, field: str = "created_at", in_tz: str = "UTC",
                    out_format: str = "'dt='yyyy-MM-dd", out_tz: str = "UTC",
                    fallback: str = "dt=1970-01-01", in_pattern: str = DEFAULT_DATE_PATTERN) -> DataFrame:
    """Date directories from a formatted date text field of JSON payloads.

    With the default ``yyyy-MM-dd HH:mm:ss`` pattern, leading blanks are
    skipped and the fields must have their full widths; other patterns read
    the whole text or its leading part. Trailing text is ignored. An
    impossible date, another layout, a missing field or a non-object payload
    gives the fixed fallback directory. The output format may contain ``/``.
    """
    staged = _stage(df, _text=payload_text(F.col("value")))
    staged = _stage(staged, _obj=is_json_object(F.col("_text")), _raw=json_field(F.col("_text"), field))
    parsed = (leading_datetime_ms(F.col("_raw"), in_tz) if in_pattern == DEFAULT_DATE_PATTERN
              else pattern_datetime_ms(F.col("_raw"), in_pattern, in_tz))
    staged = _stage(staged, _date=F.when(F.col("_obj"), parsed))
    segments = F.coalesce(F.date_format(epoch_ms_to_wall(F.col("_date"), out_tz), out_format), F.lit(fallback))
    return _finish(staged, F.coalesce(F.col("_date"), F.lit(0).cast("bigint")), segments, F.lit(None).cast("string"))


def split_json_by_field(df: DataFrame, split_field: str = "type", time_field: str = "timestamp",
                        grain: str = "day", tz: str = "UTC") -> DataFrame:
    """The bare value of a JSON field as the first level, then time directories.

    Adds ``split_value`` and ``date_segment`` too. Either field missing or null,
    a non-numeric time or a non-object payload rejects. The value is kept exactly
    as sent; escaping for paths is the writer's concern.
    """
    staged = _stage(df, _text=payload_text(F.col("value")))
    staged = _stage(staged, _obj=is_json_object(F.col("_text")), _split=json_field(F.col("_text"), split_field),
                    _raw=json_field(F.col("_text"), time_field))
    staged = _stage(staged, _t=numeric_text_to_long(F.col("_raw")))
    staged = _stage(staged, _e=scale_epoch(F.col("_t")))
    staged = _stage(staged, _day=time_segments(F.col("_e"), grain, tz))
    reason = (
        F.when(~F.col("_obj"), F.lit("not a JSON object"))
        .when(F.col("_split").isNull(), F.lit("split field missing"))
        .when(F.col("_raw").isNull(), F.lit("time field missing"))
        .when(F.col("_t").isNull(), F.lit("time field is not numeric"))
    )
    staged = staged.withColumns({"split_value": F.col("_split"), "date_segment": F.col("_day")})
    out = _finish(staged, F.col("_e"), F.concat_ws("/", F.col("split_value"), F.col("date_segment")), reason)
    return out.withColumns({
        "split_value": F.when(~out.rejected, F.col("split_value")),
        "date_segment": F.when(~out.rejected, F.col("date_segment")),
    })


# A line whose third space-separated token is the event time.
ACCESS_LOG_PATTERN = r"^[^ ]+ [^ ]+ ([^ ]+) .*$"


def route_text_regex(df: DataFrame, pattern: str = ACCESS_LOG_PATTERN, grain: str = "hour",
                     tz: str = "UTC") -> DataFrame:
    """Time directories from group 1 of a pattern over text payloads.

    Only ``\\n`` ends a line for ``.`` and ``$``. Group 1 must be a signed 64-bit
    decimal integer; no match, a bad integer or a NULL payload rejects.
    """
    unix_lines = "(?d)" + pattern
    staged = _stage(df, _text=payload_text(F.col("value")))
    staged = _stage(staged, _match=F.col("_text").rlike(unix_lines),
                    _token=F.regexp_extract(F.col("_text"), unix_lines, 1))
    staged = _stage(staged, _t=F.when(F.col("_token").rlike(r"^[+-]?[0-9]+$"), F.col("_token").try_cast("bigint")))
    staged = _stage(staged, _e=scale_epoch(F.col("_t")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("empty payload"))
        .when(~F.col("_match"), F.lit("no match"))
        .when(F.col("_t").isNull(), F.lit("time is not an integer"))
    )
    return _finish(staged, F.col("_e"), time_segments(F.col("_ms"), grain, tz), reason)


def _telemetry_time(df: DataFrame, fields: tuple[str, ...], now: str, in_tz: str) -> DataFrame:
    """Add ``_tms`` and ``_tfail``: the event time of the first present field, else now.

    A JSON number is epoch milliseconds as is; a string is a leading
    ``yyyy-MM-dd HH:mm:ss`` in ``in_tz``; any other kind fails.
    """
    df = _stage(df, _var=F.try_parse_json(F.col("_text")))
    ms = F.lit(fixed_now_ms(now)).cast("bigint")
    failed = F.lit(False)
    for i, name in enumerate(reversed(fields)):
        raw, kind, val = f"_traw{i}", f"_tkind{i}", f"_tval{i}"
        df = _stage(df, **{raw: json_field(F.col("_text"), name),
                           kind: F.schema_of_variant(F.try_variant_get(F.col("_var"), json_path(name), "variant"))})
        number = F.col(raw).try_cast("decimal(38,6)").try_cast("bigint")
        string = leading_datetime_ms(F.col(raw), in_tz, skip_blanks=False)
        df = _stage(df, **{val: F.when(is_json_number_type(F.col(kind)), number)
                           .when(F.col(kind) == "STRING", string)})
        ms = F.when(F.col(raw).isNotNull(), F.col(val)).otherwise(ms)
        failed = F.when(F.col(raw).isNotNull(), F.col(val).isNull()).otherwise(failed)
    return _stage(df, _tms=ms, _tfail=failed)


def _default_prefix(prefixes: DataFrame) -> str | None:
    """The prefix of the ``DEFAULT`` entry: one scalar read from the settings table."""
    row = prefixes.where(F.col("event_id") == "DEFAULT").select("prefix").limit(1).collect()
    return row[0][0] if row else None


def route_by_event_type(df: DataFrame, prefixes: DataFrame, id_field: str = "eid",
                        time_fields: tuple[str, ...] = ("ets", "syncts"), now: str = "2026-06-08T06:00:00Z",
                        in_tz: str = "UTC", out_tz: str = "Asia/Kolkata", out_format: str = "yyyy-MM-dd",
                        use_prefix: bool = True) -> DataFrame:
    """``<prefix>/<local date>`` for telemetry JSON.

    The prefix is the mapped value of the id field, else the ``DEFAULT`` entry.
    Any failure, a missing id included, gives ``<default prefix>/1970-01-01``.
    """
    return _telemetry_route(df, prefixes, id_field, time_fields, now, in_tz, out_tz, out_format,
                            use_prefix, channel_paths=None)


def route_by_channel(df: DataFrame, prefixes: DataFrame, id_field: str = "eid",
                     channel_paths: tuple[str, ...] = ("context.channel", "dimensions.channel"),
                     time_fields: tuple[str, ...] = ("ets", "syncts"), now: str = "2026-06-08T06:00:00Z",
                     in_tz: str = "UTC", out_tz: str = "Asia/Kolkata", out_format: str = "yyyy-MM-dd",
                     date_first: bool = False) -> DataFrame:
    """``<prefix>/<channel>/<local date>`` (or date before channel) for telemetry JSON.

    The channel is the first present of the paths; absent or empty text gives
    ``others``; characters outside ``a-zA-Z0-9._$-`` are removed. A failure
    gives the bare ``1970-01-01``.
    """
    return _telemetry_route(df, prefixes, id_field, time_fields, now, in_tz, out_tz, out_format,
                            True, channel_paths=channel_paths, date_first=date_first)


def route_by_tenant(df: DataFrame, prefixes: DataFrame, tenant_path: str = "data.id",
                    type_paths: tuple[str, ...] = ("data.type", "data.edata.type"), id_field: str = "eid",
                    channel_paths: tuple[str, ...] = ("context.channel", "dimensions.channel"),
                    time_fields: tuple[str, ...] = ("ets", "syncts"), now: str = "2026-06-08T06:00:00Z",
                    in_tz: str = "UTC", out_tz: str = "Asia/Kolkata", out_format: str = "yyyy-MM-dd") -> DataFrame:
    """``<tenant>/<type>/<channel>/<local date>`` for multi-tenant telemetry JSON.

    When no type field exists the channel router's prefix is used. A missing
    tenant, a missing id, a bad time or a non-object payload gives the bare
    ``1970-01-01``.
    """
    return _telemetry_route(df, prefixes, id_field, time_fields, now, in_tz, out_tz, out_format,
                            True, channel_paths=channel_paths, tenant_path=tenant_path, type_paths=type_paths)


def _telemetry_route(df: DataFrame, prefixes: DataFrame, id_field: str, time_fields: tuple[str, ...],
                     now: str, in_tz: str, out_tz: str, out_format: str, use_prefix: bool,
                     channel_paths: tuple[str, ...] | None, date_first: bool = False,
                     tenant_path: str | None = None, type_paths: tuple[str, ...] = ()) -> DataFrame:
    mapping = prefixes.select(F.col("event_id").alias("_map_id"), F.col("prefix").alias("_mapped"))
    staged = _stage(df, _text=payload_text(F.col("value")))
    staged = _stage(staged, _obj=is_json_object(F.col("_text")), _event_id=json_field(F.col("_text"), id_field))
    # The mapping is a settings table: the planner broadcasts it by its size
    # statistics and falls back to a shuffle join when it is large.
    joined = staged.join(mapping, staged["_event_id"] == mapping["_map_id"], "left").drop("_map_id")
    default = _default_prefix(prefixes)
    prefix = F.coalesce(F.col("_mapped"), F.lit(default).cast("string"))
    joined = _telemetry_time(joined, time_fields, now, in_tz)
    joined = _stage(joined, _date=F.date_format(epoch_ms_to_wall(F.col("_tms"), out_tz), out_format))
    date = F.col("_date")
    failed = ~F.col("_obj") | F.col("_event_id").isNull() | F.col("_tfail")
    levels = [prefix] if use_prefix else []
    if channel_paths is not None:
        channel = F.coalesce(*[json_field(F.col("_text"), p, ".") for p in channel_paths])
        joined = _stage(joined, _channel=channel)
        cleaned = F.when(F.col("_channel").isNull() | (F.col("_channel") == ""), F.lit("others")) \
            .otherwise(F.col("_channel"))
        cleaned = F.regexp_replace(cleaned, r"[^a-zA-Z0-9._$\-]", "")
        levels = levels + ([date, cleaned] if date_first else [cleaned, date])
        fallback = F.lit(EPOCH_DAY)
    else:
        levels = levels + [date]
        fallback = F.concat_ws("/", F.lit(default), F.lit(EPOCH_DAY)) if use_prefix else F.lit(EPOCH_DAY)
    segments = F.concat_ws("/", *levels)
    if tenant_path is not None:
        joined = _stage(joined, _tenant=json_field(F.col("_text"), tenant_path, "."),
                        _ctype=F.coalesce(*[json_field(F.col("_text"), p, ".") for p in type_paths]))
        tenant_prefix = F.when(F.col("_ctype").isNotNull(), F.concat_ws("/", F.col("_tenant"), F.col("_ctype")))
        rest = F.concat_ws("/", *levels[1:])
        segments = F.when(tenant_prefix.isNotNull(), F.concat_ws("/", tenant_prefix, rest)).otherwise(segments)
        failed = failed | F.col("_tenant").isNull()
    joined = _stage(joined, _failed=failed)
    segments = F.when(F.col("_failed"), fallback).otherwise(segments)
    event_ms = F.when(F.col("_failed"), F.lit(0).cast("bigint")).otherwise(F.col("_tms"))
    return _finish(joined, event_ms, segments, F.lit(None).cast("string"))
