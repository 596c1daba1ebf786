"""Queries compared with their SQL statements run by DuckDB over the same tables.

Each pair runs on the smallest scale and on the odd-rows tables (NULLs,
repeated rows and repeated keys).
"""

import math

import duckdb
import pytest

from logshelf.plans import archive, event_time, files, finalize, payloads, progress, routes

TABLES = ["log_messages", "offset_commits", "archive_files", "archived_offsets", "topic_schemas", "topics",
          "event_prefixes"]

PAIRS = {
    "hourly_directory_summary": (event_time.hourly_directory_summary, event_time.HOURLY_DIRECTORY_SUMMARY_SQL),
    "current_progress": (progress.current_progress, progress.CURRENT_PROGRESS_SQL),
    "resume_from_progress": (progress.resume_from_progress, progress.RESUME_FROM_PROGRESS_SQL),
    "offset_rewinds": (progress.offset_rewinds, progress.OFFSET_REWINDS_SQL),
    "lag_monitor": (progress.lag_monitor, progress.LAG_MONITOR_SQL),
    "trim_replayed": (progress.trim_replayed, progress.TRIM_REPLAYED_SQL),
    "offset_progress": (progress.offset_progress, progress.OFFSET_PROGRESS_SQL),
    "flush_due": (progress.flush_due, progress.FLUSH_DUE_SQL),
    "transform_messages": (progress.transform_messages, progress.TRANSFORM_MESSAGES_SQL),
    "deduplicated_log": (progress.deduplicated_log, progress.DEDUPLICATED_LOG_SQL),
    "archive_manifest": (archive.archive_manifest, archive.ARCHIVE_MANIFEST_SQL),
    "orphan_archive_files": (archive.orphan_archive_files, archive.ORPHAN_ARCHIVE_FILES_SQL),
    "verify_archive": (archive.verify_archive, archive.VERIFY_ARCHIVE_SQL),
    "explain_archive_gaps": (archive.explain_archive_gaps, archive.EXPLAIN_ARCHIVE_GAPS_SQL),
    "raw_sources_of_files": (archive.raw_sources_of_files, archive.RAW_SOURCES_OF_FILES_SQL),
    "verify_total": (archive.verify_total, archive.VERIFY_TOTAL_SQL),
    "locate_messages": (archive.locate_messages, archive.LOCATE_MESSAGES_SQL),
    "event_lag_profile": (archive.event_lag_profile, archive.EVENT_LAG_PROFILE_SQL),
    "route_by_offset": (routes.offset_directories, routes.ROUTE_BY_OFFSET_SQL),
    "route_by_arrival": (routes.arrival_directories, routes.ROUTE_BY_ARRIVAL_SQL),
    "route_by_arrival_offset": (routes.arrival_offset_directories, routes.ROUTE_BY_ARRIVAL_OFFSET_SQL),
    "route_by_broker_time": (routes.broker_time_directories, routes.ROUTE_BY_BROKER_TIME_SQL),
    "route_local_minute": (routes.local_minute_directories, routes.ROUTE_LOCAL_MINUTE_SQL),
    "select_topics": (routes.selected_topics, routes.SELECT_TOPICS_SQL),
    "route_json_epoch": (routes.json_epoch_directories, routes.ROUTE_JSON_EPOCH_SQL),
    "split_json_by_field": (routes.split_by_json_field, routes.SPLIT_JSON_BY_FIELD_SQL),
    "route_json_date": (routes.json_date_directories, routes.ROUTE_JSON_DATE_SQL),
    "route_json_iso": (routes.json_iso_directories, routes.ROUTE_JSON_ISO_SQL),
    "route_by_event_type": (routes.event_type_directories, routes.ROUTE_BY_EVENT_TYPE_SQL),
    "route_by_channel": (routes.channel_directories, routes.ROUTE_BY_CHANNEL_SQL),
    "route_by_tenant": (routes.tenant_directories, routes.ROUTE_BY_TENANT_SQL),
    "resolve_schemas": (payloads.resolve_schemas, payloads.RESOLVE_SCHEMAS_SQL),
    "schema_usage": (payloads.schema_usage, payloads.SCHEMA_USAGE_SQL),
    "archive_growth": (archive.archive_growth, archive.ARCHIVE_GROWTH_SQL),
    "latest_by_key": (progress.latest_by_key, progress.LATEST_BY_KEY_SQL),
    "consumer_stalls": (progress.consumer_stalls, progress.CONSUMER_STALLS_SQL),
    "split_rejects": (files.split_rejects, files.SPLIT_REJECTS_SQL),
    "directory_file_stats": (archive.directory_file_stats, archive.DIRECTORY_FILE_STATS_SQL),
    "marker_holes": (archive.marker_holes, archive.MARKER_HOLES_SQL),
    "cut_over_root": (archive.cut_over_root, archive.CUT_OVER_ROOT_SQL),
    "late_rows_in_finalized_dirs": (archive.late_rows_in_finalized_dirs, archive.LATE_ROWS_IN_FINALIZED_DIRS_SQL),
    "finalizable_minutes": (finalize.finalizable_minutes, finalize.FINALIZABLE_MINUTES_SQL),
    "finalization_watermarks": (finalize.finalization_watermarks, finalize.FINALIZATION_WATERMARKS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "utcoffset") and getattr(v, "tzinfo", None) is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def compare(spark, folder, name):
    query, sql = PAIRS[name]
    df = query(spark, folder)
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = sorted((tuple(norm(r[names.index(c)]) for c in cols) for r in res.fetchall()), key=repr)
    assert got == want


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_small_scale(spark, small, name):
    compare(spark, small, name)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_rows(spark, odd, name):
    compare(spark, odd, name)
