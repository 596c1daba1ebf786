"""Archive listings: parse object keys into a manifest of data files.

A data file's key is ``<root>[<4 hex digits>/]<base>/<layout>/<topic>/<segments...>/<name>``
and its name is ``<generation>_<partition>_<base offset>[<.ext>]``. Parsing is
one pattern match and a few splits per key, so a listing of any size is parsed
in parallel with no Python. A listing table comes from an object-store inventory
or from :func:`list_files`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_COLUMNS = ["path", "layout", "topic", "segments", "generation", "partition", "base_offset",
                    "extension", "length"]


def key_pattern(root: str, base: str = "raw_logs") -> str:
    """Pattern of archive keys with groups hash, layout, topic, directories, name."""
    return (
        "^" + re.escape(root.rstrip("/") + "/") + r"(?:([0-9a-fA-F]{4})/)?" + re.escape(base)
        + r"/([^/]+)/([^/]+)/((?:[^/]+/)*)([^/]+)$"
    )


def data_file_pattern(root: str, base: str = "raw_logs") -> str:
    """Pattern of data-file keys: a name of three whole numbers, of any number of digits."""
    return (
        "^" + re.escape(root.rstrip("/") + "/") + r"(?:[0-9a-fA-F]{4}/)?" + re.escape(base)
        + r"/[^/]+/[^/]+/(?:[^/]+/)*[0-9]+_[0-9]+_[0-9]+(?:_[^/.]*)?(?:\.[^/]*)?$"
    )


def parse_keys(listing: DataFrame, root: str, base: str = "raw_logs", path: str = "path") -> DataFrame:
    """Add the parsed parts of every key, NULL where a part does not parse.

    Adds ``hash, layout, topic, segments, directory, name, extension,
    generation, partition, base_offset, is_marker, is_data``. ``directory`` is
    the key up to its last ``/`` and identifies a directory exactly, hash and
    root included. One pattern match per key yields all parts at once.
    """
    pat = key_pattern(root, base)
    sep = "\u0001"
    p = F.col(path)
    work = listing.withColumn(
        "_kp", F.when(p.rlike(pat), F.split(F.regexp_replace(p, pat, sep.join(f"${i}" for i in range(1, 6))), sep)))
    work = work.withColumns({
        "_name": F.col("_kp").getItem(4),
        "_dirs": F.col("_kp").getItem(3),
    })
    work = work.withColumn("_stem", F.substring_index(F.col("_name"), ".", 1))
    # The numbers come straight from the key: a filter on them must not repeat the pattern match.
    stem = F.substring_index(F.substring_index(p, "/", -1), ".", 1)
    number = lambda place, kind: F.split_part(stem, F.lit("_"), F.lit(place)).try_cast(kind)
    work = work.withColumns({"_gen": number(1, "int"), "_part": number(2, "int"), "_base": number(3, "bigint")})
    # Both flags test the raw key with one pattern each, so a filter on them
    # stays cheap when the optimizer pushes it below the parsing steps.
    is_marker = p.rlike(pat) & p.endswith("/_SUCCESS")
    work = work.withColumn("_marker", is_marker)
    is_data = p.rlike(data_file_pattern(root, base)) & ~p.contains("/_temporary/")
    # A number that overflows its type can't name a file of this archive; its part stays NULL.
    is_data &= F.coalesce(F.col("_gen").isNotNull() & F.col("_part").isNotNull() & F.col("_base").isNotNull(), F.lit(False))
    work = work.withColumn("_data", is_data)
    out = work.withColumns({
        "hash": F.nullif(F.col("_kp").getItem(0), F.lit("")),
        "layout": F.col("_kp").getItem(1),
        "topic": F.col("_kp").getItem(2),
        "segments": F.regexp_replace(F.col("_dirs"), "/$", ""),
        "directory": F.regexp_extract(p, "^(.*)/[^/]*$", 1),
        "name": F.col("_name"),
        "extension": F.when(F.col("_name").isNotNull(),
                            F.substring(F.col("_name"), F.length(F.col("_stem")) + 1, 1 << 20)),
        "generation": F.when(F.col("_data"), F.col("_gen")),
        "partition": F.when(F.col("_data"), F.col("_part")),
        "base_offset": F.when(F.col("_data"), F.col("_base")),
        "is_marker": F.col("_marker"),
        "is_data": F.col("_data"),
    })
    return out.drop("_kp", "_name", "_dirs", "_stem", "_gen", "_part", "_base", "_marker", "_data")


def archive_manifest(listing: DataFrame, root: str, base: str = "raw_logs") -> DataFrame:
    """One row per distinct data file of a listing (``path, length`` at least).

    ``_SUCCESS`` markers, anything under ``_temporary`` and names that do not
    parse are left out; repeated listing rows count once.
    """
    parsed = parse_keys(listing.select("path", "length").dropDuplicates(["path"]), root, base)
    return parsed.where("is_data").select(*MANIFEST_COLUMNS)


def markers(listing: DataFrame, root: str, base: str = "raw_logs") -> DataFrame:
    """Completion markers: ``directory, layout, topic, segments, hash, marker_time``.

    ``marker_time`` is the earliest modification time of the marker.
    """
    parsed = parse_keys(listing, root, base).where("is_marker")
    return parsed.groupBy("directory", "layout", "topic", "segments", "hash").agg(
        F.min("modification_time").alias("marker_time"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing (``path, length, modification_time``) of every file below a folder.

    Uses the file source's distributed listing and reads no file contents, so
    it serves any Hadoop file system. Spark's file sources hide names starting
    with ``_`` or ``.``, so markers must come from the store's own listing.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select(F.col("path"), F.col("length"), F.col("modificationTime").alias("modification_time")))
