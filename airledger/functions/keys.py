"""Archive keys: building, normalising and parsing file names.

Current layout: ``records/{fmt}/locationid={node}/year=YYYY/month=MM/location-{node}-YYYYMMDD.{fmt}``.
Legacy layouts sit under ``records/csv.gz/country=...`` or ``records/csv.gz/provider=...``.
Daily dumps are ``measurements/measurements_v1_YYYYMMDD00_YYYYMMDD00.csv.gz`` and
``testing/measurements_v0_YYYYMMDDHHMMSS_YYYYMMDDHHMMSS.csv.gz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.defaults import DEFAULT_BUCKET, FORMATS

# File extensions that count as complete; a key ending in none of them gets one appended.
KNOWN_EXTENSIONS = (".csv", ".csv.gz", ".parquet")

# The last path segment of a location-day file: node digits, then YYYYMMDD, then an extension.
LOCATION_FILE = r"(?:^|/)location-(\d+)-(\d{8})\.[^/]+$"
CURRENT_LAYOUT = r"^records/(?:csv|csv\.gz|parquet)/locationid="
LEGACY_LAYOUT = r"(?i)^records/csv\.gz/(?:country|provider)="
DUMP_V1 = r"measurements_v1_(\d{8})00_"
DUMP_V0 = r"measurements_v0_(\d{8})\d{6}_"


def check_format(fmt: str) -> str:
    """Accept only the published formats; anything else (json included) is an error."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported file format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return fmt


def relative_key(node: Column, day: Column, fmt: str) -> Column:
    """The bucket-relative key of a location-day file in the current layout."""
    return F.format_string(
        f"records/{fmt}/locationid=%d/year=%s/month=%s/location-%d-%s.{fmt}",
        node,
        F.date_format(day, "yyyy"),
        F.date_format(day, "MM"),
        node,
        F.date_format(day, "yyyyMMdd"),
    )


def archive_key(node: Column, day: Column, fmt: str, root: str | Column) -> Column:
    """'{root}/records/{fmt}/locationid=...' for a location-day."""
    root_col = F.lit(root.rstrip("/")) if isinstance(root, str) else root
    return F.concat(root_col, F.lit("/"), relative_key(node, day, fmt))


def key_bucket(key: Column, default_bucket: str = DEFAULT_BUCKET) -> Column:
    """Bucket of an 's3://bucket/...' key (any characters up to the slash), else the default."""
    return F.when(key.startswith("s3://"), F.regexp_extract(key, r"^s3://([^/]*)", 1)).otherwise(
        F.lit(default_bucket))


def key_object(key: Column) -> Column:
    """The key without an 's3://bucket/' prefix."""
    return F.when(key.startswith("s3://"), F.regexp_replace(key, r"^s3://[^/]*/?", "")).otherwise(key)


def with_extension(object_key: Column, extension: str = "csv.gz") -> Column:
    """Append '.{extension}' when the key ends in no known extension."""
    known = F.lit(False)
    for ext in KNOWN_EXTENSIONS:
        known = known | object_key.endswith(ext)
    return F.when(known, object_key).otherwise(F.concat(object_key, F.lit("." + extension)))


def default_bucket_object(key: Column, bucket: str = DEFAULT_BUCKET, extension: str = "csv.gz") -> Column:
    """Object key in the default bucket, extension completed; null for keys of other buckets."""
    in_default = ~key.startswith("s3://") | key.startswith(f"s3://{bucket}/")
    return F.when(in_default, with_extension(key_object(key), extension))


def parse_yyyymmdd(text: Column) -> Column:
    """A date from 'YYYYMMDD' text; null when missing or not a real date."""
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyyMMdd")


def file_node(key: Column) -> Column:
    return F.nullif(F.regexp_extract(key, LOCATION_FILE, 1), F.lit("")).cast("long")


def file_day(key: Column) -> Column:
    return parse_yyyymmdd(F.regexp_extract(key, LOCATION_FILE, 2))
