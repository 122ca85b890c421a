"""Default inputs of the jobs, chosen to fall inside the archive's reading span."""

import datetime as dt

# Instant at which "now" is evaluated when a job is not given one.
AS_OF = dt.datetime(2024, 4, 16, 12, 0, 0)

# A site and day used when a single location-day is asked for without one: the busiest
# mobile site on the day New York moves its clocks forward (a 23-hour day).
SAMPLE_NODE = 4242
SAMPLE_DAY = dt.date(2024, 3, 10)

# Default archive bucket, key root and file format.
DEFAULT_BUCKET = "open-sensor-archive"
DEFAULT_ROOT = f"s3://{DEFAULT_BUCKET}"
DEFAULT_FORMAT = "csv.gz"
FORMATS = ("csv", "csv.gz", "parquet")

# File-format version written by the current exporter.
CURRENT_VERSION = 1

# Rows taken by one scheduled export run.
EXPORT_LIMIT = 500

# A claim older than this is taken to belong to a stopped run.
CLAIM_TIMEOUT_MINUTES = 15
