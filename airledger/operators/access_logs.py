"""Bucket access-log analysis: parsing request lines and counting who fetches what.

A line is a request when the access-log pattern below occurs anywhere in it. Its six
groups give date, client address (IPv4 only), requester, operation, object key and agent;
lines with an IPv6 client or a referrer other than "-" do not match and are reported as
rejects when they are not empty. Everything runs as JVM regular expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions import localtime as lt

# The request pattern: [date] ipv4 requester <request id> operation key "request" <status
# and error> "-" "agent". Word characters are Unicode letters, digits and underscore; digits
# are ASCII. Written for Java regular expressions, where \w alone would be ASCII-only and
# '.' would stop at any line separator, not only at a newline.
_W = r"\p{L}\p{N}_"
REQUEST_PATTERN = (
    r"\[([^\n]+)\] "
    r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) "
    rf"([{_W}:/\-\.@=]+) "
    rf"[{_W}]+ "
    rf"([{_W}\.]+) "
    rf"([{_W}\-/\.%]+) "
    rf"\"[{_W}/\.\- &%=?]+\" "
    rf"[{_W}\- ]+ "
    r"\"-\" "
    r"\"([^\n]+)\""
)
FIELDS = ["date", "ip", "user", "method", "key", "agent"]
COUNTED_FIELDS = ["user", "ip", "agent", "method"]

# Log objects are named fetches{YYYY-MM-DD-HH-MM-SS}-{hex}; the hour is the 13 characters
# after the 7-character prefix.
LOG_PREFIX = "fetches"
HOUR_PATTERN = r"^fetches(\d{4}-\d{2}-\d{2}-\d{2})"


# The pattern as a whole line, rewritten to its groups. No group can hold a newline.
_WHOLE_LINE = rf"(?s)^.*?(?:{REQUEST_PATTERN}).*$"
_GROUPS = "\n".join(f"${i + 1}" for i in range(len(FIELDS)))


def matched_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line with ``request``, a struct of its six fields, or null if it does not parse.

    A rewritten line is a match and holds all fields, so each line is matched once. It comes out of an
    exploded array, as Spark would match again for a filter on the result.
    """
    line = F.col("line")
    fields = F.transform(F.array(F.regexp_replace(line, _WHOLE_LINE, _GROUPS)), lambda r: F.when(r != line, F.split(r, "\n", -1)))
    request = F.struct(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)])
    return lines.filter(line != "").select("*", F.explode(fields).alias("fields")).withColumn(
        "request", F.when(F.col("fields").isNotNull(), request)).drop("fields")


def parse_access_log(lines: DataFrame) -> DataFrame:
    """``log, line_no`` and the six request fields of every matching line."""
    return matched_lines(lines).filter(F.col("request").isNotNull()).select("log", "line_no", "request.*")


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Non-empty lines that do not parse, unchanged."""
    return matched_lines(lines).filter(F.col("request").isNull()).select("log", "line_no", "line")


def log_outcomes(matched: DataFrame, logs: DataFrame) -> DataFrame:
    """``log``, and how many ``lines``, ``requests`` and ``rejects`` it has, for every log object in ``logs``, empty ones too."""
    counts = matched.groupBy("log").agg(F.count(F.lit(1)).alias("lines"), F.count("request").alias("requests"))
    none = lambda c: F.coalesce(c, F.lit(0))
    return logs.select("log").join(counts, "log", "left").select(
        "log", none("lines").alias("lines"), none("requests").alias("requests"),
        none(F.col("lines") - F.col("requests")).alias("rejects"))


def access_counts(requests: DataFrame) -> DataFrame:
    """Frequency tables of requester, client address, agent and operation."""
    stacked = requests.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in COUNTED_FIELDS
        ])).alias("kv")
    ).select("kv.field", "kv.value")
    return stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def log_hour(log: Column) -> Column:
    """'YYYY-MM-DD-HH' of a log object key, or null for other keys."""
    return F.nullif(F.regexp_extract(log, HOUR_PATTERN, 1), F.lit(""))


def hour_prefix(hour: Column) -> Column:
    return F.concat(F.lit(LOG_PREFIX), F.date_format(hour, "yyyy-MM-dd-HH"))


def sample_log_hours(spark: SparkSession, lines: DataFrame, first, last, n: int = 30, seed: int = 0) -> DataFrame:
    """A repeatable sample of ``n`` distinct full hours in [first, last] and their log counts.

    Hours are ordered by a hash of the seed and the hour, so the same inputs give the same
    hours; every hour of the range is a candidate whether or not it has logs.
    """
    lo, hi = lt.as_instant(first), lt.as_instant(last)
    hours = spark.range(1).select(F.explode(F.sequence(
        lt.instant_lit(lo), lt.instant_lit(hi), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    ranked = hours.withColumn("_rank", F.md5(F.concat(F.lit(f"{seed}:"), F.date_format("hour", "yyyy-MM-dd-HH"))))
    picked = ranked.orderBy("_rank", "hour").limit(max(n, 0)).drop("_rank").withColumn(
        "prefix", hour_prefix(F.col("hour")))
    logs = lines.select("log").distinct().select(
        F.concat(F.lit(LOG_PREFIX), log_hour(F.col("log"))).alias("prefix")
    ).groupBy("prefix").agg(F.count(F.lit(1)).alias("logs"))
    return picked.join(logs, "prefix", "left").select(
        "hour", "prefix", F.coalesce("logs", F.lit(0)).alias("logs"))


def first_logs_per_hour(lines: DataFrame, hours: Iterable[str] | DataFrame | None = None,
                        per_hour: int = 5) -> DataFrame:
    """The first ``per_hour`` log objects of each hour, by key in code-point order."""
    logs = lines.select("log").distinct().withColumn("hour", log_hour(F.col("log"))).filter(
        F.col("hour").isNotNull())
    if isinstance(hours, DataFrame):
        logs = logs.join(hours.select(F.col("hour").alias("hour")).distinct(), "hour", "left_semi")
    elif hours is not None:
        logs = logs.filter(F.col("hour").isin(list(hours)))
    ranked = logs.withColumn("position", F.row_number().over(Window.partitionBy("hour").orderBy("log")))
    return ranked.filter(F.col("position") <= per_hour).select("hour", "log", "position")


def sampled_access_report(lines: DataFrame, hours: DataFrame) -> DataFrame:
    """Frequency tables over the first five log objects of each given hour."""
    chosen = first_logs_per_hour(lines, hours).select("log")
    return access_counts(parse_access_log(lines.join(chosen, "log", "left_semi")))
