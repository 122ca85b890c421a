"""Access-log parsing checked against Python's own regular expressions, line by line."""

import re

import pyarrow.parquet as pq
import pytest

from airledger.operators import access_logs as A

# The request pattern as Python states it: \w is Unicode-aware there, digits are ASCII and
# '.' stops only at a newline.
PYTHON_PATTERN = re.compile(
    r'\[(.+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\w:/\-\.@=]+) \w+ ([\w\.]+) ([\w\-/\.%]+) '
    r'"[\w/\.\- &%=?]+" [\w\- ]+ "-" "(.+)"'
)

# Made-up log lines for the test: IPv4, IPv6, a real referrer, a Unicode requester, empty.
MADE_UP = [
    'o b [10/Mar/2024:01:02:03 +0000] 203.0.113.9 alice 1A2B REST.GET.OBJECT records/a%3D1.csv "GET /records/a HTTP/1.1" 200 - 1 1 1 1 "-" "curl/8.0" -',
    'o b [10/Mar/2024:01:02:03 +0000] 2001:db8::1 alice 1A2B REST.GET.OBJECT k "GET /k HTTP/1.1" 200 - 1 1 1 1 "-" "curl/8.0" -',
    'o b [10/Mar/2024:01:02:03 +0000] 203.0.113.9 alice 1A2B REST.GET.OBJECT k "GET /k HTTP/1.1" 200 - 1 1 1 1 "https://x" "curl" -',
    'o b [10/Mar/2024:01:02:03 +0000] 203.0.113.9 ünïcode 1A2B REST.GET.OBJECT k "GET /k HTTP/1.1" 200 - 1 1 1 1 "-" "agënt" -',
    '',
]


def _expected(lines):
    out = {}
    for key, line in lines:
        m = PYTHON_PATTERN.search(line)
        if m:
            out[key] = m.groups()
    return out


def _check(spark, rows):
    df = spark.createDataFrame(rows, "log string, line_no int, line string")
    got = {(r.log, r.line_no): (r.date, r.ip, r.user, r.method, r.key, r.agent)
           for r in A.parse_access_log(df).collect()}
    want = _expected(((log, no), line) for log, no, line in rows)
    assert got == want
    rejects = {(r.log, r.line_no) for r in A.access_log_rejects(df).collect()}
    assert rejects == {(log, no) for log, no, line in rows if line != "" and (log, no) not in want}


def test_made_up_lines(spark):
    _check(spark, [("fetches2024-03-10-01-00-00-AA", i + 1, line) for i, line in enumerate(MADE_UP)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_lines(spark, data_dir, scale):
    table = pq.read_table(f"{data_dir}/{scale}/access_log_lines.parquet").to_pylist()
    seen, rows = set(), []
    for r in table:
        if (r["log"], r["line_no"]) not in seen:
            seen.add((r["log"], r["line_no"]))
            rows.append((r["log"], r["line_no"], r["line"]))
    _check(spark, rows)


def test_counts_and_first_logs(spark):
    rows = [(f"fetches2024-03-10-01-{m:02d}-00-AA", 1, MADE_UP[0]) for m in range(7)]
    df = spark.createDataFrame(rows, "log string, line_no int, line string")
    counts = {(r.field, r.value): r.n for r in A.access_counts(A.parse_access_log(df)).collect()}
    assert counts[("user", "alice")] == 7 and counts[("method", "REST.GET.OBJECT")] == 7
    first = A.first_logs_per_hour(df).collect()
    assert sorted(r.position for r in first) == [1, 2, 3, 4, 5]
    assert max(r.log for r in first) == "fetches2024-03-10-01-04-00-AA"


def test_sample_hours_are_repeatable_and_distinct(spark):
    df = spark.createDataFrame([("fetches2024-03-10-01-00-00-AA", 1, "x")], "log string, line_no int, line string")
    a = A.sample_log_hours(spark, df, "2024-03-10 00:00", "2024-03-12 23:00", 30, 7).collect()
    b = A.sample_log_hours(spark, df, "2024-03-10 00:00", "2024-03-12 23:00", 30, 7).collect()
    assert [r.hour for r in a] == [r.hour for r in b] and len({r.hour for r in a}) == 30
    small = A.sample_log_hours(spark, df, "2024-03-10 00:00", "2024-03-10 02:00", 30, 7).collect()
    assert len(small) == 3 and {r.logs for r in small if r.prefix == "fetches2024-03-10-01"} == {1}
