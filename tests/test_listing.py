"""Listing real folders and loading raw log objects, with awkward names and line ends."""

import os

import pytest

from airledger.plans import access
from airledger.sources.listing import list_files

REQUEST = 'o b [{}] 203.0.113.9 alice 1A2B REST.GET.OBJECT k "GET /k HTTP/1.1" 200 - 1 1 1 1 "-" "{}" -'

NAMES = ["top", "_SUCCESS", ".hidden", "a b/c%20d=é,x.csv", "a b/deep/er/still/file", "a/1", "a/10", "ab", "records/empty.csv"]


@pytest.fixture()
def folder(scratch):
    for i, name in enumerate(NAMES):
        os.makedirs(os.path.dirname(f"{scratch}/files/{name}"), exist_ok=True)
        with open(f"{scratch}/files/{name}", "wb") as f:
            f.write(b"x" * i * (name != "records/empty.csv"))
    os.makedirs(f"{scratch}/files/no files/in here")
    return f"{scratch}/files"


def test_every_file_is_listed(spark, folder):
    rows = {r.key: (r.size, r.last_modified) for r in list_files(spark, folder).collect()}
    assert {k: size for k, (size, _) in rows.items()} == {n: os.path.getsize(f"{folder}/{n}") for n in NAMES}
    assert all(abs(at.timestamp() - os.path.getmtime(f"{folder}/{k}")) < 1 for k, (_, at) in rows.items())


@pytest.mark.parametrize("prefix", ["a", "a/", "a/1", "a b/deep/er/st", "A", "a b/c%20d=é,x.csv", "no files/"])
def test_prefixes(spark, folder, prefix):
    assert {r.key for r in list_files(spark, folder, prefix).collect()} == {n for n in NAMES if n.startswith(prefix)}


def test_log_objects(spark, scratch):
    """Made-up logs: a carriage return inside a line, blanks, repeats, no last line end, empty objects."""
    good = REQUEST.format("10/Mar/2024:01:02:03 +0000", "curl\r8")
    objects = {"a": f"{good}\n{good}\n", "b c": f"\n \nbroken\r{good[:20]}\n{good}", "empty": "", "blank": "\n\n"}
    os.makedirs(f"{scratch}/logs")
    for name, text in objects.items():
        with open(f"{scratch}/logs/{name}", "w", newline="") as f:
            f.write(text)
    rows = access.load_access_logs(spark, f"{scratch}/logs", f"{scratch}/out").collect()
    assert {r.log: (r.lines, r.requests, r.rejects) for r in rows} == {"a": (2, 2, 0), "b c": (3, 1, 2), "empty": (0, 0, 0), "blank": (0, 0, 0)}
    assert spark.read.csv(f"{scratch}/out/requests", header=True).columns == ["date", "ip", "user", "method", "key", "agent", "log"]


def test_report_counts_values_with_line_ends_once(spark, scratch):
    lines = [(f"l{i}", i, REQUEST.format("now", agent)) for i, agent in enumerate(["a\rb", "a\rb", "c"])]
    spark.createDataFrame(lines, "log string, line_no int, line string").write.parquet(f"{scratch}/access_log_lines.parquet")
    rows = access.access_report(spark, scratch).collect()
    assert [(r.value, r.n) for r in rows if r.field == "agent"] == [("a\rb", 2), ("c", 1)]
