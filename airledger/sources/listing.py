"""List the files of a real archive folder or bucket, however many there are.

Folders are listed level by level: each round spreads the folders found in the last one over the
tasks, so no machine walks the whole tree and none holds all of its names. The rounds are as many as the
tree is deep. Spark's own file sources would leave out names that begin with an underscore or a dot.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.session import new_run_dir, utc_session
from airledger.sinks.location_files import open_store

_ENTRIES = "key string, size long, last_modified timestamp, is_folder boolean"
_ARROW = pa.schema([("key", pa.string()), ("size", pa.int64()), ("last_modified", pa.timestamp("us", "UTC")), ("is_folder", pa.bool_())])
_BATCH = 10_000


def _entry(parent: str, info, is_folder: bool) -> dict:
    key = parent + info.base_name
    if is_folder:
        return {"key": f"{key}/", "is_folder": True}
    return {"key": key, "size": info.size, "last_modified": info.mtime, "is_folder": False}


def _leads_to(key: str, prefix: str) -> bool:
    """Whether a file's key begins with the prefix, or those in a folder (with its final slash) can."""
    return key.startswith(prefix) or (key.endswith("/") and prefix.startswith(key))


def list_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """``key``, ``size`` and ``last_modified`` of every file at any depth whose key begins with ``prefix``.

    Keys are the paths below ``folder``. Empty files are listed, folders are not.
    """
    utc_session(spark)
    work = new_run_dir(spark, "listing")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        store, base = open_store(folder)
        for batch in batches:
            for parent in batch.column(0).to_pylist():
                found = store.get_file_info(pafs.FileSelector(f"{base}/{parent}"))
                for start in range(0, len(found), _BATCH):
                    rows = [_entry(parent, info, info.type == pafs.FileType.Directory) for info in found[start : start + _BATCH]]
                    yield pa.RecordBatch.from_pylist([r for r in rows if _leads_to(r["key"], prefix)], schema=_ARROW)

    paths, parents = [], spark.createDataFrame([("",)], "key string")
    while not parents.isEmpty():
        paths.append(f"{work}/level-{len(paths)}")
        parents.repartition(F.col("key")).mapInArrow(entries, _ENTRIES).write.parquet(paths[-1])
        parents = spark.read.schema(_ENTRIES).parquet(paths[-1]).filter("is_folder").select("key")
    return spark.read.schema(_ENTRIES).parquet(*paths).filter(~F.col("is_folder")).select("key", "size", "last_modified")
