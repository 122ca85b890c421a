"""Copying archive files from one key to another on executors.

A plan DataFrame (``old_path``, ``new_path`` plus any key columns) goes through
``mapInArrow``; each task copies its rows with a pyarrow file system and returns one outcome
per row. Same path: nothing to copy. Source gone but target present: success (a rerun of a
move that already happened). The source is always kept: the library does not remove files
it did not write, so retiring the old keys is left to the bucket's own lifecycle rules.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

OUTCOME_FIELDS = [
    T.StructField("outcome", T.StringType()),
    T.StructField("message", T.StringType()),
]


def _fs_for(path: str):
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")


def _copy_one(old: str, new: str) -> tuple[str, str | None]:
    from pyarrow import fs as pafs

    if old == new:
        return "moved", None
    src_fs, src = _fs_for(old)
    dst_fs, dst = _fs_for(new)
    src_info = src_fs.get_file_info(src)
    if src_info.type != pafs.FileType.File:
        if dst_fs.get_file_info(dst).type == pafs.FileType.File:
            return "moved", None
        return "NoSuchKey", "The specified key does not exist."
    dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    if type(src_fs) is type(dst_fs):
        src_fs.copy_file(src, dst)
    else:
        with src_fs.open_input_stream(src, compression=None) as r, dst_fs.open_output_stream(dst, compression=None) as w:
            while chunk := r.read(1 << 20):
                w.write(chunk)
    return "moved", None


def _copy_partition(batches):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        outcomes, messages = [], []
        for old, new in zip(table.column("old_path").to_pylist(), table.column("new_path").to_pylist()):
            try:
                outcome, message = _copy_one(old, new)
            except Exception as exc:
                outcome, message = type(exc).__name__, str(exc)
            outcomes.append(outcome)
            messages.append(message)
        table = table.append_column("outcome", pa.array(outcomes, pa.string()))
        table = table.append_column("message", pa.array(messages, pa.string()))
        yield from table.to_batches()


def copy_files(plan: DataFrame) -> DataFrame:
    """Copy ``old_path`` to ``new_path`` for every plan row; lazy, one outcome per row."""
    schema = T.StructType(plan.schema.fields + OUTCOME_FIELDS)
    return plan.mapInArrow(_copy_partition, schema)
