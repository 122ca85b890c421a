"""Published Parquet files read by executors: the columns each one stores, and its rows.

Files from before the column types were fixed store a column without values as one without a
type, which Spark can't read beside files that have the type. Their columns are cast here.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from airledger.sinks.location_files import FILE_SCHEMA, open_store

_COLUMN = "position int, column_name string, column_type string, records long"
_BATCH_ROWS = 50_000


def _spread(files: DataFrame) -> DataFrame:
    """Rows as small as paths would else end up in one task, which would open all files."""
    return files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism)


def _opened(path: str) -> pq.ParquetFile:
    store, name = open_store(path)
    return pq.ParquetFile(store.open_input_file(name))


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, path in enumerate(batch.column("path").to_pylist()):
            with _opened(path) as file:
                stored, records = file.schema_arrow, file.metadata.num_rows
            n = len(stored)
            of_file = batch.take(pa.array([i] * n, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*of_file.columns, pa.array(range(1, n + 1), pa.int32()), pa.array(stored.names, pa.string()),
                 pa.array([from_arrow_type(t).simpleString() for t in stored.types], pa.string()), pa.array([records] * n, pa.int64())],
                names=[*batch.schema.names, "position", "column_name", "column_type", "records"])


def stored_columns(files: DataFrame) -> DataFrame:
    """A row per column of each file in ``path``: its position from 1, name and type, and the file's rows. Other columns stay."""
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    return _spread(files).mapInArrow(_columns, f"{given}, {_COLUMN}")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with _opened(path) as file:
                for rows in file.iter_batches(_BATCH_ROWS, columns=FILE_SCHEMA.names):
                    yield from pa.Table.from_batches([rows]).select(FILE_SCHEMA.names).cast(FILE_SCHEMA).to_batches()


def read_location_files(files: DataFrame) -> DataFrame:
    """The published columns of all rows of the files in ``path``, whether their columns have the fixed types or none."""
    return _spread(files.select("path")).mapInArrow(_rows, from_arrow_schema(FILE_SCHEMA))
