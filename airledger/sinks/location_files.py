"""One named file per location-day, written by executors.

Spark's own writer can neither name a file nor replace a single one, so the rows are hash
partitioned on (sensor_nodes_id, day), sorted inside each partition, and streamed through
``mapInArrow``: each task opens a file at every key change (a day may span many batches),
writes batch by batch, and closes it when the next key starts. Memory per task is one Arrow
batch, whatever the size of a day. Each file goes to a hidden temporary name first and is
moved to its own when complete, on object stores by a copy. So readers never see half a file,
and a write that fails leaves the old file as it was; a retried task rewrites the same bytes
(sorted rows, gzip stamped with mtime 0). The tasks return a manifest row per file:
``sensor_nodes_id, day, key, format, records, bytes, write_ms, error, message``.

A site-day with very many readings comes in numbered pieces (see ``operators.records.with_pieces``).
Different tasks write them as hidden part files, and one then joins these in order: CSV by its
bytes, gzip as members of one file, Parquet by row groups.

CSV follows the published dialect: a header, CRLF line ends, every non-numeric field quoted
(nulls become ""), numbers bare in shortest round-trip form.
"""

from __future__ import annotations

import functools
import gzip
import io
import itertools
import time
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.functions import keys as K
from airledger.operators.records import EXPORT_COLUMNS

MANIFEST_SCHEMA = T.StructType([
    T.StructField("sensor_nodes_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("key", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("write_ms", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("message", T.StringType()),
])

FILE_SCHEMA = pa.schema([
    ("location_id", pa.int64()),
    ("sensors_id", pa.int64()),
    ("location", pa.string()),
    ("datetime", pa.string()),
    ("lat", pa.float64()),
    ("lon", pa.float64()),
    ("parameter", pa.string()),
    ("units", pa.string()),
    ("value", pa.float64()),
])

_SORT_TS = "_instant"
_COPY_BYTES = 1 << 22


_HEADER = (",".join(f'"{name}"' for name in FILE_SCHEMA.names) + "\r\n").encode()


def _csv_texts(column: pa.Array) -> pa.Array:
    """A column's fields in the published dialect; null and NaN are both "", as in pandas' writer."""
    if pa.types.is_string(column.type):
        return pc.binary_join_element_wise('"', pc.replace_substring(column.fill_null(""), '"', '""'), '"', "")
    # Each different number is spelled once; floats are told apart by their bits, as 0.0 equals -0.0.
    found = column.view(pa.int64()).dictionary_encode()
    texts = ['""' if v != v else str(v) for v in found.dictionary.view(column.type).to_pylist()]
    return pa.array(texts, pa.string()).take(found.indices).fill_null('""')


class _Rows:
    """The rows of an Arrow batch in the file schema and, once CSV needs them, as lines of text."""

    def __init__(self, batch: pa.RecordBatch):
        self.table = pa.Table.from_batches([batch]).select(FILE_SCHEMA.names).cast(FILE_SCHEMA)

    @functools.cached_property
    def lines(self) -> tuple[np.ndarray, memoryview]:
        """Where each line starts and ends, and the bytes of all lines."""
        fields = [_csv_texts(column.combine_chunks()) for column in self.table.columns]
        lines = pc.binary_join_element_wise(pc.binary_join_element_wise(*fields, ","), "\r\n", "").cast(pa.large_string())
        _, ends, text = lines.buffers()
        return np.frombuffer(ends, np.int64)[lines.offset :], memoryview(text)

    def csv_bytes(self, start: int, end: int, header: bool) -> bytes:
        """Rows ``start`` to ``end`` in the published dialect."""
        ends, text = self.lines
        return (_HEADER if header else b"") + bytes(text[ends[start] : ends[end]])


def _runs(batch: pa.RecordBatch, names: Sequence[str]):
    """``key, start, end`` of each run of rows that are equal in the integer and date columns ``names``."""
    columns = [batch.column(c) for c in names]
    changed = np.zeros(batch.num_rows - 1, bool)
    for column in columns:
        if pa.types.is_date32(column.type):
            column = column.cast(pa.int32())
        values = column.fill_null(-1).to_numpy()
        changed |= values[1:] != values[:-1]
    starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield tuple(column[start].as_py() for column in columns), start, end


def _hidden(path: str, ending: str) -> str:
    folder, name = path.rsplit("/", 1)
    return f"{folder}/.{name}.{ending}"


class _FileWriter:
    """Writes one location-day file, or the first or a later part of one, in one format to a pyarrow file system."""

    def __init__(self, fs, path: str, fmt: str, header: bool = True, folders: set[str] | None = None):
        """``folders`` keeps the folders that earlier files made, as most share theirs with others."""
        self.fs = fs
        self.path = path
        self.fmt = fmt
        self.tmp = _hidden(path, f"{uuid.uuid4().hex}.tmp")
        parent = path.rsplit("/", 1)[0]
        if folders is None or parent not in folders:
            fs.create_dir(parent, recursive=True)
        if folders is not None:
            folders.add(parent)
        self.raw = fs.open_output_stream(self.tmp, compression=None)
        self.rows = 0
        self.header = header
        if fmt == "csv.gz":
            self.sink = gzip.GzipFile(filename="", mode="wb", fileobj=self.raw, mtime=0)
        elif fmt == "csv":
            self.sink = self.raw
        else:
            self.sink = pq.ParquetWriter(self.raw, FILE_SCHEMA)

    def write(self, rows: _Rows, start: int, end: int) -> None:
        if self.fmt == "parquet":
            self.sink.write_table(rows.table.slice(start, end - start))
        else:
            self.sink.write(rows.csv_bytes(start, end, header=self.header))
        self.header = False
        self.rows += end - start

    def close(self) -> int:
        if self.sink is not self.raw:
            self.sink.close()
        size = self.raw.tell()
        self.raw.close()
        self.fs.move(self.tmp, self.path)
        return size

    def abort(self) -> None:
        try:
            self.sink.close()
        except Exception:
            pass
        try:
            self.raw.close()
        except Exception:
            pass
        try:
            self.fs.delete_file(self.tmp)
        except Exception:
            pass


def open_store(root: str):
    """The file system of a folder or URI, and the path within it."""
    from pyarrow import fs as pafs

    for scheme in ("s3a://", "s3n://"):  # Hadoop's names for the same store
        root = root.replace(scheme, "s3://", 1) if root.startswith(scheme) else root
    filesystem, base = pafs.FileSystem.from_uri(root if "://" in root else f"file://{root}")
    return filesystem, base.rstrip("/")


def _error_fields(exc: BaseException) -> tuple[str, str]:
    """Error code and message: a storage code when one is given, 404 as NoSuchKey."""
    code = getattr(exc, "code", None) or type(exc).__name__
    if str(code) == "404":
        code = "NoSuchKey"
    return str(code), str(exc)


_PIECE_SCHEMA = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("piece", T.IntegerType()), T.StructField("pieces", T.IntegerType())])


def _write_partition(batches, fmts: tuple[str, ...], root: str, key_root: str, run: str):
    """Write every (node, day, piece) run of the sorted batches once per format in ``fmts``."""
    filesystem, base = open_store(root)
    out = {f.name: [] for f in _PIECE_SCHEMA.fields}
    current = None  # (node, day, piece, pieces)
    writers: dict = {}
    failed: dict = {}
    made: set[str] = set()
    started = 0.0

    def finish():
        node, day, piece, pieces = current
        elapsed = int(round((time.time() - started) * 1000))
        for fmt in fmts:
            writer = writers.get(fmt)
            size = records = error = message = None
            if fmt not in failed:
                try:
                    size = writer.close()
                    records = writer.rows
                except Exception as exc:
                    error, message = _error_fields(exc)
                    writer.abort()
            else:
                error, message = failed[fmt]
                if writer is not None:
                    writer.abort()
            out["sensor_nodes_id"].append(node)
            out["day"].append(day)
            out["key"].append(None if error else f"{key_root}/{_relative_key(node, day, fmt)}")
            out["format"].append(fmt)
            out["records"].append(records)
            out["bytes"].append(size)
            out["write_ms"].append(elapsed)
            out["error"].append(error)
            out["message"].append(message)
            out["piece"].append(piece)
            out["pieces"].append(pieces)
        writers.clear()
        failed.clear()

    for batch in batches:
        if batch.num_rows == 0:
            continue
        try:
            rows = _Rows(batch)
        except pa.ArrowException:
            rows = None  # some value does not fit the schema; only the files that hold such values fail
        for key, start, end in _runs(batch, ("sensor_nodes_id", "day", "piece", "pieces")):
            if key != current:
                if current is not None:
                    finish()
                current = key
                started = time.time()
                for fmt in fmts:
                    try:
                        path = f"{base}/{_relative_key(key[0], key[1], fmt)}"
                        if key[3] > 1:
                            path = _part(path, run, key[2])
                        writers[fmt] = _FileWriter(filesystem, path, fmt, header=key[2] == 0, folders=made)
                    except Exception as exc:
                        failed[fmt] = _error_fields(exc)
            for fmt in fmts:
                if fmt not in failed:
                    try:
                        part = (rows, start, end) if rows else (_Rows(batch.slice(start, end - start)), 0, end - start)
                        writers[fmt].write(*part)
                    except Exception as exc:
                        failed[fmt] = _error_fields(exc)
    if current is not None:
        finish()
    yield pa.RecordBatch.from_pydict(out, schema=_PIECE_ARROW)


_PIECE_ARROW = to_arrow_schema(_PIECE_SCHEMA)


def _part(path: str, run: str, piece: int) -> str:
    return _hidden(path, f"{run}.part-{piece:06d}")


def _join_parts(fs, path: str, fmt: str, parts: list[str]) -> int:
    """Join the part files in order into the file at ``path``, then remove them; its size.

    A task that is run again after the parts are gone finds the file complete.
    """
    if fs.get_file_info(parts[0]).type.name == "File":
        whole = _FileWriter(fs, path, fmt if fmt == "parquet" else "csv")  # packed parts are copied as they are
        try:
            for part in parts:
                if fmt == "parquet":
                    with fs.open_input_file(part) as source:
                        rows = pq.ParquetFile(source)
                        for group in range(rows.num_row_groups):
                            whole.sink.write_table(rows.read_row_group(group))
                else:
                    with fs.open_input_stream(part, compression=None) as source:
                        while chunk := source.read(_COPY_BYTES):
                            whole.sink.write(chunk)
            whole.close()
        except Exception:
            whole.abort()
            raise
        for part in parts:  # the first one first: once it is gone, the file is known to be complete
            fs.delete_file(part)
    return fs.get_file_info(path).size


def _join_partition(batches, root: str, run: str):
    """Join the parts of each file, whose manifest rows follow each other by piece, and pass on the rows of whole files."""
    filesystem, base = open_store(root)

    def joined(rows: list[dict]) -> dict:
        first = rows[0]
        if first["pieces"] == 1:
            return first
        total = {c: None if any(r["error"] for r in rows) else sum(r[c] for r in rows) for c in ("records", "write_ms")}
        broken = next((r for r in rows if r["error"]), None)
        if broken:
            return broken | total
        path = f"{base}/{_relative_key(first['sensor_nodes_id'], first['day'], first['format'])}"
        try:
            size = _join_parts(filesystem, path, first["format"], [_part(path, run, r["piece"]) for r in rows])
            return first | total | {"bytes": size}
        except Exception as exc:
            error, message = _error_fields(exc)
            return first | {"key": None, "records": None, "bytes": None, "error": error, "message": message}

    rows = (row for batch in batches for row in batch.to_pylist())
    for _, same in itertools.groupby(rows, key=lambda r: (r["sensor_nodes_id"], r["day"], r["format"])):
        yield pa.RecordBatch.from_pylist([joined(list(same))], schema=_PIECE_ARROW)


@functools.lru_cache(10_000)
def _day_texts(day) -> tuple[str, str]:
    return f"year={day:%Y}/month={day:%m}", f"{day:%Y%m%d}"


def _relative_key(node: int, day, fmt: str) -> str:
    folder, date = _day_texts(day)
    return f"records/{fmt}/locationid={node}/{folder}/location-{node}-{date}.{fmt}"


def write_location_days(records: DataFrame, fmt: str | Sequence[str], root: str, key_root: str | None = None,
                        partitions: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """Write one file per (sensor_nodes_id, day) of ``records`` under ``root``; lazy manifest.

    ``records`` carries ``sensor_nodes_id``, ``day``, the nine published columns and the
    reading instant ``datetime_utc`` used for ordering. If it also has ``piece`` and ``pieces``,
    the pieces of a site-day are written side by side and then joined. ``fmt`` is one format or several;
    several are written from the same shuffle, one manifest row per file. ``key_root`` is
    the URI prefix recorded in the manifest (defaults to ``root``). Nothing is written until
    the manifest is computed, and computing it twice writes twice, so persist it once.

    ``only`` lists the site-days to write, for whole days and lists too long to broadcast: their join then shares the
    writer's shuffle, where a join before it would shuffle and sort all readings once more.
    """
    fmts = (fmt,) if isinstance(fmt, str) else tuple(fmt)
    for one in fmts:
        K.check_format(one)
    key_root = (key_root or root).rstrip("/")
    whole = "piece" not in records.columns
    place = [F.lit(0).alias("piece"), F.lit(1).alias("pieces")] if whole else ["piece", "pieces"]
    rows = records.select("sensor_nodes_id", "day", *place, *EXPORT_COLUMNS, F.col("datetime_utc").alias(_SORT_TS))
    # Always with the piece: were it the same as the keys of a join before it, Spark would leave this shuffle out, and
    # could then turn the join into a broadcast one that spreads a site-day over several tasks.
    by = ["sensor_nodes_id", "day", "piece"]
    if only is not None:
        days = only.select("sensor_nodes_id", "day").distinct()
        parts = partitions or records.sparkSession.sparkContext.defaultParallelism
        # With a fixed number of partitions, a site-day stays in one task whichever join Spark takes.
        rows = rows.repartition(parts, "sensor_nodes_id", "day").join(days.hint("shuffle_hash"), ["sensor_nodes_id", "day"])
    else:
        rows = rows.repartition(partitions, *by) if partitions else rows.repartition(*by)
    ordered = rows.sortWithinPartitions(
        *by, "sensors_id", _SORT_TS, "value", "lat", "lon", "location", "parameter", "units"
    ).drop(_SORT_TS)
    run = uuid.uuid4().hex
    manifest = ordered.mapInArrow(
        functools.partial(_write_partition, fmts=fmts, root=root, key_root=key_root, run=run), _PIECE_SCHEMA)
    if not whole:
        files = ["sensor_nodes_id", "day", "format"]
        manifest = manifest.repartition(*files).sortWithinPartitions(*files, "piece").mapInArrow(
            functools.partial(_join_partition, root=root, run=run), _PIECE_SCHEMA)
    return manifest.select(*MANIFEST_SCHEMA.fieldNames())


def file_bytes(path: str) -> bytes:
    """Read one written file back (used to check exact bytes)."""
    filesystem, base = open_store(path)
    with filesystem.open_input_stream(base, compression=None) as f:
        return f.read()


def decode(data: bytes, fmt: str):
    """Rows of a file's bytes as a pandas frame (for checks and small reads)."""
    import pandas as pd

    if fmt == "parquet":
        return pq.read_table(io.BytesIO(data)).to_pandas()
    if fmt == "csv.gz":
        data = gzip.decompress(data)
    return pd.read_csv(io.BytesIO(data))
