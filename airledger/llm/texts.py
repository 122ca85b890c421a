"""What the text operators share: words, per-text Python, and intermediate tables.

The operators take any DataFrame with an id and a text column, select only these, and return
``doc_id`` with columns of their own, so extra or clashing input columns do no harm.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.session import new_run_dir

#: A word is a run of letters, digits and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: White space as Unicode's White_Space property has it, for use inside brackets; Python's \\s has four more.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_ROWS = 256
_BUCKETS = 1 << 20
_SPACED = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)


def words(text: str) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_SPACED).split()


def map_texts(
    docs: DataFrame,
    fields: str,
    make: Callable[[], Callable[[str], tuple]],
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the columns to ``keep``, and the ``fields`` that a function returns for its text.

    ``make`` runs once in each task and returns that function, so it can build lookup tables
    there. A null text counts as empty. Texts pass through Python a few hundred at a time.
    """
    own = T._parse_datatype_string(fields)
    kept = [docs.schema[c] for c in keep]
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *kept, *own.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                made = zip(*(of(text or "") for text in part.column(0).to_pylist()), strict=True)
                columns = [*part.columns[1:], *made]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.select(text_col, F.col(id_col).alias("doc_id"), *keep).mapInArrow(run, schema)


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in the column ``doc_id`` of ``ids``; a null id matches a null.

    Texts are long, so few of them should be shuffled. First the numbers of the hash buckets that hold an
    id are broadcast, ``_BUCKETS`` small rows at most, which leaves out most other texts on the spot.
    """
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(_BUCKETS)).cast("int")
    listed = ids.select(F.col("doc_id").alias("listed_id"))
    held = F.broadcast(listed.select(bucket("listed_id").alias("bucket")).distinct())
    thinned = docs.join(held, bucket(docs[id_col]) == held.bucket, "left_semi")
    return thinned.join(listed, thinned[id_col].eqNullSafe(listed.listed_id), "left_semi")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder of ``spark.checkpoint.dir`` and read it back.

    Later steps then reread it instead of computing it again, also after an executor is lost,
    and Spark plans their joins by its true size.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
