"""Rearrange texts for fill-in-the-middle training: a model sees what stands before and after a gap, then the gap.

Each text is cut twice, between whole units such as lines. The cuts are found in a skip list of the
text's units. A node of an upper lane stands for several nodes of the lane below it and carries how
many units and how many code points they hold. A search goes along the top lane, and down wherever
the next node would pass the wanted unit, so it adds up both widths exactly in a few steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Lines with their line break, the default units.
LINES = r"[^\n]*\n|[^\n]+"
#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Nodes of a lane that one node of the lane above stands for.
SPAN = 4
_ROWS = 256
_FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """The units of one text by their number, with their widths in code points."""

    def __init__(self, widths: list[int]):
        lane = [(1, w) for w in widths]
        self.units, self.lanes = len(widths), [lane]
        while len(lane) > SPAN:
            groups = (lane[i : i + SPAN] for i in range(0, len(lane), SPAN))
            lane = [(sum(u for u, _ in g), sum(w for _, w in g)) for g in groups]
            self.lanes.append(lane)

    def offset(self, rank: int) -> int:
        """The code points before the unit of this rank; all of them for the rank after the last unit."""
        units = points = at = 0
        for lane in reversed(self.lanes):
            while at < len(lane) and units + lane[at][0] <= rank:
                units, points, at = units + lane[at][0], points + lane[at][1], at + 1
            at *= SPAN
        return points


def _runs_into(one: str, other: str) -> bool:
    """Whether ``other`` lies within ``one`` or begins with what ``one`` ends with, so that a text could blur where they begin."""
    return (one != other and other in one) or any(other.startswith(one[i:]) for i in range(1, len(one)))


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    units: str = LINES,
    markers: tuple[str, str, str] = MARKERS,
    percent: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
) -> DataFrame:
    """``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for each row of ``docs``.

    ``percent`` of the texts are rearranged, the others keep the form ``plain``. Of the rearranged ones
    ``suffix_first`` percent have the form ``spm`` (suffix, prefix, middle), the rest ``psm``. ``units`` is a
    pattern whose matches cover a text. Draws depend on the seed and the id alone, so reruns and repeated
    ids agree; a null id draws like an empty one. Null texts count as empty. Empty texts and those that
    hold a marker stay plain, as nothing could tell their parts apart again.
    """
    if any(_runs_into(a, b) for a in markers for b in markers) or len(set(markers)) < 3 or "" in markers:
        raise ValueError("markers must differ, and none may begin as one ends")
    before, after, middle = markers
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *T._parse_datatype_string(_FIELDS).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = re.compile(units)

        def arrange(text: str, digest: str) -> tuple:
            listed = SkipList([len(u) for u in unit.findall(text)])
            cut, other, share, kind = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
            if not text or any(m in text for m in markers) or share % 100 >= percent:
                return listed.units, "plain", None, None, text
            first, second = (listed.offset(r) for r in sorted((cut % (listed.units + 1), other % (listed.units + 1))))
            prefix, gap, suffix = text[:first], text[first:second], text[second:]
            if kind % 100 < suffix_first:
                return listed.units, "spm", first, second - first, "".join((after, suffix, before, prefix, middle, gap))
            return listed.units, "psm", first, second - first, "".join((before, prefix, after, suffix, middle, gap))

        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                rows = zip(*map(arrange, part.column(0).to_pylist(), part.column(1).to_pylist()), strict=True)
                columns = [part.column(2), *rows]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), drawn.alias("drawn"), F.col(id_col).alias("doc_id"))
    return texts.mapInArrow(run, schema)


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    order = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return F.when(form == "psm", order(1, 3, 2)).when(form == "spm", order(2, 3, 1)).otherwise(output)


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """All documents rearranged by lines, with digests of the outputs and of the texts rebuilt from them."""
    made = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
