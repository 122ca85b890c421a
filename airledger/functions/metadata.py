"""Ledger ``metadata``: a JSON object edited as a struct of its known keys.

Keys: ``msec`` (export time in ms), ``error``, ``message``, ``at`` (failure details),
``moved_on``, ``moved_from`` (layout moves) and the legacy ``Key``. Building goes through
``to_json(struct)``, so absent keys stay absent and numbers stay numbers. Merging is shallow
and the right side wins; a null object counts as {}.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

METADATA_SCHEMA = T.StructType([
    T.StructField("msec", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("at", T.StringType()),
    T.StructField("moved_on", T.StringType()),
    T.StructField("moved_from", T.StringType()),
    T.StructField("Key", T.StringType()),
])
KEYS = METADATA_SCHEMA.fieldNames()


def parse(metadata: Column) -> Column:
    """The metadata JSON text as a struct of the known keys; null text gives all-null fields."""
    return F.coalesce(F.from_json(metadata, METADATA_SCHEMA), _empty())


def _empty() -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in METADATA_SCHEMA.fields])


def field(metadata: Column, key: str) -> Column:
    """One metadata field as text (``metadata->>'key'``)."""
    return F.get_json_object(metadata, f"$.{key}")


def build(**values: Column) -> Column:
    """A new metadata object holding exactly ``values``."""
    parts = []
    for f in METADATA_SCHEMA.fields:
        v = values.get(f.name)
        parts.append((v if v is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return F.to_json(F.struct(*parts))


def merge(metadata: Column, **values: Column) -> Column:
    """Shallow merge of ``values`` into the metadata object; the new values win, all other members stay."""
    old = parse(metadata)
    parts = []
    for f in METADATA_SCHEMA.fields:
        v = values.get(f.name)
        parts.append((v.cast(f.dataType) if v is not None else old[f.name]).alias(f.name))
    known = F.to_json(F.struct(*parts))
    others = F.map_filter(F.from_json(metadata, "map<string,variant>"), lambda k, _: ~k.isin(KEYS))
    return F.when(F.size(others) > 0, F.concat(F.regexp_replace(known, r"\}$", F.when(known == "{}", "").otherwise(",")),
                                               F.substring(F.to_json(others), 2, 1 << 30))).otherwise(known)
