"""Published Parquet files keep their column types, and untyped ones of earlier days can be read with them. Rows are made up."""

import pyarrow as pa
import pyarrow.parquet as pq

from airledger.sinks.location_files import FILE_SCHEMA
from airledger.sources.location_files import read_location_files, stored_columns

ROW = {"location_id": 1, "sensors_id": 2, "location": "a", "datetime": "t", "lat": 1.0, "lon": 2.0, "parameter": "o3", "units": "ppm", "value": 3.0}


def test_untyped_columns_read_as_nulls_of_the_fixed_type(spark, scratch):
    bare = ROW | {"lat": None, "units": None, "value": None}
    pq.write_table(pa.Table.from_pylist([ROW], FILE_SCHEMA), f"{scratch}/new.parquet")
    pq.write_table(pa.Table.from_pylist([bare, bare]), f"{scratch}/old.parquet")  # types guessed from the values
    files = spark.createDataFrame([(7, f"{scratch}/{n}.parquet") for n in ("old", "new")], "site long, path string")
    rows = [r.asDict() for r in read_location_files(files).collect()]
    assert sorted(rows, key=repr) == sorted([ROW, bare, bare], key=repr)
    stored = {(r.path[-11:-8], r.column_name): (r.site, r.position, r.column_type, r.records) for r in stored_columns(files).collect()}
    assert len(stored) == 18
    assert stored["new", "units"] == (7, 8, "string", 1) and stored["old", "units"] == (7, 8, "void", 2)
