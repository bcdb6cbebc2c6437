"""Row positions across a table written as several Parquet files."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from civicgrid.sources.tables import with_table_row_index


def test_row_index_counts_across_files(spark):
    folder = tempfile.mkdtemp(prefix="rows-")
    parts = [["a", "b", "c"], ["d"], ["e", "e", "f", "g"]]
    for i, names in enumerate(parts):
        pq.write_table(pa.table({"name": names}), os.path.join(folder, f"part-{i}.parquet"))
    df = with_table_row_index(spark.read.parquet(folder))
    got = sorted((r["row_index"], r["name"]) for r in df.collect())
    want = list(enumerate(n for names in parts for n in names))
    assert got == want


def test_row_index_of_one_file_is_file_order(spark, sf001):
    df = with_table_row_index(spark.read.parquet(f"{sf001}/public_safety_reports.parquet"))
    got = [r["station_id"] for r in df.orderBy("row_index").collect()]
    want = pq.read_table(f"{sf001}/public_safety_reports.parquet", columns=["station_id"]).column(0).to_pylist()
    assert got == want
