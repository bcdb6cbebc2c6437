"""The upload ingest writes one table per accepted CSV and a report row per file."""

from civicgrid.plans import landing
from civicgrid.session import work_dir


def _land(spark, root, objects):
    rows = [(p, len(c), bytearray(c.encode())) for p, c in objects.items()]
    table = spark.createDataFrame(rows, "path string, length long, content binary")
    table.selectExpr("*", "timestamp'2024-01-01' modificationTime").write.mode("overwrite").parquet(f"{root}/landing_objects.parquet")


def _table(spark, out, name):
    return spark.read.parquet(f"{out}/tables/table-name={name}")


def test_ingest_writes_each_accepted_csv(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    rows = landing.upload_ingest(spark, odd, out).collect()
    expected = {r.path: (r.ok, r.rows_loaded) for r in landing.ingest_report(spark, odd).collect()}
    assert {r.path: (r.ok, r.rows_loaded) for r in rows} == expected

    headers = landing.clean_headers(spark, odd).collect()
    loaded = sorted((r for r in rows if r.ok and r.path.lower().endswith(".csv")), key=lambda r: r.path)
    assert loaded, "the tables hold accepted CSV uploads"
    for name, r in {r.table_name: r for r in loaded}.items():  # the last path of a name stays
        written = _table(spark, out, name)
        names = {h.position: h.column_name for h in headers if h.path == r.path}
        assert written.columns == [names[i] for i in sorted(names)]
        assert written.count() == r.rows_loaded


def test_second_run_replaces_tables_and_repeats_no_page(spark, tmp_path):
    """Uploads made up for the test: shared headers, a shared table name, a column named like the table folders."""
    root, out = work_dir(spark, "landing"), str(tmp_path / "ingest")
    page = '{"layout": {"textAnchor": {"textSegments": [{"endIndex": "2"}]}}}'
    objects = {
        "uploads/1/roads.csv": "Table-Name,km\nold,9\n",
        "uploads/2/Roads.csv": "Table-Name,km\nnh 4,7\nnh 8,2.5\n",
        "uploads/true.csv": "Table-Name,km\r\n\r\nx,1\r\n",
        "uploads/wards.csv": '"Ward, name",Ward name\n"a, b",3\nshort\n',
        "uploads/empty.csv": "a,b\n",
        "uploads/notes.pdf": "%PDF",
        "uploads/torn.pdf": "%PDF",
        "extracted/notes.pdf.json": '{"text": "abcd", "pages": [%s]}' % page,
        "extracted/torn.pdf.json": '{"text": ',
    }
    _land(spark, root, objects)
    report = {r.path: (r.ok, r.rows_loaded) for r in landing.upload_ingest(spark, root, out).collect()}
    assert report["uploads/wards.csv"] == (True, 2) and report["uploads/empty.csv"] == (False, 0)
    assert report["uploads/notes.pdf"] == (True, 1) and report["uploads/torn.pdf"] == (True, 0)
    assert sorted(map(tuple, _table(spark, out, "roads").collect())) == [("nh 4", 7.0), ("nh 8", 2.5)]
    assert _table(spark, out, "roads").columns == ["table_name", "km"]
    assert [tuple(r) for r in _table(spark, out, "true").collect()] == [("x", 1.0)]
    assert sorted(map(tuple, _table(spark, out, "wards").collect())) == [("a, b", 3), ("short", None)]

    _land(spark, root, {
        "uploads/3/roads.csv": "km\n5\n",
        "extracted/notes.pdf.json": objects["extracted/notes.pdf.json"],
        "extracted/more.pdf.json": '{"text": " new ", "pages": []}',
    })
    landing.upload_ingest(spark, root, out)
    assert [tuple(r) for r in _table(spark, out, "roads").collect()] == [(5,)]
    assert _table(spark, out, "wards").count() == 2, "tables without a new upload stay"
    pages = spark.read.parquet(f"{out}/document_pages").select("file_name", "page_number", "text_content")
    assert sorted(map(tuple, pages.collect())) == [("more.pdf", 1, "new"), ("notes.pdf", 1, "ab")]
