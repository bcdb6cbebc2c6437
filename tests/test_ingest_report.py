"""The ingest report on uploads made up for the test."""

from civicgrid.plans.landing import ingest_report
from civicgrid.session import work_dir


def test_documents_with_and_without_extracted_text(spark):
    page = '{"layout": {"textAnchor": {"textSegments": [{"endIndex": "2"}]}}}'
    objects = {
        "uploads/a.pdf": "%PDF", "uploads/b.PDF": "%PDF", "uploads/c.pdf": "%PDF", "uploads/t.csv": "x,y\n1,2\n", "uploads/n.txt": "",
        "extracted/a.pdf.json": '{"text": "abcd", "pages": [%s, %s]}' % (page, page), "extracted/c.pdf.json": '{"text": "", "pages": []}',
    }
    root = work_dir(spark, "landing")
    rows = [(p, len(c), bytearray(c.encode())) for p, c in objects.items()]
    table = spark.createDataFrame(rows, "path string, length long, content binary").selectExpr("*", "timestamp'2024-01-01' modificationTime")
    table.write.parquet(f"{root}/landing_objects.parquet")
    got = {r.path: (r.ok, r.rows_loaded) for r in ingest_report(spark, root).collect()}
    assert got == {
        "uploads/a.pdf": (True, 2), "uploads/b.PDF": (False, 0), "uploads/c.pdf": (True, 1), "uploads/t.csv": (True, 1), "uploads/n.txt": (False, 0),
    }
