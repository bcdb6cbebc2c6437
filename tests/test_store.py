"""The district risk store: merges from several jobs, on a path with a scheme."""

import datetime as dt

from civicgrid.operators.store import read_store, upsert, write_snapshot
from civicgrid.session import work_dir


def test_jobs_share_a_store_without_losing_records(spark):
    roads = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y")], "district string, risk double, top_factor string")
    outbreak = spark.createDataFrame([("b", 9.0), ("c", 3.0)], "district string, risk double")
    for first, second, winner in ((roads, outbreak, 9.0), (outbreak, roads, 2.0)):
        store = work_dir(spark, "store")
        store = store if "://" in store else f"file://{store}"
        assert read_store(spark, store) is None
        for day, new in enumerate((first, second), 1):
            when = dt.datetime(2024, 1, day)
            write_snapshot(upsert(read_store(spark, store), new, "district", when), store, when)
        got = {r.district: r for r in read_store(spark, store).collect()}
        assert {d: r.risk for d, r in got.items()} == {"a": 1.0, "b": winner, "c": 3.0}
        assert got["a"].top_factor == "x" and got["c"].top_factor is None


def test_jobs_that_run_at_once_both_keep_their_records(spark):
    store = work_dir(spark, "store")
    first = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "district string, risk double")
    write_snapshot(upsert(None, first, "district", dt.datetime(2024, 1, 1)), store, dt.datetime(2024, 1, 1))
    # Both jobs read the store before either has written.
    when = dt.datetime(2024, 1, 2)
    for merged in [
        upsert(read_store(spark, store), spark.createDataFrame([(key, risk)], "district string, risk double"), "district", when)
        for key, risk in (("a", 10.0), ("b", 20.0))
    ]:
        write_snapshot(merged, store, when)
    assert {r.district: r.risk for r in read_store(spark, store).collect()} == {"a": 10.0, "b": 20.0, "c": 3.0}
