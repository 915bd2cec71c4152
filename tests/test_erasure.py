"""Requested cookies leave the logs and the profiles; everything else stays."""

from logtables.plans.erasure import cookie_erasure_job
from logtables.sources import keyed_tables as kt


def test_only_requested_cookies_are_erased(spark):
    database = kt.create_database(spark, "erase")
    # Made-up log lines: short ones, padded ones, and cookies that only look alike.
    logs = {
        "impression_lines": [" c1,x", "c1", "c1 ,x", "C1,x", ",c1"], "cookie_lines": [" c1 \tx", "c2\tc1", "", "\tc1"],
        "connection_lines": ["c2\tx"],
    }
    for name, lines in logs.items():
        spark.createDataFrame([(s,) for s in lines], "line string").write.saveAsTable(f"{database}.{name}")
    kt.create_table(spark, "profiles", ["info"], database)
    cells = [("c1", "info", "a", 1, "x"), ("c1", "info", "a", 2, "y"), ("c9", "info", "a", 1, "z")]
    kt.write_cells(spark.createDataFrame(cells, kt.CELL_SCHEMA), "profiles", database)
    requests = spark.createDataFrame([("c1",), ("c1",), ("",), ("c3",)], "row_key string")

    run = lambda: sorted(map(tuple, cookie_erasure_job(spark, requests, database).collect()))
    assert run() == [("c1", 2, 1, 0, 2), ("c3", 0, 0, 0, 0)]
    assert run() == [("c1", 0, 0, 0, 0), ("c3", 0, 0, 0, 0)]
    left = {name: sorted(r.line for r in spark.table(f"{database}.{name}").collect()) for name in logs}
    assert left == {
        "impression_lines": [",c1", "C1,x", "c1 ,x"], "cookie_lines": ["", "\tc1", "c2\tc1"], "connection_lines": ["c2\tx"],
    }
    assert [r.row_key for r in kt.read_cells(spark, "profiles", database).collect()] == ["c9"]
