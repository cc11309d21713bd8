"""The command line lists and runs jobs by name."""

import os

from eventlens.__main__ import main
from tests.helpers import fresh_dir


def test_run_writes_a_job_result(spark, sf0001):
    out = os.path.join(fresh_dir(), "summary")
    assert main(["run", "sales_summary", "--root", sf0001, "--param", "minutes=1440", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].window_minutes == 1440


def test_ingest_command_runs_the_pipeline(spark):
    from tests.helpers import message, write_batches
    from eventlens.sources import tables as TB

    src, root = fresh_dir(), fresh_dir()
    write_batches(spark, src, [[message("c1", "purchase", "2026-01-01T00:00:10Z"),
                                message("c2", "login", "2026-01-01T00:00:20Z")]])
    assert main(["ingest", "--records", src, "--root", root, "--checkpoints", os.path.join(root, "ck"),
                 "--available-now"]) == 0
    assert TB.read_table(spark, root, "event_log").count() == 2
    assert TB.read_table(spark, root, "sales_by_category").count() == 1
