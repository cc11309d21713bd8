"""Results don't depend on the machine: its time zone, its session settings or the layout of stored tables."""

import datetime as dt
import os
import subprocess
import sys
import time
from decimal import Decimal
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import functions as F

from eventlens.operators.sequence import previous_row
from eventlens.plans import monitoring
from eventlens.schema import SALES_BY_COUNTRY
from eventlens.sources import tables as TB
from eventlens.sources.generate import generate_events_like_log
from tests.helpers import fresh_dir

NOON = dt.datetime(2026, 11, 9, 12, tzinfo=dt.timezone.utc)


def test_submitted_settings_win(tmp_path):
    job = tmp_path / "job.py"
    job.write_text("from eventlens.session import build_session\ns = build_session()\n"
                   "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))\n")
    repo = str(Path(__file__).parent.parent)
    done = subprocess.run(
        [os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit"), "--master", "local[2]", "--conf",
         "spark.sql.shuffle.partitions=640", "--conf", "spark.ui.enabled=false", str(job)],
        env=os.environ | {"PYTHONPATH": repo, "PYSPARK_PYTHON": sys.executable}, capture_output=True, text=True, timeout=120)
    assert "GOT local[2] 640" in done.stdout


def test_results_are_the_same_in_any_time_zone(spark, sf0001, monkeypatch):
    def results():
        time.tzset()
        alerts = monitoring.availability_alert(spark, sf0001).select(F.count("*"), F.sum(F.xxhash64("tick", "state") % 1000))
        span = generate_events_like_log(spark, sf0001).select(F.unix_micros(F.min("event_time")))
        return alerts.first(), span.first()

    try:
        before = results()
        monkeypatch.setenv("TZ", "America/New_York")
        assert results() == before
    finally:
        monkeypatch.undo()
        time.tzset()


def test_null_labels_carry_over_page_borders(spark):
    samples = spark.createDataFrame([("a", None, 0, 1, 9.0), ("a", None, 1, 2, 4.0)], "job string, host string, page int, ts int, v double")
    rows = previous_row(samples, ["ts"], ["v"], "page", ["job", "host"]).orderBy("ts").collect()
    assert [r.prev_v for r in rows] == [None, 9.0]


def test_upsert_refuses_a_table_of_plain_files(spark):
    root = fresh_dir()
    rows = [(NOON - dt.timedelta(days=d), NOON, "Italy", Decimal("7.20"), 2, Decimal("3.60"), NOON) for d in (0, 1)]
    spark.createDataFrame(rows, SALES_BY_COUNTRY).write.parquet(TB.table_path(root, "sales_by_country"))
    with pytest.raises(ValueError, match="plain Parquet"):
        TB.upsert(spark, spark.createDataFrame(rows[:1], SALES_BY_COUNTRY), root, "sales_by_country")
    assert TB.read_table(spark, root, "sales_by_country").count() == 2


def test_staged_rows_of_an_upsert_are_removed(spark):
    root, staged = fresh_dir(), Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    row = (NOON, NOON + dt.timedelta(minutes=1), "Italy", Decimal("7.20"), 2, Decimal("3.60"), NOON)
    for _ in range(2):
        TB.upsert(spark, spark.createDataFrame([row], SALES_BY_COUNTRY), root, "sales_by_country")
    assert TB.read_table(spark, root, "sales_by_country").count() == 1
    assert not list(staged.glob("replace-*")) and not list(staged.parent.glob("replace-*"))
