"""Customer profiles, recommendations and the sales forecast."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlens import schema as S
from eventlens.plans import customers, forecast
from eventlens.sources.tables import write_table
from tests.compare import assert_same, duck
from tests.helpers import fresh_dir
from tests.test_sessions import _log

CASES = [
    (customers.customer_profiles, customers.CUSTOMER_PROFILES_SQL),
    (customers.recommend_products, customers.RECOMMEND_PRODUCTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, tables):
    folder = os.path.join(data_dir, tables)
    assert_same(job(spark, folder), duck(folder), sql)


def test_ratings_of_equal_figures_and_of_customers_without_orders(spark):
    root = _log(spark, [("a", "purchase", "p", 0), ("b", "purchase", "p", 0), ("c", "purchase", "p", 9), ("d", "search", "p", 9)])
    found = {r.customer_id: (r.recency, r.frequency, r.value, r.favourite_category) for r in customers.customer_profiles(spark, root).collect()}
    assert found == {"C-a": (1, 1, 1, "Toys"), "C-b": (1, 1, 1, "Toys"), "C-c": (4, 1, 1, "Toys"), "C-d": (None,) * 4}


def test_recommends_what_like_buyers_bought(spark):
    root = _log(spark, [("a", "purchase", "p1", 0), ("a", "purchase", "p2", 0), ("b", "purchase", "p1", 0), ("c", "purchase", "p3", 0)])
    (row,) = customers.recommend_products(spark, root).collect()
    assert (row.customer_id, row["rank"], row.product_id, round(row.score, 6)) == ("C-b", 1, "p2", round(0.5**0.5, 6))


def test_recommendations_are_the_same_for_any_number_of_groups(spark, sf001, monkeypatch):
    monkeypatch.setattr(customers, "GROUP_WORK", 300)
    assert_same(customers.recommend_products(spark, sf001), duck(sf001), customers.RECOMMEND_PRODUCTS_SQL)


def test_empty_log(spark):
    root = fresh_dir()
    spark.createDataFrame([], S.EVENT_LOG).write.parquet(f"{root}/event_log.parquet")
    for job in (customers.customer_profiles, customers.recommend_products, forecast.forecast_sales):
        assert job(spark, root).count() == 0


def test_forecast_beats_repeating_the_last_week(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    found = forecast.forecast_sales(spark, folder).toPandas()
    assert len(found) == 168 * found.category.nunique() and found.actual.notna().all()
    con = duck(folder)
    con.register("found", found.assign(actual=found.actual.astype(float), hour=found.hour.dt.tz_localize("UTC")))
    ours, repeated, forecasted, real = con.execute("""
        WITH past AS (SELECT date_trunc('hour', event_time) + INTERVAL 7 DAY AS hour, category, CAST(sum(price * quantity) AS DOUBLE) AS r
                      FROM event_log WHERE event_type = 'purchase' GROUP BY 1, 2)
        SELECT sum((forecast - actual) ** 2), sum((coalesce(r, 0) - actual) ** 2), sum(forecast), sum(actual)
        FROM found LEFT JOIN past USING (hour, category)""").fetchone()
    assert ours < 0.7 * repeated and abs(forecasted / real - 1) < 0.2


def test_forecast_ignores_later_sales(spark, sf001):
    as_of, root = "2026-11-20T10:30:00Z", fresh_dir()
    log = spark.read.parquet(f"{sf001}/event_log.parquet").filter(F.col("event_time") < F.lit(as_of).cast("timestamp"))
    write_table(log, root, "event_log")
    cut, whole = ({(r.hour, r.category): (r.forecast, r.actual) for r in forecast.forecast_sales(spark, d, as_of, days=1).collect()}
                  for d in (root, sf001))
    assert {k: round(v[0], 6) for k, v in cut.items()} == {k: round(v[0], 6) for k, v in whole.items()}
    assert all(v[1] is None for v in cut.values()) and min(k[0] for k in cut) == dt.datetime(2026, 11, 20, 11)
    assert len(cut) == 23 * len({k[1] for k in cut})
