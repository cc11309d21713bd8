"""Jobs over visits and customers: the session table, abandoned carts, baskets and repeat purchases.

Event types, session ids, products and customers compare as exact text. A session with very many
events is reduced per product before its parts meet, so no task holds all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.money import revenue
from eventlens.schema import REVENUE
from eventlens.sources.tables import read_table


def build_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: its first and last event, length, products, orders and revenue.

    Of events at equal times the smaller event_id comes first. Pauses and midnight don't split a session.
    """
    event = F.struct("event_time", "event_id", "customer_id", "event_type")
    bought = F.col("event_type") == "purchase"
    per_product = read_table(spark, root, "event_log").groupBy("session_id", "product_id").agg(
        F.min(event).alias("first"), F.max(event).alias("last"), F.count("*").alias("events"),
        F.count(F.when(bought, 1)).alias("orders"),
        F.sum(F.when(bought, revenue(F.col("price"), F.col("quantity")))).alias("revenue"))
    per_session = per_product.groupBy("session_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        F.count("product_id").alias("products"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return per_session.select(
        "session_id", "first.customer_id", F.col("first.event_time").alias("started_at"),
        F.col("last.event_time").alias("ended_at"), F.col("first.event_type").alias("entry_type"),
        F.col("last.event_type").alias("exit_type"), "events", "products", "orders",
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that left goods in the cart, with the cart's products and value.

    A purchase at or after the first addition closes the cart. A removal takes out all additions of
    its product up to that time, whatever their quantity.
    """
    log = read_table(spark, root, "event_log")
    added, removed, bought = (F.col("event_type") == t for t in ("add_to_cart", "remove_from_cart", "purchase"))
    left = (log.groupBy("session_id").agg(
        F.min(F.when(added, F.col("event_time"))).alias("first_added"),
        F.max(F.when(bought, F.col("event_time"))).alias("last_bought"),
        F.max(F.when(added, F.struct("event_time", "event_id", "customer_id"))).alias("latest"),
        F.max("event_time").alias("last_event_time"))
        .filter(F.col("first_added").isNotNull())
        .filter(F.col("last_bought").isNull() | (F.col("last_bought") < F.col("first_added"))))
    key = ["session_id", "product_id"]
    removals = log.filter(removed).groupBy(*key).agg(F.max("event_time").alias("removed_at"))
    carts = (log.filter(added).join(removals, key, "left")
             .filter(F.col("removed_at").isNull() | (F.col("event_time") > F.col("removed_at")))
             .groupBy(*key).agg(F.sum(revenue(F.col("price"), F.col("quantity"))).alias("value"))
             .groupBy("session_id").agg(F.count("*").alias("products"), F.sum("value").cast(REVENUE).alias("cart_value")))
    return left.join(carts, "session_id").select(
        "session_id", "latest.customer_id", "products", "cart_value", "last_event_time")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in one session, in how many, and how much oftener than by chance (lift)."""
    items = (read_table(spark, root, "event_log").filter("event_type = 'purchase'")
             .select("session_id", F.col("product_id").alias("product")).distinct())
    other = items.withColumnRenamed("product", "product_b")
    pairs = (items.withColumnRenamed("product", "product_a").join(other, "session_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    sold = items.groupBy("product").agg(F.count("*").cast("double").alias("n"))
    total = items.select("session_id").distinct().agg(F.count("*").cast("double")).scalar()
    return (pairs.join(sold.toDF("product_a", "n_a"), "product_a").join(sold.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "baskets",
                    (F.col("baskets") * total / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def repeat_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers who bought again, per week of their first purchase and weeks since. Weeks start on Monday, UTC."""
    week = F.date_trunc("week", "event_time").cast("date")
    weeks = (read_table(spark, root, "event_log").filter("event_type = 'purchase'")
             .select("customer_id", week.alias("week")).distinct())
    # A customer has one row per week here, so these groups stay small.
    first = F.min("week").over(Window.partitionBy("customer_id"))
    buyers = (weeks.withColumn("cohort_week", first)
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"))
              .agg(F.count("*").alias("buyers")))
    # Every customer of a cohort buys in its week 0.
    size = F.max(F.when(F.col("week_number") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    return buyers.withColumn("cohort_customers", size).select(
        "cohort_week", "week_number", "cohort_customers", "buyers", (F.col("buyers") / F.col("cohort_customers")).alias("share"))


# Reference SQL (DuckDB, tables registered as views under their names), used by the tests to check the jobs above.
BUILD_SESSIONS_SQL = """
SELECT session_id, first(customer_id ORDER BY event_time, event_id) AS customer_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, first(event_type ORDER BY event_time, event_id) AS entry_type,
       last(event_type ORDER BY event_time, event_id) AS exit_type, count(*) AS events,
       count(DISTINCT product_id) AS products, count(*) FILTER (WHERE event_type = 'purchase') AS orders,
       CAST(coalesce(sum(price * quantity) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS revenue
FROM event_log GROUP BY session_id"""
ABANDONED_CARTS_SQL = """
WITH s AS (
  SELECT session_id, min(event_time) FILTER (WHERE event_type = 'add_to_cart') AS added,
         last(customer_id ORDER BY event_time, event_id) FILTER (WHERE event_type = 'add_to_cart') AS customer_id,
         max(event_time) AS last_event_time
  FROM event_log GROUP BY session_id),
cart AS (
  SELECT * FROM event_log e WHERE event_type = 'add_to_cart' AND NOT EXISTS (
    SELECT 1 FROM event_log r WHERE r.event_type = 'remove_from_cart' AND r.session_id = e.session_id
      AND r.product_id = e.product_id AND r.event_time >= e.event_time))
SELECT session_id, any_value(s.customer_id) AS customer_id, count(DISTINCT product_id) AS products,
       CAST(sum(price * quantity) AS DECIMAL(20,2)) AS cart_value, any_value(last_event_time) AS last_event_time
FROM s JOIN cart USING (session_id)
WHERE NOT EXISTS (SELECT 1 FROM event_log p WHERE p.event_type = 'purchase' AND p.session_id = s.session_id
                  AND p.event_time >= s.added)
GROUP BY session_id"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT session_id, product_id FROM event_log WHERE event_type = 'purchase'),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT session_id) FROM i) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.session_id = b.session_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id GROUP BY 1, 2"""
REPEAT_PURCHASE_COHORTS_SQL = """
WITH p AS (SELECT customer_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM event_log WHERE event_type = 'purchase'),
c AS (SELECT customer_id, min(week) AS cohort_week FROM p GROUP BY 1),
k AS (SELECT cohort_week, count(*) AS customers FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS week_number, any_value(customers) AS cohort_customers,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) / any_value(customers) AS share
FROM p JOIN c USING (customer_id) JOIN k USING (cohort_week) GROUP BY 1, 2"""
