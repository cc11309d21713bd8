"""Jobs for campaigns: customer profiles with ratings, and product recommendations.

Customers, products, categories and event types compare as exact text. A customer with very many
events is reduced per category, session and product before its parts meet.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.money import revenue
from eventlens.llm.rows import cut, spread
from eventlens.operators.quantiles import exact_quantiles
from eventlens.operators.rollups import purchases
from eventlens.schema import REVENUE
from eventlens.sources.tables import read_table

#: Per rating, what it rates as a whole number, and the width of the bins in which its ranks are looked up.
RATINGS = {
    "recency": ("unix_micros(last_order_at)", 60_000_000),
    "frequency": ("orders", 1_000),
    "value": ("CAST(revenue * 100 AS BIGINT)", 10_000),
}

#: Likenesses that are added up for one group of customers, about.
GROUP_WORK = 4_000_000


def _rating(figure: str, cuts: list[int]) -> Column:
    """1 to 5: one more for each cut that the figure exceeds; null without orders."""
    above = sum(((F.expr(figure) > c).cast("int") for c in cuts), F.lit(1))
    return F.when(F.col("orders") > 0, above).cast("int")


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: activity, spending, favourite category and ratings from 1 to 5.

    A rating is 1 plus the whole fifths of all buyers with a strictly lower figure, so equal figures
    rate alike. A customer without orders has no favourite and no ratings.
    """
    log = read_table(spark, root, "event_log")
    bought = F.col("event_type") == "purchase"
    per_category = log.groupBy("customer_id", "category").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"), F.count_if(bought).alias("orders"),
        F.sum(F.when(bought, revenue(F.col("price"), F.col("quantity")))).alias("revenue"),
        F.max(F.when(bought, F.col("event_time"))).alias("last_order_at"))
    favourite = F.min(F.when(F.col("orders") > 0, F.struct(-F.col("revenue"), "category")))
    customers = per_category.groupBy("customer_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"), F.max("last_order_at").alias("last_order_at"),
        favourite["category"].alias("favourite_category"))
    sessions = log.select("customer_id", "session_id").distinct().groupBy("customer_id").agg(F.count("*").alias("sessions"))

    # At least k fifths of the buyers are below a figure exactly if it exceeds the one at rank ceil(k/5 of them).
    fifths = {f"cut{k}": Decimal(k) / 5 for k in range(1, 5)}
    figures = purchases(log).groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum(revenue(F.col("price"), F.col("quantity"))).alias("revenue"),
        F.max("event_time").alias("last_order_at"))
    named = F.explode(F.array(*(F.struct(F.lit(name).alias("rating"), F.expr(figure).alias("figure"), F.lit(width).cast("long").alias("width"))
                                for name, (figure, width) in RATINGS.items())))
    ranked = exact_quantiles(figures.select(named.alias("f")).select("f.*"), ["rating"], "figure", fifths, F.col("width"))
    cuts = {r.rating: [r[c] for c in fifths] for r in ranked.collect()}
    return customers.join(sessions, "customer_id").select(
        "customer_id", "first_seen", "last_seen", "sessions", "orders", "revenue", "last_order_at", "favourite_category",
        *(_rating(figure, cuts.get(name, [])).alias(name) for name, (figure, _) in RATINGS.items()))


def recommend_products(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Up to `top` products per customer that buyers of the same goods also bought, best first.

    Two products are alike by the customers who bought both, over the root of the product of their
    buyers' numbers. A product scores the sum of its likeness to all that the customer bought; what they
    bought is never recommended. Scores are compared to nine decimals, ties go to the smaller product_id.
    """
    owned = purchases(read_table(spark, root, "event_log")).select("customer_id", "product_id").distinct()
    other = owned.withColumnRenamed("product_id", "other_id")
    buyers = owned.groupBy("product_id").agg(F.count("*").cast("double").alias("buyers"))
    both = (owned.join(other, "customer_id").filter("product_id < other_id")
            .groupBy("product_id", "other_id").agg(F.count("*").alias("both"))
            .join(buyers, "product_id").join(buyers.toDF("other_id", "other_buyers"), "other_id")
            .select("product_id", "other_id", (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("likeness")))
    alike = cut(both.union(both.select("other_id", "product_id", "likeness")))
    listed = alike.groupBy("product_id").agg(F.count("*").alias("listed"))
    work = owned.join(listed, "product_id").agg(F.coalesce(F.sum("listed"), F.lit(0))).first()[0]
    group = F.pmod(F.xxhash64("customer_id"), F.lit(1 + work // GROUP_WORK)).alias("group")
    grouped = owned.filter("product_id IS NOT NULL").select(group, "customer_id", "product_id")
    # A likeness is sent once to each group of customers with the product, not once to each customer.
    sent = grouped.select("group", "product_id").distinct().join(alike, "product_id").select(
        "group", "product_id", "other_id", "likeness").toDF("part", "owned_id", "other_id", "likeness")
    return grouped.groupBy("group").cogroup(sent.groupBy("part")).applyInArrow(
        partial(_best, top=top), "customer_id string, rank int, product_id string, score double")


def _best(owned: pa.Table, alike: pa.Table, top: int) -> pa.Table:
    """The `top` products of each customer of a group, from what they own and what is alike to that."""
    names = pc.unique(pa.chunked_array([*owned["product_id"].chunks, *alike["other_id"].chunks], pa.string()))
    names = names.take(pc.sort_indices(names))  # codes order like the names
    code = lambda column: pc.index_in(column, names).to_numpy().astype(np.int64)
    customers = owned["customer_id"].combine_chunks().dictionary_encode("encode")
    who, what = customers.indices.to_numpy(), code(owned["product_id"])
    order = np.argsort(who, kind="stable")
    who, what = who[order], what[order]
    source, other, likeness = code(alike["owned_id"]), code(alike["other_id"]), alike["likeness"].to_numpy()
    order = np.lexsort((other, source))
    other, likeness = other[order], likeness[order]
    lengths = np.bincount(source, minlength=len(names))
    starts = np.cumsum(lengths) - lengths
    rows = []
    ends = np.flatnonzero(np.diff(who, append=-1)) + 1
    for start, end in zip(np.r_[0, ends[:-1]], ends):
        own = what[start:end]
        at = spread(own, starts, lengths, np.arange(len(other)))
        found, place = np.unique(other[at], return_inverse=True)
        score = np.bincount(place, likeness[at], len(found))
        named = customers.dictionary[who[start]].is_valid  # sales without a customer aren't one customer's
        new = ~np.isin(found, own if named else own[:0])
        found, score = found[new], score[new]
        best = np.lexsort((found, -np.round(score, 9)))[:top]
        rows.append((np.full(len(best), who[start]), np.arange(1, len(best) + 1), found[best], score[best]))
    who, rank, found, score = (np.concatenate(x) for x in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 4
    return pa.table([customers.dictionary.take(pa.array(who)), pa.array(rank.astype(np.int32)), names.take(pa.array(found)),
                     pa.array(score.astype(float))], ["customer_id", "rank", "product_id", "score"])


# Reference SQL (DuckDB, tables registered as views under their names), used by the tests to check the jobs above.
CUSTOMER_PROFILES_SQL = """
WITH c AS (
  SELECT customer_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT session_id) AS sessions,
         count(*) FILTER (WHERE event_type = 'purchase') AS orders,
         CAST(coalesce(sum(price * quantity) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS revenue,
         max(event_time) FILTER (WHERE event_type = 'purchase') AS last_order_at
  FROM event_log GROUP BY customer_id),
f AS (
  SELECT customer_id, first(category ORDER BY revenue DESC, category) AS favourite_category
  FROM (SELECT customer_id, category, sum(price * quantity) AS revenue FROM event_log WHERE event_type = 'purchase' GROUP BY 1, 2)
  GROUP BY 1),
r AS (
  SELECT customer_id, count(*) OVER () AS n, rank() OVER (ORDER BY last_order_at) - 1 AS older,
         rank() OVER (ORDER BY orders) - 1 AS fewer, rank() OVER (ORDER BY revenue) - 1 AS lower
  FROM c WHERE orders > 0)
SELECT c.*, favourite_category, CAST(1 + 5 * older // n AS INT) AS recency, CAST(1 + 5 * fewer // n AS INT) AS frequency,
       CAST(1 + 5 * lower // n AS INT) AS value
FROM c LEFT JOIN f USING (customer_id) LEFT JOIN r USING (customer_id)"""
RECOMMEND_PRODUCTS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, product_id FROM event_log WHERE event_type = 'purchase'),
n AS (SELECT product_id, count(*) AS n FROM o GROUP BY 1),
s AS (
  SELECT a.product_id AS p, b.product_id AS q, count(*) / sqrt(any_value(na.n) * any_value(nb.n)) AS likeness
  FROM o a JOIN o b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id GROUP BY 1, 2),
t AS (
  SELECT customer_id, q AS product_id, sum(likeness) AS score FROM o JOIN s ON o.product_id = s.p
  WHERE NOT EXISTS (SELECT 1 FROM o own WHERE own.customer_id = o.customer_id AND own.product_id = s.q) GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS INT) AS rank,
       product_id, score
FROM t QUALIFY rank <= 10"""
