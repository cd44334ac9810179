"""What visitors go on to buy, which orders were logged twice, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions.clock import iso_week_start
from searchcredit.functions.commerce import has_event, hit_revenue, piece_amount, piece_field, product_pieces
from searchcredit.functions.referrers import QUERY_PATTERN
from searchcredit.operators.hits import load_hits
from searchcredit.plans import pipeline
from searchcredit.plans.traffic import valid_distinct_hits
from searchcredit.schema import MONEY_TYPE
from searchcredit.session import frozen
from searchcredit.sources.tables import HitTables

ORDER_PARAM = "order"


def searcher_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors spend in each week after the one in which they first searched.

    Visitors form a cohort by the week and engine of their first search with a keyword.
    """
    t = HitTables(spark, tables_dir)
    touched = pipeline.with_own_touch(valid_distinct_hits(t), t.engine_registry).where("hit_time is not null")
    is_search = F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull()
    facts = touched.select(
        "ip",
        "hit_time",
        F.when(is_search, F.col("se_domain")).alias("se_domain"),
        F.when(has_event("event_list"), hit_revenue("product_list")).alias("revenue"),
    )
    facts = frozen(facts.where("se_domain is not null or revenue is not null"))
    first = F.min(F.struct("hit_time", "se_domain")).alias("first")
    visitors = facts.where("se_domain is not null").groupBy("ip").agg(first)
    cohorts = visitors.select("ip", "first.*", iso_week_start("first.hit_time").alias("cohort_week")).withColumnRenamed("hit_time", "since")
    sizes = cohorts.groupBy("cohort_week", "se_domain").agg(F.count(F.lit(1)).alias("searchers"))

    purchases = facts.where("revenue is not null").select("ip", "hit_time", "revenue")
    week = F.datediff(iso_week_start("hit_time"), "cohort_week") / 7
    # One row per visitor and week first: a gateway's purchases are added up in part by every task.
    weekly = (
        purchases.join(cohorts, "ip")
        .where("hit_time >= since")
        .groupBy("cohort_week", "se_domain", week.cast("int").alias("week_no"), "ip")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    none = sizes.select("cohort_week", "se_domain", F.lit(0).alias("week_no"), *(F.lit(0).cast("long").alias(c) for c in ("buyers", "purchases", "revenue")))
    spent = weekly.groupBy("cohort_week", "se_domain", "week_no").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    keys = ["cohort_week", "se_domain"]
    every = spent.unionByName(none).groupBy(*keys, "week_no").agg(*(F.sum(c).alias(c) for c in ("buyers", "purchases", "revenue")))
    return every.join(sizes, keys).select(
        *keys, "week_no", "searchers", "buyers", "purchases", F.col("revenue").cast(MONEY_TYPE).alias("revenue")
    )


def query_value(url: str, name: str) -> F.Column:
    """First non-empty value of a URL's query parameter ``name``, as written; null if there is none."""
    parts = F.split(F.regexp_extract(url, QUERY_PATTERN, 1), "&")
    named = F.filter(parts, lambda part: part.startswith(f"{name}=") & (F.length(part) > len(name) + 1))
    return F.substring(F.get(named, F.lit(0)), len(name) + 2, 2**31 - 1)


def repeated_order_audit(spark: SparkSession, tables_dir: str, order_param: str = ORDER_PARAM) -> DataFrame:
    """Orders logged as several differing purchase hits, and the revenue that reports count more than once.

    A reloaded confirmation page logs its order again, with another time; as
    the hits differ, removing repeated hits doesn't help. The order number is read from the page's URL.
    """
    t = HitTables(spark, tables_dir)
    purchases = pipeline.attributed_purchases(load_hits(t.hit_log, t.raw_files), t.engine_registry)
    orders = purchases.select("ip", query_value("page_url", order_param).alias("order_id"), "revenue").where("order_id is not null")
    counted = orders.groupBy("ip", "order_id").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("revenue").alias("counted"), F.max("revenue").alias("largest")
    )
    return counted.where("hits > 1").select(
        "ip",
        "order_id",
        "hits",
        F.col("counted").cast(MONEY_TYPE).alias("counted_revenue"),
        (F.col("counted") - F.col("largest")).cast(MONEY_TYPE).alias("excess_revenue"),
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same purchase, and how much more often than by chance (``lift``).

    Refunded products are no part of a basket, and a repeated product counts once.
    """
    t = HitTables(spark, tables_dir)
    hits = valid_distinct_hits(t).where(has_event("event_list"))
    bought = F.filter(
        product_pieces("product_list"), lambda p: (F.coalesce(piece_field(p, 1), F.lit("")) != "") & (piece_amount(p) >= 0)
    )
    products = F.array_sort(F.array_distinct(F.transform(bought, lambda p: piece_field(p, 1))))
    baskets = frozen(hits.select(products.alias("products")).where(F.size("products") > 0))
    whole = baskets.count()
    # Equal baskets are counted once each before their pairs are made.
    kinds = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("times"))
    singles = kinds.select(F.explode("products").alias("product"), "times").groupBy("product").agg(F.sum("times").alias("n"))
    later = lambda i: F.slice("products", i + 2, F.size("products"))
    pairs = F.flatten(
        F.transform("products", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    )
    together = kinds.select(F.explode(pairs).alias("pair"), "times").groupBy("pair.product_a", "pair.product_b").agg(F.sum("times").alias("purchases"))
    for side in ("a", "b"):
        together = together.join(singles.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"purchases_{side}")), f"product_{side}")
    lift = F.col("purchases").cast("double") * whole / (F.col("purchases_a").cast("double") * F.col("purchases_b"))
    return together.select("product_a", "product_b", "purchases", "purchases_a", "purchases_b", lift.alias("lift"))


def _week(seconds: str) -> str:
    return f"CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor({seconds} / 86400) AS INTEGER)) AS DATE)"


SEARCHER_COHORT_REVENUE_SQL = pipeline.attribution_sql() + (
    ", firsts AS (SELECT ip, min({'t': hit_time, 'd': se_domain}) AS f FROM touched "
    "WHERE hit_time IS NOT NULL AND se_domain IS NOT NULL AND se_keyword IS NOT NULL GROUP BY ip), "
    f"cohorts AS (SELECT ip, f.t AS since, f.d AS se_domain, {_week('f.t')} AS cohort_week FROM firsts), "
    f"spent AS (SELECT c.*, p.revenue, CAST(({_week('p.hit_time')} - c.cohort_week) / 7 AS INTEGER) AS week_no "
    "FROM cohorts c JOIN purchases p ON c.ip = p.ip AND p.hit_time >= c.since), "
    "weeks AS (SELECT cohort_week, se_domain, week_no FROM spent UNION SELECT cohort_week, se_domain, 0 FROM cohorts) "
    "SELECT w.*, (SELECT count(*) FROM cohorts c WHERE c.cohort_week = w.cohort_week AND c.se_domain = w.se_domain) AS searchers, "
    "count(DISTINCT s.ip) AS buyers, count(s.ip) AS purchases, CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(24,6)) AS revenue "
    "FROM weeks w LEFT JOIN spent s USING (cohort_week, se_domain, week_no) GROUP BY ALL"
)

REPEATED_ORDER_AUDIT_SQL = pipeline.attribution_sql() + (
    r", orders AS (SELECT ip, revenue, list_filter(string_split(regexp_extract(page_url, '^[^?#]*\?([^#]*)', 1), '&'), "
    "lambda x: starts_with(x, 'order=') AND length(x) > 6)[1][7:] AS order_id FROM purchases) "
    "SELECT ip, order_id, count(*) AS hits, CAST(sum(revenue) AS DECIMAL(24,6)) AS counted_revenue, "
    "CAST(sum(revenue) - max(revenue) AS DECIMAL(24,6)) AS excess_revenue FROM orders WHERE order_id IS NOT NULL "
    "GROUP BY ip, order_id HAVING count(*) > 1"
)

PRODUCTS_BOUGHT_TOGETHER_SQL = pipeline.attribution_sql() + (
    ", pieces AS (SELECT hit, string_split(piece, ';') AS f FROM (SELECT row_number() OVER () AS hit, "
    "unnest(string_split(product_list, ',')) AS piece FROM purchases)), "
    f"baskets AS (SELECT DISTINCT hit, f[2] AS product FROM pieces WHERE f[2] <> '' AND coalesce({pipeline.sql_number('f[4]', 'DECIMAL(24,6)')}, 0) >= 0), "
    "singles AS (SELECT product, count(*) AS n FROM baskets GROUP BY product) "
    "SELECT a.product AS product_a, b.product AS product_b, count(*) AS purchases, any_value(x.n) AS purchases_a, any_value(y.n) AS purchases_b, "
    "count(*)::DOUBLE * (SELECT count(DISTINCT hit) FROM baskets) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift "
    "FROM baskets a JOIN baskets b ON a.hit = b.hit AND a.product < b.product "
    "JOIN singles x ON x.product = a.product JOIN singles y ON y.product = b.product GROUP BY 1, 2"
)
