"""Revenue analyses built on attributed purchases.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from searchcredit.functions.clock import iso_week_start
from searchcredit.functions.commerce import has_event, piece_amount, piece_field, product_pieces, signed_revenue
from searchcredit.operators.hits import load_hits
from searchcredit.operators.ranking import number_rows
from searchcredit.operators.report import drop_unattributed, rank_order
from searchcredit.plans import pipeline
from searchcredit.plans.keyword_reports import keyword_revenue_by_day
from searchcredit.plans.pipeline import with_own_touch
from searchcredit.plans.traffic import _searches, valid_distinct_hits
from searchcredit.schema import MONEY_TYPE
from searchcredit.sources.tables import HitTables

# Rank accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000
# Buckets a large group is split into before its top-n is merged.
TOP_N_SPLIT = 64


def _attributed(spark: SparkSession, tables_dir: str, with_keyword_time: bool = False) -> DataFrame:
    t = HitTables(spark, tables_dir)
    purchases = pipeline.attributed_hits(
        load_hits(t.hit_log, t.raw_files), t.engine_registry, with_keyword_time=with_keyword_time
    )
    return drop_unattributed(purchases)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, without one task per whole group.

    Each group is first cut into hash buckets of its rows; a bucket keeps its
    own top ``n``; the final top ``n`` is taken over at most ``n`` rows per
    bucket. ``order`` must be a total order within a group for stable output.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(TOP_N_SPLIT))
    salted = df.withColumn("_bucket", salt)
    first_pass = Window.partitionBy(*group, "_bucket").orderBy(*order)
    shortlist = salted.withColumn("_r", F.row_number().over(first_pass)).where(F.col("_r") <= n)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = shortlist.drop("_r", "_bucket").withColumn("rank", F.row_number().over(final))
    return ranked.where(F.col("rank") <= n)


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase revenue, pieces and purchases per product category and name, attributed or not."""
    t = HitTables(spark, tables_dir)
    hits = valid_distinct_hits(t)
    purchases = hits.where(F.array_contains(F.split("event_list", ","), "1"))
    listed = purchases.where(F.col("product_list") != "").select(
        F.transform(
            product_pieces("product_list"),
            lambda p: F.struct(
                piece_field(p, 0).alias("category"),
                piece_field(p, 1).alias("product"),
                piece_amount(p).alias("amount"),
            ),
        ).alias("_pieces")
    )
    pieces = listed.select(
        F.explode("_pieces").alias("p"),
    ).select(
        F.col("p.category").alias("category"),
        F.col("p.product").alias("product"),
        F.col("p.amount").alias("revenue"),
        F.lit(1).alias("pieces"),
        F.lit(0).alias("purchases"),
    )
    pairs = listed.select(
        F.explode(
            F.array_distinct(F.transform("_pieces", lambda p: F.struct(p["category"].alias("c"), p["product"].alias("n"))))
        ).alias("q")
    ).select(
        F.col("q.c").alias("category"),
        F.col("q.n").alias("product"),
        F.lit(0).cast(MONEY_TYPE).alias("revenue"),
        F.lit(0).alias("pieces"),
        F.lit(1).alias("purchases"),
    )
    return pieces.unionByName(pairs).groupBy("category", "product").agg(
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("pieces").cast("long").alias("pieces"),
        F.sum("purchases").cast("long").alias("purchases"),
    )


def refund_rate_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales, refunds, net and refund rate per attributed keyword."""
    purchases = _attributed(spark, tables_dir)
    grouped = purchases.groupBy(
        F.col("touch_domain").alias("se_domain"), F.col("touch_keyword").alias("se_keyword")
    ).agg(
        F.sum(signed_revenue("product_list", 1)).cast(MONEY_TYPE).alias("gross"),
        F.sum(signed_revenue("product_list", -1)).cast(MONEY_TYPE).alias("refunds"),
    )
    return grouped.select(
        "se_domain",
        "se_keyword",
        "gross",
        "refunds",
        (F.col("gross") - F.col("refunds")).cast(MONEY_TYPE).alias("net"),
        F.when(F.col("gross") != 0, (F.col("refunds") / F.col("gross")).cast("double")).alias("refund_rate"),
    )


def geo_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed revenue by country and region, with country subtotals and a grand total."""
    purchases = _attributed(spark, tables_dir)
    return purchases.rollup(F.col("geo_country").alias("country"), F.col("geo_region").alias("region")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
    )


def engine_weekly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each engine's share of attributed revenue per ISO week (Monday, UTC)."""
    purchases = _attributed(spark, tables_dir).where(F.col("hit_time").isNotNull())
    weekly = purchases.groupBy(iso_week_start("hit_time").alias("week"), F.col("touch_domain").alias("se_domain")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
    )
    week_total = F.sum("revenue").over(Window.partitionBy("week"))
    return weekly.withColumn(
        "share", F.when(week_total != 0, (F.col("revenue") / week_total).cast("double"))
    )


def keyword_rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue rank of each keyword and its move since the previous day it ranked."""
    daily = keyword_revenue_by_day(spark, tables_dir).where(F.col("day").isNotNull())
    # Numbered across all days at once, so that no task holds a whole day's keywords.
    numbered = number_rows(daily, [F.col("day").asc(), *rank_order()])
    first = numbered.groupBy("day").agg(F.min("position").alias("first"))
    ranked = numbered.join(first, "day").withColumn("rank", (F.col("position") - F.col("first") + 1).cast("int"))
    history = Window.partitionBy("se_domain", "se_keyword").orderBy("day")
    moved = ranked.withColumn("prev_rank", F.lag("rank").over(history)).withColumn(
        "prev_day", F.lag("day").over(history)
    )
    return moved.select(
        "day", "se_domain", "se_keyword", "revenue", "rank", "prev_day", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("move"),
    )


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of attributed purchase revenue per engine."""
    purchases = _attributed(spark, tables_dir)
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9], PERCENTILE_ACCURACY)
    grouped = purchases.groupBy(F.col("touch_domain").alias("se_domain")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return grouped.select("se_domain", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def search_to_purchase_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per engine: seconds from the credited keyword's search to the attributed purchase."""
    purchases = _attributed(spark, tables_dir, with_keyword_time=True)
    timed = purchases.where(F.col("hit_time").isNotNull() & F.col("touch_keyword_time").isNotNull())
    latency = F.col("hit_time") - F.col("touch_keyword_time")
    return timed.groupBy(F.col("touch_domain").alias("se_domain")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.avg(latency).alias("mean_seconds"),
        F.max(latency).alias("max_seconds"),
        F.count_if(latency == 0).alias("same_second"),
    )


def keyword_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: search hits, searching visitors, attributed purchases and revenue."""
    t = HitTables(spark, tables_dir)
    searches = _searches(t).groupBy("se_domain", "se_keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("ip").alias("searchers"),
    )
    sales = _attributed(spark, tables_dir).groupBy(
        F.col("touch_domain").alias("se_domain"), F.col("touch_keyword").alias("se_keyword")
    ).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
    )
    zero = F.lit(0).cast("long")
    both = searches.join(sales, ["se_domain", "se_keyword"], "full_outer")
    return both.select(
        "se_domain",
        "se_keyword",
        F.coalesce("searches", zero).alias("searches"),
        F.coalesce("searchers", zero).alias("searchers"),
        F.coalesce("purchases", zero).alias("purchases"),
        F.coalesce("revenue", F.lit(0).cast(MONEY_TYPE)).alias("revenue"),
    )


@F.pandas_udf(StringType())
def folded_keyword(keywords: pd.Series) -> pd.Series:
    """NFKC form, case-folded, white-space runs made one space, edges trimmed."""
    return keywords.map(
        lambda k: None if k is None else " ".join(unicodedata.normalize("NFKC", k).casefold().split())
    )


def keyword_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword totals grouped by normalized text, showing revenue split over spelling variants.

    Normalization runs as a vectorized helper over the per-keyword totals
    only (one row per distinct keyword, not per hit).
    """
    t = HitTables(spark, tables_dir)
    totals = pipeline.keyword_totals(load_hits(t.hit_log, t.raw_files), t.engine_registry)
    normed = totals.withColumn("norm_keyword", folded_keyword("se_keyword"))
    return normed.groupBy("se_domain", "norm_keyword").agg(
        F.count_distinct("se_keyword").alias("variants"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
    )


def top_products_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each attributed keyword, the five products earning it the most revenue."""
    purchases = _attributed(spark, tables_dir).where(F.col("product_list") != "")
    pieces = purchases.select(
        F.col("touch_domain").alias("se_domain"),
        F.col("touch_keyword").alias("se_keyword"),
        F.explode(product_pieces("product_list")).alias("_p"),
    )
    per_product = pieces.groupBy(
        "se_domain", "se_keyword", piece_field("_p", 1).alias("product")
    ).agg(F.sum(piece_amount("_p")).cast(MONEY_TYPE).alias("revenue"), F.count(F.lit(1)).alias("units"))
    # Entries without a second field name no product.
    per_product = per_product.where(F.col("product").isNotNull())
    order = [F.col("revenue").desc(), F.col("product").asc()]
    top = top_n_per_group(per_product, ["se_domain", "se_keyword"], order, 5)
    return top.select("se_domain", "se_keyword", "rank", "product", "revenue", "units")


def top_keywords_per_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue keywords of each search engine domain."""
    t = HitTables(spark, tables_dir)
    totals = pipeline.keyword_revenue(load_hits(t.hit_log, t.raw_files), t.engine_registry)
    order = [F.col("revenue").desc(), F.col("se_keyword").asc()]
    top = top_n_per_group(totals, ["se_domain"], order, 10)
    return top.select("se_domain", "rank", "se_keyword", "revenue")


def unattributed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases no search touch can be credited for, by which part of the touch is missing."""
    t = HitTables(spark, tables_dir)
    purchases = pipeline.attributed_purchases(load_hits(t.hit_log, t.raw_files), t.engine_registry)
    missing = (
        F.when(F.col("touch_domain").isNull() & F.col("touch_keyword").isNull(), F.lit("no_touch"))
        .when(F.col("touch_domain").isNull(), F.lit("no_domain"))
        .otherwise(F.lit("no_keyword"))
    )
    return purchases.where(~F.col("attributed")).groupBy(missing.alias("reason")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.count_distinct("ip").alias("visitors"),
    )


def visitor_lifetime_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor: purchase revenue and count, first and last activity, and the first complete search."""
    from searchcredit.functions.commerce import has_event, hit_revenue
    from searchcredit.operators.attribution import touch_order_key

    t = HitTables(spark, tables_dir)
    touched = pipeline.with_own_touch(valid_distinct_hits(t), t.engine_registry)
    purchase = has_event("event_list")
    keyed = F.when(
        F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull(),
        F.struct(touch_order_key("hit_time", "se_domain", "se_keyword").alias("o"), "se_domain", "se_keyword"),
    )
    return touched.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, hit_revenue("product_list"))), F.lit(0).cast(MONEY_TYPE))
        .cast(MONEY_TYPE)
        .alias("revenue"),
        F.min("hit_time").alias("first_time"),
        F.max("hit_time").alias("last_time"),
        F.min(keyed)["se_domain"].alias("first_domain"),
        F.min(keyed)["se_keyword"].alias("first_keyword"),
    )


def visitor_search_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor with a search: searches, distinct search touches in the order first seen, purchases.

    Hits are first summed per visitor and touch, so a visitor's list is built from its
    distinct keywords and never from all of its hits.
    """
    t = HitTables(spark, tables_dir)
    hits = with_own_touch(valid_distinct_hits(t), t.engine_registry)
    is_search = F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull()
    relevant = hits.withColumn("_purchase", has_event("event_list")).where(is_search | F.col("_purchase"))
    per_touch = relevant.groupBy("ip", "se_domain", "se_keyword").agg(
        F.count(F.lit(1)).alias("_hits"),
        F.count_if("_purchase").alias("_purchases"),
        F.min(F.struct(F.col("hit_time").isNull(), "hit_time")).alias("_first"),
    )
    touch = F.struct("_first", "se_domain", "se_keyword")
    return (
        per_touch.groupBy("ip")
        .agg(
            F.coalesce(F.sum(F.when(is_search, F.col("_hits"))), F.lit(0)).alias("searches"),
            F.sort_array(F.collect_list(F.when(is_search, touch))).alias("_touches"),
            F.sum("_purchases").alias("purchases"),
        )
        .where(F.col("searches") > 0)
        .select(
            "ip",
            "searches",
            F.transform("_touches", lambda x: F.struct(x["se_domain"].alias("se_domain"), x["se_keyword"].alias("se_keyword"))).alias("touches"),
            "purchases",
        )
    )


# Reference SQL (DuckDB) stating what the exact queries above return. The
# quantile estimate and the Unicode-folded variants have no exact DuckDB
# statement and are checked in tests against exact or brute-force versions.

_ATTR = pipeline.attribution_sql()
_DAY = "(DATE '1970-01-01' + CAST(floor(hit_time / 86400) AS INTEGER))"
_AMOUNT = pipeline.sql_number("string_split(piece, ';')[4]", "DECIMAL(24,6)")
_PIECE_REVENUE = f"coalesce({_AMOUNT}, 0::DECIMAL(24,6))"

REVENUE_BY_PRODUCT_SQL = (
    "WITH " + pipeline.valid_hits_sql() + ", "
    "d AS (SELECT DISTINCT hit_time_gmt, date_time, user_agent, ip, event_list, geo_city, geo_region, "
    "geo_country, pagename, page_url, product_list, referrer FROM valid), "
    "p AS (SELECT row_number() OVER () AS hit_id, product_list FROM d "
    "WHERE list_contains(string_split(event_list, ','), '1') AND product_list <> ''), "
    "x AS (SELECT hit_id, unnest(string_split(product_list, ',')) AS piece FROM p) "
    "SELECT string_split(piece, ';')[1] AS category, string_split(piece, ';')[2] AS product, "
    f"CAST(sum({_PIECE_REVENUE}) AS DECIMAL(24,6)) AS revenue, count(*) AS pieces, "
    "count(DISTINCT hit_id) AS purchases FROM x GROUP BY 1, 2"
)
REFUND_RATE_BY_KEYWORD_SQL = _ATTR + (
    ", x AS (SELECT touch_domain, touch_keyword, unnest(string_split(product_list, ',')) AS piece "
    "FROM purchases WHERE attributed), "
    f"g AS (SELECT touch_domain AS se_domain, touch_keyword AS se_keyword, "
    f"CAST(coalesce(sum({_PIECE_REVENUE}) FILTER (WHERE {_PIECE_REVENUE} > 0), 0) AS DECIMAL(24,6)) AS gross, "
    f"CAST(coalesce(-sum({_PIECE_REVENUE}) FILTER (WHERE {_PIECE_REVENUE} < 0), 0) AS DECIMAL(24,6)) AS refunds "
    "FROM x GROUP BY 1, 2) "
    "SELECT se_domain, se_keyword, gross, refunds, CAST(gross - refunds AS DECIMAL(24,6)) AS net, "
    "CASE WHEN gross <> 0 THEN CAST(refunds AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_rate FROM g"
)
GEO_REVENUE_ROLLUP_SQL = _ATTR + (
    "SELECT geo_country AS country, geo_region AS region, count(*) AS purchases, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue FROM purchases WHERE attributed "
    "GROUP BY ROLLUP (geo_country, geo_region)"
)
_DAYNUM = "CAST(floor(hit_time / 86400) AS INTEGER)"
ENGINE_WEEKLY_SHARE_SQL = _ATTR + (
    f", w AS (SELECT (DATE '1970-01-01' + ({_DAYNUM} - ((({_DAYNUM} + 3) % 7) + 7) % 7)) AS week, "
    "touch_domain AS se_domain, count(*) AS purchases, CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue "
    "FROM purchases WHERE attributed AND hit_time IS NOT NULL GROUP BY 1, 2) "
    "SELECT week, se_domain, purchases, revenue, CASE WHEN sum(revenue) OVER (PARTITION BY week) <> 0 "
    "THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY week) AS DOUBLE) END AS share FROM w"
)
KEYWORD_RANK_MOVEMENT_SQL = _ATTR + (
    f", d AS (SELECT {_DAY} AS day, touch_domain AS se_domain, touch_keyword AS se_keyword, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue FROM purchases WHERE attributed AND hit_time IS NOT NULL "
    "GROUP BY 1, 2, 3 HAVING sum(revenue) <> 0), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC, se_domain, se_keyword) "
    "AS INTEGER) AS rank FROM d) "
    "SELECT day, se_domain, se_keyword, revenue, rank, "
    "lag(day) OVER (PARTITION BY se_domain, se_keyword ORDER BY day) AS prev_day, "
    "lag(rank) OVER (PARTITION BY se_domain, se_keyword ORDER BY day) AS prev_rank, "
    "CAST(lag(rank) OVER (PARTITION BY se_domain, se_keyword ORDER BY day) - rank AS INTEGER) AS move FROM r"
)
_ORDER = "hit_time ASC NULLS LAST, se_domain ASC NULLS LAST, se_keyword ASC NULLS LAST"
SEARCH_TO_PURCHASE_LATENCY_SQL = (
    "WITH " + pipeline.valid_hits_sql() + ", "
    "dist AS (SELECT DISTINCT hit_time_gmt, date_time, user_agent, ip, event_list, geo_city, geo_region, "
    "geo_country, pagename, page_url, product_list, referrer FROM valid), "
    + pipeline.touched_sql("dist") + ", "
    "c AS (SELECT *, last_value(se_domain IGNORE NULLS) OVER w AS touch_domain, "
    "last_value(se_keyword IGNORE NULLS) OVER w AS touch_keyword, "
    "last_value(CASE WHEN se_keyword IS NOT NULL THEN struct_pack(t := hit_time) END IGNORE NULLS) OVER w "
    f"AS kw FROM touched WINDOW w AS (PARTITION BY ip ORDER BY {_ORDER} "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "p AS (SELECT touch_domain, hit_time - kw.t AS latency FROM c "
    "WHERE list_contains(string_split(event_list, ','), '1') AND touch_domain IS NOT NULL "
    "AND touch_keyword IS NOT NULL AND hit_time IS NOT NULL AND kw.t IS NOT NULL) "
    "SELECT touch_domain AS se_domain, count(*) AS purchases, avg(latency) AS mean_seconds, "
    "max(latency) AS max_seconds, count(*) FILTER (WHERE latency = 0) AS same_second FROM p GROUP BY 1"
)
KEYWORD_CONVERSION_SQL = _ATTR + (
    ", s AS (SELECT se_domain, se_keyword, count(*) AS searches, count(DISTINCT ip) AS searchers "
    "FROM touched WHERE se_domain IS NOT NULL AND se_keyword IS NOT NULL GROUP BY 1, 2), "
    "b AS (SELECT touch_domain AS se_domain, touch_keyword AS se_keyword, count(*) AS purchases, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue FROM purchases WHERE attributed GROUP BY 1, 2) "
    "SELECT coalesce(s.se_domain, b.se_domain) AS se_domain, coalesce(s.se_keyword, b.se_keyword) "
    "AS se_keyword, coalesce(s.searches, 0) AS searches, coalesce(s.searchers, 0) AS searchers, "
    "coalesce(b.purchases, 0) AS purchases, coalesce(b.revenue, 0::DECIMAL(24,6)) AS revenue "
    "FROM s FULL OUTER JOIN b ON s.se_domain = b.se_domain AND s.se_keyword = b.se_keyword"
)
TOP_PRODUCTS_PER_KEYWORD_SQL = _ATTR + (
    ", x AS (SELECT touch_domain AS se_domain, touch_keyword AS se_keyword, "
    "unnest(string_split(product_list, ',')) AS piece FROM purchases WHERE attributed AND product_list <> ''), "
    "g AS (SELECT se_domain, se_keyword, "
    f"string_split(piece, ';')[2] AS product, CAST(sum({_PIECE_REVENUE}) AS DECIMAL(24,6)) AS revenue, "
    "count(*) AS units FROM x GROUP BY 1, 2, 3), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY se_domain, se_keyword ORDER BY revenue DESC, "
    "product) AS rank FROM g WHERE product IS NOT NULL) "
    "SELECT se_domain, se_keyword, rank, product, revenue, units FROM r WHERE rank <= 5"
)
TOP_KEYWORDS_PER_ENGINE_SQL = _ATTR + (
    ", g AS (SELECT touch_domain AS se_domain, touch_keyword AS se_keyword, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue FROM purchases WHERE attributed "
    "GROUP BY 1, 2 HAVING sum(revenue) <> 0), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY se_domain ORDER BY revenue DESC, se_keyword) AS rank FROM g) "
    "SELECT se_domain, rank, se_keyword, revenue FROM r WHERE rank <= 10"
)
UNATTRIBUTED_PURCHASES_SQL = _ATTR + (
    "SELECT CASE WHEN touch_domain IS NULL AND touch_keyword IS NULL THEN 'no_touch' "
    "WHEN touch_domain IS NULL THEN 'no_domain' ELSE 'no_keyword' END AS reason, count(*) AS purchases, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue, count(DISTINCT ip) AS visitors FROM purchases WHERE NOT attributed GROUP BY 1"
)
VISITOR_LIFETIME_REVENUE_SQL = _ATTR + (
    "SELECT ip, count(*) AS hits, count(*) FILTER (WHERE list_contains(string_split(event_list, ','), '1')) AS purchases, "
    "CAST(coalesce(sum(CASE WHEN list_contains(string_split(event_list, ','), '1') THEN "
    + pipeline.sql_revenue("product_list") + " END), 0) AS DECIMAL(24,6)) AS revenue, "
    "min(hit_time) AS first_time, max(hit_time) AS last_time, "
    f"first(se_domain ORDER BY {_ORDER}) FILTER (WHERE se_domain IS NOT NULL AND se_keyword IS NOT NULL) AS first_domain, "
    f"first(se_keyword ORDER BY {_ORDER}) FILTER (WHERE se_domain IS NOT NULL AND se_keyword IS NOT NULL) AS first_keyword "
    "FROM touched GROUP BY ip"
)
VISITOR_SEARCH_PATHS_SQL = _ATTR + (
    ", h AS (SELECT *, se_domain IS NOT NULL AND se_keyword IS NOT NULL AS search FROM touched), "
    "f AS (SELECT ip, se_domain, se_keyword, min(coalesce(hit_time, 'infinity'::DOUBLE)) AS first "
    "FROM h WHERE search GROUP BY 1, 2, 3), "
    "p AS (SELECT ip, list(row(se_domain, se_keyword) ORDER BY first, se_domain, se_keyword) AS touches "
    "FROM f GROUP BY ip), "
    "c AS (SELECT ip, count(*) FILTER (WHERE search) AS searches, "
    "count(*) FILTER (WHERE list_contains(string_split(event_list, ','), '1')) AS purchases FROM h GROUP BY ip) "
    "SELECT ip, searches, touches, purchases FROM p JOIN c USING (ip)"
)
