"""Visit-aware queries: visits, visit-capped attribution, linear attribution, page paths.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame over
the valid distinct hits, the whole table one scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions.commerce import has_event, hit_revenue
from searchcredit.operators.attribution import SEGMENT, carry_touches, touch_order_key
from searchcredit.operators.report import drop_unattributed, drop_zero_revenue, revenue_by_keyword
from searchcredit.operators.timeline import neighbour_values, running_aggregate
from searchcredit.operators.visits import assign_visits, visit_facts, visit_summary
from searchcredit.plans import pipeline
from searchcredit.plans.traffic import valid_distinct_hits
from searchcredit.schema import HIT_COLUMNS
from searchcredit.session import frozen
from searchcredit.sources.tables import HitTables

# Exact type of revenue shares: 20 integer digits, 18 decimals.
SHARE_TYPE = "decimal(38,18)"


def _touched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = HitTables(spark, tables_dir)
    return pipeline.with_own_touch(valid_distinct_hits(t), t.engine_registry)


def _visit_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed distinct hits narrowed to what visits need, with a unique row id, frozen once.

    Sessionizing reads its input in several branches (segment summaries and
    the hits they are joined back to); the narrow checkpoint makes each
    branch a small scan instead of a re-run of scan and de-duplication.
    """
    timed = visit_facts(_touched(spark, tables_dir)).where(F.col("hit_time").isNotNull())
    narrow = timed.select(
        "ip", "hit_time", "se_domain", "se_keyword", "is_search", "is_purchase", "purchase_revenue"
    ).withColumn("_id", F.monotonically_increasing_id())
    return frozen(narrow)


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit (30 idle minutes end a visit) with its length, hits, searches and revenue."""
    visits = assign_visits(_visit_inputs(spark, tables_dir), tiebreak=["_id"])
    return visit_summary(visits).select(
        "ip", "start_time", "end_time", "hits", "searches", "purchases", "revenue"
    )


def session_keyword_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword revenue where a search credits only purchases of the same visit."""
    visits = assign_visits(_visit_inputs(spark, tables_dir), tiebreak=["_id"]).drop(SEGMENT)
    # Only search touches and purchases can change a purchase's credit.
    inputs = frozen(
        visits.where(F.col("se_domain").isNotNull() | F.col("se_keyword").isNotNull() | F.col("is_purchase"))
    )
    carried = carry_touches(inputs, visitor=["ip", "visit_start"])
    purchases = carried.where(F.col("is_purchase")).withColumn("revenue", F.col("purchase_revenue"))
    totals = revenue_by_keyword(drop_unattributed(purchases))
    return drop_zero_revenue(totals).select("se_domain", "se_keyword", "revenue")


def linear_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase's revenue split equally over the distinct search touches made up to it.

    With ``F(pair)`` the first time a visitor made a touch and ``n(p)`` the
    number of distinct touches made up to purchase ``p``, a pair's credit from
    that visitor is the sum of ``revenue(p) / n(p)`` over purchases at or
    after ``F(pair)``: the visitor's total of shares minus the shares of
    purchases before ``F(pair)``. Two running sums along the visitor's
    timeline give both, so no purchase is ever paired with each of its touches.
    """
    touched = _touched(spark, tables_dir)
    key = touch_order_key("hit_time", "se_domain", "se_keyword")
    search = F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull()
    firsts = touched.where(search).groupBy("ip", "se_domain", "se_keyword").agg(F.min(key).alias("_k"))
    purchases = touched.where(has_event("event_list")).select(
        "ip", key.alias("_k"), hit_revenue("product_list").alias("_rev")
    )
    events = firsts.select(
        "ip", "_k", F.lit(0).alias("_kind"), "se_domain", "se_keyword", F.lit(None).cast("decimal(24,6)").alias("_rev")
    ).unionByName(
        purchases.select(
            "ip",
            "_k",
            F.lit(1).alias("_kind"),
            F.lit(None).cast("string").alias("se_domain"),
            F.lit(None).cast("string").alias("se_keyword"),
            "_rev",
        )
    )
    # The event table (one row per first touch and per purchase) is read by every
    # branch of the two running sums below, so it is frozen once.
    timed = frozen(events.withColumn("hit_time", F.when(~F.col("_k.t_null"), F.col("_k.t"))))
    # Touches sort before purchases of the same order key: a purchase's own touch counts for it.
    order = [F.col("_k").asc(), F.col("_kind").asc(), F.col("se_domain").asc(), F.col("se_keyword").asc()]
    counted = running_aggregate(
        timed, ["ip"], order, F.when(F.col("_kind") == 0, F.lit(1)).otherwise(F.lit(0)).cast("long"), "_n"
    )
    share = F.when((F.col("_kind") == 1) & (F.col("_n") > 0), F.col("_rev").cast(SHARE_TYPE) / F.col("_n"))
    shared = frozen(counted.withColumn("_share", share.cast(SHARE_TYPE)).drop(SEGMENT))
    earlier = running_aggregate(shared, ["ip"], order, F.col("_share"), "_before", inclusive=False)
    totals = shared.groupBy("ip").agg(F.sum("_share").cast(SHARE_TYPE).alias("_total"))
    credits = earlier.where(F.col("_kind") == 0).join(totals, "ip").select(
        "se_domain", "se_keyword", (F.coalesce("_total", F.lit(0)) - F.col("_before")).alias("_credit")
    )
    pairs = credits.groupBy("se_domain", "se_keyword").agg(F.sum("_credit").alias("_sum"))
    # Shares such as thirds leave a trace of rounding where credits and refunds cancel out.
    return pairs.where(F.abs("_sum") > 1e-9).select(
        "se_domain", "se_keyword", F.col("_sum").cast("double").alias("revenue")
    )


def page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors go from one page to the next, and how many visitors do."""
    t = HitTables(spark, tables_dir)
    from searchcredit.functions.clock import hit_time

    hits = valid_distinct_hits(t).withColumn("hit_time", hit_time("hit_time_gmt")).where(
        F.col("hit_time").isNotNull()
    )
    order = [F.col("hit_time").asc(), *[F.col(c).asc() for c in HIT_COLUMNS]]
    moves = neighbour_values(hits, ["ip"], order, F.col("pagename"), following="to_page")
    per_visitor = (
        moves.where(F.col("to_page").isNotNull())
        .groupBy(F.col("pagename").alias("from_page"), "to_page", "ip")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_visitor.groupBy("from_page", "to_page").agg(
        F.sum("_n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("visitors")
    )


# Reference SQL (DuckDB) stating what the queries above return, using plain
# per-visitor windows and, for linear attribution, the brute-force pairing of
# every purchase with every earlier touch.

_VALID_DISTINCT = (
    "WITH " + pipeline.valid_hits_sql() + ", dist AS (SELECT DISTINCT " + ", ".join(HIT_COLUMNS) + " FROM valid), "
    + pipeline.touched_sql("dist")
)
_PURCHASE = "list_contains(string_split(event_list, ','), '1')"
VISIT_HITS_SQL = _VALID_DISTINCT + (
    ", timed AS (SELECT *, lag(hit_time) OVER (PARTITION BY ip ORDER BY hit_time) AS prev_time "
    "FROM touched WHERE hit_time IS NOT NULL), "
    "flagged AS (SELECT *, CASE WHEN prev_time IS NULL OR hit_time - prev_time > 1800 THEN hit_time END AS st "
    "FROM timed), "
    "visits AS (SELECT *, max(st) OVER (PARTITION BY ip ORDER BY hit_time "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_start FROM flagged)"
)

VISITOR_SESSIONS_SQL = VISIT_HITS_SQL + (
    " SELECT ip, visit_start AS start_time, max(hit_time) AS end_time, count(*) AS hits, "
    "count(*) FILTER (WHERE se_domain IS NOT NULL AND se_keyword IS NOT NULL) AS searches, "
    f"count(*) FILTER (WHERE {_PURCHASE}) AS purchases, "
    f"CAST(coalesce(sum(CASE WHEN {_PURCHASE} THEN {pipeline.sql_revenue('product_list')} END), 0) "
    "AS DECIMAL(24,6)) AS revenue FROM visits GROUP BY ip, visit_start"
)

SESSION_KEYWORD_REVENUE_SQL = VISIT_HITS_SQL + ", " + pipeline.carried_sql("visits", visitor="ip, visit_start") + (
    f" SELECT touch_domain AS se_domain, touch_keyword AS se_keyword, "
    f"CAST(sum({pipeline.sql_revenue('product_list')}) AS DECIMAL(24,6)) AS revenue FROM carried "
    f"WHERE {_PURCHASE} AND touch_domain IS NOT NULL AND touch_keyword IS NOT NULL "
    "GROUP BY 1, 2 HAVING sum(" + pipeline.sql_revenue("product_list") + ") <> 0"
)

_ORDER_KEY = (
    "{a}.hit_time IS NULL, coalesce({a}.hit_time, 0), {a}.se_domain IS NULL, coalesce({a}.se_domain, ''), "
    "{a}.se_keyword IS NULL, coalesce({a}.se_keyword, '')"
)
LINEAR_TOUCH_ATTRIBUTION_SQL = _VALID_DISTINCT + (
    f", keyed AS (SELECT *, row({_ORDER_KEY.format(a='touched')}) AS k FROM touched), "
    "purch AS (SELECT row_number() OVER () AS pid, ip, k, "
    f"{pipeline.sql_revenue('product_list')} AS rev FROM keyed WHERE {_PURCHASE}), "
    "tch AS (SELECT DISTINCT ip, k, se_domain, se_keyword FROM keyed "
    "WHERE se_domain IS NOT NULL AND se_keyword IS NOT NULL), "
    "pairs AS (SELECT DISTINCT p.pid, p.rev, t.se_domain, t.se_keyword FROM purch p JOIN tch t "
    "ON p.ip = t.ip AND t.k <= p.k), "
    "sizes AS (SELECT pid, count(*) AS n FROM pairs GROUP BY pid) "
    "SELECT se_domain, se_keyword, sum(CAST(rev AS DOUBLE) / n) AS revenue "
    "FROM pairs JOIN sizes USING (pid) GROUP BY 1, 2 "
    "HAVING sum(CAST(rev AS DECIMAL(38,10)) / n) <> 0"
)

_TRANSITION_ORDER = "hit_time, " + ", ".join(HIT_COLUMNS)
PAGE_TRANSITION_COUNTS_SQL = _VALID_DISTINCT + (
    f", moves AS (SELECT ip, pagename AS from_page, lead(pagename) OVER (PARTITION BY ip ORDER BY {_TRANSITION_ORDER}) "
    "AS to_page FROM touched WHERE hit_time IS NOT NULL) "
    "SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT ip) AS visitors FROM moves "
    "WHERE to_page IS NOT NULL GROUP BY 1, 2"
)
