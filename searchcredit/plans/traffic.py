"""Traffic, funnel and search-activity queries over valid distinct hits.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions.clock import hit_time, utc_date, utc_hour
from searchcredit.functions.commerce import event_tokens, has_event
from searchcredit.functions.referrers import base_domain
from searchcredit.operators.hits import dedup_hits, load_hits
from searchcredit.plans import pipeline as _sql
from searchcredit.plans.pipeline import with_own_touch
from searchcredit.schema import CART_ADD_EVENT, PURCHASE_EVENT
from searchcredit.schema import HIT_COLUMNS as _COLS
from searchcredit.sources.tables import HitTables

# Sketches of 2^14 registers: a standard error below 1%, while few values are counted almost exactly.
SKETCH_BITS = 14


def valid_distinct_hits(t: HitTables) -> DataFrame:
    """Valid hits (complete headers) counted once per distinct twelve-column value."""
    return dedup_hits(load_hits(t.hit_log, t.raw_files))


def _searches(t: HitTables) -> DataFrame:
    touched = with_own_touch(valid_distinct_hits(t), t.engine_registry)
    return touched.where(F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull())


def _time():
    return hit_time("hit_time_gmt")


def _codes(t: HitTables) -> DataFrame:
    return t.event_codes.select("code", "event_name")


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hits per exact event token, named from the code table when it is a code."""
    t = HitTables(spark, tables_dir)
    hits = dedup_hits(t.hit_log)
    tokens = hits.select(F.explode(F.array_distinct(event_tokens("event_list"))).alias("code"))
    counted = tokens.where(F.col("code") != "").groupBy("code").agg(F.count(F.lit(1)).alias("hits"))
    return counted.join(_codes(t), "code", "left").select("code", "event_name", "hits")


def daily_event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hits and visitors per UTC day and shop event code."""
    t = HitTables(spark, tables_dir)
    hits = valid_distinct_hits(t).withColumn("day", utc_date(_time())).where(F.col("day").isNotNull())
    tokens = hits.select("day", "ip", F.explode(F.array_distinct(event_tokens("event_list"))).alias("code"))
    coded = tokens.join(_codes(t), "code")
    return coded.groupBy("day", "code", "event_name").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ip").alias("visitors"),
    )


def hourly_traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit counts by UTC hour, country and event token with every subtotal.

    Groupings that include the event count exploded (hit, token) rows, which
    are distinct per hit; groupings over all events count the hits themselves,
    so a hit with several tokens is never counted twice.
    """
    t = HitTables(spark, tables_dir)
    hits = valid_distinct_hits(t).select(
        utc_hour(_time()).alias("hour"),
        F.col("geo_country").alias("country"),
        F.array_distinct(event_tokens("event_list")).alias("_events"),
    )
    by_event = hits.select("hour", "country", F.explode("_events").alias("event"))
    with_event = by_event.groupingSets(
        [["hour", "country", "event"], ["hour", "event"], ["country", "event"], ["event"]],
        "hour", "country", "event",
    ).agg(
        F.grouping("hour").alias("_gh"),
        F.grouping("country").alias("_gc"),
        F.grouping("event").alias("_ge"),
        F.count(F.lit(1)).alias("hits"),
    )
    all_events = hits.cube("hour", "country").agg(
        F.grouping("hour").alias("_gh"),
        F.grouping("country").alias("_gc"),
        F.count(F.lit(1)).alias("hits"),
    ).withColumn("event", F.lit(None).cast("string")).withColumn("_ge", F.lit(1).cast("byte"))
    cells = with_event.unionByName(all_events)
    return cells.select(
        F.col("hour").cast("int").alias("hour"),
        "country",
        "event",
        (F.col("_gh") == 1).alias("is_total_hour"),
        (F.col("_gc") == 1).alias("is_total_country"),
        (F.col("_ge") == 1).alias("is_total_event"),
        "hits",
    )


def about_distinct(value: Column) -> Column:
    """Estimated number of distinct texts; the empty text counts as one of them."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value), F.lit(SKETCH_BITS)))


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct visitors and searchers per UTC day."""
    t = HitTables(spark, tables_dir)
    # Repeated hits don't change how many visitors there are, so none need be removed first.
    touched = with_own_touch(load_hits(t.hit_log, t.raw_files), t.engine_registry)
    daily = touched.withColumn("day", utc_date("hit_time")).where(F.col("day").isNotNull())
    searching = F.when(F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull(), F.col("ip"))
    return daily.groupBy("day").agg(
        about_distinct(F.col("ip")).alias("visitors"),
        F.coalesce(about_distinct(searching), F.lit(0)).alias("searchers"),
    )


def approx_distinct_searchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct searching visitors per engine domain and keyword."""
    t = HitTables(spark, tables_dir)
    touched = with_own_touch(load_hits(t.hit_log, t.raw_files), t.engine_registry)
    searches = touched.where(F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull())
    return searches.groupBy("se_domain", "se_keyword").agg(
        about_distinct(F.col("ip")).cast("double").alias("searchers")
    )


# Share of all search hits above which a keyword is reported as top-searched.
TOP_SEARCH_SHARE = 0.004


def approx_top_searched_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine keywords holding more than 0.4% of all search hits, with their search counts.

    Counts are exact (a partial aggregate per task, then a merge), which is
    within any error bound a heavy-hitter sketch would allow.
    """
    searches = _searches(HitTables(spark, tables_dir))
    counts = searches.groupBy("se_domain", "se_keyword").agg(F.count(F.lit(1)).alias("searches"))
    total = counts.agg(F.sum("searches")).scalar()
    return counts.where(F.col("searches") > total * F.lit(TOP_SEARCH_SHARE))


def referrer_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hits and visitors per referrer base domain, flagging registered engines."""
    t = HitTables(spark, tables_dir)
    hits = dedup_hits(t.hit_log)
    counted = hits.groupBy(base_domain("referrer").alias("base_domain")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ip").alias("visitors"),
    )
    engines = t.engine_registry.select(F.col("se_domain").alias("base_domain"))
    flagged = counted.join(engines.withColumn("registered", F.lit(True)), "base_domain", "left")
    return flagged.select("base_domain", "hits", "visitors", F.coalesce("registered", F.lit(False)).alias("registered"))


def cart_abandonment_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: visitors who added to cart, those of them who did not buy that day, and the rate."""
    t = HitTables(spark, tables_dir)
    hits = valid_distinct_hits(t).withColumn("day", utc_date(_time())).where(F.col("day").isNotNull())
    per_visitor = hits.groupBy("day", "ip").agg(
        F.max(has_event("event_list", CART_ADD_EVENT).cast("int")).alias("_added"),
        F.max(has_event("event_list", PURCHASE_EVENT).cast("int")).alias("_bought"),
    )
    adders = per_visitor.where(F.col("_added") == 1)
    daily = adders.groupBy("day").agg(
        F.count(F.lit(1)).alias("adders"),
        F.count_if(F.col("_bought") == 0).alias("abandoned"),
    )
    return daily.withColumn("rate", (F.col("abandoned") / F.col("adders")).cast("double"))


def new_vs_returning_searchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: search hits, searching visitors, and how many of them search for the first time."""
    searches = _searches(HitTables(spark, tables_dir)).withColumn("day", utc_date("hit_time"))
    searches = searches.where(F.col("day").isNotNull())
    per_visitor_day = searches.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("_searches"))
    first_day = per_visitor_day.groupBy("ip").agg(F.min("day").alias("_first_day"))
    marked = per_visitor_day.join(first_day, "ip")
    daily = marked.groupBy("day").agg(
        F.sum("_searches").alias("searches"),
        F.count(F.lit(1)).alias("searchers"),
        F.count_if(F.col("day") == F.col("_first_day")).alias("new_searchers"),
    )
    return daily.select(
        "day", "searches", "searchers", "new_searchers",
        (F.col("searchers") - F.col("new_searchers")).alias("returning"),
    )


# Reference SQL (DuckDB) stating what the exact queries above return. The
# sketch-based estimates (approx_daily_visitors, approx_distinct_searchers)
# have no exact statement and are checked against exact counts in tests.

_FILLED = ", ".join(f"coalesce({c}, '') AS {c}" for c in _COLS)
_DAY = "(DATE '1970-01-01' + CAST(floor(hit_time / 86400) AS INTEGER))"
_VALID_DISTINCT = (
    "WITH " + _sql.valid_hits_sql() + ", dist AS (SELECT DISTINCT " + ", ".join(_COLS) + " FROM valid), "
    + _sql.touched_sql("dist")
)
_TOKENS = "list_distinct(string_split(event_list, ','))"

EVENT_COUNTS_SQL = (
    f"WITH d AS (SELECT DISTINCT {_FILLED} FROM hit_log), "
    f"t AS (SELECT unnest({_TOKENS}) AS code FROM d) "
    "SELECT t.code, e.event_name, count(*) AS hits FROM t LEFT JOIN event_codes e ON e.code = t.code "
    "WHERE t.code <> '' GROUP BY t.code, e.event_name"
)
DAILY_EVENT_FUNNEL_SQL = _VALID_DISTINCT + (
    f", t AS (SELECT {_DAY} AS day, ip, unnest({_TOKENS}) AS code FROM touched WHERE hit_time IS NOT NULL) "
    "SELECT t.day, t.code, e.event_name, count(*) AS hits, count(DISTINCT t.ip) AS visitors "
    "FROM t JOIN event_codes e ON e.code = t.code GROUP BY ALL"
)
_HOUR = "CAST(((CAST(floor(hit_time / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER)"
HOURLY_TRAFFIC_CUBE_SQL = _VALID_DISTINCT + (
    f", h AS (SELECT {_HOUR} AS hour, geo_country AS country, {_TOKENS} AS events FROM touched), "
    "e AS (SELECT hour, country, unnest(events) AS event FROM h), "
    "a AS (SELECT hour, country, event, grouping(hour) = 1 AS is_total_hour, "
    "grouping(country) = 1 AS is_total_country, false AS is_total_event, count(*) AS hits FROM e "
    "GROUP BY GROUPING SETS ((hour, country, event), (hour, event), (country, event), (event))), "
    "b AS (SELECT hour, country, NULL::VARCHAR AS event, grouping(hour) = 1 AS is_total_hour, "
    "grouping(country) = 1 AS is_total_country, true AS is_total_event, count(*) AS hits FROM h "
    "GROUP BY CUBE (hour, country)) "
    "SELECT * FROM a UNION ALL SELECT * FROM b"
)
APPROX_TOP_SEARCHED_KEYWORDS_SQL = _VALID_DISTINCT + (
    ", c AS (SELECT se_domain, se_keyword, count(*) AS searches FROM touched "
    "WHERE se_domain IS NOT NULL AND se_keyword IS NOT NULL GROUP BY 1, 2) "
    f"SELECT * FROM c WHERE searches > (SELECT sum(searches) FROM c) * {TOP_SEARCH_SHARE}"
)
REFERRER_DOMAIN_COUNTS_SQL = (
    f"WITH d AS (SELECT DISTINCT {_FILLED} FROM hit_log), " + _sql.touched_sql("d") + " "
    "SELECT base_domain, count(*) AS hits, count(DISTINCT ip) AS visitors, "
    "base_domain IN (SELECT se_domain FROM engine_registry) AS registered FROM touched GROUP BY base_domain"
)
CART_ABANDONMENT_BY_DAY_SQL = _VALID_DISTINCT + (
    f", v AS (SELECT {_DAY} AS day, ip, bool_or(list_contains(string_split(event_list, ','), '12')) AS added, "
    "bool_or(list_contains(string_split(event_list, ','), '1')) AS bought FROM touched "
    "WHERE hit_time IS NOT NULL GROUP BY 1, 2) "
    "SELECT day, count(*) AS adders, count(*) FILTER (WHERE NOT bought) AS abandoned, "
    "count(*) FILTER (WHERE NOT bought) / count(*) AS rate FROM v WHERE added GROUP BY day"
)
NEW_VS_RETURNING_SEARCHERS_SQL = _VALID_DISTINCT + (
    f", s AS (SELECT {_DAY} AS day, ip FROM touched WHERE hit_time IS NOT NULL AND se_domain IS NOT NULL "
    "AND se_keyword IS NOT NULL), f AS (SELECT ip, min(day) AS first_day FROM s GROUP BY ip), "
    "v AS (SELECT day, ip, count(*) AS n FROM s GROUP BY 1, 2) "
    "SELECT v.day, sum(v.n)::BIGINT AS searches, count(*) AS searchers, "
    "count(*) FILTER (WHERE v.day = f.first_day) AS new_searchers, "
    "count(*) FILTER (WHERE v.day > f.first_day) AS returning FROM v JOIN f USING (ip) GROUP BY v.day"
)
