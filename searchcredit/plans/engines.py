"""What each search engine is worth, and which engines the registry lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions import referrers as R
from searchcredit.functions.commerce import has_event
from searchcredit.operators.attribution import SEGMENT, attribution_inputs, distinct_hits_by_visitor
from searchcredit.operators.hits import load_hits
from searchcredit.operators.journeys import journey_hits, removal_effects, step_counts
from searchcredit.operators.timeline import running_aggregate
from searchcredit.plans import pipeline
from searchcredit.plans.traffic import valid_distinct_hits
from searchcredit.schema import HIT_COLUMNS, MONEY_TYPE
from searchcredit.session import frozen
from searchcredit.sources.tables import HitTables


def engine_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of converting journeys that would be lost if an engine sent nobody.

    Unlike last-touch revenue, this credits an engine for starting journeys that
    end elsewhere. Spark counts the steps of all journeys; the chain they make has one
    state per registered engine and is solved on the driver.
    """
    t = HitTables(spark, tables_dir)
    touched = pipeline.with_own_touch(load_hits(t.hit_log, t.raw_files).select(*HIT_COLUMNS), t.engine_registry)
    distinct = distinct_hits_by_visitor(touched.where(attribution_inputs(touched)))
    narrow = distinct.select("ip", SEGMENT, "hit_time", "se_domain", "se_keyword", has_event("event_list").alias("is_purchase"))
    placed = frozen(journey_hits(frozen(narrow)))

    effects = removal_effects(map(tuple, step_counts(placed).collect()))  # engines squared, at most
    total = sum(e for e in effects.values() if e is not None)
    rows = [(engine, effect, effect / total if total else None) for engine, effect in effects.items()]
    known = spark.createDataFrame(rows, "se_domain string, removal_effect double, share double")
    touching = placed.where("se_domain is not null").select("ip", "journey", "se_domain").distinct()
    journeys = touching.groupBy("se_domain").agg(F.count(F.lit(1)).alias("journeys"))
    return journeys.join(F.broadcast(known), "se_domain").select("se_domain", "journeys", "removal_effect", "share")


def unregistered_search_engines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites that send searches but are not in the registry, with the unattributed revenue that followed.

    A referrer from an unregistered site counts as a search if it holds a
    keyword under one of the registry's parameter names. An unattributed
    purchase is credited to its visitor's latest such search.
    """
    t = HitTables(spark, tables_dir)
    registry = t.engine_registry
    parameters = [r["query_param"] for r in registry.select("query_param").distinct().collect()]  # a few names
    hits = valid_distinct_hits(t).select("ip", "hit_time_gmt", "referrer")
    engines = registry.select(F.col("se_domain").alias("base_domain"))
    outside = (
        hits.withColumns({"host": R.referrer_host("referrer"), "base_domain": R.base_domain("referrer")})
        .where(F.col("host") != "")
        .join(engines, "base_domain", "left_anti")
    )
    keywords = F.array(*(F.struct(F.lit(p).alias("param"), R.search_keyword("referrer", F.lit(p)).alias("keyword")) for p in parameters))
    searches = (
        pipeline.with_hit_time(outside)
        .select("ip", "hit_time", "host", F.explode(keywords).alias("search"))
        .select("ip", "hit_time", "host", "search.*")
        .where("keyword is not null")
    )
    searches = frozen(searches)
    # Distinct values are found before they are counted, so no site's searches pass through one task.
    counts = searches.groupBy("host", "param").agg(F.count(F.lit(1)).alias("searches"))
    distinct = [
        searches.select("host", "param", column).distinct().groupBy("host", "param").agg(F.count(F.lit(1)).alias(name))
        for column, name in (("ip", "searchers"), ("keyword", "keywords"))
    ]

    purchases = pipeline.attributed_purchases(load_hits(t.hit_log, t.raw_files), registry).where("not attributed")
    first_named = searches.groupBy("ip", "hit_time").agg(F.min(F.struct("host", "param")).alias("site"))
    none = F.lit(None).cast(MONEY_TYPE)
    timeline = first_named.select("ip", "hit_time", "site", none.alias("revenue")).unionByName(
        purchases.select("ip", "hit_time", F.lit(None).cast(first_named.schema["site"].dataType).alias("site"), "revenue")
    )
    timeline = frozen(timeline.where("hit_time is not null"))
    order = [F.col("hit_time").asc(), F.col("revenue").isNotNull().asc()]  # a search counts for purchases of the same time
    latest = F.when(F.col("site").isNotNull(), F.struct("hit_time", "site"))
    credited = running_aggregate(timeline, ["ip"], order, latest, "search", how="max")
    missed = credited.where("revenue is not null and search is not null").groupBy("search.site.host", "search.site.param")
    missed = missed.agg(F.sum("revenue").cast(MONEY_TYPE).alias("missed_revenue"))
    for more in (*distinct, missed):
        counts = counts.join(more, ["host", "param"], "left")
    return counts.select(
        "host", "param", "searches", "searchers", "keywords", F.coalesce("missed_revenue", F.lit(0)).cast(MONEY_TYPE).alias("missed_revenue")
    )


_REFERRER = r"regexp_replace(regexp_replace(lower(t.referrer), '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g')"

UNREGISTERED_SEARCH_ENGINES_SQL = pipeline.attribution_sql() + (
    f", parts AS (SELECT t.*, row_number() OVER () AS hit, {_REFERRER} AS ref FROM touched t), "
    r"hosts AS (SELECT *, regexp_extract(ref, '^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#]*@)?([^/?#:]*)', 1) AS host, "
    r"string_split(regexp_extract(ref, '^[^?#]*\?([^#]*)', 1), '&') AS query FROM parts), "
    "found AS (SELECT h.ip, h.hit_time, h.host, e.param, list_filter(h.query, lambda x: starts_with(x, e.param || '=') "
    "AND length(x) > length(e.param) + 1)[1] AS value "
    "FROM hosts h, (SELECT DISTINCT query_param AS param FROM engine_registry) e WHERE h.host <> '' "
    "AND h.base_domain NOT IN (SELECT se_domain FROM engine_registry)), "
    f"searches AS (SELECT *, {pipeline.sql_decode('substr(value, length(param) + 2)')} AS keyword FROM found WHERE value IS NOT NULL), "
    "credits AS (SELECT p.revenue, (SELECT {'host': s.host, 'param': s.param} FROM searches s WHERE s.ip = p.ip "
    "AND s.hit_time <= p.hit_time ORDER BY s.hit_time DESC, s.host, s.param LIMIT 1) AS site FROM purchases p WHERE NOT attributed) "
    "SELECT host, param, count(*) AS searches, count(DISTINCT ip) AS searchers, count(DISTINCT keyword) AS keywords, "
    "CAST(coalesce((SELECT sum(c.revenue) FROM credits c WHERE c.site.host = s.host AND c.site.param = s.param), 0) "
    "AS DECIMAL(24,6)) AS missed_revenue FROM searches s GROUP BY host, param"
)
