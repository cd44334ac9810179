"""The attribution pipeline shared by the report and its variants.

``valid hits -> own touches -> distinct (partitioned by visitor) -> carry ->
purchases -> revenue -> per-keyword totals``, all one lazy plan. ``scope``
columns (a file, a collector, a day of files) keep de-duplication,
attribution and totals apart per scope value within a single job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.clock import hit_time
from searchcredit.functions.commerce import has_event, hit_revenue
from searchcredit.operators.attribution import (
    attribution_inputs,
    carry_touches,
    distinct_hits_by_visitor,
)
from searchcredit.operators.hits import fill_empty
from searchcredit.operators.referrers import extract_search_keywords
from searchcredit.operators.report import drop_unattributed, drop_zero_revenue, revenue_by_keyword
from searchcredit.schema import HIT_COLUMNS


def with_hit_time(hits: DataFrame) -> DataFrame:
    """Adds the numeric ``hit_time``."""
    return hits.withColumn("hit_time", hit_time("hit_time_gmt"))


def with_own_touch(hits: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``hit_time`` and the hit's own ``se_domain`` / ``se_keyword``."""
    return extract_search_keywords(with_hit_time(hits), registry)


def attributed_hits(
    valid_hits: DataFrame,
    registry: DataFrame,
    scope: Sequence[str] = (),
    visitor: Sequence[str] = ("ip",),
    model: str = "last",
    purchases_only: bool = True,
    with_keyword_time: bool = False,
) -> DataFrame:
    """Distinct hits with carried ``touch_domain`` / ``touch_keyword``.

    With ``purchases_only`` the result holds purchase hits only, with
    ``revenue``; hits that are neither a search touch nor a purchase are
    dropped before the shuffle (they cannot change any purchase's touch).
    First-touch needs every search touch too, so the same pre-filter applies.
    """
    scope = list(scope)
    hits = fill_empty(valid_hits.select(*scope, *HIT_COLUMNS), [*HIT_COLUMNS, *scope])
    touched = with_own_touch(hits, registry)
    if purchases_only:
        return credited_purchases(touched.where(attribution_inputs(touched)), scope, visitor, model, with_keyword_time)
    distinct = distinct_hits_by_visitor(touched, scope, visitor)
    return carry_touches(distinct, visitor=[*scope, *visitor], model=model, with_keyword_time=with_keyword_time)


def credited_purchases(
    touched: DataFrame,
    scope: Sequence[str] = (),
    visitor: Sequence[str] = ("ip",),
    model: str = "last",
    with_keyword_time: bool = False,
) -> DataFrame:
    """The distinct purchases among hits that have their own touch, with carried touch and ``revenue``.

    ``touched`` holds all search touches and purchases (see :func:`attribution_inputs`), without null texts.
    """
    distinct = distinct_hits_by_visitor(touched, scope, visitor)
    carried = carry_touches(distinct, visitor=[*scope, *visitor], model=model, with_keyword_time=with_keyword_time)
    return carried.where(has_event("event_list")).withColumn("revenue", hit_revenue("product_list"))


def attributed_purchases(
    valid_hits: DataFrame,
    registry: DataFrame,
    scope: Sequence[str] = (),
    visitor: Sequence[str] = ("ip",),
    model: str = "last",
    with_keyword_time: bool = False,
) -> DataFrame:
    """Every distinct purchase hit with its carried touch, revenue and ``attributed`` flag."""
    purchases = attributed_hits(
        valid_hits, registry, scope, visitor, model, purchases_only=True, with_keyword_time=with_keyword_time
    )
    return purchases.withColumn(
        "attributed", F.col("touch_domain").isNotNull() & F.col("touch_keyword").isNotNull()
    )


def keyword_totals(
    valid_hits: DataFrame,
    registry: DataFrame,
    scope: Sequence[str] = (),
    visitor: Sequence[str] = ("ip",),
    model: str = "last",
) -> DataFrame:
    """Exact revenue and purchases per (scope, domain, keyword), zero totals kept."""
    purchases = attributed_hits(valid_hits, registry, scope, visitor, model)
    return revenue_by_keyword(drop_unattributed(purchases), scope)


def keyword_revenue(
    valid_hits: DataFrame,
    registry: DataFrame,
    scope: Sequence[str] = (),
    visitor: Sequence[str] = ("ip",),
    model: str = "last",
) -> DataFrame:
    """Non-zero exact totals per (scope, domain, keyword): the report before display."""
    return drop_zero_revenue(keyword_totals(valid_hits, registry, scope, visitor, model))


# Reference SQL (DuckDB dialect) for the same pipeline, over views named after
# the tables. Queries compose their own reference SQL from these CTEs and
# tests compare the Spark results with it.

_HIT_LIST = ", ".join(HIT_COLUMNS)
_REQUIRED_ARRAY = "[" + ", ".join(f"'{c}'" for c in HIT_COLUMNS) + "]"
_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def sql_number(expr: str, cast: str) -> str:
    """DuckDB: ``expr`` trimmed and read as ``cast`` when it is a decimal number, else NULL."""
    trimmed = _TRIM.format(x=expr)
    return f"(CASE WHEN regexp_matches({trimmed}, {_NUMBER}) THEN TRY_CAST({trimmed} AS {cast}) END)"


def sql_revenue(expr: str) -> str:
    """DuckDB: exact sum of the fourth ';' field over the ',' pieces of a product list."""
    amount = sql_number("string_split(p, ';')[4]", "DECIMAL(24,6)")
    return (
        f"CAST(list_sum(list_transform(string_split(coalesce({expr}, ''), ','), "
        f"lambda p: coalesce({amount}, 0::DECIMAL(24,6)))) AS DECIMAL(24,6))"
    )


def sql_decode(expr: str) -> str:
    """DuckDB: form-decode, keeping a '%' without two hex digits literal."""
    protected = f"regexp_replace({expr}, '%([0-9a-fA-F]{{2}})', chr(1) || '\\1', 'g')"
    escaped = f"replace(replace({protected}, '%', '%25'), chr(1), '%')"
    return f"url_decode(replace({escaped}, '+', ' '))"


def valid_hits_sql(extra: str = "") -> str:
    """CTE ``valid``: rows of files with a complete header, null fields as ''."""
    filled = ", ".join(f"coalesce(h.{c}, '') AS {c}" for c in HIT_COLUMNS)
    return (
        f"valid AS (SELECT {filled}, h.source_file{extra} FROM hit_log h "
        f"WHERE h.source_file IN (SELECT file_path FROM raw_files "
        f"WHERE list_has_all(header, {_REQUIRED_ARRAY})))"
    )


def touched_sql(source: str, name: str = "touched", keep: str = "") -> str:
    """CTE ``name``: ``source`` rows plus hit_time, base_domain, se_domain, se_keyword."""
    stripped = r"regexp_replace(regexp_replace(lower(coalesce(s.referrer, '')), '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g')"
    host = r"regexp_extract(s._ref, '^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#]*@)?([^/?#:]*)', 1)"
    query = r"regexp_extract(s._ref, '^[^?#]*\?([^#]*)', 1)"
    value = (
        "list_filter(string_split(s._qs, '&'), lambda x: starts_with(x, e.query_param || '=') "
        "AND length(x) > length(e.query_param) + 1)[1]"
    )
    return (
        f"{name}_s0 AS (SELECT s.*, {stripped} AS _ref FROM {source} s), "
        f"{name}_s1 AS (SELECT s.*, {host} AS _host, {query} AS _qs FROM {name}_s0 s), "
        f"{name}_s2 AS (SELECT s.*, CASE WHEN s._host LIKE '%.%' "
        f"THEN regexp_extract(s._host, '[^.]*\\.[^.]*$', 0) ELSE s._host END AS base_domain FROM {name}_s1 s), "
        f"{name}_s3 AS (SELECT s.*, e.se_domain, e.query_param, {value} AS _val "
        f"FROM {name}_s2 s LEFT JOIN engine_registry e ON s.base_domain = e.se_domain), "
        f"{name} AS (SELECT s.* EXCLUDE (_ref, _host, _qs, _val), "
        f"{sql_number('s.hit_time_gmt', 'DOUBLE')} AS hit_time, "
        f"CASE WHEN s._val IS NOT NULL THEN {sql_decode('substr(s._val, length(s.query_param) + 2)')} END "
        f"AS se_keyword FROM {name}_s3 s)"
    )


def carried_sql(source: str, name: str = "carried", visitor: str = "ip", model: str = "last") -> str:
    """CTE ``name``: ``source`` rows plus touch_domain / touch_keyword per visitor."""
    order = "hit_time ASC NULLS LAST, se_domain ASC NULLS LAST, se_keyword ASC NULLS LAST"
    if model == "last":
        frame = f"PARTITION BY {visitor} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        fn = "last_value"
    else:
        frame = (
            f"PARTITION BY {visitor} ORDER BY {order} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        fn = "first_value"
    return (
        f"{name} AS (SELECT *, {fn}(se_domain IGNORE NULLS) OVER ({frame}) AS touch_domain, "
        f"{fn}(se_keyword IGNORE NULLS) OVER ({frame}) AS touch_keyword FROM {source})"
    )


def attribution_sql(scope: str = "", visitor: str = "ip", model: str = "last") -> str:
    """``WITH`` clause ending in CTE ``purchases``: distinct purchase hits with touch and revenue.

    ``scope`` is a SQL expression over valid hits (aliased ``scope``) that keeps
    de-duplication and attribution apart per value.
    """
    extra = f", {scope} AS scope" if scope else ""
    keys = f"{_HIT_LIST}, scope" if scope else _HIT_LIST
    part = f"scope, {visitor}" if scope else visitor
    return (
        "WITH " + valid_hits_sql(extra) + ", "
        f"dist AS (SELECT DISTINCT {keys} FROM valid), "
        + touched_sql("dist") + ", "
        + carried_sql("touched", visitor=part, model=model) + ", "
        "purchases AS (SELECT *, " + sql_revenue("product_list") + " AS revenue, "
        "(touch_domain IS NOT NULL AND touch_keyword IS NOT NULL) AS attributed FROM carried "
        "WHERE list_contains(string_split(event_list, ','), '1')) "
    )


def report_sql(scope: str = "", visitor: str = "ip", model: str = "last", scope_name: str = "collector") -> str:
    """Reference SQL of the formatted keyword revenue report."""
    keep = f"scope AS {scope_name}, " if scope else ""
    group = "scope, " if scope else ""
    return attribution_sql(scope, visitor, model) + (
        f"SELECT {keep}touch_domain AS search_engine_domain, touch_keyword AS search_keyword, "
        "CAST(round_even(sum(revenue), 2) AS VARCHAR) AS revenue FROM purchases WHERE attributed "
        f"GROUP BY {group}touch_domain, touch_keyword HAVING sum(revenue) <> 0"
    )
