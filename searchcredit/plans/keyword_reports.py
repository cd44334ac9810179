"""Keyword revenue reports and their attribution variants.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
input is always the valid hits of the delivered files (``load_hits``), with
repeated hits counted once per scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions.clock import utc_date
from searchcredit.operators import report as report_ops
from searchcredit.operators.hits import load_hits
from searchcredit.plans import pipeline
from searchcredit.schema import MONEY_TYPE, SOURCE_FILE
from searchcredit.sources.tables import HitTables

PURCHASE_DETAIL_COLUMNS = (
    "ip", "hit_time_gmt", "event_list", "product_list", "user_agent", "page_url",
    "touch_domain", "touch_keyword", "revenue",
)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = HitTables(spark, tables_dir)
    return load_hits(t.hit_log, t.raw_files), t.engine_registry


def report_rows(totals: DataFrame, keep=()) -> DataFrame:
    """Display rows of non-zero totals, in report order."""
    shown = report_ops.drop_zero_revenue(totals)
    return report_ops.format_report(shown.orderBy(*keep, *report_ops.rank_order()), keep)


def keyword_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per search engine and keyword, each purchase credited to the latest search touch."""
    hits, registry = _inputs(spark, tables_dir)
    return report_rows(pipeline.keyword_totals(hits, registry))


def attributed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct purchase hit with its carried touch, revenue and attributed flag."""
    hits, registry = _inputs(spark, tables_dir)
    rows = pipeline.attributed_purchases(hits, registry)
    return rows.select(*PURCHASE_DETAIL_COLUMNS, "attributed")


def drop_unattributed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases credited to a search touch with both a domain and a keyword."""
    hits, registry = _inputs(spark, tables_dir)
    rows = report_ops.drop_unattributed(pipeline.attributed_hits(hits, registry))
    return rows.select(*PURCHASE_DETAIL_COLUMNS)


def revenue_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue and purchases per (domain, keyword), zero totals kept."""
    hits, registry = _inputs(spark, tables_dir)
    return pipeline.keyword_totals(hits, registry)


def drop_zero_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword groups with a non-zero exact total."""
    hits, registry = _inputs(spark, tables_dir)
    return pipeline.keyword_revenue(hits, registry)


def rank_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero keyword groups numbered by revenue, highest first, ties by domain and keyword."""
    hits, registry = _inputs(spark, tables_dir)
    return report_ops.rank_by_revenue(pipeline.keyword_revenue(hits, registry))


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked keyword groups with display headers and two-decimal revenue text."""
    hits, registry = _inputs(spark, tables_dir)
    ranked = report_ops.rank_by_revenue(pipeline.keyword_revenue(hits, registry))
    return report_ops.format_report(ranked, keep=["position"])


def keyword_revenue_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword revenue report with each purchase credited to the visitor's first touch."""
    hits, registry = _inputs(spark, tables_dir)
    return report_rows(pipeline.keyword_totals(hits, registry, model="first"))


def ip_agent_keyword_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero keyword revenue with a visitor identified by address and browser text."""
    hits, registry = _inputs(spark, tables_dir)
    totals = pipeline.keyword_revenue(hits, registry, visitor=("ip", "user_agent"))
    return totals.select("se_domain", "se_keyword", "revenue")


def collector_of(path_col: str) -> F.Column:
    """Second '/'-separated segment of a delivered file path (the collector folder)."""
    return F.get(F.split(F.col(path_col), "/"), 1)


def keyword_revenue_by_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword revenue report per collector, each collector's files one scope."""
    hits, registry = _inputs(spark, tables_dir)
    scoped = hits.withColumn("collector", collector_of(SOURCE_FILE))
    totals = pipeline.keyword_totals(scoped, registry, scope=["collector"])
    return report_rows(totals, keep=["collector"])


def keyword_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero revenue per UTC purchase day and keyword; attribution uses all earlier hits."""
    hits, registry = _inputs(spark, tables_dir)
    purchases = report_ops.drop_unattributed(pipeline.attributed_hits(hits, registry))
    daily = purchases.groupBy(
        utc_date("hit_time").alias("day"),
        F.col("touch_domain").alias("se_domain"),
        F.col("touch_keyword").alias("se_keyword"),
    ).agg(F.sum("revenue").cast(MONEY_TYPE).alias("revenue"))
    return report_ops.drop_zero_revenue(daily)


# Default window: the first 31 days from 2026-03-01 00:00 UTC, as epoch seconds.
DEFAULT_WINDOW_START = 1772323200
DEFAULT_WINDOW_END = DEFAULT_WINDOW_START + 31 * 86400


def keyword_revenue_window(
    spark: SparkSession,
    tables_dir: str,
    start: float = DEFAULT_WINDOW_START,
    end: float = DEFAULT_WINDOW_END,
) -> DataFrame:
    """The report over purchases with start <= time < end, crediting searches from before start."""
    hits, registry = _inputs(spark, tables_dir)
    purchases = report_ops.drop_unattributed(pipeline.attributed_hits(hits, registry))
    inside = purchases.where((F.col("hit_time") >= start) & (F.col("hit_time") < end))
    return report_rows(report_ops.revenue_by_keyword(inside))


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-touch against first-touch exact totals per (domain, keyword), and the shift."""
    hits, registry = _inputs(spark, tables_dir)
    last = pipeline.keyword_totals(hits, registry, model="last").select(
        "se_domain", "se_keyword", F.col("revenue").alias("last_touch_revenue")
    )
    first = pipeline.keyword_totals(hits, registry, model="first").select(
        "se_domain", "se_keyword", F.col("revenue").alias("first_touch_revenue")
    )
    zero = F.lit(0).cast(MONEY_TYPE)
    both = last.join(first, ["se_domain", "se_keyword"], "full_outer")
    lt = F.coalesce("last_touch_revenue", zero)
    ft = F.coalesce("first_touch_revenue", zero)
    return both.select(
        "se_domain",
        "se_keyword",
        lt.alias("last_touch_revenue"),
        ft.alias("first_touch_revenue"),
        (ft - lt).cast(MONEY_TYPE).alias("shift"),
    )


def engine_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed revenue, purchases and distinct keywords per search engine domain."""
    hits, registry = _inputs(spark, tables_dir)
    purchases = report_ops.drop_unattributed(pipeline.attributed_hits(hits, registry))
    return purchases.groupBy(F.col("touch_domain").alias("se_domain")).agg(
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("touch_keyword").alias("keywords"),
    )


def purchase_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all purchase revenue = attributed + unattributed, and report = attributed.

    Purchase rows and report groups are stacked and summed in one aggregate,
    so the two sides are computed independently and meet without a join.
    """
    hits, registry = _inputs(spark, tables_dir)
    purchases = pipeline.attributed_purchases(hits, registry).select(
        F.lit(True).alias("is_purchase"), "attributed", "revenue"
    )
    groups = pipeline.keyword_revenue(hits, registry).select(
        F.lit(False).alias("is_purchase"), F.lit(None).cast("boolean").alias("attributed"), "revenue"
    )
    rows = purchases.unionByName(groups)
    zero = F.lit(0).cast(MONEY_TYPE)
    purchase = F.col("is_purchase")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), zero).cast(MONEY_TYPE)

    return rows.agg(
        F.count_if(purchase).alias("purchases"),
        F.count_if(purchase & F.col("attributed")).alias("attributed_purchases"),
        total(purchase).alias("total_revenue"),
        total(purchase & F.col("attributed")).alias("attributed_revenue"),
        total(purchase & ~F.col("attributed")).alias("unattributed_revenue"),
        total(~purchase).alias("report_revenue"),
    )


# Reference SQL (DuckDB) stating what each query above returns.

_DETAIL = ", ".join(PURCHASE_DETAIL_COLUMNS)
_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(hit_time / 86400) AS INTEGER))"

KEYWORD_REVENUE_REPORT_SQL = pipeline.report_sql()
KEYWORD_REVENUE_FIRST_TOUCH_SQL = pipeline.report_sql(model="first")
KEYWORD_REVENUE_BY_COLLECTOR_SQL = pipeline.report_sql(scope="split_part(h.source_file, '/', 2)")
ATTRIBUTED_PURCHASES_SQL = pipeline.attribution_sql() + f"SELECT {_DETAIL}, attributed FROM purchases"
DROP_UNATTRIBUTED_SQL = pipeline.attribution_sql() + f"SELECT {_DETAIL} FROM purchases WHERE attributed"
_TOTALS = (
    "totals AS (SELECT touch_domain AS se_domain, touch_keyword AS se_keyword, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue, count(*) AS purchases "
    "FROM purchases WHERE attributed GROUP BY 1, 2)"
)
REVENUE_BY_KEYWORD_SQL = pipeline.attribution_sql() + ", " + _TOTALS + " SELECT * FROM totals"
DROP_ZERO_REVENUE_SQL = pipeline.attribution_sql() + ", " + _TOTALS + " SELECT * FROM totals WHERE revenue <> 0"
RANK_BY_REVENUE_SQL = pipeline.attribution_sql() + ", " + _TOTALS + (
    " SELECT row_number() OVER (ORDER BY revenue DESC, se_domain, se_keyword) AS position, "
    "se_domain, se_keyword, revenue FROM totals WHERE revenue <> 0"
)
FORMAT_REPORT_SQL = pipeline.attribution_sql() + ", " + _TOTALS + (
    " SELECT row_number() OVER (ORDER BY revenue DESC, se_domain, se_keyword) AS position, "
    "se_domain AS search_engine_domain, se_keyword AS search_keyword, "
    "CAST(round_even(revenue, 2) AS VARCHAR) AS revenue FROM totals WHERE revenue <> 0"
)
IP_AGENT_KEYWORD_REVENUE_SQL = pipeline.attribution_sql(visitor="ip, user_agent") + (
    "SELECT touch_domain AS se_domain, touch_keyword AS se_keyword, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue FROM purchases WHERE attributed "
    "GROUP BY 1, 2 HAVING sum(revenue) <> 0"
)
KEYWORD_REVENUE_BY_DAY_SQL = pipeline.attribution_sql() + (
    f"SELECT {_DAY_SQL} AS day, touch_domain AS se_domain, touch_keyword AS se_keyword, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue FROM purchases WHERE attributed "
    "GROUP BY 1, 2, 3 HAVING sum(revenue) <> 0"
)
KEYWORD_REVENUE_WINDOW_SQL = pipeline.attribution_sql() + (
    "SELECT touch_domain AS search_engine_domain, touch_keyword AS search_keyword, "
    "CAST(round_even(sum(revenue), 2) AS VARCHAR) AS revenue FROM purchases WHERE attributed "
    f"AND hit_time >= {DEFAULT_WINDOW_START} AND hit_time < {DEFAULT_WINDOW_END} "
    "GROUP BY 1, 2 HAVING sum(revenue) <> 0"
)
ATTRIBUTION_MODEL_COMPARISON_SQL = (
    "WITH last AS (" + pipeline.attribution_sql() + "SELECT touch_domain d, touch_keyword k, "
    "sum(revenue) r FROM purchases WHERE attributed GROUP BY 1, 2), "
    "first AS (" + pipeline.attribution_sql(model="first") + "SELECT touch_domain d, touch_keyword k, "
    "sum(revenue) r FROM purchases WHERE attributed GROUP BY 1, 2) "
    "SELECT coalesce(l.d, f.d) AS se_domain, coalesce(l.k, f.k) AS se_keyword, "
    "CAST(coalesce(l.r, 0) AS DECIMAL(24,6)) AS last_touch_revenue, "
    "CAST(coalesce(f.r, 0) AS DECIMAL(24,6)) AS first_touch_revenue, "
    "CAST(coalesce(f.r, 0) - coalesce(l.r, 0) AS DECIMAL(24,6)) AS shift "
    "FROM last l FULL OUTER JOIN first f ON l.d = f.d AND l.k = f.k"
)
ENGINE_REVENUE_TOTALS_SQL = pipeline.attribution_sql() + (
    "SELECT touch_domain AS se_domain, CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue, "
    "count(*) AS purchases, count(DISTINCT touch_keyword) AS keywords "
    "FROM purchases WHERE attributed GROUP BY 1"
)
PURCHASE_REVENUE_RECONCILIATION_SQL = pipeline.attribution_sql() + ", " + _TOTALS + (
    " SELECT (SELECT count(*) FROM purchases) AS purchases, "
    "(SELECT count(*) FROM purchases WHERE attributed) AS attributed_purchases, "
    "(SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(24,6)) FROM purchases) AS total_revenue, "
    "(SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(24,6)) FROM purchases WHERE attributed) "
    "AS attributed_revenue, "
    "(SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(24,6)) FROM purchases WHERE NOT attributed) "
    "AS unattributed_revenue, "
    "(SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(24,6)) FROM totals WHERE revenue <> 0) "
    "AS report_revenue"
)


def file_report(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """The keyword revenue report of one delivered file alone (default: the least file path).

    A file whose header lacks a required name fails with the missing names; a
    file without a ``raw_files`` row is a missing-file error.
    """
    from searchcredit.operators.hits import header_missing
    from searchcredit.schema import MissingColumnsError

    t = HitTables(spark, tables_dir)
    files = t.raw_files
    chosen = files.where(F.col("file_path") == file) if file else files.orderBy("file_path").limit(1)
    entry = chosen.select("file_path", header_missing("header").alias("missing")).first()
    if entry is None:
        raise FileNotFoundError(f"no delivered file {file!r}")
    if entry["missing"]:
        raise MissingColumnsError(entry["missing"], where=entry["file_path"])
    hits = t.hit_log.where(F.col(SOURCE_FILE) == entry["file_path"])
    from searchcredit.operators.hits import fill_empty
    from searchcredit.schema import HIT_COLUMNS

    return report_rows(pipeline.keyword_totals(fill_empty(hits.select(*HIT_COLUMNS, SOURCE_FILE)), t.engine_registry))


FILE_REPORT_SQL = pipeline.report_sql().replace(
    "WHERE h.source_file IN (SELECT file_path FROM raw_files",
    "WHERE h.source_file = (SELECT min(file_path) FROM raw_files) AND h.source_file IN "
    "(SELECT file_path FROM raw_files",
)


def file_day_of(source_file: str = SOURCE_FILE):
    """Column: the date segment (third '/'-separated part) of a delivered file's path."""
    return F.try_to_date(F.get(F.split(F.col(source_file), "/"), 2))


def day_reports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-day keyword totals (each day's files one scope) and the days of the valid files."""
    from searchcredit.operators.hits import valid_files

    t = HitTables(spark, tables_dir)
    hits, registry = _inputs(spark, tables_dir)
    scoped = hits.withColumn("file_day", file_day_of())
    totals = pipeline.keyword_revenue(scoped, registry, scope=["file_day"])
    days = valid_files(t.raw_files).select(file_day_of("file_path").alias("file_day"))
    return totals, days


def report_history_upsert(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Per-day keyword reports merged into a history table, then the table's rows.

    A day that is loaded again replaces its earlier rows, so the table holds each day's report once.
    """
    from searchcredit.session import new_scratch_path
    from searchcredit.sources.history import ReportHistory

    history = ReportHistory(spark, history_path or new_scratch_path(spark, "report-history"))
    totals, days = day_reports(spark, tables_dir)
    history.merge_days(totals, days)
    return history.read()


REPORT_HISTORY_UPSERT_SQL = pipeline.attribution_sql(scope="TRY_CAST(split_part(h.source_file, '/', 3) AS DATE)") + (
    "SELECT scope AS file_day, touch_domain AS se_domain, touch_keyword AS se_keyword, "
    "CAST(sum(revenue) AS DECIMAL(24,6)) AS revenue FROM purchases WHERE attributed "
    "GROUP BY 1, 2, 3 HAVING sum(revenue) <> 0"
)
