"""How far keyword reports are off: refunds charged to other keywords, and searches that came in another file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions.commerce import piece_amount, piece_field, product_pieces
from searchcredit.operators.hits import load_hits, valid_files
from searchcredit.operators.refunds import refunded_sales
from searchcredit.plans import pipeline
from searchcredit.schema import HIT_COLUMNS, MONEY_TYPE, SOURCE_FILE
from searchcredit.session import frozen
from searchcredit.sources.tables import HitTables


def refund_corrected_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword revenue with each refund charged to the keyword that earned the sale it takes back.

    The plain report charges a refund to the visitor's latest search before it, which may
    have nothing to do with the returned product.
    """
    t = HitTables(spark, tables_dir)
    purchases = pipeline.attributed_hits(load_hits(t.hit_log, t.raw_files), t.engine_registry)
    piece = F.explode(product_pieces("product_list")).alias("piece")
    pieces = purchases.select("ip", "hit_time", "touch_domain", "touch_keyword", piece).select(
        "ip", "hit_time", "touch_domain", "touch_keyword",
        piece_field("piece", 0).alias("category"), piece_field("piece", 1).alias("product"), piece_amount("piece").alias("revenue"),
    )
    pieces = frozen(pieces)
    none, one = F.lit(0).cast(MONEY_TYPE), F.lit(1)
    reported = pieces.select("touch_domain", "touch_keyword", F.col("revenue").alias("reported"), F.col("revenue").alias("corrected"), F.lit(0).alias("matched"))
    # A matched refund is taken off its own touch and charged to that of the sale.
    moves = F.array(
        F.struct(F.col("refund_touch").alias("touch"), F.col("amount").alias("corrected"), F.lit(0).alias("matched")),
        F.struct(F.col("sale_touch").alias("touch"), (-F.col("amount")).alias("corrected"), one.alias("matched")),
    )
    moved = refunded_sales(pieces).select(F.inline(moves)).select("touch.*", none.alias("reported"), "corrected", "matched")
    complete = "touch_domain is not null and touch_keyword is not null"
    return (
        reported.unionByName(moved)
        .where(complete)
        .groupBy(F.col("touch_domain").alias("se_domain"), F.col("touch_keyword").alias("se_keyword"))
        .agg(
            F.sum("reported").cast(MONEY_TYPE).alias("reported_revenue"),
            F.sum("corrected").cast(MONEY_TYPE).alias("corrected_revenue"),
            F.sum("matched").alias("refunds_matched"),
        )
    )


def file_report_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, the revenue that its own report misses or credits to another keyword than the full report.

    A file's report knows only the searches in that file; those of the same visitor in earlier files are lost to it.
    """
    t = HitTables(spark, tables_dir)
    hits = load_hits(t.hit_log, t.raw_files)
    # A touch depends only on the visitor, the time and the hit's own search.
    known_by = ["ip", "hit_time_gmt", "referrer"]
    whole = pipeline.attributed_hits(hits, t.engine_registry).groupBy(*known_by).agg(
        F.first(F.struct("touch_domain", "touch_keyword")).alias("full")
    )
    own = pipeline.attributed_hits(hits, t.engine_registry, scope=[SOURCE_FILE]).select(
        SOURCE_FILE, *known_by, "revenue", F.struct("touch_domain", "touch_keyword").alias("own")
    )
    complete = lambda touch: F.col(f"{touch}.touch_domain").isNotNull() & F.col(f"{touch}.touch_keyword").isNotNull()
    total = lambda condition: F.sum(F.when(condition, F.col("revenue")))
    per_file = own.join(whole, known_by).groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").alias("revenue"),
        total(complete("full") & ~complete("own")).alias("lost_revenue"),
        total(complete("full") & complete("own") & (F.col("full") != F.col("own"))).alias("moved_revenue"),
    )
    files = valid_files(t.raw_files).distinct().join(per_file, "file_path", "left")
    money = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(MONEY_TYPE).alias(name)
    return files.select(
        "file_path", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"), *map(money, ("revenue", "lost_revenue", "moved_revenue"))
    )


_HIT_LIST = ", ".join(HIT_COLUMNS)

FILE_REPORT_SHORTFALL_SQL = (
    f"WITH whole AS ({pipeline.attribution_sql()} SELECT {_HIT_LIST}, touch_domain AS d, touch_keyword AS k, attributed AS f FROM purchases), "
    f"own AS ({pipeline.attribution_sql(scope='h.source_file')} SELECT * FROM purchases), "
    f"both_touches AS (SELECT * FROM own JOIN whole USING ({_HIT_LIST})) "
    "SELECT r.file_path, count(b.ip) AS purchases, CAST(coalesce(sum(revenue), 0) AS DECIMAL(24,6)) AS revenue, "
    "CAST(coalesce(sum(revenue) FILTER (f AND NOT attributed), 0) AS DECIMAL(24,6)) AS lost_revenue, "
    "CAST(coalesce(sum(revenue) FILTER (f AND attributed AND (d <> touch_domain OR k <> touch_keyword)), 0) AS DECIMAL(24,6)) AS moved_revenue "
    "FROM (SELECT DISTINCT file_path FROM raw_files "
    f"WHERE list_has_all(header, [{', '.join(repr(c) for c in HIT_COLUMNS)}])) r LEFT JOIN both_touches b ON b.scope = r.file_path GROUP BY 1"
)
