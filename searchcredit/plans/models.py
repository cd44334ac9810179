"""Predictive and relevance analyses: revenue forecast, purchase propensity, keyword-product match.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
(the propensity model trains when called).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.functions.clock import utc_date
from searchcredit.functions.commerce import event_tokens, has_event, piece_amount, piece_field, product_pieces
from searchcredit.operators.report import drop_unattributed
from searchcredit.plans import pipeline
from searchcredit.plans.traffic import valid_distinct_hits
from searchcredit.operators.hits import load_hits
from searchcredit.schema import MONEY_TYPE
from searchcredit.session import frozen
from searchcredit.sources.tables import HitTables

FORECAST_HORIZON_DAYS = 7

# Share of all hits that lies before the propensity model's cut-off time.
HISTORY_SHARE = 0.75

# Shop events counted as a visitor's history features, by code.
HISTORY_EVENTS = {"1": "purchases", "2": "product_views", "10": "cart_opens", "11": "checkouts", "12": "cart_adds", "13": "cart_removes", "14": "cart_views"}

# Letters and digits make up a token; everything else separates tokens.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"


def _attributed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = HitTables(spark, tables_dir)
    return drop_unattributed(pipeline.attributed_hits(load_hits(t.hit_log, t.raw_files), t.engine_registry))


def keyword_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's attributed revenue of every attributed keyword, from its whole daily history."""
    purchases = _attributed_purchases(spark, tables_dir).select(
        F.col("touch_domain").alias("se_domain"), F.col("touch_keyword").alias("se_keyword"), "hit_time", "revenue"
    )
    return forecast_revenue(purchases)


def forecast_revenue(purchases: DataFrame) -> DataFrame:
    """Forecast per keyword from purchases (se_domain, se_keyword, hit_time, revenue).

    A least-squares line is fitted to the keyword's revenue on each trading day (a day
    with any attributed purchase) and carried on for the next seven. Trading days are
    numbered without gaps, so one stray date adds one day and doesn't stretch the
    history. Days on which a keyword sold nothing count as zero; they add nothing to
    the sums of y and x*y, so no calendar rows are generated. A keyword whose purchases
    all lack a readable time has no revenue on any day: its forecast is 0.
    """
    daily = frozen(
        purchases.groupBy("se_domain", "se_keyword", utc_date("hit_time").alias("day")).agg(
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue")
        )
    )
    # One row per calendar day, so numbering them in one task is cheap at any scale.
    days = daily.where(F.col("day").isNotNull()).select("day").distinct()
    numbered = days.withColumn("x", F.row_number().over(Window.orderBy("day")) - 1)
    n, last_day = days.agg(F.count(F.lit(1)), F.max("day")).first()
    on_day = F.col("x").isNotNull()
    y = F.when(on_day, F.col("revenue").cast("double")).otherwise(0.0)
    sums = daily.join(numbered, "day", "left").groupBy("se_domain", "se_keyword").agg(
        F.sum(y).alias("sy"),
        F.sum(y * F.coalesce("x", F.lit(0))).alias("sxy"),
        F.sum("revenue").cast(MONEY_TYPE).alias("history_revenue"),
        F.count_if(on_day).alias("revenue_days"),
    )
    sx, sxx = n * (n - 1) / 2.0, (n - 1) * n * (2 * n - 1) / 6.0
    spread = n * sxx - sx * sx
    slope = (F.lit(float(n)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(spread) if spread else F.lit(0.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(float(max(n, 1)))
    ahead = sum(range(n, n + FORECAST_HORIZON_DAYS))
    return sums.select(
        "se_domain",
        "se_keyword",
        F.lit(last_day).cast("date").alias("last_day"),
        F.lit(n).cast("long").alias("history_days"),
        "revenue_days",
        "history_revenue",
        slope.alias("trend_per_day"),
        (F.lit(float(FORECAST_HORIZON_DAYS)) * intercept + slope * F.lit(float(ahead))).alias("forecast_next_week"),
    )


def visitor_history(hits: DataFrame, cutoff: float) -> DataFrame:
    """Per visitor: activity before ``cutoff`` (features) and whether they purchased from then on (label).

    ``hits`` hold ip, hit_time, pagename, event_list, se_domain and se_keyword. Hits
    without a readable time count for neither, but their visitors are listed.
    """
    tokens = event_tokens("event_list")
    earlier = F.coalesce(F.col("hit_time") < cutoff, F.lit(False))
    later = F.coalesce(F.col("hit_time") >= cutoff, F.lit(False))
    counts = [F.count_if(earlier & F.array_contains(tokens, code)).alias(name) for code, name in HISTORY_EVENTS.items()]
    return hits.groupBy("ip").agg(
        F.count_if(earlier).alias("hits"),
        F.count_if(earlier & F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull()).alias("searches"),
        F.count_if(earlier & F.col("se_domain").isNotNull()).alias("engine_referrals"),
        F.approx_count_distinct(F.when(earlier, F.col("pagename")), 0.02).alias("pages"),
        *counts,
        F.max((later & has_event("event_list")).cast("double")).alias("label"),
    )


FEATURES = ("hits", "searches", "engine_referrals", "pages", *HISTORY_EVENTS.values())


def purchase_propensity_model(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Each visitor's chance of purchasing after a cut-off time, from what they did before it.

    A logistic regression over log-scaled activity counts. The cut-off lies after
    three quarters of all hits. Of the visitors known by then, 80% train the model
    (``split`` = train) and the rest measure it (held_out); visitors without earlier
    hits are scored from an empty history (new).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    t = HitTables(spark, tables_dir)
    hits = pipeline.with_own_touch(valid_distinct_hits(t), t.engine_registry)
    cutoff = hits.agg(F.percentile_approx("hit_time", HISTORY_SHARE)).first()[0]
    history = visitor_history(hits, cutoff if cutoff is not None else 0.0)
    split = (
        F.when(F.col("hits") == 0, "new")
        .when(F.pmod(F.xxhash64("ip", F.lit(seed)), F.lit(10)) < 8, "train")
        .otherwise("held_out")
    )
    logged = history.select(
        "ip", "label", split.alias("split"), *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES]
    )
    # Frozen once: training reads it many times.
    visitors = frozen(logged)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(visitors.where(F.col("split") == "train"))
    return model.transform(visitors).select(
        "ip", "label", vector_to_array("probability")[1].alias("probability"), "split"
    )


def _tokens(text) -> F.Column:
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SEPARATOR)
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def keyword_product_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attributed keyword and bought product: how many words they share, and the revenue.

    Keyword and product (category and name) are split into lower-case
    letter-and-digit tokens; ``shared_tokens`` counts common tokens,
    ``jaccard`` is common over all distinct tokens, ``matched`` says any
    token is shared. A keyword whose revenue comes from unmatched products
    is a weak keyword.
    """
    purchases = _attributed_purchases(spark, tables_dir).where(F.col("product_list") != "")
    pieces = purchases.select(
        F.col("touch_domain").alias("se_domain"),
        F.col("touch_keyword").alias("se_keyword"),
        F.explode(product_pieces("product_list")).alias("_p"),
    )
    per_product = pieces.groupBy(
        "se_domain", "se_keyword", piece_field("_p", 0).alias("category"), piece_field("_p", 1).alias("product")
    ).agg(F.sum(piece_amount("_p")).cast(MONEY_TYPE).alias("revenue"), F.count(F.lit(1)).alias("pieces"))
    kw = _tokens(F.col("se_keyword"))
    prod = _tokens(F.concat_ws(" ", F.col("category"), F.col("product")))
    shared = F.size(F.array_intersect(kw, prod))
    union = F.size(F.array_union(kw, prod))
    return per_product.select(
        "se_domain",
        "se_keyword",
        "category",
        "product",
        "pieces",
        "revenue",
        shared.alias("shared_tokens"),
        F.when(union > 0, shared / union).otherwise(F.lit(0.0)).alias("jaccard"),
        (shared > 0).alias("matched"),
    )
