"""Referrer operators: normalizing, base domains, engine lookup and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions import referrers as R
from searchcredit.schema import DEFAULT_ENGINES


def default_registry(spark: SparkSession) -> DataFrame:
    """The built-in engine registry as a DataFrame (se_domain, query_param).

    Inline SQL values: Spark knows their size, so the join with hits needs no shuffle.
    """
    rows = ", ".join(f"('{domain}', '{param}')" for domain, param in sorted(DEFAULT_ENGINES.items()))
    return spark.sql(f"SELECT * FROM VALUES {rows} AS engines(se_domain, query_param)")


def normalize_referrers(df: DataFrame) -> DataFrame:
    """Adds ``referrer_norm``: lower-cased referrer, missing as empty text."""
    return df.withColumn("referrer_norm", R.normalized_referrer("referrer"))


def extract_referrer_domains(df: DataFrame) -> DataFrame:
    """Adds ``base_domain``: the last two labels of the referrer's lower-cased host."""
    return df.withColumn("base_domain", R.base_domain("referrer"))


def classify_search_engines(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``se_domain`` and ``query_param`` when the base domain is a registered engine.

    A left join against the registry (broadcast when Spark's size statistics allow): sub-domains fold
    into their engine, country domains and unknown engines give nulls.
    """
    reg = registry.select(F.col("se_domain").alias("_engine"), F.col("query_param").alias("_param"))
    with_domain = df.withColumn("_base", R.base_domain("referrer"))
    joined = with_domain.join(reg, with_domain["_base"] == reg["_engine"], "left")
    return joined.withColumnRenamed("_engine", "se_domain").withColumnRenamed("_param", "query_param").drop("_base")


def extract_search_keywords(df: DataFrame, registry: DataFrame, keep_param: bool = False) -> DataFrame:
    """Adds the hit's own search touch: ``se_domain`` and decoded ``se_keyword``.

    Non-engine referrers give (null, null); an engine referral without a usable
    keyword value gives (domain, null).
    """
    classified = classify_search_engines(df, registry)
    out = classified.withColumn(
        "se_keyword",
        F.when(F.col("se_domain").isNotNull(), R.search_keyword("referrer", F.col("query_param"))),
    )
    return out if keep_param else out.drop("query_param")
