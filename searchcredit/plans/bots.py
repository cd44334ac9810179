"""Hits likely made by crawlers or scripts, so reports can leave them out.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.functions.clock import hit_time
from searchcredit.plans import pipeline
from searchcredit.plans.traffic import valid_distinct_hits
from searchcredit.schema import HIT_COLUMNS
from searchcredit.sources.tables import HitTables

# Words that crawler, monitoring and scripting clients put in their agent text (matched case-insensitively).
BOT_AGENT_PATTERN = r"bot|crawl|spider|slurp|curl|wget|python|httpclient|headless|phantom|scrapy|go-http|java/|libwww|okhttp"
# More hits than this from one address and agent within one UTC minute is machine speed.
MAX_HITS_PER_MINUTE = 60


def flag_bot_hits(hits: DataFrame, max_per_minute: int = MAX_HITS_PER_MINUTE) -> DataFrame:
    """Adds ``agent_bot``, ``rate_bot`` and ``is_bot`` to hits (twelve text columns).

    ``agent_bot``: the agent text is empty or names a crawler or script.
    ``rate_bot``: the hit's (address, agent) pair made more than
    ``max_per_minute`` hits in the hit's UTC minute; hits without a readable
    time are never rate-flagged. The rate window is partitioned by (address,
    agent, minute), so its largest partition is one pair's minute; hits without
    a readable time are spread by a hash of the row.
    """
    agent = F.lower(F.col("user_agent"))
    minute = F.floor(hit_time("hit_time_gmt") / 60)
    spread = F.when(F.col("_minute").isNull(), F.xxhash64(*HIT_COLUMNS))
    per_minute = Window.partitionBy("ip", "user_agent", "_minute", spread)
    timed = hits.withColumn("_minute", minute)
    rate = F.when(F.col("_minute").isNotNull(), F.count(F.lit(1)).over(per_minute) > max_per_minute).otherwise(False)
    flagged = timed.withColumn("agent_bot", (F.col("user_agent") == "") | agent.rlike(BOT_AGENT_PATTERN)).withColumn(
        "rate_bot", rate
    )
    return flagged.withColumn("is_bot", F.col("agent_bot") | F.col("rate_bot")).drop("_minute")


def bot_hit_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid distinct hit with its bot flags."""
    hits = valid_distinct_hits(HitTables(spark, tables_dir))
    return flag_bot_hits(hits).select(*HIT_COLUMNS, "agent_bot", "rate_bot", "is_bot")


_VALID_DISTINCT = "WITH " + pipeline.valid_hits_sql() + ", dist AS (SELECT DISTINCT " + ", ".join(HIT_COLUMNS) + " FROM valid)"
_MINUTE = f"floor({pipeline.sql_number('hit_time_gmt', 'DOUBLE')} / 60)"
BOT_HIT_DETECTION_SQL = _VALID_DISTINCT + (
    f", m AS (SELECT *, {_MINUTE} AS minute FROM dist), "
    "f AS (SELECT *, (user_agent = '' OR regexp_matches(lower(user_agent), "
    f"'{BOT_AGENT_PATTERN}')) AS agent_bot, "
    f"coalesce(minute IS NOT NULL AND count(*) OVER (PARTITION BY ip, user_agent, minute) > {MAX_HITS_PER_MINUTE}, "
    "false) AS rate_bot FROM m) "
    f"SELECT {', '.join(HIT_COLUMNS)}, agent_bot, rate_bot, agent_bot OR rate_bot AS is_bot FROM f"
)
