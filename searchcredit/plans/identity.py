"""Visitor identity: addresses linked through shared browser texts.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.operators.components import connected_components
from searchcredit.plans.traffic import valid_distinct_hits
from searchcredit.sources.tables import HitTables


def visitor_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty address: its group (connected through shared user agents), size and agents.

    Nodes are addresses and agent texts; every hit with both non-empty links
    its two. Node ids are assigned once and frozen with a checkpoint.
    """
    hits = valid_distinct_hits(HitTables(spark, tables_dir))
    ips = hits.where(F.col("ip") != "").select(F.lit(0).alias("kind"), F.col("ip").alias("text"))
    agents = hits.where(F.col("user_agent") != "").select(F.lit(1).alias("kind"), F.col("user_agent").alias("text"))
    from searchcredit.session import scratch_root

    scratch_root(spark)
    nodes = ips.unionByName(agents).distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    ip_ids = nodes.where(F.col("kind") == 0).select(F.col("text").alias("ip"), F.col("id").alias("src"))
    agent_ids = nodes.where(F.col("kind") == 1).select(F.col("text").alias("user_agent"), F.col("id").alias("dst"))
    links = hits.where((F.col("ip") != "") & (F.col("user_agent") != "")).select("ip", "user_agent").distinct()
    edges = links.join(ip_ids, "ip").join(agent_ids, "user_agent").select("src", "dst")
    found = connected_components(edges)
    labelled = nodes.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "kind", "text", F.coalesce("component", "id").alias("component")
    )
    groups = labelled.groupBy("component").agg(
        F.min(F.when(F.col("kind") == 0, F.col("text"))).alias("group_ip"),
        F.count_if(F.col("kind") == 0).alias("group_size"),
        F.count_if(F.col("kind") == 1).alias("agents"),
    )
    return (
        labelled.where(F.col("kind") == 0)
        .join(groups, "component")
        .select(F.col("text").alias("ip"), "group_ip", "group_size", "agents")
    )
