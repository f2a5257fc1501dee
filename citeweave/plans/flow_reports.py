"""Comparing the clustering tool's node flow with the flow of the current network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.operators.frames import RoundStore
from citeweave.operators.papers import cluster_rows_by_name
from citeweave.plans.graph_reports import node_flow
from citeweave.sources.tables import cluster_assignments


def _share(part: str, total: float | None) -> F.Column:
    return F.col(part) / F.lit(float(total)) if total else F.lit(None).cast("double")


def _both_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node_name, tool, in_tool, sound, graph) for every id that the tool or the network knows."""
    tool = cluster_rows_by_name(cluster_assignments(spark, tables_dir)).select("node_name", F.col("flow").cast("double").alias("tool"))
    sound = F.coalesce((F.col("tool") >= 0) & (F.col("tool") < float("inf")), F.lit(False))
    joined = tool.withColumn("sound", sound).join(node_flow(spark, tables_dir).withColumnRenamed("flow", "graph"), "node_name", "full_outer")
    return RoundStore(spark, "both-flows").put(joined)


def cluster_flow_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node, the tool's share of flow against the network's, over the nodes that both know.

    Ratios far from 1 show that the tool was given another network.
    """
    rows = _both_flows(spark, tables_dir)
    compared = F.col("sound") & F.col("graph").isNotNull()
    tool, graph = rows.where(compared).agg(F.sum("tool"), F.sum("graph")).first()
    status = F.when(F.col("sound").isNull(), "graph_only").when(F.col("graph").isNull(), "tool_only").otherwise("both")
    shares = rows.select("node_name", status.alias("status"), F.when(compared, _share("tool", tool)).alias("tool_share"),
                         F.when(compared, _share("graph", graph)).alias("graph_share"))
    return shares.withColumn("ratio", F.col("tool_share") / F.col("graph_share"))


def cluster_flow_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node, the tool's share of flow less the network's; a node that one side lacks has no flow there.

    Rows whose tool flow is missing or impossible are left out.
    """
    rows = _both_flows(spark, tables_dir).where("sound is null or sound").na.fill(0.0, ["tool", "graph"])
    tool, graph = rows.agg(F.sum("tool"), F.sum("graph")).first()
    shares = rows.select("node_name", _share("tool", tool).alias("tool_share"), _share("graph", graph).alias("graph_share"))
    return shares.withColumn("drift", F.col("tool_share") - F.col("graph_share"))
