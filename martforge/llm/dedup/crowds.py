"""Cliques of near duplicates that are close enough to a common centre to skip pairwise comparison.

A clique (the ``crowd`` column) of ``g`` nodes needs ``g`` comparisons with its centre instead of ``g * g`` pairwise
comparisons. Its nodes are still compared with every candidate outside the clique, so no link is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from martforge.operators.skew import salted_join
from martforge.workspace import Stage


def summarise_clique_links(cliques: DataFrame, stage: Stage) -> DataFrame:
    """Build link summaries from ``node, count, crowd`` rows, treating each clique as fully connected."""
    aggregations = [
        count("*").alias("count"),
        F.sum("count").alias("copies"),
        F.min("node").alias("parent"),
    ]
    clique_stats = stage(
        cliques.groupBy("crowd").agg(*aggregations).where(col("count") > 1)
    )
    joined = salted_join(
        cliques, clique_stats.drop("count"), "crowd", clique_stats, ["node"]
    )
    return joined.select(
        "node", "parent", (col("copies") - col("count")).alias("n_links")
    )


def between_crowds(
    assignments: DataFrame, cliques: DataFrame, stage: Stage
) -> DataFrame:
    """Regroup ``node, group, is_member`` rows to exclude only the probe-member pairs within the same clique."""
    with_cliques = stage(
        assignments.join(cliques.select("node", "crowd"), "node", "left")
    )
    is_member = col("is_member")
    clique = col("crowd")
    # Use a struct so that rows with a null clique still have a non-null key.
    subgroup_key = struct("group", "crowd")
    subgroups = collect_set(when(is_member, subgroup_key)).alias("parts")
    groups = stage(
        with_cliques.groupBy("group").agg(count("*").alias("count"), subgroups)
    )
    probes = salted_join(
        with_cliques.where(~is_member), groups.drop("count"), "group", groups, ["node"]
    )
    subgroup_probes = probes.withColumn("group", explode("parts")).drop("parts")
    cross_clique_probes = subgroup_probes.where(
        coalesce(clique != col("group.crowd"), lit(True))
    )
    return (
        with_cliques.where(is_member)
        .withColumn("group", subgroup_key)
        .unionByName(cross_clique_probes)
        .drop("crowd")
    )
