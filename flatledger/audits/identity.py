"""Entity resolution for complexes whose sales are stored under multiple names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from flatledger.functions.text import name_key
from flatledger.market.sales import COMPLEX_KEY
from flatledger.operators.components import connected_components
from flatledger.sources.scratch import materialize


def complex_name_variants(trades: DataFrame) -> DataFrame:
    """Return names with multiple spellings in a district, each with its most frequent spelling."""
    most_frequent = F.min(struct((-col("count")).alias("negated_count"), "apt_name"))
    return (
        trades.groupBy(*COMPLEX_KEY)
        .count()
        .withColumn("name_key", name_key("apt_name"))
        .where(col("name_key") != "")
        .groupBy("lawd_cd", "name_key")
        .agg(
            count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
            most_frequent["apt_name"].alias("main_name"),
            F.max("count").alias("main_rows"),
        )
        .where(col("spelling_count") > 1)
    )


def complex_identity_clusters(trades: DataFrame) -> DataFrame:
    """Cluster each district's complex names into components linked by shared ``apt_seq`` values.

    Names that share an ``apt_seq`` are linked to the minimum name instead of pairwise, so the edge
    count never exceeds the number of distinct name-ID pairs.
    """
    name_id_counts = materialize(
        trades.where(col("apt_name") != "").groupBy(*COMPLEX_KEY, "apt_seq").count(),
        "names",
    )
    names_with_id = name_id_counts.where(col("apt_seq") != "")
    names_with_hub = _with_group_aggregates(
        names_with_id, ["lawd_cd", "apt_seq"], F.min("apt_name").alias("hub")
    )
    edges = names_with_hub.select(*COMPLEX_KEY, "hub").toDF("graph", "a", "b")
    components = connected_components(edges).toDF(*COMPLEX_KEY, "component")

    cluster_members = materialize(
        name_id_counts.groupBy(*COMPLEX_KEY)
        .agg(F.sum("count").alias("count"))
        .join(components, list(COMPLEX_KEY), "left")
        .withColumn("component", coalesce("component", "apt_name")),
        "members",
    )
    clusters = _with_group_aggregates(
        cluster_members,
        ["lawd_cd", "component"],
        F.min("apt_name").alias("cluster_name"),
        count("*").alias("name_count"),
        F.sum("count").alias("row_count"),
    )
    return clusters.select(*COMPLEX_KEY, "cluster_name", "name_count", "row_count")


def _with_group_aggregates(
    df: DataFrame, group_cols: list[str], *aggregates: Column
) -> DataFrame:
    # Spark splits a skewed partition only if both sides are shuffled specifically for the join.
    return df.join(
        df.groupBy(*group_cols).agg(*aggregates).hint("rebalance"), group_cols
    )
