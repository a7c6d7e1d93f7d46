"""Recommend designs ordered by similar buyers.

Scoring every buyer-design pair, or counting design co-occurrences per buyer, scales quadratically.
Instead, buyers and designs are assigned to clusters (``taste``) by alternating label propagation
(Barber, "Modularity and community detection in bipartite networks", 2007). Designs are ranked once
per cluster, and each buyer gets the top designs it has not ordered. Every step is linear in the
number of distinct buyer-design pairs and independent of row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.predicates import all_not_null
from starforge.operators.frames import repartition_for_explode
from starforge.operators.joins import lookup
from starforge.operators.ordered import with_running_totals
from starforge.session import truncate_lineage

BUYER, DESIGN = "counterparty_id", "design_id"

# Added to ranks in the global list so that they sort after every rank in a cluster's list.
_FALLBACK_RANK_OFFSET = 2**62

# Rank lookups are split into buckets of this size to spread very large buyers across tasks.
_RANK_BUCKET_SIZE = 256


def _select_top_cluster(votes: DataFrame, node_col: str) -> DataFrame:
    """Assign each node the cluster (``taste``) whose ``count`` most exceeds its expected count.

    Subtracting the expected count stops a popular design from pulling every node into one cluster.
    """
    node_totals = votes.groupBy(node_col).agg(F.sum("count").alias("own"))
    cluster_totals = votes.groupBy("taste").agg(F.sum("count").alias("overall"))
    expected_count = F.col("own") * (
        F.col("overall") / votes.agg(F.sum("count")).scalar()
    )
    return (
        lookup(lookup(votes, cluster_totals, "taste"), node_totals, node_col)
        .withColumn("shortfall", expected_count - F.col("count"))
        .groupBy(node_col)
        .agg(F.min_by("taste", F.struct("shortfall", "taste")).alias("taste"))
    )


def assign_buyer_clusters(pairs: DataFrame, passes: int) -> DataFrame:
    """Assign each buyer a cluster (``taste``), seeded from its most over-represented design."""
    clusters = _select_top_cluster(pairs.withColumnRenamed(DESIGN, "taste"), BUYER)
    for source_col, target_col in [(BUYER, DESIGN), (DESIGN, BUYER)] * passes:
        votes = lookup(pairs, clusters, source_col).groupBy(target_col, "taste").count()
        clusters = _select_top_cluster(truncate_lineage(votes), target_col)
    return truncate_lineage(clusters)


def _cluster_and_global_list_keys() -> Column:
    """Return the keys of a row's cluster list and the global list, which has a null ``taste``."""
    return F.array(F.struct("taste"), F.struct(F.lit(None).cast("long").alias("taste")))


def _rank_designs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute each design's rank (``place``) within each ``list``, by descending buyer count."""
    popularity = (
        lookup(pairs, clusters, BUYER)
        .withColumn("list", F.explode(_cluster_and_global_list_keys()))
        .groupBy("list.taste", DESIGN)
        .agg((-F.count("*")).alias("most_buyers_first"))
    )
    ranked = with_running_totals(
        popularity, ["taste"], ["most_buyers_first", DESIGN], {"place": F.lit(1)}
    )
    return ranked.select("taste", F.struct("taste").alias("list"), "place", DESIGN)


def recommend_new_designs(
    pairs: DataFrame, clusters: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's top ``count`` new designs from its cluster's list, then the global list.

    A buyer that has ordered n designs needs at most the top n + ``count`` ranks of a list, so only
    those are joined. The global list is used only if the cluster's list is shorter than that.
    """
    rankings = _rank_designs(pairs, clusters)
    list_lengths = rankings.groupBy("taste").agg(F.count("*").alias("length"))
    num_lists = F.when(F.col("length") >= F.col("depth"), 1).otherwise(2)
    rank_buckets = (
        pairs.groupBy(BUYER)
        .agg((F.count("*") + count).alias("depth"))
        .join(lookup(clusters, list_lengths, "taste"), BUYER)
        .withColumn(
            "list", F.explode(F.slice(_cluster_and_global_list_keys(), 1, num_lists))
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANK_BUCKET_SIZE)))
        )
    )
    last_rank = F.least("depth", F.col("first") + (_RANK_BUCKET_SIZE - 1))
    candidate_ranks = repartition_for_explode(rank_buckets, BUYER, "first").select(
        BUYER, "list", F.explode(F.sequence("first", last_rank)).alias("place")
    )
    preference = F.col("place") + F.when(
        F.isnull("list.taste"), _FALLBACK_RANK_OFFSET
    ).otherwise(0)
    position = F.row_number().over(Window.partitionBy(BUYER).orderBy("preference"))
    # Spark's size estimate ignores the rows added by exploding ranks, so prevent a broadcast join.
    return (
        lookup(candidate_ranks, rankings.hint("merge"), ["list", "place"], "inner")
        .groupBy(BUYER, DESIGN)
        .agg(F.min(preference).alias("preference"))
        .join(pairs, [BUYER, DESIGN], "left_anti")
        .select(BUYER, position.alias("position"), DESIGN)
        .filter(F.col("position") <= count)
    )


def recommend_designs(orders: DataFrame, count: int = 5, passes: int = 1) -> DataFrame:
    """Rank each buyer's top ``count`` designs among those that only other buyers have ordered."""
    pairs = truncate_lineage(
        orders.filter(all_not_null(BUYER, DESIGN)).groupBy(BUYER, DESIGN).count()
    )
    return recommend_new_designs(pairs, assign_buyer_clusters(pairs, passes), count)
