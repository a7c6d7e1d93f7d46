"""Duplicate detection for locations and counterparties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.measures import total
from starforge.functions.predicates import all_not_null
from starforge.functions.text import ascii_fold, empty_to_null
from starforge.operators.components import find_connected_components
from starforge.operators.edit_distance import find_similar_pairs
from starforge.operators.frames import union_all
from starforge.operators.joins import lookup, tiled_join
from starforge.session import truncate_lineage

_AREA_COLUMNS = ["city", "postal_code", "country"]


def find_near_duplicate_locations(address: DataFrame) -> DataFrame:
    """Return all address id pairs in the same area whose first lines are within edit distance 2.

    Matching ignores ASCII case and surrounding spaces. Address lines are deduplicated before
    matching, and only the matches are expanded back to ids, using a tiled join.
    """
    locations = address.filter(all_not_null("address_id")).select(
        "address_id", "address_line_1", *_AREA_COLUMNS
    )
    for name in locations.columns[1:]:
        locations = locations.filter(F.trim(name) != "").withColumn(
            name, ascii_fold(F.col(name))
        )
    locations = truncate_lineage(
        locations.toDF("id", "text", *_AREA_COLUMNS).distinct()
    )
    line_counts = locations.groupBy(*_AREA_COLUMNS, "text").count()
    exact_matches = line_counts.filter(F.col("count") > 1).select(
        *_AREA_COLUMNS,
        "text",
        F.col("text").alias("other_text"),
        F.lit(0).alias("distance")
    )
    matches = find_similar_pairs(line_counts.drop("count"), _AREA_COLUMNS).unionByName(
        exact_matches
    )
    left = lookup(locations, matches, [*_AREA_COLUMNS, "text"], "inner")
    right = locations.toDF("other_id", "other_text", *_AREA_COLUMNS)
    is_exact_match = F.col("distance") == 0
    left_id = F.col("id")
    right_id = F.col("other_id")
    return (
        tiled_join(left, right, [*_AREA_COLUMNS, "other_text"])
        .filter((left_id < right_id) | (~is_exact_match & (left_id > right_id)))
        .groupBy(
            F.least("id", "other_id").alias("location_id"),
            F.greatest("id", "other_id").alias("other_location_id"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _build_edges_by_attribute(counterparties: DataFrame, attribute: str) -> DataFrame:
    """Link each id to the minimum id with the same ``attribute``: one edge per row, not per pair."""
    nodes = counterparties.select(attribute, "counterparty_id").dropna()
    min_ids = nodes.groupBy(attribute).agg(
        F.min("counterparty_id").alias("smallest_id")
    )
    return lookup(nodes, min_ids, attribute, "inner").drop(attribute)


def counterparty_groups(counterparty: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Group counterparties into connected components by shared legal name or legal address."""
    normalized_name = F.regexp_replace(
        ascii_fold(F.col("counterparty_legal_name")), " +", " "
    )
    counterparties = counterparty.filter(all_not_null("counterparty_id")).withColumn(
        "name", empty_to_null(normalized_name)
    )
    edges = union_all(
        _build_edges_by_attribute(counterparties, attribute)
        for attribute in ("name", "legal_address_id")
    )
    members = (
        counterparties.select("counterparty_id")
        .distinct()
        .join(
            find_connected_components(edges).toDF("counterparty_id", "root"),
            "counterparty_id",
            "left",
        )
        .select(
            "counterparty_id", F.coalesce("root", "counterparty_id").alias("group_id")
        )
    )
    group_stats = (
        members.join(
            sales_order.groupBy("counterparty_id").count(), "counterparty_id", "left"
        )
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), total("count").alias("group_order_rows"))
    )
    return lookup(members, group_stats, "group_id").select(
        "counterparty_id", *group_stats.columns
    )
