"""Fuzzy matching of product names. Sales are first aggregated to distinct normalized names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.text import folded
from tiergate.operators.components import connected_components
from tiergate.operators.edit_distance import one_edit_links, within_two_edits
from tiergate.operators.lookup import lookup
from tiergate.sources.scratch import materialize


def count_spellings(sales: DataFrame) -> DataFrame:
    """Return each non-empty normalized product name as ``spelling``, with its ``row_count``."""
    spellings = sales.select(folded("product_name").alias("spelling"))
    non_empty = spellings.filter(F.col("spelling") != "")
    return non_empty.groupBy("spelling").agg(F.count("*").alias("row_count"))


def suggest_product_names(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest the nearest product within two edits, if any, for each name not in the catalog."""
    normalized = catalog.select(
        "product_id", "product_name", folded("product_name").alias("listed")
    )
    catalog_names = normalized.select(F.col("listed").alias("spelling")).distinct()
    unmatched = materialize(
        count_spellings(sales).join(catalog_names, "spelling", "left_anti")
    )

    first_product = F.min(F.struct("product_id", "product_name")).alias("product")
    candidates = normalized.groupBy("listed").agg(first_product)
    best_matches = (
        within_two_edits(unmatched.select("spelling"), "spelling", candidates, "listed")
        .groupBy("spelling")
        .agg(F.min(F.struct("distance", "product")).alias("nearest"))
    )
    return unmatched.join(best_matches, "spelling", "left").select(
        F.col("spelling").alias("unknown_name"),
        "row_count",
        "nearest.product.product_id",
        F.col("nearest.product.product_name").alias("suggested_name"),
        F.col("nearest.distance").alias("edit_distance"),
    )


def cluster_product_spellings(sales: DataFrame) -> DataFrame:
    """Cluster spellings transitively by single edits; name each cluster by its most common one."""
    # The IDs are nondeterministic, so materialize them to keep them stable for later steps.
    node_id = F.monotonically_increasing_id()
    spellings = materialize(count_spellings(sales).withColumn("node", node_id))
    components = connected_components(one_edit_links(spellings, "node", "spelling"))
    members = spellings.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
            "standard_name"
        ),
        F.count("*").alias("cluster_spellings"),
    )
    clustered = lookup(members, clusters, ["component"], "inner")
    return clustered.select(
        "spelling", "row_count", "standard_name", "cluster_spellings"
    )
