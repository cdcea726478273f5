"""Customer data quality: email repair, duplicate account detection and merge resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.text import (
    add_ascii_fast_path,
    folded,
    regex_full_match,
    signature,
)
from tiergate.operators.audit import REASON
from tiergate.operators.chains import resolve_chains
from tiergate.operators.components import connected_components
from tiergate.operators.lookup import lookup
from tiergate.sales import EMAIL_PATTERN, MALFORMED_EMAIL, sale_value
from tiergate.sources.sizing import ensure_size_known

PLACEHOLDER_CARDS = ("LC-0000000000",)


def get_email_candidates(accounts: DataFrame) -> DataFrame:
    """Return the count and minimum of the distinct valid account emails for each ``signature``."""
    return (
        accounts.select(F.lower("customer_email").alias("address"))
        .filter(regex_full_match("address", add_ascii_fast_path(EMAIL_PATTERN)))
        .distinct()
        .groupBy(F.nullif(signature("address"), F.lit("")).alias("signature"))
        .agg(F.count("*").alias("candidates"), F.min("address").alias("address"))
    )


def propose_email_repairs(audited: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each malformed email to the valid account emails with the same signature.

    A repair is proposed only when there is exactly one candidate.
    """
    malformed = audited.filter(F.col(REASON) == MALFORMED_EMAIL).select(
        "transaction_id",
        "customer_email",
        sale_value().alias("value"),
        signature("customer_email").alias("signature"),
    )
    is_unique_match = F.col("candidates") == 1
    return lookup(
        ensure_size_known(malformed), get_email_candidates(accounts), ["signature"]
    ).select(
        "transaction_id",
        "customer_email",
        F.coalesce("candidates", F.lit(0)).alias("candidate_count"),
        F.when(is_unique_match, F.col("address")).alias("repaired_email"),
        F.when(is_unique_match, F.col("value")).alias("recovered_value"),
    )


def cluster_accounts(
    accounts: DataFrame, placeholder_cards: Sequence[str] = PLACEHOLDER_CARDS
) -> DataFrame:
    """Cluster accounts that are transitively connected by shared emails or loyalty cards.

    The cluster ID is the smallest account ID in the cluster.
    """
    components = connected_components(_build_account_edges(accounts, placeholder_cards))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    members = lookup(components, clusters, ["component"], "inner")
    return accounts.join(members, F.col("account_id") == F.col("node"), "left").select(
        "account_id",
        F.coalesce("cluster_id", "account_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _build_account_edges(
    accounts: DataFrame, placeholder_cards: Sequence[str]
) -> DataFrame:
    """Link accounts sharing an email or card to their lowest ID, avoiding all-pairs edges."""
    card = F.when(
        ~F.col("loyalty_card").isin(*placeholder_cards), F.col("loyalty_card")
    )
    match_keys = accounts.select(
        "account_id",
        F.posexplode(F.array(folded("customer_email"), card)).alias("kind", "mark"),
    ).filter(F.col("mark") != "")
    shared_keys = (
        match_keys.groupBy("kind", "mark")
        .agg(F.min("account_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return lookup(match_keys, shared_keys, ["kind", "mark"], "inner").select(
        "account_id", "first_holder"
    )


def merge_resolution(accounts: DataFrame) -> DataFrame:
    """Follow ``merged_into`` to each surviving account, or report a cycle or a missing target."""
    is_merged = F.isnotnull("merged_into")
    survivors = accounts.filter(~is_merged).select(
        F.col("account_id").alias("end"), F.lit(True).alias("exists")
    )
    chains = resolve_chains(
        accounts.filter(is_merged).select("account_id", "merged_into")
    )
    unmerged = survivors.withColumns(
        {"node": F.col("end"), "hops": F.lit(0).cast("long")}
    )

    is_resolved = F.col("exists")
    resolution = (
        F.when(is_resolved, "resolved")
        .when(F.isnull("end"), "loop")
        .otherwise("orphaned")
    )
    return (
        lookup(chains, survivors, ["end"])
        .unionByName(unmerged)
        .select(
            F.col("node").alias("account_id"),
            resolution.alias("resolution"),
            F.when(is_resolved, F.col("end")).alias("surviving_id"),
            F.when(is_resolved, F.col("hops")).alias("hops"),
        )
    )
