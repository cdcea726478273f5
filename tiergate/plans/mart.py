"""A star schema of clean sales for BI tools, with enforced referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.errors import IntegrityError
from tiergate.functions.clock import date_of
from tiergate.functions.numbers import total
from tiergate.functions.text import folded
from tiergate.operators.lookup import lookup
from tiergate.sales import sale_value
from tiergate.session import run_concurrently
from tiergate.sources.publication import Snapshot, open_publication
from tiergate.sources.scratch import materialize, temporary_scratch
from tiergate.sources.sizing import ensure_size_known
from tiergate.sources.tiers import Tiers
from tiergate.stewardship.customers import merge_resolution

FACTS = "sales"
PRODUCTS = "products"
ACCOUNTS = "accounts"

_FOREIGN_KEYS = {"product_id": PRODUCTS, "account_id": ACCOUNTS}


def load_sales_mart(
    tiers: Tiers, catalog: DataFrame, accounts: DataFrame, destination: str
) -> Snapshot:
    """Atomically replace the mart's three tables after validating them against the clean tier.

    Each clean sale becomes one fact row. It references the lowest product ID matching its product
    name, and the surviving account for the lowest account ID matching its email address. Either
    foreign key is null if there is no match.
    """
    spark = catalog.sparkSession
    revision = open_publication(spark, destination).revise()
    with temporary_scratch(spark):
        tables = {
            FACTS: _build_fact_table(tiers.clean, catalog, accounts),
            PRODUCTS: catalog,
            ACCOUNTS: accounts.filter(F.isnull("merged_into")).drop("merged_into"),
        }
        run_concurrently(
            spark, lambda name: revision.replace(name, tables[name]), tables
        )
    if errors := find_integrity_errors(revision, tiers.clean):
        raise IntegrityError("; ".join(errors))
    return revision.commit()


def find_integrity_errors(mart: Snapshot, clean: DataFrame) -> list[str]:
    """Return errors for orphaned foreign keys and totals that don't match the clean tier."""
    facts, errors = mart.read(FACTS), []
    for key, table in _FOREIGN_KEYS.items():
        orphans = (
            facts.select(key)
            .dropna()
            .distinct()
            .join(mart.read(table), key, "left_anti")
        )
        if count := orphans.count():
            errors.append(f"{count} values of {key} are not in {table}")
    actual = tuple(facts.agg(F.count("*"), total("revenue")).first())
    expected = tuple(clean.agg(F.count("*"), total(sale_value())).first())
    if actual != expected:
        errors.append(
            "{} sales worth {} should be {} worth {}".format(*actual, *expected)
        )
    return errors


def _build_fact_table(
    clean: DataFrame, catalog: DataFrame, accounts: DataFrame
) -> DataFrame:
    product_key = folded("product_name").alias("product")
    email_key = folded("customer_email").alias("address")
    product_lookup = catalog.groupBy(product_key).agg(
        F.min("product_id").alias("product_id")
    )
    first_accounts = accounts.groupBy(email_key).agg(
        F.min("account_id").alias("account_id")
    )
    account_lookup = first_accounts.join(
        merge_resolution(accounts), "account_id"
    ).select("address", F.col("surviving_id").alias("account_id"))
    sale_date = date_of("transaction_date").alias("sale_date")
    revenue = sale_value().alias("revenue")
    sales = clean.select(
        "transaction_id", sale_date, product_key, email_key, "quantity", revenue
    )
    with_accounts = lookup(sales, materialize(account_lookup), ["address"])
    joined = lookup(
        with_accounts, ensure_size_known(product_lookup), ["product"], probe=sales
    )
    return joined.select(
        "transaction_id", "sale_date", *_FOREIGN_KEYS, "quantity", "revenue"
    )
