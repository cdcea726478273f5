"""Incremental updates to tables keyed by id. Each batch touches only the buckets for its ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.operators.lookup import lookup
from tiergate.sources.publication import AppendResult, Transaction
from tiergate.sources.sizing import ensure_size_known


def get_new_records(
    txn: Transaction,
    tables: Sequence[str],
    incoming: DataFrame,
    id_col: str,
    bucket: Column,
) -> DataFrame:
    """Deduplicate incoming records by id and drop those already in any of the tables.

    Reads only the id column of the affected buckets, and only from files whose id range overlaps.
    """
    deduplicated = incoming.dropDuplicates([id_col])
    if not all(table in txn for table in tables):
        return deduplicated
    bounds = incoming.agg(F.collect_set(bucket), F.min(id_col), F.max(id_col))
    buckets, min_id, max_id = bounds.first()
    existing_ids = txn.read_together(*tables, parts=buckets).select(id_col)
    ids_in_range = existing_ids.filter(F.col(id_col).between(min_id, max_id))
    return deduplicated.join(ids_in_range, id_col, "left_anti")


def insert_new_records(
    txn: Transaction, table: str, incoming: DataFrame, id_col: str, bucket: Column
) -> AppendResult:
    """Append records with new ids to a ledger table and return only the inserted records."""
    new_records = get_new_records(txn, [table], incoming, id_col, bucket)
    return txn.append(table, new_records, bucket)


def read_key_history(
    txn: Transaction, table: str, appended: AppendResult, key: str
) -> DataFrame:
    """Read all ledger rows, existing and new, for the keys in ``appended``."""
    if len(txn.tables[table].folders(appended.parts)) == len(appended.parts):
        return appended.rows
    keys = appended.rows.select(key).distinct()
    return ensure_size_known(
        lookup(txn.read(table, appended.parts), keys, [key], "left_semi")
    )


def upsert(
    txn: Transaction,
    table: str,
    df: DataFrame,
    changes: AppendResult,
    key: str,
    bucket: Column,
) -> None:
    """Replace the stored row for each key in ``changes`` with its row in ``df``, or insert it."""
    if table in txn:
        keys = changes.rows.select(key).distinct()
        df = txn.read(table, changes.parts).join(keys, key, "left_anti").unionByName(df)
        txn.clear(table, changes.parts)
    txn.append(table, df, bucket)


def merge_counts(
    txn: Transaction, table: str, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add new counts to those in a summary table. The caller must write the result back."""
    if table not in txn:
        return counts
    measure_cols = [name for name in counts.columns if name not in keys]
    combined = txn.read(table).select(*counts.columns).unionByName(counts)
    return combined.groupBy(*keys).sum(*measure_cols).toDF(*keys, *measure_cols)
