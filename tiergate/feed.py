"""The message feed. Delivery is at least once: rows with the same ``message_id`` are copies."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.clock import timestamp_literal

ARRIVAL_ORDER = ("received_at", "message_id")


def deduplicate_messages(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per message with only the given columns, which are all that gets shuffled."""
    return feed.select("message_id", *columns).distinct()


def split_into_time_batches(feed: DataFrame, loads: int) -> Iterator[DataFrame]:
    """The feed in so many stretches of equal duration, the earliest first; none if it is empty."""
    first, last = feed.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return
    cuts = [
        timestamp_literal(first + (last - first) * step / loads)
        for step in range(1, loads)
    ]
    for start, end in zip([None, *cuts], [*cuts, None], strict=True):
        load = feed if start is None else feed.filter(F.col("received_at") > start)
        yield load if end is None else load.filter(F.col("received_at") <= end)


def effective_sale_id() -> Column:
    """The id of a sale or, if it has none, that of the message which brought it."""
    return F.coalesce("transaction_id", "message_id")


def sale_join_keys() -> dict[str, Column]:
    """Two join keys that tell sales apart without bringing all those without an id together."""
    return {"sale": effective_sale_id(), "has_id": F.isnotnull("transaction_id")}


def get_latest_messages(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The last message of each sale; a message without a transaction id is a sale of its own.

    Returns ``transaction_id``, the arrival columns and ``columns``. This is an aggregate, so a
    sale that is sent very often is reduced before the shuffle.
    """
    return get_latest_messages_with_keys(feed, columns).drop(*sale_join_keys())


def get_latest_messages_with_keys(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The latest messages with their ``sale_identity``, on which they join without a shuffle."""
    identity = sale_join_keys()
    own_id = F.when(F.col("has_id"), F.col("sale")).cast(
        feed.schema["transaction_id"].dataType
    )
    return (
        feed.withColumns(identity)
        .groupBy(*identity)
        .agg(F.max(F.struct(*ARRIVAL_ORDER, *columns)).alias("latest"))
        .select(*identity, own_id.alias("transaction_id"), "latest.*")
    )
