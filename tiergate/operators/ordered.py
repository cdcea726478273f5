"""Window functions that stay parallel on skewed data.

A standard window sorts each group in a single task. Regular groups are still handled that way, but
hot groups are range-partitioned into consecutive slices. Each slice is windowed independently and
then combined with the carry-over from preceding slices. The carry table has at most one row per
slice plus one per hot group, so it scales with the partition count rather than the data volume.

Large inputs are scanned more than once. Pass ``store=True`` to materialize the input first if it is
a narrow or expensive extract of a larger table.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tiergate.operators.skew import hot_key_filter
from tiergate.settings import shuffle_partitions
from tiergate.sources.scratch import materialize
from tiergate.sources.sizing import is_broadcastable

_SLICE = "_slice"
_SLICES_PER_PARTITION = 3

Order = Sequence[Column | str]


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
    store: bool = False,
) -> DataFrame:
    """Add a cumulative ``running_<name>`` and a group ``total_<name>`` for each non-null amount.

    Rows that tie on ``order_by`` are accumulated one at a time, so summing 1 gives a row number.
    """

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = _window(partition_cols, order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return input_df.withColumns(
            {
                f"running_{name}": F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
            | {
                f"total_{name}": F.sum(amount).over(full_window)
                for name, amount in amounts.items()
            }
        )

    regular_df, sliced_df = _slice_hot_groups(df, keys, order_by, store)
    result_df = apply_window(regular_df, keys)
    if sliced_df is None:
        return result_df

    slice_window = _window(keys, [_SLICE])
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums_df = sliced_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(a).alias(n) for n, a in amounts.items())
    )
    carry_df = sums_df.select(
        *keys,
        _SLICE,
        *(
            F.sum(name)
            .over(_preceding_rows_window(slice_window))
            .alias(f"_before_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in amounts),
    )
    adjusted_sums = {}
    for name in amounts:
        data_type = result_df.schema[f"total_{name}"].dataType
        offset = F.coalesce(f"_before_{name}", F.lit(0))
        adjusted_sums[f"running_{name}"] = (F.col(f"running_{name}") + offset).cast(
            data_type
        )
        adjusted_sums[f"total_{name}"] = F.col(f"_all_{name}").cast(data_type)
    hot_df = _join_slice_carry(
        apply_window(_repartition_slices(sliced_df), [*keys, _SLICE]), carry_df, keys
    ).withColumns(adjusted_sums)
    return result_df.unionByName(hot_df.select(*result_df.columns))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    store: bool = False,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of the group, in ascending order."""

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = _preceding_rows_window(_window(partition_cols, order_by))
        return input_df.withColumn(
            output_col, F.last(value, ignorenulls=True).over(window)
        )

    regular_df, sliced_df = _slice_hot_groups(df, keys, order_by, store)
    result_df = apply_window(regular_df, keys)
    if sliced_df is None:
        return result_df

    carry_value = F.last("_last", ignorenulls=True).over(
        _preceding_rows_window(_window(keys, [_SLICE]))
    )
    last_values_df = sliced_df.groupBy(*keys, _SLICE).agg(
        F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias("_last")
    )
    carry_df = last_values_df.select(*keys, _SLICE, carry_value.alias("_carried"))
    hot_df = _join_slice_carry(
        apply_window(_repartition_slices(sliced_df), [*keys, _SLICE]), carry_df, keys
    )
    hot_df = hot_df.withColumn(output_col, F.coalesce(output_col, "_carried"))
    return result_df.unionByName(hot_df.select(*result_df.columns))


def _window(partition_cols: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*order_by)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order, store: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular groups and hot groups (if any), tagging the latter by slice."""
    if is_broadcastable(df):
        return df, None
    if store:
        df = materialize(df)
    is_hot = hot_key_filter(df, keys)
    if is_hot is None:
        return df, None
    # Use the input partition ID as the last sort key so that even identical rows can be split.
    # Range bounds are sampled, so materialize the slices to keep them consistent across reads.
    sliced_df = (
        df.filter(is_hot)
        .withColumn(_SLICE, F.spark_partition_id())
        .repartitionByRange(_slice_count(df), *keys, *order_by, _SLICE)
        .withColumn(_SLICE, F.spark_partition_id())
    )
    return df.filter(~is_hot), materialize(sliced_df)


def _slice_count(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _repartition_slices(sliced_df: DataFrame) -> DataFrame:
    """Repartition explicitly, as hot rows compress so well that AQE would coalesce the slices."""
    return sliced_df.repartition(_slice_count(sliced_df), _SLICE)


def _join_slice_carry(
    sliced_df: DataFrame, carry_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    renames = {name: f"_carry_{name}" for name in (*keys, _SLICE)}
    join_condition = reduce(
        and_, (F.col(left).eqNullSafe(F.col(right)) for left, right in renames.items())
    )
    return sliced_df.join(
        F.broadcast(carry_df.withColumnsRenamed(renames)), join_condition
    )
