"""Functional dependency strength between a table's columns, without shuffling every column pair."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.operators.skew import hot_key_filter

# A synthetic constant column, used as both a determinant and a dependent field.
CONSTANT = "_constant"

_COUNT_COLUMNS = ("determinant", "field", "key", "nearby")


def count_pairwise_agreements(
    encoded_df: DataFrame,
    high_cardinality_cols: Sequence[str],
    range_cols: Collection[str],
) -> DataFrame:
    """Return exact counts of ``agreeing`` rows for all ordered pairs of integer columns.

    Within each ``determinant`` group, the rows holding the mode of ``field`` count as agreeing,
    except for the first. For ``range_cols``, the most frequent range of three consecutive values is
    used instead of the mode. Pairs with no agreeing rows are omitted, as are self-pairs of
    ``high_cardinality_cols``.

    Rows are shuffled once per high-cardinality column, which must not be in ``range_cols``, and its
    pairs are counted within those partitions in both directions. The remaining columns are paired
    from pre-aggregated counts of their value combinations. ``encoded_df`` is scanned several times,
    so it should be materialized.
    """
    col_names = [*encoded_df.columns, CONSTANT]
    count_dfs = []
    remaining_cols = list(encoded_df.columns)

    def build_entry(name: str, offset: int = 0) -> Column:
        value = F.lit(0).cast("long") if name == CONSTANT else F.col(name) + offset
        fields = {
            "column": F.lit(col_names.index(name)),
            "value": value,
            "is_own": F.lit(offset == 0),
        }
        return F.struct(
            *(expr.alias(field_name) for field_name, expr in fields.items())
        )

    def count_pairs(
        df: DataFrame, determinant: Column, key: Column, weight: Column
    ) -> DataFrame:
        offsets = {
            name: (-1, 0, 1) if name in range_cols else (0,)
            for name in (*remaining_cols, CONSTANT)
        }
        dependents = F.array(
            *(build_entry(name, offset) for name in offsets for offset in offsets[name])
        )
        pairs_df = df.select(
            determinant.alias("determinant"),
            key.alias("key"),
            weight.alias("weight"),
            F.inline(dependents).alias("field", "value", "is_own"),
        ).filter(F.col("is_own") | F.isnotnull("value"))
        return pairs_df.groupBy("determinant", "field", "key", "value").agg(
            F.sum("weight").alias("nearby"),
            F.sum(F.when(F.col("is_own"), F.col("weight"))).alias("own"),
        )

    for name in high_cardinality_cols:
        remaining_cols.remove(name)
        for subset_df in _partition_by_repeated_value(encoded_df, name):
            pair_counts_df = count_pairs(
                subset_df, F.lit(col_names.index(name)), F.col(name), F.lit(1)
            )
            count_dfs.append(_add_reversed_pairs(pair_counts_df))
    determinants = F.inline(
        F.array(*map(build_entry, (*remaining_cols, CONSTANT)))
    ).alias("_lead", "_key", "_is_own")
    combinations_df = (
        encoded_df.groupBy(*remaining_cols)
        .agg(F.count("*").alias("_rows"))
        .select("*", determinants)
    )
    pair_counts_df = count_pairs(
        combinations_df, F.col("_lead"), F.col("_key"), F.col("_rows")
    )

    repeated_df = reduce(
        DataFrame.union, count_dfs, pair_counts_df.select(*_COUNT_COLUMNS)
    ).filter(F.col("nearby") > 1)
    mode_counts_df = repeated_df.groupBy("determinant", "field", "key").agg(
        F.max("nearby").alias("rows")
    )
    pair_names = (
        F.lit(col_names)[F.col(role)].alias(role) for role in ("determinant", "field")
    )
    return mode_counts_df.groupBy(*pair_names).agg(
        F.sum(F.col("rows") - 1).alias("agreeing")
    )


def _partition_by_repeated_value(
    encoded_df: DataFrame, key_col: str
) -> list[DataFrame]:
    """Return the rows whose key occurs more than once, partitioned by that key.

    Hot-key rows are returned as a separate, unshuffled DataFrame, to be aggregated map-side first.
    """
    is_hot_key = hot_key_filter(encoded_df, [key_col])
    non_hot_df = encoded_df if is_hot_key is None else encoded_df.filter(~is_hot_key)
    counted_df = non_hot_df.withColumn(
        "_sharers", F.count("*").over(Window.partitionBy(key_col))
    )
    repeated_df = counted_df.filter(F.col("_sharers") > 1)
    return (
        [repeated_df]
        if is_hot_key is None
        else [repeated_df, encoded_df.filter(is_hot_key)]
    )


def _add_reversed_pairs(counts_df: DataFrame) -> DataFrame:
    column_mapping = zip(
        ("field", "determinant", "value", "own"), _COUNT_COLUMNS, strict=True
    )
    reversed_pair = F.struct(
        *(F.col(source).alias(target) for source, target in column_mapping)
    )
    return counts_df.select(F.inline(F.array(F.struct(*_COUNT_COLUMNS), reversed_pair)))
