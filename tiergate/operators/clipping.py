"""Sigma clipping: iteratively remove outliers far from their group's mean until none remain.

The input is a frequency table of integer values. All arithmetic uses integers, so a value exactly
on the threshold is retained. Low-cardinality groups are clipped to convergence within a single
task. High-cardinality groups use one Spark aggregation per pass.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.operators.lookup import lookup
from tiergate.session import register_pickle_by_value
from tiergate.settings import HOT_KEY_ROWS
from tiergate.sources.scratch import materialize_with_metrics
from tiergate.sources.sizing import is_broadcastable

register_pickle_by_value(__name__)

_RESULT_COLUMNS = ("passes", "kept_rows", "discarded_rows", "low", "high")
_HALF_WORD_BITS = 30


def sigma_clip(counts: DataFrame, key: str, deviations: int = 3) -> DataFrame:
    """Sigma-clip a materialized table of non-null ``key``, ``value`` and ``count``.

    Expects one row per key and value. For each key, returns the number of ``passes`` that removed
    outliers, ``kept_rows``, ``discarded_rows``, and the ``low`` and ``high`` retained values.
    """
    if is_broadcastable(counts):
        return _clip_in_tasks(counts, key, deviations)
    groups_df = counts.groupBy(key).agg(
        F.count("*").alias("width"),
        F.sum("count").alias("all_rows"),
        F.min("value").alias("floor"),
        F.max("value").alias("ceiling"),
    )
    is_large = F.col("width") > HOT_KEY_ROWS.of(counts.sparkSession)
    large_groups_df, (num_large_groups,) = materialize_with_metrics(
        groups_df.filter(is_large), F.count("*")
    )
    results = [
        _clip_in_tasks(
            lookup(counts, large_groups_df, [key], "left_anti"), key, deviations
        )
    ]
    if num_large_groups:
        results += _clip_by_aggregates(counts, large_groups_df, key, deviations)
    return reduce(DataFrame.unionByName, results)


def _allowed_range(
    row_count: int, total: int, sum_sq: int, deviations: int
) -> tuple[int, int]:
    """Return the min and max integers within ``deviations`` standard deviations of the mean."""
    scaled_margin = isqrt(deviations**2 * (row_count * sum_sq - total**2))
    return -((scaled_margin - total) // row_count), (total + scaled_margin) // row_count


def _clip_in_tasks(counts: DataFrame, key: str, deviations: int) -> DataFrame:
    sorted_pairs = F.sort_array(F.collect_list(F.struct("value", "count"))).alias(
        "sorted"
    )
    groups_df = (
        counts.groupBy(key)
        .agg(sorted_pairs)
        .select(key, "sorted.value", "sorted.count")
    )
    return _apply_per_group(
        groups_df, ["value", "count"], partial(_clip_group, deviations), _RESULT_COLUMNS
    )


def _clip_group(
    deviations: int, values: list[int], counts: list[int]
) -> tuple[int, ...]:
    """Clip one sorted group. Retained values are contiguous, so prefix sums give their moments."""
    sums = [
        list(
            accumulate(
                (n * v**power for v, n in zip(values, counts, strict=True)), initial=0
            )
        )
        for power in range(3)
    ]
    start, stop, passes = 0, len(values), 0
    while True:
        row_count, total, sum_sq = (prefix[stop] - prefix[start] for prefix in sums)
        low, high = _allowed_range(row_count, total, sum_sq, deviations)
        if low <= values[start] and values[stop - 1] <= high:
            return (
                passes,
                row_count,
                sums[0][-1] - row_count,
                values[start],
                values[stop - 1],
            )
        start, stop = bisect_left(values, low, start, stop), bisect_right(
            values, high, start, stop
        )
        passes += 1


def _clip_by_aggregates(
    counts: DataFrame, groups_df: DataFrame, key: str, deviations: int
) -> list[DataFrame]:
    """Return one DataFrame per pass, with the results of the groups that converged in that pass."""
    # Split values into high and low bits so that the sum of squares does not overflow.
    upper = F.shiftright("value", _HALF_WORD_BITS)
    lower = F.col("value").bitwiseAND(2**_HALF_WORD_BITS - 1)
    terms = (F.lit(1), F.col("value"), upper * upper, upper * lower, lower * lower)
    sums = F.array(
        *(F.sum(F.col("count").cast("decimal(38,0)") * term) for term in terms)
    )
    has_outliers = (F.col("low") < F.col("floor")) | (F.col("high") > F.col("ceiling"))

    results: list[DataFrame] = []
    unconverged = True
    while unconverged:
        moments_df = (
            lookup(
                counts,
                groups_df.select(key, "all_rows", "floor", "ceiling"),
                [key],
                "inner",
            )
            .filter(F.col("value").between(F.col("floor"), F.col("ceiling")))
            .groupBy(key, "all_rows")
            .agg(
                F.sum("count").alias("kept_rows"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                sums.alias("sums"),
            )
        )
        ranges_df = _apply_per_group(
            moments_df,
            ["sums"],
            partial(_allowed_range_from_sums, deviations),
            ("from", "to"),
        )
        new_bounds = {
            "floor": F.greatest("from", "low"),
            "ceiling": F.least("to", "high"),
        }
        bounds_df, (unconverged,) = materialize_with_metrics(
            ranges_df.withColumns(new_bounds), F.count_if(has_outliers)
        )
        metrics = {
            "passes": F.lit(len(results)),
            "discarded_rows": F.col("all_rows") - F.col("kept_rows"),
        }
        results.append(
            bounds_df.filter(~has_outliers)
            .withColumns(metrics)
            .select(key, *_RESULT_COLUMNS)
        )
        groups_df = bounds_df.filter(has_outliers)
    return results


def _allowed_range_from_sums(deviations: int, sums: list) -> tuple[int, int]:
    row_count, total, upper_sq, cross_term, lower_sq = map(int, sums)
    sum_sq = (
        (upper_sq << 2 * _HALF_WORD_BITS)
        + (2 * cross_term << _HALF_WORD_BITS)
        + lower_sq
    )
    return _allowed_range(row_count, total, sum_sq, deviations)


def _apply_per_group(
    groups_df: DataFrame,
    input_cols: list[str],
    func: Callable,
    output_cols: tuple[str, ...],
) -> DataFrame:
    """Replace ``input_cols`` with the results of ``func`` in a table with one row per group.

    Runs in Python because the calculations need arbitrary-precision integers.
    """
    keep_cols = [name for name in groups_df.columns if name not in input_cols]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = zip(*batch.select(input_cols).columns, strict=True)
            results = [func(*(cell.as_py() for cell in row)) for row in rows]
            output_arrays = [
                pa.array(column, pa.int64()) for column in zip(*results, strict=True)
            ]
            yield pa.record_batch(
                batch.select(keep_cols).columns + output_arrays,
                names=[*keep_cols, *output_cols],
            )

    placeholders = (F.lit(None).cast("long").alias(name) for name in output_cols)
    return groups_df.mapInArrow(
        map_batches, groups_df.select(*keep_cols, *placeholders).schema
    )
