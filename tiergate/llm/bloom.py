"""A bounded-size Bloom filter for dropping most non-matching rows before a join."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets a few bits in one cell (a 64-bit word). The filter is capped at 32 MB; beyond that,
# more keys only increase the false positive rate.
_BITS_PER_KEY = 6
_CELLS_PER_KEY = 4
_MAX_CELLS = 1 << 22
_CELL_SHIFT = 6 * _BITS_PER_KEY


def build_bloom_filter(hashes_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter's cell array from a single column of well-mixed 64-bit hashes."""
    num_cells = min(_CELLS_PER_KEY << hashes_df.count().bit_length(), _MAX_CELLS)
    by_cell = hashes_df.groupBy(_cell_index(hashes_df[0], num_cells).alias("cell"))
    cell_masks = by_cell.agg(F.bit_or(_bits(hashes_df[0])).alias("bits")).toArrow()
    cells = np.zeros(num_cells, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    return cells


def might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    cell_masks = cells[((hashes >> _CELL_SHIFT) & (len(cells) - 1)).view(np.int64)]
    all_bits_set = np.ones(len(hashes), np.uint64)
    for i in range(_BITS_PER_KEY):
        all_bits_set &= cell_masks >> ((hashes >> 6 * i) & 63)
    return all_bits_set.astype(bool)


def might_contain_expr(key: Column, hashes_df: DataFrame) -> Column:
    """Build a Bloom filter and return a native Spark membership predicate (no Python UDF)."""
    cells = build_bloom_filter(hashes_df)
    cells_col = hashes_df.sparkSession.createDataFrame(
        pa.table({"cells": [cells.view(np.int64)]})
    ).scalar()
    return cells_col[_cell_index(key, len(cells))].bitwiseAND(_bits(key)) == _bits(key)


def _cell_index(key: Column, num_cells: int) -> Column:
    return F.shiftrightunsigned(key, _CELL_SHIFT).bitwiseAND(num_cells - 1).cast("int")


def _bits(key: Column) -> Column:
    positions = (
        F.shiftrightunsigned(key, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return reduce(Column.bitwiseOR, masks)
