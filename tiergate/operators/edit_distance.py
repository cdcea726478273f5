"""Fuzzy matching within one or two edits, with no cross join and no false negatives.

Candidates are matched on *masks*: blocking keys formed by replacing the positions that may contain
an edit with wildcards. Edit distances are measured in code points.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.operators.lookup import lookup

MAX_EDITS = 2
_SEGMENTS = 6


def one_edit_links(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ID pairs that transitively connect all distinct strings one edit apart.

    Each mask has a wildcard either replacing one code point or inserted between two. Strings that
    share a mask are all one edit apart, so each is linked only to the lowest ID instead of to every
    other string. A mask is shared by at most one string per code point.

    A mask is represented as a 128-bit hash: the XOR of the hashes of its (code point, position)
    pairs. This can be updated incrementally between masks, so the cost is linear in string length.
    """
    padded_chars = F.array_append(F.split(text_col, ""), "")
    chars_df = df.repartition(id_col).select(id_col, F.posexplode(padded_chars))
    window = Window.partitionBy(id_col).orderBy("pos")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    replace_hashes, insert_hashes = [], []
    for half in ("high", "low"):
        char_hash, shifted_hash = (
            F.xxhash64(F.lit(half), "col", F.col("pos") + shift) for shift in (0, 1)
        )
        prefix_correction = F.coalesce(
            F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(preceding_window),
            F.lit(0),
        )
        replace_hashes.append(
            F.bit_xor(char_hash).over(full_window).bitwiseXOR(char_hash).alias(half)
        )
        insert_hashes.append(
            F.bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(prefix_correction)
            .alias(half)
        )
    hashed_df = chars_df.withColumn(
        "masks", F.array(F.struct(*replace_hashes), F.struct(*insert_hashes))
    )
    masks_df = hashed_df.select(id_col, "pos", F.inline("masks"))

    min_id = F.min(id_col).over(Window.partitionBy("high", "low", "pos"))
    return masks_df.select(id_col, min_id.alias("first")).filter(
        F.col(id_col) != F.col("first")
    )


def within_two_edits(
    queries_df: DataFrame, query_col: str, reference_df: DataFrame, text_col: str
) -> DataFrame:
    """Join each query to every reference string at most two edits away, adding ``distance``.

    The result may contain duplicate pairs. Each reference string is split into six segments. Two
    edits affect at most two segments, so one of its fifteen two-wildcard masks also matches the
    query, provided each wildcard may be one code point longer or shorter. Masks retain two thirds
    of the string, so few false positives reach the Levenshtein check, and the number of masks is
    independent of string length.
    """
    segment_pairs = list(combinations(range(_SEGMENTS), 2))
    reference_specs = [(first, second, 0, 0) for first, second in segment_pairs]
    query_specs = [
        (first, second, *deltas)
        for (first, second), deltas in product(
            segment_pairs, product((-1, 0, 1), repeat=2)
        )
        if second > first + 1 or deltas in ((-1, -1), (0, -1), (0, 0), (0, 1), (1, 1))
    ]
    candidates_df = lookup(
        _with_masks(queries_df, query_col, query_specs),
        _with_masks(reference_df, text_col, reference_specs),
        ["_mask"],
        "inner",
    )
    scored_df = candidates_df.withColumn(
        "distance", F.levenshtein(query_col, text_col, MAX_EDITS)
    )
    return scored_df.filter(F.col("distance") >= 0).drop("_mask")


def _with_masks(
    df: DataFrame, text_col: str, specs: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Explode each row to one mask per spec: two masked segment indices and their length deltas."""
    spec_array = F.expr(f"array({', '.join(f'array{spec}' for spec in specs)})")
    first, second, first_delta, second_delta = (F.col("_shape")[n] for n in range(4))
    length = F.col("_length") - first_delta - second_delta

    def extract_segments(start: Column, stop: Column, shift: Column | int) -> Column:
        begin, end = (
            F.floor(bound * length / _SEGMENTS).cast("int") for bound in (start, stop)
        )
        return F.substring(text_col, begin + shift + 1, end - begin)

    mask = F.xxhash64(
        length,
        first,
        second,
        extract_segments(F.lit(0), first, 0),
        extract_segments(first + 1, second, first_delta),
        extract_segments(second + 1, F.lit(_SEGMENTS), first_delta + second_delta),
    )
    exploded_df = df.withColumn("_length", F.length(text_col)).withColumn(
        "_shape", F.explode(spec_array)
    )
    return exploded_df.select(*df.columns, mask.alias("_mask"))
