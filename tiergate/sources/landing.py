"""Parse landing-zone CSV files line by line so every line can be accounted for.

Spark's CSV reader tolerates stray quotes and loosely formatted numbers, and cannot report which
line failed or why. Records are therefore split and cast here with built-in string functions. The
input is a table of ``file_name``, ``line_no`` and ``line_text``; large files span many tasks.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.functions.text import regex_full_match
from tiergate.operators.lookup import lookup
from tiergate.operators.ordered import with_running_sums
from tiergate.sources.schemas import SALE_FIELDS, SALE_TYPES, within_text_limits
from tiergate.sources.sizing import ensure_size_known

BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

# Required formats for non-string fields. Year 0000 is invalid.
VALUE_FORMATS = {
    "transaction_id": r"-?[0-9]+",
    "quantity": r"-?[0-9]+",
    "unit_price": r"-?[0-9]+(\.[0-9]{1,2})?",
    "transaction_date": (
        r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    ),
}

# A single RFC 4180 field. Possessive quantifiers keep matching linear on very long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD_PATTERN = ",".join([f"(?:{_FIELD_PATTERN})"] * len(SALE_FIELDS))


def read_dropped_files(
    spark: SparkSession, landing_dir: str, loaded_files: DataFrame | None = None
) -> DataFrame:
    """Read the text files in a directory as lines, numbered from 1 within each file.

    Files whose ``file_name`` is in ``loaded_files`` are excluded. They are pruned from the scan
    unless both their name and modification time fall within the bounds of the new files.
    """
    # Spark reports URI-encoded names. Escape literal plus signs so they don't decode to spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    raw_lines = spark.read.text(landing_dir)
    if loaded_files is not None:
        mtime = F.unix_micros("_metadata.file_modification_time")
        listing = (
            spark.read.format("binaryFile").load(landing_dir).select(file_name, mtime)
        )
        new_files = listing.toDF("file_name", "changed").join(
            loaded_files, "file_name", "left_anti"
        )
        bounds = new_files.agg(F.min("file_name"), F.max("file_name"), F.min("changed"))
        min_name, max_name, min_mtime = bounds.first()
        raw_lines = raw_lines.filter(
            file_name.between(min_name, max_name) & (mtime >= min_mtime)
        )
    lines = raw_lines.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place_in_block"),
        F.col("value").alias("line_text"),
    )
    if loaded_files is not None:
        lines = lookup(
            lines,
            ensure_size_known(new_files.select("file_name")),
            ["file_name"],
            "left_semi",
        )
    order_cols = ["block", "place_in_block"]
    numbered = with_running_sums(lines, ["file_name"], order_cols, {"lines": F.lit(1)})
    return ensure_size_known(
        numbered.select(
            "file_name", F.col("running_lines").alias("line_no"), "line_text"
        )
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``line_count`` and ``header`` (lowercased first line, null if empty).

    The two are read separately so the scan can skip the text of all other lines.
    """
    without_bom = F.regexp_replace("line_text", r"\A\ufeff", "")
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.nullif(F.lower(without_bom), F.lit("")).alias("header")
    )
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    return line_counts.join(headers, "file_name", "left")


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file, flagging whether its header lists the sale fields in order."""
    is_valid_header = F.col("header").eqNullSafe(",".join(SALE_FIELDS))
    return _summarize_files(lines).select(
        "file_name", is_valid_header.alias("has_header")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse data lines against the staging schema. Each line needs its file's ``has_header`` flag.

    Each output row has either typed sale fields or a ``problem`` code and the original text.
    Empty fields become null, whitespace is not trimmed, and backslash is not an escape character.
    """
    key_cols = ("file_name", "line_no")
    raw_df = lines.withColumn(
        "fields", F.when(F.col("has_header"), _split_record())
    ).withColumns(
        {
            f"{name}_text": _unquote(F.get("fields", i))
            for i, name in enumerate(SALE_FIELDS)
        }
    )
    typed_df = raw_df.withColumns(
        {name: _cast_field(name, F.col(f"{name}_text")) for name in SALE_FIELDS}
    )

    cast_failures = (
        F.isnotnull(f"{name}_text") & F.isnull(name) for name in VALUE_FORMATS
    )
    parse_error = (
        F.when(~F.col("has_header"), BAD_HEADER)
        .when(~F.array_size("fields").eqNullSafe(len(SALE_FIELDS)), BAD_RECORD)
        .when(reduce(or_, cast_failures), BAD_VALUE)
        .when(~within_text_limits(), TOO_LONG)
    )
    is_valid = F.isnull("problem")
    return typed_df.withColumn("problem", parse_error).select(
        *key_cols,
        *(F.when(is_valid, F.col(name)).alias(name) for name in SALE_FIELDS),
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        "problem",
    )


def _split_record() -> Column:
    """Split a line into fields, preserving quotes. Returns null if the quoting is malformed."""
    line = F.col("line_text")
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(is_plain, F.split(line, ",")).when(
        regex_full_match(line, _RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def _cast_field(name: str, text: Column) -> Column:
    if name not in VALUE_FORMATS:
        return text
    return F.when(
        regex_full_match(text, VALUE_FORMATS[name]), text.try_cast(SALE_TYPES[name])
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report each file's line count and how its header differs from the expected sale fields."""
    empty_array = F.array().cast("array<string>")
    files = _summarize_files(lines).withColumn(
        "names", F.coalesce(F.split("header", ","), empty_array)
    )
    actual = F.col("names")
    expected = F.lit(list(SALE_FIELDS))
    drift_status = (
        F.when(actual == expected, "ok")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .when(~F.arrays_overlap(actual, expected), "no_header")
        .otherwise("changed")
    )
    extra_cols = F.filter(actual, lambda name: ~name.isin(*SALE_FIELDS))
    return files.select(
        "file_name",
        drift_status.alias("verdict"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(extra_cols, ",").alias("extra_columns"),
        "line_count",
    )
