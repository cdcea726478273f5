"""Column expression helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.names import unique_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``body``, evaluating it once even if used for every element of an array."""
    return F.transform(F.array(value), body)[0]


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed and keys. Keys may be null."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names."""
    temp_column = unique_column_name("_result", df)
    with_struct = df.withColumn(temp_column, struct_column)
    field_names = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)
