"""Collision-free names for temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` (must be lowercase) until it is unused in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
