"""Entry point for running fault injection on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiergate.sales import clean_staging
from tiergate.synthetic.faults import inject_and_audit_faults


def inject_faults(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Corrupt 15% of the clean sales to show that the quality gate detects each fault type."""
    return inject_and_audit_faults(clean_staging(spark, data_dir), seed)
