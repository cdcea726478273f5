"""Load the staging table from source data or synthetic sales."""

import logging
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiergate.errors import LoadRejectedError
from tiergate.sources.publication import open_publication
from tiergate.sources.schemas import (
    STAGING_SCHEMA,
    TEXT_LIMITS,
    conform_to_schema,
    over_long,
)
from tiergate.sources.tables import STAGING_TABLE
from tiergate.synthetic.faults import FAULT_RATE, apply_faults
from tiergate.synthetic.generator import generate_sales

log = logging.getLogger(__name__)

DEFAULT_SEED_ROWS = 100_000


@dataclass(frozen=True)
class LoadReport:
    loaded_rows: int
    elapsed_seconds: float


def refresh_staging(source_df: DataFrame, destination: str) -> LoadReport:
    """Overwrite the staging table, matching columns by name. No quality rules are applied.

    Values are never cast or truncated: a type mismatch or a single string over its length limit
    rejects the entire load and leaves staging unchanged. Lengths are validated while the new files
    are written, before they are committed.
    """
    start_time = time.monotonic()
    snapshot = open_publication(source_df.sparkSession, destination)
    if STAGING_TABLE not in snapshot:
        initial_revision = snapshot.revise()
        initial_revision.declare(STAGING_TABLE, STAGING_SCHEMA)
        snapshot = initial_revision.commit()

    observation = Observation()
    violation_counts = (F.count_if(over_long(name)).alias(name) for name in TEXT_LIMITS)
    df = conform_to_schema(source_df, STAGING_SCHEMA).observe(
        observation, F.count("*").alias("rows"), *violation_counts
    )
    revision = snapshot.revise()
    revision.clear(STAGING_TABLE)
    revision.append(STAGING_TABLE, df)

    errors = [
        f"{name} is longer than {limit} characters in {observation.get[name]} rows"
        for name, limit in TEXT_LIMITS.items()
        if observation.get[name]
    ]
    if errors:
        raise LoadRejectedError("; ".join(errors))
    revision.commit()
    report = LoadReport(observation.get["rows"], time.monotonic() - start_time)
    log.info("staged %d rows in %.2f s", report.loaded_rows, report.elapsed_seconds)
    return report


def seed_staging(
    spark: SparkSession,
    destination: str,
    num_rows: int = DEFAULT_SEED_ROWS,
    seed: int = 0,
    as_of: datetime | None = None,
    fault_rate: float = FAULT_RATE,
) -> LoadReport:
    """Overwrite staging with reproducible, deliberately dirty sales for load testing."""
    sales = generate_sales(spark, num_rows, seed, as_of or datetime.now())
    return refresh_staging(apply_faults(sales, seed, fault_rate), destination)
