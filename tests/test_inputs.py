"""Input tables are validated against their schemas and can use any partition layout."""

from math import sqrt
from shutil import copytree

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, collect_rows, settings, table
from tiergate.errors import GateError, SchemaMismatchError
from tiergate.plans.configured import read_rule_config
from tiergate.plans.queries import dedupe_clean_sales
from tiergate.profiling.queries import column_profile, sampled_health_estimate
from tiergate.reports.queries import health_score, rule_flags
from tiergate.settings import MAX_RULES
from tiergate.sources.publication import latest_version
from tiergate.sources.schemas import STAGING_SCHEMA
from tiergate.sources.tables import read_table


@pytest.fixture(scope="module")
def partitioned_dir(spark, larger_dir, tmp_path_factory):
    """Write the staging table to 200 partition directories with identical file names."""
    data_dir = tmp_path_factory.mktemp("partitioned")
    staging_df = read_table(spark, larger_dir, "raw_sales").coalesce(1)
    with_shop_df = staging_df.withColumn("shop", F.monotonically_increasing_id() % 200)
    with_shop_df.write.partitionBy("shop").parquet(str(data_dir / "raw_sales.parquet"))
    return str(data_dir)


def test_missing_column_fails_before_publishing(
    spark, sample_dir, tmp_path, destination
):
    renamed_df = read_table(spark, sample_dir, "raw_sales").withColumnRenamed(
        "quantity", "units"
    )
    renamed_df.write.parquet(str(tmp_path / "raw_sales.parquet"))
    with pytest.raises(SchemaMismatchError, match="quantity is missing"):
        health_score(spark, str(tmp_path))
    with pytest.raises(SchemaMismatchError, match="quantity is missing"):
        dedupe_clean_sales(spark, str(tmp_path), destination)
    assert latest_version(spark, destination) == 0


@pytest.mark.parametrize("query", [column_profile, rule_flags])
def test_partition_columns_are_excluded_from_results(
    spark, larger_dir, partitioned_dir, query
):
    assert collect_row_counts(query(spark, partitioned_dir)) == collect_row_counts(
        query(spark, larger_dir)
    )


def test_sample_size_is_stable_on_partitioned_staging(spark, partitioned_dir, tmp_path):
    row_count = read_table(spark, partitioned_dir, "raw_sales").count()
    for seed in range(4):
        estimate = collect_rows(
            sampled_health_estimate(spark, partitioned_dir, seed=seed)
        )
        assert (
            abs(sum(row[1] for row in estimate) - row_count / 10)
            <= 1.5 * sqrt(row_count) + 1
        )
    copied_dir = str(copytree(partitioned_dir, tmp_path / "elsewhere"))
    assert (
        collect_rows(sampled_health_estimate(spark, copied_dir, seed=seed)) == estimate
    )


def test_max_rule_count_is_configurable(spark):
    rules = [
        (n, "set", n, "quantity", "not_null", None, None, "Missing") for n in range(3)
    ]
    rules_df = table(spark, "quality_rules", rules)
    with settings(spark, {MAX_RULES.key: "3"}):
        assert len(read_rule_config(rules_df, STAGING_SCHEMA).sets["set"]) == 3
    with settings(spark, {MAX_RULES.key: "2"}), pytest.raises(
        GateError, match=MAX_RULES.key
    ):
        read_rule_config(rules_df, STAGING_SCHEMA)
