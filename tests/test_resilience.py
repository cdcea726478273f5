"""Fault tolerance under large-cluster conditions: many tasks and lost shuffle output."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, settings
from tiergate.operators.lookup import lookup
from tiergate.operators.ordered import with_running_sums


def lose_shuffle_output(spark) -> int:
    """Simulate executor loss by unregistering the first map output of each recent shuffle."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_ids = [
        int(key) for key in tracker.shuffleStatuses().keySet().mkString(" ").split()
    ]
    lost_count = 0
    for shuffle_id in sorted(shuffle_ids)[-4:]:
        if tracker.getNumAvailableOutputs(shuffle_id):
            tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
            lost_count += 1
    return lost_count


@pytest.mark.parametrize("operation", ["salted join", "sliced window"])
def test_skew_handling_recovers_from_lost_shuffle_output(spark, as_if_large, operation):
    skewed_df = spark.range(300, numPartitions=5).withColumn(
        "key", F.least("id", F.lit(100))
    )
    if operation == "salted join":
        result = lookup(
            skewed_df, spark.range(101).selectExpr("id AS key", "-id AS found"), ["key"]
        )
        expected = [(row_id, -min(row_id, 100)) for row_id in range(300)]
    else:
        ranked = with_running_sums(skewed_df, ["key"], ["id"], {"rows": F.lit(1)})
        result = ranked.withColumnRenamed("running_rows", "found")
        expected = [(row_id, max(1, row_id - 99)) for row_id in range(300)]

    # The second action reuses the shuffle output of the first.
    result = result.select("id", "found")
    assert collect_row_counts(result) == dict.fromkeys(expected, 1)
    assert lose_shuffle_output(spark)
    assert collect_row_counts(result) == dict.fromkeys(expected, 1)
