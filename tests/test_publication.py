from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, collect_rows, settings
from tiergate.errors import (
    ConcurrentCommitError,
    NotPublishedError,
    SchemaMismatchError,
)
from tiergate.sources.placement import needs_repartition
from tiergate.sources.publication import open_publication, publish, unused_folders
from tiergate.sources.scratch import materialize, temporary_scratch


def parity_label():
    return F.when(F.col("id") % 2 == 0, "even").otherwise("odd")


def test_changes_are_invisible_until_committed(spark, destination):
    first_version = publish(spark, destination, {"numbers": spark.range(2)})
    revision = first_version.revise()
    revision.append("numbers", spark.range(3))
    assert open_publication(spark, destination).read("numbers").count() == 2
    revision.commit()
    assert open_publication(spark, destination).read("numbers").count() == 5
    assert first_version.read("numbers").count() == 2
    assert open_publication(spark, destination, version=1).read("numbers").count() == 2


def test_latest_version_is_found_after_every_commit(spark, destination):
    for version in range(18):
        published = open_publication(spark, destination)
        assert published.version == version
        published.revise().commit()
    Path(destination, "commits", "00000001.json").unlink()
    assert open_publication(spark, destination).version == 18


def test_second_concurrent_commit_fails(spark, destination):
    stale_revision = open_publication(spark, destination).revise()
    stale_revision.replace("numbers", spark.range(5))
    publish(spark, destination, {"numbers": spark.range(2)})
    with pytest.raises(ConcurrentCommitError):
        stale_revision.commit()
    assert open_publication(spark, destination).read("numbers").count() == 2


def test_partitions_are_read_cleared_and_compacted_independently(spark, destination):
    revision = open_publication(spark, destination).revise()
    for _ in range(3):
        assert revision.append("numbers", spark.range(4), parity_label()).parts == [
            "even",
            "odd",
        ]
    assert collect_row_counts(revision.read("numbers", ["odd", "absent"])) == {
        (1,): 3,
        (3,): 3,
    }
    revision.clear("numbers", ["odd"])
    revision.compact(most_folders=2)
    assert len(revision.tables["numbers"].folders()) == 1
    for _ in range(2):
        revision.append("numbers", spark.range(1), parity_label())
    revision.compact(most_folders=2)
    assert len(revision.tables["numbers"].folders()) == 3
    revision.compact(most_folders=1)
    assert len(revision.tables["numbers"].folders()) == 1
    assert collect_row_counts(revision.commit().read("numbers")) == {(0,): 5, (2,): 3}


def test_routing_creates_all_declared_tables_and_drops_no_rows(spark, destination):
    revision = open_publication(spark, destination).revise()
    revision.route(
        spark.range(3), parity_label(), dict.fromkeys(["even", "odd", "other"], ["id"])
    )
    assert dict(collect_rows(revision.row_counts())) == {
        "even": 2,
        "odd": 1,
        "other": 0,
    }
    with pytest.raises(ValueError, match="undeclared"):
        revision.route(spark.range(3), parity_label(), {"even": ["id"]})


def test_only_unclustered_rows_need_repartition(spark, as_if_large):
    df = spark.range(10_000, numPartitions=10)
    assert not needs_repartition(df, F.floor(F.col("id") / 100))
    assert needs_repartition(df, F.col("id") % 100)
    assert not needs_repartition(df.limit(0), F.col("id"))


def test_invalid_reads_and_writes_raise_specific_errors(spark, destination):
    published = publish(spark, destination, {"numbers": spark.range(2)})
    with pytest.raises(NotPublishedError):
        published.read("letters")
    with pytest.raises(NotPublishedError):
        open_publication(spark, destination, version=9)
    with pytest.raises(SchemaMismatchError):
        published.revise().append("numbers", spark.range(2).toDF("other"))


def test_only_replaced_folders_are_listed_as_unused(spark, destination):
    versions = [
        publish(spark, destination, {"numbers": spark.range(2)}) for _ in range(3)
    ]
    versions[-1].revise().replace("numbers", spark.range(1))
    (oldest_folder,) = versions[0].tables["numbers"].folders()
    assert unused_folders(spark, destination, keep=2) == [
        f"{destination}/{oldest_folder}"
    ]
    assert Path(destination, oldest_folder).exists()


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "not ours").write_text("stays")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with temporary_scratch(spark):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_repeated_compaction_keeps_folder_count_bounded(spark, destination):
    revision = open_publication(spark, destination).revise()
    for batch in range(9):
        revision.append(
            "numbers", spark.range(2 * batch, 2 * batch + 2), parity_label()
        )
        revision.compact(most_folders=2)
    assert list(map(len, revision.tables["numbers"].parts.values())) == [1, 1]
    assert sorted(collect_rows(revision.read("numbers", ["odd"]))) == [
        (n,) for n in range(1, 18, 2)
    ]
