from types import SimpleNamespace

import pytest

from shoplake import runtime
from shoplake.sources.output import MAX_FOLDERS, OutputFolder
from tests.support import assert_same_rows


def test_multi_table_transaction_is_atomic(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.publish("a", spark.range(1))
    with pytest.raises(KeyError), output.transaction() as transaction:
        transaction.replace("a", spark.range(2))
        transaction.replace("b", spark.range(3))
        transaction.notes["done"] = True
        raise KeyError

    reopened = OutputFolder(spark, tmp_path)
    assert (reopened.read("a").count(), "b" in reopened, reopened.notes) == (
        1,
        False,
        {},
    )


def test_earlier_versions_stay_readable(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    v1_df = output.publish("a", spark.range(1))
    output.publish("a", spark.range(2))

    assert (
        v1_df.count(),
        OutputFolder(spark, tmp_path, version=1).read("a").count(),
    ) == (1, 1)
    assert output.unused_folders() == [
        v1_df.inputFiles()[0].rsplit("/", 1)[0].replace("///", "/")
    ]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = OutputFolder(spark, tmp_path)
    second_writer = OutputFolder(spark, tmp_path)
    first_writer.publish("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish("a", spark.range(2))


def test_small_upserts_defer_table_rewrite_until_compaction(spark, tmp_path):
    output, expected = OutputFolder(spark, tmp_path), {}
    base_folders = set()
    for keys in ([None, *range(11)], [None], [0, 99], [1, 2], [None, 3]):
        with output.transaction() as transaction:
            transaction.accumulate(
                "totals",
                spark.createDataFrame([(key, 1) for key in keys], "key int, n int"),
                ["key"],
            )
        expected |= {key: expected.get(key, 0) + 1 for key in keys}
        assert_same_rows(OutputFolder(spark, tmp_path).read("totals"), expected.items())
        base_folders.update(output.tables["totals"].folders)
    assert len(base_folders) == 2


def test_output_defaults_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or runtime.get_checkpoint_root(spark)
    assert checkpoint_dir.rstrip("/") in OutputFolder(spark).root


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_appends_are_compacted_and_cleanup_removes_only_current_run_folders(
    spark, tmp_path
):
    OutputFolder(spark, tmp_path).publish("a", spark.range(5))
    output = OutputFolder(spark, tmp_path)
    output.publish("a", spark.range(1))
    for row_id in range(1, 30):
        with output.transaction() as transaction:
            transaction.append("a", spark.range(row_id, row_id + 1, numPartitions=1))
        output.remove_superseded(keep_versions=1)
        assert (
            len(output.tables["a"].folders) <= MAX_FOLDERS
            and len(output.unused_folders()) == 1
        )
    assert_same_rows(output.read("a"), zip(range(output.count("a"))))
    assert (
        output.count("a"),
        OutputFolder(spark, tmp_path, version=1).read("a").count(),
    ) == (30, 5)
