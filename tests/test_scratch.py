import pytest

from casemill import files
from casemill.scratch import columnar_checkpoint, delete_checkpoints


def test_delete_checkpoints_removes_only_the_given_checkpoint(spark):
    first = columnar_checkpoint(spark.range(10))
    second = columnar_checkpoint(first.filter("id < 4"))
    checkpoint_files = first.inputFiles()
    delete_checkpoints(first)
    assert checkpoint_files and not any(
        files.exists(spark, path) for path in checkpoint_files
    )
    assert second.count() == 4


def test_delete_checkpoints_rejects_non_checkpoint_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    checkpoint_df = columnar_checkpoint(spark.range(3))
    for other_df in (
        spark.read.parquet(str(tmp_path / "given")),
        checkpoint_df.select("id"),
    ):
        with pytest.raises(ValueError, match="columnar checkpoint"):
            delete_checkpoints(checkpoint_df, other_df)
        assert checkpoint_df.count() == other_df.count() == 3
