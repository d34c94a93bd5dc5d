"""Tests for input validation, scratch storage and versioned output."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from parcelwise.plans.report import ops_report
from parcelwise.session import build_session
from parcelwise.sources.published import OutputFolder
from parcelwise.sources.schemas import MissingColumnError
from parcelwise.sources.scratch import materialize, create_scratch_folder
from parcelwise.sources.tables import read_table, table_path
from tests.support import (
    create_arrow_table,
    assert_rows,
    assert_same_rows,
    run_reference_query,
    write_tables,
)


def make_numbers_output(value: int) -> dict:
    return {"numbers": create_arrow_table([(value,)], "id bigint")}


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ops_report(spark, str(tmp_path))
    write_tables(tmp_path)
    pq.write_table(
        create_arrow_table([], "customer_id string"),
        tmp_path / "customers.parquet" / "0.parquet",
    )
    with pytest.raises(MissingColumnError, match="customer_state"):
        ops_report(spark, str(tmp_path))


def test_numeric_keys_and_extra_columns_are_accepted(spark, tmp_path):
    sellers = create_arrow_table(
        [("x", "SP", 7)], "city string, seller_state string, seller_id bigint"
    )
    pq.write_table(sellers, table_path(tmp_path, "sellers"))
    assert_rows(read_table(spark, str(tmp_path), "sellers"), [("7", "SP")])


def test_explicit_settings_override_session_defaults(spark, settings):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    settings({"spark.sql.codegen.hugeMethodLimit": "9000"})
    assert build_session().conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "rows")


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    OutputFolder(spark, str(tmp_path)).publish(make_numbers_output(1))
    failing_df = spark.range(1).selectExpr("int(raise_error('lost')) AS id")
    with pytest.raises(PySparkException, match="lost"):
        OutputFolder(spark, str(tmp_path)).publish(
            {**make_numbers_output(2), "other": failing_df}
        )
    assert_rows(OutputFolder(spark, str(tmp_path)).read("numbers"), [(1,)])

    OutputFolder(spark, str(tmp_path)).publish(make_numbers_output(3))
    assert_rows(OutputFolder(spark, str(tmp_path)).read("numbers"), [(3,)])


def test_writer_removes_only_its_own_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    OutputFolder(spark, str(tmp_path)).publish(make_numbers_output(1))
    writer = OutputFolder(spark, str(tmp_path))
    for value in (2, 3, 4):
        writer.publish(make_numbers_output(value))
        writer.drop_own_superseded(keep=1)
    assert_rows(writer.read_log("numbers", "id bigint"), [(1,), (4,)])
    assert (tmp_path / "notes.txt").exists()


def test_rerun_replaces_all_report_tables(spark, small_dir, sample_dir, tmp_path):
    ops_report(spark, small_dir, str(tmp_path))
    ops_report(spark, sample_dir, str(tmp_path))
    report = OutputFolder(spark, str(tmp_path)).latest()
    table_names = [path.stem for path in Path(report.path).glob("*.parquet")]
    assert len(table_names) == 12
    for name in table_names:
        assert_same_rows(report.read(name), run_reference_query(name, sample_dir))
