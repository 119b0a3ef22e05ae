from types import SimpleNamespace

import pytest

from caselake.feeds import AGENTS
from caselake.storage.location import Location
from caselake.storage.scratch import materialize, materialized, scratch_folder
from caselake.storage.table import Table
from tests.compare import assert_rows


def test_table_can_be_replaced_by_self_referencing_query(spark, folder):
    table = Table(folder / "t[1]").replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.selectExpr("id * 10 AS id"))
    assert_rows(Table(folder / "t[1]").read(), [(0,), (10,), (20,)])
    assert_rows(original_df, [(0,), (1,), (2,)])


def test_failed_write_leaves_data_and_metadata_unchanged(spark, folder):
    table = Table(folder).replace(spark.range(1), {"step": 1})
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('stopped'), id) AS id"
            ),
            {"step": 2},
        )
    assert Table(folder).notes == {"step": 1}
    assert_rows(Table(folder).append(spark.range(5, 6)).read(), [(0,), (5,)])
    assert_rows(table.last_written(), [(5,)])


def test_create_preserves_existing_rows(spark, folder):
    table = Table(folder).create({"a": "string", "id": "bigint"})
    assert (
        table.read().dtypes == [("a", "string"), ("id", "bigint")]
        and table.read().count() == 0
    )
    Table(folder).append(spark.range(1).selectExpr("id", "'x' AS a"))
    assert_rows(table.create({"a": "string", "id": "bigint"}).read(), [("x", 0)])


def test_schema_mismatch_and_missing_table_raise_errors(spark, folder):
    with pytest.raises(ValueError, match="do not fit"):
        Table(folder).create({"id": "int"}).append(spark.range(1))
    with pytest.raises(FileNotFoundError):
        Table(folder / "absent").read()


def test_files_in_same_directory_can_be_rewritten_individually(spark, folder):
    table = Table(folder).replace(spark.range(1, 4, 1, 3))
    for rewritten_count, file in enumerate(sorted(table.files()), 1):
        table.rewrite([file], table.read([file]).selectExpr("-id AS id"))
        assert_rows(
            Table(folder).read(),
            [(-key if key <= rewritten_count else key,) for key in (1, 2, 3)],
        )
    assert len(table.unused_files()) == 3


def test_rewrite_rejects_concurrently_replaced_files(spark, folder):
    table = Table(folder).replace(spark.range(1))
    files = table.files()
    Table(folder).replace(spark.range(5, 6))
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(files, spark.range(1))


def test_replaced_files_are_listed_but_not_deleted(spark, folder):
    table = Table(folder).replace(spark.range(0, 2, 1, 1))
    assert table.unused_files() == []
    table.replace(spark.range(5, 6))
    assert_rows(spark.read.parquet(*table.unused_files()), [(0,), (1,)])


def test_create_does_not_overwrite_existing_file(folder):
    (folder / "a/b.json").create("é")
    with pytest.raises(FileExistsError):
        (folder / "a/b.json").create("other")
    assert (folder / "a/b.json").read_bytes().decode() == "é"


def test_staging_cleanup_removes_only_staging_directory(folder):
    (folder / "kept").create("x")
    with pytest.raises(RuntimeError), folder.staging() as staging_dir:
        (staging_dir / "draft").create("y")
        raise RuntimeError
    assert folder.names() == ["kept"]


def test_materialize_writes_to_checkpoint_directory(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(0, 3, 1, 1)) as df:
        (file,) = df.inputFiles()
        assert df.count() == 3
    assert not Location(spark, file).exists()


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")


def test_warehouse_publishes_tables_as_sql_views(spark, warehouse):
    warehouse.raw(AGENTS).replace(spark.range(2))
    warehouse.fact.replace(
        spark.range(1, 5).selectExpr(
            "*", "id AS complaint_id", "date(NULL) AS load_timestamp"
        )
    )
    assert warehouse.publish_views() == ["raw_agents", "mart_fact_complaints"]
    assert_rows(
        spark.sql("SELECT id FROM raw_agents JOIN mart_fact_complaints USING (id)"),
        [(1,)],
    )
