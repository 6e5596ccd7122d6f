from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows, create_df
from trophylake.sources.warehouse import Warehouse

NAME = "scratch.items"


def forget(spark):
    """Drop the catalog entry to simulate a new application with no persistent metastore."""
    spark.sql(f"DROP TABLE {NAME}")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_replace_overwrites_rows_and_schema(spark, tmp_path, file_format):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"), file_format)
    warehouse.replace(NAME, create_df(spark, "id long, old string", [(1, "a")]))
    warehouse.replace(NAME, warehouse.table(NAME).selectExpr("id + 1 AS id", "old"))
    assert_rows(spark.table(NAME), [(2, "a")])
    warehouse.replace(NAME, create_df(spark, "`new name` array<int>", [[[3]]]))
    assert spark.table(NAME).columns == ["new name"]
    assert_rows(spark.table(NAME), [[[3]]])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NAME, spark.range(1, numPartitions=1))
    with pytest.raises(PySparkException, match="planned"):
        warehouse.replace(
            NAME,
            spark.range(4, numPartitions=2).where(
                "assert_true(id < 3, 'planned') IS NULL"
            ),
        )
    assert_rows(spark.table(NAME), [[0]])
    forget(spark)
    assert_rows(Warehouse(spark, warehouse.root).table(NAME), [[0]])


def test_staged_table_is_not_visible_until_published(spark, warehouse):
    staged = warehouse.stage(NAME, spark.range(1, numPartitions=1))
    with pytest.raises(LookupError, match="has not been built"):
        warehouse.table(NAME)
    warehouse.publish(staged)
    assert_rows(warehouse.table(NAME), [[0]])


def test_append_is_idempotent_across_applications(spark, warehouse):
    assert warehouse.append(NAME, create_df(spark, "id long", [[1]]), 1)
    forget(spark)
    new_warehouse = Warehouse(spark, warehouse.root)
    assert not new_warehouse.append(NAME, create_df(spark, "id long", [[1]]), 1)
    assert new_warehouse.append(
        NAME, create_df(spark, "extra string, id long", [("x", 2)]), 2
    )
    assert_rows(spark.table(NAME), [(1, None, "1"), (2, "x", "2")])
    assert_rows(new_warehouse.load(NAME, 2), [(2, "x")])
    assert new_warehouse.retired_folders(NAME) == []


def test_append_rejects_column_type_change(spark, warehouse):
    warehouse.append(NAME, create_df(spark, "id long", [[1]]), 1)
    with pytest.raises(TypeError, match="bigint"):
        warehouse.append(NAME, create_df(spark, "id string", [["x"]]), 2)


def test_replace_retires_old_files_without_deleting_them(spark, warehouse):
    warehouse.replace(NAME, spark.range(1, numPartitions=1))
    old_location = warehouse.entry(NAME).location
    warehouse.replace(NAME, spark.range(2, numPartitions=1))
    assert warehouse.retired_folders(NAME) == [old_location]
    assert list(Path(urlparse(old_location).path).glob("*.parquet"))


def test_replace_overwrites_stale_catalog_entry(spark, warehouse, tmp_path):
    spark.sql(
        f"CREATE TABLE default.stale (id long) USING parquet LOCATION '{tmp_path}/never-written'"
    )
    warehouse.replace("default.stale", spark.range(1, numPartitions=1))
    assert_rows(spark.table("default.stale"), [[0]])


def test_replace_rejects_managed_table_outside_warehouse(spark, warehouse):
    spark.range(1, numPartitions=1).write.saveAsTable("default.managed_elsewhere")
    with pytest.raises(ValueError, match="not a warehouse table"):
        warehouse.replace("default.managed_elsewhere", spark.range(2, numPartitions=1))
    assert_rows(spark.table("default.managed_elsewhere"), [[0]])


def test_append_after_replace_preserves_existing_files(spark, warehouse):
    warehouse.replace(NAME, create_df(spark, "id long", [[0]]))
    warehouse.append(NAME, create_df(spark, "ID long", [[1]]), "week/1")
    assert_rows(spark.table(NAME), [(0, "initial"), (1, "week/1")])
    assert warehouse.retired_folders(NAME) == []


def test_scratch_warehouse_cannot_replace_permanent_table(spark, warehouse):
    warehouse.replace(NAME, spark.range(1, numPartitions=1))
    with pytest.raises(PermissionError, match="trial run"):
        Warehouse.scratch(spark).replace(NAME, spark.range(2, numPartitions=1))
    assert_rows(spark.table(NAME), [[0]])
