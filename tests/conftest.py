"""Shared fixtures for the Spark session and test landing zones."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.hand_made import CSV_FILES
from tests.odd_exports import generate_edge_case_exports
from tests.support import physical_plan, write_csv, write_landing
from trophylake.runtime import build_session
from trophylake.sources.catalog import TableEntry
from trophylake.sources.csv_exports import RawZone
from trophylake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "trophylake-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture(autouse=True)
def free_catalog_names(request: pytest.FixtureRequest) -> Iterator[None]:
    """Drop the test's warehouse tables on teardown, since trial runs refuse to reuse their catalog names."""
    uses_spark_and_tmp_path = {"spark", "tmp_path"} <= set(request.fixturenames)
    spark, tmp_dir = (
        map(request.getfixturevalue, ("spark", "tmp_path"))
        if uses_spark_and_tmp_path
        else (None, None)
    )
    yield
    for name in (
        {
            TableEntry.from_json(path.read_text()).name
            for path in tmp_dir.rglob("_table.json")
        }
        if tmp_dir
        else ()
    ):
        if name.partition(".")[0] != "default":
            spark.sql(f"DROP TABLE IF EXISTS {name}")


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plans of staged and checkpointed DataFrames, which a job's final plan no longer shows."""
    plans, df_class = [], type(spark.range(0))
    original_stage = Warehouse.stage
    original_checkpoint = df_class.checkpoint

    def record_and_stage(
        self: Warehouse, name: str, df: DataFrame, *args: object, **kwargs: object
    ) -> TableEntry:
        plans.append(physical_plan(df))
        return original_stage(self, name, df, *args, **kwargs)

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(Warehouse, "stage", record_and_stage)
    monkeypatch.setattr(df_class, "checkpoint", record_and_checkpoint)
    return plans


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def raw(tmp_path: Path) -> RawZone:
    for name, records in CSV_FILES.items():
        write_csv(tmp_path / "raw" / name, *records)
    return RawZone(str(tmp_path / "raw"))


@pytest.fixture
def fail_next_publish(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Simulate an application crash by failing a table's next publish after its files are written."""
    tables_to_fail = set()
    original_publish = Warehouse.publish

    def publish_or_fail(self: Warehouse, entry: TableEntry) -> None:
        if entry.name in tables_to_fail:
            tables_to_fail.remove(entry.name)
            raise OSError("planned failure")
        original_publish(self, entry)

    monkeypatch.setattr(Warehouse, "publish", publish_or_fail)
    return tables_to_fail.add


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_landing(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_landing(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_landing(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landing(tmp_path_factory.mktemp("odd"), **generate_edge_case_exports())


@pytest.fixture(scope="session")
def empty_landing(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["medium", "odd"])
def landing_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_landing")
