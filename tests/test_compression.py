"""Tests for compression. Tables need a high compression ratio because a refresh writes every record once per layer."""

import gzip

from tests.support import assert_rows
from trophylake.plans import bronze
from trophylake.sources.csv_exports import RawZone
from trophylake.sources.exports import PLAYERS


def test_tables_use_zstd_unless_codec_is_overridden(spark, warehouse):
    warehouse.replace("silver.usual", spark.range(9))
    warehouse.replace("silver.chosen", spark.range(9), compression="snappy")
    for name, codec in (("silver.usual", "zstd"), ("silver.chosen", "snappy")):
        assert {path.split(".")[-2] for path in warehouse.table(name).inputFiles()} == {
            codec
        }


def test_loads_directory_of_gzipped_csv_files(warehouse, tmp_path):
    folder = tmp_path / "raw/xbox/players.csv"
    folder.mkdir(parents=True)
    (folder / "part.csv.gz").write_bytes(
        gzip.compress('playerid,nickname\n7," Zoë\n""Z"""\n'.encode())
    )
    bronze.load_export(warehouse, RawZone(str(tmp_path / "raw")), PLAYERS)
    assert_rows(
        warehouse.table(PLAYERS.bronze).select("playerid", "nickname"),
        [("7", ' Zoë\n"Z"')],
    )
