"""Test that entities read from merged warehouse tables match those derived from the raw records."""

import pytest

from tests.support import assert_rows, rows_of
from trophylake.entities.reader import Entities
from trophylake.jobs import INCREMENTAL_TABLES


@pytest.mark.parametrize(
    ("table", "readers"),
    [
        ("current_games", [Entities.games, Entities.titles]),
        ("current_players", [Entities.players]),
        ("first_unlocks", [Entities.unlocks, Entities.game_starts]),
        ("ownership", [Entities.ownership]),
        ("price_versions", [Entities.price_versions, Entities.current_prices]),
    ],
)
def test_stored_entities_match_derived_entities(
    spark, warehouse, odd_landing, table, readers
):
    landing_reader = Entities(spark, odd_landing)
    table_spec = INCREMENTAL_TABLES[table]
    table_spec.open(warehouse, odd_landing).apply(
        1, *map(landing_reader.records.read, table_spec.exports)
    )
    warehouse_reader = Entities(spark, warehouse.root)
    for read in readers:
        assert read(warehouse_reader).dtypes == read(landing_reader).dtypes
        assert_rows(read(warehouse_reader), rows_of(read(landing_reader)))
