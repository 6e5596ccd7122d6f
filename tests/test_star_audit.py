"""Check that the star schema audit counts violations exactly and avoids fact-grain shuffles on valid data."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_rows, create_df, count_shuffled_rows
from trophylake.plans.gold import FACT, GAME_LIST_SPECS, VIEWS
from trophylake.quality.star import audit_star

N_FACTS = 20_000


@pytest.fixture
def star(spark):
    """Build a star schema with ten rows per dimension and prices valid for all fact dates (epoch days 0 to 99)."""
    id_exprs = [
        f"string(id) AS {name}" for name in ("playerid", "gameid", "achievementid")
    ]
    validity_exprs = [
        "date_from_unix_date(0) AS start_date",
        "date_from_unix_date(99) AS end_date",
    ]
    key_cols = {key for view, key in VIEWS.items() if view != FACT}
    dimension_df = spark.range(1, 11, numPartitions=1).selectExpr(
        *(f"id AS {key}" for key in key_cols), *id_exprs, *validity_exprs
    )
    fact_df = spark.range(N_FACTS, numPartitions=2).selectExpr(
        "id",
        "date_from_unix_date(id div 200) AS date_acquired",
        *(f"id % 10 + 1 AS {key}" for key in key_cols),
    )
    return {
        **dict.fromkeys(VIEWS, dimension_df.withColumn("console", lit("xbox"))),
        FACT: fact_df,
    }


@pytest.mark.usefixtures("many_partitions")
def test_audit_does_not_shuffle_fact_rows_for_valid_star(star):
    audit = audit_star(star)
    assert count_shuffled_rows(audit) < N_FACTS / 10
    assert {row.n_findings for row in audit.collect()} == {0}


def test_audit_counts_key_gaps_dangling_keys_and_price_validity_violations(spark, star):
    spec = GAME_LIST_SPECS[0]
    star[spec.dimension] = create_df(
        spark, f"{spec.key} long", [(key,) for key in (None, -1, 0, 1, 2, 2, 3, 4)]
    )
    bridge_rows = [(1, key) for key in (None, -2, -1, 0, 1, 4, 5)]
    star[spec.bridge] = create_df(spark, f"game_key long, {spec.key} long", bridge_rows)
    star["dim_players"] = star["dim_players"].where("player_key != 4")
    later_start = expr("start_date + if(price_key = 1, 2, 0)")
    earlier_end = expr("end_date - if(price_key = 2, 1, 0)")
    star["dim_prices"] = star["dim_prices"].withColumns(
        {"start_date": later_start, "end_date": earlier_end}
    )
    assert_rows(
        audit_star(star).where("n_findings != 0"),
        [
            ("dim_players", "repeated_or_skipped_key", 9, 1),
            (spec.bridge, f"dangling_{spec.key}", 7, 3),
            (FACT, "dangling_player_key", N_FACTS, N_FACTS // 10),
            (FACT, "price_not_in_force", N_FACTS, 60),
        ],
    )
