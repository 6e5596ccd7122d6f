"""Check reports on a small synthetic landing zone against results computed by hand, not by the library's SQL."""

from datetime import date

import pytest

from tests.support import assert_rows, write_landing
from trophylake.jobs import REPORTS

JAN_28 = date(2024, 1, 28)
JAN_29 = date(2024, 1, 29)
FEB = date(2024, 2, 1)
FEB_29 = date(2024, 2, 29)
MAR, MAR_2, MAR_3, MAR_4 = (date(2024, 3, day) for day in (1, 2, 3, 4))
APR_1 = date(2024, 4, 1)
XBOX, STEAM = ("xbox", APR_1), ("steam", APR_1)

EXPORTS = {
    "raw_games": [
        (
            "1",
            "Silent Harbor",
            None,
            None,
            "['Ann', 'Bo']",
            "['Action', 'Puzzle']",
            "['Avenic']",
            "2024-3-2",
            *XBOX,
        ),
        ("2", "Dust", None, None, "['Ann']", "['Action']", None, None, *XBOX),
        ("5", "silent  harbor!", None, None, "[]", "[]", "[]", None, *STEAM),
    ],
    "raw_achievements": [
        *(
            (achievementid, "1", None, None, "Rare", *XBOX)
            for achievementid in ("1_1", "1_1", "1_2", "1_ACH")
        ),
        ("2_1", "3", None, None, "Common", *XBOX),
        ("2_2", "02", None, None, None, *XBOX),
    ],
    "raw_players": [
        (*player, "Avenia", *XBOX)
        for player in (("7", "ann"), ("8", "bo"), ("9", "cy"))
    ],
    # Boundary cases: a price cut to exactly 80%, and games last seen 36 and 35 days before the cut.
    "raw_prices": [
        ("1", "10", None, None, "2024-03-02", *XBOX),
        ("1", "8", None, None, "2024-03-04", *XBOX),
        ("2", "Free", None, None, "2024-03-02", *XBOX),
        ("5", "8.00", None, None, "2024-01-28", *STEAM),
        ("6", "1", None, None, "2024-01-29", *STEAM),
    ],
    # Ordered by fact key. The last record arrives exactly one week late.
    "raw_history": [
        ("8", "2_1", "never", *XBOX),
        ("7", "1_1", "2024-02-29", *XBOX),
        ("x", "1_1", "2024-03-03", *XBOX),
        ("7", "1_2", "2024-03-03", *XBOX),
        ("7", "2_1", "2024-03-04", *XBOX),
        ("8", "1_1", "2024-03-04", *XBOX),
        ("8", "oops", "2024-03-25", *XBOX),
    ],
    "raw_files": [
        (1, "players.csv", "playerid,Country,country\n", "xbox", MAR),
        (2, "players.csv", '"COUNTRY"\n7', *XBOX),
        (3, "players.csv", "", *XBOX),
    ],
}
LIBRARIES = [
    ("7", "[1, 4]", "xbox", MAR),
    ("7", "[1, 2, 2]", *XBOX),
    ("8", "[]", "xbox", MAR),
    ("8", "[1]", "xbox", MAR_3),
    ("8", None, *XBOX),
    ("9", "[1]", *XBOX),
]

# Expected xbox rows per report, without the console column. Reports with no such column list all rows.
FACTS = {
    "fact_all_price_versions": [
        *(
            (2, FEB_29, 1, 1, price, achievement, False)
            for price in (1, 2)
            for achievement in (1, 2)
        ),
        *((4, MAR_3, 1, 1, price, 3, price == 1) for price in (1, 2)),
        *(
            (6, MAR_4, 1, 2, price, achievement, price == 2)
            for price in (1, 2)
            for achievement in (1, 2)
        ),
    ],
    "fact_optional_lookups": [
        (1, None, 2, 2, None, 4),
        (2, FEB_29, 1, 1, None, 1),
        (3, MAR_3, 1, None, 1, 1),
        (4, MAR_3, 1, 1, 1, 3),
        (5, MAR_4, 2, 1, None, 4),
        (6, MAR_4, 1, 2, 2, 1),
        (7, date(2024, 3, 25), None, 2, None, None),
    ],
    "fact_loss_reconciliation": [
        *(
            (drop_reason, 1, 0)
            for drop_reason in ("bad_achievement_id", "bad_player_id", "bad_date")
        ),
        *((drop_reason, 1, 0) for drop_reason in ("no_price", "before_first_price")),
        ("kept", 2, 3),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("example"), **EXPORTS, raw_purchased_games=LIBRARIES
    )


def run_job_for_xbox(spark, name, landing_dir):
    result = REPORTS[name](spark, landing_dir)
    return (
        result.where("console = 'xbox'").drop("console")
        if "console" in result.columns
        else result
    )


@pytest.mark.parametrize("name", FACTS)
def test_fact_variant_matches_expected_rows(spark, tmp_path, name):
    assert_rows(
        run_job_for_xbox(spark, name, write_landing(tmp_path, **EXPORTS)), FACTS[name]
    )


def test_snapshot_gap_is_flagged_at_36_days_but_not_35(spark, example):
    assert_rows(
        REPORTS["price_snapshot_gaps"](spark, example), [("steam", 5, JAN_28, None, 36)]
    )


def test_column_profile_counts_null_distinct_and_unparseable_values(spark, example):
    assert_rows(
        run_job_for_xbox(spark, "raw_column_profile", example).where(
            "column_name IN ('usd', 'eur', 'library')"
        ),
        [
            ("raw_prices", "usd", 3, 0, 0, 3, 4, 1),
            ("raw_prices", "eur", 3, 3, 0, 0, None, 0),
            ("raw_purchased_games", "library", 6, 1, 0, 4, 9, None),
        ],
    )
