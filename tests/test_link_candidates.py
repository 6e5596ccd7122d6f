from tests.support import assert_rows, create_df
from trophylake.models.account_links import _N_MIN_HASHES, _generate_candidate_pairs


def test_small_blocks_skip_pairs_that_cannot_reach_link_threshold(spark):
    libraries = [
        ("a", 1, 1, 40.0),
        ("b", 2, 1, 40.0),
        ("a", 3, 2, 0.5),
        ("b", 4, 2, 0.5),
    ]
    accounts = create_df(
        spark, "console string, playerid long, library long, rarity double", libraries
    ).selectExpr(
        "*",
        *(f"library AS title_{seed}" for seed in range(_N_MIN_HASHES)),
        *(f"string(NULL) AS {name}" for name in ("nickname", "country")),
        *(
            f"double(NULL) AS {name}"
            for name in ("n_namesakes", "hours", "clock_x", "clock_y")
        ),
    )
    assert_rows(_generate_candidate_pairs(accounts, 1_000), [("a", 1, "b", 2)])
