from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows, write_landing
from trophylake.plans.gold import VIEWS, publish_scratch_star, published_star
from trophylake.quality import csv_files, rejects
from trophylake.quality.star import audit_star, star_integrity_audit
from trophylake.quality.timeliness import delivery_volume_audit, check_delivery_volumes
from trophylake.sources.records import Records

DELIVERY_METADATA = ("xbox", date(2024, 1, 1))


def test_malformed_records_are_quarantined_with_raw_text(spark, warehouse, tmp_path):
    # Synthetic CSV file with deliberately malformed records.
    content = 'a,b\n1,2\n1\n\n1,2,\n1,"cut\noff'
    reader = Records(
        spark,
        write_landing(
            tmp_path, raw_files=[(9, "games.csv", content, *DELIVERY_METADATA)]
        ),
    )
    report = csv_files.quarantine_malformed_records(warehouse, reader.files())
    assert_rows(report, [(9, "games.csv", "xbox", 2, 1, 1, 1, 1, "damaged")])
    assert_rows(
        spark.table(csv_files.QUARANTINE_TABLE).select(
            "file_id", "record_no", "reason", "record"
        ),
        [
            (9, 2, "short", "1"),
            (9, 3, "long", "1,2,"),
            (9, 4, "unclosed", '1,"cut\noff'),
        ],
    )


def test_rejected_rows_keep_all_fields_and_row_counts_must_reconcile(
    spark, warehouse, tmp_path
):
    prices = [
        ("7", "Free", "1.50", None, "2024-01-01", *DELIVERY_METADATA),
        ("7", "2", None, None, "2024-01-01", *DELIVERY_METADATA),
    ]
    reader = Records(spark, write_landing(tmp_path, raw_prices=prices))
    quarantined_df = rejects.quarantine_rejects(warehouse, reader)
    (row,) = quarantined_df.collect()
    assert row.record == {
        "gameid": "7",
        "usd": "Free",
        "eur": "1.50",
        "jpy": None,
        "date_acquired": "2024-01-01",
    }
    with pytest.raises(rejects.ReconciliationError, match="raw_prices"):
        rejects.reconcile_row_counts(
            reader, quarantined_df.where("reason != 'bad_price'")
        )


def test_star_audit_detects_integrity_violations(spark, small_landing):
    publish_scratch_star(spark, small_landing, VIEWS)
    star = published_star(spark)
    n_bridge_rows = star["bridge_game_genres"].where("genres_key = 2").count()
    corrupted_star = {
        **star,
        "dim_genres": star["dim_genres"].where("genres_key != 2"),
        "fact_achievement": star["fact_achievement"].withColumn(
            "date_acquired", lit(date(1999, 1, 1))
        ),
    }
    assert_rows(
        audit_star(corrupted_star)
        .where("n_findings > 0 AND check_name != 'repeated_natural_id'")
        .drop("n_rows"),
        [
            ("dim_genres", "repeated_or_skipped_key", 1),
            ("bridge_game_genres", "dangling_genres_key", n_bridge_rows),
            (
                "fact_achievement",
                "price_not_in_force",
                star["fact_achievement"].count(),
            ),
        ],
    )


def make_weekly_deliveries(console, row_counts):
    days = (
        date(2024, 1, 1) + timedelta(weeks=week)
        for week, n_rows in enumerate(row_counts)
        for _ in range(n_rows)
    )
    return [("7", None, console, day) for day in days]


def test_volume_audit_flags_drops_and_spikes_but_ignores_small_counts(spark, tmp_path):
    deliveries = make_weekly_deliveries(
        "xbox", [100, 110, 20, 0, 300]
    ) + make_weekly_deliveries("steam", [1, 4])
    audit = delivery_volume_audit(
        spark, write_landing(tmp_path, raw_purchased_games=deliveries)
    )
    assert_rows(
        audit.where("verdict != 'first'").select(
            "n_rows", "days_since_previous", "verdict"
        ),
        [
            (110, 7, "usual"),
            (20, 7, "low"),
            (300, 14, "high"),
            (4, 7, "usual"),
            *[(0, None, "missing")] * 4,
        ],
    )


def test_volume_audit_flags_doubled_halved_skipped_and_stopped_deliveries(
    spark, tmp_path
):
    row_counts = [1000, 1000, 1000, 2000, 500, 0, 1050]
    landing_dir = write_landing(
        tmp_path,
        raw_purchased_games=make_weekly_deliveries("xbox", row_counts)
        + make_weekly_deliveries("steam", [1000] * 4),
    )
    audit = check_delivery_volumes(Records(spark, landing_dir), until=date(2024, 2, 20))
    assert_rows(
        audit.where("verdict NOT IN ('first', 'usual')").selectExpr(
            "console", "weekofyear(delivered_on)", "verdict"
        ),
        [
            *[
                ("xbox", 4, "high"),
                ("xbox", 5, "low"),
                ("xbox", 6, "missing"),
                ("xbox", 8, "missing"),
            ],
            *(("steam", week, "missing") for week in (5, 6, 7, 8)),
        ],
    )


def test_duplicate_natural_keys_are_detected_after_numeric_parsing(spark, tmp_path):
    players = [
        (playerid, None, None, *DELIVERY_METADATA)
        for playerid in ("7", "07", "8", None, None, "x", "x")
    ]
    audit = star_integrity_audit(spark, write_landing(tmp_path, raw_players=players))
    assert_rows(
        audit.where("n_findings > 0"), [("dim_players", "repeated_natural_id", 7, 1)]
    )
