"""Check the published star schema for invariants that consumers rely on but no constraint enforces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from trophylake.functions.parsing import read_integer
from trophylake.operators.distinct import key_counts
from trophylake.operators.joins import is_effective_on, lookup
from trophylake.operators.rows import union_by_name
from trophylake.operators.screening import split_by_bloom_filter
from trophylake.plans.gold import (
    FACT,
    GAME_LIST_SPECS,
    VIEWS,
    StarSchema,
    publish_scratch_star,
    published_star,
)
from trophylake.runtime import checkpoint

_DIMENSION_KEYS = {view: key for view, key in VIEWS.items() if view.startswith("dim_")}
# Each dimension's natural id column and the parser applied to it in fact table joins.
_NATURAL_IDS = {
    "dim_players": ("playerid", read_integer),
    "dim_games": ("gameid", read_integer),
    "dim_achievement": ("achievementid", col),
}
_FOREIGN_KEYS = {
    FACT: ["game_key", "player_key", "price_key", "achievement_key"],
    **{spec.bridge: ["game_key", spec.key] for spec in GAME_LIST_SPECS},
}


def _union_dimension_keys(star: StarSchema) -> DataFrame:
    return union_by_name(
        star[view].selectExpr(
            f"'{view}' AS view_name", f"'{key}' AS key_name", f"{key} AS key"
        )
        for view, key in _DIMENSION_KEYS.items()
    )


def _count_surrogate_keys(star: StarSchema) -> DataFrame:
    """Return :func:`key_counts` grouped by dimension and ``is_positive``, which is null for null keys."""
    keys = (
        _union_dimension_keys(star)
        .withColumn("is_positive", col("key") > 0)
        .fillna(0, "key")
    )
    return key_counts(keys, ["view_name", "key_name", "is_positive"], "key")


def _check_key_sequence(star: StarSchema) -> DataFrame:
    n_keys = expr("sum(n_keys) FILTER (WHERE is_positive IS NOT NULL)")
    n_duplicates = F.sum("n_rows") - n_keys
    n_skipped = expr("max(max_key) FILTER (WHERE is_positive IS NOT NULL)") - n_keys
    grouped = _count_surrogate_keys(star).groupBy(
        "view_name", lit("repeated_or_skipped_key").alias("check_name")
    )
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"), (n_duplicates + n_skipped).alias("n_findings")
    )


def _check_duplicate_natural_ids(star: StarSchema) -> DataFrame:
    ids = union_by_name(
        star[view].select(
            lit(view).alias("view_name"),
            "console",
            parser(column).cast("string").alias("id"),
        )
        for view, (column, parser) in _NATURAL_IDS.items()
    )
    n_duplicates = count("id") - count_distinct("console", "id")
    grouped = ids.groupBy("view_name", lit("repeated_natural_id").alias("check_name"))
    return grouped.agg(count("*").alias("n_rows"), n_duplicates.alias("n_findings"))


def _count_foreign_keys(star: StarSchema, contiguous_ranges: DataFrame) -> DataFrame:
    """Count references per view and foreign key value, collapsing each of ``contiguous_ranges`` into one group."""
    foreign_keys = union_by_name(
        star[view]
        .withColumn("view_name", lit(view))
        .unpivot("view_name", key_cols, "key_name", "key")
        for view, key_cols in _FOREIGN_KEYS.items()
    )
    return (
        foreign_keys.join(contiguous_ranges, "key_name", "left")
        .withColumn("is_in_range", expr("key BETWEEN 1 AND max_key"))
        .groupBy(
            "view_name",
            "key_name",
            "is_in_range",
            expr("if(is_in_range, NULL, key) AS key"),
        )
        .count()
    )


def _check_referential_integrity(star: StarSchema) -> DataFrame:
    """Count dangling foreign keys.

    If a dimension's keys are contiguous from 1, a range check replaces the join on those keys.
    """
    contiguous_ranges = broadcast(
        _count_surrogate_keys(star)
        .where("is_positive AND n_keys = max_key")
        .select("key_name", "max_key")
    )
    parent_keys = (
        _union_dimension_keys(star)
        .join(contiguous_ranges, "key_name", "left")
        .where("max_key IS NULL OR key < 1")
        .selectExpr("key_name", "key", "true AS is_known")
    )
    return (
        _count_foreign_keys(star, contiguous_ranges)
        .join(parent_keys.distinct(), ["key_name", "key"], "left")
        .groupBy("view_name", expr("'dangling_' || key_name AS check_name"))
        .agg(
            F.sum("count").alias("n_rows"),
            expr("sum(if(is_in_range OR is_known, 0, count)) AS n_findings"),
        )
    )


def _check_price_validity(star: StarSchema) -> DataFrame:
    """Count facts dated outside their price's validity period.

    The row-level join is limited to prices that were not effective on their earliest or latest fact date.
    """
    periods = star["dim_prices"].select("price_key", "start_date", "end_date")
    price_usage = (
        star[FACT]
        .groupBy("price_key")
        .agg(
            count("*").alias("n"),
            F.min("date_acquired").alias("first_day"),
            F.max("date_acquired").alias("last_day"),
        )
    )
    referenced_prices = checkpoint(lookup(price_usage, periods, ["price_key"]))
    violated_periods = referenced_prices.where(
        ~is_effective_on("first_day") | ~is_effective_on("last_day")
    ).select(periods.columns)
    candidate_facts = lookup(
        split_by_bloom_filter(star[FACT], violated_periods, ["price_key"]).possible,
        violated_periods,
        ["price_key"],
    )
    return (
        union_by_name(
            [
                referenced_prices.select("n"),
                candidate_facts.select(
                    (~is_effective_on("date_acquired")).alias("is_finding")
                ),
            ]
        )
        .groupBy(
            lit(FACT).alias("view_name"), lit("price_not_in_force").alias("check_name")
        )
        .agg(F.sum("n").alias("n_rows"), count_if("is_finding").alias("n_findings"))
    )


def audit_star(star: StarSchema) -> DataFrame:
    """Return the number of rows checked and findings for each non-empty view and check.

    A valid star schema has no findings except ``repeated_natural_id``, which counts the extra dimension
    rows of ids delivered more than once. Each extra row fans out that id's facts. Ids are parsed as in
    the fact table: ``07`` equals ``7`` and unparseable ids are treated as null.
    """
    return union_by_name(
        check(star)
        for check in (
            _check_key_sequence,
            _check_duplicate_natural_ids,
            _check_referential_integrity,
            _check_price_validity,
        )
    )


def star_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema, then check key contiguity, referential integrity and price validity."""
    publish_scratch_star(spark, source_dir, VIEWS)
    return audit_star(published_star(spark))
