"""Joins whose skewed partitions adaptive query execution (AQE) can always split.

Spark splits a skewed join partition only if both sides come directly from a shuffle and no downstream
operator relies on the join's partitioning. Aggregating by the join key right before or after the join
silently disables this optimisation. These joins therefore also compare a hash of the key. No adjacent
operator is partitioned by it, so the join always gets its own shuffle on both sides, and the hash is
a cheaper leading sort key than a string. It is never materialised as a column: its random bytes don't
compress, and would be a large part of every shuffled row.

No broadcast hints are used: Spark broadcasts automatically when a side is small enough.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trophylake.runtime import get_shuffle_partitions

_KEY_HASH_COLUMN = "_key_hash"
_SALT_COLUMN = "_key_part"

SALT_SAMPLE_FRACTION = 0.01
# Identifies rows that have no ID, including duplicates in different partitions, and is stable across task retries.
WHOLE_ROW_SQL = "struct(spark_partition_id(), *)"
# A key with fewer sampled rows than this may just be sampling noise.
_MIN_SAMPLE_COUNT = 4
# Salt buckets are hashed to tasks, so each must be well below a task's share of rows for the load to balance.
_SALT_BUCKETS_PER_TASK = 4


def _key_hash(join_keys: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(join_keys)})")


@dataclass(frozen=True)
class Salt:
    """Distributes the rows of hot keys across several tasks by hashing the SQL expression ``row_id``.

    AQE detects skew by compressed size, so it misses a hot key whose rows are nearly identical.
    The largest joins are therefore salted as well. Salting affects partitioning but never the result.
    """

    parts_by_hash: Mapping[int, int]
    row_id: str

    @classmethod
    def from_sample(
        cls, sample_df: DataFrame, row_id: str, *key_sets: Sequence[str]
    ) -> "Salt":
        """Build a salt for lookups on any of ``key_sets`` from a sample of the rows.

        A key is hot if it holds more than one task's share of the rows, so there are fewer hot keys than
        tasks. Each gets a number of salt buckets proportional to its share.
        """
        n_partitions = get_shuffle_partitions(sample_df.sparkSession)
        hashes_df = sample_df.select(
            explode(array(*map(_key_hash, key_sets))).alias(_KEY_HASH_COLUMN)
        )
        counts = dict(
            hashes_df.rollup(_KEY_HASH_COLUMN)
            .count()
            .orderBy(desc("count"))
            .take(n_partitions * len(key_sets) + 1)
        )
        rows_per_task = counts.pop(None, 0) / len(key_sets) / n_partitions
        hot_key_counts = {
            key_hash: count
            for key_hash, count in counts.items()
            if count > rows_per_task and count >= _MIN_SAMPLE_COUNT
        }
        return cls(
            {
                key_hash: math.ceil(_SALT_BUCKETS_PER_TASK * count / rows_per_task)
                for key_hash, count in hot_key_counts.items()
            },
            row_id,
        )

    @classmethod
    def of(cls, df: DataFrame, *key_sets: Sequence[str]) -> "Salt":
        """Sample ``df`` to build a salt for lookups on any of ``key_sets``. Costs an extra scan of the key columns."""
        key_cols = dict.fromkeys(
            column for join_keys in key_sets for column in join_keys
        )
        return cls.from_sample(
            df.select(*key_cols).sample(SALT_SAMPLE_FRACTION, seed=0),
            WHOLE_ROW_SQL,
            *key_sets,
        )

    def parted(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Add each row's salt bucket, which is 0 unless its key is hot."""
        return df.withColumn(
            _SALT_COLUMN,
            pmod(xxhash64(expr(self.row_id)), self._n_parts(join_keys)).cast("int"),
        )

    def copied(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Replicate the lookup table's hot-key rows once per salt bucket."""
        return lookup_df.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._n_parts(join_keys) - 1))
        )

    def _n_parts(self, join_keys: Sequence[str]) -> Column:
        if not self.parts_by_hash:
            return lit(1)
        key_hash = _key_hash(join_keys)
        # JSON keeps the bucket counts a single literal in the query plan, however many keys are hot.
        bucket_counts = from_json(
            lit(json.dumps(dict(self.parts_by_hash))), "map<string, int>"
        )
        return when(
            key_hash.isin(list(self.parts_by_hash)),
            bucket_counts[key_hash.cast("string")],
        ).otherwise(1)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
    salt: Salt | None = None,
) -> DataFrame:
    """Equi-join ``lookup_df`` to ``df`` on ``join_keys``, with the optional extra condition ``also``.

    ``how`` is inner, left, semi or anti. The result has the columns of ``df``, then the non-key lookup columns.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup is inner, left, semi or anti, not {how!r}")
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    for key in join_keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )

    if salt and salt.parts_by_hash:
        df, lookup_df, join_keys = (
            salt.parted(df, join_keys),
            salt.copied(lookup_df, join_keys),
            [*join_keys, _SALT_COLUMN],
        )
    right_aliases = {key: f"_their_{key}" for key in join_keys}
    hashes_match = _key_hash(join_keys) == _key_hash(list(right_aliases.values()))
    keys_match = hashes_match & expr(
        " AND ".join(f"{left} = {right}" for left, right in right_aliases.items())
    )
    condition = keys_match if also is None else keys_match & also
    return df.join(lookup_df.withColumnsRenamed(right_aliases), condition, how).drop(
        _SALT_COLUMN, *right_aliases.values()
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: str = WHOLE_ROW_SQL,
    how: str = "inner",
) -> DataFrame:
    """Run a :func:`lookup` after sampling ``df`` for hot keys and salting them by ``row_id``.

    ``df`` is read twice; checkpoint it if it is expensive to compute.
    """
    return lookup(
        df,
        lookup_df,
        join_keys,
        how,
        salt=replace(Salt.of(df, join_keys), row_id=row_id),
    )


def is_effective_on(date_col: str) -> Column:
    """Check whether ``date_col`` is between ``start_date`` and ``end_date`` inclusive; a null end is open-ended."""
    return expr(
        f"start_date <= {date_col} AND (end_date IS NULL OR {date_col} <= end_date)"
    )


def lookup_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    join_keys: Sequence[str],
    date_col: str,
    how: str = "left",
    salt: Salt | None = None,
) -> DataFrame:
    """Join each row to the version of its key that was effective on ``date_col`` (a point-in-time join).

    Versions superseded on their start date are never effective and are filtered out first, so a row is
    compared with at most one version per calendar day, however many snapshots its key had.
    """
    effective_df = versions_df.where("end_date IS NULL OR start_date <= end_date")
    return lookup(
        df, effective_df, join_keys, how, is_effective_on(date_col), salt
    ).drop("start_date", "end_date")
