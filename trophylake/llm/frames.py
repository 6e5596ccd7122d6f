"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from trophylake.runtime import checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory on any Spark-supported file system."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up the upstream shuffle files.

    These files are no longer needed and would otherwise fill the executors' disks until the next full garbage
    collection. This limits an operator's disk usage to that of its largest step instead of the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Build a composite key that handles null or duplicate ids. Rows share a key only if both id and text match."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def attach(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` where the ``key`` expression equals the ``lookup_key`` column.

    ``df`` may have any columns. On a name collision the lookup column replaces the existing one, as in ``withColumn``.
    """
    join_key = unique_column_name(df, lookup_key)
    keyed_df = lookup_df.withColumnRenamed(lookup_key, join_key)
    return (
        df.drop(*keyed_df.columns)
        .withColumn(join_key, key)
        .join(keyed_df, join_key, how)
        .drop(join_key)
    )
