"""Pipeline that turns raw documents into a shuffled training mix.

Each stage reads the previous stage's output and is written to Parquet before the next one starts, so
executor loss only requires recomputing the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from trophylake.llm.decontamination import drop_contaminated_docs, find_leaks
from trophylake.llm.frames import read_table, unique_column_name
from trophylake.llm.jaccard_join import drop_near_duplicates
from trophylake.llm.line_dedup import remove_duplicate_chunks
from trophylake.llm.mixing import mix_sources
from trophylake.llm.quality import train_quality_model, with_quality
from trophylake.llm.queries import (
    DECISION_THRESHOLD,
    cycling_weight,
    is_quality_holdout,
)
from trophylake.runtime import build_session, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier, including null and blank texts."""
    model = train_quality_model(
        docs, read_table(spark, sf_dir, "labels").where(~is_quality_holdout())
    )
    score_col = unique_column_name(docs, "score")
    return (
        with_quality(docs, model, score_col)
        .where(col(score_col) >= DECISION_THRESHOLD)
        .drop(score_col)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and recompute ``n_chars``. Drop a document only if removal leaves it blank."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = remove_duplicate_chunks(docs, name=removed_col)
    filtered_df = deduped_df.where((size(removed_col) == 0) | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", length("text").cast("long")).drop(
        removed_col
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate component (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated_docs(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text segments by shard, in read order. Texts without words yield no segments."""
    return mix_sources(docs, cycling_weight).texts(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in a corpus directory that also contains ``labels`` and ``benchmark``.

    Stage outputs are retained in a new directory under ``spark.checkpoint.dir``. Extra document columns pass
    through every stage except the last. An empty input table produces an empty mix.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and mix it into training shards."
    )
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
