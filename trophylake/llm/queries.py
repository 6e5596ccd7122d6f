"""Jobs that run the corpus operators with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from trophylake.llm.decontamination import find_leaks, with_contamination_flags
from trophylake.llm.frames import read_table
from trophylake.llm.html_extraction import with_main_text
from trophylake.llm.jaccard_join import near_duplicate_components
from trophylake.llm.line_dedup import remove_duplicate_chunks
from trophylake.llm.mixing import mix_sources
from trophylake.llm.quality import train_quality_model, with_quality
from trophylake.llm.search import bm25_top_k
from trophylake.llm.token_counts import resolve_tokenizer_path, with_token_counts
from trophylake.llm.toxicity import train_toxicity_model, with_toxicity
from trophylake.llm.training import assign_fold
from trophylake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
DECISION_THRESHOLD = 0.3
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def is_quality_holdout() -> Column:
    return assign_fold(col("doc_id"), 5) == 0


def is_toxicity_holdout() -> Column:
    return assign_fold(col("doc_id"), 4) == 2


def cycling_weight(source: Column) -> Column:
    """Assign the repeating weights 1, 2, 3 to sources in ascending order, with the null source last."""
    return (row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % 3 + 1


def _select_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    doc_counts = with_token_counts(
        read_table(spark, source_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE),
    )
    return doc_counts.selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0L) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def classify_pages(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page against ``URL_RULES`` and a URL ``blocklist``, returning the verdict and its reason."""
    classified = classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "is_listed")


def extract_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = with_main_text(read_table(spark, source_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def find_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the text of every 50th document, including self-matches."""
    docs = read_table(spark, source_dir, "documents")
    return bm25_top_k(
        docs, docs.where("doc_id % 50 = 0").selectExpr("doc_id AS query_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's connected component and link count at 85% Jaccard similarity of 4-word shingles."""
    components = near_duplicate_components(
        read_table(spark, source_dir, "documents"), n_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each document is good, excluding the 20% holdout's labels from training."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    model = train_quality_model(docs, labels.where(~is_quality_holdout()))
    return _select_predictions(with_quality(docs, model), is_quality_holdout())


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, excluding the 25% holdout's labels from training."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    model = train_toxicity_model(docs, labels.where(~is_toxicity_holdout()))
    return _select_predictions(with_toxicity(docs, model), is_toxicity_holdout())


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove line spans that occur earlier in the corpus from each document's text."""
    deduplicated = remove_duplicate_chunks(read_table(spark, source_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
    )


def detect_benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    docs = read_table(spark, source_dir, "documents")
    flagged = with_contamination_flags(
        docs, find_leaks(docs, read_table(spark, source_dir, "benchmark"))
    )
    return flagged.select("doc_id", "is_contaminated", "similarity", "item_ids")


def compute_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix capped at three epochs."""
    return mix_sources(
        read_table(spark, source_dir, "documents"), cycling_weight
    ).usage()
