"""Queries that run each corpus operator on a full table, called as ``query(spark, sf_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from rowloom.functions.sql import literal
from rowloom.llm import corpus
from rowloom.llm.corpus import read_corpus_table
from rowloom.llm.mixing import plan_mix
from rowloom.llm.near_duplicates import find_near_duplicate_clusters
from rowloom.llm.pieces import encode_pieces
from rowloom.llm.pii import find_personal_data, fit_detector
from rowloom.llm.pii_labelers import RULE_BASED_KINDS
from rowloom.llm.pivot_tables import build_pivot_tables, quantize, top_inner_products
from rowloom.llm.repeats import remove_repeats
from rowloom.llm.toxicity import score_toxicity
from rowloom.llm.url_rules import index_rules, classify_urls
from rowloom.llm.vantage_trees import build_forest, nearest_neighbours


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return plan_mix(docs, corpus.build_training_mix_config(docs))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its spam and toxicity probabilities."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return score_toxicity(docs, corpus.fit_toxicity_chain(spark, sf_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours per id divisible by 100, excluding zero vectors."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings").filter(
        "exists(embedding, x -> x != 0)"
    )
    queries = vectors.filter("vec_id % 100 = 0")
    return nearest_neighbours(build_forest(vectors), queries, k=10, relaxation=4.0)


def best_matching_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner products per id divisible by 50, with a quantization step of 1/256."""
    vectors = quantize(read_corpus_table(spark, sf_dir, "embeddings"), 256)
    return top_inner_products(
        build_pivot_tables(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows, and hash the remaining text."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, sf_dir, "documents"), width=35
    )
    normalized_text = (
        r"regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' ')"
    )
    digest = f"sha2(trim({normalized_text}), 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_words", "n_removed", digest)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the rule-based ones."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_corpus_table(spark, sf_dir, "documents")
    kind_names = [kind.name for kind in RULE_BASED_KINDS]
    rule_based_spans = (
        f"filter(spans, s -> s.kind IN ({', '.join(map(literal, kind_names))}))"
    )
    return find_personal_data(docs, fit_detector(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{name}'))) AS n_{name}"
            for name in kind_names
        ),
        f"sha2({serialize_spans(rule_based_spans)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return find_near_duplicate_clusters(read_corpus_table(spark, sf_dir, "documents"))


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a subword segmentation of each document and verify it by decoding."""
    return encode_pieces(
        read_corpus_table(spark, sf_dir, "documents"), corpus.load_corpus_vocabulary()
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the site ``rule`` or ``pattern`` that set it."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return classify_urls(
        pages, index_rules(corpus.compile_crawl_rules(spark), pages)
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "site_rule AS rule",
        "verdict",
        "pattern_rule AS pattern",
    )
