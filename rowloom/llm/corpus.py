"""Readers and preprocessing settings for a corpus stored as one ``<table>.parquet`` per table."""

import os

from pyspark.sql import DataFrame, SparkSession

from rowloom.llm.mixing import MixConfig, assign_cyclic_weights
from rowloom.llm.pieces import Vocabulary, load_vocabulary
from rowloom.llm.toxicity import ClassifierChain, fit_chain
from rowloom.llm.url_rules import compile_pattern_rules, compile_site_rules

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Adult, gambling, pharmacy, spam and advertising pages, and pages without prose.
BLOCKED_PATTERNS = """
    ^adult^ ^porn^ ^xxx^
    ^bets^ ^casino^ ^poker^
    ^cheap^*pills^ ^viagra^
    ^spam^ ^ads^ ^adserver^
    /wp-login.php^ ^add-to-cart= /download/*.exe^
""".split()


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def fit_toxicity_chain(spark: SparkSession, corpus_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the corpus labels: spam (low quality) first, then toxicity."""
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    categories_df = labels_df.selectExpr("doc_id", "quality = 0 AS spam", "toxic")
    return fit_chain(
        read_corpus_table(spark, corpus_dir, "documents"),
        categories_df,
        ["spam", "toxic"],
    )


def build_training_mix_config(docs_df: DataFrame) -> MixConfig:
    """Configure a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2."""
    return MixConfig(
        assign_cyclic_weights(docs_df, (3, 1, 2)), volume=1.5, max_epochs=2
    )


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    )


def compile_crawl_rules(spark: SparkSession) -> DataFrame:
    """Compile the site rules and blocked URL patterns into one DataFrame."""
    site_rules_df = spark.createDataFrame(
        list(SITE_RULES), "host STRING, path STRING, verdict STRING"
    )
    block_rules = [(pattern, "block") for pattern in BLOCKED_PATTERNS]
    pattern_rules_df = spark.createDataFrame(
        block_rules, "pattern STRING, verdict STRING"
    )
    return compile_site_rules(site_rules_df).union(
        compile_pattern_rules(pattern_rules_df)
    )
