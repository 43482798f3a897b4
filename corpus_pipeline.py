"""Five-stage pipeline that turns raw documents into sampled SentencePiece token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a corpus directory, and processes
the full output of the previous stage. All but the last return the ``documents`` columns and drop
any extra input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.llm import corpus
from rowloom.llm.mixing import mix_documents
from rowloom.llm.near_duplicates import drop_near_duplicates
from rowloom.llm.pieces import encode_pieces
from rowloom.llm.pii import fit_detector, mask_personal_data
from rowloom.llm.steps import checkpoint_step
from rowloom.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a chain fitted on corpus labels. Null text is treated as empty."""
    return drop_toxic(
        docs.select(*corpus.DOCUMENT_COLUMNS), corpus.fit_toxicity_chain(spark, sf_dir)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Rows with a null ID are always kept. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs.select(*corpus.DOCUMENT_COLUMNS))


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    docs = docs.select(*corpus.DOCUMENT_COLUMNS)
    masked_df = mask_personal_data(docs, fit_detector(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice by source weight, keeping its ID. Null counts as a source."""
    docs = docs.select(*corpus.DOCUMENT_COLUMNS)
    return mix_documents(docs, corpus.build_training_mix_config(docs))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and verify it decodes. Null text yields null; copies encode identically."""
    return encode_pieces(docs, corpus.load_corpus_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", with_personal_data_masked),
    ("source_mix", mixed_to_weights),
    ("sentencepiece", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output to Parquet."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs
