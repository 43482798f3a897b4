"""Score toxicity with a chain of linear classifiers.

Categories are predicted in sequence from the words, stems and symbol runs of the whole text, and
each model also takes the probabilities of the preceding categories as input. Training uses
out-of-fold probabilities, so each model learns how reliable they are on unseen text.

Only fitting uses a sample. Scoring is one pass over all documents without a shuffle.

Edge cases: a null text is treated as empty, and a text without known features gets the models'
base rates. A null label excludes the document from that category only, and duplicate labels
resolve to their maximum. A category without positive examples flags nothing. Documents are scored
row by row, so null and duplicate ids are preserved.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions.sql import quoted
from rowloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    offsets_to_row_indices,
    iter_text_batches,
    iter_text_slices,
    to_binary,
    to_list_array,
)
from rowloom.llm.logistic import SparseMatrix, dense_to_sparse, fit_logistic, sigmoid
from rowloom.llm.steps import limit_arrow_batch_size, checkpoint_step
from rowloom.llm.words import build_byte_class, find_words, hash_words
from rowloom.operators.aggregates import aggregate

_LETTERS = build_byte_class(lambda byte: byte.isalnum() or not byte.isascii())
_SYMBOLS = build_byte_class(
    lambda byte: byte.isascii() and not (byte.isalnum() or byte.isspace())
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN\p{So}]"
_STEM_BYTES = 5
# Standard BM25 k1: the maximum that repeat occurrences of a feature can add to its value.
_TF_SATURATION = 1.2
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier chain.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and their
    ``max_features`` most frequent features. Each model selects the features whose association with
    its category has a G statistic of at least ``min_evidence``.
    """

    max_examples: int = 20_000
    max_features: int = 2**16
    folds: int = 5
    min_evidence: float = 10.83
    penalty: float = 1.0


class ClassifierChain(NamedTuple):
    """Fitted parameters per category: feature weights, preceding-category weights and a bias."""

    categories: tuple[str, ...]
    features: np.ndarray
    feature_weights: np.ndarray
    chain_weights: np.ndarray
    biases: np.ndarray


class _Examples(NamedTuple):
    """Training features, probabilities of the ``earlier`` categories, and fold assignments."""

    features: SparseMatrix
    earlier: np.ndarray
    folds: np.ndarray


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, stem and symbol run."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    )
    words = find_words(normalized, _LETTERS)
    symbols = find_words(normalized, _SYMBOLS)
    is_long = words.ends - words.starts > _STEM_BYTES
    stems = words._replace(
        starts=words.starts[is_long], ends=words.starts[is_long] + _STEM_BYTES
    )
    word_rows = offsets_to_row_indices(words.bounds)
    rows = np.concatenate(
        [word_rows, word_rows[is_long], offsets_to_row_indices(symbols.bounds)]
    )
    hashes = np.concatenate(
        [hash_words(words), hash_words(stems) ^ GOLDEN_GAMMA, hash_words(symbols)]
    )
    return rows, hashes.view(np.int64)


def _compute_feature_values(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    """Return the saturated term frequencies of ``features`` in each text, ordered by row.

    The first occurrence counts as 1 and each repeat adds less, so that length alone cannot make a
    text toxic.
    """
    rows, hashes = _extract_features(texts)
    columns = pc.index_in(hashes, value_set=pa.array(features)).fill_null(-1).to_numpy()
    pairs, counts = np.unique((rows << 32 | columns)[columns >= 0], return_counts=True)
    term_freqs = counts * (1 + _TF_SATURATION) / (counts + _TF_SATURATION)
    return SparseMatrix(
        pairs >> 32, pairs.astype(np.int32), term_freqs.astype(np.float16)
    )


def _predict(chain: ClassifierChain, texts: pa.Array) -> np.ndarray:
    rows, columns, term_freqs = _compute_feature_values(texts, chain.features)
    probabilities = np.zeros((len(texts), len(chain.categories)))
    for i, bias in enumerate(chain.biases):
        text_logits = np.bincount(
            rows, chain.feature_weights[i, columns] * term_freqs, len(texts)
        )
        chain_logits = (probabilities * chain.chain_weights[i]).sum(axis=1)
        probabilities[:, i] = sigmoid(bias + text_logits + chain_logits)
    return probabilities


def _sample_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], limit: int
) -> DataFrame:
    targets = ", ".join(
        f"double(max(double({quoted(name)}) >= 0.5))" for name in categories
    )
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_targets = aggregate(matched_labels, ["doc_id"], f"array({targets}) AS targets")
    sampled_targets = doc_targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.selectExpr("doc_id", "make_valid_utf8(coalesce(text, '')) AS text")
    sample = texts.join(F.broadcast(sampled_targets), "doc_id")
    return checkpoint_step(
        aggregate(sample, ["doc_id", "targets"], "min(text) AS text"), "examples"
    )


def _most_frequent_features(sample: DataFrame, limit: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _BATCH_BYTES):
            counts = np.unique(_extract_features(batch["text"])[1], return_counts=True)
            yield pa.record_batch(list(counts), ["feature", "uses"])

    counts = sample.select("text").mapInArrow(
        count_features, "feature BIGINT, uses BIGINT"
    )
    totals = aggregate(counts, ["feature"], "sum(uses) AS uses").filter("uses > 1")
    top_features = totals.orderBy(F.desc("uses"), "feature").limit(limit)
    return top_features.toArrow()["feature"].to_numpy()


def _build_training_table(
    sample: DataFrame, features: np.ndarray, num_folds: int
) -> pa.Table:
    """Collect each example's ``targets``, ``fold``, ``columns`` and ``strengths``.

    Duplicate texts are assigned to the same fold.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _BATCH_BYTES):
            rows, columns, term_freqs = _compute_feature_values(batch["text"], features)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield (
                batch.drop_columns("text")
                .append_column("columns", to_binary(columns, offsets))
                .append_column("strengths", to_binary(term_freqs, offsets))
            )

    with_folds = sample.selectExpr("*", f"pmod(xxhash64(text), {num_folds}) AS fold")
    schema = (
        with_folds.drop("text")
        .selectExpr("*", "X'' AS columns", "X'' AS strengths")
        .schema
    )
    return with_folds.mapInArrow(encode, schema).toArrow().sort_by("doc_id")


def _feature_log_ratios(
    doc_freqs: np.ndarray, class_sizes: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Return each feature's log ratio of positive to negative document frequency.

    Features without a significant positive association (G-test) get 0. ``doc_freqs`` counts the
    negative and positive examples containing each feature, out of ``class_sizes``.
    """
    observed = np.stack([doc_freqs, class_sizes[:, None] - doc_freqs])
    expected = (
        observed.sum(axis=1, keepdims=True)
        * class_sizes[:, None]
        / max(class_sizes.sum(), 1)
    )
    pmi = np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    smoothing = (class_sizes[:, None] + 1) / (class_sizes.sum() + 2)
    negative, positive = np.log((doc_freqs + smoothing) / (class_sizes[:, None] + 1))
    is_informative = (2 * (observed * pmi).sum(axis=(0, 1)) >= min_evidence) & (
        positive > negative
    )
    return np.where(is_informative, positive - negative, 0)


def _fit_classifier(
    examples: _Examples, targets: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one model to the examples whose target is not NaN, and predict all examples.

    The weights are ordered as bias, preceding-category weights, then feature weights. Features are
    scaled by their log ratio, so the most informative ones are regularized least.
    """
    (rows, columns, term_freqs), chain_probabilities, _ = examples
    class_masks = np.stack([targets == 0, targets == 1])
    class_sizes = class_masks.sum(axis=1)
    doc_freqs = np.stack(
        [
            np.bincount(columns[mask[rows]], None, config.max_features)
            for mask in class_masks
        ]
    )
    log_ratios = _feature_log_ratios(doc_freqs, class_sizes, config.min_evidence)
    dense = np.column_stack([np.ones(len(targets)), chain_probabilities])
    is_selected = (log_ratios > 0)[columns]
    values = log_ratios[columns[is_selected]] * term_freqs[is_selected]
    sparse = SparseMatrix(
        rows[is_selected], columns[is_selected] + dense.shape[1], values
    )
    design_matrix = SparseMatrix(
        *map(np.concatenate, zip(dense_to_sparse(dense), sparse))
    )
    scales = np.concatenate([np.ones(dense.shape[1]), log_ratios])
    prior = np.zeros(len(scales))
    prior[0] = np.log((class_sizes[1] + 0.01) / (class_sizes[0] + 1))
    sample_weights = class_masks.sum(axis=0)
    weights = fit_logistic(
        design_matrix, np.nan_to_num(targets), sample_weights, prior, config.penalty
    )
    logits = np.bincount(
        design_matrix.rows,
        weights[design_matrix.columns] * design_matrix.values,
        len(targets),
    )
    return weights * scales, sigmoid(logits)


def _predict_out_of_fold(
    examples: _Examples, targets: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Predict each example's probability with a model trained on the other folds."""
    predictions = np.zeros(len(targets))
    for fold in np.unique(examples.folds):
        held_out = examples.folds == fold
        _, probabilities = _fit_classifier(
            examples, np.where(held_out, np.nan, targets), config
        )
        predictions[held_out] = probabilities[held_out]
    return predictions


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one classifier per category, in order, from the 0/1 or boolean columns of ``labels``."""
    limit_arrow_batch_size(docs.sparkSession)
    sample = _sample_examples(docs, labels, categories, config.max_examples)
    features = _most_frequent_features(sample, config.max_features)
    table = _build_training_table(sample, features, config.folds)
    num_categories = len(categories)
    columns, offsets = from_binary(table["columns"], np.int32)
    term_freqs, _ = from_binary(table["strengths"], np.float16)
    table = table.select(["targets", "fold"])
    examples = _Examples(
        features=SparseMatrix(
            offsets_to_row_indices(offsets).astype(np.int32), columns, term_freqs
        ),
        earlier=np.zeros((len(table), num_categories)),
        folds=table["fold"].to_numpy(),
    )
    targets = pc.list_flatten(table["targets"]).to_numpy().reshape(-1, num_categories)

    weights = np.zeros((num_categories, 1 + num_categories + config.max_features))
    for i in range(num_categories):
        weights[i], _ = _fit_classifier(examples, targets[:, i], config)
        if i + 1 < num_categories:
            examples.earlier[:, i] = _predict_out_of_fold(
                examples, targets[:, i], config
            )
    biases, chain_weights, feature_weights = np.split(
        weights, [1, 1 + num_categories], axis=1
    )
    selected = np.flatnonzero(feature_weights.any(axis=0))
    return ClassifierChain(
        tuple(categories),
        features[selected],
        feature_weights[:, selected],
        chain_weights,
        biases[:, 0],
    )


def _probability_columns(chain: ClassifierChain) -> dict[str, Column]:
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), len(chain.categories)))
        for rows in iter_text_slices(texts, _BATCH_BYTES):
            probabilities[rows] = _predict(chain, texts[rows])
        return to_list_array(
            probabilities.ravel(), np.arange(len(texts) + 1) * len(chain.categories)
        )

    predictions = F.arrow_udf(predict, "array<double>")(F.make_valid_utf8("text"))
    return {name: predictions[i] for i, name in enumerate(chain.categories)}


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``is_toxic`` and each ``<category>_probability`` for every document.

    ``is_toxic`` is based on the last category in the chain, which takes all the others as input.
    """
    limit_arrow_batch_size(docs.sparkSession)
    probabilities = _probability_columns(chain)
    return docs.select(
        "doc_id",
        (probabilities[chain.categories[-1]] >= threshold).alias("is_toxic"),
        *(value.alias(f"{name}_probability") for name, value in probabilities.items()),
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags, leaving the rest unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_probability_columns(chain)[chain.categories[-1]] < threshold)
