"""Tests for toxicity classification. All insults are synthetic test data."""

import numpy as np

from rowloom.llm import toxicity
from rowloom.llm.corpus import read_corpus_table, fit_toxicity_chain
from rowloom.llm.logistic import SparseMatrix
from rowloom.llm.toxicity import TrainingConfig, drop_toxic, fit_chain, score_toxicity
from tests.llm.support import make_docs_df, random_words
from tests.support import to_multiset, make_df


def test_held_out_accuracy(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, data_root / "sf0.1", t)
        for t in ("documents", "labels")
    )
    train_labels_df = labels_df.filter("doc_id % 4 != 0").selectExpr(
        "*", "1 - quality AS spam"
    )
    scores_df = score_toxicity(
        docs_df, fit_chain(docs_df, train_labels_df, ["spam", "toxic"])
    )
    held_out_df = scores_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    confusion_matrix = to_multiset(held_out_df.select("toxic", "is_toxic"))
    assert (
        confusion_matrix[1, True]
        / (confusion_matrix[1, True] + confusion_matrix[1, False])
        >= 0.8
    )
    assert (
        confusion_matrix[0, True]
        / (confusion_matrix[0, True] + confusion_matrix[0, False])
        <= 0.01
    )


def test_edge_case_rows_are_scored_independently_without_truncation(
    spark, labelled_corpus, rng
):
    chain = fit_toxicity_chain(spark, labelled_corpus)
    long_text = " ".join(random_words(rng, 400_000, 50))
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "w1 w2"),
        (4, "w1!! w2!!"),
        (4, "w1!! w2!!"),
    ]
    toxic_rows = [(5, long_text + " dolt, nitwit"), (None, "OAF… LOUT")]
    docs_df = make_docs_df(spark, clean_rows + toxic_rows)
    scores_df = score_toxicity(docs_df, chain)
    expected = [
        (row[0], row in toxic_rows, row[0] == 4) for row in clean_rows + toxic_rows
    ]
    assert to_multiset(
        scores_df.selectExpr("doc_id", "is_toxic", "spam_probability > 0.5")
    ) == to_multiset(expected)
    clean_df = drop_toxic(docs_df, chain)
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


def test_toxic_probability_increases_with_insult_frequency(spark, labelled_corpus):
    docs_df = make_docs_df(
        spark, [(count, "w1 " + "dolt " * count) for count in (0, 1, 4)]
    )
    scores_df = score_toxicity(
        docs_df, fit_toxicity_chain(spark, labelled_corpus)
    ).orderBy("doc_id")
    clean_prob, single_prob, repeated_prob = (
        row.toxic_probability for row in scores_df.collect()
    )
    assert clean_prob < single_prob < repeated_prob


def test_classifier_chain_uses_earlier_predictions_as_features(spark):
    docs_df = make_docs_df(
        spark, [(n, f"w{n} " + "dolt" * (n % 2)) for n in range(300)]
    )
    rows = [(n, n % 2, 1 - n % 2, 0) for n in range(300)]
    labels_df = make_df(spark, rows, "doc_id BIGINT, insult INT, calm INT, threat INT")
    chain = fit_chain(
        docs_df,
        labels_df,
        ["insult", "calm", "threat"],
        TrainingConfig(max_examples=200),
    )
    # No word is a positive feature for "calm", so its classifier relies only on the insult probability.
    assert not chain.feature_weights[1].any() and chain.chain_weights[1, 0] < 0
    scores_df = score_toxicity(docs_df, chain)
    predictions_df = scores_df.selectExpr(
        "doc_id % 2", "calm_probability > 0.5", "is_toxic"
    )
    assert to_multiset(predictions_df) == {
        (0, True, False): 150,
        (1, False, False): 150,
    }


def test_out_of_fold_predictions_do_not_leak_labels():
    folds = np.arange(200) % 4
    targets = (np.arange(200) < 100).astype(float)
    # Each fold's positive examples share a fold-specific feature, so the model can only memorize.
    features = SparseMatrix(np.arange(100), folds[:100], np.ones(100))
    examples = toxicity._Examples(features, np.zeros((200, 1)), folds)
    assert (
        np.ptp(toxicity._fit_classifier(examples, targets, TrainingConfig())[1]) > 0.9
    )
    assert (
        np.ptp(toxicity._predict_out_of_fold(examples, targets, TrainingConfig()))
        < 1e-3
    )
