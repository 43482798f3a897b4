"""The insults and the email address here are synthetic test data."""

import corpus_pipeline
from rowloom.llm.corpus import DOCUMENT_COLUMNS, load_corpus_vocabulary
from rowloom.llm.pieces import decode_pieces
from rowloom.llm.steps import checkpoint_step
from tests.llm.support import make_docs_df, random_words
from tests.support import to_multiset


def test_applies_every_stage_to_edge_case_rows(spark, labelled_corpus, rng):
    text = " ".join(random_words(rng, 200, 50))
    long_text = " ".join(random_words(rng, 100_000, 50))
    rows = [
        (1, text, "en", "a", 0),
        (1, text, "en", "a", 0),
        (2, text + " again", "en", "a", 0),
        (3, "dolt nitwit", "en", "a", 0),
        (4, "write to m@x.org", None, None, None),
        (5, None, "en", "a", 0),
        (6, "", "en", "a", 0),
        (None, "no id", "en", "a", 0),
        (7, long_text, "en", "b", 0),
    ]
    docs = make_docs_df(spark, rows, ", lang STRING, source STRING, n_chars BIGINT")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_step(stage(spark, docs, str(labelled_corpus)), name)
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert ids_by_stage[:3] == [
        [0, 1, 1, 2, 4, 5, 6, 7],
        [0, 1, 4, 5, 7],
        [0, 1, 4, 5, 7],
    ]
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(labelled_corpus))
    upsampled = [(None, "no id"), (1, text), (4, "write to [EMAIL]"), (5, None)]
    assert to_multiset(decode_pieces(encoded, load_corpus_vocabulary())) == to_multiset(
        [*upsampled, *upsampled, (7, long_text)]
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, str(empty_corpus)).collect() == []
