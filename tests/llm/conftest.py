import random

import pytest

from tests.llm.support import random_words, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def labelled_corpus(spark, tmp_path_factory):
    """Write a synthetic corpus where every fifth text is toxic and every seventh is low quality."""
    rng, documents, labels = random.Random(3), [], []
    for doc_id in range(400):
        words = random_words(rng, 60)
        is_toxic = doc_id % 5 == 0
        is_low_quality = doc_id % 7 == 0
        words += rng.sample(["dolt", "nitwit", "Oaf!", "«lout»"], 2 * is_toxic)
        documents.append(
            (doc_id, ("!! " if is_low_quality else " ").join(words), "en", "web", 0)
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    documents += [
        (400, None, None, None, None),
        (401, "", "en", "web", 0),
        documents[1],
    ]
    labels += [(400, None, 0), (401, 1, None), (None, 1, 1), (999, 0, 1), labels[0]]
    return write_corpus(
        tmp_path_factory.mktemp("labelled"), documents=documents, labels=labels
    )
