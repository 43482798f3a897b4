import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from rowloom.llm.repeats import _iter_chunks, remove_repeats
from tests.llm.support import make_docs_df, random_words
from tests.support import to_multiset


def brute_force(rows, width):
    doc_tokens = [
        re.findall(r"([^ \t-\r]+)([ \t-\r]*)", text or "") for _, text in rows
    ]
    doc_words = [[word for word, _ in tokens] for tokens in doc_tokens]
    doc_ngrams = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, text), tokens, ngrams in zip(rows, doc_tokens, doc_ngrams):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        retained_text = "".join(
            "".join(token) for i, token in enumerate(tokens) if i not in removed
        )
        deduped_text = text and re.match(r"[ \t-\r]*", text)[0] + retained_text
        yield doc_id, deduped_text, len(tokens), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ]


@pytest.mark.parametrize("width, chunk_bytes", [(5, 2000), (1, 2**20)])
def test_remove_repeats_matches_brute_force(spark, rng, width, chunk_bytes):
    words = ["a", "A", "a\x00", "é", "a\u00a0b", "x" * 70 + "1", "x" * 70 + "2"]
    separators = [" ", "\n", "\t\x0b ", "\r\x0c"]
    rows = [
        (
            n,
            "".join(
                rng.choice(separators) + rng.choice(words)
                for _ in range(rng.randrange(40))
            ),
        )
        for n in range(150)
    ]
    duplicate_row = (200, "this row is in the table twice")
    rows += [
        duplicate_row,
        duplicate_row,
        (200, "its id has another text as well"),
        (201, None),
        (202, ""),
    ]
    rows += [
        (None, "one two three four five six"),
        (None, "zero one two three four five "),
    ]
    deduped_df = remove_repeats(make_docs_df(spark, rows), width, chunk_bytes)
    assert to_multiset(deduped_df) == to_multiset(brute_force(rows, width))


def test_removes_frequent_passage_including_at_end_of_long_text(spark, rng):
    passage = random_words(rng, 60)
    rows = [(n, " ".join([f"before{n}", *passage, f"after{n}"])) for n in range(3000)]
    rows += [
        (-1, " ".join(random_words(rng, 400_000) + passage[:35])),
        (-2, " ".join(passage[:34])),
    ]
    deduped_df = remove_repeats(make_docs_df(spark, rows), 35, 2**18)
    assert to_multiset(deduped_df.select("n_words", "removed")) == {
        (62, ((1, 61),)): 3000,
        (400_035, ((400_000, 400_035),)): 1,
        (34, ()): 1,
    }


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_chunks_are_independent_of_batch_size(batch_rows):
    texts = pa.table({"text": ["aa", "b", "cc", "d" * 9, "e", "ff", "gg", "h"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in _iter_chunks(texts.to_batches(batch_rows), 5)
    ]
    assert chunks == [["aa", "b", "cc"], ["d" * 9], ["e", "ff", "gg"], ["h"]]


def test_removes_repeated_text_of_exactly_window_width(spark):
    docs_df = make_docs_df(spark, enumerate(["a b c", "a b c", "a bc", "a bc"]))
    removed_counts_df = remove_repeats(docs_df, width=3).select("doc_id", "n_removed")
    assert dict(removed_counts_df.collect()) == {0: 3, 1: 3, 2: 0, 3: 0}
