"""All names, addresses, numbers and credentials here are synthetic test data."""

import re
from hashlib import sha256

import numpy as np
import pytest

from rowloom.llm.label_model import fit_span_model
from rowloom.llm.pii import find_personal_data, fit_detector, mask_personal_data
from rowloom.llm.queries import personal_data_spans
from tests.llm.support import make_docs_df, read_table_rows, write_corpus
from tests.support import to_multiset


def is_card_number(digits):
    luhn_terms = [
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(digits[::-1])
    ]
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda card: is_card_number(re.sub("[^0-9]", "", card)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 9 <= sum(map(str.isdigit, phone)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_detector(make_docs_df(spark, []))


def test_rule_based_spans_match_reference_regexes(spark, rng, tmp_path, sample_corpus):
    fragments = [
        *"a_@.-+ (😀\n0",
        "b.c",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "007",
        "4111 1111",
        "11111111",
    ]
    fragments += ["4111111111111111", "+49 30 1234567", "10.0.0.1"]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [text for text, in read_table_rows(sample_corpus, "documents", "text")]
    write_corpus(tmp_path, documents=list(enumerate(texts)))
    rows = personal_data_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = []
        for pii_type, (pattern, is_valid) in FORMATS.items():
            matches = [
                m
                for m in re.finditer(pattern, texts[row.doc_id] or "")
                if is_valid(m[0])
            ]
            assert row[f"n_{pii_type}"] == len(matches), texts[row.doc_id]
            spans += [f"{pii_type}:{m.start()}:{m.end()}" for m in matches]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.startswith(",".join(spans))
        if row.doc_id > 1504:
            num_secrets = len(re.findall('token = "[0-9a-f]{40}"', texts[row.doc_id]))
            assert num_secrets <= row.spans.count("secret:")
            assert re.search("[0-9]", texts[row.doc_id]) or not row.spans


def test_masks_label_model_spans_and_preserves_other_content(spark, untrained):
    masked = {
        "\ufeff😀 Dear Maria Silva, m@x.org\ufeff": "\ufeff😀 Dear [NAME], [EMAIL]\ufeff",
        f'api_key = "{"0f" * 20}"': 'api_key = "[SECRET]"',
        "My SSN is 000-12-3456.": "My SSN is [NUMBER].",
        "Who lives at 12 Invented Street now?": "Who lives at [ADDRESS] now?",
        "Call +1 (555) 555-0100 or 10.0.0.1@x.org": "Call [PHONE] or [EMAIL]",
    }
    clean = [None, "", f"commit {'0f' * 20}", "General Public License", "on 2024-01-02"]
    rows = [(None, text) for text in (*masked, *clean, *masked)]
    docs = make_docs_df(spark, rows)
    result = mask_personal_data(docs, untrained)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(
        (n, masked.get(t, t), *rest) for n, t, *rest in docs.collect()
    )


def test_handles_long_character_runs_and_many_spans(spark, untrained):
    runs = [
        "a" * 10**6,
        "7" * 10**6,
        "7 " * 300_000,
        "0" * 10**5 + ".0.0.999",
        "+1" + "(" * 10**6,
    ]
    rows = [(0, f"{run} ; a@b.c") for run in runs]
    rows += [(1, "a@b" + ".c" * 200_000), (2, "é a@b.c " * 20_000)]
    docs = make_docs_df(spark, rows).repartition(4)
    detected = find_personal_data(docs, untrained)
    assert to_multiset(detected.selectExpr("doc_id", "size(spans)")) == {
        (0, 1): 5,
        (1, 1): 1,
        (2, 20_000): 1,
    }
    masked = mask_personal_data(docs.filter("doc_id = 2"), untrained)
    assert masked.first().text == "é [EMAIL] " * 20_000


def test_label_model_recovers_signal_rates_without_labels():
    rng = np.random.default_rng(5)
    rates = np.array(
        [(0.02, 0.9), (0.1, 0.7), (0.5, 0.5), (0.05, 0.6), (0.4, 0.02), (0.1, 0.9)]
    )
    labels = rng.random(100_000) < 0.2
    signals = rng.random((100_000, 6)) < rates[:, labels.astype(int)].T
    patterns, counts = np.unique(signals, axis=0, return_counts=True)
    model = fit_span_model(patterns, counts, np.array([False] * 4 + [True]))
    assert model.rates == pytest.approx(rates[:5], abs=0.02)
    assert model.personal_share == pytest.approx(0.2, abs=0.01)
    predictions = model.weights[0] + signals @ model.weights[1:] > 0
    majority_vote = signals[:, :4].sum(axis=1) - signals[:, 4] >= 2
    assert (predictions == labels).mean() > max((majority_vote == labels).mean(), 0.96)
