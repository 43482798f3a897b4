"""Detect and mask PII with weak supervision, using only SQL functions.

Well-formed email addresses, IP addresses, card numbers and phone numbers are always treated as PII.
Secrets, other numbers, street addresses and names are candidates that regex, gazetteer and context
labelers vote on. The first pass counts vote patterns across all documents, which ``label_model``
uses to fit a classifier per kind. The second pass applies it to each full text without a shuffle.

Edge cases: null and empty texts have no spans and are unchanged. Rows are processed independently,
so null and duplicate ids are preserved. A corpus with no candidates yields the prior model.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.sql import literal
from rowloom.llm.label_model import SpanModel, fit_span_model
from rowloom.llm.pii_labelers import PII_KINDS, SPAN_FEATURES, PiiKind
from rowloom.llm.spans import let, prefix_scan, extract_span_texts

_CONTEXT_CHARS = 40


class PiiDetector(NamedTuple):
    """The PII kinds to detect, and a model for each kind that has labelers, keyed by kind name."""

    kinds: Sequence[PiiKind]
    models: Mapping[str, SpanModel]


def _find_matches(kind: PiiKind) -> str:
    """Build SQL for the valid matches in ``text``, with offsets from cumulative match and gap lengths."""
    pattern = literal(kind.pattern)
    offset_deltas = "transform(found, (hit, i) -> length(gaps[i]) + length(hit))"
    match_struct = f"""struct(hit AS value, ends[i + 1] - length(hit) AS start, ends[i + 1] AS end,
        substring(gaps[i], -{_CONTEXT_CHARS}) AS before,
        substring(gaps[i + 1], 1, {_CONTEXT_CHARS}) AS after)"""
    end_offsets = let("steps", offset_deltas, prefix_scan("steps"))
    match_structs = let(
        "ends", end_offsets, f"transform(found, (hit, i) -> {match_struct})"
    )
    match_values = f"regexp_extract_all(text, {pattern}, 0)"
    matches = let(
        "found", match_values, let("gaps", f"split(text, {pattern})", match_structs)
    )
    return f"filter({matches}, m -> {kind.valid})"


def _with_matches(df: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Add a ``matches<i>`` column for each kind. Each distinct hint is evaluated only once."""
    hints = list(dict.fromkeys(kind.hint for kind in kinds))
    hint_exprs = (
        f"text RLIKE {literal(hint)} AS hint{i}" for i, hint in enumerate(hints)
    )
    match_exprs = (
        f"if(hint{hints.index(kind.hint)}, {_find_matches(kind)}, array()) AS matches{i}"
        for i, kind in enumerate(kinds)
    )
    return df.selectExpr("*", *hint_exprs).selectExpr("*", *match_exprs)


def _feature_exprs(kind: PiiKind) -> list[str]:
    return [*(labeler.condition for labeler in kind.labelers), *SPAN_FEATURES]


def fit_detector(docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS) -> PiiDetector:
    """Fit a detector, estimating each labeler's reliability from its votes on all candidates in ``docs``."""
    model_based_kinds = [kind for kind in kinds if kind.labelers]
    if not model_based_kinds:
        return PiiDetector(kinds, {})
    vote_exprs = (
        f"""transform(matches{i},
            m -> struct({i} AS kind, array({", ".join(_feature_exprs(kind))}) AS signals))"""
        for i, kind in enumerate(model_based_kinds)
    )
    candidates = _with_matches(
        docs.selectExpr("make_valid_utf8(text) AS text"), model_based_kinds
    )
    votes = candidates.selectExpr(f"inline(concat({', '.join(vote_exprs)}))")
    # Safe to collect: at most one row per kind and feature combination.
    vote_counts = votes.groupBy("kind", "signals").count().collect()
    models = {}
    for i, kind in enumerate(model_based_kinds):
        kind_rows = sorted(
            [*row.signals, row["count"]] for row in vote_counts if row.kind == i
        )
        matrix = np.array(kind_rows, float).reshape(
            len(kind_rows), len(_feature_exprs(kind)) + 1
        )
        is_negative = np.array([labeler.against for labeler in kind.labelers])
        models[kind.name] = fit_span_model(matrix[:, :-1], matrix[:, -1], is_negative)
    return PiiDetector(kinds, models)


def _probability_expr(kind: PiiKind, detector: PiiDetector) -> str:
    if not kind.labelers:
        return "1D"
    bias, *weights = detector.models[kind.name].weights
    terms = (
        f"if({feature}, {weight}D, 0D)"
        for feature, weight in zip(_feature_exprs(kind), weights)
    )
    return f"1 / (1 + exp(-({bias}D + {' + '.join(terms)})))"


def _with_accepted_spans(
    df: DataFrame, detector: PiiDetector, threshold: float
) -> DataFrame:
    """Add the accepted spans as ``hits``, sorted by start offset and then by descending length.

    ``reach[i]`` is the maximum end offset of the hits before hit ``i``.
    """
    scored_spans = ", ".join(
        f"""transform(matches{i}, m -> struct(
            m.start, -m.end AS longest_first, {i} AS rank, m.end, {literal(kind.name)} AS kind,
            {not kind.labelers} AS certain, {_probability_expr(kind, detector)} AS probability))"""
        for i, kind in enumerate(detector.kinds)
    )
    accepted_spans = f"filter(concat({scored_spans}), s -> s.certain OR s.probability >= {threshold})"
    running_max_end = let("ends", "hits.end", prefix_scan("ends", "greatest({}, {})"))
    return (
        _with_matches(df, detector.kinds)
        .selectExpr(*df.columns, f"sort_array({accepted_spans}) AS hits")
        .selectExpr("*", f"{running_max_end} AS reach")
    )


def find_personal_data(
    docs: DataFrame, detector: PiiDetector, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``probability``) per document.

    Offsets are zero-based code points with exclusive ends. Spans are sorted by kind, then by start.
    Rule-based spans are always included. Model-based spans contained in another span are omitted.
    """
    df = docs.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    span_struct = "struct(hit.rank, struct(hit.kind, hit.start, hit.end, hit.probability) AS span)"
    included_spans = f"zip_with(hits, reach, (hit, far) -> if(hit.certain OR hit.end > far, {span_struct}, NULL))"
    spans_expr = f"sort_array(array_compact({included_spans})).span AS spans"
    return _with_accepted_spans(df, detector, threshold).selectExpr(
        "doc_id", spans_expr
    )


def mask_personal_data(
    docs: DataFrame, detector: PiiDetector, threshold: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    A span contained in another span does not get its own placeholder.
    """
    df = docs.selectExpr("struct(*) AS document", "make_valid_utf8(text) AS text")
    gap_struct = (
        "struct(far AS start, greatest(coalesce(hit.start, length(text)), far) AS end)"
    )
    gap_texts = extract_span_texts(
        "text", f"zip_with(hits, reach, (hit, far) -> {gap_struct})"
    )
    placeholder = "if(hit.end > far, concat('[', upper(hit.kind), ']'), '')"
    placeholders = f"zip_with(hits, reach, (hit, far) -> {placeholder})"
    masked_text = f"array_join(zip_with({gap_texts}, {placeholders}, (piece, mark) -> piece || mark), '')"
    text = F.expr(f"if(size(hits) = 0, document.text, {masked_text})")
    document = F.col("document").withField("text", text).alias("document")
    return (
        _with_accepted_spans(df, detector, threshold)
        .select(document)
        .select("document.*")
    )
