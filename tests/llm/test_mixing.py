from collections import Counter, defaultdict

import pytest

from rowloom.llm.mixing import MixConfig, mix_documents, plan_mix, assign_cyclic_weights
from tests.llm.support import make_docs_df, random_words
from tests.support import to_multiset, get_final_plan, make_df


def test_source_targets_are_capped_redistributed_and_met(spark, rng):
    sizes = {"B": 1000, "a": 9000, "é": 3000, None: 7000}
    rows = [(-1, None, "a"), (-2, " \t\n", "a"), (None, "", None)]
    for source, remaining in sizes.items():
        while remaining:
            length = min(rng.randint(1, 40), remaining)
            rows.append((len(rows), "\x0b".join(random_words(rng, length)), source))
            remaining -= length
    docs = make_docs_df(spark, rows, ", source STRING")
    config = MixConfig(assign_cyclic_weights(docs, (3, 1, 2)), volume=1.5)
    plan = plan_mix(docs, config).collect()

    # Weights are 3, 1, 2 and 3. B and é hit the cap immediately, null after one redistribution.
    targets = {"B": 2000, "a": 8000, "é": 6000, None: 14000}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan} == sizes
    sampled_sizes = Counter()
    copies = defaultdict(set)
    for row in plan:
        sampled_sizes[row.source] += row.taken
        copies[row.source].add(row.copies)
    assert sampled_sizes == pytest.approx(targets, abs=20)
    assert copies == {"B": {2}, "a": {0, 1}, "é": {2}, None: {2}}
    assert len(plan) == len(rows)

    mixed = mix_documents(docs.repartition(3), config)
    assert mixed.columns == docs.columns
    copies_by_id = {row.doc_id: row.copies for row in plan}
    assert to_multiset(mixed) == to_multiset(
        row for row in docs.collect() for _ in range(copies_by_id[row.doc_id])
    )
    assert "Python" not in get_final_plan(mixed)


def test_takes_full_epochs_then_samples_remainder_by_quality(spark):
    qualities = [9.0, 1.0, None]
    rows = [(n, "one two", "web", qualities[n % 3]) for n in range(3000)]
    rows += [(-1, "long " * 300_000, "unweighted", 1.0)] * 2
    docs = make_docs_df(spark, rows, ", source STRING, merit DOUBLE")
    weights = make_df(
        spark, [("web", 1.0), ("absent", 5.0)], "source STRING, weight DOUBLE"
    )
    config = MixConfig(weights, volume=6600 / 606_000, quality="merit")
    plan = plan_mix(docs, config).collect()
    assert [(row.size, row.copies) for row in plan if row.doc_id < 0] == [
        (300_000, 0)
    ] * 2
    assert {row.copies for row in plan if row.doc_id >= 0} == {1, 2}
    upsampled = Counter(qualities[row.doc_id % 3] for row in plan if row.copies == 2)
    assert (
        upsampled.total() == 300
        and upsampled[None] == 0
        and 245 <= upsampled[9.0] <= 285
    )
