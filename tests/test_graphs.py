import random
from collections import defaultdict
from itertools import combinations

from rowloom.operators.graphs import find_chain_roots, get_component_members
from rowloom.operators.matching import group_by_document, find_duplicate_groups
from rowloom.plans.identities import match_duplicate_persons
from rowloom.sql_checks import with_views
from tests.support import to_multiset, make_df, run_sql


def expected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return to_multiset(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_connected_components_match_reference(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000, 1300), 300)
    edges = [*zip(path, path[1:]), *((2000, n) for n in range(1800, 1900))]
    edges += [rng.sample(range(-200, 200), 2) for _ in range(170)]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high BIGINT, low BIGINT"
    )
    assert to_multiset(get_component_members(edges_df)) == expected_components(edges)


def test_chain_roots_match_iterative_traversal(spark):
    rng = random.Random(6)
    previous = {n: n - 1 for n in range(1, 258)} | {0: None}
    previous |= {n: 300 + (n + 1) % 70 for n in range(300, 400)} | {400: 400, 401: -9}
    previous |= {n: rng.choice([None, -5, *range(250, 700)]) for n in range(500, 700)}

    def traverse(node):
        current, depth = node, 0
        while previous[current] in previous and depth <= len(previous):
            current, depth = previous[current], depth + 1
        if depth > len(previous):
            return node, None, None, "loop"
        return (
            node,
            (current,),
            depth,
            "origin" if previous[current] is None else "dangling",
        )

    df = make_df(spark, previous.items(), "id BIGINT, before BIGINT")
    assert to_multiset(find_chain_roots(df, "id", "before")) == to_multiset(
        map(traverse, previous)
    )


def test_blank_and_zero_documents_are_not_grouped(spark):
    records = [(1, "0.12"), (2, "12 "), (2, "5"), (3, "05")]
    records += [(4, "000"), (5, "0"), (6, ""), (7, None)]
    groups = group_by_document(make_df(spark, records, "id BIGINT, doc STRING"))
    assert to_multiset(groups) == to_multiset(
        [(n, 1, 3) for n in (1, 2, 3)] + [(n, n, 1) for n in (4, 5, 6, 7)]
    )


def _deletion_variants(sequence):
    return {sequence[:i] + sequence[i + 1 :] for i in range(len(sequence) + 1)}


def _is_same_person(a, b):
    (name_a, doc_a), (name_b, doc_b) = a, b
    words = [tuple(sorted(name.split())) for name in (name_a, name_b)]
    word_variants = [
        _deletion_variants(name) if len(name) > 2 else {name} for name in words
    ]
    if doc_a == doc_b:
        return bool(
            _deletion_variants(name_a) & _deletion_variants(name_b)
            or word_variants[0] & word_variants[1]
        )
    return name_a == name_b and bool(
        _deletion_variants(doc_a) & _deletion_variants(doc_b)
    )


def test_signature_matching_equals_pairwise_comparison(spark):
    rng = random.Random(8)
    words = ["ana", "ane", "rui", "lobo", "lobos"]
    names = [" ".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(300)]
    people = [(name, "1234" + "".join(rng.choices("567", k=4))) for name in names]
    pairs = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if _is_same_person(people[i], people[j])
    ]
    rows = [(n, *person) for n, person in enumerate(people)]
    records = make_df(spark, rows, "id BIGINT, name STRING, doc STRING")
    assert pairs and to_multiset(find_duplicate_groups(records)) == expected_components(
        pairs
    )


def test_matches_spelling_variants_but_not_records_sharing_only_one_field(spark):
    # Synthetic names and document numbers.
    duplicates = [
        ("João d'Ávila Lobo", "012.345.678-90"),
        (" JOAO  DAVILA LOBO 🌱", "1234567890"),
        ("João Davila Lboo", "1234567890"),
        ("Lobo, João", "1234567890"),
        ("João Davila Lobo", "1234567809"),
    ]
    non_duplicates = [
        ("João Davila Lobo", "5555555555"),
        ("Eva Reis", "1234567890"),
        (None, "1234567890"),
    ]
    non_duplicates += [
        ("João Davila Lobo", "000"),
        ("João Davila Lobo", "0"),
        ("", "77"),
        (" ", "77"),
    ]
    rows = [(n, *person) for n, person in enumerate(duplicates + non_duplicates)]
    groups = find_duplicate_groups(
        make_df(spark, rows, "id BIGINT, name STRING, doc STRING")
    )
    assert to_multiset(groups) == to_multiset(
        (n, 0, len(duplicates)) for n in range(len(duplicates))
    )


def test_record_missing_name_or_document_matches_only_if_unambiguous(spark):
    # Synthetic names and document numbers.
    rows = [
        (1, "Ana Reis Lobo", "11223344"),
        (2, "Ana Reis Lobo", None),
        (3, None, "11223344"),
    ]
    rows += [(4, "Rui da Silva", "55667788"), (5, "Rui da Silva", "90909090")]
    rows += [
        (6, "Rui da Silva", None),
        (7, "Eva Reis", "12"),
        (8, "Eva Reis", ""),
        (9, "", "12"),
    ]
    groups = find_duplicate_groups(
        make_df(spark, rows, "id BIGINT, name STRING, doc STRING")
    )
    assert to_multiset(groups) == to_multiset([(1, 1, 3), (2, 1, 3), (3, 1, 3)])


def test_typo_or_missing_word_matches_at_any_length(spark):
    # Synthetic names and document numbers.
    name, doc = "ana reis " * 5000, "12345" * 100
    rows = [
        (1, name + "lobo", "12"),
        (2, name + "lobo", "12"),
        (3, "e" + name[1:] + "lobo", "12"),
    ]
    rows += [(4, name[4:] + "lobo", "12"), (5, name + "melo cruz", "12")]
    rows += [(6, "Rui Melo", doc + "7"), (7, "Rui Melo", doc + "8")]
    groups = find_duplicate_groups(
        make_df(spark, rows, "id BIGINT, name STRING, doc STRING")
    )
    assert to_multiset(groups) == to_multiset(
        [*((n, 1, 4) for n in (1, 2, 3, 4)), (6, 6, 2), (7, 6, 2)]
    )


def test_minimum_length_thresholds_can_be_disabled(spark):
    # Synthetic names and document numbers.
    rows = [
        (1, "Eva Reis", "12"),
        (2, "Eva Reis", "13"),
        (3, "Rui", "77"),
        (4, "Rui", None),
    ]
    records = make_df(spark, rows, "id BIGINT, name STRING, doc STRING")
    groups = find_duplicate_groups(records, min_digits=0, min_words=0)
    assert to_multiset(groups) == to_multiset(
        [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)]
    )


def test_persons_with_identical_name_and_document_are_matched(spark, sample_register):
    rows = match_duplicate_persons(spark, str(sample_register)).collect()
    canonical_ids = {row.pessoa_id: row.canonical_id for row in rows}
    exact_duplicates_sql = with_views("""
        SELECT list(DISTINCT id) AS ids FROM pessoa_records
        WHERE id IS NOT NULL AND regexp_matches(nome, '[a-z]') AND regexp_matches(doc, '[1-9]')
        GROUP BY nome, doc HAVING len(ids) > 1""")
    groups = run_sql(sample_register, exact_duplicates_sql)["ids"].to_pylist()
    assert groups and len(canonical_ids) == len(rows)
    assert all(
        len({canonical_ids[person_id] for person_id in ids}) == 1 for ids in groups
    )


def test_matching_precision_and_recall_against_held_out_score_documents(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    most_common_doc_sql = with_views("""
        SELECT id, mode(core) AS core
        FROM (SELECT id, nullif(ltrim(regexp_replace(doc, '[^0-9]', '', 'g'), '0'), '') AS core
              FROM score1_records SEMI JOIN pessoa_records USING (id))
        GROUP BY id HAVING count(core) >= 3""")
    ground_truth = {
        row["id"]: row["core"]
        for row in run_sql(data_dir, most_common_doc_sql).to_pylist()
    }

    def get_duplicate_pairs(group_by_id):
        groups = defaultdict(list)
        for person_id in sorted(group_by_id.keys() & ground_truth.keys()):
            groups[group_by_id[person_id]].append(person_id)
        return {pair for group in groups.values() for pair in combinations(group, 2)}

    matches = match_duplicate_persons(spark, str(data_dir)).select(
        "pessoa_id", "canonical_id"
    )
    predicted_pairs = get_duplicate_pairs(dict(matches.collect()))
    true_pairs = get_duplicate_pairs(ground_truth)
    assert (
        len(predicted_pairs & true_pairs)
        >= max(0.99 * len(predicted_pairs), 0.95 * len(true_pairs))
        > 0
    )
