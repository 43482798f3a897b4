"""Entity resolution: find ids that belong to the same person without pairwise comparison."""

from pyspark.sql import DataFrame

from rowloom.functions.text import normalize_document_number, normalize_name
from rowloom.operators.aggregates import aggregate
from rowloom.operators.graphs import (
    get_component_members,
    build_edges_by_value,
    filter_shared_values,
)
from rowloom.operators.joins import join_aggregates
from rowloom.sources.scratch import materialize


def group_by_document(records: DataFrame) -> DataFrame:
    """Return ``id``, ``group_id`` and ``group_size`` for every id in ``(id, doc)`` records.

    Ids are grouped if they share a document number, directly or transitively.
    """
    normalized = records.selectExpr(
        "id AS node", f"{normalize_document_number('doc')} AS value"
    )
    documents = materialize(normalized.distinct(), "documents")
    groups = get_component_members(build_edges_by_value(documents))
    return (
        documents.select("node")
        .distinct()
        .join(groups, "node", "left")
        .selectExpr(
            "node AS id",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _impute_missing(people: DataFrame, key: str, target: str) -> DataFrame:
    """Impute null ``target`` values from records with the same ``key``, if those all agree.

    Only the imputed records are returned.
    """
    unique_value = f"if(min({target}) = max({target}), min({target}), NULL) AS {target}"
    fill_values = aggregate(people.dropna(), [key], unique_value).dropna()
    return join_aggregates(
        people.filter(f"{target} IS NULL").drop(target), key, fill_values
    )


def _deletion_signatures(
    people: DataFrame, blocking_key: str, tokens: str, fewest: int = 0
) -> DataFrame:
    """Hash a token array and each single-token deletion that leaves at least ``fewest`` tokens.

    A signature is the XOR of the hashes of all (position, token) pairs. A deletion shifts later
    tokens left by one, so a running XOR yields all signatures in time linear in the array length.
    """
    records = people.selectExpr(
        "node", f"unhex(md5({blocking_key})) AS scope", f"{tokens} AS symbols"
    ).selectExpr("*", "xxhash64(node, scope, symbols) AS record")
    hashed = (
        records.repartition("record")
        .distinct()
        .selectExpr("*", f"size(symbols) > {fewest} AS can_spare")
        .selectExpr(
            "* EXCEPT (symbols)", "posexplode(array_append(symbols, string(NULL)))"
        )
        .selectExpr(
            "*",
            "nvl2(col, xxhash64(pos, col), 0L) AS unmoved",
            "nvl2(col, xxhash64(pos - 1, col), 0L) AS moved",
        )
    )
    window = "PARTITION BY record, node, scope ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND"
    signature_expr = f"""(bit_xor(unmoved ^ moved) OVER ({window} CURRENT ROW)) ^ unmoved
        ^ (bit_xor(moved) OVER ({window} UNBOUNDED FOLLOWING)) AS rest"""
    signatures = hashed.selectExpr("*", signature_expr).filter(
        "can_spare OR col IS NULL"
    )
    return signatures.selectExpr(
        "node", "unhex(md5(concat(hex(scope), rest))) AS value"
    )


def _typo_signatures(people: DataFrame, exact_col: str, fuzzy_col: str) -> DataFrame:
    """Build single-character deletion signatures, so that strings one typo apart share one."""
    return _deletion_signatures(
        people, f"concat('{exact_col}|', {exact_col})", f"split({fuzzy_col}, '')"
    )


def _word_signatures(people: DataFrame) -> DataFrame:
    """Build name signatures that ignore word order and allow one missing word if two remain."""
    return _deletion_signatures(
        people, "concat('words|', core)", "sort_array(split(name, ' '))", fewest=2
    )


def find_duplicate_groups(
    records: DataFrame, *, min_digits: int = 8, min_words: int = 3
) -> DataFrame:
    """Return ``id``, ``group_id`` and ``group_size`` for duplicate registrations of a person.

    Records of ``id``, ``name`` and ``doc`` match if they have the same document number and names
    that differ by one typo or word, or the same name and numbers that differ by one typo. A record
    with only a long name or only a long number matches if that value is unambiguous. Matching
    records share a signature, so grouping by signature finds every match in time linear in the
    input, however common or long a name or number is.

    Short numbers and names often match, exactly or within a typo, by chance. A number therefore
    needs ``min_digits`` to be fuzzy matched or used as the sole identifier, and a name needs
    ``min_words`` to be the sole identifier. Set either threshold to zero to disable it.
    """
    is_long_number = f"length(core) >= {min_digits}"
    is_long_name = f"size(split(name, ' ')) >= {min_words}"
    normalized = records.selectExpr(
        "id AS node",
        f"{normalize_name('name')} AS name",
        f"{normalize_document_number('doc')} AS core",
    )
    deduped = materialize(normalized.distinct(), "people")
    by_name = _impute_missing(deduped.filter(is_long_name), "name", "core")
    by_number = _impute_missing(deduped.filter(is_long_number), "core", "name")
    people = deduped.dropna().unionByName(
        materialize(by_name.unionByName(by_number), "completed")
    )
    same_document = filter_shared_values(people, "core")
    same_name = filter_shared_values(people.filter(is_long_number), "name")
    signatures = (
        _typo_signatures(same_document, "core", "name")
        .union(_word_signatures(same_document))
        .union(_typo_signatures(same_name, "name", "core"))
    )
    edges = build_edges_by_value(materialize(signatures, "signatures"))
    return get_component_members(edges).withColumnRenamed("node", "id")
