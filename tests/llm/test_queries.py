import pytest

from rowloom.llm import queries, sql_checks
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_table, get_final_plan

QUERIES = [
    queries.source_mix,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.sampled_pieces,
    queries.best_matching_embeddings,
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.near_duplicate_documents,
    queries.url_verdicts,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, str(empty_corpus)).collect() == []


def test_best_matching_embeddings_match_reference_sql(spark, sample_corpus):
    expected = run_corpus_sql(sample_corpus, sql_checks.HIGHEST_INNER_PRODUCTS_SQL)
    assert_same_table(
        queries.best_matching_embeddings(spark, str(sample_corpus)), expected
    )


def test_repeated_passages_match_reference_sql(spark, sample_corpus):
    expected = run_corpus_sql(sample_corpus, sql_checks.WORDS_OUTSIDE_REPEATS_SQL)
    assert_same_table(queries.repeated_passages(spark, str(sample_corpus)), expected)


def test_site_rule_verdicts_match_reference_sql(spark, sample_corpus):
    verdicts_df = queries.url_verdicts(spark, str(sample_corpus)).selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_table(
        verdicts_df, run_corpus_sql(sample_corpus, sql_checks.SITE_RULE_VERDICTS_SQL)
    )


def test_pii_detection_uses_no_python_udf_or_shuffle(spark, sample_corpus):
    plan = get_final_plan(queries.personal_data_spans(spark, str(sample_corpus)))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
