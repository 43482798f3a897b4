"""Brute-force DuckDB reference queries for validating the exact corpus queries."""

HIGHEST_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5
"""

WORDS_OUTSIDE_REPEATS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
    ), windows AS (
        SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
    ), counted AS (
        SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
    ), marked AS (
        SELECT *,
            bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS cut
        FROM counted
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

SITE_RULE_VERDICTS_SQL = """
    WITH urls AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules(site, start, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
               ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    )
    SELECT page_id, host, path,
        arg_max(site || start, length(site || start)) AS rule,
        arg_max(verdict, length(site || start)) AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    GROUP BY page_id, host, path
"""
