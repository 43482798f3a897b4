"""Allow or block URLs using any number of rules, without testing every rule against every URL.

A *token* is a run of letters and digits. Each rule is indexed by one token that every matching URL
must contain, choosing the rarest among the corpus URLs. Joining on a URL's tokens yields its
candidate rules, and only their regexes are evaluated. A rule without a complete token is a
candidate for every URL. Rules are stored in a table, which Spark broadcasts only if it is small.

Edge cases: a URL that is null or has no ``://`` has an empty host and path. Every row is
classified, even if its id is null or duplicated. Rules with a null or empty host or pattern, or a
verdict other than ``allow`` or ``block``, are ignored.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from rowloom.functions.sql import literal
from rowloom.llm.steps import checkpoint_step
from rowloom.operators.aggregates import aggregate
from rowloom.operators.joins import join_aggregates

_HOST_AND_PATH = "'://([^/?#]*+)([^?#]*+)'"


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _escape_regex(text: str) -> str:
    return rf"regexp_replace({text}, r'\p{{Punct}}', r'\\$0')"


def _extract_complete_tokens(pattern: str) -> str:
    """Extract the tokens that must match in full: those not next to a wildcard or unanchored end."""
    return f"regexp_extract_all({_ascii_lower(pattern)}, '(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])', 0)"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``host``, ``path`` and ``verdict``.

    A site rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    Hosts are ASCII case-insensitive and paths are case-sensitive. A null path is treated as empty.
    """
    host_regex = _escape_regex("host")
    path_regex = _escape_regex("path")
    return (
        rules.selectExpr(
            f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
        )
        .filter("host != ''")
        .selectExpr(
            "true AS is_site",
            "host || path AS rule",
            "verdict",
            rf"concat(r'^(?:[^/]*\.)?', {host_regex}, '(?![^/])', {path_regex}) AS regex",
            _extract_complete_tokens("concat('/', host, '/', path)") + " AS tokens",
        )
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from rows of ``pattern`` and ``verdict``.

    A pattern matches anywhere in a URL and is ASCII case-insensitive. ``*`` matches any text, and
    ``^`` matches the start or end of the URL or one non-alphanumeric character.
    """
    part_regex = rf"replace({_escape_regex('part')}, r'\^', r'(?:^|[^a-z0-9]|\z)')"
    # Atomic groups commit to the first match of each part, preventing catastrophic backtracking.
    groups = f"transform(split({_ascii_lower('pattern')}, '[*]'), part -> concat('(?>.*?', {part_regex}, ')'))"
    return rules.filter("pattern != ''").selectExpr(
        "false AS is_site",
        "pattern AS rule",
        "verdict",
        f"'(?s)^' || array_join({groups}, '') AS regex",
        f"{_extract_complete_tokens('pattern')} AS tokens",
    )


def _tokens(pages: DataFrame) -> DataFrame:
    """Explode each URL into one row per distinct token, plus one for the empty token."""
    tokens = "array_union(regexp_extract_all(folded, '[a-z0-9]+', 0), array(''))"
    lowercased = pages.selectExpr("*", _ascii_lower("coalesce(url, '')") + " AS folded")
    return lowercased.selectExpr("*", f"explode({tokens}) AS token")


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent ``token`` among the URLs in ``pages``."""
    rule_tokens = rules.filter("verdict IN ('allow', 'block')").selectExpr(
        "* EXCEPT (tokens)", "explode(if(size(tokens) = 0, array(''), tokens)) AS token"
    )
    distinct_tokens = checkpoint_step(
        rule_tokens.select("token").distinct(), "rule-tokens"
    )
    url_tokens = _tokens(pages.select("url")).join(
        distinct_tokens, "token", "left_semi"
    )
    with_counts = join_aggregates(
        rule_tokens,
        "token",
        aggregate(url_tokens, ["token"], "count(*) AS urls"),
        "left",
    )
    rarest_token = (
        "min(struct(coalesce(urls, 0), -length(token), token)).token AS token"
    )
    return checkpoint_step(
        aggregate(with_counts, ["is_site", "rule", "verdict", "regex"], rarest_token),
        "rule-index",
    )


def classify_urls(
    pages: DataFrame, rule_index: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and ``verdict`` for each ``(page_id, url)`` row.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and the path from there
    to ``?``, ``#`` or the end. Site rules take precedence over pattern rules, then longer rules
    over shorter ones, then ``block`` over ``allow``. The applied rule is reported in ``site_rule``
    or ``pattern_rule``. If no rule matches, the verdict is ``default``.
    """
    urls = pages.selectExpr(
        "struct(page_id, url) AS page",
        "url",
        _ascii_lower(f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, 1), '')")
        + " AS host",
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, 2), '') AS path",
    )
    candidates = _tokens(urls).join(rule_index, "token")
    matches = candidates.filter("regexp_like(if(is_site, host || path, folded), regex)")
    best_matches = aggregate(
        matches, ["page"], "max(struct(is_site, length(rule), verdict, rule)) AS won"
    )
    return join_aggregates(urls, "page", best_matches, "left").selectExpr(
        "page.page_id",
        "host",
        "path",
        f"coalesce(won.verdict, {literal(default)}) AS verdict",
        "if(won.is_site, won.rule, NULL) AS site_rule",
        "if(won.is_site, NULL, won.rule) AS pattern_rule",
    )
