"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only SQL functions.

Each source gets a token budget, which is filled with complete epochs first. For the remainder, each
document gets an exponentially distributed sampling key divided by its quality, and documents are
selected in key order until their cumulative size is closest to the budget. Document text is never
shuffled, and no task sorts an entire source.

Edge cases: null or empty text has size 0, and a null source is treated like any other. Sources
without a positive weight are excluded. Documents without a positive quality are sampled last. Rows
with the same ID and text, including nulls, get the same key and are selected or dropped together.
Empty input gives empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.llm.steps import checkpoint_step
from rowloom.operators.aggregates import aggregate
from rowloom.operators.skew import add_position_by_range
from rowloom.session import get_shuffle_partitions

WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"
# Close to 1 for ordinary prose, and close to 0 for uppercase letters, digits and symbols.
PROSE_QUALITY = r"""pow(1 - try_divide(
    length(regexp_replace(text, r'[a-z\s\p{Ll}\p{Lo}\p{M}]+', '')), length(text)), 4)"""

_MIN_QUALITY = 1e-30
# Progressively finer sampling key buckets. For any quality distribution, a bucket is expected to
# hold at most 1/43 of its source at the first level and 1/40,000 at the second.
_KEY_BUCKET_EXPRS = ("floor(ln(key) * 16)", "floor(ln(key) * 16384)", "key")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a training data mix.

    The sources in ``weights`` (``source``, ``weight``) share a budget of ``volume`` times the
    corpus size. Each source is capped at ``max_epochs``, and any shortfall is redistributed to the
    others by weight. ``size`` and ``quality`` are SQL expressions over a document's columns.
    """

    weights: DataFrame
    volume: float = 1.0
    max_epochs: float = 2.0
    size: str = WORD_COUNT
    quality: str = PROSE_QUALITY
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs < 0:
            raise ValueError("volume and max_epochs must not be negative")


def assign_cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = (
        docs_df.select("source").distinct().selectExpr("source", "true AS together")
    )
    num_partitions = get_shuffle_partitions(docs_df.sparkSession)
    ranked_df = add_position_by_range(
        sources_df, ["together"], ["source IS NULL", "source"], num_partitions
    )
    weight = F.lit([float(w) for w in weights])[
        (F.col("_position") % len(weights)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def _sampling_key(config: MixConfig) -> str:
    hash_bits = f"shiftrightunsigned(xxhash64({int(config.seed)}L, doc_id, text), 12)"
    quality = f"greatest(nanvl(double({config.quality}), 0D), {_MIN_QUALITY}D)"
    return f"-ln(({hash_bits} + 0.5D) / {2**52}D) / least({quality}, {1 / _MIN_QUALITY}D) AS key"


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    lookup_df = lookup_df.withColumnRenamed("source", "fact_source")
    return df.join(lookup_df, F.expr("source <=> fact_source"), how).drop("fact_source")


def _solve_tokens_per_weight(sources_df: DataFrame, config: MixConfig) -> float:
    """Increase the tokens per unit of weight until no additional source hits ``max_epochs``."""
    tokens_per_weight, num_exhausted = 0.0, -1
    while True:
        is_exhausted = (
            f"{config.max_epochs}D * source_size <= {tokens_per_weight}D * weight"
        )
        totals = sources_df.selectExpr(
            "sum(source_size) AS size",
            f"count_if({is_exhausted}) AS exhausted",
            f"sum(if({is_exhausted}, source_size, 0)) AS exhausted_size",
            f"sum(if({is_exhausted}, 0, weight)) AS open_weight",
        ).first()
        if totals.exhausted <= num_exhausted or not totals.open_weight:
            return tokens_per_weight
        remaining_budget = (
            config.volume * totals.size - config.max_epochs * totals.exhausted_size
        )
        tokens_per_weight = remaining_budget / totals.open_weight
        num_exhausted = totals.exhausted


def _compute_source_budgets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a ``remainder``."""
    valid_weights_df = config.weights.filter("weight > 0 AND NOT isnan(weight)")
    weights_df = aggregate(
        valid_weights_df, ["source"], "double(sum(weight)) AS weight"
    )
    sizes_df = aggregate(keyed_df, ["source"], "sum(size) AS source_size")
    sources_df = checkpoint_step(
        _join_on_source(sizes_df, weights_df, "left").fillna({"weight": 0}), "sources"
    )
    tokens_per_weight = _solve_tokens_per_weight(sources_df, config)
    return sources_df.selectExpr(
        "source",
        "source_size",
        f"least({tokens_per_weight}D * weight, {config.max_epochs}D * source_size) AS target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        "target - epochs * source_size AS remainder",
    )


def _find_cutoff_bucket(keyed_df: DataFrame, bucket_expr: str) -> DataFrame:
    """Find the bucket where each source's cumulative size reaches its remainder.

    The returned ``remainder`` is the budget left at the start of that bucket.
    """
    buckets_df = aggregate(
        keyed_df, ["source", "remainder", f"{bucket_expr} AS band"], "sum(size) AS size"
    )
    preceding_size = "sum(size) OVER (PARTITION BY source ORDER BY band) - size"
    remainders_df = buckets_df.selectExpr(
        "source", "band", "size", f"remainder - ({preceding_size}) AS remainder"
    )
    return remainders_df.filter("remainder > 0 AND remainder <= size")


def _compute_quotas(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's budget with ``last_key``, the sampling key cutoff for its remainder.

    The prefix sum runs over coarse key buckets first and is then refined within the cutoff bucket.
    """
    budgets_df = _compute_source_budgets(keyed_df, config)
    candidates_df = _join_on_source(keyed_df, budgets_df)
    for bucket_expr in _KEY_BUCKET_EXPRS[:-1]:
        cutoff_df = checkpoint_step(
            _find_cutoff_bucket(candidates_df, bucket_expr).drop("size"), "bands"
        )
        candidates_df = (
            _join_on_source(keyed_df, cutoff_df)
            .filter(f"{bucket_expr} = band")
            .drop("band")
        )
    cutoff_keys_df = _find_cutoff_bucket(
        candidates_df, _KEY_BUCKET_EXPRS[-1]
    ).selectExpr("source", "band AS last_key", "remainder >= size / 2 AS takes_last")
    return checkpoint_step(
        _join_on_source(budgets_df, cutoff_keys_df, "left"), "quotas"
    )


def _assign_sampling_keys(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    size_expr = f"greatest(bigint({config.size}), 0L) AS size"
    return checkpoint_step(
        docs_df.selectExpr("doc_id", "source", size_expr, _sampling_key(config)),
        "draws",
    )


def _with_copy_counts(keyed_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    is_sampled = "key < last_key OR key = last_key AND takes_last"
    return _join_on_source(keyed_df, quotas_df).selectExpr(
        "*", f"epochs + if({is_sampled}, 1, 0) AS copies"
    )


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan for each document. The input must also have a ``source`` column.

    Each row has the document's ``size``, its source's ``source_size`` and ``target``, the number
    of whole ``copies`` in the mix, and the number of tokens they contribute (``taken``).
    """
    keyed_df = _assign_sampling_keys(docs_df, config)
    return _with_copy_counts(keyed_df, _compute_quotas(keyed_df, config)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def mix_documents(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by repeating each row, unchanged, as often as :func:`plan_mix` specifies."""
    keyed_df = docs_df.selectExpr(
        "struct(*) AS document", "source", _sampling_key(config)
    )
    copies_df = _with_copy_counts(
        keyed_df, _compute_quotas(_assign_sampling_keys(docs_df, config), config)
    )
    return copies_df.selectExpr("inline(array_repeat(document, int(copies)))")
