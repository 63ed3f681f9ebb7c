"""Mixes sources to target weights: full epochs first, then a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006). Each
document's sampling key is an exponential variate divided by its quality. Sorting a source by this
key gives a quality-weighted sample without replacement. Sizes are accumulated in key order up to
the remainder, so each source's plan is a single row: an epoch count and a cutoff key.

Only sizes and keys are shuffled. The plan is joined back without shuffling the document text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.llm.corpus import join_by_digest, digest_of, text_or_empty
from papertrends.llm.prefix_sums import with_prefix_sums
from papertrends.operators.skew import LookupTable
from papertrends.workspace import Staging, save_result

MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9

_PLAN_COLUMNS = ("source_size", "target", "epochs", "last_key")


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    weights: a mapping from source to weight, where unlisted sources get 0. Alternatively, a
        sequence of weights assigned round-robin to the sources in code point order, nulls last.
    budget: the size of the mix as a multiple of the total size of all documents.
    max_epochs: caps each source's target at this multiple of its size. The excess is redistributed
        among the other sources by weight, up to their own caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def with_size_and_quality(documents: DataFrame) -> DataFrame:
    """Add `size`, the word count after splitting on ASCII whitespace, and a heuristic `quality`.

    Quality is the smoothed fraction of words that start with a letter, which favours prose over
    tables and noise. Null text is treated as empty. Any classifier score can be used instead.
    """
    size = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")
    non_alpha_words = F.regexp_count(
        F.concat(F.lit(" "), text_or_empty()), F.lit(r"\s[^\s\p{L}]")
    )
    with_size = documents.withColumn("size", size)
    return with_size.withColumn("quality", 1 - non_alpha_words / (F.col("size") + 1))


def _size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _source_digest() -> Column:
    return digest_of(F.to_json(F.array(F.col("source").cast("string")))).alias("digest")


def sampling_key(seed: int) -> Column:
    """Return the row's exponential variate divided by its quality, independent of other rows."""
    row_hash = F.xxhash64(F.lit(seed), "doc_id", _size())
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    quality = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    return -F.log(uniform) / F.least(quality, F.lit(MAX_QUALITY))


def _with_weights(sources: DataFrame, config: MixConfig, staging: Staging) -> DataFrame:
    if isinstance(config.weights, Mapping):
        source_weights = sources.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in config.weights.items()],
            "source string, weight double",
        )
        return sources.join(
            source_weights.select(_source_digest(), "weight"), "digest", "left"
        ).fillna(0)
    sort_order = [F.asc_nulls_last("source")]
    numbered = with_prefix_sums(
        sources, F.lit(0), sort_order, {"place": F.lit(1)}, staging
    )
    weight_index = (F.col("place") % len(config.weights)).cast("int")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in config.weights])[weight_index]
    )


def _with_targets(sources: DataFrame, config: MixConfig, staging: Staging) -> DataFrame:
    """Add each source's `target` size without iteratively redistributing the excess budget.

    The uncapped sources are those with the highest size-to-weight ratio. For each prefix in that
    order, compute the budget per unit of weight left after capping all other sources. The maximum
    over all prefixes is the correct allocation.
    """
    sizes = sources.selectExpr(
        "sum(source_size)", "sum(source_size) FILTER (WHERE weight > 0)"
    )
    total_size, eligible_size = (size or 0 for size in sizes.first())
    eligible_sources = sources.where("weight > 0")
    sort_order = [F.desc(F.col("source_size") / F.col("weight")), F.col("digest")]
    sum_columns = {
        "size_before": F.col("source_size"),
        "weight_before": F.col("weight"),
    }
    capped_size = eligible_size - F.col("size_before") - F.col("source_size")
    allocations = with_prefix_sums(
        eligible_sources, F.lit(0), sort_order, sum_columns, staging
    ).select(
        (config.budget * total_size - config.max_epochs * capped_size).alias("left"),
        F.expr("weight_before + weight AS among"),
    )
    remaining_budget, uncapped_weight = allocations.orderBy(
        F.desc(F.col("left") / F.col("among"))
    ).first() or (0.0, 1.0)
    max_target = config.max_epochs * F.col("source_size").cast("double")
    return sources.withColumn(
        "target",
        F.least(max_target, F.col("weight") * remaining_budget / uncapped_weight),
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build and save one row per `source`: `weight`, `source_size`, `target`, full `epochs`, and
    `last_key`, the cutoff key for documents that get an extra copy (null if there are none).
    """
    with Staging(documents.sparkSession) as staging:
        source = F.col("source").cast("string")
        key = sampling_key(config.seed)
        key_sizes = documents.groupBy(source.alias("source"), key.alias("key"))
        key_sizes = staging.pin(
            key_sizes.agg(F.sum(_size()).alias("size")).select("*", _source_digest())
        )
        sources = key_sizes.groupBy("digest", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = staging.pin(_with_weights(staging.pin(sources), config, staging))
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = staging.pin(
            _with_targets(sources, config, staging).withColumn("epochs", epochs)
        )

        remainders = targets.selectExpr(
            "digest", "target - epochs * source_size AS remainder"
        )
        candidates = LookupTable(remainders.where("remainder > 0"), ["digest"]).join(
            key_sizes, ["key"]
        )
        sum_columns = {"size_before": F.col("size")}
        running_totals = with_prefix_sums(
            candidates, F.col("digest"), [F.col("key")], sum_columns, staging
        )
        sampled = running_totals.where("size_before + size / 2 < remainder")
        last_keys = sampled.groupBy("digest").agg(F.max("key").alias("last_key"))
        plan = targets.join(last_keys, "digest", "left").select(
            "source", "weight", *_PLAN_COLUMNS
        )
        return save_result(plan, "mix-plan")


def mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's number of copies from its `doc_id`, `source`, `size` and `quality`.

    Adds `copies`, their total size `taken`, and the source's `source_size` and `target`. Documents
    are never split, and the one that crosses the target is included only if that reduces the error.
    Each source is therefore within half a document of its target. Results are deterministic across
    reruns and repartitioning.

    A null source is treated as a separate source, and a null or negative size as 0. A null, NaN or
    very small quality is clamped to `MIN_QUALITY`. Rows with equal keys, such as duplicates, all
    count towards the size and are sampled together as one document. Empty input gives empty output.
    """
    plans = plan_mix(documents, config).select(
        _source_digest(), F.struct(*_PLAN_COLUMNS).alias("copies")
    )
    plan = F.col("copies")
    is_sampled = sampling_key(config.seed) <= plan.last_key
    copies = plan.epochs + F.when(is_sampled, 1).otherwise(0)
    output_columns = {"source_size": plan.source_size, "target": plan.target}
    output_columns |= {"copies": copies, "taken": copies * _size()}
    return join_by_digest(documents, plans, digest=_source_digest()).withColumns(
        output_columns
    )


def repeat(mixed: DataFrame) -> DataFrame:
    """Explode each row of a `mix` result into `copies` rows, with a 1-based `epoch` column."""
    epochs = F.sequence(F.lit(1).cast("long"), F.col("copies"))
    return mixed.where("copies > 0").withColumn("epoch", F.explode(epochs))
