"""Distributed training and document scoring for the `maxent` language model.

Every task receives the weights, the most frequent tokens and one mass per group of rare tokens, all
bounded in size by the parameters. Rare-token counts and tree paths stay in a distributed table.
Training and scoring join it on `bundle`, a hash bucket of token groups, with each bundle's token
occurrences packed into binary rows (`parcels`). The training texts are tokenized once and stored
partitioned by step, so each step reads only its own data.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, batched, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.llm import maxent
from papertrends.llm.batches import Ragged, map_batches, releasing_shuffles, iter_slices
from papertrends.llm.corpus import join_by_digest, text_digest, text_or_empty
from papertrends.llm.maxent import CONTEXTS, Lexicon, ClassTree, coded_tokens
from papertrends.llm.weight_tables import GradientAccumulator, WeightTable
from papertrends.operators.skew import spread_by_row_position
from papertrends.workspace import Staging, save_result

# A task can emit a full table of gradient sums, so keep tasks large and cap their number.
TOKENS_PER_TASK = 3_500_000
MAX_TASKS_PER_CORE = 8
GROUP_TOKENS = 64
MAX_GROUPS = 1 << 16
BUNDLE_TOKENS = 1 << 15
SLICES_PER_COUNT = 32
OCCURRENCES_PER_SALT = 1 << 18

# Fraction of an update assigned to each of the `CONTEXTS`. By Jensen's inequality, any fractions
# that sum to one prevent overshooting. The previous word is the most informative, so it gets most.
STEP_SHARES = (0.55, 0.15, 0.15, 0.15)

_OCCURRENCE = np.dtype(
    [("token", np.int64), ("row", np.int64), ("contexts", np.uint32, len(CONTEXTS))]
)
_PARCEL = "bundle long, size long, occurrences binary"
_FOR_FITTING = (
    "step long, occurrences binary, groups binary, paths binary, path_sizes binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    classes: number of classes, which is also the number of weights per row.
    hash_bits: each feature type has 2 ** hash_bits weight rows per factor; must be at least 4.
    frequent_tokens: maximum number of tokens whose counts are broadcast.
    steps: number of mini-batches in the corpus, each giving one update; every text is used once.
    prior: precision of the Gaussian prior on each weight, which acts as a pseudo-count.
    """

    classes: int = 16
    hash_bits: int = 17
    frequent_tokens: int = 1 << 18
    steps: int = 5
    prior: float = 10.0


@dataclass(frozen=True)
class LanguageModel:
    """A language model trained on `total` tokens, with a vocabulary size of `distinct`.

    `rare` holds the `count`, `group`, `path` and `bundle` of every `token` outside the lexicon, and
    `bundles` is the number of bundles. The last entry of `group_masses` is for the unknown token.
    """

    rare: DataFrame
    total: int
    distinct: int
    lexicon: Lexicon
    class_table: WeightTable
    word_table: WeightTable
    group_masses: np.ndarray
    rare_table: WeightTable
    bundles: int

    @cached_property
    def weights(self) -> np.ndarray:
        """The class and frequent-token weights, collected for use outside Spark."""
        return np.stack([self.class_table.to_numpy(), self.word_table.to_numpy()])

    @cached_property
    def rare_weights(self) -> np.ndarray:
        """The rare-token weights, collected for use outside Spark."""
        return self.rare_table.to_numpy()


def _encode_slices(documents: DataFrame, steps: int) -> DataFrame:
    """Assign each text to a `step` and emit one row of packed `coded_tokens` output per slice."""

    def encode(batches):
        for batch in batches:
            for step in range(steps):
                texts = batch["text"].filter(batch["step"].to_numpy() == step)
                for codes, hashes in map(coded_tokens, iter_slices(texts)):
                    downcast_codes = codes.values.astype(
                        np.min_scalar_type(len(hashes))
                    )
                    arrays = hashes, downcast_codes, np.int64(codes.offsets)
                    packed = ([array.tobytes()] for array in arrays)
                    yield pa.record_batch(
                        [[step], *packed], ["step", "hashes", "codes", "offsets"]
                    )

    step = F.pmod(F.xxhash64(text_or_empty()), F.lit(steps))
    texts_df = documents.select(text_or_empty().alias("text"), step.alias("step"))
    return map_batches(
        texts_df, encode, "step long, hashes binary, codes binary, offsets binary"
    )


def _unpack_slices(batch: pa.RecordBatch) -> Iterator[tuple[Ragged, np.ndarray]]:
    for row in batch.to_pylist():
        hashes = np.frombuffer(row["hashes"], np.int64)
        codes = np.frombuffer(row["codes"], np.min_scalar_type(len(hashes))).astype(
            np.intp
        )
        yield Ragged(codes, np.frombuffer(row["offsets"], np.int64)), hashes


def _count_tokens(encoded_df: DataFrame) -> DataFrame:
    def count_partition(batches):
        slice_counts = (
            pa.table(
                {
                    "token": hashes,
                    "count": np.bincount(codes.values, minlength=len(hashes)),
                }
            )
            for batch in batches
            for codes, hashes in _unpack_slices(batch)
        )
        for chunk in map(pa.concat_tables, batched(slice_counts, SLICES_PER_COUNT)):
            sums = chunk.group_by("token", use_threads=False).aggregate(
                [("count", "sum")]
            )
            tokens = sums["token"].to_numpy()
            counts = sums["count_sum"].to_numpy()
            yield pa.record_batch(
                {"token": tokens[counts > 0], "count": counts[counts > 0]}
            )

    partial_counts_df = map_batches(
        encoded_df, count_partition, "token long, count long"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def _summarize_counts(counts: DataFrame, max_frequent: int) -> tuple[int, int, int]:
    """Return the total token count, the distinct token count and a minimum frequency cutoff.

    At most `max_frequent` tokens reach the cutoff. All three values come from a log-scale histogram
    with eight bins per doubling of the count.
    """
    histogram_df = counts.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.sum("count").alias("tokens"),
        F.count("*").alias("size"),
        F.max("count").alias("top"),
    )
    bins = histogram_df.collect()
    distinct, min_count = 0, 1
    for bin_row in sorted(bins, reverse=True):
        distinct += bin_row.size
        if distinct > max_frequent:
            min_count = max(min_count, bin_row.top + 1)
    return sum(bin_row.tokens for bin_row in bins), distinct, min_count


def _build_rare_paths(
    counts: DataFrame, size: int, num_bundles: int
) -> tuple[DataFrame, np.ndarray]:
    """Hash `size` rare tokens into groups and return their path table and the group masses."""

    def add_paths(bundle: pa.Table) -> pa.Table:
        sorted_tokens = bundle.sort_by([("group", "ascending"), ("token", "ascending")])
        group_starts = np.flatnonzero(
            np.diff(sorted_tokens["group"].to_numpy(), prepend=-1)
        )
        packed = maxent.pack_paths(sorted_tokens["count"].to_numpy() + 1, group_starts)
        return sorted_tokens.append_column("path", pa.array(packed))

    num_groups = min(size // GROUP_TOKENS + 1, MAX_GROUPS)
    rare_df = (
        counts.withColumn("group", F.pmod("token", F.lit(num_groups)))
        .withColumn("bundle", F.col("group") % num_bundles)
        .groupBy("bundle")
        .applyInArrow(
            add_paths, "token long, count long, group long, bundle long, path binary"
        )
    )
    rare_df = save_result(rare_df, "rare-tokens")
    sums = rare_df.groupBy("group").agg(F.sum(F.col("count") + 1)).toArrow()
    masses = np.append(np.zeros(num_groups, int), 1)
    masses[sums[0].to_numpy()] = sums[1].to_numpy()
    return rare_df, masses


def _find_rare_occurrences(
    tokens: Ragged, is_rare: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return each rare occurrence's `token`, `contexts` and `row`, given one row ID per text."""
    positions = np.flatnonzero(is_rare)
    occurrences = np.empty(len(positions), _OCCURRENCE)
    occurrences["token"] = tokens.values[positions]
    occurrences["row"] = np.repeat(
        row_ids, np.diff(np.searchsorted(positions, tokens.offsets))
    )
    occurrences["contexts"] = maxent.context_hashes(tokens).take(positions, axis=1).T
    return occurrences


def _pack_by_bundle(occurrences: np.ndarray, groups: int, num_bundles: int) -> pa.Table:
    """Pack occurrences into one row per bundle, as Spark's cost is per row rather than per byte."""
    bundle_ids = (occurrences["token"] % groups % num_bundles).astype(
        np.min_scalar_type(num_bundles)
    )
    sizes = np.bincount(bundle_ids)
    non_empty_ids = np.flatnonzero(sizes)
    sorted_occurrences = occurrences.take(np.argsort(bundle_ids, kind="stable"))
    packed = Ragged(
        sorted_occurrences, np.append(0, np.cumsum(sizes[non_empty_ids]))
    ).to_binary()
    return pa.table(
        {"bundle": non_empty_ids, "size": sizes[non_empty_ids], "occurrences": packed}
    )


def _unpack_values(packed: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    return Ragged.of_bytes(packed).values.view(dtype)


def _map_with_paths(
    parcels: DataFrame,
    rare_df: DataFrame,
    group_masses: np.ndarray,
    transform: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
) -> DataFrame:
    """Join materialized `parcels` to the rare-token table and apply `transform` to the result.

    The join adds `counts`, `groups`, `paths` and `path_sizes`. Skewed bundles are salted so that no
    task holds every occurrence of a hot token. `transform` runs inside the join because a separate
    operator would need a second Python worker per task.
    """
    unknown_group = len(group_masses) - 1

    def join_and_transform(packed_rows: pa.Table, lookup: pa.Table) -> pa.Table:
        columns = {
            name: packed_rows[name].combine_chunks()
            for name in packed_rows.column_names
        }
        tokens = _unpack_values(columns["occurrences"], _OCCURRENCE)["token"]
        matches = lookup.select(["count", "group", "path"]).take(
            pc.index_in(tokens, lookup["token"])
        )
        paths = Ragged.of_bytes(matches["path"].fill_null(b"").combine_chunks())
        offsets = np.append(0, np.cumsum(packed_rows["size"].to_numpy()))
        new_columns = {
            "counts": Ragged(matches["count"].fill_null(0).to_numpy(), offsets),
            "groups": Ragged(
                np.int32(matches["group"].fill_null(unknown_group).to_numpy()), offsets
            ),
            "paths": Ragged(paths.values, paths.offsets[offsets]),
            "path_sizes": Ragged(np.uint8(paths.lengths), offsets),
        }
        return transform(
            pa.record_batch(
                columns | {name: new_columns[name].to_binary() for name in new_columns}
            )
        )

    num_salts = F.ceil(F.sum("size") / OCCURRENCES_PER_SALT).alias("salts")
    salt_counts_df = F.broadcast(parcels.groupBy("bundle").agg(num_salts))
    salt = F.pmod(F.xxhash64(*spread_by_row_position("occurrences")), F.col("salts"))
    salted_df = parcels.join(salt_counts_df, "bundle").withColumn("salt", salt)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated_df = (
        rare_df.join(salt_counts_df, "bundle")
        .withColumn("salt", all_salts)
        .drop("salts")
    )
    cogrouped = salted_df.groupBy("bundle", "salt").cogroup(
        replicated_df.groupBy("bundle", "salt")
    )
    return cogrouped.applyInArrow(join_and_transform, schema)


def _select_training_columns(parcels: pa.RecordBatch) -> pa.Table:
    return pa.table(
        parcels.select(["step", "occurrences", "groups", "paths", "path_sizes"])
    )


def _rare_choices(
    batch: pa.RecordBatch, group_masses: np.ndarray
) -> tuple[np.ndarray, Iterator]:
    contexts = _unpack_values(batch["occurrences"], _OCCURRENCE)["contexts"]
    offsets = np.append(
        0, np.cumsum(_unpack_values(batch["path_sizes"], np.uint8), dtype=int)
    )
    paths = Ragged(_unpack_values(batch["paths"], np.uint8), offsets).to_binary()
    decision_batches = maxent.rare_token_decisions(
        group_masses, _unpack_values(batch["groups"], np.int32), paths
    )
    return contexts.T.copy(), decision_batches


def _accumulate_text_gradients(
    lexicon: Broadcast,
    add: Callable,
    sums: np.ndarray,
    weights: np.ndarray,
    batch: pa.RecordBatch,
) -> None:
    local_lexicon = Lexicon(**lexicon.value)
    tree = maxent.shared_tree(
        np.int64(local_lexicon.masses).tobytes(), weights.shape[-1]
    )
    for codes, hashes in _unpack_slices(batch):
        contexts = maxent.context_hashes(codes.with_values(hashes[codes.values]))
        add(
            sums,
            weights,
            tree,
            contexts,
            local_lexicon.look_up(hashes)[1][codes.values],
        )


def _accumulate_rare_gradients(
    group_masses: np.ndarray,
    sums: np.ndarray,
    weights: np.ndarray,
    batch: pa.RecordBatch,
) -> None:
    maxent.accumulate_node_gradients(sums, weights, *_rare_choices(batch, group_masses))


def _fit_weights(
    df: DataFrame,
    tokens: int,
    add: GradientAccumulator,
    shape: tuple,
    config: TrainingConfig,
) -> WeightTable:
    """Fit a weight table with one update per `step`, using `add` to accumulate gradients."""
    spark = df.sparkSession
    table = WeightTable.zeros(spark, shape)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = math.ceil(tokens / config.steps / TOKENS_PER_TASK)
    num_tasks = min(num_tasks // num_cores, MAX_TASKS_PER_CORE) * num_cores or num_tasks
    with releasing_shuffles(spark), Staging(spark) as staging:
        for step in range(config.steps if tokens else 0):
            is_last = step == config.steps - 1
            materialize = (
                partial(save_result, purpose="weights") if is_last else staging.pin
            )
            gradients = table.slopes(
                df.where(F.col("step") == step).coalesce(num_tasks), add
            )
            previous_table, table = table, table.stepped(
                gradients, config.prior, STEP_SHARES, materialize
            )
            if step:
                staging.release(previous_table.blocks)
    return table


def _pack_rare_occurrences(
    encoded_df: DataFrame, lexicon: Broadcast, groups: int, num_bundles: int
) -> DataFrame:
    """Pack the occurrences of tokens outside the lexicon by `step` and `bundle`."""

    def find_occurrences(codes: Ragged, hashes: np.ndarray) -> np.ndarray:
        is_rare = (Lexicon(**lexicon.value).look_up(hashes)[0] == 0)[codes.values]
        tokens = codes.with_values(hashes[codes.values])
        return _find_rare_occurrences(tokens, is_rare, np.zeros(len(tokens), int))

    def pack(batches):
        for batch in batches:
            for step in batch["step"].unique():
                step_slices = _unpack_slices(
                    batch.filter(pc.equal(batch["step"], step))
                )
                packed = _pack_by_bundle(
                    np.concatenate([*starmap(find_occurrences, step_slices)]),
                    groups,
                    num_bundles,
                )
                yield from packed.append_column(
                    "step", pa.repeat(step, len(packed))
                ).to_batches()

    return map_batches(encoded_df, pack, f"{_PARCEL}, step long")


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens, then train for one epoch of synchronous gradient steps.

    Each step divides the gradient by a bound on its curvature plus the accumulated curvature, so no
    learning rate is needed. Up to rounding, the model is independent of the input partitioning.
    Rows are not deduplicated. If the input is empty, every token is unknown.
    """
    shape = len(CONTEXTS), 1 << config.hash_bits, config.classes
    with Staging(documents.sparkSession) as staging:
        encoded_df = staging.pin(_encode_slices(documents, config.steps), "step")
        counts_df = staging.pin(_count_tokens(encoded_df))
        total, distinct, min_count = _summarize_counts(
            counts_df, config.frequent_tokens
        )
        frequent_counts = counts_df.where(F.col("count") >= min_count).toArrow()
        columns = (column.to_numpy() for column in frequent_counts.columns)
        lexicon = Lexicon.build(*columns, total + distinct + 1)
        lexicon_bc = documents.sparkSession.sparkContext.broadcast(vars(lexicon))
        # The factors share no weights. Fitting them sequentially halves per-step memory and storage.
        tables = [
            _fit_weights(
                encoded_df,
                total,
                partial(_accumulate_text_gradients, lexicon_bc, add),
                shape,
                config,
            )
            for add in (maxent.add_class_slopes, maxent.add_word_slopes)
        ]

        num_rare = distinct - len(frequent_counts)
        num_bundles = num_rare // BUNDLE_TOKENS + 1
        rare_df, masses = _build_rare_paths(
            counts_df.where(F.col("count") < min_count), num_rare, num_bundles
        )
        with releasing_shuffles(documents.sparkSession), Staging(
            documents.sparkSession
        ) as join_staging:
            occurrences_df = join_staging.pin(
                _pack_rare_occurrences(
                    encoded_df, lexicon_bc, len(masses) - 1, num_bundles
                )
            )
            staging.release(encoded_df)
            joined_df = _map_with_paths(
                occurrences_df, rare_df, masses, _select_training_columns, _FOR_FITTING
            )
            occurrences_df = staging.pin(joined_df, "step")
        lexicon_bc.destroy()
        rare_total = total - int(lexicon.counts.sum())
        rare_table = _fit_weights(
            occurrences_df,
            rare_total,
            partial(_accumulate_rare_gradients, masses),
            shape,
            config,
        )
    return LanguageModel(
        rare_df, total, distinct, lexicon, *tables, masses, rare_table, num_bundles
    )


def _score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Emit partial scores per text from the broadcast tables, plus packed rare-token occurrences."""
    lexicon_bc = documents.sparkSession.sparkContext.broadcast(vars(model.lexicon))
    loaders = model.class_table.loader(), model.word_table.loader()
    num_groups = len(model.group_masses) - 1
    num_bundles = model.bundles

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(**lexicon_bc.value)
        weights = [load() for load in loaders]
        tree = maxent.shared_tree(
            np.int64(lexicon.masses).tobytes(), weights[0].shape[-1]
        )
        for batch in filter(len, batches):
            offsets = accumulate(map(len, iter_slices(batch["text"])), initial=0)
            slices = (batch[start:end] for start, end in pairwise(offsets))
            scores, occurrences = zip(
                *(score_slice(texts, lexicon, tree, weights) for texts in slices)
            )
            tables = *scores, _pack_by_bundle(
                np.concatenate(occurrences), num_groups, num_bundles
            )
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def score_slice(
        texts: pa.RecordBatch, lexicon: Lexicon, tree: ClassTree, weights: list
    ) -> tuple:
        codes, hashes = coded_tokens(texts["text"])
        tokens = codes.with_values(hashes[codes.values])
        counts, outputs = lexicon.look_up(hashes)
        gains = maxent.context_gains(weights, tree, tokens, outputs[codes.values])
        is_rare = (counts == 0)[codes.values]
        scores = {
            "digest": texts["digest"],
            "row": texts["row"],
            "n_tokens": tokens.lengths,
            "n_frequent": tokens.lengths - tokens.where(is_rare).lengths,
            "log_counts": tokens.sums(np.log10(counts + 1)[codes.values]),
            "gain": tokens.sums(gains),
        }
        return pa.table(scores), _find_rare_occurrences(
            tokens, is_rare, texts["row"].to_numpy()
        )

    row_id = F.monotonically_increasing_id().alias("row")
    texts_df = documents.select(text_digest(), row_id, text_or_empty().alias("text"))
    score_fields = "n_tokens long, n_frequent long, log_counts double, gain double"
    return map_batches(
        texts_df, score_partition, f"digest binary, row long, {score_fields}, {_PARCEL}"
    )


def _score_rare_tokens(parcels: DataFrame, model: LanguageModel) -> DataFrame:
    """Aggregate per `row` the number of known rare tokens, their log counts and the total gain.

    The gain also covers unknown tokens.
    """
    load_weights = model.rare_table.loader()
    group_masses = model.group_masses
    score_columns = ("n_rare", "log_rare", "rare_gain")
    weights_cache = []

    def score_batch(batch: pa.RecordBatch) -> pa.Table:
        if not weights_cache:
            weights_cache.append(load_weights())
        counts = _unpack_values(batch["counts"], np.int64)
        token_scores = {
            "row": _unpack_values(batch["occurrences"], _OCCURRENCE)["row"],
            "n_rare": np.minimum(counts, 1),
            "log_rare": np.log10(counts + 1),
            "rare_gain": maxent.node_gains(
                weights_cache[0], *_rare_choices(batch, group_masses)
            ),
        }
        by_row = pa.table(token_scores).group_by("row", use_threads=False)
        sums = by_row.aggregate([(name, "sum") for name in score_columns])
        return sums.rename_columns({f"{name}_sum": name for name in score_columns})

    schema = "row long, n_rare long, log_rare double, rare_gain double"
    scores_df = _map_with_paths(parcels, model.rare, group_masses, score_batch, schema)
    return scores_df.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in score_columns)
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens`, `n_known`, and the log10 probabilities `base_score` and `score` of the text.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
    Tokens are identified by a 64-bit hash and are known if they were seen in training. `base_score`
    comes from a unigram model with add-one smoothing, and `score` from the full model. Both treat
    all unknown tokens as the same word.

    A null or empty text has only the end-of-text token. Texts are never truncated, and duplicate
    rows get identical scores. Ties in token frequency are broken by ascending hash.
    """
    with Staging(documents.sparkSession) as staging:
        scored_df = staging.pin(_score_texts(documents, model))
        is_text = F.col("bundle").isNull()
        text_scores_df = scored_df.where(is_text)
        rare_scores_df = _score_rare_tokens(
            scored_df.where(~is_text).select("bundle", "size", "occurrences"), model
        )
        log_normalizer = F.col("n_tokens") * math.log10(
            model.total + model.distinct + 1
        )
        base_score = (
            F.col("log_counts") + F.coalesce("log_rare", F.lit(0)) - log_normalizer
        )
        scores_df = text_scores_df.join(rare_scores_df, "row", "left").select(
            "digest",
            "n_tokens",
            F.expr("n_frequent + coalesce(n_rare, 0) AS n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain") + F.coalesce("rare_gain", F.lit(0))).alias(
                "score"
            ),
        )
        return join_by_digest(
            documents, save_result(scores_df.dropDuplicates(["digest"]), "text-scores")
        )
