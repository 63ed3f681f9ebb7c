"""Approximate nearest-neighbour search by cosine similarity of IDF-weighted title terms.

Among papers that share a given set of terms with a title, the most similar have the smallest vector
norm. Each such set is a blocking key (`clue`), whose posting list is pruned to the k + 1 papers
with the smallest norms. A paper's candidates come from the posting lists of its keys. Using every
subset of its terms as a key would be exact. Instead, the keys are every single term, so that each
paper has enough candidates, and small combinations of its rarest terms, which carry most weight.

The cost is linear in the number of terms, and posting lists are never self-joined. Papers are
partitioned into blocks of similar titles. Each block fetches a posting list or a candidate's terms
only once, however many of its papers need them, and ranks the candidates locally.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.operators.blocks import (
    repartition_by_block,
    elements,
    top_k_indices,
    flatten_list_column,
    per_block,
)
from papertrends.operators.ranking import top_k
from papertrends.operators.skew import LookupTable
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import PAPER_KEY, column_names
from papertrends.workspace import Staging

# Maps each blocking key size to the number of a title's rarest terms to draw combinations from.
CLUE_SIZES = {2: 6, 3: 4, 4: 4, 6: 6}
SHORTLIST_PER_RANK = 3
BLOCK_TERMS = 400_000
SLICE_PAPERS = 1_000

_VECTOR = (
    "block int, paper long, api_name string, api_id string, length double,"
    " terms array<long>, holders array<long>"
)
_RELATED = (
    "api_name string, api_id string, rank int,"
    " related_api_name string, related_api_id string, similarity double"
)


def _extract_title_terms(papers: DataFrame, stop_words: StopWords) -> DataFrame:
    terms = stop_words.tokenize(
        papers.select(*PAPER_KEY, "title").orderBy(*PAPER_KEY)
    ).selectExpr(
        *PAPER_KEY,
        "monotonically_increasing_id() AS paper",
        "array_distinct(array_compact(kept_tokens)) AS terms",
    )
    return terms.where("size(terms) > 0")


def _idf_weights_sql(holders: str, num_papers: int) -> str:
    return f"transform({holders}, count -> ln(1 + {num_papers} / count))"


def _build_term_vectors(
    titles: DataFrame, num_papers: int, blocks: int, staging: Staging
) -> DataFrame:
    """Build one `_VECTOR` row per `paper`, with the IDs of its shared `terms`, rarest first.

    `holders` contains their document frequencies, and `length` is the L2 norm over all its terms.
    Blocks are range partitions on the title's median term, which best indicates its subject.
    """
    paper_terms = titles.selectExpr("paper", "explode(terms) AS word")
    doc_freqs = (
        paper_terms.groupBy("word")
        .agg(F.count("*").alias("holders"))
        .orderBy("holders", "word")
    )
    vocabulary = staging.pin(
        doc_freqs.withColumn("term", F.monotonically_increasing_id())
    )
    weights = _idf_weights_sql("own.holders", num_papers)
    vectors = (
        LookupTable(vocabulary, ["word"])
        .join(paper_terms, ["paper"])
        .repartition("paper")
        .groupBy("paper")
        .agg(F.expr("sort_array(collect_list(struct(term, holders))) AS own"))
        .join(titles.drop("terms"), "paper")
        .selectExpr(
            "paper",
            *PAPER_KEY,
            f"sqrt(aggregate({weights}, 0D, (sum, weight) -> sum + weight * weight)) AS length",
            "filter(own, one -> one.holders > 1).term AS terms",
            "filter(own.holders, count -> count > 1) AS holders",
        )
        .repartitionByRange(blocks, F.expr("get(terms, int(size(terms) / 2))"), "paper")
    )
    return staging.pin(vectors.select(F.spark_partition_id().alias("block"), "*"))


def _with_blocking_keys(vectors: DataFrame, k: int) -> DataFrame:
    """Add blocking keys (`clues`): a hash or null for each of `_term_combinations`, then each term.

    Terms in at most k + 1 papers are left out of combinations, as their postings are never pruned.
    """
    hashes = ", ".join(
        f"if(size(terms) > rare + {combo[-1]},"
        f" xxhash64({', '.join(f'terms[rare + {i}]' for i in combo)}), NULL)"
        for combo in _term_combinations()
    )
    rare_count = F.expr(f"size(filter(holders, count -> count <= {k + 1}))")
    return vectors.withColumn("rare", rare_count).selectExpr(
        "*", f"array({hashes}) || terms AS clues"
    )


def _term_combinations() -> list[tuple[int, ...]]:
    return [
        combo
        for size, n in CLUE_SIZES.items()
        for combo in combinations(range(n), size)
    ]


def _get_block_postings(vectors: DataFrame, k: int) -> DataFrame:
    """Return the pruned posting list (`others`) and norms (`lengths`) per block and shared key."""
    # For an inner explode the optimizer adds a non-empty filter, which recomputes the keys.
    blocking_keys = (
        _with_blocking_keys(vectors, k)
        .select("block", "paper", "length", F.explode_outer("clues").alias("clue"))
        .where("clue IS NOT NULL")
    )
    postings = (
        top_k(blocking_keys.drop("block"), ["clue"], ["length", "paper"], k + 1)
        .groupBy("clue")
        .agg(F.expr("collect_list(struct(paper, length)) AS kept"))
        .where("size(kept) > 1")
        .selectExpr("clue", "kept.paper AS others", "kept.length AS lengths")
    )
    return _replicate_to_blocks(blocking_keys, "clue", postings)


def _replicate_to_blocks(
    references: DataFrame, key: str, table: DataFrame
) -> DataFrame:
    """Replicate each row of `table` to every `block` that references its key."""
    return references.select(key, "block").distinct().join(table, key)


def _blocking_key_scores(vectors: pa.Table, key_offsets: np.ndarray) -> np.ndarray:
    """Return the dot-product contribution of a match on each of a block's blocking keys."""
    weights, term_offsets = flatten_list_column(vectors["weights"])
    squares = weights * weights
    scores = np.zeros(key_offsets[-1])
    combos = _term_combinations()
    row_idx, term_idx = elements(term_offsets, np.arange(len(vectors)))
    scores[term_idx + len(combos) * (row_idx + 1)] = squares
    common_starts = term_offsets[:-1] + vectors["rare"].to_numpy()
    for slot, combo in enumerate(combos):
        rows = np.flatnonzero(common_starts + combo[-1] < term_offsets[1:])
        scores[key_offsets[rows] + slot] = sum(
            squares[common_starts[rows] + i] for i in combo
        )
    return scores


def _split_indices(count: int) -> list[np.ndarray]:
    return np.array_split(np.arange(count), count // SLICE_PAPERS + 1)


def _flatten_to_key_indices(
    values: pa.ChunkedArray, keys: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_list_column`, but map each value to its index in `keys`, or -1 if absent."""
    sizes = pc.list_value_length(values).to_numpy()
    indices = pc.index_in(pc.list_flatten(values), keys.combine_chunks()).fill_null(-1)
    return indices.to_numpy().astype(int), np.append(0, np.cumsum(sizes, dtype=int))


def _with_candidates(size: int, vectors: pa.Table, kept: pa.Table) -> pa.Table:
    """Add to each of a block's vectors a `shortlist` of top candidates by blocking key score."""
    keys, key_offsets = _flatten_to_key_indices(vectors["clues"], kept["clue"])
    key_scores = _blocking_key_scores(vectors, key_offsets)
    (postings, posting_offsets), (norms, _) = flatten_list_column(
        kept["others"]
    ), flatten_list_column(kept["lengths"])
    candidate_ids, codes = np.unique(postings, return_inverse=True)
    top_pairs, stride = [], max(len(candidate_ids), 1)
    for batch in _split_indices(len(vectors)):
        row_idx, key_idx = elements(key_offsets, batch)
        row_idx = batch[row_idx[keys[key_idx] >= 0]]
        key_idx = key_idx[keys[key_idx] >= 0]
        match_idx, posting_idx = elements(posting_offsets, keys[key_idx])
        pairs, pair_idx = np.unique(
            row_idx[match_idx] * stride + codes[posting_idx], return_inverse=True
        )
        pair_scores = np.zeros(len(pairs))
        np.maximum.at(
            pair_scores, pair_idx, key_scores[key_idx][match_idx] / norms[posting_idx]
        )
        is_not_self = (
            candidate_ids[pairs % stride]
            != vectors["paper"].take(pairs // stride).to_numpy()
        )
        pairs = pairs[is_not_self]
        pair_scores = pair_scores[is_not_self]
        top_pairs.append(pairs[top_k_indices(pairs // stride, -pair_scores, k=size)])
    row_idx, candidate_idx = np.divmod(np.sort(np.concatenate(top_pairs)), stride)
    shortlist_offsets = np.searchsorted(row_idx, np.arange(len(vectors) + 1)).astype(
        np.int32
    )
    shortlists = pa.ListArray.from_arrays(
        shortlist_offsets, candidate_ids[candidate_idx]
    )
    return vectors.select(column_names(_VECTOR)).append_column("shortlist", shortlists)


def _top_k_by_cosine(k: int, vectors: pa.Table, others: pa.Table) -> pa.Table:
    """Return the top k candidates by cosine similarity for each paper in a block.

    Each shortlist must be sorted in ascending order.
    """
    candidates, shortlist_offsets = _flatten_to_key_indices(
        vectors["shortlist"], others["other"]
    )
    vocabulary = pa.chunked_array([pc.unique(pc.list_flatten(vectors["terms"]))])
    (terms, term_offsets), (other_terms, other_offsets) = (
        _flatten_to_key_indices(side["terms"], vocabulary) for side in (vectors, others)
    )
    weights, _ = flatten_list_column(vectors["weights"])
    norms = vectors["length"].to_numpy()
    other_norms = others["length"].to_numpy()
    results, stride = [], len(vocabulary) + 1
    for batch in _split_indices(len(vectors)):
        row_idx, shortlist_idx = elements(shortlist_offsets, batch)
        paper_idx, other_idx = batch[row_idx], candidates[shortlist_idx]
        (pair_idx, term_idx), (other_pair_idx, other_term_idx) = elements(
            term_offsets, paper_idx
        ), elements(other_offsets, other_idx)
        is_shared = np.isin(
            pair_idx * stride + terms[term_idx],
            other_pair_idx * stride + other_terms[other_term_idx],
        )
        pair_idx = pair_idx[is_shared]
        weight = weights[term_idx[is_shared]]
        products = (weight / norms[paper_idx[pair_idx]]) * (
            weight / other_norms[other_idx[pair_idx]]
        )
        cosines = np.minimum(np.bincount(pair_idx, products, len(paper_idx)), 1.0)
        top_idx = top_k_indices(paper_idx, -cosines, k=k)
        results.append((paper_idx[top_idx], other_idx[top_idx], cosines[top_idx]))
    paper_idx, other_idx, cosines = map(np.concatenate, zip(*results))
    return pa.table(
        {
            **{column: vectors[column].take(paper_idx) for column in PAPER_KEY},
            "rank": (
                np.arange(len(paper_idx)) - np.searchsorted(paper_idx, paper_idx) + 1
            ).astype(np.int32),
            **{
                f"related_{column}": others[column].take(other_idx)
                for column in PAPER_KEY
            },
            "similarity": cosines,
        }
    )


def related_papers(
    papers: DataFrame, stop_words: StopWords, k: int, staging: Staging
) -> DataFrame:
    """Return each paper's k approximate nearest neighbours among papers that share a term with it.

    If fewer than k papers share a term, all are returned. Terms are a title's distinct tokens,
    excluding stop words. A term in d of N papers has weight ln(1 + N / d). Candidate selection is
    approximate, but `similarity` is the exact cosine similarity. `rank` follows descending
    similarity, with ties broken by the smaller paper key.
    """
    titles = staging.pin(_extract_title_terms(papers, stop_words))
    num_papers, num_terms = titles.agg(F.count("*"), F.sum(F.size("terms"))).first()
    blocks = (num_terms or 0) // BLOCK_TERMS + 1
    vectors = _build_term_vectors(titles, num_papers, blocks, staging)

    def repartition_with_weights(df: DataFrame) -> DataFrame:
        return repartition_by_block(df, blocks).withColumn(
            "weights", F.expr(_idf_weights_sql("holders", num_papers))
        )

    postings = repartition_by_block(_get_block_postings(vectors, k), blocks)
    add_candidates = partial(_with_candidates, SHORTLIST_PER_RANK * k)
    schema = f"{_VECTOR}, shortlist array<long>"
    shortlists = staging.pin(
        per_block(
            _with_blocking_keys(repartition_with_weights(vectors), k),
            postings,
            add_candidates,
            schema,
        )
    )
    candidate_ids = shortlists.select("block", F.explode("shortlist").alias("other"))
    others = vectors.selectExpr("paper AS other", *PAPER_KEY, "length", "terms")
    candidate_vectors = repartition_by_block(
        _replicate_to_blocks(candidate_ids, "other", others), blocks
    )
    return per_block(
        repartition_with_weights(shortlists),
        candidate_vectors,
        partial(_top_k_by_cosine, k),
        _RELATED,
    )
