"""Author disambiguation for one `persons` block: all mentions of a set of surnames and initials.

Mentions are joined to their papers' features only here, one slice at a time, so the
(mention, feature) pairs are never shuffled or stored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from papertrends.operators.blocks import elements, top_k_indices, flatten_list_column
from papertrends.operators.graph import label_local_components

FEATURES_PER_SLICE = 500_000

RESOLVED_SCHEMA = (
    "api_name string, api_id string, name string, first_api_name string, first_api_id string,"
    " surname string, given string, person_name string, person_papers long"
)


def _ranks(texts: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.rank(texts.combine_chunks(), tiebreaker="dense").to_numpy().astype(int) - 1
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode distinct pairs of small integers as dense, zero-based IDs."""
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[
        1
    ]


def _plurality_vote(
    groups: np.ndarray, options: np.ndarray, weights: np.ndarray | None
) -> tuple:
    """Return the groups and the most-voted option for each. Ties go to the smallest option."""
    pair_ids = _factorize_pairs(groups, options)
    winner_rows = top_k_indices(
        groups, -np.bincount(pair_ids, weights)[pair_ids], options
    )
    return groups[winner_rows], options[winner_rows]


def _count_distinct_per_group(
    groups: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(
        groups[top_k_indices(_factorize_pairs(groups, values))], minlength=size
    )


def _iter_shared_features(
    candidates: np.ndarray, name_keys: np.ndarray, mentions: pa.Table, teams: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (mention, link ID, weight) arrays for features shared within a surname and initial."""
    teams = teams.sort_by("paper")
    papers = mentions["paper"].to_numpy()
    self_features = mentions["witness"].to_numpy()
    (features, offsets), (explicit_weights, weight_offsets) = flatten_list_column(
        teams["clues"]
    ), flatten_list_column(teams["weights"])
    weights = np.ones(len(features), int)
    weights[
        np.arange(len(explicit_weights))
        + np.repeat((offsets - weight_offsets)[:-1], np.diff(weight_offsets))
    ] = explicit_weights
    feature_ids = np.unique(features, return_inverse=True)[1]
    candidates = candidates[np.argsort(name_keys[candidates], kind="stable")]
    sorted_keys = name_keys[candidates]
    team_rows = np.searchsorted(teams["paper"].to_numpy(), papers[candidates])
    paper_set_digests = np.zeros(len(name_keys), np.int64)
    distinct_rows = top_k_indices(_factorize_pairs(sorted_keys, team_rows))
    np.bitwise_xor.at(
        paper_set_digests, sorted_keys[distinct_rows], papers[candidates[distinct_rows]]
    )
    slice_ids = (
        np.cumsum(np.diff(offsets)[team_rows])[
            np.searchsorted(sorted_keys, sorted_keys)
        ]
        // FEATURES_PER_SLICE
    )
    for slice_rows in np.split(
        np.arange(len(candidates)), np.flatnonzero(np.diff(slice_ids)) + 1
    ):
        parent_rows, positions = elements(offsets, team_rows[slice_rows])
        nodes = candidates[slice_rows][parent_rows]
        link_ids = _factorize_pairs(name_keys[nodes], feature_ids[positions])
        is_self_match = (features[positions] == paper_set_digests[name_keys[nodes]]) | (
            features[positions] == self_features[nodes]
        )
        adjusted_weights = weights[positions] - is_self_match
        is_shared = (adjusted_weights > 0) & (np.bincount(link_ids)[link_ids] > 1)
        yield nodes[is_shared], link_ids[is_shared], adjusted_weights[is_shared]


def resolve_block(mentions: pa.Table, teams: pa.Table) -> pa.Table:
    """Resolve mentions to persons (`RESOLVED_SCHEMA`) using each paper's features (`clues`).

    A paper's `weights` apply to its leading features. Any remaining features have weight 1.
    """
    num_mentions = len(mentions)
    papers = mentions["paper"].to_numpy()
    raw_given_ids = _ranks(mentions["given"])
    given_lengths = pc.utf8_length(mentions["given"]).to_numpy()
    name_keys = _factorize_pairs(
        _ranks(mentions["surname"]), _ranks(mentions["initial"])
    )
    is_full_name = given_lengths > 1

    expansion_ids = np.zeros(num_mentions, int)
    expansion_ids[name_keys[is_full_name]] = raw_given_ids[is_full_name]
    is_unambiguous = (
        _count_distinct_per_group(
            name_keys[is_full_name], raw_given_ids[is_full_name], num_mentions
        )
        == 1
    )
    given_ids = np.where(
        is_unambiguous[name_keys], expansion_ids[name_keys], raw_given_ids
    )
    cluster_ids = np.arange(num_mentions)
    candidates = np.flatnonzero(
        (given_lengths > 0) & (np.bincount(name_keys)[name_keys] > 1)
    )
    for nodes, link_ids, weights in _iter_shared_features(
        candidates, name_keys, mentions, teams
    ):
        given_by_link = np.full(link_ids.max(initial=0) + 1, -1)
        node_has_full_name = is_full_name[nodes]
        given_by_link.put(
            *_plurality_vote(
                link_ids[node_has_full_name],
                raw_given_ids[nodes[node_has_full_name]],
                None,
            )
        )
        vote_mask = ~node_has_full_name & (given_by_link[link_ids] >= 0)
        resolved_nodes, inferred_given_ids = _plurality_vote(
            nodes[vote_mask], given_by_link[link_ids[vote_mask]], weights[vote_mask]
        )
        given_ids[resolved_nodes] = inferred_given_ids
        link_ids = _factorize_pairs(link_ids, given_ids[nodes])
        cluster_ids[nodes] = label_local_components(
            num_mentions, nodes, nodes[top_k_indices(link_ids)][link_ids]
        )[nodes]

    full_name_ids = _factorize_pairs(name_keys, given_ids)
    paper_ids = np.unique(papers, return_inverse=True)[1]
    has_multiple_papers = (
        _count_distinct_per_group(cluster_ids, paper_ids, num_mentions) > 1
    )
    has_namesakes = (
        np.bincount(full_name_ids[has_multiple_papers], minlength=num_mentions) > 1
    )
    person_ids = _factorize_pairs(
        full_name_ids, np.where(has_namesakes[full_name_ids], cluster_ids, 0)
    )
    first_rows = top_k_indices(
        person_ids, _ranks(mentions["api_name"]), _ranks(mentions["api_id"])
    )[person_ids]
    names = mentions["name"]
    name_sort_keys = (
        given_lengths == 1,
        mentions["one_case"].to_numpy(),
        pc.utf8_length(names).to_numpy(),
    )
    return pa.table(
        {
            **{column: mentions[column] for column in ("api_name", "api_id", "name")},
            "first_api_name": mentions["api_name"].take(first_rows),
            "first_api_id": mentions["api_id"].take(first_rows),
            "surname": mentions["surname"],
            "given": mentions["given"].take(top_k_indices(raw_given_ids)[given_ids]),
            "person_name": names.take(
                top_k_indices(person_ids, *name_sort_keys, _ranks(names))[person_ids]
            ),
            "person_papers": _count_distinct_per_group(
                person_ids, paper_ids, num_mentions
            )[person_ids],
        }
    )
