"""R-tree self-join over count vectors that generates candidate pairs for a set similarity join.

Tokens are hashed into a few groups, and each set is represented by its vector of group counts
(Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020). The overlap
of two sets is at most the sum of their element-wise minima, and their union is at least the sum of
the maxima. The corners of two bounding boxes give both bounds for all the points they contain, so
whole subtrees can be pruned at once.

Large counts vary relatively little between sets and give loose bounds, so larger sets use more
groups. The tree indexes vectors folded to ``NUM_GROUPS`` groups, and the remaining candidate pairs
are filtered again at the finest resolution that both sets share.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from rxmill.llm.shingles import Similarity

NUM_GROUPS = 64
TOKENS_PER_GROUP = 8
FANOUT = 4
PAIR_BATCH_SIZE = 2048
COUNT_BATCH_SIZE = 2**21

# Point layout: tile, side and set size (which limit the comparisons), then the group counts.
TILE, SIDE, SIZE = range(3)
COUNT_DIMENSIONS = slice(3, None)
BOTH_SIDES = -1


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count a set's hashed tokens per group. The number of groups doubles as the set grows."""
    num_groups = max(NUM_GROUPS, 1 << (len(tokens) // TOKENS_PER_GROUP).bit_length())
    return np.bincount(
        tokens.view(np.int64) & (num_groups - 1), minlength=num_groups
    ).astype(np.int32)


def find_candidate_pairs(
    vectors: Sequence[np.ndarray],
    tiles: np.ndarray,
    sides: np.ndarray,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct index pairs of count vectors that pass the similarity bounds.

    Paired vectors must share a tile and be on opposite sides, unless their side is ``BOTH_SIDES``.
    """
    counts = _fold_vectors(vectors, NUM_GROUPS)
    points = np.column_stack([tiles, sides, counts.sum(axis=1), counts]).astype(
        np.int32
    )
    order = np.lexsort(points.T[SIZE + 2 :: -1])
    root_pair = np.zeros((2, 1), np.int32)
    pairs = np.hstack(
        [
            root_pair[:, :0],
            *_traverse_rtree(_build_rtree_levels(points[order]), root_pair, similarity),
        ]
    )
    pairs = order[pairs[:, pairs[0] < pairs[1]]]
    return tuple(pairs[:, _passes_finer_bounds(vectors, pairs, similarity)])


def _fold_vectors(vectors: Sequence[np.ndarray], num_groups: int) -> np.ndarray:
    return np.stack(
        [
            vector.reshape(-1, num_groups).sum(axis=0, dtype=np.int32)
            for vector in vectors
        ]
    )


def _passes_finer_bounds(
    vectors: Sequence[np.ndarray], pairs: np.ndarray, similarity: Similarity
) -> np.ndarray:
    shared_resolution = np.array([len(vector) for vector in vectors])[pairs].min(axis=0)
    is_candidate = shared_resolution == NUM_GROUPS
    for num_groups in np.unique(shared_resolution[~is_candidate]):
        pair_indices = np.flatnonzero(shared_resolution == num_groups)
        vector_indices = np.flatnonzero(np.bincount(pairs[:, pair_indices].ravel()))
        counts = _fold_vectors([vectors[index] for index in vector_indices], num_groups)
        for batch in np.array_split(
            pair_indices, len(pair_indices) * num_groups // COUNT_BATCH_SIZE + 1
        ):
            pair_counts = counts[np.searchsorted(vector_indices, pairs[:, batch])]
            overlap = pair_counts.min(axis=0).sum(axis=1)
            union = pair_counts.max(axis=0).sum(axis=1)
            is_candidate[batch] = similarity.holds(overlap, union)
    return is_candidate


def _build_rtree_levels(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the lower and upper corners of each level's bounding boxes, from leaves to root."""
    levels = [(points, points)]
    while len(levels[-1][0]) > 1:
        lower, upper = levels[-1]
        starts = np.arange(0, len(lower), FANOUT)
        levels.append(
            (np.minimum.reduceat(lower, starts), np.maximum.reduceat(upper, starts))
        )
    return levels


def _traverse_rtree(
    levels: list, pairs: np.ndarray, similarity: Similarity
) -> Iterator[np.ndarray]:
    """Recursively prune and expand top-level bounding box pairs, yielding candidate point pairs."""
    *child_levels, (lower, upper) = levels
    pairs = pairs[:, _boxes_may_match(lower, upper, pairs, similarity)]
    left, right = pairs
    overlap = np.minimum(
        upper[left, COUNT_DIMENSIONS], upper[right, COUNT_DIMENSIONS]
    ).sum(axis=1)
    union = np.maximum(
        lower[left, COUNT_DIMENSIONS], lower[right, COUNT_DIMENSIONS]
    ).sum(axis=1)
    pairs = pairs[:, similarity.holds(overlap, union)]
    if not child_levels:
        yield pairs
        return
    child_offsets = np.indices((FANOUT, FANOUT), np.int32).reshape(2, 1, -1)
    for start in range(0, pairs.shape[1], PAIR_BATCH_SIZE):
        children = (
            pairs[:, start : start + PAIR_BATCH_SIZE, None] * FANOUT + child_offsets
        ).reshape(2, -1)
        is_valid = (children[0] <= children[1]) & (
            children[1] < len(child_levels[-1][0])
        )
        yield from _traverse_rtree(child_levels, children[:, is_valid], similarity)


def _boxes_may_match(
    lower: np.ndarray, upper: np.ndarray, pairs: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return whether two boxes share a tile, are not confined to one side, and pass the size filter."""
    left, right = pairs
    min_side = np.minimum(lower[left, SIDE], lower[right, SIDE])
    max_side = np.maximum(upper[left, SIDE], upper[right, SIDE])
    smaller_size = np.minimum(upper[left, SIZE], upper[right, SIZE]).astype(np.int64)
    larger_size = np.maximum(lower[left, SIZE], lower[right, SIZE]).astype(np.int64)
    return (
        (upper[left, TILE] >= lower[right, TILE])
        & ((min_side != max_side) | (min_side == BOTH_SIDES))
        & similarity.holds(smaller_size, larger_size)
    )
