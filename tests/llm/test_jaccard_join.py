"""Tests for the Jaccard join against an all-pairs baseline, its R-tree and connected components."""

import itertools
import random

import numpy as np
import pytest

from rxmill.llm import count_tree, jaccard_join, tiles
from rxmill.llm.components import connected_components, local_connected_components
from rxmill.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from rxmill.llm.shingles import Similarity
from tests.helpers import to_multiset
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_df, numbered, random_text


def make_near_duplicates(seed, families, copies):
    """Generate families of texts by editing earlier members. All families start from a shared prefix."""
    rng, texts = random.Random(seed), []
    for family in range(families):
        members = [
            f"{random_text(0, 30)} {random_text(family + 1, rng.randrange(2, 120))}".split()
        ]
        for _ in range(copies):
            words = list(rng.choice(members))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                "xyXY", k=rng.randrange(3)
            )
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_rtree_returns_exactly_the_pairs_within_similarity_bound():
    rng = np.random.default_rng(1)
    similarity = Similarity(4, 85)
    centroids = rng.integers(0, 9, (6, count_tree.NUM_GROUPS))
    counts = centroids[rng.integers(0, 6, 300)] + rng.poisson(
        0.5, (300, count_tree.NUM_GROUPS)
    )
    tile_ids = rng.integers(0, 3, 300)
    sides = np.where(tile_ids == 1, count_tree.BOTH_SIDES, rng.integers(0, 2, 300))
    expected = [
        (a, b)
        for a, b in itertools.combinations(range(300), 2)
        if tile_ids[a] == tile_ids[b] and (sides[a] != sides[b] or tile_ids[a] == 1)
        if similarity.holds(counts[[a, b]].min(0).sum(), counts[[a, b]].max(0).sum())
    ]
    actual = zip(*count_tree.find_candidate_pairs(counts, tile_ids, sides, similarity))
    assert expected and sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_finer_count_vectors_distinguish_large_sets():
    tokens = np.random.default_rng(2).integers(0, 2**63, 70_000).astype(np.uint64)
    sets = [tokens[:32_000], tokens[:34_000], tokens[35_000:68_000]]
    vectors = [count_tree.count_vector(token_set) for token_set in sets]
    tiles_and_sides = np.zeros(3, int), np.full(3, count_tree.BOTH_SIDES)
    assert np.ravel(
        count_tree.find_candidate_pairs(vectors, *tiles_and_sides, Similarity())
    ).tolist() == [0, 1]


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(400), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:]),
    ]
    expected_roots = {
        node: min(component)
        for component in (nodes[:200], nodes[200:])
        for node in component
    }
    assert (
        dict(enumerate(local_connected_components(400, *np.array(edges).T)))
        == expected_roots
    )
    components_df = connected_components(
        make_df(spark, edges, node=corpora.LONG, root=corpora.LONG)
    )
    assert to_multiset(components_df) == to_multiset(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(4, 85), Similarity(1, 60)]
)
def test_clusters_and_degrees_match_brute_force(spark, similarity):
    rows = make_near_duplicates(1, families=20, copies=12)
    expected = brute_force.jaccard_components(rows, *similarity)
    assert to_multiset(
        cluster_near_duplicates(make_df(spark, rows), similarity)
    ) == to_multiset(expected)


def test_cluster_spanning_multiple_tiles_keeps_all_edges(spark):
    rows = make_near_duplicates(2, families=2, copies=150)
    with corpora.without_broadcasts(spark):
        actual = to_multiset(
            cluster_near_duplicates(
                make_df(spark, rows), Similarity(4, 85), block_weight=30_000
            )
        )
    expected = brute_force.jaccard_components(rows, 4, 85)
    assert actual == to_multiset(expected)
    deduped_df = drop_near_duplicates(
        make_df(spark, rows), Similarity(4, 85), block_weight=30_000
    )
    assert to_multiset(deduped_df) == to_multiset(
        rows[component_id] for component_id in {row[2] for row in expected}
    )


def test_deduplicating_dense_cluster_scales_linearly(spark, monkeypatch):
    tiled_dfs = []

    def deal_tiles_spy(*args):
        tiled_dfs.append(tiles.deal_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(jaccard_join, "deal_tiles", deal_tiles_spy)
    texts = [f"{random_text(1, 100)} {i}" for i in range(1000)]
    deduped_df = drop_near_duplicates(numbered(spark, texts), block_weight=40_000)
    assert to_multiset(deduped_df) == to_multiset([(0, texts[0])])
    assert sum(df.count() for df in tiled_dfs) < 3 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 23).split()
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "a b",
        "A\tB",
        "a b c",
    ]
    clustered_df = cluster_near_duplicates(
        numbered(spark, texts), Similarity(4, 85)
    ).orderBy("doc_id")
    assert [row.component_id for row in clustered_df.collect()] == [0, 0, 2, 3, 3, 5]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*corpora.edge_case_rows(), (11, random_text(3, 39_000))]
    docs_df = corpora.with_colliding_columns(make_df(spark, rows))
    assert to_multiset(cluster_near_duplicates(docs_df)) == to_multiset(
        brute_force.jaccard_components(rows, 5, 80)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [*rows[1:3], *rows[4:-1]]
    )
    corpora.assert_input_columns_preserved(deduped_df)
    with corpora.without_broadcasts(spark):
        assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(deduped_df)
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
