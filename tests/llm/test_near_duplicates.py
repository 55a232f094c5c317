"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from spendsift.llm import set_tiles
from spendsift.llm.chosen_path import ChosenPathForest
from spendsift.llm.components import connected_components
from spendsift.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spendsift.workspace import local_frame, scratch_tables
from tests.llm.corpus import (
    ODD_TEXTS,
    rows_by_doc_id,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, session_settings


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_duplicate_groups(texts, shingle_size):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for doc_id, words in words_by_doc.items()
    }
    edges = []
    for src, dst in combinations(shingles, 2):
        overlap = len(shingles[src] & shingles[dst])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[src]) + len(shingles[dst]) - overlap
        ):
            edges.append((src, dst))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": label,
            "kept": label == doc_id,
        }
        for doc_id, label in find_connected_components(shingles, edges).items()
    ]


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def apply_random_edits(text, edit_count, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), edit_count):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def test_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_tiles, "BLOCK_SETS", 16)
    rng = random.Random(1)
    duplicated_text = generate_text(1, 120)
    shared_prefix = generate_text(2, 100)
    texts = [
        *ODD_TEXTS * 2,
        *[duplicated_text] * 150,
        *(
            apply_random_edits(duplicated_text, rng.randint(1, 5), rng)
            for _ in range(200)
        ),
        *(
            f"{shared_prefix} {generate_text(seed, rng.randint(8, 30))}"
            for seed in range(100, 200)
        ),
        *(numbered_words("chain", 8 * step, 8 * step + 100) for step in range(40)),
        *(generate_text(seed) for seed in range(300, 400)),
    ]
    rng.shuffle(texts)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_rows(
            find_near_duplicates(make_documents_df(spark, texts), shingle_words=4)
        )
    assert_same_rows(actual, brute_force_duplicate_groups(dict(enumerate(texts)), 4))


def test_matches_pairs_at_jaccard_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(300):
        texts += [
            numbered_words(pair_id, 0, 104),
            numbered_words(pair_id, 0, 84 - pair_id % 2),
        ]
    actual = rows_by_doc_id(find_near_duplicates(make_documents_df(spark, texts)))
    assert [actual[2 * pair_id + 1]["kept"] for pair_id in range(300)] == [
        False,
        True,
    ] * 150


def test_preserves_null_ids_and_removes_duplicate_rows(spark):
    rows = [
        (None, generate_text(1)),
        (None, generate_text(1)),
        (5, generate_text(1)),
        (5, generate_text(1)),
        (6, generate_text(1)),
        (7, None),
        (8, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, find_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row["doc_id"] or 0 for row in collect_rows(deduplicated_df)) == [
        0,
        0,
        5,
        7,
        8,
    ]


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_tree_count_increases_with_recall_and_depth():
    configs = [(0.9, 3), (0.9, 9), (0.999, 9)]
    tree_counts = [
        ChosenPathForest(0.8, recall, depth=depth).tree_count()
        for recall, depth in configs
    ]
    assert (
        tree_counts == sorted(set(tree_counts))
        and ChosenPathForest(1.0).tree_count() == 1
    )
    with pytest.raises(ValueError):
        ChosenPathForest(0.8, recall=1)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (7, 7),
        (-1, -2),
        (-1, -2),
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark, "test") as store:
        actual = dict(
            connected_components(
                local_frame(spark, edges, "a long, b long"), store
            ).collect()
        )
    assert actual == {node: label for node, label in expected.items() if node != label}


def test_large_candidate_pool_is_tiled_and_emits_few_edges(spark):
    set_ids_df = spark.range(2_000).select(col("id").alias("set_id"))
    pools_df = set_ids_df.withColumns(
        {"pool": lit(0), "component": col("set_id"), "probing": col("set_id") < 50}
    )
    sets_df = set_ids_df.withColumns(
        {"size": lit(3), "elements": lit([1, 2, 3]).cast("array<long>")}
    )
    with scratch_tables(spark, "test") as store:
        edges = collect_rows(
            set_tiles.find_verified_links(pools_df, sets_df, 0.8, store)
        )
    tile_count = sum(edge["component"] == 1 for edge in edges)
    assert (
        tile_count >= 2_000 / set_tiles.BLOCK_SETS
        and len(edges) == 1_950 + 49 * tile_count
    )
