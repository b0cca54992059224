import itertools
import random

import numpy as np
import pytest

from feira.llm import near_dedup
from feira.llm.near_dedup import (
    ChosenPathConfig,
    _generate_candidates,
    drop_near_duplicates,
    group_near_duplicates,
)
from feira.llm.shingles import (
    NUM_MINHASHES,
    symmetric_difference_lower_bounds,
    compute_sketch,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    connected_components,
    words_of,
)
from tests.support import executed_plan, collect_dicts, collect_tuples


def shingles(text, shingle_size):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_dedup(texts, shingle_size, threshold_pct):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for i, j in itertools.combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[i] & shingle_sets[j]))
        and 100 * overlap >= threshold_pct * len(shingle_sets[i] | shingle_sets[j])
    ]
    labels = connected_components(range(len(shingle_sets)), edges)
    return [
        (node, len(shingle_sets[node]), label, node == label)
        for node, label in sorted(labels.items())
    ]


def perturb_text(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force(spark, small_dir):
    numbers = [str(number) for number in range(22)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(row["text"] for row in read_sample_rows(small_dir, "documents")),
    ]
    texts += [
        "TWO words",
        "É",
        "é",
        generate_text(1, 50_000),
        f"{generate_text(1, 50_000)} end",
        generate_text(1, 30_000),
    ]
    # Sharing 17 of 20 shingles exactly meets the Jaccard threshold; 16 of 20 falls below it.
    texts += [" ".join(tokens) for tokens in (numbers, numbers[:19], numbers[4:])]
    grouped = group_near_duplicates(
        create_documents_df(spark, enumerate(texts)), ChosenPathConfig(3, 85)
    )
    assert collect_tuples(grouped) == brute_force_dedup(texts, 3, 85)


def test_many_borderline_duplicates_match_brute_force(spark):
    rng = random.Random(0)
    original = generate_text(2, 200)
    texts = [
        perturb_text(rng, original, rng.choice([1, 2, 4, 4, 5, 6])) for _ in range(240)
    ]
    texts += list(
        itertools.accumulate(
            range(8),
            lambda text, _: perturb_text(rng, text, 4),
            initial=generate_text(3, 200),
        )
    )
    expected = brute_force_dedup(texts, 5, 80)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 200
    small_node_config = ChosenPathConfig(leaf_size=12, block_size=12)
    assert (
        collect_tuples(
            group_near_duplicates(
                create_documents_df(spark, enumerate(texts)), small_node_config
            )
        )
        == expected
    )


def test_parity_bitmaps_give_tight_lower_bound_on_symmetric_difference(spark):
    rng = random.Random(1)
    texts = [
        perturb_text(rng, generate_text(4, num_words), 8)
        for num_words in (480, 500, 520, 540)
    ]
    sketches = (
        create_documents_df(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(compute_sketch("text", 3)["parity"].alias("parity"))
    )
    parities = [row["parity"] for row in collect_dicts(sketches)]
    bounds = symmetric_difference_lower_bounds(parities, parities)
    for i, j in itertools.product(range(4), repeat=2):
        difference = len(shingles(texts[i], 3) ^ shingles(texts[j], 3))
        assert 0.8 * difference <= bounds[i, j] <= difference


def test_higher_recall_requires_more_trees():
    assert ChosenPathConfig(percent=100).trees == 1
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig(recall=0.999).trees
        < ChosenPathConfig(percent=50).trees
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(5, 100)
    docs = create_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, f"{text} more"),
            (None, text),
            (3, None),
            (4, None),
            (5, "own"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id") == [(None,), (1,), (3,), (4,), (5,)]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(group_near_duplicates(create_documents_df(spark, []))) == []


def test_large_groups_of_exact_and_near_duplicates_are_not_split(spark):
    rng = random.Random(2)
    texts = (
        [generate_text(6, 60)] * 400
        + [perturb_text(rng, generate_text(7, 200), 1) for _ in range(400)]
        + [None] * 200
    )
    grouped = collect_tuples(
        group_near_duplicates(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "component_id",
    )
    assert grouped == list(enumerate([0] * 400 + [400] * 400 + list(range(800, 1000))))


def test_duplicate_ids_count_once_towards_candidate_limit(spark):
    text = generate_text(8, 200)
    rows = [
        (doc_id, f"{text} {suffix}")
        for doc_id in range(6)
        for suffix in ("same", "same", "other")
    ]
    sketches = create_documents_df(spark, rows).select(
        "doc_id", compute_sketch("text", 5).alias("set")
    )
    tile = sketches.selectExpr(
        "doc_id",
        "doc_id AS label",
        "set.*",
        "0 AS leaf",
        "0 AS block",
        "0 AS first",
        "0 AS second",
    )
    assert collect_tuples(
        _generate_candidates(tile, 80, 4).where("doc_id = 0"), "partner"
    ) == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("percent", [80, 85])
def test_meets_target_recall_when_trees_share_minhashes(percent):
    config = ChosenPathConfig(percent=percent)
    match_rates = (
        np.random.default_rng(0).binomial(NUM_MINHASHES, percent / 100, 1_000_000)
        / NUM_MINHASHES
    )
    second_child_prob = 100 / percent - 1
    collision_prob = 1.0
    for _ in range(config.levels_per_step * config.max_steps):
        collision_prob = 1 - (1 - match_rates * collision_prob) * (
            1 - second_child_prob * match_rates * collision_prob
        )
    assert (
        np.mean((1 - collision_prob) ** config.trees)
        <= 1 - config.recall
        < np.mean((1 - collision_prob) ** (config.trees - 1))
    )


@pytest.mark.parametrize("crowd", [2, 2000])
def test_nodes_are_salted_only_when_skewed(spark, crowd):
    frontier = spark.range(4000).selectExpr(
        f"if(id < {crowd}, 0, id) AS node", "id AS doc_id"
    )
    shared_nodes = near_dedup._shared_nodes(frontier)
    assert collect_tuples(shared_nodes, "doc_id", "members") == [
        (doc_id, crowd) for doc_id in range(crowd)
    ]
    assert ("_salt" in executed_plan(shared_nodes)) == (crowd == 2000)


def test_tiling_skips_salted_join_with_few_large_leaves(spark, monkeypatch):
    leaves = spark.range(60).selectExpr(
        "if(id < 40, 0, id DIV 2) leaf", "id doc_id", "id label", "id % 2 = 0 inside"
    )
    tiles = near_dedup._build_remaining_tiles(leaves, 10)
    assert "_salt" not in executed_plan(tiles)
    assert collect_tuples(tiles.where("leaf = 20"), "doc_id", "first", "second") == [
        (40, 0, 1),
        (41, 0, 0),
        (41, 0, 1),
    ]
    monkeypatch.setattr(near_dedup, "SALTED_KEYS", 0)
    assert collect_tuples(
        near_dedup._build_remaining_tiles(leaves, 10)
    ) == collect_tuples(tiles)
