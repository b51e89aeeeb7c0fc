from random import Random

import numpy as np
import pytest

from starmill.llm import hyperminhash, linking, queries
from starmill.llm.arrays import Ragged, sizes_to_offsets
from starmill.llm.components import connected_components
from starmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from starmill.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    find_connected_components,
    edited,
    create_documents_df,
    generate_prose,
    read_sample_texts,
    shingles,
    brute_force_components,
    words,
    write_documents,
)


def assert_matches_brute_force(result_df, texts_by_id: dict, threshold_percent: int):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    components = brute_force_components(shingle_sets, threshold_percent)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def build_sketches(*hash_sets):
    ragged = Ragged(
        np.concatenate(hash_sets),
        sizes_to_offsets([len(hashes) for hashes in hash_sets]),
    ).as_sets()
    return hyperminhash.sketch(ragged), ragged.sizes()


def test_groups_match_brute_force(spark, tmp_path, tiny_dir):
    base_words = [f"w{i}" for i in range(104)]
    boundary_texts = [
        " ".join(base_words),
        " ".join(base_words[:89]),
        " ".join(base_words[16:]),
        "One two",
        "one\tTWO",
        "É",
        "é",
    ]
    texts = read_sample_texts(tiny_dir) + EDGE_CASE_TEXTS * 2 + boundary_texts
    result_df = queries.near_duplicate_groups(spark, write_documents(tmp_path, texts))
    assert_matches_brute_force(result_df, dict(enumerate(texts)), 85)


def test_splitting_large_clusters_into_blocks_preserves_components(spark, scratch):
    base_words = words(1, 200)
    cluster = [edited(base_words, seed, seed % 7) for seed in range(150)]
    outlier_pairs = [
        edited(edited(base_words, seed // 2, 8), seed, 1) for seed in range(200, 220)
    ]
    chain = [words(2, 150)]
    for seed in range(40):
        chain.append(edited(chain[-1], seed, 2))
    templated = [base_words[:150] + words(seed, 40) for seed in range(300, 340)]
    texts = [
        " ".join(doc_words) for doc_words in cluster + outlier_pairs + chain + templated
    ]
    texts_by_id = dict(zip(Random(3).sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicates(
        create_documents_df(spark, texts_by_id.items()),
        scratch,
        SimilarityConfig(85),
        block_docs=8,
    )
    assert_matches_brute_force(result_df, texts_by_id, 85)


def test_keeps_lowest_id_per_group_with_duplicate_rows_and_null_ids(spark, scratch):
    text = " ".join(words(1, 50))
    other_text = " ".join(words(2, 50))
    docs = create_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, text),
            (2, text),
            (None, text),
            (3, other_text),
            (4, None),
            (5, None),
        ],
    )
    retained_ids = [row.doc_id for row in drop_near_duplicates(docs, scratch).collect()]
    assert sorted(retained_ids, key=str) == [1, 1, 3, 4, 5, None]


@pytest.mark.parametrize("size", [20, 300, 50_000])
def test_jaccard_estimates_and_register_match_rates_are_unbiased(size):
    rng = np.random.default_rng(size)
    estimates = []
    match_rates = []
    for _ in range(40):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        registers, sizes = build_sketches(
            hashes[: size * 9 // 10], hashes[size // 10 :]
        )
        estimates.append(
            hyperminhash.JaccardEstimator(registers, sizes).jaccard(0, np.array([1]))[0]
        )
        match_rates.append(np.mean(registers[0] == registers[1]))
    assert [np.mean(estimates), np.mean(match_rates)] == pytest.approx(
        [0.8, 0.8], abs=0.015
    )


def test_bias_correction_matches_random_register_collision_rate():
    registers, sizes = build_sketches(
        *np.random.default_rng(1).integers(0, 2**64, (300, 5000), np.uint64)
    )
    mean_collisions = np.mean(
        [
            (registers == np.roll(registers, shift, 0)).sum(axis=1)
            for shift in range(1, 150)
        ]
    )
    half_matching_registers = np.stack(
        [registers[0], np.where(np.arange(256) < 128, registers[0], registers[0] ^ 1)]
    )
    estimate = hyperminhash.JaccardEstimator(
        half_matching_registers, sizes[:2]
    ).jaccard(0, np.array([1]))[0][0]
    assert (128 - 256 * estimate) / (1 - estimate) == pytest.approx(
        mean_collisions, rel=0.1
    )


def test_connected_components_on_path_star_and_random_graphs(spark, scratch):
    rng = Random(1)
    path_nodes = rng.sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, node) for node in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    rows = collect_by_id(
        connected_components(
            create_local_df(spark, edges, "id long, other long"), scratch
        )
    )
    expected = {
        node: component_id
        for node, component_id in find_connected_components(range(300), edges).items()
        if node != component_id
    }
    assert {node: row.component_id for node, row in rows.items()} == expected


def test_two_stage_fan_out_replicates_anchor_to_every_block(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(linking, "_BLOCKS_PER_FAN", 2)
    monkeypatch.setattr(
        linking, "_link_tiles", lambda *_: pytest.fail("A block lacked its anchor")
    )
    texts = [
        *(f"{generate_prose('family', 40)} own{i}" for i in range(40)),
        generate_prose("other", 40),
    ]
    rows = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), scratch, block_docs=6
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == dict.fromkeys(
        range(40), 0
    ) | {40: 40}
