"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm.contraction import find_connected_components
from tallydock.llm.near_duplicates import (
    BLOCK_WEIGHT,
    drop_near_duplicates,
    group_near_duplicates,
)
from tallydock.llm.shingles import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_words,
    table,
    split_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWER))
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return {
        doc_id: (
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    }


@pytest.mark.parametrize(
    "block_weight", [BLOCK_WEIGHT, 8000], ids=["one block", "many blocks"]
)
def test_near_duplicate_groups_match_brute_force(spark, block_weight):
    rng = random.Random(block_weight)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A", "É", "one  two", "ONE\ntwo"]
    for length in (30, 140, 900):
        base = generate_words(rng, length)
        texts += [
            base.upper(),
            *(
                replace_random_words(rng, base, rng.randint(1, 1 + length // 25))
                for _ in range(25)
            ),
        ]
        # Build a transitive chain in which each text is a near duplicate of only its neighbours.
        for _ in range(12):
            texts.append(base := replace_random_words(rng, base, 1 + length // 50))
    boilerplate = generate_words(rng, 60)
    texts += [
        f"{boilerplate} {generate_words(rng, rng.randint(1, 40))}" for _ in range(30)
    ]
    texts = dict(zip(rng.sample(range(-900, 900), len(texts)), texts))

    groups_df = group_near_duplicates(
        documents(spark, texts), block_weight=block_weight
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(texts)


def test_jaccard_threshold_is_exact_and_inclusive(spark):
    def build_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{index}" for index in range(num_shingles + 4))

    shingle_counts = {"a": (4, 3), "b": (4, 2), "c": (4000, 3000), "d": (4000, 2999)}
    texts = [
        build_text(prefix, count)
        for prefix, pair in shingle_counts.items()
        for count in pair
    ]
    assert set(
        collect_by_doc_id(drop_near_duplicates(documents(spark, texts)), "text")
    ) == {0, 2, 3, 4, 6, 7}


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    def compute_candidate_mask(num_shared: int, num_unique: int) -> np.ndarray:
        sketch_args, similarity = [], Similarity(words=1)
        for side in "ab":
            texts = [
                " ".join(
                    f"{pair}-{n}{side * (n >= num_shared)}"
                    for n in range(num_shared + num_unique)
                )
                for pair in range(300)
            ]
            sketches = similarity.sketches(pa.array(texts))
            sketch_args += [
                similarity.sketch_rows(sketches.field("sketch")),
                sketches.field("n_shingles").to_numpy(),
            ]
        return similarity.may_link(*sketch_args)

    assert (
        compute_candidate_mask(600, 100).all()
        and compute_candidate_mask(120, 20).all()
        and compute_candidate_mask(6, 1).all()
    )
    assert (
        not compute_candidate_mask(200, 300).any()
        and not compute_candidate_mask(59, 10).any()
    )


@pytest.mark.parametrize("links_per_task", [10, 10**6])
def test_connected_components_merge_across_partitions(spark, links_per_task):
    node_ids = random.Random(18).sample(range(-99, 99), 40)
    paths = [node_ids[:24], node_ids[24:38], node_ids[38:]]
    edges_df = table(
        spark,
        [edge for path in paths for edge in zip(path, path[1:])] * 2,
        "node long, parent long",
    )
    components_df = find_connected_components(
        edges_df.repartition(3, "node"), links_per_task
    )
    assert sorted(components_df.collect()) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
