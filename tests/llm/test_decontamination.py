"""Test greedy string tiling and benchmark contamination detection against brute-force references."""

import random
import re

import pytest

from tallydock.llm.decontamination import (
    _select_join_seeds,
    drop_contaminated,
    flag_contamination,
)
from tallydock.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    GERMAN_SYLLABLES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_words,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i: int, d: int) -> int:
        length = 0
        while (
            i + length < len(item)
            and d + length < len(doc)
            and None is not item[i + length] == doc[d + length]
        ):
            length += 1
        return length

    while item and doc:
        neg_length, i, d = min(
            (-get_match_length(i, d), i, d)
            for i in range(len(item))
            for d in range(len(doc))
        )
        if -neg_length < min_match:
            break
        tiles.append((i, d, -neg_length))
        item[i : i - neg_length] = doc[d : d - neg_length] = [None] * -neg_length
    return tiles


def brute_force_contamination(
    texts: list[str | None], items: list[str]
) -> dict[int, tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").casefold())

    expected = {}
    for doc_id, text in enumerate(texts):
        tilings = [
            reference_greedy_tiling(tokenize(item), tokenize(text), 4) for item in items
        ]
        matches = [
            (
                item_id,
                sum(tile[2] for tile in tiles) / len(tokenize(items[item_id])),
                tiles,
            )
            for item_id, tiles in enumerate(tilings)
        ]
        matches = sorted(
            (match for match in matches if match[1] >= 0.5), key=lambda match: -match[1]
        )
        expected[doc_id] = (
            (True, *matches[0][:2], matches) if matches else (False, None, 0.0, [])
        )
    return expected


def collect_contamination_results(
    spark, texts: list[str | None], items: list[str]
) -> dict[int, tuple]:
    flagged_df = flag_contamination(
        documents(spark, texts), table(spark, list(enumerate(items)), ITEMS_SCHEMA)
    )
    return collect_by_doc_id(
        flagged_df, "contaminated", "item_id", "coverage", "matches"
    )


@pytest.mark.parametrize("min_match", [1, 2, 3])
def test_greedy_tiling_matches_reference(min_match):
    rng = random.Random(min_match)
    for _ in range(200):
        item, doc = (
            rng.choices([-7, 0, 2**62], [8, 2, 1], k=rng.randrange(40))
            for _ in range(2)
        )
        assert find_greedy_tiles(item, doc, min_match) == reference_greedy_tiling(
            item, doc, min_match
        )


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    items = [
        generate_words(rng, rng.randint(12, 40), GERMAN_SYLLABLES) for _ in range(6)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for item in items * 5:
        words = replace_random_words(rng, item, rng.randrange(5)).split()
        step = rng.randint(3, 9)
        parts = [
            " ".join(words[start : start + step])
            for start in range(0, len(words), step)
        ] + [generate_words(rng, 20)]
        texts.append(" — ".join(rng.sample(parts, len(parts) - rng.randrange(2))))
    texts += [f"«{items[0].upper()}»", f"{items[2]}, {items[1]}"]

    expected = brute_force_contamination(texts, items)
    assert collect_contamination_results(spark, texts, items) == expected
    assert (
        10
        < sum(row[0] for row in expected.values())
        < len(texts) - len(EDGE_CASE_TEXTS)
    )


def test_contamination_with_shared_template_matches_brute_force(spark):
    rng = random.Random(4)
    prefix = generate_words(rng, 7)
    suffix = generate_words(rng, 5)
    questions = [generate_words(rng, length).split() for length in range(1, 25)]
    items = [" ".join([prefix, *question, suffix]) for question in questions]
    texts = [prefix, suffix, f"{suffix} {prefix}"]
    texts += [
        " ".join([prefix, *question[:num_words]])
        for question in questions[::2]
        for num_words in (1, 4, 9)
    ]
    texts += [" ".join([suffix, prefix, *question[:2]]) for question in questions[10:]]

    expected = brute_force_contamination(texts, items)
    assert collect_contamination_results(spark, texts, items) == expected
    assert [len(expected[doc_id][3]) for doc_id in range(3)] == [2, 0, 12]


def test_join_seeds_exclude_template_below_coverage_threshold(spark):
    template = [-1, -2, -3, -4, -5, -6]
    seeds_by_item = {
        item: [*template, *range(100 * item, 100 * item + 11)] for item in range(30)
    }
    rows = [
        (item, 20, position, seed)
        for item, seeds in seeds_by_item.items()
        for position, seed in enumerate(seeds)
    ]
    join_seeds = _select_join_seeds(
        table(spark, rows, "item long, n_tokens int, place int, seed long"), 4, 0.5
    ).collect()
    assert sorted(row.seed for row in join_seeds) == [
        seed for *_, seed in rows if seed not in template
    ]
    assert {row.granted for row in join_seeds} == {9}


def test_detects_reordered_halves_and_handles_edge_case_items(spark):
    item = "a b c d e f g h i j"
    benchmark_df = table(
        spark,
        [(1, item), (1, item), (None, "p q r s"), (2, None), (3, ""), (4, "x y z")],
        ITEMS_SCHEMA,
    )
    texts = [
        "f g h i j. Then: a b c d e",
        "a b c d e",
        "a b c d",
        "a b c x d e f x g h i",
        "p q r s",
        "x y z",
        None,
    ]
    assert set(
        collect_by_doc_id(
            drop_contaminated(documents(spark, texts), benchmark_df), "text"
        )
    ) == {2, 3, 5, 6}


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b c d e"]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
