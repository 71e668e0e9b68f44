"""Test the line-level CRF against brute-force enumeration, and the quality classifier on held-out documents."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm.chain_crf import forward_backward
from tallydock.llm.line_features import FEATURES, extract_line_features
from tallydock.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import (
    ENGLISH_SYLLABLES,
    GERMAN_SYLLABLES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_low_quality_text,
    generate_sentences,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def labelled(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    bodies = [
        (
            generate_sentences(
                rng, 4, rng.choice([ENGLISH_SYLLABLES, GERMAN_SYLLABLES])
            )
            if label
            else generate_low_quality_text(rng, 6)
        )
        for label in labels
    ]
    return [
        f"{body}\nAll rights reserved." if rng.random() < 0.3 else body
        for body in bodies
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = labelled(8, 400)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, labels[1]),
        (10**6, 0),
        (400, 1),
        (401, 0),
    ]
    docs_df = documents(spark, [*texts, None, ""])
    return fit_quality_model(
        docs_df, table(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-1.5, 0.0, 2.5])
def test_marginals_match_brute_force(coupling):
    line_counts = np.array([3, 0, 1, 6, 2, 0])
    potentials = np.random.default_rng(0).normal(0, 2, line_counts.sum())
    positive_marginals, agreement_marginals = [], []
    for doc_potentials in filter(len, np.split(potentials, np.cumsum(line_counts))):
        labellings = np.array(list(product([0, 1], repeat=len(doc_potentials))))
        agreement_mask = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(
            labellings @ doc_potentials + coupling * agreement_mask.sum(axis=1)
        )
        positive_marginals += [*weights @ labellings / weights.sum()]
        agreement_marginals += [*weights @ agreement_mask / weights.sum(), 0]
    np.testing.assert_allclose(
        forward_backward(potentials, coupling, line_counts),
        [positive_marginals, agreement_marginals],
        atol=1e-12,
    )


def test_line_features_match_hand_computed_values():
    features, line_lengths, line_counts = extract_line_features(
        pa.array([None, "\n Go go go 12#é!\n\nGo go go", " "])
    )
    assert (line_lengths.tolist(), line_counts.tolist()) == ([11, 6], [0, 2, 0])
    first, second = (dict(zip(FEATURES, line)) for line in features)
    expected_squares = {
        "capitals": 1 / 11,
        "digits": 2 / 11,
        "symbols": 1 / 11,
        "short_words": 3 / 4,
        "doubled_words": 1 / 4,
    }
    assert {name: first[name] ** 2 for name in expected_squares} == pytest.approx(
        expected_squares
    )
    assert (
        first["starts_with_capital"],
        first["ends_a_sentence"],
        second["ends_a_sentence"],
    ) == (1, 1, 0)
    assert (
        first["repeated_phrases"],
        second["repeated_phrases"] ** 2,
    ) == pytest.approx((0, 1 / 3))


def test_line_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "b b b", "b b b", *labelled(9, 10)[0] * 2]
    unbatched_features = np.vstack(
        [extract_line_features(pa.array([text], pa.string()))[0] for text in texts]
    )
    np.testing.assert_array_equal(
        extract_line_features(pa.array(texts))[0], unbatched_features
    )


def test_classifies_held_out_documents(spark, model):
    texts, labels = labelled(10, 300)
    retained_texts = collect_by_doc_id(
        drop_low_quality(documents(spark, texts), model), "text"
    )
    assert (
        np.mean(
            [(doc_id in retained_texts) == label for doc_id, label in enumerate(labels)]
        )
        >= 0.99
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(11)
    text = f"{generate_sentences(rng, 6)}\n{generate_low_quality_text(rng, 6)}"
    scores = collect_by_doc_id(
        score_quality(documents(spark, [text, None, " \n"]), model),
        "score",
        "line_scores",
    )
    score, line_scores = scores.pop(0)
    assert min(line_scores[:4]) > 0.8 and max(line_scores[-4:]) < 0.2
    assert score == pytest.approx(
        np.average(
            line_scores,
            weights=[len(line.replace(" ", "")) for line in text.split("\n")],
        )
    )
    assert scores == {1: (0.0, []), 2: (0.0, [])}


@pytest.mark.parametrize("bound", [{"max_documents": 0}, {"max_lines": 3}])
def test_model_without_training_data_keeps_all_documents(spark, bound):
    texts, labels = labelled(12, 20)
    docs_df = documents(spark, texts)
    model = fit_quality_model(
        docs_df, table(spark, [*enumerate(labels)], LABELS_SCHEMA), **bound
    )
    assert drop_low_quality(docs_df, model).count() == 20
