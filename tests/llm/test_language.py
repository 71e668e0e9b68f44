"""Test PPM code lengths against a reference coder, and language identification on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallydock.llm.language import fit_language_model, identify_language
from tallydock.llm.ppm import START_SYMBOL
from tests.llm.corpus import (
    ENGLISH_SYLLABLES,
    GERMAN_SYLLABLES,
    RUSSIAN_SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_words,
    table,
)

LABELLED_SCHEMA = "lang string, text string"
LANGUAGES = {"en": ENGLISH_SYLLABLES, "de": GERMAN_SYLLABLES, "ru": RUSSIAN_SYLLABLES}


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_byte_contexts(text: str):
        data = bytes([START_SYMBOL] * order) + text.encode()
        for position in range(order, len(data)):
            yield data[position], [
                data[position - length : position] for length in range(order, -1, -1)
            ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for byte, contexts in (
        pair
        for training_text in training_texts
        for pair in iter_byte_contexts(training_text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for byte_counts in (
            counts_by_context[context]
            for context in contexts
            if context in counts_by_context
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_coder(spark, order):
    rng = random.Random(order)
    training_texts = ["e", "th", "", *(generate_words(rng, 30) for _ in range(20))]
    texts = [
        "e",
        "z",
        "an",
        training_texts[5],
        generate_words(rng, 50),
        generate_words(rng, 20, GERMAN_SYLLABLES),
        generate_words(rng, 5, RUSSIAN_SYLLABLES),
    ]
    model = fit_language_model(
        table(spark, [("en", text) for text in training_texts], LABELLED_SCHEMA), order
    )
    assert collect_by_doc_id(
        identify_language(documents(spark, texts), model), "bits"
    ) == pytest.approx(
        {
            doc_id: compute_reference_bits(training_texts, text, order)
            for doc_id, text in enumerate(texts)
        }
    )


@pytest.mark.parametrize("max_grams", [300, 10**6])
def test_identifies_held_out_texts_and_probabilities_sum_to_one(spark, max_grams):
    rng = random.Random(13)
    training_rows = [
        (lang, generate_words(rng, 60, syllables))
        for lang, syllables in LANGUAGES.items()
        for _ in range(20)
    ]
    model = fit_language_model(
        table(
            spark,
            [*training_rows, (None, "x"), ("xx", None), ("yy", "")],
            LABELLED_SCHEMA,
        ),
        3,
        max_grams,
    )
    languages = rng.choices(list(LANGUAGES), k=200)
    predictions_df = identify_language(
        documents(
            spark, [generate_words(rng, 4, LANGUAGES[lang]) for lang in languages]
        ),
        model,
    )
    assert collect_by_doc_id(predictions_df.where("score > 0.9"), "lang_pred") == dict(
        enumerate(languages)
    )

    assert list(model.trees) == sorted(LANGUAGES)
    for context in (b"the", b"ung", b"?!e", b"???"):
        ngrams = (int.from_bytes(b"\x01" + context, "big") << 8) + np.arange(256)
        assert [
            np.exp2(-tree.code_lengths(ngrams)).sum() for tree in model.trees.values()
        ] == pytest.approx([1, 1, 1])


def test_handles_ties_texts_without_letters_and_empty_model(spark):
    docs_df = documents(spark, ["same", None, "", "12 + 3 = 😀", "中"])
    tied_model = fit_language_model(
        table(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    undetermined = dict.fromkeys(range(5), ("und", 0.0))
    assert collect_by_doc_id(
        identify_language(docs_df, tied_model), "lang_pred", "score"
    ) == undetermined | {0: ("a", 0.5), 4: ("a", 0.5)}
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        collect_by_doc_id(identify_language(docs_df, empty_model), "lang_pred", "score")
        == undetermined
    )
