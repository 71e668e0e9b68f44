"""Test passage-level and byte-level deduplication against brute-force sliding-window references."""

import random
from collections import Counter
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm import fragments
from tallydock.llm.deep_shallow import rank_suffixes
from tallydock.llm.frames import interim_space
from tallydock.llm.repeated_bytes import _ByteWindows, remove_repeated_bytes
from tallydock.llm.repeated_passages import (
    _WordWindows,
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    GERMAN_SYLLABLES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_words,
    split_words,
)


def generate_overlapping_texts(seed: int) -> dict[int, str | None]:
    """Generate exact and near duplicates, shared passages, and (nearly) periodic texts, keyed by random IDs."""
    rng = random.Random(seed)
    base = generate_words(rng, 300, GERMAN_SYLLABLES)
    passage = generate_words(rng, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.replace(" ", " \n"),
        "ab " * 2500,
        "ab " * 90,
        "y" * 200,
        "z" * 201,
    ]
    texts += [replace_random_words(rng, base, rng.randint(1, 12)) for _ in range(25)]
    texts += [
        f"{generate_words(rng, rng.randint(0, 50))} {passage[rng.randrange(200) :]}\t{generate_words(rng, 9)}"
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices("01", [40, 1], k=300)) for _ in range(6)]
    texts += [generate_words(rng, rng.randint(10, 45)) * 3 for _ in range(6)] + [
        generate_words(rng, 200) for _ in range(10)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def find_marked_spans(mask: list[bool]) -> list[tuple[int, int]]:
    marked_runs = (
        [position for position, _ in run]
        for is_marked, run in groupby(enumerate(mask), lambda x: x[1])
        if is_marked
    )
    return [(run[0], run[-1] + 1) for run in marked_runs]


def covered(sequence, window_size: int, is_duplicate) -> list[bool]:
    mask = [False] * len(sequence)
    for start in range(len(sequence) - window_size + 1):
        if is_duplicate(sequence[start : start + window_size]):
            mask[start : start + window_size] = [True] * window_size
    return mask


@pytest.mark.parametrize(("window", "frequent_from"), [(13, 8192), (13, 4), (2, 8192)])
def test_passage_deduplication_matches_brute_force(spark, window, frequent_from):
    texts = generate_overlapping_texts(window + frequent_from)
    seen = set()
    expected = {}
    for doc_id, text in sorted(texts.items()):
        words = tuple(split_words(text))
        mask = covered(words, window, seen.__contains__)
        expected[doc_id] = (
            [word for word, is_removed in zip(words, mask) if not is_removed],
            len(words),
            sum(mask),
            find_marked_spans(mask),
        )
        seen |= {
            words[start : start + window] for start in range(len(words) - window + 1)
        }

    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), window, frequent_from=frequent_from
    )
    actual = collect_by_doc_id(
        deduplicated_df, "text", "n_words", "n_removed", "removed_spans"
    )
    assert {
        doc_id: (split_words(text), *rest) for doc_id, (text, *rest) in actual.items()
    } == expected


@pytest.mark.parametrize(("length", "frequent_from"), [(200, 8192), (200, 4), (21, 8)])
def test_byte_deduplication_matches_brute_force(spark, length, frequent_from):
    texts = generate_overlapping_texts(length + frequent_from)
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[start : start + length]
        for data in encoded_texts.values()
        for start in range(len(data) - length + 1)
    )
    expected = {}
    for doc_id, data in encoded_texts.items():
        mask = covered(data, length, lambda window: window_counts[window] > 1)
        expected[doc_id] = (
            len(data),
            sum(mask),
            find_marked_spans(mask),
            bytes(b for b, is_removed in zip(data, mask) if not is_removed),
        )

    deduplicated_df = remove_repeated_bytes(
        documents(spark, texts), length, frequent_from=frequent_from
    )
    assert (
        collect_by_doc_id(
            deduplicated_df, "n_bytes", "n_removed", "removed_spans", "kept"
        )
        == expected
    )


def test_passage_deduplication_preserves_whitespace_and_drops_emptied_documents(spark):
    texts = [
        "a b c",
        "x\ny a  b\nc z\n",
        "x  a b c\n",
        "a b c y",
        " a b c ",
        None,
        "",
        "p q r p q r",
    ]
    assert collect_by_doc_id(
        drop_repeated_passages(documents(spark, texts), 3), "text"
    ) == {
        0: "a b c",
        1: "x\ny z\n",
        2: "x\n",
        3: "y",
        5: None,
        6: "",
        7: "p q r p q r",
    }


def test_ignores_duplicates_shorter_than_window(spark):
    rng = random.Random(1)
    strings = [generate_words(rng, 60).replace(" ", "_") for _ in range(2)]
    passages = [generate_words(rng, 12), generate_words(rng, 13)]
    texts = [f"{delimiter}{strings[0][:199]}{delimiter}" for delimiter in "12"] + [
        f"{delimiter}{strings[1][:200]}{delimiter}" for delimiter in "34"
    ]
    docs_df = documents(
        spark,
        texts
        + [
            f"{delimiter} {passage} {delimiter}"
            for passage in passages
            for delimiter in "56"
        ],
    )
    assert collect_by_doc_id(
        remove_repeated_bytes(docs_df).where("n_removed > 0"), "n_removed"
    ) == {2: 200, 3: 200}
    assert collect_by_doc_id(
        remove_repeated_passages(docs_df).where("n_removed > 0"), "n_removed"
    ) == {7: 13}


@pytest.mark.parametrize(
    "windows", [_WordWindows(13, 3), _ByteWindows(200, 32)], ids=["words", "bytes"]
)
def test_frequent_phrase_does_not_cause_bucket_skew(spark, windows):
    rng = random.Random(2)
    phrase = generate_words(rng, 10 if windows.travel_alone else 26)
    texts = [
        f"{generate_words(rng, 12)} {phrase} {generate_words(rng, 12)}"
        for _ in range(1500)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})

    def get_max_bucket_size(frequent_ngrams: np.ndarray) -> int:
        fragment_table = pa.concat_tables(
            fragments._cut(windows, frequent_ngrams, 200, [batch])
        )
        return max(Counter(fragment_table["bucket"].to_pylist()).values())

    assert get_max_bucket_size(np.array([], np.uint64)) > 700
    assert (
        get_max_bucket_size(
            fragments._find_frequent_grams(documents(spark, texts), windows, 16)
        )
        < 120
    )


@pytest.mark.parametrize(
    "windows", [_WordWindows(13, 3), _ByteWindows(200, 32)], ids=["words", "bytes"]
)
def test_single_fragments_round_trip_and_compress_better_with_trained_dictionary(
    spark, windows
):
    rng = random.Random(3)
    trained_dictionary = fragments._train_compression_dictionary(
        documents(
            spark, [*EDGE_CASE_TEXTS, *(generate_words(rng, 150) for _ in range(300))]
        )
    )
    untrained_dictionary = fragments._train_compression_dictionary(
        documents(spark, [None, "", "a"])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_words(rng, 80, GERMAN_SYLLABLES),
        *(generate_words(rng, 200) for _ in range(40)),
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    fragment_table = pa.concat_tables(
        fragments._cut(windows, np.array([], np.uint64), 1 << 40, [batch])
    ).sort_by("bucket")

    def measure_compressed_size(dictionary: bytes) -> int:
        serialized = pa.table(
            fragments._serialize_fragments(fragment_table, dictionary)
        )
        assert fragments._deserialize_fragments(
            serialized, dictionary
        ) == fragment_table.drop_columns("bucket")
        return serialized["bodies"].nbytes

    assert measure_compressed_size(trained_dictionary) < 0.8 * measure_compressed_size(
        untrained_dictionary
    )


def test_fragment_serialization_memory_stays_below_twice_buffer_size():
    rng = random.Random(4)
    windows = _WordWindows(13, 3)
    texts = [
        " ".join(f"{rng.getrandbits(24):x}" for _ in range(400)) for _ in range(1500)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    generate_fragments = partial(
        fragments._cut, windows, np.array([], np.uint64), 200, [batch]
    )
    byte_sizes, row_counts = zip(
        *((table.nbytes, len(table)) for table in generate_fragments())
    )

    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []
    buckets = []
    num_deserialized = 0
    for serialized in fragments._merge_and_serialize(
        generate_fragments(), windows, b""
    ):
        memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
        buckets += serialized["bucket"].to_pylist()
        num_deserialized += len(
            fragments._deserialize_fragments(pa.table(serialized), b"")
        )
    assert buckets == list(range(200)) and num_deserialized == sum(row_counts)
    assert max(memory_samples) < 2 * sum(byte_sizes)


def test_limits_arrow_batch_size_and_restores_session_config(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"size": [batch.nbytes], "rows": [len(batch)]})
            for batch in batches
        )

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    docs_df = spark.range(0, 1000, 1, 1).selectExpr(
        "repeat(md5(string(id)), 400) AS text"
    )
    with interim_space(spark):
        batches = docs_df.mapInArrow(get_batch_sizes, "size long, rows long").collect()
    assert (
        sum(batch.rows for batch in batches) == 1000
        and max(batch.size for batch in batches) < 3 << 20
    )
    assert spark.conf.get(config_key) == original_value


@pytest.mark.parametrize("depth", [1, 7, 8, 16, 17, 200])
@pytest.mark.parametrize(
    "weights",
    [(1, 1, 1), (60, 1, 1), (1, 0, 0)],
    ids=["random", "long repeats", "one letter"],
)
def test_suffix_ranks_match_naive_sort(depth, weights):
    rng = random.Random(depth)
    data = bytes(rng.choices([0x61, 0x00, 0xFF], weights, k=1500))
    positions = np.arange(len(data) - depth - 8)
    group_ids = np.array([rng.randrange(2) for _ in positions])
    sort_keys = [
        (group_id, data[position : position + depth])
        for group_id, position in zip(group_ids, positions)
    ]
    min_rank_by_key = {
        key: rank for rank, key in reversed(list(enumerate(sorted(sort_keys))))
    }
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), positions, group_ids, depth)
    assert ranks.tolist() == [min_rank_by_key[key] for key in sort_keys]
