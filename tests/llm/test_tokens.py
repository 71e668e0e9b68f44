"""Test token IDs against whole-text tokenization, token file round trips, and sequence packing."""

import json
import mmap
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallydock.llm.elias_fano import EliasFano, encode
from tallydock.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from tallydock.llm.token_files import TokenFile, read_token_files, write_token_files
from tallydock.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    GERMAN_SYLLABLES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def encode_reference_ids(
    tokenizer_path: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def encode_in_chunks(tokenizer_path: str, texts: list[str | None]) -> list[list[int]]:
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(500)
    chunks = DocumentEncoder(tokenizer_path, 7)(batches)
    return [
        doc_tokens.tolist()
        for _, token_ids, counts in chunks
        for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_cache_does_not_change_token_ids(name):
    # Fuzz with random combinations of the characters and substrings that affect token boundaries.
    parts = [
        *"  \n\t\r\x0b\x1c\x85\xa0 　..,,!#*'-_=÷09aZsßÿÉİΣς×̸́中😀\x00",
        "'s",
        "'ll",
        "the",
        "Über",
    ]
    rng, parts = random.Random(4), [
        *parts,
        "<|endoftext|>",
        *map(chr, range(0xC0, 0x100, 3)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(
            f"a{chr(code_point)} {chr(code_point)}" for code_point in range(0x21, 0x250)
        ),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(10_000)]
    assert encode_in_chunks(
        resolve_tokenizer_path(name), texts
    ) == encode_reference_ids(resolve_tokenizer_path(name), texts, 7)


def test_unsupported_pre_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    tokenizer_config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tokenizer_path := tmp_path / "prefixed.json").write_text(
        json.dumps(tokenizer_config)
    )
    texts = ["one, two.\nthree", None]
    assert encode_in_chunks(str(tokenizer_path), texts) == encode_reference_ids(
        str(tokenizer_path), texts, 7
    )


@pytest.mark.parametrize(
    "values",
    [
        [0],
        [5],
        [0] * 700,
        [3, 3, 9],
        list(range(1000)),
        [0, 2**64 - 1],
        [*range(600), 10**15],
    ],
    ids=["zero", "one", "all equal", "few", "dense", "widest", "one long gap"],
)
def test_elias_fano_supports_random_access(values):
    encoded = encode(np.array(values, np.uint64))
    sequence = EliasFano(encoded + b"more")
    positions = np.random.default_rng(0).permutation(len(values))
    assert sequence.take(positions).tolist() == [
        values[position] for position in positions
    ]
    assert (len(sequence), sequence.size) == (len(values), len(encoded))
    with pytest.raises(IndexError):
        sequence.take(np.array([len(values)]))


def test_elias_fano_bits_per_value_are_close_to_log_of_mean_gap():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert 8 * len(encode(values)) / len(values) < np.log2(1000) + 2.5


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["two bytes", "four bytes"])
def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, end_id):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_words(rng, 3000),
        *(generate_words(rng, rng.randrange(90), GERMAN_SYLLABLES) for _ in range(200)),
    ]
    doc_ids = sorted(
        [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts) - 2)]
    )
    expected_tokens = encode_reference_ids(resolve_tokenizer_path(BYTES), texts, end_id)
    start_offsets = accumulate(map(len, expected_tokens), initial=0)

    docs_df = documents(spark, dict(zip(doc_ids, texts)))
    manifest_df = write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(BYTES), end_id, ids_per_file=2000
    )
    actual = collect_by_doc_id(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "ids"
    )
    assert {
        doc_id: (start, count, unpack_token_ids(packed_ids))
        for doc_id, (start, count, packed_ids) in actual.items()
    } == {
        doc_id: (start, len(token_ids), token_ids)
        for doc_id, start, token_ids in zip(doc_ids, start_offsets, expected_tokens)
    }

    mmap_tokens = []
    file_names = [row.file for row in manifest_df.orderBy("start").collect()]
    for file_name in file_names:
        with open(tmp_path / "tokens" / file_name, "rb") as stream:
            token_file = TokenFile(
                mmap.mmap(stream.fileno(), 0, access=mmap.ACCESS_READ)
            )
        mmap_tokens += [token_file[index].tolist() for index in range(len(token_file))]
    assert mmap_tokens == expected_tokens and len(file_names) > 12


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(6), 20
    lengths = [rng.randint(1, capacity) for _ in range(600)]
    gaps = []

    def compute_placement_cost(sequence_id: int, length: int) -> int:
        gap_counts = Counter(
            gap - length * (index == sequence_id) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(lengths, capacity)
    ):
        candidates = [
            (compute_placement_cost(index, length), gap)
            for index, gap in enumerate(gaps)
            if gap >= length
        ]
        if candidates:
            assert (
                compute_placement_cost(sequence_id, length),
                gaps[sequence_id],
            ) == min(candidates)
        else:
            assert sequence_id == len(gaps)
            gaps.append(capacity)
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_packing_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        pack_sum_of_squares([3, 9], 8)


def test_packing_preserves_all_tokens_with_high_utilization(spark):
    rng, capacity = random.Random(7), 128
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 127,
        "a " * 128,
        *(generate_words(rng, int(rng.expovariate(1 / 30))) for _ in range(1500)),
    ]
    pieces_df = split_into_pieces(
        documents(spark, texts), resolve_tokenizer_path(WORDS), 0, capacity
    )
    packed_df = pack_pieces(pieces_df, capacity, pieces_per_group=700)
    rows = packed_df.collect()

    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, unpack_token_ids(row.ids))
        for row in rows
    ) == [
        (
            doc_id,
            start // capacity,
            start,
            len(token_ids[start:][:capacity]),
            token_ids[start:][:capacity],
        )
        for doc_id, token_ids in enumerate(
            encode_reference_ids(resolve_tokenizer_path(WORDS), texts, 0)
        )
        for start in range(0, len(token_ids), capacity)
    ]
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += unpack_token_ids(row.ids)
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) < 1.02 * sum(row.length for row in rows) / capacity
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences
