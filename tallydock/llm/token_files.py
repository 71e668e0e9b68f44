"""Read and write a corpus as binary token id files that a trainer can memory-map.

The files are stored in ``<path>/tokens``. Each covers a range of document ids, in ascending order:

====================  ==========================================================================================
48 bytes              ``TOKENS01``, then as little-endian 64-bit integers: bytes per token id (2 or 4), number of
                      documents, number of token ids, first and last document id
token ids             the concatenated token ids of all its documents, unsigned and little-endian
Elias-Fano sequence   each document's start offset in the token ids, then the end offset of the last one
Elias-Fano sequence   each document's id minus the first document id
1 byte                a line feed
====================  ==========================================================================================

``<path>/manifest`` is a Parquet table with one row per file, recording the total number of tokens in all
preceding files. It is written last, so its presence marks the output as complete.

The files are written with Spark's text writer, hence the ``.txt`` extension. This supports any storage
that Spark does, and failed or duplicate task attempts leave no files behind.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.arrays import sizes_to_offsets, slice_by_size
from tallydock.llm.elias_fano import EliasFano, encode
from tallydock.llm.frames import (
    interim_space,
    compute_partition_count,
    session_setting,
    count_text_bytes,
)
from tallydock.llm.memory import with_memory_release
from tallydock.llm.texts import to_binary_array
from tallydock.llm.tokens import DocumentEncoder, prepare_for_encoding
from tallydock.operators.ordered_groups import OrderedGroups
from tallydock.workspace import materialize

_MAGIC = b"TOKENS01"
_HEADER = "<8s5q"
_HEADER_BYTES = struct.calcsize(_HEADER)
_FILE_METADATA_SCHEMA = (
    "file string, n_docs long, n_tokens long, first_doc_id long, last_doc_id long"
)

_TEXT_BYTES_PER_TASK = 64 << 20
_IDS_PER_BATCH = 1 << 18

# Keep Arrow batches small: several off-heap copies of each batch are held while passing it to the encoder.
_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "3m")


class TokenFile:
    """Zero-copy reader for one token file, backed by bytes or a memory map.

    Attributes:
        ids: the token ids of all documents in the file.
    """

    def __init__(self, content: bytes | memoryview):
        content = memoryview(content)
        magic, id_bytes, _, n_tokens, self._first_doc_id, _ = struct.unpack_from(
            _HEADER, content
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        self.ids = np.frombuffer(content, f"<u{id_bytes}", n_tokens, _HEADER_BYTES)
        index = content[_HEADER_BYTES + self.ids.nbytes :]
        self._boundaries = EliasFano(index)
        self._doc_ids = EliasFano(index[self._boundaries.size :])

    def __len__(self) -> int:
        return len(self._doc_ids)

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number`` in the file."""
        start, end = self.starts(np.array([number, number + 1]))
        return self.ids[start:end]

    def starts(self, indices: np.ndarray) -> np.ndarray:
        """Return the given documents' start offsets in ``ids``. Index ``len(self)`` gives the final end offset."""
        return self._boundaries.take(indices).view(np.int64)

    def doc_ids(self, indices: np.ndarray) -> np.ndarray:
        """Return the ids of the documents at the given indices."""
        return self._doc_ids.take(indices).view(np.int64) + self._first_doc_id


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    ids_per_file: int = 1 << 23,
) -> DataFrame:
    """Tokenize the texts, appending ``end_id`` to each, write them to a new directory and return the manifest.

    Whole documents are added to a file until it reaches ``ids_per_file`` tokens, so a very long text produces a
    larger file. Null or empty text is encoded as just ``end_id``. Duplicate texts are all written. Empty input
    gives an empty manifest. Rows with a null id are dropped and the rest are deduplicated by id (see
    ``deduplicate_by_id``). Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder(tokenizer_file, end_id)

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _group_chunks_by_file(encoder(batches), ids_per_file):
            yield pa.record_batch({"content": [_serialize_token_file(*zip(*parts))]})

    with interim_space(spark), session_setting(spark, *_BATCH_SIZE_CONF):
        docs = prepare_for_encoding(docs)
        partitioned = docs.repartitionByRange(
            compute_partition_count(
                spark, count_text_bytes(docs), _TEXT_BYTES_PER_TASK
            ),
            "doc_id",
        )
        contents = partitioned.sortWithinPartitions("doc_id").mapInArrow(
            with_memory_release(build_files), "content binary"
        )
        writer = contents.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(f"{path}/tokens", compression="none", lineSep="\n")

        headers = _files(spark, path).withColumn(
            "content", F.substring("content", 1, _HEADER_BYTES)
        )
        files = materialize(
            headers.mapInArrow(_parse_headers, _FILE_METADATA_SCHEMA), "token-files"
        ).withColumn("corpus", F.lit(0))
        files = (
            OrderedGroups.of(files, ["corpus"], ["first_doc_id"])
            .with_running_sum("end", F.col("n_tokens"))
            .rows()
        )
        files.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
            "corpus", "end"
        ).write.parquet(f"{path}/manifest")
    return _read_manifest(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` and ``file``.

    ``ids`` is binary, with each token id stored as a little-endian uint32.
    """
    schema = "file string, doc_id long, place long, n_tokens long, ids binary"
    docs = _files(spark, path).mapInArrow(with_memory_release(_read_documents), schema)
    joined = docs.join(_read_manifest(spark, path).select("file", "start"), "file")
    return joined.selectExpr(
        "doc_id", "start + place AS start", "n_tokens", "ids", "file"
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{path}/tokens").where("length > 0")
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_FILE_METADATA_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )


def _group_chunks_by_file(
    chunks: Iterator[tuple], ids_per_file: int
) -> Iterator[list[tuple]]:
    """Regroup chunks of encoded documents into one list of parts per output file."""
    parts, remaining = [], ids_per_file
    for doc_ids, ids, counts in chunks:
        ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
        while len(doc_ids):
            n_docs = np.searchsorted(sizes_to_offsets(counts)[:-1], remaining)
            n_tokens = counts[:n_docs].sum()
            parts.append((doc_ids[:n_docs], ids[:n_tokens], counts[:n_docs]))
            doc_ids = doc_ids[n_docs:]
            ids = ids[n_tokens:]
            counts = counts[n_docs:]
            remaining = remaining - n_tokens
            if remaining <= 0:
                yield parts
                parts, remaining = [], ids_per_file
    if parts:
        yield parts


def _serialize_token_file(
    doc_ids: tuple[np.ndarray], ids: tuple[np.ndarray], counts: tuple[np.ndarray]
) -> bytes:
    doc_ids = np.concatenate(doc_ids)
    boundaries = sizes_to_offsets(np.concatenate(counts))
    id_bytes = max(part.itemsize for part in ids)
    header = struct.pack(
        _HEADER, _MAGIC, id_bytes, len(doc_ids), boundaries[-1], doc_ids[0], doc_ids[-1]
    )
    body = (part.astype(f"<u{id_bytes}", copy=False) for part in ids)
    return b"".join(
        [
            header,
            *body,
            encode(boundaries),
            encode((doc_ids - doc_ids[0]).view(np.uint64)),
        ]
    )


def _parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        header_fields = np.array(
            [
                struct.unpack(_HEADER, header)[2:]
                for header in batch["content"].to_pylist()
            ]
        )
        names = ["file", "n_docs", "n_tokens", "first_doc_id", "last_doc_id"]
        yield pa.record_batch([batch["file"], *header_fields.T], names)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["file"], batch["content"]):
            file = TokenFile(content.as_buffer())
            starts = file.starts(np.arange(len(file) + 1))
            for chunk in slice_by_size(np.diff(starts), _IDS_PER_BATCH):
                offsets = starts[chunk.start : chunk.stop + 1]
                ids = to_binary_array(
                    file.ids[offsets[0] : offsets[-1]].astype("<u4"),
                    offsets - offsets[0],
                )
                yield pa.record_batch(
                    {
                        "file": pa.repeat(name, len(ids)),
                        "doc_id": file.doc_ids(np.arange(chunk.start, chunk.stop)),
                        "place": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids.cast(pa.binary()),
                    }
                )
