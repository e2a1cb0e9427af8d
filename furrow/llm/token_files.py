"""Packed token files: every id takes the fewest bits that hold the vocabulary.

A file is ``HEADER``, then blocks of ``BLOCK`` ids (the last may be shorter),
then an index: the documents' ids and the places where they end, as 64-bit
integers.  Full blocks are equally long, so the block of any token is found by
a multiplication and unpacked alone, by numpy.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.shared_files import new_file, open_filesystem
from furrow.llm.words import library_encoder
from furrow.sources.sinks import new_run_folder
from furrow.sources.tables import read_table

HEADER = "<8sIIQQ"  # magic, bits per id, ids per block, ids, documents
MAGIC = b"IDBLOCKS"
BLOCK = 1 << 16
FILES = "path string, n_docs long, n_tokens long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (32-bit) as a stream of ``bits`` bits each, high bit first, padded to whole bytes."""
    data = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:  # whole bytes need no single bits
        return data[:, 4 - bits // 8 :].tobytes()
    each = np.unpackbits(data, axis=1)
    return np.packbits(each[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of a packed stream, as little-endian 32-bit integers."""
    if bits % 8 == 0:
        whole = np.zeros((n, 4), np.uint8)
        whole[:, 4 - bits // 8 :] = np.frombuffer(data, np.uint8, n * bits // 8).reshape(n, -1)
        return whole.view(">u4").ravel().astype("<u4")
    each = np.zeros((n, 32), np.uint8)
    each[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits).reshape(n, bits)
    return np.packbits(each, axis=1).view(">u4").ravel().astype("<u4")


class TokenFile:
    """Random access to one packed file."""

    def __init__(self, uri: str):
        files, path = open_filesystem(uri)
        self.file = files.open_input_file(path)
        magic, self.bits, self.block, self.n_tokens, self.n_docs = struct.unpack(HEADER, self.file.read(struct.calcsize(HEADER)))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a packed token file")
        packed = self.n_tokens // self.block * self._size(self.block) + self._size(self.n_tokens % self.block)
        self.file.seek(struct.calcsize(HEADER) + packed)
        index = np.frombuffer(self.file.read(16 * self.n_docs), "<i8")
        self.doc_ids, self.ends = index[: self.n_docs], index[self.n_docs :]

    def _size(self, n: int) -> int:
        return (n * self.bits + 7) // 8

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, reading only the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block
        parts = []
        for k in range(first, last + 1):
            n = min(self.block, self.n_tokens - k * self.block)
            self.file.seek(struct.calcsize(HEADER) + k * self._size(self.block))
            parts.append(unpack(self.file.read(self._size(n)), self.bits, n))
        return np.concatenate(parts)[start - first * self.block : stop - first * self.block]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, bits: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> list[tuple[str, int, int]]:
    """Encode ``docs`` into packed files under ``folder``, in ascending order of ``key`` (NULL first).

    Every document's ids are followed by ``end_id``; a NULL text is an empty
    one.  Returns each file's path, documents and tokens, in order: one short
    row per file is all that reaches the driver.  ``key`` must be an integer;
    a NULL key is stored as -1.  ``bits`` must hold every id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json)
        uri, files, path = new_file(folder, ".ids")
        doc_ids, ends, total, waiting = [], [], 0, bytearray()
        end = np.array([end_id], "<u4").tobytes()
        start = f"{path}.body"
        with files.open_output_stream(start) as body:
            for batch in batches:
                for doc_id, value in zip(batch[0].to_pylist(), batch[1]):
                    ids = encoder.ids(value.as_py() or "") + end
                    waiting += ids
                    total += len(ids) // 4
                    doc_ids.append(-1 if doc_id is None else doc_id)
                    ends.append(total)
                    while len(waiting) >= 4 * BLOCK:
                        body.write(pack(np.frombuffer(bytes(waiting[: 4 * BLOCK]), "<u4"), bits))
                        del waiting[: 4 * BLOCK]
            body.write(pack(np.frombuffer(bytes(waiting), "<u4"), bits))
        with files.open_output_stream(path) as out, files.open_input_stream(start) as body:
            out.write(struct.pack(HEADER, MAGIC, bits, BLOCK, total, len(ends)))
            while piece := body.read(1 << 22):
                out.write(piece)
            out.write(np.array(doc_ids + ends, "<i8").tobytes())
        files.delete_file(start)
        row = {"path": uri, "n_docs": len(ends), "n_tokens": total}
        yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
    return [tuple(row) for row in ordered.mapInArrow(write, FILES).collect()]


def read_token_files(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it in ``files``; ``ids``
    holds little-endian 32-bit integers, ready for ``numpy.frombuffer``.
    """
    starts = np.cumsum([0] + [n for _, _, n in files]).tolist()
    rows = [(path, start) for (path, _, _), start in zip(files, starts)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*[column.to_pylist() for column in batch.columns]):
                file = TokenFile(path)
                begins = np.concatenate(([0], file.ends[:-1])) if file.n_docs else file.ends
                low = 0
                while low < file.n_docs:  # some documents at a time: about 16 blocks, or one document
                    high = max(low + 1, int(np.searchsorted(file.ends, begins[low] + 16 * BLOCK)))
                    ids = file.read(int(begins[low]), int(file.ends[high - 1]))
                    cuts = begins[low:high] - begins[low]
                    sizes = file.ends[low:high] - begins[low:high]
                    values = [ids[a : a + n].tobytes() for a, n in zip(cuts, sizes)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[low:high]), pa.array(start + begins[low:high]), pa.array(sizes), pa.array(values, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    low = high

    table = spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)))
    return table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None, vocabulary: int = 50_257, end_id: int = 2
) -> DataFrame:
    """Write all documents to packed token files and describe each one as read back from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    docs = read_table(spark, root, "documents")
    bits = (vocabulary - 1).bit_length()
    files = write_token_files(docs, new_run_folder(spark, "token_files"), tokenizer_json, bits, end_id)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
