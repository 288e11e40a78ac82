"""Token-ID output: a corpus as flat unsigned integer files with 64-bit document offsets.

The documents are range-partitioned by id, so the files in order hold the corpus in ascending
id order. Each task writes three flat little-endian files:

- ``.tokens``: the token ids of its documents end to end, each document closed by the end id;
  16-bit unsigned integers if every id fits, else 32-bit ones
- ``.offsets``: signed 64-bit, one more than documents: where each starts in ``.tokens``
- ``.ids``: the documents' ids, signed 64-bit; the smallest such integer stands for null

A training job maps the files into memory and jumps to any document. The manifest has one row a
file; a running sum over it gives each file's base in the whole token stream.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.shared_files import create_file, read_array, work_folder
from trendlake.llm.text_batches import text_pieces

NULL_ID = -(1 << 63)

#: Memory for the pieces whose ids a worker remembers, the first it meets, and what a piece takes besides text and ids.
REMEMBERED_BYTES = 96 << 20
PIECE_COST = 170

# White space as the byte-level split pattern knows it. A text may be cut before any run of it, and between
# a letter or digit and a punctuation mark: no piece of that pattern reaches across either place.
_SPACE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_IS_SPACE, _IS_LETTER, _IS_MARK = 1, 2, 3
_KINDS = np.zeros(max(_SPACE) + 2, np.uint8)  # by code point; the last entry stands for all above
_KINDS[[c for c in range(0x250) if chr(c).isalnum()]] = _IS_LETTER  # ASCII and Latin; other scripts are cut at white space only
_KINDS[[ord(c) for c in string.punctuation]] = _IS_MARK
_KINDS[list(_SPACE)] = _IS_SPACE

_encoders: dict[int, "PieceEncoder"] = {}


def _piece_starts(text: str, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes ``data`` of ``text``, which joins texts that begin at ``starts``; then its end."""
    kinds = _KINDS.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")
    before, here = kinds[:-1], kinds[1:]
    first = np.zeros(len(kinds), bool)
    first[1:] = (here == _IS_SPACE) & (before != _IS_SPACE) | (here == _IS_MARK) & (before == _IS_LETTER)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1][(data & 0xC0) != 0x80] = first  # a character's first byte
    cut[starts] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of recurring words."""

    def __init__(self, tokenizer_json: str, dtype: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        self.dtype = dtype
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of a flat array."""
        column = pa.array(texts, pa.large_string())
        starts = np.frombuffer(column.buffers()[1], np.int64)[: len(texts) + 1]
        cuts = _piece_starts("".join(texts), np.frombuffer(column.buffers()[2] or b"", np.uint8), starts)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), column.buffers()[2]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self.known]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), self.dtype).tobytes()
        size = np.dtype(self.dtype).itemsize
        ends = list(accumulate(len(ids) * size for ids in found))
        self.known.update(zip(new, (flat[a:b] for a, b in zip([0, *ends], ends))))
        ids = pa.array([self.known[p] for p in distinct], pa.large_binary()).take(pieces.indices)
        joined = (ids.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, starts)].tolist()
        encoded = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
        more = sum(map(len, new)) + len(flat) + PIECE_COST * len(new)
        if self.size + more > REMEMBERED_BYTES:  # frequent pieces came early; the latest are rare
            for piece in new:
                del self.known[piece]
        else:
            self.size += more
        return encoded


def _encoder(tokenizer_json: str, dtype: str) -> PieceEncoder:
    """One encoder a worker process, kept between its tasks."""
    key = hash((tokenizer_json, dtype))
    if key not in _encoders:
        _encoders.clear()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        _encoders[key] = PieceEncoder(tokenizer_json, dtype)
    return _encoders[key]


def _forget_encoders() -> None:
    """Free what this worker process remembers for encoding."""
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files and return their manifest.

    Every whole text is encoded, without special tokens, and ``end_id`` is appended. Null and
    empty texts are documents of the end id alone. Rows that share a doc_id are kept, in a fixed
    order; null ids come first. An empty table gives an empty manifest. Other columns are ignored.

    Returns one row a file: part, tokens, offsets, ids (URIs), dtype, n_docs, n_tokens and base,
    the number of tokens in all files before it.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "tokens")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) - 1
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    shipped = spark.sparkContext.broadcast(tokenizer_json)  # a file of fixed size, whatever the corpus
    end = np.array([end_id], dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value, dtype)
        out, lengths, ids = None, [], []
        for batch in batches:
            for piece in text_pieces(batch):
                if out is None:
                    tokens, out = create_file(folder, ".tokens")
                encoded = encoder.encode([t.decode() for t in piece.texts()])
                out.write(b"".join(x for e in encoded for x in (e, end)))
                lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)) // len(end) + 1)
                ids.append(piece.rows.column("doc_id").cast(pa.int64()).fill_null(NULL_ID).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
        sides = []
        for suffix, array in ((".offsets", offsets), (".ids", np.concatenate(ids).astype("<i8"))):
            uri, side = create_file(folder, suffix)
            with side:
                side.write(array.tobytes())
            sides.append(uri)
        row = [TaskContext.get().partitionId(), tokens, *sides, dtype, len(offsets) - 1, int(offsets[-1])]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["part", "tokens", "offsets", "ids", "dtype", "n_docs", "n_tokens"])

    in_order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    files = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(*in_order)
        .sortWithinPartitions(*in_order)
        .mapInArrow(write, "part long, tokens string, offsets string, ids string, dtype string, n_docs long, n_tokens long")
        .collect()  # one row a file
    )
    files.sort(key=lambda f: f.part)
    bases = accumulate((f.n_tokens for f in files), initial=0)
    schema = "part long, tokens string, offsets string, ids string, dtype string, n_docs long, n_tokens long, base long"
    return spark.createDataFrame([(*f, base) for f, base in zip(files, bases)], schema)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the documents of a manifest back from its files.

    Returns one row a document: doc_id, start (tokens of all documents before it), n_tokens and
    ids_crc32, the unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_encoders()  # a worker that encoded before needs its pieces no more
        for batch in batches:
            for f in batch.to_pylist():
                tokens, offsets = read_array(f["tokens"], f["dtype"]), read_array(f["offsets"], "<i8")
                ids = np.array(read_array(f["ids"], "<i8"))
                cuts = offsets.tolist()
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(cuts, cuts[1:])]
                columns = [pa.array(ids, mask=ids == NULL_ID), pa.array(offsets[:-1] + f["base"]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    files = manifest.select("tokens", "offsets", "ids", "dtype", "base")
    return files.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 2).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
