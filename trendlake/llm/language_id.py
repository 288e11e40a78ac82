"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the letters in its words: the chance of a letter after up to four
before it, with a mark for the start and end of a word. A text goes to the language with the
lowest cross-entropy a letter.

Models are counted over the whole corpus and keep every n-gram. An n-gram is a 64-bit key of its
order and 12 bits a letter; the counts of all languages lie sorted by key in files of bounded size,
which tasks search one after the other, so a model may be larger than a task's memory.
Words recur, so both counting and scoring handle each distinct word of a piece once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.shared_files import create_file, load_arrays, read_array, save_arrays, work_folder
from trendlake.llm.text_batches import PIECE_BYTES, TextPiece, text_pieces
from trendlake.llm.words import mixed

ORDER = 5
LETTER_BITS = 12
EDGE = 1
DISCOUNT = 0.75
#: Counts in a file of a model, 32 bytes each, and the files a worker remembers.
FILE_COUNTS = 1 << 19
FILES_HELD = 16
#: Documents that set the sharpness of the scores.
CALIBRATION_ROWS = 2_000
SHARPNESS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0)

_loaded: dict[str, "LanguageModels"] = {}


@cache
def _letters() -> np.ndarray:
    """Each code point's letter key, 0 for those that are not letters; cases are one letter."""
    keys = np.zeros(0x110000, np.uint16)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            keys[i] = 2 + ord(c.lower()[0]) % ((1 << LETTER_BITS) - 2)  # one key for several rare letters
    return keys


def _distinct_words(piece: TextPiece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of each distinct word of a piece.

    Returns the grams, where each word's grams start, the word behind every occurrence, where each
    text's occurrences start, and each occurrence's length.
    """
    texts = [t.decode(errors="replace") for t in piece.texts()]
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    letters = _letters()[points].astype(np.uint64)
    inside = np.concatenate([[False], letters != 0, [False]])
    opening = inside[1:-1] & ~inside[:-2]
    begins, ends = np.flatnonzero(opening), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    if not len(begins):
        empty = np.empty(0, np.int64)
        return np.empty(0, np.uint64), np.zeros(1, np.int64), empty, np.zeros(len(text_starts), np.int64), empty
    # A word's hash sums up its letters, each mixed with its place in the word.
    at = np.arange(len(letters))
    place = (at - np.maximum.accumulate(np.where(opening, at, 0))).astype(np.uint64)
    marks = np.where(letters != 0, mixed(letters | place << np.uint64(LETTER_BITS)), np.uint64(0))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(marks)])
    _, first, word_of = np.unique(sums[ends] - sums[begins], return_index=True, return_inverse=True)
    # Lay the distinct words out end to end, each with an edge before and after it.
    lengths = ends - begins
    sizes = lengths[first] + 2
    starts = np.concatenate([[0], np.cumsum(sizes)])
    line = np.full(starts[-1], EDGE, np.uint64)
    within = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    middle = (within > 0) & (within < np.repeat(sizes, sizes) - 1)
    line[middle] = letters[(np.repeat(begins[first], sizes) + within - 1)[middle]]
    grams = line.copy()
    for k in range(1, ORDER):
        grams[k:] |= np.where(within[k:] >= k, line[:-k] << np.uint64(k * LETTER_BITS), np.uint64(0))
    kept = within > 0  # the leading edge is only ever context
    return grams[kept], starts - np.arange(len(starts)), word_of, np.searchsorted(begins, text_starts), lengths


def _tail(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << (LETTER_BITS * order)) - 1)


def _key(grams: np.ndarray, order: int) -> np.ndarray:
    """Keys of n-grams; with 0 for the last letter it is the key of the context before it."""
    return grams | np.uint64(order << LETTER_BITS * ORDER)


LAST_LETTER = (1 << LETTER_BITS) - 1


@lru_cache(maxsize=FILES_HELD)
def _counts(uri: str) -> np.ndarray:
    """A file's counts by rising key, as four rows: key, language, count and kinds."""
    return read_array(uri, np.uint64).reshape(4, -1)


class LanguageModels:
    """Interpolated Kneser-Ney models of several languages, whose counts lie in sorted files."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.languages = arrays["languages"].tolist()
        self.sharpness = float(arrays["sharpness"][0])
        self.files, self.first, self.last = arrays["files"].tolist(), arrays["first"], arrays["last"]
        #: Text to score at a time: every letter takes a number for each language.
        self.piece_bytes = max(PIECE_BYTES * 8 // max(len(self.languages), 8), 1 << 16)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts and kinds of sorted keys in every language, 0 where there are none."""
        counts, kinds = np.zeros((2, len(keys), len(self.languages)))
        low, high = np.searchsorted(keys, self.first), np.searchsorted(keys, self.last, "right")
        for uri, a, b in zip(self.files, low.tolist(), high.tolist()):
            if a == b:
                continue
            table, language, count, kind = _counts(uri)
            begin = np.searchsorted(table, keys[a:b])
            n = np.searchsorted(table, keys[a:b], "right") - begin
            row, at = np.repeat(np.arange(a, b), n), np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            own = language[at].astype(np.int64)
            counts[row, own], kinds[row, own] = count[at], kind[at]
        return counts, kinds

    def chances(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of a gram's last letter after the ones before it, for every language.

        Returns one row for each distinct gram, and the row of every gram.
        """
        levels = []
        for order in range(ORDER, 0, -1):
            grams, at = np.unique(_tail(grams, order), return_inverse=True)
            levels.append((_key(grams, order), at))
        before = ~np.uint64(LAST_LETTER)
        keys = np.unique(np.concatenate([k for own, _ in levels for k in (own, own & before)]))
        counts, kinds = self.find(keys)
        out, row = np.full((1, len(self.languages)), 1.0 / (1 << LETTER_BITS)), None
        for own, at in reversed(levels):
            context = np.searchsorted(keys, own & before)
            total = np.maximum(counts[context], 1)
            rest = np.where(counts[context] > 0, DISCOUNT * kinds[context] / total, 1.0)
            shorter = out if row is None else out[row]
            out = np.maximum(counts[np.searchsorted(keys, own)] - DISCOUNT, 0) / total + rest * shorter
            row = at
        return out, row

    def entropies(self, piece: TextPiece) -> tuple[np.ndarray, np.ndarray]:
        """For each text, its letters and its cross-entropy a letter in every language."""
        grams, word_starts, word_of, text_starts, lengths = _distinct_words(piece)
        chances, row = self.chances(grams)
        logs = np.log(chances)[row]
        empty = np.zeros((1, len(self.languages)))
        words = np.diff(np.concatenate([empty, np.cumsum(logs, axis=0)])[word_starts], axis=0)
        texts = np.diff(np.concatenate([empty, np.cumsum(words[word_of], axis=0)])[text_starts], axis=0)
        n = np.diff(np.concatenate([[0], np.cumsum(lengths + 1)])[text_starts])
        return n, -texts / np.maximum(n, 1)[:, None]


def _shares(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def _write_counts(counts: DataFrame, folder: str, languages: list[str], file_counts: int) -> dict[str, np.ndarray]:
    """Write the counts (lang, key, n) of all orders and their contexts' as sorted files; returns what each file spans."""
    contexts = counts.groupBy("lang", F.col("key").bitwiseAND(~LAST_LETTER).alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    names = pa.array(languages, pa.string())

    def save(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        language = pc.index_in(rows["lang"].cast(pa.string()), value_set=names)
        table = np.stack([c.to_numpy().astype(np.uint64) for c in (rows["key"], language, rows["n"], rows["kinds"])])
        uri, out = create_file(folder, ".counts")
        with out:
            out.write(table.tobytes())
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (uri, int(table[0, 0]), int(table[0, -1]))], names=["uri", "first", "last"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, file_counts):
                held.append(batch.slice(at, file_counts))
                size += held[-1].num_rows
                if size >= file_counts:
                    yield save(held)
                    held, size = [], 0
        if held:
            yield save(held)

    rows = counts.select("lang", "key", "n", F.lit(0).cast("long").alias("kinds")).unionByName(contexts)
    files = rows.repartitionByRange("key", "lang").sortWithinPartitions("key", "lang").mapInArrow(write, "uri string, first long, last long").collect()  # one row a file
    return {"files": np.array([f.uri for f in files], "U"), "first": np.array([f.first for f in files], np.uint64), "last": np.array([f.last for f in files], np.uint64)}


def fit_languages(docs: DataFrame, file_counts: int = FILE_COUNTS) -> str:
    """Learn a model for each value of ``lang`` from ``docs`` (text, lang); returns its file's URI.

    Every letter of every row with a language is counted, in tasks first and then across them, and
    every n-gram is kept, in files of about ``file_counts`` counts. The scores' sharpness is the one
    that fits :data:`CALIBRATION_ROWS` of the rows best.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "languages")
    known = docs.where("lang is not null").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                grams, word_starts, word_of, text_starts, _ = _distinct_words(piece)
                names, language = np.unique(np.array(piece.rows.column("lang").to_pylist(), "U"), return_inverse=True)
                of_word = np.repeat(language, np.diff(text_starts))
                for k, name in enumerate(names.tolist()):
                    times = np.bincount(word_of[of_word == k], minlength=len(word_starts) - 1)
                    times = np.repeat(times, np.diff(word_starts))
                    order = np.argsort(grams, kind="stable")
                    order = order[times[order] > 0]
                    if len(order):
                        ordered = grams[order]
                        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                        columns = [pa.array([name] * len(first)), pa.array(ordered[first].view(np.int64)), pa.array(np.add.reduceat(times[order], first))]
                        yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.select("lang", F.col("gram").bitwiseOR(ORDER << LETTER_BITS * ORDER).alias("key"), "n")
    for order in range(ORDER, 0, -1):
        counts.write.parquet(f"{folder}/order{order}")
        # Lower orders count in how many contexts a gram is new, not how often it occurs.
        tail = F.col("key").bitwiseAND((1 << LETTER_BITS * (order - 1)) - 1).bitwiseOR((order - 1) << LETTER_BITS * ORDER)
        counts = spark.read.parquet(f"{folder}/order{order}").groupBy("lang", tail.alias("key")).agg(F.count("*").alias("n"))
    languages = sorted(r.lang for r in spark.read.parquet(f"{folder}/order1").select("lang").distinct().collect())
    counts = spark.read.parquet(*[f"{folder}/order{k}" for k in range(1, ORDER + 1)])
    arrays = {"languages": np.array(languages, "U")} | _write_counts(counts, folder, languages, file_counts)
    uri = save_arrays(folder, **arrays, sharpness=np.ones(1))

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = _models(uri)
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=models.piece_bytes):
                n, entropies = models.entropies(piece)
                right = [models.languages.index(x) if x in models.languages else -1 for x in piece.rows.column("lang").to_pylist()]
                rows = np.flatnonzero((n > 0) & (np.array(right) >= 0))
                loss = [-np.log(np.maximum(_shares(entropies, s)[rows, np.array(right)[rows]], 1e-9)).sum() for s in SHARPNESS]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(SHARPNESS))), pa.array(loss, pa.float64())], names=["at", "loss"])

    # Only hashes are sorted; the texts below the last of them stay where they are.
    place = F.xxhash64("text", "lang")
    last = known.select(place.alias("place")).orderBy("place").limit(CALIBRATION_ROWS).agg(F.max("place")).first()[0]
    sample = known.where(place < last) if len(languages) > 1 else known.limit(0)
    loss = {r["at"]: r["loss"] for r in sample.mapInArrow(losses, "at long, loss double").groupBy("at").agg(F.sum("loss").alias("loss")).collect()}
    best = SHARPNESS[min(loss, key=loss.get)] if loss else 1.0
    return save_arrays(folder, **arrays, sharpness=np.array([best]))


def _models(uri: str) -> LanguageModels:
    """The models of a file; a worker remembers the last ones."""
    if uri not in _loaded:
        _loaded.clear()
        _loaded[uri] = LanguageModels(load_arrays(uri))
    return _loaded[uri]


def identify_languages(docs: DataFrame, model: str, least_score: float = 0.5) -> DataFrame:
    """Name the language of every whole text.

    ``docs`` keeps its columns and gains lang_pred, score and accepted; columns of these names are
    replaced. ``score`` is the calibrated share of the best language among all, and a text that
    scores below ``least_score`` is not accepted: it may be in a language no model knows. Null texts and those
    without a letter get ``und`` and 0, as do all texts if the model has no language.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = _models(model)
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=models.piece_bytes):
                score, names = np.zeros(piece.rows.num_rows), np.full(piece.rows.num_rows, "und", object)
                if models.languages:
                    n, entropies = models.entropies(piece)
                    some = n > 0
                    names[some] = np.array(models.languages, object)[entropies.argmin(axis=1)[some]]
                    score[some] = _shares(entropies, models.sharpness).max(axis=1)[some]
                found = [pa.array(names, pa.string()), pa.array(score), pa.array(score >= least_score)]
                yield pa.RecordBatch.from_arrays([*piece.rows.columns, *found], names=schema.names)

    return docs.mapInArrow(scan, schema)
