"""Exact removal of text that repeats anywhere in a corpus, by sorting suffixes.

A byte goes if some 100-byte string that covers it also starts earlier: in a document of smaller
id, or earlier in its own. To find such strings, suffixes are range-partitioned by their leading
bytes with sampled splitters and sorted within each range; equal neighbours are repeats.

Sorting every suffix of the corpus would shuffle many times its size, so whole runs of suffixes
are settled first. The smallest hash of 36 bytes within each 100-byte string names it, and equal
strings have equal names. Neighbouring strings of one name form a run of about 33 suffixes:

- a name that occurs in one run only has no repeats
- of runs with equal text, all but the first are repeats from end to end
- only the suffixes of the remaining runs, near the ends of repeated passages, are sorted

The corpus is first cut into chunks in id order. Later steps name a place by its chunk and
position, and send packed arrays for each pair of chunk and range instead of a row a suffix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.shared_files import brief_shuffles, load_arrays, save_arrays, work_folder
from trendlake.llm.text_batches import text_pieces
from trendlake.llm.words import ODD, mixed, powers, random_values

LENGTH = 100
GRAM = 36
WINDOW = LENGTH - GRAM + 1
CHUNK_BYTES = 4 << 20
#: Text for each range of names or suffixes: some million runs.
RANGE_BYTES = 32 << 20
#: Runs of one name that a chunk sends on at most; the suffixes of any others are sorted outright.
RUNS_OF_A_NAME = 8
#: Leading bytes that each chunk gives to the sample for the splitters.
SAMPLED = 256
#: Splitters at most. Their sampled ranks are good to a tenth of the suffixes between two of them.
SPLITTERS = 1000
#: Chunks whose entries meet in one group: a passage that every chunk holds has an entry in each.
BLOCK_CHUNKS = 1 << 16

_VALUES = random_values()


def _sliding(pick, x: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, by doubling."""
    have = 1
    while 2 * have <= width:
        x, have = pick(x[:-have], x[have:]), 2 * have
    return pick(x[: len(x) - (width - have)], x[width - have :]) if have < width else x


@dataclass
class _Chunk:
    """A chunk's bytes, where its documents start, their ids, and running sums for hashes."""

    data: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    @classmethod
    def load(cls, uri: str) -> "_Chunk":
        held = load_arrays(uri)
        data = pa.decompress(held["packed"].tobytes(), int(held["starts"][-1]), "zstd") if held["starts"][-1] else b""
        return cls(np.frombuffer(data, np.uint8), held["starts"], held["ids"])

    def __post_init__(self):
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * powers(ODD, len(self.data)), out=self._sums[1:])
        self._shift = powers(pow(ODD, -1, 1 << 64), len(self.data))

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[begin]) * self._shift[begin])

    def runs(self) -> dict[str, np.ndarray]:
        """Runs of suffixes that share a name: begin, end, name, text hash, and state.

        The state is REPEAT if an equal run comes earlier in the chunk, SORT if the run may repeat
        parts of itself, else NEW.
        """
        n = len(self.data) - LENGTH + 1
        if n <= 0:
            return {k: np.empty(0, t) for k, t in (("begin", np.int64), ("end", np.int64), ("name", np.uint64), ("text", np.uint64), ("state", np.uint8))}
        grams = mixed((self._sums[GRAM:] - self._sums[:-GRAM]) * self._shift[: len(self.data) - GRAM + 1])
        names = _sliding(np.minimum, grams, WINDOW)
        new = np.ones(n, bool)
        new[1:] = names[1:] != names[:-1]
        firsts, limits = self.starts[:-1], self.starts[1:] - LENGTH + 1  # suffixes of 100 bytes end before these
        new[firsts[firsts < n]] = True
        begin = np.flatnonzero(new)
        limit = limits[np.searchsorted(self.starts, begin, "right") - 1]
        end = np.minimum(np.append(begin[1:], n), limit)
        begin, end = begin[end > begin], end[end > begin]
        name, text = names[begin], self.hashes(begin, end + (LENGTH - 1))
        state = np.zeros(len(begin), np.uint8)

        # Two places with the name's own hash in one run: the text may be periodic there. Just WINDOW
        # apart, no string holds both, but the strings of the one border on those of the other.
        padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), names, np.zeros(WINDOW - 1, np.uint64)])
        chosen = np.flatnonzero(grams == _sliding(np.maximum, padded, WINDOW))
        twice = np.flatnonzero((grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= WINDOW))
        low = np.searchsorted(begin, chosen[twice + 1] - WINDOW + 1, "right") - 1
        high = np.searchsorted(begin, chosen[twice], "right") - 1
        for k in range(int((high - low).max(initial=-1)) + 1):
            at = low + k
            held = (at >= 0) & (at <= high)
            state[at[held][name[at[held]] == grams[chosen[twice[held]]]]] = SORT

        order = np.lexsort((begin, text, name))
        again = (name[order[1:]] == name[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        state[order[1:][again]] = REPEAT
        return {"begin": begin, "end": end, "name": name, "text": text, "state": state}

    def suffixes(self, runs: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes of the runs to sort: their leading 8 bytes, hash and place, each once.

        The last result is the places of those that an equal suffix precedes in this chunk.
        """
        kept = runs["state"] == SORT
        begin, size = runs["begin"][kept], (runs["end"] - runs["begin"])[kept]
        place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        lead = np.zeros(len(place), np.uint64)
        for k in range(8):
            lead = lead << np.uint64(8) | self.data[place + k]
        text = self.hashes(place, place + LENGTH)
        order = np.lexsort((place, text, lead))
        lead, text, place = lead[order], text[order], place[order]
        again = np.zeros(len(place), bool)
        again[1:] = (lead[1:] == lead[:-1]) & (text[1:] == text[:-1])
        return lead[~again], text[~again], place[~again], place[again]


NEW, REPEAT, SORT = 0, 1, 2


def _chunks(docs: DataFrame, folder: str, chunk_bytes: int) -> DataFrame:
    """Write the corpus as chunks in id order; one row (chunk, uri, size) each, by rising ``chunk``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in text_pieces(batch, piece_bytes=chunk_bytes):
                packed = np.frombuffer(pa.compress(piece.data.tobytes(), "zstd", asbytes=True), np.uint8)
                ids = piece.rows.column("doc_id")
                arrays = {"packed": packed, "starts": piece.starts, "ids": ids.fill_null(0).to_numpy(), "nameless": ids.is_null().to_numpy(zero_copy_only=False)}
                columns = [pa.array([x]) for x in (chunk, save_arrays(folder, **arrays), len(piece.data))]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "uri", "size"])
                chunk += 1

    in_order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInArrow(write, "chunk long, uri string, size long")


def _sent(chunk: int, ranges: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each range: the chunk and its part of every column, packed."""
    order = np.argsort(ranges, kind="stable")
    found, first = np.unique(ranges[order], return_index=True)
    for r, own in zip(found.tolist(), np.split(order, first[1:])):
        packed = [pa.array([c[own].tobytes()], pa.binary()) for c in columns.values()]
        yield pa.RecordBatch.from_arrays([pa.array([r], pa.int64()), pa.array([chunk], pa.int64()), *packed], names=["range", "chunk", *columns])


def _joined(group: pd.DataFrame, **columns: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The chunk of every entry of a range, and the unpacked columns."""
    arrays = [np.frombuffer(b"".join(group[c]), t) for c, t in columns.items()]
    sizes = [len(x) // arrays[-1].itemsize for x in group[list(columns)[-1]]]
    return np.repeat(group["chunk"].to_numpy(), sizes), arrays


def _replies(chunk: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each chunk with its part of every column, packed."""
    order = np.argsort(chunk, kind="stable")
    found, first = np.unique(chunk[order], return_index=True)
    parts = np.split(order, first[1:]) if len(found) else []
    return pd.DataFrame({"chunk": found.astype(np.int64)} | {k: [v[own].tobytes() for own in parts] for k, v in columns.items()})


def _unrepeated(group: pd.DataFrame, repeats: np.ndarray, **columns: str) -> pd.DataFrame:
    """The rows of a group without the entries at the places ``repeats``."""
    last, t = list(columns.items())[-1]
    ends = np.cumsum([len(x) // np.dtype(t).itemsize for x in group[last]])
    kept = np.ones(ends[-1], bool)
    kept[repeats] = False
    kept = np.split(kept, ends[:-1])
    left = {c: [np.frombuffer(x, t)[k].tobytes() for x, k in zip(group[c], kept)] for c, t in columns.items()}
    return group[["range", "chunk"]].assign(**left)


def _compare_runs(group: pd.DataFrame, hand_on: bool = False) -> pd.DataFrame:
    """Settle the runs of a range of names: tell chunks which are repeats and which to sort.

    With ``hand_on``, rows of the runs that are no repeats so far follow, for a comparison with other blocks.
    """
    columns = {"name": "<u8", "text": "<u8", "run": "<u4"}
    chunk, (name, text, run) = _joined(group, **columns)
    order = np.lexsort((run, chunk, text, name))
    chunk, name, text, run = chunk[order], name[order], text[order], run[order]
    same_name = np.zeros(len(run), bool)
    same_name[1:] = name[1:] == name[:-1]
    again = same_name.copy()
    again[1:] &= text[1:] == text[:-1]
    group_of = np.cumsum(~same_name) - 1
    texts = np.bincount(group_of, weights=~again)[group_of] if len(run) else np.empty(0)
    state = np.where(again, REPEAT, np.where(texts > 1, SORT, NEW)).astype(np.uint8)
    told = state != NEW
    replies = _replies(chunk[told], run=run[told], state=state[told])
    return pd.concat([replies, _unrepeated(group, order[again], **columns)]) if hand_on else replies


def _compare_suffixes(group: pd.DataFrame, hand_on: bool = False) -> pd.DataFrame:
    """Sort the suffixes of a range; tell chunks which of theirs follow an equal one.

    With ``hand_on``, rows of the other suffixes follow, for a comparison with other blocks.
    """
    columns = {"lead": "<u8", "text": "<u8", "place": "<u4"}
    chunk, (lead, text, place) = _joined(group, **columns)
    order = np.lexsort((place, chunk, text, lead))
    again = order[1:][(lead[order[1:]] == lead[order[:-1]]) & (text[order[1:]] == text[order[:-1]])]
    replies = _replies(chunk[again], place=place[again])
    return pd.concat([replies, _unrepeated(group, again, **columns)]) if hand_on else replies


def _compared(sent: DataFrame, compare: Callable[..., pd.DataFrame], answer: str, blocks: int, stored: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """What ``compare`` tells the chunks about all they sent, as rows of chunk and ``answer``.

    A range's equal entries meet first within each of ``blocks`` of chunks; the first of each block then
    meet those of other blocks. So no group grows with the number of chunks that hold one passage.
    """
    schema = f"chunk long, {answer}"

    def by_range(rows: DataFrame) -> DataFrame:
        return rows.groupBy("range").applyInPandas(lambda group: compare(group), schema)

    if blocks == 1:
        return stored(by_range(sent), name)
    told = [c.split()[0] for c in schema.split(", ")]
    entries = [c for c in sent.columns if c not in told]
    columns = {c: sent.schema[c].dataType.simpleString() for c in entries}
    # As many ranges are taken together as there are blocks, so groups stay as large as without them.
    block = [F.floor(F.col("range") / blocks), F.pmod(F.xxhash64("chunk"), F.lit(blocks))]
    first = stored(
        sent.groupBy(*block).applyInPandas(
            lambda group: compare(group, hand_on=True).reindex(columns=[*told, *columns]).astype({"range": "Int64"}),
            ", ".join([schema, *(f"{c} {t}" for c, t in columns.items())]),
        ),
        f"{name}-in-blocks",
    )
    rest = by_range(first.where(F.col("range").isNotNull()))
    return stored(first.where(F.col("range").isNull()).select(*told).unionByName(rest), name)


def _suffix_ranges(lead: np.ndarray, text: np.ndarray, splitters: np.ndarray, parts: int) -> np.ndarray:
    """The range of every suffix: by its leading bytes, then in one of ``parts`` by the hash of its text.

    A very common beginning fills the ranges between several equal splitters. Equal suffixes share a range.
    """
    low, high = (np.searchsorted(splitters, lead >> np.uint64(8), side) for side in ("left", "right"))
    return low * parts + (text % ((high - low + 1) * parts).astype(np.uint64)).astype(np.int64)


def _settled(chunk: _Chunk, replies: list[dict]) -> dict[str, np.ndarray]:
    """A chunk's runs with what the other chunks' runs say about them."""
    runs = chunk.runs()
    state = runs["state"]
    _, crowded = _first_of_names(runs)
    state[crowded] = SORT
    for reply in replies or ():
        run, told = np.frombuffer(reply["run"], "<u4"), np.frombuffer(reply["state"], np.uint8)
        state[run] = np.where(told == REPEAT, REPEAT, np.where(state[run] == REPEAT, REPEAT, SORT))
    return runs


def _first_of_names(runs: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The new runs that a chunk compares with others, and those of a name that has too many."""
    own = np.flatnonzero(runs["state"] != REPEAT)
    own = own[np.argsort(runs["name"][own], kind="stable")]
    name = runs["name"][own]
    first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])) if len(own) else np.empty(0, np.int64)
    rank = np.arange(len(own)) - np.repeat(first, np.diff(first, append=len(own)))
    return own[rank < RUNS_OF_A_NAME], own[rank >= RUNS_OF_A_NAME]


def remove_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, range_bytes: int = RANGE_BYTES, block_chunks: int = BLOCK_CHUNKS) -> DataFrame:
    """Remove every byte that a repeated 100-byte string covers.

    ``docs`` has doc_id and text; matches never cross documents, overlaps count, and strings are
    judged on the texts as given. Rows that share a doc_id are ordered by a hash of their text,
    null ids come first, and null texts are empty. A task holds one chunk of about ``chunk_bytes``
    at a time, or what up to ``block_chunks`` chunks send for a range; there is a range for every
    ``range_bytes``.

    Returns one row a document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept, the remaining bytes end to end, which may begin or end inside a character.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        with brief_shuffles(spark):
            rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    chunks = stored(_chunks(docs, f"{folder}/texts", chunk_bytes), "chunks")
    total, n_chunks = chunks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = int(total // range_bytes + 1)
    tasks = max(1, min(n_chunks, ranges * 8))
    blocks = max(1, -(-n_chunks // block_chunks))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs = _Chunk.load(row["uri"]).runs()
                own, _ = _first_of_names(runs)
                # Names are minima and so mostly small; mixed once more they fill all ranges alike.
                part = (mixed(runs["name"][own]) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                yield from _sent(row["chunk"], part, {"name": runs["name"][own], "text": runs["text"][own], "run": own.astype("<u4")})

    sent = chunks.repartition(tasks).mapInArrow(compare, "range long, chunk long, name binary, text binary, run binary")
    replies = _compared(sent, _compare_runs, "run binary, state binary", blocks, stored, "runs")
    told = chunks.join(replies.groupBy("chunk").agg(F.collect_list(F.struct("run", "state")).alias("runs")), "chunk", "left")
    told = stored(told, "told")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = load_arrays(row["uri"])
                text = np.frombuffer(pa.decompress(data["packed"].tobytes(), row["size"], "zstd") if row["size"] else b"", np.uint8)
                at = np.random.default_rng(row["chunk"]).integers(0, max(len(text) - 8, 1), SAMPLED if len(text) > 8 else 0)
                lead = np.zeros(len(at), np.int64)
                for k in range(7):
                    lead = lead << 8 | text[at + k]
                yield pa.RecordBatch.from_arrays([pa.array(lead)], names=["lead"])

    coarse = min(ranges, SPLITTERS + 1)
    parts = -(-ranges // coarse)
    steps = [i / coarse for i in range(1, coarse)]
    sampled = chunks.repartition(tasks).mapInArrow(sample, "lead long").agg(F.percentile_approx("lead", steps, 10_000)).first()[0] if steps else None
    splitters = np.array(sampled or [], np.uint64)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk.load(row["uri"])
                lead, text, place, _ = chunk.suffixes(_settled(chunk, row["runs"]))
                yield from _sent(row["chunk"], _suffix_ranges(lead, text, splitters, parts), {"lead": lead, "text": text, "place": place.astype("<u4")})

    sent = told.repartition(tasks).mapInArrow(sort, "range long, chunk long, lead binary, text binary, place binary")
    found = _compared(sent, _compare_suffixes, "place binary", blocks, stored, "suffixes")
    told = told.join(found.groupBy("chunk").agg(F.collect_list("place").alias("places")), "chunk", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk.load(row["uri"])
                runs = _settled(chunk, row["runs"])
                repeated = runs["state"] == REPEAT
                places = np.concatenate([chunk.suffixes(runs)[3], *(np.frombuffer(p, "<u4").astype(np.int64) for p in row["places"] or ())])
                edges = np.zeros(len(chunk.data) + 1, np.int64)
                for begin, end in ((runs["begin"][repeated], runs["end"][repeated] + LENGTH - 1), (places, places + LENGTH)):
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, end, -1)
                yield _kept(chunk, np.cumsum(edges[:-1]) > 0, load_arrays(row["uri"])["nameless"])

    return told.repartition(tasks).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _kept(chunk: _Chunk, removed: np.ndarray, nameless: np.ndarray) -> pa.RecordBatch:
    """What is left of a chunk's documents."""
    counts = np.concatenate([[0], np.cumsum(removed)])[chunk.starts]
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edges = chunk.starts[:-1][chunk.starts[:-1] < len(removed)]
    begins[edges] = removed[edges]
    spans = np.concatenate([[0], np.cumsum(begins)])[chunk.starts]
    left, cuts = chunk.data[~removed].tobytes(), (chunk.starts - counts).tolist()
    columns = [
        pa.array(chunk.ids, mask=nameless),
        pa.array(np.diff(chunk.starts)),
        pa.array(np.diff(counts)),
        pa.array(np.diff(spans)),
        pa.array([left[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
