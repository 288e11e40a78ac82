"""Toxicity scores: gradient-boosted trees over dense text features, calibrated isotonically.

The features are rates, so they mean the same in short and long texts: how many words are on a
lexicon of insults, how many of those stand near a second-person word, and how much of the text
is capitals, punctuation, exclamation or words with digits in place of letters. The lexicon has a
fixed list of common insults and the word stems that the labelled documents add to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.shared_files import work_folder
from trendlake.llm.text_batches import TextPiece, text_pieces
from trendlake.llm.words import WordScan, mixed, random_values

INSULTS = (
    "bastard bitch clown coward creep cretin degenerate disgusting dumb fool freak garbage idiot imbecile "
    "jerk liar loser maggot moron parasite pathetic pig rat scum stupid trash ugly vermin worthless wretch"
).split()
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre usted ustedes ti tú".split()

#: Labelled documents that the model learns from at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: A stem joins the lexicon if so many toxic documents have it and it is so many times as frequent there.
STEM_DOCUMENTS, STEM_RATIO = 3, 20.0
#: Copies of one text would make all its words look telling; those that agree in any of these are one.
SKETCHES = ("sketch0", "sketch1", "sketch2")
#: Lengths in bytes by which words are compared; None for whole words.
STEM_BYTES = (4, 5, 6, None)
NEAR_WORDS = 5


def _byte_values() -> np.ndarray:
    """Letters with A-Z as a-z, and digits and signs as the letters that they often stand for."""
    values = random_values()
    values[:0x61] = values[0x7B:0x80] = 0
    values[0x41:0x5B] = values[0x61:0x7B]
    for sign, letter in zip(b"01345789@$", b"oieastbgas"):
        values[sign] = values[letter]
    return values


_VALUES = _byte_values()
_CAPITAL, _MARK, _LOUD, _SIGN = (np.zeros(256, bool) for _ in range(4))
_CAPITAL[0x41:0x5B] = True
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOUD[[0x21, 0x3F]] = True
_SIGN[[*b"013457@$"]] = True


def _hashed(words: list[str]) -> np.ndarray:
    data = [w.encode() for w in words]
    starts = np.cumsum([0, *map(len, data)])
    return np.sort(WordScan(np.frombuffer(b"".join(data), np.uint8), starts, _VALUES).hashes())


_INSULTS, _SECOND_PERSON = _hashed(INSULTS), _hashed(SECOND_PERSON)


def _found(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in a sorted table, and whether it is there at all."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


#: Learned stems: for each of STEM_BYTES their sorted hashes and weights.
Lexicon = list[tuple[np.ndarray, np.ndarray]]


def _features(piece: TextPiece, lexicon: Lexicon) -> np.ndarray:
    """One row of rates for each text."""
    words = WordScan(piece.data, piece.starts, _VALUES)
    whole = words.hashes()
    insult = _found(whole, _INSULTS)[1]
    weight = np.zeros(len(words))
    for n, (stems, weights) in zip(STEM_BYTES, lexicon):
        if len(stems):
            at, known = _found(whole if n is None else words.hashes(n), stems)
            weight[known] = np.maximum(weight[known], weights[at[known]])
    listed = np.flatnonzero(insult | (weight > 0))
    person = np.flatnonzero(_found(whole, _SECOND_PERSON)[1])
    text_of = np.repeat(np.arange(len(piece.starts) - 1), np.diff(words.starts))
    near = np.zeros(len(listed), bool)
    if len(person):
        for side in (np.searchsorted(person, listed), np.searchsorted(person, listed) - 1):
            other = person[np.clip(side, 0, len(person) - 1)]
            near |= (np.abs(other - listed) <= NEAR_WORDS) & (text_of[other] == text_of[listed])
    sign = np.flatnonzero(_SIGN[piece.data])
    holder = np.searchsorted(words.begins, sign, "right") - 1
    signs = np.bincount(holder[holder >= 0], minlength=len(words))  # every sign is part of a word
    disguised = np.flatnonzero((signs > 0) & (signs < words.ends - words.begins + 1))
    strongest = np.zeros(len(piece.starts) - 1)
    np.maximum.at(strongest, text_of[listed], weight[listed])

    def in_words(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, words.starts))

    def in_bytes(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[piece.data]), piece.starts))

    n_words, n_bytes = np.maximum(np.diff(words.starts), 1), np.maximum(np.diff(piece.starts), 1)
    insults = in_words(np.flatnonzero(insult))
    return np.stack(
        [
            strongest,
            np.minimum(insults, 5),
            insults / n_words,
            in_words(listed) / n_words,
            in_words(listed[near]) / n_words,
            in_words(person) / n_words,
            in_words(disguised) / n_words,
            in_bytes(_CAPITAL) / n_bytes,
            in_bytes(_MARK) / n_bytes,
            in_bytes(_LOUD) / n_bytes,
        ],
        axis=1,
    )


def _with_features(docs: DataFrame, lexicons: list[Lexicon], name: str, chosen_by: str | None = None) -> DataFrame:
    """Add the rates by the first lexicon, or by the one whose number ``chosen_by`` holds."""
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                rates = [_features(piece, lexicon) for lexicon in lexicons]
                if chosen_by:
                    rates = [np.stack(rates)[piece.rows.column(chosen_by).to_numpy(), np.arange(piece.rows.num_rows)]]
                cuts = np.arange(0, rates[0].size + 1, rates[0].shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*piece.rows.columns, pa.ListArray.from_arrays(cuts, rates[0].ravel())], names=schema.names)

    return docs.mapInArrow(scan, schema)


def _one_of_each_text(labelled: DataFrame) -> DataFrame:
    """Leave out most copies and near-copies: rows that share the smallest hash of four words."""
    schema = T.StructType([*labelled.schema.fields, *(T.StructField(s, T.LongType()) for s in SKETCHES)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                words = WordScan(piece.data, piece.starts, _VALUES)
                grams = np.concatenate([words.hashes(), np.zeros(4, np.uint64)])
                grams = mixed(grams[:-4] + 3 * grams[1:-3] + 5 * grams[2:-2] + 7 * grams[3:-1])
                some = np.flatnonzero(np.diff(words.starts))
                sketches = []
                for k in range(len(SKETCHES)):
                    least = np.zeros(piece.rows.num_rows, np.uint64)
                    if len(some):
                        least[some] = np.minimum.reduceat(mixed(grams + np.uint64(k)), words.starts[some])
                    sketches.append(pa.array(least.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*piece.rows.columns, *sketches], names=schema.names)

    found = labelled.mapInArrow(scan, schema)
    for sketch in SKETCHES:
        found = found.dropDuplicates([sketch])
    return found.drop(*SKETCHES)


def _learn_lexicons(labelled: DataFrame) -> list[Lexicon]:
    """Find the stems that mark toxic documents; ``labelled`` has text, toxic and half (0 or 1).

    Returns three lexicons: learned without half 0, without half 1, and from all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                words = WordScan(piece.data, piece.starts, _VALUES)
                toxic, half = (piece.rows.column(c).to_numpy() for c in ("toxic", "half"))
                text_of = np.repeat(np.arange(len(toxic)), np.diff(words.starts))
                for k, n in enumerate(STEM_BYTES):
                    stems = words.hashes(n)
                    order = np.lexsort((text_of, stems))
                    stems, texts = stems[order], text_of[order]
                    new = np.ones(len(stems), bool)
                    new[1:] = (stems[1:] != stems[:-1]) | (texts[1:] != texts[:-1])  # once a document
                    stems, texts = stems[new], texts[new]
                    if len(stems):
                        first = np.flatnonzero(np.concatenate([[True], stems[1:] != stems[:-1]]))
                        sums = [np.add.reduceat(((toxic == t) & (half == h)).astype(np.int64)[texts], first) for t in (1, 0) for h in (0, 1)]
                        columns = [pa.array(np.full(len(first), k)), pa.array(stems[first].view(np.int64)), *map(pa.array, sums)]
                        yield pa.RecordBatch.from_arrays(columns, names=["kind", "stem", "bad0", "bad1", "good0", "good1"])

    sides = {f"{name}{h}": (F.col("toxic") == t) & (F.col("half") == h) for name, t in (("bad", 1), ("good", 0)) for h in (0, 1)}
    n = labelled.agg(*[F.count_if(on).alias(c) for c, on in sides.items()]).first()
    counted = labelled.mapInArrow(count, "kind long, stem long, bad0 long, bad1 long, good0 long, good1 long")
    sums = counted.groupBy("kind", "stem").agg(*[F.sum(c).alias(c) for c in sides]).where(F.col("bad0") + F.col("bad1") >= STEM_DOCUMENTS)
    odds = (F.col("bad0") + F.col("bad1")) / (F.col("good0") + F.col("good1") + 1)
    rows = sums.where(odds * (n.good0 + n.good1) / max(n.bad0 + n.bad1, 1) >= STEM_RATIO / 2).collect()  # stems of at most ``rows`` labelled texts

    lexicons = []
    for halves in ((1,), (0,), (0, 1)):
        scale = max(sum(n[f"good{h}"] for h in halves), 1) / max(sum(n[f"bad{h}"] for h in halves), 1)
        lexicon = []
        for k in range(len(STEM_BYTES)):
            bad = np.array([sum(r[f"bad{h}"] for h in halves) for r in rows if r.kind == k], float)
            good = np.array([sum(r[f"good{h}"] for h in halves) for r in rows if r.kind == k], float)
            stems = np.array([r.stem for r in rows if r.kind == k], np.int64).view(np.uint64)
            ratio = bad / (good + 1) * scale
            kept = np.flatnonzero((bad >= STEM_DOCUMENTS) & (ratio >= STEM_RATIO))
            kept = kept[np.argsort(stems[kept])]
            lexicon.append((stems[kept], np.log(ratio[kept])))
        lexicons.append(lexicon)
    return lexicons


@dataclass
class ToxicityModel:
    """A fitted scorer. Without trees (one class or no labels at all) any listed word is toxic."""

    lexicon: Lexicon
    trees: PipelineModel | None
    calibration: object | None

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add the calibrated probability that each whole text is toxic; null texts count as empty.

        A column that has this name already is replaced; all others stay as they are.
        """
        docs = docs.drop(column)
        names = []
        for name in ("toxicity_rates", "toxicity_vector", "toxicity_margin", "toxicity_raw", "toxicity_share", "toxicity_class", "toxicity_score"):
            while name in docs.columns:
                name += "_"
            names.append(name)
        rates, vector, margin, raw, share, label, score = names
        found = _with_features(docs, [self.lexicon], rates)
        if self.trees is None:
            return found.select(*docs.columns, F.when(F.col(rates)[3] > 0, 1.0).otherwise(0.0).alias(column))
        trees = self.trees.copy().setFeaturesCol(vector).setRawPredictionCol(raw).setProbabilityCol(share).setPredictionCol(label)
        scored = trees.transform(found.withColumn(vector, array_to_vector(rates))).withColumn(margin, vector_to_array(raw)[1])
        if self.calibration is None:
            return scored.select(*docs.columns, vector_to_array(share)[1].alias(column))
        calibrated = self.calibration.copy().setFeaturesCol(margin).setPredictionCol(score).transform(scored)
        return calibrated.select(*docs.columns, F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0)).alias(column))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    At most ``rows`` labelled documents are used, those with the smallest hash of their id; rows
    with a null id or label teach nothing, and most copies of a text count once. The trees learn
    from rates by a lexicon that their own half of the rows had no part in, so they see how far
    learned stems can be trusted. A quarter of the rows calibrates the trees instead.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "toxicity")
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
    chosen = known.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` pairs of numbers, so every task can hold them.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    _one_of_each_text(texts).select("text", "toxic", (part % 2).alias("half"), (part == 3).alias("calibrating")).write.parquet(f"{folder}/texts")
    labelled = spark.read.parquet(f"{folder}/texts")
    lexicons = _learn_lexicons(labelled)
    rates = _with_features(labelled, lexicons[:2], "rates", "half").select("calibrating", F.col("toxic").cast("double").alias("label"), array_to_vector("rates").alias("features"))
    rates.write.parquet(f"{folder}/rates")
    rates = spark.read.parquet(f"{folder}/rates")
    growing, rest = rates.where(~F.col("calibrating")).coalesce(4), rates.where("calibrating").coalesce(4)
    if growing.select("label").distinct().count() < 2:
        return ToxicityModel(lexicons[2], None, None)
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7).fit(growing)
    margins = trees.transform(rest).select("label", vector_to_array("rawPrediction")[1].alias("features"))
    if margins.select("label").distinct().count() < 2:
        return ToxicityModel(lexicons[2], trees, None)
    return ToxicityModel(lexicons[2], trees, IsotonicRegression().fit(margins))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Null and empty texts are scored like any other. Without labels only documents with listed words go.
    """
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    return fit_toxicity(docs, labels).score(docs, score).where(F.col(score) < threshold).drop(score)
