"""Line deduplication, vector codes and whitening against plain versions, on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from trendlake.llm import vector_codes, whitening
from trendlake.llm.cuckoo import CuckooFilter
from trendlake.llm.repeated_lines import LineIndex


def test_cuckoo_filter_finds_what_was_added_and_not_removed():
    keys = np.random.default_rng(3).integers(-(2**63), 2**63, (9000, 2))
    made = CuckooFilter.for_keys(500)  # far too small, so that tables are added
    made.add(keys[:2000])
    made.add(keys[2000:6000])
    assert made.contains(keys[:6000]).all()
    assert made.contains(keys[6000:]).mean() < 0.05
    made.remove(keys[:3000])
    assert made.contains(keys[3000:6000]).all()
    assert made.contains(keys[:3000]).mean() < 0.05
    made.remove(keys[3000:6000])
    assert not made.tables.any()


def test_cuckoo_filter_keeps_keys_apart_that_look_alike():
    keys = np.tile(np.array([[1 << 50, 7]]), (20, 1))
    made = CuckooFilter.for_keys(4)
    made.add(keys)
    made.remove(keys[:19])
    assert made.contains(keys[:1]).all()
    made.remove(keys[:1])
    assert not made.tables.any()


def _key(line):
    return line.encode().strip(b" \t\n\v\f\r").lower().decode()


def _without_repeats(texts):
    """Plain version: texts by doc_id, each a list of the texts of its rows."""
    holders = defaultdict(set)
    for doc, rows in texts.items():
        for line in (line for t in rows for line in (t or "").split("\n")):
            holders[_key(line)].add(doc)
    repeated = {k: max(d) for k, d in holders.items() if len(k) >= 20 and len(d) >= 3}
    return sorted((doc, len((t or "").split("\n")), "\n".join(x for x in (t or "").split("\n") if repeated.get(_key(x), doc) == doc))
                  for doc, rows in texts.items() for t in rows)


def test_lines_come_back_when_documents_leave(spark):
    rng = random.Random(5)
    # Made-up lines: too short, 20 characters with umlauts, blank, and variants that share a key.
    lines = ["short", "nineteen characters", "zwanzig Zeichen Ümläu", "", "   ", *[f"an ordinary line of the corpus, number {i}" for i in range(12)]]
    variants = [str, str.upper, lambda x: f" \t{x}\r", lambda x: f"\xa0{x}"]

    def text():
        return "\n".join(rng.choice(variants)(rng.choice(lines)) for _ in range(rng.randint(1, 9)))

    texts = {i: [text()] for i in range(40)} | {40: [None], 41: [""], 42: ["\n\n"], 43: [text(), text()], 44: ["x" * 100_000 + "\n" + lines[-1]]}
    schema = "doc_id long, text string, doc string, kept int"  # two names that the result or its steps use too

    def frame(ids):
        return spark.createDataFrame([(i, t, "d", 1) for i in ids for t in texts[i]], schema).repartition(3)

    def left(index, ids):
        found = index.drop_repeated_lines(frame(ids))
        assert found.columns == ["doc_id", "text", "doc", "n_lines", "n_dropped", "kept"]
        return sorted((r.doc_id, r.n_lines, r.kept) for r in found.collect())

    index = LineIndex(spark)
    index.add(frame(range(25)))
    index.add(frame(range(25, 45)))
    assert left(index, texts) == _without_repeats(texts)
    gone = [*range(2, 20), 38, 39, 43]
    index.remove(spark.createDataFrame([(i,) for i in [*gone, 999]], "doc_id long"))
    stay = {i: t for i, t in texts.items() if i not in gone}
    assert left(index, stay) == _without_repeats(stay)
    index.remove(frame([1]))
    index.add(frame([1, 5]))
    stay = {i: t for i, t in texts.items() if i in stay or i == 5}
    assert left(index, stay) == _without_repeats(stay)


def test_rows_without_an_id_and_empty_tables_have_lines_too(spark):
    line = "a line that four documents hold"
    docs = spark.createDataFrame([(None, line), (None, line), (1, line), (2, line)], "doc_id long, text string")
    index = LineIndex(spark)
    index.add(docs)
    assert sorted((r.doc_id or 0, r.kept) for r in index.drop_repeated_lines(docs).collect()) == [(0, ""), (0, ""), (1, ""), (2, line)]
    empty = LineIndex(spark)
    empty.add(docs.limit(0))
    assert empty.drop_repeated_lines(docs.limit(0)).count() == 0
    assert LineIndex(spark).drop_repeated_lines(docs).where("n_dropped > 0").count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors in clusters, with copies, ties, gaps, odd lengths and clashing columns."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] + rng.integers(-2, 3, 8) / 8).tolist()) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)] + [rows[7]]
    odd = [(400, None), (401, []), (402, [0.1] * 7), (403, [None] + [0.1] * 7), (404, [float("nan")] * 8), (405, [float("inf")] * 8), (406, [1e30] * 8)]
    frame = spark.createDataFrame([(i, v, "a", 1) for i, v in rows + odd], "vec_id long, embedding array<double>, code string, whole int")
    return frame.repartition(4), sorted(rows)


def test_vector_codes_equal_plain_rounds(vectors):
    frame, rows = vectors
    x = np.floor(4096 * np.array([v for _, v in rows])).astype(np.int64)
    books = x[:6].reshape(6, 4, 2).transpose(1, 0, 2).copy()
    for _ in range(5):
        for p in range(4):
            part = x[:, 2 * p : 2 * p + 2]
            nearest = ((part[:, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1)
            books[p] = [part[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else books[p][j] for j in range(6)]
    got = vector_codes.fit_codebooks(frame, parts=4, entries=6, rounds=5)
    assert (got == books).all()
    coded = vector_codes.encode_vectors(frame, got)
    assert coded.columns == ["vec_id", "whole", "code", "error"]
    away = np.stack([((x[:, None, 2 * p : 2 * p + 2] - books[p]) ** 2).sum(axis=2) for p in range(4)])
    want = [(i, "".join(f"{j:02x}" for j in code), int(e)) for (i, _), code, e in zip(rows, away.argmin(axis=2).T, away.min(axis=2).sum(axis=0))]
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == want
    none = vector_codes.fit_codebooks(frame.limit(0))
    assert vector_codes.encode_vectors(frame, none).count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(frame, parts=3)


def test_reassigning_keeps_to_the_lower_entry_on_ties():
    rng = np.random.default_rng(7)
    parts = rng.integers(-3, 4, (400, 2))
    entries = rng.integers(-3, 4, (7, 2))
    nearest, distance = vector_codes.assign(parts, entries)
    for _ in range(30):
        new = np.where(rng.random((7, 1)) < 0.3, rng.integers(-3, 4, (7, 2)), entries)
        vector_codes.reassign(parts, new, (new != entries).any(axis=1), nearest, distance)
        entries = new
        want = vector_codes.assign(parts, entries)
        assert (nearest == want[0]).all() and (distance == want[1]).all()


def test_long_vectors_have_exact_distances():
    parts = np.array([[2**23, -(2**23)] * 8, [1, 2] * 8])
    entries = np.array([[-(2**23) + 1, 2**23 - 1] * 8, [0, 1] * 8])
    want = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, e)) for e in entries] for p in parts]
    assert vector_codes.squared_distances(parts, entries).tolist() == want


def test_whitened_vectors_have_unit_covariance(vectors):
    frame, rows = vectors
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, mean = len(fitted), fitted.sum(axis=0) / len(fitted)
    values, directions = np.linalg.eigh((fitted - mean).T @ (fitted - mean) / n)
    fit = whitening.fit_whitening(frame, components=3)
    assert fit.n == n and fit.identity_error < 1e-9
    assert np.allclose(fit.variances, values[::-1][:3]) and np.isclose(fit.total_variance, values.sum())
    got = whitening.whiten(frame, fit).orderBy("vec_id", "component").collect()
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, k) for i, _ in rows for k in (1, 2, 3))
    want = (x - mean) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    place = {i: k for k, (i, _) in enumerate(rows)}
    found = np.zeros_like(want)
    for r in got:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[place[r.vec_id]], fitted.sum(axis=0)))
    order = [place[i] for i, _ in rows]
    assert np.allclose(np.abs(found[order]), np.abs(want[order]), atol=1e-9)


def test_close_eigenvalues_settle_over_many_dimensions():
    rng = np.random.default_rng(9)
    basis = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    values = np.concatenate([[30, 20, 10.02, 10.01], np.linspace(10, 5, 196)])
    matrix = (basis * values) @ basis.T
    found, directions = whitening.strongest_directions(lambda q: matrix @ q, 200, 4)
    assert np.allclose(found, values[:4])
    assert np.allclose(np.abs(np.sum(directions * basis[:, :4], axis=0)), 1, atol=1e-12)
    assert whitening.lowest_eigenvalue(lambda q: matrix @ q, 200) <= 5


def test_equal_vectors_have_no_directions(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], "vec_id long, embedding array<double>")
    for frame in (same, same.limit(0)):
        assert whitening.whiten(frame, whitening.fit_whitening(frame)).count() == 0
    few = same.limit(1).union(spark.createDataFrame([(9, [0.75, 0.25])], same.schema))
    fit = whitening.fit_whitening(few)
    assert [(r.component, abs(round(r.whitened, 9)), r.deviation) for r in whitening.whiten(few, fit).collect()] == [(1, 1.0, 4096)] * 2
