"""The corpus jobs over whole small tables: every returned digest against a plain Python version."""

from __future__ import annotations

import hashlib
import re
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from trendlake.llm import jobs


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    rows = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows, key=lambda r: r.doc_id)}


def _encoded(texts):
    """Start, length and checksum of every text's ids, in the order given."""
    tokenizer, start, want = Tokenizer.from_file(jobs.tokenizer_path()), 0, []
    for name, text in texts:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, jobs.END_ID]
        want.append((name, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    return want


def test_token_positions_and_checksums(spark, tiny_dir, texts):
    got = jobs.encode_corpus(spark, tiny_dir).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == _encoded(texts.items())


def test_bytes_left_without_repeats(spark, tiny_dir, texts):
    seen, want = set(), []
    for name, text in texts.items():
        data = text.encode()
        gone = np.zeros(len(data) + 1, np.int64)
        for i in range(len(data) - 99):
            piece = hash(data[i : i + 100])
            if piece in seen:
                gone[i] += 1
                gone[i + 100] -= 1
            seen.add(piece)
        cut = np.cumsum(gone[:-1]) > 0
        left = np.frombuffer(data, np.uint8)[~cut].tobytes()
        want.append((name, len(data), int(cut.sum()), int(np.diff(cut.astype(int), prepend=0).clip(0).sum()), _sha(left)))
    got = jobs.cut_repeated_text(spark, tiny_dir)
    assert sorted(map(tuple, got.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect())) == want


def test_lines_left_without_repeats(spark, tiny_dir, texts):
    key = lambda line: _lower(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    holders = defaultdict(set)
    for name, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(name)
    want = []
    for name, text in texts.items():
        lines = text.split("\n")
        kept = [s for s in lines if len(key(s)) < 20 or len(holders[key(s)]) < 3 or max(holders[key(s)]) == name]
        want.append((name, len(lines), len(lines) - len(kept), _sha("\n".join(kept))))
    got = jobs.drop_repeated_lines(spark, tiny_dir)
    assert sorted(map(tuple, got.select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect())) == want


def _contamination(texts, items):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = defaultdict(set)
    for r in items:
        w = words(r.text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(r.item_id))
    lengths = {len(w) for w in windows}
    for name, text in texts:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        yield name, len(w), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w)


def test_benchmark_hits(spark, tiny_dir, texts):
    items = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect()
    got = jobs.find_contamination(spark, tiny_dir)
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted(map(tuple, got.select(*columns).collect())) == list(_contamination(texts.items(), items))


def test_verdicts_on_urls(spark, tiny_dir):
    rules = [(f"{host}{path}", host, path, verdict) for verdict, host, path in jobs.URL_RULES]
    got = {r.page_id: r for r in jobs.judge_page_urls(spark, tiny_dir).collect()}
    pages = spark.read.parquet(f"{tiny_dir}/pages.parquet").select("page_id", "url").collect()
    assert len(got) == len(pages)
    for page in pages:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (_lower(parts[1]), parts[2]) if parts else ("", "")
        fits = [r for r in rules if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])]
        best = max(fits, key=lambda r: len(r[0]), default=(None, "", "", "allow"))
        r = got[page.page_id]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best[0], best[3]), page.url


def test_the_pipeline_encodes_what_its_filters_keep(spark, tiny_dir, texts):
    got = sorted(map(tuple, corpus_pipeline.run(spark, tiny_dir).select("start", "doc_id", "n_tokens", "ids_crc32").collect()))
    assert [(name, *rest) for _, name, *rest in got] == [(name, n, crc) for name, _, n, crc in _encoded((r[1], texts[r[1]]) for r in got)]
    assert [r[0] for r in got] == np.cumsum([0, *(r[2] for r in got)])[:-1].tolist()

    kept = {r[1] for r in got}
    toxic = {r.doc_id for r in spark.read.parquet(f"{tiny_dir}/labels.parquet").where("toxic = 1").collect()}
    groups = defaultdict(set)
    for r in jobs.group_near_duplicates(spark, tiny_dir).collect():
        groups[r.component_id].add(r.doc_id)
    items = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect()
    foreign = {name for name, *_, contaminated in _contamination(texts.items(), items) if contaminated}
    assert not kept & foreign
    assert len(kept & toxic) <= len(toxic) / 4  # eleven toxic examples do not teach every insult
    assert all(len(group & kept) <= 1 for group in groups.values())
    clean = {next(iter(g)) for g in groups.values() if len(g) == 1} - toxic - foreign
    assert len(kept & clean) > 0.5 * len(clean)  # the mix takes less than all of some sources
