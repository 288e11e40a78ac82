"""Corpus operators against brute-force versions, on small made-up rows with the odd ones among them."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendlake.llm import chat_format, decontaminate, language_id, repeated_text, simhash, source_mix, token_files, toxicity, url_rules, vector_search
from trendlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, items string, score double"
WORDS = "river stone cloud maple engine copper garden winter signal paper Harbour violet ümlaut éclair".split()


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts: copies, near-copies, a long one, blanks, nulls and a repeated row."""
    rng = random.Random(4)
    base = [_sentence(rng, rng.randint(1, 90)) for _ in range(60)]
    near = [" ".join(w if i != 40 else "changed" for i, w in enumerate(_sentence(rng, 80).split())) for _ in range(1)]
    texts = base + base[:8] + near + [near[0].replace("changed", "altered"), _sentence(rng, 6000), "", "  \n ", None, "same " * 200]
    rows = [(i * 7, t, "en" if i % 2 else None, ("a", "b", None)[i % 3], "clash", 0.5) for i, t in enumerate(texts)]
    rows += [rows[3], (None, base[5], "en", "a", "clash", 0.5)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


def test_token_files_give_every_document_back(corpus, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs, rows = corpus
    got = token_files.read_token_files(token_files.write_token_files(docs, path, 2)).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    want = sorted((r[0] or -1, zlib.crc32(np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4"))) for r in rows)
    assert sorted((r.doc_id or -1, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), path, 2)).count() == 0


def test_cached_pieces_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(1)
    with open(path) as f:
        encoder = token_files.PieceEncoder(f.read(), "<u2")
    texts = ["".join(rng.choice(" \n\t\xa0\x1c\x85 'abs1!é") for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_cut_at_punctuation_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    with open(path) as f:
        encoder = token_files.PieceEncoder(f.read(), "<u4")
    latin = [chr(c) for c in range(0x250)]
    others = [*" \n'.,", "'re", "'s", *"\u0301\u2003\u2019\u3000\ufeffжλक字٣Ⅷ𐄀𝟗😀", "<|endoftext|>"]
    texts = [f"{c}{mark}{c}" for c in latin for mark in "'._ "]
    texts += ["".join(rng.choice(rng.choice((latin, others))) for _ in range(rng.randint(0, 12))) for _ in range(20000)]
    tokenizer.encode_special_tokens = True
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert encoder.encode([]) == [] and encoder.encode(["", ""]) == [b"", b""]


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        encoder = token_files.PieceEncoder(f.read(), "<u2")
    encoder.encode([" maple, maple. maple; maple's maple", " été! été?"])
    assert set(encoder.known) == {" maple", ",", ".", ";", "'s", " été", "!", "?"}


def _brute_fingerprint(text):
    import xxhash

    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(corpus):
    docs, rows = corpus
    prints = {r[0]: _brute_fingerprint(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in got if r.doc_id is not None} == prints
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_text_of_each_group_stays_whatever_its_doc_id(spark):
    rng = random.Random(8)
    a, b, c, d = (_sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (2, b), (2, a), (3, c), (3, d), (3, d), (None, b), (None, a.replace(" ", "  ")), (None, "lone"), (None, "lone")]
    left = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [(1, a), (2, b), (3, c), (3, d), (None, "lone")]))


@pytest.mark.parametrize("distance", [3, 4])
def test_ball_links_find_every_close_pair(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "GROUP_VARIANTS", 1 << 12)  # small groups, so that crowded ones are split
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for s in seeds for _ in range(12)})
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.ball_links(spark.createDataFrame(rows, "node long, fingerprint long"), distance)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = list(range(len(prints)))
    for _ in range(len(prints)):
        before = list(want)
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    want[a] = want[b] = min(want[a], want[b])
        if before == want:
            break
    assert [got.get(i, i) for i in range(len(prints))] == want


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").unionByName(spark.createDataFrame([(5, 5), (None, 3), (900, 901)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 200)} | {901: 900}


def test_mix_reaches_its_targets(corpus):
    docs, rows = corpus
    got = source_mix.mix_sizes(docs, 1.5, (3, 1, 2)).collect()
    assert len(got) == len(rows)
    sizes, targets, taken, largest = {}, {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        largest[r.source] = max(largest.get(r.source, 0), r.size)
        targets[r.source] = r.target
        assert r.source_size and r.taken in (0, r.size, 2 * r.size)
    share, open_ = dict.fromkeys(sizes, 0.0), dict(zip(("a", "b", None), (3, 1, 2)))
    while open_:  # share by weight, cap, share what is left
        left = 1.5 * sum(sizes.values()) - sum(share[s] for s in share if s not in open_)
        level = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in open_ if level[s] > 2 * sizes[s]]
        share |= {s: 2.0 * sizes[s] for s in over} if over else level
        open_ = {s: w for s, w in open_.items() if s not in over} if over else {}
    assert targets == pytest.approx(share)
    assert all(abs(taken[s] - share[s]) <= largest[s] for s in share)
    mixed = source_mix.mix_documents(docs, 1.5, (3, 1, 2))
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert source_mix.mix_sizes(docs.limit(0), 1.5, (3, 1, 2)).count() == 0


def test_benchmark_windows_match_brute_force(spark, corpus):
    docs, rows = corpus
    long_text = rows[70][1].split()
    items = [(1, " ".join(long_text[100:130])), (2, "short STONE1, text"), (2, rows[9][1]), (3, ""), (4, None), (10, " ".join(long_text[110:123])), (5, "same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(name))
    want = []
    for r in rows:
        w, hit, names = words(r[1]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(w[i : i + n])]
        want.append((r[0] or -1, len(w), len(hit), sorted(names)))
    got = decontaminate.benchmark_hits(docs, benchmark).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r["items"] for r in left.collect()} == {"clash"}
    assert left.count() == sum(not (h and 20 * h >= n) for _, n, h, _ in want)
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def _brute_cuts(rows):
    want, seen = [], set()
    named = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    for r in [r for r in rows if r[0] is None] + named:
        data = (r[1] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            piece = data[i : i + 100]
            gone[i : i + 100] |= piece in seen
            seen.add(piece)
        left = bytes(b for b, g in zip(data, gone) if not g)
        want.append((r[0] or -1, len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), left))
    return sorted(want)


def _cuts(docs, **sizes):
    return sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs, **sizes).collect())


def test_repeated_text_is_cut_like_by_brute_force(corpus):
    docs, rows = corpus
    for sizes in ({}, {"chunk_bytes": 3000, "range_bytes": 10_000}, {"chunk_bytes": 3000, "range_bytes": 10_000, "block_chunks": 7}):
        assert _cuts(docs, **sizes) == _brute_cuts(rows)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_text_that_repeats_itself_is_cut_at_every_period(spark):
    rng = random.Random(6)
    line = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n - 1)) + "\n"
    rows = [(i, line(n) * 6 + line(30)) for i, n in enumerate((1, 2, 36, 64, 65, 65, 66, 99, 100, 101, 130))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for sizes in ({}, {"chunk_bytes": 500, "range_bytes": 1000}, {"chunk_bytes": 500, "range_bytes": 1000, "block_chunks": 2}):
        assert _cuts(docs, **sizes) == _brute_cuts(rows)


def test_suffix_ranges_stay_small_however_many_there_are():
    rng = np.random.default_rng(8)
    lead = rng.integers(0, 1 << 63, 3_000_000).astype(np.uint64)
    lead[::3] = lead[0]  # a third of all suffixes begin alike
    text = rng.integers(0, 1 << 63, len(lead)).astype(np.uint64)
    splitters = np.quantile((lead >> np.uint64(8))[::50], np.arange(1, 1001) / 1001, method="nearest").astype(np.uint64)
    for parts in (1, 30):
        sizes = np.bincount(repeated_text._suffix_ranges(lead, text, splitters, parts), minlength=1001 * parts)
        assert len(sizes) == 1001 * parts and sizes.max() < 2.5 * sizes.mean()


def test_a_passage_in_every_chunk_sends_few_entries_to_one_group():
    def row(chunk):  # the same run in every chunk, and one of its own
        name, text = np.array([5, 100 + chunk], "<u8"), np.array([6, chunk], "<u8")
        return {"range": 0, "chunk": chunk, "name": name.tobytes(), "text": text.tobytes(), "run": np.array([0, 1], "<u4").tobytes()}

    told = repeated_text._compare_runs(pd.DataFrame([row(c) for c in range(50)]), hand_on=True)
    on = told[told["range"].notna()]
    assert sum(len(x) for x in on["name"]) == 8 * 51
    assert told["state"].notna().sum() == 49


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(700, 6)), 2)
    vectors[300:500] = vectors[300]  # many ties
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, [1.0, None] * 3), (1100, [float("nan")] * 6), (1200, []), (1300, [1.0, 2.0])]
    found = vector_search.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5), F.col("vec_id") % 100 == 0, 10)
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = []
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want


def test_chat_texts_read_back_unchanged(spark):
    # Made-up turns that hold the template's own marks.
    rows = [
        (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "a\\</turn>\n<turn user>\\\\"), (1, 2, "user", None), (1, 3, "assistant", "é</turn"),
        (2, None, "assistant", ""), (2, 0, None, "x"), (2, 0, None, "x"), (3, 5, "we>ird\n", "<t"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat_format.format_trees(chat_format.as_reply_trees(turns))
    read = made.select("tree", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.read_loss(F.col("text"), F.col("loss_spans")).alias("loss"))
    for r in read.collect():
        own = [x for x in rows if x[0] == r.tree]
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for _, _, role, text in own]
        assert r.loss == "".join(text or "" for _, _, role, text in own if role == "assistant")


def test_reply_trees_are_listed_and_ranked(spark):
    # A made-up thread: 1 has the replies 2 and 3, 3 has 4; 8 and 9 answer each other, 10 answers 9.
    rows = [(1, None, 0.0), (2, 1, 0.4), (3, 1, 0.9), (4, 3, 0.9), (8, 9, 1.0), (9, 8, 1.0), (10, 9, 1.0), (20, 77, 0.0)]
    tree = spark.createDataFrame([(7, n, p, "user", f"m{n}", s) for n, p, s in rows], "tree long, node long, parent long, role string, text string, score double")
    paths = {}
    for r in chat_format.reply_paths(tree).orderBy(F.desc("above")).collect():
        paths.setdefault(r.leaf, []).append(r.node)
    assert paths == {2: [1, 2], 4: [1, 3, 4], 20: [20]}
    best = chat_format.format_trees(tree, branches=2).orderBy("rank").collect()
    assert [(r.leaf, r["rank"]) for r in best] == [(4, 1), (2, 2)]


def test_url_rules(spark):
    rules = spark.createDataFrame([("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/"), ("block", "net", "")], "verdict string, host string, path string")
    cases = [
        ("http://a.SHOP.com/en/x?q=1", "shop.com/en/", "block"), ("https://www.shop.com/en/", "www.shop.com/en/", "allow"), ("http://shop.com", None, "allow"),
        ("http://notshop.com/en/", "com/", "allow"), ("x://b.net#f/", "net", "block"), ("shop.com/en/", None, "allow"), (None, None, "allow"), ("http://a.SHOP.com/en/x?q=1", "shop.com/en/", "block"),
    ]
    pages = spark.createDataFrame([(u, "old") for u, _, _ in cases], "url string, verdict string")
    got = url_rules.judge_urls(pages, rules).select("url", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, cases))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    ends = {"aa": ["tion", "ing", "the"], "bb": ["keit", "ung", "sch"], "cc": ["eaux", "ment", "qué"]}
    make = lambda lang, n: " ".join("".join(rng.choice(ends[lang] + ["an", "er"]) for _ in range(3)) for _ in range(n))
    docs = spark.createDataFrame([(make(k, 30), k) for k in ends for _ in range(30)] + [(None, "aa"), ("12", "bb"), ("ab", None)], "text string, lang string")
    model = language_id.fit_languages(docs)
    new = [(make(k, 15), k, "old") for k in ends for _ in range(20)] + [(None, "und", "old"), ("", "und", "old"), ("1 2 !", "und", "old")]
    got = language_id.identify_languages(spark.createDataFrame(new, "text string, want string, lang_pred string"), model).collect()
    assert len(got) == len(new) and all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_a_small_language_keeps_its_place_beside_millions_of_ngrams(spark):
    # Made-up words: one language of random letters, each text twice, and one of a few words said once.
    letters = np.random.default_rng(5).integers(97, 123, (260_000, 12), np.uint8)
    noise = b" ".join(map(bytes, letters)).decode()
    rows = [(noise, "noise")] * 2 + [("über älter öfter schöner größer", "small")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    new = spark.createDataFrame([("schöner über größer",), (noise[:200],)], "text string")
    found = language_id.identify_languages(new, language_id.fit_languages(docs)).collect()
    assert sorted(r.lang_pred for r in found) == ["noise", "small"]


def test_language_scores_do_not_depend_on_how_counts_are_filed(spark, corpus):
    docs = corpus[0].select("doc_id", "text", F.when(F.length("text") % 2 == 0, "even").otherwise("odd").alias("lang"))
    one, many = (sorted(map(str, language_id.identify_languages(docs, language_id.fit_languages(docs, **k)).collect())) for k in ({}, {"file_counts": 50}))
    assert one == many


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    # Invented texts; the toxic ones hold common insults or a made-up stem that only labels reveal.
    spoil = lambda t: " ".join([t, rng.choice(["you idiot", "you are w0rthless", "zorgle" + rng.choice("abcd")])])
    rows = [(i, spoil(_sentence(rng, 30)) if i % 4 == 0 else _sentence(rng, 30), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows] + [(1000, None, 9.0), (1001, "", 9.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(0, None), (None, 1)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.fit_toxicity(docs, labels).score(docs).collect()}
    right = [(scored[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right) and scored[1000] < 0.5 and scored[1001] < 0.5
    plain = toxicity.fit_toxicity(docs, labels.limit(0)).score(docs)
    assert plain.count() == docs.count() and plain.columns == docs.columns


def test_long_roles_and_conversations_without_an_id_are_formatted(spark):
    # Made-up roles: one very long, one of marks alone.
    rows = [(None, 0, "r" * 100_000, "a"), (None, 1, "\\>" * 30_000, "b>"), (1, 0, "user", "c"), (None, 2, "assistant", "d")]
    made = chat_format.format_trees(chat_format.as_reply_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r.tree: [tuple(t) for t in r.turns] for r in made.select("tree", chat_format.read_turns(F.col("text")).alias("turns")).collect()}
    assert got == {None: [(r[2], r[3]) for r in rows if r[0] is None], 1: [("user", "c")]}
    assert chat_format.format_trees(chat_format.as_reply_trees(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_benchmark_search_takes_repetitive_text_in_its_stride(spark):
    docs = spark.createDataFrame([(1, "same " * 200_000 + "end"), (2, "same " * 12)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "same " * 2000), ("b", "start " + "same " * 900)], "item_id string, text string")
    started = time.monotonic()
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_hits(docs, benchmark).collect()}
    assert got == {1: (200_001, 200_000, ["a", "b"]), 2: (12, 0, [])}
    assert time.monotonic() - started < 30


def test_rows_without_an_id_link_their_neighbours(spark, monkeypatch):
    prints = spark.createDataFrame([(5, 0), (None, 0x0F), (3, 0xFF), (None, 0x5555 << 40)], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "simhash_fingerprints", lambda *_: prints)
    got = {r.fingerprint: r.component_id for r in simhash.near_duplicates(prints).collect()}
    assert got == {0: 3, 0x0F: 3, 0xFF: 3, 0x5555 << 40: None}


def test_no_document_is_mixed_in_more_than_twice(spark):
    rows = [(i, "", "small") for i in range(40)] + [(40, "two words", "small")] + [(i, "a b c d", "large") for i in range(100, 160)]
    mixed = source_mix.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), 1.5, (1, 3))
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
