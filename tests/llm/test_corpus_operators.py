"""Corpus operators against plain versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from moodlake.llm import (contamination, embeddings, language, licenses, minhash, packing, passages, personal_data,
                          sharding, warc)
from moodlake.llm.components import connected_components
from moodlake.llm.scratch import Scratch

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "eo", "in", "ur", "ast", "é")]
ODD_TEXTS = [None, "", " \n\t ", "a", "½ ☃ —", "x" * 30_000, "word " * 3000, "Ünï 日本語 テキスト", "a b  c \r\n"]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def make(spark):
    """Documents with an extra column whose name the operators use themselves."""
    def build(texts, keys=None):
        keys = keys or range(len(texts))
        rows = [(k, t, "en", "mine") for k, t in zip(keys, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string").repartition(3)
    return build


def union_find(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(300 + i, 301 + i) for i in range(20)]
    frame = spark.createDataFrame(links + [(5, 5), (None, 4)], "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, Scratch(spark, "test")).collect()}
    links = [(a, b) for a, b in links if a != b]
    assert found == union_find({n for link in links for n in link}, links)
    assert connected_components(frame.limit(0), Scratch(spark, "test")).count() == 0


def test_near_duplicates_match_a_comparison_of_all_pairs(make):
    rng, texts = random.Random(1), list(ODD_TEXTS)
    for k in range(12):
        words = prose(k, 60 + 10 * k).split()
        for _ in range(6):  # copies with more and more changed words
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    texts += [texts[-1].upper().replace("É", "é"), "short text", "Short  text"]
    found = {r.doc_id: r for r in minhash.near_duplicates(make(texts), size=4).collect()}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = union_find(range(len(texts)), links)
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == \
        {k: (len(sets[k]), expected[k], expected[k] == k) for k in expected}


def test_large_buckets_are_compared_in_blocks(make, monkeypatch):
    monkeypatch.setattr(minhash, "SMALL_BUCKET", 3)
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 5)
    base = prose(9, 120).split()
    texts = []
    for k in range(40):  # a chain: only neighbours are similar enough
        texts.append(" ".join(base))
        base[3 * k % 120] = f"new{k}"
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for a, b in combinations(range(40), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(make(texts)).collect()}
    assert found == union_find(range(40), links)


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    rows = [v + rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.3]) for v in base for _ in range(5)]
    vectors = [[float(np.float32(x)) for x in v] for v in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, vectors[0]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_embeddings(frame).collect()}
    unit = np.array(vectors + [vectors[0]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids = [*range(len(vectors)), len(vectors) + 6]
    links = [(ids[a], ids[b]) for a, b in combinations(range(len(ids)), 2) if unit[a] @ unit[b] >= 0.95]
    roots = union_find(range(len(vectors) + 7), links)
    right = sum(found[k] == (sum(k in link for link in links), roots[k]) for k in roots)
    assert len(found) == len(roots) and right >= 0.99 * len(roots)


def test_many_equal_embeddings_are_one_node(spark):
    n = 100_000
    frame = spark.range(n + 2).selectExpr(
        "id as vec_id", f"case when id < {n} then array(1f, 2f, 3f) when id = {n} then array(1f, 2f, 3.1f)"
        " else array(-1f, 0f, 0f) end as embedding")
    found = embeddings.linked_embeddings(frame).groupBy("n_links", "component_id").count().collect()
    assert {tuple(r) for r in found} == {(n, 0, n + 1), (0, n + 1, 1)}


def test_archives_round_trip(spark, tmp_path):
    texts = [None, "", "tiny", "tiny", "p" * 100, "p" * 100, "é" * 60, "é" * 60, *(prose(k, 300) for k in range(30))]
    rows = [(100 - i, f"http://x.example/{i} ü", t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (None, None, "p" * 100)], "page_id long, url string, html string").repartition(3)
    path = str(tmp_path / "archive")
    warc.write_archive(frame, path, "page_id", "url", "html")
    found = {r.key: r for r in warc.read_archive(spark, path).collect()}
    assert len(found) == len(rows) + 1
    for key, _, text in rows:
        data, row = (text or "").encode(), found[str(key)]
        first = min(k for k, _, t in rows if (t or "") == (text or ""))
        revisit = len(data) >= 100 and first != key
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", str(first)) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)
    assert found[None].refers_to == "95"
    empty = str(tmp_path / "empty")
    warc.write_archive(frame.limit(0), empty, "page_id", "url", "html")
    assert warc.read_archive(spark, empty).count() == 0


def test_shards_are_contiguous_and_balanced(make):
    texts = ODD_TEXTS + [prose(k, k % 90) for k in range(400)]
    placed = sharding.balanced_shards(make(texts), 7).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(texts))) and placed[0].row == "mine"
    sizes = {s: sum(r["size"] for r in placed if r.shard == s) for s in range(7)}
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in placed)
    for s in range(7):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots)))
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 1 for r in placed)


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_packing_keeps_every_token(make):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ODD_TEXTS + ["a<|endoftext|> b", *(prose(k, 17 * k % 400) for k in range(150))]
    rows = packing.pack_documents(make(texts), TOKENIZER, capacity=256).collect()
    whole: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(whole[k], "<u4").tolist() == ids
    bins: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 256
    assert len(bins) <= 1.05 * sum(bins.values()) / 256 + 1


def test_language_labels(make):
    # Two made-up languages that share no letters.
    one = lambda k, n: " ".join(random.Random(k).choices(["bada", "dabba", "cab"], k=n))
    two = lambda k, n: " ".join(random.Random(k).choices(["lumo", "olum", "mullo"], k=n))
    texts = [one(k, 30) for k in range(20)] + [two(k, 30) for k in range(20)]
    docs = make(texts)
    from pyspark.sql import functions as F
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 20, "aa").otherwise("bb"))
    model = language.train(docs)
    mixed = [one(50, 40) + ". " + two(50, 20), two(51, 9), None, "", "12 ½ — !", "я я"]
    found = {r.doc_id: r for r in language.label_languages(make(mixed), model).collect()}
    assert [tuple(s) for s in found[0].spans] == [("aa", 0, 40), ("bb", 40, 60)]
    assert [found[k].lang_pred for k in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert found[5].lang_pred in ("aa", "bb") and found[2].spans == []
    nothing = language.label_languages(make(mixed), language.train(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_viterbi_is_the_best_of_all_paths():
    from itertools import product
    scores = np.random.default_rng(2).normal(0, 3, (6, 3)).astype(np.float32)
    cost = lambda path: sum(scores[i, x] for i, x in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
    best = max(product(range(3), repeat=6), key=cost)
    assert tuple(language.best_path(scores, np.array([0, 6]), 2.5)) == best


def test_personal_data_patterns(make):
    # All addresses and numbers are invented.
    texts = ODD_TEXTS + ["a@b.cd@e.fg x%y@q.r 1.2.3.4.5.6.7.8 1.2.3.999; 4111 1111-1111 1111, +1 (555) 010-9999.",
                         "jo.doe7@mail.example wrote; JO.DOE7 again", "+" * 2000 + "1" * 5000]
    docs = make(texts)
    found = {r.doc_id: r.personal_data for r in
             personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    patterns = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"))
    for k, text in enumerate(texts):
        got = [(s.kind, s.start, s.end) for s in found[k] if s.pattern]
        for kind, pattern in patterns if k < len(texts) - 1 else ():
            expected = [(kind, *m.span()) for m in re.finditer(pattern, text or "")
                        if kind == "email" or all(int(p) < 256 for p in m[0].split("."))]
            assert [g for g in got if g[0] == kind] == expected
    kinds = [s.kind for s in found[len(ODD_TEXTS)] if s.pattern]
    assert kinds.count("card") == 1 and kinds.count("phone") == 1


def test_repeated_mentions_share_a_label(make):
    # All addresses and numbers are invented.
    texts = ["jo.doe7@mail.example wrote; JO.DOE7 again, order 7712345", "Ring +1 555 010-9999. Or 15550109999, or 5550109999!",
             "mary_x signed; later mary_x@mail.example did", "lot 4815162342 and lot 4815162342"]
    # The word before the at sign is common, so repeating it says nothing.
    texts += [f"support{k % 7}: write to support@site{k}.example for support with item {k}" for k in range(300)]
    texts += [f"for item {k} the support is open" for k in range(300)]
    docs = make(texts)
    field = personal_data.train(docs)

    def added(field):
        return {(r.doc_id, texts[r.doc_id][s.start:s.end], s.kind)
                for r in personal_data.find_personal_data(docs, field).collect() for s in r.personal_data if not s.pattern}
    assert added(field) == {(0, "JO.DOE7", "email"), (1, "15550109999", "phone"), (1, "5550109999", "phone"),
                            (2, "mary_x", "email")}
    assert added(field._replace(skip={name: 0 * table for name, table in field.skip.items()})) == set()


def test_messages_are_exact_on_a_chain():
    rng = np.random.default_rng(4)
    unary, tables = rng.normal(size=(4, 3)), rng.normal(size=(3, 3, 3))
    joint = np.exp(unary[0][:, None, None, None] + unary[1][:, None, None] + unary[2][:, None] + unary[3]
                   + tables[0][:, :, None, None] + tables[1][:, :, None] + tables[2])
    expected = joint.sum(axis=(0, 2, 3)) / joint.sum()
    got = personal_data.beliefs(unary, np.array([[0, 1], [1, 2], [2, 3]]), tables)
    assert np.allclose(got[1], expected)


def test_masking(make):
    docs = make(["é a@b.cd, 9.9.9.9!", "none", None])
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    assert {r[0]: r[1] for r in found.select("doc_id", personal_data.masked()).collect()} == \
        {0: "é <email>, <ip>!", 1: "none", 2: None}


def test_license_templates(make):
    texts = ["Foo. Licensed under the Apache License, Version 2.0.", "licensed UNDER the terms of the apache license 2.0",
             "Licensed under the Apache Software License 2.0", "Copyright (c) 2020 Some One. All rights reserved",
             "cc by cc-by", *ODD_TEXTS]
    found = {r.doc_id: [tuple(m) for m in r.licenses] for r in licenses.find_licenses(make(texts)).collect()}
    assert found[0] == [(1, 9, "apache-2.0", False)] and found[1][0][2] == "apache-2.0" and found[2] == []
    assert found[3] == [(0, 8, "copyright", False), (5, 8, "reserved", True)]
    assert found[4] == [(0, 2, "cc-by", True), (2, 4, "cc-by", True)]
    assert not any(found[k] for k in range(5, len(texts)))


def test_short_licences_count_only_as_a_whole(make):
    labels = ["mit", "isc", "bsd"]
    # Replaceable parts take a made-up holder; optional ones are there, then missing.
    filled = [re.sub("<<var.*?>>", "Example Holders", licenses.TEMPLATES[k]) for k in labels]
    full = [re.sub("<<.*?>>", "", text) for text in filled]
    bare = [re.sub("<<begin(?:(?!<<begin).)*?<<end.*?>>", "", re.sub("<<begin(?:(?!<<begin).)*?<<end.*?>>", "", text))
            for text in filled]
    other_end = [f"{text[:len(text) // 2]} and all other rights stay with us" for text in full]
    changed = [text.replace("NO EVENT", "ANY EVENT") for text in full]
    texts = [f"Foo. {text} Bar." for text in full + bare + other_end + changed]
    found = {r.doc_id: [m.label for m in r.licenses] for r in licenses.find_licenses(make(texts)).collect()}
    assert [found[k] for k in range(12)] == [[k] for k in labels] * 2 + [[]] * 6


def test_benchmark_passages(make, spark):
    items = [prose(500 + k, n) for k, n in enumerate((8, 15, 40, 90))] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    one_off = items[2].split()
    one_off[39] = "other"
    texts = [prose(1, 50) + f" {items[k]} " + prose(2, 50) for k in range(4)]
    texts += [f"{prose(3, 9)} {' '.join(one_off)}", prose(4, 500), "too short", *ODD_TEXTS]
    found = {r.doc_id: [(p.item, p.first, p.end) for p in r.benchmark_passages]
             for r in contamination.find_benchmark_passages(make(texts), benchmark).collect()}
    assert [found[k] for k in range(4)] == [[(k, 50, 50 + n)] for k, n in enumerate((8, 15, 40, 90))]
    assert [p[0] for p in found[4]] == [2]
    assert {k for k in range(5, len(texts)) if found[k]} == {6}  # the short item, word for word


def test_passes_over_a_benchmark_change_no_similarity(make, spark, monkeypatch):
    items = [f"{prose(700 + k, 30)} {prose(7, 8)}" for k in range(7)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [f"{prose(k, 9)} changed {item.split(' ', 1)[1]}" for k, item in enumerate(items)]

    def found():
        return {(r.doc_id, p.item, p.first, p.end, round(p.similarity, 12)) for r in
                contamination.find_benchmark_passages(make(texts), benchmark).collect() for p in r.benchmark_passages}
    at_once = found()
    assert {f[:2] for f in at_once} == {(k, k) for k in range(7)} and all(0.8 < f[4] < 1 for f in at_once)
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 3)
    assert found() == at_once


def test_edited_copies_of_benchmark_items_are_found():
    rng = random.Random(3)
    texts = [prose(900 + k, n) for k, n in enumerate([13, 20, 27, 28, 38, 49, 50, 64, 90, 127, 200, 400] * 10)]
    items = contamination.build_items([str(k) for k in range(len(texts))], texts, len(texts), {})
    sets = lambda w: np.unique(contamination.shingles(contamination.hash_ranges(
        (b := next(contamination.blocks(pa.array([" ".join(w)])))).data, *(f := contamination.find_words(b))[:2]), f.bounds, 5)[0])
    copies, wanted = [], []
    for k, text in enumerate(texts):
        words = text.split()
        places = [0, len(words) - 1, *rng.sample(range(len(words)), len(words))]
        for at in places:  # as many changed words as the similarity allows, the ends first
            changed = [*words[:at], f"new{at}", *words[at + 1:]]
            if contamination.weighted_similarity(sets(changed), items.shingles[k], items) >= 0.8:
                words = changed
        copies.append(f"{prose(k, 20)} {' '.join(words)} {prose(k + 500, 20)}")
        wanted.append(str(k))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(copies))), pa.array(copies)], names=["row", "text"])
    found = [m for out in contamination._searcher(items, 0.8)(iter([batch])) for m in out["found"].to_pylist()]
    assert [[p["item"] for p in m] for m in found] == [[k] for k in wanted]


def test_all_fingerprints_within_the_radius_are_found():
    rng = np.random.default_rng(8)
    built = contamination.build_items(list(range(50)), [prose(k, 20) for k in range(50)], 50, {})
    index = built.windows[8]
    prints = np.concatenate([index.prints ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, n, False)))
                             for n in range(5)])
    at, rows = contamination._within_radius(prints, index)
    distance = np.bitwise_count(prints[:, None] ^ index.prints[None, :])
    assert set(zip(at.tolist(), rows.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(distance <= 3))))


def test_repeated_passages(make):
    shared = prose(77, 60)
    texts = [f"{prose(1, 40)} {shared} {prose(2, 30)}", f"{prose(3, 7)} {shared.upper().replace('É', 'é')}",
             f"{shared} {prose(4, 200)}", prose(5, 300), f"{prose(6, 90)} {' '.join(shared.split()[:30])}",
             prose(8, 80), prose(8, 80), *ODD_TEXTS]
    rows = passages.repeated_passages(make(texts)).collect()
    found = {r.doc_id: (r.kept_in, r.removed) for r in rows}
    assert found == {0: (0, False), 1: (0, True), 2: (0, True), 5: (5, False), 6: (5, True)}
    place = {r.doc_id: (r.first_word, r.n_words) for r in rows}
    assert all(abs(place[k][0] - first) <= 5 for k, first in ((0, 40), (1, 7), (2, 0)))
    assert passages.repeated_passages(make(texts).limit(0)).count() == 0


def test_all_passages_at_one_alignment_are_found(make):
    head, foot = prose(31, 70), prose(32, 90)
    texts = [f"{head} {prose(33 + k, 40)} {foot}" for k in range(3)]
    found = {(r.doc_id, r.first_word, r.n_words, r.kept_in) for r in passages.repeated_passages(make(texts)).collect()}
    assert found == {(k, first, n, 0) for k in range(3) for first, n in ((0, 70), (110, 90))}


def test_every_text_has_keys_from_its_first_word():
    opening = prose(41, 50)
    texts = pa.array([f"{opening} {prose(50 + k, 60 + k)}" for k in range(40)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(40), pa.int64()), texts], names=["doc", "text"])
    holders: dict = {}
    for keys in passages._keys(iter([batch])):
        for key, doc in zip(keys["key"].to_pylist(), keys["doc"].to_pylist()):
            holders.setdefault(key, set()).add(doc)
    assert sum(len(docs) == 40 for docs in holders.values()) >= passages.BANDS


def test_paragraphs_with_a_changed_word_share_a_key():
    rng = np.random.default_rng(12)
    met = 0
    for _ in range(1000):
        one = rng.integers(0, 1 << 63, 46).astype(np.uint64)
        other = one.copy()
        other[20:25] = rng.integers(0, 1 << 63, 5)  # a word is part of five shingles
        keys = [{int(key[0]) for _, key, _ in passages.paragraph_keys(x, np.array([0, 46]))} for x in (one, other)]
        met += bool(keys[0] & keys[1])
    assert met >= 985


def test_passages_that_a_buckets_first_document_lacks_are_found(make):
    line = prose(61, 44)  # too short for a passage, but most keys of the passages lie in it
    texts = [f"{prose(100 + k, 60)} a{k} {line} b{k} {prose(200 + k, 60)}" for k in range(4)]
    for k in range(60):
        texts += [f"{prose(300 + 2 * k + side, 30)} c{k}{side} {line} d{k} {prose(500 + k, 5)} {prose(700 + 2 * k + side, 30)}"
                  for side in (0, 1)]
    found = {r.doc_id: r.kept_in for r in passages.repeated_passages(make(texts)).collect()}
    assert found == {4 + k: 4 + k // 2 * 2 for k in range(120)}


def test_short_benchmark_items_match_word_for_word(make, spark):
    benchmark = spark.createDataFrame([(1, "Two words"), (2, "one two three four five"), (3, None), (4, " ")],
                                      "item_id long, text string")
    texts = ["say two WORDS twice: two words", "two", "zero one two three four five six", "one two three five four", None]
    found = {r.doc_id: sorted((p.item, p.first, p.end) for p in r.benchmark_passages)
             for r in contamination.find_benchmark_passages(make(texts), benchmark).collect()}
    assert found == {0: [(1, 1, 3), (1, 4, 6)], 1: [], 2: [(2, 1, 6)], 3: [], 4: []}


def test_embeddings_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0, 3.0]), (3, [2.0, 4.0]), (4, [1.0, 2.0, 3.1]), (5, []), (6, []), (7, [1.0] * 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_embeddings(frame).collect()}
    assert found == {1: (1, 1), 2: (1, 2), 3: (1, 1), 4: (1, 2), 5: (0, 5), 6: (0, 6), 7: (0, 7)}


def test_labels_of_more_than_256_languages():
    scores = np.full((3, 300), -50.0, np.float32)
    scores[:, 299] = 0
    assert language.best_path(scores, np.array([0, 3])).tolist() == [299] * 3


def test_word_hashes_do_not_depend_on_their_place():
    from moodlake.llm.wordarrays import blocks, find_words, hash_ranges
    block = next(blocks(pa.array(["Ab cd", None, "cd  ab é", "é"])))
    words = find_words(block)
    a = hash_ranges(block.data, words.starts, words.ends)
    assert words.bounds.tolist() == [0, 2, 2, 5, 6] and a[0] == a[3] and a[1] == a[2] and a[4] == a[5]
    assert len(set(a.tolist())) == 3 and zlib.crc32(a.tobytes()) == zlib.crc32(a.copy().tobytes())
