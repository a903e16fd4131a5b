"""Conversation tries, quality rules and manifests against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodlake.llm.manifest import folded, record_digest, seal, verify_documents
from moodlake.llm.prefix_trie import build_trie, turn_sequences
from moodlake.llm.quality import judge_documents

TURNS = "conv_id long, turn long, role string, text string, extra string"
DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ------------------------------------------------------------------ tries

def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes, totals = set(), {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if n and n[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[c][0] for c in children) or 1, saved + sum(totals[c][1] for c in children))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        nodes.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(children), *totals[node], sha(ends)))
    return nodes


def invented_turns() -> list[tuple]:
    """Made-up chats: shared openings, many copies, chats that end inside others, odd turns."""
    rng = random.Random(5)
    said = [("user", "hé"), ("bot", "yes"), ("user", ""), ("", "same"), ("user", "x" * 3000)]
    rows = []
    for conv in range(60):
        turns = [said[rng.randrange(2)] for _ in range(3)] + rng.choices(said, k=rng.randrange(4))
        rows += [(conv, i, *turn, "mine") for i, turn in enumerate(turns)]
    for conv in range(100, 140):
        rows += [(conv, i, "user", f"common {i}", None) for i in range(6)]
    rows += [(200, None, None, "no number", None), (200, 0, "user", None, None), (201, 7, None, None, None)]
    return rows


@pytest.mark.parametrize("container_rows", [1, 4, 1000])
def test_trie_equals_a_plain_one(spark, container_rows):
    rows = invented_turns()
    conversations: dict[int, list] = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    frame = spark.createDataFrame([*rows, (None, 0, "user", "of no chat", None)], TURNS).repartition(3)
    found = build_trie(turn_sequences(frame), container_rows).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_trie_of_conversations_without_turns_and_of_none(spark):
    one = turn_sequences(spark.createDataFrame([(3, 0, "user", "a", None)], TURNS))
    silent = one.select("conv_id", F.slice("turns", 1, 0).alias("turns"))
    assert [tuple(r) for r in build_trie(silent).collect()] == [(3, 0, None, 1, 0, 1, 0, sha("3"))]
    assert build_trie(one.limit(0)).count() == 0


# ---------------------------------------------------------------- quality

def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdefgilmnorstué", k=rng.randrange(3, 9))) for _ in range(n))


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b c a b c a b c", "x\ny\nx\n\nx ", "a\x0bb\x0cc\rd", "# $1 <b>|", "é ½ 日本 " * 4,
             "   x", prose(1), (prose(2, 20) + "\n") * 5, "word " * 20_000]
    docs = spark.createDataFrame([(i, t, "en", "h", 0, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_hosts_decide_on_doubtful_documents(spark):
    symbols = " ".join(["#"] * 20)
    rows = [(i, prose(i), "en", "good", 0, None) for i in range(200)]
    rows += [(500, prose(500) + symbols, "en", "good", 0, None)]
    rows += [(600 + i, prose(600 + i) + (symbols if i % 2 else ""), "en", "bad", 0, None) for i in range(200)]
    rows += [(900, prose(900) + symbols, "en", "tiny", 0, None), (901, prose(901) + symbols, "en", None, 0, None)]
    rows += [(None, prose(7), "en", "good", 0, None)] * 2
    found = judge_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    dropped = {r.doc_id for r in found if not r.kept}
    # The habit of a host counts, a single document doesn't; clean documents stay wherever they come from.
    assert dropped >= {600 + i for i in range(200) if i % 2} and 500 not in dropped
    assert not dropped & {600 + i for i in range(0, 200, 2)} and not dropped & set(range(200)) and None not in dropped
    assert judge_documents(spark.createDataFrame([], DOCS)).count() == 0


# --------------------------------------------------------------- manifest

def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def written(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 1023, 1025, 2051])
def test_manifest_equals_a_plain_tree(spark, n):
    docs = [(i, None if i % 7 == 0 else f"té {i}", "en", None, i, "mine") for i in range(n)]
    docs += [(i, "x", None, "s", None, "mine") for i in range(3)] + [(9, "y", "", "s", 1, "mine")]
    frame = spark.createDataFrame(docs, DOCS).repartition(3)
    arrived = F.when(F.col("doc_id") % 5 == 4, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = verify_documents(frame.withColumn("arrived", arrived), {"n_chars": "arrived"}).collect()
    leaves: dict = {}
    for i, text, lang, source, chars, _ in docs:
        leaves.setdefault(lang, []).append(written(i, source, lang, chars, text))
    subroots = {lang: plain_root(digests) for lang, digests in leaves.items()}
    assert len(found) == len(docs) and {r.subroot for r in found} == set(subroots.values())
    assert {r.root for r in found} == {plain_root([subroots[lang] for lang in (None, "", "en")])}
    assert {r.leaf for r in found} == {leaf for digests in leaves.values() for leaf in digests}
    changed = {written(i, source, lang, chars, text) for i, text, lang, source, chars, _ in docs
               if i % 5 == 4 and chars is not None}
    assert {r.leaf for r in found if not r.verified} == changed


def test_manifest_of_repeated_null_and_no_ids(spark):
    rows = [(1, "a", "en", "s", 1, None)] * 3 + [(None, None, None, None, None, None)] * 2
    digests = record_digest(F.col("doc_id"), F.col("text"))
    sealed = seal(spark.createDataFrame(rows, DOCS).select("doc_id", "lang", digests.alias("leaf")))
    found = sealed.withColumn("folded", folded(F.col("leaf"), F.col("siblings"))).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found)
    assert verify_documents(spark.createDataFrame([], DOCS), {}).count() == 0
