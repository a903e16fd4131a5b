"""Personal data in texts: patterns, and a skip-chain random field that extends them.

Patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  A conditional random field then labels the tokens around them:
neighbours in the text share potentials, and so do distant tokens that
repeat one another, so a number found once is also found where it stands
without its prefix, and an address where only its first part is named.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.wordarrays import blocks, byte_table
from moodlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_OTHER = len(KINDS)
_RANK = {kind: i for i, kind in enumerate(KINDS)}

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER = re.compile(r"[0-9 ().+-]+")
_TOKEN = re.compile(r"[^\s]+")
_CLUES = byte_table(lambda b: 0x30 <= b <= 0x39 or b == 0x40)

#: Passes of messages between tokens, and the belief from which a token counts.
ROUNDS, BELIEF = 12, 0.9
#: How repeated tokens resemble one another, each with the odds, before any text is seen, that this is not by chance.
REPEATS = {"number": 100.0, "handle": 100.0, "word": 1.0}
#: The most that a token's shape can speak against a label, and a neighbour for or against one.
SHAPE_WEIGHT, CHAIN_WEIGHT = 2.0, 1.0


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def find_patterns(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all pattern matches, by start and then kind."""
    found = [(s, e, "email") for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for kind, pattern, low, high in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(_DIGITS.findall(m[0]))
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda x: (x[0], _RANK[x[2]]))


class Tokens(NamedTuple):
    """Tokens with a digit or an at sign, and words that repeat part of an address.

    ``chain`` holds neighbours, ``skips`` holds repeated tokens with how they
    resemble one another.
    """
    spans: list[tuple[int, int]]
    shapes: list[str]
    keys: list[str]
    labels: list[int]
    chain: list[tuple[int, int]]
    skips: list[tuple[int, int, str]]


def _shape(token: str) -> str:
    """What a token looks like: runs of letters as ``a``, of digits by their length."""
    out = re.sub(r"[^\W\d_]+", "a", token)
    out = _DIGITS.sub(lambda m: str(min(len(m[0]), 20)), out)
    return out[:24] + ("=" if out.isdigit() and 12 <= len(token) <= 19 and luhn(token) else "")


def _key(word: str) -> str:
    """What a repeated mention has in common: the last nine digits, or an address up to its at sign.

    Empty where it is so short that it repeats by chance.
    """
    key = "".join(_DIGITS.findall(word))[-9:] if _NUMBER.fullmatch(word) else word.partition("@")[0].lower()
    return key if len(key) > 4 else ""


def _resemblance(key: str) -> str:
    return "number" if key.isdigit() else "word" if key.isalpha() else "handle"


def _known(text: str, found: list[tuple[int, int, str]]) -> set[str]:
    """Keys of the personal data that patterns have found."""
    return {_key(text[s:e]) for s, e, kind in found if kind != "ip"} - {""}


def _tokens(text: str, found: list[tuple[int, int, str]], others: Collection[str] = ()) -> Tokens:
    """The tokens of a text; words among ``others`` count as well."""
    names = _known(text, found).union(others)
    spans, words, near = [], [], []
    for number, m in enumerate(_TOKEN.finditer(text)):
        word = m[0].strip(".,;:!?\"'()[]<>")
        if word and (word.lower() in names or any(c in "0123456789@" for c in word)):
            start = m.start() + m[0].index(word)
            spans.append((start, start + len(word)))
            words.append(word)
            near.append(number)
    labels, at, sure = [_OTHER] * len(spans), 0, {}
    for start, end, kind in sorted(found, key=lambda x: x[:2]):
        while at and spans[at - 1][1] > start:
            at -= 1
        while at < len(spans) and spans[at][0] < end:
            if spans[at][1] > start:
                labels[at] = _RANK[kind]
                if kind != "ip":
                    sure.setdefault(_key(text[start:end]), at)
            at += 1
    chain = [(i, i + 1) for i in range(len(near) - 1) if near[i + 1] == near[i] + 1]
    keys, skips, last = [_key(w) for w in words], [], {}
    for i, key in enumerate(keys):
        # A mention leans on one that a pattern has found, or else on the one before it.
        other = sure.get(key, last.get(key))
        if key and other is not None and other != i:
            skips.append((other, i, _resemblance(key)))
        last[key] = i
    return Tokens(spans, [_shape(w) for w in words], keys, labels, chain, skips)


def _texts_with_clues(column: pa.Array) -> Iterator[tuple[int, str]]:
    """Texts that hold a digit or an at sign; no others can hold any kind of match."""
    for block in blocks(column, lower=False):
        seen = np.append(0, np.cumsum(_CLUES[block.data]))
        for i in np.flatnonzero(np.diff(seen[block.bounds])).tolist():
            yield block.first + i, column[block.first + i].as_py()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of labelled shapes, of neighbours, and of repeats within a text and between two texts.

    Keys of the text before tell how often a token repeats one by chance.
    Those that this text's own data share are left out, so copies of a text
    are no evidence.
    """
    counts: Counter = Counter()
    before: set[str] = set()
    for batch in batches:
        for _, text in _texts_with_clues(batch.column("text")):
            found = find_patterns(text)
            own = _known(text, found)
            t = _tokens(text, found, before)
            counts.update(("shape " + s, label, 0) for s, label in zip(t.shapes, t.labels))
            counts.update(("chain", t.labels[i], t.labels[j]) for i, j in t.chain)
            for key, label in zip(t.keys, t.labels):
                if label == _OTHER and (key in own or key in before):
                    counts[_resemblance(key), int(key in own), 0] += 1
            before = own or before
    rows = [(*key, n) for key, n in counts.items()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
        zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int32(), pa.int32(), pa.int64()))],
        names=["factor", "a", "b", "n"])


class RandomField(NamedTuple):
    """Log potentials of token shapes, of neighbours and of each kind of repeat."""
    shapes: dict[str, np.ndarray]
    chain: np.ndarray
    skip: dict[str, np.ndarray]


_UNSEEN = np.append(np.full(len(KINDS), -SHAPE_WEIGHT), 0.0)


def train(docs: DataFrame, text: str = "text", max_shapes: int = 20_000) -> RandomField:
    """Fits the potentials to the labels that the patterns give; all texts are counted.

    Patterns leave mentions unlabelled that are personal data, so these can't
    teach that a repeat is harmless.  A kind of repeat weighs as much as it is
    more frequent within a text than between two texts, where it is by chance.
    For the same reason a shape may speak against a label only so much, and
    never for one.

    The driver gets the ``max_shapes`` most frequent labelled shapes; rarer
    ones share one potential.
    """
    counted = (docs.select(F.col(text).alias("text")).where("text is not null")
               .mapInArrow(_count, "factor string, a int, b int, n long").groupBy("factor", "a", "b")
               .agg(F.sum("n").alias("n"))
               .orderBy(F.col("factor").startswith("shape "), F.desc("n"), "factor", "a").limit(max_shapes).collect())
    size = len(KINDS) + 1
    shapes: dict[str, np.ndarray] = {}
    chain, repeats = np.ones((size, size)), {name: [1.0, odds] for name, odds in REPEATS.items()}
    for factor, a, b, n in counted:
        if factor == "chain":
            chain[a, b] += n
        elif factor in repeats:
            repeats[factor][a] += n
        else:
            shapes.setdefault(factor[6:], np.full(size, 0.5))[a] += n
    lift = np.log(chain * chain.sum() / np.outer(chain.sum(axis=1), chain.sum(axis=0)))
    return RandomField({s: np.log(n / n[_OTHER]).clip(-SHAPE_WEIGHT, 0) for s, n in shapes.items()},
                       lift.clip(-CHAIN_WEIGHT, CHAIN_WEIGHT),
                       {name: max(np.log(within / between), 0) * np.eye(size)
                        for name, (between, within) in repeats.items()})


def beliefs(unary: np.ndarray, edges: np.ndarray, potentials: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities of every node by loopy message passing.

    ``edges`` holds pairs of nodes and ``potentials`` a table for each pair.
    On a graph without loops the result is exact after as many rounds as the
    longest path has edges.
    """
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    tables = np.exp(np.concatenate([potentials, potentials.transpose(0, 2, 1)]))
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), unary.shape[1]))
    total = unary.copy()
    for _ in range(rounds if len(edges) else 0):
        rest = total[source] - messages[back]
        rest -= rest.max(axis=1, keepdims=True)
        sent = np.log(np.einsum("ei,eij->ej", np.exp(rest), tables))
        messages = sent - sent.max(axis=1, keepdims=True)
        total = unary.copy()
        np.add.at(total, target, messages)
    out = np.exp(total - total.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def _extend(texts: list[tuple[str, list]], field: RandomField) -> list[list[tuple[int, int, str]]]:
    """The spans that the field adds to each text's pattern matches."""
    all_tokens = [_tokens(text, found) for text, found in texts]
    unary, edges, tables, first = [], [], [], 0
    for t in all_tokens:
        for shape, label in zip(t.shapes, t.labels):
            # What a pattern has matched is given.
            unary.append(field.shapes.get(shape, _UNSEEN) if label == _OTHER else -30.0 * (np.arange(_OTHER + 1) != label))
        edges += [(first + i, first + j) for i, j, *_ in t.chain + t.skips]
        tables += [field.chain] * len(t.chain) + [field.skip[how] for *_, how in t.skips]
        first += len(t.spans)
    if not first:
        return [[] for _ in texts]
    size = _OTHER + 1
    sure = beliefs(np.array(unary), np.array(edges, int).reshape(-1, 2), np.array(tables).reshape(-1, size, size))
    added, at = [], 0
    for (text, found), t in zip(texts, all_tokens):
        own, new = sure[at:at + len(t.spans)], []
        at += len(t.spans)
        for (start, end), given, p in zip(t.spans, t.labels, own):
            label = int(p.argmax())
            if given != _OTHER or label == _OTHER or p[label] < BELIEF:
                continue
            if new and new[-1][2] == KINDS[label] and text[new[-1][1]:start].strip(" ().-") == "" and start - new[-1][1] < 4:
                new[-1] = (new[-1][0], end, KINDS[label])
            else:
                new.append((start, end, KINDS[label]))
        added.append(new)
    return added


SPANS = "array<struct<start: int, end: int, kind: string, pattern: boolean>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("pattern", pa.bool_())])


def _finder(field: RandomField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(len(batch))]
            rows = [(i, (text, find_patterns(text))) for i, text in _texts_with_clues(batch.column("text"))]
            for (i, (_, found)), new in zip(rows, _extend([r[1] for r in rows], field)):
                spans = [(*s, True) for s in found] + [(*s, False) for s in new]
                out[i] = [dict(zip(("start", "end", "kind", "pattern"), s))
                          for s in sorted(spans, key=lambda s: (s[0], _RANK[s[2]], s[1]))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.list_(_SPAN))],
                                             names=["row", "personal_data"])
    return run


def find_personal_data(docs: DataFrame, field: RandomField, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Adds ``personal_data`` to ``docs`` or to its columns ``keep``: spans of each text.

    A span has ``start`` and ``end`` (in characters, end exclusive), ``kind``
    and ``pattern``, which is false for spans that only the random field
    gives.  Null and empty texts have none.  An input column named
    ``personal_data`` is replaced.
    """
    kept = [c for c in (keep or docs.columns) if c.lower() != "personal_data"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_finder(field), f"row {kind}, personal_data {SPANS}")
    return found.select(*(F.col("row")[c].alias(c) for c in kept), "personal_data")


def masked(text: str = "text", spans: str = "personal_data"):
    """The text with every span replaced by its kind in angle brackets.

    Of overlapping spans the first one is named and all are hidden.
    """
    start = F.lit(None).cast("string")
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
        F.concat(acc["out"], F.when(s["start"] >= acc["at"], F.concat(
            F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">")))
            .otherwise(F.lit(""))).alias("out"), s["end"].alias("at")))
    finish = lambda acc: F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, F.length(text)))
    return F.when(F.col(text).isNull(), start).when(F.size(spans) == 0, F.col(text)).otherwise(
        F.aggregate(spans, begin, step, finish))


def _listed(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Counts and lists the personal data of every document."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    found = find_personal_data(docs, train(docs), keep=["doc_id"])
    by_pattern = F.filter("personal_data", lambda s: s["pattern"])
    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("personal_data")).alias("spans"))
