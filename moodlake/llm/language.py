"""Languages of mixed texts: per-word scores, joined to spans by Viterbi."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.wordarrays import Block, Words, blocks, byte_table, find_words
from moodlake.sources.tables import read_table

UNKNOWN = "und"
#: Features are byte triples of words and their edges, hashed into so many cells.
CELLS = 1 << 16
#: Log-likelihood that a change of language between two words costs.
SWITCH = 12.0
#: Bytes of text whose languages are found together, which bounds a worker's memory.
GROUP_BYTES = 4 << 20
#: The same for bytes of text cut into words together.
TEXT_BYTES = 512 << 10
#: Least share of a language's words in a script for it to be a candidate there.
SCRIPT_SHARE = 0.01

_LETTERS = byte_table(lambda b: 0x61 <= b <= 0x7A or b >= 0x80)
_ASCII_LETTERS = byte_table(lambda b: 0x61 <= b <= 0x7A)

#: Scripts by the first UTF-8 byte of their characters.
SCRIPT_RANGES = {
    "latin": (0xC3, 0xCA), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDB), "indic": (0xE0, 0xE1), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9),
    "hangul": (0xEA, 0xED),
}
_SCRIPTS = np.zeros(256, np.uint8)
for _number, (_low, _high) in enumerate(SCRIPT_RANGES.values()):
    _SCRIPTS[_low:_high + 1] = _number


class LanguageModel(NamedTuple):
    """``scores`` has a row per cell and a column per language; ``scripts`` says
    which languages are candidates for words of each script."""
    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _cells(block: Block) -> np.ndarray:
    """For each byte, the cell of the triple it is the middle of; word edges look alike."""
    inner = np.where(_LETTERS[block.data], block.data, 0).astype(np.uint32)
    before, after = np.zeros_like(inner), np.zeros_like(inner)
    before[1:], after[:-1] = inner[:-1], inner[1:]
    first = block.bounds[(block.bounds > 0) & (block.bounds < len(inner))]
    before[first], after[first - 1] = 0, 0
    triple = (before << np.uint32(16)) | (inner << np.uint32(8)) | after
    return (triple * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _scripts_of(block: Block, words: Words) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPTS[block.data], words.starts) if len(words.starts) else \
        np.zeros(0, np.uint8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one partition: a row per language and cell; scripts have negative cells."""
    counts: dict[str, np.ndarray] = {}
    size = CELLS + len(SCRIPT_RANGES)
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for block in blocks(batch.column("text"), TEXT_BYTES):
            words, cells = find_words(block, _LETTERS), _cells(block)
            inner, scripts = _LETTERS[block.data], _scripts_of(block, words)
            own = languages[block.first:block.last]
            for language in set(own):
                mine = own == language
                found = np.bincount(cells[inner & np.repeat(mine, np.diff(block.bounds))], minlength=size)
                found[CELLS:] += np.bincount(scripts[np.repeat(mine, np.diff(words.bounds))],
                                             minlength=len(SCRIPT_RANGES))
                counts[language] = counts.get(language, 0) + found
    for language, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                          pa.array(found[at].astype(np.int64))], names=["lang", "cell", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from all rows whose text and language aren't null.

    Every partition counts its own texts; the driver gets the sums, at most
    ``CELLS`` small rows for each language whatever the corpus's size.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counted = (rows.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
               .mapInArrow(_count, "lang string, cell int, n long")
               .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.zeros((CELLS + len(SCRIPT_RANGES), len(languages)))
    table[counted["cell"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    cells, scripts = table[:CELLS] + 0.5, table[CELLS:]
    scores = np.log(cells / cells.sum(axis=0)) if languages else cells
    return LanguageModel(languages, scores.astype(np.float32),
                         scripts / np.maximum(scripts.sum(axis=0), 1) >= SCRIPT_SHARE)


def _word_scores(block: Block, words: Words, model: LanguageModel) -> np.ndarray:
    """Log-likelihoods of each word relative to its likeliest language."""
    scores = np.empty((len(words.starts), len(model.languages)), np.float32)
    cells = _cells(block)
    for k in range(len(model.languages)):
        sums = np.append(0.0, np.cumsum(model.scores[:, k][cells], dtype=np.float64))
        scores[:, k] = sums[words.ends] - sums[words.starts]
    candidates = model.scripts[_scripts_of(block, words)]
    scores[~candidates & candidates.any(axis=1, keepdims=True)] = -1e4
    return scores - scores.max(axis=1, keepdims=True) if scores.size else scores


def best_path(scores: np.ndarray, bounds: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The likeliest label of every word if each change of label costs ``switch``.

    Texts advance together, a word at a time, longest first.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    kind = np.min_scalar_type(scores.shape[1])
    labels = np.zeros(len(scores), kind)
    steps = int(lengths[0]) if len(lengths) else 0
    if not steps:
        return labels
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts longer than each step
    came = np.zeros(scores.shape, kind)
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=kind)
    for step, n in enumerate(active.tolist()):
        at, now = starts[:n] + step, total[:n]
        if step:
            best = now.argmax(axis=1)
            change = now.max(axis=1) - switch
            moves = now < change[:, None]
            came[at] = np.where(moves, best[:, None], own)
            np.maximum(now, change[:, None], out=now)
        now += scores[at]
        now -= now.max(axis=1, keepdims=True)
    label = total.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = int(active[step])
        at = starts[:n] + step
        labels[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return labels


def _has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups of about ``GROUP_BYTES``, those with the longest texts first.

    A group takes as many steps as its longest text has words, so texts of like length share one.
    """
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(-sizes, kind="stable")
    group = np.cumsum(sizes[order]) // GROUP_BYTES
    for rows in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        if len(rows):
            yield batch.take(pa.array(rows))


def _labeller(model: LanguageModel, switch: float):
    names = pa.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (group for whole in batches for group in _groups(whole)):
            text = batch.column("text")
            scores, sizes, counts, plain = [], [], [], []
            for block in blocks(text, TEXT_BYTES):
                words = find_words(block, _LETTERS)
                scores.append(_word_scores(block, words, model))
                sizes.append(words.ends - words.starts)
                counts.append(np.diff(words.bounds))
                letters = np.append(0, np.cumsum(_ASCII_LETTERS[block.data]))
                plain.append(np.diff(letters[block.bounds]) > 0)
            if not scores:
                continue
            scores, sizes, counts, plain = (np.concatenate(x) for x in (scores, sizes, counts, plain))
            bounds = np.append(0, np.cumsum(counts))
            labels = best_path(scores, bounds, switch) if model.languages else np.zeros(len(sizes), np.uint8)
            rows = np.repeat(np.arange(len(counts)), counts)
            weight = np.zeros((len(counts), max(1, len(model.languages))))
            np.add.at(weight, (rows, labels), sizes)
            found = weight.argmax(axis=1)
            share = weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1)
            none = np.array([not p and not (n and _has_letter(text[i].as_py()))
                             for i, (p, n) in enumerate(zip(plain.tolist(), counts.tolist()))])
            none |= not model.languages
            found[none], share[none] = len(model.languages), 0
            # A span begins with each text and with each change of language.
            begins = np.ones(len(labels), bool)
            begins[1:] = (labels[1:] != labels[:-1]) | (rows[1:] != rows[:-1])
            begins &= ~none[rows]
            first = np.flatnonzero(begins)
            last = np.append(first[1:], len(labels)) if len(first) else first
            last = np.minimum(last, bounds[rows[first] + 1])
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(labels[first])), pa.array((first - bounds[rows[first]]).astype(np.int32)),
                 pa.array((last - bounds[rows[first]]).astype(np.int32))], names=["lang", "first", "end"])
            per_text = np.searchsorted(rows[first], np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), names.take(pa.array(found)), pa.array(share),
                 pa.ListArray.from_arrays(pa.array(per_text), spans)], names=["row", "lang_pred", "score", "spans"])
    return run


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", switch: float = SWITCH,
                    keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``spans`` to ``docs``, or to its columns ``keep``.

    Each word is scored for the languages used with its script; the likeliest
    sequence of languages then gives ``spans`` (language, first word, end).
    ``lang_pred`` is the language with the most bytes of words and ``score``
    their share.  Both are ``und`` and 0 for a text that is null or has no
    letter, and for all texts if the model has learned nothing.  Input
    columns with the new names are replaced.
    """
    new = ["lang_pred", "score", "spans"]
    kept = [c for c in (keep or docs.columns) if c.lower() not in new]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_labeller(model, switch), f"row {kind}, lang_pred string, score double,"
                            " spans array<struct<lang: string, first: int, end: int>>")
    return found.select(*(F.col("row")[c].alias(c) for c in kept), *new)


def held_out(key: str = "doc_id"):
    """A quarter of the documents, chosen by key, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    return train(docs.where(~held_out()))


def predict_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicts the language of every document with a model of the rest's labels."""
    docs = read_table(spark, base, "documents", "doc_id", "text", "lang")
    found = label_languages(docs, train_on_documents(docs), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                        F.size("spans").alias("n_spans"))
