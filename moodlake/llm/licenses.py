"""Licence notices in texts, found with templates that have optional and free parts.

A template is licence wording with the mark-up that licence lists use:
``<<beginOptional>>`` and ``<<endOptional>>`` enclose words that may be
missing, and ``<<var;name;least;most>>`` stands for ``least`` to ``most`` words
of any kind.  It is compiled into an automaton over words, which accepts a
run of words only if all other wording is there exactly and in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.wordarrays import WORD_BYTES, blocks, find_words, hash_ranges
from moodlake.sources.tables import read_table

#: Phrases whose presence is reported as it is.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Whole texts of short licences, and the notices that refer to long ones.
TEMPLATES = {
    "apache-2.0": "Licensed under the <<beginOptional>>terms of the<<endOptional>> Apache License,"
                  " <<beginOptional>>Version<<endOptional>> 2.0",
    "mit-notice": "<<beginOptional>>This <<var;work;1;3>> is<<endOptional>> released under the"
                  " <<beginOptional>>terms of the<<endOptional>> MIT License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
           " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
           " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
           " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
           " furnished to do so, subject to the following conditions:"
           " The above copyright notice and this permission notice <<beginOptional>>(including the next"
           " paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software."
           " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT"
           " LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN"
           " NO EVENT SHALL <<var;holders;1;12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN"
           " ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE"
           " USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
           " is hereby granted, provided that the above copyright notice and this permission notice appear in"
           " all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND <<var;author;1;12>> DISCLAIMS ALL WARRANTIES WITH"
           " REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT"
           " SHALL <<var;author;1;12>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY"
           " DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,"
           " NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF"
           " THIS SOFTWARE.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted"
           " provided that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of"
           " source code must retain the above copyright notice, this list of conditions and the following"
           " disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above"
           " copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
           " other materials provided with the distribution. <<beginOptional>><<beginOptional>>3.<<endOptional>>"
           " Neither the name of <<var;holder;1;12>> nor the names of its contributors may be used to endorse or"
           " promote products derived from this software without specific prior written permission.<<endOptional>>"
           " THIS SOFTWARE IS PROVIDED BY <<var;holders;1;12>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES,"
           " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR"
           " PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;holders;1;12>> BE LIABLE FOR ANY DIRECT, INDIRECT,"
           " INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF"
           " SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED"
           " AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR"
           " OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF"
           " SUCH DAMAGE.",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License"
                  "<<beginOptional>>, version <<var;version;1;2>><<endOptional>>",
    "gpl": "you can redistribute it and/or modify it under the terms of the GNU <<beginOptional>>Lesser"
           "<<endOptional>> General Public License as published by the Free Software Foundation",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-4.0": "licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0",
    "cc-by-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "copyright": "Copyright <<beginOptional>>(c)<<endOptional>> <<var;holder;1;8>> All rights reserved",
}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"<<(.*?)>>")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.translate(_LOWER))


def hash_of(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_ranges(data, np.array([0]), np.array([len(data)]))[0])


class Automaton:
    """States from 0 on; each reads one word, any word, or nothing to go on."""

    def __init__(self, template: str):
        self.reads: list[tuple[int | None, int]] = []  # word hash or None for any word; next state
        self.jumps: dict[int, list[int]] = {}
        literal, optional, opened = [], 0, []
        runs = [literal]
        for k, part in enumerate(_MARKUP.split(template)):
            if k % 2 == 0:
                for word in words_of(part):
                    self._read(hash_of(word))
                    if not optional:
                        runs[-1].append(hash_of(word))
                continue
            runs.append([])
            name, *rest = part.split(";")
            if name == "beginOptional":
                opened.append(len(self.reads))
                optional += 1
            elif name == "endOptional":
                self.jumps.setdefault(opened.pop(), []).append(len(self.reads))
                optional -= 1
            elif name == "var":
                least, most = int(rest[1]), int(rest[2])
                first = len(self.reads)
                for _ in range(most):
                    self._read(None)
                for state in range(first + least, first + most):
                    self.jumps.setdefault(state, []).append(first + most)
            else:
                raise ValueError(f"unknown mark-up <<{part}>>")
        if opened:
            raise ValueError("an optional part has no end")
        self.final = len(self.reads)
        #: The longest mandatory run of words: every accepted text holds it.
        self.anchor = max(runs, key=len)
        if not self.anchor:
            raise ValueError("a template needs mandatory words")

    def _read(self, word: int | None) -> None:
        self.reads.append((word, len(self.reads) + 1))

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for following in self.jumps.get(todo.pop(), ()):
                if following not in states:
                    states.add(following)
                    todo.append(following)
        return states

    def longest(self, words: list[int], at: int) -> int | None:
        """Where the longest accepted run that starts at ``at`` ends, if there is one."""
        states, found = self._closure({0}), None
        while states:
            if self.final in states:
                found = at
            if at == len(words):
                break
            word = words[at]
            states = self._closure({self.reads[s][1] for s in states
                                    if s < self.final and self.reads[s][0] in (None, word)})
            at += 1
        return found


class Match(NamedTuple):
    first: int
    end: int
    label: str
    phrase: bool


def _places(hashes: np.ndarray, wanted: list[int]) -> np.ndarray:
    """Where a run of words begins."""
    at = np.flatnonzero(hashes[:len(hashes) - len(wanted) + 1] == np.uint64(wanted[0])) \
        if len(hashes) >= len(wanted) else np.zeros(0, np.int64)
    for k, word in enumerate(wanted[1:], 1):
        at = at[hashes[at + k] == np.uint64(word)]
    return at


@lru_cache(maxsize=4)
def _compiled(templates: tuple, phrases: tuple) -> tuple[dict[str, Automaton], dict[str, list[int]]]:
    return ({label: Automaton(text) for label, text in templates},
            {phrase: [hash_of(w) for w in words_of(phrase)] for phrase, _ in phrases})


def _matches(hashes: np.ndarray, bounds: np.ndarray, templates: dict, phrases: dict) -> dict[int, list[Match]]:
    """The matches of each text of a block that has any."""
    automata, plain = _compiled(tuple(templates.items()), tuple(phrases.items()))
    found: dict[int, list[Match]] = {}

    def inside(at: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        rows = np.searchsorted(bounds, at, "right") - 1
        for row, place in zip(rows.tolist(), at.tolist()):
            if place + length <= bounds[row + 1]:
                yield row, place - int(bounds[row])

    for phrase, wanted in plain.items():
        for row, first in inside(_places(hashes, wanted), len(wanted)):
            found.setdefault(row, []).append(Match(first, first + len(wanted), phrases[phrase], True))
    for label, automaton in automata.items():
        done: dict[int, int] = {}
        for row, anchor in inside(_places(hashes, automaton.anchor), len(automaton.anchor)):
            if anchor < done.get(row, 0):
                continue
            low, high = int(bounds[row]), int(bounds[row + 1])
            start = max(done.get(row, 0), anchor - automaton.final)
            words = hashes[low + start:min(high, low + anchor + automaton.final + 1)].tolist()
            for at in range(anchor - start + 1):
                end = automaton.longest(words, at)
                if end is not None and end > anchor - start:
                    found.setdefault(row, []).append(Match(start + at, start + end, label, False))
                    done[row] = start + end
                    break
    return found


_MATCH = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("phrase", pa.bool_())])


def _scanner(templates: dict, phrases: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(len(batch))]
            counts = [np.zeros(0, np.int64)]
            for block in blocks(batch.column("text")):
                words = find_words(block, WORD_BYTES)
                counts.append(np.diff(words.bounds))
                hashes = hash_ranges(block.data, words.starts, words.ends)
                for row, found in _matches(hashes, words.bounds, templates, phrases).items():
                    out[block.first + row] = [m._asdict() for m in sorted(found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.concatenate(counts)), pa.array(out, pa.list_(_MATCH))],
                names=["row", "n_words", "licenses"])
    return run


def find_licenses(docs: DataFrame, text: str = "text", templates: dict[str, str] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES, keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_words`` and ``licenses`` to ``docs`` or to its columns ``keep``.

    Words are runs of digits, lower-cased ASCII letters and characters beyond
    ASCII.  ``licenses`` lists the matches by place: ``first`` word (from 0),
    ``end``, ``label`` and ``phrase``, which is true for plain phrases and
    false for templates.  Matches of one template don't overlap.  Null and
    empty texts have no words.  Input columns with the new names are replaced.
    """
    new = ["n_words", "licenses"]
    kept = [c for c in (keep or docs.columns) if c.lower() not in new]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_scanner(templates, phrases), f"row {kind}, n_words long,"
                            " licenses array<struct<first: long, end: long, label: string, phrase: boolean>>")
    return found.select(*(F.col("row")[c].alias(c) for c in kept), *new)


def scan_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices of every document, and the share of its words they take."""
    found = find_licenses(read_table(spark, base, "documents", "doc_id", "text"), keep=["doc_id"])
    phrases = F.filter("licenses", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["first"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(
        F.transform(matches, lambda m: m["label"]))), ",")
    # Matches overlap, so each adds only the words after those already counted.
    covered = F.aggregate("licenses", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda acc, m: F.struct(
                              (acc["n"] + F.greatest(F.lit(0).cast("long"), m["end"] - F.greatest(acc["end"], m["first"])))
                              .alias("n"), F.greatest(acc["end"], m["end"]).alias("end")), lambda acc: acc["n"])
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        (covered / F.greatest("n_words", F.lit(1))).alias("score"))
