"""Candidate lemmas of a noun form by suffix rewriting.

Rewrites follow the noun rules of WordNet's morphological processor
(Miller, 1995).  Round 1 holds the form itself and its direct rewrites;
round k + 1 rewrites the forms of round k.  The lemma is chosen in Spark
by joining candidates to the noun list, so this helper only enumerates
strings; it never sees the dictionary.
"""

from __future__ import annotations

# Noun ending rewrites: (ending, replacement).
NOUN_REWRITES = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)


def rewrites(form: str) -> list[str]:
    return [form[: len(form) - len(end)] + new for end, new in NOUN_REWRITES
            if form.endswith(end)]


def candidates(form: str) -> list[tuple[str, int]]:
    """(candidate, round) pairs: the form and its rewrites in round 1, then
    rewrites of rewrites in later rounds, until none remain.

    Every rewrite but ``men -> man`` shortens the form, and ``man`` has no
    rewrite, so the rounds end within ``len(form)`` steps.
    """
    out = [(form, 1)]
    frontier = rewrites(form)
    rnd = 1
    seen = {form}
    while frontier:
        nxt = []
        for c in frontier:
            out.append((c, rnd))
            if c not in seen:
                seen.add(c)
                nxt.extend(rewrites(c))
        frontier = nxt
        rnd += 1
    return out
