"""Porter suffix stripping (M. F. Porter, 1980) in its common extended form.

Differences from the paper, which the scores depend on:

* tokens of one or two characters are returned unchanged (not lower-cased);
  longer ones are lower-cased before stemming;
* a handful of irregular forms map straight to a fixed stem;
* step 1a: a four-letter word ending ``ies`` ends in ``ie`` (``dies -> die``);
* step 1b: ``ied`` gives ``ie`` in four-letter words, else ``i``;
* step 1c: final ``y`` becomes ``i`` only after a consonant that is not the
  word's first letter (``joy`` stays ``joy``);
* step 2: ``alli -> al`` is tried first and the step repeats on success;
  ``bli -> ble`` replaces ``abli -> able``; ``fulli -> ful`` and
  ``logi -> log`` are added;
* the ``*o`` condition also holds for a two-letter vowel-consonant stem.

Non-ASCII letters are ordinary consonants to the algorithm and pass through.
The function is pure Python; Spark calls it through an
Arrow-batched pandas UDF over distinct tokens only.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")

# Irregular forms and the stem each one is given directly.
IRREGULAR_FORMS = {
    "skies": "sky", "sky": "sky",
    "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news",
    "innings": "inning", "inning": "inning",
    "outings": "outing", "outing": "outing",
    "cannings": "canning", "canning": "canning",
    "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}


def _consonant(w: str, i: int) -> bool:
    c = w[i]
    if c in _VOWELS:
        return False
    if c == "y":
        return i == 0 or not _consonant(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """Number of vowel-consonant transitions, the paper's m."""
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        cons = _consonant(stem, i)
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    """The paper's *o, extended to two-letter vowel-consonant stems."""
    if len(w) >= 3:
        return (_consonant(w, len(w) - 3) and not _consonant(w, len(w) - 2)
                and _consonant(w, len(w) - 1) and w[-1] not in "wxy")
    if len(w) == 2:
        return not _consonant(w, 0) and _consonant(w, 1)
    return False


def _m_gt0(stem: str) -> bool:
    return _measure(stem) > 0


def _m_gt1(stem: str) -> bool:
    return _measure(stem) > 1


def _first_rule(word: str, rules) -> str:
    """Apply the rule whose suffix matches first; a failed condition stops the step."""
    for suffix, repl, cond in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if cond is None or cond(stem) else word
    return word


def _step1a(w: str) -> str:
    if w.endswith("ies") and len(w) == 4:
        return w[:-3] + "ie"
    return _first_rule(w, (("sses", "ss", None), ("ies", "i", None),
                           ("ss", "ss", None), ("s", "", None)))


def _step1b(w: str) -> str:
    if w.endswith("ied"):
        return w[:-3] + ("ie" if len(w) == 4 else "i")
    if w.endswith("eed"):
        stem = w[:-3]
        return stem + "ee" if _measure(stem) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix) and _has_vowel(w[: -len(suffix)]):
            stem = w[: -len(suffix)]
            break
    else:
        return w
    for suffix, repl in (("at", "ate"), ("bl", "ble"), ("iz", "ize")):
        if stem.endswith(suffix):
            return stem[: -len(suffix)] + repl
    if _double_consonant(stem):
        return stem if stem[-1] in "lsz" else stem[:-1]
    if _measure(stem) == 1 and _cvc(stem):
        return stem + "e"
    return stem


def _step1c(w: str) -> str:
    if w.endswith("y") and len(w) > 2 and _consonant(w, len(w) - 2):
        return w[:-1] + "i"
    return w


_STEP2_RULES = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("fulli", "ful"),
)


def _step2(w: str) -> str:
    if w.endswith("alli") and _m_gt0(w[:-4]):
        return _step2(w[:-4] + "al")
    rules = [(s, r, _m_gt0) for s, r in _STEP2_RULES]
    # The l of logi stays with the stem when its measure is taken.
    rules.append(("logi", "log", lambda stem: _m_gt0(w[:-3])))
    return _first_rule(w, rules)


_STEP3_RULES = (("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
                ("ical", "ic"), ("ful", ""), ("ness", ""))

_STEP4_SUFFIXES = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement",
                   "ment", "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize")


def _step3(w: str) -> str:
    return _first_rule(w, [(s, r, _m_gt0) for s, r in _STEP3_RULES])


def _step4(w: str) -> str:
    def ion_cond(stem: str) -> bool:
        return _measure(stem) > 1 and stem[-1:] in ("s", "t")
    rules = [(s, "", ion_cond if s == "ion" else _m_gt1) for s in _STEP4_SUFFIXES]
    return _first_rule(w, rules)


def _step5a(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            return stem
    return w


def _step5b(w: str) -> str:
    if w.endswith("ll") and _measure(w[:-1]) > 1:
        return w[:-1]
    return w


def stem(token: str) -> str:
    """Stem one token."""
    if token in IRREGULAR_FORMS:
        return IRREGULAR_FORMS[token]
    if len(token) <= 2:
        return token
    w = token.lower()
    for step in (_step1a, _step1b, _step1c, _step2, _step3, _step4, _step5a, _step5b):
        w = step(w)
    return w
