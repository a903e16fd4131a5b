"""Rule checks of documents, judged together with the host that they come from.

A document that breaks a rule may be a poem, a table or a price list.  If many
documents of its host break the same rule, it is the host's habit, and the
text is most likely junk.  So each rule's failures are counted by host, the
rates of small hosts are drawn towards those of all hosts by a beta prior
fitted to the hosts themselves, and a document goes if it breaks a rule that
its host breaks too often.

Everything here is built-in Spark SQL.  The texts are read once and never
shuffled: each one is measured in its own row, and only the counts meet the
hosts' verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.scratch import Scratch
from moodlake.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Fewest words of a document, and the largest percentage of them in repeated windows of three.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: A host's rate of failures, after shrinking, from which on its failing documents go.
HOST_LIMIT = 0.2

#: Verdicts are broadcast up to this many hosts (under 100 bytes each).
MAX_BROADCAST_HOSTS = 1_000_000
SALTS = 32

#: Rules that a single document may break.
HOST_RULES = {
    "short_or_long_words": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "repeated_words": "5 * n_repeat_words > n_words",
}


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))


def _repeated(windows: str) -> Column:
    """Places, ascending, of windows whose hash occurs twice or more in the sorted (hash, place) array."""
    def met(w: Column, i: Column) -> Column:
        return (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"])
    return F.sort_array(F.transform(F.filter(windows, met), lambda w: w["i"]))


def _covered(places: str) -> Column:
    """How many words lie in the windows of three that start at the given ascending places."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(places, start, lambda a, p: F.struct(
        (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])


def measured(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """``keep`` and the counts that the rules use, one row for each document; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line) and ``n_repeat_words`` (words in windows of three that occur
    twice or more, the first occurrence included).  Windows are compared by
    64-bit hashes, which sorting brings together.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select(
        *keep, _words(text).alias("_words"), lines.alias("_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).alias("n_symbols"))
    # Steps are columns of their own, so that each is computed once and compiled where Spark can.
    hashed = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    counted = split.select(
        *keep, F.size("_words").alias("n_words"), F.length(F.array_join("_words", "")).alias("word_chars"), "n_symbols",
        F.size("_lines").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        hashed.alias("_hashes"))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # The last two windows have fewer than three words.
    whole = counted.withColumn("_hashes", F.slice("_hashes", F.lit(1), F.greatest(F.col("n_words") - 2, F.lit(0))))
    placed = (F.arrays_zip("_hashes", F.sequence(F.lit(0), F.size("_hashes") - 1))
              .cast("array<struct<h: bigint, i: int>>"))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    windows = whole.select(*keep, *counts, F.when(repeats, F.sort_array(placed)).alias("_windows"))
    places = windows.select(*keep, *counts, _repeated("_windows").alias("_places"))
    return places.select(*keep, *(F.col(c).cast("long").alias(c) for c in counts),
                         F.coalesce(_covered("_places"), F.lit(0)).alias("n_repeat_words"))


def fails_alone() -> Column:
    """Whether the counts of a document rule it out whatever its host."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def shrunk_rates(failures: DataFrame) -> DataFrame:
    """Adds ``rate`` to ``host, rule, n, failed``: the failure rate under the rule's beta prior.

    The prior's mean is the rate over all documents.  Its weight, in
    documents, comes from how far the hosts' rates lie apart beyond what
    chance explains: hosts that hardly differ get a heavy prior, hosts that
    differ much a light one.
    """
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    sums = failures.groupBy("rule").agg(
        F.sum(n).alias("_n"), F.sum(failed).alias("_f"), F.count("*").alias("_hosts"),
        F.sum(n * n).alias("_n2"), F.sum(failed * failed / n).alias("_f2"))
    mean = F.col("_f") / F.col("_n")
    chance = mean * (1 - mean)
    spread = F.col("_f2") / F.col("_n") - mean * mean
    by_chance = (F.col("_hosts") - 1) / F.col("_n")
    apart = 1 - F.col("_n2") / (F.col("_n") * F.col("_n"))
    # The share of the variance that lies between hosts; 0 if all rates are equal or there is one host.
    between = F.try_divide(spread - chance * by_chance, chance * (apart - by_chance))
    between = F.least(F.greatest(F.coalesce(between, F.lit(0.0)), F.lit(1e-3)), F.lit(0.999))
    priors = sums.select("rule", mean.alias("_mean"), (1 / between - 1).alias("_weight"))
    rate = (F.col("failed") + F.col("_mean") * F.col("_weight")) / (F.col("n") + F.col("_weight"))
    return failures.join(F.broadcast(priors), "rule").select(*failures.columns, rate.alias("rate"))


def host_failures(counts: DataFrame, host: str, rules: dict[str, str]) -> DataFrame:
    """``host, rule, n, failed`` over documents that don't fail alone."""
    sums = counts.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(test)).alias(rule) for rule, test in rules.items()))
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in rules)))
    return sums.select("host", "n", each.alias("_r")).select("host", "_r.rule", "n", "_r.failed")


def _with_verdicts(counts: DataFrame, verdicts: DataFrame, host: str) -> DataFrame:
    """Joins each document with its host's verdict; a null host is a host of its own."""
    verdicts = verdicts.withColumnRenamed("host", "_host")
    same = F.col(host).eqNullSafe(F.col("_host"))
    if verdicts.count() <= MAX_BROADCAST_HOSTS:
        return counts.join(F.broadcast(verdicts), same, "left")
    salted = verdicts.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = counts.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, same & (F.col("_salt") == F.col("_of")), "left").drop("_salt", "_of")


def judge_documents(docs: DataFrame, host: str = "source", rules: dict[str, str] | None = None,
                    host_limit: float = HOST_LIMIT) -> DataFrame:
    """One row for each document with its counts, ``base_failed``, ``broken`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the ``host`` column; others are
    ignored, and repeated or null ids are separate documents.  ``rules`` maps
    a rule's name to an SQL test that is true if the counts break it.
    ``broken`` lists the rules that the document breaks and its host breaks
    too often.  ``kept`` is true if there are none and the document doesn't
    fail alone.  An empty or null text fails alone.
    """
    rules = rules or HOST_RULES
    scratch = Scratch(docs.sparkSession, "quality")
    counts = scratch.keep(measured(docs, ("doc_id", host)).withColumn("base_failed", fails_alone()), "counts")
    rates = shrunk_rates(host_failures(counts.where("not base_failed"), host, rules))
    verdicts = scratch.keep(rates.where(F.col("rate") > host_limit).groupBy("host")
                            .agg(F.collect_set("rule").alias("_habits")), "verdicts")
    broken = F.array_compact(F.array(*(F.when(F.expr(test), F.lit(rule)) for rule, test in rules.items())))
    habits = F.coalesce("_habits", F.array().cast("array<string>"))
    judged = _with_verdicts(counts, verdicts, host).withColumn("broken", F.array_intersect(broken, habits))
    return judged.select(*counts.columns, "broken",
                         (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"))


def judge_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every document, with the counts that it rests on."""
    judged = judge_documents(read_table(spark, sf_dir, "documents", "doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source", "n_lines", "broken")
