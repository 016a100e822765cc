"""Weakly supervised quality rules.

Simple rules look at facts of a text and vote good or bad, or abstain.
Expectation-maximisation over the counts of vote patterns estimates how each
rule votes on good and on bad texts, without labels. A text is kept by its
posterior probability of being good, so one odd rule cannot reject it alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.session import materialize

#: White space between words: space and U+0009 to U+000D.
GAP = r"[ \t-\r]+"
WINDOW = 5
ABSTAIN, GOOD, BAD = 0, 1, 2


def text_facts(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` and a struct ``facts`` of each text: words, their characters,
    symbols, repeated lines, words inside repeated five-word windows,
    capitals and all other marks. A null text has no words."""
    df = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    inner = F.btrim("t", F.lit(" \t\n\x0b\f\r"))
    df = df.select("row", "t", F.when(inner != "", F.split(inner, GAP)).otherwise(F.array().cast("array<string>")).alias("words"),
                   F.filter(F.split("t", "\n", -1), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"))
    df = df.select(
        "row", F.size("words").alias("n"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.regexp_replace("t", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.size("lines").alias("n_lines"),
        F.length(F.regexp_replace("t", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.length(F.regexp_replace("t", r"[\p{L}\p{N} \t-\r]+", "")).alias("n_marks"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    window = F.transform(F.sequence(F.lit(0), F.col("n") - WINDOW),
                         lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(WINDOW)]))
    df = df.withColumn("windows", F.when(F.col("n") > WINDOW, window).otherwise(F.array().cast("array<bigint>")))
    # Most texts repeat no window; only the others sort theirs.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def same(j: Column, k: Column) -> Column:
        return F.coalesce(F.get("ordered", j)["h"] == F.get("ordered", k)["h"], F.lit(False))

    starts = F.sort_array(F.array_compact(F.transform(
        "ordered", lambda s, j: F.when(same(j, j - 1) | same(j, j + 1), s["i"]))))
    df = df.withColumn("starts", starts)
    covered = F.aggregate(F.transform("starts", lambda s, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)
    facts = {"n_words": F.col("n"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
             "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": F.coalesce(covered, F.lit(0)),
             "n_lines": F.col("n_lines"), "n_capitals": F.col("n_capitals"), "n_marks": F.col("n_marks")}
    return df.select("row.*", F.struct(*[v.cast("bigint").alias(k) for k, v in facts.items()]).alias("facts"))


def _between(value: Column, good: float, bad: float) -> Column:
    """Good up to ``good``, bad from ``bad`` on, else no vote."""
    return F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)


def rule_votes(facts: str = "facts") -> dict[str, Column]:
    """Each rule's vote on a text. Texts under ten words get no votes."""
    f = F.col(facts)
    words, chars = F.greatest(f["n_words"], F.lit(1)), F.greatest(f["word_chars"], F.lit(1))
    votes = {
        "symbols": _between(f["n_symbols"] / words, 0.05, 0.25),
        "marks": _between(f["n_marks"] / words, 0.35, 0.6),
        "capitals": _between(f["n_capitals"] / chars, 0.12, 0.3),
        "repetition": _between(f["n_repeat_words"] / words, 0.1, 0.3),
        "repeated_lines": _between(f["n_dup_lines"] / F.greatest(f["n_lines"], F.lit(1)), 0.2, 0.5),
        "word_length": _between(F.abs(f["word_chars"] / words - 6), 4, 9),
    }
    return {k: F.when(f["n_words"] < 10, ABSTAIN).otherwise(v) for k, v in votes.items()}


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts, and how often each rule casts each vote on good and on bad texts."""

    good: float
    rates: dict[str, list[tuple[float, float]]]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a text is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, rates in self.rates.items():
            for vote in (GOOD, BAD):
                odds = odds + F.when(votes[rule] == vote, math.log(rates[vote][0] / rates[vote][1])).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(facts: DataFrame, rounds: int = 100) -> RuleModel:
    """Estimate the rule model from the vote patterns of all texts.

    The patterns are at most three to the power of the number of rules, so
    their counts fit the driver at any input size. Two counts worth of prior
    opinion say that rules are right more often than wrong, which names the
    classes and keeps an empty input defined.
    """
    votes = rule_votes()
    names = list(votes)
    patterns = [tuple(r) for r in facts.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()]
    # (votes on good texts, votes on bad texts) before any data: abstain, good, bad.
    prior = [(1.0, 1.0), (9.0, 1.0), (0.02, 5.0)]
    good, rates = 0.8, {k: [(p / 10.02, q / 7.0) for p, q in prior] for k in names}
    for _ in range(rounds):
        sums = {k: [list(p) for p in prior] for k in names}
        kept, total = 8.0, 10.0
        for *pattern, n in patterns:
            p, q = good, 1 - good
            for k, v in zip(names, pattern, strict=True):
                if v != ABSTAIN:
                    p, q = p * rates[k][v][0], q * rates[k][v][1]
            share = p / (p + q)
            kept, total = kept + n * share, total + n
            for k, v in zip(names, pattern, strict=True):
                sums[k][v][0] += n * share
                sums[k][v][1] += n * (1 - share)
        good = kept / total
        for k in names:
            a, b = (sum(x[i] for x in sums[k]) for i in (0, 1))
            rates[k] = [(x[0] / a, x[1] / b) for x in sums[k]]
    return RuleModel(good, rates)


def assess(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, least: float = 0.5) -> DataFrame:
    """``keep`` (all columns by default) with structs ``facts`` and ``verdict``.

    ``verdict.base_failed`` marks texts under ten words or with over a fifth
    of their words in repeated windows, ``verdict.good`` is the posterior
    probability, ``verdict.kept`` is true where the base did not fail and
    ``good`` is at least ``least``. Null and empty texts fail the base. Rows
    stay one for one; columns of ``docs`` named like the structs are replaced.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("facts", "verdict")]
    # The facts are stored once: fitting and deciding both read them.
    facts = materialize(text_facts(docs, text_col, keep), "quality-facts")
    good = fit_rules(facts).probability(rule_votes())
    f = F.col("facts")
    failed = (f["n_words"] < 10) | (100 * f["n_repeat_words"] > 20 * f["n_words"])
    return facts.select(*keep, "facts", F.struct(
        failed.alias("base_failed"), good.alias("good"), (~failed & (good >= least)).alias("kept")).alias("verdict"))
