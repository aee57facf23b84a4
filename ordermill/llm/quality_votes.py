"""Quality filtering by weak supervision: rules vote, and their votes are weighed.

No single rule decides. Each rule looks at one measure of a text and votes
"good", "bad" or abstains. How far each rule can be trusted is estimated from
how the rules agree over the whole corpus (expectation-maximisation for a model
in which the votes are independent given a document's true quality), and the
documents with a posterior probability of good quality of at least one half are
kept. No labels are used.

Measuring and voting are column expressions; only the number of documents per
combination of votes, of which there are at most 3 ** rules, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.workspace import materialize

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 8
BLOCK = 1_000
START_PRIOR, START_IF_GOOD, START_IF_BAD = 0.8, 0.999, 0.3
# Where the corpus leaves open whether a vote for "bad" is a finding or a rule's habit, a tenth of it speaks for a finding.
HABIT_WEIGHT = 0.1
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words"]


def measured(docs: DataFrame) -> DataFrame:
    """Add a struct column `measures` with the counts that the rules look at.

    Words are runs of anything but ASCII white space in the column `text`; a
    NULL text has none. A column of that name is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Hashes of windows of 2, 4 and 8 words, each made of two of the size before.
    doubled = docs.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    for target, source, shift in (("_two", "_hashes", 1), ("_four", "_two", 2), ("_windows", "_four", 4)):
        later = F.slice(source, F.lit(shift + 1), F.greatest(F.size(source) - shift, F.lit(0)))
        earlier = F.slice(source, F.lit(1), F.greatest(F.size(source) - shift, F.lit(0)))
        doubled = doubled.withColumn(target, F.zip_with(earlier, later, lambda a, b: F.xxhash64(a, b)))
    return (
        doubled.withColumn("_repeat_words", _words_in_repeats("_windows"))
        .withColumn(
            "measures",
            F.struct(
                F.size("_hashes").cast("long").alias("n_words"),
                F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                F.col("_repeat_words").cast("long").alias("n_repeat_words"),
                (F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
                _distinct_in_blocks("_hashes").alias("n_distinct_words"),
            ),
        )
        .drop("_words", "_hashes", "_two", "_four", "_windows", "_repeat_words")
    )


def _words_in_repeats(windows: str) -> Column:
    """How many words lie in a window that occurs twice or more."""
    return F.expr(f"""
        CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0
        ELSE aggregate(
            array_sort(flatten(transform(
                array(array_sort(transform({windows}, (h, i) -> struct(h AS h, i AS i)))),
                s -> filter(transform(s, (x, k) ->
                    IF((k > 0 AND s[k - 1].h = x.h) OR (k < size(s) - 1 AND s[k + 1].h = x.h), x.i, -1)), i -> i >= 0)))),
            struct(0 AS covered, -{WINDOW} AS last),
            (state, i) -> struct(state.covered + least({WINDOW}, i - state.last) AS covered, i AS last),
            state -> state.covered)
        END""")


def _distinct_in_blocks(words: str) -> Column:
    """The distinct words of every `BLOCK` consecutive words, added up; their share of all words does not fall with length."""
    return F.expr(f"""
        aggregate(sequence(0, CAST(size({words}) / {BLOCK} AS INT)), 0L,
            (n, i) -> n + size(array_distinct(slice({words}, i * {BLOCK} + 1, {BLOCK}))))""")


def _rules() -> dict[str, tuple[Column, Column]]:
    """Per rule, when it votes "bad" and when "good"; otherwise it abstains."""
    m = {c: F.col(f"measures.{c}") for c in MEASURES}
    words, chars = m["n_words"], m["word_chars"]
    return {
        "symbols": (10 * m["n_symbols"] > words, 100 * m["n_symbols"] <= words),
        "repeated_passages": (4 * m["n_repeat_words"] > words, m["n_repeat_words"] == 0),
        "repeated_lines": (10 * m["n_dup_lines"] > words, m["n_dup_lines"] == 0),
        "capitals": (2 * m["n_capitals"] > chars, 5 * m["n_capitals"] <= chars),
        "vocabulary": (10 * m["n_distinct_words"] < words, 4 * m["n_distinct_words"] >= words),
        "word_length": ((chars < 2 * words) | (chars > 20 * words), (chars >= 3 * words) & (chars <= 12 * words)),
        "length": (words < 20, words >= 50),
    }


def votes() -> Column:
    """The rules' votes on `measures` as an array: 1 good, 0 bad, -1 abstains."""
    return F.array(*(F.when(bad, 0).when(good, 1).otherwise(-1) for bad, good in _rules().values()))


@dataclass(frozen=True)
class VoteModel:
    """How often documents are good, and how often each rule votes rightly on good and on bad ones."""

    prior: float
    right_if_good: tuple[float, ...]
    right_if_bad: tuple[float, ...]

    def log_odds(self, pattern: Sequence[int]) -> float:
        """The log odds of good quality among the documents that the model was fitted to."""
        odds = math.log(self.prior / (1 - self.prior))
        for vote, g, b in zip(pattern, self.right_if_good, self.right_if_bad, strict=True):
            odds += math.log(g / (1 - b)) if vote == 1 else math.log((1 - g) / b) if vote == 0 else 0.0
        return odds

    def posterior(self, pattern: Column) -> Column:
        """The probability of good quality given a document's votes.

        A document must not depend on how many bad ones it happens to lie among,
        nor on which kind of bad text is the most frequent. So the share of bad
        texts is a fixed one here, and every rule is taken to find `START_IF_BAD`
        of them: at least that many when it votes "bad", at most when it votes "good".
        """
        odds = F.lit(math.log(START_PRIOR / (1 - START_PRIOR)))
        for k, (g, b) in enumerate(zip(self.right_if_good, self.right_if_bad, strict=True)):
            good, bad = math.log(g / (1 - min(b, START_IF_BAD))), math.log((1 - g) / max(b, START_IF_BAD))
            odds = odds + F.when(pattern[k] == 1, good).when(pattern[k] == 0, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate(patterns: Sequence[tuple[Sequence[int], int]], n_rules: int, rounds: int = 300) -> VoteModel:
    """Estimate the rules' accuracies by expectation-maximisation from how many documents got which votes.

    Starts from what such rules are like: each finds only some kinds of bad
    text, but hardly ever speaks against a good one. The latter also weighs a
    little in the result (`HABIT_WEIGHT`), for where only one rule finds a kind of
    bad text, agreement cannot tell. No patterns give the starting values.
    """
    model = VoteModel(START_PRIOR, (START_IF_GOOD,) * n_rules, (START_IF_BAD,) * n_rules)
    total = sum(n for _, n in patterns)
    little = 0.1  # of a document; keeps shares away from 0 and 1
    for _ in range(rounds if total else 0):
        good = [n / (1 + math.exp(-max(-700.0, min(700.0, model.log_odds(p))))) for p, n in patterns]
        bad = [n - g for g, (_, n) in zip(good, patterns, strict=True)]

        def share(k: int, vote: int, weights: list[float], start: float, hold: float) -> float:
            voted = sum(w for w, (p, _) in zip(weights, patterns, strict=True) if p[k] >= 0)
            right = sum(w for w, (p, _) in zip(weights, patterns, strict=True) if p[k] == vote)
            return (right + start * hold) / (voted + hold)

        model = VoteModel(
            (sum(good) + START_PRIOR * little) / (total + little),
            tuple(share(k, 1, good, START_IF_GOOD, little + HABIT_WEIGHT * total) for k in range(n_rules)),
            tuple(share(k, 0, bad, START_IF_BAD, little) for k in range(n_rules)),
        )
    return model


def fit_votes(docs_with_measures: DataFrame) -> VoteModel:
    """Estimate the rules' accuracies from the votes on all documents that do not fail the base rule.

    Those that do are decided already, and would pass for the only kind of bad text.
    """
    judged = docs_with_measures.where(~base_failed()).select(votes().alias("votes"))
    patterns = judged.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    return estimate([(r.votes, r.n) for r in patterns], len(_rules()))


def base_failed() -> Column:
    """True for a text that is too short or mostly repeats itself, whatever the votes say."""
    return F.expr("measures.n_words < 20 OR 100 * measures.n_repeat_words > 30 * measures.n_words")


def judge(docs: DataFrame, workspace: str) -> DataFrame:
    """Judge every document by its `text`.

    Returns one row per input row: the columns of `docs` but `text`, and
    `measures`, `votes`, `quality` (the posterior), `base_failed` and `kept`,
    which replace input columns of those names. NULL and empty texts have no
    words and fail the base rule. An empty table gives an empty result. The
    measures are written under `workspace`, so texts are read once.
    """
    rows = materialize(measured(docs).drop("text"), f"{workspace}/measures")
    model = fit_votes(rows)
    return (
        rows.withColumn("votes", votes())
        .withColumn("quality", model.posterior(F.col("votes")))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def keep_good(docs: DataFrame, workspace: str) -> DataFrame:
    """The rows and columns of `docs` whose text is of good quality.

    Rows travel whole, so repeated ids are each judged by their own text and no
    column name clashes.
    """
    return judge(docs.select(F.struct("*").alias("row"), "text"), workspace).where("kept").select("row.*")
