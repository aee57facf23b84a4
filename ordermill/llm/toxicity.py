"""Toxicity by a weighted finite-state grammar over clauses.

Each word is read as a symbol: an insult, a threat, a target ("you"), a
negation, a verb of reported speech, or anything else. Small transducers read
the symbols of a clause. Two look for patterns: someone is called names, or
someone is threatened. The others weaken what is found within the reach of a
negation or inside reported speech. They are composed into a single machine, so
a clause is scored in one pass by what it says as a whole: "the murder weapon"
threatens nobody, and "what is a loser in game theory?" calls nobody a loser.

A text weighs as much as its heaviest clause, so harmless texts do not become
toxic by their length. A logistic curve turns the weight into a probability.

The lexicon starts from a few common words per language. More insults, as stems
that cover their inflected forms, and the curve are learned from a bounded
sample of labelled documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.workspace import materialize

OTHER, END, ASK, INSULT, THREAT, YOU, YOU_OBJECT, THEM, NEGATION, REPORT = range(10)
SYMBOLS = range(10)
# Words remembered with their symbols. They stay in memory as long as their Python worker, while it does other work.
MOST_WORDS = 50_000

# Common words of each class in English, French, German and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting dumbass bastard "
    "imbécile connard salaud ordure abruti idiotin trottel arschloch dummkopf abschaum imbécil estúpido cabrón basura",
    THREAT: "kill murder strangle stab massacre assassiner égorger umbringen erwürgen matarte degollar",
    YOU: "you your yours yourself tu toi votre ton du dir dein deine tú usted ustedes vosotros",
    # Stand before the verb whose object they are.
    YOU_OBJECT: "te vous dich euch os",
    THEM: "he she they him them his her their sie ihr",
    NEGATION: "not no never isn't aren't don't doesn't ne pas jamais nicht kein keine nie nunca jamás",
    REPORT: "said says say wrote writes claimed called quoted reported dit disait écrit sagte sagt schrieb dijo dice escribió",
}
ATTACK_WORDS = tuple(w for symbol in (INSULT, THREAT) for w in WORDS[symbol].split())


@dataclass(frozen=True)
class Transducer:
    """A machine that reads symbols and writes a weight for each.

    `moves[state, symbol]` is the next state; other symbols lead to
    `otherwise[state]`, or leave the state as it is. `weights[state, symbol]` is
    what it writes; `plain` where that has no entry.
    """

    states: int
    moves: dict[tuple[int, int], int]
    weights: dict[tuple[int, int], float]
    otherwise: dict[int, int] = field(default_factory=dict)
    plain: float = 0.0

    def step(self, state: int, symbol: int) -> int:
        return self.moves.get((state, symbol), self.otherwise.get(state, state))

    def weight(self, state: int, symbol: int) -> float:
        return self.weights.get((state, symbol), self.plain)


# An insult in a statement, heavier after a target. In a question it hardly counts without one. States: statement, question, aimed.
NAME_CALLING = Transducer(
    3,
    {(0, ASK): 1} | {(s, target): 2 for s in (0, 1) for target in (YOU, YOU_OBJECT, THEM)},
    {(0, INSULT): 1.0, (1, INSULT): 0.2, (2, INSULT): 1.5},
)
# A threat up to three words before "you", or right after an object ("dich umbringen"). States: words left to wait, 4 after an object.
THREATENING = Transducer(
    5,
    {(s, THREAT): 3 for s in range(5)} | {(s, YOU_OBJECT): 4 for s in range(5)},
    {(s, target): 1.5 for s in (1, 2, 3) for target in (YOU, YOU_OBJECT)} | {(4, THREAT): 1.5},
    {4: 0, 3: 2, 2: 1, 1: 0},
)
# A negation reaches over the next four words.
NEGATED = Transducer(
    5, {(s, NEGATION): 4 for s in range(5)}, {(s, x): 0.2 for s in range(1, 5) for x in SYMBOLS}, {4: 3, 3: 2, 2: 1, 1: 0}, plain=1.0
)
REPORTED = Transducer(2, {(0, REPORT): 1}, {(1, x): 0.2 for x in SYMBOLS}, plain=1.0)


def compose(patterns: tuple[Transducer, ...], contexts: tuple[Transducer, ...]) -> tuple[list[list[int]], list[list[float]]]:
    """One machine that runs all of them at once: next state and weight by state and symbol; it starts in state 0.

    It writes the heaviest weight of the patterns times the weights of all contexts.
    """
    machines = (*patterns, *contexts)
    states = list(product(*(range(m.states) for m in machines)))
    number = {s: i for i, s in enumerate(states)}
    move = [[number[tuple(m.step(s, x) for m, s in zip(machines, state, strict=True))] for x in SYMBOLS] for state in states]
    weight = []
    for state in states:
        found, around = state[: len(patterns)], state[len(patterns) :]
        weight.append([
            max(m.weight(s, x) for m, s in zip(patterns, found, strict=True))
            * math.prod(m.weight(s, x) for m, s in zip(contexts, around, strict=True))
            for x in SYMBOLS
        ])
    return move, weight


GRAMMAR = compose((NAME_CALLING, THREATENING), (NEGATED, REPORTED))
TOKENS = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:\n]")
# A clause with an insult or a threat, and the mark that ends it.
ATTACKING_CLAUSE = re.compile(rb"([^\x01\x02]*[\x03\x04][^\x01\x02]*)([\x01\x02]?)")


class _Symbols(dict):
    """Words to their symbols, worked out once per word; forgotten when there are too many."""

    def __init__(self, stems: tuple[str, ...]) -> None:
        self._stems = re.compile("|".join(map(re.escape, stems)) or r"(?!)")
        self._start()

    def _start(self) -> None:
        self.clear()
        self.update({w: symbol for symbol, words in WORDS.items() for w in words.split()})
        self.update(dict.fromkeys(".!;:\n", END) | {"?": ASK})

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_WORDS:
            self._start()
        symbol = INSULT if self._stems.match(word) else OTHER
        if len(word) <= 64:
            self[word] = symbol
        return symbol


@lru_cache(maxsize=1)
def _symbols(stems: tuple[str, ...]) -> _Symbols:
    return _Symbols(stems)


def text_weight(text: str | None, stems: tuple[str, ...] = ()) -> float:
    """The weight of the heaviest clause of a whole text; 0 for a NULL or empty one."""
    text = (text or "").lower()
    if not any(start in text for start in (*stems, *ATTACK_WORDS)):
        return 0.0  # most texts; a substring search costs a fraction of reading their words
    symbols = bytes(map(_symbols(stems).__getitem__, TOKENS.findall(text)))
    move, weight = GRAMMAR
    heaviest = 0.0
    for clause, end in ATTACKING_CLAUSE.findall(symbols):
        state = 0
        for symbol in end + clause:  # the end mark first: it tells a question from a statement
            heaviest = max(heaviest, weight[state][symbol])
            state = move[state][symbol]
    return heaviest


def weight_of(text: Column, stems: tuple[str, ...]) -> Column:
    """`text_weight` as a column."""

    @F.pandas_udf("double")
    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([text_weight(t, stems) for t in texts], dtype="float64")

    return weights(text.cast("string"))


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stems and the curve from a text's weight to a probability."""

    stems: tuple[str, ...] = ()
    offset: float = -4.0
    slope: float = 7.0

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic."""
        return 1 / (1 + F.exp(-(F.lit(self.offset) + self.slope * weight_of(text, self.stems))))


def learn(docs: DataFrame, labels: DataFrame, workspace: str, max_labelled: int = 8_000, max_stems: int = 200) -> ToxicityModel:
    """Learn from at most `max_labelled` labelled documents, chosen by a hash of their ids.

    `labels` has `doc_id` and `toxic` (1 or 0; rows with a NULL are left out).
    Only the ids and labels of the sample are broadcast. Of the insults found, the
    `max_stems` most used are kept, which bounds the lexicon. Without labelled toxic
    documents the model keeps its starting lexicon and curve.
    """
    sample = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text"), f"{workspace}/labelled")
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return ToxicityModel()
    stems = _learned_stems(texts, sizes.get(1, 0), sizes.get(0, 0), max_stems)
    seen = texts.select("toxic", weight_of(F.col("text"), stems).alias("x"))
    points = seen.groupBy("toxic", F.round("x", 2).alias("x")).agg(F.count("*").alias("n")).collect()
    return ToxicityModel(stems, *_logistic_curve([(r.x, r.toxic, r.n) for r in points]))


def _learned_stems(texts: DataFrame, toxic: int, clean: int, limit: int) -> tuple[str, ...]:
    """Word starts that toxic texts use again and again and clean ones do not.

    A start counts by the number of different words before it in toxic texts, so
    that copies of one text count once. It needs so many of them that chance
    would hardly give any start as many without a clean text among them.
    """
    needed = max(5, math.ceil(math.log(1e7) / math.log(1 + clean / toxic))) if clean else 5
    words = F.expr(r"regexp_extract_all(lower(text), '[\\p{L}]+', 0)")
    starts = F.expr("explode(transform(sequence(4, least(10, length(word))), n -> left(word, n)))").alias("start")
    pairs = F.expr("array_distinct(zip_with(words, slice(words, 2, size(words)), (before, word) -> struct(before, word)))")
    toxic_starts = (
        texts.where("toxic = 1").select(words.alias("words")).select(F.explode(pairs).alias("pair")).select("pair.*")
        .where("length(word) >= 4").distinct().select("before", starts)
        .groupBy("start").agg(F.countDistinct("before").alias("uses")).where(F.col("uses") >= needed)
    )
    clean_starts = (
        texts.where("toxic = 0").select(F.explode(F.array_distinct(words)).alias("word")).where("length(word) >= 4")
        .groupBy("word").agg(F.count("*").alias("n")).select("n", starts).groupBy("start").agg(F.sum("n").alias("clean_uses"))
    )
    counted = (
        toxic_starts.join(clean_starts, "start", "left").where("50 * coalesce(clean_uses, 0) <= uses")
        .orderBy(F.desc("uses"), "start").limit(20 * limit).collect()
    )
    uses = {r.start: r.uses for r in counted}
    # The longest start with the same uses says most; longer ones that it covers add nothing.
    longer: dict[str, int] = {}
    for start, n in uses.items():
        longer[start[:-1]] = max(longer.get(start[:-1], 0), n)
    chosen: list[str] = []
    for start in sorted((s for s, n in uses.items() if longer.get(s, 0) < 0.95 * n), key=lambda s: (len(s), s)):
        if not start.startswith(tuple(chosen)):
            chosen.append(start)
    return tuple(sorted(chosen, key=lambda s: (-uses[s], s))[:limit])


def _logistic_curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Offset and slope of a slightly damped logistic regression of the label on x, by Newton's method."""
    a, b, damping = 0.0, 0.0, 0.1
    for _ in range(100):
        ga, gb, haa, hab, hbb = -damping * a, -damping * b, damping, 0.0, damping
        for x, label, n in points:
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, a + b * x))))
            w = n * p * (1 - p)
            ga, gb = ga + n * (label - p), gb + n * (label - p) * x
            haa, hab, hbb = haa + w, hab + w * x, hbb + w * x * x
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        a, b = a + max(-2.0, min(2.0, da)), b + max(-2.0, min(2.0, db))
        if abs(da) + abs(db) < 1e-6:
            break
    return a, b
