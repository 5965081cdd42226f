"""Toxic clauses by weighted finite-state patterns over a word list learned from labelled texts."""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Common English words of each class; labelled texts add insults of any language.
WORDS = {
    INSULT: "idiot moron imbecile loser scum vermin worthless pathetic disgusting stupid retard bastard asshole bitch whore slut dumbass scumbag",
    THREAT: "kill murder hurt strangle stab shoot punch destroy",
    TARGET: "you your he she him her they them these those all",
    NEGATION: "not never isn't aren't wasn't don't doesn't nobody without",
    REPORT: "said says claimed called quoted wrote reported alleged",
}
CLASSES = {word: kind for kind, words in WORDS.items() for word in words.split()}
LISTED_WEIGHT = 5.0
SHORTEST_STEM = 4
#: Keeps raw scores of 0 to 40 within the range that a probability can tell apart.
RAW_OFFSET = 20.0
CLAUSE_MARKS = ".!?;:\n"
CLAUSE_END = re.compile(f"[{CLAUSE_MARKS}]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Machine:
    """A transducer over word classes: moves (state, class) -> state; gains (state, class) -> factor.

    A class without a move leads back to the ``rest`` of the state; a missing gain is 1.
    """

    moves: dict[tuple[int, int], int]
    gains: dict[tuple[int, int], float]
    rest: dict[int, int]

    def step(self, state: int, kind: int) -> tuple[int, float]:
        return self.moves.get((state, kind), self.rest.get(state, state)), self.gains.get((state, kind), 1.0)


#: A negation weakens what follows within three words.
NEGATED = Machine({(s, NEGATION): 3 for s in range(4)}, {(s, k): 0.6 for s in (1, 2, 3) for k in (INSULT, THREAT)}, {3: 2, 2: 1, 1: 0})
#: Words after a verb of saying are reported to the clause's end.
REPORTED = Machine({(0, REPORT): 1}, {(1, INSULT): 0.8, (1, THREAT): 0.7}, {})
#: An insult counts for more once the clause has named somebody.
TARGETED = Machine({(0, TARGET): 1}, {(1, INSULT): 1.2}, {})
#: A threat counts only from one to three words before its target: its weight goes to the target.
THREATENED = Machine({(s, THREAT): 3 for s in range(4)}, {(s, TARGET): 2.0 for s in (1, 2, 3)} | {(s, TARGET): 0.0 for s in (0,)}, {3: 2, 2: 1, 1: 0})


def compose(*machines: Machine) -> tuple[list[list[int]], list[list[float]]]:
    """One table for the machines run side by side; gains multiply. State 0 is the start."""
    states = {(0,) * len(machines): 0}
    moves: list[list[int]] = []
    gains: list[list[float]] = []
    for state in states_in_order(states):
        row, gain = [], []
        for kind in range(6):
            steps = [m.step(s, kind) for m, s in zip(machines, state, strict=True)]
            row.append(states.setdefault(tuple(s for s, _ in steps), len(states)))
            gain.append(math.prod(g for _, g in steps))
        moves.append(row)
        gains.append(gain)
    return moves, gains


def states_in_order(states: dict[tuple[int, ...], int]) -> Iterator[tuple[int, ...]]:
    """The states, including those added while they are read."""
    done = 0
    while done < len(states):
        yield list(states)[done]
        done += 1


class Grammar:
    """Scores a text by its matched clauses.

    ``stems`` maps the beginning of a word to its weight. A clause is looked at only if
    it holds a stem or a threat; its score is the sum of the weights that the composed
    transducers leave. The text's score is that of its worst clause plus a part of the others.
    """

    def __init__(self, stems: dict[str, float]):
        import ahocorasick

        self.stems = {w: LISTED_WEIGHT for w in WORDS[INSULT].split()} | stems
        self.moves, self.gains = compose(NEGATED, REPORTED, TARGETED, THREATENED)
        self.finder = ahocorasick.Automaton()
        for word in (*self.stems, *WORDS[THREAT].split()):
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def clause(self, text: str) -> float:
        total, state = 0.0, 0
        for word in WORD.findall(text):
            weight = max((self.stems.get(word[:n], 0.0) for n in range(SHORTEST_STEM, len(word) + 1)), default=0.0)
            kind = INSULT if weight else CLASSES.get(word, OTHER)
            if kind == INSULT:
                total += weight * self.gains[state][kind]
            elif kind == TARGET:
                total += self.gains[state][kind]
            state = self.moves[state][kind]
        return total

    def score(self, text: str) -> float:
        text = text.lower()
        found: list[float] = []
        done = -1
        for last, size in self.finder.iter(text):
            first = last - size + 1
            if first < done or (first and text[first - 1].isalpha()):
                continue
            start = max(max(text.rfind(mark, max(done, 0), first) for mark in CLAUSE_MARKS) + 1, done, 0)
            stop = CLAUSE_END.search(text, last)
            done = stop.end() if stop else len(text)
            found.append(self.clause(text[start:done]))
        return max(found, default=0.0) + 0.25 * min(sum(found) - max(found, default=0.0), 20.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems and the calibration from a text's score to a probability."""

    stems: dict[str, float]
    slope: float
    offset: float


def learn_stems(labelled: DataFrame, chance: float = 1.0) -> dict[str, float]:
    """Beginnings of words that occur almost only in toxic texts, with their log odds.

    An occurrence counts once per following word, so copies of one text are one piece of
    evidence. A stem is taken if so many toxic contexts among its uses would come up by
    chance less than ``chance`` times over all stems together. Of stems with the same uses
    the longest stands.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= SHORTEST_STEM)
    uses = labelled.select("label", words.alias("w")).select("label", F.explode(F.arrays_zip("w", F.slice("w", 2, 1 << 30).alias("next"))).alias("u"))
    uses = uses.select(F.col("u.w").alias("word"), F.col("u.next").alias("next"), "label").distinct()
    table = uses.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("uses")).cache()
    totals = table.agg(F.sum("toxic"), F.sum("uses"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return {}
    rate, tries = totals[0] / totals[1], totals[2] * 6
    stem = F.explode(F.expr(f"transform(sequence({SHORTEST_STEM}, least(length(word), 12)), n -> left(word, n))"))
    found = table.select(stem.alias("stem"), "toxic", "uses").groupBy("stem").agg(F.sum("toxic").alias("k"), F.sum("uses").alias("n"))
    surprise = F.expr(f"k * ln(k / (n * {rate!r}D)) + if(n > k, (n - k) * ln((n - k) / (n * {1 - rate!r}D)), 0D)")
    kept = found.where("20 * k >= 19 * n").where(surprise > math.log(tries / chance))
    rows = kept.collect()
    table.unpersist()
    longer = {(r["stem"][:n], r["k"], r["n"]) for r in rows for n in range(SHORTEST_STEM, len(r["stem"]))}
    rows = [r for r in rows if (r["stem"], r["k"], r["n"]) not in longer]
    return {r["stem"]: min(8.0, math.log((r["k"] + 0.5) / (r["n"] - r["k"] + 0.5)) - math.log(rate / (1 - rate))) for r in rows}


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn stems and calibration from ``text`` and ``label`` (1 toxic, 0 not).

    Every given row is used, so pass a sample of bounded size: it bounds the words that can
    be learned too. The rows are checkpointed, as they are read several times. Rows with a
    null text or label are left out. Without both labels the listed words decide.
    """
    shared_dir(labelled.sparkSession)
    sample = labelled.select("text", F.col("label").cast("int").alias("label")).dropna().checkpoint()
    stems = learn_stems(sample)
    chance = toxicity(F.col("text"), ToxicityModel(stems, 1.0, -RAW_OFFSET))
    scored = sample.select("label", F.round(F.ln(chance / (1 - chance)) + RAW_OFFSET).alias("score"))
    table = scored.groupBy("score").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).collect()
    x = np.array([r["score"] for r in table] + [0.0, LISTED_WEIGHT])
    y = np.array([float(r["toxic"]) for r in table] + [0.0, 2.0])
    n = np.array([float(r["all"]) for r in table] + [2.0, 2.0])
    slope, offset = 1.0, -LISTED_WEIGHT / 2
    for _ in range(50):  # Newton steps of a slightly damped logistic regression on the counts
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w, e = n * p * (1 - p), y - n * p
        hessian = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.linalg.solve(hessian, [(e * x).sum() - slope + 1, e.sum() - 0.1 * (offset + 2.5)])
        slope, offset = slope + np.clip(step[0], -1, 1), offset + np.clip(step[1], -1, 1)
    return ToxicityModel(stems, float(slope), float(offset))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null and empty texts get the lowest score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        grammar = Grammar(model.stems)
        found = np.array([grammar.score(t) if t else 0.0 for t in texts], dtype=np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * found + model.offset, -30, 30))))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (see :func:`toxicity`) of every row; other columns are ignored."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
