"""Score texts for toxicity with a weighted lexicon.

The lexicon's entries are words and beginnings of words that labelled toxic
documents hold more often than clean ones, weighted by that log-ratio. Texts
are folded first, so that look-alike letters and digits standing for letters
don't hide a word. One Aho-Corasick automaton finds all entries and all
exception phrases in a single pass; entries inside such a phrase don't count.
A small logistic model turns the heaviest weight and the sum of all, relative to
the text's length, into a score between 0 and 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.sampling import sample_per_label
from churnkit.session import checkpointed

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕ" "αβεικνορτυχ" "0134578@$",
    "abekmhopctyxijs" "abeikvoptux" "oieastbas",
)
#: Harmless uses of words that are also insults.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "idiot proof", "pathetic fallacy")
NOT_LETTERS = re.compile(r"[\W\d_]+")
SHORTEST, LONGEST = 4, 8  # letters of a word's beginning
PER_LABEL = 8000  # documents of each label to learn from


def folded(text: str | None) -> str:
    """The text's words in lower case, look-alikes replaced, with one space before, between and after them."""
    return f" {NOT_LETTERS.sub(' ', (text or '').lower().translate(LOOKALIKES)).strip()} "


def entries(text: str | None) -> set[str]:
    """Candidate lexicon entries: whole words as `` word `` and beginnings as `` beg``."""
    found = set()
    for word in set(folded(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(SHORTEST, min(LONGEST, len(word)) + 1))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    coefficients: tuple[float, float, float]
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            entry = folded(phrase)
            found.add_word(entry, (len(entry), None))
        found.make_automaton()
        return found

    def features(self, text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """The heaviest matched word's weight, and all matched words' weights per word of the text."""
        if not len(automaton):
            return 0.0, 0.0
        text = folded(text)
        best: dict[int, float] = {}  # by where the word starts; of several entries the heaviest counts
        spared: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        for first, last in spared:
            for start in range(first, last):
                best.pop(start, None)
        return max(best.values(), default=0.0), sum(best.values()) / max(1, text.count(" ") - 1)

    def score(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        bias, by_heaviest, by_share = self.coefficients
        heaviest, share = self.features(text, automaton)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + by_heaviest * heaviest + by_share * share))))


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, ...]:
    """Coefficients, the bias first, by Newton's method with a slight ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    ridge = 1e-2 * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        beta += np.clip(np.linalg.solve(hessian, x.T @ (labels - p) - ridge @ beta), -2, 2)
    return tuple(float(b) for b in beta)


def learn(labelled: DataFrame, per_label: int = PER_LABEL, lexicon_size: int = 5000, min_ratio: float = 20.0) -> ToxicityModel:
    """Fit lexicon and scores on ``labelled`` (doc_id, text, toxic 0 or 1).

    ``per_label`` bounds the documents learnt from, ``lexicon_size`` the entries
    kept. An entry must be ``min_ratio`` times as common in toxic documents as in
    clean ones, and so often that chance can't explain it (a likelihood-ratio
    test whose bar rises with the documents). Copies of a text count once, or
    their rare words would pass for insults. Without toxic documents nothing is
    ever flagged.
    """
    sample = sample_per_label(labelled.select("doc_id", "text", "toxic"), "doc_id", "toxic", per_label)
    sample = checkpointed(sample.groupBy(F.xxhash64("text"), "toxic").agg(F.first("text").alias("text")).select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return ToxicityModel({}, (-5.0, 0.0, 0.0))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_label = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                by_label[toxic].update(entries(text))
            keys = list(by_label[0].keys() | by_label[1].keys())
            yield pd.DataFrame({"entry": keys, "t": [by_label[1][k] for k in keys], "c": [by_label[0][k] for k in keys]})

    counts = sample.where("toxic in (0, 1)").mapInPandas(counted, "entry string, t long, c long")
    counts = counts.groupBy("entry").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).where("t >= 3")
    ratio = F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1))
    share = (F.col("t") + F.col("c")) / (n_toxic + n_clean)
    surprise = 2 * (
        F.col("t") * F.log(F.col("t") / (share * n_toxic))
        + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (share * max(n_clean, 1)))).otherwise(0.0)
    )
    bar = 2 * math.log(50.0 * (n_toxic + 1))
    chosen = counts.withColumns({"weight": ratio, "surprise": surprise}).where(
        (F.col("weight") > math.log(min_ratio)) & (F.col("surprise") > bar)
    )
    weights = {r["entry"]: r["weight"] for r in chosen.orderBy(F.desc("surprise"), "entry").limit(lexicon_size).collect()}
    lexicon = ToxicityModel(weights, (0.0, 0.0, 0.0))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [lexicon.features(text, automaton) for text in batch["text"]]
            yield pd.DataFrame({"a": [f[0] for f in found], "b": [f[1] for f in found], "toxic": batch["toxic"]})

    table = sample.where("toxic in (0, 1)").mapInPandas(measured, "a double, b double, toxic int").toPandas()
    return ToxicityModel(weights, fit_logistic(table[["a", "b"]].to_numpy(), table["toxic"].to_numpy(float)))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id and score, 0 to 1: how likely the whole text is toxic.

    Null and empty texts get the score of a text without any lexicon entry.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = shared.value.automaton()
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "score": [shared.value.score(text, automaton) for text in batch["text"]]}
            )

    return documents.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")
