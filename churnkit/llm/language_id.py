"""Identify languages with a small convolutional network over bytes.

Texts are cut into windows of equal length. Filters of several widths slide over
a window's bytes, the strongest answer of each filter is kept, and a softmax
layer turns these into language probabilities. A text's prediction averages the
log-probabilities of all its windows. The network is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.sampling import sample_per_label

WINDOW = 192
UNDETERMINED = "und"
#: Letters and bytes beyond ASCII stay, A-Z become a-z, all else separates words.
_LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """The text's letters in UTF-8, with one space before, between and after words."""
    return b" " + b" ".join((text or "").encode("utf-8").translate(_LETTER_BYTES).split()) + b" "


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def windows(data: bytes) -> np.ndarray:
    """All of ``data`` as rows of WINDOW bytes, the last one padded with zeros."""
    return np.frombuffer(data.ljust(-(-len(data) // WINDOW) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    labels: list[str]
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    size: int = 8  # of a byte's embedding
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, rng: np.random.Generator) -> None:
        draw = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
        self.weights = {"bytes": rng.normal(0, 0.5, (256, self.size)).astype(np.float32)}
        for w in self.widths:
            self.weights |= {f"filter{w}": draw(w * self.size, self.filters), f"bias{w}": np.zeros(self.filters, np.float32)}
        self.weights |= {
            "out": draw(len(self.widths) * self.filters, len(self.labels)),
            "out_bias": np.zeros(len(self.labels), np.float32),
        }

    def patches(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The embeddings of every run of ``width`` bytes, side by side."""
        embedded = self.weights["bytes"][rows]
        n = rows.shape[1] - width + 1
        return np.concatenate([embedded[:, i : i + n] for i in range(width)], axis=2)

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        pooled = [
            np.maximum((self.patches(rows, w) @ self.weights[f"filter{w}"]).max(axis=1) + self.weights[f"bias{w}"], 0)
            for w in self.widths
        ]
        return log_softmax(np.concatenate(pooled, axis=1) @ self.weights["out"] + self.weights["out_bias"])

    def gradients(self, rows: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy. Only the patch that won a filter's maximum passes a gradient on."""
        kept, pooled = [], []
        for w in self.widths:
            patches = self.patches(rows, w)
            heard = patches @ self.weights[f"filter{w}"]
            best = heard.argmax(axis=1)
            pooled.append(np.maximum(np.take_along_axis(heard, best[:, None], 1)[:, 0] + self.weights[f"bias{w}"], 0))
            kept.append((best, patches[np.arange(len(rows))[:, None], best]))
        hidden = np.concatenate(pooled, axis=1)
        wrong = np.exp(log_softmax(hidden @ self.weights["out"] + self.weights["out_bias"]))
        wrong[np.arange(len(rows)), answers] -= 1
        wrong /= len(rows)
        out = {"out": hidden.T @ wrong, "out_bias": wrong.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (wrong @ self.weights["out"].T) * (hidden > 0)
        for i, (w, (best, won)) in enumerate(zip(self.widths, kept)):
            g = back[:, i * self.filters : (i + 1) * self.filters]
            out[f"bias{w}"] = g.sum(0)
            out[f"filter{w}"] = np.einsum("nf,nfp->pf", g, won)
            to_bytes = np.einsum("nf,pf->nfp", g, self.weights[f"filter{w}"]).reshape(*g.shape, w, self.size)
            np.add.at(out["bytes"], rows[np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(w)], to_bytes)
        return out

    def train(self, rows: np.ndarray, answers: np.ndarray, steps: int, batch: int = 128, rate: float = 4e-3) -> None:
        """Adam with a falling rate. Windows are shortened at random, so that short texts are known too."""
        rng = np.random.default_rng(7)
        self.start(rng)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(rows), batch)
            short = np.where(rng.random(batch) < 0.5, WINDOW, rng.integers(8, WINDOW, batch))
            shown = np.where(np.arange(WINDOW) < short[:, None], rows[chosen], 0)
            for k, g in self.gradients(shown, answers[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                grown = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * grown).astype(np.float32)

    def predict(self, texts: list[str | None], at_once: int = 256) -> list[tuple[str, float]]:
        """Language and probability of each text; ``und`` and 1 where there is no letter."""
        parts = [windows(letters(text)) if has_letter(text) else None for text in texts]
        out: list[tuple[str, float]] = []
        sums = np.zeros((len(texts), len(self.labels)))
        owners = np.repeat(np.arange(len(texts)), [0 if p is None else len(p) for p in parts])
        rows = np.concatenate([np.zeros((0, WINDOW), np.uint8), *(p for p in parts if p is not None)])
        for i in range(0, len(rows), at_once):
            np.add.at(sums, owners[i : i + at_once], self.log_probabilities(rows[i : i + at_once]))
        for part, total in zip(parts, sums):
            if part is None:
                out.append((UNDETERMINED, 1.0))
            else:
                p = np.exp(log_softmax(total[None] / len(part)))[0]
                out.append((self.labels[int(p.argmax())], float(min(1.0, p.max()))))
        return out


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def learn(labelled: DataFrame, per_language: int = 1500, steps: int = 900, excerpt: int = 1500) -> ByteNetwork:
    """Train on ``labelled`` (doc_id, text, lang); rows without text or language are left out.

    ``per_language`` bounds the documents learnt from and ``excerpt`` the
    characters of each, so that the sample fits in the driver at any size.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = sample_per_label(rows, "doc_id", "lang", per_language)
    texts = sample.select("doc_id", F.substring("text", 1, excerpt).alias("text"), "lang").toPandas()
    texts = texts[texts["text"].map(has_letter).astype(bool)].sort_values(["doc_id", "text"])
    network = ByteNetwork(sorted(texts["lang"].unique()))
    if not network.labels:
        return network
    parts = [windows(letters(text)) for text in texts["text"]]
    answers = np.repeat([network.labels.index(lang) for lang in texts["lang"]], [len(p) for p in parts])
    network.train(np.concatenate(parts), answers, steps)
    return network


def identify(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Texts that are null or hold no letter are ``und``, as are all texts if the
    network was trained on nothing. Repeated rows are answered each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def identified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):  # bounds the windows held at once
                part = batch.iloc[i : i + 200]
                found = shared.value.predict(list(part["text"])) if shared.value.labels else [(UNDETERMINED, 1.0)] * len(part)
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
                )

    return documents.select("doc_id", "text").mapInPandas(identified, "doc_id long, lang_pred string, score double")
