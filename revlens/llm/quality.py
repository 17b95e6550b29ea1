"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, but what makes one bad may fill just a part of it.  So every
passage is encoded by itself; a gated attention, learnt from the document labels, weighs the
passages; and the weighted mean of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm.ngrams import code_points, slices

PASSAGE_CHARS = 400
HIDDEN, ATTENTION = 24, 12
TRIGRAM_BITS = 11


def character_kinds() -> np.ndarray:
    """Each code point's kind: 0 lower case, 1 upper, 2 other letter, 3 digit, 4 space, 5 line end, 6 other, from 7 on ASCII punctuation."""

    def kind(c: str) -> int:
        if c.isalpha():
            return 0 if c.islower() else 1 if c.isupper() else 2
        return 3 if c.isdigit() else 5 if c in "\r\n" else 4 if c.isspace() else 6

    kinds = np.fromiter((kind(chr(i)) for i in range(0x30000)), np.int64, 0x30000)
    marks = [i for i in range(33, 127) if not chr(i).isalnum()]
    kinds[marks] = 7 + np.arange(len(marks))
    return kinds


KINDS = 7 + 32
FEATURES = KINDS + 64 + 1


def passage_features(texts: Sequence[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage, and the number of passages of each text.

    Features: the share of each kind of character and of each two kinds in a row, and
    how many of the passage's trigrams differ.  An empty text is one passage of zeros.
    """
    codes, owner = code_points(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(1, lengths // PASSAGE_CHARS)
    inside = np.arange(len(codes)) - (np.cumsum(lengths) - lengths)[owner]
    passage = (np.cumsum(counts) - counts)[owner] + np.minimum(inside // PASSAGE_CHARS, counts[owner] - 1)
    total = int(counts.sum())
    kind = kinds[np.minimum(codes, 0x2FFFF)]
    shares = np.bincount(passage * KINDS + kind, minlength=total * KINDS).reshape(total, KINDS)
    coarse = np.minimum(kind, 7)
    pairs = np.bincount(passage[1:] * 64 + coarse[:-1] * 8 + coarse[1:], minlength=total * 64).reshape(total, 64)
    size = np.maximum(1, shares.sum(axis=1, keepdims=True))
    seen = np.zeros((total, 1 << TRIGRAM_BITS), bool)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    seen[passage[2:], (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - TRIGRAM_BITS)] = True
    return np.concatenate([shares / size, pairs / size, seen.sum(axis=1, keepdims=True) / size], axis=1), counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder (``e``), the attention (``v``, ``u``, ``w``) and the classifier (``c``), and the features' scale."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(counts) - counts
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ w["e"] + w["e0"])
        t, g = np.tanh(h @ w["v"]), sigmoid(h @ w["u"])
        a = (t * g) @ w["w"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), counts))
        a /= np.repeat(np.add.reduceat(a, first), counts)
        z = np.add.reduceat(h * a[:, None], first)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": sigmoid(z @ w["c"] + w["c0"])}

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The chance from 0 to 1 that each text is good; a null text counts as empty."""
        texts, kinds = [t or "" for t in texts], character_kinds()
        scores = [self.forward(*passage_features(texts[part], kinds))["p"] for part in slices(texts)]
        return np.concatenate(scores) if scores else np.zeros(0)


def train(texts: Sequence[str | None], good: Sequence[int], steps: int = 1500, rate: float = 0.005, batch: int = 64, seed: int = 5) -> QualityModel:
    """Fit encoder, attention and classifier together on document labels, with Adam.

    Without any texts to learn from, every text counts as good.
    """
    if not len(texts):
        shapes = {"e": (FEATURES, HIDDEN), "e0": HIDDEN, "v": (HIDDEN, ATTENTION), "u": (HIDDEN, ATTENTION), "w": ATTENTION, "c": HIDDEN}
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), {k: np.zeros(s) for k, s in shapes.items()} | {"c0": np.array([30.0])})
    texts, good, kinds = [t or "" for t in texts], np.asarray(good, np.float64), character_kinds()
    parts = [passage_features(texts[part], kinds) for part in slices(texts)]
    features, counts = (np.concatenate(x) for x in zip(*parts))
    first = np.cumsum(counts) - counts
    rng = np.random.default_rng(seed)
    shapes = {"e": (FEATURES, HIDDEN), "e0": (HIDDEN,), "v": (HIDDEN, ATTENTION), "u": (HIDDEN, ATTENTION), "w": (ATTENTION,), "c": (HIDDEN,), "c0": (1,)}
    weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) * (k not in ("e0", "c0")) for k, s in shapes.items()}
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        some = rng.choice(len(texts), min(batch, len(texts)), replace=False)
        n = counts[some]
        rows = np.concatenate([np.arange(first[i], first[i] + counts[i]) for i in some])
        f, w = model.forward(features[rows], n), model.weights
        wrong = (f["p"] - good[some]) / len(some)
        d_z = np.repeat(wrong[:, None] * w["c"], n, axis=0)
        d_a = (d_z * f["h"]).sum(axis=1)
        d_s = f["a"] * (d_a - np.repeat(np.add.reduceat(d_a * f["a"], np.cumsum(n) - n), n))
        d_t = d_s[:, None] * w["w"] * f["g"] * (1 - f["t"] ** 2)
        d_g = d_s[:, None] * w["w"] * f["t"] * f["g"] * (1 - f["g"])
        d_h = (d_z * f["a"][:, None] + d_t @ w["v"].T + d_g @ w["u"].T) * (1 - f["h"] ** 2)
        slopes = {"e": f["x"].T @ d_h, "e0": d_h.sum(axis=0), "v": f["h"].T @ d_t, "u": f["h"].T @ d_g, "w": (f["t"] * f["g"]).T @ d_s, "c": f["z"].T @ wrong, "c0": wrong.sum(keepdims=True)}
        for k, slope in slopes.items():
            m, v = moments[k]
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            weights[k] = weights[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def quality(model: QualityModel, text: Column) -> Column:
    """A column with the quality of ``text``, from 0 to 1."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()))

    return F.pandas_udf(run, "double")(text)
