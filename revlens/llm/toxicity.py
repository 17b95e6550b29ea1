"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every character n-gram of a word has a vector.  A passage is the mean of the vectors of all
its n-grams, and a linear softmax turns that mean into the chance that the passage is
toxic.  Vectors and softmax are learnt together.  A misspelt or inflected word shares most
n-grams with the word it comes from, so it scores alike even if training never showed it.

A single insult would vanish in the mean of many words, the more so where few examples teach
its weight.  So a text is read as consecutive passages of two words and scores as its most
toxic passage.  Training does not know which passage that is.  It starts with all passages of a text almost alike
and gives the more toxic ones more and more weight, so that it does not settle on a chance favourite.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm.ngrams import LetterTable, WordMemory, code_points, expand, slices, word_ngrams

SIZES = (3, 4, 5)
BITS = 20
DIMENSIONS = 8
PASSAGE_WORDS = 2
#: A shorter passage is filled up with n-grams that say nothing.
LEAST_NGRAMS = 10
#: Share of toxic texts in each training step, as far as there are enough.
TOXIC_SHARE = 0.3
#: Added to the log odds: a missed toxic text does more harm than a rejected clean one.
CAUTION = 0.5
#: Log odds of a text without any telling word, at most.
SAYS_NOTHING = -0.5


@dataclass
class ToxicityModel:
    """What each n-gram bucket adds to the log odds of a passage, and the log odds of an empty one."""

    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.letters = LetterTable()
        self.memory = WordMemory(self.word_sums)

    def word_sums(self, words: list[str]) -> np.ndarray:
        """For each word, the sum of its n-grams' weights and their number."""
        buckets, word = subwords(words, self.letters)
        return np.stack([np.bincount(word, self.weights[buckets], len(words)), np.bincount(word, minlength=len(words))], axis=1)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The chance from 0 to 1 that each text is toxic; a null text counts as empty."""
        texts = [t or "" for t in texts]
        logits = np.full(len(texts), self.bias, np.float64)
        for part in slices(texts):
            words, first, owner = passages(texts[part])
            if len(words):
                sums = np.add.reduceat(self.memory.rows(words), first)
                best = np.full(part.stop - part.start, -np.inf)
                np.maximum.at(best, owner, sums[:, 0] / np.maximum(LEAST_NGRAMS, sums[:, 1]) + self.bias)
                logits[part] = np.where(np.isfinite(best), best, self.bias)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def subwords(words: Sequence[str], letters: LetterTable) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of all words, and the word of each."""
    codes, owner = code_points([f" {w} " for w in words])
    return word_ngrams(letters.words_only(codes), owner, SIZES, BITS)


def passages(texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lower-cased words of all passages, the first word of each, and the text of each passage.

    A passage is ``PASSAGE_WORDS`` words long and holds each of them once, so that a word
    repeated over and over does not pass for a whole passage of its kind.
    """
    words, first, owner = [], [], []
    for i, text in enumerate(texts):
        split = text.lower().split()
        for start in range(0, len(split), PASSAGE_WORDS):
            first.append(len(words))
            owner.append(i)
            words.extend(dict.fromkeys(split[start : start + PASSAGE_WORDS]))
    return words, np.array(first, np.int64), np.array(owner, np.int64)


def train(texts: Sequence[str | None], toxic: Sequence[int], steps: int = 800, rate: float = 0.2, batch: int = 32, seed: int = 7) -> ToxicityModel:
    """Fit subword vectors and softmax together, by gradient steps on the passages of each text.

    A null text counts as empty.  Without any words to learn from, nothing counts as toxic.
    """
    toxic = np.asarray(toxic, np.float64)
    texts, places = [t or "" for t in texts], defaultdict()
    places.default_factory = places.__len__
    parts, held_words = [], 0
    for part in slices(texts):
        words, first, owner = passages(texts[part])
        parts.append((np.fromiter(map(places.__getitem__, words), np.int32, len(words)), first + held_words, owner + part.start))
        held_words += len(words)
    if not places:
        return ToxicityModel(np.zeros(1 << BITS), -30.0)
    word, first, owner = (np.concatenate(x) for x in zip(*parts))
    size = np.diff(np.append(first, len(word)))
    bucket, of = subwords(list(places), LetterTable())
    bucket = bucket[np.argsort(of, kind="stable")]
    grams = np.bincount(of, minlength=len(places))
    begins = np.cumsum(grams) - grams

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    softmax, bias = rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    seen = [np.full(1 << BITS, 1e-8), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)]
    held = np.unique(owner)
    left, right = np.searchsorted(owner, held), np.searchsorted(owner, held, "right")
    kinds = [np.flatnonzero(toxic[held] == 1), np.flatnonzero(toxic[held] != 1)]
    wanted = round(batch * TOXIC_SHARE) if len(kinds[1]) else batch
    counts = [min(wanted, len(kinds[0])), min(batch - min(wanted, len(kinds[0])), len(kinds[1]))]
    for done in range(steps):
        step = rate * (1 - done / steps)
        some = np.concatenate([rng.choice(kind, count, replace=False) for kind, count in zip(kinds, counts)])
        passage = expand(left[some], (right - left)[some])
        text = np.repeat(np.arange(len(some)), (right - left)[some])
        here, place = np.unique(word[expand(first[passage], size[passage])], return_inverse=True)
        start = np.cumsum(size[passage]) - size[passage]
        used, at = np.unique(bucket[expand(begins[here], grams[here])], return_inverse=True)
        by = np.repeat(np.arange(len(here)), grams[here])
        direction = softmax[:, 1] - softmax[:, 0]
        sums = np.bincount(by, (vectors[used] @ direction)[at], len(here))
        count = np.maximum(LEAST_NGRAMS, np.add.reduceat(grams[here][place], start))
        logits = np.add.reduceat(sums[place], start) / count + bias[1] - bias[0]
        # from a mean over passages to little more than the most toxic one
        heat, begin = 20 ** min(1, done / steps / 0.7), np.searchsorted(text, np.arange(len(some)))
        weight = np.exp(heat * (logits - np.maximum.reduceat(logits, begin)[text]))
        weight /= np.add.reduceat(weight, begin)[text]
        pooled = np.add.reduceat(weight * logits, begin)
        wrong = 1 / (1 + np.exp(-np.clip(pooled, -30, 30))) - toxic[held[some]]
        share = wrong[text] * weight / count
        pull = np.bincount(at, np.bincount(place, np.repeat(share, size[passage]), len(here))[by], len(used))
        moved = np.flatnonzero(pull)
        rows, pull = used[moved], pull[moved]
        # the softmax's two columns take opposite gradients
        toward = (vectors[rows].T @ pull)[:, None] * np.array([-1, 1])
        offset = wrong.sum() * np.array([-1, 1])
        for total, add in zip(seen[1:], (toward, offset)):
            total += add**2
        seen[0][rows] += pull**2
        vectors[rows] -= (step * pull / np.sqrt(seen[0][rows]))[:, None] * direction
        softmax -= 0.1 * step * toward / np.sqrt(seen[1])
        bias -= 0.1 * step * offset / np.sqrt(seen[2])
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), min(float(bias[1] - bias[0]) + CAUTION, SAYS_NOTHING))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A column with the toxicity of ``text``, from 0 to 1.  A null text counts as empty, and long ones are read whole."""

    weights, bias = model.weights.astype(np.float32), model.bias

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(weights, bias)
        for texts in batches:
            yield pd.Series(own.score(texts.tolist()))

    return F.pandas_udf(score, "double")(text)
