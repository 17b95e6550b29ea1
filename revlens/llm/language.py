"""Language identification by the nearest of several centroids per language.

A text is the vector of its character n-grams, weighted by TF-IDF and scaled to length one.  The texts
of one language form a few clusters; their centroids stand for it.  A text takes the
language of the centroid with the largest cosine, or none if even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm.ngrams import LetterTable, code_points, slices, word_ngrams

SIZES = (2, 3)
BITS = 12
CENTROIDS = 4
UNKNOWN = "und"


def ngram_counts(texts: Sequence[str], letters: LetterTable) -> np.ndarray:
    # spaces around a text mark the ends of its first and last word
    lowered = [f" {t.lower()} " for t in texts]
    codes, owner = code_points(lowered)
    buckets, owner = word_ngrams(letters.words_only(codes), owner, SIZES, BITS)
    places = owner.astype(np.int64) << BITS | buckets
    return np.bincount(places, minlength=len(texts) << BITS).reshape(len(texts), -1).astype(np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)


@dataclass
class LanguageModel:
    """``centroids``: unit vectors; ``languages``: the language of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    letters: LetterTable = field(default_factory=lambda: LetterTable(str.isalpha))

    def predict(self, texts: Sequence[str | None], min_similarity: float = 0.0) -> tuple[list[str], np.ndarray]:
        """The language of each text and the cosine that decided it.

        Null texts, texts without letters and texts less similar than ``min_similarity`` to every centroid are ``und``.
        """
        texts = [t or "" for t in texts]
        found, scores = [], []
        for part in slices(texts):
            counts = ngram_counts(texts[part], self.letters)
            cosines = unit_rows(counts * self.idf) @ self.centroids.T
            best = cosines.argmax(axis=1)
            score = np.clip(cosines[np.arange(len(best)), best].astype(np.float64), 0, 1)
            close = counts.any(axis=1) & (score >= min_similarity)
            found += [self.languages[b] if c else UNKNOWN for b, c in zip(best.tolist(), close.tolist())]
            scores.append(np.where(counts.any(axis=1), score, 0.0))
        return found, np.concatenate(scores) if scores else np.zeros(0)


def train(texts: Sequence[str], languages: Sequence[str], centroids: int = CENTROIDS, rounds: int = 10) -> LanguageModel:
    """Weigh n-grams over the sample, then cluster each language's texts by cosine.

    Without any texts to learn from, every text is ``und``.
    """
    letters = LetterTable(str.isalpha)
    counts = np.concatenate([ngram_counts(texts[s], letters) for s in slices(texts)]) if len(texts) else np.zeros((0, 1 << BITS), np.float32)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, named = unit_rows(counts * idf), np.array(languages, dtype=object)
    found, of = [], []
    for language in sorted(set(languages)):
        own = vectors[named == language]
        centres = own[np.linspace(0, len(own) - 1, min(centroids, len(own))).astype(int)]
        for _ in range(rounds):
            nearest = (own @ centres.T).argmax(axis=1)
            centres = unit_rows(np.stack([own[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
        found.append(centres)
        of += [language] * len(centres)
    if not found:
        return LanguageModel(idf, np.zeros((1, 1 << BITS), np.float32), [UNKNOWN])
    return LanguageModel(idf, np.concatenate(found), of)


def language(model: LanguageModel, text: Column, min_similarity: float = 0.0) -> Column:
    """A struct column with ``lang_pred`` and ``score`` for ``text``."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, scores = model.predict(texts.tolist(), min_similarity)
            yield pd.DataFrame({"lang_pred": pd.Series(found, dtype=object), "score": scores})

    return F.pandas_udf(run, "lang_pred string, score double")(text)
