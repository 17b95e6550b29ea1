"""Exact arithmetic on blocks of whole-number vectors."""

from __future__ import annotations

import numpy as np


def narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest signed type that holds them."""
    least, most = (int(values.min()), int(values.max())) if values.size else (0, 0)
    return values.astype(next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= least and most <= np.iinfo(t).max))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``, as longs.

    Products of floats are fast, and exact as long as no sum can pass 2^53.
    """
    largest = max((int(np.abs(x.astype(np.int64)).max()) for x in (a, b) if x.size), default=0)
    kind = np.float64 if a.shape[1] * largest**2 < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of the rows of ``a`` to those of ``b``, as longs."""
    squares = [(x.astype(np.int64) ** 2).sum(axis=1) for x in (a, b)]
    return squares[0][:, None] - 2 * inner_products(a, b) + squares[1]
