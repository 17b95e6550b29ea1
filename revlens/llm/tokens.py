"""Token ids of many texts, by way of the pieces that they share.

A tokenizer that never merges across certain boundaries gives each piece between them the same ids
wherever it stands.  ``PieceEncoder`` encodes each different piece once and joins their ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import islice

import numpy as np

from revlens.llm.ngrams import expand


class PieceEncoder:
    """Ids of lists of pieces; ``encode`` gives the ids of new pieces, one array for each.

    It starts afresh once it knows ``limit`` pieces, which bounds what a task keeps.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.known, self.used = 0, 0
        self.starts, self.lengths, self.ids = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(4096, np.int32)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has."""
        if len(self.index) > self.limit:
            self.clear()
        places = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        if len(self.index) > self.known:
            ids, lengths = self.encode(list(islice(self.index, self.known, None)))
            new = slice(self.known, len(self.index))
            self.starts, self.lengths = grown(self.starts, new.stop), grown(self.lengths, new.stop)
            self.ids = grown(self.ids, self.used + len(ids))
            self.starts[new], self.lengths[new] = self.used + np.cumsum(lengths) - lengths, lengths
            self.ids[self.used : self.used + len(ids)] = ids
            self.known, self.used = new.stop, self.used + len(ids)
        lengths = self.lengths[places]
        return self.ids[expand(self.starts[places], lengths)], lengths


def grown(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(2 * size - len(array), array.dtype)])
