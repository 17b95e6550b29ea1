"""Main text of web pages, by a recurrent network that labels every block of a page.

A page is read as the sequence of its text blocks.  Each block is described by the path of elements
around it and by its words, both hashed into short vectors.  A bidirectional LSTM reads the sequence
from both ends, so every block is labelled in the light of the whole page.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from html.parser import HTMLParser
from operator import or_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm.ngrams import slices
from revlens.llm.page_templates import page

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TEXT = frozenset("head title script style template noscript svg iframe object select textarea button option".split())
#: Elements that can stand in a page's head.  Any other start tag, or text, ends a head left open.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: Elements that do not end the block they stand in.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())

PATH_SIZE, WORD_SIZE, STATE = 96, 16, 16
INPUT = PATH_SIZE + WORD_SIZE + 4
#: Blocks that are labelled at a time, shorter pages padded to the longest; one page may have more.
CELLS = 50_000


@lru_cache(maxsize=50_000)
def marks(tag: str, names: str) -> int:
    """An element's tag and names, hashed to bits."""
    words = (f"<{tag}>", *names.lower().replace("-", " ").replace("_", " ").split())
    return reduce(or_, (1 << zlib.crc32(w.encode("utf-8", "replace")) % PATH_SIZE for w in words))


class Element(NamedTuple):
    """An open element, with the marks and number of block elements from the root down to it."""

    tag: str
    marks: int
    depth: int


class Block(NamedTuple):
    marks: int
    depth: int
    text: str
    linked: int


class Blocks(HTMLParser):
    """Splits a page into blocks of text: ``found`` has each block's place and text, white space collapsed.

    An open element knows the marks of those around it, and open tags are counted, so the work for a tag
    does not grow with the depth it stands at.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.path = [Element("", 0, 0)]
        self.open: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked, self.hidden = 0, 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append(Block(self.path[-1].marks, self.path[-1].depth, text, self.linked))
        self.text, self.linked = [], 0

    def pop(self, tag: str) -> None:
        while self.open[tag]:
            gone = self.path.pop().tag
            self.open[gone] -= 1
            self.hidden -= gone in HIDDEN_TEXT
            if gone == tag:
                return

    def end_open_head(self) -> None:
        if self.path[-1].tag == "head":
            self.pop("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_open_head()
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.pop("p")
        if tag not in VOID:
            around = self.path[-1]
            if tag in INLINE:
                self.path.append(Element(tag, around.marks, around.depth))
            else:
                named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
                self.path.append(Element(tag, around.marks | marks(tag, named), around.depth + 1))
            self.open[tag] += 1
            self.hidden += tag in HIDDEN_TEXT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.pop(tag)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_open_head()
        if not self.hidden:
            self.text.append(data)
            if any(e.tag == "a" for e in self.path[-3:]):
                self.linked += len(data)


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    x = np.zeros((len(blocks), INPUT))
    places = np.frombuffer(b"".join(b.marks.to_bytes(PATH_SIZE // 8, "little") for b in blocks), np.uint8)
    x[:, :PATH_SIZE] = np.unpackbits(places.reshape(-1, PATH_SIZE // 8), axis=1, bitorder="little")
    for row, block in zip(x, blocks):
        words = block.text.split(" ")
        hashed = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-4] = hashed / len(words)
        row[-4:] = np.log1p(len(words)) / 4, min(1, block.linked / len(block.text)), block.text[-1] in ".!?", block.depth / 8
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {d: rng.normal(0, 0.15, (INPUT + STATE + 1, 4 * STATE)) for d in ("forward", "backward")} | {"out": rng.normal(0, 0.15, 2 * STATE + 1)}
        for d in ("forward", "backward"):
            self.weights[d][-1, STATE : 2 * STATE] = 1

    def read(self, x: np.ndarray, lengths: np.ndarray, direction: str, training: bool = False) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """States after each block of padded pages ``x`` (page, block, feature), and what ``training`` needs."""
        pages, blocks, _ = x.shape
        w, h, c = self.weights[direction], np.zeros((pages, STATE)), np.zeros((pages, STATE))
        states, steps = np.zeros((pages, blocks, STATE)), []
        inputs = x @ w[:INPUT] + w[-1]
        for t in range(blocks) if direction == "forward" else range(blocks - 1, -1, -1):
            gates = inputs[:, t] + h @ w[INPUT:-1]
            i, f, o = np.split(sigmoid(gates[:, : 3 * STATE]), 3, axis=1)
            g = np.tanh(gates[:, 3 * STATE :])
            live = (t < lengths)[:, None]
            new = np.where(live, f * c + i * g, 0)
            if training:
                steps.append((t, h, c, i, f, o, g, new, live))
            c = new
            h = np.where(live, o * np.tanh(c), 0)
            states[:, t] = h
        return states, steps

    def label(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the main text."""
        lengths = np.fromiter(map(len, pages), np.int64, len(pages))
        labels = [np.zeros(0, bool)] * len(pages)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        while len(order):
            # the longest pages that fit together, at least one
            count = min(len(order), 128, max(1, CELLS // lengths[order[-1]]))
            order, some = order[:-count], order[-count:]
            x = np.zeros((count, lengths[some].max(), INPUT))
            for row, i in zip(x, some):
                row[: lengths[i]] = pages[i]
            states = np.concatenate([self.read(x, lengths[some], d)[0] for d in ("forward", "backward")], axis=2)
            chosen = states @ self.weights["out"][:-1] + self.weights["out"][-1] > 0
            for row, i in zip(chosen, some):
                labels[i] = row[: lengths[i]]
        return labels

    def slopes(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the cross-entropy over all blocks."""
        read = {d: self.read(x, lengths, d, training=True) for d in ("forward", "backward")}
        states = np.concatenate([read[d][0] for d in read], axis=2)
        live = np.arange(x.shape[1]) < lengths[:, None]
        wrong = (sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1]) - labels) * live / live.sum()
        found = {"out": np.append(np.einsum("pbs,pb->s", states, wrong), wrong.sum())}
        for k, d in enumerate(read):
            w, out = self.weights[d], self.weights["out"][k * STATE : (k + 1) * STATE]
            d_h, d_c = np.zeros((len(x), STATE)), np.zeros((len(x), STATE))
            d_gates, before = np.zeros((*x.shape[:2], 4 * STATE)), np.zeros((*x.shape[:2], STATE))
            for t, h, c, i, f, o, g, new, alive in reversed(read[d][1]):
                d_h = (d_h + wrong[:, t, None] * out) * alive
                squashed = np.tanh(new)
                d_c = (d_c + d_h * o * (1 - squashed**2)) * alive
                d_gates[:, t] = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
                before[:, t] = h
                d_h, d_c = d_gates[:, t] @ w[INPUT:-1].T, d_c * f
            found[d] = np.concatenate([np.einsum("pbi,pbg->ig", x, d_gates, optimize=True), np.einsum("pbs,pbg->sg", before, d_gates, optimize=True), d_gates.sum(axis=(0, 1))[None]])
        return found


def train(pages: int = 800, epochs: int = 6, rate: float = 0.01, batch: int = 32, seed: int = 11) -> BlockLabeller:
    """Fit the network, with Adam, on ``pages`` annotated pages of common layouts."""
    rng, examples = random.Random(seed), []
    for _ in range(pages):
        # a mark in front of each article part's text tells its blocks apart after parsing
        parts = page(rng)
        html = "".join(p.replace(">", ">\x02", 1) if main and not p.startswith("<ul") and not p.startswith("<table") else p.replace("<li>", "<li>\x02").replace("<td>", "<td>\x02") if main else p for p, main in parts)
        blocks = Blocks(html).found
        labels = np.array([b.text.startswith("\x02") for b in blocks], float)
        if blocks:
            examples.append((block_vectors([b._replace(text=b.text.replace("\x02", "") or "x") for b in blocks]), labels))
    model, order = BlockLabeller(seed), list(range(len(examples)))
    moments, step = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.weights.items()}, 0
    for epoch in range(epochs):
        rng.shuffle(order)
        for i in range(0, len(order), batch):
            some = [examples[j] for j in order[i : i + batch]]
            lengths = np.array([len(y) for _, y in some])
            x, y = np.zeros((len(some), lengths.max(), INPUT)), np.zeros((len(some), lengths.max()))
            for k, (vectors, labels) in enumerate(some):
                x[k, : len(labels)], y[k, : len(labels)] = vectors, labels
            step += 1
            for k, slope in model.slopes(x, lengths, y).items():
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                model.weights[k] -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def extract(model: BlockLabeller, pages: Sequence[str | None]) -> list[str]:
    """The main text of each page, its blocks joined by line ends; empty for null pages and pages without any."""
    texts = []
    pages = [p or "" for p in pages]
    for part in slices(pages, 2_000_000):
        blocks = [Blocks(html).found for html in pages[part]]
        chosen = model.label([block_vectors(b) for b in blocks])
        texts += ["\n".join(block.text for block, main in zip(b, keep) if main) for b, keep in zip(blocks, chosen)]
    return texts


def main_text(model: BlockLabeller, html: Column) -> Column:
    """A column with the main text of ``html``: empty for null and empty pages and those without main text.

    Work grows in proportion to a page's length, and memory with the longest page.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(extract(model, pages.tolist()), dtype=object)

    return F.pandas_udf(run, "string")(html)
