"""The main text of web pages, by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: runs of text that no block-level tag
interrupts. The model weighs each block's ancestor tags, their class names and
the shape of its text, and how likely main text follows main text. The Viterbi
path then labels all blocks of a page together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oodscope.llm.labelled_pages import MARK, labelled_pages

# Labelled pages that the model is trained on, and its gradient steps.
TRAINING_PAGES = 600
STEPS = 120
PENALTY = 0.01

# An attribute's value is quoted only if its quotes close before a space or the tag's end; else it runs to the next space or `>`.
_TAG = re.compile(r"""(?xs)
    <!--(?: -?> | .*?(?:--!?>|\Z) )                                    # a comment
    | <(?: [!?] | /(?![a-zA-Z]) )[^>]*(?:>|\Z)                         # a declaration, or what is read as a comment
    | <(/?)([a-zA-Z][^\s/>]*)                                          # a tag with its attributes
      ((?> [^=>]++ | =\s*+(?: "[^"]*"(?=[\s/>]|\Z) | '[^']*'(?=[\s/>]|\Z) | [^\s>]*+ ) )*+)(?:>|\Z)""")
_NAMES = re.compile(r"""(?s)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_HIDDEN = frozenset("head iframe noscript script select style svg template textarea title".split())
# An opening tag ends the open ones it can't stand in, up to the nearest tag that holds them.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


@dataclass
class Block:
    """A leaf block: its text, the tags and names around it, and how much of it is links."""
    text: str
    around: frozenset[str]
    parent: str
    linked: int

    def features(self, at: int, of: int) -> list[str]:
        """What the model looks at."""
        size, last = len(self.text), self.text[-1:]
        return ["any", *self.around, "parent " + self.parent, f"size {min(8, size.bit_length())}", f"linked {4 * self.linked // (size + 1)}",
                "stops" if last in ".!?…。:\"'" else "runs on", "copyright" if "©" in self.text[:20] else "own",
                "first" if at == 0 else "last" if at == of - 1 else "between"]


@dataclass
class _Open:
    """An open tag with the names that it and its ancestors add."""
    tag: str
    around: frozenset[str]
    parent: str
    hidden: bool = False


@dataclass
class _Reader:
    """The open tags, the places of each kind among them, and the text read so far."""
    stack: list[_Open] = field(default_factory=lambda: [_Open("", frozenset(), "")])
    places: dict[str, list[int]] = field(default_factory=dict)
    blocks: list[Block] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: int = 0

    def flush(self) -> None:
        """End the current block."""
        if text := " ".join(unescape("".join(self.text)).split()):
            self.blocks.append(Block(text, self.stack[-1].around, self.stack[-1].parent, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        """Close the innermost open one of `tags`, with all in it, unless one of `within` comes first."""
        start, end = (max((self.places[t][-1] for t in names if self.places.get(t)), default=0) for names in (tags, within))
        if start and start >= end:
            for x in self.stack[start:]:
                self.places[x.tag].pop()
            del self.stack[start:]

    def open(self, tag: str, attributes: str) -> None:
        top = self.stack[-1]
        self.places.setdefault(tag, []).append(len(self.stack))
        if tag in _INLINE:
            self.stack.append(_Open(tag, top.around, top.parent, top.hidden))
            return
        names = {"named " + w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower()) if w}
        self.stack.append(_Open(tag, top.around | {"in " + tag} | names, tag, top.hidden or tag in _HIDDEN))


def leaf_blocks(html: str | None) -> list[Block]:
    """The visible leaf blocks of a whole page in order, with character references decoded.

    Missing end tags, stray ones and cut-off pages are read much as browsers do.
    """
    html, page, at = html or "", _Reader(), 0
    while at < len(html):
        found = _TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text and not page.stack[-1].hidden:
            page.text.append(text)
            if any(x.tag == "a" for x in page.stack[-4:]):
                page.linked += len(text.strip())
        if not found:
            break
        at = found.end()
        if not (tag := (found[2] or "").lower()):
            continue
        if tag == "br":
            page.text.append(" ")
        if tag not in _INLINE:
            page.flush()
        if found[1]:
            page.close({tag}, frozenset() if tag not in _INLINE else {"td", "th", "li", "div", "article", "section"})
        elif tag in ("script", "style", "title", "textarea"):  # their content isn't markup
            end = re.compile(rf"(?i)</{tag}").search(html, at)
            at = end.start() if end else len(html)
            page.open(tag, "")
        elif tag not in _VOID:
            if tag in _ENDS:
                page.close(*_ENDS[tag])
            elif tag not in _INLINE:
                page.close({"p"}, {"td", "th", "li", "div", "article", "section", "button"})
            if tag == "body":
                page.close({"head"})
            page.open(tag, found[3])
    page.flush()
    return page.blocks


@dataclass
class ChainModel:
    """Weights for main text against the rest: of each feature, and of each label after another."""
    weights: dict[str, float]
    after: np.ndarray  # [label before, label]

    def label(self, blocks: list[Block]) -> list[bool]:
        """Which blocks are main text, on the best path through the page."""
        (a, b), (c, d) = self.after.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block.features(i, len(blocks)))
            to_other, to_main = (other + a, main + c), (other + b, main + d)
            back.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
            other, main = (max(to_other), max(to_main) + score) if i else (0.0, score)
        state, path = main > other, []
        for choice in reversed(back):
            path.append(state)
            state = choice[state]
        return path[::-1]


def train(pages: list[list[tuple[Block, bool]]]) -> ChainModel:
    """Fit the field to labelled blocks by gradient ascent on the likelihood of whole pages."""
    names = sorted({f for page in pages for i, (b, _) in enumerate(page) for f in b.features(i, len(page))})
    number, length = {f: i for i, f in enumerate(names)}, max(map(len, pages))
    rows, columns = [], []
    truth, there = np.zeros((length, len(pages)), int), np.zeros((length, len(pages)), bool)
    for p, page in enumerate(pages):
        for i, (block, main) in enumerate(page):
            truth[i, p], there[i, p] = main, True
            found = [number[f] for f in block.features(i, len(page))]
            rows += [i * len(pages) + p] * len(found)
            columns += found
    rows, columns = np.array(rows), np.array(columns)
    w, after = np.zeros(len(names)), np.zeros((2, 2))
    squares, squares_after = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    both = there[1:] & there[:-1]
    seen = np.array([[(both & (truth[:-1] == x) & (truth[1:] == y)).sum() for y in (0, 1)] for x in (0, 1)])
    for _ in range(STEPS):
        scores = np.bincount(rows, w[columns], truth.size).reshape(truth.shape)
        chance, pairs = _expected(scores, there, after)
        slope = np.bincount(columns, ((truth - chance) * there).ravel()[rows], len(names)) - PENALTY * len(pages) * w
        slope_after = seen - pairs - PENALTY * len(pages) * after
        squares, squares_after = squares + slope ** 2, squares_after + slope_after ** 2
        w, after = w + 0.5 * slope / np.sqrt(squares), after + 0.5 * slope_after / np.sqrt(squares_after)
    return ChainModel(dict(zip(names, w.tolist())), after)


def _expected(scores: np.ndarray, there: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's chance to be main text and the expected number of each pair of labels, by forward and backward sums."""
    steps, pages = scores.shape
    own = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -50, 50))], -1)
    move, ahead, behind = np.exp(after), np.empty((steps, pages, 2)), np.ones((steps, pages, 2))
    ahead[0] = own[0]
    for i in range(1, steps):
        ahead[i] = (ahead[i - 1] / ahead[i - 1].sum(-1, keepdims=True)) @ move * own[i]
    for i in range(steps - 2, -1, -1):
        back = (behind[i + 1] * own[i + 1]) @ move.T
        behind[i] = np.where(there[i + 1][:, None], back / back.sum(-1, keepdims=True), 1.0)
    joint = ahead * behind
    pairs = ahead[:-1, :, :, None] * move * (own[1:] * behind[1:])[:, :, None, :]
    pairs = (pairs / pairs.sum((2, 3), keepdims=True))[there[1:]].sum(0)
    return joint[..., 1] / joint.sum(-1), pairs


@cache
def default_model(pages: int = TRAINING_PAGES) -> ChainModel:
    """The field trained on the library's labelled pages."""
    read = [leaf_blocks(page) for page in labelled_pages(pages)]
    return train([[(Block(b.text.removeprefix(MARK), b.around, b.parent, b.linked), b.text.startswith(MARK)) for b in page]
                  for page in read if page])


def main_text(html: str | None, model: ChainModel) -> str:
    """The blocks of main text of a whole page, joined by blank lines; empty if there are none."""
    blocks = leaf_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, model.label(blocks)) if main)


def with_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """`pages` with `text`, the main text of `html`; null and empty pages have an empty one.

    A column `text` is replaced; all others stay as they are. Repeated rows are
    read one by one, and an empty table stays empty.
    """
    known = pages.sparkSession.sparkContext.broadcast(model or default_model())

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda h: main_text(h, known.value))
    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
