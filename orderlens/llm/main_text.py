"""The main text of web pages by belief propagation over the page's tree.

Every block element and every run of text in it is a node that is either part of the
article or not.  The potential between parent and child depends on the child's tag, class
and id words.  A text speaks for one state by its share of links, its length and whether it
ends like a sentence, so articles are found in unnamed elements too.  Messages passed up
and down the tree give each node's exact marginal.  Both kinds of potentials are counted
on the labelled pages of :mod:`orderlens.llm.labelled_pages`.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.labelled_pages import varied_pages

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title textarea select option button svg math iframe object".split())
# Opening one of these closes an open element of the second set, up to a boundary of the third.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
WORDS = re.compile("[a-z]+")
# Where classes of text lengths begin, and what sentences end with.
LENGTHS = (25, 80, 250)
ENDINGS = frozenset(".!?…:;\"'”»)。")
ODD = 0.2


class PageTree(HTMLParser):
    """Nodes in page order: ``parents``, ``features``, ``texts`` (None for elements) and ``labels`` if marked."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.texts, self.labels = [-1], [["page"]], [None], [False]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.run: list[str] = []
        self.linked = self.unseen = self.in_link = 0
        self.feed(html.replace("<![", "<!-["))  # conditional marks are comments
        self.close()
        self._end_run()

    def _add(self, features: list[str], text: str | None, label: bool) -> int:
        self.parents.append(self.open[-1][1])
        self.features.append(features)
        self.texts.append(text)
        self.labels.append(label)
        return len(self.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            share = round(4 * min(1, self.linked / len(text)))
            look = f"length {bisect(LENGTHS, len(text))} sentence {text[-1] in ENDINGS}"
            self._add([f"links {share}", look], text, self.labels[self.open[-1][1]])
        self.run, self.linked, self.in_link = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self._end_run()
            self.unseen += 1
            self.open.append((tag, self.open[-1][1]))
            return
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.run.append(" ")
            return
        self._end_run()
        if tag == "body":
            self._close_to("head")
        if tag in CLOSES:
            self._close_implied(*CLOSES[tag])
        elif self.open[-1][0] == "p":
            self.open.pop()
        if tag in VOID:
            return
        given = dict(attrs)
        words = WORDS.findall(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        label = (self.labels[self.open[-1][1]] or "main" in given) and "rest" not in given
        names = [f"named {w.removesuffix('s')}" for w in words] or [f"unnamed {tag}"]
        self.open.append((tag, self._add([f"tag {tag}", *names], None, label)))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link -= tag == "a" and self.in_link > 0
            return
        self._end_run()
        self._close_to(tag)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            if self.in_link:
                self.linked += len(data)

    def _close_to(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.unseen -= sum(x[0] in UNSEEN for x in self.open[i:])
                del self.open[i:]
                return

    def _close_implied(self, same: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in within:
                return
            if self.open[i][0] in same:
                del self.open[i:]
                return


def _log_odds(yes: Counter, no: Counter, n_yes: int, n_no: int) -> dict[str, float]:
    """What each feature adds to the log-odds; ``ODD`` stands for sightings that the few pages lack."""
    return {
        f: math.log((yes[f] + ODD) / (n_yes + 2 * ODD)) - math.log((no[f] + ODD) / (n_no + 2 * ODD)) for f in {*yes, *no}
    }


@cache
def trained() -> tuple[dict[str, float], dict[bool, float], dict[bool, dict[str, float]]]:
    """Weights of a text's features; and per state of the parent, an element's log-odds and its features' weights."""
    fill = {"$w": "Lorem", "$s": "Lorem ipsum dolor sit amet, consectetur elit.", "$p": "Lorem ipsum dolor sit amet, consectetur elit. " * 6}
    n: Counter = Counter()
    seen: dict[tuple, Counter] = {(kind, label): Counter() for kind in (None, True, False) for label in (True, False)}
    for page in varied_pages():
        for mark, text in fill.items():
            page = page.replace(mark, text)
        tree = PageTree(page)
        for parent, features, text, label in zip(tree.parents, tree.features, tree.texts, tree.labels, strict=True):
            kind = None if text else tree.labels[max(parent, 0)]
            n[kind, label] += 1
            seen[kind, label].update(features)
    weights = {k: _log_odds(seen[k, True], seen[k, False], n[k, True], n[k, False]) for k in (None, True, False)}
    return weights[None], {s: math.log((n[s, True] + ODD) / (n[s, False] + ODD)) for s in (True, False)}, weights


def _bounded(odds: float) -> float:
    return max(-30.0, min(30.0, odds))


def marginals(parents: list[int], features: list[list[str]], texts: list[str | None]) -> list[float]:
    """Log-odds of every node's being article text, by one sum-product pass up the tree and one down."""
    of_text, prior, of_element = trained()
    belief, chances = [], []
    for own, text in zip(features, texts, strict=True):
        if text:  # a text shares its element's state, and its look is evidence for it
            belief.append(sum(of_text.get(f, 0.0) for f in own))
            chances.append((1 - 1e-6, 1e-6))
        else:
            belief.append(0.0)
            odds = (prior[s] + sum(of_element[s].get(f, 0.0) for f in own) for s in (True, False))
            chances.append(tuple(1 / (1 + math.exp(-_bounded(x))) for x in odds))
    belief[0] = prior[False]
    sent = [0.0] * len(belief)
    for i in range(len(belief) - 1, 0, -1):
        ratio, (below, beside) = math.exp(_bounded(belief[i])), chances[i]
        sent[i] = math.log((below * ratio + 1 - below) / (beside * ratio + 1 - beside))
        belief[parents[i]] += sent[i]
    for i in range(1, len(belief)):
        inside, (below, beside) = 1 / (1 + math.exp(-_bounded(belief[parents[i]] - sent[i]))), chances[i]
        belief[i] += math.log((inside * below + (1 - inside) * beside) / (inside * (1 - below) + (1 - inside) * (1 - beside)))
    return belief


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line; empty if there are none."""
    tree = PageTree(html)
    belief = marginals(tree.parents, tree.features, tree.texts)
    return "\n".join(text for text, odds in zip(tree.texts, belief, strict=True) if text and odds > 0)


def extract(pages: DataFrame) -> DataFrame:
    """One row per page ``(page_id, url, html)``: ``page_id, url, text, n_chars``.

    Null or empty html gives an empty text.  Repeated rows each get a row, and other columns
    are ignored.  White space inside a block becomes one space.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(2)]
            columns = [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")
