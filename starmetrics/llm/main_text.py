"""The main text of web pages, from flat text blocks and a small decision tree.

A page is cut into blocks of text at its block-level tags.  Each block is
described by its words and the share of them in links, the same of its
neighbours, and the kind of container it stands in.  A decision tree, grown from
the labelled blocks below, tells article text from everything around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Scripts, styles and comments run to the end of the page if nothing ends them.  Other elements that hold no
# page text count only up to their own end tag, so that a forgotten one does not take the article with it.
_OPEN = r"(?=[\s/>])(?!(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>)"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<code>script|style){_OPEN}.*?(?:</(?P=code)\s*>|\Z)"
    rf"|<(?P<plain>title|textarea|iframe){_OPEN}(?:(?!<(?P=plain)[\s/>]).)*?</(?P=plain)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))",
    re.S | re.I)
_HIDDEN = set("script style title textarea iframe noscript template svg math object select button".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
              "s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = set("article main section div nav header footer aside form ul ol dl table menu dialog figure".split())
_MAIN = {"article", "main"}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Words in class, id and role that name what stands around an article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|popup|modal|overlay"
    r"|side-?bar|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|footer|masthead|site-?header|top-?bar|toolbar"
    r"|comments?|respond|repl(?:y|ies)|disqus|newsletter|subscribe|signup|login|complementary|contentinfo|copyright)(?:$|[\s_-])", re.I)
# Words that name such parts as well as parts of an article ("related work", "share price"): the text has to tell.
_UNSURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:alert|nav\w*|foot\w*|share|sharing|social|related|recommend\w*|subscri\w*|search|widget|legal|disclaimer"
    r"|tags|author-?box)(?:$|[\s_-])", re.I)
# Words in the names of articles that are replies to another one, or point to it.
_REPLY_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies)|related|recommend\w*|sponsor\w*|promo\w*)(?:$|[\s_-])", re.I)

FEATURES = ("words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after",
            "aside", "article")
# Labelled blocks: the features above, then 1 for main text.  An aside of 0.5 is one by an ambiguous name only.
LABELLED_BLOCKS = (
    (120, 0.00, 60, 0.00, 80, 0.00, 0, 1, 1),
    (45, 0.05, 120, 0.00, 30, 0.00, 0, 1, 1),
    (1, 0.00, 45, 0.00, 60, 0.00, 0, 1, 1),
    (9, 0.00, 5, 1.00, 50, 0.00, 0, 1, 1),
    (12, 0.00, 8, 0.00, 14, 0.20, 0, 1, 1),
    (3, 0.00, 2, 0.00, 2, 0.00, 0, 1, 1),
    (4, 1.00, 70, 0.00, 90, 0.00, 0, 1, 1),
    (30, 0.60, 80, 0.00, 70, 0.00, 0, 1, 1),
    (2, 0.00, 90, 0.00, 12, 0.00, 0, 1, 1),
    (50, 0.00, 60, 0.00, 1, 0.00, 0, 1, 1),
    (70, 0.00, 12, 0.00, 0, 0.00, 0, 1, 1),
    (1, 0.00, 1, 0.00, 1, 0.00, 0, 1, 1),
    (15, 0.00, 0, 0.00, 1, 0.00, 0, 1, 1),
    (25, 0.00, 1, 1.00, 1, 0.00, 0, 1, 1),
    (18, 0.00, 20, 0.00, 1, 1.00, 0, 1, 1),
    (6, 0.50, 2, 1.00, 1, 1.00, 0, 1, 1),
    (33, 0.00, 40, 0.00, 3, 1.00, 0, 1, 1),
    (8, 0.00, 60, 0.00, 0, 0.00, 0, 1, 1),
    (2, 1.00, 33, 0.00, 2, 1.00, 0, 1, 1),
    (2, 1.00, 2, 1.00, 33, 0.00, 0, 1, 1),
    (5, 1.00, 3, 1.00, 4, 1.00, 0, 1, 1),
    (1, 1.00, 1, 1.00, 0, 0.00, 0, 1, 1),
    (1, 1.00, 50, 0.00, 60, 0.00, 0, 1, 1),
    (12, 0.80, 5, 0.90, 2, 1.00, 0, 1, 1),
    (90, 0.00, 40, 0.00, 50, 0.00, 0, 0, 1),
    (40, 0.40, 60, 0.00, 50, 0.10, 0, 0, 1),
    (35, 0.10, 70, 0.00, 60, 0.05, 0, 0, 1),
    (22, 0.00, 3, 1.00, 65, 0.00, 0, 0, 1),
    (60, 0.02, 10, 0.00, 4, 1.00, 0, 0, 1),
    (7, 0.00, 50, 0.00, 55, 0.00, 0, 0, 1),
    (8, 0.00, 2, 1.00, 75, 0.00, 0, 0, 1),
    (5, 0.00, 60, 0.00, 40, 0.00, 0, 0, 1),
    (1, 1.00, 0, 0.00, 1, 1.00, 1, 0, 0),
    (2, 1.00, 1, 1.00, 3, 1.00, 1, 0, 0),
    (14, 0.00, 2, 1.00, 9, 0.00, 1, 0, 0),
    (25, 0.00, 70, 0.00, 0, 0.00, 1, 0, 0),
    (80, 0.00, 60, 0.00, 50, 0.00, 1, 0, 0),
    (40, 0.00, 90, 0.00, 35, 0.00, 1, 0, 0),
    (11, 0.30, 80, 0.00, 90, 0.00, 1, 0, 0),
    (6, 0.00, 45, 0.00, 20, 0.00, 1, 0, 0),
    (3, 1.00, 40, 0.00, 2, 1.00, 1, 0, 0),
    (1, 1.00, 1, 1.00, 1, 1.00, 1, 0, 0),
    (8, 0.90, 5, 0.80, 60, 0.00, 1, 0, 0),
    (3, 1.00, 2, 1.00, 4, 1.00, 0, 0, 0),
    (2, 1.00, 0, 0.00, 2, 1.00, 0, 0, 0),
    (1, 1.00, 2, 1.00, 60, 0.00, 0, 0, 0),
    (4, 1.00, 3, 1.00, 12, 0.00, 0, 0, 0),
    (3, 1.00, 75, 0.00, 30, 0.00, 0, 0, 0),
    (5, 0.80, 40, 0.00, 90, 0.00, 0, 0, 0),
    (5, 0.90, 60, 0.00, 3, 1.00, 0, 0, 0),
    (20, 0.80, 4, 1.00, 15, 0.90, 0, 0, 0),
    (4, 0.00, 2, 1.00, 3, 1.00, 0, 0, 0),
    (6, 0.00, 5, 0.90, 0, 0.00, 0, 0, 0),
    (3, 0.00, 3, 0.00, 2, 1.00, 0, 0, 0),
    (12, 0.70, 50, 0.00, 8, 0.80, 0, 0, 0),
    (40, 0.00, 60, 0.00, 50, 0.00, 0.5, 0, 1),
    (2, 0.00, 50, 0.00, 45, 0.00, 0.5, 0, 1),
    (25, 0.10, 2, 0.00, 30, 0.00, 0.5, 0, 1),
    (5, 0.00, 40, 0.00, 6, 0.00, 0.5, 0, 1),
    (70, 0.00, 2, 0.00, 0, 0.00, 0.5, 0, 1),
    (60, 0.05, 80, 0.00, 3, 1.00, 0.5, 0, 1),
    (9, 0.00, 1, 0.00, 1, 0.00, 0.5, 0, 1),
    (5, 0.00, 40, 0.00, 0, 0.00, 0.5, 0, 1),
    (4, 0.00, 33, 0.00, 3, 0.00, 0.5, 0, 1),
    (50, 0.00, 60, 0.00, 40, 0.00, 0.5, 0, 1),
    (12, 0.00, 4, 1.00, 25, 0.00, 0.5, 0, 1),
    (3, 1.00, 50, 0.00, 4, 1.00, 0.5, 0, 0),
    (1, 1.00, 1, 1.00, 1, 1.00, 0.5, 0, 0),
    (6, 0.80, 8, 1.00, 60, 0.00, 0.5, 0, 0),
    (8, 1.00, 2, 0.00, 7, 1.00, 0.5, 0, 0),
    (1, 1.00, 1, 1.00, 0, 0.00, 0.5, 0, 0),
    (2, 1.00, 3, 1.00, 60, 0.00, 0.5, 0, 0),
    (2, 0.00, 60, 0.00, 1, 1.00, 0.5, 0, 0),
    (3, 0.00, 35, 0.00, 8, 1.00, 0.5, 0, 0),
    (5, 0.00, 2, 1.00, 3, 1.00, 0.5, 0, 0),
)


@dataclass
class Node:
    """A question about one feature, or a leaf with an answer."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None

    def decide(self, row: tuple[float, ...]) -> bool:
        node = self
        while node.feature >= 0:
            node = node.below if row[node.feature] <= node.limit else node.above
        return node.main


def grow(rows: np.ndarray, depth: int = 6) -> Node:
    """Split labelled rows by the question that leaves the purest halves, until they are pure."""
    labels = rows[:, -1]
    leaf = Node(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.min() == labels.max():
        return leaf
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            cost = impurity(labels[low]) + impurity(labels[~low])
            if best is None or cost < best[0] - 1e-12:
                best = (cost, feature, limit)
    if best is None:
        return leaf
    low = rows[:, best[1]] <= best[2]
    return Node(leaf.main, best[1], float(best[2]), grow(rows[low], depth - 1), grow(rows[~low], depth - 1))


def hidden_elements(tags: list[re.Match]) -> dict[int, int]:
    """Positions of the start and end tags of all closed elements that hold no page text."""
    opened: dict[str, list[int]] = {}
    closed = {}
    for i, m in enumerate(tags):
        tag = (m["tag"] or "").lower()
        if tag not in _HIDDEN:
            continue
        if m["end"]:
            if opened.get(tag):
                closed[opened[tag].pop()] = i
        elif not m["attributes"].endswith("/>"):
            opened.setdefault(tag, []).append(i)
    return closed


def blocks(page: str) -> Iterator[tuple[str, int, int, float, bool]]:
    """Text, words, words in links, and whether in an aside or plainly in an article, of each block in page order.

    A container can be an aside by its tag or only by its name, where ambiguous names count half.  The name may be
    that of a wrapper around the whole page, so a main or article in it counts as
    such again, other than replies: articles within an article or named so.
    """
    stack: list[tuple[str, bool, float, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    in_link = aside = article = False
    named_aside = 0.0
    at = shown = 0
    open_tags: Counter[str] = Counter()
    tags = list(_TAG.finditer(page))
    hidden = hidden_elements(tags)

    def close() -> Iterator[tuple[str, int, int, float, bool]]:
        words = html.unescape("".join(parts)).split()
        if words:
            yield " ".join(words), len(words), len(html.unescape(" ".join(linked)).split()), 1.0 if aside else named_aside, article and not (aside or named_aside)
        parts.clear()
        linked.clear()

    for i, m in enumerate(tags):
        if i < shown:
            continue
        text = page[at:m.start()]
        at = m.end()
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)
        tag = (m["tag"] or "").lower()
        if i in hidden:
            shown = hidden[i] + 1
            at = tags[hidden[i]].end()
        if not tag or tag in _HIDDEN:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not m["end"]
            elif tag == "br":
                parts.append(" ")
            continue
        yield from close()
        in_link = False
        if tag not in _CONTAINERS:
            continue
        if not m["end"]:
            names = " ".join("".join(n) for n in _NAMES.findall(m["attributes"])) if "=" in m["attributes"] else ""
            reply = tag == "article" and named_aside and (
                open_tags["article"] > 0 or bool(_REPLY_NAMES.search(names)))
            stack.append((tag, aside, named_aside, article))
            open_tags[tag] += 1
            article = article or tag in _MAIN
            aside = aside or tag in _ASIDE or tag == "header" and not article
            if tag not in _MAIN:
                named = 1.0 if _ASIDE_NAMES.search(names) else 0.5 if _UNSURE_NAMES.search(names) else 0.0
                named_aside = max(named_aside, named)
            elif not reply:
                named_aside = 0.0
        elif open_tags[tag]:
            while True:
                open_tag, aside, named_aside, article = stack.pop()
                open_tags[open_tag] -= 1
                if open_tag == tag:
                    break
    parts.append(page[at:])
    yield from close()


def main_text(page: str, tree: Node) -> str:
    """The page's main blocks, joined by empty lines."""
    found = list(blocks(page))
    around = [(0, 0.0), *((n, links / n) for _, n, links, _, _ in found), (0, 0.0)]
    return "\n\n".join(text for i, (text, _, _, aside, article) in enumerate(found)
                       if tree.decide((*around[i + 1], *around[i], *around[i + 2], aside, article)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text`` and ``n_chars``.

    Character references are decoded, white space within a block becomes one
    blank, and blocks are joined by an empty line.  A null or empty page, or one
    without main text, gives an empty text.
    """
    tree = grow(np.array(LABELLED_BLOCKS))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", tree) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")
