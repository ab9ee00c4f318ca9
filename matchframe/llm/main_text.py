"""Main text of web pages, by boosted trees over the nodes of the page.

Every element of a page is described by the density and size of the text below
it, the share of it in links, the words in its attributes, its depth, and its
siblings.  Trees give each element the odds of holding main text.  Decoding
works on the whole tree: either an element is dropped with all that is below
it, or it is kept and its children are decided in turn, whichever agrees best
with the odds.  So a dropped element never has a kept one below it.

The trees learn from pages that mark their article themselves (``article``,
``main`` or a matching role); that mark is not among the features.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.tasks import ship, stored

SAMPLE_PAGES = 2_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is never text of the page.
SILENT = frozenset("audio button canvas datalist dialog embed head iframe math noscript object option script select "
                   "style svg template textarea title video".split())
FORM_WORDS = 20  # a form with fewer words outside its links holds no running text
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that close an open paragraph.
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                     "h6 header hr main menu nav ol p pre section table ul".split())
SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

# Words in tags, classes, ids and roles of parts around an article, and of the article.
AROUND = frozenset("""
    ad ads adsense advert advertisement alert aside author banner bio breadcrumb breadcrumbs byline category comment
    comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr header login masthead menu
    meta modal nav navbar navigation newsletter notice outbrain overlay pager pagination paywall popup promo promoted
    recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe
    taboola tags toolbar warning widget
""".split())
WITHIN = frozenset("article articlebody body content entry headline main paragraph post story text".split())

FEATURES = ("chars", "density", "links", "around", "around_above", "within", "depth", "siblings", "alike", "place", "inline",
            "sentences")


_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                  r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_RAW = {tag: re.compile(rf"</{tag}\b", re.I) for tag in ("script", "style", "textarea", "title")}


_known: dict[tuple[str, str], tuple[int, int, bool, bool]] = {}  # what frequent tags say


def _described(tag: str, attributes: str) -> tuple[int, int, bool, bool]:
    """Words of a tag that belong around and within articles, whether it marks one, whether it is hidden."""
    found = _known.get((tag, attributes))
    if found is None:
        if len(_known) >= 10_000:
            _known.clear()
        found = _known[tag, attributes] = _describe(tag, attributes)
    return found


def _describe(tag: str, attributes: str) -> tuple[int, int, bool, bool]:
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    tokens = {tag} | {t for k in ("class", "id", "role", "aria-label", "itemprop") if values.get(k)
                      for t in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values[k]).lower())}
    marked = tag in ("article", "main") or values.get("role") in ("main", "article")
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(" ", "")
    return len(tokens & AROUND), len(tokens & WITHIN - {"article", "main"}), marked, hidden


class Node:
    __slots__ = ("tag", "parent", "children", "texts", "around", "within", "marked", "chars", "linked", "tags", "stops",
                 "order")

    def __init__(self, tag: str, parent: Node | None, order: int):
        self.tag, self.parent, self.order, self.children, self.texts = tag, parent, order, [], []
        self.around = self.within = self.chars = self.linked = self.stops = 0
        self.tags = 1
        self.marked = False


class _Tree:
    """Elements and texts of a page; unclosed and misplaced tags are read like browsers do, roughly."""

    def __init__(self, html: str):
        self.at = Node("", None, 0)
        self.nodes = [self.at]
        self.silent = 0
        self.form: Node | None = None
        self.block = 0  # number of the text block; it moves on at every block element
        done = 0
        while match := _TAG.search(html, done):
            if match.start() > done:
                self._text(html[done:match.start()])
            done = match.end()
            if match[2]:
                tag = match[2].lower()
                if match[1]:
                    self._end(tag)
                elif tag in _RAW:
                    end = _RAW[tag].search(html, done)
                    done = end.start() if end else len(html)
                else:
                    self._start(tag, match[3])
        if done < len(html):
            self._text(html[done:])
        if self.form:
            self._end_form()

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag in CLOSES_P:
            self._close({"p"}, CLOSES_P - {"p"})
        if tag in SAME:
            self._close(SAME[tag], LISTS[tag])
        if tag in VOID:
            self._text(" ")
            return
        if tag == "form" and self.form:  # forms do not nest
            return
        node = Node(tag, self.at, len(self.nodes))
        node.around, node.within, node.marked, hidden = _described(tag, attributes if len(attributes) > 1 else "")
        if tag in SILENT or hidden or self.silent or tag == "label" and self.form:
            self.silent += 1
        if tag == "form":
            self.form = node
        self.at.children.append(node)
        self.nodes.append(node)
        self.at = node

    def _close(self, tags, within) -> None:
        node = self.at
        while node.parent is not None and node.tag not in within:
            if node.tag in tags:
                self._leave(node)
                return
            node = node.parent

    def _leave(self, node: Node) -> None:
        while self.at is not node.parent:
            self.silent -= self.silent > 0
            if self.at is self.form:
                self._end_form()
            self.at = self.at.parent

    def _end_form(self) -> None:
        """Forget the form's texts unless it holds a heading, a marked article or running text."""
        inside, self.form = self.nodes[self.form.order:], None
        if any(n.marked or n.tag == "h1" for n in inside):
            return
        linked, count = set(), 0
        for node in inside:
            if node.tag == "a" or node.parent in linked:
                linked.add(node)
            else:
                count += sum(len(text.split()) for _, _, text in node.texts)
        if count < FORM_WORDS:
            for node in inside:
                node.texts = []

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        node = self.at
        while node.parent is not None:
            if node.tag == tag:
                self._leave(node)
                return
            node = node.parent

    def _text(self, data: str) -> None:
        if not self.silent:
            self.at.texts.append((len(self.at.children), self.block, unescape(data) if "&" in data else data))


def parse(html: str) -> list[Node]:
    """The page's elements in document order, the root first, with totals of their subtrees."""
    nodes = _Tree(html).nodes
    for node in reversed(nodes):
        for _, _, text in node.texts:
            node.chars += len(text) - text.count(" ")
            node.stops += text.count(".") + text.count(",") + text.count("!") + text.count("?")
        if node.tag == "a":
            node.linked = node.chars
        up = node.parent
        if up is not None:
            up.chars += node.chars
            up.linked += node.linked
            up.tags += node.tags
            up.stops += node.stops
    return nodes


def features(nodes: list[Node]) -> np.ndarray:
    """A row of ``FEATURES`` for each element."""
    out: list = [None] * len(nodes)
    depth, above = [0] * len(nodes), [0] * len(nodes)
    place = [(0, 1, 1)] * len(nodes)
    for node in nodes:
        same: dict[str, int] = {}
        for child in node.children:
            same[child.tag] = same.get(child.tag, 0) + 1
        for i, child in enumerate(node.children):
            place[child.order] = (i, len(node.children), same[child.tag])
        i = node.order
        above[i] = min(1, node.around)
        if node.parent is not None:
            # A form around a whole page does not move its parts.
            depth[i] = depth[node.parent.order] + (node.tag != "form")
            above[i] = above[i] or above[node.parent.order]
        at, siblings, alike = place[i]
        chars = node.chars or 1
        out[i] = (math.log1p(node.chars), node.chars / node.tags, node.linked / chars, node.around, above[i], node.within,
                  depth[i], siblings, alike / siblings, at / siblings, node.tag in INLINE, node.stops / chars)
    return np.array(out, float)


def truth(nodes: list[Node]) -> np.ndarray | None:
    """Whether each element holds text of the marked article; None without such a mark."""
    if not any(n.marked for n in nodes):
        return None
    inside, label = [False] * len(nodes), np.zeros(len(nodes), bool)
    for node in nodes:
        up = node.parent is not None and inside[node.parent.order]
        inside[node.order] = (up or node.marked) and not node.around
        if inside[node.order] and node.chars:
            while node is not None and not label[node.order]:
                label[node.order] = True
                node = node.parent
    return label


Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # feature or -1, threshold, right child, value


def _read_tree(root) -> Tree:
    rows: list[list[float]] = []

    def walk(node) -> int:
        at = len(rows)
        rows.append([-1, 0.0, 0, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            walk(node.leftChild())
            rows[at][2] = walk(node.rightChild())
        return at
    walk(root)
    columns = np.array(rows).T
    return columns[0].astype(int), columns[1], columns[2].astype(int), columns[3]


def margins(trees: list[tuple[float, Tree]], x: np.ndarray) -> np.ndarray:
    """The boosted log odds of each row."""
    total = np.zeros(len(x))
    row = np.arange(len(x))
    for weight, (feature, threshold, right, value) in trees:
        at = np.zeros(len(x), int)
        while True:
            inner = feature[at] >= 0
            if not inner.any():
                break
            low = x[row, feature[at]] <= threshold[at]
            at = np.where(inner, np.where(low, at + 1, right[at]), at)
        total += weight * value[at]
    return 2 * total


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Which elements to keep: the choice that agrees best with the odds of all."""
    keep = odds.tolist()
    drop = [-x for x in keep]
    for node in reversed(nodes[1:]):
        i, up = node.order, node.parent.order
        drop[up] += drop[i]
        keep[up] += max(drop[i], keep[i])
    kept = [True] * len(nodes)
    for node in nodes[1:]:
        kept[node.order] = kept[node.parent.order] and keep[node.order] > drop[node.order]
    return kept


def blocks(nodes: list[Node], kept: list[bool]) -> str:
    """The kept text, one line for each block."""
    parts: list[tuple[int, str]] = []
    stack: list = [nodes[0]]
    while stack:
        item = stack.pop()
        if isinstance(item, tuple):
            parts.append(item)
        elif kept[item.order]:
            texts, order = iter([*item.texts, (len(item.children) + 1, 0, "")]), []
            place, block, text = next(texts)
            for i in range(len(item.children) + 1):
                while place == i:
                    order.append((block, text))
                    place, block, text = next(texts)
                if i < len(item.children):
                    order.append(item.children[i])
            stack.extend(reversed(order))
    lines: dict[int, list[str]] = {}
    for block, text in parts:
        lines.setdefault(block, []).append(text)
    joined = (" ".join("".join(x).split()) for x in lines.values())
    return "\n".join(x for x in joined if x)


def extract(pages: list[str | None], trees: list[tuple[float, Tree]]) -> list[str]:
    """The pages' main texts; without trees, all text outside the parts around an article."""
    parsed = [parse(html or "") for html in pages]
    if not parsed:
        return []
    x = np.concatenate([features(nodes) for nodes in parsed])
    odds = margins(trees, x) if trees else np.where(x[:, FEATURES.index("around_above")] > 0, -1.0, 1.0)
    ends = np.cumsum([len(nodes) for nodes in parsed])[:-1]
    return [blocks(nodes, decode(nodes, own)) for nodes, own in zip(parsed, np.split(odds, ends))]


def fit(pages: DataFrame) -> list[tuple[float, Tree]]:
    """Trees learned from about ``SAMPLE_PAGES`` pages, chosen by hash; none if no page marks its article."""
    ship()
    pages = pages.select("html").where("html is not null")
    share = SAMPLE_PAGES / max(SAMPLE_PAGES, pages.count())
    sample = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column("html").to_pylist():
                nodes = parse(html)
                label = truth(nodes)
                if label is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(label.astype(float)), pa.array(list(features(nodes)), pa.list_(pa.float64()))],
                        ["label", "values"])
    rows = stored(sample.mapInArrow(described, "label double, values array<double>"), "elements")
    if rows.select("label").distinct().count() < 2:
        return []
    training = rows.select("label", array_to_vector("values").alias("features")).coalesce(4).cache()
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, minInstancesPerNode=10, featureSubsetStrategy="0.5",
                          subsamplingRate=0.7, seed=3).fit(training)
    training.unpersist()
    return [(w, _read_tree(tree._java_obj.rootNode())) for w, tree in zip(model.treeWeights, model.trees)]


def main_text(pages: DataFrame, trees: list[tuple[float, Tree]] | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    References are decoded, white space within a block becomes one space, and
    blocks are joined by line breaks.  A null or empty page has an empty text.
    Repeated rows are handled one by one; other columns are ignored.
    """
    trees = fit(pages) if trees is None else trees
    ship()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text for start in range(0, len(batch), 100)
                     for text in extract(batch.column("html").slice(start, 100).to_pylist(), trees)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
