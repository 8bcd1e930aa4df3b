"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. They are parsed into trees and aligned, a
few at a time, by simple tree matching; elements whose text stays the same are template,
also inside an article, and elements whose text changes are slots. Slots that hold menus, adverts and the like are told by their tags and classes. The
wrapper of a host, its template, reads the text of every page.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseflow.llm.url_filter import url_parts

#: Pages of a host that are aligned with each other; all its pages are, in groups of about this size.
ALIGNED_PAGES = 8
#: Template has the same text on at least so many different pages.
SAME_PAGES = 3
#: Tables of so many bytes or fewer are broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_BYTES = 16 << 20
#: Children of an element that are aligned at once; longer lists are aligned piece by piece.
_ALIGNED_CHILDREN = 4096
#: Paths longer than this go on from a hash, so that deep pages take no more room than flat ones.
_MAX_PATH = 400

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_ARTICLE = {"article", "main"}
_WHOLE = {"html", "body", *_ARTICLE}
#: Elements that name what stands beside or below them, and belong to it.
_LABELS = set("h1 h2 h3 h4 h5 h6 th dt caption figcaption".split())
#: Elements that may stand in the head; any other one starts the body. Text in some elements is never shown.
_IN_HEAD = set("base link meta noscript script style template title".split())
_HIDDEN = set("head title script style noscript iframe template svg".split())
_FURNITURE = set("nav header footer aside form menu dialog button select".split())
#: Words in a class or id that mark page furniture, but not where they say what an element has or lacks.
_MARKS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu nav "
    "navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored".split()
)
#: Words that make no difference beside those marks. Inside an article, a class marks furniture only if it has no others.
_PLAIN = set("area bar block box bottom container content inner left list main outer right section side small text top widget wrap wrapper".split())
_NUMBER = re.compile(r"\d+")
_HAS = re.compile(r"(?<!\S)(has|no|with|without)[-_]\S*")


class Node:
    """An element of a page with the text of its own blocks; ``children`` are those that hold text."""

    __slots__ = ("path", "tag", "parent", "children", "text", "hidden", "article", "furniture", "part", "leads", "size", "out", "doubtful")

    def __init__(self, path: str, tag: str = "", parent: Node | None = None):
        self.path, self.tag, self.parent, self.children, self.text = path, tag, parent, [], []
        self.hidden = self.article = self.furniture = self.out = self.doubtful = False
        # The page falls into parts: articles, furniture and the rest. Those that lead may be its main part.
        self.part, self.leads, self.size = self, parent is None, 0


def _is_marked(marks: str, in_article: bool) -> bool:
    """Whether the class and id of an element mark it as furniture; an article's own headers are part of it."""
    names = [set(name.replace("_", "-").split("-")) for name in _HAS.sub("", marks).split()]
    if in_article:
        return any(name <= _MARKS | _PLAIN and name & _MARKS - {"header"} for name in names)
    return any(name & _MARKS for name in names)


def _digest(*parts: str) -> str:
    return hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).hexdigest()


class _Reader(HTMLParser):
    """Reads a page into its elements and its blocks of text, and tells which elements are furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("")]
        self.open = [self.nodes[0]]
        self.open_tags: dict[str, int] = defaultdict(int)
        self.words: list[tuple[Node, str]] = []
        self.blocks: list[list[tuple[Node, str]]] = []

    def _end_block(self) -> None:
        text = " ".join("".join(word for _, word in self.words).split())
        if text:
            self.blocks.append(self.words)
            node = next(node for node in reversed(self.open) if node.tag not in _INLINE)
            node.part.size += len(text)
            node.text.append(text)
            while node.parent and not (node.parent.children and node.parent.children[-1] is node):
                node.parent.children.append(node)
                node = node.parent
        self.words = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.words.append((self.open[-1], " "))
        if tag == "body" or self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close("head", ())
        if tag not in _INLINE:
            self._end_block()
            if tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                self._close(tag, ("ul", "ol", "table", "dl", "select"))
            else:
                self._close("p", ("table", "button"))
        if tag in _VOID:
            return
        marks = " ".join(str(value or "") for name, value in attrs if name in ("class", "id")).lower()
        above = self.open[-1]
        # Numbers, and the classes of a whole page or article, differ between pages of one template.
        kind = "" if tag in _WHOLE else _NUMBER.sub("", marks)
        start = above.path if len(above.path) <= _MAX_PATH else f"#{_digest(above.path)}"
        node = Node(f"{start}/{tag}.{kind}" if kind else f"{start}/{tag}", tag, above)
        marked = bool(marks) and _is_marked(marks, above.article)
        node.doubtful = above.article and not marked and bool(marks) and _is_marked(marks, False)
        node.hidden = above.hidden or tag in _HIDDEN
        node.article = above.article or tag in _ARTICLE
        node.furniture = tag in _FURNITURE and not (above.article and tag == "header") or marked and tag not in _WHOLE
        if tag in _ARTICLE:
            node.leads = not marked
        elif not node.furniture:
            node.part = above.part
        if tag == "h1" and not node.hidden:
            node.part.leads = True
        self.nodes.append(node)
        self.open.append(node)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        self._close(tag, ())

    def _close(self, tag: str, within: tuple[str, ...]) -> None:
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                for node in self.open[depth:]:
                    self.open_tags[node.tag] -= 1
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._close("head", ())
        if not self.open[-1].hidden:
            self.words.append((self.open[-1], data))

    def finish(self, html: str) -> _Reader:
        """Read ``html``. What holds the page's main part, or one half as long, is no furniture."""
        self.feed(html)
        self.close()
        self._end_block()
        if any(node.doubtful for node in self.nodes):
            self._drop_link_lists()
        leading = [node for node in self.nodes if node.leads and node.size]
        self.main = max(leading, key=lambda node: node.size, default=self.nodes[0])
        for node in leading:
            if 2 * node.size >= self.main.size:
                while node:
                    node.furniture, node = False, node.parent
        return self

    def _drop_link_lists(self) -> None:
        """Inside an article, a mark among other words counts only on elements that are mostly links."""
        sizes = {id(node): [0, 0] for node in self.nodes}
        for node, word in (word for block in self.blocks for word in block):
            sizes[id(node)][0] += len(word)
        for node in reversed(self.nodes[1:]):
            text, links = sizes[id(node)]
            links = text if node.tag == "a" else links
            node.furniture |= node.doubtful and 2 * links > text
            above = sizes[id(node.parent)]
            above[0], above[1] = above[0] + text, above[1] + links

    def main_part(self) -> str:
        """The text of the page's main part alone."""
        return "\n".join(text for node in self.nodes if node.part is self.main for text in node.text)

    def texts(self, template: frozenset[str] = frozenset()) -> list[str]:
        """The blocks of text outside furniture and ``template`` paths."""
        for node in self.nodes[1:]:
            node.out = node.parent.out or node.furniture or node.path in template
        found = (" ".join("".join(word for node, word in block if not node.out).split()) for block in self.blocks)
        return [text for text in found if text]


def page_tree(html: str) -> Node:
    """The elements of a page that hold text."""
    return _Reader().finish(html).nodes[0]


def _below(tree: Node) -> list[Node]:
    """An element and all in it, parents first."""
    found = [tree]
    for node in found:
        found += node.children
    return found


class _Shapes:
    """Subtrees by their shape: those with the same paths throughout are one, and each pair is matched once."""

    def __init__(self):
        self.number: dict[tuple, int] = {}
        self.path, self.children, self.size = [], [], []
        self.weights: dict[tuple[int, int], int] = {}
        self.traces: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def of(self, tree: Node) -> dict[int, int]:
        """The shape of every element of a tree, by the element's ``id``."""
        shape = {}
        for node in reversed(_below(tree)):
            key = node.path, tuple(shape[id(child)] for child in node.children)
            if key not in self.number:
                self.number[key] = len(self.path)
                self.path.append(key[0])
                self.children.append(key[1])
                self.size.append(1 + sum(self.size[child] for child in key[1]))
            shape[id(node)] = self.number[key]
        return shape

    def _weight(self, x: int, y: int) -> int | None:
        """Elements in the largest alignment of two shapes; nothing if it isn't known yet."""
        return self.size[x] if x == y else 0 if self.path[x] != self.path[y] else self.weights.get((x, y))

    def match(self, x: int, y: int) -> int:
        """Simple tree matching, from the leaves up without recursion."""
        waiting = [(x, y)]
        while waiting:
            pair = waiting[-1]
            if self._weight(*pair) is None:
                pairs = {(a, b) for a in set(self.children[pair[0]]) for b in set(self.children[pair[1]])}
                unknown = [p for p in pairs if self._weight(*p) is None]
                if unknown:
                    waiting += unknown
                    continue
                self.traces[pair] = self._align(self.children[pair[0]], self.children[pair[1]])
                self.weights[pair] = 1 + sum(self._weight(self.children[pair[0]][i], self.children[pair[1]][j]) for i, j in self.traces[pair])
            waiting.pop()
        return self._weight(x, y)

    def _align(self, xs: tuple[int, ...], ys: tuple[int, ...]) -> list[tuple[int, int]]:
        """Positions of the best order-keeping alignment of two lists of shapes."""
        start, end = 0, 0
        shorter = min(len(xs), len(ys))
        while start < shorter and xs[start] == ys[start]:
            start += 1
        while end < shorter - start and xs[-1 - end] == ys[-1 - end]:
            end += 1
        pairs = [(i, i) for i in range(start)]
        for low in range(start, shorter - end, _ALIGNED_CHILDREN):
            stop = lambda items: len(items) - end if low + _ALIGNED_CHILDREN >= shorter - end else low + _ALIGNED_CHILDREN
            piece = [items[low : min(stop(items), low + 2 * _ALIGNED_CHILDREN)] for items in (xs, ys)]
            pairs += [(low + i, low + j) for i, j in self._align_piece(*piece)]
        return pairs + [(len(xs) - n, len(ys) - n) for n in range(end, 0, -1)]

    def _align_piece(self, xs: tuple[int, ...], ys: tuple[int, ...]) -> list[tuple[int, int]]:
        kinds, place = np.unique(ys, return_inverse=True)
        weights = {x: np.array([self._weight(x, int(y)) for y in kinds], dtype=np.int32)[place] for x in set(xs)}
        above, ups, lefts = np.zeros(len(ys) + 1, dtype=np.int32), [], []
        for x in xs:
            row = np.zeros_like(above)
            row[1:] = np.maximum.accumulate(np.maximum(above[1:], above[:-1] + weights[x]))
            # To trace the alignment, one bit per step is enough: whether it comes from above, or from the left.
            ups.append(np.packbits(row == above))
            lefts.append(np.packbits(row[1:] == row[:-1]))
            above = row
        bit = lambda bits, n: bits[n >> 3] >> (7 - (n & 7)) & 1
        pairs, i, j = [], len(xs), len(ys)
        while i and j:
            if bit(ups[i - 1], j):
                i -= 1
            elif bit(lefts[i - 1], j - 1):
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
        return pairs[::-1]


def match_trees(a: Node, b: Node, shapes: _Shapes | None = None) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest order-keeping alignment of equal paths, and its pairs."""
    shapes = shapes or _Shapes()
    of_a, of_b = shapes.of(a), shapes.of(b)
    size = shapes.match(of_a[id(a)], of_b[id(b)])
    pairs = [(a, b)] if size else []
    for x, y in pairs:
        pair = of_a[id(x)], of_b[id(y)]
        trace = [(i, i) for i in range(len(x.children))] if pair[0] == pair[1] else shapes.traces[pair]
        pairs += [(x.children[i], y.children[j]) for i, j in trace]
    return size, pairs


def _text_digests(tree: Node, digest: Callable = _digest) -> dict[int, str | int]:
    """A hash of all text in each element of a tree, by the element's ``id``."""
    found = {}
    for node in reversed(_below(tree)):
        found[id(node)] = digest(*node.text, *(found[id(child)] for child in node.children))
    return found


def induce_wrapper(pages: list[str]) -> list[str]:
    """Paths of elements that may be template: all pages aligned with another of their layout have the same text there.

    This holds inside articles as well, but a heading or other label there is template only
    together with the element around it. Pages whose main part has the same text are copies
    and count once, whatever stands around it. Pages with the same elements around their
    main part have one layout.
    """
    trees = {page.main_part(): page for html in dict.fromkeys(pages) for page in [_Reader().finish(html)]}.values()
    layouts = defaultdict(list)
    for page in trees:
        layouts[page.main.path].append(page.nodes[0])
    same, seen, shapes = defaultdict(int), defaultdict(int), _Shapes()
    here = lambda *parts: hash(parts)  # the hashes are compared in this process only
    for first, *others in layouts.values():
        texts = _text_digests(first, here)
        for tree in others:
            other_texts = _text_digests(tree, here)
            for a, b in match_trees(first, tree, shapes)[1]:
                if not (a.article and a.tag in _LABELS):
                    seen[a.path] += 1
                    same[a.path] += texts[id(a)] == other_texts[id(b)]
    return sorted(p for p, n in seen.items() if n >= SAME_PAGES - 1 and same[p] == n)


def texts_at(html: str, paths: frozenset[str]) -> tuple[str, dict[str, str]]:
    """A hash of a page's main part, and those of ``paths`` that hold text there with a hash of their different texts."""
    page, found = _Reader().finish(html), defaultdict(dict)
    texts = _text_digests(page.nodes[0])
    for node in page.nodes:
        if node.path in paths and id(node) in texts:
            found[node.path][texts[id(node)]] = None
    return _digest(page.main_part()), {path: _digest(*seen) for path, seen in found.items()}


def main_text(html: str | None, template: list[str] | None = None) -> str:
    """The content blocks of a page, each on a line of its own."""
    return "\n".join(_Reader().finish(html or "").texts(frozenset(template or ())))


def _join_hint(frame: DataFrame, text: str) -> DataFrame:
    """``frame`` marked for broadcast if its rows with their ``text`` are small; written out first, so measuring is cheap."""
    frame = frame.checkpoint()
    size = frame.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 100)).first()[0]
    return F.broadcast(frame) if (size or 0) <= MAX_BROADCAST_BYTES else frame


def host_wrappers(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """One row per host that has a template, with its ``template`` paths as a JSON list.

    All pages of a host are dealt into small groups, each of which is aligned and proposes
    paths. Those are template whose text is the same on all of the host's different pages
    that have them.
    """
    rows = pages.select(F.coalesce(url_parts(F.col(url_col))[0], F.lit("")).alias("host"), F.col(html_col).alias("html")).where("html <> ''")
    hosts = _join_hint(rows.groupBy("host").agg(F.greatest(F.floor(F.count("*") / ALIGNED_PAGES), F.lit(1)).alias("groups")), "host")
    dealt = rows.join(hosts, "host").withColumn("part", F.floor(F.rand(7) * F.col("groups")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (host, _), group in groupby(texts, key=lambda row: row[:2]):
            found = induce_wrapper([html for _, _, html in group])
            if found:
                yield pa.RecordBatch.from_pydict({"host": [host] * len(found), "path": found})

    in_groups = dealt.repartition("host", "part").sortWithinPartitions("host", "part").select("host", "part", "html")
    paths = in_groups.mapInArrow(learn, "host string, path string").distinct()
    proposed = _join_hint(paths.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list("path"))).alias("template")), "template")

    @F.pandas_udf("main string, held array<struct<path: string, text: string>>")
    def held(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for html, templates in batches:
            known = {t: frozenset(json.loads(t)) for t in set(templates)}
            found = [texts_at(h, known[t]) for h, t in zip(html, templates)]
            yield pd.DataFrame({"main": [main for main, _ in found], "held": [[{"path": p, "text": t} for p, t in at.items()] for _, at in found]})

    found = rows.join(proposed, "host").select("host", held("html", "template").alias("page")).select("host", "page.main", F.inline("page.held"))
    # Pages with the same main part are copies of one page.
    texts = found.distinct().groupBy("host", "path", "text").agg(F.count("*").alias("pages"))
    shares = texts.groupBy("host", "path").agg(F.max("pages").alias("same"), F.sum("pages").alias("all"))
    fixed = shares.where((F.col("same") >= SAME_PAGES) & (F.col("same") == F.col("all")))
    return fixed.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list("path"))).alias("template"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and the main ``text`` of every page.

    A null or empty page gives an empty text. Pages without a host share one wrapper, a
    host with fewer than three different pages has no template beyond page furniture.
    Repeated rows each give a row; an empty table gives none.
    """
    wrappers = _join_hint(host_wrappers(pages, html_col, url_col), "template")

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = {None: []}
        for html, templates in batches:
            known |= {t: json.loads(t) for t in set(templates.dropna()) - known.keys()}
            yield pd.Series([main_text(h, known[t]) for h, t in zip(html, templates)], dtype="object")

    rows = pages.select(id_col, url_col, F.col(html_col).alias("page_html"), F.coalesce(url_parts(F.col(url_col))[0], F.lit("")).alias("page_host"))
    joined = rows.join(wrappers, rows["page_host"] == wrappers["host"], "left")
    return joined.select(rows[id_col], rows[url_col], read("page_html", "template").alias("text"))
