"""Extract the main text of web pages by wrapper induction.

Pages of one host come from the same template. Each page's tree is aligned with reference pages of its host by
simple tree matching: text that stands in the same node of different articles is template, the rest is content.
A marked article says where on the page the content is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskmart.sources.tables import materialise, table_path

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg iframe object canvas".split())
FURNITURE = frozenset("nav header footer aside form menu dialog button select".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu "
    "modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)
# Words that mark comments and adverts in longer names too, as in "user-comments" or "ad-slot".
TELLING_WORDS = frozenset("ad ads advert advertisement comment comments newsletter sponsored".split())
LAYOUT_WORDS = frozenset("has hide is no show with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold the article, whatever their names say about the page's layout.
NEVER_FURNITURE = frozenset("html body main article".split())
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul".split()
)
SAME_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}
REFERENCES = 3
# Lists of siblings with more possible pairs than this are first matched at their equal ends, and the rest in numpy.
LONG_LISTS = 1_600
KEPT_TREES_LENGTH = 2_000_000  # characters of html


def names_furniture(name: str) -> bool:
    """Whether a class, id or role stands for page furniture. "has-comments" speaks of the layout around it."""
    words = name.replace("_", "-").split("-")
    return name in FURNITURE_NAMES or (words[0] not in LAYOUT_WORDS and not TELLING_WORDS.isdisjoint(words))


class Node:
    """An element with its children; texts are strings among them."""

    def __init__(self, tag: str, names: frozenset[str] = frozenset()):
        self.tag, self.names, self.children = tag, names, []
        self._parts: tuple[str, list[Node]] | None = None

    def is_furniture(self) -> bool:
        return self.tag in FURNITURE or (self.tag not in NEVER_FURNITURE and any(map(names_furniture, self.names)))

    def parts(self) -> tuple[str, list[Node]]:
        """The element's own text, inline elements included, and the visible blocks directly below it."""
        if self._parts is None:
            text, below, waiting = [], [], self.children[::-1]
            while waiting:
                at = waiting.pop()
                if isinstance(at, str):
                    text.append(at)
                elif at.tag == "br":
                    text.append(" ")
                elif at.tag in HIDDEN or at.is_furniture():
                    continue
                elif at.tag in INLINE:
                    waiting += reversed(at.children)
                else:
                    text.append(" ")
                    below.append(at)
            self._parts = " ".join("".join(text).split()), below
        return self._parts


class TreeBuilder(HTMLParser):
    """Builds a tree the forgiving way browsers do: paragraphs and list items close themselves."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.feed(html)
        self.close()

    def _close_until(self, tags: set[str] | frozenset[str], scope: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_PARAGRAPH:
            self._close_until({"p"}, {"td", "th", "button", "object"})
        elif tag in SAME_KIND:
            self._close_until(SAME_KIND[tag], SCOPES[tag])
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        node = Node(tag, frozenset(names.lower().split()))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close_until({tag}, set())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def find_articles(node: Node) -> list[Node]:
    """Outermost marked articles outside of page furniture, in page order."""
    found, waiting = [], [node]
    while waiting:
        at = waiting.pop()
        if at.tag in HIDDEN or at.is_furniture():
            continue
        if at.tag in ("article", "main"):
            found.append(at)
        else:
            waiting += [child for child in reversed(at.children) if isinstance(child, Node)]
    return found


def blocks(root: Node, template: set[int]) -> list[str]:
    """Texts of the blocks below ``root``, without hidden elements, furniture and the own text of template nodes."""
    found, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    waiting: list[Node | str | None] = [root]
    while waiting:
        at = waiting.pop()
        if at is None:
            end_block()
        elif isinstance(at, str):
            line.append(at)
        elif at.tag == "br":
            line.append(" ")
        elif at.tag not in HIDDEN and (at is root or not at.is_furniture()):
            inline = at.tag in INLINE
            if not inline:
                end_block()
                waiting.append(None)
            waiting += reversed(at.parts()[1] if id(at) in template else at.children)
    end_block()
    return found


class Kinds:
    """Numbers for the subtrees of two pages; equal ones share a number. Texts that only one page holds count as none."""

    def __init__(self, page: Node, reference: Node):
        both = [below_first(page), below_first(reference)]
        shared = set.intersection(*[{node.parts()[0] for node in order} for order in both]) - {""}
        texts = {text: i for i, text in enumerate(shared, 1)}
        tags: dict[str, int] = {}
        self.of: dict[int, int] = {}  # by the node's id()
        self.tags: list[int] = []
        self.texts: list[int] = []  # 0 for none
        self.below: list[tuple[int, ...]] = []
        self.sizes: list[int] = []  # when matched with an equal subtree
        known: dict[tuple[int, int, tuple[int, ...]], int] = {}
        for node in both[0] + both[1]:
            text, below = node.parts()
            tag = tags.setdefault(node.tag, len(tags))
            key = tag, texts.get(text, 0), tuple(self.of[id(child)] for child in below)
            if key not in known:
                known[key] = len(known)
                self.tags.append(key[0])
                self.texts.append(key[1])
                self.below.append(key[2])
                self.sizes.append((2 if key[1] else 1) + sum(self.sizes[child] for child in key[2]))
            self.of[id(node)] = known[key]

    def own_size(self, x: int, y: int) -> int:
        return 2 if self.texts[x] and self.texts[x] == self.texts[y] else 1


def below_first(root: Node) -> list[Node]:
    """The visible blocks at or below ``root``, each after those below it."""
    order, waiting = [], [root]
    while waiting:
        order.append(waiting.pop())
        waiting += order[-1].parts()[1]
    return order[::-1]


def equal_ends(left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, int]:
    """How many siblings are equal at the start and, of the rest, at the end of two long lists.

    No other partner makes a larger pair than an equal one, so these can be matched right away.
    """
    most = min(len(left), len(right))
    if len(left) * len(right) <= LONG_LISTS:
        return 0, 0
    start = next((i for i in range(most) if left[i] != right[i]), most)
    return start, next((i for i in range(most - start) if left[-1 - i] != right[-1 - i]), most - start)


def match_siblings(sizes: Iterator[np.ndarray | list[int]], m: int) -> tuple[list[tuple[int, int]], int]:
    """The pairs of siblings, in order on both sides, whose sizes add up to most, and that sum.

    ``sizes`` has, for each sibling on the left, the sizes of its pairs with the ``m`` on the right, 0 for no pair.
    """
    best, steps = np.zeros(m + 1, np.int64), []
    for row in sizes if m else ():
        before, best = best, best.copy()
        np.maximum(best[1:], before[:-1] + row, out=best[1:])
        np.maximum.accumulate(best, out=best)
        # One bit a pair keeps the way back small for lists of thousands.
        steps.append((np.packbits(best[1:] == before[1:]), np.packbits(best[1:] == best[:-1])))
    matched, j = [], m
    for i in range(len(steps) - 1, -1, -1):
        skip_left, skip_right = (np.unpackbits(bits, count=m) for bits in steps[i])
        while j and not skip_left[j - 1]:
            j -= 1
            if not skip_right[j]:
                matched.append((i, j))
                break
    return matched, int(best[-1])


def align(page: Node, reference: Node) -> Iterator[tuple[Node, Node]]:
    """Pairs of nodes matched by simple tree matching, which keeps parents and the order of siblings.

    A pair of equal texts counts twice, so a repeated text finds its counterpart among siblings of the same kind.
    All siblings are compared, but equal subtrees only once, so long lists of similar items stay affordable.
    """
    kinds = Kinds(page, reference)
    below, tags = kinds.below, kinds.tags
    sizes: dict[tuple[int, int], int] = {}
    pairs: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def size_of(x: int, y: int) -> int:
        if tags[x] != tags[y]:
            return 0
        return kinds.sizes[x] if x == y else sizes[x, y] if below[x] and below[y] else kinds.own_size(x, y)

    def rows(left: tuple[int, ...], right: tuple[int, ...]) -> Iterator[np.ndarray | list[int]]:
        if len(left) * len(right) <= LONG_LISTS:
            yield from ([size_of(x, y) for y in right] for x in left)
            return
        tag, text = np.array([tags[y] for y in right]), np.array([kinds.texts[y] for y in right])
        at = [j for j, y in enumerate(right) if below[y]]
        inner = {y: i for i, y in enumerate(dict.fromkeys(right[j] for j in at))}
        kind = np.array([inner[right[j]] for j in at], np.int64)
        for x in left:
            row = (tag == tags[x]) * (1 + ((text == kinds.texts[x]) & (text > 0)))
            if below[x] and at:
                row[at] = np.array([size_of(x, y) for y in inner])[kind]
            yield row

    top = kinds.of[id(page)], kinds.of[id(reference)]
    waiting = [top]
    while waiting:
        a, b = waiting[-1]
        start, end = equal_ends(below[a], below[b])
        left, right = below[a][start : len(below[a]) - end], below[b][start : len(below[b]) - end]
        inner = [
            (x, y) for x in set(left) if below[x] for y in set(right)
            if x != y and tags[x] == tags[y] and below[y] and (x, y) not in sizes
        ]
        if inner:
            waiting += inner
            continue
        waiting.pop()
        if (a, b) in sizes:
            continue
        matched, size = match_siblings(rows(left, right), len(right))
        ends = [(i, i) for i in range(start)] + [(len(below[a]) - i, len(below[b]) - i) for i in range(1, end + 1)]
        pairs[a, b] = [(i + start, j + start) for i, j in matched] + ends
        sizes[a, b] = size + sum(kinds.sizes[below[a][i]] for i, _ in ends) + kinds.own_size(a, b)

    found = [(page, reference)]
    while found:
        x, y = found.pop()
        yield x, y
        (_, left), (_, right) = x.parts(), y.parts()
        a, b = kinds.of[id(x)], kinds.of[id(y)]
        found += zip(left, right, strict=True) if a == b else ((left[i], right[j]) for i, j in pairs.get((a, b), ()))


def text_lengths(roots: list[Node]) -> dict[int, int]:
    """Length of the own text of every visible block at or below ``roots``."""
    lengths, waiting = {}, list(roots)
    while waiting:
        at = waiting.pop()
        text, below = at.parts()
        lengths[id(at)] = len(text)
        waiting += below
    return lengths


def template_nodes(root: Node, content: list[Node], references: list[Node]) -> set[int]:
    """Nodes whose own text also stands in different articles of the host: in two, or in the only one there is.

    A reference is a copy of the same article, and says nothing about the template, if it shares half or more of
    the text in ``content`` that is not on all references. With a single reference all text there counts.
    """
    shared = [{id(a) for a, b in align(root, other) if a.parts()[0] and a.parts()[0] == b.parts()[0]} for other in references]
    everywhere = set.intersection(*shared) if len(shared) > 1 else set()
    own = {node: length for node, length in text_lengths(content).items() if node not in everywhere}
    different = [same for same in shared if 2 * sum(own.get(node, 0) for node in same) < sum(own.values())]
    held = Counter(node for same in different for node in same)
    return {node for node, n in held.items() if n >= min(2, len(different))}


def keep_headings(articles: list[Node], template: set[int]) -> None:
    """Take headings between varying blocks of a marked article out of ``template``: recipes all have "Ingredients"."""
    for article in articles:
        order, waiting = [], [article]
        while waiting:
            at = waiting.pop()
            text, below = at.parts()
            if text:
                order.append(at)
            waiting += reversed(below)
        varying = [i for i, node in enumerate(order) if id(node) not in template]
        if varying:
            template -= {id(node) for node in order[varying[0] : varying[-1]] if node.tag in HEADINGS}


def main_text(html: str, references: list[str], trees: dict[str, Node] | None = None) -> str:
    """What the page doesn't share with other articles of its host, from its marked article if that holds any.

    ``trees`` keeps the references' trees from one page to the next.
    """
    root = TreeBuilder(html).root
    articles = find_articles(root)
    trees = {} if trees is None else trees
    others = []
    for other in references:
        if other != html:
            others.append(trees.get(other) or TreeBuilder(other).root)
            trees[other] = others[-1]
    if sum(map(len, trees)) > KEPT_TREES_LENGTH:
        trees.clear()
    template = template_nodes(root, articles or [root], others)
    keep_headings(articles, template)
    marked = [text for article in articles for text in blocks(article, template)]
    return "\n".join(marked or blocks(root, template))


def reference_pages(rows: DataFrame, html: str) -> DataFrame:
    """``host`` and ``references``, up to REFERENCES different pages of it, chosen by a hash of their html."""
    source = F.col("row").getField(html)
    # Chosen by hashes alone, and stored, so that only the chosen pages' html is moved.
    hashes = rows.where(source != "").select("host", F.xxhash64(source).alias("digest")).distinct()
    place = F.row_number().over(Window.partitionBy("host").orderBy("digest"))
    chosen, _ = materialise(hashes.withColumn("place", place).where(F.col("place") <= REFERENCES).select("host", "digest"))
    found = rows.select("host", F.xxhash64(source).alias("digest"), source.alias("html")).join(chosen, ["host", "digest"])
    return found.groupBy("host", "digest").agg(F.min("html").alias("html")).groupBy("host").agg(
        F.sort_array(F.collect_list("html")).alias("references"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Return ``row`` (the input's columns) and ``text``, the main text, one line per block; empty if there is none.

    A page is aligned with up to three other pages of its host. A page whose address is NULL or names no host is
    aligned with others of that kind; a host's only page has no template, nor have two that share half of their
    text, which may be copies of one article. NULL html gives an empty text. White space inside a block, no-break spaces included, becomes one space.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit("")).alias("host")
    rows = pages.select(F.struct("*").alias("row"), host)
    # Stored first: were both sides of the join planned from one shuffle, a large host could not be split.
    references, _ = materialise(reference_pages(rows, html))
    shape = rows.select("row").schema.simpleString()[len("struct<") : -1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, Node] = {}
        for batch in batches:
            texts = [
                main_text(page.as_py() or "", [other for other in others.as_py() or () if other], trees)
                for page, others in zip(batch.column(0).field(html), batch.column(1), strict=True)
            ] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    return rows.join(references, "host", "left").select("row", "references").mapInArrow(run, f"{shape}, text: string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_main_text(spark.read.parquet(table_path(source_dir, "pages")).select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
