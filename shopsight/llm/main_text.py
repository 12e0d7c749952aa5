"""Extracts the main text of web pages with a graphical model over the page's tree.

Every block element is main text, something else, or a frame that holds both.
How likely each is depends on the element itself (its tag, the words of its
class, id and role, its paragraphs, the share of its text in links) and on its parent: what is
inside the main text mostly belongs to it, while a frame may hold anything.
Messages passed from the leaves up and from the root down give each element's
probabilities in view of the whole page.  All probabilities are counted on labelled pages, in which
``data-main="1"`` or ``"0"`` says what an element and all below it are.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import read_table, some_of

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|iframe|svg|textarea|title|select|object"
#: The attributes of a tag.  A quote opens a value only right after "="; elsewhere it is a character like any other.
ATTRIBUTES = r"""(?:[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)?+)*+"""
TOKEN = re.compile(
    # an svg element may close itself; on the other silent ones the slash means nothing
    rf"""<(?:!--.*?(?:--!?>|\Z)|svg(?=[\s/]){ATTRIBUTES}[\s/]*/>"""
    rf"""|({SILENT})(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*(?:>|\Z)|\Z)"""
    rf"""|(/?)([a-z][^\s/>]*+)({ATTRIBUTES}[\s/]*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                       re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+")
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening element ends, if open: its own like, up to the element that bounds them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
OTHER, MAIN, FRAME = KINDS = (0, 1, 2)
SMOOTHING = 0.5
#: Labelled pages that training reads, about; all if there are fewer.
TRAINING_PAGES = 10_000


@dataclass(slots=True)
class Element:
    """A block element: its parent's place in the page, its features and its own text."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    label: int | None = None
    length: int = 0
    linked: int = 0
    paragraphs: int = 0

    def features(self) -> list[str]:
        out = [f"<{self.tag}>", *self.names, f"paragraphs {min(self.paragraphs, 2)}"]
        if self.length:
            out.append(f"links {4 * self.linked // self.length}")
        return out


@dataclass
class Page:
    """The elements of a page, parents first, and its runs of text with the element that each is in."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """The tree of ``html``, whose tags may be unclosed or misplaced."""
    page, open_, text, link, at = Page(), [0], [], 0, 0
    elements = page.elements
    # for each tag, where its open elements stand in open_
    depths: dict[str, list[int]] = defaultdict(list)

    def add(raw: str) -> None:
        raw = unescape(raw) if "&" in raw else raw
        text.append(raw)
        if raw and not raw.isspace():
            elements[open_[-1]].length += len(raw)
            elements[open_[-1]].linked += len(raw) * link

    def end_block() -> None:
        if text:
            if line := " ".join("".join(text).split()):
                page.blocks.append((open_[-1], line))
            text.clear()

    def cut(depth: int) -> None:
        while len(open_) > depth:
            depths[elements[open_.pop()].tag].pop()

    def close(tags: set[str], bounds: set[str]) -> None:
        """Closes the outermost open element of ``tags`` above the nearest of ``bounds``."""
        bound = max((depths[tag][-1] for tag in bounds if depths[tag]), default=0)
        above = [depths[tag][bisect(depths[tag], bound)] for tag in tags if depths[tag] and depths[tag][-1] > bound]
        if above:
            cut(min(above))

    for match in TOKEN.finditer(html):
        if match.start() > at:
            add(html[at:match.start()])
        at = match.end()
        ending, tag, attributes = match[2], (match[3] or "").lower(), match[4]
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag in INLINE:
            if tag == "a":
                link = not ending
        else:
            end_block()
            link = 0
            if ending:
                if depths[tag]:
                    cut(depths[tag][-1])
                continue
            if elements[open_[-1]].tag == "p":
                cut(len(open_) - 1)
            if tag in ENDS:
                close(*ENDS[tag])
            if tag in ("html", "body"):
                continue
            found = {}
            if "=" in attributes:
                found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
            label = found.pop("data-main", None)
            names = tuple({x.lower() for value in found.values() for x in NAME_PART.findall(value)})
            elements.append(Element(tag, open_[-1], names, int(label) if label in ("0", "1") else None))
            elements[open_[-1]].paragraphs += tag == "p"
            if tag not in EMPTY:
                depths[tag].append(len(open_))
                open_.append(len(elements) - 1)
    if at < len(html):
        add(html[at:])
    end_block()
    return page


class Model:
    """How likely elements of each kind have a feature, and children of each kind."""

    def __init__(self, counts: dict[str, tuple[int, int, int]]):
        """``counts[name]`` is how many elements of each kind have the feature.

        ``counts[">0"]`` to ``counts[">2"]`` are the kinds of the children of each kind.
        """
        counts = dict(counts)
        self.steps = []
        for kind in KINDS:
            children = [n + SMOOTHING for n in counts.pop(f">{kind}", (0, 0, 0))]
            self.steps.append(tuple(n / sum(children) for n in children))
        sizes = [sum(c[kind] for name, c in counts.items() if name[0] == "<") + 1 for kind in KINDS]
        # what is added to a count grows with the kind's size, so that rare kinds do not claim unseen features
        self.features = {name: tuple(math.log(n / size + SMOOTHING / sum(sizes)) for n, size in zip(own, sizes))
                         for name, own in counts.items()}

    def view(self, element: Element) -> tuple[float, float, float]:
        """How well the element's own features fit each kind; the best fit is 1."""
        a = b = c = 0.0
        for name in element.features():
            if found := self.features.get(name):
                a, b, c = a + found[0], b + found[1], c + found[2]
        most = max(a, b, c)
        return math.exp(max(a - most, -30)), math.exp(max(b - most, -30)), math.exp(max(c - most, -30))

    def kinds(self, page: Page) -> list[tuple[float, float, float]]:
        """The probabilities of each element's kinds, by sum-product messages over the tree."""
        elements = page.elements
        (p00, p01, p02), (p10, p11, p12), (p20, p21, p22) = self.steps
        beliefs = [self.view(element) for element in elements]
        beliefs[0] = (SMOOTHING / 10, SMOOTHING / 10, 1.0)
        up = [(1.0, 1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            a, b, c = beliefs[i]
            x, y, z = p00 * a + p01 * b + p02 * c, p10 * a + p11 * b + p12 * c, p20 * a + p21 * b + p22 * c
            total = x + y + z
            up[i] = x, y, z = x / total, y / total, z / total
            a, b, c = beliefs[elements[i].parent]
            a, b, c = a * x, b * y, c * z
            total = a + b + c
            # a kind that looks impossible now may still be saved by the rest of the page
            beliefs[elements[i].parent] = max(a / total, 1e-200), max(b / total, 1e-200), max(c / total, 1e-200)
        for i in range(1, len(elements)):
            (a, b, c), (x, y, z) = beliefs[elements[i].parent], up[i]
            x, y, z = a / x, b / y, c / z  # what the parent believes without this child
            a, b, c = beliefs[i]
            a, b, c = (a * (p00 * x + p10 * y + p20 * z), b * (p01 * x + p11 * y + p21 * z),
                       c * (p02 * x + p12 * y + p22 * z))
            total = a + b + c
            beliefs[i] = max(a / total, 1e-200), max(b / total, 1e-200), max(c / total, 1e-200)
        return beliefs

    def extract(self, html: str | None) -> str:
        page = parse_page(html or "")
        kinds = self.kinds(page)
        return "\n".join(line for i, line in page.blocks if kinds[i][MAIN] >= kinds[i][OTHER])


def page_counts(html: str) -> Iterator[tuple[str, int]]:
    """(feature, kind) of every element, and (">" and the parent's kind, kind).

    An element without a label is what its parent is; if no label is above it, it is a frame.
    """
    elements = parse_page(html).elements
    elements[0].label = FRAME
    for element in elements[1:]:
        before = elements[element.parent].label
        if element.label is None:
            element.label = before
        yield from ((name, element.label) for name in element.features())
        yield f">{before}", element.label


def train(pages: DataFrame, most: int = TRAINING_PAGES) -> Model:
    """A model from about ``most`` labelled pages, chosen by a hash of the column ``html``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter(x for batch in batches for html in batch["html"] if html for x in page_counts(html))
        yield pd.DataFrame([(*x, n) for x, n in counts.items()], columns=["name", "label", "n"])

    counts = some_of(pages.select("html"), "html", most).mapInPandas(count, "name string, label int, n long").groupBy("name").agg(
        *(F.sum(F.when(F.col("label") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in KINDS))
    return Model({row["name"]: (row["n0"], row["n1"], row["n2"]) for row in counts.collect()})


def labelled_pages(spark: SparkSession) -> DataFrame:
    """The labelled pages that come with the library; they were written for it."""
    pages = files("shopsight.llm").joinpath("labelled_pages.html").read_text("utf-8").split("<!-- page -->")
    return spark.createDataFrame([(page,) for page in pages if page.strip()], "html string")


def extract_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks.  NULL or empty html, and pages
    without main text, give the empty text.  An input column ``text`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(model.extract)

    # or else a later filter on the text would extract it a second time
    return pages.withColumn("text", extract.asNondeterministic()("html"))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train(labelled_pages(spark))).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
