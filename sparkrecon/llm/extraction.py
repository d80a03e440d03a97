"""Main text of web pages by wrapper induction.

Pages of one host come from one template. The trees of all its pages are laid over a few model
pages by simple tree matching, which pairs as many places as possible in order. Where most
pages hold the same text, it belongs to the template; where texts vary, there is content.
Elements whose role is plain (menus, footers, adverts, forms, comments ...) are left out too, and
where a page marks its article, only that part is read.
"""

from __future__ import annotations

import marshal
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.llm.common import in_small_batches, stored
from sparkrecon.sources.tables import read_table

#: Model pages of a host, and pieces into which all that is done for a host is dealt.
MODELS, PIECES = 4, 32
#: What nests deeper is compared as part of the element at this depth.
DEEPEST = 100
#: A template's text stands on more than half of the pages of a model, and on so many.
FEWEST_PAGES = 3
#: In a marked article it takes nearly all of many pages, as articles may quote each other.
ARTICLE_PAGES, ARTICLE_SHARE = 10, 0.95

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split()
)
#: Elements that an open one of the same kind cannot hold.
NO_NESTING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that never show text of the page itself.
HIDDEN = frozenset("head script style noscript template iframe svg canvas object".split())
CHROME = frozenset("nav header footer aside form button select textarea dialog menu".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Class names and ids of what surrounds an article. Some words mean that only alone or before a word for a box.
CHROME_NAMES = re.compile(
    r"(?:^|\s)(?!(?:no|has|with|without)[_-])(?:[\w-]*[_-])?"
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|masthead|footer|"
    r"sidebar|widget|cookies?|popup|modal|newsletter|subscribe|disqus)(?:$|[\s_-])"
    r"|(?:^|\s)(?:(?:site|page|top|user|reader)[_-])?(?:header|notice|consent|share|sharing|social|related|comments?|replies)"
    r"(?:$|\s|[_-](?:area|articles|bar|box|buttons?|container|form|icons?|links?|list|media|posts|section|stories|thread|wrapper)(?:$|\s))",
    re.IGNORECASE,
)
MAIN_NAMES = re.compile(r"(?:^|\s)(?:article|post|entry|story)(?:[_-](?:body|content|text))?(?:$|\s)", re.IGNORECASE)


class Node:
    __slots__ = ("tag", "names", "role", "children", "holds_main")

    def __init__(self, tag: str, attributes: dict):
        self.tag, self.role = tag, attributes.get("role") or ""
        self.names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip()
        self.children: list[Node | str] = []
        self.holds_main = False

    @property
    def main(self) -> bool:
        return self.tag in ("article", "main") or self.role == "main" or bool(self.names and MAIN_NAMES.search(self.names))

    def chrome(self, in_main: bool) -> bool:
        """Whether this surrounds the text; nothing does that is, or holds, a marked article."""
        if self.tag in HIDDEN:
            return True
        if self.holds_main or self.tag in ("html", "body", "main", "article"):
            return False
        # The header of an article holds its headline.
        by_tag = self.tag in CHROME and not (in_main and self.tag == "header")
        return by_tag or self.role in CHROME_ROLES or bool(self.names and CHROME_NAMES.search(self.names))


class Tree(HTMLParser):
    """The element tree of a page, with the tags closed that authors leave open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("", {})
        self.open = [self.root]
        self.feed(html)
        self.close()

    def _end(self, tags: set | frozenset, barriers: frozenset) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, ENDS_PARAGRAPH - {"p"})
        if tag in NO_NESTING:
            self._end(NO_NESTING[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if node.main:
            for outer in reversed(self.open):
                if outer.holds_main:
                    break
                outer.holds_main = True
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def digest(*parts: str | int) -> int:
    """A number for a text or a place that is the same in every process."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(), digest_size=8).digest(), "big", signed=True)


#: A text block: the kinds of elements around it, its text, and whether it lies in a marked article.
Block = tuple[tuple[str, ...], str, bool]


def blocks(html: str | None) -> Iterator[Block]:
    """The text blocks of a page in order, without what surrounds its text by role."""
    line: list[str] = []
    path: tuple[str, ...] = ()
    inside = False

    def finished() -> Iterator[Block]:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            yield path, text, inside

    # A stack of its own, as pages nest deeper than calls may: elements, texts, and where a block ended.
    todo: list = [Tree(html or "").root]
    while todo:
        at = todo.pop()
        if isinstance(at, str):
            line.append(at)
        elif isinstance(at, tuple):
            yield from finished()
            path, inside = at
        elif at.tag == "br":
            line.append(" ")
        elif at.chrome(inside):
            if at.tag in ENDS_PARAGRAPH:
                yield from finished()
        elif at.tag in INLINE:
            todo += reversed(at.children)
        else:
            yield from finished()
            todo += [(path, inside), *reversed(at.children)]
            if len(path) < DEEPEST:
                path = (*path, f"{at.tag} {at.names}")
            inside = inside or at.main
    yield from finished()


#: One place of an outline: its number, digests of its texts, and the places below by kind.
#: All neighbours of one kind are one place.
Place = tuple[int, dict[int, bool], dict[str, "Place"]]


def outline(html: str | None) -> Place:
    """The places of a page at which text stands."""
    root: Place = (0, {}, {})
    for path, text, inside in blocks(html):
        at = root
        for kind in path:
            at = at[2].setdefault(kind, (digest(at[0], kind), {}, {}))
        at[1][digest(at[0], text)] = inside
    return root


def match(a: Place, b: Place) -> tuple[int, dict[int, bool]]:
    """Simple tree matching: the most pairs of places in order, and the texts equal in such a pair."""
    order = {kind: i for i, kind in enumerate(b[2])}
    pairs = [(order[kind], *match(below, b[2][kind])) for kind, below in a[2].items() if kind in order]
    # The heaviest choice of pairs that come in the same order on both sides.
    best: list[tuple[int, int]] = []
    for i, (place, size, _) in enumerate(pairs):
        best.append(max(((best[j][0] + size, j) for j in range(i) if pairs[j][0] < place), default=(size, -1)))
    total, equal = 1, {text: inside for text, inside in a[1].items() if text in b[1]}
    at = max(range(len(best)), key=lambda i: best[i][0], default=-1)
    total += best[at][0] if best else 0
    while at >= 0:
        equal |= pairs[at][2]
        at = best[at][1]
    return total, equal


#: A text that a page shares with model number ``model``.
ENTRY = T.StructType().add("model", T.IntegerType()).add("entry", T.LongType()).add("inside", T.BooleanType())


@lru_cache(maxsize=256)
def _loaded(data: bytes) -> Place:
    return marshal.loads(data)


@F.pandas_udf(T.BinaryType())
def outlines(pages: pd.Series) -> pd.Series:
    return pages.map(lambda html: marshal.dumps(outline(html)))


@F.pandas_udf(T.ArrayType(ENTRY))
def repeated(pages: pd.Series, models: pd.Series) -> pd.Series:
    """The texts that each page has at the same place as the model most like it; entry 0 is the page."""

    def compare(page: bytes, hosts: list[bytes]) -> list[tuple[int, int, bool]]:
        own = marshal.loads(page)
        found = [match(own, _loaded(bytes(model))) for model in hosts]
        best = max(range(len(found)), key=lambda i: found[i][0])
        return [(best, 0, False), *[(best, entry, inside) for entry, inside in found[best][1].items()]]

    return pd.Series([compare(page, hosts) for page, hosts in zip(pages, models, strict=True)])


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: the texts, with their places, that its pages have in common.

    ``pages`` has ``host`` and ``html``. Pages with equal outlines count once. A host's pages meet in
    no single task: a few of them serve as models for all, and what repeats is summed up by place.
    """
    shapes = pages.select("host", outlines("html").alias("shape")).withColumn("mark", F.xxhash64("shape"))
    shapes = stored(shapes.dropDuplicates(["host", "mark"]), "page_outlines")
    models = (
        shapes.groupBy("host", F.pmod("mark", F.lit(MODELS)).alias("model"))
        .agg(F.min_by("shape", "mark").alias("shape"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("shape")).alias("models"))
    )
    piece = F.pmod(F.shiftright("mark", 8), F.lit(PIECES)).alias("piece")
    met = shapes.select("host", piece, "shape").join(_in_pieces(models), ["host", "piece"])
    counts = met.select("host", F.inline(repeated("shape", "models"))).groupBy("host", "model", "entry", "inside").count()
    pages_of_model = F.max(F.when(F.col("entry") == 0, F.col("count"))).over(Window.partitionBy("host", "model"))
    share = F.col("count") / F.col("pages")
    common = F.when(F.col("inside"), (F.col("count") >= ARTICLE_PAGES) & (share >= ARTICLE_SHARE)).otherwise(
        (F.col("count") >= FEWEST_PAGES) & (share > 0.5)
    )
    found = counts.withColumn("pages", pages_of_model).where((F.col("entry") != 0) & common)
    return stored(found.groupBy("host").agg(F.collect_set("entry").alias("template")), "page_templates")


def _in_pieces(by_host: DataFrame) -> DataFrame:
    """A copy of each host's row for every piece of the host."""
    return by_host.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))


def main_text(html: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The main text of one page: its blocks that are not in the template, joined by an empty line."""
    numbers: dict[tuple[str, ...], int] = {(): 0}

    def number(path: tuple[str, ...]) -> int:
        known = next(i for i in range(len(path), -1, -1) if path[:i] in numbers)
        for i in range(known, len(path)):
            numbers[path[: i + 1]] = digest(numbers[path[:i]], path[i])
        return numbers[path]

    found = list(blocks(html))
    marked = any(inside for _, _, inside in found)
    kept = [(path, text) for path, text, inside in found if inside or not marked]
    return "\n\n".join(text for path, text in kept if not template or digest(number(path), text) not in template)


@F.pandas_udf(T.StringType())
def main_texts(pages: pd.Series, known: pd.Series) -> pd.Series:
    texts = [main_text(html, set() if t is None else set(t)) for html, t in zip(pages, known, strict=True)]
    return pd.Series(texts, dtype=object)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``row`` (the page with all its columns) and its main ``text``.

    ``pages`` has ``url`` and ``html``. NULL and empty pages have an empty text; repeated rows have
    equal texts and count once for the template. Pages without a host are aligned together. The
    time for a page grows with its length, however deep it nests.
    """
    in_small_batches(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    piece = F.pmod(F.xxhash64("url", "html"), F.lit(PIECES)).alias("piece")
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), piece)
    known = _in_pieces(templates(rows.select("host", "row.html")))
    return rows.join(known, ["host", "piece"], "left").select("row", main_texts("row.html", "template").alias("text"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return with_main_text(pages).select(
        "row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
