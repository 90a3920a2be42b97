"""The main text of web pages, without what the site repeats around it.

Menus, adverts and the like are known by their element or by the name of its class. A name that only
hints at them counts if the element also consists mostly of links. What is
left of a site's template has no such name but recurs: every block element is
hashed with all it contains, Spark counts the hashes for each host, and those
found on many of its pages are deleted. Copies of a page, such as print views,
count as one page. Paragraphs and headings of a marked
article are its own words and stay, however often they recur; so does any element
that holds most of its page's text. Where marked articles hold only a small part of the running text, as
teasers do, the element around most of that text is the article instead.

Pages are walked in passes over a flat list of their elements, so nesting of any depth is no problem.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

LEAST_PAGES = 5
LEAST_SHARE = 0.2
MANY_PAGES = 1000

# Elements that never hold article text.
SKIPPED = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
# Words that mark what stands around an article, in a class, id or role made up of them and of ``BESIDE``.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Of these, the words that speak of nothing else, whatever stands beside them, as in user-comments or ad-slot,
CERTAIN = frozenset("ad ads advert advertisement advertising breadcrumb breadcrumbs comment comments cookie cookies disqus navbar newsletter popup sidebar sponsored subscribe".split())
# unless one of these says that the element only has or lacks such a part.
ABOUT = frozenset("closed disabled has hide no off open show with without".split())
# Words that say where or how such a part stands; with any other, as in social-policy, a name is no more than a hint.
BESIDE = frozenset(
    "area bar block bottom box button buttons container content global header inner item items left link links list main page post posts primary "
    "right secondary section site top wrap wrapper".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
CONTAINERS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure header hr li main ol pre section summary table tr ul".split())
BLOCKS = HEADINGS | CONTAINERS | SKIPPED
ARTICLE = frozenset(["article", "main"])
WHOLE = frozenset(["html", "body", "main"])

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
MARK = re.compile(r"[a-z]+")


@dataclass(slots=True, eq=False)
class Element:
    """An element with its text runs and children in order.

    ``chars`` counts the characters of its text without white space, ``linked`` those in links and ``running`` those
    outside links and outside dropped elements.
    """

    name: str
    tag: str
    parent: Element | None
    marked: bool = False
    hinted: bool = False
    skipped: bool = False
    parts: list = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    running: int = 0
    holds: bool = False
    beneath: bool = False
    hash: int = 0


def marks(attributes: str) -> tuple[bool, bool]:
    """Whether the names of an element tell, and whether they hint, that it stands around the article."""
    told = hinted = False
    for value in ATTRIBUTE.findall(attributes):
        for name in value.lower().split():
            words = set(MARK.findall(name))
            if not MARKS.isdisjoint(words) or not CERTAIN.isdisjoint(words):
                told |= words <= MARKS | BESIDE or (not CERTAIN.isdisjoint(words) and ABOUT.isdisjoint(words))
                hinted |= ABOUT.isdisjoint(words)
    return told, hinted


def elements(page: str) -> list[Element]:
    """The page's elements in order, the first around all others; unclosed ones end with their parent, and paragraphs at the next block."""
    root = Element("", "", None)
    out, stack, at = [root], [root], 0
    opened: Counter[str] = Counter()
    blocks: list[int] = []  # places of blocks in the stack

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop().name] -= 1
            if blocks and blocks[-1] == len(stack):
                blocks.pop()

    for m in TAG.finditer(page):
        if m.start() > at:
            stack[-1].parts.append(page[at : m.start()])
        at = m.end()
        slash, name, attributes = m[2], (m[3] or "").lower(), m[4]
        if not name:
            continue
        if slash:
            if opened[name]:
                while stack[-1].name != name:
                    close_to(len(stack) - 1)
                close_to(len(stack) - 1)
            continue
        if name in BLOCKS and blocks and stack[blocks[-1]].name in HEADINGS:
            close_to(blocks[-1])
        told, hinted = marks(attributes) if attributes and name not in WHOLE else (False, False)
        one = Element(name, m[0], stack[-1], told, hinted)
        stack[-1].parts.append(one)
        out.append(one)
        if name not in VOID and not attributes.endswith("/"):
            if name in BLOCKS:
                blocks.append(len(stack))
            opened[name] += 1
            stack.append(one)
    if at < len(page):
        stack[-1].parts.append(page[at:])
    return out


def tree(page: str) -> Element:
    """The root of the page, with every element measured, hashed and judged.

    A marked element that holds the page's article counts as unmarked. Of several
    articles, those outside marked elements are the page's own; the others are
    comments or teasers.
    """
    found = elements(page)
    for x in found[1:]:
        x.skipped = x.parent.skipped or x.parent.name in SKIPPED
    holds_main: set[int] = set()
    for x in reversed(found):  # every element comes before its parent
        digest = xxhash.xxh3_64(x.tag.encode("utf-8", "replace"))
        for part in x.parts:
            if isinstance(part, str):
                x.chars += len("".join(part.split()))
                digest.update(part.encode("utf-8", "replace"))
            else:
                x.chars, x.linked = x.chars + part.chars, x.linked + part.linked
                x.holds |= part.holds or (part.name == "article" and not part.skipped and part.name not in SKIPPED)
                digest.update(part.hash.to_bytes(8, "little"))
                if part.name == "main" or id(part) in holds_main:
                    holds_main.add(id(x))
        x.hash = digest.intdigest() >> 1
        if x.name == "a":
            x.linked = x.chars
        x.marked |= x.hinted and 0 < x.chars <= 2 * x.linked
    own = False
    inside: set[int] = set()  # elements in an article
    for x in found[1:]:
        x.beneath = x.parent.beneath or x.parent.marked
        if x.parent.name == "article" or id(x.parent) in inside:
            inside.add(id(x))
        if id(x) in holds_main or (x.name == "article" and not x.beneath and id(x) not in inside):
            x.marked = False
        own |= x.name == "article" and not x.skipped and x.chars > 0 and not (x.beneath or x.marked)
    if not own:
        for x in found:
            if x.holds or (x.name == "article" and not x.skipped):
                x.marked = False
    for x in reversed(found):
        text = sum(len("".join(part.split())) if isinstance(part, str) else 0 if dropped(part, True) else part.running for part in x.parts)
        x.running = 0 if x.name == "a" else text
    return found[0]


def dropped(x: Element, inside: bool) -> bool:
    return x.name in SKIPPED or x.marked or (x.name == "header" and not inside)


def regions(root: Element) -> list[Element]:
    """The outermost elements that the page marks as its article."""
    out, todo = [], [root]
    while todo:
        x = todo.pop()
        if x.name in ARTICLE:
            if x.chars:
                out.append(x)
        else:
            todo += [part for part in reversed(x.parts) if isinstance(part, Element) and not dropped(part, False)]
    return out


def blocks(top: Element, template: set[int], inside: bool) -> Iterator[list[str]]:
    """The text runs of each block below ``top``; elements whose hash is in ``template`` are left out."""
    text: list[str] = []
    todo = [iter(top.parts)]
    ends = [True]
    while todo:
        part = next(todo[-1], None)
        if part is None:
            todo.pop()
            if ends.pop():
                yield text
                text = []
        elif isinstance(part, str):
            text.append(part)
        elif part.name in VOID:
            text.append(" ")
            if part.name == "hr":
                yield text
                text = []
        elif not dropped(part, inside):
            block = part.name in BLOCKS
            if block:
                yield text
                text = []
            elif part.name in ("td", "th"):
                text.append(" ")
            if not (block and part.hash in template):
                todo.append(iter(part.parts))
                ends.append(block)


def main_parts(page: str) -> tuple[list[Element], bool]:
    """The elements that hold the article, and whether the page marks them as such."""
    root = tree(page)
    found = regions(root)
    if not found:
        return [root], False
    if 2 * sum(x.running for x in found) >= root.running:
        return found, True
    x = root
    while inner := next((p for p in x.parts if isinstance(p, Element) and p.name not in HEADINGS and not dropped(p, False) and 5 * p.running >= 4 * root.running), None):
        x = inner
    return [x], False


def main_text(page: str | None, template: set[int] = frozenset()) -> str:
    """The article's blocks, one a line, with references decoded and white space evened out."""
    parts, inside = main_parts(page or "")
    lines = (" ".join(html.unescape("".join(text)).split()) for x in parts for text in blocks(x, template, inside))
    return "\n".join(x for x in lines if x)


def candidates(page: str) -> tuple[set[int], int]:
    """Hashes of the elements that could belong to a template, and one of all the page's words."""
    parts, inside = main_parts(page)
    kinds, found, text = CONTAINERS if inside else BLOCKS, set(), []
    total, todo = sum(x.chars for x in parts), parts[::-1]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            text.append(x)
            continue
        if x not in parts and x.name in kinds and 0 < 2 * x.chars < total:
            found.add(x.hash)
        todo += [part for part in reversed(x.parts) if isinstance(part, str) or not dropped(part, inside)]
    return found, xxhash.xxh3_64_intdigest(" ".join(" ".join(text).split()).encode("utf-8", "replace")) >> 1


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``page_id, template``: for each page the hashes of its elements that many pages of its host have.

    Many means at least ``least_pages`` pages and ``least_share`` of the host's, or
    ``MANY_PAGES`` on a host of any size, where pages with the same words count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hosts, contents, hashes = [], [], [], []
            for page_id, host, page in zip(batch["page_id"].to_pylist(), batch["host"].to_pylist(), batch["html"]):
                found, content = candidates(page.as_py() or "")
                n = len(found) + 1  # one row without an element stands for the page
                ids += [page_id] * n
                hosts += [host] * n
                contents += [content] * n
                hashes += [None, *found]
            columns = [pa.array(ids, pa.int64()), pa.array(hosts, pa.string()), pa.array(contents, pa.int64()), pa.array(hashes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "content", "hash"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#]*@)?([^/?#]*)", 1)), F.lit(""))
    sites = pages.select("page_id", host.alias("host"), "html")
    seen = stored(sites.mapInArrow(run, "page_id long, host string, content long, hash long"), "page-elements")
    different = seen.select("host", "hash", "content").distinct()
    counts = different.where("hash is not null").groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    sizes = different.where("hash is null").groupBy("host").agg(F.count("*").alias("of"))
    common = counts.join(sizes, "host").where((F.col("n") >= least_share * F.col("of")) | (F.col("n") >= MANY_PAGES)).select("host", "hash")
    return stored(seen.join(common, ["host", "hash"]).groupBy("page_id").agg(F.collect_set("hash").alias("template")), "page-templates")


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Null and empty pages have an empty text. Pages without a URL count as one host.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), set(t.as_py() or ())) for p, t in zip(batch["html"], batch["template"])]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    return pages.join(site_templates(pages), "page_id", "left").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(spark.read.parquet(f"{data_dir}/pages.parquet"))
