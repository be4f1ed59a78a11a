"""The main text of web pages, without what a site repeats around it.

Menus, notices and adverts recur on many pages of a site, articles do not. Every
element's subtree, and every paragraph outside an article or main element, is reduced to a
hash of its text; Spark counts on how many
different pages of a host each hash occurs; subtrees that recur on a fair share of them,
with different text around them, are cut out of that host's pages.
Elements whose tag, role or class says that they are not part of the article go too,
as a site may show other links or adverts on each page. An element that holds most of
its page's text is the article, however often it was published, and is never a template.
Neither are the parts of an article that was published again: they recur together, so
the text around each of them is the same every time.
"""

from __future__ import annotations

import html as markup
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.frames import free_name, slices, stored, table, texts_of

# A subtree belongs to a host's template if it recurs on this share of the host's different
# pages, and if the text around it differs on at least so many of them and in this share.
# On a small site half of its pages are enough, but never fewer than three.
TEMPLATE_PAGES = 10
FEWEST_PAGES = 3
TEMPLATE_SHARE = 0.05
DIFFERENT_AROUND = 1 / 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<rest>[^<>\"']*(?:\"[^\"]*\"[^<>\"']*|'[^']*'[^<>\"']*)*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
SPACE = frozenset("br td th img input hr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr blockquote pre figcaption caption".split())
MAIN = ("article", "main")
SIDE_TAGS = frozenset("head nav footer aside form menu dialog".split())
# A class, id or role marks an element beside the article if it ends in one of these words,
# as in post-comments, or begins with one and names what holds it, as in sidebar-left.
COMMENTS = frozenset("comment comments disqus replies".split())
SIDE_NAMES = COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
HOLDERS = frozenset("area bar block box buttons container form inner left links list right section slot unit wrapper".split())
# With one of these words before, the name tells what the article's own element has or lacks.
QUALIFIERS = frozenset("has hide no show with without".split())


# Bits of a hash that decide a draw.
_DRAW = (1 << 52) - 1


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


@dataclass
class Element:
    tag: str
    first: int
    beside: bool
    named: bool
    main: str | None


@dataclass
class Page:
    """The blocks of a page in order; which ones belong to an article or main element and
    which ones stand beside it; and the span and hash of every subtree, inner ones first."""

    blocks: list[str] = field(default_factory=list)
    beside: list[bool] = field(default_factory=list)
    main: list[str | None] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)
    articles: set[int] = field(default_factory=set)

    def templates(self) -> dict[int, int]:
        """Hashes of the subtrees that could belong to the site's template, each with a
        sample of the text around it.

        The sample is the hash of one of the parts that the rest of the page consists of.
        Two pages have the same sample about as often as their other text is the same, as a
        part's chance to be drawn is its share of the text, and equal parts draw alike."""
        size = [0]
        for block, beside in zip(self.blocks, self.beside):
            size.append(size[-1] + (0 if beside else len(block)))

        def drawn(first: int, end: int, part: int) -> tuple[float, int]:
            weight = size[end] - size[first]
            return (-math.log(((part & _DRAW) + 1) / (_DRAW + 2)) / weight if weight else math.inf, part)

        inside: list[list[int]] = []
        above: list[int] = []
        for i, (first, _, _) in enumerate(self.subtrees):
            inside.append([])
            while above and self.subtrees[above[-1]][0] >= first:
                inside[i].append(above.pop())
            above.append(i)
        found = {}
        waiting = [(0, len(self.blocks), above[::-1], (math.inf, 0))]
        while waiting:
            first, end, children, around = waiting.pop()
            if first == end or not children and self.main[first]:
                continue
            draws, loose, before = [around, (math.inf, 0)], [], end
            for i in children:
                start, stop, part = self.subtrees[i]
                draws.append(drawn(start, stop, part))
                loose += range(stop, before)
                before = start
            loose = {b: drawn(b, b + 1, _hash(self.blocks[b])) for b in [*loose, *range(first, before)]}
            best, second = sorted([*draws, *loose.values()])[:2]
            for b, draw in loose.items():
                if not self.main[b] and 0 < 2 * (size[b + 1] - size[b]) <= size[-1]:
                    found[draw[1]] = (second if draw == best else best)[1]
            for i in children:
                start, stop, part = self.subtrees[i]
                other = second if drawn(start, stop, part) == best else best
                if 0 < 2 * (size[stop] - size[start]) <= size[-1] and i not in self.articles:
                    found[part] = other[1]
                waiting.append((start, stop, inside[i], other))
        return found

    def text(self, template: set[int]) -> str:
        cut = [bool(template) and not main and _hash(block) in template for block, main in zip(self.blocks, self.main)]
        for first, end, subtree in self.subtrees if template else ():
            if subtree in template:
                cut[first:end] = [True] * (end - first)
        scope = next((m for m in MAIN if any(own == m and not beside for own, beside in zip(self.main, self.beside))), None)
        return "\n\n".join(block for block, beside, main, gone in zip(self.blocks, self.beside, self.main, cut)
                           if not gone and not beside and (scope is None or main == scope))


def _side_names(tag: str, attributes: str) -> set[str]:
    """The words in an element's class, id or role that say it stands beside the article."""
    found = set()
    if attributes and tag not in ("html", "body", "main"):
        for name in " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).split():
            words = [part.lower() for part in _NAME_PARTS.findall(name)]
            if words and words[-1] in SIDE_NAMES and not QUALIFIERS.intersection(words[:-1]):
                found.add(words[-1])
            elif words and words[-1] in HOLDERS and words[0] in SIDE_NAMES:
                found.add(words[0])
    return found


def read_page(page: str) -> Page:
    """Read a page leniently: unclosed and stray tags are accepted, and a block of text
    ends wherever a tag that isn't inline begins or ends.

    An element that only its name puts beside the article stays if it holds most of the
    page's text, unless the name speaks of comments."""
    out, words, open_, at = Page(), [], [], 0
    named: list[tuple[int, int]] = []

    def end_block() -> None:
        text = " ".join(markup.unescape("".join(words)).split())
        words.clear()
        if text:
            out.blocks.append(text)
            out.beside.append(bool(open_) and open_[-1].beside)
            out.main.append(open_[-1].main if open_ else None)

    def close(depth: int) -> None:
        while len(open_) > depth:
            element = open_.pop()
            if element.named:
                named.append((element.first, len(out.blocks)))
            if element.tag not in ("html", "body") and element.first < len(out.blocks):
                if element.tag in MAIN:
                    out.articles.add(len(out.subtrees))
                content = "\0".join([element.tag, *out.blocks[element.first:]])
                out.subtrees.append((element.first, len(out.blocks), _hash(content)))

    for found in _MARKUP.finditer(page):
        words.append(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in SPACE:
            words.append(" ")
            continue
        end_block()
        rest = found["rest"]
        if found["end"]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].tag == tag), None)
            if depth is not None:
                close(depth)
        elif tag not in PROSE or "=" in rest:
            if tag == "body" and open_ and open_[-1].tag == "head":
                close(len(open_) - 1)
            if tag in PROSE and open_ and open_[-1].tag == tag:
                close(len(open_) - 1)
            above = open_[-1] if open_ else None
            main = above.main if above else None
            names = _side_names(tag, rest)
            beside = bool(above and above.beside or tag in SIDE_TAGS or tag == "header" and not main or names & COMMENTS)
            if not rest.endswith("/"):
                open_.append(Element(tag, len(out.blocks), beside, bool(names), main or (tag if tag in MAIN else None)))
        elif open_ and open_[-1].tag in PROSE:
            close(len(open_) - 1)
    words.append(page[at:])
    end_block()
    close(0)
    sizes = [0 if beside else len(block) for block, beside in zip(out.blocks, out.beside)]
    for first, end in named:
        if 2 * sum(sizes[first:end]) <= sum(sizes):
            out.beside[first:end] = [True] * (end - first)
    return out


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        # A row without a subtree stands for the page itself.
        rows = [(host, key, *subtree) for host, key, page in zip(*(batch.column(i).to_pylist() for i in range(3)))
                for subtree in [(None, None), *read_page(page or "").templates().items()]]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64() if i else pa.string()) for i in range(4)],
                                         ["host", "page_key", "subtree", "around"])


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text",
            template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """``pages`` with the main text of each page in place of its markup.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line. A null or empty page has an empty text. Pages
    without a host in their url form one site; equal pages of a host count once, and a site
    with fewer than three different pages has no template."""
    host, key, cut = (free_name(pages, n) for n in ("host", "page_key", "template"))
    # Equal pages of a host lose the same subtrees, so a hash of both identifies the work.
    site = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    keyed = pages.withColumn(host, site).withColumn(key, F.xxhash64(host, html_col))
    found = stored(keyed.select(host, key, html_col).mapInArrow(
        _subtrees, "host string, page_key long, subtree long, around long"), "subtrees")
    counts = stored(found.distinct().groupBy("host", "subtree")
                    .agg(F.count("*").alias("n"), F.count_distinct("around").alias("different"))
                    .filter(F.col("subtree").isNull() | (F.col("different") >= min(FEWEST_PAGES, template_pages))), "subtree-counts")
    sites = counts.filter("subtree IS NULL").select("host", F.col("n").alias("pages"))
    enough = F.least(F.lit(template_pages), F.greatest(F.lit(FEWEST_PAGES), F.col("pages") / 2))
    template = (counts.filter("subtree IS NOT NULL").join(sites, "host")
                .filter((F.col("n") >= F.col("pages") * template_share) & (F.col("different") >= enough)
                        & (F.col("different") >= F.col("n") * DIFFERENT_AROUND))
                .select("host", "subtree"))
    cuts = (found.join(template, ["host", "subtree"]).groupBy("page_key")
            .agg(F.collect_set("subtree").alias(cut)).withColumnRenamed("page_key", key))
    columns = [c for c in pages.columns if c not in (html_col, text_col)]
    joined = keyed.join(cuts, key, "left").select(*columns, html_col, cut)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            templates = batch.column(len(columns) + 1).to_pylist()
            texts = [read_page(p).text(set(t or ())) for p, t in zip(texts_of(batch.column(len(columns))), templates)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], pa.array(texts, pa.string())], [*columns, text_col])

    schema = pages.select(*columns).schema.add(text_col, "string")
    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
