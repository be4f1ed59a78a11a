"""Lenient HTML reading for the page pass, run inside executor tasks.

Pages are parsed with the standard library's ``html.parser`` into a small
element tree: void tags never open an element, an end tag closes the nearest
open element of that name (and everything opened inside it), an end tag with
no open match is ignored, and ``<script>``/``<style>`` content is text, never
elements. Entities are decoded in text and attribute values.

Class matching follows the page selectors: a one-word class matches any
element carrying it; a class with spaces must equal the whole ``class``
attribute. Element text is all descendant text except script and style
content, with white space kept.

The module only imports the standard library and pyarrow, so Spark can ship it
to executors by value (see ``seamline.sources.pages``).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa

VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"))
RAW_TEXT_TAGS = frozenset(("script", "style"))

# Selectors of the retailer's pages.
TOTAL_HEADING = ("h2", "load-more-heading")
LISTING_SCOPE = ("ul", "products-listing small")
CARD = ("article", "hm-product-item")
CARD_NAME = ("a", "link")
REGULAR_PRICE = ("span", "price regular")
SALE_PRICE = ("span", "price sale")
IMAGE_CONTAINER = ("div", "image-container")
ACTIVE_SWATCH = ("a", "filter-option miniature active")
SWATCH = ("a", "filter-option miniature")
HEADLINE = ("h1", "primary product-item-headline")
PRICE_BOX = ("div", "primary-row product-item-price")
DESCRIPTION_BLOCK = ("div", "pdp-description-list-item")


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _element(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._element(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` whatever it holds; -1 asks for more text."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    """The element tree of a page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_elements(root: Element):
    """Elements under ``root`` in document order (``root`` excluded)."""
    stack = [iter(root.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def text_of(el: Element) -> str:
    """All descendant text, script and style content left out."""
    if el.tag in RAW_TEXT_TAGS:
        return "".join(c for c in el.children if isinstance(c, str))
    parts: list[str] = []
    stack = [iter(el.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                parts.append(child)
            elif child.tag not in RAW_TEXT_TAGS:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return "".join(parts)


def matches(el: Element, tag: str, cls: str | None) -> bool:
    """Tag equal (case-insensitive) and class matched as the selectors do."""
    if el.tag != tag.lower():
        return False
    if cls is None:
        return True
    value = el.attrs.get("class")
    if value is None:
        return False
    if " " in cls:
        return value == cls
    return cls in value.split()


def select(root: Element, tag: str, cls: str | None) -> list[Element]:
    """All matching elements under ``root`` in document order."""
    return [el for el in iter_elements(root) if matches(el, tag, cls)]


def first(root: Element, tag: str, cls: str | None) -> Element | None:
    """The first matching element under ``root``, or None."""
    for el in iter_elements(root):
        if matches(el, tag, cls):
            return el
    return None


def select_values(html: str | None, tag: str, cls: str | None, attr: str | None) -> list:
    """Values of the matching elements in document order: attribute ``attr``
    (None when absent) or, when ``attr`` is None, the element text."""
    if html is None:
        return []
    found = select(parse(html), tag, cls)
    if attr is None:
        return [text_of(el) for el in found]
    key = attr.lower()
    return [el.attrs.get(key) for el in found]


def split_lines(text: str) -> list[str]:
    """Lines of ``text`` without the empty ones (lines of spaces stay)."""
    return [line for line in text.split("\n") if line != ""]


def _card(el: Element) -> dict:
    name = first(el, *CARD_NAME)
    regular = first(el, *REGULAR_PRICE)
    sale = first(el, *SALE_PRICE)
    return {
        "product_id": el.attrs.get("data-articlecode"),
        "product_category": el.attrs.get("data-category"),
        "product_name": None if name is None else text_of(name),
        "price_regular": None if regular is None else text_of(regular),
        "price_sale": None if sale is None else text_of(sale),
        "has_regular": regular is not None,
    }


def extract_page(html: str | None, with_text: bool = False) -> dict | None:
    """Everything the crawl jobs read from one page, from a single parse."""
    if html is None:
        return None
    root = parse(html)
    out = {"has_total_heading": False, "total_text": None, "has_listing": False,
           "cards": [], "link_texts": [], "regular_prices": [], "image_links": [],
           "swatches": [], "headline": None, "has_headline": False, "price_text": None,
           "blocks": [], "visible_text": None}
    active, plain = [], []
    scope = None
    for el in iter_elements(root):
        tag = el.tag
        if tag == "h2":
            if not out["has_total_heading"] and matches(el, *TOTAL_HEADING):
                out["has_total_heading"] = True
                out["total_text"] = el.attrs.get("data-total")
        elif tag == "ul":
            if scope is None and matches(el, *LISTING_SCOPE):
                scope = el
        elif tag == "div":
            if matches(el, *IMAGE_CONTAINER):
                link = first(el, "a", None)
                out["image_links"].append(None if link is None else link.attrs.get("href"))
            if matches(el, *DESCRIPTION_BLOCK):
                lines = split_lines(text_of(el))
                out["blocks"].append({"label": lines[0] if lines else None,
                                      "values": lines[1:]})
            if out["price_text"] is None and matches(el, *PRICE_BOX):
                out["price_text"] = text_of(el)
        elif tag == "a":
            if matches(el, *ACTIVE_SWATCH):
                active.append(el)
            elif matches(el, *SWATCH):
                plain.append(el)
        elif tag == "h1":
            if not out["has_headline"] and matches(el, *HEADLINE):
                out["has_headline"] = True
                out["headline"] = text_of(el)
    out["swatches"] = [{"product_id": el.attrs.get("data-articlecode"),
                        "color_name": el.attrs.get("data-color")} for el in active + plain]
    if scope is not None:
        out["has_listing"] = True
        out["cards"] = [_card(el) for el in select(scope, *CARD)]
        out["link_texts"] = [text_of(el) for el in select(scope, *CARD_NAME)]
        out["regular_prices"] = [text_of(el) for el in select(scope, *REGULAR_PRICE)]
    if with_text:
        out["visible_text"] = text_of(root)
    return out


_STRING_LIST = pa.list_(pa.string())
CARD_TYPE = pa.struct([("product_id", pa.string()), ("product_category", pa.string()),
                       ("product_name", pa.string()), ("price_regular", pa.string()),
                       ("price_sale", pa.string()), ("has_regular", pa.bool_())])
SWATCH_TYPE = pa.struct([("product_id", pa.string()), ("color_name", pa.string())])
BLOCK_TYPE = pa.struct([("label", pa.string()), ("values", _STRING_LIST)])
PAGE_TYPE = pa.struct([
    ("has_total_heading", pa.bool_()), ("total_text", pa.string()),
    ("has_listing", pa.bool_()), ("cards", pa.list_(CARD_TYPE)),
    ("link_texts", _STRING_LIST), ("regular_prices", _STRING_LIST),
    ("image_links", _STRING_LIST), ("swatches", pa.list_(SWATCH_TYPE)),
    ("headline", pa.string()), ("has_headline", pa.bool_()), ("price_text", pa.string()),
    ("blocks", pa.list_(BLOCK_TYPE)), ("visible_text", pa.string()),
])


def few_pages(batches, pages: int = 32):
    """The same rows in small batches: what is read from a page takes many times the memory of its
    markup, and is handed on before the next pages are parsed."""
    for batch in batches:
        for start in range(0, batch.num_rows, pages):
            yield batch.slice(start, pages)


def page_batches(batches, keep: list[str], with_text: bool):
    """mapInArrow body: replace ``html`` by the extracted ``page`` struct."""
    for batch in few_pages(batches):
        html = batch.column(batch.schema.get_field_index("html")).to_pylist()
        pages = pa.array([extract_page(h, with_text) for h in html], type=PAGE_TYPE)
        cols = [batch.column(batch.schema.get_field_index(k)) for k in keep]
        yield pa.RecordBatch.from_arrays(cols + [pages], names=keep + ["page"])


def select_batches(batches, tag: str, cls: str | None, attr: str | None):
    """mapInArrow body: ``(page_id, html)`` to ``(page_id, values)``."""
    for batch in few_pages(batches):
        ids = batch.column(batch.schema.get_field_index("page_id"))
        html = batch.column(batch.schema.get_field_index("html")).to_pylist()
        values = pa.array([select_values(h, tag, cls, attr) for h in html], type=_STRING_LIST)
        yield pa.RecordBatch.from_arrays([ids, values], names=["page_id", "values"])


LAYOUT_CARD_TYPE = pa.struct([("product_code", pa.string()), ("product_name", pa.string()),
                              ("price_text", pa.string())])


def layout_cards(page: Element, layout: dict) -> list[dict]:
    """The product cards of a parsed category page, found with the selectors of its layout."""
    cards = []
    for el in select(page, layout["card_tag"], layout["card_class"]):
        name = first(el, layout["name_tag"], layout["name_class"])
        price = first(el, layout["price_tag"], layout["price_class"])
        cards.append({
            "product_code": el.attrs.get(layout["code_attr"].lower()),
            "product_name": None if name is None else " ".join(text_of(name).split()),
            "price_text": None if price is None else text_of(price).replace("$", "").strip(),
        })
    return cards


def page_cards(html: str, layout: dict | None) -> list[dict]:
    """The product cards of a category page; a page without a layout has none."""
    return layout_cards(parse(html), layout) if layout else []


def layout_batches(batches, keep: list[str]):
    """mapInArrow body: replace ``html`` and ``layout`` by the page's ``cards``; a page
    without a layout has none."""
    for batch in few_pages(batches):
        cards = [page_cards(html, layout) for html, layout in zip(batch["html"].to_pylist(), batch["layout"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch[k] for k in keep), pa.array(cards, pa.list_(LAYOUT_CARD_TYPE))], [*keep, "cards"])


def complete_cards_batches(batches, layouts: dict[int, dict], number: str):
    """mapInArrow body: for each page and layout, how many of the cards that the layout finds
    have a code, a name and a price that matches ``number``. A page is parsed once."""
    for batch in few_pages(batches):
        rows = []
        for page_id, recorded, html in zip(*(batch[k].to_pylist() for k in ("page_id", "layout_id", "html"))):
            page = parse(html)
            for layout_id, layout in layouts.items():
                complete = sum(1 for c in layout_cards(page, layout) if c["product_code"] is not None and c["product_name"]
                               and c["price_text"] is not None and re.match(number, c["price_text"]))
                rows.append((page_id, recorded, layout_id, complete))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["page_id", "recorded_layout_id", "layout_id", "n_complete"])
