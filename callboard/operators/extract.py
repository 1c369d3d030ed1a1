"""Record extraction: one Arrow-batched UDF per page kind.

Each page is parsed once, and the UDF returns every field the reports need
from that kind of page as one nested struct (page-level fields plus an array
of cards in document order). Everything after the parse is native Spark:
``posexplode`` turns cards into rows with their positions, and field logic
(stripping, link building, deadlines, summaries) runs as JVM expressions.

Apply these UDFs after the input filters (status, URL pattern) so the scan
prunes pages before any Python work, and make the result a column of its own
before filtering or exploding it, so Catalyst does not evaluate it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.html import (
    Element,
    node_text_or_none,
    parse_html,
    tag_is,
    tag_with_attr,
    tag_with_class,
    tag_with_exact_class,
    text_or_none,
    with_id,
)
from ..profiles import BDPRESS_SECTION_ID
from ..session import ship_package

# Pages whose fields a Python worker holds at a time.
PAGES_AT_ONCE = 64

S = T.StringType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --------------------------------------------------------------------------
# link.sprhub pages

UPDATE_CARD = _struct(("title", S), ("has_anchor", B), ("href", S), ("teaser", S))

SPRHUB_HOME = _struct(
    ("journal", S),
    ("has_section", B),
    ("cards", T.ArrayType(UPDATE_CARD)),
    ("has_button", B),
    ("button_href", S),
)


def _update_card(card: Element) -> dict:
    anchor = card.find(tag_with_class("a", "app-card-highlight__heading-link"))
    teaser = card.find(tag_with_class("div", "app-card-highlight__text"))
    return {
        "title": text_or_none(anchor),
        "has_anchor": anchor is not None,
        "href": None if anchor is None else anchor.get("href"),
        "teaser": text_or_none(teaser),
    }


def sprhub_home_fields(root: Element) -> dict:
    """Journal home: masthead name, the first updates section's cards, and the updates button."""
    masthead = root.find(tag_with_class("h1", "app-journal-masthead__title")) or root.find(
        tag_with_class(None, "app-journal-masthead__title")
    )
    section = root.find(tag_with_attr("ul", "data-test", "updates"))
    cards = [] if section is None else section.find_all(tag_with_class("li", "c-list-bullets"))
    buttons = root.find_all(tag_with_attr("a", "data-test", "view-all-updates-button"))
    with_href = [b for b in buttons if b.get("href") is not None]
    return {
        "journal": text_or_none(masthead),
        "has_section": section is not None,
        "cards": [_update_card(c) for c in cards],
        "has_button": bool(buttons),
        "button_href": with_href[0].get("href") if with_href else None,
    }


SPRHUB_UPDATES = _struct(("cards", T.ArrayType(UPDATE_CARD)))


def sprhub_updates_fields(root: Element) -> dict:
    """Journal updates page: every update card in document order."""
    cards = root.find_all(tag_with_class("article", "app-card-highlight"))
    return {"cards": [_update_card(c) for c in cards]}


SPRHUB_DETAIL = _struct(
    ("block", S),
    ("has_ready", B),
    ("body_paras", T.ArrayType(S)),
    ("page_paras", T.ArrayType(S)),
)

SPRHUB_BODY_CLASSES = "c-list-bullets app-content-page app-coremedia-content-page"


def sprhub_detail_fields(root: Element) -> dict:
    """Update detail page: deadline block, readiness marker, body and page paragraphs."""
    block = root.find(tag_with_class("div", "app-page-content"))
    body = root.find(tag_with_exact_class("div", SPRHUB_BODY_CLASSES))
    return {
        "block": text_or_none(block),
        "has_ready": root.find(tag_with_class(None, "c-list-bullets")) is not None,
        "body_paras": None if body is None else [p.text() for p in body.find_all(tag_is("p"))],
        "page_paras": [p.text() for p in root.find_all(tag_is("p"))],
    }


LISTING_JOURNAL = _struct(("has_heading", B), ("journal", S), ("href", S))
SPRHUB_LISTING = _struct(("cards", T.ArrayType(LISTING_JOURNAL)))


def sprhub_listing_fields(root: Element) -> dict:
    """Search listing: one entry per result card, with its heading and the heading's first link."""
    out = []
    for card in root.find_all(tag_with_class("li", "app-card-open")):
        heading = card.find(tag_with_class("h3", "app-card-open__heading"))
        anchor = None if heading is None else heading.find(tag_is("a"))
        out.append(
            {
                "has_heading": heading is not None,
                "journal": text_or_none(heading),
                "href": None if anchor is None else anchor.get("href"),
            }
        )
    return {"cards": out}


# --------------------------------------------------------------------------
# scidirect pages

TEXT_BLOCK = _struct(("text", S), ("has_strong", B), ("strong", S))
SCIDIRECT_CARD = _struct(
    ("title", S), ("journal_text", S), ("blocks", T.ArrayType(TEXT_BLOCK)), ("href", S)
)
SCIDIRECT_LISTING = _struct(("cards", T.ArrayType(SCIDIRECT_CARD)))


def scidirect_listing_fields(root: Element) -> dict:
    """Calls listing: title, journal line, text blocks (with their first strong) and link."""
    out = []
    for card in root.find_all(tag_with_class("li", "publication")):
        blocks = []
        for block in card.find_all(tag_with_class("div", "text-s")):
            strong = block.find(tag_is("strong"))
            blocks.append(
                {
                    "text": "".join(block.strings()),
                    "has_strong": strong is not None,
                    "strong": text_or_none(strong),
                }
            )
        journal = card.find(tag_with_class("p", "publication-text"))
        anchor = card.find(tag_with_class("a", "anchor"))
        out.append(
            {
                "title": text_or_none(card.find(tag_with_class("span", "anchor-text"))),
                "journal_text": None if journal is None else "".join(journal.strings()),
                "blocks": blocks,
                "href": None if anchor is None else anchor.get("href"),
            }
        )
    return {"cards": out}


SCIDIRECT_DETAIL = _struct(
    ("has_container", B),
    ("container_paras", T.ArrayType(S)),
    ("first_para", S),
    ("updates_first_para", S),
)


def scidirect_detail_fields(root: Element) -> dict:
    """Call detail page, in node-text mode: container paragraphs and the two fallbacks."""
    container = root.find(tag_with_class("div", "cfp-item"))
    updates = root.find(lambda el: el.tag == "div" and el.attrs.get("id") == "updates-content-body")
    return {
        "has_container": container is not None,
        "container_paras": None
        if container is None
        else [p.node_text() for p in container.find_all(tag_is("p"))],
        "first_para": node_text_or_none(root.find(tag_is("p"))),
        "updates_first_para": None if updates is None else node_text_or_none(updates.find(tag_is("p"))),
    }


# --------------------------------------------------------------------------
# compsoc, onlinelib and bdpress pages

COMPSOC_CARD = _struct(
    ("call_type", S),
    ("has_title", B),
    ("title", S),
    ("has_anchor", B),
    ("href", S),
    ("summary", S),
    ("deadline", S),
)
COMPSOC_LISTING = _struct(("cards", T.ArrayType(COMPSOC_CARD)))


def compsoc_listing_fields(root: Element) -> dict:
    """Calls listing: type attribute and node-text title, link, summary and deadline."""
    out = []
    for card in root.find_all(tag_with_class("div", "callForPaperPostContainer")):
        title = card.find(tag_with_class("div", "callForPaperPostTitle"))
        anchor = None if title is None else title.find(tag_is("a"))
        out.append(
            {
                "call_type": card.get("data-callforpaper-type"),
                "has_title": title is not None,
                "title": node_text_or_none(title),
                "has_anchor": anchor is not None,
                "href": None if anchor is None else anchor.get("href"),
                "summary": node_text_or_none(card.find(tag_with_class("div", "callForPaperPostSummary"))),
                "deadline": node_text_or_none(
                    card.find(tag_with_class("span", "callForPaperPostNominationDeadline"))
                ),
            }
        )
    return {"cards": out}


ONLINELIB_CARD = _struct(
    ("journal", S), ("journal_href", S), ("title", S), ("href", S), ("details", S)
)
ONLINELIB_LISTING = _struct(("cards", T.ArrayType(ONLINELIB_CARD)))


def onlinelib_listing_fields(root: Element) -> dict:
    """Search results: journal (second linked anchor), issue title and link, details line."""
    out = []
    for card in root.find_all(tag_with_class("li", "search__item")):
        linked = card.find_all(tag_with_attr("a", "href"))
        journal = linked[1] if len(linked) > 1 else None
        title = card.find(tag_with_class("h3", "meta__title"))
        anchor = None if title is None else title.find(tag_with_attr("a", "href"))
        out.append(
            {
                "journal": text_or_none(journal),
                "journal_href": None if journal is None else journal.get("href"),
                "title": text_or_none(title),
                "href": None if anchor is None else anchor.get("href"),
                "details": text_or_none(card.find(tag_with_class("p", "volume-issue"))),
            }
        )
    return {"cards": out}


ISSUE_LINK = _struct(("title", S), ("href", S))
ISSUE_ITEM = _struct(("title", S), ("has_href", B), ("href", S), ("deadline", S), ("links", T.ArrayType(ISSUE_LINK)))
BDPRESS_HOME = _struct(("has_section", B), ("items", T.ArrayType(ISSUE_ITEM)))


def bdpress_home_fields(root: Element) -> dict:
    """Journal home: paragraphs of the open-special-issues section that link an issue.

    An item is named by its first external anchor; ``links`` holds every
    external anchor of the paragraph that has an href.
    """
    section = root.find(with_id(BDPRESS_SECTION_ID))
    items = []
    if section is not None:
        for para in section.find_all(tag_is("p")):
            anchors = para.find_all(tag_with_class("a", "is-external"))
            if not anchors:
                continue
            anchor = anchors[0]
            items.append(
                {
                    "title": anchor.text(),
                    "has_href": "href" in anchor.attrs,
                    "href": anchor.get("href"),
                    "deadline": text_or_none(para.find(tag_is("em"))),
                    "links": [{"title": a.text(), "href": a.get("href")} for a in anchors if a.get("href") is not None],
                }
            )
    return {"has_section": section is not None, "items": items}


# --------------------------------------------------------------------------
# any page

PARAGRAPH = _struct(("text_outer", S), ("text_nodes", S))
GENERIC_PAGE = _struct(("paragraphs", T.ArrayType(PARAGRAPH)), ("hrefs", T.ArrayType(S)))


def generic_page_fields(root: Element) -> dict:
    """Every paragraph in both text modes, and every anchor's href, in document order."""
    return {
        "paragraphs": [
            {"text_outer": p.text(), "text_nodes": p.node_text()} for p in root.find_all(tag_is("p"))
        ],
        "hrefs": [a.get("href") for a in root.find_all(tag_with_attr("a", "href"))],
    }


# --------------------------------------------------------------------------
# UDF factory

PAGE_KINDS: dict[str, tuple[Callable[[Element], dict], T.StructType]] = {
    "sprhub_home": (sprhub_home_fields, SPRHUB_HOME),
    "sprhub_updates": (sprhub_updates_fields, SPRHUB_UPDATES),
    "sprhub_detail": (sprhub_detail_fields, SPRHUB_DETAIL),
    "sprhub_listing": (sprhub_listing_fields, SPRHUB_LISTING),
    "scidirect_listing": (scidirect_listing_fields, SCIDIRECT_LISTING),
    "scidirect_detail": (scidirect_detail_fields, SCIDIRECT_DETAIL),
    "compsoc_listing": (compsoc_listing_fields, COMPSOC_LISTING),
    "onlinelib_listing": (onlinelib_listing_fields, ONLINELIB_LISTING),
    "bdpress_home": (bdpress_home_fields, BDPRESS_HOME),
    "generic": (generic_page_fields, GENERIC_PAGE),
}


def extract_fields(kind: str, html: str | None) -> dict | None:
    """Plain-Python form of one page extraction (used by the UDFs and by tests)."""
    fn, _ = PAGE_KINDS[kind]
    root = parse_html(html)
    return None if root is None else fn(root)


def _make_udf(kind: str):
    fn, schema = PAGE_KINDS[kind]
    names = [f.name for f in schema.fields]

    def parse_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for html in batches:
            for start in range(0, len(html), PAGES_AT_ONCE):
                rows = []
                for body in html.iloc[start : start + PAGES_AT_ONCE]:
                    root = parse_html(body)
                    rows.append(dict.fromkeys(names) if root is None else fn(root))
                yield pd.DataFrame.from_records(rows, columns=names)

    parse_batch.__name__ = f"parse_{kind}"
    # Nondeterministic so that a filter or explode on the result does not
    # re-run the parse; input filters must therefore come before it.
    return F.pandas_udf(parse_batch, schema).asNondeterministic()


_UDFS: dict[str, object] = {}


def page_udf(kind: str):
    if kind not in _UDFS:
        _UDFS[kind] = _make_udf(kind)
    return _UDFS[kind]


def parse_pages(pages: DataFrame, kind: str, html_col: str = "html", out: str = "doc") -> DataFrame:
    """Add the extracted struct of ``kind`` as column ``out`` and drop the html."""
    ship_package(pages.sparkSession)
    udf = page_udf(kind)
    return pages.withColumn(out, udf(F.col(html_col))).drop(html_col)


def explode_cards(df: DataFrame, array_col: str, pos_name: str = "card_pos", out: str = "card") -> DataFrame:
    """One row per array element with its 1-based position; pages without elements drop out."""
    keep = [c for c in df.columns if c != array_col]
    return df.select(*keep, F.posexplode(F.col(array_col)).alias(pos_name, out)).withColumn(
        pos_name, (F.col(pos_name) + 1).cast("int")
    )
