"""Lenient HTML element tree used inside the page-extraction UDFs.

Captured publisher pages are rarely well formed, so Spark's XML functions
cannot read them. This module builds a small element tree with the standard
library tokenizer and the tree rules the reports rely on:

* an end tag closes back to the nearest open element of that name and is
  ignored when no such element is open;
* no element is closed implicitly, so an unclosed ``<p>`` contains what
  follows it;
* void elements (``br``, ``img`` ...) never hold children;
* script and style content, comments and declarations are not text, and
  tag-like strings inside them are not elements.

Only what the page profiles need is offered: walking descendants in document
order, matching on tag, class token, exact class string, id and attributes,
and the two text modes (outer text, and stripped text nodes).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

# Elements that never have content (HTML living standard, "void elements").
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text that does not count as page text.
NON_TEXT_ELEMENTS = frozenset(("script", "style"))


class Element:
    """One element: tag name, attributes and ordered children (elements or strings)."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def has_class(self, token: str) -> bool:
        value = self.attrs.get("class")
        return value is not None and token in value.split()

    def class_is(self, classes: str) -> bool:
        """True when the class attribute holds exactly these names, in this order."""
        value = self.attrs.get("class")
        return value is not None and " ".join(value.split()) == classes

    def descendants(self) -> Iterator[Element]:
        """Descendant elements in document order (iterative: unclosed tags nest deeply)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find_all(self, match: Callable[[Element], bool]) -> list[Element]:
        return [el for el in self.descendants() if match(el)]

    def find(self, match: Callable[[Element], bool]) -> Element | None:
        for el in self.descendants():
            if match(el):
                return el
        return None

    def strings(self) -> Iterator[str]:
        """Text nodes below this element in document order, skipping script and style."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    yield child
                elif child.tag not in NON_TEXT_ELEMENTS:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def text(self) -> str:
        """Outer text: all descendant text concatenated, then stripped of Unicode whitespace."""
        return "".join(self.strings()).strip()

    def node_text(self) -> str:
        """Node text: every text node stripped, then joined with nothing."""
        return "".join(s.strip() for s in self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self._open: list[Element] = [self.root]
        self._text: list[str] = []

    def _flush(self) -> None:
        if self._text:
            self._open[-1].children.append("".join(self._text))
            self._text = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        parent = self._open[-1]
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(el)
        if tag not in VOID_ELEMENTS:
            self._open.append(el)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        parent = self._open[-1]
        parent.children.append(Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._flush()
                del self._open[depth:]
                return

    def handle_data(self, data):
        self._text.append(data)

    def handle_comment(self, data):
        self._flush()

    def close(self):
        super().close()
        self._flush()


def parse_html(html: str | None) -> Element | None:
    """Parse a page body into an element tree; ``None`` for a missing body."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# ---------------------------------------------------------------------------
# Match builders: small predicates standing for the selectors of the profiles.


def tag_with_class(tag: str | None, token: str) -> Callable[[Element], bool]:
    """``tag.token``; ``tag=None`` matches the class on any element."""
    if tag is None:
        return lambda el: el.has_class(token)
    return lambda el: el.tag == tag and el.has_class(token)


def tag_with_exact_class(tag: str, classes: str) -> Callable[[Element], bool]:
    return lambda el: el.tag == tag and el.class_is(classes)


def tag_with_attr(tag: str, name: str, value: str | None = None) -> Callable[[Element], bool]:
    """``tag[name]`` or ``tag[name=value]``."""
    if value is None:
        return lambda el: el.tag == tag and name in el.attrs
    return lambda el: el.tag == tag and el.attrs.get(name) == value


def tag_is(tag: str) -> Callable[[Element], bool]:
    return lambda el: el.tag == tag


def with_id(value: str) -> Callable[[Element], bool]:
    return lambda el: el.attrs.get("id") == value


def text_or_none(el: Element | None) -> str | None:
    return None if el is None else el.text()


def node_text_or_none(el: Element | None) -> str | None:
    return None if el is None else el.node_text()
