"""A lenient, linear-time HTML parser that builds a tree of a page's visible elements."""

import re
from collections import Counter
from html import unescape

# HTML element categories: void (no content), raw text (content is not markup), headings and block-level elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Maps a start tag to the open blocks it implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class Element:
    """A tree node. `children` holds elements and decoded text in document order; `attributes` is the unparsed string."""

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }


def decode(text: str) -> str:
    """Unescape character references. A reference outside the Unicode range becomes U+FFFD, regardless of length."""
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse(html: str) -> list[Element]:
    """Return all elements in document order, body first, skipping scripts, styles, the title and comments."""
    current = Element("body", "", None)
    elements = [current]
    open_counts = Counter()
    pos = 0

    def close_tag(element: Element, tag: str) -> Element:
        while True:
            open_counts[element.tag] -= 1
            if element.tag == tag:
                return element.parent
            element = element.parent

    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            current.children.append(decode(html[pos : match.start()]))
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if is_end_tag:
            if open_counts[tag]:
                current = close_tag(current, tag)
        elif tag in RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}\b", re.IGNORECASE).search(html, pos)
            pos = end_match.start() if end_match else len(html)
        else:
            while tag in BLOCK_TAGS and (
                current.block.tag == "p"
                or current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                current = close_tag(current, current.block.tag)
            elements.append(Element(tag, attributes, current))
            current.children.append(elements[-1])
            if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
                current = elements[-1]
                open_counts[tag] += 1
    current.children.append(decode(html[pos:]))
    return elements
