"""Classify HTML elements as article content, boilerplate or possible boilerplate based on their start tags."""

import re
from enum import IntEnum
from typing import NamedTuple

from keelson.llm.html.markup import BLOCK_TAGS, HEADING_TAGS, parse_attributes

# Tags and ARIA roles that explicitly mark boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords. Strong keywords suggest boilerplate in any name; weak ones count only when the rest of the
# name consists of structural or boilerplate words.
STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead nav navbar newsletter pagination popup promo sidebar sponsored widget".split()
)
WEAK_BOILERPLATE_WORDS = frozenset(
    "disclaimer header menu navigation notice related replies share sharing social sponsor subscribe".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
STRUCTURE_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block blog body box button buttons container content form icons inline inner item legal link "
    "links list main media page panel posts primary privacy reader section site slot stories text thread tools unit "
    "user wrap wrapper".split()
)
# Modifiers indicating that a name describes an element's state or topic rather than its type.
MODIFIER_PREFIXES = frozenset(
    "allow author category has no tag topic with without".split()
)
MODIFIER_SUFFIXES = frozenset(
    "allowed closed disabled enabled free off on open".split()
)

_BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | WEAK_BOILERPLATE_WORDS
# Classes and ids on these tags are generated from their text, or use "header" to mean a table header.
_NAME_CHECK_EXEMPT_TAGS = HEADING_TAGS | {"main", "th", "thead", "tr"}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PATH_SIGNS = str.maketrans(".#*", "___")


class BoilerplateStatus(IntEnum):
    """Boilerplate (`FURNITURE`) is excluded from the surrounding text, as is `DOUBTFUL` unless it holds the article."""

    PLAIN = 0
    DOUBTFUL = 1
    FURNITURE = 2


class Kind(NamedTuple):
    """A classified start tag.

    `names` holds its `.class` and `#id` selectors. `declared` and `named` are the boilerplate statuses derived from
    its markup and its names respectively.
    """

    tag: str
    names: frozenset[str]
    declared: BoilerplateStatus
    named: BoilerplateStatus
    is_article: bool
    is_header: bool

    def is_like(self, other: "Kind") -> bool:
        """Return whether two siblings appear to belong to the same series, based on their tags and classes."""
        classes, other_classes = (
            {name for name in kind.names if name[0] == "."} for kind in (self, other)
        )
        return self.tag == other.tag and (
            self.tag == "section"
            or classes == other_classes
            or not classes.isdisjoint(other_classes)
        )


class KindCache(dict):
    """Cache of classified start tags, keyed by tag name and attributes so that each is parsed only once."""

    def __missing__(self, start_tag: tuple[str, str]) -> Kind:
        self[start_tag] = kind = _classify_element(
            start_tag[0], parse_attributes(start_tag[1])
        )
        return kind


def _classify_element(tag: str, attributes: dict[str, str]) -> Kind:
    names = {
        prefix
        + name.translate(_PATH_SIGNS): [
            word.lower() for word in _NAME_WORD.findall(name)
        ]
        for prefix, key in ((".", "class"), ("#", "id"))
        for name in attributes.get(key, "").split()
    }
    is_article = tag == "article" or any(
        STRUCTURE_WORDS.issuperset(words) and not ARTICLE_WORDS.isdisjoint(words)
        for words in names.values()
    )
    name_status = max(
        (
            _classify_by_name(tag, name, words, is_article)
            for name, words in names.items()
        ),
        default=BoilerplateStatus.PLAIN,
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        markup_status = BoilerplateStatus.FURNITURE
    else:
        # Some sites wrap the entire page in a single form.
        markup_status = (
            BoilerplateStatus.DOUBTFUL if tag == "form" else BoilerplateStatus.PLAIN
        )
    is_header = not is_hidden and (
        tag == "header" or any(words[-1:] == ["header"] for words in names.values())
    )
    return Kind(
        tag.translate(_PATH_SIGNS),
        frozenset(names),
        markup_status,
        name_status,
        is_article,
        is_header,
    )


def _classify_by_name(
    tag: str, name: str, words: list[str], is_article: bool
) -> BoilerplateStatus:
    """`comment-list` is furniture, `sidebar-right` may be, and `comments-open` and `related-work` are not."""
    has_strong_keyword = not STRONG_BOILERPLATE_WORDS.isdisjoint(words)
    has_boilerplate_hint = has_strong_keyword or (
        tag in BLOCK_TAGS and not WEAK_BOILERPLATE_WORDS.isdisjoint(words)
    )
    if not has_boilerplate_hint or tag in _NAME_CHECK_EXEMPT_TAGS:
        return BoilerplateStatus.PLAIN
    if words[0] in MODIFIER_PREFIXES or words[-1] in MODIFIER_SUFFIXES:
        return BoilerplateStatus.PLAIN
    if all(word in _BOILERPLATE_WORDS or word in STRUCTURE_WORDS for word in words):
        return BoilerplateStatus.FURNITURE
    is_title_slug = tag == "section" and name[0] == "#"
    is_doubtful = (
        has_strong_keyword
        and tag in BLOCK_TAGS
        and not is_article
        and not is_title_slug
    )
    return BoilerplateStatus.DOUBTFUL if is_doubtful else BoilerplateStatus.PLAIN
