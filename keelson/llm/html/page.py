"""Single-page article extraction: score the containers, find the article's root element and extract its text.

Scores are only used to locate the article. Its boundaries come from the page structure, and no part of it is ever
dropped for being short.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from keelson.llm.html.kinds import Kind, KindCache, BoilerplateStatus
from keelson.llm.html.markup import BLOCK_TAGS, HEADING_TAGS, Element, parse
from keelson.llm.html.paths import PathStep

CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dd li p pre".split())

# Score multipliers for `article` elements, content inside boilerplate, and heading and link text.
ARTICLE_BONUS = 2.0
BOILERPLATE_PENALTY = 0.1
LABEL_WEIGHT = 0.05
# A block is a menu if multiple links outside paragraphs and headings make up at least this fraction of its text.
MENU_LINK_DENSITY = 0.8


@dataclass(slots=True)
class _ElementStats:
    """Per-element statistics. Totals exclude boilerplate descendants.

    `score` covers all of the element's text; `near_score` and `near_prose` exclude text in nested containers.
    """

    kind: Kind
    standing: BoilerplateStatus = BoilerplateStatus.PLAIN
    worst_standing_above: BoilerplateStatus = BoilerplateStatus.PLAIN
    in_code: bool = False
    in_content: bool = False
    score: float = 0.0
    near_score: float = 0.0
    has_prose: bool = False
    near_prose: bool = False
    has_title: bool = False
    has_paragraph: bool = False
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0

    @property
    def heads_content(self) -> bool:
        """Whether this is an article or section header, from which only the headings are extracted."""
        return self.kind.is_header and self.in_content


class Article(NamedTuple):
    """An article's location. `root` contains the whole article; `core` is the container in it with the most prose."""

    root: Element
    core: Element


class Page:
    """A parsed page. All methods run in time linear in the page size, and ties go to the first container."""

    def __init__(self, html: str, kinds: KindCache):
        self._elements = parse(html)
        self._facts = {
            element: _ElementStats(kinds[element.tag, element.attributes])
            for element in self._elements
        }
        for element in self._elements[1:]:
            self._inherit(element)
        for element in reversed(self._elements):
            self._measure(element)

    def own_article(self) -> Article | None:
        """Return the article around the highest-scoring container, or None if no candidate has text."""
        core = self._best(self._elements)
        return core and Article(self._widened(core), core)

    def article_on(self, path: list[PathStep]) -> Article | None:
        """Return the article at a generalised path, preferring the most exact match, or None if there is no text."""
        inexact_counts = {self._elements[0]: 0}
        for step in path[1:]:
            inexact_counts = {
                child: n_inexact + (not step.is_exact(kind))
                for parent, n_inexact in inexact_counts.items()
                for child in _child_elements(parent)
                if step.admits(kind := self._facts[child].kind)
            }
        roots = {core: root for root in inexact_counts if (core := self._best_in(root))}
        core = min(
            roots,
            key=lambda core: (inexact_counts[roots[core]], -self._merit(core)),
            default=None,
        )
        return core and Article(self._widened(roots[core]), core)

    def kinds_above(self, element: Element) -> list[Kind]:
        """Return the `Kind` of each element on the path from the body to `element`, inclusive."""
        return [self._facts[node].kind for node in _self_and_ancestors(element)][::-1]

    def text_of(self, article: Article) -> str:
        """Return the article text, one block per line, with boilerplate removed and whitespace collapsed."""
        core_path = set(_self_and_ancestors(article.core))
        blocks, stack = [[]], self._parts(article)[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                blocks[-1].append(node)
                continue
            if node is None or node.block is node or node.tag == "br":
                blocks.append([])
            if node:
                children = (
                    node.children
                    if node in core_path or not self._facts[node].standing
                    else self._headings(node)
                )
                stack += (
                    [None, *reversed(children)]
                    if node.block is node
                    else reversed(children)
                )
        return "\n".join(
            filter(None, (" ".join("".join(parts).split()) for parts in blocks))
        )

    def _inherit(self, element: Element) -> None:
        stats = self._facts[element]
        parent_stats = self._facts[element.parent]
        stats.in_code = parent_stats.in_code or element.tag in ("code", "pre")
        stats.in_content = (
            parent_stats.in_content
            or parent_stats.kind.is_article
            or parent_stats.kind.tag in ("main", "section")
        )
        stats.standing = (
            stats.kind.declared
            if stats.in_code
            else max(stats.kind.declared, stats.kind.named)
        )
        stats.worst_standing_above = max(
            parent_stats.worst_standing_above, parent_stats.standing
        )

    def _measure(self, element: Element) -> None:
        """Add an element's direct text to its children's totals and propagate the result to its parent."""
        stats, tag = self._facts[element], element.tag
        n_chars = sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        stats.chars, stats.score, stats.near_score = (
            stats.chars + n_chars,
            stats.score + n_chars,
            stats.near_score + n_chars,
        )
        if tag == "a" and "href" in element.attributes.lower():
            stats.link_chars, stats.n_links = stats.chars, 1
        if stats.chars and tag in PROSE_TAGS:
            stats.has_prose = stats.near_prose = True
            stats.has_title |= tag == "h1" and stats.link_chars < stats.chars
            stats.has_paragraph |= tag == "p"
        if tag == "a" or tag in HEADING_TAGS:
            stats.score, stats.near_score = _discount_label_score(
                stats.score
            ), _discount_label_score(stats.near_score)
        if tag == "p" or tag in HEADING_TAGS or stats.in_code or stats.kind.is_article:
            stats.link_chars = stats.n_links = 0
        elif (
            tag in BLOCK_TAGS
            and stats.n_links > 1
            and stats.link_chars >= MENU_LINK_DENSITY * stats.chars > 0
        ):
            stats.standing = BoilerplateStatus.FURNITURE
        if element.parent:
            self._pass_up(stats, self._facts[element.parent])

    @staticmethod
    def _pass_up(stats: _ElementStats, parent_stats: _ElementStats) -> None:
        parent_stats.has_title |= stats.has_title and (
            not stats.standing or stats.heads_content
        )
        if stats.standing:
            return
        parent_stats.score += stats.score
        parent_stats.has_prose |= stats.has_prose
        parent_stats.has_paragraph |= stats.has_paragraph
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.n_links += stats.n_links
        if stats.kind.tag not in CONTAINER_TAGS:
            parent_stats.near_score += stats.near_score
            parent_stats.near_prose |= stats.near_prose

    def _merit(self, element: Element) -> float:
        """Score a core candidate. Suspected boilerplate needs a paragraph; definite boilerplate also needs a title."""
        stats = self._facts[element]
        if element.tag not in CONTAINER_TAGS:
            return 0.0
        score = stats.near_score * (ARTICLE_BONUS if element.tag == "article" else 1)
        boilerplate_status = max(stats.standing, stats.worst_standing_above)
        if not boilerplate_status:
            return score
        is_eligible = stats.has_paragraph and (
            boilerplate_status == BoilerplateStatus.DOUBTFUL or stats.has_title
        )
        return score * BOILERPLATE_PENALTY if is_eligible else 0.0

    def _best(self, elements: Iterable[Element]) -> Element | None:
        best = max(elements, key=self._merit)
        return best if self._merit(best) else None

    def _best_in(self, root: Element) -> Element | None:
        """Find the core under `root`. Fall back to `root` if it has any text, as it matches a host consensus path."""
        subtree = [root]
        for element in subtree:
            subtree.extend(_child_elements(element))
        return self._best(subtree) or (root if self._facts[root].score else None)

    def _widened(self, start: Element) -> Element:
        """Expand `start` to the element that contains the whole article, including its title and other sections."""
        ancestors = list(_self_and_ancestors(start))
        semantic_roots = (
            [node for node in ancestors if node.tag == "article"][:1]
            or [node for node in ancestors if self._facts[node].kind.is_article][-1:]
            or [node for node in ancestors if node.tag == "main"][:1]
        )
        root = current = semantic_roots[0] if semantic_roots else start
        is_contiguous = True
        is_complete = root.tag in ("article", "main")
        while parent := current.parent:
            siblings = [
                stats
                for stats in map(self._facts.get, _child_elements(parent))
                if stats is not self._facts[current]
            ]
            siblings = [
                stats for stats in siblings if stats.score and not stats.standing
            ]
            if is_contiguous and any(
                self._goes_on_in(self._facts[current], stats) for stats in siblings
            ):
                root = parent
            elif self._is_introduced_in(self._facts[root], parent, is_complete):
                root = parent
            elif siblings:
                is_contiguous = False
            current = parent
        return root

    @staticmethod
    def _goes_on_in(part: _ElementStats, sibling: _ElementStats) -> bool:
        return part.kind.is_like(sibling.kind) and (
            sibling.has_prose
            or not part.has_prose
            or bool(part.kind.names)
            or part.kind.tag == "section"
        )

    def _is_introduced_in(
        self, part: _ElementStats, ancestor: Element, is_complete: bool
    ) -> bool:
        """Return whether `ancestor` has the title that `part` lacks, or adds its own prose to an incomplete part.

        The body also contains the site name and legal notices, so it only qualifies for an incomplete, untitled part.
        """
        stats = self._facts[ancestor]
        if ancestor.parent is None:
            return stats.near_prose and not is_complete and not part.has_title
        return (stats.has_title and not part.has_title) or (
            stats.near_prose and not is_complete
        )

    def _parts(self, article: Article) -> list[Element]:
        """Return the root, or only the article's sections if the root is a body that merely wraps them."""
        root, core = article
        if root.parent or core is root or self._facts[root].near_prose:
            return [root]
        *_, part, _ = map(self._facts.get, _self_and_ancestors(core))
        return [
            child
            for child in _child_elements(root)
            if self._goes_on_in(part, self._facts[child])
        ]

    def _headings(self, boilerplate: Element) -> list[Element]:
        headings = []
        stack = [boilerplate] if self._facts[boilerplate].heads_content else []
        while stack:
            element = stack.pop()
            if element.tag in HEADING_TAGS and not self._facts[element].standing:
                headings.append(element)
            elif (
                not self._facts[element].standing or self._facts[element].heads_content
            ):
                stack += reversed(list(_child_elements(element)))
        return headings


def _discount_label_score(score: float) -> float:
    """Down-weight heading or link text, with a floor so that deep nesting cannot reduce the score to zero."""
    return score and max(score * LABEL_WEIGHT, LABEL_WEIGHT)


def _child_elements(parent: Element) -> Iterator[Element]:
    return (child for child in parent.children if not isinstance(child, str))


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
