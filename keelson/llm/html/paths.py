"""Selector-style paths from a page's body to one of its elements, such as `body div#page div.post*`.

Each step specifies a tag and required names (classes and ids). A `*` wildcard marks extra names that vary by page.
"""

import re
from typing import NamedTuple

from keelson.llm.html.kinds import Kind

WILDCARD = "*"

_NAME_START = re.compile("(?=[.#])")


class PathStep(NamedTuple):
    tag: str
    names: frozenset[str]
    varies: bool

    def admits(self, kind: Kind) -> bool:
        """Return whether an element matches. A step with names matches even if other names suggest boilerplate."""
        if self.names:
            return kind.tag == self.tag and self.names <= kind.names
        return kind.tag == self.tag and self.is_exact(kind) and not kind.named

    def is_exact(self, kind: Kind) -> bool:
        """Return whether a matching element has extra names if and only if the step has a wildcard."""
        return (kind.names != self.names) == self.varies


def read_path(path: str) -> list[PathStep]:
    parts = (
        (_NAME_START.split(step.removesuffix(WILDCARD)), step.endswith(WILDCARD))
        for step in path.split(" ")
    )
    return [
        PathStep(tag, frozenset(names), has_wildcard)
        for (tag, *names), has_wildcard in parts
    ]


def format_path(kinds: list[Kind]) -> str:
    """Format a path that includes all classes and ids of each element."""
    return " ".join(kind.tag + "".join(sorted(kind.names)) for kind in kinds)
