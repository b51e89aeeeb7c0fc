"""Main-content extraction: select a page's article nodes using statistics from the site style tree.

Link text, text repeated across a site and presentation that never varies all have low importance. A branch's
importance is a weighted average of its presentation and content importance. The article is the branch with the most
important text, starting at its headline and excluding low-importance descendants.

Branches marked up as menus, adverts, comments or similar boilerplate are also treated as unimportant. This covers
cases the style tree cannot: single-page sites, and adverts and comments that differ on every page.
"""

import math
from dataclasses import dataclass, field

from starmill.llm.page_trees import CELL_TAGS, NO_CUE, STRONG_CUE, TEXT_TAGS

# The more styles a node has, the more weight its presentation gets relative to its content.
ATTENUATION = 0.9
# Multipliers used when locating the article: for text inside <article> or <main>, directly under a headline, and
# inside a branch that is named like boilerplate but may just be a page wrapper.
_ARTICLE_WEIGHT = 4.0
_HEADLINE_WEIGHT = 3.0
_WRAPPED_WEIGHT = 0.2


@dataclass(eq=False)
class _Branch:
    """A page node with its site-level aggregates and derived scores."""

    parent: "_Branch | None"
    family: int
    tag: str
    cue: int
    styles: int
    presentation: float
    # Characters per page in the node's own text: raw and importance-weighted.
    own_chars: float
    own_mass: float
    children: list["_Branch"] = field(default_factory=list)
    chars: float = 0.0
    importance: float = 0.0
    running_text: float = 0.0
    has_headline: bool = False
    weight: float = 1.0

    def sum_up(self) -> None:
        self.chars = self.own_chars + sum(child.chars for child in self.children)
        weighted_chars = self.own_mass + sum(
            child.chars * child.importance for child in self.children
        )
        content_weight = ATTENUATION**self.styles if self.children else 1.0
        self.importance = (
            1 - content_weight
        ) * self.presentation + content_weight * weighted_chars / (self.chars or 1)
        paragraphs = [
            child
            for child in self.children
            if child.tag in TEXT_TAGS and child.cue == NO_CUE
        ]
        self.running_text = self.own_mass + sum(
            child.running_text for child in paragraphs
        )
        self.has_headline = self.tag in ("h1", "main") or any(
            child.has_headline for child in self.children
        )

    def weigh(self) -> None:
        if self.cue == NO_CUE:
            is_article = self.tag in ("article", "main") and self.parent.weight <= 1
            self.weight = self.parent.weight * (_ARTICLE_WEIGHT if is_article else 1)
        else:
            may_be_wrapper = (
                self.has_headline
                or len(
                    {
                        child.family
                        for child in self.children
                        if child.tag not in TEXT_TAGS
                    }
                )
                > 1
            )
            self.weight = (
                self.parent.weight
                * _WRAPPED_WEIGHT
                * (may_be_wrapper and self.cue != STRONG_CUE)
            )

    def claim(self) -> float:
        """Score this branch as a candidate container for the article's paragraphs."""
        headline_importance = max(
            (child.importance for child in self.children if child.tag == "h1"),
            default=0,
        )
        return self.weight * self.running_text * _HEADLINE_WEIGHT**headline_importance

    def has_text_at(self, depth: int) -> bool:
        level = [self]
        for _ in range(depth):
            level = [child for branch in level for child in branch.children]
        return any(branch.running_text for branch in level)

    def lineage(self) -> list["_Branch"]:
        """Return this branch and its ancestors, innermost first."""
        branches = [self]
        while branches[-1].parent:
            branches.append(branches[-1].parent)
        return branches


def article_nodes(nodes: list[dict], min_importance: float) -> list[bool]:
    """Return a mask of the nodes whose text is kept. ``nodes`` must list the root first and parents before children.

    A branch is noise if it scores below ``min_importance`` times the importance of the article's own text. The
    threshold is relative so that the article is retained even when all pages of a site are duplicates.
    """
    branches = _build_branches(nodes)
    containers = [branch for branch in branches if branch.tag not in TEXT_TAGS]
    main = max(containers, key=_Branch.claim)
    paragraphs = [
        child
        for child in main.children
        if child.tag in TEXT_TAGS and child.cue == NO_CUE
    ]
    threshold = (
        min_importance
        * main.running_text
        / (main.own_chars + sum(child.chars for child in paragraphs) or 1)
    )

    main_path = set(main.lineage())
    roots, headline = _find_article_region(branches, main, threshold)
    region, noise = set(), set()
    for branch in branches:
        if branch in roots or branch.parent in region:
            region.add(branch)
        # Table labels repeat across pages, so cells are dropped for low importance only with the whole table.
        is_prunable = branch.tag != "h1" and (
            branch.tag not in CELL_TAGS or branch.parent in main_path
        )
        is_noise = branch.cue != NO_CUE or (
            is_prunable and branch.importance < threshold
        )
        if branch not in main_path and (is_noise or branch.parent in noise):
            noise.add(branch)
    return [
        branch is headline or (branch in region and branch not in noise)
        for branch in branches
    ]


def _build_branches(nodes: list[dict]) -> list[_Branch]:
    # Add one to the page count so that text appearing on every page keeps a small nonzero importance.
    max_spread = math.log(nodes[0]["pages"] + 1)
    branches = []
    for node in nodes:
        parent = branches[node["parent"]] if branches else None
        # Squared so that a node rotating through a few dozen texts also counts as noise.
        novelty = (1 - node["spread"] / max_spread / (node["plain_chars"] or 1)) ** 2
        chars = node["chars"]
        weighted_chars = node["plain_chars"] * novelty
        attributes = (
            node[name] for name in ("family", "tag", "cue", "styles", "presentation")
        )
        branches.append(
            _Branch(
                parent,
                *attributes,
                chars / node["pages"],
                weighted_chars / node["pages"]
            )
        )
        if parent:
            parent.children.append(branches[-1])
    for branch in reversed(branches):
        branch.sum_up()
    for branch in branches[1:]:
        branch.weigh()
    return branches


def _find_article_region(
    branches: list[_Branch], main: _Branch, threshold: float
) -> tuple[set[_Branch], _Branch | None]:
    """Return the roots of the article's subtrees and its headline, if any.

    The region is the <article> enclosing the main text or, failing that, the main text's container and its siblings
    of the same family. Branches between a preceding headline and the region are also included.
    """
    root = next((branch for branch in main.lineage() if branch.tag == "article"), main)
    while root.parent and len(root.parent.children) == 1 and not root.parent.own_chars:
        root = root.parent
    positions = {branch: i for i, branch in enumerate(branches)}
    headlines = [branch for branch in branches if branch.tag == "h1" and branch.weight]
    if root.has_headline or not root.parent:
        return {root}, next(
            (branch for branch in headlines if root in branch.lineage()), None
        )

    depth = main.lineage().index(root)
    roots = {
        root,
        *(
            sibling
            for sibling in root.parent.children
            if sibling.family == root.family and sibling.has_text_at(depth)
        ),
    }
    preceding_headlines = [
        branch for branch in reversed(headlines) if positions[branch] < positions[root]
    ]
    headline = next(
        (branch for branch in preceding_headlines if branch.importance >= threshold),
        None,
    )
    if headline:
        root_path = set(root.lineage())
        roots.update(
            branch
            for branch in branches[positions[headline] : positions[root]]
            if branch not in root_path
        )
        roots = {branch for branch in roots if positions[branch] >= positions[headline]}
    return roots, headline
