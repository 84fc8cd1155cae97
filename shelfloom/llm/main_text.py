"""Main text extraction from web pages using tag-path ratios.

Text with the same root-to-leaf tag path has the same role in a page, and article paths contain far
more text and punctuation than boilerplate paths (Wu, Li, Hu and Wu, "Web News Extraction
via Path Ratios", CIKM 2013). For each page:

1. *Aggregate* the length and punctuation count of non-link text per path, divided by the number of
   occurrences of the path's container. A path step is a tag plus its first class, or its position
   for lists and containers without a class. The values are weighted by markup hints.
2. *Smooth* both ratios over the path tree, so that headings, lists, tables and nested containers
   inherit the scores of neighbouring paragraphs.
3. *Combine* them into one score and smooth it in document order: a block between two parts of the
   article, or a heading directly above one, is included regardless of its position in the tree.
4. *Threshold*: keep the blocks that reach a given fraction of the page's highest score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from shelfloom.llm.batches import make_text_udf
from shelfloom.llm.html_blocks import Element, Page
from shelfloom.llm.html_hints import (
    ARTICLE,
    DEFAULT_CLASS_KEYWORDS,
    CONTAINER_TAGS,
    FAINT,
    HEADING_TAGS,
    LIKELY,
    MAIN,
    ClassKeywords,
    Hints,
)

_LIST_TAGS = frozenset("dl ol table ul".split())
# Inside these tags, classes are only used for syntax highlighting.
_CODE_TAGS = frozenset("code kbd pre samp".split())
_PUNCTUATION = ".,;:!?。，、！？।،"

# Fraction of a container's score propagated within the same text, and to unrelated containers.
_WITHIN, _ACROSS = 0.8, 0.15
# Fraction of a block's score propagated past a run of links or boilerplate.
_INTERRUPTION_DECAY = 0.65
# Approximate score of one plain sentence. The baseline for boilerplate, even on pages without one.
_SENTENCE_LENGTH = 20.0

HintsFn = Callable[[Element], Hints]


class _PathStep(NamedTuple):
    """A tag path step. ``boost`` and ``damping`` are the strongest values from the root down."""

    tag: str
    label: str = ""
    boost: float = 1.0
    damping: float = 1.0
    in_article: bool = False
    holds_blocks: bool = False
    position: int = 0

    @property
    def is_furniture(self) -> bool:
        return self.damping < FAINT

    @property
    def weight(self) -> float:
        return self.damping if self.is_furniture else self.damping * self.boost


@dataclass(eq=False)
class _PathNode:
    """A node in a page's tag path tree."""

    step: _PathStep
    parent: _PathNode | None
    occurrences: int = 0
    length: float = 0.0
    punctuation: float = 0.0
    linked: int = 0
    children: dict[_PathStep, _PathNode] = field(default_factory=dict)

    @property
    def is_container(self) -> bool:
        """Whether this is a container. Nodes without child blocks qualify only if standalone."""
        if self.parent is None or self.step.tag not in CONTAINER_TAGS:
            return self.parent is None
        is_standalone = (
            self.step.tag not in ("div", "td")
            or self.step.label
            or not self.parent.parent
        )
        return self.step.holds_blocks or bool(is_standalone and self.occurrences == 1)

    @property
    def unlinked(self) -> float:
        """Link density multiplier: 1 for up to 50% link text, decreasing above that."""
        return min(2 * self.length / (self.length + self.linked), 1.0)


class _TextPlacement(NamedTuple):
    """The path and context of an element's text. ``damping`` comes from its inline ancestors."""

    path: _PathNode
    damping: float = 1.0
    linked: bool = False
    in_code: bool = False


class _Block(NamedTuple):
    path: _PathNode
    runs: list[tuple[str, _TextPlacement]]


def extract_main_text(
    html: Column | str,
    threshold: float = 0.4,
    words: ClassKeywords = DEFAULT_CLASS_KEYWORDS,
) -> Column:
    """Extract each page's article: the blocks scoring at least ``threshold`` times the top score.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. Malformed HTML is parsed leniently, and
    runtime is linear in page length. Returns "" for null pages and pages without an article.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(page or "", threshold, words)
            for page in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return make_text_udf(lambda: extract_batch, "string")(html)


def extract_page_text(
    html: str, threshold: float = 0.4, words: ClassKeywords = DEFAULT_CLASS_KEYWORDS
) -> str:
    page = Page(html)
    cached_hints = cache(words.hints)
    paths, placements = _build_tag_paths(
        page, lambda element: cached_hints(element.name, element.attributes)
    )
    blocks = _aggregate_block_stats(page, placements)
    scores = _score_blocks([block.path for block in blocks], _score_paths(paths))
    max_score, lines = max(scores, default=0), []
    for (path, runs), score in zip(blocks, scores):
        cutoff = threshold * max(max_score, _SENTENCE_LENGTH * path.step.is_furniture)
        if score >= cutoff > 0:
            lines.append(
                _join_and_normalize(
                    text
                    for text, placement in runs
                    if score * placement.damping >= cutoff
                )
            )
    return "\n".join(filter(None, lines))


def _join_and_normalize(texts: Iterable[str]) -> str:
    return " ".join("".join(texts).split())


def _build_tag_paths(
    page: Page, get_hints: HintsFn
) -> tuple[list[_PathNode], dict[Element, _TextPlacement]]:
    """Return the page's tag paths, parents first, and the text placement of each element."""
    paths, (article_container, wrapper_hints) = [
        _PathNode(_PathStep("body"), None, 1)
    ], _find_article_container(page, get_hints)
    placements = {page.elements[0]: _TextPlacement(paths[0])}
    for position, element in enumerate(page.elements[1:]):
        path, damping, in_link, in_code = placements[element] = placements[
            element.parent
        ]
        if not path.step.damping:
            continue
        hints = wrapper_hints.get(element) or get_hints(element)
        if in_code and hints.damping:
            hints = Hints()
        if element.is_block:
            hints = (
                hints._replace(damping=min(hints.damping, damping))
                if damping < 1
                else hints
            )
            step = _build_path_step(
                element, position, path.step, hints, element is article_container
            )
            if step not in path.children:
                paths.append(path.children.setdefault(step, _PathNode(step, path)))
            path, damping = path.children[step], 1.0
            path.occurrences += 1
        elif hints.damping < LIKELY:
            damping = min(damping, hints.damping)
        in_code = in_code or element.name in _CODE_TAGS
        placements[element] = _TextPlacement(
            path, damping, in_link or element.is_link, in_code
        )
    return paths, placements


def _build_path_step(
    element: Element,
    position: int,
    parent: _PathStep,
    hints: Hints,
    is_article_container: bool,
) -> _PathStep:
    tag = element.name
    has_article_hint = hints.boost == ARTICLE
    boost = ARTICLE if is_article_container else max(hints.boost, parent.boost)
    damping = hints.damping
    if (is_article_container and hints.boost > 1) or (
        tag == "footer" and parent.tag == "blockquote"
    ):
        damping = 1.0
    damping = min(damping, parent.damping, hints.as_header if boost == 1 else 1.0)
    weights = boost, damping, has_article_hint or parent.in_article
    if tag not in CONTAINER_TAGS:
        return _PathStep(tag, "", *weights, False, position * (tag in _LIST_TAGS))
    label = "" if is_article_container else hints.label
    use_position = element.holds_blocks and not label and damping >= FAINT
    return _PathStep(
        tag, label, *weights, element.holds_blocks, position * use_position
    )


def _find_article_container(
    page: Page, get_hints: HintsFn
) -> tuple[Element | None, dict[Element, Hints]]:
    """Return the container of the headline and body text, and hint overrides for article wrappers.

    The headline is the longest ``h1``, excluding site names in the masthead. A wrapper either
    encloses the main column or a single long article, or holds most of the page's text and is a
    form or an ancestor of an ``h1``. Wrappers are never boilerplate, regardless of their names.
    """
    lengths, root = Counter(), page.elements[0]
    for runs in page.blocks:
        for text, element in runs:
            lengths[element] += len(text)
    by_tag = defaultdict(list)
    for element in reversed(page.elements[1:]):
        lengths[element.parent] += lengths[element]
        by_tag[element.name].append(element)

    def find_longest(elements: Iterable[Element]) -> Element:
        return max(elements, key=lengths.__getitem__, default=root)

    def get_containers(element: Element) -> list[Element]:
        return [
            ancestor
            for ancestor in element.ancestors()
            if ancestor.name in CONTAINER_TAGS
        ]

    def in_masthead(heading: Element) -> bool:
        hints = get_hints(heading.parent)
        return min(hints.damping, hints.as_header) < FAINT and hints.boost == 1

    def is_long_article(node: Element) -> bool:
        is_long = lengths[node] > lengths[root] / 10 and article_counts[node.parent] < 2
        return (
            is_long
            and get_hints(node).boost == ARTICLE
            and get_hints(node).damping >= FAINT
        )

    article_counts = Counter(node.parent for node in by_tag["article"])
    headline = find_longest(
        heading for heading in by_tag["h1"] if not in_masthead(heading)
    )
    article_container = next(
        (
            node
            for node in get_containers(headline)
            if lengths[node] > 2 * lengths[headline]
        ),
        None,
    )
    article = find_longest(
        filter(
            is_long_article,
            get_containers(headline) or by_tag["article"] or by_tag["div"],
        )
    )
    candidates = [*get_containers(find_longest(by_tag["h1"])), *by_tag["form"]]
    large_wrappers = (node for node in candidates if lengths[node] > lengths[root] / 2)
    wrapper_hints = {
        node: Hints(1.0, 1.0, *get_hints(node)[2:])
        for node in (*large_wrappers, *get_containers(article))
    }
    enclosing_article = next(
        (node for node in get_containers(headline) if node.name == "article"), root
    )
    for node in (
        *get_containers(find_longest(by_tag["main"])),
        *get_containers(enclosing_article),
    ):
        wrapper_hints[node] = Hints(boost=min(get_hints(node).boost, MAIN))
    return article_container, wrapper_hints


def _aggregate_block_stats(
    page: Page, placements: dict[Element, _TextPlacement]
) -> list[_Block]:
    """Add each block's text statistics to its path, and return the blocks that contributed."""
    blocks = []
    for runs in page.blocks:
        placed_runs = [(text, placements[element]) for text, element in runs]
        visible_runs = [
            (text, placement)
            for text, placement in placed_runs
            if placement.path.step.damping
        ]
        undamped_runs = [
            (text, placement)
            for text, placement in visible_runs
            if placement.damping == 1
        ]
        if block_text := _join_and_normalize(text for text, _ in undamped_runs):
            path = undamped_runs[0][1].path
            link_length = min(
                sum(len(text) for text, placement in undamped_runs if placement.linked),
                len(block_text),
            )
            link_length = 0 if path.step.tag in HEADING_TAGS else link_length
            path.linked += link_length
            path.length += len(block_text) - link_length
            path.punctuation += sum(map(block_text.count, _PUNCTUATION)) * (
                1 - link_length / len(block_text)
            )
            blocks.append(_Block(path, visible_runs))
    return blocks


def _score_paths(paths: list[_PathNode]) -> dict[_PathNode, float]:
    """Score each path by combining its smoothed length and punctuation ratios."""
    container_by_path: dict[_PathNode, _PathNode] = {}
    for path in paths:
        container_by_path[path] = (
            path if path.is_container else container_by_path[path.parent]
        )
    lengths = _smooth_ratios(container_by_path, {path: path.length for path in paths})
    punctuation = _smooth_ratios(
        container_by_path, {path: path.punctuation for path in paths}
    )
    return {
        p: lengths[p] ** 0.75 * (p.step.weight + punctuation[p]) ** 0.25
        for p in lengths
    }


def _smooth_ratios(
    container_by_path: dict[_PathNode, _PathNode], values: dict[_PathNode, float]
) -> dict[_PathNode, float]:
    """Sum the path ratios per container and propagate them through the tree with decay.

    A container nested among paragraphs inherits their full score. A score that comes only from one
    child container propagates to its siblings to the extent that they are part of the same text.
    """
    visible = {
        path: container
        for path, container in container_by_path.items()
        if path.step.damping
    }
    edges = [
        (path, visible[path.parent])
        for path, container in visible.items()
        if container is path and path.parent
    ]
    direct = Counter()
    for path, container in visible.items():
        direct[container] += values[path] * path.step.weight / container.occurrences
    smoothed = direct.copy()
    subtree_max = direct.copy()
    for container, parent in reversed(edges):
        subtree_max[parent] = max(subtree_max[parent], _WITHIN * subtree_max[container])
        smoothed[parent] = max(
            smoothed[parent], _decay_factor(container, parent) * smoothed[container]
        )
    for container, parent in edges:
        damping_ratio = container.step.damping / parent.step.damping
        if parent.parent and container.step.tag != "article":
            direct[container] = max(direct[container], damping_ratio * direct[parent])
        smoothed[container] = max(
            smoothed[container],
            direct[container],
            damping_ratio * _decay_factor(container, parent) * smoothed[parent],
        )

    def get_path_ratio(path: _PathNode, container: _PathNode) -> float:
        # A headline is often outside the container that holds its body text.
        ratio = max(
            smoothed[container], subtree_max[container] if path.step.tag == "h1" else 0
        )
        return ratio * path.step.damping / container.step.damping

    return {
        path: get_path_ratio(path, container) for path, container in visible.items()
    }


def _decay_factor(container: _PathNode, parent: _PathNode) -> float:
    tag = container.step.tag
    is_unlabelled = not container.step.label
    if parent.step.in_article and tag != "article":
        return 1.0
    if parent.step.boost == ARTICLE:
        return (
            _WITHIN if tag == "section" or (tag == "div" and is_unlabelled) else _ACROSS
        )
    return _WITHIN if tag == "section" and is_unlabelled and parent.parent else _ACROSS


def _score_blocks(
    block_paths: list[_PathNode], path_scores: dict[_PathNode, float]
) -> list[float]:
    """Score each block, given the blocks' paths in document order."""

    def propagate_prose_scores(paths: Iterable[_PathNode]) -> Iterator[float]:
        running_score, previous = 0.0, None
        for path in paths:
            if path is not previous and previous and _interrupts_content(previous):
                running_score *= _INTERRUPTION_DECAY
            yield running_score
            if path.punctuation and path.step.tag not in HEADING_TAGS:
                running_score = max(running_score, path_scores[path] * path.unlinked)
            previous = path

    scores, score, section_score = [], 0.0, 0.0
    reversed_paths = block_paths[::-1]
    neighbour_scores = zip(
        [*propagate_prose_scores(block_paths)][::-1],
        propagate_prose_scores(reversed_paths),
    )
    for path, context_score in zip(reversed_paths, map(min, neighbour_scores)):
        # A heading inherits from the next block, and an h1 from all text up to the next heading.
        is_heading = path.step.tag in HEADING_TAGS and not path.step.is_furniture
        heading_score = max(score, section_score * (path.step.tag == "h1")) * is_heading
        inherited_score = (
            max(context_score, _WITHIN * heading_score) * path.step.damping
        )
        # Penalize links unless both the path score and the surrounding blocks indicate main text.
        score = max(
            max(path_scores[path], inherited_score) * path.unlinked,
            min(path_scores[path], context_score),
        )
        section_score = 0.0 if is_heading else max(section_score, score)
        scores.append(score)
    return scores[::-1]


def _interrupts_content(path: _PathNode) -> bool:
    return path.step.is_furniture or path.unlinked < 1
