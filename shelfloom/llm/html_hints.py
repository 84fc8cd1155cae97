"""Infer an element's role from its markup, expressed as weights on its text's content score.

Only navigation or control tags and hidden text get zero weight. Class and id keywords just scale
the score, and have less effect when the name contains other words: ``related`` marks boilerplate,
``related-work`` is a weak signal, and ``has-sidebar`` does not describe the element's role.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Containers of text blocks. Lists, quotes and table rows belong to their enclosing container.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav search select".split()
)
# Content elements, which authors name after their topic rather than their role.
_CONTENT_TAGS = HEADING_TAGS | frozenset(
    "article blockquote caption pre section th thead tr".split()
)

# Score multipliers for articles and main content columns.
ARTICLE, MAIN = 9.0, 3.0
# Damping factors for names that are a strong, moderate or weak boilerplate signal.
SURE, LIKELY, FAINT = 0.02, 0.2, 0.7

_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|["'])\s+hidden\b|display:\s*none|aria-hidden=["']?true""", re.I
)


class Hints(NamedTuple):
    """Element weights. ``as_header`` damps headers outside an article, which are boilerplate."""

    damping: float = 1.0
    as_header: float = 1.0
    boost: float = 1.0
    label: str = ""


@dataclass(frozen=True)
class ClassKeywords:
    """Keywords recognized in classes, ids and roles. With no keywords, only tags are considered.

    ``furniture`` keywords mark boilerplate. ``vague`` keywords do so only if the name has no other
    meaningful words, and ``neutral`` keywords carry no signal. A ``modifier`` and the words after
    it are ignored, since they describe the element's state or topic rather than its role.
    """

    furniture: frozenset[str] = frozenset()
    vague: frozenset[str] = frozenset()
    article: frozenset[str] = frozenset()
    main: frozenset[str] = frozenset()
    neutral: frozenset[str] = frozenset()
    modifier: frozenset[str] = frozenset()

    def hints(self, tag: str, attributes: str) -> Hints:
        matches = _HINT_ATTRIBUTE_PATTERN.findall(attributes)
        names_by_attr = {
            attr.lower(): names.strip("\"'").split() for attr, names in matches
        }
        is_excluded = tag in _BOILERPLATE_TAGS or _HIDDEN_PATTERN.search(attributes)
        damping = float(not is_excluded)
        header_damping = float(tag != "header")
        boost = {"article": ARTICLE, "main": MAIN}.get(tag, 1.0)
        for attr, names in names_by_attr.items():
            for words in map(self._words, names):
                if not (
                    boilerplate_words := (words & self.furniture) | (words & self.vague)
                ):
                    keyword_boost = (
                        ARTICLE
                        if words & self.article
                        else MAIN if words & self.main else 1.0
                    )
                    boost = max(boost, keyword_boost)
                elif boilerplate_words == {"header"}:
                    header_damping = min(
                        header_damping, FAINT if tag in _CONTENT_TAGS else SURE
                    )
                else:
                    damping = min(damping, self._damping(words, tag, attr))
        if tag not in CONTAINER_TAGS:
            return Hints(damping, header_damping)
        if damping == LIKELY and boost == ARTICLE:
            damping = FAINT
        first_class = "".join(names_by_attr.get("class", ())[:1])
        return Hints(damping, header_damping, boost, first_class if boost == 1 else "")

    def _words(self, name: str) -> set[str]:
        words = map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(name))
        return {*takewhile(lambda word: word not in self.modifier, words)}

    def _damping(self, words: set[str], tag: str, attr: str) -> float:
        if attr == "id" and tag in HEADING_TAGS:
            return 1.0
        if not words.difference(
            self.furniture, self.vague, self.neutral, self.article, self.main
        ):
            return SURE
        return (
            LIKELY
            if words & self.furniture and attr != "id" and tag not in _CONTENT_TAGS
            else FAINT
        )


# Keywords commonly used in site templates.
DEFAULT_CLASS_KEYWORDS = ClassKeywords(
    furniture=frozenset(
        """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
        commentlist comments complementary consent contentinfo cookie cookies copyright disqus
        footer gdpr header masthead menu modal nav navbar navigation newsletter pager pagination
        popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe
        toolbar topbar""".split()
    ),
    vague=frozenset("alert brand branding foot logo notice reply side widget".split()),
    article=frozenset("article articlebody entry post story".split()),
    main=frozenset("content main".split()),
    neutral=frozenset(
        """area articles bar block body bottom box button buttons col column container icons inline
        inner item items left links list media outer page panel posts primary right secondary
        section site slot stories text thread title top unit wrap wrapper""".split()
    ),
    modifier=frozenset("category has hide is no not tag topic with without".split()),
)
