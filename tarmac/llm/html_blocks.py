"""Split a web page into a flat list of text blocks and compute numeric features for each."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np

# HTML tag categories. Non-inline tags mark block boundaries.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in class names, ids and roles that indicate article content or boilerplate.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo promotion recommended"
    " related replies reply search share sharing side sidebar signup social sponsor sponsored"
    " subscribe subscription toolbar topbar widget".split()
)
# Class names such as "has-sidebar" or "tag-social" describe state or metadata, not an element's role.
_STATE_PREFIXES = frozenset("category has layout no tag with without".split())
# Minimum fraction of a page's body text that the title's section must contain.
_MIN_SECTION_FRACTION = 0.4

_TOKEN_RE = re.compile(
    rf"""(?P<text>[^<]+|<(?![a-z!?/]))
    |<!--.*?(?:-->|\Z)
    |<(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    |<(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; eight already exceed any code point.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Scope(NamedTuple):
    """The markup context that text inherits from its enclosing elements.

    ``article`` is 3 inside ``<article>``, 2 inside ``<main>``, 1 inside an element with an article
    keyword, and 0 otherwise. ``furniture`` counts the enclosing elements marked as boilerplate.
    """

    element: str = ""
    block_element: str = ""
    article: int = 0
    furniture: int = 0
    is_unseen: bool = False

    def enter(self, tag: str, attributes: str) -> "Scope":
        """Return the scope inside a child element."""
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        if tag in ("html", "body"):
            keywords, is_hidden = frozenset(), False
        boilerplate_markers = (
            keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
        )
        if self.article > 1 or keywords & _ARTICLE_KEYWORDS - {"main"}:
            # An article's own header contains its title, so it is not boilerplate.
            boilerplate_markers -= {"header"}
        keyword_level = int(not keywords.isdisjoint(_ARTICLE_KEYWORDS))
        return Scope(
            tag,
            self.block_element if tag in _INLINE_TAGS else tag,
            max(self.article, {"article": 3, "main": 2}.get(tag, keyword_level)),
            0 if tag == "main" else self.furniture + bool(boilerplate_markers),
            self.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
        )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    tokenized = [
        [word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names
    ]
    keywords = (
        word for words in tokenized for word in words if words[0] not in _STATE_PREFIXES
    )
    is_hidden = "hidden" in values or _HIDDEN_STYLE_RE.search(values.get("style", ""))
    return frozenset(keywords), bool(is_hidden)


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``link_density`` is the fraction of the text inside links. ``shared_depth`` is the number of
    ancestor elements shared with the previous block.
    """

    text: str
    words: int
    link_density: float
    scope: Scope
    shared_depth: int


class _OpenElementStack:
    """A lenient element stack: end tags also close open descendants; unmatched ones are ignored."""

    def __init__(self):
        self.scope = Scope()
        self._outer: list[Scope] = []
        self._counts = Counter()
        self._least_depth = 0

    def open(self, tag: str, attributes: str) -> None:
        block_tag = self.scope.block_element
        ends_paragraph = (
            block_tag == "p" and tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        )
        if (
            ends_paragraph or block_tag == tag in _IMPLICITLY_CLOSED_TAGS
        ) and not self._embedded():
            self.close(block_tag)
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._outer.append(self.scope)
            self._counts[tag] += 1
            self.scope = self.scope.enter(tag, attributes)

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._counts[tag] and closed_tag != tag:
            closed_tag, self.scope = self.scope.element, self._outer.pop()
            self._counts[closed_tag] -= 1
        self._least_depth = min(self._least_depth, len(self._outer))

    def take_least_depth(self) -> int:
        """Return the minimum stack depth since the last call and reset it to the current depth."""
        min_depth, self._least_depth = self._least_depth, len(self._outer)
        return min_depth

    def _embedded(self) -> bool:
        return self.scope.is_unseen and any(self._counts[tag] for tag in _NON_TEXT_TAGS)

    def breaks_at(self, tag: str) -> bool:
        """Return whether a tag ends the block. An image or button within a sentence does not."""
        return (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._embedded()
        )


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


def _iter_text_runs(
    html: str, stack: _OpenElementStack
) -> Iterator[list[tuple[str, bool, Scope]]]:
    """Yield the visible text between block-level tags as lists of ``(text, in_link, scope)``."""
    run, in_link = [], False
    for token in _TOKEN_RE.finditer(html):
        text, _, closing_slash, name, attributes = token.groups()
        tag = (name or "").lower()
        if text or tag == "br":
            if not stack.scope.is_unseen:
                run.append((_decode_entities(text or " "), in_link, stack.scope))
        elif tag:
            if run and stack.breaks_at(tag):
                yield run
                run, in_link = [], in_link and not closing_slash
            if tag == "a":
                in_link = not closing_slash and "href" in attributes.lower()
            if closing_slash:
                stack.close(tag)
            else:
                stack.open(tag, attributes)
    yield run


def extract_text_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed."""
    blocks, stack = [], _OpenElementStack()
    for run in _iter_text_runs(html, stack):
        if words := "".join(text for text, _, _ in run).split():
            link_words = "".join(text for text, in_link, _ in run if in_link).split()
            link_density = sum(map(len, link_words)) / sum(map(len, words))
            scope = max(run, key=lambda fragment: len(fragment[0].strip()))[2]
            shared_depth = stack.take_least_depth()
            blocks.append(
                Block(" ".join(words), len(words), link_density, scope, shared_depth)
            )
    return blocks


FEATURES = (
    "is_furniture",
    "in_article",
    "page_has_article",
    "under_title",
    "is_title",
    "is_heading",
    "is_prose",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)


def _count_boilerplate_wrappers(scopes: list[Scope]) -> int:
    """Count false-positive boilerplate markers, such as a form wrapping the only titled article."""
    article_scopes = [scope for scope in scopes if scope.article > 1]
    has_title = any(scope.block_element == "h1" for scope in article_scopes)
    return min(scope.furniture for scope in article_scopes) if has_title else 0


def _find_title_section(blocks: list[Block]) -> range:
    """Estimate the article's block range from its title, for pages without article markup.

    The section is the smallest element containing a title and at least ``_MIN_SECTION_FRACTION``
    of the page's body text. Falls back to all blocks if there is none.
    """
    is_content = np.array([not block.scope.furniture for block in blocks], bool)
    non_link_words = [block.words * (1 - block.link_density) for block in blocks]
    cum_words = np.append(0, np.cumsum(is_content * non_link_words))
    title_indices = [
        i for i in np.flatnonzero(is_content) if blocks[i].scope.block_element == "h1"
    ]
    for start in reversed(title_indices):
        end = np.searchsorted(
            cum_words, cum_words[start + 1] + _MIN_SECTION_FRACTION * cum_words[-1]
        )
        if start + 1 < end <= len(blocks):
            depth = min(block.shared_depth for block in blocks[start + 1 : end])
            while end < len(blocks) and blocks[end].shared_depth >= depth:
                end += 1
            while start and blocks[start].shared_depth >= depth:
                start -= 1
            return range(min(i for i in title_indices if i >= start), end)
    return range(len(blocks))


def block_features(blocks: list[Block]) -> np.ndarray:
    """Compute one row of ``FEATURES`` per block. The strongest article markup defines the article."""
    scopes = [block.scope for block in blocks]
    n_wrappers = _count_boilerplate_wrappers(scopes)
    article_level = max(
        (scope.article for scope in scopes if scope.furniture <= n_wrappers), default=0
    )
    section = range(len(blocks)) if article_level else _find_title_section(blocks)
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = [
        (
            scope.furniture > n_wrappers,
            scope.article == article_level > 0,
            article_level > 0,
            i in section,
            scope.block_element == "h1",
            scope.block_element in _HEADING_TAGS,
            scope.block_element in _PROSE_TAGS,
            *padded_stats[i + 1],
            *padded_stats[i],
            *padded_stats[i + 2],
        )
        for i, scope in enumerate(scopes)
    ]
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))
