"""A small labelled dataset of synthetic pages, built from common layout components.

Article text consists only of ``ARTICLE_WORD``, which appears nowhere else and so labels the blocks.
"""

from random import Random

ARTICLE_WORD = "story"

# Maps each boilerplate region to its semantic tag and the class name of an equivalent ``div``.
_BOILERPLATE_REGIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
}
# Most articles get a plain ``div`` or no container, since those are the hardest cases to learn.
_SEMANTIC_CONTAINERS = ("article", "main", 'div class="post-body"')
_CONTAINERS = (*_SEMANTIC_CONTAINERS, "div", "div", "", "")


def _wrap_in_tag(tag: str, inner_html: str) -> str:
    return f"<{tag}>{inner_html}</{tag.split()[0]}>" if tag else inner_html


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._container = _CONTAINERS[seed % len(_CONTAINERS)]
        self._is_marked = seed % 3 > 0

    def _text(self, min_words: int, max_words: int, word: str = "other") -> str:
        """Generate text with a log-uniformly distributed word count."""
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self._random.random())
        )

    def _link(self, max_words: int, word: str = "other") -> str:
        return _wrap_in_tag('a href="/"', self._text(1, max_words, word))

    def _links(self, max_words: int) -> str:
        count = self._random.randint(3, 5)
        return _wrap_in_tag(
            "ul",
            "".join(_wrap_in_tag("li", self._link(max_words)) for _ in range(count)),
        )

    def _furniture(self, region: str, is_marked: bool) -> str:
        if not is_marked:
            variants = [
                self._links(8),
                _wrap_in_tag("div", self._text(1, 15)),
                _wrap_in_tag("td", self._text(1, 15)),
                _wrap_in_tag("div", " | ".join(self._link(2) for _ in range(5))),
                _wrap_in_tag("p", " | ".join(self._link(2) for _ in range(4))),
                _wrap_in_tag("h3", self._text(1, 3)) + self._links(8),
            ]
            if self._container:
                max_words = 80 if self._container in _SEMANTIC_CONTAINERS else 40
                variants += [
                    _wrap_in_tag(tag, self._text(3, max_words))
                    for tag in ("h2", "p", "p", "div")
                ]
            return self._random.choice(variants)
        parts = [
            self._links(8),
            *(_wrap_in_tag(tag, self._text(1, 90)) for tag in ("p", "p", "div")),
        ]
        parts.append(_wrap_in_tag("h2", self._text(1, 6)))
        tag, class_name = _BOILERPLATE_REGIONS[region]
        inner_html = "".join(self._random.sample(parts, self._random.randint(1, 2)))
        return _wrap_in_tag(
            self._random.choice([tag, f'div class="{class_name}"']), inner_html
        )

    def _paragraph(self, min_words: int = 1) -> str:
        return _wrap_in_tag("p", self._text(min_words, 200, ARTICLE_WORD))

    def _section(self) -> str:
        list_items = "".join(
            _wrap_in_tag("li", self._text(1, 20, ARTICLE_WORD)) for _ in range(3)
        )
        text_with_link = (
            f"{self._text(4, 60, ARTICLE_WORD)} {self._link(5, ARTICLE_WORD)}"
        )
        variants = [
            self._paragraph() + self._paragraph(),
            _wrap_in_tag("p", text_with_link),
            _wrap_in_tag("h2", self._text(1, 8, ARTICLE_WORD)) + self._paragraph(),
            _wrap_in_tag("div", self._text(25, 200, ARTICLE_WORD)),
            self._furniture(
                self._random.choice(["advert", "form", "comments"]), is_marked=True
            ),
        ]
        if self._container in _SEMANTIC_CONTAINERS:
            source_link = _wrap_in_tag("p", self._link(8, ARTICLE_WORD))
            variants += [
                _wrap_in_tag("ul", list_items),
                self._paragraph(3) + source_link + self._paragraph(3),
                self._links(8) + self._paragraph(),
            ]
        return self._random.choice(variants)

    def page(self) -> str:
        sections = [self._section() for _ in range(self._random.randint(0, 6))]
        title_variants = [self._text(1, 16, ARTICLE_WORD)] * 4 + [
            self._link(16, ARTICLE_WORD)
        ]
        title = _wrap_in_tag("h1", self._random.choice(title_variants))
        byline = self._random.choice(["", "", _wrap_in_tag("div", self._link(3))])
        article = _wrap_in_tag(
            self._container, "".join([title, byline, self._paragraph(), *sections])
        )
        before = self._surroundings(["header", "menu", "notice", "advert"])
        after = self._surroundings(["sidebar", "form", "comments", "footer"])
        return _wrap_in_tag("body", before + article + after)

    def _surroundings(self, regions: list[str]) -> str:
        sampled_regions = self._random.sample(regions, self._random.randint(0, 3))
        return "".join(
            self._furniture(region, self._is_marked) for region in sampled_regions
        )


def generate_sample_pages(count: int = 420) -> list[str]:
    """Generate deterministic pages, with and without explicit article and boilerplate markup."""
    return [_PageGenerator(seed).page() for seed in range(count)]
