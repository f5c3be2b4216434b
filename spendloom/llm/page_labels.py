"""Labelled pages without manual annotation: weak labels from semantic HTML, and synthetic pages with known layouts."""

import random
import string
from html import escape
from typing import NamedTuple

from spendloom.llm.html_blocks import parse_leaf_blocks


class _RegionSpec(NamedTuple):
    """The semantic tags and the class or id keywords that identify a type of page region."""

    tags: str
    words: str


_MENUS = _RegionSpec(
    "nav",
    "menu submenu nav navbar navigation topnav breadcrumb breadcrumbs pager pagination toolbar",
)
_HEADERS = _RegionSpec("header", "header masthead top topbar banner")
_NOTICES = _RegionSpec(
    "",
    "cookie cookies consent gdpr alert notice newsletter subscribe signup login modal popup overlay",
)
_ADVERTS = _RegionSpec(
    "aside",
    "ad ad ads adsbygoogle advert advertisement advertising sponsor sponsored promo promotion",
)
_SIDEBARS = _RegionSpec(
    "aside",
    "sidebar side rail widget complementary related recommended popular trending teaser tags",
)
_SHARING = _RegionSpec("aside nav", "share sharing social search")
_COMMENTS = _RegionSpec(
    "", "comments comments comment replies responses respond discussion disqus"
)
_FOOTERS = _RegionSpec(
    "footer", "footer foot bottom legal copyright disclaimer contentinfo"
)
_ARTICLES = _RegionSpec(
    "article article main", "article post entry story content blog prose main"
)
_WRAPPERS = _RegionSpec("main center form", "row main content container wrap page")

# Prefixes and suffixes combined with region keywords in class names and ids.
_PREFIXES = "site page post entry article user main js".split()
_SUFFIXES = "area block box container content body inner links list posts section slot text wrap wrapper".split()

# Headings and their anchor ids can contain any region keyword. A few keywords also occur as complete headings.
_HEADING_WORDS = " ".join(
    spec.words for spec in (_MENUS, _NOTICES, _ADVERTS, _SIDEBARS, _SHARING, _FOOTERS)
).split()
_ONE_WORD_HEADINGS = "advertising cookies discussion discussion legal navigation responses search sharing".split()


def marked_main_text(html: str) -> str | None:
    """Extract the text of a page's ``article`` or ``main`` element, excluding boilerplate elements such as ``nav``.

    Labels rely on tags only, so return None if there is no such element or if a class or id sets any of its text apart.
    """
    blocks = [
        block
        for block in parse_leaf_blocks(html)
        if block.element.landmark and not block.element.furniture
    ]
    blocks = [block for block in blocks if "article" in block.element.tags] or blocks
    if any(block.element.named is not block.element.landmark.named for block in blocks):
        return None
    return "\n\n".join(block.text for block in blocks) or None


def composed_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page of filler words. The seed determines its regions and markup."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n\n".join(generator.main_text)


def _render_element(start_tag: str, *children: str) -> str:
    return f"<{start_tag}>{''.join(children)}</{start_tag.split()[0]}>"


class _PageGenerator:
    def __init__(self, seed: int):
        self.main_text: list[str] = []
        self._random = random.Random(seed)
        self._has_generated_names = self._chance(0.25)

    def page(self) -> str:
        layout_weights = {
            self._in_regions: 76,
            self._in_a_table: 10,
            self._all_article: 8,
            self._no_article: 6,
        }
        return _render_element(
            "html",
            _render_element(
                "body",
                self._random.choices(list(layout_weights), layout_weights.values())[
                    0
                ](),
            ),
        )

    def _all_article(self) -> str:
        start_tag = self._opening(_ARTICLES)
        return (
            self._article(start_tag)
            if self._chance(0.5)
            else self._kept(start_tag, 120)
        )

    def _no_article(self) -> str:
        self._has_generated_names = False
        regions = [
            _render_element(self._marked(spec), self._paragraph())
            for spec in (_HEADERS, _ADVERTS, _COMMENTS, _FOOTERS)
        ]
        return "".join(self._some(_render_element("nav", self._links()), *regions))

    def _in_a_table(self) -> str:
        def render_cells() -> str:
            contents = self._some(
                self._links(), self._sidebar(), self._words(14), "© " + self._words(12)
            )
            return "".join(_render_element("td", content) for content in contents)

        article_row = _render_element("td", self._links()) + self._article("td")
        return _render_element(
            "table",
            *(
                _render_element("tr", row)
                for row in (render_cells(), article_row, render_cells())
            ),
        )

    def _in_regions(self) -> str:
        title = self._kept("h1", 8) if self._chance(0.15) else ""
        body = self._article(self._opening(_ARTICLES), titled=bool(title))
        for _ in range(self._random.randint(bool(title), 2)):
            siblings = self._some(
                self._sidebar(), self._comments(), self._advert(), self._form()
            )
            body = self._region(_WRAPPERS, title, body, *siblings)
            title = ""
        header = self._region(
            _HEADERS,
            self._one_of(("h1", "div", "a"), self._link()),
            *self._some(self._paragraph(8)),
        )
        menu = self._region(_MENUS, self._links())
        before = self._some(
            header, menu, self._notice(), self._advert(), self._sidebar()
        )
        footer = self._region(
            _FOOTERS,
            *self._some("© " + self._words(12), self._links(), self._paragraph(14)),
        )
        after = self._some(
            self._sidebar(), self._comments(), self._form(), self._notice()
        )
        page = "".join([*before, body, *after, footer])
        # Sites often store menu or notice state in a class on an element that wraps the whole page.
        state_wrapper = (
            f'div class="{self._random.choice(_HEADING_WORDS)}-{self._nonsense()}"'
        )
        return _render_element(state_wrapper, page) if self._chance(0.08) else page

    def _article(self, start_tag: str, titled: bool = False) -> str:
        title = (
            ""
            if titled or self._chance(0.1)
            else self._kept(self._random.choice(("h1", "h1", "h2")), 8)
        )
        if title and self._chance(0.3):
            class_attr = (
                f'class="{self._random.choice(("entry", "post", "article"))}-header"'
            )
            title = self._one_of(
                (
                    f"div {class_attr}",
                    f"header {class_attr}",
                    *["header"] * 4 * (start_tag == "article"),
                ),
                title,
            )
        tag = self._random.choice(("p", "p", "p", "p", "div"))
        sections = (
            self._anchored_sections(tag)
            if self._chance(0.35)
            else self._plain_sections(tag)
        )
        boilerplate = self._some(
            _render_element("footer", self._paragraph(10)),
            self._comments(),
            self._form(),
            self._sidebar(),
        )
        return _render_element(
            start_tag, title, *sections, *(boilerplate if self._chance(0.5) else ())
        )

    def _plain_sections(self, tag: str) -> list[str]:
        sections = [
            self._section(tag, 6) for _ in range(self._random.choice((1, 1, 1, 2, 3)))
        ]
        wrapper = self._random.choice(
            ("section", "div", 'div class="entry-content"', 'div class="post-body"')
        )
        wrapper = f"div {self._styling()}" if self._chance(0.5) else wrapper
        return (
            [_render_element(wrapper, section) for section in sections]
            if self._chance(0.4)
            else sections
        )

    def _anchored_sections(self, tag: str) -> list[str]:
        """Render sections with a heading-derived anchor id on the section, the heading or a span inside the heading."""
        wrapper = self._random.choice(
            ("section", "section", 'div class="section"', "div", "", "")
        )
        id_on_span = self._chance(0.3)
        has_headings = not wrapper or self._chance(0.8)
        sections = []
        for _ in range(self._random.randint(2, 5)):
            id_attr = f'id="{self._anchor()}"'
            if wrapper:
                heading = self._kept("h2", 4) if has_headings else ""
                sections.append(
                    _render_element(
                        f"{wrapper} {id_attr}", heading, self._section(tag, 2)
                    )
                )
            else:
                heading = (
                    _render_element("h2", self._kept(f"span {id_attr}", 4))
                    if id_on_span
                    else self._kept(f"h2 {id_attr}", 4)
                )
                sections.append(heading + self._section(tag, 2))
        if self._chance(0.25):
            start_tag = f'{wrapper or "section"} id="{self._anchor()}"'
            boilerplate = self._random.choice(
                (
                    self._links(),
                    _render_element(self._marked(_COMMENTS), self._paragraph(100)),
                )
            )
            sections.append(
                _render_element(
                    start_tag, _render_element("h2", self._words(3)), boilerplate
                )
            )
        return sections

    def _anchor(self) -> str:
        if self._chance(0.25):
            return self._random.choice(_ONE_WORD_HEADINGS)
        words = [
            self._random.choice(_HEADING_WORDS + _ONE_WORD_HEADINGS)
        ] * self._chance(0.8) + [self._nonsense()]
        return "-".join(self._random.sample(words, len(words)))

    def _section(self, tag: str, max_passages: int) -> str:
        return self._kept(tag, 120) + "".join(
            self._passage(tag) for _ in range(self._random.randint(0, max_passages))
        )

    def _passage(self, tag: str) -> str:
        renderers = (
            lambda: self._kept(tag, 120),
            lambda: self._kept(tag, 3),
            lambda: self._kept(
                f"{self._random.choice(('p', 'p', 'blockquote', 'pre'))} {self._styling()}",
                60,
            ),
            lambda: self._kept(
                self._random.choice(("h2", "h3", "blockquote", "pre", "figcaption")), 10
            ),
            lambda: self._one_of(
                ("ul", "ol"), self._kept("li", 15), self._kept("li", 15)
            ),
            lambda: _render_element(
                "table", _render_element("tr", self._kept("td", 4), self._kept("td", 8))
            ),
            lambda: _render_element(self._marked(_SHARING), self._links()),
            lambda: _render_element(self._marked(_NOTICES), self._paragraph(25)),
            self._advert,
        )
        return self._random.choices(renderers, (12, 3, 3, 3, 1, 0.5, 1, 0.5, 2))[0]()

    def _kept(self, tag: str, max_words: int) -> str:
        self.main_text.append(self._words(max_words))
        first, space, rest = escape(self.main_text[-1]).partition(" ")
        return _render_element(
            tag,
            (
                self._one_of(("a", "b", "em", "span"), first)
                if self._chance(0.3)
                else first
            ),
            space,
            rest,
        )

    def _sidebar(self) -> str:
        return self._region(
            _SIDEBARS,
            _render_element("h3", self._words(3)),
            self._links(),
            *self._some(self._paragraph(20)),
        )

    def _comments(self) -> str:
        is_marked = self._is_marked()
        start_tag = self._marked(_COMMENTS) if is_marked else self._unmarked()
        article_like_tags = ("article", f"div {self._styling()}") if is_marked else ()
        item_tag = self._random.choice(
            ("li", "div", 'div class="item"', 'div class="comment"', *article_like_tags)
        )
        comments = [
            _render_element(
                item_tag, _render_element("b", self._words(2)), self._paragraph(100)
            )
            for _ in range(2)
        ]
        if "comments" in start_tag and self._chance(0.4):
            comments = [self._paragraph(100), *self._some(self._paragraph(100))]
        return _render_element(
            start_tag,
            *self._some(self._one_of(("h2", "h3"), self._words(2))),
            *comments,
        )

    def _form(self) -> str:
        return _render_element(
            "form",
            _render_element("label", self._words(5)),
            "<input>",
            *self._some(self._paragraph(15)),
        )

    def _advert(self) -> str:
        if not self._is_marked():
            return _render_element(self._unmarked(), self._link())
        start_tag = self._marked(_ADVERTS, ("div", "div", "p", "span"))
        return _render_element(
            start_tag, self._words(40) if self._chance(0.5) else self._link()
        )

    def _notice(self) -> str:
        return self._region(_NOTICES, self._words(25), *self._some(" " + self._link()))

    def _links(self) -> str:
        links = [self._link() for _ in range(self._random.randint(1, 4))]
        return (
            _render_element("ul", *(_render_element("li", link) for link in links))
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _link(self) -> str:
        return _render_element("a", self._words(self._random.choice((1, 2, 8, 16))))

    def _paragraph(self, max_words: int = 40) -> str:
        return _render_element("p", self._words(max_words))

    def _words(self, max_words: int) -> str:
        num_words = self._random.randint(1, max_words)
        words = " ".join(f"w{self._random.getrandbits(14)}" for _ in range(num_words))
        return words + "." * self._chance(0.8 if max_words > 10 else 0.3)

    def _region(self, spec: _RegionSpec, *children: str) -> str:
        return _render_element(self._opening(spec), *children)

    def _opening(self, spec: _RegionSpec) -> str:
        return self._marked(spec) if self._is_marked() else self._unmarked()

    def _is_marked(self) -> bool:
        return not self._has_generated_names and self._chance(0.75)

    def _marked(
        self,
        spec: _RegionSpec,
        container_tags: tuple[str, ...] = ("div", "div", "section"),
    ) -> str:
        """Return a start tag that identifies the region by a semantic tag name, class or id."""
        choice = self._random.choice
        if spec.tags and self._chance(0.55 if spec is _ARTICLES else 0.25):
            return choice(spec.tags.split())
        name = choice(spec.words.split())
        name = choice(
            (
                name,
                name,
                name,
                f"{choice(_PREFIXES)}-{name}",
                f"{name}-{choice(_SUFFIXES)}",
            )
        )
        return f'{choice(container_tags)} {choice(("class", "class", "id"))}="{name}"'

    def _unmarked(self) -> str:
        """Return a generic start tag. Site builders often emit only ``div`` elements with generated class names."""
        if self._has_generated_names:
            return f'div class="{self._nonsense()}"'
        return self._random.choice(
            ("div", "div", "section", f'div class="{self._nonsense()}"')
        )

    def _styling(self) -> str:
        """Return a class attribute built from region prefixes and suffixes, so the model learns they are neutral."""
        prefix = self._random.choice(_PREFIXES)
        suffix = self._random.choice(_SUFFIXES)
        filler = self._nonsense()
        name = self._random.choice(
            (suffix, f"{filler}-{suffix}", f"{prefix}-{suffix}", f"{prefix}-{filler}")
        )
        return f'class="{name}"'

    def _nonsense(self) -> str:
        return "".join(self._random.choices(string.ascii_lowercase, k=7))

    def _one_of(self, start_tags: tuple[str, ...], *children: str) -> str:
        return _render_element(self._random.choice(start_tags), *children)

    def _some(self, *fragments: str) -> list[str]:
        return [
            fragment
            for fragment in self._random.sample(fragments, len(fragments))
            if self._chance(0.5)
        ]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
