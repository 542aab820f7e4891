"""Generate synthetic training pages for the block labeller from corpus words and random layouts.

Labels derived from markup only cover pages that barely need a model. Here the labels are known by
construction, and each page section randomly gets a semantic tag, a descriptive class or neither.
"""

import html
import random
from collections.abc import Sequence

# HTML markup and one label per block, true for main text.
Fragment = tuple[str, list[bool]]

# Maps each page section to its semantic tag, a descriptive CSS class and typical boilerplate text.
_PARTS = {
    "article": ("article", "post-content", ""),
    "column": ("main", "main", ""),
    "menu": ("nav", "menu", "Home About Contact"),
    "header": ("header", "masthead", "Welcome to our site"),
    "footer": ("footer", "footer", "© All rights reserved. Privacy policy"),
    "sidebar": ("aside", "sidebar", "Popular posts"),
    "notice": (
        "dialog",
        "cookie-notice",
        "We use cookies. By continuing you accept them.",
    ),
    "advert": ("aside", "ad", "Advertisement Buy now"),
    "form": ("form", "newsletter", "Subscribe to our newsletter"),
    "comments": ("section", "comments", "Comments Leave a reply"),
}


def _join_fragments(*fragments: Fragment, tag: str | None = None) -> Fragment:
    markup = "".join(markup for markup, _ in fragments)
    labels = [label for _, labels in fragments for label in labels]
    return f"<{tag}>{markup}</{tag.split()[0]}>" if tag else markup, labels


class PageComposer:
    def __init__(self, words: Sequence[str], seed: int):
        self._words = [html.escape(word) for word in words] or ["word"]
        self._random = random.Random(seed)
        self._marking: Sequence[float] = ()

    def page(self) -> Fragment:
        rng = self._random
        self._marking = rng.choice(
            [(8, 2, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1), (1, 1, 1)]
        )
        main_column = [
            self._article(),
            *self._some("advert", "form", "comments", "comments"),
        ]
        if rng.random() < 0.5:
            main_column = [self._marked("column", *self._some("menu"), *main_column)]
        columns = rng.sample(
            [
                _join_fragments(*main_column),
                _join_fragments(*self._some("sidebar", "sidebar")),
            ],
            2,
        )
        if rng.random() < 0.1:
            cells = (_join_fragments(column, tag="td") for column in columns)
            columns = [_join_fragments(_join_fragments(*cells, tag="tr"), tag="table")]
        body = _join_fragments(
            *self._some("notice", "header", "menu", "menu", "advert"),
            _join_fragments(*columns, tag=rng.choice([None, "div"])),
            *self._some("form", "menu", "footer", "footer", "notice"),
            tag=rng.choice([None, None, "div"]),
        )
        return _join_fragments(body, tag=rng.choice(["body", "body", "body", None]))

    def _article(self) -> Fragment:
        rng = self._random
        paragraph_tag = rng.choice(["p", "p", "p", "div"])
        fragments = []
        for _ in range(rng.choice([1, 1, 2, 3, 4, 6, 9, 12])):
            fragments.append(
                self._block(
                    paragraph_tag, rng.choice([4, 30, 60, 120, 300]), is_main=True
                )
            )
            if rng.random() < 0.35:
                fragments.append(self._inset())
        body = _join_fragments(
            *fragments, tag=rng.choice([None, None, None, "div", "section"])
        )
        headline = [self._block(rng.choice(["h1", "h1", "h1", "h2"]), 12, is_main=True)]
        return self._marked("article", *headline * (rng.random() < 0.85), body)

    def _inset(self) -> Fragment:
        """Generate main text or boilerplate to insert between an article's paragraphs."""
        rng = self._random
        if rng.random() < 0.3:
            tag = rng.choice(["aside", "footer", "form", "div id=ad", "p class=notice"])
            promo = _join_fragments(
                self._block(rng.choice(["p", "div", "h3"]), 40), tag="div id=promo"
            )
            return rng.choice([self._block(tag, 15), promo])
        kind = rng.choice(["h2", "h3", "blockquote", "pre", "ul", "ol", "tr", "menu"])
        if kind == "menu":
            return self._furniture("menu")
        if kind in ("ul", "ol", "tr"):
            item_tag = "td" if kind == "tr" else "li"
            items = (self._block(item_tag, 10, is_main=True) for _ in range(3))
            return _join_fragments(
                _join_fragments(*items, tag=kind), tag="table" if kind == "tr" else None
            )
        return self._block(kind, 8 if kind[0] == "h" else 40, is_main=True)

    def _some(self, *sections: str) -> list[Fragment]:
        """Generate a random subset of ``sections``. Listing one twice raises its probability."""
        selected = dict.fromkeys(
            section for section in sections if self._random.random() < 0.45
        )
        return [self._furniture(section) for section in selected]

    def _furniture(self, section: str) -> Fragment:
        rng = self._random
        links = [self._link("li") for _ in range(rng.randint(2, 6))]
        paragraph = self._block(rng.choice(["p", "div"]), 25, _PARTS[section][2])
        heading = self._block(rng.choice(["h2", "h3", "h4"]), 3, _PARTS[section][2])
        if section == "menu":
            content = [
                (
                    _join_fragments(*links, tag="ul")
                    if rng.random() < 0.7
                    else self._link("div")
                )
            ]
        elif section == "header":
            content = [self._link(rng.choice(["h1", "div"])), self._block("p", 8)]
        elif section == "sidebar":
            widgets = [_join_fragments(*links, tag="ul"), paragraph]
            content = [heading, *rng.sample(widgets, rng.randint(1, 2))]
        elif section == "comments":
            content = [heading, *(self._comment() for _ in range(rng.randint(1, 4)))]
        else:
            content = [paragraph, self._link("div")][: rng.randint(1, 2)]
        return self._marked(section, *content)

    def _comment(self) -> Fragment:
        author = self._random.choice(
            [self._link("div"), self._block("div", 3), _join_fragments()]
        )
        return _join_fragments(
            author, self._block("p", 60), tag=self._random.choice(["div", "div", "li"])
        )

    def _marked(self, section: str, *content: Fragment) -> Fragment:
        semantic_tag, css_class, _ = _PARTS[section]
        tags = [semantic_tag, f'div class="{css_class}"', "div"]
        return _join_fragments(
            *content, tag=self._random.choices(tags, self._marking)[0]
        )

    def _link(self, tag: str) -> Fragment:
        return _join_fragments((f'<a href="/">{self._text(4)}</a>', [False]), tag=tag)

    def _block(
        self, tag: str, max_words: int, prefix: str = "", is_main: bool = False
    ) -> Fragment:
        text = self._text(max_words)
        if self._random.random() < 0.5:
            text = f"{prefix} {text}"
        if max_words > 20 and self._random.random() < 0.2:
            text = f'{text} <a href="/">{self._text(4)}</a>'
        return _join_fragments(
            (text + "." * (self._random.random() < max_words / 40), [is_main]), tag=tag
        )

    def _text(self, max_words: int) -> str:
        n_words = self._random.randint(max(max_words // 4, 1), max_words)
        return " ".join(self._random.choices(self._words, k=n_words))
