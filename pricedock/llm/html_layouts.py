"""Synthetic HTML pages with labelled article text, used as training data for the extractor.

Pages that mark up their article need no model, and those that do not are unlabelled. These
layouts fill the gap by rendering the same page elements with semantic tags, class names or neither.
Text features use only lengths and punctuation, so each word is a single repeated letter.
"""

import random

ARTICLE_LETTER, OTHER_LETTER = "m", "x"

# Maps each page element role to its semantic tag and commonly used class names.
_MARKUP = {
    "article": (
        "article",
        ["post", "entry-content", "article-body", "story", "content", "main"],
    ),
    "main": ("main", ["main", "content", "main-content"]),
    "header": ("header", ["header", "site-header", "masthead"]),
    "menu": ("nav", ["nav", "menu", "breadcrumbs", "main-menu", "post-navigation"]),
    "sidebar": ("aside", ["sidebar", "related", "widget", "related-content"]),
    "footer": ("footer", ["footer", "site-footer", "post-meta", "share"]),
    "form": ("form", ["newsletter", "subscribe-box", "search"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "banner", "notice-text"]),
    "advert": ("div", ["ad", "advert", "sponsored-content", "promo", "ad-slot"]),
    "comments": ("section", ["comments", "discussion", "post-comments"]),
    "comment": ("article", ["comment", "comment-body", "reply"]),
}
_CLASS_ONLY_ROLES = ("notice", "advert", "comments")


class SyntheticPageLayout:
    """Generator for one random HTML page, deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        # Sampling weights for the markup style: semantic tag, class name or unmarked.
        self.marking = self.random.choice(
            [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (2, 2, 1)]
        )
        self.paragraph_words = self.random.choice([6, 25, 50, 70, 120])
        self.headline = self._words(7, ARTICLE_LETTER) + self._maybe(0.3, ".")

    def html(self) -> str:
        if self._chance(0.06):
            return self.random.choice(["{}", "<html><body>{}</body></html>"]).format(
                self._body()
            )
        if self._chance(0.05):
            builders = (
                self._menu,
                self._notice,
                self._advert,
                self._form,
                self._sidebar,
                self._footer,
            )
            return self._marked(lambda: self._wrapped(self._some(0.5, *builders)))
        page = self._wrapped(self._table() if self._chance(0.08) else self._boxes())
        title = self._maybe(0.7, self.headline) + self._maybe(
            0.5, " | " + self._words(2)
        )
        return f"<html><head><title>{title}</title></head><body>{page}</body></html>"

    def _boxes(self) -> str:
        after_article = self._some(
            0.35, self._comments, self._teasers, self._advert, self._form
        )
        main = self._maybe(0.2, self._menu()) + self._article() + after_article
        if self._chance(0.5):
            main = self._part("main", main)
        columns = [
            main,
            *(self._sidebar() for _ in range(self.random.choice([0, 1, 1, 2]))),
        ]
        self.random.shuffle(columns)
        if self._chance(0.05):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        return (
            self._some(0.55, self._header, self._menu, self._notice, self._advert)
            + self._wrapped("".join(columns))
            + self._some(0.2, self._notice, self._advert, self._form, self._comments)
            + self._maybe(0.85, self._footer())
        )

    def _table(self) -> str:
        def build_filler_cell() -> str:
            return "<td>" + self.random.choice(
                [self._links(2), self._prose(12), self._sidebar()]
            )

        above, left, right, below = (
            self._some(0.6, build_filler_cell) for _ in range(4)
        )
        article = (
            self._article() if self._chance(0.3) else self._headline() + self._body()
        )
        return (
            f"<table><tr>{above}<tr>{left}<td>{article}</td>{right}<tr>{below}</table>"
        )

    def _headline(self) -> str:
        (tag,) = self.random.choices(["h1", "h2", "div"], [14, 4, 2])
        return self._maybe(0.88, f'<{tag} class="title">{self.headline}</{tag}>')

    def _article(self) -> str:
        headline = self._headline()
        if self._chance(0.2):
            byline = f'<div class="byline">{self._words(5)}</div>'
            headline = self._part("header", headline + self._maybe(0.4, byline))
        body = self._body()
        if self._chance(0.25):
            body = self.random.choice(
                ["<div>{}</div>", '<div class="text">{}</div>']
            ).format(body)
        if self._chance(0.1):
            return headline + self._part("article", body)
        suffix = self._marked(
            lambda: self._some(0.12, self._footer, self._menu, self._comments)
        )
        return self._part("article", headline + body + suffix)

    def _body(self) -> str:
        templates = ["<p>{}</p>", "<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        (template,) = self.random.choices(templates, [14, 2, 1, 1])
        insert_prob = self.random.choice([0, 0.1, 0.3])
        noise_prob = self.random.choice([0, 0, 0.15])
        blocks = []
        for _ in range(self._count(5)):
            blocks.append(
                template.format(self._prose(self.paragraph_words, ARTICLE_LETTER))
            )
            if self._chance(insert_prob):
                blocks.append(self._insert())
            if self._chance(noise_prob):
                builders = [
                    self._advert,
                    self._advert,
                    self._sidebar,
                    self._form,
                    self._notice,
                ]
                blocks.append(self._marked(self.random.choice(builders)))
            if self._chance(noise_prob / 3):
                blocks.append(self._menu())
        if self._chance(0.15):
            tag = self.random.choice(["section", "div"])
            step = self.random.randint(2, 5)
            parts = (
                "".join(blocks[start : start + step])
                for start in range(0, len(blocks), step)
            )
            blocks = [f"<{tag}>{part}</{tag}>" for part in parts]
        return "".join(blocks)

    def _insert(self) -> str:
        def render_items(template: str, n_words: int) -> str:
            texts = (
                self._prose(n_words, ARTICLE_LETTER) for _ in range(self._count(3))
            )
            return "".join(map(template.format, texts))

        short_text = self._words(4, ARTICLE_LETTER)
        long_text = self._prose(25, ARTICLE_LETTER)
        return self.random.choice(
            [
                f"<h2>{short_text}</h2>",
                f"<h3>{short_text}</h3>",
                f"<ul>{render_items('<li>{}</li>', 9)}</ul>",
                f"<blockquote>{render_items('<p>{}</p>', 25)}</blockquote>",
                f"<pre>{long_text}</pre>",
                f"<figure><img><figcaption>{short_text}</figcaption></figure>",
                f"<table>{('<tr>' + render_items('<td>{}</td>', 2)) * self._count(2)}</table>",
            ]
        )

    def _header(self) -> str:
        template = self.random.choice(
            ["<h1>{}</h1>", "<h1><a href>{}</a></h1>", "<div>{}</div>", "{}"]
        )
        tagline = self._maybe(0.4, f"<p>{self._prose(9)}</p>")
        menu = self._some(0.5, self._menu)
        return self._part("header", template.format(self._words(2)) + tagline + menu)

    def _menu(self) -> str:
        return self._part("menu", self._links(1))

    def _sidebar(self) -> str:
        def build_about() -> str:
            return self._heading() + self._paragraphs(25)

        def build_links() -> str:
            return self._heading() + self._links(5)

        content = self._some(0.5, build_about, build_links, self._advert, self._teasers)
        return self._part(
            "sidebar", content or self.random.choice([build_links(), self._prose(25)])
        )

    def _teasers(self) -> str:
        tag = self.random.choice(["article", "div", "li"])
        has_summary = self._chance(0.6)
        teasers = (
            f"<{tag}><h3><a href>{self._words(6)}</a></h3>"
            f"{f'<p>{self._prose(18)}</p>' * has_summary}</{tag}>"
            for _ in range(1 + self._count(2))
        )
        return self._part("sidebar", self._heading() + "".join(teasers))

    def _comments(self) -> str:
        author_templates = (
            "<div>{}</div>",
            "<a href>{}</a>",
            "<h4>{}</h4>",
            "<b>{}</b>",
            "",
        )
        author = self.random.choice(author_templates)
        reply = self._maybe(0.4, f"<a href>{self._words(1)}</a>")
        template = self._part("comment", "{}")
        n_words = self.random.choice([12, 40, 90])
        comments = (
            template.format(
                author.format(self._words(3)) + self._paragraphs(n_words) + reply
            )
            for _ in range(self._count(3))
        )
        form = self._some(0.2, self._form)
        return self._part("comments", self._heading() + "".join(comments) + form)

    def _advert(self) -> str:
        template = self.random.choice(["{}", "{}", "<a href>{}</a>", "<p>{}</p>"])
        return self._part("advert", template.format(self._prose(11)))

    def _notice(self) -> str:
        template = self.random.choice(
            ["{} <a href>{}</a>", "<p>{}</p><button>{}</button>", "{}"]
        )
        return self._part("notice", template.format(self._prose(22), self._words(2)))

    def _form(self) -> str:
        fields = (
            f"<label>{self._words(2)}</label><input><button>{self._words(1)}</button>"
        )
        return self._part(
            "form", self._heading() + self._maybe(0.5, self._paragraphs(14)) + fields
        )

    def _footer(self) -> str:
        text = self.random.choice([self._prose(10), self._paragraphs(16)])
        return self._part("footer", self._maybe(0.5, self._links(2)) + text)

    def _part(self, role: str, content: str) -> str:
        tag, class_names = _MARKUP[role]
        (markup_style,) = self.random.choices(["tag", "class", "none"], self.marking)
        if markup_style == "tag" and role not in _CLASS_ONLY_ROLES:
            return f"<{tag}>{content}</{tag}>"
        random_class = "".join(
            self.random.choices("qwzk", k=self.random.choice([0, 1, 4]))
        )
        class_name = (
            random_class if markup_style == "none" else self.random.choice(class_names)
        )
        is_one_line = (
            markup_style != "none" and role in _CLASS_ONLY_ROLES and "<" not in content
        )
        tag = self.random.choice(
            ["div", "div", "section", "p" if is_one_line else "div"]
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _marked(self, builder) -> str:
        """Force tag or class markup, since unmarked text in an article counts as article text."""
        original_weights, self.marking = self.marking, (1, 1, 0)
        html, self.marking = builder(), original_weights
        return html

    def _wrapped(self, content: str) -> str:
        class_name = self.random.choice(
            ["page", "container", "content", "has-sidebar", "ad-free"]
        )
        class_template = f'<div class="{class_name}">{{}}</div>'
        templates = "{}", class_template, "<div><div>{}</div></div>", "<form>{}</form>"
        return self.random.choices(templates, [10, 6, 2, 1])[0].format(content)

    def _links(self, n_words: int) -> str:
        links = [
            f"<a href>{self._words(n_words)}</a>" for _ in range(1 + self._count(3))
        ]
        if self._chance(0.35):
            return self.random.choice([" ", " | "]).join(links)
        return "<ul><li>" + "<li>".join(links) + "</ul>"

    def _heading(self) -> str:
        return self._maybe(0.55, f"<h3>{self._words(2)}</h3>")

    def _paragraphs(self, n_words: int) -> str:
        return "".join(f"<p>{self._prose(n_words)}</p>" for _ in range(self._count(1)))

    def _prose(self, n_words: int, letter: str = OTHER_LETTER) -> str:
        link = self._maybe(0.2, f" <a href>{self._words(3, letter)}</a>")
        return self._words(n_words, letter) + link + self._maybe(0.85, ".")

    def _words(self, median_count: int, letter: str = OTHER_LETTER) -> str:
        lengths = self.random.choices(range(2, 10), k=self._count(median_count))
        return " ".join(letter * length for length in lengths)

    def _count(self, median_count: int) -> int:
        return max(1, round(median_count * self.random.lognormvariate(0, 0.8)))

    def _some(self, probability: float, *builders) -> str:
        shuffled = self.random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
