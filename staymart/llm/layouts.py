"""Synthetic labelled pages in common layouts, for training an extractor without manual labels.

The extractor's features are structure, lengths, links and punctuation, never the words themselves,
so placeholder words are sufficient. Pages vary in how their sections are marked up: with semantic
tags, with class names, or not at all.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from staymart.llm.dom import HINTS

_SEMANTIC_TAGS = {
    "header": "header",
    "footer": "footer",
    "menu": "nav",
    "sidebar": "aside",
    "content": "article",
}


def generate_pages(spark: SparkSession, num_pages: int, seed: int = 0) -> DataFrame:
    """Generate `num_pages` rows of `html` and main `text`, deterministically from the seed."""
    schema = "html string, text string"
    build_page_udf = udf(
        lambda page_id: PageBuilder(Random(f"{seed}:{page_id}")).page(), schema
    )
    return (
        spark.range(num_pages)
        .select(build_page_udf("id").alias("page"))
        .select("page.*")
    )


class PageBuilder:
    """Builds one random page and records which text blocks are its main content."""

    def __init__(self, rng: Random):
        self._random = rng
        self._semantic = self._chance(0.5)
        self._naming = rng.choice([1, 1, 0.8, 0.4, 0])
        self._is_brief = self._chance(0.25)
        self._content: list[str] = []

    def page(self) -> tuple[str, str]:
        top_html = self._some(
            self._header, self._menu, self._notice, self._advert, self._form
        )
        main_html = (
            self._article()
            if self._naming < 1 or self._chance(0.9)
            else self._teasers()
        )
        # Unmarked comments are only distinguishable when the article has its own element.
        if (
            main_html.startswith("<article>")
            and "<h1>" in main_html
            and self._chance(0.4)
        ):
            main_html += self._remarks()
        main_html += self._some(
            self._sharing, self._teasers, self._advert, self._comments, self._form
        )
        if self._chance(0.5):
            main_html = _render_element("main" if self._semantic else "div", main_html)
        columns = [main_html, self._some(self._sidebar)]
        self._random.shuffle(columns)
        if not self._semantic and self._chance(0.2):
            columns = [
                "<table><tr>",
                *(_render_element("td", column) for column in columns),
                "</table>",
            ]
        elif self._chance(0.5):
            opening_tag = self._random.choice(["<div>", '<div class="has-sidebar">'])
            columns = [opening_tag, *columns, "</div>"]
        body = (
            top_html
            + "".join(columns)
            + self._some(self._menu, self._footer, self._notice)
        )
        if self._chance(0.3):
            body = _render_element(
                self._random.choice(["div", "div", "div", "form"]), body
            )
        return f"<html><body>{body}</body></html>", "\n\n".join(self._content)

    def _article(self) -> str:
        title = self._kept(
            self._random.choice(["h1", "h1", "h1", "h2"]), self._phrase(3, 12)
        )
        if self._chance(0.2):
            title, self._content = "", []
        if self._chance(0.2):
            title += self._kept(self._random.choice(["p", "div"]), self._words(2, 6))
        if self._semantic and title.startswith("<h1") and self._chance(0.3):
            title = _render_element("header", title)

        tag = self._random.choice(["p", "p", "p", "div"])
        if self._is_brief:
            generate_text, max_count = (
                (self._sentences, 4) if self._chance(0.7) else (self._words, 20)
            )
            sections = [
                self._times(1, 2, lambda: self._kept(tag, generate_text(1, max_count)))
            ]
        else:
            sections = [
                self._section(tag) for _ in range(self._random.choice([1, 1, 1, 2, 3]))
            ]
        if self._chance(0.3):
            sections = [
                _render_element("section" if self._semantic else "div", section)
                for section in sections
            ]
        body = "".join(section + self._intrusion(0.15) for section in sections)
        if self._chance(0.15):
            body += self._comments(named=self._naming > 0)
        if self._chance(0.2) and "<header" not in title:
            # The article's wrapper can only be omitted when every other section is marked up.
            omit_wrapper = self._naming == 1 and self._chance(0.8)
            return title + (body if omit_wrapper else self._part("content", body))
        return self._part("content", title + body)

    def _section(self, paragraph_tag: str) -> str:
        blocks, wrap_in_div = [], self._chance(0.15)
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8])):
            text = self._sentences(1, self._random.choice([1, 4, 12]))
            text = text.removesuffix(".") if self._chance(0.1) else text
            self._content.append(text)
            if self._chance(0.2) and len(words := text.split(" ", 3)) > 3:
                text = f'{words[0]} <a href="#">{words[1]} {words[2]}</a> {words[3]}'
            paragraph = _render_element(paragraph_tag, text)
            blocks += [
                _render_element("div", paragraph) if wrap_in_div else paragraph,
                self._intrusion(0.05),
            ]
            if self._chance(0.3):
                blocks.append(self._illustration(paragraph_tag))
        return "".join(blocks)

    def _illustration(self, paragraph_tag: str) -> str:
        """Render main content other than a full paragraph, such as a heading, list or table."""
        tag = self._random.choice(
            [paragraph_tag, "h2", "h3", "ul", "table", "blockquote", "pre"]
        )
        if tag == "ul":
            return _render_element(
                tag, self._times(2, 6, lambda: self._kept("li", self._phrase(1, 12)))
            )
        if tag == "table":
            row_indices = range(self._random.randint(2, 4))
            rows = (
                "".join(self._kept("td", self._phrase(1, 4)) for _ in "abc")
                for _ in row_indices
            )
            return _render_element(
                tag, "".join(_render_element("tr", row) for row in rows)
            )
        return self._kept(
            tag, self._phrase(1, 25 if tag in ("blockquote", "pre") else 8)
        )

    def _intrusion(self, probability: float) -> str:
        """Randomly render in-article boilerplate, with markup or links so that it is detectable."""
        if not self._chance(probability):
            return ""
        role = self._random.choice(
            ["advert", "notice", "sidebar", "footer", "sharing", "form"]
        )
        block = self._part(role, self._loose(self._sentences(1, 3)), named=True)
        paragraph = f'<p class="{self._name(role)}">{self._sentences(1, 2)}</p>'
        links = _render_element("div", self._links())
        return self._random.choice(
            [block, block, block, paragraph, links, self._form()]
        )

    def _header(self) -> str:
        site_name = _render_element(
            self._random.choice(["h1", "div", "div"]), self._maybe_link(1, 3)
        )
        tagline = self._loose(self._phrase(3, 12)) if self._chance(0.5) else ""
        return self._part("header", site_name + tagline + self._some(self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _sharing(self) -> str:
        return self._part("sharing", self._links())

    def _notice(self) -> str:
        return self._part(
            "notice", self._loose(self._sentences(1, 3)) + self._some(self._link)
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._loose(self._sentences(1, 2)) + self._some(self._link)
        )

    def _form(self) -> str:
        intro = self._loose(self._sentences(1, 2)) if self._chance(0.5) else ""
        return _render_element(
            "form", f"{intro}<label>{self._words(1, 4)}</label><input>"
        )

    def _sidebar(self) -> str:
        about = self._times(0, 2, lambda: self._loose(self._sentences(1, 5)))
        widgets = about + self._links() + self._some(self._advert)
        return self._part("sidebar", self._heading() + widgets)

    def _teasers(self) -> str:
        tag = self._random.choice(["div", "li", "article" if self._semantic else "div"])

        def render_teaser() -> str:
            summary = _render_element("p", self._sentences(1, 2))
            return _render_element(tag, _render_element("h3", self._link()) + summary)

        return self._part("sidebar", self._heading() + self._times(2, 5, render_teaser))

    def _comments(self, named: bool = False) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        named = named or self._chance(self._naming)
        has_author = not named or self._chance(0.7)
        reply_link = self._some(self._link)
        opening_tag = (
            f'<{tag} class="comment">' if named and self._chance(0.7) else f"<{tag}>"
        )

        def render_comment() -> str:
            author = self._loose(self._maybe_link(1, 5)) if has_author else ""
            text = self._times(
                1, 2, lambda: _render_element("p", self._sentences(1, 8))
            )
            return f"{opening_tag}{author}{text}{reply_link}</{tag}>"

        thread = self._heading() + self._times(1 if named else 2, 7, render_comment)
        return (
            self._part("comments", thread, named=True)
            if named
            else _render_element("div", thread)
        )

    def _remarks(self) -> str:
        """Render comments without class names or authors."""
        comments = self._times(
            1, 6, lambda: self._loose(_render_element("p", self._sentences(1, 5)))
        )
        return _render_element("div", self._heading() + comments)

    def _footer(self) -> str:
        line = self._loose(self._random.choice(["© ", ""]) + self._phrase(3, 30))
        return self._part("footer", line + self._some(self._links))

    def _part(self, role: str, inner_html: str, named: bool = False) -> str:
        has_semantic_tag = self._semantic and role in _SEMANTIC_TAGS
        if has_semantic_tag and (role == "content" or self._chance(0.8)):
            return _render_element(_SEMANTIC_TAGS[role], inner_html)
        class_name = self._name(role) if named or self._chance(self._naming) else "x"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _name(self, role: str) -> str:
        return self._random.choice(HINTS[role].split())

    def _kept(self, tag: str, text: str) -> str:
        self._content.append(text)
        return _render_element(tag, text)

    def _heading(self) -> str:
        return _render_element("h3", self._words(1, 3)) if self._chance(0.7) else ""

    def _links(self) -> str:
        if self._chance(0.3):
            return self._times(2, 7, lambda: f"{self._link()} | ")
        return _render_element(
            "ul", self._times(2, 7, lambda: _render_element("li", self._link()))
        )

    def _link(self) -> str:
        return f'<a href="#">{self._phrase(1, self._random.choice([1, 2, 9]))}</a>'

    def _maybe_link(self, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words)
        return f'<a href="#">{words}</a>' if self._chance(0.5) else words

    def _loose(self, text: str) -> str:
        return self._random.choice(
            [f" {text} ", _render_element("p", text), _render_element("div", text)]
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        random_bits = self._random.getrandbits
        return " ".join(
            f"w{random_bits(8 + 4 * random_bits(2)):x}" for _ in range(count)
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.3)

    def _sentences(self, min_count: int, max_count: int) -> str:
        return self._times(
            min_count, max_count, lambda: f"{self._words(2, 20)}. "
        ).strip()

    def _times(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, *renderers) -> str:
        return "".join(render() for render in renderers if self._chance(0.5))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_element(tag: str, inner_html: str) -> str:
    return f"<{tag}>{inner_html}</{tag}>"
