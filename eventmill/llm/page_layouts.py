"""Synthetic labelled pages for users without training data: filler text in common site layouts.

Each page is generated independently. Sections are marked with HTML5 elements, descriptive class
names or not at all, and articles range from one word to many paragraphs, so a model cannot rely on
any single feature.
"""

import string
from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventmill.llm.dom import HINTS
from eventmill.llm.runtime import map_batches

# Semantic HTML5 element for each section type that has one.
ELEMENTS = {
    "article": "article",
    "content": "main",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Wrapper class names that are uninformative or refer to a section the wrapper only contains.
WRAPPER_CLASSES = (
    "row",
    "col",
    "box",
    "inner",
    "page",
    "content",
    "main",
    "has-sidebar",
    "below-header",
)


def generate_synthetic_pages(
    spark: SparkSession, count: int = 700, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages as ``html`` and main ``text``. Output is deterministic per seed."""

    def generate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        html, text = zip(*map(compose_page, batch["id"].to_pylist()), strict=True)
        return pa.record_batch({"html": html, "text": text})

    seeds = spark.range(first_seed, first_seed + count)
    return map_batches(seeds, generate_batch, "html string, text string")


def compose_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator(Random):
    """Randomly generates the sections of one page and records its main content blocks."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_blocks: list[str] = []
        self.element_chance = self.choice((0, 0, 0.6, 1, 1))
        self.class_chance = self.choice((0.1, 0.8, 1, 1, 1))
        self.paragraph_tag = self.choice(("p",) * 6 + ("div",))
        self.longest_paragraph = self.choice((60, 150, 400))
        random_words = (
            self.choices(string.ascii_lowercase, k=self.randint(1, 9))
            for _ in range(40)
        )
        punctuation = self.choice(((".", ",") + ("",) * 10,) * 4 + (("",), (".", "")))
        self.vocabulary = [
            "".join(word) + self.choice(punctuation) for word in random_words
        ]

    def page(self) -> str:
        title = self.words(1, 12)
        article = self.article(title)
        after_article = self.some(
            0.3, self.comments, self.sidebar, self.form, self.advert
        )
        main_column = self.wrapped(
            self.some(0.2, self.advert, self.menu) + article + after_article, "content"
        )
        columns = [
            main_column,
            *(self.sidebar() for _ in range(self.choice((0, 0, 1, 1, 2)))),
        ]
        self.shuffle(columns)
        if self.random() < 0.08:
            columns = [f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"]
        top = self.some(0.6, self.header, self.menu) + self.some(
            0.3, self.notice, self.advert
        )
        bottom = self.some(0.9, self.footer) + self.some(0.15, self.notice)
        body = self.wrapped(top + self.wrapped("".join(columns)) + bottom)
        page_title = self.choice(
            (title, title, f"{title} | {self.words(1, 2)}", self.words(1, 8))
        )
        return (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>"
        )

    def article(self, title: str) -> str:
        heading = ""
        if self.random() < 0.9:
            self.main_blocks.append(title)
            heading = "<{0}>{1}</{0}>".format(self.choice(("h1",) * 5 + ("h2",)), title)
        # Very short articles need semantic markup to be distinguishable from boilerplate.
        if self.element_chance == 1 and self.random() < 0.4:
            self.longest_paragraph = self.choice((2, 8, 20))
        num_parts = self.choice((1, 1, 2, 3, 4, 6, 9, 16))
        body = self.paragraph() + "".join(
            self.article_part() for _ in range(num_parts - 1)
        )
        body = (
            self.part("content", body, element="div") if self.random() < 0.25 else body
        )
        boilerplate = self.some(0.08, self.comments, self.footer, self.menu, self.form)
        section_type = self.choice(("article", "article", "content"))
        layout_sample = self.random()
        if layout_sample < 0.1:
            return heading + self.part(section_type, body + boilerplate)
        heading = self.part("header", heading) if layout_sample < 0.25 else heading
        return self.part(
            section_type,
            self.some(0.05, self.menu, self.notice) + heading + body + boilerplate,
        )

    def article_part(self) -> str:
        sample = self.random()
        if sample < 0.66:
            return self.paragraph()
        if sample < 0.76:
            section = self.main(self.choice(("h2", "h3")), 1, 8) + self.paragraph()
            return self.choice(("{}", "{}", "<section>{}</section>")).format(section)
        if sample < 0.81:
            return f"<ul>{self.several(2, 5, lambda: self.main('li', 1, 20))}</ul>"
        if sample < 0.84:
            return self.main(self.choice(("blockquote", "pre")), 3, 50)
        if sample < 0.86:
            return f"<blockquote>{self.paragraph()}</blockquote>"
        if sample < 0.89:
            rows = self.several(
                1, 3, lambda: f"<tr>{self.main('td', 1, 6)}{self.main('td', 1, 9)}"
            )
            return f"<table>{rows}</table>"
        generate_boilerplate = self.choice(
            (self.advert, self.advert, self.sidebar, self.notice, self.form)
        )
        saved_class_chance, self.class_chance = self.class_chance, 1
        html, self.class_chance = generate_boilerplate(), saved_class_chance
        return html

    def paragraph(self) -> str:
        min_words = 1 if self.random() < 0.3 else self.longest_paragraph // 8 + 1
        return self.main(self.paragraph_tag, min_words, self.longest_paragraph)

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        text = html = self.words(min_words, max_words)
        if self.random() < 0.25:
            inline_text = self.words(1, 4)
            inline_tag = self.choice(("a", "b", "em"))
            text = f"{text} {inline_text}"
            html = f"{html} <{inline_tag}>{inline_text}</{inline_tag}>"
        self.main_blocks.append(text)
        return f"<{tag}>{html}</{tag}>"

    def header(self) -> str:
        site_name = self.block(1, 3, "div", "div", "h1", "a")
        return self.part(
            "header", site_name + self.some(0.5, self.menu, lambda: self.block(3, 14))
        )

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def footer(self) -> str:
        lines = self.several(
            1, 2, lambda: self.block(3, 45, "p", "div", "span", "span")
        )
        return self.part("footer", lines + self.some(0.4, lambda: self.links(1, 2)))

    def sidebar(self) -> str:
        def generate_teaser() -> str:
            tag = self.choice(("div", "div", "article"))
            return (
                f"<{tag}><h3><a>{self.words(2, 9)}</a></h3>{self.block(6, 40)}</{tag}>"
            )

        variants = (
            self.links(2, 10),
            self.several(1, 3, generate_teaser),
            self.block(8, 90),
        )
        heading = self.some(0.6, lambda: self.block(1, 3, "h2", "h3", "h4"))
        return self.part("sidebar", heading + self.choice(variants))

    def notice(self) -> str:
        link = self.some(0.5, lambda: self.block(1, 3, "a"))
        return self.part("notice", self.block(5, 60, "p", "span") + link)

    def advert(self) -> str:
        return self.part("advert", self.block(2, 50, "a", "p", "span", "span"))

    def form(self) -> str:
        lines = self.several(1, 2, lambda: self.block(1, 25, "label", "p", "h3"))
        return self.part("form", f"{lines}<input><button>{self.words(1, 2)}</button>")

    def comments(self) -> str:
        tag = self.choice(("div", "div", "li", "article"))
        class_attr = (
            self.choice(("", ' class="comment"'))
            if self.random() < self.class_chance
            else ""
        )
        has_author = self.random() < 0.7 or self.class_chance < 1

        def generate_comment() -> str:
            author = self.block(1, 4, "div", "a", "b") if has_author else ""
            return f"<{tag}{class_attr}>{author}{self.block(3, 150, 'p', 'p', 'span')}</{tag}>"

        heading = self.some(0.6, lambda: self.block(1, 3, "h2", "h3"))
        return self.part("comment", heading + self.several(1, 6, generate_comment))

    def links(self, min_words: int, max_words: int) -> str:
        item_template, list_template = self.choice(
            (("<li>{}</li>", "<ul>{}</ul>"),) * 2 + (("{} | ", "{}"),)
        )
        return list_template.format(
            self.several(
                2,
                7,
                lambda: item_template.format(self.block(min_words, max_words, "a")),
            )
        )

    def part(
        self, section_type: str, inner_html: str, element: str | None = None
    ) -> str:
        if (
            element is None
            and section_type in ELEMENTS
            and self.random() < self.element_chance
        ):
            return f"<{ELEMENTS[section_type]}>{inner_html}</{ELEMENTS[section_type]}>"
        class_name = (
            self.choice(HINTS[section_type].split())
            if self.random() < self.class_chance
            else "x"
        )
        class_name = self.choice(
            ("{}",) * 5 + ("site-{}", "{}-content", "main-{}")
        ).format(class_name)
        return f'<div class="{class_name}">{inner_html}</div>'

    def wrapped(self, inner_html: str, section_type: str | None = None) -> str:
        if self.random() < 0.55:
            return inner_html
        if section_type:
            return self.part(section_type, inner_html)
        return f'<div class="{self.choice(WRAPPER_CLASSES)}">{inner_html}</div>'

    def block(self, min_words: int, max_words: int, *tags: str) -> str:
        return "<{0}>{1}</{0}>".format(
            self.choice(tags or ("p",)), self.words(min_words, max_words)
        )

    def words(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self.random())
        return " ".join(self.choices(self.vocabulary, k=num_words))

    def several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(generate() for _ in range(self.randint(min_count, max_count)))

    def some(self, probability: float, *generators: Callable[[], str]) -> str:
        return "".join(
            generate()
            for generate in self.sample(generators, len(generators))
            if self.random() < probability
        )
