"""Synthetic training pages for the main-text extractor, for use with unlabelled crawls.

Each page places filler text in a random layout, so its main text is known. The layouts cover common markup styles:
semantic tags, descriptive class names, and generic containers and tables identifiable only by their structure. Wording
carries no signal; the extractor sees only structure, lengths and links.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dealsift.frames import compute_task_count

# Maps each page component to its semantic tags (if any) and common CSS class names.
_PARTS = {
    "article": (
        "article article article main",
        "post entry-content story-body article content main-text content-sidebar",
    ),
    "headline": ("header hgroup div", "entry-header post-title article-head headline"),
    "column": ("main div", "main content primary container col"),
    "wrapper": (
        "",
        "page wrapper site container row layout sidebar-left nav-fixed page-ads",
    ),
    "header": ("header", "header site-header masthead topbar banner"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "footer": ("footer", "footer site-footer copyright legal bottom"),
    "sidebar": (
        "aside",
        "sidebar widget-area related-posts right-rail sidebar-content",
    ),
    "notice": ("", "cookie-notice consent-banner alert modal notice-text banner"),
    "advert": ("", "ad advert sponsored-content promo ad-slot ad-banner"),
    "form": ("form", "newsletter search-form login subscribe-box"),
    "comments": ("", "comments comment-list discussion replies post-comments"),
    "comment": ("article div li", "comment comment-body reply item"),
    "social": ("", "share social-links follow-us"),
}


def generate_layout_examples(
    spark: SparkSession, num_pages: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate `num_pages` synthetic pages with `html` and `main_text` columns."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                generate_page(f"{seed}/{page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*pages)], ["html", "main_text"]
            )

    page_ids = spark.range(
        0, num_pages, 1, compute_task_count(spark, num_pages, 250, 5000)
    )
    return page_ids.mapInArrow(generate_batches, "html string, main_text string")


def generate_page(seed: str) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(random.Random(seed))
    return generator.html(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._random = rng
        self._style = rng.choices(["semantic", "named", "mixed", "bare"], [3, 3, 2, 2])[
            0
        ]
        self._paragraph_words = rng.choice([4, 20, 50, 50, 150])
        self._aside_words = rng.choice([6, 15, 50])
        self._paragraph_tag = rng.choices(["p", "div", "br"], [8, 1, 1])[0]
        self._bare_names = rng.random() < 0.7
        self._heading_tag = rng.choice(["h3", "h3", "h2", "h1"])
        self._blocks = 0
        self.main_blocks: list[str] = []

    def html(self) -> str:
        if self._chance(0.06):
            return self._body() if self._chance(0.5) else self._article()
        top = self._some(
            (0.3, self._notice),
            (0.6, self._header),
            (0.7, self._menu),
            (0.4, self._advert),
            (0.1, self._form),
        )
        centre = "" if self._chance(0.04) else self._article()
        after_article = self._some(
            (0.4, self._comments),
            (0.2, self._sidebar),
            (0.2, self._advert),
            (0.15, self._form),
            (0.1, self._social),
        )
        centre = (
            self._some((0.1, self._menu), (0.1, self._advert)) + centre + after_article
        )
        centre = self._part("column", centre) if self._chance(0.5) else centre
        columns = [
            self._some((0.2, self._sidebar)),
            centre,
            self._some((0.4, self._sidebar)),
        ]
        bottom = self._some(
            (0.85, self._footer), (0.2, self._notice), (0.1, self._menu)
        )
        if self._chance(0.1):
            return self._as_table(top, columns, bottom)
        page = (
            top
            + (
                self._part("wrapper", "".join(columns))
                if self._chance(0.4)
                else "".join(columns)
            )
            + bottom
        )
        page = self._part("wrapper", page) if self._chance(0.3) else page
        page = f"<form><input type=hidden>{page}</form>" if self._chance(0.02) else page
        return f"<html><body>{page}</body></html>"

    def _as_table(self, top: str, columns: list[str], bottom: str) -> str:
        top, columns[0] = (
            self._links() if self._chance(0.5) else cell for cell in (top, columns[0])
        )
        bottom = self._prose() if self._chance(0.5) else bottom
        last_row, after_table = (bottom, "") if self._chance(0.6) else ("", bottom)
        rows = (
            "".join(f"<td>{cell}</td>" for cell in row)
            for row in ([top], columns, [last_row])
        )
        return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>{after_table}"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *options: tuple[float, Callable[[], str]]) -> str:
        selected = [
            render for probability, render in options if self._chance(probability)
        ]
        return "".join(
            render() for render in self._random.sample(selected, len(selected))
        )

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _part(self, part: str, content: str) -> str:
        tags, class_names = (choices.split() for choices in _PARTS[part])
        # Reuse the seed so that comments in the same section get consistent markup.
        part_rng = random.Random(
            f"{part}/{self._paragraph_words}/{self._aside_words}/{len(self.main_blocks)}"
        )
        rng = part_rng if part == "comment" else self._random
        style = (
            rng.choice(["semantic", "named"]) if self._style == "mixed" else self._style
        )
        tag = (
            rng.choice(tags)
            if style == "semantic" and tags
            else rng.choice(["div", "div", "div", "section"])
        )
        if style == "bare":
            class_name = f"x{rng.randrange(999)}" if self._bare_names else ""
        else:
            class_name = (
                "" if tag in tags and rng.random() < 0.7 else rng.choice(class_names)
            )
        content = f"<div>{content}</div>" if self._chance(0.15) else content
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _text(self, typical_words: float) -> str:
        """Generate roughly `typical_words` words of filler text. A sequence number makes each block unique."""
        self._blocks += 1
        num_words = int(typical_words * self._random.lognormvariate(0, 0.8))
        return " ".join(
            [
                f"w{self._blocks}",
                *(
                    "x" * size
                    for size in self._random.choices(range(1, 10), k=num_words)
                ),
            ]
        )

    def _link(self, typical_words: float = 1) -> str:
        return f'<a href="/">{self._text(typical_words)}</a>'

    def _links(self, typical_words: float = 1) -> str:
        if self._chance(0.3):
            separator = self._random.choice([" ", " | "])
            return self._several(1, 8, lambda: self._link(typical_words) + separator)
        return f"<ul>{self._several(1, 9, lambda: f'<li>{self._link(typical_words)}</li>')}</ul>"

    def _prose(self, max_paragraphs: int = 2) -> str:
        if self._chance(0.4):
            return self._text(self._aside_words) + " "
        return self._several(
            1, max_paragraphs, lambda: f"<p>{self._text(self._aside_words)}</p>"
        )

    def _heading(self) -> str:
        return (
            f"<{self._heading_tag}>{self._text(2)}</{self._heading_tag}>"
            if self._chance(0.5)
            else ""
        )

    def _main(self, tag: str, typical_words: float) -> str:
        words = self._text(typical_words).split()
        self.main_blocks.append(" ".join(words))
        if self._chance(0.3):
            inline_tag = self._random.choice(["a", "a", "b", "em"])
            start = self._random.randrange(len(words))
            end = min(start + self._random.randint(0, 8), len(words) - 1)
            words[start] = f'<{inline_tag} href="/">{words[start]}'
            words[end] += f"</{inline_tag}>"
        return (
            " ".join(words) + "<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _passage(self) -> str:
        kind = self._random.choices(
            ["text", "heading", "list", "table", "quote", "figure"], [36, 4, 2, 1, 2, 1]
        )[0]
        if kind == "heading":
            return self._main("h2", 4)
        if kind == "list":
            typical_words = self._random.choice([1, 5, 20])
            return f"<ul>{self._several(1, 7, lambda: self._main('li', typical_words))}</ul>"
        if kind == "table":
            return self._table()
        if kind == "quote":
            return self._main(
                self._random.choice(["blockquote", "pre"]), self._paragraph_words
            )
        if kind == "figure":
            return f"<figure><img>{self._main('figcaption', 8)}</figure>"
        tag = (
            self._paragraph_tag
            if self._chance(0.96)
            else self._random.choice(["div", "br"])
        )
        return self._main(tag, self._paragraph_words)

    def _table(self) -> str:
        num_cols = self._random.randint(1, 4)
        typical_words = self._random.choice([1, 6])
        rows = self._several(
            1,
            4,
            lambda: "<tr>"
            + self._several(
                num_cols, num_cols, lambda: self._main("td", typical_words)
            ),
        )
        return f"<table>{rows}</table>"

    def _interruption(self) -> str:
        return self._some(
            (0.04, self._advert),
            (0.015, self._sidebar),
            (0.01, self._form),
            (0.01, self._social),
            (0.01, self._notice),
        )

    def _body(self) -> str:
        max_passages = self._random.choice([1, 3, 6, 10, 25])
        if self._chance(0.2):
            tag = self._random.choice(["section", "div"])
            return self._several(
                2,
                4,
                lambda: f"<{tag}>{self._several(1, max_passages // 2 + 1, self._passage)}</{tag}>{self._interruption()}",
            )
        return self._several(
            1, max_passages, lambda: self._passage() + self._interruption()
        )

    def _article(self) -> str:
        headline = (
            self._main(
                self._random.choice(["h1", "h1", "h1", "h1", "h2", "h2", "div"]), 7
            )
            if self._chance(0.85)
            else ""
        )
        if headline and self._chance(0.25):
            headline = self._part(
                "headline",
                headline + (self._main("p", 15) if self._chance(0.3) else ""),
            )
        body = self._body()
        suffix = self._some(
            (0.1, self._social),
            (0.1, self._comments),
            (0.07, self._footer),
            (0.05, self._menu),
            (0.07, self._sidebar),
        )
        layout = self._random.choices(
            ["flat", "inner body", "headline outside", "loose"], [12, 5, 1, 2]
        )[0]
        if layout == "inner body":
            class_name = (
                ""
                if self._style == "bare"
                else self._random.choice(["", "entry-content"])
            )
            body = f'<div class="{class_name}">{body}</div>'
        if layout == "headline outside":
            return headline + self._part("article", body + suffix)
        return (
            headline + body + suffix
            if layout == "loose"
            else self._part("article", headline + body + suffix)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _social(self) -> str:
        return self._part(
            "social", self._some((0.4, lambda: self._text(2) + " ")) + self._links()
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1", "h1", "h2"])
        title = (
            f"<{tag}>{self._link(2) if self._chance(0.5) else self._text(2)}</{tag}>"
        )
        return self._part(
            "header",
            title
            + self._some(
                (0.3, lambda: f"<p>{self._text(8)}</p>"),
                (0.6, self._menu),
                (0.2, self._form),
            ),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some((0.4, self._links), (0.9, self._prose), (0.1, self._menu)),
        )

    def _sidebar(self) -> str:
        tag = self._random.choice(["div", "div", "section", "article"])

        def render_teaser() -> str:
            return f"<{tag}><h4>{self._link(6)}</h4><p>{self._text(self._aside_words)}</p></{tag}>"

        def render_widget() -> str:
            renderers = [
                lambda: self._links(self._random.choice([1, 7])),
                self._prose,
                lambda: self._several(2, 4, render_teaser),
            ]
            content = self._heading() + self._random.choice(renderers)()
            return f"<{tag}>{content}</{tag}>" if self._chance(0.5) else content

        return self._part("sidebar", self._several(1, 2, render_widget))

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._prose()
            + self._some((0.5, lambda: "<button>OK</button>"), (0.4, self._link)),
        )

    def _advert(self) -> str:
        if self._style != "bare" and self._chance(0.15):
            tag = self._random.choice(["p", "span"])
            class_name = self._random.choice(["ad", "notice", "share"])
            return f'<{tag} class="{class_name}">{self._text(self._aside_words)}</{tag}><br>'
        return self._part(
            "advert",
            (
                self._link(8)
                if self._chance(0.3)
                else self._prose(1) + self._some((0.3, self._link))
            ),
        )

    def _form(self) -> str:
        fields = self._several(1, 3, lambda: f"<label>{self._text(2)} </label><input>")
        return self._part(
            "form",
            self._heading()
            + self._some((0.5, self._prose))
            + fields
            + "<button>OK</button>",
        )

    def _comments(self) -> str:
        render_author = self._random.choice(
            [
                lambda: "",
                lambda: f"<div>{self._text(2)}</div>",
                lambda: f"<div>{self._link(2)}</div>",
            ]
        )
        render_reply = self._random.choice(
            [lambda: "", lambda: "", lambda: f"<div>{self._link(0)}</div>"]
        )
        if self._chance(0.15):
            comments = self._prose(6)
        else:
            max_comments = self._random.choice([3, 12])
            comments = self._several(
                1,
                max_comments,
                lambda: self._part(
                    "comment", render_author() + self._prose() + render_reply()
                ),
            )
        if self._style == "named" and self._chance(0.1):
            return comments
        return self._part(
            "comments", self._heading() + comments + self._some((0.3, self._form))
        )
