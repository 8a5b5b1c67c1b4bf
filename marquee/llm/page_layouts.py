"""Synthetic labelled pages for bootstrapping an extractor when a corpus has no labels.

Each page surrounds an article of random words with typical site boilerplate, using semantic tags, ``div``
elements with descriptive class names, or anonymous elements. The labels are known by construction.
"""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

from marquee.llm.html_features import CONTENT_NAMES, BOILERPLATE_NAMES

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Placeholders, in order: the top of the page, its two columns and the bottom.
_LAYOUT_TEMPLATES = [
    "{}{}{}{}",
    "{}{}{}{}",
    "{}<div>{}{}</div>{}",
    "<div>{}<div>{}{}</div>{}</div>",
    "{}<table><tr><td>{}<td>{}</table>{}",
    "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>",
]
_PART_TO_NAMES = {"content": CONTENT_NAMES, **BOILERPLATE_NAMES}


def labelled_layout(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and its main text, one block per line."""
    generator = _SiteGenerator(Random(seed))
    return generator.page(), "\n".join(generator.main_blocks)


class _SiteGenerator:
    def __init__(self, rng: Random) -> None:
        self.main_blocks: list[str] = []
        self._random = rng
        self._style = rng.choice(
            ["semantic", "semantic", "named", "named", "anonymous"]
        )
        self._paragraph_tag = rng.choice(["p", "p", "p", "div"])
        self._furnishing = rng.choice([1, 1, 1, 1, 0.5, 0])

    def page(self) -> str:
        title = self._phrase(3, 12)
        headline = self._main("h1", title) if self._chance(0.75) else ""
        if self._style == "semantic" and self._chance(0.25):
            headline = f"<header>{headline}{self._some(0.5, 'sharing')}</header>"
        outer_headline, headline = (
            (headline, "") if self._chance(0.25) else ("", headline)
        )
        article = headline + (
            self._article_body() if self._chance(0.8) else self._note()
        )
        article = outer_headline + (
            self._part("content", article) if self._chance(0.8) else article
        )
        columns = [
            article + self._some(0.4, "sharing", "sidebar", "comments"),
            self._some(0.5, "sidebar", "advert"),
        ]
        if self._chance(0.5):
            columns[0] = (
                f"<main>{columns[0]}</main>"
                if self._style == "semantic"
                else f"<div>{columns[0]}</div>"
            )
        self._random.shuffle(columns)
        top = self._some(0.7, "header", "menu") + self._some(
            0.3, "notice", "advert", "form"
        )
        bottom = (
            self._some(0.2, "form", "advert", "comments")
            + self._some(0.8, "footer")
            + self._some(0.2, "notice")
        )
        return f"<title>{title}</title><body>{self._random.choice(_LAYOUT_TEMPLATES).format(top, *columns, bottom)}</body>"

    def _article_body(self) -> str:
        """Generate an article body, embedding boilerplate only when it can be identified from its markup."""
        boilerplate_prob = 0 if self._style == "anonymous" else 0.03
        sections = []
        for _ in range(self._count(1, 4)):
            passages = (self._passage() for _ in range(self._count(1, 8)))
            sections.append(
                "".join(
                    passage
                    + self._some(
                        boilerplate_prob, "advert", "sidebar", "form", "notice"
                    )
                    for passage in passages
                )
            )
        template = self._random.choice(
            ["{}", "{}", "{}", "<section>{}</section>", "<div>{}</div>"]
        )
        return "".join(map(template.format, sections)) + self._some(
            5 * boilerplate_prob, "sharing", "footer", "comments"
        )

    def _note(self) -> str:
        return self._main(
            self._random.choice(["p", "p", "div", "section"]), self._prose(2, 200)
        )

    def _passage(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return "".join(
                self._main(tag, self._phrase(1, max_words))
                for _ in range(self._count(2, 5))
            )

        match self._random.randrange(16):
            case 0 | 1:
                return (
                    self._main(
                        self._random.choice(["h2", "h3", "h4"]), self._phrase(1, 8)
                    )
                    + self._passage()
                )
            case 2:
                return "<{0}>{1}</{0}>".format(
                    self._random.choice(["ul", "ol"]), render_items("li", 25)
                )
            case 3:
                return f"<table><tr>{render_items('th', 3)}</tr><tr>{render_items('td', 12)}</tr></table>"
            case 4:
                return self._main(
                    self._random.choice(["blockquote", "pre", "figcaption"]),
                    self._prose(3, 60),
                )
            case 5 | 6:
                before = self._phrase(1, 40)
                link = self._phrase(1, 4)
                after = self._prose(1, 40)
                self.main_blocks.append(f"{before} {link} {after}")
                return f"<{self._paragraph_tag}>{before} <a>{link}</a> {after}</{self._paragraph_tag}>"
        return self._main(self._paragraph_tag, self._prose(1, 200))

    def _furniture(self, part: str) -> str:
        heading = "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4"]), self._phrase(1, 3)
        )
        sentence = "<{0}>{1}</{0}>".format(self._paragraph_tag, self._prose(4, 80))
        match part:
            case "menu":
                options = [self._links(3)]
            case "sharing":
                options = [self._links(1), self._phrase(2, 6)]
            case "header":
                site_name = "<{0}>{1}</{0}>".format(
                    self._random.choice(["h1", "div", "a"]), self._phrase(1, 2)
                )
                options = [
                    site_name,
                    site_name + self._links(2),
                    f"{site_name}<p>{self._prose(3, 12)}</p>",
                ]
            case "footer":
                copyright_text = f"© {self._prose(2, 20)}"
                options = [
                    copyright_text,
                    f"{self._links(2)}<p>{copyright_text}</p>",
                    sentence + self._links(2),
                ]
            case "sidebar":
                options = [
                    heading + self._links(9),
                    heading + sentence,
                    heading + sentence + self._links(9),
                ]
            case "advert":
                options = [
                    self._prose(3, 40),
                    f"<a>{self._prose(3, 20)}</a>",
                    f"<div>Advertisement</div>{sentence}",
                ]
            case "notice":
                options = [
                    sentence,
                    f"We use cookies. {self._prose(3, 30)} <a>{self._phrase(1, 2)}</a>",
                ]
            case "form":
                options = [
                    f"<label>{self._phrase(1, 3)}</label><input>",
                    f"{heading}<p>Subscribe {self._prose(3, 20)}",
                ]
            case _:
                options = [
                    heading * self._chance(0.7)
                    + "".join(self._comment() for _ in range(self._count(1, 8)))
                ]
        return self._part(part, self._random.choice(options))

    def _comment(self) -> str:
        author = self._random.choice(
            ["", "<div><a>{}</a></div>", "<div>{}</div>"]
        ).format(self._phrase(1, 4))
        body = f"<p>{self._prose(3, 120)}</p>"
        return f"<div>{author}{self._part('content', body) if self._chance(0.3) else body}</div>"

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._phrase(1, max_words)}</a>" for _ in range(self._count(2, 8))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _part(self, part: str, inner_html: str) -> str:
        if self._style == "semantic" and part in _SEMANTIC_TAGS:
            return "<{0}>{1}</{0}>".format(_SEMANTIC_TAGS[part], inner_html)
        if self._style == "anonymous" and part == "footer" and self._chance(0.5):
            return f"{inner_html}<hr>"
        class_name = (
            ""
            if self._style == "anonymous"
            else self._random.choice(_PART_TO_NAMES[part])
        )
        return '<{0} class="{1}">{2}</{0}>'.format(
            self._random.choice(["div", "div", "div", "section"]),
            class_name,
            inner_html,
        )

    def _some(self, probability: float, *parts: str) -> str:
        return "".join(
            self._furniture(part)
            for part in parts
            if self._chance(probability * self._furnishing)
        )

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words) + "." * self._chance(0.85)

    def _phrase(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(range(2, 9), k=self._count(min_words, max_words))
        return " ".join(
            "".join(self._random.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def _count(self, low: int, high: int) -> int:
        """Sample a count from a log-uniform distribution, which favours small values."""
        return round(low * (high / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
