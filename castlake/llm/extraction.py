"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into the text blocks of its element tree.  Each block is described
by its ancestors (tags, and what their class and id speak of) and by its text.
The field weighs these features and how labels follow each other; Viterbi
decoding picks the most likely labelling of the whole page.
"""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*>""", re.S)
OPEN_COMMENT = re.compile(r"<!--.*()()()", re.S)
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
HIDDEN = frozenset("script style title noscript template textarea svg iframe object select".split())
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset(("hr",))
CLOSES = {"p": ("p",), "li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "option": ("option",)}
TAGS = ("nav", "header", "footer", "aside", "form", "article", "main", "menu", "table", "figure", "blockquote", "button", "label", "section", "dialog")
#: What the names of classes and ids speak of.
TOPICS = {
    "menu": "nav|menu|breadcrumb|tabs|toolbar|pagination|pager", "advert": r"\bads?\b|advert|promo|sponsor|banner|\bad[-_]|affiliate",
    "comment": "comment|reply|replies|discuss|disqus|respond|reader", "notice": "cookie|notice|consent|alert|popup|modal|gdpr|newsletter|subscribe",
    "side": "sidebar|related|widget|share|social|recommend|trending|aside", "head": "header|masthead|logo|topbar", "foot": "footer|copyright|legal|colophon",
    "body": "content|article|post|entry|story|main|text|body", "input": "form|search|login|signup"}
TOPIC_WORDS = {name: re.compile(f"(?i){words}") for name, words in TOPICS.items()}
TEXT = ("heading", "paragraph", "item", "linked", "short", "long", "stops", "copyright", "first")
FEATURES = {name: at for at, name in enumerate([*(f"in {tag}" for tag in TAGS), *(f"about {topic}" for topic in TOPICS), *TEXT, "always"])}


def blocks(page: str) -> list[tuple[str, list[int]]]:
    """Text blocks in page order with their feature numbers; white space in a block is one space."""
    found: list[tuple[str, list[int]]] = []
    stack: list[tuple[str, frozenset[int]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            tag = stack[-1][0] if stack else ""
            words = text.count(" ") + 1
            marks = {"heading": tag[:1] == "h" and tag[1:].isdigit(), "paragraph": tag == "p", "item": tag in ("li", "td", "dd"),
                     "linked": 2 * linked > len(text), "short": words <= 3, "long": words >= 15, "stops": text[-1] in ".!?…\"'»”",
                     "copyright": text[0] == "©" or "©" in text[:40], "first": not found}
            features = set().union(*(features for _, features in stack), (FEATURES[name] for name, true in marks.items() if true))
            found.append((text, sorted({*features, FEATURES["always"]})))
        linked = 0

    last = page.rfind(">")
    while at < len(page):
        match = (MARKUP if at <= last else OPEN_COMMENT).search(page, at)  # behind the last > no tag ends
        text = page[at:match.start() if match else len(page)]
        parts.append(text)
        linked += len(text) if in_link else 0
        if not match:
            break
        at, tag = match.end(), (match[2] or "").lower()
        if tag in HIDDEN and not match[1] and not match[3].endswith("/"):
            end = re.compile(f"(?i)</{re.escape(tag)}[^>]*>").search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not match[1]
        elif tag in BLOCKS:
            close()
            in_link = False
            if match[1]:
                depth = next((depth for depth in range(len(stack) - 1, -1, -1) if stack[depth][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag not in EMPTY:
                while stack and stack[-1][0] in CLOSES.get(tag, ()):
                    stack.pop()
                names = " ".join(filter(None, (part for groups in NAMED.findall(match[3]) for part in groups)))
                about = {FEATURES[f"about {topic}"] for topic, words in TOPIC_WORDS.items() if names and words.search(names)}
                stack.append((tag, frozenset(about | ({FEATURES[f"in {tag}"]} if tag in TAGS else set()))))
    close()
    return found


class Field:
    """Weights of the two labels (0 other, 1 main text) and of their transitions."""

    def __init__(self, pages: list[tuple[str, str]], turns: int = 300, rate: float = 0.1, ridge: float = 1e-3):
        """Fits by gradient ascent on the log likelihood of labelled pages (html, main text with one block a line)."""
        cut = [(blocks(page), set(text.split("\n"))) for page, text in pages]
        cut = [(found, main) for found, main in cut if found]
        longest = max(len(found) for found, _ in cut)
        x = np.zeros((len(cut), longest, len(FEATURES)))
        y, held = np.zeros((len(cut), longest), dtype=int), np.zeros((len(cut), longest), dtype=bool)
        for row, (found, main) in enumerate(cut):
            for at, (text, features) in enumerate(found):
                x[row, at, features], y[row, at], held[row, at] = 1, text in main, True
        self.weights, self.moves = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
        truth, both = np.eye(2)[y] * held[..., None], held[:, 1:] & held[:, :-1]
        true_moves = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        steps = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(turns):
            share, moves = self._expect(x @ self.weights, held)
            slopes = (np.einsum("ptf,ptl->fl", x, truth - share) / len(cut) - ridge * self.weights,
                      (true_moves - moves) / len(cut) - ridge * self.moves)
            for at, (values, slope) in enumerate(zip((self.weights, self.moves), slopes)):
                steps[at] = 0.9 * steps[at] + slope
                values += rate * steps[at]

    def _expect(self, scores: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all pages at once: label shares per block, and expected transitions."""
        pages, size, _ = scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for at in range(1, size):
            step = np.logaddexp(*(ahead[:, at - 1, a, None] + self.moves[a] for a in (0, 1))) + scores[:, at]
            ahead[:, at] = np.where(held[:, at, None], step, ahead[:, at - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        moves = np.zeros((2, 2))
        for at in range(size - 2, -1, -1):
            after = scores[:, at + 1] + behind[:, at + 1]
            pair = ahead[:, at, :, None] + self.moves + after[:, None] - total[..., None]
            moves += (np.exp(pair) * held[:, at + 1, None, None]).sum(axis=0)
            behind[:, at] = np.where(held[:, at + 1, None], np.logaddexp(*(self.moves[:, b] + after[:, b, None] for b in (0, 1))), 0)
        return np.exp(ahead + behind - total[..., None]) * held[..., None], moves

    def decode(self, features: list[list[int]]) -> list[int]:
        """Viterbi: the most likely labels of a page's blocks."""
        (aa, ab), (ba, bb) = self.moves.tolist()
        scores = [self.weights[block].sum(axis=0).tolist() for block in features]
        other, main, back = *scores[0], []
        for to_other, to_main in scores[1:]:
            back.append((ba + main > aa + other, bb + main > ab + other))
            other, main = max(aa + other, ba + main) + to_other, max(ab + other, bb + main) + to_main
        labels = [int(main > other)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        found = blocks(page or "")
        return "\n".join(text for (text, _), label in zip(found, self.decode([features for _, features in found])) if label) if found else ""


def labelled_pages(count: int = 600, seed: int = 11) -> list[tuple[str, str]]:
    """Made-up pages (html, main text) in many layouts to train on."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuvwéä") for _ in range(rng.randint(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high)))
    pages = []
    for _ in range(count):
        named = lambda *names: f' {rng.choice(("class", "id"))}="{rng.choice(names)}"'
        links = lambda n: "".join(f'<li><a href="/{word()}">{words(1, 2)}</a></li>' for _ in range(n))
        some = lambda: "".join(f"<p>{words(3, 40)}.</p>" for _ in range(rng.randint(1, 3))) if rng.random() < 0.5 else f"{words(2, 30)}."
        wrap = lambda tags, *names: (lambda tag: f"<{tag}{named(*names) if tag == 'div' or rng.random() < 0.3 else ''}>{some()}</{tag}>")(rng.choice(tags))
        advert = lambda: wrap(("div", "aside"), "ad", "ads", "advert", "sponsored", "promo-box", "banner")
        main, body = [], []

        def block(tag: str, low: int, high: int, stop: str) -> str:
            main.append(words(low, high) + stop)
            return rng.choice((f"<{tag}>{main[-1]}</{tag}>", f"<{tag}><b>{main[-1]}<br>" if tag == "p" else f"<{tag}>{main[-1]}</{tag}>"))

        body.append(block("h1", 2, 14, rng.choice(("", "."))))
        for _ in range(rng.choice((0, 1, 2, 4, 8, 14))):
            body.append(block(*rng.choice((("p", 1, 60, "."), ("p", 5, 60, "."), ("p", 5, 60, ""), ("li", 2, 20, ""), ("h2", 1, 6, ""), ("blockquote", 4, 30, ".")))))
            if rng.random() < 0.05:
                body.append(advert())
        open_, close = rng.choice((("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), (f"<div{named('content', 'post-body', 'story', 'entry', 'article-text')}>", "</div>")))
        before = [f"<nav><ul>{links(rng.randint(1, 8))}</ul></nav>", wrap(("header", "div"), "header", "masthead", "topbar"), f"<div{named('menu', 'navbar', 'breadcrumbs')}><ul>{links(4)}</ul></div>",
                  advert(), wrap(("div", "section", "dialog"), "cookie-notice", "consent", "alert", "newsletter"), f"<form{named('search', 'login')}><label>{words(1, 3)}</label><button>{word()}</button></form>"]
        after = [wrap(("div", "section"), "comments", "comment-list", "replies", "discussion"), wrap(("aside", "div"), "sidebar", "related", "widget", "share"), advert(),
                 f"<form{named('subscribe', 'comment-form')}><label>{words(1, 8)}</label><button>{word()}</button></form>", f"<footer>{rng.choice(('&copy; ', ''))}{words(2, 20)}.</footer>",
                 f"<div{named('footer', 'legal')}>&copy; {words(2, 20)}</div>"]
        around = lambda parts: "".join(rng.sample(parts, rng.randint(1, len(parts))))
        pages.append((f"<html><head><title>{main[0]}</title><style>p{{}}</style></head><body>{around(before)}{open_}{''.join(body)}{close}{around(after)}</body></html>", "\n".join(main)))
    return pages


def extract(pages: DataFrame, field: Field, page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page, a block a line; null, empty and textless pages give an empty text."""

    @F.pandas_udf("string")
    def read(column: pd.Series) -> pd.Series:
        return pd.Series([field.main_text(value) for value in column], dtype=object)

    return pages.withColumn(into, read(F.col(page)))


def page_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{dataset}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, Field(labelled_pages())).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
