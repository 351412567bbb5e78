"""Main text of web pages by a chain field over the blocks of a page.

A page is read as a sequence of blocks: the text between the boundaries of block
elements.  A linear-chain conditional random field labels each block as part of
the article or not, from the names, classes and ids of the elements around it and
from the text's form; Viterbi finds the most likely labels of the whole page.

The field is trained on pages whose markup names their parts (``article``, ``nav``
and so on).  Each such page is also set anew in other common layouts, whose parts
are known as well, so that the field doesn't depend on one site's template.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotrust.llm.batches import slices
from hydrotrust.llm.crf import ChainCrf, fit_chain

#: Pages the field is fitted on, those with the smallest hash of their text.
SAMPLE_ROWS = 300
#: Layouts in which each of them is set anew.
LAYOUTS = 6

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style noscript template head title iframe svg object".split())
#: Elements that can stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open element of the same group.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAME = re.compile(r"[A-Za-z][a-z]*")

#: Names of a page's parts other than its article, as sites use them for elements, classes and ids.
OTHER_PARTS = (
    "nav menu navbar breadcrumb header masthead banner footer copyright aside sidebar widget related ad ads advert sponsored promo "
    "cookie notice consent alert form search login subscribe newsletter comment comments reply discussion share social"
).split()
#: Names of the article's own container.
ARTICLE_PARTS = "article main content post entry story text".split()
OTHERS = frozenset(OTHER_PARTS)


class Block(NamedTuple):
    """A block's text, the names of the elements around it, its own element and characters in links."""

    text: str
    names: frozenset[str]
    element: str
    linked: int


class BlockReader(HTMLParser):
    """Collects the blocks of a page; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.silent = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        """Store the text since the last boundary, with white space as single spaces."""
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                names = frozenset().union(*(n for _, n in self.open))
                element = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "")
                self.blocks.append(Block(text, names, element, self.linked))
            self.parts, self.linked = [], 0

    def close(self) -> None:
        """End the page."""
        super().close()
        self.end_block()

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` with all inside it."""
        while self.open:
            last, _ = self.open.pop()
            self.silent -= last in SILENT
            self.links -= last == "a"
            if last == tag:
                break

    def in_head(self) -> bool:
        """Whether the page's head is the innermost open element."""
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (self.in_head() and tag not in IN_HEAD) or (tag == "body" and any(t == "head" for t, _ in self.open)):
            self.leave("head")
        if tag not in INLINE:
            self.end_block()
            last = next((t for t, _ in reversed(self.open) if t not in INLINE), "")
            if last == "p" or last in CLOSED_BY.get(tag, ()):
                self.leave(last)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        names = {tag}
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names.update(n.lower() for n in NAME.findall(value))
        self.open.append((tag, frozenset(names)))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(t == tag for t, _ in self.open):
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.leave("head")
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    return reader.blocks


def block_features(block: Block) -> list[str]:
    """Features of a block: names around it, its element and the form of its text."""
    words = block.text.count(" ") + 1
    size = "1" if words < 2 else "few" if words < 8 else "some" if words < 25 else "many"
    end = "stop" if block.text[-1] in ".!?\"'”»…" else "open"
    links = "linked" if 2 * block.linked > len(block.text) else "plain"
    marks = ["copyright"] if "©" in block.text else []
    return [*(f"in {n}" for n in block.names), f"is {block.element}", f"words {size}", f"end {end} {links}", *marks]


def named_labels(blocks: list[Block]) -> list[int]:
    """1 for blocks inside an ``article`` or ``main`` element and no part named otherwise."""
    return [int(bool(b.names & {"article", "main"}) and not b.names & OTHERS) for b in blocks]


def new_layout(article: list[str], rest: list[str], draw: random.Random) -> tuple[list[Block], list[int]]:
    """The texts set as another page, and its labels."""

    def container(name: str, inside: str) -> str:
        tag = name if name in ("nav", "header", "footer", "aside", "form", "article", "main") and draw.random() < 0.5 else draw.choice(["div", "section"])
        return f"<{tag} {draw.choice(['class', 'id'])}='{name}'>{inside}</{tag}>"

    def other(name: str) -> str:
        text = draw.choice([*rest, *article])  # long texts stand outside articles too, as in comments
        shape = draw.choice(["<p>{}</p>", "<ul><li><a href='#'>{}</a></li></ul>", "{}", "<h3>{}</h3>"])
        return container(name, shape.format(_escaped(text)))

    names = draw.sample(OTHER_PARTS, 9)
    body = [f"<{t}>{_escaped(x)}</{t}>" for t, x in [("h1", article[0]), *(("p", a) for a in article[1:])]]
    body.insert(draw.randint(1, len(body)), other(names[8]))  # some parts stand inside the article's element
    marker = draw.choice(ARTICLE_PARTS)
    page = [*map(other, names[:4]), container(marker, "".join(body)), *map(other, names[4:8])]
    blocks = read_blocks(f"<body>{''.join(page)}</body>")
    return blocks, [int(marker in b.names and not b.names & OTHERS) for b in blocks]


def _escaped(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def fit_main_text(pages: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ChainCrf:
    """Fit the field to pages whose markup names an article; others are ignored."""
    draw = F.xxhash64("html").alias("draw")
    rows = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("html", draw).orderBy("draw", "html").limit(sample_rows)
    sequences, labels = [], []
    for row in rows.collect():
        blocks = read_blocks(row.html)
        marks = named_labels(blocks)
        sequences.append([block_features(b) for b in blocks])
        labels.append(marks)
        article = [b.text for b, m in zip(blocks, marks, strict=True) if m]
        rest = [b.text for b, m in zip(blocks, marks, strict=True) if not m]
        if article and rest:
            chance = random.Random(row.draw)
            for _ in range(LAYOUTS):
                blocks, marks = new_layout(article, rest, chance)
                sequences.append([block_features(b) for b in blocks])
                labels.append(marks)
    return fit_chain(sequences, labels, steps=120, penalty=0.1)


def extract_text(html: str, model: ChainCrf) -> str:
    """The article's blocks, one on each line."""
    blocks = read_blocks(html)
    marks = model.viterbi([model.score(block_features(b)) for b in blocks])
    return "\n".join(b.text for b, m in zip(blocks, marks, strict=True) if m)


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; a null or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [extract_text(h, model) if h else "" for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")
