"""Main text of web pages, found by how much text each line of markup carries."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import texts_of, whole_text

# Elements whose text is never part of an article.
SKIPPED = frozenset((
    "script style noscript template head title nav header footer aside button select textarea "
    "option iframe svg canvas object dialog menu"
).split())
# Elements that start a new line of text.
BLOCKS = frozenset((
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul"
).split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that may stand in a page's head. Any other one ends it, also without an end tag.
HEAD = frozenset("base link meta noscript script style template title".split())
# What a start tag ends where the end tag was left out, and what such an element cannot lie beyond.
_CELLS, _ROWS = frozenset("td th".split()), frozenset("thead tbody tfoot".split())
_NO_ITEMS = (BLOCKS | SKIPPED) - frozenset("address dd div dt li p".split())
IMPLIED_ENDS = {
    **dict.fromkeys(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
        "main menu nav ol p pre section table ul".split(),
        (frozenset(["p"]), SKIPPED | frozenset("caption table td th".split())),
    ),
    "li": (frozenset(["li"]), _NO_ITEMS),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), _NO_ITEMS)),
    **dict.fromkeys(("td", "th"), (_CELLS, frozenset(("table", "tr")))),
    "tr": (_CELLS | {"tr"}, frozenset(["table"])),
    **dict.fromkeys(_ROWS, (_CELLS | _ROWS | {"tr"}, frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset(("datalist", "select"))),
}
# Words in a class, id or role that mark page furniture, unless they tell what a wrapper has.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas-)(?<!\bwith-)(?<!\bno-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|search|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
# A header is furniture too, but not that of an article, which holds its title.
HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
TITLED = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story)[_-]+header(?:$|[\s_-])", re.IGNORECASE)
SPACE = re.compile(r"\s+")
# Width, in lines, of the smoothing, and the share of the mean ratio that content lines reach.
SIGMA = 1.5
SHARE = 0.5
# What a line's smoothed ratio is multiplied by inside an article, and inside page furniture.
ARTICLE_WEIGHT, FURNITURE_WEIGHT = 3.0, 0.1


@dataclass
class Line:
    """One line of text with the tags around it, and the article and furniture it lies in, if any."""

    parts: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0
    heading: bool = False
    article: int = 0
    furniture: int = 0

    @property
    def text(self) -> str:
        return SPACE.sub(" ", "".join(self.parts)).strip()


class LineReader(HTMLParser):
    """Collects lines of text from parser events, without building a tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines = [Line()]
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._skip_from: int | None = None
        # Numbers of the open articles, and depth and number of the open furniture.
        self._articles: list[int] = []
        self._furniture: list[tuple[int, int]] = []
        # The furniture that each piece of furniture lies in, 0 for none.
        self.around: dict[int, int] = {}
        self._count = 0
        self._links = 0

    def _break(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line())

    def _marks_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("article", "main", "body", "html"):
            return False
        marks = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        header = HEADER.search(marks) and not self._articles and not TITLED.search(marks)
        return tag == "form" or bool(header or FURNITURE.search(TITLED.sub(" ", marks)))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips ``<![...>``, whatever it says, up to the first '>', as browsers do."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _end_implied(self, tag: str) -> None:
        ended, bounds = IMPLIED_ENDS.get(tag, ((), ()))
        if not any(self._open_counts[name] for name in ended):
            return
        outermost = ""
        for name in reversed(self._open):
            if name in bounds:
                break
            outermost = name if name in ended else outermost
            if len(ended) == 1 and outermost:
                break
        if outermost:
            self.handle_endtag(outermost)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open and self._open[-1] == "head" and tag not in HEAD:
            self.handle_endtag("head")
        self._end_implied(tag)
        if self._skip_from is None:
            if tag in BLOCKS:
                self._break()
            self.lines[-1].tags += 1
        if tag in VOID:
            return
        self._open.append(tag)
        self._open_counts[tag] += 1
        if self._skip_from is not None:
            return
        # A header inside an article holds its title.
        if tag in SKIPPED and not (tag == "header" and self._articles):
            self._skip_from = len(self._open)
        self._count += 1
        if tag in ("article", "main"):
            self._articles.append(self._count)
        if self._marks_furniture(tag, attrs):
            self.around[self._count] = self._furniture[-1][1] if self._furniture else 0
            self._furniture.append((len(self._open), self._count))
        self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or self._skip_from is None:
            self.handle_starttag(tag, attrs)
        if tag not in VOID and self._open and self._skip_from is None:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        # Closing an element also closes what was left open inside it.
        while True:
            last = self._open.pop()
            self._open_counts[last] -= 1
            if self._skip_from is None:
                if last in ("article", "main"):
                    self._articles.pop()
                if self._furniture and self._furniture[-1][0] > len(self._open):
                    self._furniture.pop()
                self._links -= last == "a"
            elif len(self._open) < self._skip_from:
                self._skip_from = None
            if last == tag:
                break
        if self._skip_from is None:
            if tag in BLOCKS:
                self._break()
            self.lines[-1].tags += 1

    def handle_data(self, data: str) -> None:
        if self._skip_from is None:
            line = self.lines[-1]
            line.parts.append(data)
            if data.strip():
                line.heading |= not HEADINGS.isdisjoint(self._open[-3:])
                line.article = line.article or (self._articles[-1] if self._articles else 0)
                line.furniture = line.furniture or (self._furniture[-1][1] if self._furniture else 0)
            line.linked += len(data) if self._links > 0 else 0


def _weights(lines: list[Line], around: dict[int, int]) -> np.ndarray:
    """What the markup around each line says for it or against it.

    Furniture that holds half of the page's text or more is a wrapper and counts
    for nothing, except a single line beside an article.
    """
    held: Counter[int] = Counter()
    count: Counter[int] = Counter()
    for line in lines:
        held[line.furniture] += len(line.text)
        count[line.furniture] += 1
    # Inner furniture has higher numbers than what it lies in, and adds to it.
    for number in reversed(around):
        held[around[number]] += held[number]
        count[around[number]] += count[number]
    half = sum(len(line.text) for line in lines) / 2
    marked = any(line.article for line in lines)
    wraps = {0: True}
    for number, outer in around.items():
        wraps[number] = wraps[outer] and held[number] >= half and (count[number] > 1 or not marked)
    return np.array([
        FURNITURE_WEIGHT if not wraps[line.furniture] else ARTICLE_WEIGHT if line.article else 1.0 for line in lines
    ])


def content_lines(lines: list[Line], around: dict[int, int]) -> list[str]:
    """Texts of the lines that belong to the main text; ``around`` nests the furniture they lie in.

    Each line's ratio of unlinked characters to tags is smoothed over its
    neighbours by a Gaussian and weighted by the markup around the line. Lines
    from a share of the mean on form the region. The smoothing carries short
    paragraphs between long ones. An article with such a line brings its other
    lines, however short, and a heading goes with the line after it.
    """
    lines = [line for line in lines if line.text]
    if not lines:
        return []
    ratios = np.array([max(len(line.text) - line.linked, 0) / line.tags for line in lines])
    reach = np.arange(-4, 5)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(ratios, kernel)[4:-4] / np.convolve(np.ones_like(ratios), kernel)[4:-4]
    weights = _weights(lines, around)
    # Long neighbours say nothing for a line of furniture.
    smooth = np.where(weights < 1, np.minimum(smooth, ratios), smooth)
    chosen = (smooth * weights >= SHARE * smooth.mean()) & (ratios > 0)
    articles = np.array([line.article for line in lines])
    chosen |= (articles > 0) & np.isin(articles, articles[chosen]) & (weights >= 1)
    for place in range(len(lines) - 2, -1, -1):
        chosen[place] |= lines[place].heading and chosen[place + 1] and weights[place] >= 1
    return [line.text for line, kept in zip(lines, chosen) if kept]


def main_text(html: str) -> str:
    """The main text of one page, its lines joined by spaces."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    return " ".join(content_lines(reader.lines, reader.around))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id, url, html``).

    Pages are parsed one at a time inside each task. A null or empty page, or
    one without content, has an empty text. Repeated rows are extracted each,
    an empty table gives no rows, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in texts_of(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"],
            )

    return (
        pages.select(F.col("page_id").cast("long"), "url", whole_text("html").alias("html"))
        .mapInArrow(extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
