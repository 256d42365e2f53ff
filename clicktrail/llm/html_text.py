"""The main text of web pages, separated from boilerplate by minimum cuts.

A page is a row of text blocks. A classifier says for each block how much more it
looks like content than like boilerplate, by the elements around it, its length, its
links, its end and its words; that is the capacity of its link to one of two terminals. Neighbouring blocks are tied to each other, more strongly if
they share a parent element. The cheapest cut between the terminals then labels
all blocks of the page at once: weak evidence follows its surroundings, strong
evidence stands.

Names can mislead: a wrapper around the whole page may be called after its sidebar.
So a name that leaves the page without an article, or with next to no text, is
passed over, and what a class says counts for less the deeper a block lies below it.
Each page is judged by itself, whatever other pages there are.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|title|svg|iframe|object|select|textarea|button)\b[^>]*+>"
    r".*?(?:</(?P=hidden)\s*+>|\Z)"
    # A quoted value may hold the sign that ends a tag.
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>"
    r"|<[!?/][^>]*+>"
    r"|<[a-z!?/][^<>]*+\Z",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that stand within a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and words of class, id and role attributes that tell boilerplate or content.
BOILERPLATE_WORDS = frozenset(
    "nav navigation menu menubar breadcrumb breadcrumbs header masthead footer aside sidebar complementary ad ads"
    " advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent notice alert"
    " popup modal newsletter subscribe subscription signup login form search share sharing social related"
    " recommended comment comments commentlist respond replies disqus widget toolbar pagination pager copyright"
    " contentinfo".split()
)
CONTENT_WORDS = frozenset("article main articlebody post-content entry-content article-body story-body".split())

#: Elements that are boilerplate by definition, whatever they hold.
BOILERPLATE_ELEMENTS = frozenset(("nav", "aside", "footer"))
#: Elements around the whole page, whose names describe its layout.
PAGE_ELEMENTS = frozenset(("html", "body"))
#: Parts of a name that make it tell about another element, as in `no-sidebar`, or about the article's own header.
LAYOUT_WORDS = frozenset("no not has have with without hide show".split())
ARTICLE_WORDS = frozenset("entry post article story".split())
HEADER_WORDS = frozenset(("header", "masthead"))

#: How sure an element that names its purpose is, and how strongly neighbours hold together.
NAMED = 6.0
#: The same for boilerplate told by a form or by words of attributes, and what each level below leaves of it.
WORDED, FADING = 4.0, 0.9
#: A name over most blocks of a page is passed over if it covers more than so many times the text that stays;
#: text marked as content counts fourfold.
MOST_COVERED = 5
SAME_PARENT = 1.5
NEXT_PARENT = 0.4
#: What blocks look like that no element names: mostly links, a notice, a heading, or running text by its length.
LINKS, NOTICE, HEADING = -2.0, -2.0, 1.0
LONG_TEXT, TEXT, SENTENCE, SCRAP = 2.0, 1.0, 0.5, -0.5
NOTICE_WORDS = re.compile(
    r"©|\bcopyright\b|all rights reserved|\bcookies?\b|privacy policy|terms of (?:use|service)|\bnewsletter\b"
    r"|\bsubscribe\b|\bsign (?:up|in)\b|\blog ?in\b|\badvertisement\b|\bsponsored\b|share (?:this|on)\b",
    re.IGNORECASE,
)
LONGEST_NOTICE = 200


@dataclass(frozen=True)
class Mark:
    """An element that says what it is for."""

    number: int
    depth: int
    kind: int  # 1: content, -1: boilerplate
    header: bool  # a header, which within content holds the title
    certain: bool  # told by the element itself


@dataclass
class Block:
    text: str
    parent: int
    linked: int  # characters within links
    depth: int
    marks: tuple[Mark, ...]  # of the elements around it, outermost first
    heading: bool = False
    named: int = 0  # 1: within an element for content, -1: for boilerplate, 0: unknown
    sure: float = NAMED

    def judge(self, passed_over: set[int]) -> Mark | None:
        """Set what the block is named, and return the outermost mark that makes it boilerplate."""
        self.named, self.sure, outermost = 0, NAMED, None
        for mark in self.marks:
            if mark.number in passed_over or (mark.header and self.named > 0):
                continue
            if mark.kind < 0:
                outermost = outermost or mark
                faded = NAMED if mark.certain else WORDED * FADING ** (self.depth - mark.depth)
                self.sure = faded if self.named >= 0 else max(self.sure, faded)
                self.named = -1
            elif self.named == 0:
                self.named = 1
        return outermost

    def looks(self) -> float:
        """How much the block itself looks like content (positive) or boilerplate."""
        size = len(self.text)
        if 2 * self.linked >= size:
            return LINKS
        if size <= LONGEST_NOTICE and NOTICE_WORDS.search(self.text):
            return NOTICE
        if self.heading:
            return HEADING
        ended = self.text[-1] in ".!?:\"'»”"
        by_length = (LONG_TEXT if size >= 64 else SENTENCE) if ended else (TEXT if size >= 128 else SCRAP)
        return by_length - 4 * self.linked / size


def purpose(name: str, attributes: str) -> tuple[int, bool]:
    """What an element says it is for: content 1, boilerplate -1, nothing 0; and whether only as a header."""
    found = {name}
    if attributes and name not in PAGE_ELEMENTS:
        for values in NAMES.findall(attributes):
            for value in "".join(values).lower().split():
                parts = set(re.split(r"[-_]+", value))
                if LAYOUT_WORDS.isdisjoint(parts):
                    found |= {value} | (parts if ARTICLE_WORDS.isdisjoint(parts) else parts - HEADER_WORDS)
    if boilerplate := BOILERPLATE_WORDS & found:
        return -1, boilerplate <= HEADER_WORDS
    return int(not CONTENT_WORDS.isdisjoint(found)), False


def judge_blocks(blocks: list[Block]) -> None:
    """Set what each block is named, passing over names that cannot be meant for all they cover."""
    passed_over: set[int] = set()
    covers = [block.judge(passed_over) for block in blocks]
    if not any(block.named > 0 for block in blocks):
        # The articles under the fewest names are the page's own, others are teasers or comments.
        above = []
        for block in blocks:
            inner = next((i for i, m in enumerate(block.marks) if m.kind > 0), None)
            if inner is not None and not any(m.certain for m in block.marks[:inner]):
                if all(m.kind > 0 or m.header for m in block.marks[inner:]):
                    above.append({m.number for m in block.marks[:inner]})
        if above:
            fewest = min(map(len, above))
            passed_over.update(*(numbers for numbers in above if len(numbers) == fewest))
            covers = [block.judge(passed_over) for block in blocks]
    while True:
        stays, covered = 0, Counter()
        for block, cover in zip(blocks, covers):
            size = max(0, len(block.text) - block.linked)
            if cover is None:
                stays += size * (4 if block.named > 0 else 1)
            elif not cover.certain:
                covered[cover.number] += size
        widest, size = max(covered.items(), key=lambda item: item[1], default=(0, 0))
        inside = sum(cover is not None and cover.number == widest for cover in covers)
        if size <= MOST_COVERED * stays or inside < 2 or 2 * inside <= len(blocks):
            return
        passed_over.add(widest)
        covers = [block.judge(passed_over) for block in blocks]


def text_blocks(page: str) -> list[Block]:
    """The page's runs of text between block elements, in order."""
    blocks: list[Block] = []
    opened: list[tuple[str, int, tuple[Mark, ...]]] = [("", 0, ())]  # name, number, marks
    parts: list[str] = []
    linked, in_link, number, at = 0, False, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            parent = opened[-1][1] if len(opened) < 2 else opened[-2][1]
            blocks.append(Block(text, parent, linked, len(opened), opened[-1][2], opened[-1][0] == "h1"))
        parts.clear()
        linked = 0

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        if not (name := tag["name"]):
            continue
        name, closing = name.lower(), tag["close"]
        if name == "br":
            parts.append(" ")
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        end_block()
        if closing:
            if any(name == known for known, _, _ in opened[1:]):
                while opened.pop()[0] != name:
                    pass
        elif name not in VOID:
            if name in ("p", "li") and opened[-1][0] == name:
                opened.pop()
            kind, header = purpose(name, tag["attributes"])
            number += 1
            marks = opened[-1][2]
            if kind:
                marks += (Mark(number, len(opened) + 1, kind, header, name in BOILERPLATE_ELEMENTS),)
            opened.append((name, number, marks))
    parts.append(page[at:])
    end_block()
    judge_blocks(blocks)
    return blocks


def content_side(evidence: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves on the content side.

    Positive evidence is a capacity from the source, negative evidence one to the sink.
    """
    room: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, capacity in ties:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    spare, content = list(evidence), [False] * len(evidence)
    for source in range(len(evidence)):
        while spare[source] > 1e-9 and not content[source]:
            came, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity > 1e-9 and other not in came and not content[other]:
                        came[other] = node
                        queue.append(other)
                        if spare[other] < -1e-9:
                            sink = other
                            break
            if sink < 0:  # no flow can leave what was reached, now or later
                for node in came:
                    content[node] = True
                break
            path, node = [], sink
            while node != source:
                path.append((came[node], node))
                node = came[node]
            flow = min(spare[source], -spare[sink], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            spare[source] -= flow
            spare[sink] += flow
    return content


def main_text(page: str) -> str:
    """The content blocks of a page, one to a line."""
    blocks = text_blocks(page)
    evidence = []
    for block in blocks:
        certain = block.named and block.sure >= NAMED
        evidence.append(NAMED * block.named if certain else block.sure * block.named + block.looks())
    ties = [
        (i, i + 1, SAME_PARENT if a.parent == b.parent and a.named == b.named else NEXT_PARENT)
        for i, (a, b) in enumerate(zip(blocks, blocks[1:]))
    ]
    last_of: dict[int, int] = {}
    for i, block in enumerate(blocks):  # siblings with other blocks between them
        if (before := last_of.get(block.parent, i)) < i - 1:
            ties.append((before, i, NEXT_PARENT))
        last_of[block.parent] = i
    kept = content_side(evidence, ties)
    if not any(kept):  # all there is may be a few words
        kept = [block.named == 0 and block.looks() >= SCRAP for block in blocks]
    return "\n".join(block.text for block, stays in zip(blocks, kept) if stays)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (the main text, '' if there is none).

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line breaks. NULL pages count as empty. Pages broken off in the
    middle are read as far as they go. Repeated rows are extracted each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch["html"].to_pylist()]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string"
    )
