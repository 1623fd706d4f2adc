"""The main text of web pages, by rules on their blocks in two passes.

A page is cut into blocks of running text. The first pass decides by where a
block stands, its length, its share of link text and its share of stop words;
short or unclear blocks stay open. The second pass gives those the label of the
nearest decided blocks around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.words import slices
from tillguard.sources.tables import read_table

#: Characters below which a block is too short to judge, and from which it can stand alone.
SHORT, LONG = 70, 200
#: Shares of stop words that mark running text and clear boilerplate, and of link text that marks a list of links.
STOPS_HIGH, STOPS_LOW, LINKS = 0.30, 0.12, 0.5

#: Shares of a page's running text from which its article elements are the page, and below which they are teasers.
TRUSTED, TEASER = 0.5, 0.25

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can could do for from had has have he her his i if in into is
    it its more my no not of on one or our out she so some than that the their them there they this to up was we were
    what when which who will with would you your
    aber als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat
    ich ihr im ist mit nach nicht noch nur oder sein sich sie sind so um und uns von vor war was wenn wie wir wird zu
    zum zur über
    au aux avec ce ces cette dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ou où par
    pas plus pour qu que qui sa se ses son sont sur un une vous à été être
    al como con cuando de del desde donde el ella en entre era es esta este está fue ha han hay la las le lo los me muy
    más no o para pero por que se ser si sin sobre su sus también te un una y ya
""".split())

#: Elements whose content is never text of the page.
UNSEEN = "script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
#: Elements around menus, headers, footers, sidebars, notices and forms.
ASIDE = frozenset("nav header footer aside form menu dialog".split())
#: Words in a class, id or role that say the same of any element.
#: A name of several words, as 'site-footer', counts by each of them, but not if it has one of ``STATE_WORDS``.
ASIDE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices notification pagination
    popup promo promoted promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())
#: Words by which a name tells how a page is laid out or set up, as 'has-sidebar' or 'comments-open'.
STATE_WORDS = frozenset("closed content disabled enabled has layout no not open with without".split())
#: Words of an element that holds what readers wrote, where even an article is none of the page.
READERS = frozenset("comment comments disqus".split())
MAIN = frozenset("article main".split())
#: Elements that hold others; the position of a block is the open ones around it.
NESTED = ASIDE | MAIN | frozenset("div section ul ol dl table figure details fieldset center td".split())
#: Elements inside a line, which do not end a block.
INLINE = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike
    strong sub sup time tt u var wbr
""".split())

#: The rest of a tag: up to its end, or to where another tag or the end of the page shows that it has none.
_REST = r"""((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|(?=<)|\Z)"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{UNSEEN})\b{_REST}(?:(?<=/>)|.*?(?:</(?P=unseen)\s*>|\Z))"
    rf"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*){_REST.replace('((', '(?P<rest>(', 1)}|<[!?][^<>]*+(?:>|(?=<)|\Z)",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none", re.IGNORECASE)
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """A run of text with the number of its characters that are links, and where it stands."""

    text: str
    links: int
    aside: bool
    main: bool
    good: bool | None = None


#: Where text stands: in the open, below an element with a name of ``ASIDE_WORDS``, or surely beside the main text.
OPEN, NAMED, BESIDE = range(3)


def _standing(name: str, rest: str, around: int, main: bool) -> int:
    """Where the text of an element stands, given where the element does."""
    words: set[str] = set()
    for groups in NAMES.findall(rest):
        for value in "".join(groups).lower().split():
            parts = set(re.split("[^a-z]+", value))
            words |= set() if parts & STATE_WORDS else parts
    if HIDDEN.search(rest) or words & READERS or name in ASIDE and not (name == "header" and main):
        return BESIDE
    if name in MAIN and around == NAMED and not words & ASIDE_WORDS:
        return OPEN
    return max(around, NAMED if words & ASIDE_WORDS and not (name == "header" and main) else OPEN)


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order; elements left open end with those around them."""
    found: list[Block] = []
    inside: list[tuple[str, int, bool]] = [("", OPEN, False)]
    open_names: Counter[str] = Counter()
    text: list[str] = []
    linked: list[str] = []
    link = False

    def close() -> None:
        if text and (body := " ".join(html.unescape("".join(text)).split())):
            _, place, main = inside[-1]
            found.append(Block(body, len(" ".join(html.unescape("".join(linked)).split())), place != OPEN, main))
        text.clear()
        linked.clear()

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            if link:
                linked.append(text[-1])
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "br":
            text.append(" ")
        elif name == "a":
            link = not token["end"]
        if not name or name in INLINE:
            continue
        close()
        if name not in NESTED:
            continue
        if token["end"]:
            if open_names[name]:
                while (ended := inside.pop()[0]) != name:
                    open_names[ended] -= 1
                open_names[name] -= 1
            link = False
        elif not token["rest"].endswith("/"):
            _, place, main = inside[-1]
            place = _standing(name, token["rest"], place, main)
            inside.append((name, place, main or name in MAIN or "main" in {
                w for groups in NAMES.findall(token["rest"]) for w in "".join(groups).lower().split()}))
            open_names[name] += 1
    text.append(page[at:])
    close()
    return found


def _main_share(found: list[Block]) -> float:
    """How much of a page's running text its article and main elements hold, from 0 to 1."""
    running = [b for b in found if not b.aside and len(b.text) >= SHORT and b.links <= LINKS * len(b.text)]
    held = sum(len(b.text) for b in running if b.main)
    return held / max(sum(len(b.text) for b in running), 1) if running else float(any(b.main and not b.aside for b in found))


def _decide(block: Block, has_main: bool) -> bool | None:
    """The first pass: whether a block is main text, or None if that is open."""
    if block.aside or has_main and not block.main:
        return False
    share = block.links / len(block.text)
    if share > LINKS:
        return None if block.main else False
    words = LETTERS.findall(block.text.lower())
    stops = sum(word in STOP_WORDS for word in words) / max(len(words), 1)
    if len(block.text) < SHORT:
        return None
    if stops >= STOPS_HIGH or stops >= STOPS_LOW and len(block.text) >= LONG:
        return True
    return None if block.main or stops >= STOPS_LOW else False


def main_text(page: str | None) -> str:
    """The main text of one page: its good blocks in order, joined by one space.

    If article or main elements hold most of the running text, their blocks are taken
    unless they stand in a menu, notice or the like, and no others; if they hold little,
    they are teasers and left out; elsewhere an open block needs good blocks at both
    sides, or one at one side and nothing decided at the other.
    """
    found = blocks(page or "")
    share = _main_share(found)
    has_main = share >= TRUSTED
    for block in found:
        block.aside = block.aside or block.main and share < TEASER
        block.main = block.main and has_main
        block.good = _decide(block, has_main)
    if has_main:
        # Only blocks of the main element are neighbours in it.
        found = [block for block in found if block.main and not block.aside]
    before: list[bool | None] = []
    last = None
    for block in found:
        last = block.good if block.good is not None else last
        before.append(last)
    last, kept = None, []
    for block, left in zip(reversed(found), reversed(before), strict=True):
        last = block.good if block.good is not None else last
        near = {left, last} - {None}
        if block.good or block.good is None and (near == {True} or has_main and not near):
            kept.append(block.text)
    return " ".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; '' if ``html`` is null, empty or has none.

    Character references are decoded and white space inside a block is one space.
    Other columns are ignored, and repeated rows are each returned.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array(map(main_text, part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each of the ``pages`` and its length in characters."""
    return extract_main_text(read_table(spark, base_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
