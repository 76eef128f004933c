"""Main text of web pages: the article, without menus, notices, adverts, comments and the like.

Each page is a stream of tokens: element names and words. The suffixes of all
streams of a host, cut off where a repeat is long enough to tell, are brought
together; equal ones show what distinct pages repeat, such as menus, notices
and footers. Text covered by such repeats goes, and the unique runs stay. The
markup then corrects this: elements that never hold an article go even where
their text is unique, and a marked article stays even where others copy it.
"""

from __future__ import annotations

import hashlib
import html
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.rows import ROW_HASH, ROW_ID, ROW_KEY, cut, join_by_row, keyed, read_table

LEAST_TOKENS = 8  # a shorter repeat may be a common phrase
HOT_PARTS = 10_000  # a repeat with more than this part of all places is joined by broadcast; there are at most so many
BROADCAST_ROWS = 100_000

# Attributes up to the end of a tag; the second form is for unbalanced quotes.
_TO_END = r"""(?:(?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|iframe)\b{_TO_END}.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{_TO_END})|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?<=\s)hidden(?=[\s=/>])|display\s*:\s*none""", re.IGNORECASE)

# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that leave a line of text as it is; four of them separate words.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup"
    " td th time tt u var wbr".split()
)
SPACING = {"br", "td", "th", "img"}
# Elements that end where the next of their kind begins.
UNCLOSED = {"p", "li", "dt", "dd", "tr"}
# Elements that never hold article text, and names in class, id or role that say so of any element.
ASIDE = set("aside audio button canvas dialog datalist footer form head math menu nav noscript object select svg template video".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup"
    " promo promoted promotion related replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# With one of these, a name speaks of the layout around an article, or of an article's own head.
LAYOUT_NAMES = {"has", "no", "with", "without"}
OWN_NAMES = {"article", "entry", "post", "story"}


class Block(NamedTuple):
    """Text between two line-breaking elements."""

    element: str
    text: str
    aside: bool  # by its markup no part of an article
    article: int  # number of the marked article around it; MAIN: only in the page's main part; 0: neither


MAIN = -1


class Open(NamedTuple):
    """An open element, and what it says of the text inside."""

    name: str
    element: str
    aside: bool
    article: int


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than article text, by its name and attributes."""
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if name in ("html", "body"):
        return False
    if HIDDEN.search(attributes):
        return True
    for value in ATTRIBUTE.findall(attributes):
        for word in value.strip("\"'").lower().split():
            # The names of a whole article often list what else the page has.
            parts = {word} if name in ("main", "article") else set(re.split(r"[^a-z]+", word))
            found = parts & ASIDE_NAMES
            own_head = found == {"header"} and (in_article or parts & OWN_NAMES)
            if found and not own_head and not parts & LAYOUT_NAMES:
                return True
    return False


def page_blocks(page: str) -> list[Block]:
    """All blocks of text of a page, with white space in a block turned into one space."""
    found: list[Block] = []
    open_ = [Open("", "", False, 0)]
    names: Counter[str] = Counter()
    articles = 0
    # Text of the current line, and apart from it what an advert or the like within the line says.
    line: dict[bool, list[str]] = {False: [], True: []}
    around: dict[bool, Open] = {}

    def read(text: str) -> None:
        last = open_[-1]
        if line[last.aside]:
            line[last.aside].append(text)
        elif text and not text.isspace():
            line[last.aside].append(text)
            around[last.aside] = last

    def end_line() -> None:
        for aside, pieces in line.items():
            if pieces and (text := " ".join(html.unescape("".join(pieces)).split())):
                found.append(Block(around[aside].element, text, aside, around[aside].article))
            pieces.clear()

    def close(place: int) -> None:
        names.subtract(element.name for element in open_[place:])
        del open_[place:]

    def end(name: str) -> None:
        if names[name] > 0:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].name == name:
                    return close(i)
                if name in INLINE and open_[i].name not in INLINE:
                    return None  # a style that ends here began outside this block

    at = 0
    for tag in MARKUP.finditer(page):
        read(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_line()
        elif name in SPACING:
            read(" ")
        if tag["end"]:
            end(name)
        elif name not in VOID and not (name in ("svg", "math") and tag["attributes"].endswith("/>")):
            if name not in INLINE:
                for kind in ("p", name):
                    i = len(open_) - 1
                    while open_[i].name in INLINE:
                        i -= 1
                    if open_[i].name == kind and kind in UNCLOSED:
                        close(i)
            _, element, aside, article = open_[-1]
            aside = (aside and name != "main") or is_aside(name, tag["attributes"], article > 0)
            if name == "article" and article <= 0 and not aside:
                article = articles = articles + 1
            elif name == "main" and not article:
                article = MAIN
            open_.append(Open(name, element if name in INLINE else name, aside, article))
            names[name] += 1
    read(page[at:])
    end_line()
    return found


def host_of(url: str | None) -> str:
    """Host of a URL, A-Z in lower case; '' if there is none."""
    _, mark, rest = (url or "").partition("://")
    return re.split("[/?#]", rest, maxsplit=1)[0].lower() if mark else ""


def cut_suffixes(blocks: list[Block]) -> set[tuple[int, int]]:
    """Runs of blocks (first, last) just long enough to tell a repeat.

    For each block, this is the suffix that begins with it, cut off where
    enough tokens are read, and the like in the other direction. Any repeated
    run of whole blocks with that many tokens is covered by such pieces of it.
    """
    ends = [0, *accumulate(1 + len(block.text.split(" ")) for block in blocks)]
    runs, last, first = set(), 0, 0
    for i in range(len(blocks)):
        while last < len(blocks) and ends[last] - ends[i] < LEAST_TOKENS:
            last += 1
        if ends[last] - ends[i] >= LEAST_TOKENS:
            runs.add((i, last - 1))
        while ends[i + 1] - ends[first + 1] >= LEAST_TOKENS:
            first += 1
        if ends[i + 1] - ends[first] >= LEAST_TOKENS:
            runs.add((first, i))
    return runs


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _undecided(blocks: list[Block]) -> set[int]:
    """Places of blocks about which the markup leaves a doubt: a page that marks one article leaves none."""
    articles = {block.article for block in blocks if block.article > 0 and not block.aside}
    if len(articles) == 1:
        return set()
    return {i for i, block in enumerate(blocks) if not block.aside and (block.article > 0 or not articles)}


def main_text(blocks: list[Block], repeated: set[int]) -> str:
    """The article of a page, given the places of blocks that its host repeats on other pages.

    A page that marks an article keeps all of it, but not the marked teasers
    that other pages show as well. Any other page keeps its unique runs,
    within its main part if it marks one.
    """
    own = [i for i, block in enumerate(blocks) if not block.aside]
    marked = {blocks[i].article for i in own if blocks[i].article > 0}
    unique = {blocks[i].article for i in own if i not in repeated}
    if marked:
        marked = marked & unique or marked
        own = [i for i in own if blocks[i].article in marked]
    else:
        main = [i for i in own if blocks[i].article == MAIN]
        own = [i for i in main or own if i not in repeated]
    return "\n\n".join(blocks[i].text for i in own)


def _places(pages: DataFrame) -> DataFrame:
    """All cut-off suffixes: a hash of host and tokens, the article they stand beside, and where they stand.

    Copies of a page count as one page: the article is known by its longest block.
    """
    kind = pages.schema[ROW_ID].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], ([], [], [], [], [])
            for row, (url, page) in enumerate(zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True)):
                blocks = page_blocks(page or "")
                if not blocks:
                    continue
                host, doubts = host_of(url), _undecided(blocks)
                beside = zlib.crc32(max((block.text for block in blocks), key=lambda text: (len(text), text)).encode("utf-8", "replace"))
                for first, last in sorted(cut_suffixes(blocks)):
                    tokens = "\0".join(f"{block.element}\1{block.text}" for block in blocks[first : last + 1])
                    rows.append(row)
                    asked = any(i in doubts for i in range(first, last + 1))
                    for column, value in zip(columns, (_hash(f"{host}\0{tokens}"), beside, first, last, asked), strict=True):
                        column.append(value)
            at = pa.array(rows, pa.int64())
            keys = [batch.column(name).take(at) for name in ROW_KEY]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
            values = [pa.array(column, type_) for column, type_ in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(keys + values, [*ROW_KEY, "suffix", "beside", "first", "last", "asked"])

    schema = f"{ROW_ID} {kind}, {ROW_HASH} long, suffix long, beside long, first int, last int, asked boolean"
    return pages.select(*ROW_KEY, "url", "html").mapInArrow(run, schema)


def repeated_blocks(pages: DataFrame) -> DataFrame:
    """Places of blocks that other pages of the host repeat beside another article, as (row key, ``repeated``: array of places)."""
    places = _places(pages)
    met = places.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.min("beside").alias("a"), F.max("beside").alias("b"))
    repeats = cut(met.where("a != b").select("suffix", "n"))
    total = repeats.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") > math.ceil(total / HOT_PARTS)
    asked = places.where("asked").join(F.broadcast(repeats.where(hot).select("suffix", F.lit(True).alias("hot"))), "suffix", "left")
    # Places of hot repeats have their answer; a hash of the place deals them out evenly over the tasks of the next join.
    open_ = F.when(F.col("hot").isNull(), F.col("suffix")).otherwise(F.xxhash64(*ROW_KEY, "first", "last"))
    rest = repeats.where(~hot).select(F.col("suffix").alias("open"), F.lit(True).alias("cold"))
    answered = asked.withColumn("open", open_).join(rest, "open", "left").where(F.col("hot") | F.col("cold"))
    found = answered.select(*ROW_KEY, F.explode(F.sequence("first", "last")).alias("place"))
    return found.groupBy(*ROW_KEY).agg(F.collect_set("place").alias("repeated"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its blocks in page order, separated by an empty line.

    Returns ``id_col``, ``url_col``, text and n_chars, one row per input row.
    A null or empty page, and one without an article, has the text ''. Pages
    without a URL count as one host. Repeated rows get the same answer and
    don't count as repeats of each other.
    """
    rows = keyed(pages.select(F.col(id_col), F.col(url_col).alias("url"), F.col(html_col).alias("html")), id_col, "html")
    repeated = cut(repeated_blocks(rows))
    few = repeated.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist(), strict=True)
            texts = [main_text(page_blocks(page or ""), set(places or ())) for page, places in pages]
            sizes = pa.array(map(len, texts), pa.int64())
            # Lone surrogates, which some character references name, can't be stored.
            stored = pa.array([text.encode("utf-8", "replace").decode() for text in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(ROW_ID), batch.column("url"), stored, sizes], ["id", "url", "text", "n_chars"])

    kind = rows.schema[ROW_ID].dataType.simpleString()
    joined = join_by_row(rows, repeated, few=few)
    texts = joined.select(ROW_ID, "url", "html", "repeated").mapInArrow(run, f"id {kind}, url string, text string, n_chars long")
    return texts.withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
