"""The main text of web pages.

The token streams of all pages of a host go through one suffix order. Strings of TOKENS
tokens that occur on two pages are repeated, and repeated words are taken for boilerplate.
Whole hosts are sorted in one task, except for large ones, whose suffixes are dealt over
many tasks (see `suffixes`).

The marks of a page then correct that. What stands in `article` or `main` is its text,
even if other pages copy it, without what is nested there and is not part of it: menus,
notices, adverts, forms, scripts, reader comments. What surrounds it is not, even if no
other page has it, but tells what is boilerplate on pages that mark nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm import suffixes
from lendlake.llm.anchors import BASE, Block, scattered
from lendlake.llm.groups import whole_groups
from lendlake.llm.tables import shuffle_partitions, table
from lendlake.llm.urls import host_and_path
from lendlake.session import stored_buckets, stored_copy

# Elements whose content is never seen, and those whose content is never part of the text.
UNSEEN = frozenset("head script style noscript template iframe svg canvas object".split())
HIDDEN = UNSEEN | frozenset("nav footer aside form button select textarea dialog".split())
# Words in a class, id or role that mark boilerplate, and words that may stand beside them.
# Any other word gives the name another meaning, as in `has-comments` or `ad-hoc`.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo cookie cookies consent notice popup modal newsletter subscribe "
    "share social sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments related widget disqus".split()
)
BESIDE = frozenset(
    "site page main top bottom left right header area section box block list item items wrapper container inner outer slot bar "
    "button buttons link links form post posts article primary secondary global user reader".split()
)
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where one of the given ones begins, unless an element of the last set lies between.
LISTS, TABLES = frozenset(["ul", "ol"]), frozenset(["table"])
ENDED_BY = {
    "p": (BLOCKS, frozenset()), "li": (frozenset(["li"]), LISTS), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])), "td": (frozenset(["td", "th", "tr"]), TABLES), "th": (frozenset(["td", "th", "tr"]), TABLES),
    "tr": (frozenset(["tr"]), TABLES),
}
NAME = re.compile(r"[^a-z0-9]+")
TOKEN_BYTES = 8
TOKENS = suffixes.LENGTH // TOKEN_BYTES
FACTOR = np.uint64(BASE)
# Words that make an anchor, and bits of its hash that are kept.
ANCHOR = 8
BUCKET_BITS = 40
# Bytes of HTML of a host that is sorted in one task, and pages that are sorted at once.
LARGE_HOST = 64 << 10
SORTED_PAGES = 500


class Element:
    """An element with its texts and elements, and whether it was closed as it should be."""

    __slots__ = ("tag", "boilerplate", "parts", "closed")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.tag, self.parts, self.closed = tag, [], False
        names = [NAME.split(name) for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()]
        self.boilerplate = any(BOILERPLATE & {*words} and {*words} <= BOILERPLATE | BESIDE | {""} for words in names)


class Page(HTMLParser):
    """The elements of a page, with those ended that the page leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", [])
        self.open = [self.root]

    def updatepos(self, i: int, j: int) -> int:
        """Keeps no count of lines, which nothing here asks for."""
        return j

    def end(self, at: int) -> None:
        self.open[at].closed = True
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            for at in range(len(self.open) - 1, 0, -1):
                ended_by, within = ENDED_BY.get(self.open[at].tag, ((), ()))
                if tag in ended_by:
                    self.end(at)
                    break
                if self.open[at].tag in BLOCKS and (self.open[at].tag in LISTS | TABLES or tag not in ("li", "dt", "dd", "td", "th", "tr")):
                    break
        element = Element(tag, attrs)
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self.end(at)
            if tag not in BLOCKS and self.open[at].tag in BLOCKS:
                return None  # emphasis and the like ends no block
        return None

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def shown(element: Element, in_text: bool) -> list[str | Element]:
    """The parts of a nested element that may belong to the text. One that does not
    belong, but was never closed, ends with its first block."""
    if element.tag not in HIDDEN and not element.boilerplate and (in_text or element.tag != "header"):
        return element.parts
    if element.closed or element.tag not in BLOCKS:
        return []
    blocks = [i for i, part in enumerate(element.parts) if isinstance(part, Element) and part.tag in BLOCKS]
    if not blocks:
        return []
    own_words = any(isinstance(part, Element) or part.strip() for part in element.parts[: blocks[0]])
    return element.parts[blocks[0] + (not own_words) :]


def text_blocks(elements: list[Element], in_text: bool) -> list[str]:
    """The visible text of the elements, one string for each block."""
    blocks, words = [], []

    def end_block() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append(text)
        words.clear()

    # Parts still to be read, last first; None ends a block.
    left: list[str | Element | None] = []
    for element in reversed(elements):
        left += [None, *reversed(element.parts)]
    while left:
        part = left.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            words.append(part)
        else:
            if part.tag in BLOCKS:
                end_block()
                left.append(None)
            elif part.tag == "br":
                words.append(" ")
            left += reversed(shown(part, in_text))
    end_block()
    return blocks


def outermost(root: Element, tag: str, everywhere: bool = False) -> list[Element]:
    """The elements of that name that lie in no other one, and not in boilerplate unless
    `everywhere`, in page order."""
    found, left = [], [root]
    while left:
        element = left.pop()
        if element.tag == tag and (everywhere or not element.boilerplate):
            found.append(element)
        else:
            parts = element.parts if everywhere or element is root else shown(element, True)
            left += [part for part in reversed(parts) if isinstance(part, Element)]
    return found


def surroundings(root: Element, text: list[Element]) -> str:
    """The words that a page shows outside the elements of its text."""
    words, left, inside = [], [root], {id(element) for element in text}
    while left:
        part = left.pop()
        if isinstance(part, str):
            words.append(part)
        elif part.tag not in UNSEEN and id(part) not in inside:
            # Words of different blocks are apart.
            edge = [" "] if part.tag in BLOCKS or part.tag == "br" else []
            left += [*edge, *reversed(part.parts), *edge]
    return " ".join("".join(words).split())


def page_parts(html: str | None) -> tuple[list[str], str | None]:
    """The page's text blocks, and the words around them if the page marks its main text,
    else None. Articles within `main` are the text if they hold at least half of it;
    otherwise they are teasers."""
    page = Page()
    page.feed(html or "")
    page.close()
    for everywhere in (False, True):
        marked = [outermost(page.root, tag, everywhere) for tag in ("article", "main")]
        articles, main = (text_blocks(elements, True) for elements in marked)
        size = lambda blocks: sum(map(len, blocks))
        if articles or main:
            chosen = 2 * size(articles) < size(main)
            return (articles, main)[chosen], surroundings(page.root, marked[chosen])
    return text_blocks([page.root], False), None


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """The page's text blocks, and whether the page marks them as its main text."""
    blocks, around = page_parts(html)
    return blocks, around is not None


def visible_text(html: Column) -> Column:
    """(text, around) of an HTML column: blocks joined by line breaks, and the words around
    the text, NULL if the page does not mark its main text."""

    @F.arrow_udf("text string, around string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [page_parts(h.as_py()) for h in batch]
            columns = [pa.array(["\n".join(blocks) for blocks, _ in found], pa.string()), pa.array([around for _, around in found], pa.string())]
            yield pa.StructArray.from_arrays(columns, ["text", "around"])

    return read(html)


def told_apart(tokens: np.ndarray) -> np.ndarray:
    """The tokens of a page, changed where the page repeats a string of TOKENS tokens, so
    that only strings of different pages are equal."""
    if len(tokens) <= TOKENS:
        return tokens
    strings = Block([tokens.tobytes()], TOKENS, np.uint64).keys()
    ordered = np.sort(strings)
    if (ordered[1:] != ordered[:-1]).all():
        return tokens
    order = np.argsort(strings, kind="stable")
    first = np.append(True, strings[order[1:]] != strings[order[:-1]])
    # How often each string occurred before, further up the page.
    at = np.arange(len(order))
    before = np.zeros(len(tokens), np.uint64)
    before[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(before > 0, scattered(tokens + before * FACTOR), tokens)


def page_tokens(host: str, text: str, around: str | None) -> np.ndarray:
    """Every word of a page as a number, those of the text first. They depend on the host,
    so that pages of different hosts have nothing in common, and on whether the page marks
    them as its text, so that an article is no boilerplate where it is unmarked."""
    block = Block([" ".join(filter(None, [text, around])).encode()])
    if not len(block.raw):
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero((block.raw == ord(" ")) | (block.raw == ord("\n")))
    words = block.hashes(np.append(0, gaps + 1), np.append(gaps, len(block.raw))) + np.uint64(xxhash.xxh32_intdigest(host))
    if around is not None:
        words[: len(text.split())] += np.uint64(1)
    return told_apart(scattered(words))


def repeated_words(pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each token of each page, whether a string of TOKENS tokens that occurs twice
    covers it. The suffixes are ranked by their first token, then by twice as many each time."""
    sizes = [len(tokens) for tokens in pages]
    page = np.repeat(np.arange(len(pages)), sizes)
    edges = np.zeros(len(page) + 1, np.int64)
    if len(page) >= TOKENS:
        rank, length = np.unique(np.concatenate(pages), return_inverse=True)[1], 1
        while length < TOKENS:
            step = min(length, TOKENS - length)
            rank = np.unique(rank[:-step] * len(page) + rank[step:], return_inverse=True)[1]
            length += step
        # Strings that lie wholly in one page.
        start = np.flatnonzero(page[: len(rank)] == page[TOKENS - 1 :])
        start = start[np.bincount(rank[start], minlength=1)[rank[start]] > 1]
        edges[start] += 1
        edges[start + TOKENS] -= 1
    return np.split(np.cumsum(edges[:-1]) > 0, np.cumsum(sizes)[:-1])


def words_left(text: str, gone: np.ndarray) -> str:
    lines, at = [], 0
    for line in text.split("\n"):
        words = line.split(" ")
        left = [w for w, g in zip(words, gone[at : at + len(words)]) if not g]
        at += len(words)
        if left:
            lines.append(" ".join(left))
    return "\n".join(lines)


def judged(text: str, around: str | None, repeated: np.ndarray) -> tuple[str, int]:
    """The text without its repeated words, unless the page marks it as its main text, and
    how many words are repeated."""
    repeated = repeated[: len(text.split())]
    n = int(np.count_nonzero(repeated))
    return words_left(text, repeated) if n and around is None else text, n


def sorted_by_host(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_repeated of pages (page_id, url, host, text, around), with all
    pages of a host in one task."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, _ in whole_groups(batches, SORTED_PAGES):
            host, text, around = (held[name].to_pylist() for name in ("host", "text", "around"))
            repeated = repeated_words([page_tokens(*page) for page in zip(host, text, around)])
            texts, counts = zip(*map(judged, text, around, repeated))
            columns = [held["page_id"].combine_chunks(), held["url"].combine_chunks(), pa.array(texts, pa.string()), pa.array(counts, pa.int64())]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_repeated"])

    keyed = pages.select(F.xxhash64("host").alias("site"), "page_id", "url", "host", "text", "around")
    dealt = keyed.repartition(shuffle_partitions(pages.sparkSession), "site").sortWithinPartitions("site")
    return dealt.mapInArrow(judge, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_repeated long")


def anchored_words(pages: DataFrame) -> DataFrame:
    """Runs of neighbouring suffixes of the pages' words that share their anchor, of pages
    (row, host, text, around): row, place, the anchor's hash and that of the whole run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, SORTED_PAGES) for batch in batches for at in range(0, batch.num_rows, SORTED_PAGES)):
            row, *columns = (batch.column(i) for i in range(4))
            block = Block([page_tokens(*page).tobytes() for page in zip(*(c.to_pylist() for c in columns))], ANCHOR, np.uint64)
            page, start, last, anchor = block.anchored(TOKENS)
            content = block.hashes(start, last + TOKENS) + (last - start).astype(np.uint64)
            columns = [row.take(pa.array(page)), pa.array(packed(start - block.starts[page], last - start)), pa.array(bucket_of(anchor)), pa.array(content.view(np.int64))]
            yield pa.record_batch(columns, ["row", "place", "anchor", "content"])

    return pages.select("row", "host", "text", "around").mapInArrow(run, "row long, place long, anchor long, content long")


def bucket_of(anchor: np.ndarray) -> np.ndarray:
    """The bits of anchors' hashes that deal their runs. Anchors seldom share them, and runs
    are still told apart by all their words."""
    return (anchor >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def packed(start: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The place (see `suffixes`) of a run that starts at a word and goes on for `more` words."""
    return (start * TOKEN_BYTES << suffixes.COUNT_BITS | more * TOKEN_BYTES + 1) << suffixes.TEXT_BITS


def words_of_runs(pages: DataFrame, large: bool) -> DataFrame:
    """The words of the runs of pages (row, host, text, around, runs), as suffix sorting
    takes them, for those of large buckets with the distance to the anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, host, text, around, runs in zip(*(batch.column(i) for i in range(5))):
                raw = page_tokens(host.as_py(), text.as_py(), around.as_py()).tobytes()
                places, anchors, copies = (runs.values.field(i).to_numpy() for i in range(3))
                start, count, _ = suffixes.unpack(places)
                for i in range(len(places)):
                    words = raw[start[i] : start[i] + count[i] - 1 + suffixes.LENGTH]
                    reach = int(np.argmax(bucket_of(Block([words], ANCHOR, np.uint64).keys()) == anchors[i])) * TOKEN_BYTES if large else None
                    rows.append((int(anchors[i]), row.as_py(), int(places[i]), int(copies[i]), words, reach))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "doc_id", "place", "copies", "raw", "reach"])

    found = pages.select("row", "host", "text", "around", "runs")
    return found.mapInArrow(cut, "bucket long, doc_id long, place long, copies long, raw binary, reach long")


def sorted_by_anchor(pages: DataFrame) -> DataFrame:
    """The same for large hosts, whose suffixes are dealt over many tasks.

    The texts are stored once and stay where they are. Only the hashes of runs of suffixes
    are sorted: runs that are equal as a whole are copies. Where runs have the same anchor
    but differ, as at the edges of a copied passage, their words are sorted too."""

    @F.arrow_udf("text string, n_repeated long")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = []
            for text, around, places in zip(*columns):
                text, around = text.as_py(), around.as_py()
                size = len(text.split()) + len((around or "").split())
                found = places.values.to_numpy() if places.is_valid else np.zeros(0, np.int64)
                covered = suffixes.covered_bytes(size * TOKEN_BYTES, 0, found)
                rows.append(judged(text, around, covered.reshape(-1, TOKEN_BYTES).all(axis=1)))
            columns = [pa.array([t for t, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["text", "n_repeated"])

    tasks = shuffle_partitions(pages.sparkSession)
    pages = stored_buckets(pages.withColumn("row", F.monotonically_increasing_id()), "page-texts", "row", tasks)
    of_rows = lambda found: pages.join(found.withColumnRenamed("row", "of").hint("shuffle_hash"), F.col("row") == F.col("of"), "left")

    same = Window.partitionBy("anchor", "content")
    runs = anchored_words(pages).repartition(tasks, "anchor")
    runs = runs.withColumn("nth", F.row_number().over(same.orderBy("row", "place"))).withColumn("copies", F.count(F.lit(1)).over(same))
    runs = runs.withColumn("different", F.count_if(F.col("nth") == 1).over(Window.partitionBy("anchor")))
    runs = stored_copy(runs.where("copies > 1 OR different > 1").drop("content"), "shared-runs")

    def differing(large: bool) -> DataFrame:
        size = F.col("different")
        wanted = runs.where((F.col("nth") == 1) & (size > suffixes.LARGE_BUCKET if large else size.between(2, suffixes.LARGE_BUCKET)))
        found = of_rows(wanted.groupBy("row").agg(F.collect_list(F.struct("place", "anchor", "copies")).alias("runs")))
        return words_of_runs(found.where("of IS NOT NULL"), large)

    small, repeated = suffixes.cut_buckets(stored_copy(differing(True), "large-buckets"))
    found = suffixes.repeats_in_buckets(differing(False).select(*small.columns).unionByName(small)).unionByName(repeated)
    repeated = runs.where("copies > 1").select("row", "place").unionByName(found.withColumnRenamed("doc_id", "row"))
    joined = of_rows(repeated.groupBy("row").agg(F.collect_set("place").alias("places")))
    return joined.select("page_id", "url", judge("text", "around", "places").alias("judged")).select("page_id", "url", "judged.*")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each of `pages` (page_id, url, html), as page_id, url, `text`, and
    `n_repeated`, how many of its words stand in strings that other pages of the host have
    too. These words are removed, unless the page marks them as its main text.

    NULL and empty pages, and pages of boilerplate only, give an empty text. Pages
    without a host form a host of their own. page_id should be unique; other columns
    are ignored."""
    pages = pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), "html")
    sizes = pages.groupBy("host").agg(F.sum(F.octet_length("html")).alias("size"))
    large = stored_copy(sizes.where(F.col("size") > LARGE_HOST).select("host"), "large-hosts")
    read = lambda rows: rows.withColumn("found", visible_text(F.col("html"))).select("page_id", "url", "host", "found.*")
    if large.isEmpty():
        return sorted_by_host(read(pages))
    small = sorted_by_host(read(pages.join(large, "host", "left_anti")))
    return small.unionByName(sorted_by_anchor(read(pages.join(large, "host", "left_semi"))))


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page with its number of characters."""
    texts = main_texts(table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "n_repeated")
