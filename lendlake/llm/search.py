"""The best documents for each query, found by branch and bound on a tree of documents.

Only the queries' terms matter to a score. Each document is cut down to these, as a vector
of terms and occurrences, the most frequent terms first. Vectors that begin alike share a
path in a tree. Every node knows the most occurrences of each term and the shortest
document below it, which bound all scores there. For each query the tree is searched
depth-first, better branches first; a branch that can't reach the best documents found so
far is left out.

Scores are whole numbers throughout, so results do not depend on rounding.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.anchors import Block
from lendlake.llm.tables import table
from lendlake.llm.terms import BETWEEN, TermBuffer
from lendlake.session import stored_copy

TOP = 20
# Queries searched in one pass over the documents.
QUERIES = 2_000
# Text whose terms are looked up together, and term entries of one tree.
BLOCK_BYTES, TREE_ENTRIES = 4 << 20, 2_000_000
# Documents below which a branch is not divided further.
LEAF = 256
# Branchings on one path; what is left below the last one is cut into leaves.
LEVELS = 200


def terms_of(text: str | None) -> list[bytes]:
    found = TermBuffer([(text or "").encode()], digits=True)
    return [found.term(i) for i in range(len(found.starts))]


def hashed(texts: list[bytes]) -> np.ndarray:
    block = Block(texts)
    return block.hashes(block.starts, block.ends)


def term_vectors(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document with any term: doc_id, its number of terms `n`, and the numbers of the
    `vocabulary` terms it holds with their occurrences. Terms are compared by a 64-bit hash."""
    wanted = hashed(vocabulary)
    by_hash = np.argsort(wanted)
    ordered = wanted[by_hash]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            terms = TermBuffer(texts, digits=True)
            n = np.bincount(terms.texts, minlength=len(texts))
            hashes = Block([terms.raw.tobytes()]).hashes(terms.starts, terms.starts + terms.lengths)
            at = np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)
            known = np.flatnonzero(ordered[at] == hashes) if len(ordered) else at[:0]
            entries, tf = np.unique(terms.texts[known] * len(ordered) + by_hash[at[known]], return_counts=True)
            rows = np.flatnonzero(n)
            cuts = np.searchsorted(entries, np.append(rows, len(texts)) * len(ordered))
            lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(v, pa.int32())) for v in (entries % max(1, len(ordered)), tf)]
            yield pa.record_batch([pa.array(ids, pa.int64()).take(pa.array(rows)), pa.array(n[rows]), *lists], ["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        look_up, "doc_id long, n long, terms array<int>, tf array<int>"
    )


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of about BLOCK_BYTES."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def impact(weight: np.ndarray, tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What `tf` occurrences of a term add to the score of a document of measure `m`. It
    grows with tf and falls with m, so a branch's most and least give its bound."""
    return weight * (1_000_000_000 * tf // (1_000 * tf + 12 * m))


@dataclass
class Node:
    """Documents of a tree from `first` to before `last`."""

    first: int
    last: int
    most: np.ndarray  # of each term, its most occurrences in a document
    least_m: int
    children: list[Node]


class DocumentTree:
    """Documents in the order of their vectors, whose terms come with the most frequent first."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, offsets: np.ndarray, terms: np.ndarray, tf: np.ndarray, weight: np.ndarray):
        paths = [terms[a:b].astype(">i4").tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        sizes = np.diff(offsets)[order]
        self.offsets = np.append(0, np.cumsum(sizes))
        take = np.arange(len(terms)) + np.repeat(offsets[:-1][order] - self.offsets[:-1], sizes)
        self.ids, self.m, self.terms, self.tf = ids[order], m[order], terms[take], tf[take].astype(np.int64)
        self.weight = weight
        self.impacts = impact(weight[self.terms], self.tf, np.repeat(self.m, sizes))
        self.root = self.node(0, len(order), 0, LEVELS)

    def shared(self, first: int, last: int) -> int:
        """How many terms the paths from `first` to before `last` have in common, which are
        those that the outermost two share."""
        a, b = (self.terms[self.offsets[i] : self.offsets[i + 1]] for i in (first, last - 1))
        length = min(len(a), len(b))
        return int(np.argmin(np.append(a[:length] == b[:length], False)))

    def node(self, first: int, last: int, depth: int, levels: int) -> Node:
        """The branch of documents that agree in at least their first `depth` terms."""
        if last - first <= LEAF:
            entries = slice(self.offsets[first], self.offsets[last])
            most = np.zeros(len(self.weight), np.int64)
            np.maximum.at(most, self.terms[entries], self.tf[entries])
            return Node(first, last, most, int(self.m[first:last].min()), [])
        depth = max(depth, self.shared(first, last))
        sizes = np.diff(self.offsets[first : last + 1])
        # Documents whose path ends here come first, in groups that a leaf can hold.
        following = np.where((sizes > depth) & (levels > 0), self.terms[np.minimum(self.offsets[first:last] + depth, len(self.terms) - 1)], -1)
        cuts = [first, *(np.flatnonzero(following[1:] != following[:-1]) + 1 + first), last]
        children, start = [], first
        for a, b in zip(cuts[:-1], cuts[1:]):
            if following[a - first] < 0:
                children += [self.node(i, min(i + LEAF, b), depth, levels) for i in range(a, b, LEAF)]
                start = b
            elif b - a > LEAF:
                # Small neighbours share a leaf.
                children += [self.node(start, a, depth + 1, levels - 1)] if a > start else []
                children.append(self.node(a, b, depth + 1, levels - 1))
                start = b
            elif b - start > LEAF:
                children.append(self.node(start, a, depth + 1, levels - 1))
                start = a
        children += [self.node(start, last, depth + 1, levels - 1)] if last > start else []
        return Node(first, last, np.maximum.reduce([c.most for c in children]), min(c.least_m for c in children), children)

    def search(self, terms: np.ndarray, times: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Brings `best`, a heap of (score, -doc_id), up to date with this tree."""
        repeats = np.zeros(len(self.weight), np.int64)
        repeats[terms] = times
        weight = self.weight[terms] * times
        bound = lambda node: int(impact(weight, node.most[terms], node.least_m).sum())
        branches = [(bound(self.root), self.root)]
        while branches:
            limit, node = branches.pop()
            if not limit or len(best) == top and limit < best[0][0]:
                continue
            if node.children:
                branches += sorted(((bound(c), c) for c in node.children), key=lambda b: b[0])
                continue
            entries = slice(self.offsets[node.first], self.offsets[node.last])
            added = np.append(0, np.cumsum(self.impacts[entries] * repeats[self.terms[entries]]))
            scores = np.diff(added[self.offsets[node.first : node.last + 1] - self.offsets[node.first]])
            least = best[0][0] if len(best) == top else 1
            for i in np.flatnonzero(scores >= max(1, least)):
                found = (int(scores[i]), -int(self.ids[node.first + i]))
                if len(best) < top:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def best_in_parts(vectors: DataFrame, queries: list[tuple], weight: np.ndarray, documents: int, all_terms: int, top: int) -> DataFrame:
    """(query, doc_id, score) of each task's best documents for each query, given as the
    numbers of its terms, from 0 for the most frequent, and how often it holds each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for rows in trees(batches):
            lists = rows["terms"].combine_chunks()
            m = 75 + 25 * rows["n"].to_numpy() * documents // all_terms
            tf = rows["tf"].combine_chunks().flatten().to_numpy()
            tree = DocumentTree(rows["doc_id"].to_numpy(), m, lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy(), tf, weight)
            for (terms, times), found in zip(queries, best):
                tree.search(terms, times, found, top)
        rows = [(i, -doc_id, score) for i, found in enumerate(best) for score, doc_id in found]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with about TREE_ENTRIES term entries."""
    held, size = [], 0
    for batch in (b.slice(at, 5_000) for b in batches for at in range(0, b.num_rows, 5_000)):
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= TREE_ENTRIES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def ranked_documents(queries: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): for each of `queries` (item_id, text) the `top`
    documents of `docs` (doc_id, text) with the highest score above 0, ties by doc_id.

    A rare term counts more than a frequent one, further occurrences count less and less,
    and long documents need more of them. NULL texts have no terms, and a query without
    terms finds nothing. Document rows without an id are left out. Rows that repeat
    count each on their own. Queries are held by every task, QUERIES at a time, and each
    batch of them reads the documents once."""
    spark = docs.sparkSession
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    items = queries.select("item_id", "text").toLocalIterator()
    docs = docs.where(F.col("doc_id").isNotNull())
    while batch := [row for row, _ in zip(items, range(QUERIES))]:
        result = result.unionByName(_search(spark, batch, docs, top, queries.schema["item_id"].dataType.simpleString()))
    return result


def _search(spark: SparkSession, items: list, docs: DataFrame, top: int, id_type: str) -> DataFrame:
    asked = [terms_of(item.text) for item in items]
    vocabulary = sorted({t for terms in asked for t in terms})
    vectors = stored_copy(term_vectors(docs, vocabulary), "term-vectors")
    totals = vectors.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    # One row for each term of the queries.
    df = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    by_df = np.argsort(-df, kind="stable")
    place = np.empty(len(df), np.int64)
    place[by_df] = np.arange(len(df))
    number = {term: int(place[i]) for i, term in enumerate(vocabulary)}
    counted = [np.unique(np.array([number[t] for t in terms], np.int64), return_counts=True) for terms in asked]

    def most_frequent_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, tf = batch["terms"], batch["tf"].flatten().to_numpy()
            terms = place[lists.flatten().to_numpy()] if len(tf) else place[:0]
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            order = np.lexsort((terms, row))
            offsets = pa.array(lists.offsets.to_numpy() - lists.offsets[0].as_py(), pa.int32())
            renewed = [pa.ListArray.from_arrays(offsets, pa.array(v[order], pa.int32())) for v in (terms, tf)]
            yield pa.record_batch([batch["doc_id"], batch["n"], *renewed], batch.schema.names)

    ordered = vectors.where(F.size("terms") > 0).mapInArrow(most_frequent_first, vectors.schema)
    found = best_in_parts(ordered, counted, weight[by_df], totals.documents, totals.terms or 1, top)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], f"query long, item_id {id_type}")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def searched_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return ranked_documents(table(spark, sf_dir, "benchmark"), table(spark, sf_dir, "documents"))
