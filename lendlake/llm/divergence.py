"""How the words of a corpus' sources differ, per language.

Terms are counted by sorting: pointers to the first byte of every term of some megabytes
of text are ordered by the term they point at, eight bytes at a time, and only pointers
that are still equal are compared further. Runs of equal terms then give the documents
and the occurrences of each source. Spark adds up the parts.

All shares are whole numbers per billion, so results do not depend on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.terms import TermBuffer
from lendlake.llm.tables import table
from lendlake.session import stored_copy

# Text whose terms are sorted together.
BLOCK_BYTES = 8 << 20
# A term counts if this many documents of the language hold it.
LEAST_DOCUMENTS = 30
# Added to every count, so that a source without a term has a share of it too.
SMOOTHING = 5
TOP_TERMS = 50
# Terms, and sources on one side, whose shares one task compares at once.
TERMS, SOURCES = 20_000, 64
COUNTS = "lang string, source string, term string, n long, n_docs long"


def sorted_runs(terms: TermBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers in the order of their bytes, and where each run of equal terms starts."""
    keys = terms.keys(terms.starts, terms.lengths)
    order = np.argsort(keys)
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(order)]
    for depth in range(8, int(terms.lengths.max(initial=0)), 8):
        run = np.cumsum(new) - 1
        # Runs without longer terms are done. In the others, a term that ends here comes first.
        going_on = np.zeros(len(starts := np.flatnonzero(new)), bool)
        going_on[run[terms.lengths[order] > depth]] = True
        rows = np.flatnonzero(going_on[run] & (np.diff(np.append(starts, len(order))) > 1)[run])
        if not len(rows):
            break
        keys = terms.keys(terms.starts[order[rows]] + depth, terms.lengths[order[rows]] - depth)
        moved = np.lexsort((keys, run[rows]))
        order[rows], keys, run = order[rows][moved], keys[moved], run[rows][moved]
        new[rows] |= np.append(True, (keys[1:] != keys[:-1]) | (run[1:] != run[:-1]))
    return order, np.flatnonzero(new)


def counted(texts: list[bytes], groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Each term of each group of texts: the term, the group, occurrences and texts."""
    terms = TermBuffer(texts)
    if not len(terms.starts):
        none = np.zeros(0, np.int64)
        return [], none, none, none
    order, starts = sorted_runs(terms)
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    # Texts are numbered by group, so sorting by run and text also sorts by group.
    rank = np.empty(len(texts), np.int64)
    by_group = np.argsort(groups, kind="stable")
    rank[by_group] = np.arange(len(texts))
    both = np.sort(run * len(texts) + rank[terms.texts[order]])
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
    occurrences = np.diff(np.append(first, len(both)))
    run, group = both[first] // len(texts), groups[by_group[both[first] % len(texts)]]
    change = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (group[1:] != group[:-1])))
    names = [terms.term(order[starts[r]]) for r in run[change]]
    return names, group[change], np.add.reduceat(occurrences, change), np.diff(np.append(change, len(first)))


def term_counts(docs: DataFrame) -> DataFrame:
    """Rows of COUNTS for parts of `docs` (text, lang, source), to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs, sources in blocks(batches):
            names = sorted(set(zip(langs, sources)))
            number = {name: i for i, name in enumerate(names)}
            groups = np.array([number[name] for name in zip(langs, sources)])
            found, group, n, n_docs = counted(texts, groups)
            column = lambda i: pa.array([name[i] for name in names], pa.string()).take(pa.array(group))
            terms = pa.array(found, pa.binary()).cast(pa.string())
            yield pa.record_batch([column(0), column(1), terms, pa.array(n), pa.array(n_docs)], ["lang", "source", "term", "n", "n_docs"])

    return docs.select("text", "lang", "source").mapInArrow(count, COUNTS)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str], list[str]]]:
    """Rows of about BLOCK_BYTES of text, as lists of their columns."""
    held, size = ([], [], []), 0
    for batch in batches:
        for row in zip(*(column.cast(kind) for column, kind in zip(batch.columns, (pa.binary(), pa.string(), pa.string())))):
            for values, value in zip(held, row):
                values.append(value.as_py())
            size += len(held[0][-1])
            if size >= BLOCK_BYTES:
                yield held
                held, size = ([], [], []), 0
    if held[0]:
        yield held


def per_billion(part: Column, whole: Column) -> Column:
    """floor(10^9 * part / whole) for part <= whole, by long division with three digits at
    a time, which stays within 64 bits up to 9 * 10^15."""
    result = F.lit(0).cast("long")
    for _ in range(3):
        part = part * 1000
        result = result * 1000 + F.call_function("div", part, whole)
        part = part % whole
    return result


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """`per_billion` plus one, for arrays."""
    result = np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    part = counts
    for _ in range(3):
        part = part * 1000
        result = result * 1000 + part // totals
        part = part % totals
    return result + 1


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value) for any two different sources of a language, by their `place`:
    the summed difference of their shares over all kept terms.

    Terms are dealt into parts of about TERMS, and sources on one side into parts of
    SOURCES. Each task compares one part of each with all sources of the language."""

    def compare(key, terms: pa.Table, sources: pa.Table) -> pa.Table:
        """Sums of differences between the sources of one part and all others."""
        lang, tile = key[0].as_py(), key[1].as_py()
        place = sources["place"].to_numpy()
        totals = np.empty(len(place), np.int64)
        totals[place] = sources["whole"].to_numpy()
        mine = np.arange(tile * SOURCES, min((tile + 1) * SOURCES, len(place)))
        sums = np.zeros((len(mine), len(place)), np.int64)
        # Few terms at a time keep the shares of very many sources within some megabytes.
        step = max(1, (1 << 20) // len(place))
        for at in range(0, terms.num_rows, step):
            lists = terms["counts"].slice(at, step).combine_chunks()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            found = lists.flatten()
            counts = np.full((len(lists), len(place)), SMOOTHING, np.int64)
            counts[row, found.field("place").to_numpy()] += found.field("n").to_numpy()
            p = shares(counts, totals)
            for i, source in enumerate(mine):
                sums[i] += np.abs(p - p[:, [source]]).sum(axis=0)
        a, b = np.repeat(mine, len(place)), np.tile(np.arange(len(place)), len(mine))
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "value": sums.ravel()})

    tiles = groups.groupBy("lang").agg(F.max("place").alias("last"), F.max("n_terms").alias("n_terms")).select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last") / SOURCES))).alias("tile"),
        F.ceil(F.col("n_terms") / TERMS).alias("parts"),
    )
    terms = kept.join(tiles, "lang").withColumn("part", F.pmod(F.xxhash64("term"), "parts"))
    parts = tiles.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    sources = groups.select("lang", "place", "whole").join(parts, "lang")
    key = ["lang", "tile", "part"]
    others = sources.select(*[F.col(c).alias(f"{c}_of") for c in key], "place", "whole").groupBy(*[f"{c}_of" for c in key])
    compared = terms.select(*key, "counts").groupBy(*key).cogroup(others).applyInArrow(compare, "lang string, a long, b long, value long")
    return compared.where("a <> b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part 'pair' ranks the other sources of the language by how far their shares of all
    common terms lie from this one's. Part 'term' gives the terms that the source uses
    most beyond their share of the whole language. Values are in billionths; a term is
    common if `least_documents` of the language hold it.

    NULL text, lang and source count as empty. A source without terms has the same share
    of each. Repeated rows count as often as they occur. A table without rows gives none.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # One shuffle serves both sums.
    dealt = term_counts(docs).repartition("lang", "term")
    by_source = dealt.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    kept = by_source.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = stored_copy(kept.where(F.col("n_docs") >= least_documents).drop("n_docs"), "common-terms")

    found = kept.select("lang", "term", F.explode("counts").alias("c")).select("lang", "term", "c.source", "c.n")
    per_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"])).alias("of_lang"))
    groups = docs.select("lang", "source").distinct().join(found.groupBy("lang", "source").agg(F.sum("n").alias("of_source")), ["lang", "source"], "left")
    smoothed = lambda total: F.coalesce(total, F.lit(0)) + SMOOTHING * F.coalesce("n_terms", F.lit(0))
    groups = groups.join(per_lang, "lang", "left").select(
        "lang", "source", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), smoothed(F.col("of_source")).alias("whole"), smoothed(F.col("of_lang")).alias("lang_whole"),
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("place"),
    )
    groups = stored_copy(groups, "corpus-sources")

    places = groups.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("source", "place"))).alias("places"))
    placed = kept.join(places, "lang").select("lang", "term", F.transform("counts", lambda c: F.struct(F.col("places")[c["source"]].alias("place"), c["n"].alias("n"))).alias("counts"))
    distances = source_distances(placed, groups.where("n_terms > 0"))
    side = lambda place, name: groups.select("lang", F.col("place").alias(place), F.col("source").alias(name))
    pairs = side("a", "source").join(side("b", "item"), "lang").where("a <> b").join(distances, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    lang_counts = kept.select("lang", "term", F.explode("counts").alias("c"), F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"]).alias("in_lang"))
    share = lambda n, whole: per_billion(F.col(n) + SMOOTHING, F.col(whole)) + 1
    terms = lang_counts.select("lang", "term", "c.source", "c.n", "in_lang").join(groups, ["lang", "source"])
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (share("n", "whole") - share("in_lang", "lang_whole")).alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked(pairs).unionByName(ranked(terms.where("value > 0")).where(F.col("rank") <= top_terms))


def audited_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the words of each source differ from its language and from other sources."""
    return source_divergence(table(spark, sf_dir, "documents"))
