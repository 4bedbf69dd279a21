"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to a few random dimensions, eight at a time, and each eight
numbers are decoded to the nearest point of the E8 lattice, the densest packing in
eight dimensions. Vectors at a small angle mostly share the point; for those that do
not, the second nearest point of each eight is probed too. Several tables with their
own projections make a miss unlikely. Vectors that meet in a cell are compared by
their cosine in double precision. Large cells are cut into blocks, and every two blocks
meet in a step of their own, so no task holds a whole large cell.

Equal vectors are merged before all this. Within a cell only links that join something
new are kept, so a group of thousands of close vectors gives as many links as members.
The number of links of each vector is then counted inside its group, where all its
links lie, between blocks of bounded size spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.groups import whole_groups
from lendlake.llm.tables import shuffle_partitions, table
from lendlake.operators.components import components
from lendlake.session import stored_copy

LATTICE = 8
# Projections to so many lattices make one table's cell; width of the lattice's unit.
LATTICES, TABLES, CELL = 2, 6, 0.3
# Vectors of a group that are compared with as many others in one step.
BLOCK = 1_024
# Vectors of a cell that are compared in one step; cells with more are cut into blocks.
LARGE_CELL = 8_192


def nearest_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and second nearest E8 points found for each row of 8 numbers, in
    half units. E8 is the whole-number points with an even sum, and those shifted by a
    half in every place; the nearest of each kind is found by rounding."""
    found = []
    for shift in (0.0, 0.5):
        moved = points - shift
        rounded = np.rint(moved)
        error = moved - rounded
        order = np.argsort(-np.abs(error), axis=1)
        rows = np.arange(len(points))
        step = np.where(error > 0, 1.0, -1.0)
        odd = rounded.sum(axis=1).astype(np.int64) & 1 == 1
        worst, next_worst = order[:, 0], order[:, 1]
        best = rounded.copy()
        best[rows[odd], worst[odd]] += step[rows[odd], worst[odd]]
        # The runner-up rounds one other coordinate (or two, if the sum was even) the other way.
        second = rounded.copy()
        second[rows, next_worst] += step[rows, next_worst]
        second[rows[~odd], worst[~odd]] += step[rows[~odd], worst[~odd]]
        found += [best + shift, second + shift]
    every = np.stack(found)
    distance = ((every - points) ** 2).sum(axis=2)
    order = np.argsort(distance, axis=0, kind="stable")
    at = lambda k: (2 * every[order[k], np.arange(len(points))]).astype(np.int64)
    return at(0), at(1)


def mixed(numbers: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each row of whole numbers."""
    total = np.zeros(len(numbers), np.uint64) + np.asarray(seed).astype(np.uint64)
    for column in numbers.T.astype(np.int64).view(np.uint64):
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def cells(unit: np.ndarray, labels: np.ndarray, seed: int = 42) -> Iterator[np.ndarray]:
    """The cells of each unit vector: in every table its own, and one for each lattice
    with that lattice's second nearest point in place of the nearest."""
    rng = np.random.default_rng(seed)
    width = min(LATTICE * LATTICES, unit.shape[1])
    for number in range(TABLES):
        basis = np.linalg.qr(rng.normal(size=(unit.shape[1], width)))[0]
        projected = np.zeros((len(unit), LATTICE * LATTICES))
        projected[:, :width] = unit @ basis / CELL
        projected += rng.uniform(0, 1, LATTICE * LATTICES)
        own, near = zip(*(nearest_e8(projected[:, i : i + LATTICE]) for i in range(0, LATTICE * LATTICES, LATTICE)))
        key = np.column_stack([labels, np.full(len(unit), number)])
        for probed in range(-1, LATTICES):
            yield mixed(np.column_stack([key, *(near[i] if i == probed else own[i] for i in range(LATTICES))]), seed)


def unit_vectors(raw: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of unit length in double precision from binary rows of 64-bit floats."""
    rows = np.frombuffer(b"".join(raw.to_pylist()), np.float64).reshape(len(raw), -1)
    # Scaled first, so that squares of very large or small numbers stay in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed_vectors(rows: DataFrame) -> DataFrame:
    """Distinct (label, size, raw) of comparable vectors with their smallest id and how
    many rows hold them; `raw` is the vector as bytes of doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, raw = [], [], []
            for vec_id, label, vector in zip(batch.column(0), batch.column(1), batch.column(2)):
                if vector.is_valid and label.is_valid and not vector.values.null_count:
                    numbers = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                    if len(numbers) and np.isfinite(numbers).all() and numbers.any():
                        ids.append(vec_id.as_py())
                        labels.append(label.as_py())
                        raw.append(numbers.tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(raw, pa.binary())], ["vec_id", "label", "raw"])

    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"]
    return rows.select(*columns).mapInArrow(pack, "vec_id long, label long, raw binary")


def spanning_links(unit: np.ndarray, ids: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what a chain of cosines of at least `least` connects."""
    left = np.arange(len(ids))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = unit[left] @ unit[at] >= least
            if near.any():
                waiting.extend(left[near])
                yield ids[at], ids[left[near]]
                left = left[~near]


def bounded_cells(dealt: DataFrame) -> DataFrame:
    """`dealt` (cell, id, raw) with cells of more than LARGE_CELL rows replaced by one
    cell for every two blocks of about half that size, so that all their rows still meet."""
    blocks = F.ceil(F.col("n") / (LARGE_CELL / 2)).cast("long").alias("blocks")
    # At most one row for every LARGE_CELL dealt ones, which bounds the broadcast.
    large = stored_copy(
        dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_CELL).select("cell", blocks), "large-cells"
    )
    both = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    return (
        dealt.join(F.broadcast(large), "cell", "left")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        .where("blocks IS NULL OR block <> other")
        .select(F.when(F.col("blocks").isNull(), F.col("cell")).otherwise(both).alias("cell"), "id", "raw")
    )


def vector_links(classes: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between `classes` (id, label, raw) that meet in a cell."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(r) for r in batch.column(2).to_pylist()], np.int64)
            for size in np.unique(sizes):  # vectors of another length never meet
                rows = batch.filter(pa.array(sizes == size))
                for cell in cells(unit_vectors(rows.column(2)), rows.column(1).to_numpy() * 65_537 + size):
                    yield pa.record_batch([pa.array(cell.view(np.int64)), rows.column(0), rows.column(2)], ["cell", "id", "raw"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches):
            a, b = [], []
            for start, end in zip(starts, np.append(starts[1:], rows.num_rows)):
                if end - start > 1:
                    group = rows.slice(start, end - start)
                    for one, others in spanning_links(unit_vectors(group["raw"]), group["id"].to_numpy(), least):
                        a.append(np.full(len(others), one))
                        b.append(others)
            if a:
                yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    dealt = classes.select("id", "label", "raw").mapInArrow(deal, "cell long, id long, raw binary")
    # Sorted by id too, so that vectors that meet in several cells mostly give the same links.
    dealt = bounded_cells(dealt).repartition(shuffle_partitions(classes.sparkSession), "cell").sortWithinPartitions("cell", "id")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def link_counts(members: DataFrame, least: float) -> DataFrame:
    """For each of `members` (group, id, raw, copies): how many rows outside its own
    copies it links with, as (id, links). A group is cut into blocks of about BLOCK
    vectors; every two blocks meet in one step of some task."""
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    meets = F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    dealt = (
        members.join(stored_copy(sizes, "vector-blocks"), "group")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("group", meets).alias("tile"), "group", "id", "raw", "copies", (F.col("block") - F.col("other")).alias("side"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches):
            for start, end in zip(starts, np.append(starts[1:], rows.num_rows)):
                tile = rows.slice(start, end - start)
                unit, copies, side = unit_vectors(tile["raw"]), tile["copies"].to_numpy(), np.sign(tile["side"].to_numpy())
                for one, other in ((side == 0, side == 0),) if not side.any() else ((side < 0, side > 0), (side > 0, side < 0)):
                    links = (unit[one] @ unit[other].T >= least) @ copies[other]
                    if not side.any():
                        links = links - copies[one]
                    yield pa.record_batch([tile["id"].filter(pa.array(one)).combine_chunks(), pa.array(links.astype(np.int64))], ["id", "links"])

    spark = members.sparkSession
    dealt = dealt.repartition(shuffle_partitions(spark), "tile").sortWithinPartitions("tile")
    return dealt.mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def similar_vectors(rows: DataFrame, least: float = 0.98) -> DataFrame:
    """Links and groups of `rows` (vec_id, embedding, label), for vectors with equal
    labels and a cosine of at least `least`.

    Returns one row for each input row: vec_id, `n_links` (other rows it links with),
    `component_id` (the smallest vec_id that links reach, its own included) and `kept`
    (whether it is that one). Rows without a label, and vectors that are NULL, empty,
    zero or hold NULL or non-finite numbers link with nothing. Vectors of different
    length do not link. vec_id should be unique; other columns are ignored.
    """
    packed = stored_copy(packed_vectors(rows), "vectors")
    classes = stored_copy(
        packed.groupBy("label", "raw").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes"
    )
    reached = components(vector_links(classes, least), "vectors")
    members = classes.join(reached, classes["id"] == reached["node"]).select(
        F.col("component").alias("group"), "id", "raw", "copies"
    )
    counted = link_counts(stored_copy(members, "vector-groups"), least).withColumnRenamed("id", "linked")
    found = classes.join(reached, classes["id"] == reached["node"], "left").join(counted, F.col("id") == F.col("linked"), "left")
    found = stored_copy(
        found.select(
            "label", "raw",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector-results",
    )
    linked = packed.join(found, ["label", "raw"]).select(F.col("vec_id").alias("linked"), "n_links", "component_id")
    ids = rows.select("vec_id")
    component = F.coalesce("component_id", "vec_id")
    return ids.join(linked, F.col("vec_id") == F.col("linked"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.98 or more among equal labels."""
    return similar_vectors(table(spark, sf_dir, "embeddings"))
