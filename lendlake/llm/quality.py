"""Quality filtering: rule statistics of a text, judged by an isolation forest.

Every text is summed up in a few counts (words, symbols, repeated lines, repeated
five-word windows, capitals). Two plain limits reject texts that are too short or
mostly repetition. The rest is scored by an isolation forest: random splits of the
statistics' space isolate unusual texts after few steps, so short mean path lengths
mark anomalies. Labelled rows set the path length below which a text is rejected.

The forest and its threshold are fitted on a bounded sample of labelled rows
(`SAMPLE_ROWS`); the statistics and verdicts cover every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.tables import table

SAMPLE_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# The share of good labelled texts that the threshold may cost.
GOOD_LOSS = 0.001

# The width of the classes that the forest sees a share in.
STEP = 0.2

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALL_LETTERS = bytes(range(97, 123))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_small", "n_exclaimed")


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of `window` words found at least twice in the list."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(n, np.uint64)
    for i in range(window):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    order = np.argsort(sums, kind="stable")
    same = sums[order[1:]] == sums[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    found = np.zeros(n, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    steps[:n] += found
    steps[window : window + n] -= found
    return int(np.count_nonzero(np.cumsum(steps)))


def count_text(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; words are runs without ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    without = lambda letters: len(raw) - len(raw.translate(None, letters))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - without(WHITE_SPACE),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        without(CAPITALS),
        without(SMALL_LETTERS),
        without(b"!"),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Shares that do not depend on a text's length, from rows of COUNTS: symbols,
    capitals and exclamation marks. Repetition is left to the base rules. Shares are
    cut to whole STEPs: small differences between ordinary texts would otherwise look
    as unusual to the forest as a text full of symbols."""
    words, _, symbols, _, _, capitals, small, exclaimed = counts.astype(float).T
    words = np.maximum(words, 1)
    shares = [symbols / words, capitals / np.maximum(capitals + small, 1), exclaimed / words]
    return np.floor(np.minimum(np.stack(shares, axis=1), 1) / STEP)


def fails_base_rules(counts: np.ndarray) -> np.ndarray:
    words, repeated = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which a random binary search tree of n rows isolates one."""
    n = np.asarray(n, float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), 0.0)


class IsolationForest:
    """Random trees over small samples; `path_length` is the mean depth of a row."""

    def __init__(self, rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(max(sample, 2))))
        grown = [self._grow(rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)], rng) for _ in range(trees)]
        size = max(map(len, grown))
        # One row for each node: feature (-1: leaf), split value, left and right child, path length.
        self.nodes = np.zeros((trees, size, 5))
        for tree, nodes in zip(self.nodes, grown):
            tree[: len(nodes)] = nodes

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> list[list[float]]:
        nodes: list[list[float]] = []
        waiting = [(rows, 0, -1, 0)]
        while waiting:
            part, depth, parent, side = waiting.pop()
            if parent >= 0:
                nodes[parent][side] = len(nodes)
            low, high = part.min(axis=0), part.max(axis=0)
            varied = np.flatnonzero(high > low)
            if depth >= self.depth or not len(varied):
                nodes.append([-1, 0, 0, 0, depth + float(expected_path(len(part)))])
                continue
            feature = int(rng.choice(varied))
            value = rng.uniform(low[feature], high[feature])
            right = part[:, feature] > value
            waiting += [(part[right], depth + 1, len(nodes), 3), (part[~right], depth + 1, len(nodes), 2)]
            nodes.append([feature, value, 0, 0, 0])
        return nodes

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for tree in self.nodes:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                feature = tree[at, 0].astype(np.int64)
                right = rows[every, np.maximum(feature, 0)] > tree[at, 1]
                at = np.where(feature < 0, at, np.where(right, tree[at, 3], tree[at, 2]).astype(np.int64))
            total += tree[at, 4]
        return total / len(self.nodes)


@dataclass
class QualityModel:
    """A forest and the path length below which a text is rejected. Without a forest
    (no labelled rows of both kinds) only the base rules reject texts."""

    forest: IsolationForest | None = None
    shortest: float = 0.0

    def keeps(self, counts: np.ndarray) -> np.ndarray:
        kept = ~fails_base_rules(counts)
        if self.forest is not None and kept.any():
            kept[kept] = self.forest.path_length(features(counts[kept])) >= self.shortest
        return kept


def fit_model(counts: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the forest on the rows that pass the base rules, and set the threshold
    that tells bad from good best while it costs at most GOOD_LOSS of the good."""
    judged = ~fails_base_rules(counts)
    rows, good = features(counts[judged]), good[judged]
    if good.all() or not good.any():
        return QualityModel()
    forest = IsolationForest(rows)
    paths = forest.path_length(rows)
    order = np.argsort(paths, kind="stable")
    lost = np.cumsum(good[order]) / good.sum()
    caught = np.cumsum(~good[order]) / (~good).sum()
    last = np.append(paths[order][1:] > paths[order][:-1], True)
    gain = np.where(last & (lost <= GOOD_LOSS), caught - lost, 0.0)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return QualityModel()
    above = paths[order][best + 1] if best + 1 < len(order) else paths[order][best]
    return QualityModel(forest, float((paths[order][best] + above) / 2))


def rule_counts(text: Column) -> Column:
    """The COUNTS of a text column as a struct of longs; NULL counts as empty."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in count_rows(batch).T], COUNTS)

    return counted(text)


def count_rows(batch: pa.Array) -> np.ndarray:
    return np.array([count_text(t.as_py()) for t in batch], np.int64).reshape(len(batch), len(COUNTS))


def verdicts(text: Column, model: QualityModel) -> Column:
    """The COUNTS of a text column with `base_failed` and `kept`, as a struct. An
    empty or NULL text fails the base rules."""

    @F.arrow_udf(", ".join([*(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean"]))
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = count_rows(batch)
            columns = [*(pa.array(c, pa.int64()) for c in counts.T), pa.array(fails_base_rules(counts)), pa.array(model.keeps(counts))]
            yield pa.StructArray.from_arrays(columns, [*COUNTS, "base_failed", "kept"])

    return judged(text)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model from `docs` (doc_id, text) and `labels` (doc_id, quality 0/1), on
    the `sample_rows` labelled ids that come first in a hashed order. That many rows
    of eight counts reach Spark's driver; labels without a quality are left out."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", rule_counts(F.col("text")).alias("c"), "quality")
        .groupBy("doc_id")
        .agg(F.min("c").alias("c"), F.min("quality").alias("quality"))
        .select("c.*", "quality")
        .toPandas()
        .sort_values([*COUNTS, "quality"])
    )
    counts = rows[list(COUNTS)].to_numpy(np.int64).reshape(-1, len(COUNTS))
    return fit_model(counts, rows["quality"].to_numpy() > 0)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its rule statistics and whether it is kept."""
    docs = table(spark, sf_dir, "documents")
    model = learn_quality(docs, table(spark, sf_dir, "labels"))
    return docs.select("doc_id", verdicts(F.col("text"), model).alias("v")).select(
        "doc_id", *[f"v.{c}" for c in COUNTS[:5]], "v.base_failed", "v.kept"
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules and the forest keep, with all their columns."""
    return docs.where(verdicts(F.col("text"), learn_quality(docs, labels)).getField("kept"))
