"""Scorecard of applicants: bins of numeric attributes with a steady default rate, and
the score and its reasons from the weights of bins and values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.schemas import CREDIT, INCOME, KEY, TARGET
from lendlake.operators.ranking import value_ranks
from lendlake.operators.scorecard import ATTRIBUTES, SMOOTHING, WEIGHT_OF_EVIDENCE_CTE_SQL
from lendlake.session import stored_copy

NUMBERS = ("CNT_CHILDREN", INCOME, CREDIT, "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH", "DAYS_EMPLOYED", "EXT_SOURCE_2")
# Stands for "not employed".
PLACEHOLDERS = {"DAYS_EMPLOYED": 365243}
START_GROUPS = 20
N_REASONS = 3


def number(attribute: str) -> Column:
    """The attribute as a double, NULL where it says nothing."""
    value = F.nullif(F.col(attribute).cast("double"), F.lit(float("nan")))
    return F.nullif(value, F.lit(float(PLACEHOLDERS[attribute]))) if attribute in PLACEHOLDERS else value


def start_groups(valid: DataFrame, attributes: tuple[str, ...], n_groups: int) -> DataFrame:
    """Per attribute, up to `n_groups` groups of about equal size by value, from 0, equal
    values together, and one with a NULL `part` for unknown values. Applicants are counted
    per different value before anything is put in order."""
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), number(a).alias("value")) for a in attributes]))
    counts = valid.select(TARGET, pairs.alias("pair")).groupBy("pair.attribute", "pair.value").agg(
        F.count_if(F.col(TARGET) == 0).alias("n_repaid"), F.count_if(F.col(TARGET) == 1).alias("n_default")
    )
    # Ranks count larger values, so the order is turned round. The counts are stored: the
    # ranks read them several times.
    counts = stored_copy(counts.withColumn("n", F.col("n_repaid") + F.col("n_default")).withColumn("turned", -F.col("value")), "value-counts")
    known = counts.where("value IS NOT NULL")
    ranks = value_ranks(known.select("attribute", "turned", "n"), "attribute", "turned", "n", "rank")
    totals = known.groupBy("attribute").agg(F.sum("n").alias("total"))
    part = F.floor((F.col("rank") - 1) * n_groups / F.col("total"))
    placed = known.join(ranks, ["attribute", "turned"]).join(F.broadcast(totals), "attribute").withColumn("part", part)
    unknown = counts.where("value IS NULL").withColumn("part", F.lit(None).cast("bigint"))
    columns = ["attribute", "part", "value", "n_repaid", "n_default"]
    return placed.select(*columns).unionByName(unknown.select(*columns)).groupBy("attribute", "part").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n_repaid").alias("n_repaid"), F.sum("n_default").alias("n_default")
    )


def steady_rates(groups: Column, rising: bool) -> Column:
    """The default rate of each group once neighbours that break the order are merged.

    `groups` is an array of (n_repaid, n_default) in order of value. The merged rate of a
    group is the largest, over all places at or before it, of the smallest mean from there
    to any place at or after it (for falling rates the other way round)."""
    outer, inner = (F.array_max, F.array_min) if rising else (F.array_min, F.array_max)

    def mean(first: Column, last: Column) -> Column:
        total = lambda part, of: F.aggregate(part, F.lit(0).cast("bigint"), lambda sum_, g: sum_ + of(g))
        part = F.slice(groups, first, last - first + 1)
        return total(part, lambda g: g["n_default"]) / total(part, lambda g: g["n_default"] + g["n_repaid"])

    places = F.sequence(F.lit(1), F.size(groups))
    to_here = lambda here: F.sequence(F.lit(1), here)
    from_here = lambda here: F.sequence(here, F.size(groups))
    return F.transform(places, lambda here: outer(F.transform(to_here(here), lambda i: inner(F.transform(from_here(here), lambda j: mean(i, j))))))


def monotone_score_bins(valid: DataFrame, attributes: tuple[str, ...] = NUMBERS, n_groups: int = START_GROUPS) -> DataFrame:
    """Per attribute, bins from 1 for the lowest values whose default rate only rises or
    only falls, whichever carries more information, and bin 0 for unknown values; with
    the smallest and largest value, the applicants that repaid and defaulted, the weight
    of evidence and the attribute's information value."""
    # At most `n_groups` + 1 rows for each attribute from here on.
    groups = stored_copy(start_groups(valid, attributes, n_groups), "score-groups")
    members = F.sort_array(F.collect_list(F.struct("part", "low", "high", "n_repaid", "n_default")))
    rows = groups.where("part IS NOT NULL").groupBy("attribute").agg(members.alias("groups"))
    merged = [
        rows.select("attribute", F.lit(rising).alias("rising"), F.explode(F.arrays_zip("groups", steady_rates(F.col("groups"), rising).alias("rate"))).alias("g"))
        .select("attribute", "rising", "g.rate", "g.groups.*").groupBy("attribute", "rising", "rate").agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n_repaid").alias("n_repaid"), F.sum("n_default").alias("n_default"))
        for rising in (True, False)
    ]
    known = merged[0].unionByName(merged[1]).withColumn("bin", F.row_number().over(Window.partitionBy("attribute", "rising").orderBy("low"))).drop("rate")
    unknown = groups.where("part IS NULL").select(
        "attribute", F.explode(F.array(F.lit(True), F.lit(False))).alias("rising"), "low", "high", "n_repaid", "n_default", F.lit(0).alias("bin")
    )
    each = Window.partitionBy("attribute", "rising")
    share = lambda n: (F.col(n) + SMOOTHING) / (F.sum(n).over(each) + SMOOTHING)
    weighed = known.unionByName(unknown).withColumn("r", share("n_repaid")).withColumn("d", share("n_default")).withColumn("woe", F.log(F.col("r") / F.col("d")))
    weighed = weighed.withColumn("information_value", F.sum((F.col("r") - F.col("d")) * F.col("woe")).over(each))
    best = F.max(F.struct("information_value", "rising")).over(Window.partitionBy("attribute")).getField("rising")
    return weighed.withColumn("best", best).where("rising = best").select(
        "attribute", "bin", "low", "high", "n_repaid", "n_default", "woe", "information_value"
    )


def credit_scorecard(
    valid: DataFrame, values: DataFrame, bins: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, numbers: tuple[str, ...] = NUMBERS
) -> DataFrame:
    """Every applicant's score, the sum of the weights of evidence of its values and
    bins (higher is safer), and the up to three attributes that count most against it.

    `values` is the result of `weight_of_evidence`, `bins` that of `monotone_score_bins`.
    The few bins become part of the plan. Values may be many (free text), so each
    attribute's are joined, as a stored table that Spark broadcasts while it is small."""
    values = stored_copy(values.select("attribute", "value", "woe"), "value-weights")
    limits = {}
    for row in bins.select("attribute", "bin", "high", "woe").orderBy("attribute", "bin").collect():
        limits.setdefault(row.attribute, []).append(row)

    def weight(attribute: str) -> Column:
        found = F.when(number(attribute).isNull(), F.lit(next((b.woe for b in limits[attribute] if b.bin == 0), None)))
        for b in limits[attribute]:
            if b.bin:
                found = found.when(number(attribute) <= b.high, F.lit(b.woe))
        return found

    scored = valid
    for name in attributes:
        weights = values.where(F.col("attribute") == name).select(F.col("value").alias("_value"), F.col("woe").alias(f"_{name}"))
        scored = scored.join(weights, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
    scored = scored.select(KEY, TARGET, *[F.struct(F.col(f"_{a}").alias("woe"), F.lit(a).alias("name")).alias(a) for a in attributes],
                           *[F.struct(weight(a).alias("woe"), F.lit(a).alias("name")).alias(a) for a in numbers])
    names = [*attributes, *numbers]
    against = F.array_sort(F.filter(F.array(*names), lambda part: part["woe"] < 0))
    return scored.select(
        KEY, TARGET, sum((F.col(f"{a}.woe") for a in names), F.lit(0.0)).alias("score"),
        *[F.try_element_at(against, F.lit(i)).getField("name").alias(f"reason_{i}") for i in range(1, N_REASONS + 1)],
    )


# Expected-result SQL (DuckDB), used by the tests; `valid` is `quality.VALID_CTE_SQL`.
# NaN is found by its text: DuckDB may take `isnan` to be false from a file's statistics,
# which leave NaN out.
_VALUE = {a: f"CASE WHEN {a}::VARCHAR NOT IN ('nan', '{PLACEHOLDERS.get(a, '')}') THEN {a}::DOUBLE END" for a in NUMBERS}
MONOTONE_SCORE_BINS_CTE_SQL = (
    "l AS (" + " UNION ALL ".join(f"SELECT '{a}' AS attribute, TARGET, {v} AS value FROM valid" for a, v in _VALUE.items()) + "), "
    f"p AS (SELECT *, CASE WHEN value IS NOT NULL THEN {START_GROUPS} * (rank() OVER (PARTITION BY attribute, value IS NULL ORDER BY value) - 1) "
    "// count(*) OVER (PARTITION BY attribute, value IS NULL) END AS part FROM l), "
    "g AS (SELECT attribute, part, min(value) AS low, max(value) AS high, count(*) AS n, count(*) FILTER (WHERE TARGET = 0) AS n_repaid, "
    "count(*) FILTER (WHERE TARGET = 1) AS n_default FROM p GROUP BY ALL), "
    "s AS (SELECT x.attribute, x.part AS i, y.part AS j, sum(m.n_default) / sum(m.n) AS rate FROM g x JOIN g y ON y.attribute = x.attribute "
    "AND y.part >= x.part JOIN g m ON m.attribute = x.attribute AND m.part BETWEEN x.part AND y.part GROUP BY ALL), "
    "f AS (SELECT attribute, part, max(lo) AS rising, min(hi) AS falling FROM (SELECT g.attribute, g.part, i, min(rate) AS lo, max(rate) AS hi "
    "FROM g JOIN s ON s.attribute = g.attribute AND g.part BETWEEN i AND j GROUP BY ALL) GROUP BY ALL), "
    "b AS (SELECT attribute, up, rate, min(low) AS low, max(high) AS high, sum(n_repaid) AS n_repaid, sum(n_default) AS n_default FROM "
    "(SELECT g.*, up, CASE WHEN up THEN rising ELSE falling END AS rate FROM g LEFT JOIN f USING (attribute, part), (VALUES (true), (false)) u(up)) "
    "GROUP BY ALL), "
    "w AS (SELECT *, CASE WHEN rate IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY attribute, up, rate IS NULL ORDER BY low) END AS bin, "
    "(n_repaid + 0.5::DOUBLE) / (sum(n_repaid) OVER (PARTITION BY attribute, up) + 0.5::DOUBLE) AS r, "
    "(n_default + 0.5::DOUBLE) / (sum(n_default) OVER (PARTITION BY attribute, up) + 0.5::DOUBLE) AS d FROM b), "
    "v AS (SELECT *, sum((r - d) * ln(r / d)) OVER (PARTITION BY attribute, up) AS information_value FROM w) "
    "SELECT attribute, CAST(bin AS INTEGER) AS bin, low, high, CAST(n_repaid AS BIGINT) AS n_repaid, CAST(n_default AS BIGINT) AS n_default, "
    "ln(r / d) AS woe, information_value FROM v QUALIFY up = first_value(up) OVER (PARTITION BY attribute ORDER BY information_value DESC, up DESC)"
)
CREDIT_SCORECARD_CTE_SQL = (
    f"woe AS (WITH {WEIGHT_OF_EVIDENCE_CTE_SQL}), bins AS (WITH {MONOTONE_SCORE_BINS_CTE_SQL}), parts AS ("
    + " UNION ALL ".join(
        [f"SELECT SK_ID_CURR, TARGET, attribute, woe FROM valid JOIN woe ON attribute = '{a}' AND value IS NOT DISTINCT FROM {a}" for a in ATTRIBUTES]
        + [f"SELECT SK_ID_CURR, TARGET, attribute, woe FROM valid JOIN bins ON attribute = '{a}' AND (CASE WHEN {v} IS NULL THEN bin = 0 ELSE {v} BETWEEN low AND high END)"
           for a, v in _VALUE.items()]
    )
    + "), r AS (SELECT SK_ID_CURR, TARGET, sum(woe) AS score, list(attribute ORDER BY woe, attribute) FILTER (WHERE woe < 0) AS against FROM parts GROUP BY ALL) "
    "SELECT SK_ID_CURR, TARGET, score, against[1] AS reason_1, against[2] AS reason_2, against[3] AS reason_3 FROM r"
)
