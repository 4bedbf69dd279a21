"""Applicants tied together by shared loans, as connected components of a link table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.schemas import BUREAU, BUREAU_KEY, CARDS, CREDIT, INSTALLMENTS, KEY, LOAN_KEY, POS_CASH, PREVIOUS, TARGET
from lendlake.session import stored_copy

# The column that names a loan, per history table.
LOAN_COLUMNS = {BUREAU: BUREAU_KEY, PREVIOUS: LOAN_KEY, INSTALLMENTS: LOAN_KEY, CARDS: LOAN_KEY, POS_CASH: LOAN_KEY}


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Components of an undirected graph of links (a long, b long).

    Returns one row (node, component) for each node that has a link to another, where
    component is the smallest node of its component. Loops, repeated links and links
    with a NULL end are ignored.

    In each round every node takes the neighbour (or itself) that comes first in an
    order drawn anew for the round, and links are rewritten between the taken nodes.
    On average at least half of the nodes vanish, so the rounds grow with the logarithm
    of the longest chain. Each round is an aggregate, which combines before it
    shuffles, and two joins on stored tables, which adaptive execution can split where
    one node has very many links. Rounds are stored, so a lost executor costs one
    round's tasks at most.
    """
    ends = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    links = stored_copy(links.where("a <> b").select(*ends).distinct(), f"{name}-links")
    taken: list[DataFrame] = []
    while not links.isEmpty():
        drawn = lambda c, k=len(taken): F.struct(F.xxhash64(F.lit(k), c).alias("order"), F.col(c).alias("id"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        step = stored_copy(
            first.select(F.col("a").alias("node"), F.least("first", drawn("a")).getField("id").alias("target")), f"{name}-step"
        )
        taken.append(step)
        to = lambda c: step.select(F.col("node").alias(c), F.col("target").alias(f"{c}_to"))
        moved = links.join(to("a"), "a").join(to("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = stored_copy(moved.where("a <> b").select(*ends).distinct(), f"{name}-links")
    if not taken:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = taken[-1]
    for step in reversed(taken[:-1]):
        later = found.select(F.col("node").alias("target"), F.col("target").alias("last"))
        found = step.join(later, "target", "left").select("node", F.coalesce("last", "target").alias("target"))
    found = stored_copy(found, f"{name}-found") if len(taken) > 1 else found
    smallest = stored_copy(found.groupBy("target").agg(F.min("node").alias("component")), f"{name}-smallest")
    return found.join(smallest, "target").select("node", "component")


def shared_loans(tables: dict[str, DataFrame]) -> DataFrame:
    """Links (a, b) between applicants who occur with the same loan or external credit.
    Each applicant of a loan is linked to its smallest one, not to all others. Nearly all
    loans have one applicant and drop out before anything is joined."""
    rows = lambda name, loan: tables[name].where(F.col(KEY).isNotNull() & F.col(loan).isNotNull()).select(
        F.lit(loan).alias("kind"), F.col(loan).alias("loan"), F.col(KEY).alias("b")
    )
    held = reduce(DataFrame.unionByName, [rows(name, loan) for name, loan in LOAN_COLUMNS.items()])
    shared = held.groupBy("kind", "loan").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last").drop("last")
    return held.join(stored_copy(shared, "shared-loans"), ["kind", "loan"]).where("a <> b").select("a", "b").distinct()


def connected_applicants(valid: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each valid applicant with its group: the smallest valid id, the number of valid
    applicants, their summed loan amount and their defaults. Groups are chains of any
    length, which may run through applicants who aren't valid. Most have one member."""
    groups = components(shared_loans(tables), "applicant-groups").withColumnRenamed("node", KEY)
    placed = valid.select(KEY, TARGET, CREDIT).join(groups, KEY, "left").withColumn("component", F.coalesce("component", KEY))
    placed = stored_copy(placed, "grouped-applicants")
    totals = placed.groupBy("component").agg(
        F.min(KEY).alias("group_id"), F.count(F.lit(1)).alias("n_applicants"), F.sum(CREDIT).alias("group_credit"),
        F.sum(TARGET).cast("bigint").alias("n_defaults"),
    )
    return placed.join(totals, "component").select(KEY, "group_id", "n_applicants", "group_credit", "n_defaults")


# Expected-result SQL (DuckDB), used by the tests; `valid` is `quality.VALID_CTE_SQL`.
CONNECTED_APPLICANTS_CTE_SQL = (
    "held AS (" + " UNION ".join(f"SELECT '{loan}' AS kind, {loan} AS loan, SK_ID_CURR AS k FROM {t} WHERE {loan} IS NOT NULL AND SK_ID_CURR IS NOT NULL"
                                 for t, loan in LOAN_COLUMNS.items())
    + "), links AS (SELECT DISTINCT x.k AS a, y.k AS b FROM held x JOIN held y ON y.kind = x.kind AND y.loan = x.loan AND x.k <> y.k), "
    "reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b), "
    "g AS (SELECT SK_ID_CURR, least(SK_ID_CURR, min(b)) AS component FROM valid LEFT JOIN reached ON a = SK_ID_CURR GROUP BY SK_ID_CURR), "
    "t AS (SELECT component, min(SK_ID_CURR) AS group_id, count(*) AS n_applicants, sum(AMT_CREDIT) AS group_credit, CAST(sum(TARGET) AS BIGINT) AS n_defaults "
    "FROM g JOIN valid USING (SK_ID_CURR) GROUP BY component) "
    "SELECT SK_ID_CURR, group_id, n_applicants, group_credit, n_defaults FROM g JOIN t USING (component)"
)
