"""How likely applicants without credit history are to take up an offer.

Earlier applications show it: an approved one was taken up, a cancelled or unused one
was not, anything else says nothing. A logistic regression over what the marketing mart
knows of an applicant learns from all valid applicants' earlier applications, counted
per applicant and outcome, and scores the mart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.schemas import CONTRACT, CREDIT, GENDER, INCOME, KEY, RANK
from lendlake.operators.ranking import numbered
from lendlake.session import work_folder

NUMBERS, CATEGORIES = (CREDIT, INCOME, RANK), (CONTRACT, GENDER)
TAKEN_UP, NOT_TAKEN_UP = ("Approved",), ("Canceled", "Unused offer")


def offer_outcomes(previous: DataFrame) -> DataFrame:
    """Per applicant and outcome (`label` 1 or 0): the number of earlier applications."""
    status = F.col("NAME_CONTRACT_STATUS")
    label = F.when(status.isin(*TAKEN_UP), 1.0).when(status.isin(*NOT_TAKEN_UP), 0.0)
    known = previous.where(F.col(KEY).isNotNull()).select(KEY, label.alias("label")).where("label IS NOT NULL")
    return known.groupBy(KEY, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def prepared(applicants: DataFrame) -> DataFrame:
    """Numbers as doubles with NaN as NULL, and NULL categories as a text of their own."""
    number = lambda c: F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"{c}_number")
    text = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("none")).alias(f"{c}_text")
    return applicants.select("*", *map(number, NUMBERS), *map(text, CATEGORIES))


def first_credit_propensity(applicants: DataFrame, prospects: DataFrame, previous: DataFrame) -> DataFrame:
    """(SK_ID_CURR, propensity, position) for each of `prospects`, from what
    `applicants` (with the same features) did with earlier offers. Without any known
    outcome of both kinds, every propensity is the share of offers taken up, or 1/2.
    Positions run from 1 for the highest propensity, ties by SK_ID_CURR."""
    training = prepared(applicants).join(offer_outcomes(previous), KEY)
    seen = training.agg(
        F.sum(F.when(F.col("label") == 1, F.col("weight"))).alias("yes"), F.sum(F.when(F.col("label") == 0, F.col("weight"))).alias("no"),
        *[F.count(f"{c}_number").alias(c) for c in NUMBERS],
    ).first()
    if seen.yes and seen.no:
        numbers = [c for c in NUMBERS if seen[c]]
        filled, coded = [f"{c}_filled" for c in numbers], [f"{c}_code" for c in CATEGORIES]
        stages = [Imputer(inputCols=[f"{c}_number" for c in numbers], outputCols=filled, strategy="median")] if numbers else []
        stages += [
            StringIndexer(inputCols=[f"{c}_text" for c in CATEGORIES], outputCols=coded, handleInvalid="keep"),
            OneHotEncoder(inputCols=coded, outputCols=[f"{c}_set" for c in coded], handleInvalid="keep"),
            VectorAssembler(inputCols=[*filled, *(f"{c}_set" for c in coded)], outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=0.001),
        ]
        # A fitted model holds its session, which can't be sent to tasks; a loaded one doesn't.
        path = work_folder(applicants.sparkSession, "propensity-model")
        Pipeline(stages=stages).fit(training).write().save(path)
        scored = PipelineModel.load(path).transform(prepared(prospects))
        scored = scored.select(KEY, vector_to_array("probability")[1].alias("propensity"))
    else:
        share = 1.0 if seen.yes else 0.0 if seen.no else 0.5
        scored = prospects.select(KEY, F.lit(share).alias("propensity"))
    return numbered(scored, "position", F.col("propensity").desc(), F.col(KEY)).select(KEY, "propensity", "position")
