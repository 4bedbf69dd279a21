"""Default-risk model on the risk mart: training, scoring and held-out evaluation.

The mart's features are often missing on purpose (no bureau row, no payment),
so each feature enters the model twice: imputed by its median, and as a
missing-value flag. Gradient-boosted trees from Spark ML train distributed over
the mart's partitions; the median imputation uses Spark's approximate quantiles.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.schemas import CREDIT, INCOME, KEY, RANK, TARGET

MODEL_FEATURES = (CREDIT, INCOME, "nb_credits_externes", "total_days_credit", "avg_payment", "nb_paiements", RANK)
# Fraction of applicants held out for evaluation, chosen by a hash of the key so
# the split is the same on every run and every partitioning.
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 17


def _prepare_sql() -> str:
    cols = []
    for f in MODEL_FEATURES:
        value = f"CAST({f} AS DOUBLE)"
        cols.append(f"CASE WHEN {value} IS NULL OR isnan({value}) THEN 1.0 ELSE 0.0 END AS {f}_missing")
        cols.append(f"CASE WHEN isnan({value}) THEN NULL ELSE {value} END AS {f}_value")
    return f"SELECT *, {', '.join(cols)} FROM __THIS__"


def known_features(rows: DataFrame) -> list[str]:
    """The features that hold a number on some row; the others have no median."""
    numbers = [F.count(F.nullif(F.col(f).cast("double"), F.lit(float("nan")))).alias(f) for f in MODEL_FEATURES]
    counts = rows.agg(*numbers).first()
    return [f for f in MODEL_FEATURES if counts[f]]


def default_model_pipeline(known: list[str], max_iter: int = 40, max_depth: int = 4, seed: int = 7) -> Pipeline:
    """The model over the `known` features and the missing-value flags of all."""
    values = [f"{f}_value" for f in known]
    filled = [f"{f}_filled" for f in known]
    flags = [f"{f}_missing" for f in MODEL_FEATURES]
    return Pipeline(
        stages=[
            SQLTransformer(statement=_prepare_sql()),
            *([Imputer(inputCols=values, outputCols=filled, strategy="median")] if known else []),
            VectorAssembler(inputCols=filled + flags, outputCol="features"),
            GBTClassifier(
                labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed, stepSize=0.1
            ),
        ]
    )


def _labelled(mart: DataFrame) -> DataFrame:
    return mart.withColumn("label", F.col(TARGET).cast("double"))


def train_default_model(mart: DataFrame) -> PipelineModel:
    """Fit the default model on every labelled row of the mart."""
    return default_model_pipeline(known_features(mart)).fit(_labelled(mart))


def load_default_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, mart: DataFrame) -> DataFrame:
    """(SK_ID_CURR, TARGET, p_default) for every mart row; identical features
    give identical probabilities."""
    scored = model.transform(_labelled(mart))
    return scored.select(KEY, TARGET, vector_to_array("probability")[1].alias("p_default"))


def holdout_flag(seed: int = SPLIT_SEED, fraction: float = HOLDOUT_FRACTION):
    bucket = F.pmod(F.xxhash64(F.col(KEY), F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(fraction * 10_000))


def evaluate_default_model(mart: DataFrame) -> DataFrame:
    """Train on the applicants outside the hash-chosen holdout and report the
    model's quality on the holdout: (metric, value) rows for the area under the
    ROC and precision-recall curves, log loss, the holdout's default rate and
    the sizes of both sides."""
    labelled = _labelled(mart).withColumn("_holdout", holdout_flag())
    train = labelled.where(~F.col("_holdout"))
    test = labelled.where(F.col("_holdout"))
    model = default_model_pipeline(known_features(train)).fit(train)
    predicted = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    predicted = predicted.select("label", "rawPrediction", "p")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc_roc = evaluator.setMetricName("areaUnderROC").evaluate(predicted)
    auc_pr = evaluator.setMetricName("areaUnderPR").evaluate(predicted)
    eps = 1e-15
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    summary = predicted.agg(F.avg(loss).alias("log_loss"), F.avg("label").alias("holdout_default_rate"), F.count(F.lit(1)).alias("n_holdout"))
    sizes = train.agg(F.count(F.lit(1)).alias("n_train"))
    stacked = summary.select(
        F.expr(
            "stack(3, 'log_loss', log_loss, 'holdout_default_rate', holdout_default_rate, "
            "'n_holdout', CAST(n_holdout AS DOUBLE)) AS (metric, value)"
        )
    )
    train_rows = sizes.select(F.lit("n_train").alias("metric"), F.col("n_train").cast("double").alias("value"))
    aucs = mart.sparkSession.createDataFrame([("auc_roc", float(auc_roc)), ("auc_pr", float(auc_pr))], "metric string, value double")
    return aucs.unionByName(stacked).unionByName(train_rows)
