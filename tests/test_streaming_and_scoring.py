"""Streaming jobs across a stop and restart, and the default model."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from conftest import data_dir, same_rows
from lendlake.operators import features, propensity, quality, scoring
from lendlake.plans import queries as Q
from lendlake.sources import files
from lendlake.streaming.bronze import start_bronze_ingest
from lendlake.streaming.payments import compact_payment_features, current_payment_features, start_payment_features

DATE = dt.date(2024, 5, 17)


def _waves(staged: str, landing: str, suffix: str):
    parts = sorted(n for n in os.listdir(staged) if n.startswith("part-") and n.endswith(suffix))
    os.makedirs(landing, exist_ok=True)
    half = len(parts) // 2
    for wave in (parts[:half], parts[half:]):
        for name in wave:
            shutil.copy(os.path.join(staged, name), os.path.join(landing, name))
        yield


def test_streaming_payment_features_survive_a_restart(spark, scratch_dir):
    payments = files.read_source_table(spark, data_dir("odd"), "installments_payments")
    folder = tempfile.mkdtemp(prefix="stream-", dir=scratch_dir)
    staged = os.path.join(folder, "staged")
    payments.repartition(5).write.parquet(staged)
    table, checkpoint = os.path.join(folder, "features"), os.path.join(folder, "checkpoint")
    snapshots = []
    for _ in _waves(staged, os.path.join(folder, "landing"), ".parquet"):
        stream = spark.readStream.schema(payments.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "landing"))
        start_payment_features(stream, table, checkpoint).awaitTermination()
        snapshots.append(compact_payment_features(spark, table))
    assert snapshots[0] is not None and snapshots[1] > snapshots[0]
    got = current_payment_features(spark, table)
    want = features.payment_features(payments)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_streaming_bronze_lands_each_file_once(spark, scratch_dir):
    payments = files.read_source_table(spark, data_dir("sf0.001"), "installments_payments")
    folder = tempfile.mkdtemp(prefix="stream-", dir=scratch_dir)
    staged = os.path.join(folder, "staged")
    files.write_csv(payments, staged, 4)
    bronze, checkpoint = os.path.join(folder, "bronze"), os.path.join(folder, "checkpoint")
    for _ in _waves(staged, os.path.join(folder, "landing"), ".csv"):
        start_bronze_ingest(spark, os.path.join(folder, "landing"), bronze, checkpoint, payments.schema, DATE, 1).awaitTermination()
    start_bronze_ingest(spark, os.path.join(folder, "landing"), bronze, checkpoint, payments.schema, DATE).awaitTermination()
    got = spark.read.parquet(bronze)
    assert got.columns == [*payments.columns, "year", "month", "day"]
    want = [(*r, 2024, 5, 17) for r in payments.collect()]
    assert same_rows([tuple(r) for r in got.collect()], want)
    assert os.path.isdir(os.path.join(bronze, "year=2024", "month=5", "day=17"))


def test_default_model_scores_every_applicant(spark):
    root = data_dir("sf0.01")
    scored = Q.default_risk_scoring(spark, root)
    mart = Q.dm_risque(spark, root)
    rows = scored.collect()
    assert len(rows) == mart.count() >= 1000
    assert all(r.p_default is not None and 0.0 <= r.p_default <= 1.0 for r in rows)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_default").evaluate(
        scored.selectExpr("CAST(TARGET AS DOUBLE) AS label", "p_default")
    )
    assert auc >= 0.58


def test_identical_features_get_identical_scores(spark):
    mart = Q.dm_risque(spark, data_dir("sf0.001"))
    model = scoring.train_default_model(mart)
    first = mart.orderBy("SK_ID_CURR").limit(1)
    twin = first.unionByName(first.selectExpr("SK_ID_CURR + 1000000000000 AS SK_ID_CURR", *mart.columns[1:]))
    scores = [r.p_default for r in scoring.score(model, twin).collect()]
    assert len(scores) == 2 and scores[0] == scores[1]


def test_model_evaluation_reports_holdout_quality(spark):
    metrics = {r.metric: r.value for r in Q.default_model_evaluation(spark, data_dir("sf0.01")).collect()}
    assert set(metrics) == {"auc_roc", "auc_pr", "log_loss", "holdout_default_rate", "n_holdout", "n_train"}
    assert 0.0 <= metrics["auc_roc"] <= 1.0
    valid = quality.validated_applications(files.read_source_table(spark, data_dir("sf0.01"), "application_train"))
    assert metrics["n_holdout"] + metrics["n_train"] == valid.count()


def test_propensities_match_what_prospects_did_before(spark):
    root = data_dir("sf0.1")
    got = Q.first_credit_propensity(spark, root).collect()
    mart = {r.SK_ID_CURR: (r.AMT_CREDIT, r.AMT_INCOME_TOTAL, r.NAME_CONTRACT_TYPE, r.CODE_GENDER, r.rank_credit_region)
            for r in Q.dm_marketing(spark, root).collect()}
    assert {r.SK_ID_CURR for r in got} == set(mart) and len(got) == len(mart)
    ordered = sorted(got, key=lambda r: (-r.propensity, r.SK_ID_CURR))
    assert [r.position for r in ordered] == list(range(1, len(got) + 1))
    assert all(0 <= r.propensity <= 1 for r in got)
    by_features = {}
    assert all(by_features.setdefault(str(mart[r.SK_ID_CURR]), r.propensity) == r.propensity for r in got)
    outcomes = propensity.offer_outcomes(files.read_source_table(spark, root, "previous_application")).collect()
    propensities = {r.SK_ID_CURR: r.propensity for r in got}
    known = [(r.label, r.weight, propensities[r.SK_ID_CURR]) for r in outcomes if r.SK_ID_CURR in propensities]
    weight = sum(w for _, w, _ in known)
    assert weight >= 1_000
    assert abs(sum(w * (p - label) for label, w, p in known) / weight) < 0.05
