"""Sources, sinks and jobs: Parquet layers, the catalog, CSV, JDBC (an embedded
Derby database inside the test JVM), ingest, publication and the full refresh."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, same_rows
from fixtures import golden_tables
from lendlake.functions import schemas as S
from lendlake.functions.schemas import typed_columns
from lendlake.operators import audit, history, marts, quality, reports, scoring
from lendlake.plans.silver import build_silver, read_silver, refine, store_silver
from lendlake.sources import files
from lendlake.sources.sinks import managed_table_sink, parquet_sink, partitioned_parquet_sink, stamp_ingest_date

D1, D2 = dt.date(2024, 1, 31), dt.date(2024, 2, 29)


def new_dir(scratch_dir: str, name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch_dir)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_partitioned_sink_replaces_earlier_dates(spark, scratch_dir):
    bureau = files.read_source_table(spark, data_dir("sf0.01"), "bureau")
    root = os.path.join(new_dir(scratch_dir, "bronze"), "bureau")
    assert partitioned_parquet_sink(stamp_ingest_date(bureau, D1), root, files=3) == bureau.count()
    partitioned_parquet_sink(stamp_ingest_date(bureau, D2), root, files=3)
    assert sorted(n for n in os.listdir(root) if not n.startswith(".")) == ["_SUCCESS", "year=2024"]
    assert os.listdir(os.path.join(root, "year=2024")) == ["month=2"]
    assert len(glob.glob(os.path.join(root, "year=2024/month=2/day=29/*.parquet"))) <= 3
    back = files.parquet_scan(spark, root)
    assert back.columns == [*bureau.columns, "year", "month", "day"]
    assert same_rows(rows(back), rows(stamp_ingest_date(bureau, D2)))


def test_empty_partitioned_table_reads_back_with_schema(spark, scratch_dir):
    bureau = files.read_source_table(spark, data_dir("sf0.01"), "bureau").where(F.lit(False))
    stamped = stamp_ingest_date(bureau, D1)
    root = os.path.join(new_dir(scratch_dir, "bronze"), "bureau")
    assert partitioned_parquet_sink(stamped, root) == 0
    back = files.parquet_scan(spark, root, stamped.schema)
    assert back.count() == 0 and back.columns == stamped.columns


def test_empty_portfolio_gives_empty_marts_and_null_kpis(spark, scratch_dir):
    t = golden_tables(spark)
    silver = build_silver(t["application_train"].where(F.lit(False)), t["bureau"], t["installments_payments"], D1)
    path = os.path.join(new_dir(scratch_dir, "silver"), "silver_credits")
    assert store_silver(silver, path, table=None) == 0
    back = read_silver(spark, path, silver.schema)
    assert back.count() == 0 and back.columns == silver.columns
    assert all(m.count() == 0 for m in (marts.dm_marketing(back), marts.dm_risque(back), marts.dm_bi(back)))
    kpis = reports.portfolio_kpis(marts.dm_risque(back))
    assert tuple(kpis.first()) == (0, None, None, None)
    assert tuple(reports.format_kpis(kpis).first()) == ("0", None, None, None)


def test_silver_store_and_catalog_copy(spark, scratch_dir):
    t = golden_tables(spark)
    silver = build_silver(t["application_train"], t["bureau"], t["installments_payments"], D1)
    path = os.path.join(new_dir(scratch_dir, "silver"), "silver_credits")
    assert store_silver(silver, path, table="default.silver_golden") == 6
    assert store_silver(silver, path, table="default.silver_golden") == 6
    catalog = spark.table("default.silver_golden")
    assert catalog.columns == silver.columns
    assert same_rows(rows(catalog), rows(silver))
    assert same_rows(rows(read_silver(spark, path, silver.schema)), rows(silver))


def test_detail_view_of_two_bronze_tables_is_writable(spark, scratch_dir):
    t = golden_tables(spark)
    apps = stamp_ingest_date(t["application_train"].where("SK_ID_CURR IS NOT NULL"), D1)
    previous = stamp_ingest_date(t["previous_application"], D1)
    view = history.applicant_previous(apps, previous)
    assert len(set(view.columns)) == len(view.columns)
    assert parquet_sink(view, os.path.join(new_dir(scratch_dir, "detail"), "view")) == view.count()


def test_clashing_detail_columns_need_a_prefix(spark):
    t = golden_tables(spark)
    apps = t["application_train"]
    with pytest.raises(ValueError):
        history.detail_view(apps, apps.select("SK_ID_CURR", "AMT_CREDIT"))


def test_csv_round_trip_infers_types_and_keeps_text(spark, scratch_dir):
    apps = files.read_source_table(spark, data_dir("odd"), "application_train")
    path = os.path.join(new_dir(scratch_dir, "csv"), "application_train")
    files.write_csv(apps, path, 3)
    back = files.csv_scan(spark, path)
    assert back.schema["SK_ID_CURR"].dataType.simpleString() == "int"
    assert [f.dataType for f in back.schema.fields][1:] == [f.dataType for f in apps.schema.fields][1:]
    assert same_rows(rows(back), rows(apps))


def _stage_sources(spark, scratch_dir, root):
    csv_root = new_dir(scratch_dir, "csv")
    paths = {}
    for name in S.SOURCE_TABLES:
        paths[name] = os.path.join(csv_root, name)
        files.write_csv(files.read_source_table(spark, root, name), paths[name], 2)
    schemas = {name: files.read_source_table(spark, root, name).schema for name in S.SOURCE_TABLES}
    return paths, schemas


def dm_bi_of(tables):
    return marts.dm_bi(quality.validated_applications(tables[S.APPLICATIONS].drop("year", "month", "day")))


def test_managed_table_sink_replaces(spark):
    t = golden_tables(spark)
    managed_table_sink(t["bureau"], "default.replaced_table")
    managed_table_sink(t["pos_cash_balance"], "default.replaced_table")
    assert same_rows(rows(spark.table("default.replaced_table")), rows(t["pos_cash_balance"]))


def test_managed_table_sink_with_a_leftover_warehouse_folder(spark, scratch_dir):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    leftover = os.path.join(warehouse, "leftover_table")
    os.makedirs(leftover, exist_ok=True)
    # A made-up file standing for data an earlier process left behind.
    with open(os.path.join(leftover, "part-00000.txt"), "w") as f:
        f.write("left by an earlier run\n")
    t = golden_tables(spark)
    with pytest.raises(FileExistsError):
        managed_table_sink(t["bureau"], "default.leftover_table")
    assert managed_table_sink(t["bureau"], "default.leftover_table", new_dir(scratch_dir, "table")) == 5
    assert managed_table_sink(t["pos_cash_balance"], "default.leftover_table", new_dir(scratch_dir, "table")) == 2
    assert same_rows(rows(spark.table("default.leftover_table")), rows(t["pos_cash_balance"]))
    assert os.path.exists(os.path.join(leftover, "part-00000.txt"))


def test_csv_values_survive_the_round_trip(spark, scratch_dir):
    made = spark.createDataFrame(
        [("two\nlines", "", "2024-01-05", "true", "99999999999999999999", 1), (None, 'a "q", b', "2024-01-06", "false", "1", 2)],
        "text string, other string, day string, flag string, long_number string, n int",
    )
    path = new_dir(scratch_dir, "csv-values")
    files.write_csv(made, path, 1)
    back = files.csv_scan(spark, path)
    assert back.schema.simpleString() == made.schema.simpleString()
    assert same_rows(rows(back), rows(made))


def test_csv_columns_are_matched_by_name(spark, scratch_dir):
    made = spark.createDataFrame([(1, "x", 0.5)], "a int, b string, c double")
    path = new_dir(scratch_dir, "csv-order")
    files.write_csv(made, path)
    for multi_line in (True, False):
        assert rows(files.csv_scan(spark, path, made.select("c", "a").schema, multi_line)) == [(0.5, 1)]
    with pytest.raises(ValueError):
        files.csv_scan(spark, path, spark.createDataFrame([], "a int, z int").schema)


def test_each_invariant_fails_on_damaged_marts(spark):
    t = golden_tables(spark)
    valid = quality.validated_applications(t["application_train"])
    silver = refine(valid, t["bureau"], t["installments_payments"], dt.date(2024, 1, 1)).cache()
    good = {"dm_marketing": marts.dm_marketing(silver), "dm_risque": marts.dm_risque(silver), "dm_bi": marts.dm_bi(silver)}
    failed = lambda s, m: {r.check_name for r in audit.mart_invariants(s, m, valid, t["bureau"]).collect() if not r.passed}
    twice = {name: mart.unionByName(mart) for name, mart in good.items()}
    assert failed(silver, good) == set()
    assert "silver_key_unique" in failed(silver.unionByName(silver), good)
    assert failed(silver, good | {"dm_risque": twice["dm_risque"]}) == {"risque_rows_equal_silver", "pages_tile_marts"}
    assert failed(silver, good | {"dm_bi": twice["dm_bi"]}) == {"bi_clients_sum_equal_silver", "pages_tile_marts"}
    assert failed(silver, good | {"dm_marketing": good["dm_marketing"].limit(1)}) == {"marketing_equals_no_bureau_applicants"}
    with pytest.raises(Exception, match="consistency check failed"):
        audit.fail_on_false(audit.mart_invariants(silver, twice, valid, t["bureau"])).collect()


def test_unknown_columns_keep_their_type(spark):
    made = spark.createDataFrame([("7", 1, 2.5, "1.0")], "SK_ID_CURR string, FLAG_MOBIL int, OWN_CAR_AGE double, TARGET string")
    assert typed_columns(made).schema.simpleString() == "struct<SK_ID_CURR:bigint,FLAG_MOBIL:int,OWN_CAR_AGE:double,TARGET:int>"


def test_model_accepts_a_feature_without_values(spark):
    rows_ = [(i, i % 2, float(i), 1.0, None, i, float("nan"), i % 7, 1) for i in range(60)]
    mart = spark.createDataFrame(rows_, "SK_ID_CURR long, TARGET int, AMT_CREDIT double, AMT_INCOME_TOTAL double, "
                                 "nb_credits_externes long, total_days_credit long, avg_payment double, nb_paiements long, rank_credit_region int")
    scored = scoring.score(scoring.train_default_model(mart), mart).collect()
    assert len(scored) == 60 and all(0 <= r.p_default <= 1 for r in scored)
