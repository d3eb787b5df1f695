"""The status model: dictionaries, predictions, persistence and row independence."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tarmac.operators import model as M

COLS = ("source_row long, year int, month int, dayofmonth int, crsdeptime int, crsarrtime int, "
        "uniquecarrier string, origin string, dest string, distance int, status int")


def _rows(n=600):
    # Made-up flights: late departures tend to be delayed, so the classes are learnable.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        dep = int(rng.integers(500, 2300))
        status = 0 if dep < 1200 else (1 if dep < 1700 else 2)
        if i % 37 == 0:
            status = 3
        rows.append((i, 2022, int(rng.integers(1, 13)), int(rng.integers(1, 29)), dep, (dep + 200) % 2400,
                     ["AA", "BB", "CC"][i % 3], ["X", "Y"][i % 2], ["Y", "Z", "X"][i % 3],
                     int(rng.integers(100, 2000)), status))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(), COLS)


@pytest.fixture(scope="module")
def model(table):
    return M.fit_status_model(table, M.LIGHT_L2)


def test_dictionary_order_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    fitted = M.category_indexer().setInputCols(["v"]).setOutputCols(["i"]).fit(df)
    assert list(fitted.labelsArray[0]) == ["c", "a", "b"]
    probe = spark.createDataFrame([("c",), ("a",), ("b",), ("zz",), (None,)], "v string")
    assert [r.i for r in fitted.transform(probe).collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_predictions_are_argmax_of_margins(spark, table, model):
    lr = M.classifier_of(model)
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    feats = M.assemble_features(table, M.indexer_of(model), keep=["source_row"])
    scored = {r.source_row: r.prediction for r in M.score(model, table, keep=["source_row"]).collect()}
    for r in feats.collect():
        assert float(np.argmax(w @ np.array(r.features) + b)) == scored[r.source_row]


def test_model_learns_beyond_majority(table, model):
    preds = {r.prediction for r in M.score(model, table).collect()}
    assert len(preds) >= 3


def test_save_load_and_single_row_scoring(spark, table, model, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    M.save_model(model, path)
    M.save_model(model, path)  # replacing an earlier model succeeds
    again = M.load_model(path)
    a = {r.source_row: r.prediction for r in M.score(model, table, keep=["source_row"]).collect()}
    b = {r.source_row: r.prediction for r in M.score(again, table, keep=["source_row"]).collect()}
    assert a == b
    for row in table.collect()[:5]:
        alone = spark.createDataFrame([row], table.schema)
        assert M.score(again, alone, keep=["source_row"]).first().prediction == a[row.source_row]


def test_unseen_codes_score_without_error(spark, table, model):
    odd = spark.createDataFrame([(10**6, 2022, 1, 1, 1300, 1500, "aa ", "Ｘ", "Q", 500, 0)], COLS)
    assert M.score(model, odd).first().prediction in (0.0, 1.0, 2.0, 3.0)


def test_coefficient_rows(model):
    rows = M.coefficient_rows(model)
    assert len(rows) == 40
    assert {r[1] for r in rows} >= {"year", "uniquecarrier_index", "intercept"}


def test_rows_scored_alone_match_the_pipeline(spark, table, model):
    extra = spark.createDataFrame([(10**6, 2022, 1, 1, 1300, 1500, "aa ", "Ｘ", "Q", 500, 0)], COLS)
    both = table.unionByName(extra)
    alone = M.score_rows_alone(model, both).select("source_row", "alone_prediction")
    piped = M.score(model, both, keep=["source_row"]).select("source_row", "prediction")
    a = {r.source_row: r.alone_prediction for r in alone.collect()}
    b = {r.source_row: r.prediction for r in piped.collect()}
    assert a == b and len(set(a.values())) >= 3


def test_log_losses_equal_numpy(spark, table):
    from pyspark.sql import functions as F
    from tarmac.plans.modeling import training_report

    split = table.withColumn("is_train", F.col("source_row") % 4 != 0)
    scored = M.fit_status_model(split.where("is_train"), M.LIGHT_L2).transform(split)
    report = training_report(scored, class_detail=True).first()
    rows = scored.select("status", "is_train", "probability").collect()
    held = [r for r in rows if not r.is_train]
    shares = np.bincount([r.status for r in rows if r.is_train], minlength=4) / sum(r.is_train for r in rows)
    assert report.test_log_loss == pytest.approx(np.mean([-np.log(max(r.probability[r.status], 1e-15)) for r in held]))
    assert report.baseline_log_loss == pytest.approx(np.mean([-np.log(max(shares[r.status], 1e-15)) for r in held]))
    assert report.test_log_loss < report.baseline_log_loss - 0.1


def test_selection_keeps_the_best_candidate(spark, table, scratch_dir):
    from tarmac.plans.modeling import select_status_model

    path = os.path.join(scratch_dir, "selected")
    # Without cancelled flights the classes are ranges of the hour, which a tree tells apart well.
    table = table.where("status < 3")
    rows = {r.model: r for r in select_status_model(table, path, {"default": M.ModelParams(), "tree": M.TreeParams()}).collect()}
    assert list(rows) == ["default", "tree"]
    assert {(r.fit_rows + r.validation_rows, r.baseline_log_loss > 0) for r in rows.values()} == {(table.count(), True)}
    assert [r.model for r in rows.values() if r.selected] == [min(rows, key=lambda m: rows[m].log_loss)] == ["tree"]
    kept = M.load_current_model(path)
    assert "DecisionTree" in type(kept.stages[-1]).__name__
    assert M.score(kept, table).where("prediction = 2").count() > 0


def test_selection_without_validation_rows_takes_the_first(spark, table, scratch_dir):
    from tarmac.functions.split import keyed_split_expr
    from tarmac.plans.modeling import VALIDATION_SEED, VALIDATION_SHARE, select_status_model

    fit_only = table.where(~keyed_split_expr("source_row", VALIDATION_SEED, VALIDATION_SHARE))
    rows = select_status_model(fit_only, os.path.join(scratch_dir, "m"), {"a": M.TreeParams(1), "b": M.TreeParams(2)}).collect()
    assert [(r.model, r.validation_rows, r.log_loss, r.selected) for r in rows] == [("a", 0, None, True), ("b", 0, None, False)]


def test_history_tells_bad_days_of_a_carrier(spark, scratch_dir):
    from tarmac.plans.modeling import train_history_model
    from tarmac.operators.history import with_delay_history
    from tarmac.operators.prepare import training_table

    # Made-up flights: carriers take turns at being late for two months each, which no schedule field tells alone.
    flights = spark.range(6000).selectExpr(
        "id AS source_row", "2023 AS year", "CAST(id % 12 + 1 AS INT) AS month", "CAST(id DIV 12 % 28 + 1 AS INT) AS dayofmonth", "900 AS crsdeptime",
        "1000 AS crsarrtime", "IF(id DIV 336 % 2 = 0, 'AA', 'BB') AS uniquecarrier", "'X' AS origin", "'Y' AS dest", "300 AS distance",
        "IF((id % 12 DIV 2 + id DIV 336) % 2 = 0, 30.0D, 0.0D) AS arrdelay", "0.0D AS depdelay", "0 AS cancelled", "0 AS diverted")
    path = os.path.join(scratch_dir, "history")
    M.save_model(M.fit_status_model(training_table(flights, 1), M.LIGHT_L2), os.path.join(scratch_dir, "schedule"))
    report = train_history_model(flights, path, M.load_model(os.path.join(scratch_dir, "schedule"))).first()
    assert report.train_rows + report.test_rows == 6000
    assert report.test_log_loss < report.schedule_log_loss - 0.1
    assert report.test_log_loss < report.baseline_log_loss - 0.1
    # The saved model scores flights without any history, too.
    assert M.score(M.load_current_model(path), with_delay_history(flights.where("source_row = 0"))).count() == 1
