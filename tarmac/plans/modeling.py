"""Training, scoring and evaluating the status model over the flight table.

The training job labels every flight, keeps complete rows, splits them by a
hash of ``source_row``, fits dictionaries and classifier on the training rows
only, saves the whole pipeline and reports split sizes and accuracy. Reports
that need "the saved model" find it with :func:`obtain_status_model`, which
loads the model saved for the same input and settings, and trains it only
when none exists yet.
"""

from __future__ import annotations

import logging
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.messages import decode_messages, encode_messages
from tarmac.functions.status import LATE_POSITIVE_SIGN, NEGATIVE_DELAY_SIGN
from tarmac.operators import evaluate as E
from tarmac.operators import model as M
from tarmac.operators.history import HISTORY_COLUMNS, with_delay_history
from tarmac.operators.profile import null_profile
from tarmac.operators.prepare import training_table, with_split
from tarmac.plans.reports import LABELLED_FLIGHTS_SQL, cleaned_flights
from tarmac.schemas import CATEGORY_COLUMNS, SCHEDULE_FIELDS, SCHEDULE_SCHEMA, SOURCE_ROW, STATUS_TEXTS
from tarmac.sources.tables import FLIGHT_RECORDS, flights, table_path
from tarmac.storage import input_fingerprint, shared_root, stable_dir, work_dir

log = logging.getLogger(__name__)

_SCHEDULE_AND_KEY = [SOURCE_ROW] + SCHEDULE_FIELDS


# ------------------------------------------------------------------ training

def model_path(spark: SparkSession, root: str, params: M.ModelParams = M.ModelParams(),
               delay_sign: int = NEGATIVE_DELAY_SIGN) -> str:
    """Where the model for this flight table and these settings is kept."""
    table = table_path(root, FLIGHT_RECORDS)
    fp = input_fingerprint(flights(spark, root))
    return stable_dir(spark, "status-model", table, fp, params.tag(), f"sign{delay_sign}")


def fit_on_training_split(cleaned: DataFrame, params: M.ModelParams) -> PipelineModel:
    return M.fit_status_model(cleaned.filter(F.col("is_train")), params)


_MODEL_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _MODEL_LOCKS.setdefault(path, threading.Lock())


def obtain_status_model(spark: SparkSession, root: str, params: M.ModelParams = M.ModelParams(),
                        delay_sign: int = NEGATIVE_DELAY_SIGN) -> PipelineModel:
    """The saved model for this table and settings; trained and saved if absent.

    Reports running side by side in one process wait for a single training
    run instead of each fitting and overwriting the same model.
    """
    path = model_path(spark, root, params, delay_sign)
    with _lock_for(path):
        model = M.load_current_model(path)
        if model is not None:
            return model
        log.info("no saved status model under %s; training one", path)
        model = fit_on_training_split(cleaned_flights(spark, root, delay_sign), params)
        M.save_model_version(model, path)
        return model


def scored_cleaned(spark: SparkSession, root: str, model: PipelineModel | None = None,
                   params: M.ModelParams = M.ModelParams(),
                   delay_sign: int = NEGATIVE_DELAY_SIGN) -> DataFrame:
    """Cleaned rows with ``is_train``, ``status`` and the model's ``prediction``."""
    model = model or obtain_status_model(spark, root, params, delay_sign)
    cleaned = cleaned_flights(spark, root, delay_sign)
    return model.transform(cleaned).select(*_SCHEDULE_AND_KEY, "status", "is_train", "prediction")


def training_report(scored: DataFrame, class_detail: bool = False) -> DataFrame:
    """One aggregation pass: split sizes, training share, test and overall
    accuracy and, with ``class_detail``, the test split's majority-class share,
    the number of distinct classes predicted on it, and its log loss beside that of
    the training rows' class shares."""
    correct = F.col("status") == F.col("prediction")
    test = ~F.col("is_train")
    aggs = [
        F.count_if(F.col("is_train")).cast("long").alias("train_rows"),
        F.count_if(test).cast("long").alias("test_rows"),
        F.count_if(test & correct).cast("long").alias("_test_correct"),
        F.count_if(correct).cast("long").alias("_correct"),
    ]
    if class_detail:
        for k in range(4):
            aggs += [F.count_if(test & (F.col("status") == k)).alias(f"_s{k}"),
                     F.count_if(~test & (F.col("status") == k)).alias(f"_t{k}"),
                     F.count_if(test & (F.col("prediction") == float(k))).alias(f"_p{k}")]
        aggs.append(F.avg(F.when(test, E.surprise(M.status_probability()))).alias("_loss"))
    agg = scored.agg(*aggs)
    total = F.col("train_rows") + F.col("test_rows")
    cols = [
        "train_rows", "test_rows",
        F.try_divide(F.col("train_rows").cast("double"), total).alias("train_ratio"),
        F.try_divide(F.col("_test_correct").cast("double"), F.col("test_rows")).alias("test_accuracy"),
        F.try_divide(F.col("_correct").cast("double"), total).alias("all_accuracy"),
    ]
    if class_detail:
        biggest = F.greatest(*[F.col(f"_s{k}") for k in range(4)])
        cols.append(F.try_divide(biggest.cast("double"), F.col("test_rows")).alias("majority_share"))
        used = sum((F.when(F.col(f"_p{k}") > 0, 1).otherwise(0) for k in range(4)), F.lit(0))
        cols += [used.cast("int").alias("classes_predicted"), F.col("_loss").alias("test_log_loss"),
                 E.constant_log_loss(*([F.col(f"{c}{k}") for k in range(4)] for c in ("_t", "_s"))).alias("baseline_log_loss")]
    return agg.select(*cols)


def train_status_model(flights_df: DataFrame, path: str, params: M.ModelParams = M.ModelParams(),
                       delay_sign: int = NEGATIVE_DELAY_SIGN, split_key: str | None = SOURCE_ROW,
                       seed: int = 42, train_fraction: float = 0.8,
                       profile_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """The training job over any flight frame: profile NULLs before cleaning,
    label, clean, split, fit on the training rows, save to ``path``.

    With ``split_key`` the split is the repeatable hash of that column; with
    None every row trains independently with probability ``train_fraction``.
    ``path`` holds model versions: the new fit becomes the current version
    (see :func:`tarmac.operators.model.save_model_version`). Returns the
    model and the cleaned rows flagged with ``is_train``.
    """
    spark = flights_df.sparkSession
    null_profile(flights_df).write.parquet(profile_path or work_dir(spark, "null-profile"))
    keep = [split_key] if split_key else []
    cleaned = training_table(flights_df, delay_sign, keep=keep)
    if split_key:
        cleaned = with_split(cleaned, split_key, seed, train_fraction)
    else:
        # A random draw is only repeatable on identically ordered input, and a
        # database read need not return rows in the same order twice; the
        # flagged rows are checkpointed to the shared folder so the fit and
        # the evaluation see one draw (and a lost executor does not redraw).
        shared_root(spark)
        cleaned = cleaned.withColumn("is_train", F.rand(seed) < F.lit(train_fraction)).checkpoint()
    model = fit_on_training_split(cleaned, params)
    M.save_model_version(model, path)
    return model, cleaned


def _train_and_save(spark: SparkSession, root: str, params: M.ModelParams, delay_sign: int,
                    profile_path: str | None) -> tuple[PipelineModel, DataFrame]:
    path = model_path(spark, root, params, delay_sign)
    with _lock_for(path):
        return train_status_model(flights(spark, root), path, params, delay_sign, profile_path=profile_path)


def train_delay_model(spark: SparkSession, root: str, params: M.ModelParams = M.ModelParams(),
                      delay_sign: int = NEGATIVE_DELAY_SIGN, profile_path: str | None = None) -> DataFrame:
    """Train, save and evaluate the status model on the flight table.

    Steps: write the raw table's NULL profile (before any cleaning), label,
    clean and split, fit on the training rows, save the pipeline (replacing
    an earlier one), then report split sizes and both accuracies.
    """
    model, cleaned = _train_and_save(spark, root, params, delay_sign, profile_path)
    return training_report(model.transform(cleaned))


def train_delay_model_late_positive(spark: SparkSession, root: str) -> DataFrame:
    """Late-positive labels with light L2 regularisation: a model that learns
    more than the majority class, with the majority share and the number of
    distinct predicted classes on the test split for comparison. Where one class is
    the likeliest for every schedule, learning shows in the log loss alone."""
    model, cleaned = _train_and_save(spark, root, M.LIGHT_L2, LATE_POSITIVE_SIGN, None)
    return training_report(model.transform(cleaned), class_detail=True)


# ----------------------------------------------------------------- selection

CANDIDATES: dict[str, M.ModelParams | M.TreeParams] = {"default": M.ModelParams(), "light": M.LIGHT_L2, "tree": M.TreeParams()}

#: Seed and share of the second split, which holds validation rows back from the training rows.
VALIDATION_SEED, VALIDATION_SHARE = 43, 0x3333 / 0x10000  # a fifth


def select_status_model(training: DataFrame, path: str, candidates: dict[str, M.ModelParams | M.TreeParams] | None = None) -> DataFrame:
    """Fit each candidate on most of the training rows and compare them on the others.

    The rows are labelled, cleaned and have their ``source_row``. The candidate with
    the smallest log loss on the validation rows (the first one, if several have it
    or there are no such rows) is fitted again on all training rows and becomes the
    current model under ``path``. Returns one row per candidate.
    """
    candidates = candidates or CANDIDATES
    flagged = with_split(training, SOURCE_ROW, VALIDATION_SEED, VALIDATION_SHARE, "validation")
    fit_rows, validation = flagged.where("not validation"), flagged.where("validation")
    counts = flagged.agg(*(F.count_if((F.col("status") == k) & (F.col("validation") == held)).alias(f"{name}{k}")
                           for name, held in (("fit", False), ("held", True)) for k in range(len(STATUS_TEXTS))))
    fit, held = ([F.col(f"{name}{k}") for k in range(len(STATUS_TEXTS))] for name in ("fit", "held"))
    sizes = counts.select(sum(fit[1:], fit[0]), sum(held[1:], held[0]), E.constant_log_loss(fit, held)).first()
    found = []
    for name, params in candidates.items():
        scored = M.fit_status_model(fit_rows, params).transform(validation)
        accuracy, loss = scored.agg(F.avg((F.col("status") == F.col("prediction")).cast("double")), F.avg(E.surprise(M.status_probability()))).first()
        found.append((name, sizes[0], sizes[1], accuracy, loss, sizes[2]))
    best = min(found, key=lambda row: float("inf") if row[4] is None else row[4])[0]
    M.save_model_version(M.fit_status_model(training, candidates[best]), path)
    return training.sparkSession.createDataFrame(
        [(*row, row[0] == best) for row in found],
        "model string, fit_rows bigint, validation_rows bigint, accuracy double, log_loss double, baseline_log_loss double, selected boolean")


def select_delay_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Compare two regressions and a decision tree on held-out training flights; the best one is saved in a place of its own."""
    cleaned = cleaned_flights(spark, root, LATE_POSITIVE_SIGN)
    return select_status_model(cleaned.where("is_train"), path or stable_dir(spark, "selected-status-model", table_path(root, FLIGHT_RECORDS)))


# ------------------------------------------------------------------- history

def train_history_model(flights_df: DataFrame, path: str, schedule_model: PipelineModel) -> DataFrame:
    """Train on the schedule and on recent delays, and compare with a model of the schedule alone.

    Histories are taken over all of ``flights_df``, before rows are cleaned and split.
    The fit and both evaluations read them from one stored table. The model becomes
    the current one under ``path``. Returns one row with the split's sizes, the
    accuracy on test rows, and the log losses there of this model, of
    ``schedule_model`` and of the training rows' class shares.
    """
    spark = flights_df.sparkSession
    table = work_dir(spark, "flights-with-history")
    prepared = training_table(with_delay_history(flights_df), LATE_POSITIVE_SIGN, keep=[SOURCE_ROW, *HISTORY_COLUMNS])
    with_split(prepared).write.parquet(table)
    rows = spark.read.parquet(table)
    M.save_model_version(M.fit_with_history(rows.where("is_train")), path)
    # A fitted model of two classes holds its session, which cannot go to the tasks; a loaded one does not.
    model = M.load_current_model(path)
    schedule_loss = schedule_model.transform(rows.where("not is_train")).agg(F.avg(E.surprise(M.status_probability()))).first()[0]
    return training_report(model.transform(rows), class_detail=True).select(
        "train_rows", "test_rows", "test_accuracy", "test_log_loss", F.lit(schedule_loss).cast("double").alias("schedule_log_loss"), "baseline_log_loss")


def train_with_delay_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Whether recent delays improve on the schedule alone; the model is saved in a place of its own."""
    schedule_model = obtain_status_model(spark, root, M.LIGHT_L2, LATE_POSITIVE_SIGN)
    return train_history_model(flights(spark, root), path or stable_dir(spark, "history-status-model", table_path(root, FLIGHT_RECORDS)), schedule_model)


# ------------------------------------------------------------- dictionaries

CATEGORY_INDEX_SQL = LABELLED_FLIGHTS_SQL + """
, u AS (
  SELECT 'uniquecarrier' AS column_name, uniquecarrier AS value FROM cleaned WHERE is_train
  UNION ALL SELECT 'origin', origin FROM cleaned WHERE is_train
  UNION ALL SELECT 'dest', dest FROM cleaned WHERE is_train
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE)
         AS idx
FROM u GROUP BY column_name, value
"""


def category_counts_index(train: DataFrame) -> DataFrame:
    """Dictionaries as a table: per category column, values by training-row
    count descending, ties by value, numbered from 0.

    The three columns are unpivoted and counted in one aggregate; the window
    then ranks values within each column, over one row per distinct value.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in CATEGORY_COLUMNS])
    counted = (train.select(F.inline(pairs))
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("column_name").orderBy(F.col("_n").desc(), F.col("value").asc())
    return counted.select("column_name", "value", (F.row_number().over(w) - 1).cast("double").alias("idx"))


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """The carrier, origin and destination dictionaries fitted on the training split."""
    train = cleaned_flights(spark, root).filter(F.col("is_train"))
    return category_counts_index(train)


FEATURE_VECTOR_SQL = LABELLED_FLIGHTS_SQL + """
, u AS (
  SELECT 'uniquecarrier' AS column_name, uniquecarrier AS value FROM cleaned WHERE is_train
  UNION ALL SELECT 'origin', origin FROM cleaned WHERE is_train
  UNION ALL SELECT 'dest', dest FROM cleaned WHERE is_train
), d AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE)
           AS idx
  FROM u GROUP BY column_name, value
), n AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS size FROM d GROUP BY column_name)
SELECT c.source_row,
       [CAST(c.year AS DOUBLE), CAST(c.month AS DOUBLE), CAST(c.dayofmonth AS DOUBLE),
        CAST(c.crsdeptime AS DOUBLE), CAST(c.crsarrtime AS DOUBLE),
        coalesce(dc.idx, (SELECT size FROM n WHERE column_name = 'uniquecarrier')),
        coalesce(do_.idx, (SELECT size FROM n WHERE column_name = 'origin')),
        coalesce(dd.idx, (SELECT size FROM n WHERE column_name = 'dest')),
        CAST(c.distance AS DOUBLE)] AS features
FROM cleaned c
LEFT JOIN d dc ON dc.column_name = 'uniquecarrier' AND dc.value = c.uniquecarrier
LEFT JOIN d do_ ON do_.column_name = 'origin' AND do_.value = c.origin
LEFT JOIN d dd ON dd.column_name = 'dest' AND dd.value = c.dest
"""


def feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned row's nine model features as ``array<double>``, in model order."""
    cleaned = cleaned_flights(spark, root)
    indexer = M.fit_category_indexer(cleaned.filter(F.col("is_train")))
    return M.assemble_features(cleaned, indexer, keep=[SOURCE_ROW])


# --------------------------------------------------------------- evaluation

def accuracy_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on the training split, the test split and all cleaned rows."""
    return E.split_accuracy(scored_cleaned(spark, root)).select("split", "rows", "correct", "accuracy")


def _test_rows(spark: SparkSession, root: str) -> DataFrame:
    return scored_cleaned(spark, root).filter(~F.col("is_train"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test rows per (true status, predicted status), all sixteen pairs present."""
    return E.confusion_matrix(_test_rows(spark, root))


def class_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Per-class support, predictions, hits, precision and recall on the test split."""
    return E.class_metrics(_test_rows(spark, root))


def route_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy per directed route."""
    return E.accuracy(_test_rows(spark, root), by=["origin", "dest"])


def carrier_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy per carrier code."""
    return E.accuracy(_test_rows(spark, root), by=["uniquecarrier"])


def misclassified_flights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of both splits whose predicted class differs from the label."""
    return E.misclassified(scored_cleaned(spark, root)).select(*_SCHEDULE_AND_KEY, "status", "prediction")


def correct_on_time_flights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows labelled and predicted on time."""
    return (E.correctly_classified(scored_cleaned(spark, root), status=0)
            .select(*_SCHEDULE_AND_KEY, "status", "prediction"))


def model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Per class and term, the fitted weight and whether it is non-zero."""
    model = obtain_status_model(spark, root)
    return spark.createDataFrame(M.coefficient_rows(model),
                                 "class int, term string, weight double, nonzero boolean")


def model_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the model twice to one path, load it, and score every cleaned row
    with the saved and the reloaded model side by side."""
    model = obtain_status_model(spark, root)
    path = path or work_dir(spark, "model-roundtrip")
    M.save_model(model, path)
    M.save_model(model, path)
    reloaded = M.load_model(path)
    cleaned = cleaned_flights(spark, root).select(*_SCHEDULE_AND_KEY)
    before = model.transform(cleaned).select(*_SCHEDULE_AND_KEY, F.col("prediction").alias("prediction_before"))
    after = reloaded.transform(before).select(SOURCE_ROW, "prediction_before",
                                              F.col("prediction").alias("prediction_after"))
    return after


# ------------------------------------------------------------------ scoring

def score_table(model: PipelineModel, table: DataFrame, output: str, rejects: str) -> None:
    """Score every complete row and write predictions; rows missing a schedule
    field go to ``rejects`` unchanged. One model load, two table writes."""
    good, bad = M.split_scorable(table)
    keep = [c for c in table.columns if c not in SCHEDULE_FIELDS]
    M.score(model, good, keep=keep).write.parquet(output)
    bad.write.parquet(rejects)


def score_flight_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Predictions of the saved model for every complete flight row, written to a table."""
    model = obtain_status_model(spark, root)
    base = output or work_dir(spark, "scored-flights")
    table = flights(spark, root).select(*_SCHEDULE_AND_KEY)
    score_table(model, table, f"{base}/predictions", f"{base}/rejects")
    return spark.read.parquet(f"{base}/predictions").select(*_SCHEDULE_AND_KEY, "prediction", "predict")


def predicted_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Scored flights per predicted status text, all four texts present."""
    model = obtain_status_model(spark, root)
    good, _ = M.split_scorable(flights(spark, root).select(*_SCHEDULE_AND_KEY))
    scored = M.score(model, good)
    wide = scored.agg(*[F.count_if(F.col("predict") == t).cast("long").alias(f"c{i}")
                        for i, t in enumerate(STATUS_TEXTS)])
    rows = F.array(*[F.struct(F.lit(t).alias("predict"), F.col(f"c{i}").alias("flights"))
                     for i, t in enumerate(STATUS_TEXTS)])
    return wide.select(F.inline(rows))


def score_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per complete flight: its prediction when scored in the table, after a
    reshuffle into other partitions, from its message (JSON encode and
    decode), and alone (from the row's own values with the model's
    dictionaries and weights); ``consistent`` is true when all four agree.

    Every path is a row-wise transform of the same rows, so the four
    predictions are computed side by side on each row, with no join.
    """
    model = obtain_status_model(spark, root)
    good, _ = M.split_scorable(flights(spark, root).select(*_SCHEDULE_AND_KEY))
    batch = model.transform(good).select(*_SCHEDULE_AND_KEY, F.col("prediction").alias("table_prediction"))
    shuffled = batch.repartition(SOURCE_ROW)
    moved = model.transform(shuffled).select(*_SCHEDULE_AND_KEY, "table_prediction",
                                             F.col("prediction").alias("shuffled_prediction"))
    carried = ["table_prediction", "shuffled_prediction"]
    msgs = encode_messages(moved.withColumn("_k", F.to_json(F.struct(SOURCE_ROW, *carried))),
                           columns=SCHEDULE_FIELDS, key="_k", keep_nulls=True)
    decoded = decode_messages(msgs, SCHEDULE_SCHEMA, key="key")
    back = decoded.withColumn("_k", F.from_json("key", f"{SOURCE_ROW} bigint, table_prediction double, "
                                                       "shuffled_prediction double"))
    via_message = model.transform(back).select(
        F.col(f"_k.{SOURCE_ROW}").alias(SOURCE_ROW), *SCHEDULE_FIELDS,
        F.col("_k.table_prediction").alias("table_prediction"),
        F.col("_k.shuffled_prediction").alias("shuffled_prediction"),
        F.col("prediction").alias("message_prediction"))
    alone = M.score_rows_alone(model, via_message)
    same = [F.col("table_prediction") == F.col(c)
            for c in ("shuffled_prediction", "message_prediction", "alone_prediction")]
    return alone.withColumn("consistent", same[0] & same[1] & same[2])
