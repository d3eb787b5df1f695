"""The status model: category dictionaries, feature vector and logistic regression.

The whole chain is one ``PipelineModel`` - the fitted dictionaries travel with
the classifier - so scoring a single message and scoring a table use the same
indexes. Unseen and NULL categories map to the dictionary's size
(``handleInvalid="keep"``); rows with a missing number must be filtered out
before scoring (see :func:`split_scorable`).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.status import status_text_expr
from tarmac.operators.history import HISTORY_COLUMNS
from tarmac.operators.prepare import schedule_complete
from tarmac.schemas import CATEGORY_COLUMNS, FEATURE_COLUMNS, SCHEDULE_FIELDS
from tarmac.storage import path_exists


@dataclass(frozen=True)
class ModelParams:
    """Logistic-regression settings. The defaults are a strong elastic-net
    penalty (L1 weight 0.3 x 0.8), which zeroes most weights."""

    max_iter: int = 10
    reg: float = 0.3
    elastic_net: float = 0.8
    family: str = "multinomial"

    def tag(self) -> str:
        return f"it{self.max_iter}-reg{self.reg}-en{self.elastic_net}-{self.family}"


LIGHT_L2 = ModelParams(max_iter=50, reg=0.01, elastic_net=0.0)


@dataclass(frozen=True)
class TreeParams:
    """Decision-tree settings."""

    max_depth: int = 5

    def tag(self) -> str:
        return f"tree{self.max_depth}"


def category_indexer() -> StringIndexer:
    """One indexer for all three category columns: most frequent value 0,
    ties alphabetical, unseen or NULL values get the dictionary size."""
    return StringIndexer(
        inputCols=CATEGORY_COLUMNS,
        outputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def feature_assembler(more: list[str] | None = None) -> VectorAssembler:
    """The nine features in model order, then ``more``; indexes enter as plain numbers."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS + (more or []), outputCol="features", handleInvalid="error")


def status_pipeline(params: ModelParams = ModelParams(), label: str = "status", more: list[str] | None = None) -> Pipeline:
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, maxIter=params.max_iter,
        regParam=params.reg, elasticNetParam=params.elastic_net, family=params.family,
    )
    return Pipeline(stages=[category_indexer(), feature_assembler(more), lr])


def fit_tree(train: DataFrame, params: TreeParams = TreeParams()) -> PipelineModel:
    """The same pipeline with a decision tree, which takes codes as categories: it
    needs a bin for each code of the largest dictionary, so that is fitted first."""
    indexer = fit_category_indexer(train)
    bins = max([32, *(len(labels) + 1 for labels in indexer.labelsArray)])
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="status", maxDepth=params.max_depth, maxBins=bins)
    features = feature_assembler()
    return PipelineModel([indexer, features, tree.fit(features.transform(indexer.transform(train)))])


def fit_status_model(train: DataFrame, params: ModelParams | TreeParams = ModelParams()) -> PipelineModel:
    """Fit dictionaries and classifier on the training rows only.

    The indexer makes one pass over the nine schedule columns; the logistic
    regression caches its own feature vectors (memory and disk) for its
    iterations, so the source is scanned twice in all and nothing is cached twice.
    """
    train = train.select(*SCHEDULE_FIELDS, "status")
    return fit_tree(train, params) if isinstance(params, TreeParams) else status_pipeline(params).fit(train)


def fit_with_history(train: DataFrame, params: ModelParams = LIGHT_L2) -> PipelineModel:
    """A status model that also uses the columns of :func:`tarmac.operators.history.with_delay_history`.

    Without earlier flights a share is unknown; the training rows' own share of
    disrupted flights then stands in. That number is part of the saved pipeline, so
    rows to score need no preparation beyond their history.
    """
    usual = train.agg(F.avg((F.col("status") != 0).cast("double"))).first()[0] or 0.0
    filled = {c: f"_{c}" for c in HISTORY_COLUMNS if c.endswith("_share")}
    fill = SQLTransformer(statement="SELECT *, " + ", ".join(f"coalesce({c}, {usual!r}D) AS {name}" for c, name in filled.items()) + " FROM __THIS__")
    rows = fill.transform(train.select(*SCHEDULE_FIELDS, *HISTORY_COLUMNS, "status"))
    fitted = status_pipeline(params, more=[filled.get(c, c) for c in HISTORY_COLUMNS]).fit(rows)
    return PipelineModel([fill, *fitted.stages])


def fit_category_indexer(train: DataFrame) -> StringIndexerModel:
    """Only the dictionaries, fitted in one pass over the three columns."""
    return category_indexer().fit(train.select(*CATEGORY_COLUMNS))


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def classifier_of(model: PipelineModel) -> LogisticRegressionModel:
    return next(s for s in model.stages if isinstance(s, LogisticRegressionModel))


def dictionaries(indexer: StringIndexerModel) -> list[tuple[str, list[str]]]:
    """(column, labels in index order) for each indexed column. The labels are
    the fitted model's own metadata, bounded by the number of distinct codes."""
    return list(zip(CATEGORY_COLUMNS, [list(a) for a in indexer.labelsArray]))


def assemble_features(df: DataFrame, indexer: StringIndexerModel, keep: list[str] | None = None) -> DataFrame:
    """Apply the dictionaries and assemble the nine features as ``array<double>``."""
    indexed = indexer.transform(df)
    vec = feature_assembler().transform(indexed)
    return vec.select(*(keep or []), vector_to_array("features").alias("features"))


def split_scorable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with all nine schedule fields present, and the rejected rest."""
    flagged = df.withColumn("_complete", schedule_complete())
    return (flagged.filter("_complete").drop("_complete"),
            flagged.filter(~F.col("_complete")).drop("_complete"))


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None,
          with_text: bool = True) -> DataFrame:
    """Predict each complete row's class: ``keep`` columns, the schedule,
    ``prediction`` (0.0..3.0) and, with ``with_text``, ``predict``."""
    cols = list(keep or []) + [c for c in SCHEDULE_FIELDS if c not in (keep or [])]
    scored = model.transform(df).select(*cols, "prediction")
    if with_text:
        scored = scored.withColumn("predict", status_text_expr("prediction"))
    return scored


def status_probability() -> Column:
    """The probability that a scored row's model gives to the row's true status."""
    return F.get(vector_to_array("probability"), F.col("status"))


def decode_prediction(df: DataFrame, col: str = "prediction", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, the schedule, the numeric prediction and its display
    text ``predict``; a value outside 0..3 decodes to NULL."""
    return df.select(*(keep or []), *SCHEDULE_FIELDS, F.col(col),
                     status_text_expr(col).alias("predict"))


def score_rows_alone(model: PipelineModel, df: DataFrame, name: str = "alone_prediction") -> DataFrame:
    """Add each row's predicted class computed from that row alone.

    An independent evaluation of the fitted pipeline: every Arrow batch is
    scored with NumPy from the model's own dictionaries (unknown codes get the
    dictionary size) and coefficient matrix - margins ``W x + b``, first
    largest wins, as Spark does. No shuffle or grouping: a row's result
    depends on nothing but the row, so it equals what the row would get if it
    were scored by itself. The dictionaries hold one entry per known code.
    """
    import numpy as np
    import pandas as pd

    lookups = [{v: float(i) for i, v in enumerate(labels)} for labels in indexer_of(model).labelsArray]
    lr = classifier_of(model)
    weights = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(name, T.DoubleType())])

    def batches(frames):
        for pdf in frames:
            idx = {c: pdf[c].map(m).astype("float64").fillna(float(len(m)))
                   for c, m in zip(CATEGORY_COLUMNS, lookups)}
            cols = [idx[c[: -len("_index")]] if c.endswith("_index") else pdf[c].astype("float64")
                    for c in FEATURE_COLUMNS]
            x = np.column_stack([np.asarray(c, dtype="float64") for c in cols]) if len(pdf) else \
                np.zeros((0, len(FEATURE_COLUMNS)))
            margins = x @ weights.T + intercepts
            yield pd.concat([pdf, pd.DataFrame({name: margins.argmax(axis=1).astype("float64")},
                                               index=pdf.index)], axis=1)

    return df.mapInPandas(batches, out_schema)


def save_model(model: PipelineModel, path: str) -> None:
    """Save under ``path``, replacing any earlier model there, whoever saved it.

    The model becomes the folder's current version; nothing is deleted.
    """
    save_model_version(model, path)


def load_model(path: str) -> PipelineModel:
    """The current model that :func:`save_model` keeps under ``path``, or a plain saved pipeline."""
    return load_current_model(path) or PipelineModel.load(path)


def save_model_version(model: PipelineModel, base: str) -> str:
    """Save as a new version under ``base`` and make it the current one.

    Versions are never overwritten: each save gets its own folder, and an
    append-only ``current`` table records which one is newest, so replacing
    the current model deletes nothing and a reader never sees a half-written
    model. Older versions stay until a retention job removes them.
    """
    spark = SparkSession.getActiveSession()
    stamp = time.time_ns()
    path = f"{base.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    spark.createDataFrame([(path, stamp)], "path string, created long") \
        .coalesce(1).write.mode("append").json(f"{base.rstrip('/')}/current")
    return path


def load_current_model(base: str) -> PipelineModel | None:
    """The newest version saved under ``base``, or None if there is none."""
    spark = SparkSession.getActiveSession()
    pointer = f"{base.rstrip('/')}/current"
    if not path_exists(spark, pointer):
        return None
    try:
        latest = (spark.read.schema("path string, created long").json(pointer)
                  .orderBy(F.col("created").desc()).first())
    except AnalysisException:
        return None
    return PipelineModel.load(latest["path"]) if latest else None


def coefficient_rows(model: PipelineModel) -> list[tuple[int, str, float, bool]]:
    """(class, term, weight, nonzero) for every feature and the intercept.

    Weights are on the scale of the original features (Spark standardises
    internally and converts back). A handful of numbers, read from the model.
    """
    lr = classifier_of(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        for j, term in enumerate(FEATURE_COLUMNS):
            w = float(matrix[k, j])
            rows.append((k, term, w, w != 0.0))
        b = float(intercepts[k])
        rows.append((k, "intercept", b, b != 0.0))
    return rows
