"""The default-risk model as one Spark ML pipeline.

Stages: a SQL transformer deriving the engineered columns from raw layout
rows, the age bucketizer, one multi-column string indexer for the seven
categories, a one-hot encoder for three of them, the vector assembler and an
elastic-net logistic regression.  Because derivation is inside the pipeline, a
saved model scores raw, unlabelled rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.operators.encoding import REPAIRED_DAYS_EMPLOYED, assembler_inputs, slot_names

# Far more iterations than the optimizer needs to reach its tolerance; a fit that uses them all is an error.
MAX_ITER = 1000
TOLERANCE = 1e-9


def _ratio(num: str, den: str) -> str:
    return f"try_divide(CAST({num} AS DOUBLE), CAST({den} AS DOUBLE)) + 0.0"


DERIVE_STATEMENT = f"""
SELECT *,
       CAST(DAYS_BIRTH AS DOUBLE) / -365.0 + 0.0 AS {S.AGE},
       DAYS_EMPLOYED = {S.EMPLOYMENT_SENTINEL} AS {S.ANOMALY_FLAG},
       CASE WHEN DAYS_EMPLOYED = {S.EMPLOYMENT_SENTINEL} THEN {S.SENTINEL_REPLACEMENT} ELSE DAYS_EMPLOYED END
           AS {REPAIRED_DAYS_EMPLOYED},
       {_ratio('AMT_CREDIT', 'AMT_INCOME_TOTAL')} AS CREDIT_INCOME_PERCENT,
       {_ratio('AMT_ANNUITY', 'AMT_INCOME_TOTAL')} AS ANNUITY_INCOME_PERCENT,
       {_ratio('AMT_ANNUITY', 'AMT_CREDIT')} AS CREDIT_TERM,
       {_ratio(f'CASE WHEN DAYS_EMPLOYED = {S.EMPLOYMENT_SENTINEL} THEN {S.SENTINEL_REPLACEMENT} '
               'ELSE DAYS_EMPLOYED END', 'DAYS_BIRTH')} AS DAYS_EMPLOYED_PERCENT
FROM __THIS__
"""


def fit_features(rows: DataFrame, handle_invalid: str = "error") -> PipelineModel:
    """Fit derivation and encoding, up to and including the assembled ``features`` vector.

    A one-hot column with fewer than two values has nothing to tell apart: its vector is empty and it has no slots.
    """
    coded = Pipeline(stages=[
        SQLTransformer(statement=DERIVE_STATEMENT),
        Bucketizer(inputCol=S.AGE, outputCol=S.AGE_BAND, splits=S.AGE_SPLITS),
        StringIndexer(inputCols=S.ENCODED_COLUMNS, outputCols=[f"{c}_Index" for c in S.ENCODED_COLUMNS],
                      stringOrderType="frequencyDesc", handleInvalid=handle_invalid),
    ]).fit(rows)
    labels = labels_of(coded)
    varied = [c for c in S.ONE_HOT_COLUMNS if len(labels[c]) > 1]
    vectors = [VectorAssembler(inputCols=[], outputCol=f"{c}_Vec") for c in S.ONE_HOT_COLUMNS if c not in varied]
    if varied:
        vectors.append(OneHotEncoder(inputCols=[f"{c}_Index" for c in varied],
                                     outputCols=[f"{c}_Vec" for c in varied], dropLast=True))
    assembler = VectorAssembler(inputCols=assembler_inputs(), outputCol="features", handleInvalid="error")
    assembled = Pipeline(stages=[*vectors, assembler]).fit(coded.transform(rows))
    return PipelineModel(coded.stages + assembled.stages)


def classifier(reg_param: float = S.DEFAULT_REG_PARAM, threshold: float = S.DEFAULT_THRESHOLD,
               max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> LogisticRegression:
    """Binary elastic-net logistic regression on standardized inputs with an unpenalized intercept."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, tol=tol,
                              regParam=reg_param, elasticNetParam=S.ELASTIC_NET_PARAM, threshold=threshold,
                              standardization=True, fitIntercept=True, family="binomial")


def fit_to_tolerance(lr: LogisticRegression, data: DataFrame) -> LogisticRegressionModel:
    """Fit, and raise if the optimizer ran out of ``MAX_ITER`` iterations, as its result is then no minimum."""
    fitted = lr.fit(data)
    if lr.getMaxIter() == MAX_ITER and fitted.summary.totalIterations >= MAX_ITER:
        raise RuntimeError(f"the fit with penalty {lr.getRegParam()} did not reach its tolerance in {MAX_ITER} iterations")
    return fitted


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(S.TARGET).cast("double"))


def fit(train: DataFrame, reg_param: float = S.DEFAULT_REG_PARAM, threshold: float = S.DEFAULT_THRESHOLD,
        max_iter: int = MAX_ITER, tol: float = TOLERANCE, handle_invalid: str = "error") -> PipelineModel:
    """Fit the whole pipeline on usable labelled rows, which should come from a stored table.

    The features are assembled and stored once, as the classifier reads them
    several times; the rows themselves take up no memory.
    """
    rows = with_label(train)
    encoder = fit_features(rows, handle_invalid)
    with workspace.passing_folder(train.sparkSession, "training-features") as folder:
        features = workspace.stored_in(encoder.transform(rows).select("features", "label"), folder)
        fitted = fit_to_tolerance(classifier(reg_param, threshold, max_iter, tol), features)
    return PipelineModel([*encoder.stages, fitted])


def fit_logistic(df: DataFrame, max_iter: int = MAX_ITER, reg_param: float = S.DEFAULT_REG_PARAM,
                 elastic_net: float = S.ELASTIC_NET_PARAM, threshold: float = S.DEFAULT_THRESHOLD,
                 tol: float = TOLERANCE) -> LogisticRegressionModel:
    """Fit the elastic-net logistic regression alone on a frame with ``features`` and ``label``."""
    lr = classifier(reg_param, threshold, max_iter, tol)
    lr.setElasticNetParam(elastic_net)
    return fit_to_tolerance(lr, df)


def coefficients_table(model: PipelineModel):
    """(slot, feature, coefficient) rows of a fitted pipeline, the intercept as slot -1."""
    lr = classifier_of(model)
    rows = [(-1, "(intercept)", float(lr.intercept))]
    return rows + [(i, n, float(w)) for i, (n, w) in enumerate(zip(feature_names(model), lr.coefficients.toArray()))]


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def classifier_of(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def labels_of(model: PipelineModel) -> dict[str, list[str]]:
    """Training values of each encoded column, most frequent first."""
    idx = indexer_of(model)
    return dict(zip(idx.getInputCols(), [list(x) for x in idx.labelsArray]))


def feature_names(model: PipelineModel) -> list[str]:
    return slot_names(labels_of(model))


def probability_of_default(scored: DataFrame) -> DataFrame:
    """Replace the probability vector by the probability of class 1."""
    return scored.withColumn("probability", vector_to_array("probability")[1])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append probability of default and prediction to scorable rows."""
    return probability_of_default(model.transform(df))


def save(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Write the fitted pipeline, encodings included, to a folder.

    A folder that holds a model already is an error, unless ``overwrite`` is set.  The
    new model then takes the earlier one's place once it is whole; until then, and if
    writing breaks off, the earlier one is loaded.  Its files stay.
    """
    spark = SparkSession.active()
    if not overwrite and workspace.newest_version(spark, path):
        raise FileExistsError(f"{path} holds a model; set overwrite to replace it")
    folder = workspace.new_version(path)
    model.write().save(folder)
    workspace.mark_complete(spark, folder)


def load(path: str) -> PipelineModel:
    """The model last saved to a folder."""
    return PipelineModel.load(workspace.newest_version(SparkSession.active(), path) or path)


def with_threshold(model: PipelineModel, threshold: float) -> PipelineModel:
    """The same fitted pipeline predicting default above another threshold."""
    lr = classifier_of(model).copy()
    lr.set(lr.threshold, threshold)
    return PipelineModel(model.stages[:-1] + [lr])
