"""The text classifier: tokens -> stop words -> hashed term counts -> IDF -> logistic regression.

Labels are arbitrary numeric codes (the complaint categories are 0, 2, 4 and
6); they are indexed densely for training and mapped back after prediction,
so the model has exactly one class per code and probabilities come in code
order.  Tokenisation is a ``SQLTransformer`` stage, so the saved model
carries its whole feature recipe and scoring jobs only load and apply it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-case, split at white space, drop empty pieces; null text counts as ''.
TOKENIZE_SQL = ("SELECT *, filter(split(lower(coalesce(text, '')), '\\\\s+'), t -> t != '') AS tokens "
                "FROM __THIS__")


def label_index(label: Column, codes: Sequence[float]) -> Column:
    """Dense 0-based class index of a code, tagged as nominal with ``len(codes)`` values."""
    arr = F.array(*[F.lit(float(c)) for c in codes])
    idx = (F.array_position(arr, label) - 1).cast("double")
    meta = {"ml_attr": {"type": "nominal", "num_vals": len(codes), "name": "label_index"}}
    return idx.alias("label_index", metadata=meta)


def index_to_code(index: Column, codes: Sequence[float]) -> Column:
    arr = F.array(*[F.lit(float(c)) for c in codes])
    return F.element_at(arr, index.cast("int") + 1)


def build_pipeline(stop_words: Sequence[str], num_features: int = 1000, min_doc_freq: int = 0,
                   reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=TOKENIZE_SQL),
        StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=list(stop_words)),
        HashingTF(inputCol="filtered", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        LogisticRegression(featuresCol="features", labelCol="label_index", regParam=reg_param,
                           family="multinomial", maxIter=max_iter),
    ])


def fit(train: DataFrame, codes: Sequence[float], stop_words: Sequence[str], **params) -> PipelineModel:
    """Fit on rows of ``text`` and ``label`` (a code).  The input is cached for the iterations."""
    rows = train.select(F.coalesce("text", F.lit("")).alias("text"),
                        label_index(F.col("label"), codes)).persist()
    try:
        return build_pipeline(stop_words, **params).fit(rows)
    finally:
        rows.unpersist()


def predict(model: PipelineModel, df: DataFrame, codes: Sequence[float]) -> DataFrame:
    """Add ``prediction`` (a code) and ``probability`` (array in code order); columns pass through."""
    original = df.columns
    scored = model.transform(df.withColumn("text", F.coalesce("text", F.lit(""))))
    return scored.select(*original, index_to_code(F.col("prediction"), codes).alias("_code"),
                         vector_to_array(F.col("probability")).alias("_prob")) \
        .withColumnRenamed("_code", "prediction").withColumnRenamed("_prob", "probability")


def evaluate(scored: DataFrame, codes: Sequence[float]) -> dict[str, float]:
    """Accuracy, weighted F1 and one-vs-rest AUC per code on rows of label, prediction, probability."""
    rows = scored.select(label_index(F.col("label"), codes),
                         (F.array_position(F.array(*[F.lit(float(c)) for c in codes]), F.col("prediction"))
                          - 1).cast("double").alias("pred_index"),
                         "probability").persist()
    try:
        multi = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="pred_index")
        metrics = {"accuracy": multi.setMetricName("accuracy").evaluate(rows),
                   "weighted_f1": multi.setMetricName("weightedFMeasure").evaluate(rows)}
        for i, code in enumerate(codes):
            binary = rows.select((F.col("label_index") == i).cast("double").alias("is_code"),
                                 F.col("probability")[i].alias("score"))
            auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="is_code",
                                                metricName="areaUnderROC").evaluate(binary)
            metrics[f"auc_{int(code) if float(code).is_integer() else code}"] = auc
        return metrics
    finally:
        rows.unpersist()
