"""Jobs over the labelled training file: parsing, splitting, features and the classifiers.

The complaint classifier is fitted once per session and data folder, saved
under the shared checkpoint folder, and every scoring job loads the saved
model, as a separate scoring service would.
"""

from __future__ import annotations

import logging
import threading

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.functions import text as T
from aeropinion.functions.sampling import md5_keep, md5_unit
from aeropinion.operators import classifier as C
from aeropinion.operators import reports
from aeropinion.operators.lookups import load_stopwords, stop_word_list, with_category, without_stop_words
from aeropinion.plans.posts import english_brand_posts
from aeropinion.session import new_run_dir
from aeropinion.sources.tables import read_table
from aeropinion.sources.training_lines import LABEL_CODES, ParsedLines, parse_training_lines as _parse

log = logging.getLogger(__name__)

SPLIT_SEED = 12345
TEST_FRACTION = 0.1
SENTIMENT_LABELS = (0.0, 1.0, 2.0)
SENTIMENT_NAMES = ("negative", "neutral", "positive")


def parsed_lines(spark: SparkSession, root: str) -> ParsedLines:
    return _parse(read_table(spark, root, "training_lines"))


def parse_training_lines(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Good lines as (line_no, label, text); bad lines go to a quarantine folder with a reason."""
    parsed = parsed_lines(spark, root)
    target = quarantine_dir or new_run_dir(spark, "training-quarantine")
    parsed.bad.write.mode("errorifexists").parquet(target)
    counts = parsed.counts().first()
    log.info("training lines: %d read, %d parsed, %d quarantined in %s",
             counts.n_lines, counts.n_parsed, counts.n_bad, target)
    return parsed.good


def with_split(df: DataFrame, id_col: str, seed: int = SPLIT_SEED,
               test_fraction: float = TEST_FRACTION) -> DataFrame:
    test = md5_keep(id_col, test_fraction, seed)
    return df.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def train_test_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED,
                     test_fraction: float = TEST_FRACTION) -> DataFrame:
    return with_split(parsed_lines(spark, root).good, "line_no", seed, test_fraction) \
        .select("line_no", "split")


def corpus_counts(spark: SparkSession, root: str) -> DataFrame:
    parsed = with_split(parsed_lines(spark, root).parsed, "line_no")
    good = F.col("reason").isNull()
    agg = parsed.agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(good).alias("n_parsed"),
                     F.count_if(~good).alias("n_bad"),
                     F.count_if(good & (F.col("split") == "train")).alias("n_train"),
                     F.count_if(good & (F.col("split") == "test")).alias("n_test"))
    return agg.select("*", (100.0 * F.col("n_train") / F.col("n_parsed")).alias("pct_train"),
                      (100.0 * F.col("n_test") / F.col("n_parsed")).alias("pct_test"))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = parsed_lines(spark, root).good.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return with_category(counts, read_table(spark, root, "category_codes"), "label").select("label", "category", "n")


def sampled_category_counts(spark: SparkSession, root: str, fraction: float = 0.1,
                            seed: int = 10) -> DataFrame:
    sample = parsed_lines(spark, root).good.filter(md5_keep("line_no", fraction, seed))
    counts = sample.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    named = with_category(counts, read_table(spark, root, "category_codes"), "label")
    return named.select("label", "category", "n", (F.col("n") / F.lit(float(fraction))).alias("n_scaled"))


def char_trigram_features(spark: SparkSession, root: str) -> DataFrame:
    grams = parsed_lines(spark, root).good.select("line_no", F.explode(T.char_trigrams("text")).alias("gram"))
    return grams.groupBy("line_no", "gram").agg(F.count(F.lit(1)).cast("int").alias("n"))


def _training_terms(spark: SparkSession, root: str) -> DataFrame:
    terms = parsed_lines(spark, root).good.select("line_no", T.whitespace_tokens("text").alias("terms"))
    return without_stop_words(terms, "terms", load_stopwords(read_table(spark, root, "stop_words")), "line_no")


def hashed_term_freq(spark: SparkSession, root: str, num_features: int = 1000) -> DataFrame:
    """Per line and term: its count and its bucket in a ``num_features``-wide hashed space."""
    rows = _training_terms(spark, root).select("line_no", F.explode("terms").alias("term"))
    tf = rows.groupBy("line_no", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    return tf.withColumn("bucket", F.pmod(F.hash("term"), F.lit(num_features)).cast("int"))


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Long-form TF-IDF with ``idf = ln((N + 1) / (df + 1))`` over all parsed lines.

    Each term's frequency is joined to its rows; Spark splits the rows of a very
    common term over several tasks when it sees their size (adaptive skew join).
    """
    terms = _training_terms(spark, root)
    rows = terms.select("line_no", F.explode("terms").alias("term"))
    tf = rows.groupBy("line_no", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = terms.agg(F.count(F.lit(1))).scalar()
    idf = F.ln((n_docs + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return tf.join(df_, "term").select("line_no", "term", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("tfidf"))


# ----------------------------------------------------------------------------------------------
# Complaint classifier

_MODELS: dict[tuple[str, str, str], str] = {}
_MODEL_LOCK = threading.Lock()


def split_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lines = with_split(parsed_lines(spark, root).good, "line_no")
    return (lines.filter(F.col("split") == "train").drop("split"),
            lines.filter(F.col("split") == "test").drop("split"))


def fit_complaint_model(spark: SparkSession, root: str, **params):
    train, _ = split_lines(spark, root)
    stop = stop_word_list(read_table(spark, root, "stop_words"))
    return C.fit(train, LABEL_CODES, stop, **params)


def complaint_model_path(spark: SparkSession, root: str) -> str:
    """Path of the saved complaint classifier for ``root``; trains and saves it on first use."""
    key = (spark.sparkContext.applicationId, root, "complaint")
    with _MODEL_LOCK:
        if key not in _MODELS:
            path = new_run_dir(spark, "complaint-model")
            fit_complaint_model(spark, root).save(path)
            _MODELS[key] = path
        return _MODELS[key]


def load_complaint_model(spark: SparkSession, root: str) -> PipelineModel:
    return PipelineModel.load(complaint_model_path(spark, root))


def train_complaint_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the train lines, save, and report metrics of the saved model on the test lines."""
    train, test = split_lines(spark, root)
    parsed_lines(spark, root).bad.write.parquet(new_run_dir(spark, "training-quarantine"))
    model = load_complaint_model(spark, root)
    scored = C.predict(model, test, LABEL_CODES)
    metrics = {"n_train": float(train.count()), "n_test": float(test.count())}
    metrics.update(C.evaluate(scored, LABEL_CODES))
    return spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], "metric string, value double")


def evaluate_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of label against prediction on the test lines, all 16 code pairs."""
    _, test = split_lines(spark, root)
    scored = C.predict(load_complaint_model(spark, root), test, LABEL_CODES)
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, b) for a in LABEL_CODES for b in LABEL_CODES],
                                 "label double, prediction double")
    return grid.join(counts, ["label", "prediction"], "left") \
        .select("label", "prediction", F.coalesce("n", F.lit(0)).alias("n"))


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of a freshly fitted model and of its saved-and-reloaded copy, per test line."""
    _, test = split_lines(spark, root)
    model = fit_complaint_model(spark, root)
    path = new_run_dir(spark, "round-trip-model")
    model.save(path)
    reloaded = PipelineModel.load(path)
    before = C.predict(model, test, LABEL_CODES).select("line_no", F.col("prediction").alias("prediction_before"))
    after = C.predict(reloaded, test, LABEL_CODES).select("line_no", F.col("prediction").alias("prediction_after"))
    return before.join(after, "line_no")


def predict_category_names(spark: SparkSession, root: str) -> DataFrame:
    from aeropinion.plans.corpus import rated_docs
    docs = rated_docs(spark, root, "text")
    scored = C.predict(load_complaint_model(spark, root), docs, LABEL_CODES)
    return with_category(scored, read_table(spark, root, "category_codes"), "prediction") \
        .select("post_ref", "prediction", "category")


def enriched_posts(spark: SparkSession, root: str) -> DataFrame:
    """English brand posts with sentiment, cleaned plain-word text and predicted complaint code."""
    scored = english_brand_posts(spark, root)
    cleaned = scored.withColumn("text", T.keep_plain_words(T.strip_repost_prefix("text")))
    return C.predict(load_complaint_model(spark, root), cleaned, LABEL_CODES)


def classify_posts(spark: SparkSession, root: str) -> DataFrame:
    return enriched_posts(spark, root).select("status_id", "text", "prediction", "probability")


def enrich_posts_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the main enrichment job: one document per English brand post."""
    return enriched_posts(spark, root).select("status_id", "text", "sentiment", "prediction")


def opinion_by_category(spark: SparkSession, root: str) -> DataFrame:
    enriched = with_category(enriched_posts(spark, root), read_table(spark, root, "category_codes"), "prediction")
    return reports.opinion_counts(enriched, ("category",)).select(
        "brand", "sentiment", "category", "n_posts", "share")


def tune_classifier(spark: SparkSession, root: str, folds: int = 2,
                    num_features=(1000, 10_000, 100_000), min_doc_freq=(0, 10, 100)) -> DataFrame:
    """Grid search of hashed width and minimum document frequency by k-fold cross-validation.

    Folds come from the MD5 of the line number, so they are repeatable.  One
    row per grid point with its mean cross-validated accuracy; the chosen
    point carries the test accuracy of the tuned and untuned models and the gain.
    """
    train, test = split_lines(spark, root)
    stop = stop_word_list(read_table(spark, root, "stop_words"))
    fold = F.floor(md5_unit("line_no", 7) * folds).cast("int")
    rows = train.select(F.coalesce("text", F.lit("")).alias("text"),
                        C.label_index(F.col("label"), LABEL_CODES), fold.alias("fold")).persist()
    pipeline = C.build_pipeline(stop)
    hashing, idf = pipeline.getStages()[2], pipeline.getStages()[3]
    grid = (ParamGridBuilder().addGrid(hashing.numFeatures, list(num_features))
            .addGrid(idf.minDocFreq, list(min_doc_freq)).build())
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", metricName="accuracy")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol="fold", numFolds=folds, parallelism=2, seed=7)
    try:
        cv_model = cv.fit(rows)
    finally:
        rows.unpersist()
    best = int(max(range(len(grid)), key=lambda i: cv_model.avgMetrics[i]))
    tuned = C.evaluate(C.predict(cv_model.bestModel, test, LABEL_CODES), LABEL_CODES)["accuracy"]
    untuned_model = load_complaint_model(spark, root)
    untuned = C.evaluate(C.predict(untuned_model, test, LABEL_CODES), LABEL_CODES)["accuracy"]
    out = []
    for i, params in enumerate(grid):
        chosen = i == best
        out.append((int(params[hashing.numFeatures]), int(params[idf.minDocFreq]),
                    float(cv_model.avgMetrics[i]), chosen,
                    float(tuned) if chosen else None, float(untuned) if chosen else None,
                    float(tuned - untuned) if chosen else None))
    return spark.createDataFrame(out, "num_features int, min_doc_freq int, cv_accuracy double, "
                                      "chosen boolean, tuned_test_accuracy double, "
                                      "untuned_test_accuracy double, gain double")


def train_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The same text classifier fitted on the rated corpus's human sentiment labels."""
    from aeropinion.plans.corpus import rated_docs
    docs = rated_docs(spark, root, "sentiment", "text")
    rated = F.lower(T.trim_space("sentiment"))
    label = F.array_position(F.array(*[F.lit(s) for s in SENTIMENT_NAMES]), rated) - 1
    labelled = docs.select("post_ref", "text", label.cast("double").alias("label")) \
        .filter(F.col("label") >= 0)
    split = with_split(labelled, "post_ref")
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    stop = stop_word_list(read_table(spark, root, "stop_words"))
    model = C.fit(train, SENTIMENT_LABELS, stop)
    model.save(new_run_dir(spark, "sentiment-model"))
    metrics = {"n_train": float(train.count()), "n_test": float(test.count())}
    evaluated = C.evaluate(C.predict(model, test, SENTIMENT_LABELS), SENTIMENT_LABELS)
    metrics.update({k: evaluated[k] for k in ("accuracy", "weighted_f1")})
    return spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], "metric string, value double")


# ----------------------------------------------------------------------------------------------
# Checking SQL (DuckDB) for the exact training-file jobs

_PARSED_SQL = """fields AS (
  SELECT line_no, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM training_lines),
staged AS (
  SELECT line_no, line, f,
         TRY_CAST(regexp_replace(f[1], '^[" ]+|[" ]+$', '', 'g') AS DOUBLE) AS label FROM fields),
parsed AS (
  SELECT line_no, label,
         CASE WHEN len(f) >= 6 AND label IN (0, 2, 4, 6) THEN
           array_to_string(list_filter(string_split(array_to_string(f[6:], ' '), ' '),
                                       lambda t: regexp_full_match(t, '[A-Za-z0-9.]+')), ' ') END AS text,
         len(f) >= 6 AND coalesce(label IN (0, 2, 4, 6), false) AS good,
         ('0x' || substr(md5('12345:' || line_no::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.1 AS is_test
  FROM staged)"""

PARSE_TRAINING_LINES_SQL = "WITH " + _PARSED_SQL + "\nSELECT line_no, label, text FROM parsed WHERE good"

TRAIN_TEST_SPLIT_SQL = ("WITH " + _PARSED_SQL + "\nSELECT line_no, CASE WHEN is_test THEN 'test' "
                        "ELSE 'train' END AS split FROM parsed WHERE good")

CORPUS_COUNTS_SQL = "WITH " + _PARSED_SQL + """
SELECT count(*) AS n_lines, count(*) FILTER (WHERE good) AS n_parsed, count(*) FILTER (WHERE NOT good) AS n_bad,
       count(*) FILTER (WHERE good AND NOT is_test) AS n_train, count(*) FILTER (WHERE good AND is_test) AS n_test,
       100.0 * count(*) FILTER (WHERE good AND NOT is_test) / count(*) FILTER (WHERE good) AS pct_train,
       100.0 * count(*) FILTER (WHERE good AND is_test) / count(*) FILTER (WHERE good) AS pct_test
FROM parsed"""

CATEGORY_COUNTS_SQL = "WITH " + _PARSED_SQL + """
SELECT p.label, c.name AS category, count(*) AS n FROM parsed p LEFT JOIN category_codes c ON c.code = p.label
WHERE good GROUP BY 1, 2"""

SAMPLED_CATEGORY_COUNTS_SQL = "WITH " + _PARSED_SQL + """
SELECT p.label, c.name AS category, count(*) AS n, count(*) / 0.1 AS n_scaled
FROM parsed p LEFT JOIN category_codes c ON c.code = p.label
WHERE good AND ('0x' || substr(md5('10:' || line_no::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.1
GROUP BY 1, 2"""

CHAR_TRIGRAM_FEATURES_SQL = "WITH " + _PARSED_SQL + """
SELECT line_no, gram, count(*)::INTEGER AS n FROM (
  SELECT line_no, CASE WHEN length(text) < 3 THEN text ELSE substring(text, i, 3) END AS gram
  FROM parsed, range(1, greatest(length(text) - 2, 1) + 1) AS r(i)
  WHERE good AND length(text) > 0)
GROUP BY 1, 2"""

TF_IDF_SQL = "WITH " + _PARSED_SQL + """,
stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word FROM stop_words),
terms AS (SELECT line_no, unnest(list_filter(string_split_regex(lower(coalesce(text, '')), '\\s+'),
                                             lambda t: t <> '')) AS term FROM parsed WHERE good),
tf AS (SELECT line_no, term, count(*)::INTEGER AS tf FROM terms WHERE term NOT IN (SELECT word FROM stop)
       GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM parsed WHERE good)
SELECT tf.line_no, tf.term, tf.tf, ln((n.n + 1.0) / (df.df + 1.0)) AS idf, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tfidf
FROM tf JOIN df USING (term), n"""
