"""Predicting a missing street type (Rua, Avenida, ...) from the street name.

A Spark ML pipeline: the name is accent-folded and lower-cased and split
into words; the short name's leading token (which abbreviates the type, as
in 'R Paineiras' or 'T Quelcaão') is added as one more term; the terms are
hashed into counts and a multinomial Naive Bayes model is fitted on the
street lines that do have a type.  Fitting is one distributed
aggregation of term counts per type, so it scales with the street table; the
model itself is a (types x hashed terms) matrix, small and bounded by the
number of hash buckets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import ACCENT_FOLD, clean_newlines, strip_white_space
from ..session import written_once
from ..sources import tables
from .joins import bounded_broadcast

HASH_BUCKETS = 1 << 16


def _typed(streets: DataFrame) -> DataFrame:
    """Distinct street lines with the normalised type key and the model's
    terms (folded name words and the short name's leading token)."""
    t = strip_white_space("tlo_tx")
    base = (streets.select("log_nu", "log_no", "log_no_abrev", "tlo_tx").distinct()
            .withColumn("_name", clean_newlines(F.coalesce(F.col("log_no"), F.lit("")))))
    folded = ACCENT_FOLD.apply(base, "_name", "_folded")
    words = F.filter(F.split(F.lower("_folded"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    short = F.lower(F.regexp_extract(F.coalesce(F.col("log_no_abrev"), F.lit("")),
                                     r"^\s*(\S+)\s", 1))
    terms = F.when(short != "", F.concat(words, F.array(F.concat(F.lit("short:"), short))))
    return (folded.withColumn("type_key", F.when(t != "", F.upper(t)))
            .withColumn("words", F.coalesce(terms, words)).drop("_name", "_folded"))


def type_display_names(streets: DataFrame) -> DataFrame:
    """Per normalised type, its most frequent spelling (ties: smallest)."""
    spelled = (_typed(streets).where(F.col("type_key").isNotNull())
               .select("type_key", strip_white_space("tlo_tx").alias("spelling"))
               .groupBy("type_key", "spelling").count())
    w = Window.partitionBy("type_key").orderBy(F.desc("count"), F.asc("spelling"))
    return (spelled.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("type_key", "spelling"))


def fit_street_type_model(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit on rows with ``words`` and ``type_key``; the returned model maps
    ``words`` to ``predicted_key`` and needs no label column."""
    indexer = StringIndexer(inputCol="type_key", outputCol="label",
                            handleInvalid="skip").fit(labelled)
    features = [HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_BUCKETS)]
    bayes = Pipeline(stages=[*features, NaiveBayes(
        featuresCol="features", labelCol="label", smoothing=smoothing,
        modelType="multinomial")]).fit(indexer.transform(labelled))
    return PipelineModel(stages=[*bayes.stages, IndexToString(
        inputCol="prediction", outputCol="predicted_key", labels=indexer.labels)])


def predict_types(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_key`` and ``confidence`` (the top class probability)."""
    scored = model.transform(rows)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def infer_street_types(streets: DataFrame) -> DataFrame:
    """For every street line without a type: its id, name, predicted type
    (in its most common spelling) and the model's confidence."""
    typed = _typed(streets)
    labelled = typed.where(F.col("type_key").isNotNull())
    model = fit_street_type_model(labelled)
    missing = typed.where(F.col("type_key").isNull()).drop("type_key")
    names = bounded_broadcast(type_display_names(streets))
    return (predict_types(model, missing)
            .join(names, F.col("predicted_key") == F.col("type_key"), "left")
            .select("log_nu", "log_no", F.col("spelling").alias("predicted_type"),
                    "confidence"))


def infer_street_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted types of the stored street lines that lack one."""
    return infer_street_types(tables.streets(spark, folder))


def street_type_accuracy(streets: DataFrame, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out quality of the street-type model per state.

    The typed street lines are split at random (``holdout`` for testing,
    with a fixed seed); the model is fitted on the rest.  Per state: test
    lines, the model's accuracy on them, and the accuracy of always guessing
    the state's most common type in the training lines, the baseline the
    model must beat."""
    typed = _typed(streets)
    states = streets.select("log_nu", "ufe_sg").distinct()
    labelled = typed.where(F.col("type_key").isNotNull()).join(states, "log_nu")
    # Fitting reads its rows several times; each part is split off and written once.
    train, test = (written_once(part.select("ufe_sg", "type_key", "words"), "typed-lines")
                   for part in labelled.randomSplit([1.0 - holdout, holdout], seed=seed))
    model = fit_street_type_model(train)
    common = (train.groupBy("ufe_sg", "type_key").count()
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("ufe_sg").orderBy(F.desc("count"), F.asc("type_key"))))
              .where("_r = 1").select("ufe_sg", F.col("type_key").alias("common_key")))
    scored = predict_types(model, test).join(common, "ufe_sg", "left")
    hit = (F.col("predicted_key") == F.col("type_key")).cast("double")
    base = F.coalesce((F.col("common_key") == F.col("type_key")).cast("double"), F.lit(0.0))
    return scored.groupBy("ufe_sg").agg(F.count(F.lit(1)).alias("lines"),
                                        F.avg(hit).alias("accuracy"),
                                        F.avg(base).alias("baseline"))


def street_type_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the street-type model per state of the stored lines."""
    return street_type_accuracy(tables.streets(spark, folder))
