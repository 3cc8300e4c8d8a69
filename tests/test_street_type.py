"""The street-type model beats the majority type on held-out lines."""

import os

from pyspark.sql import functions as F

from cepflow.operators.street_type import _typed, fit_street_type_model, predict_types
from cepflow.sources.tables import streets
from conftest import data_root


def test_held_out_accuracy_beats_majority(spark):
    typed = _typed(streets(spark, os.path.join(data_root(), "sf0.1")))
    labelled = typed.where(F.col("type_key").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=7)
    model = fit_street_type_model(train)
    scored = predict_types(model, test)
    accuracy = scored.select(F.avg((F.col("predicted_key") == F.col("type_key"))
                                   .cast("double"))).first()[0]
    majority = (test.groupBy("type_key").count().orderBy(F.desc("count")).first()["count"]
                / test.count())
    assert accuracy > majority


def test_accuracy_report_per_state(spark):
    from cepflow.operators.street_type import street_type_accuracy
    report = street_type_accuracy(streets(spark, os.path.join(data_root(), "sf0.1"))).collect()
    assert len(report) > 20
    total = sum(r.lines for r in report)
    model = sum(r.accuracy * r.lines for r in report) / total
    baseline = sum(r.baseline * r.lines for r in report) / total
    assert 0 <= baseline < model <= 1


def test_accuracy_report_does_not_start_from_the_streets_again(spark):
    from cepflow.operators.street_type import street_type_accuracy
    report = street_type_accuracy(streets(spark, os.path.join(data_root(), "sf0.01")))
    assert not any("street_records" in path for path in report.inputFiles())
