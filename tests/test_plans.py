"""Physical plans: no Python on the hot path, no nested-loop joins, pruned
and pushed-down scans, results independent of partitioning."""

import os

from pyspark.sql import functions as F

from cepflow.functions import parse_id
from cepflow.plans.postal import build_postal_table
from cepflow.sources import tables
from conftest import data_root
from helpers import spark_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def inputs(spark, scale="sf0.01"):
    folder = os.path.join(data_root(), scale)
    return (tables.streets(spark, folder), tables.neighbourhoods(spark, folder),
            tables.localities(spark, folder))


def test_postal_table_plan_is_jvm_only_and_broadcasts_dimensions(spark):
    plan = plan_of(build_postal_table(*inputs(spark)))
    assert "EvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
    assert plan.count("BroadcastHashJoin") == 2


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(build_postal_table(*inputs(spark)))
    assert "log_sta_tlo" not in plan and "bai_nu_fim" not in plan
    assert "loc_nu_sub" not in plan and "bai_no_abrev" not in plan


def test_filter_is_pushed_to_the_scan(spark):
    s, _, _ = inputs(spark)
    plan = plan_of(s.where(F.col("ufe_sg") == "SP").select("log_nu"))
    assert "PushedFilters: [IsNotNull(ufe_sg), EqualTo(ufe_sg,SP)]" in plan


def test_large_dimension_falls_back_to_shuffle_join(spark):
    s, n, l_ = inputs(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = build_postal_table(s, n, l_, max_broadcast_rows=10)
        plan = plan_of(df)
        assert "BroadcastHashJoin" not in plan
        assert spark_rows(df) == spark_rows(build_postal_table(s, n, l_))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_result_independent_of_partitioning_and_repeats(spark):
    s, n, l_ = inputs(spark)
    base = spark_rows(build_postal_table(s, n, l_))
    doubled = build_postal_table(s.union(s).repartition(13), n.union(n).repartition(3),
                                 l_.repartition(2))
    assert spark_rows(doubled) == base


def test_compat_keeps_street_count_with_unique_keys(spark):
    s, n, l_ = inputs(spark)
    n1 = (n.withColumn("_k", parse_id("bai_nu")).where(F.col("_k").isNotNull())
          .dropDuplicates(["_k"]).drop("_k"))
    l1 = (l_.withColumn("_k", parse_id("loc_nu")).where(F.col("_k").isNotNull())
          .dropDuplicates(["_k"]).drop("_k"))
    compat = build_postal_table(s, n1, l1, mode="compat")
    assert compat.count() == s.count()
