"""Approximate and sampled queries against exact answers and their bounds."""

import math
import os
from collections import Counter

from cepflow.plans import reports
from conftest import data_root
from helpers import duckdb_rows, spark_rows


def test_distinct_cep_estimates_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    exact = dict(duckdb_rows(reports.EXACT_DISTINCT_CEPS_PER_STATE_SQL, folder).keys())
    got = {r.ufe_sg: r.ceps_estimate for r in
           reports.approx_distinct_ceps_per_state(spark, folder).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n + 1e-9, state


def test_sample_is_a_sub_multiset_within_binomial_bounds(spark):
    folder = os.path.join(data_root(), "sf0.1")
    full = spark_rows(reports.postal_table(spark, folder))
    sample = spark_rows(reports.sample_postal_rows_per_state(spark, folder))
    assert not (sample - full)
    per_state = Counter()
    for row, k in full.items():
        per_state[row[-1]] += k
    kept = Counter()
    for row, k in sample.items():
        kept[row[-1]] += k
    for state, n in per_state.items():
        assert abs(kept[state] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, state
