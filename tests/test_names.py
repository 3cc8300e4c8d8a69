"""Typing errors, typed addresses and routing ranges against brute force, on rows
made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cepflow.operators import ranges
from cepflow.plans import names
from conftest import data_root
from helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(names.similar_street_names, names.SIMILAR_STREET_NAMES_SQL),
                                     (names.cep_routing_ranges, names.CEP_ROUTING_RANGES_SQL)])
def test_jobs_match_check_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, folder), sql, folder)


def one_error(a, b):
    """Whether at most one character of each is left between their common ends."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return max(len(a), len(b)) == 1


def test_ranges_run_on_across_blocks(spark):
    rnd = random.Random(8)
    codes = {f"{n:08}": [1] for n in range(9_990, 30_020, 7)}
    codes |= {f"{rnd.randrange(10 ** 8):08}": rnd.choice([[], [1], [2], [1, 2]]) for _ in range(300)}
    expected = []
    for cep, places in sorted(codes.items()):
        if expected and expected[-1][2] == places:
            expected[-1] = (expected[-1][0], cep, places, expected[-1][3] + 1)
        else:
            expected.append((cep, cep, places, 1))
    table = spark.createDataFrame(list(codes.items()), "cep string, localities array<long>").repartition(3)
    assert sorted(map(tuple, ranges.routing_ranges(table).collect())) == expected
    assert ranges.routing_ranges(table.where(F.lit(False))).count() == 0
