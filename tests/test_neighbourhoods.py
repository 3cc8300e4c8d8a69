"""Neighbourhoods filled in from nearby codes."""

import os

import pytest

from cepflow.plans import neighbourhoods
from conftest import data_root
from helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filled_neighbourhoods_match_check_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(neighbourhoods.fill_missing_neighbourhoods(spark, folder),
                     neighbourhoods.FILL_MISSING_NEIGHBOURHOODS_SQL, folder)


def test_neighbours_are_found_across_blocks_of_codes(spark):
    names = spark.createDataFrame([("1", "1", "Sé"), ("2", "1", "Luz"), ("3", "1", "Luz"), ("3", "1", "Brás"), ("4", "1", None)],
                                  "bai_nu string, loc_nu string, bai_no string")
    rows = [("a", "01000000", "1"), ("b", "01500000", None), ("c", "02000000", "9"), ("d", "03000000", "1"), ("e", "03000000", "4"),
            ("f", "03000001", None), ("g", "03000002", "2"), ("h", "03000003", None), ("i", "03000004", "3"), ("j", "03000004", None),
            ("k", "09000000", None), ("l", None, None), ("b", "01500000", None)]
    streets = spark.createDataFrame([(i, "1", c, b) for i, c, b in rows] + [("m", "2", "01500000", None), ("n", None, "01500000", None)],
                                    "log_nu string, loc_nu string, cep string, bai_nu_ini string")
    got = {r.log_nu: (r.NOME_BAIRRO, r.source) for r in neighbourhoods.fill_neighbourhoods(streets, names).collect()}
    nothing = (None, None)
    assert got == {"b": ("Sé", "between"), "c": ("Sé", "between"), "e": ("Sé", "code"), "f": nothing, "h": nothing,
                   "j": nothing, "k": nothing, "m": nothing}
    assert neighbourhoods.fill_neighbourhoods(streets.limit(0), names).count() == 0
