"""The code directory and code suggestions."""

import os
from collections import defaultdict

import pytest

from cepflow.plans import directory
from cepflow.plans.reports import postal_table
from conftest import data_root
from helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggestions_match_check_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(directory.missed_code_suggestions(spark, folder), directory.MISSED_CODE_SUGGESTIONS_SQL, folder)


def test_suggestions_for_made_up_codes(spark):
    codes = spark.createDataFrame([("01001000",), ("10010000",), ("01001001",)], "cep string")
    typed = ["1001000", "0100100", "010010000", "01001010", "01001-002", "01001-002", "10100000", "x", None, "999"]
    lookups = spark.createDataFrame(list(enumerate(typed)), "lookup_id long, cep_text string")
    got = {(r.typed, r.suggestion): (r.lookups, r.popularity) for r in directory.suggest_codes(lookups, codes).collect()}
    assert got == {("0100100", "01001000"): (1, 1), ("0100100", "01001001"): (1, 0), ("010010000", "01001000"): (1, 1),
                   ("010010000", "10010000"): (1, 0), ("01001010", "01001000"): (1, 1), ("01001010", "01001001"): (1, 0),
                   ("01001002", "01001000"): (2, 1), ("01001002", "01001001"): (2, 0), ("10100000", "10010000"): (1, 0)}


def test_directory_holds_every_address_and_replaces_the_last(spark, tmp_folder):
    folder = os.path.join(data_root(), "odd")
    expected = defaultdict(set)
    for r in postal_table(spark, folder).where("CEP IS NOT NULL").collect():
        expected[r[0]].add(tuple(r)[1:])
    streets_only = {c: set(a) for c, a in expected.items()}
    localities = spark.read.parquet(f"{folder}/locality_records.parquet")
    built = directory.cep_directory(postal_table(spark, folder), localities)
    directory.publish_directory(built.limit(1), tmp_folder)
    directory.publish_directory(built, tmp_folder)
    got = {r.cep: [tuple(a) for a in r.addresses] for r in directory.read_directory(spark, tmp_folder).collect()}
    in_order = lambda a: [(v is not None, v) for v in a]
    for cep, addresses in got.items():
        assert addresses == sorted(set(addresses), key=in_order)
        assert set(addresses) - streets_only.get(cep, set()) <= {a for a in addresses if a[:3] == (None,) * 3}
        assert streets_only.get(cep, set()) <= set(addresses)
    assert set(streets_only) < set(got)
    some = sorted(got)[:3]
    few = directory.read_directory(spark, tmp_folder, some)
    assert {r.cep for r in few.collect()} == set(some)
    assert "PartitionFilters: [isnotnull(area" in few._jdf.queryExecution().toString()
