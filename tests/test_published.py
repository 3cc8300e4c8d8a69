"""Published texts read back, with fields over several lines and small splits.  All
rows are made up for the tests."""

import random

import pytest
from pyspark.errors import PySparkException

from cepflow.sources import published
from cepflow.sources.published import read_published
from cepflow.sources.sink import write_delimited

SCHEMA = "a string, b string, n bigint"


@pytest.mark.parametrize("split", ["128m", "300"])
@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize("block", [3, published.BLOCK_LINES])
def test_what_was_written_is_read_back(spark, tmp_folder, monkeypatch, split, header, block):
    monkeypatch.setattr(published, "BLOCK_LINES", block)
    rnd = random.Random(1)
    values = [None, "x", " outer ", "NA", "007", 'say "x"', "a;b", "two\nlines", "\n\n", 'q"\n";', "cr\rx", "é日", "long " * 100 + "\n;" * 9]
    rows = [(rnd.choice(values), rnd.choice(values), rnd.choice([None, 5, -12])) for _ in range(400)]
    write_delimited(spark.createDataFrame(rows, SCHEMA), tmp_folder, single_file=True, header=header)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = read_published(spark, tmp_folder, SCHEMA, header=header)
        assert sorted(map(str, found.rows.collect())) == sorted(f"Row(a={a!r}, b={b!r}, n={n})" for a, b, n in rows)
        assert found.skipped.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_own_headers_and_bad_records(spark, tmp_folder):
    for name, text in (("one.csv", 'a;n;b\nx;1;y\nx;1;y;z\n"p;\nq"\n'), ("two.csv", 'n;other;a\n2;o;v\n')):
        with open(f"{tmp_folder}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    found = read_published(spark, tmp_folder, SCHEMA)
    assert sorted(map(tuple, found.rows.collect()), key=str) == [("p;\nq", None, None), ("v", None, 2), ("x", "y", 1)]
    (bad,) = found.skipped.collect()
    assert bad.path.endswith("one.csv") and (bad.record, bad.fields) == ("x;1;y;z", 4)
    with pytest.raises(PySparkException, match="one.csv: x;1;y;z"):
        read_published(spark, tmp_folder, SCHEMA, bad_lines="fail").rows.collect()
    with pytest.raises(ValueError):
        read_published(spark, tmp_folder, SCHEMA, bad_lines="warn")


def test_lines_are_not_sorted_to_find_the_header(spark, tmp_folder):
    with open(f"{tmp_folder}/one.csv", "w", encoding="utf-8") as file:
        file.write("a;b\n" + "x;y\n" * 50)
    found = read_published(spark, tmp_folder, SCHEMA)
    for part in (found.rows, found.skipped):
        assert "SortAggregate" not in part._jdf.queryExecution().executedPlan().toString()
    assert found.rows.count() == 50
