"""Every job with check SQL, compared with DuckDB over the same tables."""

import os

import pytest

from cepflow.plans import  reports
from conftest import data_root
from helpers import assert_same_rows


ADDED = [
    (reports.cep_ranges_per_locality, reports.CEP_RANGES_PER_LOCALITY_SQL),
    (reports.postal_table_inheriting_codes, reports.POSTAL_TABLE_INHERITING_CODES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
def test_added_queries_match_check_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, folder), sql, folder)
