"""Comparisons of releases against plain Python over each release's set of rows."""

import os
from collections import defaultdict

import pytest

from cepflow.layouts import POSTAL_COLUMNS
from cepflow.plans import releases
from cepflow.plans.extracts import extract_data_files, release_postal_table
from cepflow.sources.tables import read_table
from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(spark, request):
    """(history, distinct rows by region and release, publication times, folder)."""
    folder = os.path.join(data_root(), request.param)
    files = read_table(spark, folder, "release_files")
    data = extract_data_files(files)
    rows = defaultdict(lambda: defaultdict(set))
    for r in release_postal_table(data, "extract", street_ids=True).collect():
        rows[r[0].rsplit("/", 1)[0]][r[0]].add(tuple(r)[1:])
    published = {r[0]: r[1] for r in data.groupBy("extract").agg({"modification_time": "max"}).collect()}
    return releases.release_history(files), rows, published, folder


def test_changes_turn_each_release_into_the_next(stored):
    history, rows, _, _ = stored
    expected = set()
    for region, by_release in rows.items():
        order = sorted(by_release)
        for old, new in zip(order, order[1:]):
            a, b = by_release[old], by_release[new]
            keys = [{r[:2] for r in side} for side in (a, b)]
            expected |= {(region, old, new, "changed_from" if r[:2] in keys[1] else "removed", *r) for r in a - b}
            expected |= {(region, old, new, "changed_to" if r[:2] in keys[0] else "added", *r) for r in b - a}
    changes = releases.release_changes(history)
    assert changes.columns == ["region", "from_release", "to_release", "change", "cod_logradouro", *POSTAL_COLUMNS]
    got = list(map(tuple, changes.collect()))
    assert len(got) == len(set(got)) and set(got) == expected
    assert {r[3] for r in got} == {"added", "removed", "changed_from", "changed_to"}


def test_history_gives_back_every_release(stored):
    history, rows, _, _ = stored
    periods = releases.address_history(history).collect()
    assert len(periods) == len(set(periods))
    for region, by_release in rows.items():
        for release, expected in by_release.items():
            valid = [tuple(p)[1:-2] for p in periods
                     if p.region == region and p.valid_from <= release and (p.valid_to is None or p.valid_to > release)]
            assert len(valid) == len(set(valid)) and set(valid) == expected


def test_release_without_a_kind_is_reported_and_interrupts_nothing(spark):
    """Three made-up releases; the second has no neighbourhood file."""
    from fixtures import FILE_SCHEMA, extract_rows
    files = [r for name in ("edne_1", "edne_2", "edne_3") for r in extract_rows(f"dne/x/{name}")
             if name != "edne_2" or "LOG_BAIRRO" not in r[0]]
    history = releases.release_history(spark.createDataFrame(files, FILE_SCHEMA))
    assert [tuple(r) for r in history.left_out.collect()] == [("dne/x", "dne/x/edne_2", ["neighbourhood"])]
    assert releases.release_changes(history).count() == 0
    assert {(r.valid_from, r.valid_to) for r in releases.address_history(history).collect()} == {("dne/x/edne_1", None)}
