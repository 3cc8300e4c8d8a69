"""Hand-derived rows of a tiny release, through every entry path: extract
folders (CRLF, CR, final terminator), nested ZIP archives, both modes."""

import datetime as dt
from collections import Counter

import pytest

from cepflow.layouts import POSTAL_COLUMNS
from cepflow.plans.archives import (archive_postal_tables_from, archive_report, package_files,
                                    stored_package_files, write_archive_tables)
from cepflow.plans.extracts import extract_inventory_from, extract_postal_tables_from
from fixtures import (CLEAN_ROWS, COMPAT_ROWS, FILE_SCHEMA, FILES, encode, extract_rows,
                      release_archive, zip_bytes)


def rows_of(df, drop_first=True):
    out = df.collect()
    return Counter(tuple(r)[1:] if drop_first else tuple(r) for r in out)


@pytest.mark.parametrize("terminator,final", [("\r\n", False), ("\r\n", True), ("\r", False),
                                              ("\r", True)])
def test_extract_clean_rows(spark, terminator, final):
    files = spark.createDataFrame(extract_rows("dne/x/lote_1", terminator, final), FILE_SCHEMA)
    got = extract_postal_tables_from(files)
    assert got.columns == ["extract", *POSTAL_COLUMNS]
    assert rows_of(got) == Counter(CLEAN_ROWS)


def test_extract_compat_rows(spark):
    files = spark.createDataFrame(extract_rows("dne/x/lote_1"), FILE_SCHEMA)
    assert rows_of(extract_postal_tables_from(files, mode="compat")) == Counter(COMPAT_ROWS)


def test_extracts_do_not_mix_ids(spark):
    rows = extract_rows("dne/a/lote_1") + extract_rows("dne/bairro-sul/lote_2")
    got = extract_postal_tables_from(spark.createDataFrame(rows, FILE_SCHEMA))
    by_extract = Counter(r["extract"] for r in got.collect())
    assert by_extract == {"dne/a/lote_1": 7, "dne/bairro-sul/lote_2": 7}


def test_incomplete_extract_gives_no_rows_and_is_reported(spark):
    rows = [r for r in extract_rows("dne/x/lote_1") if "LOG_BAIRRO" not in r[0]
            or "Outro" in r[0]]
    files = spark.createDataFrame(rows, FILE_SCHEMA)
    assert extract_postal_tables_from(files).count() == 0
    inv = extract_inventory_from(files).collect()
    assert [(r.extract, r.neighbourhood_files, r.complete) for r in inv] == [
        ("dne/x/lote_1", 0, False)]


def test_extract_inventory_counts(spark):
    files = spark.createDataFrame(extract_rows("dne/x/lote_1"), FILE_SCHEMA)
    (r,) = extract_inventory_from(files).collect()
    # LOG_OUTRO.TXT, Outro/LOG_BAIRRO.TXT and LEIAME.TXT are other files.
    assert (r.locality_files, r.neighbourhood_files, r.street_files, r.other_files,
            r.complete) == (1, 1, 2, 3, True)


def _archives(spark, blobs):
    when = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(f"dne/arquivos/{i}.zip", when, len(b), bytearray(b)) for i, b in enumerate(blobs)],
        FILE_SCHEMA)


def test_archive_rows_both_modes(spark):
    archives = _archives(spark, [release_archive()])
    assert rows_of(archive_postal_tables_from(archives)) == Counter(CLEAN_ROWS)
    assert rows_of(archive_postal_tables_from(archives, mode="compat")) == Counter(COMPAT_ROWS)


def test_archive_inventory_statuses(spark):
    good = release_archive()
    # Deliberately broken archives, made up for the test.
    truncated = good[: len(good) // 2]
    no_package = zip_bytes({"LEIAME.TXT": b"x", "Pacote_1.zip": zip_bytes({"a": b"b"})})
    missing = zip_bytes({"eDNE_Basico_0001.zip": zip_bytes({
        "Delimitado/LOG_LOCALIDADE.TXT": b"1@SP@A@@1@M@@A@1"})})
    archives = _archives(spark, [good, truncated, no_package, missing])
    got = {r.archive: (r.package, r.status, r.missing) for r in archive_report(package_files(archives)).collect()}
    assert got == {
        "dne/arquivos/0.zip": ("eDNE_Basico_2601.zip", "ok", []),
        "dne/arquivos/1.zip": (None, "unreadable", ["locality", "neighbourhood", "street"]),
        "dne/arquivos/2.zip": (None, "no_package", ["locality", "neighbourhood", "street"]),
        "dne/arquivos/3.zip": ("eDNE_Basico_0001.zip", "missing_table", ["neighbourhood", "street"]),
    }
    assert {r.archive for r in archive_postal_tables_from(archives).collect()} == {
        "dne/arquivos/0.zip"}


@pytest.mark.parametrize("mode,expected", [("clean", CLEAN_ROWS), ("compat", COMPAT_ROWS)])
def test_one_damaged_state_file_fails_its_archive(spark, tmp_folder, mode, expected):
    """The second archive's street file for SP is damaged on purpose."""
    package = bytearray(zip_bytes({name: encode(lines) for name, lines in FILES.items()}))
    at = package.index(b"LOG_LOGRADOURO_SP.TXT") + len("LOG_LOGRADOURO_SP.TXT")
    package[at:at + 20] = b"\xff" * 20
    archives = _archives(spark, [release_archive(), zip_bytes({"eDNE_Basico_1.zip": bytes(package)})])
    for _ in range(2):  # a second run replaces the first
        run = write_archive_tables(package_files(archives), tmp_folder, mode=mode)
    assert {r.archive for r in run.rows.collect()} == {"dne/arquivos/0.zip"}
    assert rows_of(run.rows) == Counter(expected)
    (problem,) = run.problems.collect()
    assert (problem.archive, problem.status, problem.damaged) == (
        "dne/arquivos/1.zip", "unreadable", ["Delimitado/LOG_LOGRADOURO_SP.TXT"])


def test_archive_from_a_storage_folder(spark, tmp_folder):
    from cepflow.sources.storage import stored_files
    with open(f"{tmp_folder}/eDNE_Basico.zip", "wb") as fh:
        fh.write(release_archive("\r"))
    archives = stored_files(spark, tmp_folder, glob="*.zip")
    assert rows_of(archive_postal_tables_from(archives)) == Counter(CLEAN_ROWS)


def test_archives_read_by_member_from_storage(spark, tmp_folder):
    """Names with blanks and signs, a truncated archive, and one without a package."""
    from pyspark.sql import functions as F

    from cepflow.sources.storage import list_stored_files, stored_files
    good = release_archive()
    for name, blob in (("a b%20+é.zip", good), ("cut.zip", good[:-50]), ("none.zip", zip_bytes({"x": b"y"}))):
        with open(f"{tmp_folder}/{name}", "wb") as fh:
            fh.write(blob)
    by_member = stored_package_files(list_stored_files(spark, tmp_folder, glob="*.zip"))
    whole = package_files(stored_files(spark, tmp_folder, glob="*.zip"))
    assert sorted(map(str, by_member.collect())) == sorted(map(str, whole.collect()))
    ids = by_member.where("member IS NOT NULL").select(F.spark_partition_id()).distinct()
    assert ids.count() > 1
    assert [r.status for r in archive_report(by_member).orderBy("archive").collect()] == ["ok", "unreadable", "no_package"]
