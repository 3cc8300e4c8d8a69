"""Listing stored folders, selecting files, union of shards, reruns."""

import glob
import os

import pytest

from cepflow.sources import delimited, storage
from cepflow.sources.sink import write_delimited


def _touch(path, data=b"x"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_recursive_listing_and_missing_folder(spark, tmp_folder):
    _touch(f"{tmp_folder}/dne/a/Delimitado/LOG_BAIRRO.TXT")
    _touch(f"{tmp_folder}/dne/a/Delimitado/extra/LOG_LOGRADOURO_SP.TXT", b"12345")
    _touch(f"{tmp_folder}/dne/a/LEIAME.TXT")
    listed = storage.list_stored_files(spark, f"{tmp_folder}/dne")
    names = sorted(os.path.relpath(r.path.replace("file:", ""), tmp_folder)
                   for r in listed.collect())
    assert names == ["dne/a/Delimitado/LOG_BAIRRO.TXT",
                     "dne/a/Delimitado/extra/LOG_LOGRADOURO_SP.TXT", "dne/a/LEIAME.TXT"]
    assert storage.list_stored_files(spark, f"{tmp_folder}/nowhere").count() == 0
    with pytest.raises(Exception):
        storage.list_stored_files(spark, f"{tmp_folder}/nowhere", missing_ok=False)


def test_selection_is_anchored_and_case_sensitive(spark):
    paths = spark.createDataFrame(
        [("dne/x/Delimitado/LOG_BAIRRO.TXT",), ("dne/x/Delimitado/LOG_LOGRADOURO_SP.TXT.bak",),
         ("dne/x/Delimitado/log_bairro.txt",), ("dne/x/Delimitado/LOG_LOGRADOURO_S.TXT",),
         ("dne/bairro-sul/Delimitado/LOG_LOGRADOURO_RJ.TXT",)], "path string")
    routed = {r.path: r.kind for r in storage.route_files(paths).collect()}
    assert routed == {"dne/x/Delimitado/LOG_BAIRRO.TXT": "neighbourhood",
                      "dne/x/Delimitado/LOG_LOGRADOURO_SP.TXT.bak": "street",
                      "dne/bairro-sul/Delimitado/LOG_LOGRADOURO_RJ.TXT": "street"}
    with pytest.raises(FileNotFoundError):
        storage.select_data_files(paths.where("path like '%log_%'"), require_match=True)


def test_union_shards_aligns_by_name(spark):
    a = spark.createDataFrame([("1", "SP")], "log_nu string, ufe_sg string")
    b = spark.createDataFrame([("RJ", "2", "x")], "ufe_sg string, log_nu string, extra string")
    rows = sorted(tuple(r) for r in delimited.union_shards([a, b]).collect())
    assert rows == [("1", "SP", None), ("2", "RJ", "x")]


def test_rerun_replaces_output_without_leftovers(spark, tmp_folder):
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    out = f"{tmp_folder}/t"
    write_delimited(df, out, partition_by="k")
    first = sorted(glob.glob(f"{out}/**/part-*", recursive=True))
    write_delimited(df, out, partition_by="k")
    second = sorted(glob.glob(f"{out}/**/part-*", recursive=True))
    assert len(first) == len(second) == 2
    assert not glob.glob(f"{out}/_temporary*")
