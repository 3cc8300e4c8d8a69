"""Table-level readers against a plain-Python reading of the same bytes."""

import io
import os
import re
import zipfile
from collections import Counter

import duckdb
import pytest

from cepflow.layouts import LAYOUTS
from cepflow.plans import archives, extracts
from conftest import data_root
from helpers import spark_rows

DATA_FILE = re.compile(r"(.*LOG_LOCALIDADE\.TXT)|(.*LOG_LOGRADOURO_[A-Z]{2}\.TXT)|(.*LOG_BAIRRO\.TXT)")


def split_fields(record: str) -> list:
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, value = i + 1, []
            while j < n:
                if record[j] == '"' and j + 1 < n and record[j + 1] == '"':
                    value.append('"')
                    j += 2
                elif record[j] == '"':
                    break
                else:
                    value.append(record[j])
                    j += 1
            if j < n:
                end = record.find("@", j)
                end = n if end < 0 else end
                fields.append("".join(value) + record[j + 1:end])
                i = end
            else:
                end = record.find("@", i)
                end = n if end < 0 else end
                fields.append(record[i:end])
                i = end
        else:
            end = record.find("@", i)
            end = n if end < 0 else end
            fields.append(record[i:end])
            i = end
        if i >= n:
            return [f if f != "" else None for f in fields]
        i += 1
        if i == n:
            fields.append("")
            return [f if f != "" else None for f in fields]


def records(blob: bytes):
    pieces = blob.decode("iso-8859-1").split("\r")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    for number, piece in enumerate(pieces, start=1):
        rec = piece[1:] if piece.startswith("\n") else piece
        if rec:
            yield number, rec


def kind_of(name: str):
    upper = name.upper()
    for token, kind in (("LOCALIDADE", "locality"), ("BAIRRO", "neighbourhood"),
                        ("LOGRADOURO", "street")):
        if token in upper:
            return kind
    return None


def data_files(folder):
    con = duckdb.connect()
    path = os.path.join(folder, "extract_files.parquet")
    out = []
    for p, blob in con.execute(f"SELECT path, content FROM '{path}'").fetchall():
        if "/Delimitado/" not in p:
            continue
        extract, rest = p.split("/Delimitado/", 1)
        if "/" in rest or not DATA_FILE.match(rest):
            continue
        out.append((extract, p, rest, kind_of(rest), bytes(blob)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_readers_match_plain_python(spark, scale):
    folder = os.path.join(data_root(), scale)
    shards, bad, counts, localities = Counter(), Counter(), Counter(), Counter()
    for extract, path, name, kind, blob in data_files(folder):
        width = len(LAYOUTS[kind])
        kept = dropped = 0
        for number, rec in records(blob):
            fields = split_fields(rec)
            if len(fields) > width:
                bad[(path, number, rec, len(fields))] += 1
                dropped += 1
                continue
            kept += 1
            padded = tuple(fields + [None] * (width - len(fields)))
            if kind == "street":
                shards[(extract, name) + padded] += 1
            if path.endswith("/Delimitado/LOG_LOCALIDADE.TXT"):
                localities[(path,) + padded] += 1
        counts[(extract, path, kind, kept, dropped)] += 1
    assert spark_rows(extracts.street_shards(spark, folder)) == shards
    assert spark_rows(extracts.bad_records(spark, folder)) == bad
    assert spark_rows(extracts.ingest_counts(spark, folder)) == counts
    assert spark_rows(extracts.read_locality_files(spark, folder)) == localities


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_members_match_zipfile(spark, scale):
    folder = os.path.join(data_root(), scale)
    con = duckdb.connect()
    path = os.path.join(folder, "postal_archives.parquet")
    want = Counter()
    for archive, blob in con.execute(f"SELECT path, content FROM '{path}'").fetchall():
        try:
            z = zipfile.ZipFile(io.BytesIO(bytes(blob)))
        except zipfile.BadZipFile:
            continue
        for info in z.infolist():
            want[(archive, info.filename, info.file_size, z.read(info))] += 1
    assert spark_rows(archives.expand_stored_archives(spark, folder)) == want
