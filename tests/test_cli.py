"""The command line, run in-process on the session of the tests."""

import glob
import os

from cepflow.__main__ import main
from cepflow.plans.reports import postal_table
from conftest import data_root
from fixtures import release_archive


def test_postal_table_command(spark, tmp_folder):
    folder = os.path.join(data_root(), "sf0.001")
    assert main(["postal-table", "--tables", folder, "--output", f"{tmp_folder}/out"]) == 0
    (part,) = glob.glob(f"{tmp_folder}/out/part-*")
    with open(part, encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[0].startswith("CEP;LOGRADOURO;")
    assert len([x for x in lines[1:] if x]) == postal_table(spark, folder).count()


def test_archives_command_writes_one_text_per_archive(spark, tmp_folder):
    with open(f"{tmp_folder}/eDNE_Basico.zip", "wb") as fh:
        fh.write(release_archive())
    assert main(["archives", "--archives", tmp_folder, "--output", f"{tmp_folder}/out"]) == 0
    texts = glob.glob(f"{tmp_folder}/out/texts/*/part-*")
    assert len(texts) == 1
    with open(texts[0], encoding="utf-8") as fh:
        assert len([x for x in fh.read().split("\n")[1:] if x]) == 7
