"""Small invented extract files, written by the tests in the original
dialect: ISO-8859-1, '@' separators, '"' quoting, CR or CRLF terminators."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

LOCALITY_LINES = [
    "1@SP@São Exemplo@@1@M@@S Exemplo@3500001",
    "2@SP@Vila Nova@@1@D@1@V Nova@",
    "3@RJ@Poço Fundo@28000000@0@P@@P Fundo@",
    "4@RJ@Lugar Ímpar@@1@X@@L Ímpar@3300004",
]
NEIGHBOURHOOD_LINES = [
    "10@SP@1@Centro@Ctr",
    "11@SP@2@Jardim Açaí@Jd Açaí",
    "12@RJ@4@Praia@Pr",
]
STREET_RJ_LINES = [
    '200@RJ@4@12@@do Mar@"bloco ""A"" @ 2"@20010000@Avenida@S@Av do Mar',
    "201@RJ@99@98@@Órfã@@20020000@Rua@S@R Órfã",
    "202@RJ@4@10@@Cruzada@@@Rua@S@R Cruzada",
]
STREET_SP_LINES = [
    "100@SP@1@10@@das Flores@- lado ímpar@01001000@Praça@S@Pç das Flores",
    "101@SP@2@11@@Um@@01002000@Rua@N@R Um",
    "101@SP@2@11@@Um@@01002000@Rua@N@R Um",
    "102@SP@1@@@Sem Tipo@km 1; fundos@01003000@@S@Sem Tipo",
    "103@SP@1@10@@Longa@@01004000@Rua@S@R Longa@extra",
    "104@SP@1@10@@Curta@NA@01005000",
]

FILES = {
    "Delimitado/LOG_LOCALIDADE.TXT": LOCALITY_LINES,
    "Delimitado/LOG_BAIRRO.TXT": NEIGHBOURHOOD_LINES,
    "Delimitado/LOG_LOGRADOURO_RJ.TXT": STREET_RJ_LINES,
    "Delimitado/LOG_LOGRADOURO_SP.TXT": STREET_SP_LINES,
    # Decoys: a name that matches no pattern, and a data name in another folder.
    "Delimitado/LOG_OUTRO.TXT": ["x@y"],
    "Outro/LOG_BAIRRO.TXT": ["99@SP@1@Falso@F"],
}

CLEAN_ROWS = [
    ("20010000", "Avenida do Mar", 'bloco "A" @ 2', "Praia", "Lugar Ímpar", None, 3300004, "RJ"),
    ("20020000", "Rua Órfã", None, None, None, None, None, "RJ"),
    (None, "Rua Cruzada", None, "Centro", "Lugar Ímpar", None, 3300004, "RJ"),
    ("01001000", "Praça das Flores", "- lado ímpar", "Centro", "São Exemplo", "MUNICIPIO",
     3500001, "SP"),
    ("01002000", "Rua Um", None, "Jardim Açaí", "Vila Nova", "DISTRITO", None, "SP"),
    ("01003000", "Sem Tipo", "km 1; fundos", None, "São Exemplo", "MUNICIPIO", 3500001, "SP"),
    ("01005000", "Curta", "NA", "Centro", "São Exemplo", "MUNICIPIO", 3500001, "SP"),
]

COMPAT_ROWS = [
    (20010000, "Avenida do Mar", 'bloco "A" @ 2', "Praia", "Lugar Ímpar", "nan", 3300004, "RJ"),
    (20020000, "Rua Órfã", "0", None, None, None, None, "RJ"),
    (None, "Rua Cruzada", "0", "Centro", "Lugar Ímpar", "nan", 3300004, "RJ"),
    (1001000, "Praça das Flores", "- lado ímpar", "Centro", "São Exemplo", "MUNICIPIO",
     3500001, "SP"),
    (1002000, "Rua Um", "0", "Jardim Açaí", "Vila Nova", "DISTRITO", None, "SP"),
    (1002000, "Rua Um", "0", "Jardim Açaí", "Vila Nova", "DISTRITO", None, "SP"),
    (1003000, "nan Sem Tipo", "km 1; fundos", None, "São Exemplo", "MUNICIPIO", 3500001, "SP"),
    (1005000, "nan Curta", "0", "Centro", "São Exemplo", "MUNICIPIO", 3500001, "SP"),
]


def encode(lines: list[str], terminator: str = "\r\n", final: bool = False) -> bytes:
    text = terminator.join(lines) + (terminator if final else "")
    return text.encode("iso-8859-1")


def extract_rows(prefix: str, terminator: str = "\r\n", final: bool = False,
                 files: dict[str, list[str]] = FILES) -> list[tuple]:
    when = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = []
    for name, lines in files.items():
        blob = encode(lines, terminator, final)
        rows.append((f"{prefix}/{name}", when, len(blob), bytearray(blob)))
    rows.append((f"{prefix}/LEIAME.TXT", when, 5, bytearray(b"leia\r")))
    return rows


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, blob in members.items():
            z.writestr(name, blob)
    return buf.getvalue()


def release_archive(terminator: str = "\r\n") -> bytes:
    """Outer ZIP holding the versioned package and a later, partial one."""
    package = zip_bytes({name: encode(lines, terminator) for name, lines in FILES.items()})
    fragment = zip_bytes({"Delimitado/LOG_LOCALIDADE.TXT": encode(LOCALITY_LINES[:1])})
    return zip_bytes({"LEIAME.TXT": b"leia", "eDNE_Basico_2601.zip": package,
                      "eDNE_Basico_2602.zip": fragment})


FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
