"""Fixed knowledge about the postal extracts: file layouts, patterns, codes.

Everything else in the library takes column names and dialects as
parameters; only this module and ``plans.postal`` know about addresses.
"""

from __future__ import annotations

# Field order of the three delimited files (no header line in the files).
LOCALITY_COLUMNS = [
    "loc_nu", "ufe_sg", "loc_no", "cep", "loc_in_sit", "loc_in_tipo_loc",
    "loc_nu_sub", "loc_no_abrev", "mun_nu",
]
NEIGHBOURHOOD_COLUMNS = ["bai_nu", "ufe_sg", "loc_nu", "bai_no", "bai_no_abrev"]
STREET_COLUMNS = [
    "log_nu", "ufe_sg", "loc_nu", "bai_nu_ini", "bai_nu_fim", "log_no",
    "log_complemento", "cep", "tlo_tx", "log_sta_tlo", "log_no_abrev",
]

KIND_LOCALITY = "locality"
KIND_NEIGHBOURHOOD = "neighbourhood"
KIND_STREET = "street"
LAYOUTS = {
    KIND_LOCALITY: LOCALITY_COLUMNS,
    KIND_NEIGHBOURHOOD: NEIGHBOURHOOD_COLUMNS,
    KIND_STREET: STREET_COLUMNS,
}

# Name patterns of the release: the versioned inner package, and the three
# kinds of data file. Both are matched at the start of the name only.
PACKAGE_PATTERN = r".*eDNE_Basico_\d+\.zip"
DATA_FILE_PATTERN = (r"(.*LOG_LOCALIDADE\.TXT)|(.*LOG_LOGRADOURO_[A-Z]{2}\.TXT)"
                     r"|(.*LOG_BAIRRO\.TXT)")
DATA_FOLDER = "Delimitado"

# Routing: the upper-cased base name is tested in this order, first hit wins.
ROUTING = [("LOCALIDADE", KIND_LOCALITY), ("BAIRRO", KIND_NEIGHBOURHOOD),
           ("LOGRADOURO", KIND_STREET)]

# Dialect of the delimited files.
FIELD_SEPARATOR = "@"
RECORD_TERMINATOR = "\r"
SOURCE_ENCODING = "ISO-8859-1"

# One-letter locality types and their names.
LOCALITY_TYPES = {"M": "MUNICIPIO", "D": "DISTRITO", "P": "POVOADO"}

# Default missing-value tokens of the pandas CSV reader, which the original
# tool applied implicitly to every cell.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Columns of the postal table, in output order.
POSTAL_COLUMNS = [
    "CEP", "LOGRADOURO", "COMPLEMENTO_LOGRADOURO", "NOME_BAIRRO",
    "NOME_LOCALIDADE", "DESC_LOCALIDADE", "MUNICIPIO_IBGE", "UF",
]

# Working names used while building the postal table.
NEIGHBOURHOOD_RENAMES = {"bai_nu": "COD_BAIRRO", "loc_nu": "COD_LOCALIDADE",
                         "bai_no": "NOME_BAIRRO"}

# Street columns the postal table needs, in the original tool's order.
STREET_PROJECTION = ["cep", "log_complemento", "ufe_sg", "log_nu", "bai_nu_ini",
                     "loc_nu"]
