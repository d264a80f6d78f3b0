"""Schemas of the registry tables, in the order the delimited files bind them."""

from __future__ import annotations

from pyspark.sql import types as T

# Company records: id, legal name, legal-form code, role code of the
# responsible person, share capital (32-bit float), size code.
COMPANY_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("cnpj", T.StringType()),
    ("razao_social", T.StringType()),
    ("natureza_juridica", T.IntegerType()),
    ("qualificacao_responsavel", T.IntegerType()),
    ("capital_social", T.FloatType()),
    ("cod_porte", T.StringType()),
)

# Partner records: company id, partner type, name, document, role code.
PARTNER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("cnpj", T.StringType()),
    ("tipo_socio", T.IntegerType()),
    ("nome_socio", T.StringType()),
    ("documento_socio", T.StringType()),
    ("codigo_qualificacao_socio", T.StringType()),
)

COMPANY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in COMPANY_FIELDS])
PARTNER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PARTNER_FIELDS])

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("cnpj", T.StringType(), True),
        T.StructField("qtde_socios", T.LongType(), False),
        T.StructField("flag_socio_estrangeiro", T.BooleanType(), False),
        T.StructField("doc_alvo", T.BooleanType(), False),
    ]
)

# Inbox listing, as produced by the binaryFile source (renamed) or a stored listing.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Bronze snapshot files and their raw lines.
BRONZE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
    ]
)
BRONZE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.BinaryType(), False),
    ]
)

CATEGORIES = ("empresas", "socio")
