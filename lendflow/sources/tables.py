"""Table names, declared schemas and the folder layout of the lending lake.

A lake root holds four layers::

    <root>/stage/<table>.parquet      raw extracts, one Parquet table per source
    <root>/curated/<table>            cleaned and derived tables
    <root>/samples/<table>            ten-row CSV samples for people to read
    <root>/release/<table>            tables for analysts, without personal data

Raw tables are addressed by their short names (``pagos``); the curated layer
uses the ``prestamos_`` names its consumers know.
"""

from __future__ import annotations

from pyspark.sql import types as T

BANKS = "bancos"
PLAZAS = "plazas"
BORROWERS = "destinatarios"
APPLICATIONS = "solicitudes"
DECISIONS = "solicitudes_procesadas"
PAYMENTS = "pagos"
# Borrower records as saved by the registration desk, delivered in monthly extracts.
BORROWER_EXTRACTS = "extractos_destinatarios"

RAW_TABLES = (BANKS, PLAZAS, BORROWERS, APPLICATIONS, DECISIONS, PAYMENTS)

# Curated name of each cleaned raw table.
CURATED_NAMES = {
    BANKS: "prestamos_bancos",
    PLAZAS: "prestamos_plaza",
    BORROWERS: "prestamos_destinatarios",
    APPLICATIONS: "prestamos_solicitudes",
    DECISIONS: "prestamos_solicitudes_procesadas",
    PAYMENTS: "prestamos_pagos",
}

BORROWERS_EXPANDED = "prestamos_destinatarios_expandida"
APPLICATIONS_EXPANDED = "prestamos_solicitudes_expandida"
PAYMENTS_TYPED = "prestamos_pagos_formato"
PRODUCT_RATES = "prestamos_productos_tasa"
LOAN_BOOK = "prestamos_cartera"
PEOPLE = "prestamos_personas"
RELEASED_APPLICATIONS = "solicitudes"
RELEASED_BORROWERS = "destinatarios"

STAGE = "stage"
CURATED = "curated"
SAMPLES = "samples"
RELEASE = "release"


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def schema_of(ddl: str) -> T.StructType:
    """A nullable ``StructType`` from ``'name type, name type'`` text."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


# Declared raw schemas, in delivery column order.
RAW_SCHEMAS = {
    BANKS: schema_of("digitos string, banco string"),
    PLAZAS: schema_of("digitos string, plaza string"),
    BORROWERS: schema_of(
        "id bigint, nombre string, direccion string, cp string, fecha_nacimiento string, "
        "empleo string, empleador string, correo string, banco bigint, plaza bigint, clabe bigint"
    ),
    APPLICATIONS: schema_of(
        "id bigint, fecha string, fecha_in string, fecha_lim string, monto bigint, "
        "producto string, taza double, descripcion string, fecha_pago string, solicitante string"
    ),
    DECISIONS: schema_of(
        "fecha_aprobado string, fecha_solicitud string, fecha_limite string, "
        "monto_solicitado double, monto_aprobado double, solicitud_id bigint, respuesta boolean"
    ),
    PAYMENTS: schema_of(
        "folio bigint, fecha string, cantidad double, prestamo string, canal string, "
        "recibido timestamp_ntz"
    ),
}

# Source files that need special handling when read as CSV.
CSV_ENCODINGS = {PLAZAS: "cp850"}
MULTILINE_SOURCES = frozenset({BORROWERS})


def layer_path(root: str, layer: str, name: str) -> str:
    """Folder of one table in one layer of a lake root."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def raw_path(root: str, name: str) -> str:
    """Parquet path of a raw table in a folder of raw extracts."""
    return f"{root.rstrip('/')}/{name}.parquet"
