"""DuckDB expressions that restate the cleaning rules, for the reference SQL of each job.

The jobs themselves never run this SQL. Each job module keeps, beside its
code, SQL constants that state what the job returns over the raw tables
(registered as views under their own names), and the tests compare the two.
"""

from __future__ import annotations

ACUTE = "áéíóúÁÉÍÓÚ"
PLAIN = "aeiouAEIOU"
TITLE_LIST = "'Ing.', 'Dr.', 'Sr(a).', 'Lic.', 'Mtro.'"


def fold(x: str) -> str:
    return f"translate({x}, '{ACUTE}', '{PLAIN}')"


def untitle(x: str) -> str:
    first = f"split_part({x}, ' ', 1)"
    return f"(CASE WHEN {first} IN ({TITLE_LIST}) THEN substr({x}, length({first}) + 2) ELSE {x} END)"


def product_key(x: str) -> str:
    return f"lower(trim({fold(x)}, ' '))"


def person_key(x: str) -> str:
    key = f"lower(trim({untitle(fold(x))}, ' '))"
    return f"nullif({key}, '')"


def strict_int(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)"


def strict_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END)"


def strict_float(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match({t}, 'NaN|[+-]?Infinity') THEN try_cast({t} AS FLOAT) END)"
    )


def double_to_int(x: str) -> str:
    return f"(CASE WHEN trunc({x}) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc({x}) AS INTEGER) END)"


def long_to_int(x: str) -> str:
    return f"(CASE WHEN {x} BETWEEN -2147483648 AND 2147483647 THEN CAST({x} AS INTEGER) END)"


def loan_id(x: str) -> str:
    return strict_int(f"replace(replace({x}, '[', ''), ']', '')")


def last_segment(x: str) -> str:
    return f"trim(string_split({x}, ',')[-1], ' ')"


def drop_last_segment(x: str) -> str:
    tail = f"string_split({x}, ',')[-1]"
    return f"coalesce(CASE WHEN contains({x}, ',') THEN left({x}, length({x}) - length({tail}) - 1) END, '')"


# One row per folio with the typed fields most payment reports use.
DISTINCT_PAYMENTS_CTE = f"""
distinct_payments AS (
    SELECT folio,
           any_value(fecha) AS fecha,
           any_value(cantidad) AS cantidad,
           any_value(prestamo) AS prestamo,
           any_value(canal) AS canal,
           any_value(recibido) AS recibido,
           {loan_id('any_value(prestamo)')} AS loan_id,
           {strict_date('any_value(fecha)')} AS paid_on
    FROM pagos
    GROUP BY folio
)"""

CURATED_APPLICATIONS_EXPR = f"""
    SELECT id AS ID, fecha AS FECHA, fecha_in AS FECHA_IN, fecha_lim AS FECHA_LIM, monto AS MONTO,
           {fold('producto')} AS PRODUCTO, taza AS TAZA, {strict_float('descripcion')} AS DESCRIPCION,
           fecha_pago AS FECHA_PAGO, {fold('solicitante')} AS SOLICITANTE
    FROM solicitudes"""

APPLICATIONS_EXPANDED_EXPR = f"""
    SELECT {strict_date('d.fecha_aprobado')} AS FECHA_APROBADO,
           {strict_date('d.fecha_solicitud')} AS FECHA_SOLICITUD,
           {strict_date('d.fecha_limite')} AS FECHA_LIMITE,
           {double_to_int('d.monto_solicitado')} AS MONTO_SOLICITADO,
           CAST(d.monto_aprobado AS FLOAT) AS MONTO_APROBADO,
           {long_to_int('d.solicitud_id')} AS SOLICITUD_ID,
           {fold('a.producto')} AS PRODUCTO,
           CAST(a.taza AS FLOAT) AS TASA,
           {untitle(fold('a.solicitante'))} AS NOMBRE_SOLICITANTE
    FROM solicitudes_procesadas d LEFT JOIN solicitudes a ON d.solicitud_id = a.id"""

PLAZA_NAMES_EXPR = f"""
    SELECT {strict_int("replace(digitos, '''', '')")} AS ID_PLAZA,
           CASE WHEN bool_or(plaza IS NULL) THEN NULL
                ELSE min({fold("replace(plaza, '''', '')")}) END AS NOMBRE_PLAZA
    FROM plazas
    GROUP BY 1"""

REPAIRED_BANK = (
    f"replace(replace(replace(replace(replace(banco, '''', ''), 'BAJ{chr(0xFFFD)}O', 'BAJÍO'), "
    f"'VALU{chr(0xFFFD)}', 'VALUÉ'), '{chr(0xFFFD)}NICA', 'ÚNICA'), 'CONSULTOR{chr(0xFFFD)}A', 'CONSULTORÍA')"
)

REPAIRED_BANKS_EXPR = f"""
    SELECT {strict_int("replace(digitos, '''', '')")} AS code, {REPAIRED_BANK} AS banco
    FROM bancos"""

BANK_NAMES_EXPR = f"""
    SELECT {strict_int("replace(digitos, '''', '')")} AS code, {fold(REPAIRED_BANK)} AS BANCO
    FROM bancos"""

BORROWERS_EXPANDED_EXPR = f"""
    SELECT {long_to_int('b.id')} AS ID_SOLICITANTE,
           {untitle(fold("replace(b.nombre, chr(10), '')"))} AS NOMBRE_SOLICITANTE,
           {drop_last_segment(fold("replace(b.direccion, chr(10), '')"))} AS DIRECCION,
           {last_segment(fold("replace(b.direccion, chr(10), '')"))} AS ESTADO,
           b.cp AS CP, b.fecha_nacimiento AS FECHA_NACIMIENTO, b.correo AS CORREO,
           {long_to_int('b.plaza')} AS ID_PLAZA, p.NOMBRE_PLAZA,
           {long_to_int('b.banco')} AS ID_BANCO,
           k.BANCO AS NOMBRE_BANCO, b.clabe AS CLABE
    FROM destinatarios b
    LEFT JOIN ({BANK_NAMES_EXPR}) k ON {long_to_int('b.banco')} = k.code
    LEFT JOIN ({PLAZA_NAMES_EXPR}) p ON {long_to_int('b.plaza')} = p.ID_PLAZA"""
