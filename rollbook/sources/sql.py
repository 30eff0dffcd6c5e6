"""What the CSV queries return, stated independently in DuckDB's SQL. The tests compare the two."""

from rollbook.schema import MEMBER_COLUMNS, MEMBER_SCHEMA

COLUMNS = ", ".join(MEMBER_COLUMNS)

_FIELDS = """list_transform(
    regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _data_fields(lines: str) -> str:
    return f"(SELECT *, {_FIELDS} AS fields FROM {lines} WHERE line_no <> 1 AND trim(raw_line, ' ') <> '')"


def _header_fields(lines: str) -> str:
    return f"(SELECT file_name, {_FIELDS} AS names FROM {lines} WHERE line_no = 1 AND trim(raw_line, ' ') <> '')"


def _cast_field_sql(field: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"nullif({field}, '')"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {sql_type}) END"


def parsed_lines_sql(lines: str) -> str:
    """A subquery with the member columns, ``wrong_count`` and ``bad_number`` of a table's data lines."""
    values, unreadable = [], []
    for position, column in enumerate(MEMBER_SCHEMA, start=1):
        field = f"fields[{position}]"
        value = _cast_field_sql(field, column.dataType.simpleString())
        values.append(f"{value} AS {column.name}")
        unreadable.append(f"(coalesce({field}, '') <> '' AND {value} IS NULL)")
    return f"""(
        SELECT file_name, line_no, fields, {", ".join(values)},
               len(fields) <> 11 AS wrong_count, {" OR ".join(unreadable)} AS bad_number
        FROM {_data_fields(lines)})"""


def normalize_text_sql(text: str) -> str:
    """The expression for text without surrounding spaces and with A to Z in lower case."""
    return f"translate(trim({text}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


CSV_READ_TYPED = f"""
SELECT file_name, {COLUMNS}, wrong_count OR bad_number AS malformed FROM {parsed_lines_sql("export_lines")}"""

TYPE_OF_CELLS = f"""CASE count(cell)
    WHEN 0 THEN 'string'
    WHEN count({_cast_field_sql("cell", "int")}) THEN 'int'
    WHEN count({_cast_field_sql("cell", "bigint")}) THEN 'bigint'
    WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?([0-9]+[.]?|[0-9]*[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
    ELSE 'string'
END"""

CSV_INFER_TYPES = f"""
WITH headers AS (
    SELECT file_name, generate_subscripts(names, 1) AS field_no, unnest(names) AS header
    FROM {_header_fields("legacy_lines")}
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS field_no, nullif(unnest(fields), '') AS cell
    FROM {_data_fields("legacy_lines")}
)
SELECT file_name, field_no::INT AS field_no, trim(header, ' ') AS column_name,
       {TYPE_OF_CELLS} AS inferred_type, count(cell) AS filled
FROM headers LEFT JOIN cells USING (file_name, field_no)
GROUP BY file_name, field_no, header"""

_VALUES_BY_NAME = ", ".join(
    _cast_field_sql(
        f"fields[list_position(names, '{column.name}')]", column.dataType.simpleString()
    )
    + f" AS {column.name}"
    for column in MEMBER_SCHEMA
)

_LEGACY_HEADERS = f"""(
    SELECT file_name, list_transform(names, lambda n: {normalize_text_sql("n")}) AS names FROM {_header_fields("legacy_lines")})"""

LEGACY_ROWS = f"""(
    SELECT file_name, line_no, {_VALUES_BY_NAME}, nullif(fields[list_position(names, 'signature')], '') AS signature
    FROM {_data_fields("legacy_lines")} LEFT JOIN {_LEGACY_HEADERS} USING (file_name))"""

CSV_READ_BY_HEADER = f"SELECT file_name, {COLUMNS} FROM {LEGACY_ROWS}"

CSV_HEADER_DRIFT = f"""
WITH given AS (SELECT file_name, trim(unnest(names), ' ') AS column_name FROM {_header_fields("legacy_lines")}),
     needed AS (SELECT DISTINCT file_name, unnest({list(MEMBER_COLUMNS)}) AS column_name FROM legacy_lines)
SELECT *, 'missing' AS deviation FROM (FROM needed EXCEPT SELECT file_name, {normalize_text_sql("column_name")} FROM given)
UNION
SELECT *, 'unknown' FROM given WHERE {normalize_text_sql("column_name")} NOT IN {("", *MEMBER_COLUMNS)}"""
