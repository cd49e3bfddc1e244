"""Reference DuckDB SQL for the expected query results, kept simple and independent of the Spark code.

The tests compare each query with the file of the same name in ``sql/``. Statements reference the raw tables by
name. ``{{name}}`` inlines another statement from ``sql/`` or ``sql/parts/`` as a subquery, and each macro in
``SQL_MACROS`` can be called on a column like a function.
"""

import re
from importlib.resources import files

SQL_MACROS = {
    "first_word": r"nullif(regexp_extract(@, '[^\t-\r\x{85}\p{Z}]+'), '')",
    "unless_missing": """
        CASE WHEN @ NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN @ END
    """,
    "reais": r"""
        TRY_CAST(regexp_extract(replace(replace(replace(@, 'R$', ''), '.', ''), ',', '.'),
                                '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9.]*[0-9][0-9.]*)[\t-\r\x{85}\p{Z}]*$', 1)
                 AS DECIMAL(18, 2))
    """,
}

_SQL_FOLDER = files(__package__) / "sql"
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\((\w+)\)")


def has_reference_sql(query_name: str) -> bool:
    return (_SQL_FOLDER / f"{query_name}.sql").is_file()


def statement(name: str) -> str:
    """Return the named SQL statement with all subqueries and macros expanded."""
    folder = _SQL_FOLDER if has_reference_sql(name) else _SQL_FOLDER / "parts"
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    sql = _MACRO_CALL_PATTERN.sub(
        lambda match: SQL_MACROS[match[1]].strip().replace("@", match[2]), sql
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
