"""Load the reference SQL that defines each job's expected output.

Each job has a minimal DuckDB query in its package's ``sql`` folder. These queries use global windows,
self-joins and recursion where the job needs a more scalable approach. They document the expected
output, and the tests compare the jobs against them. No job runs this SQL.
"""

import re
from collections.abc import Iterable
from pathlib import Path

# Macros that parse and validate exported strings. Queries call them as functions of one column.
_MACROS = {
    "read_integer": "CASE WHEN regexp_full_match($, ' *[+-]?[0-9]+ *') THEN TRY_CAST($ AS BIGINT) END",
    "read_price": (
        r"CASE WHEN regexp_full_match($, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST($ AS DECIMAL(12, 2)) END"
    ),
    "read_date": (
        "CASE WHEN regexp_full_match($, '(?s) *[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)? *')"
        " AND NOT starts_with(ltrim($, ' '), '0000')"
        " THEN TRY_CAST(regexp_extract(trim($, ' ') || '-1-1', '^[0-9]+-[0-9]+-[0-9]+') AS DATE) END"
    ),
    "read_time": (
        "CASE WHEN NOT starts_with(ltrim($, ' '), '0000') THEN TRY_CAST(regexp_extract($,"
        " '^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2})', 1) AS TIMESTAMP) END"
    ),
    "well_formed": "coalesce(regexp_full_match($, '[0-9]+_[0-9]+'), false)",
    "game_prefix": (
        "CASE WHEN regexp_full_match($, '[0-9]+_[0-9]+') THEN TRY_CAST(split_part($, '_', 1) AS BIGINT) END"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def load_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Return ``name`` as a single query over the landing tables, with its dependencies inlined as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    paths = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in paths and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _MACRO_CALL_PATTERN.sub(
            lambda match: _MACROS[match[1]].replace("$", match[2]), sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
