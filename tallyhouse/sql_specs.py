"""Reference implementations of each job as plain DuckDB SQL over the input tables.

The statements live in ``sql`` folders next to the jobs. They are written for clarity, not speed, share no code
with the jobs, and provide the expected results in tests. A statement may reference any other by its file name, and
use the ``as_money(column)``, ``as_integer``, ``as_date`` and ``as_time`` macros to parse strings. One that
starts with ``-- After ingestion at <stamp>`` sees the raw tables with the landing files appended.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from tallyhouse.contract import DATASETS

# The validation regex and target SQL type for each parsing macro.
_TYPE_PATTERNS = {
    "money": ("-?[0-9]+([.][0-9]+)?", "DECIMAL(18, 4)"),
    "integer": ("-?[0-9]{1,9}", "INTEGER"),
    "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
    "time": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z",
        "TIMESTAMP",
    ),
}


def _reading(call: re.Match) -> str:
    (pattern, data_type), column = _TYPE_PATTERNS[call[1]], call[2]
    is_parsable = (
        f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000-%'"
    )
    return f"if({is_parsable}, TRY_CAST({column} AS {data_type}), NULL)"


@cache
def _load_statements() -> dict[str, str]:
    macro_pattern = re.compile(rf"\bas_({'|'.join(_TYPE_PATTERNS)})\(([^()]+)\)")
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {
        path.stem: macro_pattern.sub(_reading, path.read_text(encoding="utf-8"))
        for path in files
    }


def has_spec(name: str) -> bool:
    return name in _load_statements()


def get_spec(name: str) -> str:
    """Return the named statement as executable SQL, with its dependencies resolved."""
    statement = _load_statements()[name]
    ingestion_match = re.match(r"-- After ingestion at (\S+)", statement)
    return (
        _after_ingestion(with_ctes(statement), ingestion_match[1])
        if ingestion_match
        else with_ctes(statement)
    )


def with_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(_load_statements()[name])
            pending += dependencies[name]
    ctes = ",\n".join(map(_definition, TopologicalSorter(dependencies).static_order()))
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def arrived_rows_sql(dataset: Dataset, ingested_at: str) -> str:
    """Build a query for a dataset's raw rows in ``arrivals``, which holds the result of ``ingested_records``."""
    fields = ", ".join(
        f"fields[{index}]" for index in range(1, len(dataset.columns) + 1)
    )
    return f"""
        SELECT {fields}, if(rescued, 'rescued', NULL), source_file, '{ingested_at}'
        FROM arrivals WHERE dataset = '{dataset.name}'"""


def _after_ingestion(statement: str, ingested_at: str) -> str:
    """Wrap a statement so that it reads the raw tables with the valid landing files appended."""
    raw_ctes = (
        f"raw_{dataset.name} AS (FROM main.raw_{dataset.name} UNION ALL {arrived_rows_sql(dataset, ingested_at)})"
        for dataset in DATASETS
    )
    return f"WITH arrivals AS ({get_spec('ingested_records')}), {', '.join(raw_ctes)}\nSELECT * FROM ({statement})"


def _definition(name: str) -> str:
    """Build a CTE. Materialise ``DISTINCT ON``, or DuckDB may push a join filter below it and change which row is kept."""
    statement = _load_statements()[name]
    return f"{name} AS {'MATERIALIZED ' if 'DISTINCT ON' in statement else ''}(\n{statement})"


def _find_dependencies(statement: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", statement)) & _load_statements().keys()
    )
