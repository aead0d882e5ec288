"""DuckDB reference queries that define each job's expected output for the tests.

Each query is named after its job and lives in the ``sql`` folder next to it. Queries favour obvious
correctness over performance. They may select from other reference queries by name, and use the
macros below as ``$name(column)``.
"""

import re
from collections.abc import Mapping
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
_WORD_DELIMITER_CHARS = _WHITESPACE_CHARS + r"""\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-"""
SQL_MACROS = {
    "strip": f"regexp_replace(ARG, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')",
    "title": (
        f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN "
        f"regexp_extract_all(ARG, '[^{_WORD_DELIMITER_CHARS}]*[{_WORD_DELIMITER_CHARS}]?')], '')"
    ),
    "day": (
        "CASE WHEN ARG NOT LIKE '0000%' THEN "
        r"try_cast(regexp_extract(ARG, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) END"
    ),
    "money": "try_cast(ARG::VARCHAR AS DECIMAL(38, 9))",
    "billionths": "replace(ARG::VARCHAR, '.', '')::HUGEINT",
    "from_billionths": "(ARG::DECIMAL(38, 0) * 0.000000001)::DECIMAL(38, 9)",
    "key_text": "coalesce(ARG::VARCHAR, '_dbt_utils_surrogate_key_null_')",
    "key": "md5(coalesce(ARG::VARCHAR, '_dbt_utils_surrogate_key_null_'))",
    "in_calendar": "(year(ARG) BETWEEN 2020 AND 2024)",
    "month": "strftime(ARG, '%Y-%m')",
    "stayed": "(ARG IN ('Checked In', 'Checked Out'))",
}


def find_spec_files(*folders: Path) -> dict[str, Path]:
    """Map query names to the SQL files under ``folders``, which defaults to this package."""
    return {
        path.stem: path
        for folder in folders or [PACKAGE_DIR]
        for path in folder.rglob("*.sql")
    }


def build_standalone_sql(name: str, specs: Mapping[str, Path] | None = None) -> str:
    """Build a query that needs only the source tables by inlining its dependencies as CTEs."""
    spec_files, ctes = specs or find_spec_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = spec_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in spec_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\$(\w+)\(([\w.]+)\)",
            lambda match: SQL_MACROS[match[1]].replace("ARG", match[2]),
            sql,
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
