"""Reference SQL of the models, for DuckDB, used to test the Spark jobs.

Each model has its own statement in ``sql/<model>.sql``: one SELECT over raw
tables (as views named after them) or over other models by name, listed on
its ``-- reads:`` line. ``compose(name)`` prefixes a model with the models it
reads, as CTEs in dependency order, giving one runnable statement. Corrected
variants replace the models that have a corrected form
(``sql/<model>_corrected.sql``) under the same name.

Rounded ratios are written in integer arithmetic,
``sign(n) * sign(d) * ((2 * s * abs(n) + abs(d)) // (2 * abs(d))) / s``, so
both engines round the exact value half away from zero.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Reports that read the corrected models.
ALWAYS_CORRECTED = frozenset({"rfm_segment_summary"})

# Models whose corrected form reads the legacy models.
CORRECTED_ALONE = frozenset({"fct_order_features"})


def _load() -> tuple[dict[str, str], dict[str, tuple[str, ...]]]:
    sql: dict[str, str] = {}
    depends: dict[str, tuple[str, ...]] = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        lines = path.read_text().splitlines()
        reads = next(line for line in lines if line.startswith("-- reads:"))
        names = reads.removeprefix("-- reads:").strip()
        depends[path.stem] = (
            () if names == "raw tables only" else tuple(n.strip() for n in names.split(","))
        )
        sql[path.stem] = "\n".join(line for line in lines if not line.startswith("--")).strip()
    return sql, depends


SQL, DEPENDS = _load()


def _build_all_marts_sql() -> str:
    from marketlens.plans.lineage import MART_MODELS

    return " UNION ALL ".join(
        f"SELECT '{m}' AS mart_name, (SELECT count(*) FROM ({compose(m)})) AS row_count"
        for m in MART_MODELS
    )


def _check_mart_grains_sql() -> str:
    from marketlens.operators.grains import MART_GRAINS

    return " UNION ALL ".join(
        f"SELECT '{m}' AS mart_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS grain_count, "
        f"count(*) FILTER (n > 1) AS repeated_count, count(*) FILTER (n > 1) = 0 AS passed "
        f"FROM (SELECT count(*) AS n FROM ({compose(m)}) GROUP BY {', '.join(grain)})"
        for m, grain in MART_GRAINS.items()
    )


def compose(name: str, corrected: bool = False) -> str:
    """One runnable statement for ``name``: its dependencies as CTEs, then itself.

    With ``corrected`` (or a ``*_corrected`` name), models that have a
    corrected form are replaced by it under their plain name.
    """
    if name == "build_all_marts":
        return _build_all_marts_sql()
    if name == "check_mart_grains":
        return _check_mart_grains_sql()
    if name in ALWAYS_CORRECTED:
        corrected = True
    if name.endswith("_corrected"):
        corrected = True
        name = name[: -len("_corrected")]

    def variant(n: str) -> str:
        wanted = corrected and (n == name or name not in CORRECTED_ALONE)
        return f"{n}_corrected" if wanted and f"{n}_corrected" in SQL else n

    def body(n: str) -> str:
        text = SQL[variant(n)]
        # A statement with its own CTEs is nested as a subquery.
        return f"SELECT * FROM (\n{text}\n)" if text.startswith("WITH") else text

    order: list[str] = []

    def visit(n: str) -> None:
        for d in DEPENDS[variant(n)]:
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{body(n)}\n)" for n in order[:-1]]
    final = body(name)
    if not ctes:
        return final
    return "WITH " + ",\n".join(ctes) + "\n" + final
