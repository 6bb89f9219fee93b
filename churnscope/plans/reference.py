"""Reference SQL: independent statements of what the jobs return, for testing.

Each ``sql/<job>.sql`` states one job's result in plain SQL (DuckDB dialect) over
views named ``plans``, ``accounts``, ``subscriptions`` and ``subscription_changes``,
with the job's default parameters. They use straightforward joins and predicates
instead of the month-range rewrites the Spark jobs rely on, so agreement between
the two is a real check. Shared definitions (the clean rows, the merged current
subscriptions, declared NOT NULL counts) live in their own files and are
spliced in where a statement names them in braces.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_PARTS = {"clean_rows", "current_subscriptions", "not_null_counts"}


def _part(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """The reference statement for job ``name`` with shared definitions filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    clean = _part("clean_rows")
    current = _part("current_subscriptions")
    text = text.replace("{current_clean_rows}", current + ",\n" + clean.replace("{source}", "current_subs"))
    text = text.replace("{clean_rows}", clean.replace("{source}", "subscriptions"))
    text = text.replace("{current_subscriptions}", current)
    text = text.replace("{not_null_counts}", _part("not_null_counts"))
    return text


def reference_queries() -> dict[str, str]:
    """All reference statements by job name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in _PARTS}
