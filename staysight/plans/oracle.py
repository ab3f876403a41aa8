"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file beside this module computes one query over the raw tables,
registered as views under their table names. Queries over cleaned bookings
read a ``cleaned`` relation, which :func:`reference_sql` prepends as a CTE.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """Complete SQL of a query; a ``cleaned`` relation is provided when it reads one."""
    body = _read(name)
    if name == "cleaned_bookings":
        return body
    # A query over the split reads the split's own statement in place of {split}.
    body = body.replace("{split}", _read("stratified_split"))
    needs = []
    if "cleaned" in body.replace("cleaned_bookings", ""):
        needs.append(f"cleaned AS ({_read('cleaned_bookings')})")
    if not needs:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ", ".join(needs) + ", " + body[5:]
    return "WITH " + ", ".join(needs) + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
