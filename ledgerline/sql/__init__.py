"""Plain SQL statements of what each report computes, run by DuckDB in the tests.

Each ``<name>.sql`` file states one query's result over the raw tables (views named
``transactions_raw``, ``companies_raw``, ...).  Files may use the shared relations
``transactions_clean``, ``products_clean`` and ``users_combined``, which
:func:`load` prepends as common table expressions.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("transactions_clean", "products_clean", "users_combined", "daily_sales")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def load(name: str) -> str:
    """The statement of ``name`` with the shared relations it uses defined in front."""
    body = _text(name)
    needed: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for s in SHARED:
            if s in text and s not in needed:
                needed.add(s)
                pending.append(_text("_" + s))
    # SHARED lists every relation after the ones it uses.
    ctes = [f"{s} AS ({_text('_' + s)})" for s in SHARED if s in needed]
    if not ctes:
        return body
    head = "WITH " + ", ".join(ctes)
    if body[:5].upper() == "WITH ":
        return head + ", " + body[5:]
    return head + " " + body


def all_queries() -> dict[str, str]:
    names = sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: load(n) for n in names}
