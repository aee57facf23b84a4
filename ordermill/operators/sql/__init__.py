"""Reference SQL stating what several reports return, one `.sql` file per report.

Each file is plain SQL over the order tables, registered as views under their
own names (`stored_facts`, `landed_orders`, ...). The tests run it in DuckDB
and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Report name -> SQL text, for every `.sql` file beside this module."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return dict(sorted(out.items()))
