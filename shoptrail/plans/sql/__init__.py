"""Reference implementations of the plans in DuckDB SQL, one file per plan.

The queries expect a UTC session with a view for each input table. They favour clarity over
performance, and the tests use them to verify the plans' output.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def load(name: str) -> str:
    """Load a query, replacing each ``-- include NAME`` with the named shared SQL fragment."""
    query = (resources.files(__name__) / f"{name}.sql").read_text("utf-8")
    return re.sub(r"-- include (\w+)", lambda match: load(f"shared/{match[1]}"), query)
