"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` beside the jobs computes the same result as the job of that
name straight from the stored tables, registered as views under their table
names. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``; ``{other}`` in it stands for the text of another job."""
    text = resources.files("stridespark.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda found: reference_sql(found[1]), text)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("stridespark.plans").iterdir()
        if p.name.endswith(".sql")
    )
