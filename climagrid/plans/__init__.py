"""Jobs over a folder of tables: each is ``job(spark, tables_dir) -> DataFrame``.

Some jobs have a reference SQL text beside them (``<job>.sql``, DuckDB dialect,
over views named after the tables) that states the same result independently;
the test suite compares the two.  ``{other_job}`` in such a text stands for the
text of another job, in brackets.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the job ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"({reference_sql(m[1])})", text)


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL text."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
