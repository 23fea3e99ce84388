"""Reference SQL definitions of the queries, used to validate the Spark jobs with DuckDB.

Each package keeps its definitions in its ``sql`` folder. They favour obvious correctness over
performance, and one definition can include another with a ``${name}`` placeholder.
"""

import re
from pathlib import Path


def sql_definitions(*extra_roots: Path) -> dict[str, str]:
    """Return the fully expanded SQL of every definition, keyed by name.

    The SQL refers to tables by their own names. ``extra_roots`` are additional folders of
    packages whose definitions build on the library's.
    """
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(r"\$\{(\w+)\}", lambda match: expand(match[1]), templates[name])

    return {name: expand(name) for name in templates}
