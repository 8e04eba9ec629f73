"""DuckDB reference queries for the named jobs.

Each file is the simplest query for a result, with no regard for scale, and the tests compare
the Spark job against it. ``_shared.sql`` defines the shared CTEs. Surrogate keys for new
dimension members are implementation-specific, so files named ``<job>_members`` or ``<job>_rows``
define the expected result without them.
"""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the available reference queries."""
    filenames = (path.name for path in files(__name__).iterdir())
    return sorted(
        n.removesuffix(".sql") for n in filenames if n.endswith(".sql") and n[0] != "_"
    )


def load_query(name: str) -> str:
    """Load a complete query that reads from views named after the data directory's tables."""
    return with_shared_ctes((files(__name__) / f"{name}.sql").read_text("utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{(files(__name__) / '_shared.sql').read_text('utf-8')}SELECT * FROM (\n{query})"
