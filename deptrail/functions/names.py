"""Library and package name handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The display name reserved for manifests without a usable name.
UNKNOWN = "unknown"

# The vertex key that is never reported as a library.
NULL_KEY = "null"


def name_key(name) -> Column:
    """Graph identity of a name: lower-cased, spaces and hyphens removed.

    `Foo-Bar`, `foo bar` and `foobar` share one key.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.translate(F.lower(col), " -", "")


def split_search(q: str) -> list[str]:
    """Split a comma-separated search string into trimmed, non-empty ids, once each."""
    seen: list[str] = []
    for part in q.split(","):
        part = part.strip()
        if part and part not in seen:
            seen.append(part)
    return seen
