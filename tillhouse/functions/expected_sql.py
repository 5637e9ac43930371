"""DuckDB SQL fragments shared by the reference queries that define each job's expected output.

The tests run those queries on the same input tables and compare the results. The queries are written
for clarity and share no logic with the Spark code.
"""

EMAIL = r"'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'"


def clean_text(text: str) -> str:
    """Remove control characters, no-break spaces and U+00C2 encoding artefacts, then trim spaces."""
    return (
        rf"trim(regexp_replace({text}, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g'), ' ')"
    )


def is_email(text: str) -> str:
    """Check whether the text matches the accepted email format."""
    return f"regexp_full_match({text}, {EMAIL})"


def normalise_gender(text: str) -> str:
    """Normalise case-insensitive matches to ``Female`` or ``Male``; anything else becomes null."""
    return f"CASE lower({text}) WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' END"


def to_utc(timestamp: str) -> str:
    """Convert to a naive UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def at(timestamp: str) -> str:
    """Build a ``TIMESTAMPTZ`` literal from a UTC date or datetime string."""
    return (
        f"TIMESTAMPTZ '{timestamp if ':' in timestamp else f'{timestamp} 00:00:00'}+00'"
    )


def in_time_window(
    timestamp: str, start: str = "2021-07-06", end: str = "2021-07-07"
) -> str:
    """Check whether a timestamp is in ``[start, end)``. The defaults match the jobs' default window."""
    return f"({timestamp} >= {at(start)} AND {timestamp} < {at(end)})"


def cents(amount: str) -> str:
    """Convert a double amount to integer cents."""
    return f"round({amount} * 100)::BIGINT"


def union_all(queries) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
