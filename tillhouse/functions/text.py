"""Column expressions for cleaning, matching and formatting text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
)

# Removed during cleaning: control characters, no-break spaces and the U+00C2 left by double encoding.
UNWANTED_CHARS_PATTERN = r"[\p{Cc}\xA0\xC2]"

# Email formats accepted by the warehouse and by the lenient load, respectively.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
LENIENT_EMAIL_PATTERN = r"[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?"

GENDERS = ("Female", "Male")


def clean(
    text: Column | str,
    pattern: str = UNWANTED_CHARS_PATTERN,
    max_length: int | None = None,
) -> Column:
    """Remove all matches of ``pattern``, trim spaces, then truncate to ``max_length`` characters."""
    return truncate(trim(regexp_replace(text, pattern, "")), max_length)


def truncate(text: Column, max_length: int | None) -> Column:
    """Truncate text to ``max_length`` characters; ``None`` means no limit."""
    return text if max_length is None else substring(text, 1, max_length)


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``$``, ``\\z`` rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def is_email(text: Column | str) -> Column:
    """Check whether the text matches the accepted email format. Returns null for null input."""
    return matches(text, EMAIL_PATTERN)


def spelled_gender(text: Column | str) -> Column:
    """Normalise ASCII case-insensitive matches to ``Female`` or ``Male``; anything else becomes null."""
    return coalesce(
        *[when(matches(text, f"(?i){gender}"), gender) for gender in GENDERS]
    )


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space. Returns null if either is null."""
    return concat(first_name, lit(" "), last_name)


def email_domain(email: Column | str) -> Column:
    """Extract and lowercase the text after the last ``@``, or the whole string if it has no ``@``."""
    return lower(substring_index(email, "@", -1))


def wrap(text: Column | str, width: int) -> Column:
    """Wrap text to at most ``width`` characters per line, breaking at spaces, hyphens and within long words."""
    normalised = regexp_replace(text, r"\s+", " ")
    line_pattern = (
        rf"(?s)[^ ].{{0,{width - 1}}}(?<! )(?:(?= |\z)|(?<=-))|[^ ]{{{width}}}"
    )
    return array_join(regexp_extract_all(normalised, lit(line_pattern), 0), "\n")
