"""String normalization. Only spaces and ASCII letters are affected, so results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_ascii(text: Column) -> Column:
    """Check for ASCII-only text, the common case, which can use Spark's much faster built-in case conversion."""
    return F.octet_length(text) == F.length(text)


def trimmed_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    trimmed = F.trim(text)
    translated = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    return F.when(_is_ascii(trimmed), F.lower(trimmed)).otherwise(translated)


def trimmed_upper(text: Column | str) -> Column:
    """Trim leading and trailing spaces and uppercase ASCII letters."""
    trimmed = F.trim(text)
    translated = F.translate(trimmed, ascii_lowercase, ascii_uppercase)
    return F.when(_is_ascii(trimmed), F.upper(trimmed)).otherwise(translated)
