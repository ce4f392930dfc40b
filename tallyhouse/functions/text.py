"""String helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit

WHITE_SPACE = " \t\r\n"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is empty after trimming."""
    return trimmed(text) == ""


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
