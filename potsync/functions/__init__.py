"""Row-level Spark column expressions. All of them run in the JVM, without Python UDFs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def sql_string(text: str) -> str:
    """Return a SQL string literal, escaping any character the parser could treat as special."""
    escaped = re.sub("[^A-Za-z0-9_/.:-]", lambda match: rf"\U{ord(match[0]):08X}", text)
    return f"'{escaped}'"
