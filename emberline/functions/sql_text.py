"""Quoting helpers for expressions that are built as SQL strings so they can be reused in SQL statements."""


def sql_string(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return (
        "'"
        + "".join(char if char >= " " else f"\\u{ord(char):04x}" for char in escaped)
        + "'"
    )


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
