"""Helpers for building SQL expression strings.

Per-feature expressions are built as strings because Spark parses a string in one call, whereas the
Column API makes a Py4J round trip for each operator.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Return a SQL double literal that round-trips `value` exactly."""
    return f"double('{float(value)!r}')"


def matches(expr: str, pattern: str) -> str:
    """Return a SQL predicate that is true when `expr` fully matches the regex `pattern`."""
    return rf"({expr} RLIKE r'\A(?:{pattern})\z')"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`.

    Spark does not inline lambdas during codegen. Use this to wrap long, rarely taken branches: the
    JVM does not JIT-compile methods over 8000 bytes, so they run at half the speed or less.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def finite(number: str) -> str:
    """Return SQL that is true unless `number` is null, NaN or infinite.

    Relies on Spark ordering NaN above infinity.
    """
    return f"coalesce(abs(double({number})) < double('inf'), false)"
