"""Strict parsing of slash-delimited feed lines. Malformed tokens yield null instead of an error.

These helpers take and return SQL expressions, so a full decoder needs only a few Spark calls.
"""

# Spark's casts also accept whitespace, "NaN", "1d" and more, so validate tokens by regex first.
_INTEGER = r"r'^[+-]?[0-9]+\z'"
_DECIMAL = r"r'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z'"


def split_line(line: str) -> str:
    """Split a line on slashes, dropping trailing empty tokens. An empty line yields one token."""
    return (
        f"split(if(endswith({line}, '/'), trim(TRAILING '/' FROM {line}), {line}), '/')"
    )


def parse_integer(token: str, data_type: str = "bigint") -> str:
    """Parse optionally signed ASCII digits; null if malformed or out of range for ``data_type``."""
    return f"if({token} RLIKE {_INTEGER}, try_cast({token} AS {data_type}), NULL)"


def parse_decimal(token: str, data_type: str = "double") -> str:
    """Parse a number with optional fraction and exponent; null unless finite in ``data_type``."""
    value = f"try_cast({token} AS {data_type})"
    return f"if({token} RLIKE {_DECIMAL} AND abs({value}) < double('Infinity'), {value}, NULL)"
