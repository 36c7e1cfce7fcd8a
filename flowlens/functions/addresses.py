"""Validate IPv4 and IPv6 addresses and convert them to numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.sql import let, matches, quoted

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9a-fA-F]{1,4}"
_ZONE = "%[^%/]+"


def _leading_groups_pattern(max_groups: int) -> str:
    return f"(?:(?:{_GROUP}:){{0,{max_groups - 1}}}{_GROUP})?" if max_groups else ""


def _trailing_groups_pattern(n_groups: int) -> str:
    """Return a regex for exactly `n_groups` IPv6 groups; the last two may use IPv4 notation."""
    if n_groups < 2:
        return _GROUP * n_groups
    return f"(?:{_GROUP}:){{{n_groups - 2}}}(?:{_GROUP}:{_GROUP}|{_IPV4})"


# RFC 4291 text forms: eight groups, or at most seven around one "::".
_COMPRESSED_IPV6_FORMS = [
    f"{_leading_groups_pattern(7 - n_trailing)}::{_trailing_groups_pattern(n_trailing)}"
    for n_trailing in range(8)
]
_IPV6 = f"(?:{'|'.join([_trailing_groups_pattern(8), *_COMPRESSED_IPV6_FORMS])})(?:{_ZONE})?"


def valid_address_sql(expr: str) -> str:
    """Return a SQL predicate that is true for a valid IP address and false otherwise, even for null."""
    return f"coalesce({matches(expr, f'{_IPV4}|{_IPV6}')}, false)"


def _ipv4_integer_sql(expr: str) -> str:
    octets = [
        f"substring_index(substring_index({expr}, '.', {n}), '.', -1)"
        for n in (1, 2, 3, 4)
    ]
    return " + ".join(
        f"bigint({octet}) * {256 ** (3 - n)}" for n, octet in enumerate(octets)
    )


def _ipv6_hex_sql(expr: str) -> str:
    """Return SQL that expands an IPv6 address to 32 hex digits.

    Pads each group to four digits, then overlays both sides of "::" and any IPv4 suffix onto zeros.
    """
    groups = "regexp_replace(bare, '[^:]*[.][^:]*', '0:0')"
    zero_prefixed = f"regexp_replace({groups}, '[0-9a-f]+', '000$0')"
    padded = f"regexp_replace({zero_prefixed}, '[0-9a-f]*([0-9a-f]{{4}})', '$1')"
    leading, trailing = (
        f"replace(split_part(padded, '::', {n}), ':', '')" for n in (1, 2)
    )
    expanded = let(
        "padded", padded, f"overlay(lpad({trailing}, 32, '0'), {leading}, 1)"
    )
    ipv4_int = _ipv4_integer_sql("substring_index(bare, ':', -1)")
    ipv4_hex = f"if(contains(bare, '.'), lpad(lower(hex({ipv4_int})), 8, '0'), '')"
    without_zone = f"lower(substring_index({expr}, '%', 1))"
    return let("bare", without_zone, f"overlay({expanded}, {ipv4_hex}, 25)")


def address_number_sql(expr: str) -> str:
    """Return SQL that converts a validated address to the double nearest its integer value.

    Spark has no 128-bit integer type, but casting a hexadecimal float literal rounds only once.
    """
    ipv6 = f"double(concat('0x', {_ipv6_hex_sql(expr)}, 'p0'))"
    return f"if(contains({expr}, ':'), {ipv6}, double({_ipv4_integer_sql(expr)}))"


def parse_address(column: str) -> Column:
    """Return a struct of `version` (4 or 6), `hex` (32 digits) and `number`, or null if invalid."""
    expr = quoted(column)
    ipv4_hex = f"lpad(lower(hex({_ipv4_integer_sql(expr)})), 32, '0')"
    return F.expr(f"""CASE WHEN {valid_address_sql(expr)} THEN named_struct(
            'version', CASE contains({expr}, ':') WHEN true THEN 6 WHEN false THEN 4 END,
            'hex', if(contains({expr}, ':'), {_ipv6_hex_sql(expr)}, {ipv4_hex}),
            'number', {address_number_sql(expr)}) END""")
