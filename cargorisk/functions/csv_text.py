"""Split CSV text stored in a column and strictly parse its fields.

Each function takes and returns Spark SQL expression strings. A field that does not exactly match
its type's format becomes null; Spark's own casts would accept values such as '1e3' or '2024-1-5'.
"""

from __future__ import annotations

# Matches a double-quoted field with inner quotes escaped by doubling. Possessive quantifiers
# avoid a stack overflow on long fields.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def lines(content: str) -> str:
    """Split file content into non-empty lines, stripping any leading byte order mark."""
    return rf"array_remove(split({content}, r'\A\x{{FEFF}}|\r?\n'), '')"


def fields(line: str) -> str:
    """Split a line into its comma-separated fields and unquote them."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), '({_QUOTED_FIELD_PATTERN}|[^,]*+),', 1)"
    is_quoted = "field LIKE '\"%\"'"
    unquoted = "replace(substr(field, 2, length(field) - 2), '\"\"', '\"')"
    return (
        f"IF(contains({line}, '\"'), "
        f"transform({raw_fields}, field -> IF({is_quoted}, {unquoted}, field)), "
        f"split({line}, ','))"
    )


def get_field_by_name(header: str, values: str, name: str) -> str:
    """Return the trimmed value of the first column called ``name``, or null if empty or missing."""
    return f"nullif(trim(get({values}, CAST(array_position({header}, '{name}') AS INT) - 1)), '')"


def to_date(text: str) -> str:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def to_integer(text: str, data_type: str) -> str:
    """Parse an integer such as 12 or -12 as ``data_type``, returning null on overflow."""
    return _cast_if_matches(text, "-?[0-9]+", data_type)


def to_decimal(text: str, data_type: str) -> str:
    """Parse a number such as 12 or -12.345 as ``data_type``, rounding HALF_UP; null on overflow."""
    return _cast_if_matches(text, r"-?[0-9]+(\.[0-9]+)?", data_type)


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {data_type}), NULL)"
