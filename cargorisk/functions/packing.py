"""Pack multiple values into a single fixed-width number.

Spark uses hash aggregation for numbers, with one entry per group. Structs fall back to sort-based
aggregation, which first sorts all of a task's rows. Each function takes and returns Spark SQL
expression strings.
"""

from __future__ import annotations

FIELDS_PER_WORD = 3

_FIELD_BITS = 21
_FIELD_OFFSET = 2 ** (_FIELD_BITS - 1)

# The null sentinel is long before year 1, and the id range is wider than that of a BIGINT.
_NULL_TIMESTAMP_MICROS = -(2**62)
_ID_RANGE = 2 * 10**19


def pack_fields(*fields: str) -> str:
    """Bit-pack up to three non-null integers, each under a million in magnitude, into a BIGINT."""
    return " + ".join(
        f"shiftleft(CAST({field} AS BIGINT) + {_FIELD_OFFSET}, {_FIELD_BITS * index})"
        for index, field in enumerate(fields)
    )


def unpack_field(packed_value: str, index: int) -> str:
    """Extract the field at a zero-based index from a ``pack_fields`` value."""
    field = f"shiftright({packed_value}, {_FIELD_BITS * index}) & {2**_FIELD_BITS - 1}"
    return f"(CAST({field} AS INT) - {_FIELD_OFFSET})"


def timestamp_sort_key(timestamp: str, identifier: str) -> str:
    """Build a numeric sort key that orders by timestamp, then by a BIGINT id, nulls first."""
    tiebreaker = f"coalesce(CAST({identifier} AS DECIMAL(20,0)), {-_ID_RANGE // 2}BD)"
    return f"CAST({_to_epoch_micros(timestamp)} AS DECIMAL(19,0)) * {_ID_RANGE}BD + {tiebreaker}"


def earliest_timestamp(timestamp: str) -> str:
    """Build an aggregate for the timestamp of the row with the lowest ``timestamp_sort_key``."""
    return f"timestamp_micros(nullif(min({_to_epoch_micros(timestamp)}), {_NULL_TIMESTAMP_MICROS}L))"


def _to_epoch_micros(timestamp: str) -> str:
    return f"coalesce(unix_micros({timestamp}), {_NULL_TIMESTAMP_MICROS}L)"
