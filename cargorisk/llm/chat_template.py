"""Chat template for rendering and parsing conversation turns.

    ### User:
    What does <\\/turn> mean?</turn>

In message text, backslashes, runs of three or more ``#`` and the end-of-turn marker are
backslash-escaped. This prevents a message from injecting another turn and lets any text round-trip
exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
END = "</turn>\n"

_CUSTOM_ROLE_PREFIX = "Role "
_ESCAPE_PATTERN = re.compile(r"\\|#{3,}|(?<=<)/(?=turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")


def header(role: str) -> str:
    """Return the header line for a turn. Custom roles are percent-encoded."""
    is_standard_role = role in (SYSTEM, USER, ASSISTANT)
    return f"### {role.capitalize() if is_standard_role else _CUSTOM_ROLE_PREFIX + quote(role, safe='')}:\n"


def render(role: str, text: str) -> str:
    """Render a turn as its header, escaped text and end-of-turn marker."""
    return (
        header(role)
        + _ESCAPE_PATTERN.sub(lambda match: "\\" + "\\".join(match[0]), text)
        + END
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``render``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse rendered turns into ``(role, text)`` pairs."""
    for turn in formatted.split(END)[:-1]:
        role_label, _, text = turn.removeprefix("### ").partition(":\n")
        is_custom_role = role_label.startswith(_CUSTOM_ROLE_PREFIX)
        yield (
            unquote(role_label.removeprefix(_CUSTOM_ROLE_PREFIX))
            if is_custom_role
            else role_label.lower()
        ), unescape(text)
