"""Chat template that formats a turn as ``<turn>role``, a newline, the text, ``</turn>`` and a newline.

In roles and text, a marker's ``<`` is escaped as ``\\[`` and a backslash as ``\\\\``. In roles, a newline is also
escaped as ``\\n``. Content therefore cannot open or close a turn, and always round-trips exactly.
"""

from __future__ import annotations

import re

TURN_START = "<turn>"
TURN_END = "</turn>\n"

_TURN_PATTERN = re.compile(f"{TURN_START}([^\n]*)\n(.*?){TURN_END}", re.DOTALL)
_MARKER_START = re.compile("<(?=/?turn>)")
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_UNESCAPE_MAP = {"\\": "\\", "[": "<", "n": "\n"}


def escape(text: str) -> str:
    """Escape backslashes and turn markers so that ``text`` can be embedded in a turn."""
    return _MARKER_START.sub(r"\\[", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[1]], text)


def format_turn_header(role: str) -> str:
    """Return the header of a turn: the start marker, the escaped role and a newline."""
    return TURN_START + escape(role).replace("\n", "\\n") + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted turns into unescaped ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
