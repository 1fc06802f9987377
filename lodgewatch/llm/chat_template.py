"""Chat template markers, and escaping that keeps message text from being parsed as markup."""

import re
from collections.abc import Iterator

TURN_START = "<turn>"
TEXT_START = "<say>"
TURN_END = "</turn>\n"

# Insert a backslash after each backslash, and after the "<" of a marker or a special token such as <|endoftext|>.
_NEEDS_ESCAPE = re.compile(r"\\|<(?=turn>|say>|/turn>|\|)")
_ESCAPED = re.compile(r"\\(.)")
_TURN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes, template markers and special tokens in `text`."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """Return the formatted turn and the start and end offsets of its escaped text."""
    header = f"{TURN_START}{escape(role)}{TEXT_START}"
    body = escape(text)
    return f"{header}{body}{TURN_END}", len(header), len(header) + len(body)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the original role and text of each turn formatted by `render_turn`."""
    for role, text in _TURN.findall(formatted):
        yield unescape(role), unescape(text)
