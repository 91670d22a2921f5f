"""The chat template: each turn is ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.

Within a turn, backslashes are doubled and ``<|`` is escaped as ``<\\|`` to prevent special token injection. Newlines
in a role are escaped as ``\\n``.
"""

import re

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Per-turn overhead: two markers, each a single token in a chat vocabulary, plus two newlines.
TOKENS_PER_TURN = 4

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a tuple of prefix, escaped text and suffix."""
    return (
        TURN_START + escape(role).replace("\n", "\\n") + "\n",
        escape(text),
        TURN_END + "\n",
    )


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text back into the original ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]
