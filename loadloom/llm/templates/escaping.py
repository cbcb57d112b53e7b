"""Escape a chat format's control strings in message content."""

import re
from collections.abc import Sequence

_ESCAPE_PATTERN = re.compile(r"\\(?:\\|([0-9A-F]+);)")


class Escaper:
    r"""Reversibly escapes text so that it contains none of the control strings.

    Backslashes are doubled, and the first character of each control string is replaced with its hex code point:
    ``</turn>`` becomes ``\3C;/turn>``. Adding an escape prefix is not enough, because the tokenizer would still
    match the special token after it.
    """

    def __init__(self, control_strings: Sequence[str]):
        if any(
            not control or control[0] in "0123456789ABCDEF;\\"
            for control in control_strings
        ):
            raise ValueError(
                "A control string must begin with a character that escapes do not use"
            )
        lookaheads = "".join(
            f"|(?={re.escape(control)})." for control in control_strings
        )
        self._special = re.compile(rf"\\{lookaheads}", re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        return self._special.sub(
            lambda match: r"\\" if match[0] == "\\" else f"\\{ord(match[0]):X};", text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from its escaped form."""
        return _ESCAPE_PATTERN.sub(
            lambda match: chr(int(match[1], 16)) if match[1] else "\\", text
        )
