"""Words of a text as bytes, split with C-speed ``bytes`` methods.

ASCII letters are folded to lower case; all other characters stay as they are.
UTF-8 keeps every byte of a non-ASCII character above 0x7F, so working on
bytes gives the same words as working on characters.
"""

from __future__ import annotations

_LETTERS_AND_DIGITS = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.encode().translate(_LETTERS_AND_DIGITS).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space; none for null."""
    return text.encode().lower().split() if text else []
