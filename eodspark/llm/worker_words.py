"""What a worker process remembers about words.

Workers serve one operator after the other. Only the one at work keeps its words, so their
memory doesn't add up.
"""

from __future__ import annotations

_held: dict[str, dict] = {}


def remembered(owner: str, limit: int) -> dict:
    """The words that ``owner`` has seen in this process; none after another owner or beyond ``limit``."""
    if owner not in _held or len(_held[owner]) > limit:
        _held.clear()
        _held[owner] = {}
    return _held[owner]
