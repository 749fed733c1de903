"""Token ids of whole texts, with the ids of repeated pieces kept in memory.

The ids of a text are those of its pieces between spaces, one after the other. Most pieces of a
corpus repeat, and each is encoded once per worker process. The string of a special token in a
text is that token, as the tokenizers library has it.
"""

from __future__ import annotations

import functools
from array import array

from eodspark.llm.spaced_pieces import split_text, tokenizer
from eodspark.llm.worker_words import remembered

MAX_CACHED_PIECES = 1_200_000


def _packed(ids: list[list[int]]) -> list[bytes]:
    return [array("I", x).tobytes() for x in ids]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = tokenizer(tokenizer_path)
        self._name = f"ids of {tokenizer_path}"

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text; an empty text has none."""
        encoder, out = self._tokenizer, []
        if not encoder.by_piece:
            return _packed(encoder.encode(texts))
        known = remembered(self._name, MAX_CACHED_PIECES)
        for text in texts:
            if encoder.whole.search(text):
                out += _packed(encoder.encode([text]))
                continue
            first, *rest = split_text(text)
            if new := list(set(rest).difference(known)):
                known.update(zip(new, _packed(encoder.encode_later(new))))
            out.append(b"".join([*_packed(encoder.encode([first])), *map(known.__getitem__, rest)]))
        return out


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of this worker process."""
    return TextEncoder(tokenizer_path)
