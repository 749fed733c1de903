"""Texts as pieces between single spaces, which a tokenizer may encode one by one.

Byte-level BPE starts a new word at a space before a visible character, and the vocabulary of a
sentence-piece model has no token with a space after another character. So the tokens of a text
are those of its pieces, one after the other, and each different piece is encoded only once.
"""

from __future__ import annotations

import functools
import json
import os
import re

#: How a byte-level BPE cuts a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUN = re.compile(r" \s")
#: Pieces of characters whose classes are the same in every version of Unicode.
_SETTLED = re.compile("[!-~\u00a1-\u024f]+")
_BREAK = re.compile(r"(?<=\S) (?=\S)")


def split_text(text: str) -> list[str]:
    """The pieces of a text. A space next to other white space stays inside its piece."""
    return _BREAK.split(text) if text[:1] == " " or text[-1:] == " " or _RUN.search(text) else text.split(" ")


def token_bytes(vocabulary: dict[str, int]) -> dict[str, bytes]:
    """The bytes that the entries of a byte-level vocabulary stand for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown}  # the other bytes are written from U+0100 on
    byte |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    return {entry: bytes(map(byte.__getitem__, entry)) for entry in vocabulary if byte.keys() >= set(entry)}


def _ranked(rules: dict):
    """The same byte-level BPE in the tiktoken library, several times as fast; None if its ids don't follow its merges."""
    import tiktoken

    vocabulary, merges = rules["model"]["vocab"], rules["model"]["merges"]
    made = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    if [vocabulary.get(entry) for entry in made] != list(range(256, 256 + len(made))):
        return None
    data = token_bytes(vocabulary)
    ranks = {data[entry]: i for entry, i in vocabulary.items() if i < 256 + len(made)}
    return tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class JsonTokenizer:
    """Encodes strings with the tokenizers library.

    With ``plain`` the strings of special tokens are ordinary text; else each is one token,
    as the library has it by default.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        rules = json.loads(self.tokenizer.to_str())
        split = rules["pre_tokenizer"] or {}
        self.by_piece = (rules["normalizer"] is None and split.get("type") == "ByteLevel"
                         and not split.get("add_prefix_space") and split.get("use_regex", True))
        self.ranked = _ranked(rules) if self.by_piece else None
        self.whole = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"] if not plain) or r"(?!)")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_later(self, pieces: list[str]) -> list[list[int]]:
        """The ids of pieces that follow a space."""
        if not self.ranked:
            return self.encode([" " + piece for piece in pieces])
        rest = [piece for piece in pieces if not _SETTLED.fullmatch(piece)]
        ids, encode = dict(zip(rest, self.encode([" " + piece for piece in rest]))), self.ranked.encode_ordinary
        return [ids[piece] if piece in ids else encode(" " + piece) for piece in pieces]


class ModelTokenizer:
    """Encodes strings with the sentencepiece library; the strings of special tokens are ordinary text."""

    whole = re.compile(r"(?!)")

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        rules = spec.normalizer_spec
        self.by_piece = (rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces
                         and not rules.remove_extra_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
                         and not any(re.search("[^▁]▁", p.piece) for p in spec.pieces))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    #: The library puts a space before every text by itself.
    encode_later = encode


@functools.lru_cache(maxsize=4)
def tokenizer(path: str, plain: bool = False) -> JsonTokenizer | ModelTokenizer:
    """The tokenizer of this process for a ``.json`` or ``.model`` file."""
    return ModelTokenizer(path) if path.endswith(".model") else JsonTokenizer(path, plain)
