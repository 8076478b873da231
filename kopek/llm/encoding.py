"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Parts of a text that no token of a byte-level vocabulary spans: Latin letters up to a
# sign or space, other visible characters, and white space, of which the last space
# belongs to what follows.
PART = re.compile(
    rf" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+(?=[!-/:-@\[-`{{-~{SPACE}]|\Z)"
    rf"| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
KNOWN = 600_000  # parts per Python worker; about 120 MB
KNOWN_LENGTH = 40


class _Known(dict):
    """The ids of strings, as bytes; short ones are encoded when first met and kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, key: str) -> bytes:
        ids = self._encode(key)
        if len(key) <= KNOWN_LENGTH and len(self) < KNOWN:
            self[key] = ids
        return ids


class TextEncoder:
    """Encodes texts with the vocabulary file ``path`` of the tokenizers library.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    With a plain byte-level vocabulary no token spans two words, so the library
    encodes a common word once per worker, not at each of its places.  Texts that
    hold a special token, and other kinds of vocabularies, are encoded whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._special = [token["content"] for token in spec["added_tokens"]]
        split = spec["pre_tokenizer"] or {}
        self._by_part = (
            spec["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split["add_prefix_space"]
            and not spec["model"].get("dropout")
        )
        self._parts = _Known(self._whole)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of one whole text as little-endian unsigned 32-bit integers."""
        if not self._by_part or any(token in text for token in self._special):
            return np.frombuffer(self._whole(text), "<u4")
        return np.frombuffer(b"".join(map(self._parts.__getitem__, PART.findall(text))), "<u4")


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and vocabulary file."""
    return TextEncoder(path)
