"""Fast exact encoding of whole texts with a byte-pair tokenizer file.

The file is one of the tokenizers library (`.json`).  Its merge table is handed
to tiktoken, whose merge loop is several times faster, and yields the same ids:
token ids follow merge order in these files, which `MergeTable` verifies.
Texts that need a rule of the library itself (special tokens, unusual white
space) are encoded by the library.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Cuts a text into pre-tokens as the byte-level tokenizers do.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for the lower-casing tokenizers with word ends, which drop white space.
WORD_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: White space beyond blank, tab and line ends, and NUL, which marks word ends below.
UNUSUAL = re.compile("[\x00\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -‏    ⁠　﻿]")
WORD_END = "\x00"
#: Words a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 500_000


def byte_of_letter() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class MergeTable:
    """The vocabulary of a tokenizer file as bytes, in merge order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        model = data["model"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        letters, self.ranks = byte_of_letter(), {}
        for token, number in model["vocab"].items():
            if token in self.special:
                continue
            ends = bool(self.word_end) and token.endswith(self.word_end)
            body = token[: -len(self.word_end)] if ends else token
            self.ranks[bytes(letters[c] for c in body) + WORD_END.encode() * ends] = number
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if made != sorted(made) or len(self.ranks) != max(self.ranks.values()) + 1:
            raise ValueError(f"{path}: token ids don't follow merge order")


class Encoder:
    """Encodes whole texts; ids come as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        table = MergeTable(path)
        self.by_word = bool(table.word_end)
        self.special = list(table.special)
        self.merges = tiktoken.Encoding(
            "merges", pat_str=f"[^{WORD_END}]+{WORD_END}" if self.by_word else BYTE_LEVEL,
            mergeable_ranks=table.ranks, special_tokens={},
        )
        if self.by_word:
            self.cut = regex.compile(WORD_LEVEL)
            self.ends = np.zeros(len(table.ranks), dtype=bool)
            self.ends[[n for b, n in table.ranks.items() if b.endswith(WORD_END.encode())]] = True
        self.known: dict[str, bytes] = {}

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, text: str) -> bool:
        return not (any(x in text for x in self.special) or self.by_word and UNUSUAL.search(text))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if self.by_word:
            return self._encode_words(texts)
        return [
            self.merges.encode_to_numpy(x).astype("<u4", copy=False).tobytes() if self._plain(x) else self._by_library(x)
            for x in (t or "" for t in texts)
        ]

    def _encode_words(self, texts: list[str | None]) -> list[bytes]:
        """White space never reaches a token here, so each word is encoded once and remembered."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [(t or "").split() if self._plain(t or "") else t for t in texts]
        self._learn({w for words in split if isinstance(words, list) for w in words} - self.known.keys())
        look = self.known.__getitem__
        return [b"".join(map(look, words)) if isinstance(words, list) else self._by_library(words) for words in split]

    def _parts(self, word: str) -> list[str]:
        if word.isalpha():
            return [word]
        if word[-1] in ".," and word[:-1].isalpha():
            return [word[:-1], word[-1]]
        return self.cut.findall(word)

    def _learn(self, words: set[str]) -> None:
        words = list(words)
        if not words:
            return
        normal = self.library.normalizer.normalize_str
        parts = [self._parts(w.lower() if w.isascii() else normal(w)) for w in words]
        ids = self.merges.encode_to_numpy("".join([p + WORD_END for ps in parts for p in ps])).astype("<u4", copy=False)
        after = np.flatnonzero(self.ends[ids]) + 1  # each pre-token ends with the only token that holds a word end
        upto = np.concatenate(([0], after))[np.cumsum([0, *map(len, parts)])] * 4
        raw = ids.tobytes()
        self.known.update(zip(words, [raw[a:b] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)], strict=True))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and worker process."""
    return Encoder(path)
