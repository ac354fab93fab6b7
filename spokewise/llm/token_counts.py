"""Token counts of whole texts.

Most pre-tokens of ordinary text are themselves entries of the vocabulary.
`WholeTokens` proves once per worker, by encoding every vocabulary string on its
own, which of them come out as exactly one token.  Counting then needs a set
lookup for those, and byte-pair merging only for the other pre-tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokewise.llm.batches import map_texts
from spokewise.llm.encoding import BYTE_LEVEL, REMEMBERED, UNUSUAL, encoder

#: A run of plain white space with what follows up to the next one.  No
#: pre-token runs from other characters into white space, so these can be
#: counted apart.
PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")


class WholeTokens:
    """Counts tokens of a byte-level tokenizer without encoding most of the text."""

    def __init__(self, path: str):
        import regex

        self.encoder = encoder(path)
        if self.encoder.by_word:
            raise ValueError(f"{path}: only byte-level tokenizers are supported")
        self.cut = regex.compile(BYTE_LEVEL)
        library = self.encoder.library
        strings = library.decode_batch([[i] for i in range(library.get_vocab_size())], skip_special_tokens=True)
        encoded = library.encode_batch_fast(strings, add_special_tokens=False)
        self.single = frozenset(s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1)
        self.known: dict[str, int] = {}

    def _piece(self, piece: str) -> int:
        parts = self.cut.findall(piece)
        rest = [p for p in parts if p not in self.single]
        return len(parts) - len(rest) + sum(len(self.encoder.merges.encode_ordinary(p)) for p in rest)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(x in text for x in self.encoder.special):
            return len(self.encoder.library.encode(text, add_special_tokens=False).ids)
        if UNUSUAL.search(text):
            return self._piece(text)
        pieces, known = PIECE.findall(text), self.known
        counts = list(map(known.get, pieces))
        if None in counts:
            if len(known) > REMEMBERED:
                known.clear()
            for k, piece in enumerate(pieces):
                if counts[k] is None:
                    counts[k] = known[piece] = self._piece(piece)
        return sum(counts)


@lru_cache(maxsize=2)
def counter(path: str) -> WholeTokens:
    return WholeTokens(path)


def count_tokens(df: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `df`: doc_id, n_bytes, n_tokens, over_limit (n_tokens > limit).

    A null or empty text has 0 bytes and 0 tokens.  Repeated rows stay repeated;
    an empty table gives an empty result.
    """

    def work(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        count = counter(tokenizer).count
        tokens = pa.array([count(t) for t in texts.to_pylist()], pa.int64())
        size = pc.binary_length(texts).fill_null(0).cast(pa.int64())
        return [ids, size, tokens, pc.greater(tokens, limit)]

    return map_texts(df, id_col, text_col, "doc_id long, n_bytes long, n_tokens long, over_limit boolean", work)
