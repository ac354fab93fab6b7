"""Text standardisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from spokewise.functions.parsing import col_of

# A letter starts a word after whitespace or punctuation; the apostrophe
# does not break a word (O'neil, not O'Neil).
WORD_BREAK = r"[\s\p{P}]"


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    Words break on whitespace and on punctuation other than the apostrophe,
    so 'mary-jane  DÜRR' becomes 'Mary-Jane  Dürr'. Inner spaces are kept.
    Runs as array higher-order functions inside the JVM.
    """
    chars = F.split(col_of(c), "")
    prev = F.concat(F.array(F.lit(" ")), chars)

    def one(ch: Column, before: Column) -> Column:
        starts = before.rlike(WORD_BREAK) & (before != F.lit("'"))
        return F.when(starts, F.upper(ch)).otherwise(F.lower(ch))

    return F.array_join(F.zip_with(chars, prev, one), "")
