"""A hierarchical Pitman-Yor language model of words.

Each preceding word has a restaurant of its own, whose parent is the restaurant
of all words; below that, every word is equally likely.  Customers are the
training tokens, and each table of a context is a customer of the parent.  Gibbs
sweeps seat the customers anew, given how many tables all others hold.

A token needs the totals of its word and of the word before it.  Those of frequent
words, a bounded number, are broadcast.  Tokens that hold a rarer word travel once,
as packed arrays, to the task that holds all of that word, so its totals are at
hand there.  A token with two rare words goes to both tasks, each contributes its
factors, and the token's text combines them.  Tokens of the most frequent pairs stay with
their text, as everything about them is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from spokewise.llm.batches import freeing, map_texts, release_memory, slices
from spokewise.llm.tables import short_lived, written
from spokewise.llm.text_arrays import Block, blocks, mix, words

SAMPLES, SWEEPS = 3, 2
DISCOUNT, STRENGTH = 0.75, 0.5
#: Words and pairs of words whose totals are broadcast; a pair has to occur so often in a slice of text to be chosen.
FREQUENT, FREQUENT_PAIRS, OFTEN = 65_536, 65_536, 8
#: Bytes of text whose tokens are gathered in one group, and tokens in one row of the result.
GROUP_BYTES, ROW_TOKENS = 8 << 20, 1 << 16
#: Bytes of text dealt out at a time, tokens whose scores are added up at a time, and sums that a task holds.
DEALT_BYTES, SUMMED_TOKENS, SUMMED_TEXTS = 4 << 20, 1 << 19, 1 << 18
DRAWS = [f"t{k}" for k in range(SAMPLES)]
#: Texts are numbered within slices, whose numbers are this many bits apart; so are those of a partition.
SLICE_BITS, PARTITION_BITS = 28, 16
SUMS = ["slice", "ids", "both", "texts", "sums"]
#: In place of a frequent word's number: the rare word that a pair was dealt by, and a rare word whose totals lie elsewhere.
HERE, ELSEWHERE = -1, -2
#: Marks rare words among the numbers of frequent ones.
RARE = np.uint64(1 << 63)
#: Rows of gathered tokens hold pairs by the rare word that they share (`sizes`), with `n` tokens in training and
#: `uses` in all texts, and a number for each token; rows with `ids` hold the texts of a slice, with its frequent pairs in `word`, `row` and `uses`.
GATHERED = pa.schema([("slice", pa.int64()), ("ids", pa.list_(pa.int64())), *[(c, pa.binary()) for c in ("both", "sizes", "word", "context", "n", "uses", "row")]])
#: Stand for the end of a text, and for what precedes its first word.
END, START = (int(x) for x in mix(np.array([1, 2], np.uint64)))


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and one end: hashes, hashes of what precedes them, and the text of each."""
    w = words(block)
    ends = w.bounds[1:]
    now = np.insert(w.hashes, ends, np.uint64(END))
    owner = np.repeat(np.arange(len(ends)), np.diff(w.bounds) + 1)
    before = np.concatenate(([np.uint64(START)], now[:-1])) if len(now) else now
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = np.uint64(START)
    return now, before, owner


def paired(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


def pack(values: np.ndarray) -> bytes:
    """Compressed integers; equal bytes of neighbours lie side by side, which suits small and sorted values."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def seat(customers: np.ndarray, invite: np.ndarray, seed: int) -> np.ndarray:
    """Tables of dishes with so many customers, SAMPLES draws as columns.

    `invite` holds the weight of a new table for each dish and draw.  Customers
    come one after another, and in groups of a sixteenth of those seated once
    these are many.
    """
    order = np.argsort(-customers, kind="stable")
    n, weight, random = customers[order], invite[order], np.random.default_rng(seed)
    falling, tables, seated = -n, np.ones((len(n), SAMPLES), np.int64), 1
    while many := int(np.searchsorted(falling, -seated)):
        group = max(1, seated // 16)
        fresh = weight[:many] / (weight[:many] + seated - DISCOUNT * tables[:many])
        if group == 1:
            tables[:many] += random.random(fresh.shape) < fresh
        else:
            tables[:many] += random.binomial(np.minimum(group, n[:many] - seated)[:, None], fresh)
        seated += group
    out = np.empty_like(tables)
    out[order] = tables
    return out


def find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted array; -1 for those that don't."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


class Known(NamedTuple):
    """What doesn't change between sweeps."""

    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray  # their training tokens
    followed: np.ndarray  # training tokens after them
    total: int
    kinds: int  # distinct training tokens
    pairs: np.ndarray  # hashes of the frequent pairs, sorted
    pair_context: np.ndarray  # number of each pair's first word
    pair_word: np.ndarray


class Totals(NamedTuple):
    """Tables by draw, after a sweep."""

    of_context: np.ndarray
    of_word: np.ndarray
    all: np.ndarray


class Pairs:
    """Words after contexts, and how to find the totals of both."""

    def __init__(self, context: np.ndarray, word: np.ndarray, n: np.ndarray, sizes: np.ndarray, seed: int, known: Known):
        self.context, self.word, self.n, self.seed, self.known = context, word, n, seed, known
        self.first = np.cumsum(sizes) - sizes
        self.which = np.repeat(np.arange(len(sizes)), sizes)

    @classmethod
    def of_row(cls, row: dict, known: Known) -> Pairs:
        context, word, n, sizes = (unpack(row[c], "<i4").astype(np.int64) for c in ("context", "word", "n", "sizes"))
        return cls(context, word, n, sizes, row["slice"], known)

    def total(self, side: np.ndarray, values: np.ndarray, of_frequent: np.ndarray, some: np.ndarray | slice = slice(None)) -> np.ndarray:
        """For some pairs, sums over all pairs with the same word on one side."""
        mine, which = side == HERE, side[some]
        if mine.any():
            here = np.add.reduceat(values * (mine if values.ndim == 1 else mine[:, None]), self.first)
            out = here[self.which[some]]
        else:
            out = np.zeros((len(which), *values.shape[1:]), values.dtype)
        shared = np.flatnonzero(which >= 0)
        out[shared] = of_frequent[which[shared]]
        return out

    def parent(self, tables: np.ndarray, totals: Totals, some: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Probability of some pairs' words in the restaurant of all words, by draw."""
        own = np.maximum(self.total(self.word, tables, totals.of_word, some) - DISCOUNT, 0)
        return (own + (STRENGTH + DISCOUNT * self.known.kinds) / (self.known.kinds + 1)) / (totals.all + STRENGTH)

    def seated(self, history: list[Totals]) -> np.ndarray:
        """Tables after as many sweeps as there are earlier totals; the same on every call.

        Pairs of two rare words keep one table, as a second one is next to impossible.
        """
        tables = np.repeat((self.n > 0).astype(float)[:, None], SAMPLES, 1)
        some = np.flatnonzero((self.n > 1) & (self.word != ELSEWHERE) & (self.context != ELSEWHERE))
        for sweep, totals in enumerate(history):
            if len(some):
                invite = (STRENGTH + DISCOUNT * self.total(self.context, tables, totals.of_context, some)) * self.parent(tables, totals, some)
                tables[some] = seat(self.n[some], invite, self.seed * SWEEPS + sweep)
        return tables

    def score(self, tables: np.ndarray, totals: Totals) -> np.ndarray:
        """Five values for each pair: one token, whether it is known, both log-likelihoods, and a blank.

        For two rare words these are factors: where the context lies, the share of its own
        tables and that of the parent; where the word lies, its chance in the parent,
        single-word likelihood, and whether it is known.
        """
        seen = self.total(self.word, self.n, self.known.counts)
        guests = self.total(self.context, self.n, self.known.followed)[:, None] + STRENGTH
        own = np.maximum(self.n[:, None] - DISCOUNT * tables, 0) / guests
        fresh = (STRENGTH + DISCOUNT * self.total(self.context, tables, totals.of_context)) / guests
        parent, base = self.parent(tables, totals), np.log10((seen + 1) / (self.known.total + self.known.kinds + 1))
        blank = np.zeros(len(seen))
        out = np.stack([blank + 1, seen > 0, base, np.log10((own + fresh * parent).mean(1)), blank])
        at = self.word == ELSEWHERE
        out[:, at] = np.stack([own.mean(1), fresh.mean(1), blank, blank, blank])[:, at]
        at = self.context == ELSEWHERE
        out[:, at] = np.stack([blank, blank, parent.mean(1), base, seen > 0])[:, at]
        return out


def _deal(texts: pa.RecordBatch, known: Known, groups: int, number: int) -> pa.RecordBatch:
    """The tokens of some texts by group; document ids and frequent pairs stay together in a group of their own."""
    found = [(now, before, owner + b.first) for b in blocks(texts.column(1)) for now, before, owner in [tokens(b)]]
    word, before, text = (np.concatenate(x) for x in zip(*found, strict=True))
    del found
    learn = np.asarray(texts.column(2).fill_null(False))
    w = find(known.words, word)
    c = np.concatenate(([0], w[:-1]))
    c[before == np.uint64(START)] = find(known.words, np.array([START], np.uint64))
    pair = np.where((w >= 0) & (c >= 0), find(known.pairs, paired(before, word)), -1)
    often, times = np.unique((pair[pair >= 0] << 32) + 2 * text[pair >= 0] + learn[text[pair >= 0]], return_counts=True)
    both = np.flatnonzero((w < 0) & (c < 0))
    rest = np.flatnonzero((pair < 0) & ((w >= 0) | (c >= 0)))
    # Numbers of tokens with two rare words follow those of the texts.
    row = np.concatenate((text[rest], len(learn) + np.arange(len(both)), len(learn) + np.arange(len(both))))
    at = np.concatenate((rest, both, both))
    by_context = np.concatenate((w[rest] >= 0, np.zeros(len(both), bool), np.ones(len(both), bool)))
    key = np.where(by_context, before[at], word[at])
    key = mix(np.where((w[at] >= 0) & (c[at] >= 0), paired(before[at], word[at]), key))
    order = np.argsort(key)  # groups follow the order of the keys
    at, row, by_context = at[order], row[order], by_context[order]
    group = ((key[order] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
    columns = [np.where(w[at] >= 0, w[at].astype(np.uint64), word[at] | RARE), np.where(c[at] >= 0, c[at].astype(np.uint64), before[at] | RARE),
               (4 * row + 2 * learn[text[at]] + by_context).astype("<i8")]
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    cut = [[pack(x[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)] for x in columns]
    for column, own in zip(cut, ((often >> 32).astype("<i4"), times.astype("<i4"), (often & 0xFFFFFFFF).astype("<i8")), strict=True):
        column.append(pack(own))
    none = len(edges) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array([*group[edges[:-1]].tolist(), -1 - (number >> SLICE_BITS) % groups]), pa.array([number] * (none + 1)), *[pa.array(x, pa.binary()) for x in cut],
         pa.array([None] * none + [pack(text[both].astype("<i4"))], pa.binary()), pa.array([None] * none + [texts.column(0).to_pylist()], pa.list_(pa.int64()))],
        names=["group", "slice", "word", "context", "row", "both", "ids"])


def _gather(table: pa.Table) -> pa.Table:
    """Sort the tokens of a group by the word that they were dealt by, and count those of training texts.

    Rows with document ids lie in groups of their own and pass as they are.
    """
    if table["ids"].null_count < len(table):
        blank = pa.nulls(len(table), pa.binary())
        return pa.Table.from_arrays([table["slice"], table["ids"], table["both"], blank, table["word"], blank, blank, table["context"], table["row"]], schema=GATHERED)
    rows = [unpack(x.as_py(), "<i8") for x in table["row"]]
    row = np.concatenate(rows)
    learnt, by_context = row >> 1 & 1, (row & 1).astype(bool)
    row = np.repeat(np.asarray(table["slice"]), [len(x) for x in rows]) + (row >> 2)
    del rows
    word, context = (np.concatenate([unpack(x.as_py(), "<u8") for x in table[c]]) for c in ("word", "context"))
    rare_word, rare_context = word >= RARE, context >= RARE
    pair = paired(context, word) ^ by_context.astype(np.uint64)
    owner = np.where(by_context & rare_context, context, np.where(rare_word, word, pair))
    side = [np.where(rare, np.where(mine, HERE, ELSEWHERE), x.astype(np.int64)).astype("<i4")
            for x, rare, mine in ((word, rare_word, ~by_context), (context, rare_context, by_context))]
    order = np.lexsort((pair, owner))
    owner, pair, row, learnt, word, context = (x[order] for x in (owner, pair, row, learnt, *side))
    changed = np.diff(owner, prepend=~owner[:1]) != 0
    # Rows end where the rare word changes, so that each holds all pairs of its words.
    edges, starts = [0], np.append(np.flatnonzero(changed), len(owner))
    while edges[-1] < len(owner):
        edges.append(int(starts[min(np.searchsorted(starts, edges[-1] + ROW_TOKENS), len(starts) - 1)]))
    new = np.flatnonzero(changed | (np.diff(pair, prepend=~pair[:1]) != 0))
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        p = new[np.searchsorted(new, a) : np.searchsorted(new, b)]
        sizes = np.diff(np.append(np.flatnonzero(changed[p]), len(p)))
        uses = np.diff(np.append(p, b))
        packed = {"sizes": sizes, "word": word[p], "context": context[p], "n": np.add.reduceat(learnt[a:b], p - a), "uses": uses}
        out.append({"slice": int(owner[a] >> np.uint64(34))} | {k: pack(v.astype("<i4")) for k, v in packed.items()} | {"row": pack(row[a:b])})
    table = pa.Table.from_pylist(out, GATHERED)
    release_memory()
    return table


class Sums:
    """Sums over the tokens of each text."""

    def __init__(self) -> None:
        self.texts, self.values, self.waiting, self.tokens = np.zeros(0, np.int64), np.zeros((5, 0)), [], 0

    def add(self, texts: np.ndarray, values: np.ndarray) -> None:
        self.waiting.append((texts, values))
        self.tokens += len(texts)
        if self.tokens >= SUMMED_TOKENS:
            self.settle()

    def settle(self) -> None:
        texts, values = zip((self.texts, self.values), *self.waiting, strict=True)
        self.texts, where = np.unique(np.concatenate(texts), return_inverse=True)
        self.values = np.stack([np.bincount(where, np.concatenate(v), len(self.texts)) for v in zip(*values, strict=True)])
        self.waiting, self.tokens = [], 0

    def take(self) -> pa.RecordBatch:
        """All sums so far, packed by slice of texts; begins anew."""
        self.settle()
        which = self.texts >> SLICE_BITS
        edges = np.append(np.flatnonzero(np.diff(which, prepend=-1)), len(which))
        parts = list(zip(edges[:-1], edges[1:], strict=True))
        texts = [pack((self.texts[a:b] & ((1 << SLICE_BITS) - 1)).astype("<i4")) for a, b in parts]
        sums = [pack(self.values[:, a:b].ravel().astype("<f8")) for a, b in parts]
        out = [pa.array(which[edges[:-1]]), pa.nulls(len(parts), pa.list_(pa.int64())), pa.nulls(len(parts), pa.binary()), pa.array(texts, pa.binary()), pa.array(sums, pa.binary())]
        self.__init__()
        return pa.RecordBatch.from_arrays(out, names=SUMS)


def _finish(table: pa.Table) -> pa.Table:
    """Add up what all tasks found for the texts of one slice."""
    ids, both = next((i.values, unpack(b.as_py(), "<i4")) for i, b in zip(table["ids"], table["both"], strict=True) if i.is_valid)
    found = np.zeros((5, len(ids) + len(both)))
    for texts, sums in zip(table["texts"], table["sums"], strict=True):
        if texts.is_valid:
            found[:, unpack(texts.as_py(), "<i4")] += unpack(sums.as_py(), "<f8").reshape(5, -1)
    total, (own, fresh, parent, base, seen) = found[:4, : len(ids)], found[:, len(ids) :]
    for row, values in zip(total, (np.ones(len(both)), seen, base, np.log10(own + fresh * parent)), strict=True):
        row += np.bincount(both, values, len(ids))
    return pa.table({"doc_id": ids, "n_tokens": total[0].astype(np.int64), "n_known": total[1].astype(np.int64), "base_score": total[2], "score": total[3]})


def _frequent(documents: DataFrame, frequent: int) -> Known:
    """Count all training tokens; choose the words and pairs whose totals every task is to know."""

    def count(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        found = [tokens(b)[:2] for b in blocks(texts)]
        now, before = (np.concatenate(x) for x in zip(*found, strict=True))
        word, n = np.unique(now, return_counts=True)
        pair = paired(before, now)
        some, often = np.unique(pair, return_counts=True)
        some, often = some[often >= OFTEN], often[often >= OFTEN]
        at = find(some, pair)
        first = np.zeros(len(some) + 1, np.int64)  # any place of each, and of the others
        first[at] = np.arange(len(pair))
        first = first[:-1]
        context = pa.concat_arrays([pa.nulls(len(word), pa.int64()), pa.array(before[first].view(np.int64))])
        return [pa.array(np.concatenate((word, now[first])).view(np.int64)), context, pa.array(np.concatenate((n, often)))]

    counted = map_texts(documents, "doc_id", "text", "word long, context long, n long", count, limit=DEALT_BYTES)
    counts = written(counted.groupBy("word", "context").agg(F.sum("n").alias("n")), "words")
    alone = counts.where("context is null")
    total, kinds, texts = (x or 0 for x in alone.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == int(np.uint64(END).view(np.int64)), F.col("n")))).first())
    top = alone.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    hashes, n = np.asarray(top["word"]).astype(np.int64).view(np.uint64), np.asarray(top["n"]).astype(np.int64)
    own = ~np.isin(hashes, np.array([START, END], np.uint64))
    hashes, n = np.append(hashes[own], np.array([START, END], np.uint64)), np.append(n[own], [0, texts])
    order = np.argsort(hashes)
    words, n = hashes[order], n[order]
    top = counts.where("context is not null").orderBy(F.desc("n"), "word", "context").limit(min(FREQUENT_PAIRS, frequent)).toArrow()
    word, before = (np.asarray(top[c]).astype(np.int64).view(np.uint64) for c in ("word", "context"))
    w, c, pairs = find(words, word), find(words, before), paired(before, word)
    order = np.argsort(pairs)
    order = order[(w[order] >= 0) & (c[order] >= 0)]
    return Known(words, n, np.where(words == START, texts, np.where(words == END, 0, n)), total, kinds, pairs[order], c[order], w[order])


def _sum_tables(rows: DataFrame, known: Known, history: list[Totals], often: Pairs | None) -> tuple[Totals, np.ndarray]:
    """Tables after one more sweep than `history` has seen, and the training tokens of the frequent pairs."""
    words = len(known.words)
    shared = rows.sparkSession.sparkContext.broadcast((known, history))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, history = shared.value
        sums = np.zeros((SAMPLES, 2 * words + 1 + len(known.pairs)))
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["ids"]:
                    learnt = unpack(row["row"], "<i8") & 1
                    sums[0, 2 * words + 1 :] += np.bincount(unpack(row["word"], "<i4"), learnt * unpack(row["uses"], "<i4"), len(known.pairs))
                elif row["ids"] is None:
                    pairs = Pairs.of_row(row, known)
                    _add(sums, pairs, pairs.seated(history), words)
        keys = np.flatnonzero(sums.any(0))
        for at in range(0, len(keys), ROW_TOKENS):
            some = keys[at : at + ROW_TOKENS]
            yield pa.RecordBatch.from_arrays([pa.array(some), *[pa.array(v[some]) for v in sums]], names=["key", *DRAWS])

    found = rows.drop("both").mapInArrow(freeing(tally), "key long, " + ", ".join(f"{t} double" for t in DRAWS))
    found = found.groupBy("key").agg(*[F.sum(c).alias(c) for c in DRAWS]).toArrow()  # a row per frequent word and pair
    shared.unpersist()
    sums = np.zeros((SAMPLES, 2 * words + 1 + len(known.pairs)))
    sums[:, np.asarray(found["key"]).astype(np.int64)] = np.stack([np.asarray(found[c]).astype(float) for c in DRAWS])
    n = sums[0, 2 * words + 1 :].astype(np.int64)
    often = often or _often(known, n)
    _add(sums, often, often.seated(history), words)
    return Totals(sums[:, :words].T.copy(), sums[:, words : 2 * words].T.copy(), sums[:, 2 * words].copy()), n


def _often(known: Known, n: np.ndarray) -> Pairs:
    return Pairs(known.pair_context, known.pair_word, n, np.ones(len(n), np.int64), 0, known)


def _add(sums: np.ndarray, pairs: Pairs, tables: np.ndarray, words: int) -> None:
    """Add tables to those of frequent contexts, of frequent words, which follow these, and to the sum of all."""
    for total, values in zip(sums, tables.T, strict=True):
        for side, first in ((pairs.context, 0), (pairs.word, words)):
            at = side >= 0
            total[first : first + words] += np.bincount(side[at], values[at], words)
        total[2 * words] += values[pairs.word != ELSEWHERE].sum()


def score_texts(documents: DataFrame, learn: Column, frequent: int = FREQUENT) -> DataFrame:
    """Log10 probability of each whole text, learnt from documents for which `learn` holds.

    `documents` has doc_id and text; `learn` may use doc_id.  One row per row: doc_id,
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score
    (single-word model with one added to each count) and score.  Null and empty
    texts consist of their end alone; a null `learn` counts as false.  `frequent`
    bounds what is broadcast, not what is counted.
    """
    spark = documents.sparkSession
    known = _frequent(documents.where(learn), frequent)
    shared = spark.sparkContext.broadcast(known)
    groups = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << (PARTITION_BITS + SLICE_BITS)
        for batch in batches:
            for part in slices(batch, limit=DEALT_BYTES):
                yield _deal(part, shared.value, groups, number)
                number += 1 << SLICE_BITS

    dealt = documents.select(F.col("doc_id").cast("long").alias("id"), "text", learn.alias("learn")).mapInArrow(
        freeing(deal), "group long, slice long, word binary, context binary, row binary, both binary, ids array<long>")
    gathered = dealt.groupBy("group").applyInArrow(
        _gather, "slice long, ids array<long>, both binary, sizes binary, word binary, context binary, n binary, uses binary, row binary")
    with short_lived(gathered, "tokens") as rows:
        history, often = [], None
        for _ in range(SWEEPS + 1):
            totals, n = _sum_tables(rows if often is None else rows.where("ids is null"), known, history, often)
            often = often or _often(known, n)
            history.append(totals)
        scores = spark.sparkContext.broadcast((history, often.score(often.seated(history[:-1]), history[-1])))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, (history, of_often) = Sums(), scores.value
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    if row["ids"] is None:
                        pairs = Pairs.of_row(row, shared.value)
                        each = pairs.score(pairs.seated(history[:-1]), history[-1])
                        sums.add(unpack(row["row"], "<i8"), np.repeat(each, unpack(row["uses"], "<i4"), axis=1))
                    else:
                        sums.add(row["slice"] + (unpack(row["row"], "<i8") >> 1), of_often[:, unpack(row["word"], "<i4")] * unpack(row["uses"], "<i4"))
                        none = pa.nulls(1, pa.binary())
                        yield pa.RecordBatch.from_arrays([pa.array([row["slice"] >> SLICE_BITS]), pa.array([row["ids"]], pa.list_(pa.int64())), pa.array([row["both"]], pa.binary()), none, none], names=SUMS)
                    if len(sums.texts) >= SUMMED_TEXTS:
                        yield sums.take()
            yield sums.take()

        parts = rows.mapInArrow(freeing(score), "slice long, ids array<long>, both binary, texts binary, sums binary")
        scored = parts.groupBy("slice").applyInArrow(_finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
        out = written(scored.select("doc_id", "n_tokens", "n_known", F.lit(known.total).cast("long").alias("train_tokens"), "base_score", "score"), "scored")
    for broadcast in (shared, scores):
        broadcast.unpersist()
    return out
