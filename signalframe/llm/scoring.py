"""Scoring text with a compression-style language model.

A text is a sequence of tokens: its words, lower-cased in A-Z, and one end
mark. Each token is told by a series of yes-or-no decisions. Words that occur
at least twice, the most frequent first, have a short code built from their
counts. Any other word is announced by an escape code. It is then told by its
share of the words without a code or, if the training texts don't have it at
all, spelled letter by letter.

Several predictors look at every decision. One knows only how often each answer
is right, the others what followed in the training texts after the latest very
frequent word (which tells the language) or the word before; for letters, after
the last one to four. Their log-odds, kept in hashed tables, are mixed with
weights that a gate picks by how well the predictors know their context. First
weights are fitted on all training texts and words. So that none is judged by
tables that have seen it, both are halved, and each half is looked up in the
tables of the other. Within a text or a word they are refined online, by the error of the
predictions, after blocks that start small and double in size. The sum over all
decisions is the log probability of the text.

What the model gathers grows with the corpus: the table of all words and their
counts stays in Spark and is joined to the texts, and the table of contexts has
about a slot for every training token. Only its size is bounded, by what a
worker can hold (``MAX_TABLE_BITS``).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.common import fold, saved
from signalframe.sources.tables import read_table

#: The end mark; no word is empty.
END = b""
#: Codes, and so decisions about them, as a power of two. One code is the escape, the others belong to frequent words.
CODE_BITS = 17
#: The most frequent words, the latest of which is a context.
COMMON = 31
#: Slots of the table of contexts, as a power of two: as many as there are training tokens, within these bounds.
MIN_TABLE_BITS, MAX_TABLE_BITS = 18, 24
#: Slots of the tables for letters, and of the parts in which counts are added up.
LETTER_BITS, PART_BITS = 20, 16
#: What each predictor adds to both counts; log-odds are stored in steps of 1/SCALE.
PRIOR, SCALE = 0.1, 16.0
#: Log-odds from which a predictor counts as sure of its context.
SURE = 1.5
#: The first block of tokens, or of letters, after which weights are refined, and the size of a refinement.
TOKEN_BLOCK, LETTER_BLOCK, RATE = 16, 2, 0.02
#: Bytes of text scored, and tokens counted, at once; both bound a task's memory.
TOGETHER, COUNTED = 200_000, 2_000_000
#: Words spelled at once.
SPELLED = 4000
#: Steps of stored log-odds that count as one when the first weights are fitted, by the number of predictors.
STEPS = {3: 4, 4: 8}

_MIX = np.uint64(0x9E3779B97F4A7C15)
_GATE = np.array([(o != 0) + (abs(o) >= SURE * SCALE) for o in np.arange(256).astype(np.uint8).view(np.int8).astype(int)], np.uint8)

#: Decisions of some texts or words: whose each is, its answer, and its slot in each table.
Decisions = tuple[np.ndarray, np.ndarray, list[np.ndarray]]


def _slots(key: np.ndarray, bits: int) -> np.ndarray:
    key = key * _MIX
    key ^= key >> np.uint64(32)
    return ((key * _MIX) >> np.uint64(64 - bits)).view(np.int64)


def words_of(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


# White space as ``bytes.split`` knows it, and a random number for each byte.
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = _slots(np.arange(1, 257, dtype=np.uint64), 63).view(np.uint64)
_STEP = 0x2545F4914F6CDD1D


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``_STEP`` and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, x, np.uint64))) for x in (_STEP, pow(_STEP, -1, 1 << 64)))


def _word_hashes(text: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``text`` from ``low`` to ``high``, wherever it lies."""
    powers, inverse = _powers(1 << max(18, len(text).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES.take(text) * powers[:len(text)]))
    return (sums.take(high) - sums.take(low)) * inverse.take(low)


@dataclass
class Tokens:
    """The tokens of some texts: their code numbers, where texts start among them, and where each lies in ``joined``."""

    numbers: np.ndarray
    starts: np.ndarray
    joined: bytes
    low: np.ndarray
    high: np.ndarray

    def words(self, places: np.ndarray) -> list[bytes]:
        return [self.joined[a:b] for a, b in zip(self.low[places].tolist(), self.high[places].tolist())]


@dataclass
class Codes:
    """A prefix code for the frequent words: number 0 is the escape, word ``i`` of ``words`` is ``i + 1``."""

    words: list[bytes]
    counts: np.ndarray
    escaped: int
    table_bits: int = MIN_TABLE_BITS

    @cached_property
    def hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' hashes in ascending order, their numbers, and the place of the first hash for each value of the leading bits."""
        text, high = np.frombuffer(b"".join(self.words) + b" ", np.uint8), np.cumsum([len(w) for w in self.words], dtype=np.int64)
        found = _word_hashes(text, np.append(0, high)[:-1], high)
        order = np.argsort(found)
        leading = np.arange(1 << CODE_BITS, dtype=np.uint64) << np.uint64(64 - CODE_BITS)
        return np.append(found[order], np.uint64(2 ** 64 - 1)), np.append(order + 1, 0), np.append(np.searchsorted(found[order], leading), len(order))

    @cached_property
    def paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each number's path starts and how long it is; the decisions and answers of all paths; each decision's log-odds."""
        leaves = [self.escaped + 1, *map(int, self.counts)]
        if len(leaves) == 1:
            leaves.append(1)
        heap = [(n, i) for i, n in enumerate(leaves)]
        heapq.heapify(heap)
        above: dict[int, tuple[int, int]] = {}
        odds = np.zeros(len(leaves) - 1)
        for node in range(len(leaves) - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right] = (node, 0), (node, 1)
            odds[node] = np.log(b / a)
            heapq.heappush(heap, (a + b, len(leaves) + node))
        lengths, nodes, bits = [], [], []
        for leaf in range(len(leaves)):
            at, before = leaf, len(nodes)
            while at in above:
                node, bit = above[at]
                nodes.append(node)
                bits.append(bit)
                at = len(leaves) + node
            lengths.append(len(nodes) - before)
        size = np.array(lengths, np.int64)
        return np.cumsum(size) - size, size, np.array(nodes, np.int32), np.array(bits, np.int8), _stored(odds)

    @property
    def sizes(self) -> list[int]:
        """Slots of the tables of counted contexts."""
        return [(COMMON + 1) << CODE_BITS, 1 << self.table_bits]

    def read(self, texts: list[bytes]) -> Tokens:
        """The tokens of ``texts``; words are told apart by 64-bit hashes."""
        joined = b" ".join([*texts, b""]).lower()
        raw = np.frombuffer(joined, np.uint8)
        space = np.concatenate([[True], _SPACE.take(raw)])
        edges = np.flatnonzero(space[1:] != space[:-1])
        low, high = edges[::2], edges[1::2]
        borders = np.cumsum([0, *(len(t) + 1 for t in texts)])
        ends = np.searchsorted(low, borders[1:])  # an end mark, an empty word, follows each text's words
        low, high = np.insert(low, ends, 0), np.insert(high, ends, 0)
        hashes, numbers, first = self.hashes
        found = _word_hashes(raw, low, high)
        at = first.take((found >> np.uint64(64 - CODE_BITS)).view(np.int64))
        for _ in range(np.diff(first).max()):  # few hashes share their leading bits, so this is faster than a binary search
            at += hashes.take(at) < found
        return Tokens(np.where(hashes.take(at) == found, numbers.take(at), 0), np.append(0, ends + np.arange(1, len(texts) + 1))[:-1], joined, low, high)

    def decisions(self, numbers: np.ndarray, starts: np.ndarray) -> Decisions:
        """The decisions that tell tokens in order; ``starts`` marks the first ones of texts. The first slot is the decision itself."""
        first, size, nodes, bits, _ = self.paths
        before = np.concatenate([[0], numbers[:-1]]) + 1
        before[starts] = 0
        common = np.where((before > 1) & (before <= COMMON + 1), np.arange(len(numbers)), 0)
        common[starts] = starts
        latest = before[np.maximum.accumulate(common)]
        latest[(latest <= 1) | (latest > COMMON + 1)] = 1  # none in this text so far
        lengths = size[numbers]
        token = np.repeat(np.arange(len(numbers)), lengths)
        at = np.arange(len(token)) + np.repeat(first[numbers] - (np.cumsum(lengths) - lengths), lengths)
        node = nodes.take(at).astype(np.int64)
        return token, bits.take(at), [node, ((latest - 1) << CODE_BITS).take(token) + node,
                                      _slots(((before << CODE_BITS).take(token) + node).view(np.uint64), self.table_bits)]


LETTER_SIZES = [1 << 16, *[1 << LETTER_BITS] * 3]


def spelling(words: list[bytes]) -> Decisions:
    """The decisions that spell ``words``, each closed by a space; whose each is counts letters, not words."""
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(letters[:-1] == 32) + 1])
    back = [letters]
    for _ in range(4):  # letters before the word's first count as spaces
        previous = np.concatenate([[32], back[-1][:-1]])
        previous[start] = 32
        back.append(previous)
    turn = np.arange(8)
    place = ((1 << turn) | (letters[:, None] >> (8 - turn))).ravel()
    two = back[1] + (back[2] << 8)
    three = two + (back[3] << 16)
    return (np.repeat(np.arange(len(letters)), 8), ((letters[:, None] >> (7 - turn)) & 1).ravel().astype(np.int8),
            [np.repeat(back[1] << 8, 8) + place, *(_slots((np.repeat(c << 8, 8) + place).astype(np.uint64), LETTER_BITS) for c in (two, three, three + (back[4] << 24)))])


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """Some texts at a time; a very long one alone."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def _stored(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(SCALE * odds), -127, 127).astype(np.int8)


class Mixer:
    """Predictors' tables of log-odds, and the first weights for mixing them, a set for each gate."""

    def __init__(self, tables: list[np.ndarray], block: int):
        self.tables, self.block = tables, block
        self.weights = np.tile(np.eye(len(tables), dtype=np.float32)[0], (9, 1))  # before any fitting: all on the first predictor

    def _known(self, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Each predictor's stored log-odds, and the gate: how well the two longest contexts are known."""
        stored = [t.take(s) for t, s in zip(self.tables, slots)]
        return stored, _GATE.take(stored[-2].view(np.uint8)) + 3 * _GATE.take(stored[-1].view(np.uint8))

    @cached_property
    def _levels(self) -> tuple[np.ndarray, np.ndarray]:
        """The level of each stored log-odds, as a byte, and the middle of each level; zero has its own."""
        step = STEPS[len(self.tables)]
        stored, top = np.arange(256).astype(np.uint8).view(np.int8).astype(np.int64), 128 // step
        middle = (np.arange(top) + 0.5) * step - 0.5
        return np.sign(stored) * np.minimum(abs(stored) // step + 1, top) + top, np.concatenate([-middle[::-1], [0], middle])

    @property
    def cells(self) -> int:
        """Combinations of levels, in whole parts."""
        return -(-len(self._levels[1]) ** len(self.tables) >> PART_BITS) << PART_BITS

    def cell(self, slots: list[np.ndarray]) -> np.ndarray:
        """The combination of levels that the predictors have for each decision."""
        level, middle = self._levels
        cell = np.zeros(len(slots[0]), np.int64)
        for table, slot in zip(self.tables, slots):
            cell = cell * len(middle) + level.take(table.take(slot).view(np.uint8))
        return cell

    def fit(self, counts: np.ndarray) -> None:
        """Fit the first weights to how often each answer was right in each cell."""
        counts, middle = counts.reshape(-1, 2), self._levels[1]
        found = np.flatnonzero(counts.any(axis=1))
        odds = np.stack([middle.take(i) for i in np.unravel_index(found, [len(middle)] * len(self.tables))], axis=1)
        gate = [_GATE.take(np.ceil(abs(o)).astype(np.int64)) for o in odds.T[-2:]]
        for g in range(len(self.weights)):
            own = gate[0] + 3 * gate[1] == g
            self.weights[g] = _regression(odds[own] / SCALE, counts[found[own]], self.weights[g])

    def score(self, decisions: Decisions, starts: np.ndarray, n: int) -> np.ndarray:
        """Log probability of each item, a text or a word; ``starts`` are their first places of ``n``."""
        place, bit, slots = decisions
        odds, gate = self._known(slots)
        items, gates = len(starts), len(self.weights)
        item, cells = np.repeat(np.arange(items), np.diff(np.append(starts, n))), items * gates
        block = np.log2((np.arange(n) - starts[item]) // self.block + 1).astype(np.uint8)
        # Decisions are put in runs that share block, gate and item, and so their weights. They come in the order of items.
        part = (block * gates).take(place) + gate
        order, run = np.argsort(part, kind="stable"), part.astype(np.int64) * items + item.take(place)
        sign, odds = (1 - 2 * bit).astype(np.float32).take(order), [o.take(order) for o in odds]
        times = np.bincount(run)
        runs = np.flatnonzero(times)
        edges = np.append(0, np.cumsum(times[runs]))
        total, weights = np.zeros(items), np.repeat(self.weights.T / np.float32(SCALE), items, axis=1)  # a set for each text
        borders = np.searchsorted(runs, np.arange(int(block.max()) + 2) * cells)
        for first, last in zip(borders, borders[1:]):
            low, high = edges[first], edges[last]
            cell, at, many = runs[first:last] % cells, edges[first:last] - low, times[runs[first:last]]
            values = [o[low:high] for o in odds]
            mixed = sum(np.repeat(w[cell], many) * v for w, v in zip(weights, values))
            wrong = np.exp(np.clip(sign[low:high] * mixed, -30, 30))  # odds of the wrong answer
            total -= np.bincount(cell % items, np.add.reduceat(np.log(1 + wrong), at, dtype=np.float64), items)
            if high < len(place):
                error = -sign[low:high] * (wrong / (1 + wrong))
                step = RATE / SCALE ** 2 / np.sqrt(many)
                for w, v in zip(weights, values):
                    w[cell] += np.add.reduceat(error * v, at, dtype=np.float64) * step
        return total


def _regression(rows: np.ndarray, answers: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near ``start`` where there are few answers.

    ``answers`` tells how often each row had the answers no and yes.
    """
    weights, times = start.astype(np.float64), answers.sum(axis=1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (answers[:, 1] - times * p) - 20 * (weights - start)
        weights += np.clip(np.linalg.solve((rows * (times * p * (1 - p))[:, None]).T @ rows + 20 * np.eye(len(start)), slope), -0.5, 0.5)
    return weights


@dataclass
class TextModel:
    """The codes, both mixers, and the size of the training texts: tokens, distinct ones and those that occur once."""

    codes: Codes
    by_code: Mixer
    by_letter: Mixer
    tokens: int
    distinct: int
    once: int

    @cached_property
    def new(self) -> float:
        """Share of escapes that announce an unknown word.

        A word that occurs once was unknown to the rest of the training texts. By the same token, the rarest
        words with a code would have had none.
        """
        rarest = self.codes.counts[self.codes.counts == self.codes.counts.min(initial=self.tokens)].sum()
        return (self.once + 1) / (self.codes.escaped + int(rarest) + 2)

    def coded(self, tokens: Tokens) -> np.ndarray:
        """Log probability of each text's codes."""
        return self.by_code.score(self.codes.decisions(tokens.numbers, tokens.starts), tokens.starts, len(tokens.numbers))

    def spelled(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each of ``words`` behind an escape, given that it is unknown."""
        out = []
        for at in range(0, len(words), SPELLED):
            part = words[at:at + SPELLED]
            ends = np.cumsum([len(w) + 1 for w in part])
            out.append(self.by_letter.score(spelling(part), np.append(0, ends[:-1]), int(ends[-1])))
        return np.concatenate(out) if out else np.zeros(0)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` of all tokens in ``docs``, the end mark included."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []

        def counted() -> pa.RecordBatch:
            found = pa.array(held, pa.binary()).value_counts()
            return pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "count"])

        for batch in batches:
            for text in batch.column(0):
                held += words_of(text.as_py())
                if len(held) > COUNTED:
                    yield counted()
                    held = []
        yield counted()

    return (docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def _packed(counts: np.ndarray) -> bytes:
    """32-bit counts, compressed; their first bytes come first, then all second ones and so on, most of which are zero."""
    return zstandard.compress(np.ascontiguousarray(counts.view(np.uint8).reshape(-1, 4).T).tobytes(), level=1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _sums(rows: DataFrame, decide: Callable[[pa.Array, int], Iterator[Decisions]], size: int,
          finish: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """How often each answer was right in each of ``size`` slots, over all decisions that ``decide`` finds in the one column of ``rows``.

    Rows are halved by their hash, and ``decide`` is told the half. Each task counts
    into an array of its own. These are added up part by part; what ``finish`` makes
    of the two halves' sums is returned with the part's number.
    """
    def counter(half: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * size, np.int32)
            for batch in batches:
                for _, bit, slots in decide(batch.column(0), half):
                    for slot in slots:
                        np.add.at(counts, 2 * slot + bit, np.int32(1))
            for number, part in enumerate(counts.reshape(size >> PART_BITS, -1)):
                if part.any():
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([half], pa.int32()),
                                                      pa.array([_packed(part)], pa.binary())], ["part", "half", "counts"])
        return count

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, half, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                halves = sums.setdefault(number, np.zeros((2, 2 << PART_BITS), np.int64))
                halves[half] += _unpacked(packed.as_py())
        for number, halves in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([finish(halves).tobytes()], pa.binary())], ["part", "sums"])

    first, second = (rows.where(F.pmod(F.xxhash64(rows.columns[0]), F.lit(2)) == half).mapInArrow(counter(half), "part int, half int, counts binary")
                     for half in (0, 1))
    for row in first.unionByName(second).repartition("part").mapInArrow(add, "part int, sums binary").toLocalIterator():
        yield row["part"], row["sums"]


def _tables(rows: DataFrame, decide: Callable[[pa.Array], Iterator[Decisions]], sizes: list[int]) -> list[list[np.ndarray]]:
    """Tables of log-odds of the given sizes: from all rows, and for each half of them from the other half."""
    starts = np.cumsum([0, *sizes[:-1]])

    def placed(found: pa.Array, half: int) -> Iterator[Decisions]:
        for item, bit, slots in decide(found):
            yield item, bit, [start + slot for start, slot in zip(starts, slots)]

    def odds(halves: np.ndarray) -> np.ndarray:
        return np.stack([_stored(np.log((n[1::2] + PRIOR) / (n[::2] + PRIOR))) for n in (halves[0] + halves[1], halves[1], halves[0])])

    tables = np.zeros((3, sum(sizes) >> PART_BITS, 1 << PART_BITS), np.int8)
    for part, found in _sums(rows, placed, sum(sizes), odds):
        tables[:, part] = np.frombuffer(found, np.int8).reshape(3, -1)
    return [np.split(t.ravel(), starts[1:]) for t in tables]


def _fitted(rows: DataFrame, decide: Callable[[pa.Array], Iterator[Decisions]], sizes: list[int], block: int, known: list[np.ndarray]) -> Mixer:
    """A mixer of the tables in ``known``, which have the first slots, and of those counted from ``rows``; its weights are fitted to all rows."""
    mixer, *apart = [Mixer([*known, *tables], block) for tables in _tables(rows, lambda found: (
        (item, bit, slots[len(known):]) for item, bit, slots in decide(found)), sizes)]
    shared = rows.sparkSession.sparkContext.broadcast(apart)

    def in_cells(found: pa.Array, half: int) -> Iterator[Decisions]:
        for item, bit, slots in decide(found):
            yield item, bit, [shared.value[half].cell(slots)]

    counts = np.zeros((mixer.cells >> PART_BITS, 2 << PART_BITS), np.int64)
    for part, found in _sums(rows, in_cells, mixer.cells, lambda halves: halves.sum(axis=0)):
        counts[part] = np.frombuffer(found, np.int64)
    shared.destroy()  # else every worker's copy stays on its disk
    mixer.fit(counts)
    return mixer


def _frequent_words(counts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The most frequent words that occur at least twice and their counts, as many as there are codes.

    Words are cut off between two counts, found in a table of how many words have each.
    """
    together = F.sum("words").over(Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, 0))
    least = (counts.where("count > 1").groupBy("count").agg(F.count(F.lit(1)).alias("words")).withColumn("together", together)
             .where(F.col("together") < (1 << CODE_BITS)).agg(F.min("count")).first()[0])
    top = [] if least is None else sorted(((-r["count"], bytes(r["word"])) for r in counts.where(F.col("count") >= least).collect()))
    return [w for _, w in top], np.array([-n for n, _ in top], np.int64)


def train_text_model(docs: DataFrame) -> tuple[TextModel, DataFrame]:
    """A model of the texts in ``docs``, and their word counts (``word``, ``count``) as a stored table."""
    counts = saved(count_words(docs), "word-counts")
    tokens, distinct, once = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1)), F.count(F.when(F.col("count") == 1, 1))).first()
    words, sizes = _frequent_words(counts)
    codes = Codes(words, sizes, tokens - int(sizes.sum()), min(MAX_TABLE_BITS, max(MIN_TABLE_BITS, tokens.bit_length())))
    codes.paths, codes.hashes  # made once, here, and sent along
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def in_texts(texts: pa.Array) -> Iterator[Decisions]:
        for group in _groups(texts):
            tokens = shared.value.read(group)
            yield shared.value.decisions(tokens.numbers, tokens.starts)

    def in_words(found: pa.Array) -> Iterator[Decisions]:
        for at in range(0, len(found), SPELLED):
            yield spelling(found[at:at + SPELLED].to_pylist())

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    by_code = _fitted(texts, in_texts, codes.sizes, TOKEN_BLOCK, [codes.paths[4]])
    shared.destroy()
    by_letter = _fitted(counts.where("length(word) > 0").select("word"), in_words, LETTER_SIZES, LETTER_BLOCK, [])
    return TextModel(codes, by_code, by_letter, tokens, distinct, once), counts


def score_texts(docs: DataFrame, model: TextModel, counts: DataFrame) -> DataFrame:
    """The log10 probability of every text in ``docs``, by the model and by word frequency alone.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_bytes``, ``n_tokens``
    (words and the end mark), ``n_known`` (tokens that occur in the training
    texts), ``base_score`` (each token by its smoothed share of the training
    tokens) and ``score``. Total bits per byte are
    ``-score * log2(10) / n_bytes``. A null text is empty: its end mark is scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    total = model.tokens + 0.5 * (model.distinct + 1)
    names = ["doc_id", "__row", "n_bytes", "n_tokens", "coded_known", "coded_base", "coded", "rare"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, row = shared.value, TaskContext.get().partitionId() << 33
        shares = np.concatenate([[0.0], np.log10((own.codes.counts + 0.5) / total)])
        for batch in batches:
            at = 0
            for group in _groups(batch.column(1)):
                tokens, part, n = own.codes.read(group), batch.slice(at, len(group)), len(group)
                lengths = np.diff(np.append(tokens.starts, len(tokens.numbers)))
                doc, unknown = np.repeat(np.arange(n), lengths), np.flatnonzero(tokens.numbers == 0)
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(doc[unknown], minlength=n))), pa.int32()),
                                                pa.array(tokens.words(unknown), pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.arange(row, row + n)), pa.array([len(t) for t in group], pa.int64()), pa.array(lengths),
                     pa.array(np.bincount(doc, tokens.numbers > 0, n).astype(np.int64)), pa.array(np.bincount(doc, shares[tokens.numbers], n)),
                     pa.array(own.coded(tokens)), rare], names)
                at, row = at + n, row + n

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            seen = batch.column(2).to_numpy()
            scores = np.log(1 - own.new) + np.log(np.maximum(seen, 1) / max(own.codes.escaped, 1))
            unseen = np.flatnonzero(seen == 0)
            if len(unseen):
                words, which = np.unique(np.array(batch.column(1).take(pa.array(unseen)).to_pylist(), object), return_inverse=True)
                scores[unseen] = np.log(own.new) + own.spelled(words.tolist())[which]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((seen > 0).astype(np.int64)), pa.array(np.log10((seen + 0.5) / total)), pa.array(scores)],
                ["__row", "known", "base", "score"])

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    scored = saved(kept.mapInArrow(score, "doc_id long, __row long, n_bytes long, n_tokens long, coded_known long, coded_base double, "
                                          "coded double, rare array<binary>"), "scores")
    looked = (scored.select("__row", F.explode("rare").alias("word")).join(counts, "word", "left")
              .select("__row", "word", F.coalesce("count", F.lit(0)).alias("seen"))
              .mapInArrow(weigh, "__row long, known long, base double, score double")
              .groupBy("__row").agg(*[F.sum(c).alias(c) for c in ("known", "base", "score")]))
    return (scored.drop("rare").join(looked, "__row", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("coded_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("coded_base") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        ((F.col("coded") + F.coalesce("score", F.lit(0.0))) / np.log(10)).alias("score")))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score the whole ``documents`` table with a model of its training folds; the second fold is held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == 1
    model, counts = train_text_model(docs.where(~F.coalesce(held_out, F.lit(False))))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
