"""Score texts with a compressor's language model: online logistic mixing of hashed-context bit predictors.

Every word is spelled in bits: five for the size of its frequency rank, then the rank itself.
Words that training holds once or never are spelled byte by byte. For each bit, three predictors look up how often
it was 1 in training: after nothing, after the last word, and after the last two (in a byte: after the
last one, two and three bytes). Gated weights mix their opinions, and a refinement corrects the
result by what came true. Both start from what all training texts taught and go on learning inside each text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, functions as F

from cinelake.llm.copies import add_up
from cinelake.llm.words import LOWER, Words, find_words, mix, pieces
from cinelake.session import materialize

END_WORD = np.uint64(0x5EED)
# Words that are spelled by rank and whose counts every task holds; the others are spelled in bytes, their counts joined.
FREQUENT = 1 << 19
RANK_BITS = 20
SIZE_BITS = 5
# The size that announces a word spelled in bytes.
SPELLED = 31
# Kinds of units: ranks by their size, bytes, and sizes; and how many bits each takes.
BYTE, SIZE = 30, 31
LENGTHS = np.array([*range(BYTE), 8, SIZE_BITS], np.uint8)
# Slots of the predictors: every bit of a rank, then bytes after one byte, then bytes after more.
NODES = (1 << RANK_BITS) + (1 << SIZE_BITS)
BYTES_AT = NODES
LONGER_AT = BYTES_AT + (1 << 16)
LONGER = 1 << 18
WORDS_AT = LONGER_AT + LONGER
# Slots after words come in parts of this size; their number grows with the training words up to the most a task can hold.
PART = 1 << 16
MOST_PARTS = 256
# The slots of bytes make so many parts.
LETTER_PARTS = (WORDS_AT - BYTES_AT) // PART
# Bytes of text that are split into words at once, and those whose texts are mixed in order of length.
PIECE = 1 << 20
MIXED = 1 << 23
# Units of one text whose bits are counted from 0, and bits whose opinions are held at once.
TURN = 1 << 17
OPINIONS = 1 << 22
# Bits that are looked up at once, and copies of each sum, which are filled in turn so that no addition waits for the last.
LOOKED_UP = 1 << 15
COPIES = 4
# Bits of a text between two corrections of its weights, and texts that take them together: few enough for fast memory.
STRIDE = 512
TOGETHER = 64
# Bits whose odds are multiplied before their logarithm is taken: few enough for a 64-bit float.
PRODUCT = 8
# Units or words that a task adds up at most before they are shuffled.
HELD = 4_000_000
# Opinions from -8 to 8 that are corrected apart, and how fast the mixer follows its errors.
STEPS = 33
WEIGHT_RATE = 0.002
REFINE_RATE = 0.02
GATES = 16
LOGS = np.log(np.arange(1 << 16) + 0.4).astype(np.float32)
SURE = np.digitize(np.arange(1 << 16), [1, 3, 12]).astype(np.uint8)
# Spread the beginnings of numbers and their contexts over the slots.
BIT_SPREAD, SEED_SPREAD = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


class Units(NamedTuple):
    """Numbers to be spelled in bits, in text order: the size of a rank, a rank, or a byte.

    The key of a word's unit has the two words before it, then its rank or, from the top down, its size.
    That of a byte is negative and has, from the lowest bits up, the byte and the three before it.
    ``parts`` says how many parts the slots after words have.
    """

    keys: np.ndarray
    kinds: np.ndarray
    parts: int


def rank_size(ranks: np.ndarray) -> np.ndarray:
    """How many bits follow the first one of each rank; ``SPELLED`` for rank 0."""
    # The exponent of a 32-bit float, which holds every rank exactly.
    return np.where(ranks > 0, (ranks.astype(np.float32).view(np.int32) >> 23) - 127, SPELLED).astype(np.int64)


def find_kinds(keys: np.ndarray) -> np.ndarray:
    """The kind of each word's unit."""
    low = (1 << RANK_BITS) - 1
    what = keys & low
    return np.where(what > low - (1 << SIZE_BITS), SIZE, rank_size(what)).astype(np.uint8)


def last_word(keys: np.ndarray, kinds: np.ndarray | int) -> np.ndarray:
    """A hash of the last word before each unit with the unit's kind."""
    return mix((keys >> RANK_BITS & (1 << RANK_BITS) - 1) << 6 | kinds)


def find_parts(units: Units) -> np.ndarray:
    """The part of the slots after words that holds each unit; ``parts`` is a power of two."""
    found = np.empty(len(units.keys), np.uint16)
    for begin in range(0, len(found), PART):
        at = slice(begin, begin + PART)
        found[at] = last_word(units.keys[at], units.kinds[at]) & np.uint64(units.parts - 1)
    return found


def find_units(words: Words, ranks: np.ndarray, first: np.ndarray, parts: int) -> tuple[Units, np.ndarray]:
    """The units of some texts, and where each text's begin.

    ``ranks`` has one number for every word and every text's end; those of text ``t`` begin at ``first[t]``.
    """
    end = first[1:] - 1
    of_word = np.delete(np.arange(len(ranks)), end)
    size = np.zeros(len(ranks), np.int64)
    size[of_word] = words.ends - words.starts
    begin = np.zeros(len(ranks), np.int64)
    begin[of_word] = words.starts
    # A text begins as if after two others' ends.
    before = [np.roll(ranks, k) for k in (1, 2)]
    for k, earlier in enumerate(before):
        for skip in range(k + 1):
            at = first[:-1] + skip
            earlier[at[at < first[1:]]] = ranks[end[at < first[1:]]]
    context = before[1] << 2 * RANK_BITS | before[0] << RANK_BITS
    count = np.where(ranks > 0, 2, size + 2)
    ends = np.cumsum(count)
    keys, kinds = np.zeros(ends[-1], np.int64), np.full(ends[-1], BYTE, np.uint8)
    sizes = rank_size(ranks)
    keys[ends - count] = context | (1 << RANK_BITS) - 1 - sizes
    kinds[ends - count] = SIZE
    known = np.flatnonzero(ranks)
    keys[ends[known] - 1] = context[known] | ranks[known]
    kinds[ends[known] - 1] = sizes[known]

    spelled = np.flatnonzero(ranks == 0)
    length = size[spelled]
    letters = length + 1
    letter = np.arange(letters.sum()) - np.repeat(np.cumsum(letters) - letters, letters)
    place = np.repeat(begin[spelled], letters) + letter
    body = np.append(words.body, np.uint8(32))

    def back(k: int) -> np.ndarray:
        return np.where(letter >= k, LOWER[body[np.maximum(place - k, 0)]], 32)

    value = np.where(letter < np.repeat(length, letters), back(0), 32)
    keys[keys == 0] = value | back(1) << 8 | back(2) << 16 | back(3) << 24 | np.int64(-1 << 63)
    return Units(keys, kinds, parts), np.concatenate([[0], ends])[first]


def find_bits(units: Units) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Which units, the values of their bits, and these bits' slots by predictor, for some units of one kind at a time.

    Values and slots have a row for each bit of the units, from the first one on.
    """
    # Units with near slots follow each other, so that these are in fast memory.
    order = np.argsort(units.kinds.astype(np.uint16) << 8 | find_parts(units), kind="stable")
    ends = np.cumsum(np.bincount(units.kinds, minlength=len(LENGTHS)))
    for kind, length in enumerate(LENGTHS.tolist()):
        own = order[ends[kind - 1] if kind else 0 : ends[kind]]
        step = LOOKED_UP // max(length, 1)
        for begin in range(0, len(own) if length else 0, step):
            at = own[begin : begin + step]
            yield at, *kind_bits(units.keys[at], kind, length, units.parts)


def kind_bits(keys: np.ndarray, kind: int, length: int, parts: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The values of all bits of units of one kind, and their slots by predictor."""
    if kind == BYTE:
        last = keys >> 8 & 0xFFFF
        value, base = keys & 0xFF, BYTES_AT + 256 * (last & 0xFF)
        seeds = mix(last), mix(keys >> 8 & 0xFFFFFF | 1 << 24)
        start, mask = LONGER_AT, LONGER - 1
    else:
        low = (1 << RANK_BITS) - 1
        value, base = (low - (keys & low), 1 << RANK_BITS) if kind == SIZE else (keys & (1 << length) - 1, 1 << length)
        one = last_word(keys, kind)
        seeds = one, mix(one + (keys >> 2 * RANK_BITS).view(np.uint64))
        start, mask = WORDS_AT + (one & np.uint64(parts - 1)).view(np.int64) * PART, PART - 1
    # A leading 1 tells beginnings of different lengths apart.
    node = (value | 1 << length) >> np.arange(length)[::-1, None]
    bits = node & 1
    node >>= 1
    slots = [node + base]
    spread = node.view(np.uint64)
    spread *= np.uint64(BIT_SPREAD * SEED_SPREAD % (1 << 64))
    for seed in seeds:
        slot = spread + seed * np.uint64(SEED_SPREAD)
        slot >>= np.uint64(40)
        slot = slot.view(np.int64)
        slot &= mask
        slot += start
        slots.append(slot)
    return bits, slots


def look_up(units: Units, table: np.ndarray, seen: bool) -> list[np.ndarray]:
    """Each predictor's opinion of every bit, in text order; the lowest bit of the first one's is the true value."""
    ends = np.cumsum(LENGTHS[units.kinds], dtype=np.int64)
    found = [np.empty(ends[-1], np.float32) for _ in range(3)]
    for at, bits, slots in find_bits(units):
        place = ends[at] - np.arange(1, 1 + len(bits))[::-1, None]
        for opinion, slot in zip(found, slots):
            if seen:
                slot <<= 1
                slot += bits
            values = table.take(slot, mode="clip")
            if slot is slots[0]:
                # How sure the first one is plays no part in the mixing.
                marked = values.view(np.int32)
                marked &= ~1
                marked |= bits.astype(np.int32)
            opinion[place] = values
    return found


def small_counts(counts: np.ndarray) -> np.ndarray:
    """Pairs of counts as one number each: 16 bits for the zeros, 16 above for the ones. Larger pairs are scaled down."""
    scale = np.maximum(counts.max(axis=1, initial=0) / 65_000, 1)
    return np.ceil(counts / scale[:, None]).astype("<u2").view("<u4").ravel()


def opinions(counts: np.ndarray, seen: bool) -> np.ndarray:
    """What the counts of each slot say of its next bit: the log odds of a 1, with how sure they are in the two lowest bits.

    Where the bit was ``seen`` in training, its own count is taken out: a slot then has a number for a 0 and one for a 1.
    """
    found = np.zeros((len(counts), 1 + seen), np.float32)
    for begin in range(0, len(counts), PART):
        at = begin + np.flatnonzero(counts[begin : begin + PART])
        for bit in range(1 + seen):
            zeros, ones = counts[at] & 0xFFFF, counts[at] >> 16
            if seen:
                own = ones if bit else zeros
                own -= own > 0
            odds = LOGS[ones] - LOGS[zeros]
            # Tiny instead of 0, as the lowest bits alone would make a number that is slow to work with.
            odds[odds == 0] = 1e-30
            found[at, bit] = (odds.view(np.uint32) & ~np.uint32(3) | SURE[np.maximum(zeros, ones)]).view(np.float32)
    return found.ravel()


class Vocabulary(NamedTuple):
    """Frequent words by hash, in order, with their counts and ranks (1 for the most frequent).

    ``begins`` says where the words with the same highest bits begin.
    """

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray) -> Vocabulary:
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        ranks = np.empty(len(words), np.int64)
        ranks[np.lexsort((words, -counts))] = np.arange(1, len(words) + 1)
        bits = len(words).bit_length() + 1
        heads = (words >> 64 - bits) + (1 << bits - 1)
        return cls(words, counts, ranks, np.searchsorted(heads, np.arange(1 << bits)))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and count of each word; 0 for others."""
        if not len(self.words):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        bits, last = len(self.begins).bit_length() - 1, len(self.words) - 1
        at = np.minimum(self.begins[(codes >> 64 - bits) + (1 << bits - 1)], last)
        behind = np.flatnonzero(self.words[at] < codes)
        while len(behind):
            at[behind] += 1
            behind = behind[at[behind] <= last]
            behind = behind[self.words[at[behind]] < codes[behind]]
        at = np.minimum(at, last)
        known = self.words[at] == codes
        return np.where(known, self.ranks[at], 0), np.where(known, self.counts[at], 0)


def read_files(files: tuple[str, ...]) -> pa.Table:
    """Parquet files of the shared folder, read inside a task."""
    return pa.concat_tables([pq.read_table(path, filesystem=system) for system, path in map(FileSystem.from_uri, files)])


@lru_cache(maxsize=1)
def read_vocabulary(files: tuple[str, ...]) -> Vocabulary:
    rows = read_files(files)
    return Vocabulary.of(rows["word"].to_numpy(), rows["n"].to_numpy())


@lru_cache(maxsize=1)
def read_predictors(vocabulary: tuple[str, ...], files: tuple[str, ...], parts: int, seen: bool) -> np.ndarray:
    """The opinions of all slots."""
    # Those of an earlier step would double the memory.
    read_predictors.cache_clear()
    table = np.zeros((WORDS_AT + parts * PART, 1 + seen), np.float32)
    words = read_vocabulary(vocabulary)
    alone = np.zeros(NODES * 2)
    for begin in range(0, len(words.ranks), PART):
        ranks, counts = words.ranks[begin : begin + PART], words.counts[begin : begin + PART]
        keys = np.concatenate([ranks, (1 << RANK_BITS) - 1 - rank_size(ranks)])
        n = np.concatenate([counts, counts]).astype(float)
        for at, bits, slots in find_bits(Units(keys, find_kinds(keys), parts)):
            np.add.at(alone, (2 * slots[0] + bits).ravel(), np.tile(n[at], len(bits)))
    table[:NODES] = opinions(small_counts(alone.reshape(NODES, 2)), seen).reshape(NODES, -1)
    for part, data in chain.from_iterable(zip(*read_files((file,)).select(["part", "counts"]).columns) for file in files):
        # The parts of bytes have the numbers after those of words.
        begin = WORDS_AT + part.as_py() * PART if part.as_py() < parts else BYTES_AT + (part.as_py() - parts) * PART
        table[begin : begin + PART] = opinions(np.frombuffer(data.as_buffer(), np.uint32), seen).reshape(PART, -1)
    return table.ravel()


def tokens(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts, the hashes of all words and ends, and where each text's begin."""
    found = find_words(texts)
    codes = np.insert(found.codes, found.first[1:], np.full(len(texts), END_WORD)).view(np.int64)
    return found, codes, found.first + np.arange(len(texts) + 1)


class Mixer(NamedTuple):
    """Weights by predictor and gate, and corrections by mixed opinion; all in log odds."""

    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def start(cls) -> Mixer:
        return cls(np.full((3, GATES), 0.35), np.zeros(STEPS))

    def follow(self, units: Units, first: np.ndarray, table: np.ndarray, seen: bool) -> tuple[np.ndarray, Mixer]:
        """Bits that each text takes, and the mixer as the texts leave it on average.

        Every text starts from this mixer and corrects its own copy as it goes on. ``table`` has the counts
        of every slot, or what :func:`opinions` made of them for texts that were ``seen`` in training or not.
        """
        if table.dtype != np.float32:
            table = opinions(table, seen)
        n = len(first) - 1
        weights = np.repeat(self.weights.astype(np.float32)[:, None], n, axis=1)
        refined = np.tile(self.refined.astype(np.float32), (n, 1))
        cost = np.zeros(n)
        before = np.concatenate([[0], np.cumsum(LENGTHS[units.kinds], dtype=np.int64)])
        for turn in range(0, int(np.diff(first).max(initial=0)), TURN):
            texts = np.flatnonzero(np.diff(first) > turn)
            begin = first[texts] + turn
            end = np.minimum(begin + TURN, first[texts + 1])
            size = before[end] - before[begin]
            # Texts of like length go together, the longest first.
            order = np.argsort(-size, kind="stable")
            cuts = np.flatnonzero(np.diff(np.cumsum(size[order]) // OPINIONS)) + 1
            for some in np.split(order, cuts):
                at = ranges(begin[some], end[some] - begin[some])
                own = Units(units.keys[at], units.kinds[at], units.parts)
                mix_texts(look_up(own, table, seen), size[some], texts[some], weights, refined, cost)
        return cost / np.log(2), Mixer(weights.mean(axis=1), refined.mean(axis=0))


def ranges(start: np.ndarray, count: np.ndarray, step: int = 1) -> np.ndarray:
    """``count`` numbers from each ``start`` on, ``step`` apart."""
    return np.arange(count.sum()) * step + np.repeat(start - (np.cumsum(count) - count) * step, count)


def mix_texts(opinions: list[np.ndarray], size: np.ndarray, texts: np.ndarray,
              weights: np.ndarray, refined: np.ndarray, cost: np.ndarray) -> None:
    """Add to the ``cost`` of ``texts`` and correct their ``weights`` and ``refined``; ``size`` has their numbers of bits."""
    end = np.cumsum(size)
    begin = end - size
    # The next text takes the place of each that ends.
    going, waiting = np.split(np.arange(len(size)), [TOGETHER])
    while len(going):
        start, stop = begin[going], np.minimum(begin[going] + STRIDE, end[going])
        spans = [slice(*s) for s in zip(start.tolist(), stop.tolist())]
        text = texts[going]
        own, own_refined = weights[:, text], refined[text]
        x = [np.concatenate([values[s] for s in spans]) for values in opinions]
        cost[text] += mix_bits(x, stop - start, own, own_refined)
        weights[:, text], refined[text] = own, own_refined
        begin[going] = stop
        left = going[stop < end[going]]
        free = len(going) - len(left)
        going, waiting = np.concatenate([left, waiting[:free]]), waiting[free:]


def mix_bits(x: list[np.ndarray], count: np.ndarray, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """The cost of the next ``count`` bits of each text; corrects the texts' ``weights`` and ``refined``.

    ``x`` is from :func:`look_up` and is overwritten.
    """
    bits = x[0].view(np.int32) & 1
    text = np.arange(len(count), dtype=np.int32)
    gate = x[1].view(np.int32) & 3
    gate <<= 2
    gate |= x[2].view(np.int32) & 3
    gate += np.repeat(text * (COPIES * GATES), count)
    gate += np.arange(0, len(gate) * GATES, GATES, dtype=np.int32) & (COPIES - 1) * GATES
    gate = gate.astype(np.int64)
    copies = np.repeat(weights[:, :, None], COPIES, axis=2)
    mixed = copies[0].take(gate, mode="clip")
    mixed *= x[0]
    for w, i in zip(copies[1:], x[1:]):
        part = w.take(gate, mode="clip")
        part *= i
        mixed += part
    np.clip(mixed, -8, 8, out=mixed)
    # Each opinion has a place for a 0 and one for a 1.
    spot = ((mixed + 8) * ((STEPS - 1) / 16) + 0.5).astype(np.int32)
    spot += np.repeat(text * STEPS, count)
    spot <<= 1
    spot |= bits
    spot = spot.astype(np.int64)
    # The odds against what came true, as mixed and as refined.
    sign = (1 - 2 * bits).astype(np.float32)
    mixed *= sign
    against = np.exp(mixed, out=mixed)
    odds = np.exp(np.stack([refined, -refined], axis=-1)).take(spot, mode="clip")
    odds *= against
    odds += 1
    error = against / (against + 1)
    error *= sign
    for w, i in zip(weights, x):
        i *= error
        w -= WEIGHT_RATE * np.bincount(gate, i, copies[0].size).reshape(copies[0].shape).sum(axis=1)
    missed = np.bincount(spot, 1 - 1 / odds, 2 * refined.size).reshape(*refined.shape, 2)
    refined += REFINE_RATE * (missed[..., 1] - missed[..., 0])
    products = -(-count // PRODUCT)
    product = np.multiply.reduceat(odds.astype(np.float64), ranges(np.cumsum(count) - count, products, PRODUCT))
    return np.add.reduceat(np.log(product), np.cumsum(products) - products)


class Model(NamedTuple):
    """Where the trained tables lie in the shared folder, and the mixer, which travels with the tasks."""

    vocabulary: tuple[str, ...]
    files: tuple[str, ...]
    parts: int
    mixer: Mixer

    def follow(self, found: list[tuple[Units, np.ndarray]], seen: bool = False) -> tuple[np.ndarray, Mixer]:
        """Bits that each text with its end takes, and the mixer that the texts leave; ``found`` is from :func:`find_units`."""
        units = Units(*[np.concatenate(c) for c in zip(*[u[:2] for u, _ in found])], self.parts)
        begin = np.cumsum([0, *[len(u.keys) for u, _ in found]])
        first = np.concatenate([[0], *[f[1:] + b for (_, f), b in zip(found, begin)]])
        return self.mixer.follow(units, first, read_predictors(self.vocabulary, self.files, self.parts, seen), seen)


def count_contexts(texts: DataFrame, vocabulary: tuple[str, ...], parts: int) -> DataFrame:
    """Counts of 0 and 1 in the slots after words and of bytes, as rows ``part int, counts binary``.

    Tasks add up equal units with equal contexts before these are shuffled, and each part of the
    slots is filled by one task as its rows stream in. The parts of bytes come after the ``parts`` of words.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = read_vocabulary(vocabulary)
        held: list[np.ndarray] = []
        spelled = np.zeros(2 * LETTER_PARTS * PART, np.int64)

        def close() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            counts = counts.astype(np.int32)
            part = find_parts(Units(keys, find_kinds(keys), parts))
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            chosen = [order[cuts[p] : cuts[p + 1]] for p in used]
            blobs = [pa.array([c[at].tobytes() for at in chosen], pa.binary()) for c in (keys, counts)]
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *blobs], ["part", "units", "counts"])

        for piece in pieces(batches, limit=PIECE):
            found, codes, first = tokens(piece.column("text"))
            units, _ = find_units(found, words.find(codes)[0], first, parts)
            held.append(units.keys[units.kinds != BYTE])
            letters = units.kinds == BYTE
            for _, bits, slots in find_bits(Units(units.keys[letters], units.kinds[letters], parts)):
                for slot in slots:
                    np.add.at(spelled, (2 * (slot - BYTES_AT) + bits).ravel(), np.ones(bits.size, np.int64))
            if sum(map(len, held)) > HELD:
                yield close()
                held = []
        if held:
            yield close()
        for number, counts in enumerate(np.split(spelled, LETTER_PARTS)):
            if counts.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([parts + number], pa.int32()), pa.array([b""]), pa.array([counts.tobytes()])], ["part", "units", "counts"]
                )

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        n_held = 0

        def close() -> None:
            for part, rows in held.items():
                table = filled.setdefault(part, np.zeros(2 * PART, np.int32))
                names, n = map(np.concatenate, zip(*rows))
                for at, bits, slots in find_bits(Units(names, find_kinds(names), parts)):
                    for slot in slots[1:]:
                        np.add.at(table, (2 * (slot - WORDS_AT - part * PART) + bits).ravel(), np.tile(n[at], len(bits)))
            held.clear()

        for batch in batches:
            for part, keys, counts in zip(batch.column("part").to_pylist(), batch.column("units"), batch.column("counts")):
                if part >= parts:
                    filled[part] = filled.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
                    continue
                names = np.frombuffer(keys.as_buffer(), np.int64)
                held.setdefault(part, []).append((names, np.frombuffer(counts.as_buffer(), np.int32)))
                n_held += len(names)
                if n_held > HELD:
                    close()
                    n_held = 0
        close()
        for part, table in filled.items():
            data = small_counts(table.reshape(PART, 2)).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([data])], ["part", "counts"])

    rows = texts.select("text").mapInArrow(count, "part int, units binary, counts binary")
    return rows.repartition("part").mapInArrow(fill, "part int, counts binary")


def train_model(texts: DataFrame, vocabulary: tuple[str, ...], words: int) -> Model:
    """Learn from the ``text`` of all rows, which hold ``words`` words and ends.

    The tables stay in the shared folder. Every text also trains the mixer, from the same start; the results are averaged.
    """
    parts = min(max(1 << (16 * words // PART).bit_length(), 1), MOST_PARTS)
    files = materialize(texts.sparkSession, count_contexts(texts, vocabulary, parts), "predictors").inputFiles()
    model = Model(vocabulary, tuple(files), parts, Mixer.start())

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(GATES * 3 + STEPS), 0
        words = read_vocabulary(vocabulary)
        for texts in pieces(batches, limit=MIXED):
            spelled = []
            for piece in pieces([texts], limit=PIECE):
                found, codes, first = tokens(piece.column("text"))
                spelled.append(find_units(found, words.find(codes)[0], first, parts))
            _, mixer = model.follow(spelled, seen=True)
            total += texts.num_rows * np.concatenate([mixer.weights.ravel(), mixer.refined])
            n += texts.num_rows
        if n:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "total": total, "n": np.full(len(total), n)})

    learned = texts.select("text").mapInArrow(learn, "place long, total double, n long")
    means = [r[1] for r in sorted(learned.groupBy("place").agg(F.sum("total") / F.sum("n")).collect())]
    if not means:
        return model
    return model._replace(mixer=Mixer(np.reshape(means[: GATES * 3], (3, GATES)), np.array(means[GATES * 3 :])))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, by hash, stands in all texts; every text's end counts as a word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.array([END_WORD]), np.zeros(1, np.int64)
        words, n = none
        new, n_new, ends = [], 0, 0

        def close() -> tuple[np.ndarray, np.ndarray]:
            return add_up(np.concatenate([words, *new]), np.concatenate([n, np.ones(n_new, np.int64)]))

        for piece in pieces(batches):
            new.append(find_words(piece.column("text")).codes)
            n_new += len(new[-1])
            ends += piece.num_rows
            # Sorted only when as many are new, as sorting takes longer than finding them.
            if n_new > max(len(words), HELD // 4):
                words, n = close()
                new, n_new = [], 0
            if len(words) > HELD // 2:
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])
                words, n = none
        words, n = close()
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([int(END_WORD)]), pa.array([ends])], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where("n > 0")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` by models learned from its rows where ``training`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A-Z are read as
    a-z, a null text as an empty one. Returns ``doc_id, n_tokens`` (words and the end),
    ``n_known`` (those that occur in training), ``train_tokens, base_score`` (log10
    probability by word frequencies), ``score`` (by the mixing model) and
    ``bits_per_byte``. Repeated rows are scored alike; without training rows every word is new.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    learned = texts.where(training)
    counts = materialize(spark, word_counts(learned), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words seen once are spelled like unseen ones, so they teach what those look like.
    top = counts.where((F.col("n") > 1) | (F.col("word") == int(END_WORD))).orderBy(F.desc("n"), "word").limit(FREQUENT)
    vocabulary = tuple(materialize(spark, top, "vocabulary").inputFiles())
    model = train_model(learned, vocabulary, total)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = read_vocabulary(vocabulary)
        for together in pieces(batches, limit=MIXED):
            spelled, rows = [], []
            for piece in pieces([together], limit=PIECE):
                found, codes, first = tokens(piece.column("text"))
                ranks, n = words.find(codes)
                spelled.append(find_units(found, ranks, first, model.parts))
                known = n > 0
                worth = np.where(known, np.log10((n + 0.5) / (total + 0.5 * (distinct + 1))), 0.0)
                rare = np.concatenate([[0], np.cumsum(~known)])[first].astype(np.int32)
                rows.append(
                    {
                        "doc_id": piece.column("doc_id"),
                        "n_tokens": pa.array(np.diff(first)),
                        "n_frequent": pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                        "frequent": pa.array(np.add.reduceat(worth, first[:-1])),
                        "rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(codes[~known])),
                        "bytes": pa.array(np.diff(found.bounds)),
                    }
                )
            bits, _ = model.follow(spelled)
            for row, own in zip(rows, np.split(bits, np.cumsum([len(r["doc_id"]) for r in rows])[:-1])):
                yield pa.RecordBatch.from_pydict(row | {"bits": pa.array(own)})

    kinds = "doc_id long, n_tokens long, n_frequent long, frequent double, rare array<long>, bytes long, bits double"
    scored = texts.mapInArrow(score, kinds).withColumn("row", F.monotonically_increasing_id())
    scored = materialize(spark, scored, "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    worth = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(total + 0.5 * (distinct + 1))))
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(worth).alias("rare_score"))
    zero = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rare_score", zero)).alias("base_score"),
        (F.col("bits") * float(-np.log10(2))).alias("score"),
        (F.col("bits") / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )
