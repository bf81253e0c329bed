"""Pack documents into as few fixed-length training sequences as possible.

Which lengths share a sequence depends only on how many pieces there are of
each length, a table no longer than the sequence length. Bin completion runs
on that table: around the largest remaining piece it branches over the fillings
that no other filling dominates, each repeated as often as the counts allow or
less often, until a packing meets the lower bound. Fewest sequences are hard to
find, so the search ends after ``PACKING_STEPS`` and the best packing so far is
taken; it is complete, but may then have more sequences than needed. Every
piece finds its place by its rank within its length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from heapq import heappop, heappush
from itertools import combinations, count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.batches import text_slices
from cellpulse.llm.tokens import corpus_encoder, tokenizer_path
from cellpulse.session import materialize

CAPACITY = 2048
# Steps of the search for one filling before the best so far is taken.
SEARCH_STEPS = 2000
# Steps of the search for a whole packing before the best so far is taken; each
# branch counts as ``BRANCH_STEPS`` and may list other fillings for ``LIST_STEPS``.
PACKING_STEPS = 1_000_000
BRANCH_STEPS = 100
LIST_STEPS = 250


def best_fit(room: int, sizes: list[int], counts: dict[int, int]) -> tuple[int, list[int]]:
    """The room that is left and the pieces taken if each time the largest that fits is taken."""
    taken: list[int] = []
    top = bisect_right(sizes, room)
    while top:
        size = sizes[top - 1]
        n = min(counts[size], room // size)
        taken += [size] * n
        room -= n * size
        top = min(top - 1, bisect_right(sizes, room))
    return room, taken


def complete_bin(room: int, sizes: list[int], counts: dict[int, int]) -> list[int]:
    """Pieces that fill ``room`` best: branch and bound over undominated fillings.

    ``sizes`` are the lengths at hand in ascending order. The incumbent is the
    best-fit filling, which is complete however many pieces it takes. A branch
    is cut when it cannot waste less than the incumbent.
    Only fillings to which no further piece could be added are compared, so
    dominated ones never are.
    """
    best = best_fit(room, sizes, counts)
    steps = 0
    # (room left, index of the largest length still allowed, pieces taken)
    stack: list = [(room, bisect_right(sizes, room) - 1, ())]
    while stack and best[0] and steps < SEARCH_STEPS:
        steps += 1
        left, top, taken = stack.pop()
        top = min(top, bisect_right(sizes, left) - 1)
        while top >= 0 and taken.count(sizes[top]) >= counts[sizes[top]]:
            top -= 1
        if top < 0:
            if left < best[0]:
                best = (left, list(taken))
            continue
        size = sizes[top]
        # Without this length, the best that remains is to fill up with smaller ones.
        if top and sizes[top - 1] * (left // sizes[0]) >= left - best[0]:
            stack.append((left, top - 1, taken))
        stack.append((left - size, top, (*taken, size)))
    return best[1]


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half a sequence need one each, and those that leave less than
    ``small`` cannot take in any piece of at least that length. The highest
    bound over all values of ``small`` counts; for 0 it is at least the tokens
    over the capacity.
    """
    n = np.zeros(capacity + 1, np.int64)
    n[list(counts)] = list(counts.values())
    pieces, tokens = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    half = capacity // 2
    small = np.arange(half + 1)
    below = np.maximum(small - 1, 0)
    shared = pieces[capacity - small] - pieces[half]
    free = shared * capacity - (tokens[capacity - small] - tokens[half])
    over = np.maximum(tokens[half] - tokens[below] - free, 0)
    return int((pieces[-1] - pieces[half] + -(-over // capacity)).max())


def sequences(patterns: list[tuple[list[int], int]]) -> int:
    return sum(times for _, times in patterns)


def _without(left: dict[int, int], filling: list[int], times: int) -> dict[int, int]:
    rest = dict(left)
    for size, n in Counter(filling).items():
        rest[size] -= n * times
        if not rest[size]:
            del rest[size]
    return rest


def _times(left: dict[int, int], filling: list[int]) -> int:
    return min(left[size] // n for size, n in Counter(filling).items())


def complete_bins(left: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Pack by the best filling of the largest piece, repeated as often as the counts allow."""
    patterns = []
    while left:
        sizes = sorted(left)
        others = left | {sizes[-1]: left[sizes[-1]] - 1}
        filling = [sizes[-1], *complete_bin(capacity - sizes[-1], sizes, others)]
        patterns.append((filling, _times(left, filling)))
        left = _without(left, *patterns[-1])
    return patterns


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Pack the longest pieces first, each into the fullest sequence that has room for it."""
    # Fillings and how many sequences have them, by the room they leave.
    rooms: dict[int, list] = {capacity: [((), sum(counts.values()))]}
    for size in sorted(counts, reverse=True):
        n = counts[size]
        for room in sorted(r for r in rooms if r >= size):
            held, most = rooms.pop(room), room // size
            while held and n:
                filling, times = held.pop()
                each = min(most, n)
                full = min(times, n // each)
                rooms.setdefault(room - each * size, []).append((filling + (size,) * each, full))
                n -= full * each
                if full < times:
                    held.append((filling, times - full))
            if held:
                rooms.setdefault(room, []).extend(held)
            if not n:
                break
    return [(list(filling), times) for held in rooms.values() for filling, times in held if filling]


def _dominated(taken: tuple, left: int, sizes: list[int], counts: dict[int, int]) -> bool:
    """Whether a piece at hand fits in, alone or for one or two shorter ones."""
    kinds = sorted(set(taken))
    pairs = {a + b for a, b in combinations(kinds, 2)} | {2 * a for a in kinds if taken.count(a) > 1}
    for least, freed in [(1, 0), *((a + 1, a) for a in kinds), *((p, p) for p in pairs)]:
        for size in sizes[bisect_left(sizes, least):bisect_right(sizes, left + freed)]:
            if counts[size] > taken.count(size):
                return True
    return False


def undominated_fillings(room: int, sizes: list[int], counts: dict[int, int]) -> tuple[list[list[int]], int]:
    """Fillings of ``room``, the fullest first, and the steps that the search took."""
    first = complete_bin(room, sizes, counts)
    found = {tuple(first): -1}
    steps, stack = 0, [(room, len(sizes) - 1, ())]
    while stack and steps < LIST_STEPS:
        steps += 1
        left, top, taken = stack.pop()
        top = min(top, bisect_right(sizes, left) - 1)
        while top >= 0 and taken.count(sizes[top]) >= counts[sizes[top]]:
            top -= 1
        if top >= 0:
            stack += [(left, top - 1, taken), (left - sizes[top], top, (*taken, sizes[top]))]
        elif not _dominated(taken, left, sizes, counts):
            found.setdefault(taken, left)
    return [list(taken) for taken in sorted(found, key=found.get)], steps


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences use each, for pieces counted by length.

    Branch and bound: the branches that stray least from the best filling at
    each length come first, and those that cannot need fewer sequences than
    the best packing so far are cut.
    """
    counts = {size: n for size, n in counts.items() if n}
    bound = fewest_sequences(counts, capacity)
    best = complete_bins(counts, capacity)
    if sequences(best) > bound:
        best = min(best, best_fit_decreasing(counts, capacity), key=sequences)
    fewest, steps, serial = sequences(best), 0, count()
    # (times strayed, depth below zero, serial, sequences used, pieces left, patterns so far, choices, choice)
    queue: list = []

    def branch(strayed: int, depth: int, used: int, left: dict[int, int], patterns: tuple) -> int:
        sizes = sorted(left)
        others = left | {sizes[-1]: left[sizes[-1]] - 1}
        fillings, taken = undominated_fillings(capacity - sizes[-1], sizes, others)
        choices = [([sizes[-1], *f], _times(left, [sizes[-1], *f])) for f in fillings]
        # A filling that is the only one is right for all; others may be right for a part.
        less = choices if len(choices) > 1 else []
        while less := [(f, n // 2) for f, n in less if n > 1]:
            choices += less
        heappush(queue, (strayed, depth, next(serial), used, left, patterns, choices, 0))
        return BRANCH_STEPS + taken

    if fewest > bound:
        steps += branch(0, 0, 0, counts, ())
    while queue and fewest > bound and steps < PACKING_STEPS:
        strayed, depth, _, used, left, patterns, choices, at = heappop(queue)
        if at + 1 < len(choices):
            heappush(queue, (strayed + 1, depth, next(serial), used, left, patterns, choices, at + 1))
        filling, times = choices[at]
        rest, used, patterns = _without(left, filling, times), used + times, (patterns, filling, times)
        steps += 1
        if used + fewest_sequences(rest, capacity) >= fewest:
            continue
        if rest:
            steps += branch(strayed, depth - 1, used, rest, patterns)
            continue
        fewest, best = used, []
        while patterns:
            patterns, filling, times = patterns
            best.append((filling, times))
    return best


def _places(patterns: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length: from which rank on pieces go to which sequences, at which offset."""
    places: dict[int, list] = {}
    filled: Counter = Counter()
    sequence = 0
    for filling, times in patterns:
        offset = 0
        for size in filling:
            places.setdefault(size, []).append((filled[size], sequence, offset))
            filled[size] += times
            offset += size
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in places.items()}


def cut_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                  capacity: int = CAPACITY, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode whole texts and cut only those longer than a sequence.

    Returns one row for each piece: key, piece, start, length, ids_crc32, its
    rank among the task's pieces of that length, and the ids themselves (as
    little-endian 32-bit words) if asked for. The first piece takes what is
    left over, so all others are full.
    """
    def run(batches):
        part, ranks = TaskContext.get().partitionId(), Counter()
        for rows in text_slices(batches, text):
            ids, ends = corpus_encoder(tokenizer).encode(rows.column(text))
            words = memoryview(np.insert(ids, ends, end_id).astype("<u4")).cast("B")
            out: list = []
            begin = 0
            for row, stop in enumerate((ends + np.arange(1, len(ends) + 1)).tolist()):
                at, piece = begin, 0
                while at < stop:
                    size = (stop - at) % capacity or capacity
                    held = words[4 * at:4 * (at + size)]
                    out.append((row, piece, at - begin, size, crc32(held), ranks[size],
                                bytes(held) if with_ids else None))
                    ranks[size] += 1
                    at, piece = at + size, piece + 1
                begin = stop
            row, piece, start, size, check, rank, held = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [rows.column(key).take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(check, pa.int64()),
                 pa.array(np.full(len(row), part, np.int32)), pa.array(rank, pa.int64()),
                 pa.array(held, pa.binary())],
                [key, "piece", "start", "length", "ids_crc32", "part", "rank", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    cut = docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, part int, "
             "rank long, ids binary")
    return cut if with_ids else cut.drop("ids")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Give every piece of every document a sequence and an offset without gaps.

    A null or empty text is one piece with only the end id. Rows that repeat a
    key are packed as documents of their own. An empty table gives an empty
    result. Only the counts by length reach the driver.
    """
    pieces = materialize(cut_documents(docs, tokenizer, key, text, capacity, end_id, with_ids), "pieces")
    tally = materialize(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    places = _places(pack_lengths({size: n for size, n in tally.groupBy("length").agg(F.sum("n")).collect()},
                                  capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = tally.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = (pieces.join(earlier, ["part", "length"])
              .withColumn("rank", F.col("rank") + F.col("earlier")).drop("part", "earlier"))

    def place(batches):
        for batch in batches:
            sizes, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            found = np.zeros((len(sizes), 2), np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                slots = places[size]
                slot = slots[np.searchsorted(slots[:, 0], ranks[rows], side="right") - 1]
                found[rows, 0] = slot[:, 1] + ranks[rows] - slot[:, 0]
                found[rows, 1] = slot[:, 2]
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(found[:, 0]), pa.array(found[:, 1])],
                [*names, "sequence_id", "offset"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank"]
    return ranked.mapInArrow(place, ", ".join([*kept, "sequence_id long", "offset long"]))


def packed_documents(spark, folder: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens, one row for each piece."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
