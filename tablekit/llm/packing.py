"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import bisect
import functools
import itertools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablekit.llm.tables import read_table, stored, tokenizer_file

END_OF_DOCUMENT = 0
#: Encoded words that a Python worker remembers at a time.
REMEMBERED = 200_000
#: Steps that using a pattern counts for in the search for packings, by the time it takes.
NODE_STEPS = 20
#: What the tokenizer parts a word into, where the word holds nothing but these: Latin letters, single digits, marks.
PLAIN_PARTS = r"""[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+|[0-9]|[.,;:!?()"*$%&#/=+_-]+"""
PLAIN_PART, PLAIN_WORD = re.compile(PLAIN_PARTS), re.compile(f"(?:{PLAIN_PARTS})+")
#: ``str.split`` also splits at these, which the tokenizer doesn't take for white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
VISIBLE = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class WordTokenizer(dict):
    """A public tokenizer that drops white space, so the ids of a text are those of its words in a row.

    As a dictionary it holds the ids of words met lately, four little-endian
    bytes each.  Plain words go straight to the tokenizer's merges, which takes
    a small part of the time; all others pass its normalizing and splitting.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already take all cores
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_letters = {c: in_bytes(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        parts = PLAIN_PART.findall(word.lower()) if plain else [word]
        if parts != [word]:
            found = b"".join([self[p] for p in parts])
        else:
            ids = [token.id for token in self.merges(word.translate(self.byte_letters))] if plain \
                else self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text."""
        text = text or ""
        return b"".join(map(self.__getitem__, VISIBLE.findall(text) if SEPARATORS.search(text) else text.split()))


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, path: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every tokenized document, closed by an end id, into pieces of at most ``capacity`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (binary, four little-endian bytes an id).  NULL and empty texts
    give one piece that holds the end id alone.
    """
    end, step = END_OF_DOCUMENT.to_bytes(4, "little"), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(path).encode
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            rows = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                rows += [(name, n, at // 4, min(step, len(ids) - at) // 4, ids[at : at + step])
                         for n, at in enumerate(range(0, len(ids), step))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[key, "piece", "start", "length", "ids"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col(key).cast("long"), text).mapInArrow(pieces, f"`{key}` long, piece int, start long, length long, ids binary")


def fillings(lengths: list[int], left: np.ndarray, room: int, effort: int) -> Iterator[list[int]]:
    """Fillings of ``room`` by available lengths, each wasting less than the ones before.

    Lengths are tried from the largest, so the first filling is the best fit
    (the largest that fits, again and again), and one that others dominate
    (equal room taken by smaller pieces) comes after them and is passed over.
    A branch ends where its waste can't fall below the best.
    """
    best, chosen, steps = room + 1, [], 0
    smallest = lengths[-1] if lengths else room + 1

    def first(limit: int) -> int:
        low, high = 0, len(lengths)
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if lengths[middle] > limit else (low, middle)
        return low

    at, open_room = first(room), room
    stack: list[int] = []
    while True:
        steps += 1
        while at < len(lengths) and (lengths[at] > open_room or left[lengths[at]] <= chosen.count(lengths[at])):
            at = max(at + 1, first(open_room)) if lengths[at] > open_room else at + 1
        if at < len(lengths) and open_room >= smallest:
            chosen.append(lengths[at])
            stack.append(at)
            open_room -= lengths[at]
            if 0 < open_room and left[open_room] > chosen.count(open_room):  # what is missing exactly
                yield [*chosen, open_room]
                return
            continue
        if open_room < best:
            best = open_room
            yield list(chosen)
        if best == 0 or steps > effort or not stack:
            return
        at = stack.pop() + 1
        open_room += chosen.pop()


def undominated_fillings(lengths: list[int], left: np.ndarray, room: int, waste: int, sums: list[int], steps: Iterator[int]) -> Iterator[list[int]]:
    """Every way to fill ``room`` around the largest piece, ``lengths[0]`` of those left, that no other way dominates.

    One way dominates another if it holds a piece left out there in place of
    pieces that together are no longer: what they leave then fits wherever that
    piece would go.  At most ``waste`` stays free.  Bit x of ``sums[i]`` tells
    whether pieces from ``lengths[i]`` on can take x, so hopeless branches end early.
    """
    first = next(i for i, x in enumerate(lengths) if left[x])
    others = sum(1 << x for x in lengths[first:] if left[x])

    def dominated(chosen: list[int], free: int) -> bool:
        one, many = 0, 0
        for size in chosen[1:]:
            many |= (one | many) << size
            one |= 1 << size
        out = others
        for size in set(chosen):
            if left[size] == chosen.count(size):
                out &= ~(1 << size)
        longer, reached = (1 | one | many) << 1, 1
        while reached < free:
            step = min(reached, free - reached)
            longer, reached = longer | longer << step, reached + step
        return bool(out & (many | longer if free else many))

    def extended(at: int, free: int, chosen: list[int]) -> Iterator[list[int]]:
        least = max(free - waste, 0)
        for i in range(max(at, bisect.bisect_left(lengths, -free, key=int.__neg__)), len(lengths)):
            if next(steps, None) is None or not sums[i] >> max(least, 1) & (1 << free - max(least, 1) + 1) - 1:
                break
            size = lengths[i]
            for n in range(min(int(left[size]) - chosen.count(size), free // size), 0, -1):
                yield from extended(i + 1, free - n * size, chosen + [size] * n)
        if free <= waste and not dominated(chosen, free):
            yield chosen

    return extended(first, room - lengths[first], [lengths[first]])


def completed(counts: np.ndarray, capacity: int, sequences: int, halvings: int, effort: int) -> list[tuple[int, list[int]]] | None:
    """Patterns that need at most ``sequences``, or None if none were found within ``effort`` steps.

    A pattern is used as often as pieces last, or half as often, and so on
    ``halvings`` times; down to single uses, every packing can be reached.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    sums, reachable = [0] * len(lengths), 1
    for i in reversed(range(len(lengths))):
        copies, taken = min(int(counts[lengths[i]]), capacity // lengths[i]), 1
        while copies:
            reachable |= reachable << min(taken, copies) * lengths[i] & (2 << capacity) - 1
            copies, taken = copies - min(taken, copies), 2 * taken
        sums[i] = reachable
    left, free = counts.copy(), sequences * capacity - int(counts @ np.arange(capacity + 1))
    steps = iter(range(effort + 2 * NODE_STEPS * len(lengths)))  # so that even many lengths can be used up once
    met: dict[int, int] = {}

    def branches(free: int) -> Iterator[tuple[int, list[int]]]:
        for halved in range(halvings + 1):
            for pattern in undominated_fillings(lengths, left, capacity, min(free, capacity), sums, steps):
                waste = capacity - sum(pattern)
                most = min(int(left[x]) // pattern.count(x) for x in set(pattern))
                if times := min(most, free // waste if waste else most) >> halved:
                    yield times, pattern

    path: list[tuple[int, list[int]]] = []
    stack = [branches(free)]
    while stack and next(itertools.islice(steps, NODE_STEPS, None), None) is not None:
        if step := next(stack[-1], None):
            times, pattern = step
            np.subtract.at(left, pattern, times)
            free -= times * (capacity - sum(pattern))
            path.append(step)
            if not left.any():
                return path
            state = hash(left.tobytes())
            new = met.get(state, -1) < free
            met[state] = max(free, met.get(state, -1))
            stack.append(branches(free) if new else iter(()))
            continue
        stack.pop()
        if path:
            times, pattern = path.pop()
            np.add.at(left, pattern, times)
            free += times * (capacity - sum(pattern))
    return None


def fewest_possible(counts: np.ndarray, capacity: int) -> int:
    """Sequences needed at least: by volume, and as two pieces over half the capacity never share one."""
    sizes = np.arange(capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * sizes)
    half = capacity // 2
    small = np.arange(1, half + 1)  # pieces shorter than this are left out of account
    alone = number[-1] - number[capacity - small]
    large = number[capacity - small] - number[half]
    open_room = large * capacity - (volume[capacity - small] - volume[half])
    more = -(-(volume[half] - volume[small - 1] - open_room) // capacity)
    return max(-(-int(volume[-1]) // capacity), int((alone + large + np.maximum(more, 0)).max(initial=0)))


def bin_completion(counts: np.ndarray, capacity: int, effort: int = 20_000) -> list[tuple[int, list[int]]]:
    """Patterns of lengths and how often each is used, covering ``counts[length]`` pieces of every length.

    The largest piece left is completed by the filling that wastes least, as
    often as pieces last, so the work depends on the number of different
    lengths, not of pieces.  If that takes more sequences than the lower bound,
    branch and bound over all undominated fillings looks for fewer, halving the
    range between the bound and the best packing.  ``effort`` limits the steps
    of each search: if one reaches it, the result can lie above the fewest
    possible, by no more than its distance from ``fewest_possible``.
    """
    left, best = counts.copy(), []
    while left.any():
        lengths = np.flatnonzero(left)[::-1].tolist()
        left[lengths[0]] -= 1
        *_, filling = fillings(lengths, left, capacity - lengths[0], effort)
        left[lengths[0]] += 1
        pattern = [lengths[0], *filling]
        best.append((int(min(left[x] // pattern.count(x) for x in set(pattern))), pattern))
        np.subtract.at(left, pattern, best[-1][0])
    fewest, bound = sum(times for times, _ in best), fewest_possible(counts, capacity)
    for halvings in range(int(counts.max()).bit_length()):
        low = bound
        while low < fewest:
            middle = (low + fewest) // 2
            if found := completed(counts, capacity, middle, halvings, effort):
                best, fewest = found, sum(times for times, _ in found)
            else:
                low = middle + 1
    return best


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset`` (gapless from 0).

    Only the number of pieces of each length, at most ``capacity`` figures,
    reaches the planner.  Pieces are then numbered within their length, in
    sub-groups so that a frequent length doesn't meet in one task, and their
    number tells the place.  Lengths must lie between 1 and ``capacity``; rows
    that repeat get places of their own; an empty table stays empty.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(pieces, "pieces").withColumn("part", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    parts = pieces.groupBy(length, "part").count()
    before = F.sum("count").over(Window.partitionBy(length).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select(length, "part", F.coalesce(before, F.lit(0)).alias("before"), "count"), "parts")
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in parts.groupBy(length).agg(F.sum("count")).collect():
        counts[size] = n
    runs, sequence = [], 0
    seen = np.zeros(capacity + 1, np.int64)
    for times, pattern in bin_completion(counts, capacity):
        offset = 0
        for size in sorted(set(pattern), reverse=True):
            each = pattern.count(size)
            runs.append((size, int(seen[size]), each, sequence, offset))
            seen[size] += times * each
            offset += each * size
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        _, first, each, start, offset = table[np.searchsorted(keys, size.to_numpy() << 48 | number.to_numpy(), "right") - 1].T
        turn, slot = np.divmod(number.to_numpy() - first, each)
        return pd.DataFrame({"sequence_id": start + turn, "offset": offset + slot * size.to_numpy()})

    kept = [c for c in pieces.columns if c != "part"]
    order = Window.partitionBy(length, "part").orderBy(*[F.col(c) for c in kept])
    numbered = (pieces.withColumn("row", F.row_number().over(order)).join(parts.drop("count"), [length, "part"])
                .withColumn("place", place(F.col(length), F.col("before") + F.col("row") - 1)))
    return numbered.select(*kept, "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents with a checksum of their ids and their place in a training sequence."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))
