"""Collocations: phrases whose parts stand together more often than their own counts explain.

Words that are frequent enough get ids by descending frequency.  At every word
stands one phrase of the greatest length, cut off where a piece or the frequent
words end.  In sorted order all phrases with the same beginning are neighbours,
so a single sort by ranges counts phrases of every length, and what it moves
grows with the number of words, however many phrases are frequent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table, stored

SEPARATORS = re.compile(rb"[.,;:!?\n-\r]")
#: Marks the end of a piece among words; such a byte is never part of UTF-8 text.
BREAK = b"\xff"
#: Words that one task counts at a time.
CHUNK_WORDS = 1 << 21
#: One word in so many is drawn to find the borders between ranges, and about how many drawn words make a range.
DRAWN, RANGE = 1 << 15, 1 << 6
#: Ids on one side of a tile, and how many pairs a tile needs to be counted by direct addresses.
TILE, DENSE = 512, 512 * 512 // 4


class Numbering(dict):
    """Numbers words from 0 as they first appear; ``BREAK`` is -1."""

    def __init__(self) -> None:
        super().__init__({BREAK: -1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def packed(numbers: np.ndarray) -> bytes:
    """Compress numbers, all their first bytes before all second ones, since most numbers are small."""
    planes = np.ascontiguousarray(numbers.astype(np.int32).reshape(-1, 1).view(np.uint8).T).tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()


def word_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the words of each language's texts, in chunks of bounded size.

    A chunk has one row for each of its words (``code`` and its count ``n``)
    and one row without a code that holds the texts as numbers (``codes``).
    """
    open_chunks: dict[str, tuple[Numbering, list[np.ndarray]]] = {}
    size, chunk = 0, TaskContext.get().partitionId() << 32

    def closed() -> Iterator[pd.DataFrame]:
        nonlocal chunk
        for lang, (numbers, texts) in open_chunks.items():
            codes = np.concatenate(texts)
            counts = np.bincount(codes[codes >= 0], minlength=len(numbers) - 1)
            words = [word.decode() for word in numbers if word != BREAK]
            if words:  # texts may hold nothing but separators
                yield pd.DataFrame({"chunk": chunk, "lang": lang, "codes": None, "code": range(len(words)), "phrase": words, "n": counts})
            yield pd.DataFrame({"chunk": [chunk], "lang": lang, "codes": packed(codes), "code": None, "phrase": None, "n": None})
            chunk += 1
        open_chunks.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = SEPARATORS.sub(b" \xff ", text.encode().lower()).split()
            numbers, texts = open_chunks.setdefault(lang, (Numbering(), []))
            texts.append(np.fromiter(map(numbers.__getitem__, words + [BREAK]), np.int32, len(words) + 1))
            size += len(words) + 1
            if size >= CHUNK_WORDS:
                yield from closed()
                size = 0
    yield from closed()


def counted_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks (``left << 32 | right``), how often each occurs, and which one stands at each place.

    Ranks go by frequency, so the first tiles hold most pairs: there a pair's
    address is its cell.  Pairs of all sparser tiles are sorted together.
    """
    tiles = int(max(left.max(initial=0), right.max(initial=0))) // TILE + 1
    tile = (left // TILE) * tiles + right // TILE
    used, sizes = np.unique(tile, return_counts=True)
    pairs, counts, place = [], [], np.empty(len(left), np.int64)
    rest, found = np.ones(len(left), bool), 0
    for t in used[sizes >= DENSE]:
        here = tile == t
        rest &= ~here
        cell = (left[here] % TILE) * TILE + right[here] % TILE
        cells = np.bincount(cell, minlength=TILE * TILE)
        full = np.flatnonzero(cells)
        address = np.zeros(TILE * TILE, np.int64)
        address[full] = np.arange(found, found + len(full))
        place[here] = address[cell]
        pairs.append((t // tiles * TILE + full // TILE) << 32 | (t % tiles * TILE + full % TILE))
        counts.append(cells[full])
        found += len(full)
    sparse, where, n = np.unique(left[rest] << 32 | right[rest], return_inverse=True, return_counts=True)
    place[rest] = found + where
    return np.concatenate([*pairs, sparse]), np.concatenate([*counts, n]), place


def numbered_text(chunk: pd.DataFrame, ranks: pd.DataFrame, longest: int, drawn: int) -> pd.DataFrame:
    """A chunk's texts as ids of frequent words, 0 for all else, and the phrases at some of its words (``sample``)."""
    codes = unpacked(chunk["codes"][0])
    ids = np.zeros(codes.max(initial=-1) + 2, np.int32)  # the last cell answers for -1
    ids[ranks["code"].to_numpy()] = ranks["id"].to_numpy()
    texts = np.concatenate([ids[codes], np.zeros(longest, np.int32)])
    at = np.arange(drawn // 2, len(codes), drawn)
    return pd.DataFrame({"codes": [packed(texts)], "sample": [sort_keys(phrases_at(texts, at[texts[at] > 0], longest)).tolist()]})


def phrases_at(texts: np.ndarray, at: np.ndarray, longest: int) -> np.ndarray:
    """The phrases that begin at the given places, a row for each of their words; 0 follows their end."""
    words = np.stack([texts[at + i] for i in range(longest)])
    for i in range(1, longest):
        words[i][words[i - 1] == 0] = 0
    return words


def sort_keys(words: np.ndarray) -> np.ndarray:
    """Phrases as bytes that sort as their ids do."""
    return np.ascontiguousarray(words.T, ">i4").view(f"S{4 * len(words)}").ravel()


def counted_phrases(texts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The different phrases of two or more words that stand in a chunk, sorted, and how often each does."""
    ids, ranks = np.unique(texts, return_inverse=True)
    pairs, _, place = counted_pairs(ranks[:-1], ranks[1:])
    number = np.empty(len(pairs), np.int64)
    number[np.argsort(pairs)] = np.arange(1, len(pairs) + 1)
    number = number[place]
    at = np.flatnonzero((texts[:-1] > 0) & (texts[1:] > 0))
    keys, inside = [], np.ones(len(at), bool)
    for i in range(0, longest, 2):
        keys.append(np.where(inside, ranks[at + i] if i + 1 == longest else number[at + i], 0))
        if i + 2 < longest:
            inside &= (texts[at + i] > 0) & (texts[at + i + 1] > 0)
    order = np.lexsort(keys[::-1])
    new = np.flatnonzero(np.any([np.diff(key[order], prepend=-1) != 0 for key in keys], axis=0))
    return phrases_at(texts, at[order[new]], longest), np.diff(new, append=len(order))


def phrase_ranges(batches: Iterator[pd.DataFrame], longest: int, borders: np.ndarray) -> Iterator[pd.DataFrame]:
    """Count the phrases of each chunk and deal them out by range."""
    for batch in batches:
        for codes in batch["codes"]:
            words, n = counted_phrases(unpacked(codes), longest)
            ends = [0, *np.searchsorted(sort_keys(words), borders), len(n)]
            table = np.vstack([words, n])
            parts = [(i, packed(table[:, a:b])) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            yield pd.DataFrame(parts, columns=["range", "phrases"])


def counted_range(parts: pd.DataFrame, longest: int, least: int) -> pd.DataFrame:
    """Count the phrases of a range and all their beginnings.

    Those that stand first or last may go on in the next range, so they are
    returned however rare they are here.
    """
    table = np.hstack([unpacked(data).reshape(longest + 1, -1) for data in parts["phrases"]])
    keys = [table[i].astype(np.int64) << 32 | (table[i + 1] if i + 1 < longest else 0) for i in range(0, longest, 2)]
    table = table[:, np.lexsort(keys[::-1])]
    del keys
    new, found = np.zeros(table.shape[1], bool), []
    new[0] = True
    for i in range(longest):
        new[1:] |= table[i, 1:] != table[i, :-1]
        if i:
            at = np.flatnonzero(new)
            n = np.add.reduceat(table[longest].astype(np.int64), at)
            kept = n >= least
            kept[[0, -1]] = True
            kept &= table[i, at] > 0
            found.append(pd.DataFrame({"id": list(table[: i + 1, at[kept]].T), "n": n[kept]}))
    return pd.concat(found)


def numbered(words: DataFrame) -> DataFrame:
    """Give words ids from 1 without gaps, the most frequent first."""
    rows = stored(words.orderBy(F.desc("n")).withColumn("place", F.monotonically_increasing_id()), "words-by-count")
    part = F.shiftright("place", 33)
    before, first = [], 1
    for number, size in sorted(rows.groupBy(part).count().collect()):
        before += [F.lit(number), F.lit(first - (number << 33))]
        first += size
    shift = F.create_map(*before)[part] if before else F.lit(1)
    return rows.withColumn("word", (F.col("place") + shift).cast("int")).drop("place")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[list[DataFrame], DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in a language, one table for each length.

    ``docs`` has ``lang`` and ``text``.  A phrase carries its count ``n``, the
    counts ``heads`` of its first 1, 2, ... words and the counts ``tails`` of
    what follows them.  Its ``id`` lists its words' ids; from two words on,
    ``first`` and ``second`` are the ids of the phrases without its last and
    without its first word.  Also returns the number of words of every language.
    """
    chunks = stored(docs.mapInPandas(word_chunks, "chunk long, lang string, codes binary, code int, phrase string, n long"), "words")
    words = chunks.where("code is not null")
    none = F.array().cast("array<long>")
    places = F.collect_list(F.struct(F.col("chunk").alias("of"), "code")).alias("places")
    vocabulary = numbered(words.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), places).where(F.col("n") >= least))
    phrases = [vocabulary.select("lang", "phrase", "n", none.alias("heads"), none.alias("tails"), F.array("word").alias("id"))]
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))

    known = vocabulary.select(F.col("word").alias("id"), F.inline("places"))
    drawn = DRAWN
    texts = stored(chunks.where("code is null").select("chunk", "codes").groupBy("chunk").cogroup(known.groupBy("of"))
                   .applyInPandas(lambda chunk, ranks: numbered_text(chunk, ranks, longest, drawn), "codes binary, sample array<binary>"), "texts")
    sample = sorted(bytes(row[0]) for row in texts.select(F.explode("sample")).collect())
    borders = np.array(sorted(set(sample[RANGE::RANGE])), f"S{4 * longest}")
    counts = stored(texts.select("codes").mapInPandas(lambda batches: phrase_ranges(batches, longest, borders), "range int, phrases binary")
                    .groupBy("range").applyInPandas(lambda parts: counted_range(parts, longest, least), "id array<int>, n long")
                    .groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")
    for length in range(2, longest + 1):
        shorter = phrases[-1]
        first = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"), F.concat("heads", F.array("n")).alias("heads"))
        second = shorter.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("end"), F.concat(F.array("n"), "tails").alias("tails"))
        longer = (counts.where(F.size("id") == length)
                  .withColumns({"first": F.slice("id", 1, length - 1), "second": F.slice("id", 2, length - 1)})
                  .join(first, "first").join(second, "second").withColumn("phrase", F.concat_ws(" ", "begin", "end")).drop("begin", "end"))
        phrases.append(stored(longer, f"phrases-{length}"))
    return phrases, totals


def weakest_cut(n: Column, total: Column, heads: Column, tails: Column) -> Column:
    """The cut of a phrase with the lowest ``floor(1000 * n * total / (head * tail))``; ties go to the shortest head.

    Decimals of 38 digits hold the products exactly.
    """
    def whole(x: Column) -> Column:
        return x.cast("decimal(38,0)")

    def cut(head: Column, i: Column) -> Column:
        tail = F.element_at(tails, i + 1)
        score = F.call_function("div", F.lit(1000).cast("decimal(38,0)") * whole(n) * whole(total), whole(head) * whole(tail))
        return F.struct(score.alias("score"), i.alias("cut"), head.alias("l"), tail.alias("r"))

    return F.array_min(F.transform(heads, cut))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language, by how much their words attract each other.

    ``docs`` has ``lang`` and ``text``; other columns are not read.  A-Z count
    as lower case, phrases don't run across punctuation or line ends, and
    repeated rows count as often as they stand.  A phrase needs ``least``
    occurrences.  It is left out if one that contains it has at least ``share``
    per cent of its occurrences.  NULL texts are empty, a NULL language is
    ``und``, and a table without frequent phrases gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, least, longest)
    kept = []
    for i, table in enumerate(phrases[1:], 1):
        if i + 1 < len(phrases):
            longer = phrases[i + 1]
            around = longer.select(F.col("first").alias("id"), "n").union(longer.select("second", "n")).groupBy("id").agg(F.max("n").alias("around"))
            table = table.join(around, "id", "left").where(F.coalesce(100 * F.col("around") < share * F.col("n"), F.lit(True)))
        kept.append(table.select("lang", "phrase", "n", "heads", "tails"))
    found = kept[0]
    for table in kept[1:]:
        found = found.union(table)
    scored = found.join(totals, "lang").withColumn("weakest", weakest_cut(F.col("n"), F.col("total"), F.col("heads"), F.col("tails")))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("n"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
