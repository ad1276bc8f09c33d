"""Byte-pair encoding and decoding of whole texts with a public vocabulary."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table, tokenizer_file

#: The split pattern that the vocabulary was made with.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a Python worker remembers at a time.
REMEMBERED = 300_000
#: Texts encoded together.
GROUP = 512
#: Words that are merged one by one once no more of a group are left.
FEW = 12


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCoder:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.word = regex.compile(WORD_PATTERN)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.byte_ids = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.pieces[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.size = len(self.pieces)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank_of, self.merged_id = {pair: rank for rank, pair in enumerate(pairs.tolist())}, self.merged.tolist()
        self.known = self.fixed()

    def fixed(self) -> dict[str, bytes]:
        return {token: i.to_bytes(4, "little") for token, i in self.special.items()}

    def _rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int, none: int) -> np.ndarray:
        """Merge rank and position of adjacent pairs as one sortable number; ``none`` where a pair can't merge."""
        pair = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.size + right, -1)
        i = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[i] == pair, self.ranks[i] * width + at, none)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word (four little-endian bytes each), for words of similar length at once.

        Every word has a segment tree over the ranks of its adjacent pairs.  The
        root holds the lowest rank and among equals the leftmost place; a merge
        there changes three leaves and the nodes above them, until no root holds
        a pair that merges.
        """
        n, width = len(words), 1 << max(1, (max(map(len, words)) - 1).bit_length())
        kind = np.int32 if width * (len(self.pairs) + 1) < 1 << 31 else np.int64
        none = np.iinfo(kind).max
        lengths = np.array([len(w) for w in words])
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((n, width + 1), -1, np.int32)  # the last column stands for "no neighbour"
        ids[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.r_[1 : width + 1, width].astype(np.int32), (n, 1))
        after[np.arange(n), lengths - 1] = width
        before = np.tile(np.r_[width, :width].astype(np.int32), (n, 1))
        tree = np.full((n, 2 * width), none, kind)
        tree[:, width:-1] = self._rank(ids[:, : width - 1], ids[:, 1:width], np.arange(width - 1), width, none)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        rows = np.flatnonzero(tree[:, 1] < none)
        while len(rows) > FEW:
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, right] = right, at
            tree[rows, width + gone] = none
            tree[rows, width + at] = self._rank(ids[rows, at], ids[rows, right], at, width, none)
            has_left = left < width
            tree[rows[has_left], width + left[has_left]] = self._rank(ids[rows, left], ids[rows, at], left, width, none)[has_left]
            for leaf in (gone, at, np.where(has_left, left, at)):
                node = (width + leaf) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node >>= 1
            rows = rows[tree[rows, 1] < none]
        for row in rows:
            ids[row] = self._merge_rest(ids[row].tolist(), after[row].tolist(), before[row].tolist(), tree[row].tolist(), int(none))
        kept = ids[:, :width] >= 0
        packed, ends = ids[:, :width][kept].astype("<i4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_rest(self, ids: list[int], after: list[int], before: list[int], tree: list[int], none: int) -> list[int]:
        """The remaining merges of one word, as ``merge`` does them; plain numbers cost less than arrays of a few."""
        width = len(ids) - 1
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at], ids[gone] = self.merged_id[rank], -1
            after[at], before[right] = right, at
            tree[width + gone] = none
            for a, b in ((at, right), (left, at)):
                if a < width:
                    merge = self.rank_of.get(ids[a] * self.size + ids[b]) if b < width else None
                    tree[width + a] = none if merge is None else merge * width + a
            for leaf in (gone, at, left if left < width else at):
                node = (width + leaf) >> 1
                while node:
                    lowest = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == lowest:
                        break
                    tree[node] = lowest
                    node >>= 1
        return ids

    def learn(self, words: set[str]) -> None:
        """Encode words not met before."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known = self.fixed()
        by_length: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words.difference(self.known):
            data = word.encode("utf-8", "replace")
            names, group = by_length.setdefault((len(data) - 1).bit_length(), ([], []))
            names.append(word)
            group.append(data)
        for length, (names, group) in by_length.items():
            step = max(1, (1 << 18) >> length)
            for at in range(0, len(group), step):
                self.known.update(zip(names[at : at + step], self.merge(group[at : at + step])))

    def encode(self, texts: list[str | None]) -> Iterator[list[np.ndarray]]:
        """Token ids of whole texts, a group of texts at a time."""
        for at in range(0, len(texts), GROUP):
            words = []
            for text in texts[at : at + GROUP]:
                parts = (self.split_special.split(text) if self.split_special else [text]) if text else []
                words.append([w for p in parts for w in ([p] if p in self.special else self.word.findall(p))] if len(parts) != 1
                             else self.word.findall(text))
            self.learn(set().union(*words))
            known = self.known
            yield [np.frombuffer(b"".join([known[w] for w in ws]), "<i4") for ws in words]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    """One coder per file and Python worker."""
    return BytePairCoder(path)


def encode(text: Column, path: str) -> Column:
    """Token ids (array of int) of a text column; NULL and empty texts have none.

    Equal to the public tokenizer of that file without added special tokens:
    the strings of special tokens in a text become their ids.
    """

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            for group in coder(path).encode(batch.tolist()):
                yield pd.Series(group, dtype=object)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """Text of a column of token ids; bytes that aren't UTF-8 become replacement characters."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if x is None else coder(path).decode(np.asarray(x)) for x in batch], dtype=object)

    return text(ids)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), path).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))
