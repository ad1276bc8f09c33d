"""Language identification by unigram pieces, summed over all segmentations of each word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablekit.llm.tables import labelled_sample, read_table, stored, tokenizer_file

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Word scores that a Python worker remembers at a time.
REMEMBERED = 150_000
#: Letters of a word that are scored at once; only longer runs of letters are taken in parts.
LONGEST_WORD = 64


#: Odd factors for hashing stretches of letters modulo 2**64.
BASE, SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def stretch_hash(letters: str) -> int:
    """Polynomial hash of a stretch, which grows letter by letter."""
    value = 0
    for letter in letters:
        value = (value * BASE + ord(letter)) % (1 << 64)
    return value


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters; runs beyond ``LONGEST_WORD`` come in parts, none is left out."""
    words = LETTERS.findall(text.lower()) if text else []
    if words and not "".join(words).isalpha():  # numerals such as ½ stand among letters here
        words = "".join(x if x.isalpha() else " " for x in " ".join(words)).split()
    if words and len(max(words, key=len)) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def vocabulary(path: str) -> dict[str, int]:
    """Number of every piece of letters in a public vocabulary; a piece that starts a word has a leading ``▁``."""
    model = SentencePieceProcessor(model_file=path)
    pieces = sorted({p for p in (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
                     if p.removeprefix("▁").isalpha()})
    return {p: i for i, p in enumerate(pieces)}


@dataclass
class PieceModel:
    """Probability of each vocabulary piece in each language; the last row is any letter without a piece."""

    pieces: dict[str, int]
    languages: list[str]
    chances: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def uniform(cls, pieces: dict[str, int], languages: list[str]) -> PieceModel:
        return cls(pieces, languages, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))

    def __post_init__(self) -> None:
        order = sorted((stretch_hash(p), i) for p, i in self.pieces.items())
        self.hashes, self.numbers = (np.array([x[k] for x in order], t) for k, t in ((0, np.uint64), (1, np.int32)))
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.slot(self.hashes)] = True
        self.longest = max(map(len, self.pieces), default=1)

    @staticmethod
    def slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(SPREAD)) >> np.uint64(44)

    def lattice(self, words: list[str]) -> np.ndarray:
        """Piece number of every stretch [end, size) of words of equal length, -1 where there is none."""
        n = len(words[0]) + 1
        codes = np.frombuffer("".join(["▁" + w for w in words]).encode("utf-32-le", "replace"), "<u4").reshape(-1, n).astype(np.uint64)
        ids = np.full((len(words), n, min(n, self.longest)), -1, np.int32)
        hashes = np.zeros((len(words), n + 1), np.uint64)
        for k in range(ids.shape[2]):
            hashes = hashes[:, :-1] * np.uint64(BASE) + codes[:, k:]
            row, end = np.nonzero(self.likely[self.slot(hashes)])
            found = hashes[row, end]
            i = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1) if len(self.hashes) else row[:0]
            same = self.hashes[i] == found
            ids[row[same], end[same] + k, k] = self.numbers[i[same]]
        ids[:, :, 0][ids[:, :, 0] < 0] = len(self.pieces)  # single letters always have a way through
        return ids

    def forward(self, ids: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Summed chance of all segmentations up to each place, scaled, and the logarithm of the scale."""
        n = ids.shape[1]
        alpha = np.zeros((n + 1, len(ids), chances.shape[-1]))
        alpha[0], scale = 1, np.zeros((len(ids), chances.shape[-1]))
        for end in range(1, n + 1):
            for k in range(1, min(end, ids.shape[2]) + 1):
                rows = np.flatnonzero(ids[:, end - 1, k - 1] >= 0)
                if len(rows):
                    alpha[end, rows] += alpha[end - k, rows] * chances[ids[rows, end - 1, k - 1]]
            if end % 8 == 0:
                top = alpha[end].copy()
                alpha[: end + 1] /= top
                scale += np.log(top)
        return alpha, scale

    def letters(self, least: float = 1e-5) -> tuple[set[str], bool]:
        """Letters that make up at least a share ``least`` of some language, and whether letters without a piece do."""
        shares: dict[str, np.ndarray] = {}
        for piece, i in self.pieces.items():
            for letter in piece.removeprefix("▁"):
                shares[letter] = shares.get(letter, 0) + self.chances[i]
        return {x for x, share in shares.items() if (share >= least).any()}, bool((self.chances[-1] >= least).any())

    def learn(self, words: set[str]) -> None:
        """Score words not met before."""
        if self.scores is None or len(self.known) + len(words) > REMEMBERED:
            self.known, self.scores = {}, np.zeros((0, len(self.languages)))
        by_length: dict[int, list[str]] = {}
        for word in words - self.known.keys():
            by_length.setdefault(len(word), []).append(word)
        rows = [self.scores]
        for group in by_length.values():
            for at in range(0, len(group), 20_000):
                part = group[at : at + 20_000]
                alpha, scale = self.forward(self.lattice(part), self.chances)
                self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
                rows.append(np.log(alpha[-1]) + scale)
        self.scores = np.concatenate(rows)

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Likeliest language of whole texts and its share of the probability."""
        for at in range(0, len(texts), 512):
            words = [words_of(t) for t in texts[at : at + 512]]
            self.learn({w for ws in words for w in ws})
            for ws in words:
                if not ws or not self.languages:
                    yield UNDETERMINED, 0.0
                    continue
                total = self.scores[[self.known[w] for w in ws]].sum(axis=0)
                share = np.exp(total - total.max())
                yield self.languages[int(total.argmax())], float(1 / share.sum())


def train(labelled: DataFrame, vocabulary_path: str, rounds: int = 2, text: str = "text", lang: str = "lang",
          prior: float = 0.01) -> PieceModel:
    """Learn piece probabilities per language by expectation maximisation.

    Spark counts the words of every language; each round spreads a word's count
    over the pieces of all its segmentations, and only the sums per piece, at
    most vocabulary times languages, reach the model.  Rows without text or
    language teach nothing.
    """
    split = F.pandas_udf(lambda texts: pd.Series([words_of(t) for t in texts], dtype=object), "array<string>")
    counts = stored(labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.explode_outer(split(text)).alias("word"))
                    .where("word is not null").groupBy("lang", "word").count(), "words")
    model = PieceModel.uniform(vocabulary(vocabulary_path), sorted(r[0] for r in counts.select("lang").distinct().collect()))
    for _ in range(rounds):
        sums = np.full_like(model.chances, prior)
        for lang_no, piece, n in counts.mapInPandas(lambda b, m=model: expected_pieces(b, m), "lang int, piece int, n double") \
                .groupBy("lang", "piece").agg(F.sum("n")).collect():
            sums[piece, lang_no] += n
        model = PieceModel(model.pieces, model.languages, sums / sums.sum(axis=0))
    return model


def expected_pieces(batches: Iterator[pd.DataFrame], model: PieceModel) -> Iterator[pd.DataFrame]:
    """Expected number of times that each piece is used in counted words, per language."""
    sums = np.zeros_like(model.chances)
    for batch in batches:
        batch = batch.assign(lang=batch["lang"].map({x: i for i, x in enumerate(model.languages)}), size=batch["word"].str.len())
        for (lang, _), part in batch.groupby(["lang", "size"]):
            ids, chances = model.lattice(part["word"].tolist()), model.chances[:, [lang]]
            n, width = ids.shape[1:]
            ahead, _ = model.forward(ids, chances)
            behind = np.zeros_like(ahead)
            behind[n] = part["count"].to_numpy()[:, None] / ahead[n]
            for end in range(n, 0, -1):
                for k in range(1, min(end, width) + 1):
                    rows = np.flatnonzero(ids[:, end - 1, k - 1] >= 0)
                    used = ids[rows, end - 1, k - 1]
                    share = behind[end, rows, 0] * chances[used, 0]
                    behind[end - k, rows, 0] += share
                    sums[:, lang] += np.bincount(used, share * ahead[end - k, rows, 0], len(sums))
    piece, lang = np.nonzero(sums)
    yield pd.DataFrame({"lang": lang, "piece": piece, "n": sums[piece, lang]})


def language(text: Column, model: PieceModel) -> Column:
    """Column with ``lang_pred`` and ``score`` (0 to 1).

    A text that is NULL, empty or without letters is ``und`` with score 0, as
    is every text if nothing was learned; ties go to the first language by name.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(list(model.predict(batch.tolist())), columns=["lang_pred", "score"])

    return predict(text)


def fitted_language(text: Column, model: PieceModel) -> Column:
    """As ``language``, with ``fits``: whether at least half of a text's letters are in use in some learned language.

    All three come from one pass; Spark doesn't repeat it where several of them are used.
    """
    usual, others = model.letters()
    strange = {x for piece in model.pieces for x in piece} - usual

    def fits(text: str | None) -> bool:
        counts = [(x in usual or others and x not in strange, n) for x, n in Counter((text or "").lower()).items() if x.isalpha()]
        return 2 * sum(n for known, n in counts if known) >= sum(n for _, n in counts) > 0

    @F.pandas_udf("lang_pred string, score double, fits boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [(*guess, fits(text)) for guess, text in zip(model.predict(batch.tolist()), batch)]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "fits"])

    return predict.asNondeterministic()(text)


def held_out(key: Column) -> Column:
    """Whether a row is kept out of training: one third of all keys."""
    return F.crc32(key.cast("string")) % 3 == 1


def train_on_documents(docs: DataFrame, rows_per_language: int = 2_000) -> PieceModel:
    """Learn from up to ``rows_per_language`` labelled documents of each language that aren't held out."""
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    return train(labelled_sample(known, "doc_id", "lang", rows_per_language), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    found = language(F.col("text"), train_on_documents(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
