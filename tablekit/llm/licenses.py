"""License notices in texts: an exact set-similarity join of text blocks with license templates."""

from __future__ import annotations

import functools
import importlib.resources
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table

#: Phrases that count wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that count where a block of their length holds enough of their words.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "public-domain",
    # usual short wordings, whatever stands around them
    "mit license": "mit",
    "mit licence": "mit",
    "mit licensed": "mit",
    "licensed under mit": "mit",
    "license identifier mit": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache licensed": "apache",
    "apache software license": "apache",
    "apache 2 0 license": "apache",
    "license identifier apache 2 0": "apache",
    "bsd license": "bsd",
    "bsd licence": "bsd",
    "bsd licensed": "bsd",
    "bsd style license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "mozilla public license": "mpl",
    "mozilla public licence": "mpl",
    "license identifier mpl 2 0": "mpl",
    "gnu gpl": "gpl",
    "gpl license": "gpl",
    "gpl licensed": "gpl",
    "under the gpl": "gpl",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "placed in the public domain": "public-domain",
}
#: Whole license texts beside this module, without titles and copyright lines; those of the GPL hold its phrase.
WHOLE_TEXTS = {"mit.txt": "mit", "bsd_2_clause.txt": "bsd", "bsd_3_clause.txt": "bsd", "apache.txt": "apache", "mpl.txt": "mpl"}
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass(frozen=True, eq=False)
class Template:
    """Words of a license notice and how many different ones a block must hold."""

    words: tuple[bytes, ...]
    label: str
    in_order: bool
    needed: int

    @functools.cached_property
    def own(self) -> frozenset[bytes]:
        return frozenset(self.words)

    def held(self, words: list[bytes], starts: list[int]) -> Iterator[tuple[int, int]]:
        """How many different words of the template the blocks at ascending ``starts`` hold."""
        inside: Counter = Counter()
        low = high = 0
        for start in starts:
            end = min(start + len(self.words), len(words))
            for word in words[low : min(start, high)]:
                if word in self.own:
                    inside[word] -= 1
                    if not inside[word]:
                        del inside[word]
            inside.update(filter(self.own.__contains__, words[max(start, high) : end]))
            low, high = start, end
            yield start, len(inside)


def templates(threshold: float) -> list[Template]:
    folder = importlib.resources.files("tablekit.llm") / "license_texts"
    notices = NOTICES | {(folder / name).read_text("utf-8"): label for name, label in WHOLE_TEXTS.items()}
    out = [Template(tuple(words_of(t)), label, True, len(set(words_of(t)))) for t, label in PHRASES.items()]
    return out + [Template(tuple(words_of(t)), label, False, math.ceil(threshold * len(set(words_of(t))))) for t, label in notices.items()]


def word_counts(docs: DataFrame, text: str, words: set[bytes]) -> Counter:
    """How often each of a few words occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for x in batch.iloc[:, 0]:
                total.update(filter(words.__contains__, words_of(x)))
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())}, columns=["word", "n"])

    found = docs.select(text).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return Counter({bytes(word): n for word, n in found.collect()})


class BlockJoin:
    """Finds every block of a text that holds enough of a template's words.

    Words are ordered from rare to frequent over all texts.  A block with enough
    of a template's words must hold one of its first, rarest ones (prefix
    filter), must be long enough (length filter), and what stands from that word
    on in the order must still suffice (positional filter); only the rest is
    compared, and only where the whole text holds enough of the words.
    """

    def __init__(self, wanted: list[Template], counts: Counter) -> None:
        self.prefixes: dict[bytes, list[Template]] = {}
        for template in wanted:
            ordered = sorted(set(template.words), key=lambda w: (counts[w], w))
            for place, word in enumerate(ordered):
                if len(ordered) - place >= template.needed:
                    self.prefixes.setdefault(word, []).append(template)

    def blocks(self, words: list[bytes]) -> list[tuple[int, int, str, bool, float]]:
        """Start, length, label, whether a phrase, and share of the template's words; of overlapping notices the best."""
        known = set(words)
        possible: dict[bytes, list[Template]] = {}
        for word in self.prefixes.keys() & known:
            if enough := [t for t in self.prefixes[word] if len(t.own & known) >= t.needed]:
                possible[word] = enough
        if not possible:
            return []
        candidates: dict[Template, set[int]] = {}
        for at, word in enumerate(words):
            for template in possible.get(word, ()):
                size = len(template.words)
                last = len(words) - (size if template.in_order else template.needed)
                candidates.setdefault(template, set()).update(range(max(0, at - size + 1), min(at, last) + 1))
        found = []
        for template, starts in candidates.items():
            size, best = len(template.words), None
            for start, held in template.held(words, sorted(starts)):
                if held < template.needed or template.in_order and tuple(words[start : start + size]) != template.words:
                    continue
                here = (start, min(size, len(words) - start), template.label, template.in_order, held / len(template.own))
                if template.in_order:
                    found.append(here)
                elif best is None or start >= best[0] + size:
                    found += [best] if best else []
                    best = here
                elif here[4] > best[4]:
                    best = here
            found += [best] if best else []
        return sorted(found)


def license_blocks(docs: DataFrame, threshold: float = 0.85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices in every whole text: ``key``, ``n_words`` and ``blocks`` by start (in words, from 0).

    NULL and empty texts have no words and no blocks; every input row gives one row.
    """
    wanted = templates(threshold)
    join = BlockJoin(wanted, word_counts(docs, text, {w for t in wanted for w in t.words}))

    @F.pandas_udf("n_words long, blocks array<struct<start:long,length:long,label:string,phrase:boolean,share:double>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ["start", "length", "label", "phrase", "share"]
        for batch in texts:
            words = [words_of(x) for x in batch]
            yield pd.DataFrame({"n_words": [len(w) for w in words], "blocks": [[dict(zip(names, b)) for b in join.blocks(w)] for w in words]})

    return docs.select(F.col(key), scan(F.col(text)).alias("found")).select(key, "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_blocks(read_table(spark, folder, "documents")).withColumn("base", F.filter("blocks", lambda b: b["phrase"]))

    def joined(labels: str):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), joined("base.label").alias("base_labels"), joined("blocks.label").alias("labels"),
        F.coalesce(F.array_max("blocks.share"), F.lit(0.0)).alias("score"))
