"""Collocations against counting every phrase of small made-up texts in plain Python."""

import collections
import random
import re

import numpy as np
import pytest

from tablekit.llm import collocations as C

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows, least, longest, share, top):
    total, f = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in f.items() if len(key[1]) > 1 and n >= least}
    inside = {(lang, p[i : i + k]) for (lang, p), n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if 100 * n >= share * f[lang, p[i : i + k]]}
    found = collections.defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            score, _, l, r = min((1000 * a * total[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), a, l, r, total[lang], score))
    return {(lang, rank, p.decode(), *rest) for lang, ps in found.items() for rank, (_, _, p, *rest) in enumerate(sorted(ps)[:top], 1)}


@pytest.mark.parametrize("share, top", [(100, 2000), (60, 7)])
def test_phrases_equal_counting_all_of_them(spark, monkeypatch, share, top):
    monkeypatch.setattr(C, "CHUNK_WORDS", 500)
    rng = random.Random(3)
    words = ["a", "B", "É", "ß", "的", " ", "no-one", "x\ty", "d.", "e,", "\n"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, weights=range(11, 0, -1), k=rng.randrange(60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("fr", " \n.,"), ("en", "b " * 3000), ("en", "b b a"), ("en", "b b a"), (None, "1 2 3 4 5 6 " * 9)]
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n long, id long")
    got = [tuple(r) for r in C.collocations(df, least=8, share=share, top=top).collect()]
    assert set(got) == counted(rows, 8, 5, share, top) and len(got) == len(set(got)) > 20


def test_phrases_cut_apart_by_ranges_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(C, "DRAWN", 3)
    monkeypatch.setattr(C, "RANGE", 2)
    rng = random.Random(5)
    rows = [(lang, " ".join(rng.choices("abc.", weights=(9, 3, 2, 1), k=40))) for lang in ("en", "de") for _ in range(40)]
    got = C.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), least=5, share=90).collect()
    assert {tuple(r) for r in got} == counted(rows, 5, 5, 90, 2000) and len(got) > 50


def test_a_chunk_moves_one_phrase_for_each_word_at_most():
    texts = np.array([1, 2, 1, 2, 1, 2, 0, 3, 0, 2, 1, 0, 0, 0, 0, 0], np.int32)
    words, n = C.counted_phrases(texts, 5)
    assert dict(zip(map(tuple, words.T.tolist()), n.tolist())) == {
        (1, 2, 1, 2, 1): 1, (1, 2, 1, 2, 0): 1, (1, 2, 0, 0, 0): 1, (2, 1, 2, 1, 2): 1, (2, 1, 2, 0, 0): 1, (2, 1, 0, 0, 0): 1}


def test_tables_without_frequent_phrases_give_nothing(spark):
    df = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert C.collocations(df).count() == C.collocations(df.limit(0), least=1).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(4)
    left, right = (np.minimum(rng.zipf(1.2, 400_000), 5000) - 1 for _ in range(2))
    pairs, counts, place = C.counted_pairs(left, right)
    want = collections.Counter(zip(left.tolist(), right.tolist()))
    assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs.tolist(), counts.tolist())} == want
    assert (pairs[place] == left << 32 | right).all()


def test_products_beyond_64_bits_stay_exact(spark):
    n, total, head, tail = 10**14, 3 * 10**17 + 1, 2 * 10**14 + 3, 10**16 + 7
    df = spark.createDataFrame([(n, total, [head, tail], [tail, head])], "n long, total long, heads array<long>, tails array<long>")
    cut = df.select(C.weakest_cut(df.n, df.total, df.heads, df.tails).alias("c")).first()["c"]
    assert (cut["score"], cut["cut"], cut["l"], cut["r"]) == (1000 * n * total // (head * tail), 0, head, tail)
