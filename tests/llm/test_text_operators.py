"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import importlib.resources
import json
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablekit.llm import bit_slices, byte_pair, components, language_id, licenses, order_minhash, packing, personal_data, quality, simhash, tool_calls
from tablekit.llm.tables import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "s", None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)


def sentence(rng, letters, words):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(words))


ODD_TEXTS = [None, "", " ", "a", "word " * 3000, "x" * 5000, "same text here", "same text here", "É 日本 ́ 😀\n\x1c", "<|endoftext|> a  b"]


def test_top_k_equals_sorting_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (150, 6))  # small numbers make many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    df = spark.createDataFrame(rows, "id long, v array<long>")
    got = {}
    for r in bit_slices.top_k(df, df.where("id % 10 = 0"), 5, "id", "v").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    for q in range(0, 150, 10):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(150) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert sorted(got[q]) == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert set(got) == set(range(0, 150, 10))
    assert bit_slices.top_k(df.limit(0), df, 5, "id", "v").count() == 0


def test_vectors_with_missing_or_infinite_components_take_no_part(spark):
    df = spark.createDataFrame([([1.0, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,)], "v array<float>")
    assert [r[0] for r in df.select(bit_slices.quantised(F.col("v"), 256)).collect()] == [[256, -1], None, None, None, None]


def test_license_join_equals_comparing_every_block(spark):
    rng = random.Random(2)
    vocabulary = "released under the mit license a work all rights reserved cc by general public".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 40))) for _ in range(300)]
    wanted = licenses.templates(0.85)
    for r in licenses.license_blocks(frame(spark, texts + ODD_TEXTS)).collect():
        words = licenses.words_of((texts + ODD_TEXTS)[r["doc_id"]])
        assert r["n_words"] == len(words)
        phrases, labels = [], set()
        for t in wanted:
            for i in range(len(words)):
                block = words[i : i + len(t.words)]
                if t.in_order and tuple(block) == t.words:
                    phrases.append((i, t.label))
                if not t.in_order and len(set(block) & set(t.words)) >= t.needed:
                    labels.add(t.label)
        assert sorted((b["start"], b["label"]) for b in r["blocks"] if b["phrase"]) == sorted(phrases)
        assert {b["label"] for b in r["blocks"] if not b["phrase"]} == labels


def test_usual_wordings_and_whole_licenses_are_found(spark):
    mit, apache = ((importlib.resources.files("tablekit.llm") / "license_texts" / name).read_text() for name in ("mit.txt", "apache.txt"))
    cut = apache[apache.index("Definitions") : apache.index("APPENDIX")].replace("Apache", "Our")
    reworded = mit[mit.index("restriction") :].replace("THE SOFTWARE", "THE PROGRAM")
    wanted = {"Licensed under the MIT License": {"mit"}, "Licensed under the Apache License": {"apache"}, "code is BSD-3-Clause": {"bsd"},
              "SPDX-License-Identifier: MPL-2.0": {"mpl"}, "ours " * 50 + reworded: {"mit"}, "ours " * 50 + cut + " end" * 50: {"apache"},
              "the license of a driver from MIT": set()}
    found = {r["doc_id"]: {b["label"] for b in r["blocks"]} for r in licenses.license_blocks(frame(spark, list(wanted))).collect()}
    assert [found[i] for i in range(len(wanted))] == list(wanted.values())


def test_quality_is_learned_from_few_labels(spark):
    rng = random.Random(3)
    texts = [sentence(rng, "abcdeft", 30) if i % 3 else " ".join(w.upper() + "!!" for w in sentence(rng, "abcdeft", 30).split()) for i in range(400)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r[0]: r[1]["score"] for r in docs.select("doc_id", quality.quality(docs, model)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(100, 400)) >= 295
    odd = frame(spark, ODD_TEXTS, lang=None)
    assert odd.select(quality.quality(odd, model)).count() == len(ODD_TEXTS)
    untaught = quality.train(odd, labels.limit(0))
    assert {r[0]["score"] for r in odd.select(quality.quality(odd, untaught)).collect()} == {0.5}


def test_packing_leaves_no_gaps_and_needs_the_fewest_sequences(spark):
    rng = random.Random(4)
    docs = frame(spark, [sentence(rng, "abc", rng.randrange(1, 60)) for _ in range(120)] + ODD_TEXTS)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 64)
    whole = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(whole.get(r["doc_id"], [])) and r["length"] * 4 == len(r["ids"])
        whole.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    for r in docs.collect():
        assert whole[r["doc_id"]] == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    placed = {}
    for r in packing.pack(pieces.drop("ids"), 64).collect():
        placed.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in placed.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert len(placed) == -(-sum(map(len, whole.values())) // 64)
    assert packing.packed_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_bin_completion_is_optimal_for_small_inputs(seed):
    rng = random.Random(seed)
    items = sorted((rng.randrange(1, 21) for _ in range(rng.randrange(1, 9))), reverse=True)

    def fewest(rest, bins):
        if not rest:
            return len(bins)
        fits = [fewest(rest[1:], bins[:i] + (b + rest[0],) + bins[i + 1 :]) for i, b in enumerate(bins) if b + rest[0] <= 20]
        return min([*fits, fewest(rest[1:], (*bins, rest[0]))])

    plan = packing.bin_completion(np.bincount(items, minlength=21), 20)
    assert sorted((x for times, pattern in plan for x in pattern * times), reverse=True) == items
    assert sum(times for times, _ in plan) == fewest(items, ())


@pytest.mark.parametrize("copies", [1, 3, 10, 1000])
def test_groups_of_copies_are_packed_without_an_extra_sequence(copies):
    lengths = [884, 748, 680, 612, 612, 544, 544, 544, 544, 408]
    counts = np.bincount(lengths, minlength=2049) * copies
    plan = packing.bin_completion(counts, 2048)
    assert sum(times for times, _ in plan) == 3 * copies
    assert all(sum(pattern) <= 2048 for _, pattern in plan)
    assert (sum(times * np.bincount(pattern, minlength=2049) for times, pattern in plan) == counts).all()


def spans_by_scan(text):
    """Valid addresses and numbers found with plain patterns."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
    }
    return [(m.start(), m.end(), kind) for kind, (pattern, valid) in checks.items() for m in re.finditer(pattern, text or "")
            if valid(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data_equals_plain_scan(spark):
    rng = random.Random(5)
    # made-up addresses and numbers
    parts = ["a", "b@", "@", "c.d", "1", "22", "255", "256", ".", "-", " ", "+", "(", "é", "😀", "4465758382889437", "+1 (663) 555-6869", "8.1.2.3"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(0, 25))) for _ in range(600)] + ODD_TEXTS + ["1" * 3000, "a." * 3000, "1.2.3.4 " * 50]
    model = personal_data.SpanClassifier(-9.0, {"kind": 0.0})
    spans = personal_data.personal_spans(F.col("text"), model)
    for r in frame(spark, texts).select("doc_id", "text", spans.alias("spans")).withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect():
        assert sorted((s["start"], s["end"], s["kind"]) for s in r["spans"]) == sorted(spans_by_scan(r["text"]))
        assert (r["clean"] == r["text"]) == (not r["spans"])


def test_texts_with_very_many_addresses(spark):
    # made-up address, repeated; the first character takes two units in Java strings
    part, n = "\U0001f600 mail ann.b@example.org or ", 50_000
    model = personal_data.SpanClassifier(0.0, {})
    found = frame(spark, [part * n]).select("text", personal_data.personal_spans(F.col("text"), model).alias("spans"))
    row = found.select("spans.start", "spans.end", personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).first()
    assert row["start"] == [len(part) * i + 7 for i in range(n)]
    assert row["end"] == [len(part) * i + 24 for i in range(n)]
    assert row["clean"] == "\U0001f600 mail <EMAIL> or " * n


def test_unlabelled_votes_teach_secrets(spark):
    # made-up tokens; the context alone tells them from long plain words
    texts = [f"send to u{i}@example.com" for i in range(40)] + [f'token = "{xxhash.xxh128_hexdigest(str(i))}" end' for i in range(40)]
    docs = frame(spark, texts)
    found = docs.select(personal_data.personal_spans(F.col("text"), personal_data.train(docs)).alias("s")).collect()
    assert all([s["kind"] for s in r["s"]] == [k] for r, k in zip(found, ["email"] * 40 + ["secret"] * 40))


def test_byte_pairs_equal_the_public_tokenizer(spark):
    rng = random.Random(6)
    letters = "ab'stremvdl  \n\t\x1c\x85\xa0 é1²٣_.,!日本́😀İßΣ‍\x00"
    texts = ["".join(rng.choices(letters, k=rng.randrange(0, 40))) for _ in range(500)] + ODD_TEXTS + ["a" * 3000, "x'LL 's't"]
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = frame(spark, texts).select("text", byte_pair.encode(F.col("text"), path).alias("ids")).withColumn("back", byte_pair.decode(F.col("ids"), path))
    for r in rows.collect():
        assert r["ids"] == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["back"] == (r["text"] or "")


def test_very_long_words_are_encoded_as_short_ones(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    letters = random.Random(5)
    words = ["".join(letters.choices("abcdefghinorstu", k=n)) for n in (3, 70, 5_000, 200_000)] + ["a" * 100_000]
    library = Tokenizer.from_file(path)
    library.no_truncation()
    ids = next(byte_pair.coder(path).encode(words))
    assert [x.tolist() for x in ids] == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_fingerprints_follow_edits(spark):
    rng = random.Random(7)
    texts = [sentence(rng, "abcdefgh", 200) for _ in range(60)]
    rows = order_minhash.compare_with_edits(frame(spark, texts + ODD_TEXTS)).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == len(texts) + len(ODD_TEXTS)
    long = [r for r in rows if r["doc_id"] < 60]
    assert np.mean([r["near_edited"] for r in long]) > 0.25 and max(r["near_next"] for r in long) < 0.2
    same = {r["fingerprint"] for r in rows if r["doc_id"] in (66, 67)}
    assert len(same) == 1
    assert order_minhash.compare_with_edits(frame(spark, ["one"]).limit(0)).count() == 0


def test_repeats_of_a_kmer_are_told_apart(spark):
    df = spark.createDataFrame([("a b a b a b a",), ("a b c d",), ("",)], "text string")
    counts = [len(r["elements"]) for r in order_minhash.with_elements(df, "text", 2).collect()]
    kinds = [len({e >> order_minhash.PLACE_BITS for e in r["elements"]}) for r in order_minhash.with_elements(df, "text", 2).collect()]
    assert counts == kinds == [6, 3, 1]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    letters = {"aa": "abcdefg", "bb": "defghij"}
    rows = [(i, sentence(rng, letters[x], 30), x) for i in range(150) for x in letters]
    model = language_id.train(spark.createDataFrame(rows + [(0, None, "aa"), (0, "x", None)], "id long, text string, lang string"),
                              tokenizer_file("piece_bpe_32k.model"))
    assert model.languages == ["aa", "bb"]
    tests = [(sentence(rng, letters[x], 20), x) for _ in range(100) for x in letters]
    assert sum(p[0] == x for p, (_, x) in zip(model.predict([t for t, _ in tests]), tests)) >= 196
    assert [p for p in model.predict([None, "", "12 !"])] == [("und", 0.0)] * 3


def test_forward_sums_all_segmentations():
    pieces = {p: i for i, p in enumerate(["▁", "a", "b", "ab", "▁a", "ba"])}
    chances = np.arange(1, 8)[:, None] / 28
    model = language_id.PieceModel(pieces, ["x"], chances)

    def total(rest):
        return 1.0 if not rest else sum(chances[i, 0] * total(rest[len(p) :]) for p, i in pieces.items() if rest.startswith(p))

    model.learn({"abab", "ba"})
    for word in ("abab", "ba"):
        assert np.isclose(np.exp(model.scores[model.known[word], 0]), total("▁" + word))


SCHEMAS = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}


def test_tool_results_follow_their_calls(spark):
    # made-up calls: b uses a's result; c and d wait for each other; e has a wrong argument
    calls = [(1, 1, 0, "b", "add", '{"x": {"$result": "a"}}'), (1, 1, 1, "a", "add", '{"x": 1, "b": "é"}'), (1, 1, 2, "c", "add", '{"x": {"$result": "d"}}'),
             (1, 1, 3, "d", "add", '{"x": {"$result": "c"}}'), (1, 2, 0, "e", "add", '{"x": "1"}'), (1, 2, 1, "f", "add", "{"), (2, 1, 0, "a", None, None)]
    results = [(1, "a", "one"), (1, "b", "two"), (1, "zz", None), (None, None, "lost")]
    out = tool_calls.linked_records(
        spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (None, None, None, None)], "conv_id long, turn int, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn int, place int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"), SCHEMAS).collect()
    status = {(r["conv_id"], r["call_id"], r["kind"]): r["status"] for r in out if r["kind"] != "message"}
    assert status == {(1, "a", "call"): "ok", (1, "b", "call"): "ok", (1, "c", "call"): "unordered", (1, "d", "call"): "unordered",
                      (1, "e", "call"): "arguments.x: not integer", (1, "f", "call"): "arguments: not JSON", (2, "a", "call"): "unknown tool",
                      (1, "a", "result"): "ok", (1, "b", "result"): "ok", (1, "zz", "result"): "orphan", (None, None, "result"): "orphan"}
    order = sorted((r["turn"], r["level"], r["place"], r["kind"], r["call_id"]) for r in out if r["call_id"] in ("a", "b") and r["conv_id"] == 1)
    assert [(x[4], x[3]) for x in order] == [("a", "call"), ("a", "result"), ("b", "call"), ("b", "result")]
    records = [r["record"] for r in out if r["call_id"] == "a" and r["conv_id"] == 1 and r["kind"] == "call"]
    assert records == ['{"role":"assistant","tool_calls":[{"arguments":{"b":"é","x":1},"id":"a","name":"add"}]}']
    assert sum(r["kind"] == "message" for r in out) == 3 and all(json.loads(r["record"]) for r in out)


def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # so that small groups are cut too
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for base in prints[:6]:
        prints += [base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 4))) for _ in range(25)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    root = {p: p for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                x, y = sorted((find(signed[i]), find(signed[j])))
                root[y] = x
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in set(signed)], "fp long"), 3)
    got = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert all(got.get(p, p) == find(p) for p in signed)


def test_fingerprint_counts_bits_of_shingle_hashes(spark):
    text = "A b\tC d é b c D"
    words = re.findall(r"[^\x20\x09-\x0D]+", "a b\tc d é b c d")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) % (1 << 64) == want
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(frame(spark, ODD_TEXTS)).collect()}
    assert [rows[i]["component_id"] for i in (0, 1, 2, 6, 7)] == [0, 0, 0, 6, 6] and rows[0]["fp"] == 0
    assert simhash.near_duplicate_groups(frame(spark, ["a"]).limit(0)).count() == 0


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(10)
    a, b, c, d = (sentence(rng, "abcdefgh", 40) for _ in range(4))
    rows = [(3, a), (2, a), (2, a), (None, a), (None, b), (None, c), (None, c), (7, d), (7, d), (7, sentence(rng, "abcdefgh", 40))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS)
    kept = sorted(((r["doc_id"], r["text"]) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()), key=str)
    assert kept == sorted([(2, a), (None, b), (None, c), (7, d), rows[-1]], key=str)


def test_texts_that_fit_several_languages_stay(spark):
    rng = random.Random(11)
    letters = {"aa": "abcdefg", "bb": "defghij", "cc": "efgabij"}
    rows = [(i, sentence(rng, letters[x], 30), x) for i, x in enumerate(list(letters) * 100)]
    rows += [(1000 + i, "de", x) for i, x in enumerate(list(letters) * 20)] + [(2000, "日本語の文章", None), (2001, "12 !", "aa"), (2002, None, "aa")]
    docs = spark.createDataFrame([(i, t, x, "s", len(t or "")) for i, t, x in rows], DOCS)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i for i, _, _ in rows if i < 2000}


def test_fingerprints_of_texts_without_spaces_follow_edits(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choices([chr(c) for c in range(first, first + 40)], k=600)) for first in (0x4E00, 0x3042, 0x0E01, 0x61) for _ in range(5)]
    near = {r["doc_id"]: r["near_edited"] for r in order_minhash.compare_with_edits(frame(spark, texts)).collect()}
    assert all(np.mean([near[i] for i in range(first, first + 5)]) > 0.15 for first in range(0, 20, 5))


def test_every_repeated_row_has_a_fingerprint(spark):
    docs = spark.createDataFrame([(1, "a b c d e")] * 3 + [(2, "")] * 2 + [(None, None)] * 2 + [(3, "x y z")], "doc_id long, text string")
    rows = order_minhash.compare_with_edits(docs).collect()
    assert sorted((r["doc_id"] or 0 for r in rows)) == [0, 0, 1, 1, 1, 2, 2, 3]


def test_calls_and_results_without_or_with_used_ids_stay(spark):
    # made-up calls and results
    calls = [(1, 1, 0, None, "add", '{"x": 1}'), (1, 1, 1, None, "add", '{"x": 2}'), (1, 1, 2, "a", "add", '{"x": 3}'), (1, 2, 0, "a", "add", '{"x": 4}')]
    results = [(1, None, "p"), (1, None, "q"), (1, "a", "r"), (1, "a", "s"), (1, "a", "s")]
    out = tool_calls.linked_records(
        spark.createDataFrame([], "conv_id long, turn int, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn int, place int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"), SCHEMAS).collect()
    assert sorted((r["kind"], r["call_id"] or "", r["status"]) for r in out) == [
        ("call", "", "orphan"), ("call", "", "orphan"), ("call", "a", "ok"), ("call", "a", "repeated"),
        ("result", "", "orphan"), ("result", "", "orphan"), ("result", "a", "ok"), ("result", "a", "repeated"), ("result", "a", "repeated")]


def test_tables_as_long_as_the_corpus_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a b c {i // 2}") for i in range(20)], "doc_id long, text string")
    links = simhash.fingerprint_links(docs.select(F.xxhash64("text").alias("fp")), 3)
    for df in (simhash.near_duplicate_groups(docs), links):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
