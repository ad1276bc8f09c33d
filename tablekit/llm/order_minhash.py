"""Document fingerprints that follow edit distance: order MinHash in DataFrame functions only."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table

#: Low bits of an element hold the place of its k-mer in the text, the others its hash.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1
#: Hashes of tuples in a fingerprint, four hexadecimal digits each.
TUPLES = 64
NEIGHBOUR_PARTS = 8
#: Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Characters of a word beyond which each one counts as a word.
LONGEST_WORD = 64


def points(n: int) -> list[int]:
    """Fixed points spread over the hash range, with no bits in the part that holds places."""
    drawn = (int.from_bytes(hashlib.sha256(str(i).encode()).digest()[:8], "little", signed=True) for i in range(n))
    return [x & ~PLACE for x in drawn]


def words_of(text: Column) -> Column:
    """Words between white space; each letter of a script without spaces, and each one far into a very long word, is a word."""
    cuts = rf"\s+|(?<={UNSPACED})(?=\S)|(?<=\S)(?={UNSPACED})|(?<=\S{{{LONGEST_WORD}}})(?=\S)"
    text = F.trim(text)
    return F.when(text.rlike(rf"{UNSPACED}|\S{{{LONGEST_WORD + 1}}}"), F.split(text, cuts)).otherwise(F.split(text, r"\s+"))


def with_elements(rows: DataFrame, text: str, words: int) -> DataFrame:
    """Add ``elements``: one long per k-mer of ``words`` words, hash above and place below.

    The k-th repeat of a k-mer gets a hash of its own.  Repeats are numbered by
    sorting: equal k-mers then stand together, and following the step to the
    left neighbour, then two steps, then four, leads each to the first of its
    run.  A text with fewer words is a single k-mer.
    """
    rows = rows.withColumn("w", words_of(F.col(text)))
    kmer = F.xxhash64
    hashed = F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - words, F.lit(0))), lambda i: kmer(
        *[F.get("w", i + k) for k in range(words)]).bitwiseAND(F.lit(~PLACE)).bitwiseOR(F.pmod(i, F.lit(PLACE + 1)).cast("long")))
    rows = rows.withColumn("sorted", F.sort_array(hashed)).drop("w")
    same = F.zip_with("sorted", F.concat(F.array(F.lit(None).cast("long")), F.slice("sorted", 1, F.size("sorted") - 1)),
                      lambda x, left: F.coalesce(F.shiftright(x.bitwiseXOR(left), PLACE_BITS) == 0, F.lit(False)))
    rows = rows.withColumn("same", same)
    repeats = F.size(F.filter("same", lambda x: x))
    step = F.transform("same", lambda repeated, i: F.when(repeated, i - 1).otherwise(i))
    first = F.aggregate(F.sequence(F.lit(1), F.ceil(F.log2(repeats + F.lit(1))).cast("int")), step,
                        lambda state, _: F.transform(state, lambda i: F.get(state, i)))
    number = F.transform(first, lambda start, i: i - start)
    renamed = F.zip_with("sorted", number, lambda x, n: F.when(n == 0, x).otherwise(
        F.xxhash64(F.shiftright(x, PLACE_BITS), n).bitwiseAND(F.lit(~PLACE)).bitwiseOR(x.bitwiseAND(F.lit(PLACE)))))
    return rows.withColumn("elements", F.when(repeats > 0, renamed).otherwise(F.col("sorted"))).drop("sorted", "same")


def order_minhash(rows: DataFrame, keys: list[str], text: str, words: int = 3) -> DataFrame:
    """Fingerprint of every text: ``keys`` and ``tuples``, an array of hashes.

    Around each of many fixed points the nearest k-mer is selected, which is a
    minimal one under that point's order.  Neighbouring selections form tuples
    in the order of the text, so moved text changes a fingerprint as replaced
    text does.  Rows that agree in all ``keys`` count as one.
    """
    # explode_outer: for explode Spark filters on the array first and so computes it again, inside its own lambdas
    exploded = with_elements(rows, text, words).select(*keys, F.explode_outer("elements").alias("e"))
    drawn = points(TUPLES)
    nearest = exploded.groupBy(*keys).agg(*[F.min(F.col("e").bitwiseXOR(F.lit(p))).alias(f"m{i}") for i, p in enumerate(drawn)])
    found = [F.col(f"m{i}").bitwiseXOR(F.lit(p)) for i, p in enumerate(drawn)]
    nearest = nearest.select(*keys, F.array(*found).alias("found"))

    def pair(x: Column, y: Column) -> Column:
        early = x.bitwiseAND(F.lit(PLACE)) <= y.bitwiseAND(F.lit(PLACE))
        a, b = F.shiftright(x, PLACE_BITS), F.shiftright(y, PLACE_BITS)
        return F.when(early, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a)).bitwiseAND(F.lit(0xFFFF)).cast("int")

    turned = F.concat(F.slice("found", 2, TUPLES - 1), F.slice("found", 1, 1))
    return nearest.select(*keys, F.zip_with("found", turned, pair).alias("tuples"))


def likeness(x: Column, y: Column) -> Column:
    """Estimated share of k-mers that two texts have in common in the same order, 0 to 1."""
    equal = F.size(F.filter(F.zip_with(x, y, lambda a, b: a == b), lambda e: e))
    return F.sqrt(equal / F.lit(float(TUPLES)))


def with_neighbours(docs: DataFrame, key: str) -> DataFrame:
    """Deal rows into ranges of ``key``, each followed by a copy of the row that comes next in descending order.

    Adds ``part``, ``turn`` (1 for the first row where it follows the last one)
    and ``copy``.  A window over ``part`` by ``turn`` and descending key then
    finds every row's successor without one task seeing all rows.
    """
    parts = NEIGHBOUR_PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tops = sorted(set(docs.agg(F.percentile_approx(key, [(i + 1) / parts for i in range(parts)], 20 * parts)).first()[0] or []))
    stride = 64
    table = F.array(*[F.lit(x) for x in tops]).cast("array<long>")
    coarse = F.size(F.filter(F.array(*[F.lit(x) for x in tops[stride - 1 :: stride]]).cast("array<long>"), lambda x: x < F.col(key)))
    docs = docs.withColumn("_coarse", coarse * stride)
    part = F.col("_coarse") + F.size(F.filter(F.slice(table, F.col("_coarse") + 1, F.lit(stride)), lambda x: x < F.col(key)))
    docs = docs.withColumn("part", part)
    top = F.coalesce(F.get(table, F.col("part")) == F.col(key), F.lit(False))
    last = F.col("part") == len(tops) - 1

    def place(part: Column, turn: int, copy: bool) -> Column:
        return F.struct(part.cast("int").alias("part"), F.lit(turn).alias("turn"), F.lit(copy).alias("copy"))

    own = F.array(place(F.col("part"), 0, False))
    places = F.when(top & last, F.concat(own, F.array(place(F.lit(0), 1, True)))).when(
        top, F.concat(own, F.array(place(F.col("part") + 1, 0, True)))).otherwise(own)
    return docs.withColumn("_place", F.explode_outer(places)).drop("part", "_coarse").select("*", "_place.*").drop("_place")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare.

    The edited text ends in the start of the next document (descending key, the
    first follows the last) in place of its own second half.  NULL texts count
    as empty and NULL keys come last; every row gives a result, repeated ones
    too.  Other columns are not read; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = with_neighbours(rows.withColumn("text_hash", F.xxhash64("text")), "key")
    order = Window.partitionBy("part").orderBy("turn", F.desc_nulls_last("key"), "text_hash", "row")
    rows = rows.withColumn("next", F.coalesce(F.lead("text").over(order), F.lit(""))).withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["part", "turn", "copy", "key", "text_hash", "row", "n_chars", "edited_sha256"]
    both = rows.select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = order_minhash(both, [*keys, "version"], "text")
    pairs = prints.groupBy(*keys).agg(F.max(F.when(F.col("version") == 0, F.col("tuples"))).alias("own"),
                                      F.max(F.when(F.col("version") == 1, F.col("tuples"))).alias("edited"))
    pairs = pairs.withColumn("next", F.coalesce(F.lead("own").over(order), F.col("own")))

    def digits(tuples: str) -> Column:
        return F.array_join(F.transform(tuples, lambda x: F.lpad(F.hex(x), 4, "0")), "")

    return pairs.where("not copy").select(
        F.col("key").alias(key), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        F.lower(digits("own")).alias("fingerprint"), F.lower(digits("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-MinHash fingerprint of every document, compared with an edited version and with the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
