"""Text operators on small made-up tables, odd rows included, against plain versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, fingerprints, language, near_duplicates, packing, pseudonyms, quality, sharding
from tidemark.llm.numbering import permuted_number

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def odd_texts() -> list[str | None]:
    base = sentence(1, 80)
    near = [base[:i] + ["changed"] + base[i + 1 :] for i in range(0, 80, 9)]
    return [None, "", "  \t\n", "one", "One two", "ONE two", "漢字かな🙂 é", "a" * 9000, " ".join(sentence(2, 6000)),
            *[" ".join(x) for x in near], " ".join(base), " ".join(base), " ".join(base).upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, None, None, None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit("clashing name"))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_brute_force(spark, docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    for seen, needed in near_duplicates.NEEDED:
        assert 0 <= needed <= 0.75 * seen
        assert near_duplicates.matches_needed(seen, miss=1e-3) >= needed


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(spark, docs, name):
    want = Tokenizer.from_file(tokenizer(name))
    more = spark.createDataFrame([(1, "it's <|endoftext|> 12 don'T  x \n\n ΣΑΣ é"), (2, "\x1c \x85 ²½")], "doc_id long, text string")
    df = docs.select("doc_id", "text").union(more)
    texts = {r.doc_id: r.text or "" for r in df.collect()}
    rows = bpe.encode_texts(df, "doc_id", "text", tokenizer(name), decode=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = want.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == want.decode(ids, skip_special_tokens=False)


def test_packing_covers_every_id_once(docs):
    want = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    sequences = collections.defaultdict(list)
    pieces = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for r in docs.collect():
        ids, at = np.array([*want.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for i, p in enumerate(sorted(pieces[r.doc_id], key=lambda p: p.piece)):
            assert (p.piece, p.start, p.ids_crc32) == (i, at, zlib.crc32(ids[at : at + p.length].tobytes()))
            assert i == 0 or p.length == 2048
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 2048 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]


def test_packing_in_groups_comes_close_to_the_bound(spark):
    for low, high in ((1, 1400), (1025, 1030)):
        lengths = np.random.default_rng(1).integers(low, high, 6000)
        df = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "k long, length long")
        rows = packing.pack(df, "k", group=1000).collect()
        assert sorted(r.k for r in rows) == list(range(6000))
        bound = packing.fewest_sequences(np.bincount(lengths, minlength=2049))
        assert bound <= len({r.sequence_id for r in rows}) <= 1.01 * bound
    assert packing.fewest_sequences(np.bincount([1025] * 10, minlength=2049)) == 10


def test_shards_are_even_and_repeatable(docs):
    rows = [r.asDict() for r in sharding.assign_shards(docs, "doc_id", "text", shards=4).collect()]
    assert rows == [r.asDict() for r in sharding.assign_shards(docs, "doc_id", "text", shards=4).collect()]
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    nulls = docs.withColumn("doc_id", F.when(F.col("doc_id") > 30, F.col("doc_id"))).union(docs)
    assert sharding.assign_shards(nulls, "doc_id").select("shard", "slot").distinct().count() == 2 * len(rows)
    assert sharding.assign_shards(docs.limit(0), "doc_id").count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 100, 257])
def test_number_permutation_is_one_to_one(spark, size):
    places = spark.range(size).select(permuted_number(F.col("id"), size, "k").alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(size))


def hashed(value: bytes, seed: int = 42) -> int:
    """Spark's xxhash64 of one value."""
    h = xxhash.xxh64(value, seed=seed % 2**64).intdigest()
    return h - 2**64 if h >= 2**63 else h


def test_shards_can_be_computed_without_the_table(spark):
    """A plain version of the keyed permutation gives every row's shard and slot."""
    n, side = 150, 13

    def moved(x: int) -> int:
        left, right = divmod(x, side)
        for i in range(6):
            left, right = right, (left + hashed(f"shards/{i}".encode(), hashed(struct.pack("<q", right))) % side) % side
        return left * side + right

    rows = spark.range(n).selectExpr("id * 3 - 100 AS id")
    got = {r.id: (r.shard, r.slot) for r in sharding.assign_shards(rows, "id", shards=8).collect()}
    for number in range(n):
        place = moved(number)
        while place >= n:
            place = moved(place)
        assert got[number * 3 - 100] == (place % 8, place // 8)


def plain_order_minhash(text: str) -> dict[int, tuple]:
    """Per filled slot its k-mer and the next slot's, in text order."""
    blank, kmers, i = " \t\n\r\f\v", [], 0
    run = lambda at, inside: next((j for j in range(at, len(text)) if (text[j] in blank) == inside), len(text))
    while (i := run(i, False)) < len(text):
        end = run(i, True)
        follow = run(min(i + 8, end), False)
        kmers.append(text[i : min(follow + 8, run(follow, True))])
        i = i + 1 if end - i > 8 else end
    seen, minima = collections.Counter(), {}
    for place, kmer in enumerate(kmers):
        short = hashed(kmer.encode()) >> 24
        h = hashed(struct.pack("<i", seen[short]), hashed(struct.pack("<q", short)))
        seen[short] += 1
        minima[h % 64] = min(minima.get(h % 64, (2**64, 0)), (h % 2**64 >> 31, place))
    slots = sorted(minima)
    pairs = {}
    for slot, following in zip(slots, slots[1:] + slots[:1]):
        (a, at), (b, other) = minima[slot], minima[following]
        pairs[slot] = (slot, a, following, b) if at <= other else (following, b, slot, a, "turned")
    return pairs


def test_fingerprints_match_a_plain_version(spark):
    base = sentence(11, 300)
    texts = [" ".join(base), " ".join(base[:250] + sentence(12, 50)), " ".join(base[100:] + base[:100]), " \t".join(base[:40]) + "\n",
             "abcdefgh" * 40, "x" + "abcdefgh" * 40, "漢字かな" * 30 + " é🙂", "a b", "", "  ", "the same " * 90, "the same " * 80]
    prints = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", fingerprints.order_minhash(F.col("text")).alias("p"))
    near = prints.alias("x").join(prints.alias("y"), F.col("x.id") <= F.col("y.id")).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), fingerprints.likeness(F.col("x.p"), F.col("y.p")).alias("near"))
    plain = [plain_order_minhash(t) for t in texts]
    for r in prints.collect():
        assert {i for i, v in enumerate(r.p) if v is not None} == set(plain[r.id])
    for r in near.collect():
        a, b = plain[r.a], plain[r.b]
        filled = a.keys() | b.keys()
        want = sum(a.get(s) == b.get(s) for s in filled) / len(filled) if filled else 1.0
        assert r.near == pytest.approx(want), (r.a, r.b)


def test_fingerprints_follow_edits(spark, docs):
    base = sentence(3, 400)
    texts = [base, base, base[:300] + sentence(4, 100), base[200:] + base[:200], sentence(5, 400), ["x"] * 400, ["x"] * 300, []]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(8, None)], "id long, text string")
    prints = df.select("id", fingerprints.order_minhash(F.col("text")).alias("p"))
    near = {(r.a, r.b): r.near for r in prints.alias("x").crossJoin(prints.alias("y")).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), fingerprints.likeness(F.col("x.p"), F.col("y.p")).alias("near")).collect()}
    assert near[0, 1] == near[7, 8] == 1.0 and near[0, 7] == 0.0
    assert near[0, 4] < 0.05 < near[0, 2] < 1 and near[0, 3] < 0.9 and 0 < near[5, 6] < 1


def test_fingerprints_survive_one_inserted_character_without_spaces(spark):
    # Made-up text.
    text = "".join(map(chr, random.Random(6).choices(range(0x4E00, 0x9FA5), k=2000)))
    pairs = [(text, "新" + text), (text, text[:900] + "新" + text[900:])]
    near = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprints.likeness(fingerprints.order_minhash(F.col("a")), fingerprints.order_minhash(F.col("b"))).alias("near"))
    assert min(r.near for r in near.collect()) > 0.8


def test_following_document_across_slices(spark, docs):
    rows = fingerprints.with_next_document(docs, "doc_id", "text").where("NOT _copy").orderBy("doc_id").collect()
    texts = [t or "" for t in odd_texts()]
    assert [r._next for r in rows] == texts[1:] + texts[:1]


# Made-up personal data.
PRIVATE = ["+1 (743) 555-3824", "4111 1111 1111 1111", "227.5.221.1", "1980-02-03", "31/12/1999", "und.34@mail7.example.com",
           'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', "123-45-6789"]
CLEAN = ["version 1.2.3.4", "release 10.20.30.40", "totals 120 340 5600", "pages 100-200-300", "4111111111111112", "licensed CC BY 4.0.", "version 3.", "300.1.1.1", "2020-13-45", "", None, "a@b", "1.2.3.4.5"]


def test_pseudonyms_keep_format_and_links(spark):
    rows = [(i, v) for i, v in enumerate(PRIVATE + CLEAN)] + [(100, " / ".join(PRIVATE)), (101, PRIVATE[5].upper())]
    got = {r.id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "id long, text string"), "k").collect()}
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[0-9]", "9", s))
    for i, value in enumerate(PRIVATE):
        assert got[i] != value and value not in got[100] and got[i] in got[100]
        if "." not in value or "@" in value:
            assert "token" in value or shape(got[i]).split("@")[0] == shape(value).split("@")[0]
    assert [got[len(PRIVATE) + i] for i in range(len(CLEAN))] == CLEAN
    assert got[101].lower() == got[5]


def test_pseudonyms_cover_other_cards_dates_and_phones(spark):
    # Made-up personal data, each with the format that its pseudonym must have.
    cases = {
        "6200 0000 0000 0005": r"6\d{3}( \d{4}){3}", "6759649826438453": r"6\d{15}",
        "03.12.2021": r"\d\d\.\d\d\.\d{4}", "3.12.2021": r"[1-9]\d?\.[1-9]\d?\.\d{4}", "3/12/2021": r"[1-9]\d?/[1-9]\d?/\d{4}",
        "2021/12/03": r"\d{4}/\d\d/\d\d", "3-12-2021": r"[1-9]\d?-[1-9]\d?-\d{4}",
        "(555)123-4567": r"\(\d{3}\)\d{3}-\d{4}", "+1(555)123-4567": r"\+1\(\d{3}\)\d{3}-\d{4}", "+49(30)123-4567": r"\+49\(\d\d\)\d{3}-\d{4}",
    }
    rows = spark.createDataFrame([(v, f"on {v}, she") for v in cases], "value string, text string")
    got = {r.value: r.text for r in pseudonyms.pseudonymise(rows, "k").collect()}
    for value, shape in cases.items():
        assert value not in got[value] and re.fullmatch(f"on {shape}, she", got[value]), (value, got[value])
    day = lambda text: [int(x) for x in re.findall(r"\d+", text)]
    assert day(got["03.12.2021"]) == day(got["3/12/2021"]) == day(got["2021/12/03"])[::-1]


def test_different_dates_never_share_a_pseudonym(spark):
    days = spark.range(20_000).select(F.date_add(F.lit("1950-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    written = days.select(F.explode(F.array(F.date_format("day", "dd/MM/yyyy"), F.date_format("day", "MM/dd/yyyy"))).alias("text")).distinct()
    new = pseudonyms.pseudonymise(written, "k")
    assert new.distinct().count() == written.count() and new.where("NOT text RLIKE '^[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}$'").count() == 0


def test_fingerprints_keep_the_order_of_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_PLACE_BITS", 8)  # a text beyond 256 characters then counts as very long
    words = sentence(7, 900)
    df = spark.createDataFrame([(" ".join(words), " ".join(words[450:] + words[:450]))], "a string, b string")
    near = df.select(fingerprints.likeness(fingerprints.order_minhash(F.col("a")), fingerprints.order_minhash(F.col("b"))).alias("near")).first().near
    assert 0.2 < near < 0.8


def test_character_permutation_is_one_to_one(spark):
    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    moved = values.select(pseudonyms.permuted_characters(F.col("v"), "k").alias("m")).distinct()
    assert moved.count() == 1000 and moved.where(~F.col("m").rlike("^[0-9]{3}$")).count() == 0


def test_language_and_quality_on_held_out_documents(spark, data_root):
    table = lambda name: spark.read.parquet(f"{data_root}/odd/{name}.parquet")
    docs, labels = table("documents"), table("labels")
    found = language.identify_languages(docs, "doc_id", "text", *language.language_model(docs))
    known = found.join(docs.where("lang IS NOT NULL AND text IS NOT NULL"), "doc_id").where(language.held_out("doc_id", 5, 0))
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert found.join(docs.where("text IS NULL"), "doc_id").where("lang_pred <> 'und'").count() == 0
    scores = quality.score_quality(docs, "doc_id", "text", quality.quality_model(docs, labels))
    held = scores.join(labels, "doc_id").where(language.held_out("doc_id", 4, 2))
    right = (F.col("score") >= quality.GOOD).cast("int") == F.col("quality")
    assert held.agg(F.avg(right.cast("int"))).first()[0] > 0.9
    assert scores.count() == docs.count() and scores.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.score_quality(docs.limit(0), "doc_id", "text", quality.train([], [], 0.5)).count() == 0


def test_quality_learns_from_faults_late_in_long_texts(spark):
    # Made-up texts: all open alike, the bad ones turn into deliberately corrupted text after 5,000 characters.
    clean = lambda seed, n: " ".join(sentence(seed, n))
    junk = lambda seed: "".join(random.Random(seed).choices("#@$%&*{}<>|~^", k=1500))
    texts = [clean(i, 1300)[:5000] + (clean(i + 1000, 400)[:1500] if i % 2 else junk(i)) for i in range(160)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = quality.score_quality(docs, "doc_id", "text", quality.quality_model(docs, labels))
    held = scores.join(labels, "doc_id").where(language.held_out("doc_id", 4, 2)).collect()
    assert min(r.score for r in held if r.quality) > max(r.score for r in held if not r.quality)
