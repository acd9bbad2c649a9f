"""Text fingerprints by Order MinHash, which react to edits and to moved passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.numbering import bound
from tidemark.operators.ranking import slice_by_order
from tidemark.sources.tables import read_table

SLOTS = 64
# A piece is a run of at most eight characters without white space; a k-mer is a piece and the one after it.
# The look-ahead takes both.  The match itself moves on by one character while more than eight lie ahead, so that
# k-mers overlap in long words and in scripts without spaces, and one inserted character leaves the later ones alike.
KMER = r"(?=(\S{1,8}+\s*+\S{0,8}+))(?:\S(?=\S{8})|\S{1,8}+)"
# Hashes and places share one long: six bits for the slot, 33 for the hash, 24 for the place in the text.
_PLACE_BITS, _SLOT_AT = 24, 57


def order_minhash(text: Column, slots: int = SLOTS) -> Column:
    """The fingerprint of a text: an array of ``slots`` (64 at most) integers, null where a slot is empty.

    The text's k-mers are numbered by occurrence, so repeats count.  Their
    hashes are dealt to the slots, and each slot selects its minimal k-mer.  A
    slot's value hashes the k-mers selected by it and by the next filled slot,
    in the order in which they stand in the text.  Hence it changes if either
    k-mer is edited away or if the two change places.

    Null, empty and white-space texts have only empty slots.
    """
    place_mask, hash_mask = (1 << _PLACE_BITS) - 1, (1 << (_SLOT_AT - _PLACE_BITS)) - 1
    steps = F.array(*[F.lit(1 << power) for power in reversed(range(_PLACE_BITS))])
    place = lambda x: x.bitwiseAND(F.lit(place_mask))
    kmer = lambda x: F.shiftright(x, _PLACE_BITS)

    def numbered(row: Column, x: Column, i: Column) -> Column:
        """``row`` is sorted, so equal k-mers stand together in text order."""
        same = lambda back: F.coalesce(kmer(F.get(row, i - back)) == kmer(x), F.lit(False))
        # A k-mer's number is how far back its first occurrence lies, found by bisection.
        bisected = F.aggregate(
            steps, F.lit(0), lambda back, step: F.when(same(back + step), back + step).otherwise(back))
        nth = F.when(~same(1), 0).when(~same(2), 1).when(~same(3), 2).otherwise(bisected)
        h = F.xxhash64(kmer(x), nth)
        value = F.shiftrightunsigned(h, 64 - _SLOT_AT + _PLACE_BITS)
        return (F.shiftleft(F.pmod(h, F.lit(slots)), _SLOT_AT)
                + F.shiftleft(value.bitwiseAND(F.lit(hash_mask)), _PLACE_BITS) + place(x))

    def pair(row: Column, x: Column, i: Column) -> Column:
        other = F.get(row, F.pmod(i + 1, F.size(row)))
        a, b = kmer(x), kmer(other)
        return F.when(place(x) <= place(other), F.hash(a, b)).otherwise(F.hash(b, a, F.lit(1)))

    slot = lambda x: F.shiftright(x, _SLOT_AT)
    first = lambda row, x, i: (i == 0) | (slot(F.get(row, i - 1)) != slot(x))
    kmers = F.regexp_extract_all(text, F.lit(KMER), 1)
    # Beyond 2**24 characters, neighbouring k-mers share a place.
    step = F.floor(F.coalesce(F.char_length(text), F.lit(0)) / (place_mask + 1)) + 1
    placed = bound(step, lambda step: F.transform(
        kmers, lambda k, i: F.xxhash64(k).bitwiseAND(F.lit(~place_mask)) + F.when(step == 1, i.cast("long")).otherwise(F.floor(i / step))))
    dealt = bound(F.sort_array(placed), lambda row: F.transform(row, lambda x, i: numbered(row, x, i)))
    minima = bound(F.sort_array(dealt), lambda row: F.filter(row, lambda x, i: first(row, x, i)))
    by_slot = bound(minima, lambda row: F.map_from_arrays(
        F.transform(row, lambda x: slot(x).cast("int")), F.transform(row, lambda x, i: pair(row, x, i))))
    numbers = F.sequence(F.lit(0), F.lit(slots - 1))
    return bound(F.coalesce(by_slot, F.create_map().cast("map<int,int>")),
                 lambda values: F.transform(numbers, lambda i: F.try_element_at(values, i)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots among those that either fingerprint fills; 1 for two empty ones."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x))
    filled = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.isNotNull() | y.isNotNull()), lambda x: x))
    return F.when(filled == 0, F.lit(1.0)).otherwise(same / filled)


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits a slot, dashes for an empty one."""
    digits = lambda x: F.lpad(F.lower(F.hex(F.pmod(x.cast("long"), F.lit(1 << 32)))), 8, "0")
    return F.array_join(F.transform(fingerprint, lambda x: F.coalesce(digits(x), F.lit("--------"))), "")


def with_next_document(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in slices of ascending id, each slice followed by a copy of the first row of the next one.

    Returns ``_slice``, ``_copy``, the id, the text (null as empty) and
    ``_next``, the text of the following document; after the last document
    comes the first.  The texts are shuffled once.  The driver sees one id
    for each slice.
    """
    slices = 4 * max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    sliced = slice_by_order(docs.select(id_col, F.coalesce(text_col, F.lit("")).alias(text_col)), id_col, slices)
    sliced = sliced.withColumn("_slice", F.coalesce(F.col("_slice").cast("int"), F.lit(slices)))
    firsts = sorted((r["_slice"], r["first"]) for r in sliced.groupBy("_slice").agg(F.min(id_col).alias("first")).collect())
    before = [F.when(F.col(id_col) == first, F.lit(firsts[i - 1][0])) for i, (_, first) in enumerate(firsts)]
    placed = sliced.withColumn("_to", F.array(
        F.struct(F.col("_slice").alias("slice"), F.lit(False).alias("copy")),
        F.struct(F.coalesce(*before, F.lit(None).cast("int")).alias("slice"), F.lit(True).alias("copy")),
    )).withColumn("_to", F.explode(F.filter("_to", lambda t: t["slice"].isNotNull())))
    rows = placed.select(F.col("_to.slice").alias("_slice"), F.col("_to.copy").alias("_copy"), id_col, text_col)
    rows = rows.repartition(slices, "_slice")
    return rows.withColumn("_next", F.lead(text_col).over(Window.partitionBy("_slice").orderBy("_copy", id_col)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness.

    The edited version ends in the start of the following document instead of
    its own last quarter, which shows how far the fingerprint follows an edit.
    """
    docs = read_table(spark, data_dir, "documents")
    n = F.char_length("text")
    tail = F.floor(n / 4).cast("int")
    in_order = Window.partitionBy("_slice").orderBy("_copy", "doc_id")
    pairs = with_next_document(docs, "doc_id", "text").select(
        "_slice", "_copy", "doc_id", n.cast("long").alias("n_chars"), order_minhash(F.col("text")).alias("own"),
        F.when(~F.col("_copy"), F.concat(
            F.substring("text", F.lit(1), n - tail), F.substring("_next", F.lit(1), tail))).alias("text"),
    )
    prints = pairs.select(
        "_slice", "_copy", "doc_id", "n_chars", "own", order_minhash(F.col("text")).alias("edited"),
        F.sha2(F.col("text").cast("binary"), 256).alias("edited_sha256"),
    ).withColumn("next", F.lead("own").over(in_order))
    return prints.where(~F.col("_copy")).select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
