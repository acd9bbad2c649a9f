"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import HASHES, shingle_set, signature, similarity_at_least
from tidemark.sources.tables import read_table, stored_copy

PERCENT = 75  # similarity from which two documents count as near duplicates
BANDS, ROWS = 32, 4  # of the first 128 signature values; 32 bands of 4 values miss a pair at the threshold once in 200,000 cases
BATCH = 32  # signature values compared at a time
MISS = 1e-5  # chance of a similar pair, given its matches so far, at which it is dropped
BLOCK = 4000  # documents of one bucket whose signatures are compared in one place
TEXTS = 500  # documents of one component whose texts are compared in one place

_BAND = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # one odd factor for each row


def matches_needed(seen: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """Fewest matches among ``seen`` signature values with which a pair stays a candidate.

    With a uniform prior, the similarity after m matches has the posterior
    Beta(m + 1, seen - m + 1); its mass above t is the chance of at most m
    successes in seen + 1 trials of probability t.
    """
    t, mass = percent / 100, 0.0
    for m in range(seen + 1):
        mass += math.comb(seen + 1, m) * t**m * (1 - t) ** (seen + 1 - m)
        if mass >= miss:
            return m
    return seen


NEEDED = [(end, matches_needed(end)) for end in range(BATCH, HASHES + 1, BATCH)]


def plausible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indexes of the rows whose signatures may belong to similar sets, found batch by batch."""
    left = np.arange(len(b))
    matches = np.zeros(len(left), int)
    for end, needed in NEEDED:
        if not len(left):
            break
        part = slice(end - BATCH, end)
        mine = a[:, part] if len(a) == 1 else a[left, part]
        matches = matches + (mine == b[left, part]).sum(axis=1)
        kept = matches >= needed
        left, matches = left[kept], matches[kept]
    return left


def _buckets(signatures: np.ndarray) -> np.ndarray:
    """The bucket of each signature (row) in every band (column)."""
    bands = signatures[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64) @ _BAND
    return ((bands + np.arange(BANDS, dtype=np.uint64)) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
            found = shingle_set(text)
            if not len(found):
                rows.append((doc, 0, None, None, None))
                continue
            values = signature(found).astype(np.uint16)
            key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            rows.append((doc, len(found), key, values.tobytes(), _buckets(values[None])[0]))
        yield pd.DataFrame(rows, columns=["doc", "n_shingles", "set_key", "signature", "bands"])


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, HASHES)


def _pruned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield batch.iloc[plausible(_signatures(batch["sig_a"]), _signatures(batch["sig_b"]))][["a", "b"]]


def _split(apart: DataFrame) -> DataFrame:
    """Split buckets with many strays by a second set of bands, so that documents meet only if they share one of those too.

    Unlike documents, such as those that have no more in common than one
    frequent passage, rarely do; a pair at the threshold misses all of them once
    in 200,000 cases.
    """
    small = apart.where(F.col("strays") <= BLOCK).withColumn("part", F.lit(0).cast("long"))
    width = 2 * ROWS  # bytes of a band
    second = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + (BANDS + i) * width, width)) for i in range(BANDS)])
    large = apart.where(F.col("strays") > BLOCK).drop("strays", "partners").withColumn("part", F.explode(second))
    sizes = large.groupBy("bucket", "part").agg(
        F.count_if(~F.col("main")).alias("strays"), F.count(F.lit(1)).alias("partners")).where("strays > 0 AND partners > 1")
    return small.unionByName(large.join(sizes, ["bucket", "part"]))


def _parts(group: pd.DataFrame, *keys: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the strays and of their possible partners, for each value of the keys."""
    for rows in group.groupby(list(keys)).indices.values():
        stray = group["stray"].to_numpy()[rows]
        yield rows[stray], rows[~stray]


def _contested(group: pd.DataFrame) -> pd.DataFrame:
    """Other components with a document that a stray may be similar to.

    Each pair of documents counts in the first bucket that both share.
    """
    bucket, doc, component, main = (group[c].to_numpy() for c in ("bucket", "doc", "component", "main"))
    values, found = _signatures(group["signature"]), []
    for strays, rest in _parts(group, "bucket", "part", "mine", "other"):
        for i in strays:
            others = rest[(component[rest] != component[i]) & (main[rest] | (doc[rest] > doc[i]))]
            near = others[plausible(values[i : i + 1], values[others])]
            own = _buckets(values[i : i + 1])
            first = own[0, (_buckets(values[near]) == own).argmax(axis=1)]
            found += [(doc[i], c) for c in np.unique(component[near[first == bucket[i]]])]
    return pd.DataFrame(found, columns=["doc", "component"]).astype("int64")


def _joining(group: pd.DataFrame) -> pd.DataFrame:
    """One link, if there is any, from each stray to the component that it meets; likeliest partners are tried first."""
    doc, values, found = group["doc"].to_numpy(), _signatures(group["signature"]), []
    sets = [shingle_set(text) for text in group["text"]]
    for strays, rest in _parts(group, "component", "mine", "other"):
        for i in strays:
            near = rest[plausible(values[i : i + 1], values[rest])]
            for j in near[np.argsort(-(values[near] == values[i]).sum(axis=1), kind="stable")]:
                if similarity_at_least(sets[i], sets[j], PERCENT):
                    found.append((doc[j], doc[i]))
                    break
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def _confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, last_set = None, None
    for batch in batches:
        kept = []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, last_set = a, shingle_set(text_a)
            kept.append(similarity_at_least(last_set, shingle_set(text_b), PERCENT))
        yield batch.loc[np.array(kept, bool), ["a", "b"]]


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    ``a`` may be one document with very many partners: its text joins last, so
    it is shuffled once and Spark may split its partners over several tasks.
    """
    side = lambda name: texts.select(F.col("doc").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(_confirmed, "a long, b long")


def _dealt(strays: DataFrame, partners: DataFrame, block: int) -> DataFrame:
    """Deal strays and partners to blocks (``mine``, ``other``) in which each stray meets each partner once.

    Both sides have the same columns, with the numbers of ``strays`` and
    ``partners`` that belong together.
    """
    blocks = lambda n: F.ceil(F.col(n) / block).cast("int")
    own = lambda n: F.pmod(F.xxhash64("doc"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    return strays.select("*", F.lit(True).alias("stray"), own("strays").alias("mine"), every("partners").alias("other")).union(
        partners.select("*", F.lit(False).alias("stray"), every("strays").alias("mine"), own("partners").alias("other")))


def _bundled(dealt: DataFrame, block: int, *keys: str) -> GroupedData:
    """Group the blocks so that small ones share a task's call."""
    groups = max(dealt.count() // (block // 2), 1)
    return dealt.groupBy(F.pmod(F.xxhash64(*keys, "mine", "other"), F.lit(groups)))


def _apart(members: DataFrame, components: DataFrame, signatures: DataFrame) -> DataFrame:
    """The documents of buckets with several components; strays are those outside the largest (not ``main``)."""
    placed = members.where("size > 2").join(components, F.col("doc") == F.col("node"), "left").select(
        "bucket", "doc", F.coalesce("component", "doc").alias("component"))
    counted = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = counted.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("components"), F.sum("n").alias("partners"), (F.sum("n") - F.max("n")).alias("strays"),
        F.max(F.struct("n", "component"))["component"].alias("largest")).where("components > 1")
    left = placed.join(mixed, "bucket").join(signatures, "doc").select(
        "bucket", "doc", "component", (F.col("component") == F.col("largest")).alias("main"), "signature", "strays", "partners")
    left = _split(stored_copy(left, "apart"))
    return stored_copy(_dealt(left.where("not main"), left, BLOCK), "comparisons")


def _meetings(contested: DataFrame, components: DataFrame, documents: DataFrame) -> DataFrame:
    """Contested components' documents and the strays that may belong to them, with signatures and texts."""
    strays = contested.groupBy("component").agg(F.count(F.lit(1)).alias("strays"))
    inside = strays.join(components.withColumnRenamed("component", "_component"), F.col("component") == F.col("_component"), "left").select(
        "component", "strays", F.coalesce("node", "component").alias("doc"))
    sizes = stored_copy(inside.groupBy("component", "strays").agg(F.count(F.lit(1)).alias("partners")), "contested-sizes")
    columns = ["component", "doc", "strays", "partners"]
    dealt = _dealt(contested.join(sizes, "component").select(columns),
                   inside.join(sizes.drop("strays"), "component").select(columns), TEXTS)
    return stored_copy(dealt.join(documents, "doc"), "meetings")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of shingles and its group of near duplicates.

    Two documents are linked if their sets of five-word shingles have a
    similarity of at least 0.75; a group holds all that links connect.  Returns
    the id, ``n_shingles``, ``component_id`` (the group's smallest id) and
    ``kept`` (true for that one document).

    1. Documents with equal sets count as one from here on.
    2. Signatures are cut into bands.  In each band's bucket one document is
       compared with all others, which settles groups of near copies without
       forming all their pairs.  One order of the documents picks it in every
       bucket, so the buckets of a group mostly agree and repeat few pairs.
    3. Where a bucket still holds several components, the documents outside
       its largest component are compared with those of other components, in
       blocks of bounded size.  That tells which document may belong to which
       other component; buckets with very many such documents are split first.  The two then meet with their texts, and one confirmed
       link joins them, so no table of all their pairs is ever made.
    4. Every comparison drops a pair as soon as its matches make a similarity
       of 0.75 improbable; the full sets of the rest decide.

    Null and blank texts have no shingles and stay alone.  Ids must be unique
    whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketches = stored_copy(texts.mapInPandas(
        _sketch, "doc long, n_shingles long, set_key binary, signature binary, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = stored_copy(filled.groupBy("set_key").agg(F.min("doc").alias("doc")), "classes")
    single = filled.join(classes.select("doc"), "doc", "left_semi")
    banded = single.select(F.explode("bands").alias("bucket"), "doc")
    buckets = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min_by("doc", F.xxhash64("doc")).alias("centre")).where("size > 1")
    members = stored_copy(banded.join(buckets, "bucket"), "buckets")

    signatures = single.select("doc", "signature")
    side = lambda name: signatures.select(F.col("doc").alias(name), F.col("signature").alias(f"sig_{name}"))
    stars = members.where("doc != centre").select(F.col("centre").alias("a"), F.col("doc").alias("b")).distinct()
    likely = stars.join(side("b"), "b").join(side("a"), "a").mapInPandas(_pruned, "a long, b long")
    links = stored_copy(_links(likely, texts), "near-duplicates")
    components = connected_components(links)
    apart = _apart(members, components, signatures)
    contested = stored_copy(_bundled(apart, BLOCK, "bucket", "part").applyInPandas(
        _contested, "doc long, component long").distinct(), "contested")
    meetings = _meetings(contested, components, signatures.join(texts, "doc"))
    joining = _bundled(meetings, TEXTS, "component").applyInPandas(_joining, "a long, b long")
    components = connected_components(components.toDF("a", "b").union(joining))

    by_set = classes.join(components, F.col("doc") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "doc").alias("component_id"))
    return sketches.select("doc", "n_shingles", "set_key").join(by_set, "set_key", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"),
        (F.coalesce("component_id", "doc") == F.col("doc")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the whole corpus by near duplicates and mark the one document of each group to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
