"""Alignment of two tokenizers' tokens over a corpus: groups that cover the same bytes, and how usual each link is."""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import parts_by_length
from tidemark.llm.bpe import byte_characters, library_encoder
from tidemark.sources.tables import read_table, stored_copy

COMMON = 100_000  # most pairs of ids that are sent to every executor


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each A token, then each B token, the B token that closes its group.

    ``a_ends`` and ``b_ends`` are the byte offsets at which the tokens of one
    text end, in order; no token is empty and both reach the same last byte.
    Every token points to the token that reaches farthest to the right among
    those it overlaps, which is the other side's token over its last byte.  B
    tokens that no A token reaches beyond point to themselves.  Each doubling
    lets all pointers jump over the next ones, until they rest on those.
    """
    a, b = len(a_ends), len(b_ends)
    under = np.searchsorted(a_ends, b_ends)
    after = np.concatenate((a + np.searchsorted(b_ends, a_ends), np.where(a_ends[under] > b_ends, under, a + np.arange(b))))
    while True:
        further = after[after]
        if np.array_equal(further, after):
            return after - a
        after = further


class Vocabulary:
    """The bytes that each token id stands for, and its decimal text before each separator."""

    def __init__(self, tokens: Sequence[bytes], between: str, last: str):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.names = [f"{i}{mark}".encode() for i in range(len(tokens)) for mark in (between, last)]

    def joined(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Aligner:
    """Both tokenizers of one Python worker."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        self.encoder = library_encoder(byte_tokenizer)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        written = [self.encoder.tokens.get(i, "") for i in range(max(self.encoder.tokens) + 1)]
        self.a = Vocabulary([bytes(byte_of[c] for c in t) if set(t) <= byte_of.keys() else b"" for t in written], ",", "|")
        size = range(self.pieces.get_piece_size())
        self.b = Vocabulary([
            bytes([int(self.pieces.id_to_piece(i)[1:-1], 16)]) if self.pieces.is_byte(i)
            else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in size], ",", ";")
        self.names = self.a.names + self.b.names

    def align(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Per text the numbers of A tokens, B tokens and groups, a checksum of the groups, its linked pairs and their counts."""
        a_ids, b_ids = [], []
        for text, pieces in zip(texts, self.pieces.encode(list(texts), num_threads=1)):
            whole = " " + text
            data, ids = whole.encode(), np.frombuffer(self.encoder.encode(whole, special=False), "<u4").astype(np.int64)
            same = text != "" and self.b.joined(pieces) == data and self.a.joined(ids.tolist()) == data
            a_ids.append(ids if same else ids[:0])
            b_ids.append(np.array(pieces if same else [], np.int64))
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        ends = group_ends(a_ends, b_ends)
        closes = ends[len(a):] == np.arange(len(b))
        last_b = np.flatnonzero(closes)  # by group, its last B token and its last A token
        last_a = np.searchsorted(a_ends, b_ends[last_b])
        group = np.cumsum(closes) - closes  # of each B token
        # In writing, a group's A tokens come after the B tokens of earlier groups, its B tokens after its own A tokens.
        first_b = np.concatenate(([0], last_b + 1))
        written = np.empty(len(a) + len(b), np.int64)
        ends_a = np.zeros(len(a), bool)
        ends_a[last_a] = True
        written[np.arange(len(a)) + first_b[group[ends[: len(a)]]]] = 2 * a + ends_a
        written[np.arange(len(b)) + last_a[group] + 1] = len(self.a.names) + 2 * b + closes
        links = a[last_a] << 32 | b[last_b]
        at, at_group = 0, 0
        groups_before = np.concatenate(([0], np.cumsum(closes)))[np.cumsum([len(x) for x in b_ids])]
        for own_a, own_b, end_group in zip(a_ids, b_ids, groups_before.tolist()):
            to = at + len(own_a) + len(own_b)
            text = b"".join(map(self.names.__getitem__, written[at:to].tolist()))[:-1]
            pairs, times = np.unique(links[at_group:end_group], return_counts=True)
            yield len(own_a), len(own_b), end_group - at_group, hashlib.sha256(text).hexdigest() if text else "", pairs, times
            at, at_group = to, end_group


@functools.lru_cache(1)
def aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    """One aligner for each pair of files and Python worker."""
    return Aligner(byte_tokenizer, piece_tokenizer)


def aligned_texts(df: DataFrame, id_col: str, text_col: str, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Per row the id, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``, and ``pairs`` with ``times``.

    A pair is an A and a B token that end together, as A id times 2**32 plus B
    id; ``times`` says how often the text holds it.
    """
    kind = df.schema[id_col].dataType.simpleString()
    columns = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for part in parts_by_length(texts):
                rows = [(key, *found) for key, found in zip(batch["id"].iloc[part], own.align(texts[part]))]
                yield pd.DataFrame(rows, columns=columns)

    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>")


def align_tokens(df: DataFrame, id_col: str, text_col: str, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align a byte-level tokenizer (A) with a sentencepiece model (B) on every text, and weigh the links by the whole corpus.

    Both read the text with a space before it.  Offsets at which an A and a B
    token both end cut the tokens into groups, and link these two tokens.
    Returns the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent one of its B id in the corpus),
    ``count_sum`` (over the links, how often the corpus holds their pair) and
    ``groups_sha256``.  Texts that are null or empty, or that a tokenizer does
    not give back byte for byte, have no tokens.  Ids may repeat or be null.

    Pairs found in at least one of ``COMMON`` of all rows number ``COMMON`` at
    most, and go to every executor.  The rarer ones are joined by a shuffle, in
    which no pair has many rows.
    """
    found = stored_copy(aligned_texts(df, id_col, text_col, byte_tokenizer, piece_tokenizer).withColumn(
        "row", F.monotonically_increasing_id()), "aligned")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stored_copy(links.groupBy("pair").agg(F.sum("times").alias("count"), F.count(F.lit(1)).alias("rows")), "pairs")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("highest"))  # at most B's vocabulary
    total = counts.agg(F.sum("rows")).first()[0] or 0
    known = stored_copy(counts.join(F.broadcast(highest), b_id == F.col("b")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"), (F.col("rows") * COMMON >= total).alias("common")), "pairs")
    near = links.join(F.broadcast(known.where("common").drop("common")), "pair", "left")
    far = near.where("count IS NULL").select("pair", "row", "times").join(known.where("NOT common").drop("common"), "pair")
    columns = ["row", "times", "count", "best"]
    sums = near.where("count IS NOT NULL").select(columns).union(far.select(columns)).groupBy("row").agg(
        F.sum(F.col("times") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    filled = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.drop("pairs", "times").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), filled("n_best"), filled("count_sum"),
        "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document.

    ``tokenizers`` is the folder of byte_bpe_50k.json and piece_bpe_32k.model, by default TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, data_dir, "documents"), "doc_id", "text",
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
