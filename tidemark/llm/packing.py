"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.bpe import ROWS, library_encoder
from tidemark.sources.tables import read_table, stored_copy

CAPACITY = 2048
END = 0  # id that closes every document
GROUP = 50_000  # pieces that are packed in one place


def tokenised_pieces(df: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's token ids into pieces of at most ``capacity``.

    Returns the id, ``piece``, ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  An end
    mark closes every document, so a null or empty text is one piece of one
    id.  Only the first piece of a cut document is shorter than the capacity.
    """
    kind = dict(df.dtypes)[id_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = library_encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = []
                for doc, text in batch.iloc[at : at + ROWS].itertuples(index=False):
                    ids = encode(text or "") + END.to_bytes(4, "little")
                    total = len(ids) // 4
                    ends = range((total - 1) % capacity + 1, total + 1, capacity)
                    starts = [0, *ends[:-1]]
                    rows += [(doc, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(starts, ends))]
                yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids"])

    return df.select(id_col, text_col).mapInPandas(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def fewest_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences needed for ``counts[n]`` pieces of each length n up to the capacity.

    Each line applies a dual feasible function: lengths whose sum fits into a
    sequence keep a transformed sum of at most one.
    """
    capacity = len(counts) - 1
    length = np.arange(capacity + 1)
    total, above = np.cumsum(counts * length), np.cumsum(counts[::-1])[::-1]
    small = np.arange(1, capacity // 2 + 1)  # drop pieces below it, count those that leave less room as full
    best = [-(-int(total[-1]) // capacity), *(
        above[capacity - small + 1] - (total[small - 1] - total[capacity - small]) // capacity)]
    for k in range(1, 20):  # round lengths down to multiples of 1/k, but keep multiples of 1/(k + 1)
        parts = (k + 1) * length
        scaled = np.where(parts % capacity == 0, k * length, parts // capacity * capacity)
        best.append(-(-int((counts * scaled).sum()) // (k * capacity)))
    return int(max(best))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put pieces, longest first, where they leave least room; returns sequence, offset and the room left in each."""
    sequence, offset, room = np.empty(len(lengths), int), np.empty(len(lengths), int), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit n is set if a sequence has room n
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = open_rooms >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            own = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            free, own = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i], room[own] = own, capacity - free, free - n
        by_room[free - n].append(own)
        open_rooms |= 1 << (free - n)
    return sequence, offset, np.array(room)


def _given_back(room: np.ndarray, gap: int, capacity: int) -> np.ndarray:
    """Which sequences to take apart: the loosest, with room for the gap and one more; else those half empty.

    It is a quarter of them at most, so every round packs far fewer pieces than the last.
    """
    loosest = np.argsort(-room, kind="stable")[: max(len(room) // 4, 1)]
    taken = np.cumsum(room[loosest]) - room[loosest]
    back = np.zeros(len(room), bool)
    back[loosest[taken < (gap + 1) * capacity if gap else 2 * room[loosest] >= capacity]] = True
    return back


def pack(pieces: DataFrame, *key_cols: str, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that pieces fill few sequences of ``capacity`` without gaps.

    Pieces are dealt to groups by a hash of their keys, and each group is
    packed best-fit decreasing.  A lower bound certifies a group whose number
    of sequences cannot be beaten.  Groups with a gap to the bound give back
    the pieces of their loosest sequences, certified ones only of a sequence
    that is at most half full.  What came back is mixed and packed again until
    it fits in one group.  A group never gives back more than a quarter of its
    sequences.  Sequence ids have gaps.  ``length`` must lie
    between 1 and the capacity; an empty table gives an empty table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    added = [T.StructField(n, t()) for n, t in (("sequence_id", T.LongType), ("offset", T.LongType), ("_back", T.BooleanType))]
    schema = T.StructType([*pieces.schema.fields, *added])

    def packing(turn: int, final: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        def packed(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(list(key_cols), kind="stable")
            lengths = part["length"].to_numpy(int)
            sequence, offset, room = best_fit(lengths, capacity)
            gap = len(room) - fewest_sequences(np.bincount(lengths, minlength=capacity + 1))
            back = np.zeros(len(room), bool) if final else _given_back(room, gap, capacity)
            first = ((turn << 26) + key[0]) << 32
            return part[columns].assign(sequence_id=first + sequence, offset=offset, _back=back[sequence])

        return packed

    done, left, turn = None, pieces, 0
    while True:
        rows = left.count()
        groups = -(-rows // group)
        final = groups <= 1

        of_group = F.pmod(F.xxhash64(F.lit(turn), *key_cols), F.lit(max(groups, 1)))
        result = stored_copy(left.groupBy(of_group).applyInPandas(packing(turn, final), schema), "packed")
        kept = result.where(~F.col("_back")).drop("_back")
        done = kept if done is None else done.union(kept)
        if final:
            return done
        left, turn = result.where("_back").select(columns), turn + 1


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of the corpus lies when it is packed into sequences of 2048 tokens.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack ``doc_id`` and ``text``; the ids themselves are reduced to a checksum of each piece.

    Ids may repeat or be null: every row is packed on its own.
    """
    pieces = tokenised_pieces(docs, "doc_id", "text", tokenizer)
    facts = stored_copy(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(facts, "doc_id", "piece", "ids_crc32")
