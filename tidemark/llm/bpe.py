"""Byte-pair encoding and decoding of whole columns of text, with public tokenizer files."""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.sources.tables import read_table

# The split that byte-level tokenizer files leave to the library.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 600_000  # a worker forgets its words beyond this number, which bounds its memory
ROWS = 256  # rows handed back at a time


def byte_characters() -> list[str]:
    """The printable character by which tokenizer files write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on in turn.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


@functools.cache
def _ranges(kinds: str, end: int) -> str:
    """The code points below ``end`` of Unicode categories, or white space, as the inside of a character class."""
    member = (lambda c: chr(c).isspace() and not 28 <= c <= 31) if kinds == "space" else (
        lambda c: unicodedata.category(chr(c))[0] in kinds)
    edges = np.flatnonzero(np.diff([False, *map(member, range(end)), False]))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2).tolist())


def word_splitter(pattern: str) -> Callable[[str], list[str]]:
    r"""``findall`` of a tokenizer's split pattern.

    The standard engine is several times faster than one that knows \p{L} and
    \p{N}, so those classes are written out; faster still for texts of Latin
    characters only, which get classes of their own.
    """
    def compiled(end: int) -> Callable[[str], list[str]]:
        letter, number, space = _ranges("L", end), _ranges("N", end), _ranges("space", end)
        own = pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]")
        for name, members in ((r"\p{L}", letter), (r"\p{N}", number), (r"\s", space)):
            own = own.replace(f"[{name}]", name).replace(name, f"[{members}]")
        return re.compile(own.replace(r"\S", f"[^{space}]")).findall

    latin, full = compiled(0x250), functools.cache(lambda: compiled(0x110000))
    beyond_latin = re.compile("[^\x00-\u024f]").search
    return lambda text: full()(text) if beyond_latin(text) else latin(text)


class Encoder(dict):
    """Ids of words, as little-endian 32-bit integers; a missing word is encoded when it is first asked for.

    Two neighbouring bytes that stand together in no token of the vocabulary
    can never be merged.  Words are cut there, and the fragments are encoded
    independently; a fragment recurs in many different words.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        written = byte_characters()
        byte_of = {c: b for b, c in enumerate(written)}
        self.first = [vocab[c] for c in written]
        self.last = [vocab[c + self.suffix] for c in written]
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merges = [vocab[a + b] for a, b in pairs]
        joined = np.zeros((256, 256), bool)
        for token in vocab:
            own = [byte_of[c] for c in token.removesuffix(self.suffix) if c in byte_of]
            joined[own[:-1], own[1:]] = True
        self.cut = {bytes((a, b)) for a, b in np.argwhere(~joined).tolist()}

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.lower = self.suffix != ""
        pattern = BYTE_LEVEL_WORDS
        for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", []):
            if step["type"] == "Split":
                pattern = step["pattern"]["Regex"]
        self.words = word_splitter(pattern)
        self.fragments: dict[tuple[bytes, bool], bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        data = word.encode("utf-8", "replace")
        start, ids = 0, []
        for i in range(1, len(data)):
            if data[i - 1 : i + 1] in self.cut:
                ids.append(self._fragment(data[start:i], False))
                start = i
        ids.append(self._fragment(data[start:], True))
        self[word] = out = b"".join(ids)
        return out

    def _fragment(self, data: bytes, last: bool) -> bytes:
        known = self.fragments.get((data, last))
        if known is None:
            if len(self.fragments) > CACHED_WORDS:
                self.fragments.clear()
            known = self.fragments[data, last] = b"".join([self.packed[i] for i in self._merged(data, last)])
        return known

    def _merged(self, data: bytes, last: bool) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none is in the table."""
        ids = [self.first[b] for b in data]
        if last:
            ids[-1] = self.last[data[-1]]
        rank_of, none = self.ranks.get, len(self.merges)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            ids[at : at + 2] = [self.merges[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), none)
        return ids

    def encode(self, text: str, special: bool = True) -> bytes:
        """Ids of a whole text; the names of special tokens in it become their ids, unless they are to be plain text."""
        parts = self.marks.split(text) if self.marks and special else [text]
        return b"".join(
            np.uint32(self.special[part]).tobytes() if i % 2 else self._plain(part) for i, part in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        if self.lower:
            # Character by character, a capital sigma has one lower-case form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.words(text)))

    def decode(self, ids: bytes) -> str:
        """The text of the ids: tokens separated by spaces if words carry an end mark, else the bytes they stand for."""
        tokens = map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if self.suffix:
            return " ".join(tokens)
        return "".join(tokens).translate(_BYTE_OF).encode("latin-1").decode("utf-8", "replace")


_BYTE_OF = {ord(c): b for b, c in enumerate(byte_characters())}


@functools.lru_cache(2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path)


class LibraryEncoder(Encoder):
    """An encoder for byte-level files that asks the tokenizers library for the ids of words seen for the first time.

    The library is quick at single words; on whole texts this class is quicker, since it remembers them.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenize = Tokenizer.from_file(path).model.tokenize
        self.written = dict(enumerate(byte_characters()))

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        written = word.encode("utf-8", "replace").decode("latin-1").translate(self.written)
        self[word] = out = b"".join([self.packed[t.id] for t in self.tokenize(written)])
        return out


@functools.lru_cache(2)
def library_encoder(path: str) -> LibraryEncoder:
    """One library encoder for each file and Python worker."""
    return LibraryEncoder(path)


def encode_texts(df: DataFrame, key_col: str, text_col: str, tokenizer: str, decode: bool = False) -> DataFrame:
    """The key, ``ids`` and, if asked for, ``decoded``: the text that the ids give back.

    ``ids`` holds little-endian unsigned 32-bit integers, the same as the
    tokenizers library gives for the file ``tokenizer`` without added special
    tokens.  The file must be at that path on every executor.  Null texts count as empty.
    """
    kind = dict(df.dtypes)[key_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                out = pd.DataFrame({key_col: part[key_col], "ids": [own.encode(t or "") for t in part[text_col]]})
                if decode:
                    out["decoded"] = [own.decode(ids) for ids in out["ids"]]
                yield out

    return df.select(key_col, text_col).mapInPandas(
        run, f"`{key_col}` {kind}, ids binary" + ", decoded string" * decode)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the whole corpus, with checksums of the ids and of the text decoded from them.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, "doc_id", "text", tokenizer, decode=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
