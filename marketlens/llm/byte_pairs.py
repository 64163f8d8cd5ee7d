"""Byte-pair encoding and decoding with a given vocabulary.

A word is a contiguous array of parts with the rank of each adjacent pair beside it. The
lowest rank is found by a scan, its boundary deleted and the two neighbouring ranks
refreshed, until no pair has a rank. That is fastest for words of everyday length; a
long run without blanks keeps its ranks in a heap instead, with the same result.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches, with_columns
from marketlens.llm.storage import corpus_table, tokenizer_file
from marketlens.llm.words import slices

# Parts up to which a scan for the lowest rank is used.
SHORT_WORD = 64
# Bytes of memory, about, in which a worker remembers the ids of pieces of text.
REMEMBERED_BYTES = 48 << 20

_ID_BITS = 20
_ID = (1 << _ID_BITS) - 1
_NO_RANK = 1 << 60


def _characters(is_wanted: Callable[[str], bool]) -> str:
    """A regular expression's class body for all characters of a kind."""
    runs = groupby(enumerate(filter(is_wanted, map(chr, range(sys.maxunicode + 1)))),
                   lambda x: ord(x[1]) - x[0])
    spans = ([c for _, c in run] for _, run in runs)
    return "".join(f"\\U{ord(span[0]):08x}-\\U{ord(span[-1]):08x}" for span in spans)


@lru_cache(maxsize=1)
def _piece_pattern() -> re.Pattern:
    """How text is split before pairs are merged: clitics, words, numbers and runs of other
    characters, each with the blank before it, and the blanks that are left."""
    letter = _characters(lambda c: unicodedata.category(c)[0] == "L")
    number = _characters(lambda c: unicodedata.category(c)[0] == "N")
    blank = _characters(lambda c: c.isspace() and not "\x1c" <= c <= "\x1f")
    # Latin words, digits and punctuation before an ASCII character of another kind come
    # first: they give the same pieces as the general rules, with small classes.
    latin = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af"
    return re.compile(r"'(?:[stmd]|re|ve|ll)"
                      rf"| ?[{latin}]+(?=[\x00-@\[-`{{-\x7f]|\Z)"
                      r"| ?[0-9]+(?=[\x00-/:-\x7f]|\Z)"
                      r"| ?[!-/:-@\[-`{-~]+(?=[ \t-\r0-9A-Za-z]|\Z)"
                      f"| ?[{letter}]+| ?[{number}]+"
                      f"| ?[^{blank}{letter}{number}]+|[{blank}]+(?![^{blank}])|[{blank}]+")


def _printable_bytes() -> dict[str, int]:
    """The character that vocabulary files write for each byte: printable Latin-1 bytes
    stand for themselves, the others follow from U+0100 on."""
    itself = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in itself]
    return {chr(b): b for b in itself} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for a vocabulary file of the ``tokenizers`` library with
    byte-level pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        to_byte = _printable_bytes()
        vocabulary = saved["model"]["vocab"]
        special = {token["content"]: token["id"] for token in saved["added_tokens"]}
        size = 1 + max([*vocabulary.values(), *special.values()])
        self.token_bytes = [b""] * size
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(to_byte[c] for c in token)
        for token, number in special.items():
            self.token_bytes[number] = token.encode()
        self.byte_ids = [vocabulary[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        # Both ids in one number: the pair's rank, and in the low bits the merged part's id.
        self.pairs = {vocabulary[a] << _ID_BITS | vocabulary[b]: rank << _ID_BITS | vocabulary[a + b]
                      for rank, (a, b) in enumerate(saved["model"]["merges"])}
        self.special = special
        self._special_pattern = re.compile("|".join(
            map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._pieces = _piece_pattern().findall
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._known_bytes = 0

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        parts = [self.byte_ids[b] for b in piece]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank_of = self.pairs.get
        ranks = [rank_of(a << _ID_BITS | b, _NO_RANK) for a, b in pairwise(parts)]
        while ranks and (lowest := min(ranks)) < _NO_RANK:
            at = ranks.index(lowest)
            merged = parts[at] = lowest & _ID
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << _ID_BITS | merged, _NO_RANK)
            if at < len(ranks):
                ranks[at] = rank_of(merged << _ID_BITS | parts[at + 1], _NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int]] = []

        def look(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (pair := parts[a] << _ID_BITS | parts[b]) in self.pairs:
                heapq.heappush(heap, (self.pairs[pair], a, pair))

        for at in range(len(parts) - 1):
            look(at, at + 1)
        while heap:
            lowest, at, pair = heapq.heappop(heap)
            gone = after[at]
            if parts[at] < 0 or gone < 0 or parts[at] << _ID_BITS | parts[gone] != pair:
                continue
            parts[at], parts[gone] = lowest & _ID, -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            look(before[at], at)
            look(at, after[at])
        return [part for part in parts if part >= 0]

    def _encode_piece(self, piece: str) -> bytes:
        if self._known_bytes >= REMEMBERED_BYTES // 2:
            # Pieces that are still in use come back from the older half.
            self._older, self._known_bytes = dict(self._known), 0
            self._known.clear()
        known = self._older.get(piece) or np.array(self.merge(piece.encode()), np.int32).tobytes()
        self._known[piece] = known
        self._known_bytes += sys.getsizeof(piece) + sys.getsizeof(known) + 100  # with its entry
        return known

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Special tokens written in the text get their own ids."""
        known, parts, begin = self._known.get, [], 0
        for found in [*self._special_pattern.finditer(text), None]:
            plain = text[begin:found.start() if found else None] if found or begin else text
            parts += [known(p) or self._encode_piece(p) for p in self._pieces(plain)]
            if found:
                parts.append(np.int32(self.special[found[0]]).tobytes())
                begin = found.end()
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens one after the other."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text",
                 tokens: str = "tokens") -> DataFrame:
    """Add the token ids of a text column as an array; null counts as empty, and an empty
    text has no ids. ``vocabulary`` is a file that every worker can read. A column that has
    the name of the new one is replaced."""
    df = df.drop(tokens) if tokens != text else df

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(vocabulary)
        for batch in batches:
            for part in slices(batch, text):
                ids = [pairs.encode(t or "") for t in part.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(ends, np.concatenate([*ids, ids[0][:0]]))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=names)

    schema = with_columns(df.schema, **{tokens: "array<int>"})
    names = schema.names
    return map_batches(df, encode, schema)


def decode_tokens(df: DataFrame, vocabulary: str, tokens: str = "tokens",
                  decoded: str = "decoded") -> DataFrame:
    """Replace an array of token ids by their text; bytes that are no UTF-8 become U+FFFD.
    Null and an empty array give an empty text."""
    rest = [c for c in df.columns if c not in (tokens, decoded)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(vocabulary)
        for batch in batches:
            column = batch.column(tokens)
            flat, ends = column.values.to_numpy(), column.offsets.to_pylist()
            texts = [pairs.decode(flat[a:b].tolist()).decode("utf-8", "replace")
                     for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(texts, pa.string())],
                names=[*rest, decoded])

    return map_batches(df, decode, with_columns(df.select(*rest).schema, **{decoded: "string"}))


def token_round_trip(spark: SparkSession, data_dir: str,
                     vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again: the number of tokens and digests of
    the ids and of the decoded text."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, vocabulary).drop("text")
    ids = F.concat_ws(",", F.col("tokens").cast("array<string>"))
    summed = encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                            F.sha2(ids, 256).alias("ids_sha256"), "tokens")
    return decode_tokens(summed, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
