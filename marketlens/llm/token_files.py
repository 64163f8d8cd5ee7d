"""Token files with random access to any token.

Ids are stored as directly addressable codes: level 0 holds the low byte of every id, and
a bitmap marks the ids that go on; level 1 holds their next byte, and so on. A directory
counts the marks before each block of a bitmap, so the place of an id in the next level
is a lookup and a short count, and any stretch of tokens is read without decoding what
lies before it. Small ids take one byte, larger ones as many as they need.

File: the magic bytes, then the lengths of the document table and of each level, the
document ids, the first token of each document, and per level its bytes, its bitmap and
its directory.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches
from marketlens.llm.storage import RunFolder, corpus_table, tokenizer_file
from marketlens.llm.words import slices

MAGIC = b"DACTOKEN"
# Bits of a bitmap between two entries of its directory.
BLOCK_BITS = 4096
# A file is closed when it holds this many tokens.
FILE_TOKENS = 1 << 23
# The id after each document, and the stored id of a document whose own id is null.
END_ID, NULL_DOCUMENT = 1, -(1 << 63)
# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def pack(doc_ids: list[int], tokens: list[np.ndarray]) -> bytes:
    """The file of some documents' tokens."""
    values = np.concatenate([*tokens, np.zeros(0, np.uint32)])
    starts = np.cumsum([0, *map(len, tokens)]).astype(np.int64)
    body, lengths = [np.array(doc_ids, np.int64).tobytes(), starts.tobytes()], []
    while len(values) or not lengths:
        goes_on = values > 0xFF
        bits = np.packbits(np.pad(goes_on, (0, -len(values) % BLOCK_BITS)))
        counts = np.bitwise_count(bits).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.int64)
        directory = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        body += [values.astype(np.uint8).tobytes(), bits.tobytes(), directory.tobytes()]
        lengths.append(len(values))
        values = values[goes_on] >> 8
    head = np.array([len(doc_ids), len(lengths), *lengths], np.int64)
    return b"".join([MAGIC, head.tobytes(), *body])


class TokenFile:
    """Reads stretches of tokens from a file's bytes."""

    def __init__(self, data: bytes):
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, len(MAGIC)
        n_documents, n_levels = self._take(np.int64, 2).tolist()
        lengths = self._take(np.int64, n_levels).tolist()
        self.doc_ids = self._take(np.int64, n_documents)
        self.starts = self._take(np.int64, n_documents + 1)
        self._levels = []
        for length in lengths:
            blocks = -(-length // BLOCK_BITS)
            self._levels.append((self._take(np.uint8, length),
                                 self._take(np.uint8, blocks * BLOCK_BITS // 8),
                                 self._take(np.int64, blocks + 1)))

    def _take(self, kind: type, count: int) -> np.ndarray:
        taken = np.frombuffer(self._data, kind, count, self._at)
        self._at += taken.nbytes
        return taken

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Tokens ``start`` to ``end`` (exclusive), counted over the whole file."""
        codes, bits, directory = self._levels[level]
        values = codes[start:end].astype(np.uint32)
        block = start // BLOCK_BITS
        marks = np.unpackbits(bits[block * BLOCK_BITS // 8:-(-end // 8)]).view(bool)
        goes_on = marks[start - block * BLOCK_BITS:end - block * BLOCK_BITS]
        if goes_on.any():
            first = int(directory[block] + np.count_nonzero(marks[:start - block * BLOCK_BITS]))
            rest = self.tokens(first, first + int(np.count_nonzero(goes_on)), level + 1)
            values[goes_on] |= rest << 8
        return values

    def document(self, number: int) -> np.ndarray:
        """The tokens of the file's document ``number``, its end id included."""
        return self.tokens(int(self.starts[number]), int(self.starts[number + 1]))


class WordTokens(dict):
    """Ids of the words between blanks, by the ``tokenizers`` library, each kept as bytes.

    It suits vocabularies that drop white space and never join text across it, so that a
    text's ids are those of its words in order.
    """

    # A Latin word and the marks after it, which such vocabularies always separate.
    _ENDED_WORD = re.compile("([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-įı-ʯ]+)([.,;:!?]+)")

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __missing__(self, word: str) -> bytes:
        if ended := self._ENDED_WORD.fullmatch(word):
            ids = self[ended[1]] + self[ended[2]]
        else:
            encoding = self._tokenizer.encode(word, add_special_tokens=False)
            ids = np.array(encoding.ids, np.uint32).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join([self[w] for w in words]), np.uint32)


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def write_token_files(documents: DataFrame, encoder: Callable[[], Callable[[str], np.ndarray]],
                      folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents and write token files in ascending order of ``doc_id``.

    ``encoder`` makes, on a worker, the function from a text to its ids; END_ID follows each
    document. A null text is empty, and a null ``doc_id`` comes first. ``folder`` is on storage
    that all executors share. Returns a row per file: part and number (their order), file,
    n_tokens. A task that runs again writes new files, and only the files of the run that
    succeeded are listed.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        part = TaskContext.get().partitionId()
        end, ids, tokens, size, number = np.array([END_ID], np.uint32), [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{base}/{name}") as file:
                file.write(pack(ids, tokens))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "file": name, "n_tokens": size}],
                schema=pa.schema([("part", pa.int32()), ("number", pa.int32()),
                                  ("file", pa.string()), ("n_tokens", pa.int64())]))

        for batch in batches:
            for piece in slices(batch, text):
                for key, value in zip(piece.column(doc_id).to_pylist(),
                                      piece.column(text).to_pylist(), strict=True):
                    ids.append(NULL_DOCUMENT if key is None else key)
                    tokens.append(np.concatenate([encode(value or ""), end]))
                    size += len(tokens[-1])
                    if size >= FILE_TOKENS:
                        yield close()
                        ids, tokens, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    ordered = documents.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(
        doc_id, text)
    return map_batches(ordered, write, "part int, number int, file string, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of the listed token files: doc_id, the start in all tokens, n_tokens and
    ids_crc32 (of the ids as little-endian 32-bit numbers)."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select(  # a row per file, so one task is enough to add them up
        "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['file']}") as data:
                    file = TokenFile(data.read())
                sums = [zlib.crc32(file.document(i).astype("<u4").tobytes())
                        for i in range(len(file.doc_ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.doc_ids == NULL_DOCUMENT),
                     pa.array(file.starts[:-1] + row["before"]), pa.array(np.diff(file.starts)),
                     pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # The list of files is small, but what they hold isn't: with a fixed number of tasks, Spark
    # doesn't merge them into one.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(placed.repartition(tasks, "file"), read,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents' tokens to token files and report each document as read back."""
    vocabulary = vocabulary or tokenizer_file("word_bpe_49k.json")
    folder = RunFolder(spark, "tokens")
    files = folder.save(write_token_files(
        corpus_table(spark, data_dir, "documents"), lambda: _word_tokens(vocabulary).encode,
        f"{folder.path}/files"), "manifest")
    return read_token_files(files, f"{folder.path}/files")
