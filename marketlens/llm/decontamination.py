"""Finding and removing benchmark passages in training documents.

The words of the test items form a generalised suffix automaton. A document's words run
through it, which gives at each word the longest stretch up to there that some item also
has. Where that reaches a window's length, the window's words are marked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches, with_columns
from marketlens.llm.storage import RunFolder, corpus_table
from marketlens.llm.words import (
    ALPHANUMERIC, Words, find_words, mix, per_text, slices, text_buffers,
)

# Consecutive words of an item that count as a copy of it; a shorter item counts as a whole.
WINDOW = 10
# Words of test items in one automaton. More items make more automata, one after the other.
AUTOMATON_WORDS = 100_000
# Bytes of documents that are held while all automata pass over them.
HELD_BYTES = 32 << 20
# A document with more than this share of marked words goes; others lose those words.
MAX_COVERAGE = 0.5

_TABLE_BITS = 22


class ItemAutomaton:
    """A generalised suffix automaton of items, each a list of word hashes."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str | None]] = [set()]
        self.short: dict[int, set[str | None]] = {}
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                self.items[last].add(item)
            if 0 < len(words) < window:
                self.short.setdefault(last, set()).add(item)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.length[self.link[state]] >= window:
                self.items[self.link[state]] |= self.items[state]
        self.shortest = min([window, *(len(words) for _, words in items if words)])

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        self.items.append(set())
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the item read up to ``last``; return the new state."""
        if word in self.next[last]:
            return self._exact(last, word)
        state = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact(last, word)
        return state

    def _exact(self, before: int, word: int) -> int:
        """The state after ``before`` and ``word`` that holds nothing longer, split off if
        there is none yet."""
        after = self.next[before][word]
        if self.length[after] == self.length[before] + 1:
            return after
        copy = self._add(self.length[before] + 1, self.link[after], dict(self.next[after]))
        self.items[copy] = set(self.items[after])
        self.link[after] = copy
        while before >= 0 and self.next[before].get(word) == after:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """The copied windows as (first word, word after the last, items that have it)."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            found = state
            if matched >= self.window:
                while self.length[self.link[found]] >= self.window:
                    found = self.link[found]
                yield at - self.window, at, self.items[found]
            while self.short and found > 0:
                if found in self.short and self.length[found] <= matched:
                    yield at - self.length[found], at, self.short[found]
                found = self.link[found]


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


class _Finder:
    """The automaton behind tables of the items' words and word pairs, which pass over
    documents that have nothing in common with the items."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        words = _find(pa.array([text for _, text in items], pa.string()))
        hashes = words.hashes(True)
        parts = np.split(hashes, words.first[1:-1])
        self.automaton = ItemAutomaton(
            [(item, part.tolist()) for (item, _), part in zip(items, parts, strict=True)], window)
        self.words, self.pairs = np.zeros((2, 1 << _TABLE_BITS), bool)
        self.words[self._cells(hashes)] = True
        for part in parts:
            self.pairs[self._cells(_pairs(part))] = True

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str | None]]]:
        """Marks of the copied words, and the copied items of each text."""
        hashes = words.hashes(True)
        marked, found = np.zeros(len(hashes), bool), [set() for _ in words.counts]
        if len(hashes):
            known = self.words[self._cells(hashes)]
            joined = np.concatenate([[False], self.pairs[self._cells(_pairs(hashes))]])
            joined[words.first[:-1][words.counts > 0]] = False
            # An unknown word whose pair hits a filled cell by chance must not open a run.
            joined[1:] &= known[:-1] & known[1:]
            begin = np.flatnonzero(~joined)
            end = np.append(begin[1:], len(hashes))
            owner = words.text_of_word()
            for i in np.flatnonzero((end - begin >= self.automaton.shortest) & known[begin]):
                run, text = hashes[begin[i]:end[i]].tolist(), found[owner[begin[i]]]
                for a, b, items in self.automaton.matches(run):
                    marked[begin[i] + a:begin[i] + b] = True
                    text |= items
        return marked, found


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[str | None, str], ...], window: int) -> _Finder:
    """While there are few automata, a worker builds each once."""
    return _Finder(items, window)


def _find(column: pa.Array) -> Words:
    return find_words(*text_buffers(column), ALPHANUMERIC)


def _item_blocks(folder: str, most: int) -> Iterator[tuple[tuple[str | None, str], ...]]:
    """The items saved in ``folder`` in blocks of about ``most`` words; only one block is
    read at a time."""
    store, base = fs.FileSystem.from_uri(folder)
    block, size = [], 0
    for batch in ds.dataset(base, format="parquet", filesystem=store).scanner(
            batch_size=1024, batch_readahead=1, fragment_readahead=1, use_threads=False).to_batches():
        for item, words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if block and size + len(words) // 2 > most:
                yield tuple(block)
                block, size = [], 0
            block.append((item, words))
            size += len(words) // 2
    if block:
        yield tuple(block)


def _held(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[list[pa.RecordBatch]]:
    """The batches in slices, as many together as HELD_BYTES allow."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, text):
            if held and size + part.nbytes > HELD_BYTES:
                yield held
                held, size = [], 0
            held.append(part)
            size += part.nbytes
    if held:
        yield held


def _marked(documents: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str,
            window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """A function for the executors that goes through batches of documents and yields, slice by
    slice, the batch, its words, their marks and the items found in each text."""
    folder, most = RunFolder(documents.sparkSession, "benchmark"), AUTOMATON_WORDS
    folder.save(items.select(F.col(item_id).cast("string").alias("item"),
                             F.coalesce(item_text, F.lit("")).alias("words")), "items")
    saved = f"{folder.path}/items"

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for parts in _held(batches, text):
            marks = [np.zeros(0, np.int64) for _ in parts]
            found = [[set() for _ in range(part.num_rows)] for part in parts]
            for block in _item_blocks(saved, most):
                finder = _finder(block, window)
                for i, part in enumerate(parts):
                    of_words, of_block = finder.find(_find(part.column(text)))
                    marks[i] = np.union1d(marks[i], np.flatnonzero(of_words))
                    for known, new in zip(found[i], of_block, strict=True):
                        known |= new
            for part, places, of_text in zip(parts, marks, found, strict=True):
                words = _find(part.column(text))
                of_words = np.zeros(len(words.starts), np.uint8)
                of_words[places] = 1
                yield part, words, of_words, of_text

    return marked


def mark_benchmark(documents: DataFrame, items: DataFrame, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Find the items' passages in every document.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z equal a-z.
    Adds n_words, hits (first word and word after the last of each marked stretch, one after
    the other) and items (ids, as strings, of the items found; a null id isn't listed).
    Columns of these names are replaced. Null texts and items have no words.
    """
    df = documents.drop("n_words", "hits", "items")
    schema = with_columns(df.schema, n_words="long", hits="array<int>", items="array<string>")
    marked = _marked(df, items, text, item_id, item_text, window)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, of_words, found in marked(batches):
            runs = find_words(of_words, words.first, np.arange(256) > 0)
            edges = np.stack([runs.starts, runs.ends], 1)
            edges -= np.repeat(words.first[:-1], runs.counts)[:, None]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(2 * runs.first, pa.int32()),
                                          pa.array(edges.ravel(), pa.int32())),
                 pa.array([sorted(x - {None}) for x in found], pa.list_(pa.string()))],
                names=schema.names)

    return map_batches(df, mark, schema)


def _n_hit() -> Column:
    signed = F.transform("hits", lambda edge, i: F.when(i % 2 == 0, -edge).otherwise(edge))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, edge: total + edge)


def remove_benchmark(documents: DataFrame, items: DataFrame, text: str = "text",
                     max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut the items' passages out of every document.

    A document of which they cover more than ``max_coverage`` is dropped. Documents without
    such passages stay as they are. The columns are those of ``documents``.
    """
    marked = _marked(documents, items, text, "item_id", "text", WINDOW)
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, of_words, _ in marked(batches):
            n_hit = per_text(of_words, words.first)
            runs = find_words(of_words, words.first, np.arange(256) > 0)
            # What a run of marked words covers, up to the next word or the text's end.
            ends = np.append(words.starts, len(words.data))[runs.ends]
            ends = np.minimum(ends, np.repeat(words.offsets[1:], runs.counts))
            texts = part.column(text).to_pylist()
            for i in np.flatnonzero(n_hit):
                at, kept = words.offsets[i], []
                for run in range(runs.first[i], runs.first[i + 1]):
                    kept.append(words.data[at:words.starts[runs.starts[run]]].tobytes())
                    at = ends[run]
                kept.append(words.data[at:words.offsets[i + 1]].tobytes())
                texts[i] = b"".join(kept).decode()
            columns = [pa.array(texts, pa.string()) if c == text else part.column(c) for c in names]
            few = pa.array(n_hit <= max_coverage * words.counts)
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(few)

    return map_batches(documents, cut, with_columns(documents.schema))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark(documents, corpus_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", _n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
