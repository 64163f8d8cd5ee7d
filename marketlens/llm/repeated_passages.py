"""Removing passages that repeat anywhere in the corpus, by prefix-partitioned suffix trees.

Every word begins a suffix, cut off after WINDOW words. Suffixes are shared out by a prefix,
the PREFIX_WORDS words with the smallest hash in the window: equal windows have them in the
same place, so they meet in one group, and neighbouring windows mostly share them and travel
as one piece of text. Prefixes that occur once can't lead to a repeat and are left out
early. Equal pieces are merged before the shuffle; a group then holds only different ones. Where
those are too many for one task, as around a common phrase, the group's windows are shared out
anew by longer prefixes, at last by all of their words, until every group fits. In a group the suffixes are sorted, which is the order of a suffix tree's leaves: neighbours that
agree to the full depth hang on a deep inner node, a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches, with_columns
from marketlens.llm.storage import RunFolder, corpus_table
from marketlens.llm.words import NOT_BLANK, Words, covered, find_words, per_text, slices, text_buffers

WINDOW, PREFIX_WORDS = 35, 8
# Words of the prefixes that a group gets, one after the other, while it is too large.
LONGER_PREFIXES = (16, 24, WINDOW)
# Bytes of different pieces that a group may have, and from which on groups are sorted.
GROUP_BYTES = 4 << 20


_PIECES = "text_id long, prefix long, first int, piece string"


def _with_id(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("piece_id", F.xxhash64("piece"))


def _pieces(words: Words,
            prefix_words: int = PREFIX_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of all texts in runs that have the same prefix: each run's prefix hash, its
    first window (a word position) and how many windows it has."""
    hashes = words.hashes(False)
    begin, _ = words.windows(hashes, WINDOW)
    if not len(begin):
        return np.zeros(0, np.uint64), begin, begin
    at, prefixes = words.windows(hashes, prefix_words)
    by_word = np.zeros(len(hashes), np.uint64)
    by_word[at] = prefixes
    inside = np.lib.stride_tricks.sliding_window_view(by_word, WINDOW - prefix_words + 1)
    anchor = np.concatenate([part + inside[part].argmin(axis=1)
                             for part in np.array_split(begin, 1 + len(begin) // 20_000)])
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(begin) != 1)]))
    return by_word[anchor[new]], begin[new], np.diff(np.append(new, len(begin)))


def _piece_texts(words: Words, first: np.ndarray, count: np.ndarray) -> pa.Array:
    """The words of each piece with one blank between them."""
    data, starts, stops = words.data.tobytes(), words.starts.tolist(), words.ends.tolist()
    return pa.array([b" ".join([data[starts[w]:stops[w]] for w in range(a, a + n + WINDOW - 1)])
                     for a, n in zip(first.tolist(), count.tolist(), strict=True)],
                    pa.binary()).cast(pa.string())


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(*text_buffers(part.column("text")), NOT_BLANK)
            prefixes, first, _ = _pieces(words)
            owner = part.column("text_id").to_numpy()[words.text_of_word()[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.array(prefixes.view(np.int64))], names=["text_id", "prefix"])


def _wanted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of text behind the prefixes that are wanted of each text."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(*text_buffers(part.column("text")), NOT_BLANK)
            prefixes, first, count = _pieces(words)
            prefixes, text = prefixes.view(np.int64), words.text_of_word()[first]
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
            wanted = np.zeros(len(first), bool)
            column = part.column("prefixes")
            flat, ends = column.values.to_numpy(), column.offsets.to_numpy()
            for i in range(part.num_rows):
                own = slice(bounds[i], bounds[i + 1])
                wanted[own] = np.isin(prefixes[own], flat[ends[i]:ends[i + 1]])
            prefixes, first, count, text = (x[wanted] for x in (prefixes, first, count, text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.column("text_id").to_numpy()[text]), pa.array(prefixes),
                 pa.array((first - words.first[text]).astype(np.int32)),
                 _piece_texts(words, first, count)],
                names=["text_id", "prefix", "first", "piece"])


def _cut_anew(prefix_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut pieces into those whose windows share a prefix of ``prefix_words`` words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "piece"):
                words = find_words(*text_buffers(part.column("piece")), NOT_BLANK)
                prefixes, first, count = _pieces(words, prefix_words)
                whole = words.text_of_word()[first]
                at = part.column("first").to_numpy()[whole] + first - words.first[whole]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("text_id").to_numpy()[whole]),
                     pa.array(prefixes.view(np.int64)), pa.array(at.astype(np.int32)),
                     _piece_texts(words, first, count)],
                    names=["text_id", "prefix", "first", "piece"])
    return cut


def _fitting(pieces: DataFrame, folder: RunFolder) -> DataFrame:
    """The pieces in groups of at most GROUP_BYTES: the prefixes of larger ones are lengthened.
    With a prefix of WINDOW words, all pieces of a group are equal."""
    size, fitting = F.octet_length("piece").alias("size"), []
    too_large = F.sum("size") > GROUP_BYTES
    for prefix_words in LONGER_PREFIXES:
        # Copies of a piece are merged later, so only different ones count in the end.
        heavy = folder.save(pieces.select("prefix", size).groupBy("prefix").agg(
            too_large.alias("large")).where("large"), f"heavy-{prefix_words}")
        if heavy.isEmpty():
            break
        large = folder.save(pieces.join(heavy, "prefix", "left_semi").select(
            "prefix", "piece_id", size).distinct().groupBy("prefix").agg(
            too_large.alias("large")).where("large"), f"large-{prefix_words}")
        if large.isEmpty():
            break
        fitting.append(pieces.join(large, "prefix", "left_anti"))
        pieces = folder.save(_with_id(map_batches(
            pieces.join(large, "prefix", "left_semi").select("text_id", "first", "piece"),
            _cut_anew(prefix_words), _PIECES)), f"pieces-{prefix_words}")
    return reduce(DataFrame.unionByName, [*fitting, pieces])


def _repeats(pieces: list[dict]) -> pa.RecordBatch:
    """For each piece, the windows that occur elsewhere, from the sorted suffixes."""
    suffixes = []
    for number, row in enumerate(pieces):
        piece = row["piece"].encode()
        blanks = [-1, *(i for i, byte in enumerate(piece) if byte == 0x20), len(piece)]
        suffixes += [(piece[blanks[w] + 1:blanks[w + WINDOW]], number, w)
                     for w in range(len(blanks) - WINDOW)]
    found: list[set[int]] = [set() for _ in pieces]
    suffixes.sort()
    for (text, piece, window), (next_text, next_piece, next_window) in zip(
            suffixes, suffixes[1:], strict=False):
        if text == next_text:
            found[piece].add(window)
            found[next_piece].add(next_window)
    for text, piece, window in suffixes:
        if pieces[piece]["n"] > 1:
            found[piece].add(window)
    return pa.RecordBatch.from_arrays(
        [pa.array([row["piece_id"] for row in pieces], pa.int64()),
         pa.array([sorted(x) for x in found], pa.list_(pa.int32()))], names=["piece_id", "windows"])


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work through rows ordered by prefix, always in whole groups."""
    rows, size, last = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if size >= GROUP_BYTES and row["prefix"] != last:
                yield _repeats(rows)
                rows, size = [], 0
            rows.append(row)
            size, last = size + len(row["piece"]), row["prefix"]
    if rows:
        yield _repeats(rows)


def repeated_windows(documents: DataFrame, folder: RunFolder, text: str = "text") -> DataFrame:
    """Per text (text_id, its xxhash64), the word positions at which WINDOW words begin that
    also begin elsewhere in the corpus, in the same text or another or in a copy of it. Texts
    without any aren't listed."""
    texts = documents.where(F.col(text).isNotNull()).select(
        F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    prefixes = folder.save(map_batches(texts, _prefixes, "text_id long, prefix long"), "prefixes")
    several = prefixes.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    wanted = prefixes.join(several, "prefix").groupBy("text_id").agg(
        F.collect_set("prefix").alias("prefixes"))
    pieces = folder.save(_with_id(map_batches(
        texts.join(wanted, "text_id"), _wanted_pieces, _PIECES)), "pieces")
    folder.drop("prefixes")
    pieces = _fitting(pieces, folder)
    different = pieces.groupBy("prefix", "piece_id").agg(
        F.first("piece").alias("piece"), F.count("*").alias("n"))
    repeats = folder.save(map_batches(
        different.repartition("prefix").sortWithinPartitions("prefix"), _sorted_groups,
        "piece_id long, windows array<int>").where(F.size("windows") > 0), "repeats")
    places = pieces.select("text_id", "first", "piece_id").distinct().join(repeats, "piece_id")
    return folder.save(places.groupBy("text_id").agg(F.flatten(F.collect_list(
        F.transform("windows", lambda window: window + F.col("first")))).alias("windows")), "found")


def remove_repeats(documents: DataFrame, folder: RunFolder, text: str = "text") -> DataFrame:
    """Remove every word inside a repeated window.

    Adds n_words, n_removed and kept_text, the words that are left with one blank between them;
    columns of these names are replaced. All occurrences go, the first too. Null and empty texts
    have no words, and texts shorter than a window lose none.
    """
    found = repeated_windows(documents, folder, text).withColumnsRenamed(
        {"text_id": "_text_id", "windows": "_windows"})
    df = documents.drop("n_words", "n_removed", "kept_text")
    schema = with_columns(df.schema, n_words="long", n_removed="long", kept_text="string")
    rest = df.columns

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = find_words(*text_buffers(part.column(text)), NOT_BLANK)
                begin = [np.array(w, np.int64) + words.first[i]
                         for i, w in enumerate(part.column("_windows").to_pylist()) if w]
                gone = covered(np.concatenate([*begin, np.zeros(0, np.int64)]), WINDOW,
                               len(words.starts))
                data = words.data.tobytes()
                spans = list(zip(words.starts.tolist(), words.ends.tolist(), gone.tolist(),
                                 strict=True))
                kept = [b" ".join([data[s:e] for s, e, out in spans[a:b] if not out])
                        for a, b in zip(words.first, words.first[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), pa.array(words.counts, pa.int64()),
                     pa.array(per_text(gone, words.first)),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    return map_batches(df.join(found, F.xxhash64(text) == F.col("_text_id"), "left"), remove, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of the rest."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents, RunFolder(spark, "repeats")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
