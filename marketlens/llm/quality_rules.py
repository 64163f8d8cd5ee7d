"""Line-first quality rules for documents.

Each line is judged on its own: link labels between separators or one below the other
(navigation), lines of symbols or exclamation marks (punctuation), lines that repeat an
earlier one, words said over and over, and the usual notices on cookies, rights and
logins (boilerplate). The lines that fail are taken out, and a document that loses too
large a share of its words with them is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches, with_columns
from marketlens.llm.storage import corpus_table
from marketlens.llm.words import (
    NOT_BLANK, Words, bytes_in, covered, find_words, per_text, repeated, slices, text_buffers,
)

# A document needs this many words, of which at most this percentage may lie in
# repeated windows of REPEAT_WINDOW words.
MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8
# A line fails with more than this many separators, symbols or exclamation marks per word; one
# separator and two of the others are always allowed.
MAX_SEPARATORS, MAX_SYMBOLS, MAX_EXCLAMATIONS = 0.25, 0.5, 0.5
# So many lines in a row that have few words and no punctuation at the end are a menu.
MENU_LINES, MENU_WORDS = 5, 3
# A line of at most this many words fails with one of the notices.
NOTICE_WORDS = 25
# A document that loses more than this share of its words with failed lines is rejected.
MAX_LOST = 0.5

# Bytes that end a sentence, a clause or a quotation, and those of characters beyond ASCII.
_ENDS_TEXT = np.isin(np.arange(256), list(b".,;:!?)\"'")) | (np.arange(256) >= 0x80)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = ((b"#*$%&<>", MAX_SYMBOLS), (b"!", MAX_EXCLAMATIONS))
# Characters that stand alone between link labels.
_SEPARATORS = re.compile(
    rb"(?<!\S)(?:[|>/]|\xc2[\xbb\xb7]|\xe2\x80[\xba\xa2])+(?!\S)|\|")  # the pairs: » · › •
# Notices that pages carry around their text, in lower case.
_NOTICES = re.compile(
    rb"all rights reserved|(?:uses?|using|accept|our) cookies|cookie (?:policy|settings)"
    rb"|privacy policy|terms (?:of (?:use|service)|and conditions)|copyright (?:\(c\)|\xc2\xa9|[12]\d{3})"
    rb"|\xc2\xa9 ?[12]\d{3}|(?:log|sign) in to|subscribe to our|sign up for our|skip to (?:main )?content"
    rb"|back to top|share (?:this )?on (?:facebook|twitter)|enable javascript")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lost_words")


def _found(pattern: re.Pattern, whole: bytes, lines: Words) -> np.ndarray:
    """How often the pattern is found in each line."""
    at = np.array([match.start() for match in pattern.finditer(whole)], np.int64)
    return np.bincount(np.searchsorted(lines.starts, at, "right") - 1, minlength=len(lines.starts)) \
        if len(at) else np.zeros(len(lines.starts), np.int64)


def _in_menus(data: np.ndarray, words: Words, lines: Words, line_first: np.ndarray,
              line_words: np.ndarray) -> np.ndarray:
    """Marks of the lines in runs of link labels; lines without words don't end a run."""
    full = np.flatnonzero(line_words)
    last = data[words.ends[line_first[full + 1] - 1] - 1]
    label = (line_words[full] <= MENU_WORDS) & ~_ENDS_TEXT[last]
    owner = lines.text_of_word()[full]
    run = np.cumsum(np.concatenate([[True], (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])])
                    [:len(full)])
    marked = np.zeros(len(line_words), bool)
    marked[full] = label & (np.bincount(run)[run] >= MENU_LINES)
    return marked


def _without(whole: bytes, begin: int, end: int, spans: list[tuple[int, int, bool]]) -> bytes:
    """The text from ``begin`` to ``end`` without the failed lines; blank lines stay."""
    kept, at = [], begin
    for start, stop, out in spans:
        if out:
            kept.append(whole[at:start])
            at = min(stop + 1, end)
    rest = whole[at:end]
    text = b"".join([*kept, rest])
    return text if rest else text.removesuffix(b"\n")


def _measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], list[str]]:
    """The measures of each text, and its text without the failed lines."""
    words = find_words(data, offsets, NOT_BLANK)
    owner = words.text_of_word()
    salt = owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    begin, windows = words.windows(words.hashes(False), REPEAT_WINDOW)
    several, _ = repeated(windows + salt[begin])
    repeats = covered(begin[several], REPEAT_WINDOW, len(owner))

    lines = find_words(data, offsets, ~bytes_in([(0x0A, 0x0A)]))
    line_first = np.append(np.searchsorted(words.starts, lines.starts), len(owner))
    line_words = np.diff(line_first)
    line_owner = lines.text_of_word()
    hashes = lines.hashes(False) + line_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    full = np.flatnonzero(line_words)
    again = np.zeros(len(line_words), bool)
    again[full] = repeated(hashes[full])[1]

    failed = again | (2 * per_text(repeats, line_first) > line_words)
    for marks, most in _MARKS:
        n = np.concatenate([[0], np.cumsum(np.isin(data, list(marks)))])
        failed |= n[lines.ends] - n[lines.starts] > np.maximum(most * line_words, 2)
    whole = data.tobytes()
    failed |= _found(_SEPARATORS, whole, lines) > np.maximum(MAX_SEPARATORS * line_words, 1)
    failed |= (_found(_NOTICES, whole.lower(), lines) > 0) & (line_words <= NOTICE_WORDS)
    failed |= _in_menus(data, words, lines, line_first, line_words)
    failed &= line_words > 0

    character = (data & 0xC0) != 0x80
    measures = {
        "n_words": words.counts,
        "word_chars": per_text(character & NOT_BLANK[data], offsets),
        "n_symbols": per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": per_text(again, lines.first),
        "n_repeat_words": per_text(repeats, words.first),
        "n_lost_words": per_text(np.where(failed, line_words, 0), lines.first),
    }
    cleaned = []
    spans = list(zip(lines.starts.tolist(), lines.ends.tolist(), failed.tolist(), strict=True))
    for text, (a, b) in enumerate(zip(lines.first[:-1], lines.first[1:], strict=True)):
        if failed[a:b].any():
            cleaned.append(_without(whole, offsets[text], offsets[text + 1], spans[a:b]))
        else:
            cleaned.append(whole[offsets[text]:offsets[text + 1]])
    return measures, cleaned


def judge_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Judge every document line by line.

    Adds to the columns of ``documents``: n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in windows of eight that occur twice or more), n_lost_words
    (words in failed lines), cleaned_text (the text without failed lines), base_failed
    (too short or too repetitive) and kept. Columns of these names are replaced. A null
    or empty text has no words and is rejected; its cleaned_text is empty.
    """
    rest = documents.drop(*MEASURES, "cleaned_text", "base_failed", "kept")
    schema = with_columns(rest.schema, **dict.fromkeys(MEASURES, "long"),
                          cleaned_text="string")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                measures, cleaned = _measure(*text_buffers(part.column(text)))
                columns = [pa.array(measures[name], pa.int64()) for name in MEASURES]
                columns.append(pa.array(cleaned, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *columns], names=schema.names)

    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (map_batches(rest, judge, schema)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_lost_words") <= MAX_LOST * F.col("n_words"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_lines(documents).drop("text", "cleaned_text")
