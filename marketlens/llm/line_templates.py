"""Removing lines that recur across documents, by a tree of line templates.

As in log parsing, a line descends a tree of fixed depth by its number of tokens and its
leading tokens, with numbers generalised. Every node also has a child for any token, so one
leading token may be a variable field. In a branch, the places whose tokens most of the line's
kind share are the template, the others are variable fields; a branch holds many templates.

A template is boilerplate when it recurs in documents that are mostly text of their own.
Copies of one text also share their lines, but have little else, so they don't vouch for them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import RunFolder, corpus_table

# Leading tokens that choose the branch.
DEPTH = 3
# Share of the tokens after the leading ones that a template fixes, and how many of these tokens
# a line needs to have variable fields: short sentences often differ in one word by chance.
SIMILAR, MIN_TOKENS = 0.7, 4
# Different documents from which on a template is boilerplate.
MIN_DOCUMENTS = 10
# Share of a document's characters outside recurring lines from which on it vouches for them.
OWN_TEXT = 0.5
# A line whose first or last words recur is no text of its own: it may be an edited copy.
END = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _generalised(line: Column) -> Column:
    """The line with its digits generalised and one space between its tokens. A line without
    letters keeps its digits: rows of figures aren't instances of one template."""
    digits = F.when(line.rlike(r"\p{L}"), F.regexp_replace(line, r"\d+", "0")).otherwise(line)
    # Few lines have any other space than single blanks: finding that out is cheaper than replacing.
    spaced = reduce(or_, (line.contains(space) for space in ("  ", "\t", "\r", "\f", "\x0B")))
    return F.trim(F.when(spaced, F.regexp_replace(digits, r"\s{2,}|[\t\r\f\x0B]", " ")).otherwise(digits))


def _branches() -> Column:
    """The branches of a line that may have variable fields: by all of its leading tokens (``head``),
    and by all but one."""
    tokens = [F.get("head", F.lit(i)) for i in range(DEPTH)]
    ways = [F.xxhash64("blanks", F.lit(free), *(t for i, t in enumerate(tokens) if i != free))
            for free in range(-1, DEPTH)]
    return F.when((F.col("blanks") >= DEPTH + MIN_TOKENS - 1) & F.col("words").rlike(r"\p{L}"), F.array(*ways))


def _parsed(documents: DataFrame, text: str) -> DataFrame:
    """Every line with a token: its document (equal texts are one), place, words, id, size,
    its first and last words, and its branches."""
    lines = documents.select(F.xxhash64(text).alias("document"), F.posexplode(
        _lines(F.col(text))).alias("at", "line")).where(r"line rlike '\\S'")
    return lines.select("document", "at", _generalised(F.col("line")).alias("words")).withColumns({
        "blanks": F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit(""))),
        "head": F.split(F.substring_index("words", " ", DEPTH), " "),
    }).select(
        "document", "at", "words", F.xxhash64("words").alias("line"),
        F.length("words").alias("size"), F.array(*(
            F.xxhash64(F.substring_index("words", " ", n)) for n in (END, -END))).alias("ends"),
        _branches().alias("branches"))


def branch_lines(parsed: DataFrame, folder: RunFolder, min_documents: int) -> DataFrame:
    """The different lines of the branches that may hold a template, with these branches and how
    often the line occurs in each."""
    branches = parsed.select("line", "words", F.posexplode("branches").alias("way", "branch"))
    # Only lines of branches that may hold a template are taken apart. As a saved table the size of
    # these branches is known, and while it is small no line is shuffled to find them.
    wide = folder.save(branches.groupBy("branch").agg(
        F.count("*").alias("n"), F.min("line").alias("least"), F.max("line").alias("most")).where(
        (F.col("n") >= min_documents) & (F.col("least") < F.col("most"))).select("branch"), "branches")
    # The words of a line are moved and written once, not once for every branch.
    ways = [F.max(F.when(F.col("way") == way, F.col("branch"))) for way in range(DEPTH + 1)]
    return folder.save(branches.join(wide, "branch").groupBy("line", "words").agg(
        F.array(*ways).alias("branches"), F.count("*").alias("n")).withColumn(
        "n", (F.col("n") / F.size(F.array_compact("branches"))).cast("long")), "branch-lines")


def line_templates(lines: DataFrame, folder: RunFolder, min_documents: int) -> DataFrame:
    """The templates of the ``branch_lines``: one row per line and template."""
    tokens = lines.select("line", "n", "branches", (F.size(F.split("words", " ")) - DEPTH).alias("n_tokens"),
                          F.posexplode(F.split("words", " ")).alias("place", "token")).where(F.col("place") >= DEPTH)
    # One number stands for a token at its place in its branch.
    placed = tokens.select("line", "n", "n_tokens", "place", "token", F.posexplode("branches").alias(
        "way", "branch")).where("branch is not null").select(
        "line", "way", "n", "n_tokens", F.xxhash64("branch", "place", "token").alias("token"))
    common = folder.save(placed.groupBy("token").agg(F.sum("n").alias("n_token")).where(
        F.col("n_token") >= min_documents), "common-tokens")
    # The lines hold many more tokens than the size of their table tells, too many to broadcast.
    # The template fixes the most common tokens of the line: SIMILAR of them, and all as common.
    least = F.ceil(F.col("n_tokens") * SIMILAR).cast("int") - 1
    fixed = placed.drop("n").hint("merge").join(common, "token").groupBy("line", "way", "n_tokens").agg(
        F.sort_array(F.collect_list(F.struct("n_token", "token")), False).alias("tokens")).where(
        F.size("tokens") > least)
    return fixed.select("line", F.xxhash64(F.sort_array(F.transform(
        F.filter("tokens", lambda t: t.n_token >= F.get("tokens", least).n_token),
        lambda t: t.token))).alias("template"))


def recurring_lines(parsed: DataFrame, lines: DataFrame, folder: RunFolder, min_documents: int) -> DataFrame:
    """The ids of the generalised lines that are boilerplate, by themselves or as instances of a
    template. ``parsed`` is read many times, so it should be a saved table, as its ``branch_lines`` are."""

    def recurring(found: DataFrame) -> DataFrame:
        return found.distinct().groupBy("template").agg(F.count("*").alias("n")).where(
            F.col("n") >= min_documents).select("template")

    variable = folder.save(line_templates(lines, folder, min_documents), "variable")
    # A line is also a template of its own, without variable fields.
    itself = recurring(parsed.select("document", F.col("line").alias("template")))
    templates = folder.save(variable.union(
        itself.select(F.col("template").alias("line"), "template")), "templates")
    found = folder.save(parsed.join(templates, "line").select("document", "template").distinct(), "found")
    candidates = folder.save(templates.join(recurring(found), "template", "left_semi"), "candidates")
    ends = parsed.select("document", "line", F.explode("ends").alias("template"))
    common = folder.save(recurring(ends.select("document", "template")), "ends")
    shared = folder.save(ends.join(common, "template", "left_semi").select("line").union(
        candidates.select("line")).distinct().withColumn("shared", F.lit(True)), "shared")
    own = parsed.join(shared, "line", "left").groupBy("document").agg(
        F.sum("size").alias("size"), F.sum(F.when(F.col("shared"), 0).otherwise(F.col("size"))).alias("own"))
    vouching = own.where(F.col("own") >= OWN_TEXT * F.col("size")).select("document")
    boilerplate = recurring(found.join(vouching, "document", "left_semi"))
    return candidates.join(boilerplate, "template", "left_semi").select("line").distinct()


def remove_recurring_lines(documents: DataFrame, folder: RunFolder, text: str = "text",
                           min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Take the instances of recurring templates out of every document.

    Adds n_lines and n_removed_lines, replacing columns of these names. Null and empty texts
    stay as they are. Blank lines stay. A document of nothing but boilerplate becomes empty.
    Lines that recur only in documents with little other text are taken for copies and stay.
    """
    parsed = folder.save(_parsed(documents, text), "lines")
    lines = branch_lines(parsed, folder, min_documents)
    # The words of all lines take as much room as the documents. They go as soon as the lines that
    # may have variable fields are apart, long before the documents are shuffled.
    places = folder.save(parsed.drop("words", "branches"), "places")
    folder.drop("lines", "branches")
    recurring = folder.save(recurring_lines(places, lines, folder, min_documents), "recurring")
    folder.drop("branch-lines", "common-tokens", "variable", "templates", "found", "candidates", "ends", "shared")
    removed = places.join(recurring, "line", "left_semi").groupBy(
        F.col("document").alias("_document")).agg(F.collect_set("at").alias("_removed"))
    marked = documents.drop("n_lines", "n_removed_lines").withColumn(
        "_hash", F.xxhash64(text)).join(removed, F.col("_hash") == F.col("_document"), "left")
    kept = F.array_join(F.filter(_lines(F.col(text)),
                                 lambda line, at: ~F.array_contains("_removed", at)), "\n")
    return marked.withColumns({
        "n_lines": F.size(_lines(F.col(text))).cast("long"),
        "n_removed_lines": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
        text: F.when(F.col("_removed").isNotNull(), kept).otherwise(F.col(text)),
    }).drop("_hash", "_document", "_removed")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its recurring lines."""
    return remove_recurring_lines(corpus_table(spark, data_dir, "documents"),
                                  RunFolder(spark, "line-templates"))
