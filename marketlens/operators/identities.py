"""Recognising companies that are listed under varying spellings."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.sinks import save_step

# A word may differ by one letter if it has at least so many letters, and no digits.
LEAST_LETTERS = 6


def _accented() -> tuple[str, str]:
    """All lower-case letters that are a plain letter with accents, and the plain letters."""
    pairs = []
    for character in map(chr, range(0x80, sys.maxunicode + 1)):
        plain = unicodedata.normalize("NFD", character)
        if len(plain) > 1 and plain[0].isalpha() and all(map(unicodedata.combining, plain[1:])):
            pairs.append((character, plain[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def folded_words(name: str) -> Column:
    """A name's words in lower case without accents, joined by single blanks. Words are runs of
    letters and digits."""
    accented, plain = _accented()
    bare = F.regexp_replace(F.translate(F.lower(name), accented, plain), r"\p{M}", "")
    return F.trim(F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " "))


def _same_but_for_a_letter(spellings: DataFrame) -> DataFrame:
    """Links (a, b) between spellings that differ in one letter of one long word.

    A letter that was replaced: both spellings are the same once it is blanked out; all that share
    such a form are within one letter of each other, so each is linked to the first of them. A
    letter too many: without it, the longer spelling is the shorter one.
    """
    words = F.split("spelling", " ")
    long_words = spellings.select("spelling", words.alias("words"), F.posexplode(words).alias("i", "word"))
    long_words = long_words.where(F.col("word").rlike(rf"^\p{{L}}{{{LEAST_LETTERS},}}$"))
    at = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at")
    letters = long_words.select("spelling", "words", "i", "word", at)
    before, after = F.substring("word", F.lit(1), F.col("at") - 1), F.substring(
        "word", F.col("at") + 1, F.length("word"))

    def with_word(changed: Column) -> Column:
        return F.array_join(F.transform("words", lambda w, i: F.when(
            i == F.col("i"), changed).otherwise(w)), " ")

    blanked = letters.select("spelling", with_word(F.concat(before, F.lit("_"), after)).alias("form"))
    first = blanked.groupBy("form").agg(F.min("spelling").alias("a"), F.count(F.lit(1)).alias("n"))
    replaced = blanked.join(first.where("n > 1"), "form").select("a", F.col("spelling").alias("b"))
    shorter = letters.where(F.length("word") > LEAST_LETTERS).select(
        F.col("spelling").alias("a"), with_word(F.concat(before, after)).alias("b"))
    known = spellings.select(F.col("spelling").alias("b"))
    return replaced.union(shorter.join(known, "b", "left_semi").select("a", "b"))


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest node that each node is linked with, directly or through others: node, label.

    ``links`` has columns a and b. In every turn a node takes the smallest label of itself, its
    neighbours and the node that its label names, which shortens long chains.
    """
    links = save_step(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = save_step(nodes.select("node", F.col("node").alias("label")), "labels")
    while True:
        near = links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(
            F.min("label").alias("near")).withColumnRenamed("a", "node")
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        after = save_step(labels.join(near, "node", "left").join(jump, "label").select(
            "node", F.least("label", "near", "further").alias("label"),
            F.col("label").alias("before")), "labels")
        labels = after.select("node", "label")
        if after.where("label <> before").isEmpty():
            return labels


def company_identities(listings: DataFrame) -> DataFrame:
    """One row per distinct name: the lowest name of its company, the number of the company's names
    and all its tickers.

    Names match if their letters and digits agree, or if one long word differs in one letter. A
    company is all names that matches link. A name without letters and digits is its own company.
    """
    names = save_step(listings.select("name").where("name IS NOT NULL").distinct().withColumn(
        "spelling", folded_words("name")), "names")
    spellings = save_step(names.where("spelling <> ''").select("spelling").distinct(), "spellings")
    closed = F.replace("spelling", F.lit(" "), F.lit(""))
    first = spellings.groupBy(closed.alias("letters")).agg(F.min("spelling").alias("a"))
    same = spellings.select(closed.alias("letters"), F.col("spelling").alias("b")).join(first, "letters")
    labels = connected(spellings.withColumnRenamed("spelling", "node"), same.select("a", "b").union(
        _same_but_for_a_letter(spellings)))

    # A name without a spelling is labelled by itself, behind a sign that no spelling has.
    label = F.coalesce("label", F.concat(F.lit("\n"), "name"))
    labelled = save_step(names.join(labels.withColumnRenamed("node", "spelling"), "spelling", "left").select(
        "name", label.alias("label")), "labelled")
    companies = labelled.groupBy("label").agg(F.min("name").alias("company"),
                                              F.count(F.lit(1)).alias("n_names"))
    tickers = listings.join(labelled, "name").groupBy("label").agg(
        F.array_sort(F.collect_set("ticker")).alias("tickers"))
    return labelled.join(companies, "label").join(tickers, "label").select(
        "name", "company", "n_names", "tickers")
