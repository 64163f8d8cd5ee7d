"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. All
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.byte_pairs import encode_texts
from marketlens.llm.decontamination import remove_benchmark
from marketlens.llm.line_templates import remove_recurring_lines
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.quality_rules import judge_lines
from marketlens.llm.storage import RunFolder, corpus_table, tokenizer_file


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the length of the new text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, and the failed lines of the others."""
    judged = judge_lines(docs).where("kept").withColumn("text", F.col("cleaned_text"))
    return _like(docs, judged)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that recur across documents."""
    return _like(docs, remove_recurring_lines(docs, RunFolder(spark, "pipeline-lines")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, RunFolder(spark, "pipeline-near-duplicates"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out."""
    return _like(docs, remove_benchmark(docs, corpus_table(spark, sf_dir, "benchmark")))


def tokenisation(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    folder = RunFolder(spark, "pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = folder.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
