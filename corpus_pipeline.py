"""From raw documents to token files, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder with the other tables.  ``run`` applies them in order and
writes each result as Parquet below the shared folder, so a lost executor costs
no more than the stage that runs.  Further columns of the documents pass through
all stages but the last, whatever their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import drop_rows, keyed_texts, number_copies
from tillroll.llm.jobs import source_weight, tokenizer_path
from tillroll.llm.language import fit_languages, identify_languages
from tillroll.llm.mixing import mix_sources, mixed_documents
from tillroll.llm.simhash import simhash_groups
from tillroll.llm.token_tables import read_token_table, write_token_table
from tillroll.llm.winnowing import benchmark_passages
from tillroll.session import work_path
from tillroll.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null and empty texts among them, and those far from every known language.

    Languages are learned from the rows with a language; without any, all documents go.
    """
    found = identify_languages(keyed_texts(docs), fit_languages(docs), id_col="row")
    return drop_rows(docs, found.where("rejected").select("doc_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Null and empty texts are near copies of each other.  Of rows with the same
    id and text one stays; rows with the same id and other texts are documents
    of their own.
    """
    texts = keyed_texts(docs)
    groups = simhash_groups(texts, id_col="row", shingle_words=3, max_bits=2).select("component_id", F.col("doc_id").alias("row"))
    placed = groups.distinct().join(texts.select("row", "id").distinct(), "row")
    first = placed.groupBy("component_id").agg(F.min(F.struct("id", "row"))["row"].alias("kept"))
    others = groups.join(first, "component_id").where("row <> kept")
    return number_copies(drop_rows(docs, others.select("row")), "doc_id", "text").where("copy = 0").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts hold none."""
    passages = benchmark_passages(keyed_texts(docs), read_table(spark, sf_dir, "benchmark"), id_col="row")
    return drop_rows(docs, passages.where(F.size("passages") > 0).select("doc_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document is repeated, shortened or left out as the mix takes it.

    Documents without words are never taken; a null source is a source of its own.
    """
    _, pieces = mix_sources(docs, source_weight(), share=1.5)
    return mixed_documents(docs, pieces)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token ids, and return them as read back from the files.

    Every row is written, repeated ones too; null and empty texts have the end id alone.
    """
    path = work_path(spark, "pipeline-tokens")
    write_token_table(docs, path, tokenizer_path())
    return read_token_table(spark, path)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result is the token table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
