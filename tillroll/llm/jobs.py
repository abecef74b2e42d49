"""Corpus jobs: each applies one operator to the whole of its tables.

A job takes the session and the folder that holds the Parquet tables
``documents``, ``labels``, ``benchmark`` and ``embeddings``, and returns one row
per document, or per query vector and neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import id_remainder
from tillroll.llm.byte_pairs import BytePairCodec, decode_texts, encode_texts, read_ranks
from tillroll.llm.deleted_interpolation import score_texts
from tillroll.llm.importance import fit_importance, resample
from tillroll.llm.language import fit_languages, identify_languages
from tillroll.llm.mixing import mix_sources
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.sharding import shard_by_size
from tillroll.llm.simhash import simhash_groups
from tillroll.llm.token_tables import read_token_table, token_checksums, write_token_table
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.llm.winnowing import benchmark_passages, contamination
from tillroll.session import work_path
from tillroll.sources.tables import read_table

#: Probability from which a text is called toxic.
TOXIC_FROM = 0.7


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_weight() -> Column:
    """Weights 3, 1 and 2 in turn, for sources in code point order."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), F.pmod("source_rank", F.lit(3)).cast("int") + 1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model; a fifth of the documents is held out of training."""
    scores = score_texts(read_table(spark, data_dir, "documents"), id_remainder("doc_id", 5) != 1)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of documents with nearly equal bytes; equal texts stay together unless they outweigh a range."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    named = docs.select(F.struct("doc_id", F.crc32(text.cast("binary")).alias("text_crc32")).alias("doc"), text.alias("text"))
    dealt = shard_by_size(named, "doc", F.xxhash64("text"), F.octet_length("text") + 1, shards=8)
    return dealt.select(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, and report each one's place, length and checksum as read back."""
    path = work_path(spark, "tokens")
    write_token_table(read_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_checksums(read_token_table(spark, path))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    report, _ = mix_sources(read_table(spark, data_dir, "documents"), source_weight(), share=1.5)
    return report.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all documents towards those labelled good; as large a share is selected as is labelled good."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    ratios = fit_importance(docs, labels.where("quality = 1").select("doc_id"))
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return resample(docs, ratios, 1.0 if share is None else share)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of ten or more words shared with a benchmark item."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    totals = contamination(benchmark_passages(docs, benchmark))
    return totals.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = id_remainder("doc_id", 3) == 1
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ by at most two bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_byte_pairs(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode all documents with a byte-level BPE vocabulary, decode the ids again, and report checksums of both."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    codec = BytePairCodec(read_ranks(ranks_file))
    decoded = decode_texts(encode_texts(read_table(spark, data_dir, "documents"), codec), codec)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
