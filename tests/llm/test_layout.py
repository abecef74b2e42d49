"""Shards, mixes and token tables: totals, bounds and exact round trips."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm.mixing import draw_blocks, mix_sources, mixed_documents
from tillroll.llm.sharding import shard_by_size
from tillroll.llm.token_tables import read_token_table, token_checksums, write_token_table
from tillroll.session import shared_root

WEIGHT = "source_rank + 1"


def test_shards_are_even_and_keep_light_keys_together(spark):
    # A third of all rows have one key.
    rows = spark.range(9000).select(
        F.col("id").alias("doc"), F.when(F.col("id") % 3 == 0, 5).otherwise(F.xxhash64(F.floor(F.col("id") / 7))).alias("k"), (F.col("id") % 50 + 1).alias("w"), F.lit(1).alias("shard")
    )
    got = shard_by_size(rows, "doc", F.col("k"), F.col("w"), 8).toPandas()
    assert sorted(got["doc"]) == list(range(9000))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.04 * sizes.min()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert got[got["key"] != 5].groupby("key")["shard"].nunique().max() == 1


def test_shards_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, 9, 10_000), (None, 9, 3)], "doc long, k long, w long")
    got = shard_by_size(rows, "doc", F.col("k"), F.col("w"), 3).toPandas()
    assert len(got) == 4 and got["shard"].between(0, 2).all()
    assert shard_by_size(rows.limit(0), "doc", F.col("k"), F.col("w"), 3).count() == 0
    with pytest.raises(ValueError):
        shard_by_size(rows, "doc", F.col("k"), F.col("w"), 0)


def test_each_pass_takes_every_block_once(spark):
    targets = spark.createDataFrame([("a", 1000, 2000.0), (None, 95, 95.0), ("none", 0, 0.0)], "source string, source_size long, target double")
    slots = draw_blocks(targets, 10, 4).toPandas()
    a = slots[slots["source"] == "a"]
    assert sorted(a["block"]) == sorted([*range(100)] * 2) and a.groupby("pass")["block"].nunique().tolist() == [100, 100]
    assert a[a["pass"] == 0]["block"].tolist() != a[a["pass"] == 1]["block"].tolist()
    assert sorted(slots[slots["source"].isna()]["block"]) == list(range(10))


def test_mix_reaches_targets_within_limits(spark):
    texts = [(i, " ".join(f"w{i}_{j}" for j in range(i % 90)), "big" if i % 3 else f"s{i % 4}") for i in range(900)]
    texts += [(1000, None, "big"), (1001, " \n", None), (1002, "only  two ", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string").withColumn("target", F.lit("x"))
    report, pieces = mix_sources(docs, F.expr(WEIGHT), 1.5, block_words=16)
    got = report.toPandas()
    assert len(got) == len(texts) and (got["taken"] <= 2 * got["size"]).all()
    per = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(per["target"].sum() - 1.5 * got["size"].sum()) < 1e-6
    assert (per["target"] <= 2 * per["size"] + 1e-9).all()
    assert ((per["taken"] - per["target"]).abs() <= 16).all()
    again, _ = mix_sources(docs.repartition(3), F.expr(WEIGHT), 1.5, block_words=16)
    assert sorted(map(tuple, again.select("doc_id", "taken").collect())) == sorted(zip(got["doc_id"], got["taken"]))

    mixed = mixed_documents(docs, pieces)
    assert mixed.columns == docs.columns
    words = {i: t.split() for i, t, _ in texts if t}
    taken = dict(zip(got["doc_id"], got["taken"]))
    seen = dict.fromkeys(taken, 0)
    for row in mixed.collect():
        part = row["text"].split()
        assert set(part) <= set(words[row["doc_id"]])
        seen[row["doc_id"]] += len(part)
    assert seen == taken


def test_repeated_rows_are_mixed_one_by_one_and_kept_once(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(40)), "a") for i in range(30)]
    rows += [rows[3], rows[3], (5, "another text under a known id", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report, pieces = mix_sources(docs, F.lit(1), 1.5, block_words=16)
    got = report.collect()
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    mixed = [r["text"].split() for r in mixed_documents(docs, pieces).collect()]
    assert all(len(words) == len(set(words)) for words in mixed)
    assert sum(map(len, mixed)) == sum(r["taken"] for r in got)
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted(set(rows))


# Made-up texts with the marks that tokenizers treat specially.
ODD_TEXTS = [
    None, "", "  ", "It's THE end, isn't it?", "passé,… «déjà»… á, Á.x", "a b c ,;d", "x1y22 3.14e-5",
    "<|endoftext|> <|ENDOFTEXT|> b<|startoftext|>B", "\x1c\x1d a\x00b", "word " * 60_000, "漢字かな交じり文。🙂🙂!", "İstanbul ΣΑΣ",
]


def test_token_files_hold_the_tokenizers_ids_in_order(spark):
    path = f"{shared_root(spark)}/tokens-{uuid.uuid4().hex}"
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(900 - i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, start int")
    write_token_table(docs.repartition(5), path, file)
    table = read_token_table(spark, path)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_checksums(table).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for doc_id in sorted(got):
        ids = [*tokenizer.encode(ODD_TEXTS[900 - doc_id] or "", add_special_tokens=False).ids, 1]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), ODD_TEXTS[900 - doc_id]
        start += len(ids)
    assert len(got) == len(ODD_TEXTS)
    plan = table.where("doc_id = 890").select("n_tokens")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,890)" in plan and "tokens:array" not in plan.split("Physical Plan")[-1]


def test_small_sources_reach_their_targets(spark):
    rows = [(i, "a b c d e f g h i j", "small") for i in range(10)] + [(i, "word " * 300, "large") for i in range(10, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report, _ = mix_sources(docs, F.lit(1), 1.02)
    got = {r["source"]: r for r in report.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert got["small"]["target"] == 200 == got["small"]["taken"]
    assert abs(got["large"]["taken"] - got["large"]["target"]) <= 128


def test_pipeline_stages_drop_rows_and_keep_other_columns(spark, tmp_path):
    # Made-up texts of two invented languages, with repeated and null ids.
    parts = {"xx": ["ka", "to", "ri", "mo", "su"], "yy": ["schl", "ung", "ber", "ein", "ö"]}
    pick = np.random.default_rng(3)
    word = lambda lang: "".join(pick.choice(parts[lang], 3))
    texts = [(i, " ".join(word(lang) for _ in range(60)), lang) for i in range(120) for lang in [("xx", "yy")[i % 2]]]
    item = texts[7][1].split()[5:30]
    rows = [(i, t, lang, "web", {"k": i}, i) for i, t, lang in texts]
    rows += [
        (5, "1234 --", None, "web", None, 0),  # goes, but not the other row with id 5
        (3, texts[4][1] + " ", "xx", "web", None, 1),  # a copy of 4 under a known id
        (None, "", None, None, None, 2),
        (None, " ".join(word("xx") for _ in range(60)), "xx", None, None, 3),
        rows[9],
    ]
    schema = "doc_id long, text string, lang string, source string, _copy map<string, int>, row int"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)

    known = corpus_pipeline.known_languages(spark, docs, str(tmp_path))
    assert known.schema == docs.schema
    assert found(known) == sorted([(r[0], r[1]) for r in rows if r[1] not in ("1234 --", "")], key=str)
    single = corpus_pipeline.one_of_each(spark, known, str(tmp_path))
    kept = [(i, t) for i, t, _ in texts if i != 4] + [(3, texts[4][1] + " "), (None, rows[-2][1])]
    assert found(single) == sorted(kept, key=str)
    clean = corpus_pipeline.without_benchmarks(spark, single, str(tmp_path))
    assert found(clean) == sorted([r for r in kept if r[0] != 7], key=str)
    mixed = corpus_pipeline.mixed_sources(spark, clean, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.count() > 0
    tokens = corpus_pipeline.token_files(spark, mixed, str(tmp_path))
    assert tokens.count() == mixed.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
