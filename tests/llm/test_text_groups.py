"""Near-duplicate groups, benchmark passages and connected components against brute force."""

from __future__ import annotations

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.simhash import fingerprint_links, simhash64, simhash_groups
from tillroll.llm.winnowing import benchmark_passages, contamination

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_a_long_path_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (3, 2), (3, 2), (None, 1)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    real = [link for link in links if None not in link]
    assert got == _groups({n for link in real for n in link}, real)
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_fingerprint_bits_are_majorities_of_shingle_hashes():
    words = "One two\tTHREE four  five one two three".encode()
    low = words.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(low[i : i + 3]), 42) for i in range(len(low) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash64(words) == expected
    assert simhash64(b" \n ") == 0
    assert simhash64(b"Just two") == xxhash.xxh64_intdigest(b"just two", 42)


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_connect_exactly_the_close_fingerprints(spark, bits):
    near = [0b1011 ^ (1 << a) ^ (1 << b) for a in (0, 31, 32, 62) for b in (5, 33, 40)]
    codes = [*near, 0, -1, 0b1011, 1 << 50, (1 << 50) + 7]
    rows = spark.createDataFrame([(c,) for c in codes * 2], "fingerprint long")
    links = [(r["a"], r["b"]) for r in fingerprint_links(rows, bits).collect()]
    distance = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    assert all(distance(a, b) <= bits for a, b in links)
    assert _groups(set(codes), links) == _groups(set(codes), [(a, b) for a in codes for b in codes if distance(a, b) <= bits])
    with pytest.raises(ValueError):
        fingerprint_links(rows, 3)


def test_groups_with_null_empty_repeated_and_long_texts(spark):
    long = "word " * 70_000 + "end"
    rows = [(4, "a b c d"), (2, "A  b c\nd"), (9, None), (5, ""), (7, long), (8, long), (8, long), (1, "quite another text here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash_groups(docs).collect())
    assert got == [(1, 1), (2, 2), (4, 2), (5, 5), (7, 7), (8, 7), (8, 7), (9, 5)]
    assert simhash_groups(docs.limit(0)).count() == 0


def _brute_hits(text, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {i: i + 32 for i in range(65, 91)}
    words = word.findall((text or "").translate(lower))
    hit, found = set(), set()
    for name, item in items:
        of_item = word.findall((item or "").translate(lower))
        size = min(10, len(of_item))
        windows = {tuple(of_item[i : i + size]) for i in range(len(of_item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_equal_all_windows(spark, block_bytes):
    words = ITEM.split()
    items = [(1, ITEM), (2, "Short ITEM!"), (3, None), (4, "--"), (5, "rose " * 12), (12, " ".join(words[2:]) + " omega")]
    texts = [
        f"before {ITEM.upper()} after short-item",
        "x " + " ".join(words[1:10]) + " y",
        "x " + " ".join(words[1:11]) + " y " + " ".join(words[3:]),
        "rose, " * 30,
        "rose " * 9,
        None,
        "",
        "item short ité short item",
        ITEM.replace(" ", "é ") + " " + "filler " * 30_000 + ITEM,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(benchmark_passages(docs, benchmark, block_bytes=block_bytes)).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows}
    assert got == {i: _brute_hits(t, items) for i, t in enumerate(texts)}
    repeated = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(3)))
    rows = contamination(benchmark_passages(repeated, benchmark, block_bytes=block_bytes)).groupBy("doc_id").agg(F.count("*"), F.sum("n_hit")).collect()
    hits = {i: _brute_hits(t, items)[1] for i, t in enumerate(texts)}
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: (2, 2 * n) if i != 3 else (2 + len(texts), 2 * n + sum(hits.values())) for i, n in hits.items()}
    clean = contamination(benchmark_passages(docs, benchmark.limit(0))).agg(F.sum("n_hit"), F.count("*")).first()
    assert tuple(clean) == (0, len(texts))
