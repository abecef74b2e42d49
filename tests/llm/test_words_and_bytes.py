"""Spelling variants, byte-level BPE and periodic runs against brute force and public libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tillroll.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, decode_texts, encode_texts, read_ranks
from tillroll.llm.repeats import collapse_repeats, periodic_runs, run_summary
from tillroll.llm.spellings import spelling_variants, word_counts


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _brute_variants(counts: dict[str, int], min_letters: int, min_count: int) -> set[tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in kept if _one_edit(w, v)] for w in kept}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best is not None and kept[best] >= 5 * kept[w] else None
    rows = set()
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, kept[w], len(near[w]), form[w], kept.get(form[w]), root))
    return rows


@pytest.mark.parametrize("letters, share", [("ab", 0.001), ("abcdé", 0.05), ("abcde𝄞", 2.0)])
def test_variants_equal_all_pairs(spark, letters, share):
    pick = random.Random(len(letters))
    words = {"".join(pick.choice(letters) for _ in range(pick.randrange(1, 9))) for _ in range(500)}
    counts = {w: pick.choice([1, 2, 3, 10, 11, 60, 400]) for w in sorted(words)}
    table = spark.createDataFrame([*counts.items(), (None, 50)], "word string, n long").selectExpr("*", "'x' as form")
    got = spelling_variants(table, min_letters=3, min_count=2, share=share)
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert set(map(tuple, got.collect())) == _brute_variants(counts, 3, 2)


def test_words_of_odd_texts_are_counted(spark):
    texts = ["Station, STATION; station1statio É é×÷", None, "", " 12 ", "station " * 40_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 2)], "doc_id int, text string, word string")
    got = {r["word"]: r["n"] for r in word_counts(docs).collect()}
    assert got == {"station": 80_006, "statio": 2, "É": 2, "é×÷": 2}
    assert word_counts(docs.limit(0)).count() == 0
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0


# Made-up texts with unusual white space, signs, scripts and repetition.
ODD_TEXTS = [
    None, "", " ", "It's what we've SAID, they'll see!", "  two  spaces \n\n\tand tabs\r\n", "x1y22 3.14e-5 ٣٤ ½",
    "漢字かな交じり文。🙂🙂!   é é", "a" * 30_001, "漢字かな" * 3_000, " " * 9_999 + "end", "\x00\x1c\x1d<|endoftext|>",
    "".join(random.Random(3).choice("abcdefgh") for _ in range(20_000)), "word " * 50_000,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_pairs_equal_the_public_encoder(spark, ranks):
    public = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")
    codec = BytePairCodec(ranks)
    rows = decode_texts(encode_texts(docs.unionByName(docs), codec), codec).collect()
    assert Counter(r["doc_id"] for r in rows) == dict.fromkeys(range(len(ODD_TEXTS)), 2)
    for row in rows:
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == public.encode_ordinary(text), text[:40]
        assert bytes(row["bytes"]) == text.encode()
    assert encode_texts(docs.limit(0), codec).count() == 0


def test_merges_follow_ranks_where_tokens_come_before_their_parts():
    # "abc" is merged before "bc" could be, and "bcb" comes before the next "bc".
    single = {bytes([b]): 1000 + b for b in range(256)}
    ranks = single | {b"bc": 50, b"bcb": 7, b"abc": 60, b"cb": 55, b"aa": 40, b"aaa": 30, b"aaaa": 80}
    codec = BytePairCodec(ranks)
    pick = random.Random(9)
    pieces = ["".join(pick.choice("aabcd") for _ in range(pick.randrange(1, 40))).encode() for _ in range(400)]
    for piece, got in zip(pieces, codec.encode_pieces(pieces)):
        parts = [piece] if piece in ranks else [bytes([b]) for b in piece]
        while True:
            pairs = [(ranks[parts[i] + parts[i + 1]], i) for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in ranks]
            if not pairs:
                break
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        assert got == [ranks[p] for p in parts], piece


def _brute_runs(words, shortest, copies):
    runs = []
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if end > start and length >= max(shortest, copies * period) and not smaller:
                runs.append((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _repetitive(pick: random.Random, words: int) -> list[int]:
    out: list[int] = []
    letters = pick.choice([1, 2, 3, 40])
    while len(out) < words:
        passage = [pick.randrange(letters) for _ in range(pick.choice([1, 2, 3, 7, 9, 16, 17, 33, 40]))]
        out += (passage * pick.randrange(1, 9))[: pick.randrange(1, 150)]
    return out[:words]


def test_runs_equal_brute_force():
    pick = random.Random(4)
    for _ in range(400):
        words = _repetitive(pick, pick.randrange(200))
        for shortest, copies in ((24, 3), (10, 4)):
            assert periodic_runs(np.array(words), shortest, copies) == _brute_runs(words, shortest, copies), words
    assert periodic_runs(np.zeros(300_000, int)) == [(0, 300_000, 1)]
    with pytest.raises(ValueError):
        periodic_runs(np.zeros(9), copies=2)


def test_repeats_are_collapsed_text_by_text(spark):
    pick = random.Random(8)
    lists = [_repetitive(pick, n) for n in (0, 1, 30, 90, 200, 200, 300, 300, 9_000)]
    rows = [(i, " \n".join(f"w{w}" for w in words), 1) for i, words in enumerate(lists)]
    rows += [(50, None, 1), (51, " \t", 1), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int").coalesce(1)
    collapsed = collapse_repeats(docs)
    got = {r["doc_id"]: r for r in collapsed.collect()}
    assert collapsed.count() == len(rows) and collapse_repeats(docs.limit(0)).count() == 0
    assert (got[50]["text"], got[50]["runs"], got[51]["text"]) == ("", [], "")
    summary = {r["doc_id"]: r for r in run_summary(collapsed).collect()}
    for i, words in enumerate(lists[:-1]):
        runs = _brute_runs(words, 24, 3)
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["text"] == " ".join(f"w{w}" for j, w in enumerate(words) if j not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (summary[i]["n_runs"], summary[i]["start"], summary[i]["length"], summary[i]["period"]) == (len(runs), *best)
