"""Language, toxicity, quality, neighbour and language-model operators on built rows and held-out texts."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.batches import id_remainder
from tillroll.llm.deleted_interpolation import event_estimates, held_out_events, learn_weights, score_texts, sorted_places
from tillroll.llm.importance import fit_importance, resample
from tillroll.llm.language import _clusters, _held_out_cosines, _normalise, fit_languages, identify_languages
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Invented syllables stand for two languages.
SYLLABLES = {"xx": ["ka", "to", "ri", "mo", "su"], "yy": ["schl", "ung", "ber", "ein", "ö"]}


def _text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def _corpus(spark, n=300, seed=1):
    rng = random.Random(seed)
    rows = [(i, _text(rng, lang := rng.choice(["xx", "yy"]), rng.randint(3, 60)), lang) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_held_out_and_odd_texts(spark):
    docs = _corpus(spark).withColumn("score", F.lit("x"))
    model = fit_languages(docs.where("doc_id % 3 > 0"))
    rows = identify_languages(docs.where("doc_id % 3 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert all(r["lang"] == r["lang_pred"] and not r["rejected"] and 0 < r["score"] <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 --"), (4, "Привет всем вам"), (5, "KATO " * 50_000)], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in identify_languages(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", True)
    assert got[4][1] and got[5] == ("xx", False)
    untrained = fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(odd, untrained).collect()} == {"und"}


def test_a_language_left_out_of_training_is_rejected(spark):
    # Invented words of two known languages, and of a third that shares some syllables with them.
    parts = SYLLABLES | {"zz": ["ka", "ber", "vlo", "nji", "gwe", "pfa", "dze"]}
    rng = random.Random(11)
    langs = ("xx", "yy", "zz")
    rows = [
        (i, " ".join("".join(rng.choices(parts[langs[i % 3]], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 60))), langs[i % 3])
        for i in range(900)
    ]
    # A few very short texts have next to nothing in common with the others of their language.
    short = {"xx": ["Kaq.", "Toj.", "Riv.", "Mow."], "yy": ["Unq.", "Bej.", "Eiv.", "Scw."]}
    rows += [(900 + 2 * i, text, lang) for i, (lang, text) in enumerate((lang, t) for lang in short for t in short[lang])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("lang <> 'zz' and doc_id % 2 = 0"))
    found = identify_languages(docs.where("doc_id % 2 = 1"), model).collect()
    assert all(r["rejected"] for r in found if r["doc_id"] % 3 == 2)
    assert sum(r["rejected"] for r in found if r["doc_id"] % 3 < 2) <= 3


def test_toxicity_learns_beginnings_and_spares_exceptions(spark):
    rng = random.Random(3)
    # "grumf" stands for an insult that is inflected; "grumfeld" is a harmless name.
    rows = []
    for i in range(400):
        words, toxic = _text(rng, "xx", 30).split(), i % 4 == 0
        if toxic:
            words[rng.randrange(30)] = "grumf" + rng.choice(["", "en", "est", "ly"])
        elif i % 4 == 1:
            words[rng.randrange(30)] = "Grumfeld"
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    scored = score_toxicity(docs.where("doc_id % 5 = 0"), model).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a GRUМFEN b"), (4, "grumfeld")], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(odd, model).collect()}
    assert got[1] == got[2] == got[4] < 0.5 < got[3]


def test_toxicity_learns_many_rare_insults_but_not_the_words_of_copies(spark):
    rng = random.Random(6)
    # Made-up letter strings stand for 60 insults, each in one of 60 toxic texts.
    insults = ["".join(rng.choices("bdfgwz", k=9)) for _ in range(60)]
    rows = []
    for i in range(3000):
        words = _text(rng, "xx", 12).split()
        if i % 3 == 0:
            words[rng.randrange(12)] = insults[i // 3 % 60]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    copied = "schlung einber ungein berung einein ungschl berein schlein ungung einschl"
    rows += [(3000 + i, f"{copied} {insults[0]} {i}", 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = F.floor(F.col("doc_id") / 180) % 5 == 0
    model = fit_toxicity(docs, docs.where(~held_out | (F.col("doc_id") >= 3000)).select("doc_id", "toxic"))
    scored = score_toxicity(docs.where(held_out & (F.col("doc_id") < 3000)), model).collect()
    assert sum((r["score"] >= 0.7) == (r["doc_id"] % 3 == 0) for r in scored) >= 0.99 * len(scored)
    assert not any(entry.strip() in copied for entry in model.lexicon)


def test_toxicity_folds_digits_and_normalises_by_length():
    model = ToxicityModel({"idiot ": 2.0, "los": 1.0}, ["lost and found "])
    machine = model.automaton()
    assert model.features(machine, "1D10T!") == model.features(machine, "idiot")
    assert model.features(machine, "lost and found") == (0.0, 0.0) < model.features(machine, "lost and gone")
    one, many = (model.features(machine, "idiot" + " fine" * n) for n in (3, 300))
    assert one[0] == many[0] and one[1] > many[1]


def test_resampling_prefers_texts_like_the_target(spark):
    docs = _corpus(spark, 400)
    ratios = fit_importance(docs, docs.where("lang = 'xx' and doc_id % 2 = 0").select("doc_id"))
    drawn = resample(docs.unionByName(spark.createDataFrame([(900, None, None)], docs.schema)), ratios, 0.3)
    got = drawn.join(docs.select("doc_id", "lang"), "doc_id", "left").toPandas()
    assert len(got) == 401 and got["selected"].sum() == 120
    assert (got[got["selected"]]["lang"] == "xx").mean() > 0.95
    assert got[got["doc_id"] == 900]["log_weight"].item() == 0
    flat = resample(docs, np.zeros_like(ratios), 0.5).agg(F.avg("doc_id"), F.sum(F.col("selected").cast("int"))).first()
    assert flat[1] == 200
    assert resample(docs.limit(0), ratios, 0.5).count() == 0


def test_neighbours_against_all_inner_products(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, size=(1500, 1))
    x[300:700] = x[300]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5010, [0.0] * 12), (5020, [float("nan")] * 12), (5030, [None] * 12), (5040, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit(1))
    got = nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=8, list_size=100).toPandas()
    scores = x[::10] @ x.T
    found = total = 0
    for i, row in zip(range(0, 1500, 10), scores):
        row[i] = -np.inf
        mine = got[got["query_id"] == i].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 9)) and i not in set(mine["vec_id"])
        assert np.allclose(mine["score"], x[mine["vec_id"]] @ x[i])
        want = np.lexsort([np.arange(1500), -np.round(row, 9)])[:8]
        found, total = found + len(set(want) & set(mine["vec_id"])), total + 8
    assert got["query_id"].nunique() == 150 and found / total >= 0.9
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few, k=8).count() == 6
    assert nearest_neighbours(table.where("vec_id >= 5000"), few).count() == 0


def test_queries_on_the_centroid_of_a_tiny_list_find_all_neighbours(spark):
    # Lone vectors, each at a right angle to the crowd, get centroids of their own.
    rng = np.random.default_rng(8)
    x = np.hstack([rng.normal(1, 0.05, size=(390, 4)), np.zeros((390, 10))])
    x = np.vstack([x, np.eye(14)[4:]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id >= 380"), k=20, list_size=10).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(380, 400), 20)


def test_mixture_weights_rise_to_the_better_estimate():
    weights = learn_weights(np.array([0, 0, 3]), np.array([[0.1, 0.4], [0.1, 0.2], [0.5, 0.0]]), np.array([5.0, 5.0, 2.0]), size=4)
    assert weights[0, 1] > 0.95 and weights[3, 0] > 0.95 and np.allclose(weights.sum(axis=1), 1)


def test_scores_count_all_training_words(spark):
    docs = _corpus(spark, 250)
    docs = docs.unionByName(spark.createDataFrame([(901, None, None), (902, "", None), (906, "NEW words\tonly", None)], docs.schema))
    rows = score_texts(docs, id_remainder("doc_id", 5) != 1, block_bytes=4000).collect()
    words = {r["doc_id"]: [*(r["text"] or "").lower().split(), ""] for r in docs.collect()}
    counts = Counter(w for r in rows if r["training"] for w in words[r["doc_id"]])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and -math.inf < r["score"] < 0
    held = [r for r in rows if not r["training"] and r["n_known"] > 5]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def _mixture(texts, training):
    """The model by plain loops, with exact held-out estimates: the score of each text."""
    words = {i: [*text.lower().split(), ""] for i, text in texts.items()}
    # The start of a text is a context of its own.
    pairs = {i: list(zip([None, *own[:-1]], own)) for i, own in words.items()}
    word_n = Counter(w for i in training for w in words[i])
    pair_n = Counter(p for i in training for p in pairs[i])
    n, v = sum(word_n.values()), len(word_n)

    def estimates(pair, own_words=Counter(), own_pairs=Counter(), out=0):
        before, word = pair
        context = len(training) - out if before is None else word_n[before] - own_words[before]
        shares = [1 / (v + 1), (word_n[word] - own_words[word]) / n, (pair_n[pair] - own_pairs[pair]) / max(context, 1)]
        return (int(math.log2(context)) + 1 if context else 0), shares

    held = [estimates(p, Counter(words[i]), Counter(pairs[i]), 1) for i in training for p in pairs[i]]
    weights = learn_weights(np.array([b for b, _ in held]), np.array([e for _, e in held]), np.ones(len(held)))
    scores = {}
    for i, own in pairs.items():
        total = 0.0
        for pair in own:
            bucket, shares = estimates(pair)
            mix = weights[bucket] if bucket else [*weights[0][:2] / weights[0][:2].sum(), 0]
            total += math.log10(float(np.dot(mix, shares)))
        scores[i] = total
    return scores


def test_scores_equal_a_plain_mixture_over_all_training_texts(spark):
    docs = _corpus(spark, 200, seed=8)
    repeated = docs.where("doc_id < 30").withColumn("doc_id", F.col("doc_id") + 500)
    docs = docs.unionByName(repeated)
    rows = score_texts(docs, F.col("doc_id") % 4 > 0, block_bytes=9000).collect()
    expected = _mixture({r["doc_id"]: r["text"] for r in docs.collect()}, {r["doc_id"] for r in rows if r["training"]})
    # Held-out counts are grouped in steps of a quarter of a doubling.
    assert len(rows) == 230 and all(math.isclose(r["score"], expected[r["doc_id"]], rel_tol=0.01) for r in rows)


def test_held_out_events_keep_counts_within_a_step():
    words, pairs = np.array([8, 0, 100]), np.array([2, 0, 8])
    buckets, shares = event_estimates(held_out_events(words, pairs, np.array([3]), 16)[0], 1000, 9)
    # Contexts: 16 texts, the word seen 8 times, and the unseen word.
    assert sorted(buckets) == [0, 4, 5]
    assert np.allclose(shares[buckets == 5], [[0.1, 0.008, 0.125]]) and np.allclose(shares[buckets == 4], [[0.1, 0, 0]])


def test_hashes_that_differ_only_in_their_last_bits_are_sorted_whole():
    rng = np.random.default_rng(2)
    far = rng.integers(0, 2**63, 500, dtype=np.uint64)[rng.integers(0, 500, 3000)]
    near = far[0] + rng.integers(0, 3, 3000, dtype=np.uint64)
    for codes in (far, near, far[:1], far[:0]):
        assert (sorted_places(codes) == np.argsort(codes, kind="stable")).all()


def test_language_centroids_are_found_without_copies_of_the_vectors():
    vectors = np.random.default_rng(3).random((600, 4096), np.float32)
    tracemalloc.start()
    _normalise(vectors)
    centres, cosines = _clusters(vectors, 4), _held_out_cosines(vectors, 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < vectors.nbytes / 4
    assert np.allclose(np.linalg.norm(centres, axis=1), 1, atol=1e-5) and (cosines > 0.5).all()
