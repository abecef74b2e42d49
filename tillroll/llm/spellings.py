"""Spelling variants: words one letter apart, found with an index of variable-length grams.

The gram dictionary holds the letter sequences that many words have; rarer ones
are pruned, so a gram is long where words are alike and short where they differ.
A word has one gram at every place, the longest of the dictionary that starts there.
An edit affects only grams that reach its place.  All others must stand in the
other word too, so the lists of all unaffected grams are merged at once: their
joint content is the key under which words meet, one key for each place of an
edit.  Words that meet are verified by their edit distance.

However many words there are, few meet under a key: they agree everywhere but at the edit
and at one or two letters before it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import id_text, slices
from tillroll.session import ensure_checkpoint_dir

#: Runs of basic Latin letters and of the letters and signs from U+00C0 to U+00FF.
LATIN_WORDS = r"[A-Za-zÀ-ÿ]+"

#: Letters of the longest gram, and words that a task counts before it hands them on.
_LONGEST, _COUNTED = 3, 200_000

#: Stands before the first letter, so that first letters have full grams too.
_EDGE = "\n"


def word_counts(docs: DataFrame, pattern: str = LATIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each match of ``pattern`` occurs in all texts, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = regex.compile(pattern).findall, Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )

        for part in slices(batches):
            for text in part.column("text").cast(pa.binary()).to_pylist():
                # On bytes, only A-Z change.
                counts.update(words((text or b"").lower().decode()))
            if len(counts) > _COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    counted = id_text(docs, id_col, text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def gram_dictionary(words: DataFrame, share: float = 0.001) -> frozenset[str]:
    """Sequences of two and three letters that at least ``share`` of all words have.

    A word of ``k`` letters has at most ``2 * k + 1`` of them, so the dictionary
    is small for any number of words.
    """
    edged = F.concat(F.lit(_EDGE * (_LONGEST - 1)), "word")
    grams = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.array(edged.substr(i, F.lit(2)), edged.substr(i, F.lit(3)))))
    )
    least = share * words.count()
    held = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().where(F.col("count") >= least)
    return frozenset(row["gram"] for row in held.collect())


def edit_keys(word: str, grams: frozenset[str]) -> set[str]:
    """The unaffected grams of every possible edit, spelled out with a gap where they tell nothing.

    Words one edit apart have a key in common: a changed letter leaves a gap in
    both words, an added one only in the longer word.
    """
    text = _EDGE * (_LONGEST - 1) + word
    # For each place, how much of the text before it is spelled by grams that do not reach it.
    spelled = [0] * (len(text) + _LONGEST + 1)
    for at in range(len(text)):
        length = 1
        while length < _LONGEST and text[at : at + length + 1] in grams and at + length < len(text):
            length += 1
        # The letter after a gram has a say in where it ends, unless the gram is a longest one.
        reach = at + min(length + 1, _LONGEST)
        spelled[reach] = max(spelled[reach], at + length)
    keys, known = set(), 0
    for place in range(len(text) + 1):
        known = max(known, spelled[place])
        if place >= _LONGEST - 1:
            before = text[:known] + "\t" * (place - known)
            keys.add(f"{before}\r{text[place:]}")
            if place < len(text):
                keys.add(f"{before}\r{text[place + 1:]}")
    return keys


def near_words(words: DataFrame, share: float = 0.001) -> DataFrame:
    """``(a, b)``, both ways round, for every two distinct values of ``word`` that are one edit apart."""
    grams = words.sparkSession.sparkContext.broadcast(gram_dictionary(words, share))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "word", 1 << 17):
            rows = [(key, word) for word in part.column("word").to_pylist() for key in edit_keys(word, grams.value)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["key", "word"])

    keys = words.select("word").mapInArrow(keyed, "key string, word string")
    # The key itself is only compared, so its hash is moved; words that meet by chance are not near.
    met = keys.groupBy(F.xxhash64("key").alias("key")).agg(F.collect_list("word").alias("met")).where("size(met) > 1")
    pairs = met.select(F.explode("met").alias("a"), "met").select("a", F.explode("met").alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).distinct()


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: float = 5.0, share: float = 0.001) -> DataFrame:
    """Relate each frequent word to the far more frequent word that it is probably a misspelling of.

    ``words`` has one row per distinct ``word`` with its count ``n``.  Words
    with fewer than ``min_letters`` code points or ``min_count`` occurrences, and
    null words, take no part.  Two words are near if one inserted, deleted or
    replaced code point turns one into the other.

    Returns ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.
    ``form`` is the near word with the largest count (ties: the smallest word)
    if that is at least ``ratio`` times ``n``, else null.  ``root`` is where the
    forms lead in the end, the word itself if it has none.  An empty table gives
    an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n").checkpoint()
    near = near_words(words, share).join(words.toDF("b", "b_n"), "b")
    # Most frequent first, then smallest.
    best = F.min(F.struct((-F.col("b_n")).alias("order"), F.col("b").alias("form")))
    found = near.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has_form = -F.col("best.order") >= ratio * F.col("n")
    related = words.join(found, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.form")).alias("form"),
        F.when(has_form, -F.col("best.order")).alias("form_n"),
    ).checkpoint()

    # Each step doubles the distance that a link spans; counts grow along it, so it ends soon.
    links = related.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.toDF("root", "next")
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return related.join(links.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
