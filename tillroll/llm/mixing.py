"""Mixing corpus sources to target weights, in blocks of words.

The words of each source, laid end to end, are cut into blocks of fixed length.
Every source gets as many slots as its target needs.  The slots are dealt to
the output shards at random, so that the numbers of slots a source has in the
shards are a multinomial draw while its total stays exact.  A source's slots
are mapped to its blocks through pseudorandom permutations, a fresh one for each
pass over the source, and slots and blocks are joined by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import number_copies
from tillroll.llm.offsets import running_offsets
from tillroll.session import ensure_checkpoint_dir

_SPACE = "[ \\t-\\r]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{_SPACE}|{_SPACE}$", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, _SPACE))).cast("long")


def source_targets(sources: DataFrame, weight: Column, share: float, most_passes: float = 2.0) -> DataFrame:
    """Split ``share`` of all words among sources by weight, none above ``most_passes`` times its size.

    ``sources`` has one row per ``source`` with its ``source_size``.  What a
    limited source can't take is shared again by weight, until no source is
    above its limit.  In the order of limit per weight, the limited sources come
    first, so one running total finds them.
    """
    limits = sources.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * most_passes)
    full = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    so_far, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0))
    rate = left / F.sum("weight").over(rest)
    # The first source that stays below its limit sets the rate for all after it.
    rated = limits.withColumn("rate", rate).withColumn("free", F.col("rate") * F.col("weight") < F.col("limit"))
    common = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "source", "rate"))).over(everything)
    return rated.withColumn("common", common["rate"]).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target")
    )


def _shuffled(index: str, size: str, key: str, rounds: int = 24) -> str:
    """``index`` under a pseudorandom permutation of ``0 .. size - 1`` (swap-or-not shuffle)."""
    return (
        f"aggregate(sequence(1, {rounds}), {index}, (x, r) ->"
        f" if((xxhash64(greatest(x, pmod(xxhash64({key}, r) - x, {size})), r, {key}) & 1) = 1,"
        f" pmod(xxhash64({key}, r) - x, {size}), x))"
    )


def draw_blocks(targets: DataFrame, block_words: int | Column, shards: int, seed: int = 42) -> DataFrame:
    """Slots of the output: ``shard``, ``source``, ``pass`` (from 0) and ``block``, the number of a block of the source.

    ``targets`` has ``source``, ``source_size`` and ``target``.  Sources without
    words have no slots.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    # Whole passes take every block once; the rest of the target takes part of the last pass.
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") - passes * F.col("source_size")) / block_words)
    slots = targets.where("source_size > 0").select(
        "source", blocks.alias("blocks"), (passes * blocks + F.least(rest, blocks)).cast("long").alias("slots")
    )
    # A large source is unrolled in runs of 10,000 slots, each made where it lands.
    run = 10_000
    runs = slots.select("*", F.explode(F.sequence(F.lit(0), F.floor(F.col("slots") / run))).alias("run"))
    runs = runs.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    numbered = runs.where(F.col("run") * run < F.col("slots")).select(
        "source", "blocks", F.explode(F.expr(f"sequence(run * {run}, least((run + 1) * {run}, slots) - 1)")).alias("slot")
    )
    keyed = numbered.select(
        "source",
        "blocks",
        F.pmod(F.xxhash64("source", "slot", F.lit(seed)), F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("slot") / F.col("blocks")).alias("pass"),
        F.pmod("slot", "blocks").alias("place"),
    ).withColumn("key", F.xxhash64("source", "pass", F.lit(seed)))
    return keyed.select("shard", "source", "pass", F.expr(_shuffled("place", "blocks", "key")).alias("block"))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = 128,
    shards: int = 64,
    most_passes: float = 2.0,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Mix sources so that their words reach ``share`` of the corpus in the ratio of their weights.

    ``weight`` is computed over one row per source, with columns ``source``,
    ``source_size`` and ``source_rank`` (from 0 by code point, null last).

    Returns two tables.  The first has a row per document: ``doc_id``, ``size``
    in words, ``source``, ``source_size``, ``target`` and ``taken``, the words
    the mix takes of it, repeats counted.  The second has a row for each piece of
    a document in the mix: ``shard``, ``source``, ``pass``, ``block``,
    ``doc_id``, ``copy``, ``start`` and ``length`` in words.  Rows that repeat an id
    are documents of their own, told apart by ``copy``, from 0.  The same documents and seed
    always give the same mix.  Null and empty texts have size 0 and are never
    taken; a null source is a source of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = number_copies(docs, id_col).select(
        F.col("doc")[id_col].cast("long").alias("doc_id"),
        "copy",
        F.col("doc")[source_col].alias("source"),
        word_count(F.col("doc")[text_col]).alias("size"),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("source_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    # A small source has shorter blocks, or its target would be missed by most of a block.
    blocks = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 64))).alias("block_words")
    targets = source_targets(ranked, weight, share, most_passes).select("*", blocks).checkpoint()

    drawn = draw_blocks(targets, F.col("block_words"), shards, seed)
    laid = running_offsets(sized, ["source"], [F.col("doc_id"), F.col("copy")], F.xxhash64("doc_id"), {"before": "size"})
    lengths = F.broadcast(targets.select(F.col("source").alias("of_source"), "block_words"))
    pieces = (
        laid.where("size > 0")
        .join(lengths, F.col("source").eqNullSafe(F.col("of_source")))
        .select(
            "*",
            F.explode(
                F.expr("sequence(floor(before / block_words), floor((before + size - 1) / block_words))")
            ).alias("block"),
        )
        .withColumn("start", F.greatest(F.lit(0), F.col("block") * F.col("block_words") - F.col("before")))
        .withColumn("length", F.least("size", (F.col("block") + 1) * F.col("block_words") - F.col("before")) - F.col("start"))
        .select(F.col("source").alias("piece_source"), F.col("block").alias("piece_block"), "doc_id", "copy", "start", "length")
    )
    here = F.col("source").eqNullSafe(F.col("piece_source")) & (F.col("block") == F.col("piece_block"))
    # The slots are made from a few rows, so their number can't be told in advance; both sides are shuffled.
    mixed = drawn.hint("merge").join(pieces, here).drop("piece_source", "piece_block")

    taken = mixed.groupBy("doc_id", "copy").agg(F.sum("length").alias("taken"))
    per_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    report = (
        sized.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, ["doc_id", "copy"], "left")
        .select("doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
    return report, mixed


def mixed_documents(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    ``docs`` are the documents that the mix was made of.  There is one row for each
    document and pass that takes any of it, holding the words taken, in order and
    with the white space after them.  A column ``n_chars`` is counted anew; all
    others are kept.
    """
    taken = pieces.groupBy("doc_id", F.col("copy").alias("of"), "pass").agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"), F.sum("length").alias("taken")
    )
    whole = F.col("doc")[text_col]
    here = (F.col("doc")[id_col].eqNullSafe(F.col("doc_id"))) & (F.col("copy") == F.col("of"))
    joined = number_copies(docs, id_col).join(taken.drop("pass"), here)
    joined = joined.withColumn("words", F.regexp_extract_all(whole, F.lit("[^ \\t-\\r]+[ \\t-\\r]*"), F.lit(0)))
    cut = F.expr("array_join(flatten(transform(spans, s -> slice(words, cast(s.start as int) + 1, cast(s.length as int)))), '')")
    text = F.when(F.col("taken") == F.size("words"), whole).otherwise(cut)
    columns = {name: F.col("doc")[name] for name in docs.columns} | {text_col: F.col("new_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return joined.withColumn("new_text", text).select(*[column.alias(name) for name, column in columns.items()])
