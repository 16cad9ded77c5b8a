"""Mix sources to target weights: equal-token blocks dealt by highest quotients.

The blocks of the mix are apportioned to sources by the Sainte-Laguë rule (each next block
goes to the source with the highest quotient ``weight / (2 * blocks so far + 1)``), which
gives whole numbers of blocks close to the targets. Each source's documents are spread over
shards, only so many that every shard has many blocks of it, and form a stream of words in
each, in a seeded order. A source's words are dealt to its shards by their size, remainders
going on to the next shard. A seeded start then chooses which part of a stream is taken. A
stream that has to give more than it holds is repeated from its beginning.

Only narrow rows (id, source, size) are shuffled; texts are read once, for their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.llm.common import BLANKS, ROW_KEY, with_row_key, word_count
from routewise.sources.scratch import stored

_SHARD_BLOCKS = 64  # least blocks of a source in each shard that has any, about


def source_targets(sizes: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """Split ``share`` of all words over sources by weight, none above ``most_repeats`` times its size.

    ``sizes`` has one row per source: source, weight (positive), source_size. What a full
    source cannot take goes to the others by weight. Sources fill up in the order of size
    per unit of weight, so one ordered pass finds those that are full.
    """
    every = Window.partitionBy()
    before = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(every) * share - earlier("cap")) / (
        F.sum("weight").over(every) - earlier("weight")
    )
    ranked = (
        sizes.withColumn("cap", F.col("source_size").cast("double") * most_repeats)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("full", F.col("fill") <= F.col("level"))
    )
    # The level of the first source that is not full holds for all that are not.
    open_level = F.min(F.when(~F.col("full"), F.struct("fill", "source", "level"))).over(every)["level"]
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * open_level)
    return ranked.select("source", "source_size", target.alias("target"))


def _quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """``targets`` with each source's ``quota`` of words, in whole blocks by highest quotients.

    With ``m`` sources, the rule's divisor lies within ``m / 2`` blocks of the exact one. So
    all seats below that range are certain, and only the at most ``5 * m`` quotients inside
    it need to be ranked.
    """
    every = Window.partitionBy()
    exact = F.col("share") * F.col("seats")
    slack = F.col("share") * F.col("sources") / 2 + 1
    bounded = (
        targets.withColumn("seats", F.round(F.sum("target").over(every) / block_words))
        .withColumn("sources", F.count("*").over(every))
        .withColumn("share", F.coalesce(F.try_divide(F.col("target"), F.sum("target").over(every)), F.lit(0.0)))
        .withColumn("least", F.greatest(F.lit(0), F.floor(exact - slack)).cast("long"))
        .withColumn("most", F.ceil(exact + slack).cast("long"))
        .withColumn("left", F.col("seats") - F.sum("least").over(every))
    )
    rivals = bounded.withColumn("seat", F.explode(F.sequence("least", "most"))).withColumn(
        "rank",
        F.row_number().over(every.orderBy(F.desc(F.col("target") / (2 * F.col("seat") + 1)), "source", "seat")),
    )
    won = F.count(F.when(F.col("rank") <= F.col("left"), 1))
    return rivals.groupBy("source", "source_size", "target", "least").agg(won.alias("won")).select(
        "source", "source_size", "target", ((F.col("least") + F.col("won")) * block_words).alias("quota")
    )


def mix_sources(
    docs: DataFrame,
    weights,
    *,
    share: float = 1.0,
    most_repeats: int = 2,
    block_words: int = 32,
    shard_docs: int = 1000,
    seed: int = 42,
    key: str = "doc_id",
) -> DataFrame:
    """Choose how many words of every document the mix takes.

    ``weights`` turns the table of sources (source, source_size) into one with a positive
    ``weight`` column. Returns one row per document: doc_id, source, size, source_size,
    target (words the source should give), taken (words taken, repeats counted), passes
    (times the whole text is taken) and parts (word ranges ``[first, last)`` taken once
    more). ``taken`` never exceeds ``most_repeats * size``; reruns give the same rows. A
    column ``key`` besides doc_id is returned too.

    Null and empty texts have size 0 and give 0 words; null is a source of its own; an
    empty table gives an empty mix. Repeated rows count as documents of their own.
    """
    ids = list(dict.fromkeys(["doc_id", key]))
    sized = stored(docs.select(*ids, "source", word_count(F.col("text")).alias("size")), "sizes")
    shards = max(1, -(-sized.count() // shard_docs))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(_quotas(source_targets(weights(totals), share, most_repeats), block_words), "targets").alias("t")

    # Texts without words need no shard of their source's few, so they stay spread over all.
    own = F.when(F.col("size") == 0, F.lit(shards)).otherwise(
        F.greatest(F.lit(1), F.least(F.lit(shards), F.floor(F.col("source_size") / (_SHARD_BLOCKS * block_words))))
    )
    dealt = (
        sized.alias("d")
        .join(targets, F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "t.source_size", "t.target", F.least("t.quota", F.col("t.source_size") * most_repeats).alias("total"))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), own))
    )
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    upto = lambda words: F.floor(F.coalesce(F.try_divide(words, F.col("source_size")), F.lit(0.0)) * F.col("total"))
    cells = (
        dealt.groupBy("shard", "source", "source_size", "total")
        .agg(F.sum("size").alias("cell_size"))
        .withColumn("sum", F.sum("cell_size").over(before))
        .select("shard", "source", "cell_size", (upto(F.col("sum")) - upto(F.col("sum") - F.col("cell_size"))).alias("quota"))
        .alias("q")
    )

    stream = Window.partitionBy("shard", "source").orderBy(order, *ids, "size")
    placed = dealt.withColumn("end", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0))).alias("d")
    joined = placed.join(
        cells, (F.col("d.shard") == F.col("q.shard")) & F.col("d.source").eqNullSafe(F.col("q.source"))
    ).select("d.*", "q.cell_size", "q.quota")
    # Whole passes over the stream, then a run of blocks from a seeded start that may wrap around.
    quota = F.least(F.col("quota"), F.col("cell_size") * most_repeats)
    blocks = F.greatest(F.ceil(F.col("cell_size") / block_words), F.lit(1))
    first = F.pmod(F.xxhash64(F.lit(seed + 2), F.col("shard"), F.col("source")), blocks) * block_words
    runs = joined.withColumns(
        {
            "passes": F.coalesce(F.floor(F.try_divide(quota, F.col("cell_size"))), F.lit(0)).cast("long"),
            "start": F.col("end") - F.col("size"),
            "from": first.cast("long"),
        }
    ).withColumn("to", F.col("from") + quota - F.col("passes") * F.col("cell_size"))

    def part(shift):
        low = F.greatest(F.col("from") - shift, F.col("start")) - F.col("start")
        high = F.least(F.col("to") - shift, F.col("end")) - F.col("start")
        return F.struct(low.alias("first"), high.alias("last"))

    parts = F.filter(F.array(part(F.col("cell_size")), part(F.lit(0))), lambda p: p["first"] < p["last"])
    cut = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["last"] - p["first"])
    return runs.withColumn("parts", parts).select(
        *ids,
        "source",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + cut).alias("taken"),
        "passes",
        "parts",
    )


def apply_mix(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mixed documents, with the columns of ``docs``: whole texts once per pass, then the parts.

    A part keeps its words and the blanks before them; ``n_chars``, where there is such a
    column, follows the new text. ``key`` identifies a document, so it must be filled and unique.
    """
    chosen = mix.where("taken > 0").select(key, "passes", "parts")
    pieces = F.regexp_extract_all(F.col("d.text"), F.lit(f"[{BLANKS}]*[^{BLANKS}]+"), F.lit(0))
    copies = F.concat(
        F.array_repeat(F.struct(F.lit(0).cast("long").alias("first"), F.lit(-1).cast("long").alias("last")), F.col("m.passes").cast("int")),
        F.col("m.parts"),
    )
    rows = docs.alias("d").join(chosen.alias("m"), F.col(f"d.{key}") == F.col(f"m.{key}")).select(
        F.struct("d.*").alias("d"), F.explode(copies).alias("piece")
    )
    cut = F.array_join(F.slice(pieces, F.col("piece.first").cast("int") + 1, (F.col("piece.last") - F.col("piece.first")).cast("int")), "")
    text = F.when(F.col("piece.last") < 0, F.col("d.text")).otherwise(cut)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select([new.get(name, F.col("d")[name]).alias(name) for name in docs.columns])


def mix_documents(docs: DataFrame, weights, *, share: float = 1.0, most_repeats: int = 2) -> DataFrame:
    """``docs`` as a mix of its sources takes them: repeated, whole, in part, or not at all.

    Null and shared doc_ids make no difference: each row gives what was planned for it.
    """
    rows = with_row_key(docs)
    mix = mix_sources(rows, weights, share=share, most_repeats=most_repeats, key=ROW_KEY)
    return apply_mix(rows, mix, ROW_KEY).drop(ROW_KEY)
