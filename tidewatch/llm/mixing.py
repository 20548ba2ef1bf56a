"""Mix the sources of a corpus to target weights by fitting exact word budgets.

Every source gets a number of words to contribute. Whole passes over the source
come first; what is left of its budget is a subset-sum problem over document
lengths. Spark counts the documents of each length, so that the problem has one
entry per distinct length and not one per document: most of the budget is spent
in proportion to those counts, and a bounded-knapsack table fits the rest to the
word. The documents of a length are then picked in a seeded order, up to a cutoff:
the rule for the whole corpus is one row per source and length, and texts never move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.frames import read_table, saved
from tidewatch.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
LEAST_ROOM = 1 << 16  # words left to the exact fit, at least
ROOM_DOCS = 4  # documents of middling length that the exact fit has room for, at least
BIN_SHIFT = 54  # the first ten bits of a document's place in the seeded order


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fit_exactly(lengths: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget`` from below.

    Bounded knapsack on a bit set: bit s is on when some choice adds up to s.
    ``last`` keeps, for each sum, the item that first reached it, which leads back
    to the choice. Lengths whose documents are many are split into packs of
    1, 2, 4, ... documents.
    """
    take = np.zeros(len(lengths), np.int64)
    reached, mask = 1, (1 << (budget + 1)) - 1
    last = np.full(budget + 1, -1, np.int64)
    packs: list[tuple[int, int]] = []
    for i in np.argsort(lengths, kind="stable"):
        left, pack = min(int(free[i]), budget // int(lengths[i])), 1
        while left and not reached >> budget & 1:
            pack = min(pack, left)
            new = (reached << pack * int(lengths[i])) & mask & ~reached
            if new:
                bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8)
                last[np.flatnonzero(np.unpackbits(bits, bitorder="little", count=budget + 1))] = len(packs)
                packs.append((int(i), pack))
                reached |= new
            left, pack = left - pack, pack * 2
    total = reached.bit_length() - 1
    while total:
        i, pack = packs[last[total]]
        take[i] += pack
        total -= pack * int(lengths[i])
    return take


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take per length for ``budget`` words: a proportional share, then single ones, then an exact fit.

    The exact fit covers all words that are left, however long the documents are.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    take = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((lengths * take).sum())
    by_length = np.argsort(lengths, kind="stable")
    middling = lengths[by_length][np.searchsorted(np.cumsum(counts[by_length]), counts.sum() / 2)]
    room = max(LEAST_ROOM, ROOM_DOCS * int(middling))
    for i in by_length[::-1]:
        if left - lengths[i] >= room and take[i] < counts[i]:
            more = min(int(counts[i] - take[i]), int(left - room) // int(lengths[i]))
            take[i] += more
            left -= more * int(lengths[i])
    usable = (take < counts) & (lengths <= left)
    if left and usable.any():
        at = np.flatnonzero(usable)
        take[at] += fit_exactly(lengths[at], (counts - take)[at], left)
    return take


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words each source should give: shares of the total by weight, none above ``most`` times its own size.

    ``sizes`` has one row per source (``source``, ``source_size``). What a full
    source cannot take goes to the others by weight, so the targets are
    min(weight * level, most * size) for the one level at which they add up.
    Sources fill in the order of most * size / weight; for each prefix of full
    sources the level of the rest follows, and the first prefix whose next
    source stays below its own limit is the answer.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.get(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
    level = (share * F.col("total") - F.col("full_before")) / F.col("weight_from")
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("full_before", F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"))
        .withColumn("weight_from", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.when(level <= F.col("fills_at"), level))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), "limit")))
        .select("source", "source_size", "target")
    )


def seeded_order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mixing_rule(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int
) -> DataFrame:
    """One row per source and document length: what the source should give, and who of that length goes in.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. A document enters ``passes`` times, and once
    more if its place in the seeded order is not beyond ``cutoff`` (null: nobody does).
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(totals, weights, share, most), "source-targets")
    placed = sizes.withColumn("order", seeded_order(seed)).withColumn("bin", F.shiftright("order", BIN_SHIFT))
    bins = saved(placed.groupBy("source", "size", "bin").agg(F.count("*").alias("docs")), "length-counts")
    lengths = bins.groupBy("source", "size").agg(F.sum("docs").alias("docs"))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size")
        words, target = int(part.source_size.iloc[0]), float(part.target.iloc[0])
        passes = min(int(target // words), int(most)) if words else 0
        part["passes"], part["extra"] = passes, 0
        filled = (part["size"] > 0).to_numpy()
        if passes < most and filled.any():
            counts = part.docs.to_numpy(np.int64)[filled]
            part.loc[filled, "extra"] = choose_counts(part["size"].to_numpy(np.int64)[filled], counts, round(target - passes * words))
        return part[["source", "size", "source_size", "target", "passes", "extra"]]

    same_source = F.col("t.source").eqNullSafe(F.col("l.source"))
    budgets = saved(
        lengths.alias("l").join(targets.alias("t"), same_source).select("l.source", "size", "docs", "source_size", "target")
        .groupBy("source").applyInPandas(fit, "source string, size long, source_size long, target double, passes long, extra long"),
        "length-budgets",
    )

    # The cutoff lies in the first bin by whose end enough documents have come; only that bin is ranked.
    earlier = Window.partitionBy("source", "size").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    counted = bins.withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
    last_bin = counted.alias("c").join(
        budgets.where("extra > 0").alias("b"), F.col("c.source").eqNullSafe(F.col("b.source")) & (F.col("c.size") == F.col("b.size"))
    ).where("before < extra AND before + docs >= extra").select("c.source", "c.size", "bin", (F.col("extra") - F.col("before")).alias("need"))
    rank = F.row_number().over(Window.partitionBy("source", "size").orderBy("order"))
    cutoffs = placed.alias("p").join(
        last_bin.alias("n"), F.col("p.source").eqNullSafe(F.col("n.source")) & (F.col("p.size") == F.col("n.size")) & (F.col("p.bin") == F.col("n.bin"))
    ).select("p.source", "p.size", "order", "need").withColumn("rank", rank).where("rank = need").select("source", "size", F.col("order").alias("cutoff"))
    return saved(
        budgets.alias("b").join(cutoffs.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")) & (F.col("b.size") == F.col("c.size")), "left")
        .select("b.source", "b.size", "source_size", "target", "passes", "cutoff"),
        "mixing-rule",
    )


def apply_rule(sized: DataFrame, rule: DataFrame, seed: int) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` to rows with ``doc_id``, ``source`` and ``size``."""
    renamed = broadcast_if_small(rule.withColumnsRenamed({"source": "_source", "size": "_size"}))
    extra = F.coalesce(seeded_order(seed) <= F.col("cutoff"), F.lit(False)).cast("long")
    return (
        sized.join(renamed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
        .withColumn("copies", F.col("passes") + extra).withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_source", "_size", "passes", "cutoff")
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix, for word budgets set by source.

    Sources in code-point order (null last) have the given ``weights``, repeating.
    Together they give ``share`` times the words of the corpus; none gives more
    than ``most`` times its own. Returns ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (size * copies). Null
    texts have no words and enter as often as their source's whole passes.
    Repeated rows are separate documents, which enter together. The same rows and
    seed give the same mix in any row order.
    """
    sizes = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return apply_rule(sizes, mixing_rule(sizes, weights, share, most, seed), seed)


def mixed_documents(
    documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """The documents of the mix that ``mix_sources`` describes, with all their columns and ``copies``."""
    rule = mixing_rule(
        saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes"), weights, share, most, seed
    )
    names = [c for c in documents.columns if c != "copies"]
    entry = F.struct(*names).alias("_row")
    sized = documents.select(entry, "doc_id", "source", word_count(F.col("text")).alias("size"))
    return apply_rule(sized, rule, seed).where("copies > 0").select("_row.*", "copies")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of all sources weighted 5, 2, 1 in turn."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
