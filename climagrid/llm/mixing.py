"""Mixing sources to target weights by temperature, as permuted blocks of documents."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climagrid.llm.slicing import column, whole_row
from climagrid.operators.common import bounded_broadcast, materialized

BLOCKS = 256             # blocks of each source; the last epoch ends at a block
PROBES = 32              # exponents tried in one pass
PASSES = 5
MAX_EPOCHS = 4.0         # up to here, repeated text teaches a model almost as much as new text
STEEPEST = 64.0          # exponent beyond which the largest source has practically all
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, max_epochs: float = MAX_EPOCHS, target_entropy: float | None = None,
                budget: int | None = None, seed: int = 0, source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """Repeat documents so that each source has its share of the mixture.

    A source's weight is its share of all tokens (words) to the power of an exponent, normalised: with
    0 all sources are alike, with 1 they are as they come, above 1 the large ones gain.  The exponent
    is found by narrowing an interval: the mixture gets the given entropy (in nats), or else the
    flattest weights with which no source is seen more than ``max_epochs`` times.  Without a
    ``budget`` of tokens the mixture is just so large that every document of every source is in it, or,
    with an exponent above 1, as large as all documents.
    A limit that no exponent meets is an error: an entropy above that of equal sources or below
    what the largest ones leave, or a budget that needs more than ``max_epochs`` of all documents.

    The documents of a source form blocks.  Each epoch has the blocks in another order; the last
    one ends at the block that comes nearest to the source's part of the budget.

    Returns one row per use of a document: row (the whole input row, whatever its columns),
    tokens, epoch (from 0) and position (0 to about 1; in its order the sources are interleaved by
    weight from beginning to end).  A document without words counts as one token.  A NULL source
    is a source of its own.  Repeated rows count separately.  An empty table gives an empty mixture.
    """
    rows = docs.select(
        whole_row(docs).alias("row"),
        F.coalesce(F.concat(F.lit("="), column(source_col).cast("string")), F.lit("")).alias("origin"),
        F.greatest(F.coalesce(F.regexp_count(column(text_col), F.lit(WORD)), F.lit(0)), F.lit(1)).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), column(text_col), *[column(c) for c, kind in docs.dtypes if kind in ("bigint", "int", "string")
                                            and c != text_col]).alias("draw"))
    rows = rows.withColumn("block", F.pmod("draw", F.lit(BLOCKS)))
    blocks = materialized(rows.groupBy("origin", "block").agg(F.sum("tokens").alias("size")))
    sources = materialized(_weights(blocks, max_epochs, target_entropy, budget))
    plan = bounded_broadcast(materialized(_plan(blocks, sources, seed)))
    place = F.pmod(F.xxhash64("draw", "use.epoch"), F.lit(1 << 20)) / float(1 << 20)
    return (rows.join(plan, ["origin", "block"]).withColumn("use", F.explode("uses"))
            .select("row", "tokens", F.col("use.epoch").alias("epoch"),
                    (F.col("use.begin") + place * F.col("use.part")).alias("position")))


def _weights(blocks: DataFrame, max_epochs, target_entropy, budget) -> DataFrame:
    """(origin, size, wanted): the tokens of each source, and how many the mixture takes."""
    sources = materialized(blocks.groupBy("origin").agg(F.sum("size").alias("size")))
    count, total, largest = sources.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    # Shares of the largest source instead of all tokens: they give the same weights, and powers that stay in range.
    share = F.col("size") / float(largest or 1)
    if target_entropy is not None and target_entropy > math.log(count or 1) + 1e-9:
        raise ValueError(f"{count} sources have an entropy of {math.log(count or 1):.4f} at most, not {target_entropy}")
    low, high = 0.0, 1.0 if target_entropy is None else STEEPEST
    for n in range(PASSES if count else 0):
        tried = F.array(*[F.lit(low + (high - low) * i / PROBES) for i in range(PROBES + 1)])
        probes = (sources.select(share.alias("p"), F.explode(tried).alias("a")).groupBy("a").agg(
            F.sum(F.pow("p", "a")).alias("z"), F.sum(F.pow("p", "a") * F.log("p")).alias("l"),
            F.min("p").alias("least"), F.max("p").alias("most")).orderBy("a").collect())
        # Both measures fall as the exponent grows.
        fits = [r["a"] for r in probes if _fits(r, largest, max_epochs, target_entropy, budget)]
        if not fits and n == 0:
            raise ValueError(f"no weights keep the entropy at {target_entropy}" if target_entropy is not None else
                             f"{budget} of {total} tokens need more than {max_epochs} epochs")
        step, high = (high - low) / PROBES, min(fits, default=high)
        low = max(low, high - step)
    exponent = high
    weight = F.pow(share, F.lit(exponent))
    norm, most = sources.agg(F.sum(weight), F.max(F.col("size") / weight)).first()
    if budget is None:
        budget = (most or 0) * (norm or 0) if exponent <= 1 else total
    return sources.withColumn("wanted", weight / float(norm or 1) * float(budget))


def _fits(probe, largest, max_epochs, target_entropy, budget) -> bool:
    a, z = probe["a"], probe["z"]
    if target_entropy is not None:
        return math.log(z) - a * probe["l"] / z <= target_entropy + 1e-9
    seen = probe["least"] ** (a - 1)
    times = seen * probe["most"] ** (1 - a) if budget is None else seen * budget / largest / z
    return times <= max_epochs + 1e-9


def _plan(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """(origin, block, uses): the epochs that have the block, and its part of the positions."""
    epochs = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("wanted") / F.col("total") - 1e-9) - 1, F.lit(0)).cast("int"))
    order = Window.partitionBy("origin", "epoch").orderBy(F.xxhash64(F.lit(seed), "origin", "epoch", "block"), "block")
    end = F.col("epoch") * F.col("total") + F.sum("size").over(order)
    used = (blocks.join(sources.withColumnRenamed("size", "total"), "origin")
            .withColumn("epoch", F.explode(epochs)).withColumn("end", end)
            .filter(F.col("end") - F.col("size") / 2 <= F.col("wanted")))
    use = F.struct("epoch", ((F.col("end") - F.col("size")) / F.col("wanted")).alias("begin"),
                   (F.col("size") / F.col("wanted")).alias("part"))
    return used.groupBy("origin", "block").agg(F.collect_list(use).alias("uses"))
