"""Mixing sources to target weights.

Source shares are raised to an exponent between 0 (all sources alike) and 1
(as they are) and normalised. Bisection finds the largest exponent whose
weights reach a wanted entropy or keep repetition within a limit. The
weights become whole passes over each source and, for the rest of its
budget, a part of one more pass over its blocks in permuted order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.session import materialize

#: Halvings of the exponent's interval; three are tried in one job.
HALVINGS = 30
#: A source has at least so many blocks, however small it is.
LEAST_BLOCKS = 256


def word_tokens(text_col: str = "text") -> Column:
    """Words of a text, the default measure of its size; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def _spread(sources: DataFrame, exponent: float, entropy: float | None) -> Column:
    """Entropy of the weights, or how much oftener the rarest source repeats than the commonest."""
    w = F.pow(F.col("share"), F.lit(exponent))
    if entropy is None:
        return F.max(w / F.col("share")) / F.min(w / F.col("share"))
    return F.log(F.sum(w)) - F.sum(w * F.log(w)) / F.sum(w)


def find_exponent(sources: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The largest exponent in [0, 1] that reaches ``entropy`` (in nats), or
    the smallest that repeats no source more than ``max_repeats`` times as
    often as another. ``sources`` has a positive column ``share``."""
    low, high = 0.0, 1.0
    for _ in range(HALVINGS // 3):
        tries = [low + (high - low) * k / 8 for k in range(1, 8)]
        found = sources.agg(*[_spread(sources, x, entropy) for x in tries]).first()
        # Both measures fall as the exponent rises.
        met = [v is not None and (v >= entropy if entropy is not None else v > max_repeats) for v in found]
        edges = [low, *tries, high]
        low, high = edges[sum(met)], edges[sum(met) + 1]
    return low if entropy is not None else high


def source_plan(sized: DataFrame, entropy: float | None, max_repeats: float | None, budget: int | None,
                block_tokens: int) -> DataFrame:
    """One row per source: its weight, budget, blocks, whole passes, and the
    last block key taken from the part pass. ``sized`` has source and tokens."""
    sources = materialize(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), "mix-sources")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.withColumn("share", F.col("tokens") / F.lit(max(total, 1)))
    exponent = find_exponent(shares, entropy, max_repeats)
    raw = shares.withColumn("w", F.pow("share", F.lit(exponent)))
    norm, fewest = raw.agg(F.sum("w"), F.min(F.col("w") / F.col("tokens"))).first()
    norm = norm or 1.0
    wanted = float(budget) if budget is not None else norm / (fewest or 1.0)
    return raw.select(
        "source", "tokens", (F.col("w") / norm).alias("weight"),
        F.round(F.col("w") / norm * wanted).cast("bigint").alias("budget"),
        F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(LEAST_BLOCKS)).cast("bigint").alias("blocks"))


def _key(seed: int, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", tokens: Column | None = None,
        entropy: float | None = None, max_repeats: float | None = None, budget: int | None = None,
        block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """``docs`` repeated to the target weights, with a struct ``mix``.

    ``mix`` holds ``pass`` (from 0), ``block`` and ``position`` (a key that
    puts the blocks of a pass in permuted order). Give ``entropy``
    or ``max_repeats`` (default 2). Without ``budget`` the mix is just large
    enough that every text comes at least once. With one, each source's last
    pass ends with the block that fills its budget.

    A null source is a source of its own. Texts without tokens come once in
    every whole pass. A column of ``docs`` named ``mix`` is replaced.
    """
    if entropy is None and max_repeats is None:
        max_repeats = 2.0
    columns = [c for c in docs.columns if c != "mix"]
    tokens = word_tokens() if tokens is None else tokens
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    row = F.struct(*[F.col(c) for c in columns])
    sized = docs.select(source.alias("source"), F.col(id_col).alias("id"), tokens.alias("tokens"))
    sized = materialize(sized, "mix-sizes")
    plan = materialize(source_plan(sized, entropy, max_repeats, budget, block_tokens), "mix-plan")

    def block(id_: Column) -> Column:
        return F.pmod(_key(seed, id_), F.greatest(F.col("blocks"), F.lit(1)))

    # Blocks of the part pass in permuted order, cut where the rest of the
    # budget is filled: first among ranges of blocks, then inside one range.
    sizes = (sized.join(plan.select("source", "blocks"), "source").groupBy("source", block(F.col("id")).alias("block"))
             .agg(F.sum("tokens").alias("n")).withColumn("key", _key(seed + 1, F.col("source"), F.col("block")))
             .withColumn("range", F.shiftright("key", 54)))
    sizes = materialize(sizes, "mix-blocks")
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("source", "range").agg(F.sum("n").alias("n"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    need = plan.select("source", F.pmod("budget", "tokens").alias("need")).filter("need > 0")
    cut = ranges.join(need, "source").filter("before < need and need <= before + n").select("source", "range", "before", "need")
    inside = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = (sizes.join(cut, ["source", "range"]).withColumn("so_far", F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .filter("so_far < need").groupBy("source").agg(F.max("key").alias("last_key")))
    plan = materialize(plan.join(last, "source", "left").select(
        "source", "blocks", F.floor(F.col("budget") / F.col("tokens")).alias("passes"), "last_key"), "mix-passes")

    out = docs.select(row.alias("row"), source.alias("source"), F.col(id_col).alias("id"))
    out = out.join(plan, "source", "left").withColumn("block", F.coalesce(block(F.col("id")), F.lit(0)))
    part = F.coalesce(_key(seed + 1, F.col("source"), F.col("block")) <= F.col("last_key"), F.lit(False))
    times = F.coalesce(F.col("passes"), F.lit(1)).cast("int") + part.cast("int")
    out = out.withColumn("pass", F.explode(F.filter(F.sequence(F.lit(0), times), lambda i: i < times)))
    # The part pass keeps the order its blocks were chosen in.
    key = _key(seed + 1, F.col("source"), F.col("block"))
    position = F.when(F.col("pass") == F.col("passes"), key).otherwise(
        _key(seed + 2, F.col("pass"), F.col("source"), F.col("block")))
    return out.select("row.*", F.struct("pass", "block", position.alias("position")).alias("mix"))
