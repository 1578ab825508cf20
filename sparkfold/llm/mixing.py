"""Mix sources to target weights: budgets flow down a tree of groups, texts fill them.

A node's token budget is shared among its children by weight. A child that cannot
use its share leaves the rest to its siblings; only what a whole node cannot use
goes back to the level above. Each leaf then takes whole epochs of its texts and,
for the remainder, a prefix of one more epoch in seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored
from sparkfold.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
MOST_EPOCHS, SEED = 4, 17
#: Slices of a leaf's random order whose tokens are summed before one is cut exactly.
SLICES = 4096
#: Texts from this length on count as long-form.
LONG_CHARS = 2000


def token_count(text: Column) -> Column:
    """Words of a text, as parts between white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def _path(levels: tuple[str, ...]) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels])


def leaf_budgets(sizes: DataFrame, total: int, weights: dict[str, float],
                 levels: tuple[str, ...] = LEVELS, epochs: int = MOST_EPOCHS) -> DataFrame:
    """(``levels``, size, budget) for the leaves in ``sizes`` (``levels``, size in tokens).

    ``weights`` maps a node's path, its names joined by ``/``, to its weight among its
    siblings; others weigh 1, and a weight of 0 shuts a node out. A leaf can use
    ``epochs`` times its size.
    """
    table = (F.create_map(*[F.lit(x) for path, w in sorted(weights.items()) for x in (path, float(w))])
             if weights else None)

    def weight(own: tuple[str, ...]) -> Column:
        return F.coalesce(table[_path(own)], F.lit(1.0)) if table is not None else F.lit(1.0)

    # what may take nothing offers no room to the nodes above it either
    least = F.array_min(F.array(*[weight(levels[:depth]) for depth in range(1, len(levels) + 1)]))
    nodes = sizes.withColumn("room", F.when(least > 0, F.col("size").cast("double") * epochs).otherwise(0.0))
    above = None
    for depth in range(1, len(levels) + 1):
        own = levels[:depth]
        level = nodes.groupBy(*own).agg(F.sum("room").alias("room"))
        level = level.withColumn("weight", weight(own))
        if above is None:
            level = level.withColumn("given", F.lit(float(total)))
        else:
            match = [F.col(f"l.{c}").eqNullSafe(F.col(f"a.{c}")) for c in own[:-1]]
            level = level.alias("l").join(above.alias("a"), match).select("l.*", "a.given")
        above = _share(level, own[:-1]).select(*own, F.col("budget").alias("given"))
    match = [F.col(f"n.{c}").eqNullSafe(F.col(f"a.{c}")) for c in levels]
    return nodes.alias("n").join(above.alias("a"), match).select(
        *[f"n.{c}" for c in levels], "n.size", F.round("a.given").cast("bigint").alias("budget"))


def _share(children: DataFrame, parent: tuple[str, ...]) -> DataFrame:
    """Share ``given`` among siblings by weight, none above its room.

    Siblings are ordered by room per weight. Those that fill up come first, so the
    level of the others follows from sums before and after each place.
    """
    order = Window.partitionBy(*parent or [F.lit(0)]).orderBy("need", *children.columns[:len(parent) + 1])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(*parent or [F.lit(0)])
    need = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
    level = ((F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / F.greatest(F.sum("weight").over(after), F.lit(1e-300)))
    ranked = children.withColumn("need", need).withColumn("level", level)
    full = F.col("need") <= F.col("level")
    # past the first that stays below its room, levels only fall
    shared = F.max(F.when(~full & (F.col("weight") > 0), F.col("level"))).over(everyone)
    budget = F.when(full, F.col("room")).otherwise(F.col("weight") * F.greatest(shared, F.lit(0.0)))
    return ranked.withColumn("budget", F.when(F.col("weight") > 0, budget).otherwise(F.lit(0.0)))


def draw_mixture(rows: DataFrame, total: int | None = None, weights: dict[str, float] | None = None,
                 levels: tuple[str, ...] = LEVELS, epochs: int = MOST_EPOCHS,
                 seed: int = SEED) -> DataFrame:
    """``rows`` (doc_id, tokens, ``levels``) once per epoch in which they are drawn, with ``epoch``.

    ``total`` defaults to all tokens there are. A leaf's last epoch ends with the
    text that reaches its budget. Null names form a node of their own; rows without
    tokens come with each full epoch.
    """
    rows = stored(rows, "mixture-rows")
    sizes = rows.groupBy(*levels).agg(F.sum("tokens").alias("size"))
    if total is None:
        total = rows.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    leaves = leaf_budgets(sizes, total, weights or {}, levels, epochs)
    whole = F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size"))).otherwise(1)
    leaves = stored(leaves.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("budget") - F.col("whole") * F.col("size")), "leaf-budgets")
    match = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in levels]
    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    planned = rows.alias("r").join(leaves.alias("b"), match).select(
        "r.*", "whole", "rest", place.alias("place"),
        F.shiftrightunsigned(place, 52).cast("int").alias("slice"))
    assert SLICES == 1 << 12
    in_order = Window.partitionBy(*levels).orderBy("slice")
    slices = planned.where("rest > 0").groupBy(*levels, "slice", "rest").agg(F.sum("tokens").alias("held"))
    cuts = (slices.withColumn("before", F.sum("held").over(in_order) - F.col("held"))
            .where("before < rest").groupBy(*levels)
            .agg(F.max(F.struct("slice", "before")).alias("cut")))
    match = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in levels]
    placed = planned.alias("p").join(cuts.alias("c"), match, "left").select("p.*", "cut")
    sure = placed.withColumn("times", F.col("whole") + F.when(
        F.col("slice") < F.col("cut.slice"), 1).otherwise(0))
    last = Window.partitionBy(*levels).orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    edge = (placed.where(F.col("slice") == F.col("cut.slice"))
            .withColumn("upto", F.sum("tokens").over(last) - F.col("tokens") + F.col("cut.before"))
            .where("upto < rest"))
    drawn = sure.where("times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    columns = [*rows.columns, "epoch"]
    return drawn.select(columns).unionByName(edge.withColumn("epoch", F.col("whole")).select(columns))


def mixture_rows(docs: DataFrame) -> DataFrame:
    """Documents as leaves of domain, lang and source; the domain is their form by length."""
    form = F.when(F.length("text") >= LONG_CHARS, "long-form").otherwise("short-form")
    return docs.select("doc_id", token_count(F.col("text")).alias("tokens"), form.alias("domain"),
                       "lang", "source")


def mix_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` drawn to ``weights``: a row appears once per epoch, with ``epoch``.

    Rows that share a doc_id are drawn together, as often as any of them.
    """
    drawn = (draw_mixture(mixture_rows(docs), weights=weights).select(
        F.col("doc_id").alias("__id"), F.col("epoch").alias("__epoch")).distinct())
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["__id"])).select(
        *docs.columns, F.col("__epoch").alias("epoch") if "epoch" not in docs.columns else "__epoch")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mixture with equal weights for forms, languages and sources draws."""
    return draw_mixture(mixture_rows(read_table(spark, data_dir, "documents")))
