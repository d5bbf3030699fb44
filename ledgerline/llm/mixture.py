"""Mix sources to target weights, cut at word budgets that whole documents meet.

Every document gets a hash-random key. Within a source the documents are taken in key
order until the source's budget is spent; a budget above the source's size first repeats
the whole source (epochs). The cut is found from distributed prefix sums: word counts are
summed per source and key range, and only the range that holds the cut is looked at row
by row. Documents then meet one small row per source, so their texts are never shuffled
and a source with most of the rows is not a hot spot.

Documents stay whole. The one that no longer fits is passed over, and the words it leaves
are filled from later documents that do fit, until `TOLERANCE` of the budget is left or
none fits. Then two documents whose lengths differ by about the rest change places. Large sources
need one step, small ones with long documents a few.

Words are runs of characters other than ASCII white space. A NULL text has none. NULL is
a source of its own. Rows that repeat both doc_id and text share one key and one fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import written
from ledgerline.operators.joins import join_dimension

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Key ranges per source (a power of two) whose word counts are summed.
RANGE_BITS = 12
#: Part of a budget that may stay unfilled, and the most steps taken to fill it.
TOLERANCE, STEPS = 0.0001, 8

_SOURCE = ["__source", "__named"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _keyed(docs: DataFrame, *columns: Column, seed: int = 0) -> DataFrame:
    return docs.select(
        *columns,
        F.coalesce("source", F.lit("")).alias("__source"),
        F.col("source").isNotNull().alias("__named"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("__key"),
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add target, in words, to one row per source (__source, __named, source_size).

    Sources in code-point order, NULL last, weigh `weights`, repeating, and share the words
    of all sources. A target stops at `max_epochs` times its source; the rest is shared
    again by weight until none is above.
    """
    # One row per source, so windows without a partition are small.
    ranked = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.desc("__named"), "__source")) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumns({"weight": weight.cast("double"), "most": (max_epochs * F.col("source_size")).cast("double")})
    # In order of how soon sources reach their maximum, the level (words per unit of weight)
    # follows from what earlier ones leave. The first source that stays below sets it for the rest.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "n")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumns({"level": level, "place": F.row_number().over(by_level)})
    below = F.when(F.col("most") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    ranked = ranked.withColumn("level", F.min(below).over(everything)["level"])
    target = F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most")
    return ranked.select("__source", "__named", "source_size", target.alias("target"))


def _next_cut(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """How far the documents from `start` on that fit into `rest` fill it, per source of `budgets`.

    Returns filled, the words taken, and the document at which `rest` would be exceeded: its key
    (cut) and words, which are NULL if all documents fit.
    """
    fitting = join_dimension(sized, budgets.select(*_SOURCE, "start", "rest"), _SOURCE).where("__key >= start and size between 1 and rest")
    ranges = written(fitting.groupBy(*_SOURCE, "rest", "range").agg(F.sum("size").alias("words")), "ranges")
    earlier = Window.partitionBy(*_SOURCE).rowsBetween(Window.unboundedPreceding, -1)
    crossed = "before <= rest and rest < before + words"
    before = F.coalesce(F.sum("words").over(earlier.orderBy("range")), F.lit(0))
    crossing = ranges.withColumn("before", before).where(crossed).select(*_SOURCE, "range", F.col("before").alias("base"))
    rows = join_dimension(fitting, crossing, [*_SOURCE, "range"])
    keys = rows.groupBy(*_SOURCE, "rest", "base", "__key").agg(F.sum("size").alias("words"))
    before = F.col("base") + F.coalesce(F.sum("words").over(earlier.orderBy("__key")), F.lit(0))
    cuts = keys.withColumn("before", before).where(crossed).select(*_SOURCE, "before", F.struct(F.col("__key").alias("key"), "words").alias("passed"))
    totals = ranges.groupBy(*_SOURCE).agg(F.sum("words").alias("total"))
    return totals.join(cuts, _SOURCE, "left").select(*_SOURCE, F.coalesce("before", "total").alias("filled"), "passed")


def _in_steps() -> Column:
    """Whether the last epoch's steps take a document, from its __key and size."""
    key = F.col("__key")
    return F.exists("steps", lambda s: (key >= s["start"]) & (s["cut"].isNull() | (key < s["cut"])) & (F.col("size") <= s["most"]))


def _exchanges(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per source, the keys of a document taken (removed) and a longer one not taken (extra).

    Of all such pairs, theirs differ by the most words that fit into `rest`.
    """
    rows = join_dimension(sized.where("size > 0"), cuts.select(*_SOURCE, "rest", "steps"), _SOURCE)
    rows = rows.select(*_SOURCE, "rest", "__key", "size", _in_steps().alias("taken"))
    keys = rows.groupBy(*_SOURCE, "rest", "__key", "taken").agg(F.sum("size").alias("words"))
    lengths = keys.groupBy(*_SOURCE, "rest", "taken", "words").agg(F.min("__key").alias("key"))
    # Each length taken looks for the greatest length not taken up to its own and the rest.
    reach = F.col("words") + F.when(F.col("taken"), F.col("rest")).otherwise(0)
    up_to = Window.partitionBy(*_SOURCE).orderBy(reach, "taken").rowsBetween(Window.unboundedPreceding, 0)
    other = F.last(F.when(~F.col("taken"), F.struct("words", "key")), ignorenulls=True).over(up_to)
    pairs = lengths.withColumn("other", other).where("taken and other.words > words")
    pair = F.struct((F.col("words") - F.col("other.words")).alias("less"), F.col("key").alias("removed"), F.col("other.key").alias("extra"))
    return pairs.groupBy(*_SOURCE).agg(F.min(pair).alias("exchange"))


def mixture_cuts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """One row per source: source_size, target, epochs and what the last, unfinished epoch takes.

    It takes, for each of `steps`, the documents with a key from start to before cut and at most
    `most` words, and those with the key `extra` instead of those with the key `removed` (either
    can be NULL), which bring the source nearer to its target.
    """
    sized = _keyed(docs, word_count(F.col("text")).alias("size"), seed=seed)
    sized = written(sized.withColumn("range", F.shiftright("__key", 64 - RANGE_BITS)), "sizes")
    targets = source_targets(sized.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    columns = [*_SOURCE, "source_size", "target", "epochs"]
    cuts = targets.withColumn("epochs", epochs).select(
        *columns,
        (budget - F.col("epochs") * F.col("source_size")).alias("rest"),
        F.lit(-(2**63)).alias("start"),
        F.expr("cast(array() as array<struct<start: bigint, cut: bigint, most: bigint>>)").alias("steps"),
        F.expr("cast(null as struct<key: bigint, words: bigint>)").alias("passed"),
    )
    cuts = written(cuts, "budgets")
    unfilled = F.col("start").isNotNull() & (F.col("rest") > TOLERANCE * F.col("target"))
    for _ in range(STEPS):
        if cuts.where(unfilled).isEmpty():
            break
        found = cuts.withColumnRenamed("passed", "earlier").join(_next_cut(sized, cuts.where(unfilled)), _SOURCE, "left")
        step = F.struct("start", F.col("passed.key").alias("cut"), F.col("rest").alias("most"))
        cuts = found.select(
            *columns,
            (F.col("rest") - F.coalesce("filled", F.lit(0))).alias("rest"),
            F.when(unfilled, F.try_add("passed.key", F.lit(1))).otherwise(F.col("start")).alias("start"),
            F.when(unfilled, F.array_append("steps", step)).otherwise(F.col("steps")).alias("steps"),
            F.coalesce("passed", "earlier").alias("passed"),
        )
        cuts = written(cuts, "budgets")
    open_ = cuts.where(F.col("rest") > TOLERANCE * F.col("target"))
    if not open_.isEmpty():
        cuts = cuts.join(_exchanges(sized, open_), _SOURCE, "left")
    else:
        cuts = cuts.withColumn("exchange", F.expr("cast(null as struct<less: bigint, removed: bigint, extra: bigint>)"))
    # The document last passed over is taken instead if that misses the target by less.
    over = F.col("passed.words") - F.col("rest")
    exchanged = F.col("exchange").isNotNull() & (F.col("rest") + F.col("exchange.less") <= F.coalesce(over, "rest"))
    nearer = F.when(over < F.col("rest"), F.col("passed.key"))
    cuts = cuts.select(
        *columns,
        "steps",
        F.when(exchanged, F.col("exchange.removed")).alias("removed"),
        F.when(exchanged, F.col("exchange.extra")).otherwise(nearer).alias("extra"),
    )
    return written(cuts, "cuts")


def _copies() -> Column:
    """How often the mix takes a document, from its __key, its size and its source's cuts."""
    last = (_in_steps() | F.col("__key").eqNullSafe(F.col("extra"))) & ~F.col("__key").eqNullSafe(F.col("removed"))
    return (F.col("epochs") + last.cast("int")).cast("int")


def mixture_counts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """For every document: size, source_size and target (of its source), taken (words the mix takes)."""
    keyed = _keyed(docs, F.col("doc_id"), word_count(F.col("text")).alias("size"), seed=seed)
    joined = join_dimension(keyed, mixture_cuts(docs, weights, max_epochs, seed), _SOURCE)
    return joined.select("doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The documents of the mix, each whole and as often as it is taken, with all columns of `docs`.

    Documents without words add nothing to a budget and follow their key like the others.
    """
    keyed = _keyed(docs, F.struct("*").alias("row"), word_count(F.col("text")).alias("size"), seed=seed)
    joined = join_dimension(keyed, mixture_cuts(docs, weights, max_epochs, seed), _SOURCE)
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), _copies()))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the default mix takes of every document in `folder`."""
    return mixture_counts(spark.read.parquet(f"{folder}/documents.parquet"))
