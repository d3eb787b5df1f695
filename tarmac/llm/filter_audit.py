"""How much each quality filter removes, in every order that filters can run in.

A document is removed by the first filter that it fails, so what a filter
removes depends on the filters before it. For five filters there are 120
orders. They are numbered lexicographically (Lehmer ranks), and all orders that
begin alike have consecutive ranks. A set of failed filters, a *mask*, is
removed at a given step in a few such intervals of ranks. It is therefore enough
to count documents per mask, add the counts where intervals begin, subtract them
where they end, and form running sums over the ranks.
"""

from __future__ import annotations

from collections import Counter
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.store import join_few, keep
from tarmac.sources.tables import read_table

#: The filters: few words, few different words, many capitals, symbols, text of an earlier document.
FILTERS = "ABCDE"
_COUNTS = ("documents", "good", "toxic")


def _content_failures(text: Column, words: Column) -> list[Column]:
    """Conditions under which a text fails the filters A to D."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per language and set of failed filters: part, mask, documents, good, toxic.

    Bit i of ``mask`` stands for the i-th filter. Equal texts fail the same
    filters A to D, so only the first document of each text is looked for: all
    others fail E as well. This takes counts alone, however often a text occurs.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    mask = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(_content_failures(F.col("text"), F.col("words"))))
    marks = keep(labels.where("quality = 1 OR toxic = 1").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")), "marked-documents")
    facts = split.select("doc_id", "part", mask.alias("mask"), F.sha2("text", 256).alias("digest"))
    facts = keep(join_few(facts, marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-facts")

    late = F.col("doc_id").isNull().alias("late")
    equal = facts.groupBy("digest", late, "doc_id", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    first = equal.groupBy("digest").agg(F.min(F.struct("late", "doc_id", "part", "mask", "good", "toxic", "n")).alias("one")).select("one.*")
    repeat = 1 << FILTERS.index("E")
    moved = F.array(F.struct(F.col("mask").alias("mask"), F.col("n").alias("n")),
                    F.struct((F.col("mask") + repeat).alias("mask"), (-F.col("n")).alias("n")))
    all_repeat = facts.select("part", "good", "toxic", (F.col("mask") + repeat).alias("mask"), F.lit(1).cast("bigint").alias("n"))
    return (all_repeat.unionByName(first.select("part", "good", "toxic", F.inline(moved)))
            .groupBy("part", "mask").agg(F.sum("n").alias("documents"), F.sum(F.col("good") * F.col("n")).alias("good"),
                                         F.sum(F.col("toxic") * F.col("n")).alias("toxic")))


def removal_edges(filters: int) -> list[tuple[int, int, int, int]]:
    """Where the orders in which a mask is removed at a step begin and end: (mask, step, rank, change)."""
    edges: Counter = Counter()

    def extend(mask: int, used: tuple[int, ...], rank: int) -> None:
        block = factorial(filters - len(used) - 1)
        for place, new in enumerate(f for f in range(filters) if f not in used):
            first = rank + place * block
            if mask >> new & 1:
                edges[mask, len(used) + 1, first] += 1
                edges[mask, len(used) + 1, first + block] -= 1
            elif len(used) + 1 < filters:
                extend(mask, (*used, new), first)

    for mask in range(1, 1 << filters):
        extend(mask, (), 0)
    return [(*at, change) for at, change in sorted(edges.items()) if change]


def _order_text(rank: Column, filters: str) -> Column:
    """The order with this Lehmer rank, as text: each digit picks one of the filters that are left."""
    order, left = F.lit(""), F.lit(filters)
    for i in reversed(range(len(filters))):
        at = F.floor(rank / factorial(i)) % (i + 1) + 1
        pick = F.substring(left, at.cast("int"), F.lit(1))
        order, left = F.concat(order, pick), F.replace(left, pick)
    return order


def removals_by_order(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order removes, from the counts of :func:`failure_masks`.

    Returns for every part, order and step: kept (after the step), removed,
    redundant (fail the step's filter but were removed before), unique_fails
    (fail that filter only), good_lost and toxic_lost (removed here), and
    shapley, what the filter removes in all orders together.
    """
    spark, n = masks.sparkSession, len(filters)
    masks = keep(masks, "failure-masks")
    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col("documents")).otherwise(0)) for i in range(n)]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("documents")).otherwise(0)) for i in range(n)]
    parts = keep(masks.groupBy("part").agg(F.sum("documents").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone")), "parts")

    edges = spark.createDataFrame(removal_edges(n), "mask int, step int, rank int, change int")
    changes = masks.join(F.broadcast(edges), "mask").select("part", "step", "rank", *((F.col(c) * F.col("change")).alias(c) for c in _COUNTS))
    every = (parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
             .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"),
                     *(F.lit(0).cast("bigint").alias(c) for c in _COUNTS)))
    changes = changes.where(F.col("rank") < factorial(n)).unionByName(every).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in _COUNTS))

    along = Window.partitionBy("part", "step").orderBy("rank")
    steps = changes.repartition("part").select("part", "step", "rank", *(F.sum(c).over(along).alias(c) for c in _COUNTS))
    order = _order_text(F.col("rank"), filters)
    steps = join_few(steps.withColumn("filter_order", order), parts, "part")
    steps = steps.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    number = F.instr(F.lit(filters), F.col("filter"))
    before = Window.partitionBy("part", "rank").orderBy("step")
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("documents").over(before)).alias("kept"),
        F.col("documents").alias("removed"), (F.element_at("fails", number) - F.col("documents")).alias("redundant"),
        F.element_at("alone", number).alias("unique_fails"), F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`removals_by_order` of the five filters over ``docs`` (doc_id, text, lang).

    ``labels`` (doc_id, quality, toxic) marks good and toxic documents; of rows
    that repeat a doc_id, any mark counts. A null text is empty, a null
    language is the part ''. Equal texts belong to the smallest doc_id, and all
    others repeat it; a row without doc_id comes last. Rows that repeat the
    smallest doc_id too are all first, unless they differ in language: then the
    smallest language is. Other columns are ignored, and an empty table gives an
    empty result.
    """
    return removals_by_order(failure_masks(docs, labels))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all ``documents``, marked by ``labels``."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
