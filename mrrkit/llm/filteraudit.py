"""How text filters interact: what each removes in every order in which they can be applied."""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.plans.lineage import materialize

_BLANKS = r"[\x20\x09-\x0D]+"

#: Every prefix of every order, one filter longer at each level, with what becomes of each combination of failures.
#: A level drops, of the documents in a cell, those that fail its filter and no filter applied before.
WALK_SQL = """
WITH RECURSIVE walk (prefix, letter, applied, step, mask, removed, redundant, kept) AS (
    SELECT '', '', 0, 0, mask, FALSE, FALSE, TRUE FROM {masks}
    UNION ALL
    SELECT
        concat(walk.prefix, filters.letter),
        filters.letter,
        walk.applied | filters.bit,
        walk.step + 1,
        walk.mask,
        walk.mask & filters.bit != 0 AND walk.mask & walk.applied = 0,
        walk.mask & filters.bit != 0 AND walk.mask & walk.applied != 0,
        walk.mask & (walk.applied | filters.bit) = 0
    FROM walk JOIN {filters} AS filters ON walk.applied & filters.bit = 0
)
SELECT * FROM walk WHERE step > 0
"""


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and, by filter, whether each whole text fails it (null texts are empty).

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 %
    of the characters are A-Z. D: holds one of ``#$%&*|``. E: equal to the text
    of a smaller doc_id. Rows without a doc_id never fail E, nor do repeats of a
    row.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _BLANKS), lambda word: word != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    # Found once: reading a text again for each use would cost most of the time.
    found = materialize(
        docs.select("doc_id", "lang", text.alias("text"), words.alias("words")).select(
            "doc_id",
            "lang",
            F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
            (F.size("words") < 100).alias("A"),
            (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
            (100 * capitals > 10 * F.length("text")).alias("C"),
            F.col("text").rlike(r"[#$%&*|]").alias("D"),
        ),
        "failures",
    )
    # One row for each text, matched by its own doc_id: no task gets all copies of a text.
    firsts = found.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first")).filter("first IS NOT NULL")
    marked = found.join(firsts, F.expr("doc_id = first AND digest = of"), "left")
    return marked.select("doc_id", "lang", *"ABCD", F.expr("doc_id IS NOT NULL AND first IS NULL").alias("E"))


def audit_orders(failures: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every step of every order of ``filters``, in each ``part`` of the documents.

    ``failures`` has a row per document with a boolean column for each filter,
    named by one letter, which says whether the document fails it, and a boolean
    column for each of ``marks``; null counts as false. Returns one row per
    part, order and step with the long columns

    * ``kept``: documents left after the step,
    * ``removed``: those that the step removes, and ``<mark>_removed`` those of them with the mark,
    * ``redundant``: those that fail its filter but went before,
    * ``unique_fails``: those that fail its filter only,
    * ``shapley``: what its filter removes, added up over all orders.

    Null is a part of its own and an empty table gives no rows. The number of
    orders grows with the factorial of the number of filters, up to six of which are taken.

    Documents are first counted by the combination of filters that they fail.
    A recursive query then extends each prefix of an order by each unused
    filter and joins these cells, so its work doesn't depend on how
    many documents or parts there are.
    """
    if not 0 < len(set(filters)) == len(filters) <= 6 or any(len(letter) != 1 for letter in filters):
        raise ValueError("filters: one to six different letters")
    spark = failures.sparkSession
    bits = {letter: 1 << i for i, letter in enumerate(filters)}
    mask = sum((F.when(F.col(letter), bit).otherwise(0) for letter, bit in bits.items()), F.lit(0))
    cells = materialize(
        failures.groupBy(F.col(part).alias("part"), mask.alias("cell")).agg(
            F.count("*").alias("n"), *(F.count_if(F.col(mark)).alias(mark) for mark in marks)
        ),
        "cells",
    )
    walk = spark.sql(
        WALK_SQL, masks=cells.select(F.col("cell").alias("mask")).distinct(), filters=spark.createDataFrame(list(bits.items()), "letter string, bit int")
    )

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    removed = F.col("removed")
    only = F.col("mask") == F.element_at(F.create_map(*(F.lit(x) for pair in bits.items() for x in pair)), F.col("letter"))
    steps = (
        cells.join(walk, F.col("cell") == F.col("mask"))
        .groupBy("part", "prefix", "letter", "step")
        .agg(
            total(F.col("kept")).alias("kept"),
            total(removed).alias("removed"),
            total(F.col("redundant")).alias("redundant"),
            total(only).alias("unique_fails"),
            *(total(removed, mark).alias(f"{mark}_removed") for mark in marks),
        )
    )
    steps = materialize(steps, "steps")
    # A prefix begins as many orders as there are ways to arrange the filters that it leaves out.
    orders_with = F.element_at(F.array(*(F.lit(factorial(len(filters) - n)) for n in range(1, len(filters) + 1))), F.col("step"))
    shapley = steps.groupBy(F.col("part").alias("of"), F.col("letter").alias("by")).agg(
        F.sum(F.col("removed") * orders_with).alias("shapley")
    )
    orders = steps.filter(F.col("step") == len(filters)).select(F.col("part").alias("whole"), F.col("prefix").alias("filter_order"))
    begins = F.col("prefix") == F.col("filter_order").substr(F.lit(1), F.col("step"))
    return (
        steps.join(shapley, F.col("part").eqNullSafe(F.col("of")) & (F.col("letter") == F.col("by")))
        .join(orders, F.col("part").eqNullSafe(F.col("whole")) & begins)
        .select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
            *(f"{mark}_removed" for mark in marks), "shapley",
        )
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_orders` of the filters of :func:`text_failures` by language, with the good and toxic documents lost.

    ``labels`` (doc_id, quality, toxic) tells good documents (quality 1) and
    toxic ones (toxic 1). A document with several labels has a mark if any of them
    gives it; one without labels has none. A null language is the part ``''``.
    """
    marks = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    failures = text_failures(docs).withColumn("lang", F.coalesce("lang", F.lit("")))
    return audit_orders(failures.join(marks, F.col("doc_id") == F.col("labelled"), "left"), "ABCDE", "lang", ("good", "toxic"))
