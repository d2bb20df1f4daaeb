"""How the order of quality filters changes what each of them removes.

Five filters can be applied in 120 orders.  A document's failed filters decide
at which step it goes, and the orders in which it goes at one step form runs in
lexicographic order.  So a document counts only at the ends of those runs, and
running sums over the ranks give the totals of all orders at once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formlake.llm.shared import read_documents, staged

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKUP = r"[#$%&*|]"


def order_rank(order: str) -> int:
    """Place of the first order that starts with ``order``, from its Lehmer code."""
    return sum(sum(later < letter for later in FILTERS if later not in order[:k])
               * factorial(len(FILTERS) - 1 - k) for k, letter in enumerate(order))


def removal_ends() -> list[tuple[int, int, int, int]]:
    """(failed filters as bits, step, rank, +1 or -1) at the ends of all runs.

    Orders that begin with the same letters are neighbours.  A document goes at
    step s in those whose first s - 1 filters it passes and whose next it fails.
    """
    ends = []
    for step in range(1, len(FILTERS) + 1):
        run = factorial(len(FILTERS) - step)
        for start in permutations(FILTERS, step):
            first = order_rank("".join(start))
            passed, failed = (sum(1 << FILTERS.index(f) for f in part) for part in (start[:-1], start[-1:]))
            ends += [(mask, step, rank, sign) for mask in range(1 << len(FILTERS))
                     if mask & failed and not mask & passed
                     for rank, sign in ((first, 1), (first + run, -1))]
    return ends


def failed_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails, A being the lowest."""
    spaced = F.translate(text, "\t\n\x0b\f\r", "     ")
    words = F.array_remove(F.split(spaced, " "), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return F.transform(F.array(words), lambda w: (
        F.when(F.size(w) < MIN_WORDS, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(w)) < MIN_DISTINCT_PERCENT * F.size(w), 2).otherwise(0)
        + F.when(100 * capitals > MAX_CAPITAL_PERCENT * F.length(text), 4).otherwise(0)
        + F.when(text.rlike(MARKUP), 8).otherwise(0)))[0]


def documents_by_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents, good ones and toxic ones per ``part`` and failed filters.

    A text is a copy (filter E) if a document with a smaller id has the same.
    The smallest id per text is aggregated before the shuffle, and copies are
    told apart by text and id together, so a text with very many copies is
    spread over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    judged = staged(docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_id"), failed_filters(text).alias("failed")), "failed-filters")
    firsts = (judged.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("first", F.lit(True)))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (judged.join(firsts, ["text_id", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))
            .agg(F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"),
                 F.count_if("toxic").alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters and step, zeros included.

    ``kept`` counts what is left after the step, ``removed`` what goes there,
    ``redundant`` what its filter would also have removed but an earlier one
    did, ``unique_fails`` what only its filter fails, ``good_lost`` and
    ``toxic_lost`` the labelled documents removed there, ``shapley`` what its
    filter removes over all orders.

    Null texts are empty ones, a null source is the part ``''``, a document
    without an id is never a copy, repeated rows of one id are counted each and
    are no copies of one another, and repeated labels count as set if any of
    them is.  No documents give no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    counts = staged(documents_by_failures(docs, labels), "failure-counts")
    ends = spark.createDataFrame(removal_ends(), "failed int, step int, rank int, sign int")
    changes = (counts.join(F.broadcast(ends), "failed").groupBy("part", "step", "rank")
               .agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("docs", "good", "toxic")]))

    bits = [1 << k for k in range(len(FILTERS))]
    totals = counts.groupBy("part").agg(
        F.sum("docs").alias("total"),
        F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(b) != 0, F.col("docs")).otherwise(0))
                  for b in bits]).alias("fails"),
        F.array(*[F.sum(F.when(F.col("failed") == b, F.col("docs")).otherwise(0))
                  for b in bits]).alias("only"))
    orders = [(rank, "".join(order)) for rank, order in enumerate(permutations(FILTERS))]
    steps = (totals.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .join(F.broadcast(spark.createDataFrame(orders, "rank int, filter_order string")), "rank")
             .withColumn("letter", F.instr(F.lit(FILTERS), F.col("filter_order").substr(F.col("step"), F.lit(1)))))

    along_ranks = Window.partitionBy("part", "step").orderBy("rank")
    sums = steps.join(changes, ["part", "step", "rank"], "left").select(
        *steps.columns, *[F.sum(F.coalesce(c, F.lit(0))).over(along_ranks).alias(c)
                          for c in ("docs", "good", "toxic")])
    return sums.select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("docs").over(Window.partitionBy("part", "rank").orderBy("step"))).alias("kept"),
        F.col("docs").alias("removed"),
        (F.get("fails", F.col("letter") - 1) - F.col("docs")).alias("redundant"),
        F.get("only", F.col("letter") - 1).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "letter")).alias("shapley"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the five filters over all documents, per source."""
    return audit_filters(read_documents(spark, tables_dir),
                         spark.read.parquet(f"{tables_dir}/labels.parquet"))


# The same result in DuckDB's dialect, every order and step evaluated by itself.
FILTER_ORDERS_SQL = r"""
WITH firsts AS (
    SELECT coalesce(text, '') AS body, min(doc_id) AS first_id FROM documents GROUP BY 1
), marks AS (
    SELECT doc_id, max(quality = 1) AS good, max(toxic = 1) AS toxic FROM labels GROUP BY 1
), worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic, {
        'A': len(words) < 50,
        'B': 100 * len(list_distinct(words)) < 65 * len(words),
        'C': 100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 5 * length(body),
        'D': regexp_matches(body, '[#$%&*|]'),
        'E': coalesce(doc_id > first_id, false)} AS f
    FROM worded JOIN firsts USING (body) LEFT JOIN marks USING (doc_id)
), counted AS (
    SELECT part, f, count(*) AS docs, count_if(good) AS good, count_if(toxic) AS toxic
    FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), outcomes AS (
    SELECT part, filter_order, step, filter_order[step] AS letter, docs, good, toxic,
           list_filter(['A', 'B', 'C', 'D', 'E'], lambda x: CASE x WHEN 'A' THEN f.A WHEN 'B' THEN f.B
               WHEN 'C' THEN f.C WHEN 'D' THEN f.D ELSE f.E END) AS failed
    FROM counted, orders, range(1, 6) AS steps(step)
), placed AS (
    SELECT *, list_contains(failed, letter) AS fails,
           len(list_filter(failed, lambda x: instr(filter_order, x) < step)) > 0 AS gone
    FROM outcomes
), summed AS (
    SELECT part, filter_order, step, letter,
           coalesce(sum(docs) FILTER (NOT fails AND NOT gone), 0)::BIGINT AS kept,
           coalesce(sum(docs) FILTER (fails AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(docs) FILTER (fails AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(docs) FILTER (failed = [letter]), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (fails AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (fails AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM placed GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM summed
"""
