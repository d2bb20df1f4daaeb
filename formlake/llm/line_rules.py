"""Line-first quality rules, written with built-in functions only.

Each line is judged alone: does it read like sentences, is it navigation, is it
boilerplate?  Failing lines are removed, and a document that loses too much of
its text this way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.shared import let, read_documents

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.3
# A line of this many characters or more must have a sentence mark.
LONG_LINE = 80
SENTENCE_MARK = r"[.!?…。！？।॥؟۔]"
# Doubled marks and symbols glued to words, counted against the line's length.
STRAY_MARKS = r"[!?]{2,}|[#*$%&<>=_~^{}\\]{2,}"
MARKS_PER_CHARACTERS = 50
# Menu separators, as in "Home | News | Contact".
SEPARATOR = r"[|·•»›>]"
MIN_SEPARATORS = 3
SEPARATORS_PER_CHARACTERS = 40
BOILERPLATE = (r"(?i)\b(all rights reserved|licensed under|terms of (use|service)|privacy policy"
               r"|cookie policy|accept (all )?cookies|enable javascript|copyright \(c\)"
               r"|subscribe to our newsletter|spdx-license-identifier)")

# A phrase speaks for so many characters around it, so one mention does not condemn a long line.
BOILERPLATE_CHARACTERS = 200


def line_fails(line: Column) -> Column:
    """True for a line that the punctuation, navigation or boilerplate rule rejects."""
    length = F.length(line)
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    return ((F.regexp_count(line, F.lit(STRAY_MARKS)) * MARKS_PER_CHARACTERS > length)
            | ((separators >= MIN_SEPARATORS) & (separators * SEPARATORS_PER_CHARACTERS > length))
            | ((length >= LONG_LINE) & ~line.rlike(SENTENCE_MARK))
            | (line.rlike(BOILERPLATE)
               & (F.regexp_count(line, F.lit(BOILERPLATE)) * BOILERPLATE_CHARACTERS > length)))


def repeated_words(words: Column) -> Column:
    """Words covered by a window of three words that occurs twice or more.

    Windows compare by 64-bit hash.  Most texts have no repeated window, which
    one pass over the hashes shows; only the others are sorted.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda o: F.filter(o, lambda x, k: (
            (k > 0) & (F.get(o, k - 1)["h"] == x["h"])) | F.coalesce(
                F.get(o, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(
                F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    hashes = let(words, lambda w: F.transform(
        F.slice(w, 3, F.greatest(F.size(w), F.lit(3))),
        lambda third, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), third)))
    return let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def apply_line_rules(docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``lost_share``, ``kept`` and
    ``clean_text`` to ``doc_id``.  A null or empty text has no words, fails the
    base rules and is not kept.  Repeated rows are judged one by one; other
    columns are ignored.  Everything happens within a row, without a shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", text.alias("_text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHARACTER)).alias("_lines"))
    counted = split.select(
        "doc_id", "_lines",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("_lines", lambda x: ~line_fails(x)), "\n").alias("clean_text"))
    whole = F.length(F.array_join("_lines", "\n"))
    lost = F.when(whole > 0, 1 - F.length("clean_text") / whole).otherwise(0.0)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (counted.withColumn("base_failed", base_failed).withColumn("lost_share", lost)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share))
            .drop("_lines"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the line rules on every document."""
    return apply_line_rules(read_documents(spark, tables_dir)).drop("clean_text")
