"""Response documents to the ``responses`` table.

A response can be delivered several times: redelivered on a later page, or
first unsubmitted and later submitted.  One document is chosen per response id:
the one that counts as submitted, then the earliest fetch (``fetched_at``, then
``fetch_id``), then the first position in its page.  The choice is an aggregate
(``min_by``) so it combines map-side before the shuffle on response id; a
response delivered many times never gathers all its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.functions.values import wall_clock

ANSWER_STATES = ("absent", "null", "empty", "list")


def answers_state() -> F.Column:
    """'absent', 'null', 'empty' or 'list' for the document's ``answers`` member.

    A parsed document cannot tell an explicit ``null`` from a missing member, so
    only documents whose answers did not parse as a list look at the raw text's
    top-level keys.
    """
    answers = F.col("parsed.answers")
    return (F.when(answers.isNotNull(),
                   F.when(F.size(answers) == 0, F.lit("empty")).otherwise(F.lit("list")))
            .when(F.array_contains(F.json_object_keys("doc"), "answers"), F.lit("null"))
            .otherwise(F.lit("absent")))


def submission_state(scanned: DataFrame) -> DataFrame:
    """Valid documents with ``answers_state`` and ``submitted``.

    ``submitted`` is ``submitted_at`` as wall-clock time, but NULL when
    ``submitted_at`` is absent or ``answers`` is explicitly null: such a visit
    counts as abandoned.  Absent or empty answers keep the timestamp.
    """
    state = answers_state()
    submitted = F.when(state == "null", F.lit(None).cast("timestamp_ntz")) \
        .otherwise(wall_clock(F.col("parsed.submitted_at")))
    return (scanned.where("valid")
            .withColumn("answers_state", state)
            .withColumn("submitted", submitted))


def responses_submission_state(scanned: DataFrame) -> DataFrame:
    """(fetch_id, pos, response_id, answers_state, submitted) per valid document."""
    return submission_state(scanned).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"),
        F.col("parsed.response_id").alias("response_id"), "answers_state", "submitted")


def prepared_documents(scanned: DataFrame) -> DataFrame:
    """Valid documents reduced to the members the warehouse keeps."""
    return submission_state(scanned).select(
        F.col("parsed.response_id").alias("response_id"), "form", "completed", "since",
        "fetched_at", "fetch_id", F.col("pos").cast("int").alias("pos"),
        F.col("parsed.metadata.network_id").alias("ip_address"),
        wall_clock(F.col("parsed.landed_at")).alias("landed"), "submitted",
        wall_clock(F.col("parsed.submitted_at")).alias("submitted_as_sent"),
        F.col("parsed.metadata.user_agent").alias("agent"),
        F.col("parsed.metadata.referer").alias("referer"),
        F.col("parsed.hidden").alias("hidden"),
        F.col("parsed.answers").alias("answers"))


def choice_order() -> F.Column:
    """Smaller is preferred: submitted first, then earliest fetch, then page position."""
    return F.struct(F.col("submitted").isNull().alias("unsubmitted"), "fetched_at",
                    "fetch_id", "pos")


RESPONSE_COLUMNS = ["form", "ip_address", "landed", "submitted", "agent", "referer"]


def choose_documents(prepared: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One prepared document per response id, with ``copies`` = documents seen.

    ``keep`` limits the carried columns (the choice order columns always
    come along); carrying only what the caller needs keeps the shuffle narrow.
    """
    order_cols = ["submitted", "fetched_at", "fetch_id", "pos"]
    value_cols = [c for c in prepared.columns if c != "response_id"
                  and (keep is None or c in keep or c in order_cols)]
    chosen = (prepared.groupBy("response_id")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min_by(F.struct(*value_cols), choice_order()).alias("d")))
    return chosen.select("response_id", "copies", "d.*")


def responses_table(chosen: DataFrame) -> DataFrame:
    """The ``responses`` table columns of chosen documents."""
    return chosen.select(F.col("response_id").alias("id"), "form", "ip_address", "landed",
                         "submitted", "agent", "referer")


def responses_flatten(scanned: DataFrame) -> DataFrame:
    """The ``responses`` table: one row per response id over all valid documents."""
    return responses_table(choose_documents(prepared_documents(scanned), RESPONSE_COLUMNS))


def dedupe_responses(scanned: DataFrame) -> DataFrame:
    """Per response id: copies delivered and the chosen document's fetch, position
    and submitted state."""
    chosen = choose_documents(prepared_documents(scanned), [])
    return chosen.select("response_id", "copies", "fetch_id", "pos", "submitted")


def late_arrivals(scanned: DataFrame) -> DataFrame:
    """Documents that landed behind the bound their page was requested with.

    A page polled ``since`` a cursor should only hold newer responses; a
    submitted one (completed page) submitted before ``since`` or an unsubmitted
    one landed before it arrived late, and an incremental sync starting from
    that cursor misses it until a full read.  ``lag_seconds`` is ``since``
    minus that time, in whole seconds.
    """
    docs = submission_state(scanned.where(F.col("since").isNotNull()))
    at = F.when(F.col("completed"), F.col("submitted")).otherwise(
        wall_clock(F.col("parsed.landed_at")))
    return (docs.withColumn("_at", at)
            .where(F.col("_at") < F.col("since"))
            .select("fetch_id", F.col("pos").cast("int").alias("pos"),
                    F.col("parsed.response_id").alias("response_id"),
                    F.timestamp_diff("SECOND", F.col("_at"), F.col("since")).alias("lag_seconds")))
