"""Archive lines to events: validation, the silver table and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions import events as ev

SILVER_COLUMNS = ["line_id", "event_type", "repo_id", "repo_name", "actor_id", "created_at", "date", "hour"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every archive line with its outcome and, where parsable, its event fields.

    Adds: date, hour (of the archive file), outcome (see ``ev.OUTCOMES``), event_type,
    repo_id, repo_name, actor_id, created_at and event_id (the ``id`` when it is a string).

    Each line is parsed once. The fields are produced by a generator (``inline``) over
    the parsed document, and a filter on generated columns cannot be pushed beneath it:
    without that barrier the optimizer would copy the whole parse into every later filter
    on ``outcome`` and run it twice, before any repartition of the input.
    """
    spark = lines.sparkSession
    # Kept on for the session, not just while this plan is built: Spark may rebuild the
    # parse expression when it re-analyses a plan (a self-join, a streaming batch), and it
    # reads the setting again at that moment.
    for key, value in ev.ALLOW_DUPLICATE_KEYS.items():
        spark.conf.set(key, value)
    parsed = lines.select(
        *lines.columns,
        ev.file_date(F.col("file_name")).alias("date"),
        ev.file_hour(F.col("file_name")).alias("hour"),
        ev.wrapped_document(F.col("value")).alias("_doc"),
    )
    doc = F.col("_doc")
    event_type = ev.field(doc, "$.x.type")
    fields = F.struct(
        ev.line_outcome(F.col("value"), doc, event_type).alias("outcome"),
        event_type.alias("event_type"),
        ev.field(doc, "$.x.repo.id").alias("repo_id"),
        ev.field(doc, "$.x.repo.name").alias("repo_name"),
        ev.field(doc, "$.x.actor.id").alias("actor_id"),
        F.try_to_timestamp(ev.field(doc, "$.x.created_at")).alias("created_at"),
        ev.string_event_id(doc).alias("event_id"),
    )
    out = parsed.select(*lines.columns, "date", "hour", F.inline(F.array(fields)))
    return out


def silver_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "kept").select(*SILVER_COLUMNS)


def silver_events(lines: DataFrame) -> DataFrame:
    """Validated events of the six kept types, one row per kept line (repeats included)."""
    return silver_from_classified(classify_lines(lines))


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    bad = F.col("outcome").isin("invalid_json", "not_object", "missing_key")
    return classified.where(bad).select("line_id", "file_name", F.col("outcome").alias("reason"), "value")


def bad_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot become events, with the reason; blank and off-type lines are not here."""
    return quarantine_from_classified(classify_lines(lines))
