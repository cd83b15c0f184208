"""Column expressions that turn one raw archive line into event fields.

Everything here is a built-in Spark expression, so parsing runs inside the JVM
with whole-stage code generation around it. A line is valid when its whole text is
one JSON document; it is parsed with ``try_parse_json`` (duplicate keys allowed,
the last one wins) twice, wrapped as ``{"x": <line>}`` and as ``[<line>]``. Text
after the document breaks at least one of the two wrappers, which is how trailing
garbage such as ``}x``, ``},`` or ``} {}`` is told apart from a clean line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast import schemas

# Event types the jobs keep, compared case-sensitively.
KEPT_EVENT_TYPES = ("WatchEvent", "ForkEvent", "PushEvent", "PullRequestEvent", "IssuesEvent", "CreateEvent")

# Which event type each daily count counts. CreateEvent is kept but counted nowhere.
COUNTED_EVENT_TYPES = {
    "stars": "WatchEvent",
    "forks": "ForkEvent",
    "pushes": "PushEvent",
    "prs": "PullRequestEvent",
    "issues": "IssuesEvent",
}

# Archive file names: YYYY-MM-DD-H.json.gz with an unpadded hour 0-23.
FILE_NAME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})-(\d{1,2})\.json\.gz$"

# Setting under which try_parse_json keeps the last value of a repeated key.
ALLOW_DUPLICATE_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}

OUTCOMES = ("blank", "invalid_json", "not_object", "missing_key", "other_type", "kept")

# Keys an event line must carry (a JSON null still counts as present).
REQUIRED_PATHS = ("$.x.type", "$.x.repo.id", "$.x.repo.name", "$.x.actor.id", "$.x.created_at")


def file_date(file_name: Column) -> Column:
    """Archive day of a file name, as DATE (null for a name of another shape).

    One anchored pattern test, then fixed-position substrings: far cheaper per line than
    one regular-expression extraction per part.
    """
    return F.when(file_name.rlike(FILE_NAME_PATTERN), F.try_to_date(F.substring(file_name, 1, 10), "yyyy-MM-dd"))


def file_hour(file_name: Column) -> Column:
    """Archive hour (0-23) of a file name, as INT."""
    return F.when(file_name.rlike(FILE_NAME_PATTERN),
                  F.substring_index(F.substring(file_name, 12, 8), ".", 1).cast("int"))


def archive_file_name(date: Column, hour: Column) -> Column:
    """The file name an archive hour would have: YYYY-MM-DD-H.json.gz."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("-"), hour.cast("string"), F.lit(".json.gz"))


def wrapped_document(value: Column) -> Column:
    """The line parsed inside an object wrapper; the document itself is at ``$.x``."""
    return F.try_parse_json(F.concat(F.lit('{"x":'), value, F.lit("}")))


def is_single_document(value: Column, wrapped: Column) -> Column:
    """True when the whole line is exactly one JSON document (white space aside)."""
    as_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    return (wrapped.isNotNull() & as_array.isNotNull()
            & F.try_variant_get(as_array, "$[1]", "variant").isNull())


def is_blank(value: Column) -> Column:
    return value.rlike(r"^\s*$")


def is_object_text(value: Column) -> Column:
    """For a valid document: is it an object (first non-space character ``{``)."""
    return value.rlike(r"^[ \t\r\n]*\{")


def has_path(wrapped: Column, path: str) -> Column:
    """Key present at ``path``; an explicit JSON null counts as present."""
    return F.try_variant_get(wrapped, path, "variant").isNotNull()


def has_required_keys(wrapped: Column) -> Column:
    cond = None
    for path in REQUIRED_PATHS:
        c = has_path(wrapped, path)
        cond = c if cond is None else cond & c
    return cond


def _declared_types(schema: T.StructType, prefix: str = "$.x") -> dict[str, str]:
    """Path of every leaf of the declared raw-event schema, with its SQL type."""
    out = {}
    for f in schema.fields:
        path = f"{prefix}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.update(_declared_types(f.dataType, path))
        else:
            out[path] = f.dataType.simpleString()
    return out


# Leaf paths of the declared event schema inside the wrapper document, with their types.
EVENT_FIELD_TYPES = _declared_types(schemas.RAW_EVENT)


def field(wrapped: Column, path: str, type_name: str | None = None) -> Column:
    """A typed field of the wrapped document (type from the declared schema by default)."""
    return F.try_variant_get(wrapped, path, type_name or EVENT_FIELD_TYPES[path])


def string_event_id(wrapped: Column) -> Column:
    """The event's ``id`` when it is a JSON string, else null."""
    raw = F.try_variant_get(wrapped, "$.x.id", "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(wrapped, "$.x.id", "string"))


def line_outcome(value: Column, wrapped: Column, event_type: Column) -> Column:
    """What becomes of a line: one of OUTCOMES, decided in this order."""
    return (F.when(is_blank(value), "blank")
            .when(~is_single_document(value, wrapped), "invalid_json")
            .when(~is_object_text(value), "not_object")
            .when(~has_required_keys(wrapped), "missing_key")
            .when(event_type.isNull() | ~event_type.isin(*KEPT_EVENT_TYPES), "other_type")
            .otherwise("kept"))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start_seconds(date: Column, hour: Column) -> Column:
    """Epoch seconds at the start of an archive hour."""
    return F.unix_date(date).cast("long") * 86_400 + hour.cast("long") * 3_600
