"""Raw JSON request bodies: readability, shape and typed fields.

Bodies are parsed with Spark's JSON functions, fields first as text, then converted with
the service's rules: numbers may come as numeric strings; a horizon must be a whole number
(``7``, ``7.0`` or ``"7"``) and defaults to 7 only when the key is absent, an explicit
``null`` failing; a date must be a ``yyyy-MM-dd`` string naming a real day. Keys are
case-sensitive and unknown keys are ignored. Member checks of a batch run inside the array
with higher-order functions, so a payload is judged without exploding and regrouping it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import is_json
from gridcast.settings import (BATCH_ROUTE, DEFAULT_HORIZON, DEFAULT_RESOLUTION, GRID_ROUTE,
                               HORIZON_MAX, HORIZON_MIN, LAT_MAX, LAT_MIN, LON_MAX, LON_MIN,
                               MAX_BATCH, POINT_ROUTES, RESOLUTION_MAX, RESOLUTION_MIN)

POINT_TEXT = "latitude STRING, longitude STRING, prediction_date STRING, horizon_days STRING"
BODY_TEXT = ("latitude STRING, longitude STRING, prediction_date STRING, horizon_days STRING, "
             "grid_resolution STRING, requests ARRAY<STRING>")
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The opening quote of a string that starts like an object, white space and brace escaped or not.
# A closing quote is never followed by these, and a quote within a string has a backslash before it.
_OBJECT_IN_STRING = r'(?<!\\)"(?=(?:\s|\\[nrt]|\\u00(?:09|0[aAdD]|20))*(?:\{|\\u007[bB]))'


def is_readable(body: Column) -> Column:
    """True when the body is one JSON value, surrounding white space allowed.

    A byte-order mark or a NULL body is unreadable.
    """
    return is_json(body)


def parse_double(text: Column) -> Column:
    """A JSON number or numeric string as a double; anything else NULL."""
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """A whole number (7, 7.0 or "7") as an int; fractions, booleans and NULL give NULL."""
    d = parse_double(text)
    whole = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(2.0 ** 31)) & (d == F.floor(d))
    return F.when(whole, d.cast("int"))


def parse_date(text: Column) -> Column:
    """A yyyy-MM-dd string naming a real day, else NULL."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parsed(item: Column, fields: str = POINT_TEXT) -> Column:
    """Parse once: the text's top-level keys (NULL unless it is an object) and its fields as text.

    Typed values are derived from this struct, so each JSON text is parsed a single time
    however many fields are read from it.
    """
    return F.struct(F.json_object_keys(item).alias("keys"), F.from_json(item, fields).alias("p"))


def _given(s: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(s["keys"], F.lit(key)), F.lit(False))


def point_typed(s: Column) -> Column:
    """Typed point fields plus ``errors``, the fields that are missing or fail, from ``parsed``."""
    p = s["p"]
    lat, lon = parse_double(p["latitude"]), parse_double(p["longitude"])
    date = parse_date(p["prediction_date"])
    horizon = F.when(_given(s, "horizon_days"), parse_whole(p["horizon_days"])).otherwise(F.lit(DEFAULT_HORIZON))
    obj = s["keys"].isNotNull()
    errors = F.array_compact(F.array(
        F.when(~obj, F.lit("not an object")),
        F.when(obj & lat.isNull(), F.lit("latitude")),
        F.when(obj & lon.isNull(), F.lit("longitude")),
        F.when(obj & date.isNull(), F.lit("prediction_date")),
        F.when(obj & horizon.isNull(), F.lit("horizon_days")),
    ))
    return F.struct(lat.alias("latitude"), lon.alias("longitude"), date.alias("prediction_date"),
                    horizon.cast("int").alias("horizon_days"), errors.alias("errors"))


def grid_typed(s: Column) -> Column:
    p = s["p"]
    date = parse_date(p["prediction_date"])
    horizon = F.when(_given(s, "horizon_days"), parse_whole(p["horizon_days"])).otherwise(F.lit(DEFAULT_HORIZON))
    res = F.when(_given(s, "grid_resolution"), parse_whole(p["grid_resolution"])).otherwise(
        F.lit(DEFAULT_RESOLUTION))
    errors = F.array_compact(F.array(
        F.when(date.isNull(), F.lit("prediction_date")),
        F.when(horizon.isNull(), F.lit("horizon_days")),
        F.when(res.isNull(), F.lit("grid_resolution"))))
    return F.struct(date.alias("prediction_date"), horizon.cast("int").alias("horizon_days"),
                    res.cast("int").alias("grid_resolution"), errors.alias("errors"))


def _between(c: Column, lo, hi) -> Column:
    return F.coalesce(c.between(F.lit(lo), F.lit(hi)), F.lit(False))


def point_acceptable(f: Column) -> Column:
    """Parsed and valid: place inside the box, a date, horizon 1..30."""
    lat, lon = f["latitude"], f["longitude"]
    return ((F.size(f["errors"]) == 0) & ~F.isnan(lat) & ~F.isnan(lon)
            & _between(lat, LAT_MIN, LAT_MAX) & _between(lon, LON_MIN, LON_MAX)
            & _between(f["horizon_days"], HORIZON_MIN, HORIZON_MAX))


def grid_acceptable(f: Column) -> Column:
    return ((F.size(f["errors"]) == 0) & _between(f["horizon_days"], HORIZON_MIN, HORIZON_MAX)
            & _between(f["grid_resolution"], RESOLUTION_MIN, RESOLUTION_MAX))


def route_kind(route: Column) -> Column:
    return (F.when(route.isin(*POINT_ROUTES), F.lit("point"))
             .when(route == F.lit(BATCH_ROUTE), F.lit("batch"))
             .when(route == F.lit(GRID_ROUTE), F.lit("grid")))


def with_shape(payloads: DataFrame) -> DataFrame:
    """Add the route kind, readability, the parsed body and, for batches, the parsed members."""
    kind = route_kind(F.col("route"))
    body = F.col("body")
    # Members come out as text. One that is a string holding an object's text is no object.
    told_apart = F.when(kind == "batch", F.regexp_replace(body, _OBJECT_IN_STRING, '"string ')).otherwise(body)
    step = (payloads.withColumn("kind", kind)
            .withColumn("readable", is_readable(body))
            .withColumn("top", F.when(F.col("kind").isNotNull() & F.col("readable"), parsed(told_apart, BODY_TEXT))))
    parsed_members = F.transform(F.col("top.p.requests"), lambda member: parsed(member))
    return (step.withColumn("members_parsed", F.when(F.col("kind") == "batch", parsed_members))
                .withColumn("members", F.transform("members_parsed", point_typed))
                .withColumn("single", F.when(F.col("kind") == "point", point_typed(F.col("top"))))
                .withColumn("grid", F.when(F.col("kind") == "grid", grid_typed(F.col("top"))))
                .drop("members_parsed"))


def ingest(payloads: DataFrame) -> DataFrame:
    """Typed request rows of point and batch bodies, one per request, failures kept.

    A point body gives one row at pos 0; a batch one row per element at its index. A body
    that cannot be read, has the wrong shape or holds an empty batch gives one row with pos
    NULL and ``parse_ok`` false, so nothing is lost.
    """
    shaped = with_shape(payloads.where(route_kind(F.col("route")).isin("point", "batch")))
    obj = F.col("top.keys").isNotNull()
    reqs = F.col("members")
    picked = (F.when((F.col("kind") == "point") & obj, F.array(F.col("single")))
               .when((F.col("kind") == "batch") & obj & (F.size(reqs) > 0), reqs))
    shape_error = (F.when(~F.col("readable"), F.lit("unreadable body"))
                    .when(~obj, F.lit("body is not a JSON object"))
                    .when((F.col("kind") == "batch") & reqs.isNull(), F.lit("requests is not an array"))
                    .when(F.col("kind") == "batch", F.lit("empty batch")))
    rows = shaped.select("payload_id", shape_error.alias("shape_error"),
                         F.posexplode_outer(picked).alias("pos", "f"))
    errs = F.col("f.errors")
    parse_error = F.when(F.col("f").isNull(), F.col("shape_error")).when(
        F.size(errs) > 0, F.concat(F.lit("missing or bad: "), F.array_join(errs, ", ")))
    return rows.select(
        "payload_id", F.col("pos").cast("int").alias("pos"),
        F.col("f.latitude").alias("latitude"), F.col("f.longitude").alias("longitude"),
        F.col("f.prediction_date").alias("prediction_date"), F.col("f.horizon_days").alias("horizon_days"),
        parse_error.isNull().alias("parse_ok"), parse_error.alias("parse_error"))


def refusal_reason(max_batch: int = MAX_BATCH) -> Column:
    """First reason the service refuses a payload, NULL when accepted, over ``with_shape``."""
    kind, obj = F.col("kind"), F.col("top.keys").isNotNull()
    items = F.col("top.p.requests")
    bad_shape = F.when(kind == "batch", ~obj | items.isNull()).otherwise(~obj)
    fields_ok = (F.when(kind == "point", point_acceptable(F.col("single")))
                  .when(kind == "grid", grid_acceptable(F.col("grid")))
                  .otherwise(F.forall(F.col("members"), point_acceptable)))
    return (F.when(kind.isNull(), F.lit("unknown_route"))
             .when(~F.col("readable"), F.lit("unreadable"))
             .when(bad_shape, F.lit("bad_shape"))
             .when((kind == "batch") & ((F.size(items) == 0) | (F.size(items) > F.lit(max_batch))),
                   F.lit("bad_batch_size"))
             .when(~F.coalesce(fields_ok, F.lit(False)), F.lit("invalid_fields")))


def with_refusal(payloads: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """Add ``reason``: the first reason the service refuses a payload, NULL when accepted."""
    return (with_shape(payloads).withColumn("reason", refusal_reason(max_batch))
            .drop("readable", "top", "members", "single", "grid"))


def refused(payloads: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """Refused payloads with their first reason: payload_id, route, reason.

    Refused rows are kept by exploding a zero- or one-element array rather than by a filter
    on ``reason``: a filter would be pushed below the projection and re-evaluate the whole
    parse-and-check expression for every row.
    """
    checked = with_refusal(payloads, max_batch)
    keep = F.when(F.col("reason").isNotNull(), F.array(F.struct("payload_id", "route", "reason")))
    return checked.select(F.explode(keep).alias("r")).select("r.payload_id", "r.route", "r.reason")


def accepted(payloads: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """Accepted payloads with their kind and typed content: ``single`` (a point), ``members``
    (a batch) or ``grid``.

    Kept with a zero- or one-element explode, not a filter on the refusal reason, so the
    parse-and-check expression is not pushed below its projection and evaluated twice.
    """
    keep = F.when(F.col("reason").isNull(),
                  F.array(F.struct("payload_id", "kind", "single", "members", "grid")))
    return judged(payloads, max_batch).select(F.explode(keep).alias("a")).select("a.*")


def judged(payloads: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """Every payload with its kind, its typed content and the reason it is refused for, if it is."""
    return (with_shape(payloads).withColumn("reason", refusal_reason(max_batch))
            .select("payload_id", "route", "kind", "single", "members", "grid", "reason"))


def unreadable_flag(body: Column) -> Column:
    return ~is_readable(body)
