"""Self-describing JSON envelopes: encoding, validation, routing and alerts.

A message is ``{"schema": {"fields": [...]}, "payload": {...}}`` and carries
its own field list, in Avro style (``name``, union ``type``) or Connect style
(``field``, ``optional``, logical ``name``). Validation checks each message
against its own list with Spark's variant type and higher-order functions, so
it stays in the JVM: one parse to a variant for structure and JSON types, and
one parse of the payload to a map of raw texts, which is the only way to tell
the integer ``1`` from ``1.0`` (both are the same variant number).

Fields are visited in list order and the first failure wins: presence, then
null and type, then the value rules of ``price`` and ``event_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.arrays import let as _let
from clickwise.functions.events import EVENT_TYPES
from clickwise.operators.bronze import EVENT_TYPE_REASON, PRICE_REASON
from clickwise.schemas import EVENT_COLUMNS

SCHEMA_ERROR = "SCHEMA_VALIDATION_ERROR"
PROCESSING_ERROR = "PROCESSING_ERROR"
PROCESSING_MESSAGE = "Processing error"
DEBEZIUM_TIME = "io.debezium.time"
ZONED = "io.debezium.time.ZonedTimestamp"
EPOCH_TYPES = ["io.debezium.time.MicroTimestamp", "io.debezium.time.Timestamp"]

# Text accepted as a zoned timestamp: T separator with a final Z, or a space
# separator with a numeric offset; the fraction is optional.
ZONED_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z|"
              r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
              r"(Z|[+-][0-9]{2}:?[0-9]{2})\z")
NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
INTEGER_TEXT = r"^-?[0-9]+\z"

# Avro-style field list of the raw topic, in payload order.
RAW_TOPIC_SCHEMA = (
    '{"type": "struct", "fields": ['
    '{"name": "event_time", "type": "string"}, '
    '{"name": "event_type", "type": "string"}, '
    '{"name": "product_id", "type": "long"}, '
    '{"name": "category_id", "type": "long"}, '
    '{"name": "category_code", "type": ["null", "string"], "default": null}, '
    '{"name": "brand", "type": ["null", "string"], "default": null}, '
    '{"name": "price", "type": "double"}, '
    '{"name": "user_id", "type": "long"}, '
    '{"name": "user_session", "type": "string"}]}'
)
# Connect-style field list of the change topic.
CHANGE_TOPIC_SCHEMA = (
    '{"type": "struct", "fields": ['
    '{"field": "event_time", "type": "string", "optional": false, '
    '"name": "io.debezium.time.ZonedTimestamp"}, '
    '{"field": "event_type", "type": "string", "optional": true}, '
    '{"field": "product_id", "type": "int64", "optional": true}, '
    '{"field": "category_id", "type": "int64", "optional": true}, '
    '{"field": "category_code", "type": "string", "optional": true}, '
    '{"field": "brand", "type": "string", "optional": true}, '
    '{"field": "price", "type": "double", "optional": true}, '
    '{"field": "user_id", "type": "int64", "optional": true}, '
    '{"field": "user_session", "type": "string", "optional": true}], '
    '"optional": false, "name": "ecommerce.events.Value"}'
)


def to_envelope(df: DataFrame, schema_json: str = RAW_TOPIC_SCHEMA,
                columns: list[str] | None = None) -> DataFrame:
    """Encode each row as ``{schema, payload}`` JSON text in ``value``.

    The field list is a constant; the payload keeps null fields as JSON null.
    """
    columns = columns or EVENT_COLUMNS
    payload = F.to_json(F.struct(*[F.col(c) for c in columns]),
                        {"ignoreNullFields": "false"})
    return df.select(F.concat(F.lit('{"schema": '), F.lit(schema_json),
                              F.lit(', "payload": '), payload, F.lit("}")).alias("value"))


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_variant_type(v).startswith("OBJECT"), F.lit(False))


def parse_envelope(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_doc`` (variant), ``_payload`` (key -> variant), ``_payload_text``
    (key -> raw text), ``_fields`` (array of variants) and ``_is_envelope``."""
    doc = F.try_parse_json(F.col(value))
    fields = F.try_variant_get(doc, "$.schema.fields", "array<variant>")
    is_envelope = (_is_object(doc) & _is_object(F.try_variant_get(doc, "$.schema", "variant"))
                   & _is_object(F.try_variant_get(doc, "$.payload", "variant"))
                   & fields.isNotNull())
    return (df.withColumn("_doc", doc)
              .withColumn("_fields", fields)
              .withColumn("_is_envelope", is_envelope)
              .withColumn("_payload", F.try_variant_get(F.col("_doc"), "$.payload",
                                                        "map<string,variant>"))
              .withColumn("_payload_text",
                          F.from_json(F.col(value), "struct<payload: map<string,string>>",
                                      {"mode": "PERMISSIVE"})["payload"]))


def _field_failure(field: Column, payload: Column, payload_text: Column) -> Column:
    """First failure of one field as ``S:<message>`` or ``P:<message>``, or null."""
    keys = F.struct(F.try_variant_get(field, "$.field", "string").alias("fk"),
                    F.try_variant_get(field, "$.name", "string").alias("nk"),
                    F.try_variant_get(field, "$.optional", "boolean").alias("opt"),
                    F.try_variant_get(field, "$.type", "variant").alias("decl"))

    def declared(k: Column) -> Column:
        return F.struct(
            F.coalesce(F.nullif(k["fk"], F.lit("")), k["nk"], F.lit("None")).alias("name"),
            F.coalesce(k["opt"], F.lit(False)).alias("optional"),
            F.coalesce(k["nk"], F.lit("")).alias("logical"),
            F.try_variant_get(k["decl"], "$", "string").alias("plain"),
            F.try_variant_get(k["decl"], "$", "array<string>").alias("union"),
            F.coalesce(F.schema_of_variant(k["decl"]).startswith("ARRAY"),
                       F.lit(False)).alias("is_union"))

    def looked_up(d: Column) -> Column:
        first_member = F.coalesce(F.get(F.filter(d["union"], lambda t: t != F.lit("null")), 0),
                                  F.get(d["union"], 0))
        return F.struct(
            d["name"].alias("name"),
            (F.when(d["logical"].startswith(DEBEZIUM_TIME), d["logical"])
             .when(d["is_union"], first_member).otherwise(d["plain"])).alias("ftype"),
            d["optional"].alias("optional"),
            F.when(d["is_union"], F.coalesce(F.array_contains(d["union"], F.lit("null")),
                                             F.lit(False))).otherwise(d["optional"]).alias("null_ok"),
            F.map_contains_key(payload, d["name"]).alias("present"),
            F.element_at(payload, d["name"]).alias("value"),
            F.element_at(payload_text, d["name"]).alias("raw"))

    def typed(v: Column) -> Column:
        return F.struct(
            v["name"].alias("name"), v["ftype"].alias("ftype"), v["optional"].alias("optional"),
            v["null_ok"].alias("null_ok"), v["present"].alias("present"), v["raw"].alias("raw"),
            F.schema_of_variant(v["value"]).alias("vtype"),
            F.try_variant_get(v["value"], "$", "double").alias("num"),
            F.try_variant_get(v["value"], "$", "string").alias("text"))

    return _let(keys, lambda k: _let(declared(k), lambda d: _let(
        looked_up(d), lambda v: _let(typed(v), _check))))


def _check(x: Column) -> Column:
    """Presence, null, type and value rules of one bound field."""
    fname, ftype, vtype, text = x["name"], x["ftype"], x["vtype"], x["text"]
    is_bool = vtype == F.lit("BOOLEAN")
    is_number = vtype.rlike(NUMBER_TYPES)
    is_string = vtype == F.lit("STRING")
    is_integer = is_bool | (is_number & x["raw"].rlike(INTEGER_TEXT))
    zoned_ok = (is_string & text.rlike(ZONED_TEXT)
                & F.try_to_timestamp(F.regexp_replace(F.substring(text, 1, 19), "T", " "),
                                     F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())
    type_ok = (F.when(ftype == F.lit("string"), is_string)
               .when(ftype.isin("int64", "long"), is_integer)
               .when(ftype == F.lit("double"), is_number | is_bool)
               .when(ftype == F.lit("boolean"), is_bool)
               .when(ftype.isin(*EPOCH_TYPES), is_integer & (x["num"] >= 0))
               .when(ftype == F.lit(ZONED), zoned_ok)
               .otherwise(F.lit(True)))
    is_null = vtype == F.lit("VOID")
    price_check = (F.when(~(is_number | is_bool), F.lit("P:" + PROCESSING_MESSAGE))
                   .when(~(x["num"] > 0), F.lit("S:" + PRICE_REASON)))
    type_check = F.when(~(is_string & text.isin(*EVENT_TYPES)), F.lit("S:" + EVENT_TYPE_REASON))
    value_check = (F.when(fname == F.lit("price"), price_check)
                   .when(fname == F.lit("event_type"), type_check))
    return (F.when(~x["present"] & ~x["optional"],
                   F.concat(F.lit("S:Field "), fname, F.lit(" is required")))
            .when(~x["present"], F.lit(None).cast("string"))
            .when(is_null & x["null_ok"], F.lit(None).cast("string"))
            .when(is_null | ~F.coalesce(type_ok, F.lit(False)),
                  F.concat(F.lit("S:Field "), fname, F.lit(" has invalid type")))
            .otherwise(value_check))


def with_verdict(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``valid``, ``error_type`` and ``error_message`` to each message.

    Messages that are not an object with an object ``schema`` holding a
    ``fields`` list and an object ``payload`` (including bad JSON, duplicate
    keys and bare NaN) are processing errors; every other message is checked
    field by field against its own list.
    """
    parsed = parse_envelope(df, value)
    fields_ok = F.forall(F.col("_fields"), lambda f: _is_object(f))
    # The accumulator carries the parsed payload, so it is evaluated once per
    # message rather than once per field; coalesce stops at the first failure.
    start = F.struct(F.col("_payload").alias("p"), F.col("_payload_text").alias("t"),
                     F.lit(None).cast("string").alias("err"))
    first = F.aggregate(
        F.col("_fields"), start,
        lambda acc, f: F.struct(acc["p"].alias("p"), acc["t"].alias("t"),
                                F.coalesce(acc["err"], _field_failure(f, acc["p"], acc["t"]))
                                .alias("err")),
        lambda acc: acc["err"])
    code = (F.when(~F.col("_is_envelope") | ~fields_ok, F.lit("P:" + PROCESSING_MESSAGE))
            .otherwise(first))
    return (parsed.withColumn("_code", code)
            .withColumn("valid", F.col("_code").isNull())
            .withColumn("error_type", F.when(F.col("_code").startswith("P:"), F.lit(PROCESSING_ERROR))
                        .when(F.col("_code").isNotNull(), F.lit(SCHEMA_ERROR)))
            .withColumn("error_message", F.expr("substring(_code, 3)"))
            .drop("_code"))


def rows_where(df: DataFrame, flag: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``flag`` is true.

    The verdict is a large higher-order expression. A plain ``filter`` on it
    is pushed below the projection and evaluated by the filter operator,
    which is several times slower than evaluating it once in a projection.
    A zero-or-one element ``explode`` keeps the evaluation in a projection
    and drops the other rows in the same pass.
    """
    packed = F.when(flag, F.array(F.struct(*columns))).otherwise(F.array())
    return df.select(F.explode(packed).alias("_row")).select("_row.*")


def route(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split verdict rows into the valid and the invalid output.

    Meant for a persisted micro-batch (or stored verdicts), where the two
    filters read the verdict column instead of re-validating.
    """
    return verdicts.filter(F.col("valid")), verdicts.filter(~F.col("valid"))


def verdict_record(processed_at: Column | None = None) -> Column:
    """Verdict JSON text: the envelope with ``valid`` (a JSON boolean), ``error_message``,
    ``error_type`` and ``metadata.processed_at``; processing errors keep the
    raw text in ``raw_data`` instead of the envelope. Schema failures carry
    no processing time."""
    processed_at = F.current_timestamp() if processed_at is None else processed_at
    stamp = F.date_format(processed_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    envelope = F.to_json(F.struct(
        F.try_variant_get(F.col("_doc"), "$.schema", "variant").alias("schema"),
        F.try_variant_get(F.col("_doc"), "$.payload", "variant").alias("payload"),
        F.col("valid"),
        F.col("error_message"), F.col("error_type"),
        F.struct(F.when(F.col("valid"), stamp).alias("processed_at")).alias("metadata")),
        {"ignoreNullFields": "false"})
    failed = F.to_json(F.struct(
        F.lit(False).alias("valid"), F.col("error_message"), F.col("error_type"),
        F.col("value").alias("raw_data"), F.struct(stamp.alias("processed_at")).alias("metadata")))
    return F.when(F.col("error_type") == F.lit(PROCESSING_ERROR), failed).otherwise(envelope)


def processed_time(processed_at: Column | None = None) -> Column:
    """Processing time on valid and processing-error rows, null on schema failures."""
    processed_at = F.current_timestamp() if processed_at is None else processed_at
    return F.when(F.col("valid") | (F.col("error_type") == F.lit(PROCESSING_ERROR)), processed_at)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that do not parse or lack the envelope shape, raw text kept."""
    parsed = parse_envelope(messages)
    return (parsed.filter(~F.col("_is_envelope"))
            .select("topic", "kafka_partition", "msg_offset",
                    F.col("value").alias("raw_data"),
                    F.lit(PROCESSING_ERROR).alias("error_type")))


def alerts_from_verdicts(verdicts: DataFrame, record: str = "record",
                         alert_time: Column | None = None) -> DataFrame:
    """One alert per rejected verdict record with a severity.

    HIGH when the lower-cased error type contains ``schema``, else MEDIUM;
    absent keys read ``UNKNOWN`` and ``No error message``. A record that is
    not JSON, or has an explicit null error type, is LOW with the raw text.
    """
    alert_time = F.current_timestamp() if alert_time is None else alert_time
    doc = F.try_parse_json(F.col(record))
    etype_v = F.try_variant_get(doc, "$.error_type", "variant")
    explicit_null = F.coalesce(F.is_variant_null(etype_v), F.lit(False))
    unreadable = doc.isNull() | ~_is_object(doc) | explicit_null
    etype = F.coalesce(F.try_variant_get(doc, "$.error_type", "string"), F.lit("UNKNOWN"))
    message = F.coalesce(F.try_variant_get(doc, "$.error_message", "string"),
                         F.lit("No error message"))
    severity = F.when(F.lower(etype).contains("schema"), F.lit("HIGH")).otherwise(F.lit("MEDIUM"))
    keep = [c for c in verdicts.columns if c != record]
    return verdicts.select(
        *keep,
        F.when(unreadable, F.lit(PROCESSING_ERROR)).otherwise(etype).alias("error_type"),
        F.when(unreadable, F.lit("No error message")).otherwise(message).alias("error_message"),
        F.when(unreadable, F.lit("LOW")).otherwise(severity).alias("severity"),
        F.when(unreadable, F.col(record)).alias("raw_event"),
        alert_time.alias("alert_time"))


def payload_fields(payload: Column, payload_text: Column | None = None) -> list[Column]:
    """Typed event columns from a payload map of variants.

    Ids are BIGINT only for JSON integers, price DOUBLE only for JSON
    numbers, text only for JSON strings; anything else, or an absent key,
    is null.
    """
    def typed(name: str) -> Column:
        v = F.element_at(payload, F.lit(name))
        vt = _variant_type(v)
        if name in ("product_id", "category_id", "user_id"):
            ok = vt.rlike(NUMBER_TYPES)
            if payload_text is not None:
                ok = ok & F.element_at(payload_text, F.lit(name)).rlike(INTEGER_TEXT)
            return F.when(ok, F.try_variant_get(v, "$", "bigint")).alias(name)
        if name == "price":
            return F.when(vt.rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "double")).alias(name)
        return F.when(vt == F.lit("STRING"), F.try_variant_get(v, "$", "string")).alias(name)

    return [typed(c) for c in EVENT_COLUMNS]
