"""Envelope validation, dead letters and alerts on hand-written messages."""

import json

import pytest

from clickwise.operators import envelopes

AVRO_FIELDS = json.loads(envelopes.RAW_TOPIC_SCHEMA)
CONNECT_FIELDS = json.loads(envelopes.CHANGE_TOPIC_SCHEMA)
# Made-up events for the test.
EVENT = {"event_time": "2025-11-04 10:00:00 UTC", "event_type": "view", "product_id": 1005073,
         "category_id": 7, "category_code": "electronics.smartphone", "brand": "acme",
         "price": 130.76, "user_id": 530834332, "user_session": "s-1"}
CHANGE = dict(EVENT, event_time="2025-11-04T10:00:00.123456Z")


def avro(**changes):
    payload = dict(EVENT)
    for k, v in changes.items():
        if v is KeyError:
            payload.pop(k)
        else:
            payload[k] = v
    return json.dumps({"schema": AVRO_FIELDS, "payload": payload})


def connect(**changes):
    payload = dict(CHANGE)
    for k, v in changes.items():
        if v is KeyError:
            payload.pop(k)
        else:
            payload[k] = v
    return json.dumps({"schema": CONNECT_FIELDS, "payload": payload})


CASES = [
    (avro(), None),
    (avro(brand=None), None),
    (avro(extra_key=1), None),
    (avro(user_id=True), None),
    (avro(brand=KeyError), "Field brand is required"),
    (connect(brand=KeyError), None),
    (connect(brand=None), None),
    (avro(user_session=None), "Field user_session has invalid type"),
    (avro(product_id="1"), "Field product_id has invalid type"),
    (avro(product_id=1.0), "Field product_id has invalid type"),
    (avro(price=0), "Price should be greater than 0"),
    (avro(price=-100), "Price should be greater than 0"),
    (avro(event_type="Purchase", price=-100),
     "Event type should be one of: view, cart, purchase, remove_from_cart"),
    (connect(), None),
    (connect(event_time="2025-11-04T10:00:00Z"), None),
    (connect(event_time="2025-11-04 10:00:00+00:00"), None),
    (connect(event_time="2025-11-04T10:00:00+00:00"), "Field event_time has invalid type"),
    (connect(event_time="2025-11-31T10:00:00Z"), "Field event_time has invalid type"),
    (avro(price="12.5"), "Field price has invalid type"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(i, v) for i, (v, _) in enumerate(CASES)]
    rows += [(100, '{"schema": {"fields": [{"name": "a", "type": "int"}]}, "payload": {"a": "x"}}'),
             (101, '{"schema": {"fields": [{"field": "ts", "type": "int64", '
                   '"name": "io.debezium.time.MicroTimestamp"}]}, "payload": {"ts": -1}}'),
             (102, '{"schema": {"fields": [{"name": "price", "type": "int"}]}, '
                   '"payload": {"price": "5"}}'),
             (103, avro()[:40]), (104, ""), (105, "null"), (106, "[1,2]"), (107, "{}"),
             (108, '{"schema": {"fields": []}}'), (109, '{"a": 1, "a": 2}'), (110, "ping")]
    df = spark.createDataFrame(rows, "id int, value string")
    out = envelopes.with_verdict(df).select("id", "valid", "error_type", "error_message")
    return {r["id"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_field_rules(verdicts, i):
    want = CASES[i][1]
    got = verdicts[i]
    if want is None:
        assert got["valid"] and got["error_type"] is None, got
    else:
        assert not got["valid"]
        assert got["error_type"] == "SCHEMA_VALIDATION_ERROR"
        assert got["error_message"] == want


def test_unchecked_types_and_epochs(verdicts):
    assert verdicts[100]["valid"]
    assert verdicts[101]["error_message"] == "Field ts has invalid type"
    assert verdicts[102]["error_type"] == "PROCESSING_ERROR"


@pytest.mark.parametrize("i", range(103, 111))
def test_processing_errors(verdicts, i):
    assert verdicts[i]["error_type"] == "PROCESSING_ERROR"
    assert verdicts[i]["error_message"] == "Processing error"


def test_alert_severity(spark):
    # Made-up verdict records for the test.
    records = [("a", json.dumps({"error_type": "SCHEMA_VALIDATION_ERROR", "error_message": "m"})),
               ("b", json.dumps({"error_type": "PROCESSING_ERROR"})),
               ("c", json.dumps({"valid": "INVALID"})),
               ("d", "{not json"),
               ("e", json.dumps({"error_type": None}))]
    df = spark.createDataFrame(records, "k string, record string")
    got = {r["k"]: r for r in envelopes.alerts_from_verdicts(df).collect()}
    assert got["a"]["severity"] == "HIGH" and got["a"]["raw_event"] is None
    assert got["b"]["severity"] == "MEDIUM" and got["b"]["error_message"] == "No error message"
    assert got["c"]["error_type"] == "UNKNOWN" and got["c"]["severity"] == "MEDIUM"
    assert got["d"]["severity"] == "LOW" and got["d"]["raw_event"] == "{not json"
    assert got["e"]["severity"] == "LOW" and got["e"]["error_type"] == "PROCESSING_ERROR"


def test_envelope_round_trip(spark):
    df = spark.createDataFrame([tuple(EVENT.values()), ("t", None, None, 1, None, None, 2.0, 3, "s")],
                               ", ".join(f"{k} {t}" for k, t in zip(
                                   EVENT, ["string", "string", "bigint", "bigint", "string",
                                           "string", "double", "bigint", "string"])))
    values = [json.loads(r["value"]) for r in envelopes.to_envelope(df).collect()]
    assert values[0]["payload"] == EVENT
    assert values[1]["payload"]["product_id"] is None and "brand" in values[1]["payload"]
    assert [f["name"] for f in values[0]["schema"]["fields"]] == list(EVENT)
