"""The binary report codec and the topic jobs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from countersign.plans import topic_plans as P
from countersign.sources import codec
from tests.conftest import duck_rows, spark_rows


def _varint(v):
    v &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(n, wire, payload):
    return _varint((n << 3) | wire) + payload


def _s(n, text):
    data = text.encode("utf-8") if isinstance(text, str) else text
    return _field(n, 2, _varint(len(data)) + data)


def test_decode_report_rules():
    good = _s(1, "c1") + _field(3, 0, _varint(2)) + _s(4, "t") + _field(8, 0, _varint(5)) + _field(9, 0, _varint(1000))
    r = codec.decode_report(good)
    assert (r["cluster_id"], r["client_type"], r["topic"], r["msg_count"], r["millis"]) == ("c1", "CONSUMER", "t", 5, 1000)
    assert codec.decode_report(b"")["client_type"] == ""
    # Unknown fields of every wire type are skipped; a repeated field keeps its last value.
    extra = _field(42, 0, _varint(7)) + _field(43, 1, b"x" * 8) + _field(44, 5, b"y" * 4) + _s(45, b"\xff")
    assert codec.decode_report(good + extra + _s(4, "u"))["topic"] == "u"
    bad = [
        good[:-1],                        # truncated varint
        _s(1, "abc")[:-1],                # length past the end
        _s(1, b"\xff\xfe"),               # invalid UTF-8
        _field(3, 0, _varint(3)),         # unknown client type
        _field(1, 0, _varint(1)),         # string field sent as varint
        _field(8, 2, _varint(0)),         # varint field sent as bytes
        _field(0, 0, _varint(1)),         # field number 0
        _field(5, 3, b""),                # wire type 3
        b"\x80" * 11,                     # varint longer than ten bytes
    ]
    for value in bad:
        with pytest.raises(codec.Undecodable):
            codec.decode_report(value)
    # Negative counts travel as ten-byte two's complement.
    assert codec.decode_report(_field(8, 0, _varint(-3)))["msg_count"] == -3


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_frame_is_decoded_or_rejected(spark, request, which):
    folder = request.getfixturevalue(which)
    decoded = P.decode_messages(spark, folder)
    rejects = P.decode_rejects(spark, folder)
    ids = Counter(r[0] for r in spark_rows(decoded.select("frame_id")))
    bad = Counter(r[0] for r in spark_rows(rejects.select("frame_id")))
    total = Counter(r[0] for r in duck_rows(folder, "SELECT frame_id FROM raw_frames"))
    assert ids + bad == total
    assert not set(ids) & set(bad)
    assert len(ids) > 0.9 * len(total)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_encode_then_decode_round_trips(spark, request, which):
    folder = request.getfixturevalue(which)
    log = spark.read.parquet(f"{folder}/monitoring_log.parquet")
    enc = P.codec.encode_messages(log).withColumnRenamed("msg_id", "frame_id")
    frames = enc.select("frame_id", F.lit(0).alias("partition_id"), F.lit(0).cast("long").alias("log_offset"),
                        F.current_timestamp().alias("ts"), "key", "value")
    decoded = codec.decode_frames(frames)
    assert decoded.where(F.col("error").isNotNull()).count() == 0
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    kind = F.when(F.col("client_type").isin("PRODUCER", "CONSUMER"), F.col("client_type")).otherwise(F.lit(""))
    millis = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(1000))
    want = log.select(F.col("msg_id").alias("frame_id"), *[text(c).alias(c) for c in
                      ("cluster_id", "cluster_name", "topic", "group_id", "client_id", "session")],
                      kind.alias("client_type"), F.coalesce("msg_count", F.lit(0)).alias("msg_count"),
                      F.coalesce("partition_id", F.lit(0)).alias("partition_id"), millis.alias("ms"))
    got = codec.decoded_only(decoded).select(want.columns[:-1] + [F.unix_micros("ts").alias("ms")])
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))
    # Equal rows give equal bytes, and the key is the client id.
    keys = P.codec.encode_messages(log).join(log.select("msg_id", "client_id"), "msg_id")
    assert keys.where(F.col("key") != F.encode("client_id", "UTF-8")).count() == 0


def test_scan_topic_reads_every_frame_once(spark, small):
    got = Counter(spark_rows(P.scan_topic(spark, small)))
    want = Counter(duck_rows(small, "SELECT * FROM raw_frames"))
    assert got == want


def test_ingest_matches_decode(spark, small):
    ingested = Counter(spark_rows(P.monitoring_ingest(spark, small)))
    decoded = Counter(spark_rows(P.decode_messages(spark, small)))
    assert ingested == decoded


def test_append_keeps_originals_and_adds_new_ids(spark, small):
    out = P.append_to_log(spark, small).cache()
    log = spark.read.parquet(f"{small}/monitoring_log.parquet")
    top = log.agg(F.max("msg_id")).collect()[0][0]
    original = out.where(F.col("msg_id") <= top)
    assert Counter(spark_rows(original)) == Counter(spark_rows(log))
    added = out.where(F.col("msg_id") > top)
    assert added.count() == added.select("msg_id").distinct().count() > 0


def test_client_discovery_writes_inventory(spark, small):
    inv = P.client_discovery(spark, small)
    rows = inv.collect()
    assert rows
    stops = {r["stop_frame_id"] for r in rows}
    assert len(stops) == 1


def _plain_encode(row):
    """Straightforward encoder: fields in ascending order, omitted when null, empty or 0."""
    out = b""
    for n, name in ((1, "cluster_id"), (2, "cluster_name")):
        if row[name]:
            out += _s(n, row[name])
    kind = {"PRODUCER": 1, "CONSUMER": 2}.get(row["client_type"], 0)
    if kind:
        out += _field(3, 0, _varint(kind))
    for n, name in ((4, "topic"), (5, "group_id"), (6, "client_id"), (7, "session")):
        if row[name]:
            out += _s(n, row[name])
    millis = None
    if row["ts"] is not None:
        micros = (row["ts"] - __import__("datetime").datetime(1970, 1, 1)) // __import__("datetime").timedelta(microseconds=1)
        millis = micros // 1000
    for n, v in ((8, row["msg_count"]), (9, millis), (10, row["partition_id"])):
        if v:
            out += _field(n, 0, _varint(v))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_encoding_matches_a_plain_encoder(spark, request, which):
    folder = request.getfixturevalue(which)
    log = spark.read.parquet(f"{folder}/monitoring_log.parquet")
    got = {}
    for r in P.codec.encode_messages(log).collect():
        got.setdefault(r["msg_id"], set()).add(bytes(r["value"]))
    for row in log.collect():
        assert _plain_encode(row.asDict()) in got[row["msg_id"]]


def test_encoding_edge_values(spark):
    import datetime as dt
    from countersign.schema import LOG_SCHEMA
    # Made-up reports exercising long strings, big and negative counts and an epoch time.
    rows = [
        (1, dt.datetime(1970, 1, 1), None, "c" * 300, "", "PRODUCER", "t", -1, None, "ü" * 70, None, 1 << 62, 0),
        (2, dt.datetime(2026, 3, 1, 0, 0, 0, 999), None, None, None, "OTHER", "", 0, "g", None, "s", -5, None),
        (3, dt.datetime(1969, 12, 31, 23, 59, 59, 999500), None, "c", "n", "CONSUMER", "x", 2**31 - 1, "", "", "",
         127, 0),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r["msg_id"]: bytes(r["value"]) for r in P.codec.encode_messages(log).collect()}
    for row in log.collect():
        assert got[row["msg_id"]] == _plain_encode(row.asDict())
        decoded = codec.decode_report(got[row["msg_id"]])
        assert decoded["msg_count"] == (row["msg_count"] or 0)


def _sequential_discovery(records, idle_s, limit_s):
    """Plain loop over (ts, frame_id, key) records in order, as the discovery run reads them."""
    found, start, reset, stop = {}, None, None, None
    for ts, fid, key in records:
        if start is None:
            start = ts
        if key not in found:
            found[key] = (fid, ts)
            reset = ts
        if (ts - reset).total_seconds() > idle_s or (ts - start).total_seconds() > limit_s:
            stop = fid
            break
    return found, stop


@pytest.mark.parametrize("idle,limit", [(30, 120), (3600, 6 * 3600), (6 * 3600, 72 * 3600)])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_client_discovery_matches_a_plain_loop(spark, request, which, idle, limit):
    import pyarrow.parquet as pq

    folder = request.getfixturevalue(which)
    table = pq.read_table(f"{folder}/raw_frames.parquet").to_pylist()
    records = []
    for row in table:
        try:
            r = codec.decode_report(row["value"])
        except codec.Undecodable:
            continue
        ts = row["ts"].astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        records.append((ts, row["frame_id"], (r["cluster_id"], r["client_type"], r["topic"])))
    records.sort(key=lambda x: (x[0], x[1]))
    found, stop = _sequential_discovery(records, idle, limit)
    got = P.client_discovery(spark, folder, idle, limit).collect()
    assert {(r.cluster_id, r.client_type, r.topic): (r.first_frame_id, r.first_seen) for r in got} == found
    assert {r.stop_frame_id for r in got} == {stop}
