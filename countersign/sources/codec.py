"""The binary report format of the monitoring topic.

A report is a protocol-buffer message (wire format only, no schema file):

====  ==============  ===========================================
 #    field           wire type
====  ==============  ===========================================
 1    cluster_id      length-delimited UTF-8
 2    cluster_name    length-delimited UTF-8
 3    client_type     varint: 1 = PRODUCER, 2 = CONSUMER, 0 = unset
 4    topic           length-delimited UTF-8
 5    group_id        length-delimited UTF-8
 6    client_id       length-delimited UTF-8
 7    session         length-delimited UTF-8
 8    msg_count       varint
 9    report time     varint, epoch milliseconds
 10   partition_id    varint
====  ==============  ===========================================

Absent fields mean empty or 0.  Encoding is pure Spark SQL (the bytes are
assembled with ``concat``, ``encode`` and ``unhex`` inside the JVM).
Decoding walks a variable-length byte layout, which Spark SQL cannot
express, so it runs as an Arrow-batched ``mapInArrow`` step that reads one field
of all records at a time.  Only unusual and undecodable records are parsed singly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersign.schema import DECODED_SCHEMA
from countersign.sources.wire import read_fields

#: Field numbers of the string fields, in the report's column names.
STRING_FIELDS = {1: "cluster_id", 2: "cluster_name", 4: "topic", 5: "group_id", 6: "client_id", 7: "session"}
#: Field numbers of the varint fields.
VARINT_FIELDS = {3: "client_type", 8: "msg_count", 9: "ts", 10: "partition_id"}
#: Client type names by their enum number.
CLIENT_TYPES = {1: "PRODUCER", 2: "CONSUMER"}

_MASK64 = (1 << 64) - 1
_MAX_MILLIS = (1 << 63) // 1000


# ---------------------------------------------------------------- encoding

def _byte_count_sql(v: str) -> str:
    """SQL for the length of the varint of long column ``v``: 1 to 9, 10 for negatives."""
    cases = " ".join(f"WHEN {v} < {1 << (7 * k)} THEN {k}" for k in range(1, 9))
    return f"CASE WHEN {v} < 0 THEN 10 {cases} ELSE 9 END"


def _varint_sql(v: str, n: str, max_bytes: int = 10) -> str:
    """SQL for the varint bytes of long column ``v`` whose byte count is column ``n``.

    Byte ``i`` is bits ``7i..7i+6`` of ``v`` (unsigned shift) with the
    continuation bit set on all but the last.  The bytes are packed into
    longs of at most five bytes each, written as fixed-width hex and turned
    into binary, so the whole varint is integer arithmetic plus ``unhex``.
    ``max_bytes`` bounds the length when the value range is known (string
    lengths fit in five bytes), which keeps the generated code small.
    """
    def byte(i: int) -> str:
        return f"((shiftrightunsigned({v}, {7 * i}) & 127) | (CASE WHEN {i} < {n} - 1 THEN 128 ELSE 0 END))"

    lo_n = f"least({n}, 5)" if max_bytes > 5 else n
    lo = " | ".join(f"(CASE WHEN {i} < {n} THEN shiftleft({byte(i)}, 8 * ({lo_n} - 1 - {i})) ELSE 0 END)"
                    for i in range(min(5, max_bytes)))
    lo_bytes = f"unhex(lpad(hex({lo}), 2 * {lo_n}, '0'))"
    if max_bytes <= 5:
        return lo_bytes
    hi = " | ".join(f"(CASE WHEN {i} < {n} THEN shiftleft({byte(i)}, 8 * ({n} - 1 - {i})) ELSE 0 END)"
                    for i in range(5, max_bytes))
    return f"concat({lo_bytes}, CASE WHEN {n} > 5 THEN unhex(lpad(hex({hi}), 2 * ({n} - 5), '0')) ELSE X'' END)"


def _tag_hex(field: int, wire: int) -> str:
    return f"X'{(field << 3) | wire:02X}'"


def encode_messages(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(msg_id, key, value)`` per report; the key is the client id as UTF-8 bytes.

    Columns named in ``keep`` pass through between ``msg_id`` and ``key``.

    Fields are written in ascending number, each at most once, and omitted
    when null, empty or 0; the time is ``ts`` in epoch milliseconds rounded
    down.  Computed in two projections: the integers to encode (values and
    byte counts) first, then the bytes, so each varint's byte count is
    computed once.
    """
    kind = (F.when(F.col("client_type") == "PRODUCER", F.lit(1))
            .when(F.col("client_type") == "CONSUMER", F.lit(2)).otherwise(F.lit(0)))
    ints = {8: F.col("msg_count").cast("long"),
            9: F.unix_millis("ts"),
            10: F.col("partition_id").cast("long")}
    cols = [F.col("msg_id"), *keep, F.encode("client_id", "UTF-8").alias("key")]
    for field, name in STRING_FIELDS.items():
        data = F.encode(F.col(name), "UTF-8")
        cols.append(F.when(F.col(name).isNull() | (F.col(name) == ""), F.lit(None)).otherwise(data)
                    .alias(f"_s{field}"))
    for field, value in ints.items():
        cols.append(F.when(value == 0, F.lit(None)).otherwise(value).alias(f"_v{field}"))
    cols.append(kind.alias("_k3"))
    staged = log.select(*cols)
    staged = staged.select("*",
                           *[F.expr(_byte_count_sql(f"length(_s{f})")).alias(f"_n{f}") for f in STRING_FIELDS],
                           *[F.expr(_byte_count_sql(f"_v{f}")).alias(f"_n{f}") for f in ints])
    parts = []
    for field in range(1, 11):
        if field in STRING_FIELDS:
            # Spark strings are shorter than 2^31 bytes: five varint bytes at most.
            body = f"concat({_tag_hex(field, 2)}, {_varint_sql(f'length(_s{field})', f'_n{field}', 5)}, _s{field})"
            parts.append(f"coalesce(CASE WHEN _s{field} IS NOT NULL THEN {body} END, X'')")
        elif field == 3:
            parts.append("CASE _k3 WHEN 1 THEN X'1801' WHEN 2 THEN X'1802' ELSE X'' END")
        else:
            body = f"concat({_tag_hex(field, 0)}, {_varint_sql(f'_v{field}', f'_n{field}')})"
            parts.append(f"coalesce(CASE WHEN _v{field} IS NOT NULL THEN {body} END, X'')")
    return staged.select("msg_id", *keep, "key", F.expr(f"concat({', '.join(parts)})").alias("value"))


# ---------------------------------------------------------------- decoding

class Undecodable(ValueError):
    """A value that is not a well-formed report."""


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    for i in range(10):
        if pos >= len(buf):
            raise Undecodable("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result & _MASK64, pos
        shift += 7
    raise Undecodable("varint longer than ten bytes")


def _signed(v: int, bits: int) -> int:
    v &= (1 << bits) - 1
    return v - (1 << bits) if v >> (bits - 1) else v


def decode_report(buf: bytes) -> dict:
    """Decode one value into report fields; raises :class:`Undecodable`.

    Unknown fields with a valid wire type are skipped and a repeated field
    keeps its last value.  Written for speed: one-byte tags and varints
    (the common case) are read inline.
    """
    strings = ["", "", "", "", "", "", "", ""]  # indexed by field number 1..7 (3 unused)
    ints = [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]    # indexed by field number 3, 8, 9, 10
    pos, n = 0, len(buf)
    while pos < n:
        b = buf[pos]
        if b < 0x80:
            tag = b
            pos += 1
        else:
            tag, pos = _read_varint(buf, pos)
        field, wire = tag >> 3, tag & 7
        if field < 1:
            raise Undecodable("field number 0")
        if wire == 0:
            if pos < n and buf[pos] < 0x80:
                value = buf[pos]
                pos += 1
            else:
                value, pos = _read_varint(buf, pos)
            if field in _STRING_SLOTS:
                raise Undecodable(f"field {field} is not length-delimited")
            if field in _INT_SLOTS:
                ints[field] = value
        elif wire == 2:
            if pos < n and buf[pos] < 0x80:
                length = buf[pos]
                pos += 1
            else:
                length, pos = _read_varint(buf, pos)
            end = pos + length
            if end > n:
                raise Undecodable("length past the end")
            if field in _STRING_SLOTS:
                try:
                    strings[field] = buf[pos:end].decode("utf-8")
                except UnicodeDecodeError as e:
                    raise Undecodable("invalid UTF-8") from e
            elif field in _INT_SLOTS:
                raise Undecodable(f"field {field} is not a varint")
            pos = end
        elif wire == 1 or wire == 5:
            pos += 8 if wire == 1 else 4
            if pos > n:
                raise Undecodable("truncated fixed-width field")
            if field in _STRING_SLOTS or field in _INT_SLOTS:
                raise Undecodable(f"field {field} has the wrong wire type")
        else:
            raise Undecodable(f"wire type {wire}")
    kind = ints[3]
    if kind > 2:
        raise Undecodable("unknown client type")
    millis = _signed(ints[9], 64)
    if abs(millis) >= _MAX_MILLIS:
        raise Undecodable("report time out of range")
    return {"cluster_id": strings[1], "cluster_name": strings[2], "client_type": CLIENT_TYPES.get(kind, ""),
            "topic": strings[4], "group_id": strings[5], "client_id": strings[6], "session": strings[7],
            "msg_count": _signed(ints[8], 64), "millis": millis, "partition_id": _signed(ints[10], 32)}


_STRING_SLOTS = frozenset(STRING_FIELDS)
_INT_SLOTS = frozenset(VARINT_FIELDS)


#: Decoded columns plus the decoding error (null when the value decoded).
DECODE_RESULT_SCHEMA = T.StructType([
    *DECODED_SCHEMA.fields, T.StructField("error", T.StringType()),
    T.StructField("frame_partition", T.IntegerType()), T.StructField("frame_offset", T.LongType()),
    T.StructField("raw_value", T.BinaryType()),
    T.StructField("frame_key", T.BinaryType()),
])

_ARROW_SCHEMA = pa.schema([
    ("frame_id", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("arrival_ts", pa.timestamp("us", tz="UTC")),
    ("cluster_id", pa.string()), ("cluster_name", pa.string()), ("client_type", pa.string()),
    ("topic", pa.string()), ("partition_id", pa.int32()), ("group_id", pa.string()),
    ("client_id", pa.string()), ("session", pa.string()), ("msg_count", pa.int64()), ("error", pa.string()),
    ("frame_partition", pa.int32()), ("frame_offset", pa.int64()), ("raw_value", pa.binary()),
    ("frame_key", pa.binary()),
])


def _decode_columns(values: pa.BinaryArray) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Report columns of plain records, and which records :func:`decode_report` must judge."""
    found = read_fields(values, STRING_FIELDS, VARINT_FIELDS)
    kind, millis = found.ints[3], found.ints[9].view(np.int64)
    single = found.odd | (kind > max(CLIENT_TYPES)) | (millis >= _MAX_MILLIS) | (millis <= -_MAX_MILLIS)
    names = pa.array([CLIENT_TYPES.get(k, "") for k in range(max(CLIENT_TYPES) + 1)])
    columns = {name: found.strings[field] for field, name in STRING_FIELDS.items()}
    columns |= {"client_type": names.take(pa.array(np.where(single, 0, kind).astype(np.int64))),
                "msg_count": pa.array(found.ints[8].view(np.int64)),
                "partition_id": pa.array(found.ints[10].astype(np.uint32).view(np.int32)),
                "ts": pa.array(np.where(single, 0, millis) * 1000)}
    return columns, single


def _decode_batches(batches: Iterator[pa.RecordBatch], fail_fast: bool) -> Iterator[pa.RecordBatch]:
    """Decode Arrow batches of frames; id, arrival time, position and key pass through as Arrow columns."""
    for batch in batches:
        values = batch.column("value")
        columns, single = _decode_columns(values)
        reports, errors = [], []
        for i in np.flatnonzero(single).tolist():
            try:
                if not values[i].is_valid:
                    raise Undecodable("null value")
                report = decode_report(values[i].as_py())
                reports.append(report | {"ts": report["millis"] * 1000})
                errors.append(None)
            except Undecodable as e:
                if fail_fast:
                    raise Undecodable(f"frame {batch.column('frame_id')[i]}: {e}") from e
                reports.append({})
                errors.append(str(e))
        mask = pa.array(single)
        columns = {name: pc.replace_with_mask(column, mask, pa.array([r.get(name) for r in reports], column.type))
                   for name, column in columns.items()}
        columns["error"] = pc.replace_with_mask(pa.nulls(len(values), pa.string()), mask, pa.array(errors, pa.string()))
        failed = columns["error"].is_valid()
        columns |= {
            # The original bytes travel on only for records that failed.
            "raw_value": pc.replace_with_mask(pa.nulls(len(values), values.type), failed, values.filter(failed)),
            "frame_id": batch.column("frame_id"),
            "arrival_ts": batch.column("ts"),
            "frame_partition": batch.column("partition_id"),
            "frame_offset": batch.column("log_offset"),
            "frame_key": batch.column("key"),
        }
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in _ARROW_SCHEMA], schema=_ARROW_SCHEMA)


def decode_frames(frames: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Decode every frame; ``error`` is null for decoded rows and says why otherwise.

    With ``fail_fast`` the job fails at a frame that does not decode.
    """
    return (frames.select("frame_id", "ts", "key", "value", "partition_id", "log_offset")
            .mapInArrow(lambda batches: _decode_batches(batches, fail_fast), DECODE_RESULT_SCHEMA))


def decoded_only(decoded: DataFrame) -> DataFrame:
    """The typed reports of the frames that decoded."""
    return decoded.where(F.col("error").isNull()).select(*DECODED_SCHEMA.fieldNames())


def rejected(decoded: DataFrame) -> DataFrame:
    """Undecodable frames with their position, original value and the reason."""
    return decoded.where(F.col("error").isNotNull()).select(
        "frame_id", F.col("frame_partition").alias("partition_id"),
        F.col("frame_offset").alias("log_offset"), F.col("raw_value").alias("value"), "error")
