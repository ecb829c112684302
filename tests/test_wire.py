"""Column-wise decoding against the parser of single records, over made-up and damaged records."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from countersign.sources import codec


def varint(value: int) -> bytes:
    out = bytearray()
    value &= (1 << 64) - 1
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes(out) + bytes([value])


def made_up_value(rng: random.Random) -> bytes:
    parts = []
    for field in rng.sample(range(1, 11), rng.randint(0, 10)):
        if field in codec.STRING_FIELDS:
            text = rng.choice(["", "a", "tópico", "日本", "x" * 200]).encode()
            parts.append(varint(field << 3 | 2) + varint(len(text)) + text)
        else:
            number = rng.choice([0, 1, 2]) if field == 3 else rng.choice([0, 5, 300, -1, 1 << 40, 1_700_000_000_000])
            parts.append(varint(field << 3) + varint(number))
    odd = [b"\x20\x01", b"\x22\x01\x80", b"\x22\x02\xc3", b"\x22\x03new", b"\x18\x07", b"\x48" + varint(-1 << 63), b"\x58\x01",
           b"\x9a\x01\x01z", b"\x61" + b"8bytes..", b"\x40" + b"\xff" * 10, b"\x00\x01", b"\x0b", b"\x0a" + varint(1 << 63)]
    if rng.random() < 0.3:
        parts.insert(rng.randint(0, len(parts)), rng.choice(odd))
    value = b"".join(parts)
    return value[: rng.randint(0, len(value))] if rng.random() < 0.1 else value


def frames(values: list[bytes | None]) -> pa.RecordBatch:
    n = len(values)
    return pa.RecordBatch.from_pydict({
        "frame_id": pa.array(range(n), pa.int64()), "ts": pa.array([0] * n, pa.timestamp("us", tz="UTC")), "key": pa.array([b"k"] * n, pa.binary()),
        "value": pa.array(values, pa.binary()), "partition_id": pa.array([0] * n, pa.int32()), "log_offset": pa.array(range(n), pa.int64())})


@pytest.mark.parametrize("seed", range(4))
def test_columns_equal_single_records(seed):
    rng = random.Random(seed)
    values = [None if rng.random() < 0.02 else made_up_value(rng) for _ in range(3000)]
    # Slices start within their buffers, and small ones are often all plain or hold a single character split over two strings.
    batches = [frames(values).slice(at, size) for at, size in [(0, 1500), (1500, 0), *((at, 5) for at in range(1500, 3000, 5))]]
    got = [row for batch in codec._decode_batches(iter(batches), fail_fast=False) for row in batch.to_pylist()]
    assert len(got) == len(values)
    for value, row in zip(values, got):
        try:
            want = codec.decode_report(value) if value is not None else None
        except codec.Undecodable as e:
            assert (row["error"], row["raw_value"], row["topic"], row["ts"]) == (str(e), value, None, None)
            continue
        if want is None:
            assert row["error"] == "null value" and row["msg_count"] is None
            continue
        assert row["error"] is None and row["raw_value"] is None
        assert row["ts"] == pa.scalar(want.pop("millis") * 1000, pa.timestamp("us", tz="UTC")).as_py()
        assert {name: row[name] for name in want} == want


def test_fail_fast_names_the_frame():
    with pytest.raises(codec.Undecodable, match="frame 1: wire type 3"):
        list(codec._decode_batches(iter([frames([b"", b"\x0b"])]), fail_fast=True))
