"""Avro data under explicit record schemas.

Schemas are passed as arguments (no registry). Spark's built-in Avro file
format writes and reads files. Single messages of flat records, as a schema
registry's clients exchange them, are written and read here, since
``to_avro`` and ``from_avro`` need a package that Spark does not bring along.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

# Spark's Avro file source, addressed by class so no extra package is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Network interface record; every field is required (field names as published).
NET_CONFIG_SCHEMA = json.dumps({
    "type": "record", "name": "NetConfig", "namespace": "tributary.net",
    "fields": [
        {"name": "inet", "type": "string"},
        {"name": "netmask", "type": "string"},
        {"name": "broadcast", "type": "string"},
        {"name": "packetsRecieved", "type": "int"},
        {"name": "activeStatus", "type": "boolean"},
    ],
})

# A keyed network record as stored: the message key plus the record's fields.
KEYED_NET_CONFIG_SCHEMA = json.dumps({
    "type": "record", "name": "KeyedNetConfig", "namespace": "tributary.net",
    "fields": [{"name": "key", "type": ["null", "string"], "default": None}]
    + json.loads(NET_CONFIG_SCHEMA)["fields"],
})

# Nested account record from a file drop: a batch count and five account fields.
ACCOUNT_BATCH_SCHEMA = json.dumps({
    "type": "record", "name": "AccountBatch", "namespace": "tributary.accounts",
    "fields": [
        {"name": "count", "type": "long"},
        {"name": "data", "type": {
            "type": "record", "name": "Account",
            "fields": [
                {"name": "date", "type": "string"},
                {"name": "Account", "type": "long"},
                {"name": "dateProcessed", "type": "string"},
                {"name": "type", "type": "string"},
                {"name": "Name", "type": "string"},
            ],
        }},
    ],
})

# File request record with event time as zoned text.
FILE_REQUEST_SCHEMA = json.dumps({
    "type": "record", "name": "FileRequest", "namespace": "tributary.files",
    "fields": [
        {"name": "startime", "type": ["null", "string"], "default": None},
        {"name": "filename", "type": ["null", "string"], "default": None},
        {"name": "timestamp", "type": ["null", "string"], "default": None},
    ],
})


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "errorifexists") -> None:
    """Write rows as Avro files under the given record schema."""
    df.write.format(AVRO_FORMAT).option("avroSchema", schema_json).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    """Read Avro files with the given reader schema."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema_json).load(path)


def _avro_number(n: Column) -> Column:
    """Avro's bytes of a 32-bit number: zig-zag, then seven bits a byte, the lowest first."""
    zigzag = F.shiftleft(n.cast("long"), 1).bitwiseXOR(F.shiftright(n.cast("long"), 63))
    rest = [F.shiftright(zigzag, 7 * i) for i in range(6)]
    digits = [F.lpad(F.hex(rest[i].bitwiseAND(F.lit(127)) + F.when(rest[i + 1] > 0, 128).otherwise(0)), 2, "0") for i in range(5)]
    return F.unhex(F.concat(digits[0], *[F.when(rest[i] > 0, digits[i]).otherwise("") for i in range(1, 5)]))


def _avro_field(field: dict) -> Column:
    value = F.col(field["name"])
    if field["type"] == "string":
        return F.concat(_avro_number(F.octet_length(value)), value.cast("binary"))
    if field["type"] == "boolean":
        return F.unhex(F.when(value, "01").otherwise("00"))
    if field["type"] == "int":
        return _avro_number(value)
    raise ValueError(f"messages hold string, boolean and int fields, not {field['type']}")


def avro_message(schema_json: str, schema_id: int) -> Column:
    """The columns named by a flat record schema as one message: a zero byte, the schema's id, the record."""
    header = F.unhex(F.lit(f"{schema_id & 0xFFFFFFFF:010x}"))
    return F.concat(header, *[_avro_field(field) for field in json.loads(schema_json)["fields"]])


class _FieldReader:
    """Reads one field after another out of all messages of an Arrow batch at once.

    ``good`` tells which messages held all that was read so far.
    """

    def __init__(self, messages: pa.Array):
        messages = messages.cast(pa.large_binary())
        starts = np.frombuffer(messages.buffers()[1], np.int64)[messages.offset:][:len(messages) + 1]
        # A byte more, for reads behind the last message.
        self.data = np.append(np.frombuffer(messages.buffers()[2] or b"", np.uint8), np.uint8(0))
        self.at, self.end = starts[:-1].copy(), starts[1:]
        self.good = messages.is_valid().to_numpy(zero_copy_only=False)

    def byte(self, wanted: np.ndarray | bool = True) -> np.ndarray:
        """The next byte of the ``wanted`` messages; the others stay where they are."""
        self.good &= (self.at < self.end) | ~np.broadcast_to(wanted, self.at.shape)
        found = self.data[np.minimum(self.at, len(self.data) - 1)]
        self.at += wanted
        return found

    def long(self) -> np.ndarray:
        value, more = np.zeros(len(self.at), np.uint64), np.ones(len(self.at), bool)
        for shift in range(0, 70, 7):
            found = self.byte(more).astype(np.uint64)
            value |= np.where(more, (found & np.uint64(127)) << np.uint64(shift), np.uint64(0))
            more &= found > 127
            if not more.any():
                break
        self.good &= ~more
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def int(self) -> pa.Array:
        value = self.long()
        self.good &= value == value.astype(np.int32)
        return pa.array(value.astype(np.int32))

    def boolean(self) -> pa.Array:
        value = self.byte()
        self.good &= value < 2
        return pa.array(value == 1)

    def string(self) -> pa.Array:
        size = self.long()
        self.good &= (size >= 0) & (size <= self.end - self.at)
        size = np.where(self.good, size, 0)
        ends = np.append(0, size.cumsum())
        content = self.data[np.repeat(self.at - ends[:-1], size) + np.arange(ends[-1])]
        self.at += size
        texts = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(content)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # some text is not UTF-8
            self.good &= [text == text.decode(errors="ignore").encode() for text in texts.to_pylist()]
            return pa.array([text.decode(errors="ignore") for text in texts.to_pylist()], pa.string())


def read_messages(messages: DataFrame, schema_json: str, schema_id: int, value: str = "value") -> DataFrame:
    """``messages`` with the fields of a flat record schema, and ``error``, in place of the bytes in ``value``.

    These are messages as ``avro_message`` writes them. One that can't be decoded keeps its row, with
    null fields and the error ``unknown_schema`` if it names another schema, else ``bad_data``; this includes
    null, text that isn't UTF-8, and bytes that are missing or left over.
    """
    fields = {field["name"]: field["type"] for field in json.loads(schema_json)["fields"]}
    if unknown := set(fields.values()) - {"string", "boolean", "int"}:
        raise ValueError(f"messages hold string, boolean and int fields, not {unknown}")
    others = [name for name in messages.columns if name != value]

    def read_batches(batches):
        for batch in batches:
            reader = _FieldReader(batch[value])
            reader.good &= reader.byte() == 0
            named = sum(reader.byte().astype(np.int64) << shift for shift in (24, 16, 8, 0))
            other = reader.good & (named != schema_id & 0xFFFFFFFF)
            columns = [getattr(reader, kind)() for kind in fields.values()]
            good = pa.array(reader.good & (reader.at == reader.end) & ~other)
            error = pc.if_else(good, None, pc.if_else(pa.array(other), "unknown_schema", "bad_data"))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), *(pc.if_else(good, c, pa.scalar(None, c.type)) for c in columns), error],
                                             [*others, *fields, "error"])

    ship_package(messages.sparkSession)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in messages.select(*others).schema)
    return messages.mapInArrow(read_batches, ", ".join([kept, *(f"{name} {kind}" for name, kind in fields.items()), "error string"]))
