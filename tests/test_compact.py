"""Round-trip tests for packing nested columns. All data, including invalid UTF-8, is synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from clickpath.operators.compact import CompactColumns
from tests.made_up import event, frame, param

SCHEMA = "entries array<struct<text:string,whole:bigint,real:double>>"


def test_round_trip_preserves_edge_case_values(spark):
    doubles = [float("nan"), float("inf"), float("-inf"), -0.0, 5e-324, 0.1 + 0.2]
    arrays = [
        None,
        [],
        [None, (None, None, None)],
        [(text, None, None) for text in ("", "null", '"\\\n\x00', "😀�")],
        [(None, value, None) for value in (-(2**63), 2**63 - 1)],
        [(None, None, value) for value in doubles],
    ]
    df = spark.createDataFrame([(entries,) for entries in arrays], SCHEMA)
    codec = CompactColumns(df.schema, ["entries"])
    packed_df = codec.pack(df).repartition(2)
    assert dict(packed_df.dtypes)["entries"] == "string"
    assert sorted(map(repr, codec.unpack(packed_df).collect())) == sorted(
        map(repr, df.collect())
    )


def test_round_trip_preserves_dictionary_encoded_arrays(spark):
    keys = ["page", "page_title", "0", "\x01", "", *(f"key{n}" for n in range(40))]
    texts = [
        *keys,
        "".join(map(chr, range(33))),
        '}},{"0":"',
        '","1":{"1":',
        "\\u0001",
        "�",
    ]
    arrays = [
        None,
        [],
        [None, param(None), {"key": "page", "value": None}],
        *(
            [param(text, text), param(text, 7), param(text, 0.5, int_value=1)]
            for text in texts
        ),
    ]
    df = frame(spark, [event(event_params=entries) for entries in arrays])
    codec = CompactColumns(df.schema, ["event_params"], {"event_params": keys})
    unpacked_df = codec.unpack(codec.pack(df).repartition(2))
    assert sorted(map(repr, unpacked_df.collect())) == sorted(map(repr, df.collect()))


def test_round_trip_preserves_invalid_utf8(spark):
    binary_df = spark.createDataFrame([(b"a\xff\xc3",)], "raw binary")
    df = binary_df.select(struct(col("raw").cast("string").alias("city")).alias("geo"))
    codec = CompactColumns(df.schema, ["geo"])
    unpacked_df = codec.unpack(codec.pack(df).repartition(2))
    assert unpacked_df.select(F.hex("geo.city")).first()[0] == "61FFC3"
