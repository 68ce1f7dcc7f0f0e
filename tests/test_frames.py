"""Tests for encoding and decoding framed Avro messages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knockwatch import schemas
from knockwatch.batch.codecs import decode_log, encode_log
from knockwatch.operators.frames import (
    decode_frames,
    encode_frame,
    default_schema_registry,
    parse_writer_schemas,
)
from knockwatch.plans.codecs import decode_login_frames
from tests import by_hand
from tests.support import (
    T0,
    to_multiset,
    create_df,
    make_login_row,
    ms_to_datetime,
    read_rows,
)

# The golden login record from FIXTURES.md.
RECORD = ("mike", "205.23.45.45", 1, "2021-03-17T09:02:00.000Z")


def decoded(spark, *frames):
    decoded_df = decode_frames(
        create_df(spark, list(enumerate(frames)), "seq bigint, frame binary"),
        default_schema_registry(spark),
    )
    return decoded_df.orderBy("seq").select("status", *schemas.RECORD_FIELDS).collect()


def test_encoded_frame_matches_avro_spec(spark):
    expected = (
        b"\0\0\0\0\x01"
        + b"\x08mike"
        + b"\x18205.23.45.45"
        + b"\x02"
        + b"\x302021-03-17T09:02:00.000Z"
    )
    assert (
        create_df(spark, [RECORD], schemas.RECORD_SCHEMA)
        .select(encode_frame())
        .first()[0]
        == expected
    )


def test_varints_use_minimal_encoding_at_length_boundaries(spark):
    values = [
        sign * 2**bits + delta
        for bits in (6, 13, 20, 27)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    records = [
        ("x" * (abs(value) % 9000), "", value, "")
        for value in [*values, 0, 2**31 - 1, -(2**31)]
    ]
    frames_df = create_df(spark, records, schemas.RECORD_SCHEMA).select(
        encode_frame(schema_id=300)
    )
    assert to_multiset(frames_df) == to_multiset(
        [(by_hand.build_frame(300, *record),) for record in records]
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(), st.text(), st.integers(-(2**31), 2**31 - 1), st.text()),
        min_size=30,
    )
)
def test_round_trip_preserves_records(spark, records):
    frames_df = create_df(spark, records, schemas.RECORD_SCHEMA).select(
        encode_frame().alias("frame")
    )
    assert to_multiset(
        decode_frames(frames_df, default_schema_registry(spark)), *schemas.RECORD_FIELDS
    ) == to_multiset(records)


def test_rejects_truncated_frames_and_accepts_trailing_bytes(spark):
    frame = by_hand.build_frame(1, *RECORD)
    rows = decoded(
        spark, *[frame[:length] for length in range(len(frame))], frame + b"\xff\xff"
    )
    assert [row.status for row in rows] == ["bad_header"] * 5 + ["bad_body"] * (
        len(frame) - 5
    ) + ["ok"]
    assert {row[1:] for row in rows} == {(None,) * 4, RECORD}


def test_validates_each_field_of_frame_body(spark):
    # These frames are synthetic and deliberately malformed.
    header = b"\0\0\0\0\x01"
    cases = {
        header + b"\x01\0\0\0": "bad_body",
        header + b"\x02\xff\0\0\0": "bad_body",
        header + b"\x06\xed\xa0\x80\0\0\0": "bad_body",
        header + by_hand.encode_varint(2**31 - 1) + b"\0\0\0": "bad_body",
        header + b"\0\0" + by_hand.encode_varint(2**31) + b"\0": "bad_body",
        header + b"\0\0" + by_hand.encode_varint(-(2**31) - 1) + b"\0": "bad_body",
        header + b"\0\0" + by_hand.encode_varint(2**40) + b"\0": "bad_body",
        header + b"\x80\0\0\x82\x80\0\0": "ok",
        b"\x01\0\0\0\x01\0\0\0\0": "bad_header",
        b"\0\0\0\0\x02\0\0\0\0": "unknown_schema",
        None: "no_value",
    }
    assert [row.status for row in decoded(spark, *cases)] == list(cases.values())


def test_only_flat_schemas_with_required_fields_are_usable(spark):
    base_schema = by_hand.avro_schema(schemas.RECORD_TYPES)
    cases = {
        base_schema: True,
        by_hand.avro_schema(
            schemas.RECORD_TYPES | {"username": {"type": "string", "doc": "who"}}
        ): True,
        by_hand.avro_schema(schemas.RECORD_TYPES | {"loginattempt": "long"}): False,
        by_hand.avro_schema(schemas.RECORD_TYPES | {"note": ["null", "string"]}): False,
        by_hand.avro_schema(
            schemas.RECORD_TYPES | {"note": [{"type": "string"}]}
        ): False,
        by_hand.avro_schema(
            schemas.RECORD_TYPES | {"tags": {"type": "array", "items": "string"}}
        ): False,
        by_hand.avro_schema(schemas.RECORD_TYPES | {"twin": "string"}).replace(
            "twin", "username"
        ): False,
        base_schema.replace("ipadress", "ipaddress"): False,
        base_schema.replace("record", "enum"): False,
        '"string"': False,
        "not json": False,
    }
    writer_schemas_df = parse_writer_schemas(
        create_df(spark, list(enumerate(cases)), schemas.LOGIN_SCHEMAS)
    )
    assert [
        row.usable for row in writer_schemas_df.orderBy("schema_id").collect()
    ] == list(cases.values())


def test_decodes_required_fields_from_wide_schema(spark):
    extra_fields = {
        f"extra{index}": ("int", "string")[index % 2] for index in range(36)
    }
    registry_df = create_df(
        spark,
        [(5, by_hand.avro_schema(extra_fields | schemas.RECORD_TYPES))],
        schemas.LOGIN_SCHEMAS,
    )
    frames_df = create_df(
        spark,
        [(by_hand.build_frame(5, *[300, "x" * 200] * 18, *RECORD),)],
        "frame binary",
    )
    assert to_multiset(
        decode_frames(frames_df, registry_df).where("status = 'ok'"),
        *schemas.RECORD_FIELDS,
    ) == to_multiset([RECORD])


def test_decoded_log_matches_reference_implementation(spark, data_dir):
    registry = {
        row["schema_id"]: row["schema_json"]
        for row in read_rows(data_dir, "login_schemas")
    }
    frames = read_rows(data_dir, "login_frames")
    expected = [
        (row["seq"], *by_hand.decode(row["frame"], registry).values()) for row in frames
    ]
    assert to_multiset(decode_login_frames(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize("runs", [1, 2])
def test_jobs_write_valid_rows_and_quarantine_invalid_rows(spark, tmp_path, runs):
    valid_row = make_login_row(1, "ann", "a", 0)
    incomplete_row = (2, 0, ms_to_datetime(T0), None, "bob", None, None, "x")
    for _ in range(runs):
        logins_df = create_df(spark, [valid_row, incomplete_row])
        frames_table, encode_rejects = encode_log(
            logins_df, f"{tmp_path}/frames", f"{tmp_path}/unencoded"
        )
    assert to_multiset(encode_rejects.read()) == to_multiset(
        [(*incomplete_row, "missing ipadress,loginattempt")]
    )

    malformed_row = (3, 0, ms_to_datetime(T0), None, b"foreign")
    log_df = frames_table.read().union(
        create_df(spark, [malformed_row], schemas.LOGIN_FRAMES)
    )
    decoded_table, decode_rejects = decode_log(
        log_df, default_schema_registry(spark), f"{tmp_path}/rows", f"{tmp_path}/failed"
    )
    assert to_multiset(decoded_table.read()) == to_multiset([(*valid_row, 1)])
    assert to_multiset(decode_rejects.read()) == to_multiset(
        [(*malformed_row, None, "bad_header")]
    )
