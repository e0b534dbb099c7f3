"""Tests for JSON messages and topics. The malformed payloads are synthetic."""

import json
import logging
from datetime import datetime
from random import Random

import pytest

from shelfmark.errors import EmptyInputError, MissingColumnsError, MissingInputError
from shelfmark.locations import Location
from shelfmark.operators.messages import (
    decode_messages,
    decode_typed,
    encode_messages,
    find_offset_gaps,
)
from shelfmark.plans.ingestion import confirm_delivery, publish_validated
from shelfmark.queries import topic as jobs
from shelfmark.queries.layers_sql import LATEST_PER_ISBN
from shelfmark.queries.lineage import run_facets
from shelfmark.queries.shared_sql import ACCEPTED, FIELDS
from shelfmark.schemas import ACCEPTED_BOOK_SCHEMA, BOOK_FIELDS
from shelfmark.sources.topics import FolderTopic, from_kafka_records
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    make_typed_book,
)

NON_OBJECT_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "12",
        '"isbn"',
        "[]",
        '[{"isbn": "1"}]',
        "{",
        '{"isbn": "1',
        "{'isbn': '1'}",
        "{isbn: 1}",
    ),
    *(
        '{"isbn": 1,}',
        '{"isbn": 01}',
        '{"isbn": 01.5}',
        '{"isbn": NaN}',
        '{"isbn": +1}',
        '{"isbn": 1.}',
    ),
    *(
        '{"isbn": "a\nb"}',
        '{"isbn": "\\x"}',
        '{"a": 1 /* note */}',
        '{"a": [1,]}',
        "\ufeff{}",
        '""',
        "true",
    ),
    *(
        "{} x",
        "{} {}",
        "{},{}",
        "{}]",
        '{"a": 1}}',
        '{}],"parts":[{}',
        '{"isbn": "1\t}',
    ),
    *(
        '{"a": [1}}',
        '{"a": [1 2]}',
        '{"a": {"b"}}',
        '{"a": {1: 2}}',
        '{"a": ["\\x"]}',
        '{"a": [s]}',
        '{"a": []} []',
    ),
]
EXPECTED_ISBN_BY_PAYLOAD = {
    "{}": None,
    ' {"isbn" : null}\n': None,
    '{"ISBN": "1"}': None,
    '{"inner": {"isbn": "1"}}': None,
    '{"isbn": ""}': "",
    '{"isbn": " a\\n\\"b\\\\ \\u0643"}': ' a\n"b\\ ك',
    '{"\\u0069sbn": "1"}': "1",
    '{"isbn": "first", "isbn": "last"}': "last",
    '{"isbn": "first", "isbn": null}': None,
    '{"isbn": 9780000000001}': "9780000000001",
    '{"isbn": 123456789012345678901234567890}': "123456789012345678901234567890",
    '{"isbn": 2020.0}': "2020.0",
    '{"isbn": 12345678.00}': "12345678.00",
    '{"isbn": 1e3}': "1e3",
    '{"isbn": -0}': "-0",
    '{"isbn": true}': "true",
    '{"isbn": [1,"a"]}': '[1,"a"]',
    '{"isbn": "at: 1.50, or so"}': "at: 1.50, or so",
    '{"a": {"b": [1.0, {"c": "}"}]}, "d": 2.50, "isbn": 1.50}': "1.50",
    '{"isbn":\n{ "a" : "\\u0041\\\\]",\t"b": [ ] } , "c": {}}': '{ "a" : "\\u0041\\\\]",\t"b": [ ] }',
}
UNUSUAL_VALUES = [
    *('[{"a":' * (depth // 2) + "[1]" + "}]" * (depth // 2) for depth in (9, 50, 2_000))
]
UNUSUAL_VALUES += ["1" * 1_001, "[1.50, 1e400]"]


def decode(spark, payloads) -> dict:
    messages_df = make_df(
        spark, ({"payload": payload} for payload in payloads), "payload string"
    )
    return {
        payload: rest
        for payload, *rest in collect_sorted_rows(
            decode_messages(messages_df), "payload", "decoded", "isbn"
        )
    }


def test_decode_requires_single_valid_json_object(spark):
    assert decode(spark, NON_OBJECT_PAYLOADS) == dict.fromkeys(
        NON_OBJECT_PAYLOADS, [False, None]
    )


def test_decode_preserves_original_field_text(spark):
    assert decode(spark, EXPECTED_ISBN_BY_PAYLOAD) == {
        payload: [True, isbn] for payload, isbn in EXPECTED_ISBN_BY_PAYLOAD.items()
    }


def compute_expected_decoding(payload: str) -> list:
    try:
        parsed = json.loads(payload, parse_int=str, parse_float=str)
    except ValueError:
        return [False, None]
    return [True, parsed.get("isbn")] if isinstance(parsed, dict) else [False, None]


def test_decode_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = Random(3)
    valid_payloads = [
        r'{"a": "x\": 1.0, \\", "isbn": 12.50}',
        '{"n":{"isbn":1.0,"b":[2e3]},"isbn":-0.10 ,"isbn2":"é"}',
    ]

    def mutate(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *'{}[]",:\\.-+eE019 \t'])
            + text[position + rng.randrange(2) :]
        )

    payloads = {mutate(mutate(rng.choice(valid_payloads))) for _ in range(20_000)}
    assert decode(spark, payloads) == {
        payload: compute_expected_decoding(payload) for payload in payloads
    }


def test_large_payload_is_decoded_without_truncation(spark):
    text = 'word "quoted" \\ ' * 50_000
    payload = json.dumps({**{f"member{n}": n / 2 for n in range(3_000)}, "isbn": text})
    assert decode(spark, [payload]) == {payload: [True, text]}


def test_published_records_round_trip(spark, odd_dir):
    published = jobs.publish_accepted_books(spark, odd_dir).toArrow()
    accepted = run_sql(f"WITH {ACCEPTED} SELECT {FIELDS} FROM accepted", odd_dir)
    assert_same_rows(published.drop_columns("payload"), accepted)
    for message in published.to_pylist():
        assert json.loads(message.pop("payload")) == message


def test_typed_records_preserve_nulls_and_serialize_dates_and_timestamps_as_strings(
    spark, odd_dir
):
    expected = {}
    for row in run_sql(LATEST_PER_ISBN, odd_dir).drop_columns("versions").to_pylist():
        submission_date = row["submission_date"]
        serialized = {
            "submission_date": submission_date and str(submission_date),
            "ingestion_time": str(row["ingestion_time"]),
        }
        expected[row["record_id"]] = row | serialized
    published = jobs.publish_typed_records(spark, odd_dir).toArrow().to_pylist()
    assert len(published) == len(expected)
    for message in published:
        assert (
            json.loads(message.pop("payload"))
            == message
            == expected[message["record_id"]]
        )


@pytest.mark.parametrize(
    "content, error",
    [
        (None, MissingInputError),
        ("", EmptyInputError),
        (",".join(BOOK_FIELDS) + "\n", EmptyInputError),
        ("book_id,title\n1,Tides\n", MissingColumnsError),
    ],
)
def test_invalid_source_publishes_nothing(spark, folder, tmp_path, content, error):
    source = tmp_path / "books.csv"
    if content is not None:
        source.write_text(content)
    with pytest.raises(error):
        publish_validated(Location(spark, str(source)), FolderTopic(folder))
    assert not folder.exists()


def test_publish_is_idempotent_per_batch_and_assigns_unique_message_ids(spark, folder):
    topic = FolderTopic(folder)
    messages_df = encode_messages(
        make_df(spark, [make_typed_book()] * 5, ACCEPTED_BOOK_SCHEMA)
    )
    assert [topic.publish(messages_df, batch) for batch in (1, 1, 2)] == [5, 5, 5]
    assert (
        topic.read().count()
        == topic.read().select("message_id").distinct().count()
        == 10
    )
    assert find_offset_gaps(topic.read()).isEmpty()


@pytest.mark.parametrize(
    "job",
    [jobs.publish_accepted_books, jobs.publish_typed_records],
    ids=["accepted", "typed"],
)
def test_job_retry_is_idempotent_but_new_batch_republishes(spark, odd_dir, folder, job):
    first_result = job(spark, odd_dir, folder.uri).toArrow()
    assert_same_rows(job(spark, odd_dir, folder.uri), first_result)
    assert job(spark, odd_dir, folder.uri, batch=5).count() == 2 * first_result.num_rows


def test_incomplete_delivery_warns_without_failing(spark, folder, caplog):
    books_df = make_df(spark, [make_typed_book()] * 3, ACCEPTED_BOOK_SCHEMA)
    topic = FolderTopic(folder)
    topic.publish(encode_messages(books_df.limit(2)))
    with caplog.at_level(logging.WARNING, "shelfmark"):
        assert collect_sorted_rows(confirm_delivery(books_df, topic)) == [
            (3, 2, 2, 2, True)
        ]
    assert "2 of 3" in caplog.text


def test_detects_offset_gaps_at_and_across_block_boundaries(spark):
    offsets = [-65, -1, 0, 62, 63, 64, 64, 127, 129, 1_000, 4_095, 4_096, 8_191, 8_193]
    messages_df = make_df(
        spark,
        ({"topic_partition": 3, "topic_offset": offset} for offset in offsets),
        "book_messages",
    )
    gaps = [
        (-64, -2),
        (1, 61),
        (65, 126),
        (128, 128),
        (130, 999),
        (1_001, 4_094),
        (4_097, 8_190),
        (8_192, 8_192),
    ]
    assert collect_sorted_rows(find_offset_gaps(messages_df)) == [
        (3, first, last, last - first + 1) for first, last in gaps
    ]


def test_converts_kafka_records_to_messages(spark):
    headers_type = "array<struct<key string, value binary>>"
    schema = f"partition int, offset bigint, timestamp timestamp, value binary, headers {headers_type}"
    record = {"partition": 0, "offset": 7, "timestamp": at(0), "value": "{}".encode()}
    with_sender = record | {"headers": [{"key": "sender", "value": "دار".encode()}]}
    records_df = make_df(spark, [with_sender, record | {"offset": 8}], schema)
    noon = datetime(2026, 9, 7, 12)
    assert collect_sorted_rows(from_kafka_records(records_df)) == [
        (7, 0, 7, noon, "دار", "{}"),
        (8, 0, 8, noon, None, "{}"),
    ]


def test_resend_preserves_records_and_is_idempotent(spark, odd_dir, folder):
    resent_df = jobs.topic_resend(spark, odd_dir, folder.uri).drop("submission_id")
    assert_same_rows(
        decode_typed(FolderTopic(folder / "outbox").read(), ACCEPTED_BOOK_SCHEMA).drop(
            "payload"
        ),
        resent_df,
    )
    assert jobs.topic_resend(spark, odd_dir, folder.uri).isEmpty()


def test_payload_is_parsed_once_regardless_of_rule_count(spark, odd_dir):
    assert (
        get_executed_plan(jobs.topic_reconciliation(spark, odd_dir)).count("from_json(")
        == 1
    )
