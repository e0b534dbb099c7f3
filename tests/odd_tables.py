"""Small input tables with frequent edge-case values and key skew (one hot key holds a third of the rows).

All data is synthetic, including the deliberately malformed JSON, CSV and vectors.
"""

import csv
import io
import json
import math
from random import Random

from shelfmark.schemas import BOOK_FIELDS, EMBEDDING_SIZE, STAGES
from tests.support import at, make_raw_book

_random = Random(7)
_pick = _random.choice

_CATEGORIES = ["Science", "science", "Science ", "Data Science", "History", "تاريخ", ""]
_WORDS = "sea tide Tide tide. dune star river atlas poem كتاب بحر İstanbul straße available? ΟΔΟΣ".split()
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "tab\t",
    "null",
]
_EDGE_CASE_VALUES = {
    "book_id": [
        None,
        "",
        "0",
        "-4",
        "+7",
        "12.0",
        " 9 ",
        "2.5",
        "abc",
        "٣",
        str(2**63 - 1),
        str(2**63),
    ],
    "isbn": [None, "", "  ", "007"],
    "title": [*_EDGE_CASE_TEXTS, "\u00a0\u2003", "عنوان"],
    "language": [None, "French", "arabic", "English "],
    "publication_year": [None, "2027", "2026", "1446", "2020.0", "20x0", "2147483648"],
    "submission_date": [
        None,
        "2026-9-8",
        "2026-01- 5",
        "2026/15/40",
        "2026-02-30",
        "0000-01-01",
        "2026-09-07 ",
    ],
}


def _chance(probability: float) -> bool:
    return _random.random() < probability


def _pick_skewed(hot_key, candidates):
    return hot_key if _chance(1 / 3) else _pick(candidates)


def _generate_raw_book(edge_case_rate: float = 0.06) -> dict:
    book = make_raw_book(
        book_id=str(_pick_skewed(46, range(1, 70))),
        isbn=_pick_skewed("0000000000000", [f"978{i:010}" for i in range(60)]),
        title=_pick(["Tides", "Dunes"]),
        publisher_name=_pick_skewed("Dune Press", ["Quill", "quill", "دار"]),
        category=_pick(_CATEGORIES),
        language=_pick(["Arabic", "English"]),
    )
    return book | {
        field: _pick(_EDGE_CASE_VALUES.get(field, _EDGE_CASE_TEXTS))
        for field in BOOK_FIELDS
        if _chance(edge_case_rate)
    }


def _generate_typed_book(edge_case_rate: float = 0.08) -> dict:
    book_id = (
        _pick([None, -1, 0])
        if _chance(edge_case_rate)
        else _pick_skewed(46, range(1, 90))
    )
    year = _pick([None, 1899, 1900, 2026, 2027]) if _chance(edge_case_rate) else 2020
    return _generate_raw_book(edge_case_rate) | {
        "book_id": book_id,
        "publication_year": year,
    }


def _with_duplicates(rows: list[dict]) -> list[dict]:
    rows = rows + _random.sample(rows, len(rows) // 8) + [rows[3]] * (len(rows) // 4)
    return _random.sample(rows, len(rows))


def _generate_payload(book: dict) -> str | None:
    if _chance(0.12):
        return _pick(
            [
                None,
                "",
                "{}",
                "[]",
                "12",
                '"text"',
                "{'book_id': 1}",
                '{"book_id": 1',
                "{} {}",
                "plain",
            ]
        )
    if _chance(0.5):
        book = book | {
            "publication_year": _pick([2020, 2020.0, 2020.5, True]),
            "extra": {"a": [1, {"b": 2}]},
        }
    return json.dumps(book, ensure_ascii=_chance(0.5))


def _generate_csv_text() -> str | None:
    if _chance(0.1):
        return _pick([None, "", "\n\n", ",".join(BOOK_FIELDS)])
    header = _random.sample(BOOK_FIELDS, _pick([10, 10, 10, 10, 9])) + _pick(
        [[], [], [], [], ["note"], ["isbn"]]
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=_pick(["\n", "\r\n"]))
    writer.writerow(header)
    for _ in range(_pick([1, 2, 3, 12])):
        book = _generate_raw_book(0.03)
        cells = [book.get(name, "True") for name in header]
        writer.writerow(
            cells[:-2] if _chance(0.03) else cells + ["x"] if _chance(0.03) else cells
        )
    return _pick(["", "", "\ufeff"]) + buffer.getvalue() + _pick(["", "\n"])


def _generate_text(*word_counts: int) -> str | None:
    if _chance(0.1):
        return _pick([None, "", " \t\u00a0"])
    separators = [" "] * 6 + ["\n", "\u00a0", "  ", "\u2003"]
    return "".join(
        _pick_skewed("the", _WORDS) + _pick(separators)
        for _ in range(_pick(word_counts))
    )


_CLUSTER_CENTERS = [
    [_random.gauss(0, 1) for _ in range(EMBEDDING_SIZE)] for _ in range(6)
]


def _generate_vector() -> list | None:
    scale = _pick([1, 1, 1, 4])
    vector = [
        scale * round(6 * (value + _random.gauss(0, 0.5))) / 128
        for value in _pick(_CLUSTER_CENTERS)
    ]
    if _chance(0.12):
        invalid_value = _pick([math.nan, math.inf, -math.inf, None])
        return _pick(
            [
                None,
                [],
                vector[:9],
                [0.0] * EMBEDDING_SIZE,
                [invalid_value, *vector[1:]],
                [*vector[1:], invalid_value],
            ]
        )
    return vector


def _generate_event(event_id: int) -> dict:
    run_index = _pick_skewed(0, range(60))
    facets = [
        None,
        "",
        "{",
        "[]",
        '{"recordCount": 5}',
        '{"recordCount": "5", "reason": "é\\n", "rate": 1.5}',
    ]
    facets += [
        json.dumps(
            {
                "bronze": _pick([5, 6]),
                "silver": _pick([4, 9]),
                "gold": _pick([0, 2, None]),
            }
        )
    ] * 4
    gate_results = [
        None,
        "",
        "{}",
        '{"all_passed": "true", "checks_passed": 6, "total_checks": 6}',
    ]
    gate_results += [
        json.dumps({"all_passed": passed, "checks_passed": 5, "total_checks": 6})
        for passed in (True, False)
    ]
    return {
        "event_id": event_id,
        "flow_id": None if _chance(0.1) else run_index // 6,
        "run_id": f"run-{run_index}",
        "job_namespace": "site",
        "job_name": "Ingestion" if _chance(0.03) else STAGES[run_index % 4],
        "producer": "tests",
        "event_type": _pick(
            [
                "START",
                "START",
                "START",
                "COMPLETE",
                "COMPLETE",
                "COMPLETE",
                "FAIL",
                "start",
            ]
        ),
        "event_time": at(run_index * 90 + _pick([0, 0, 1.5, 15, 16, 40])),
        "facets": _pick(facets),
        "gate_file": _pick(gate_results),
    }


def _make_rule(rule_id: int, layer: str, column: str, kind: str, **constraints) -> dict:
    return {
        "rule_id": rule_id,
        "layer": layer,
        "check_name": column,
        "column_name": column,
        "kind": kind,
        **constraints,
    }


def _generate_metadata() -> dict:
    return {
        "category": _pick([None, "Science", "History"]),
        "language": _pick([None, "Arabic", "English"]),
    }


_submissions = [
    {
        "submission_id": i,
        "load_no": _pick([1, 2, 4]),
        "received_at": at(_pick(range(0, 600, 20))),
        **_generate_raw_book(),
    }
    for i in range(-3, 200)
]
_messages = [
    {
        "message_id": i,
        "topic_partition": _pick_skewed(0, [1, 2]),
        "topic_offset": _pick([*range(140), -1, 2**40]),
        "sent_at": submission["received_at"]
        + (at(_pick([-1, 0, 0.25, 60, 61])) - at(0)),
        "sender": _pick([None, "Dune Press"]),
        "payload": _generate_payload(
            {field: submission[field] for field in BOOK_FIELDS}
        ),
    }
    for i, submission in enumerate(_random.choices(_submissions, k=200))
]
_landed = [
    {
        "record_id": i,
        "load_no": load_no,
        "ingestion_time": at(load_no % 4 * 1000 + load_no / 240),
    }
    | _generate_typed_book(load_no % 2 / 10)
    for i, load_no in enumerate(_random.choices(range(1, 7), k=160))
]
_updates = [
    {
        "update_id": i,
        "batch_no": _pick([1, 3, 4]),
        "issued_at": at(60 * _pick(range(3))),
        **_generate_typed_book(),
    }
    for i in range(90)
] + [
    {
        "update_id": 100 + i,
        "batch_no": 2,
        "issued_at": at(0),
        **_generate_typed_book(),
        "book_id": book_id,
    }
    for i, book_id in enumerate([None, None, 46, 3, 500])
]
_duplicated_passage = {
    "passage_text": "the sea and the star",
    "embedding": [value / 16 for value in map(round, _CLUSTER_CENTERS[0])],
}

EDGE_CASE_TABLES = {
    "submissions": _submissions,
    "upload_files": [
        {"file_id": i, "uploaded_at": at(i % 3), "csv_text": _generate_csv_text()}
        for i in range(50)
    ],
    "book_messages": _with_duplicates(_messages),
    "landed_books": _with_duplicates(_landed),
    "book_updates": _updates,
    "quality_rules": [
        _make_rule(1, "bronze", "book_id", "not_null"),
        _make_rule(
            2, "bronze", "language", "in_set", allowed=["Arabic", None, "English"]
        ),
        _make_rule(3, "bronze", "book_id", "between", max_value=10),
        _make_rule(4, "bronze", "load_no", "between"),
        _make_rule(
            5, "silver", "publication_year", "between", min_value=1900, max_value=2026
        ),
        _make_rule(6, "silver", "author", "in_set"),
        _make_rule(7, "gold", "number_of_books", "between", min_value=2),
        _make_rule(8, "gold", "category", "not_null"),
        _make_rule(9, "silver", "ISBN", "not_null"),
        _make_rule(10, "bronze", "title", "between", min_value=1),
        _make_rule(11, "bronze", "book_id", "in_set", allowed=["1"]),
        _make_rule(12, "platinum", "isbn", "not_null"),
        _make_rule(13, "silver", "isbn", "unique"),
    ],
    "run_events": _with_duplicates([_generate_event(i) for i in range(220)]),
    "book_texts": [
        {
            "doc_id": i,
            "book_id": _pick_skewed(46, range(30)),
            "written_at": at(_pick(range(3))),
            "doc_text": _pick(
                ["All rights reserved.", *[_generate_text(1, 15, 16, 25, 36, 120)] * 5]
            ),
            **_generate_metadata(),
        }
        for i in range(70)
    ],
    "passages": [
        {"passage_id": i, "book_id": _pick([None, 1, 2]), **_generate_metadata()}
        | _pick_skewed(
            _duplicated_passage,
            [
                {
                    "passage_text": _generate_text(2, 5, 15),
                    "embedding": _generate_vector(),
                }
            ],
        )
        for i in _random.sample(range(-5, 175), 180)
    ],
    "test_questions": [
        {
            "question_id": i,
            "question": _pick(["unheard-of", *[_generate_text(1, 2, 6)] * 5]),
            "embedding": _generate_vector(),
            **_generate_metadata(),
        }
        for i in range(30)
    ],
    "judgments": [
        {
            "judgment_id": i,
            "question_id": _pick_skewed(5, range(32)),
            "passage_id": _pick(range(180)),
            "relevant": _pick([True, True, False, None]),
        }
        for i in range(1500)
    ],
    "reader_questions": [
        {
            "ask_id": i,
            "asked_at": at(i),
            "question": _pick_skewed(
                "How many Arabic Data Science books are available?",
                [
                    None,
                    "",
                    "\u00a0",
                    "zzz",
                    "HISTORY  books in English",
                    "كتب تاريخ",
                    "Any science titles?",
                ],
            ),
        }
        for i in range(40)
    ],
}
