"""The registry's data model: the book record and the declared schemas of the input tables."""

# The ten fields of a book record, in table order.
BOOK_FIELDS = (
    "book_id",
    "isbn",
    "title",
    "author",
    "publisher_name",
    "publisher_city",
    "category",
    "language",
    "publication_year",
    "submission_date",
)

# Supported languages, and the default year for validating submissions.
LANGUAGES = ("Arabic", "English")
REGISTRY_YEAR = 2026

# Grouping keys for the Gold book counts.
GOLD_GROUP_KEYS = ("category", "language")

# Ordering columns: among rows with the same key, the one that sorts highest is the latest.
LANDING_ORDER = ("ingestion_time", "record_id")
UPLOAD_ORDER = ("uploaded_at", "file_id", "record_no")
SENDING_ORDER = ("sent_at", "message_id")
WRITING_ORDER = ("written_at", "doc_id")
ISSUE_ORDER = ("issued_at", "update_id")
# When updates are applied batch by batch, a later batch takes precedence even if it was issued earlier.
DELIVERY_ORDER = ("batch_no", *ISSUE_ORDER)

EMBEDDING_SIZE = 384


def _book_schema(**type_overrides: str) -> str:
    return ", ".join(
        f"{field} {type_overrides.get(field, 'string')}" for field in BOOK_FIELDS
    )


RAW_BOOK_SCHEMA = _book_schema()
ACCEPTED_BOOK_SCHEMA = _book_schema(book_id="bigint", publication_year="int")
SILVER_BOOK_SCHEMA = _book_schema(
    book_id="bigint", publication_year="int", submission_date="date"
)

# Row-level lineage columns for each layer. A job populates the ones it has values for.
BRONZE_LINEAGE_COLUMNS = {
    "submission_id": "bigint",
    "record_id": "bigint",
    "message_id": "bigint",
    "sent_at": "timestamp_ntz",
    "file_id": "bigint",
    "record_no": "bigint",
    "uploaded_at": "timestamp_ntz",
}
SILVER_LINEAGE_COLUMNS = BRONZE_LINEAGE_COLUMNS | {
    "versions": "bigint",
    "update_id": "bigint",
    "origin": "string",
}


def _layer_schema(book_schema: str, lineage_columns: dict[str, str]) -> str:
    return ", ".join(
        [
            book_schema,
            "ingestion_time timestamp_ntz",
            *(f"{name} {dtype}" for name, dtype in lineage_columns.items()),
        ]
    )


BRONZE_SCHEMA = _layer_schema(ACCEPTED_BOOK_SCHEMA, BRONZE_LINEAGE_COLUMNS)
SILVER_SCHEMA = _layer_schema(SILVER_BOOK_SCHEMA, SILVER_LINEAGE_COLUMNS)
GOLD_SCHEMA = "category string, language string, number_of_books bigint"

MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition int, topic_offset bigint, sent_at timestamp_ntz, "
    "sender string, payload string"
)

RUN_EVENT_SCHEMA = (
    "event_id bigint, flow_id bigint, run_id string, job_namespace string, job_name string, "
    "producer string, event_type string, event_time timestamp_ntz, facets string, gate_file string"
)
START, COMPLETE, FAIL = EVENT_TYPES = ("START", "COMPLETE", "FAIL")
INGESTION, LAKEHOUSE, QUALITY_GATE, RETRIEVAL = STAGES = (
    "ingestion",
    "lakehouse",
    "quality_gate",
    "retrieval",
)

INPUT_TABLES = {
    "submissions": f"submission_id bigint, load_no int, received_at timestamp_ntz, {RAW_BOOK_SCHEMA}",
    "upload_files": "file_id bigint, uploaded_at timestamp_ntz, sender string, csv_text string",
    "book_messages": MESSAGE_SCHEMA,
    "landed_books": f"record_id bigint, load_no int, ingestion_time timestamp_ntz, {ACCEPTED_BOOK_SCHEMA}",
    "book_updates": f"update_id bigint, batch_no int, issued_at timestamp_ntz, {ACCEPTED_BOOK_SCHEMA}",
    "quality_rules": (
        "rule_id bigint, layer string, check_name string, column_name string, kind string, "
        "allowed array<string>, min_value bigint, max_value bigint"
    ),
    "run_events": RUN_EVENT_SCHEMA,
    "book_texts": (
        "doc_id bigint, book_id bigint, written_at timestamp_ntz, category string, language string, "
        "doc_text string"
    ),
    "passages": (
        "passage_id bigint, book_id bigint, category string, language string, passage_text string, "
        "embedding array<float>"
    ),
    "test_questions": (
        "question_id bigint, question string, category string, language string, embedding array<float>"
    ),
    "judgments": "judgment_id bigint, question_id bigint, passage_id bigint, relevant boolean",
    "reader_questions": "ask_id bigint, asked_at timestamp_ntz, question string",
}
