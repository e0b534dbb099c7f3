"""Token ids in raw binary shards, with a perfect hash index for fetching any document by its id.

A store is a directory containing:

- ``shard-N.bin``: raw little-endian token ids, 16-bit if they all fit and 32-bit otherwise.
  Documents are sorted by ascending id within and across shards.
- ``index-N.bin``: the index for documents whose fingerprint modulo the number of index files is N.
  It holds a `PerfectHash` followed by one `ENTRY` per document, in slot order. The fingerprint is
  the XXH64 of the document id, which is unique per id, so unknown ids are always detected.
- ``manifest.json``: the token id dtype, the number of index files and the length of each shard.
  It is written last as a commit marker; a store without it is incomplete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, xxhash64

from shelfmark.errors import MissingInputError
from shelfmark.llm.arrays import lengths_to_offsets, run_start_mask
from shelfmark.llm.batches import binary_array, iter_text_slices, text_bytes
from shelfmark.llm.perfect_hash import PerfectHash
from shelfmark.llm.token_ids import ID_TYPE, Encoder, broadcast_encoder
from shelfmark.locations import Location
from shelfmark.scratch import materialize

# Index entry that locates a document. Offset and length are in tokens, not bytes.
ENTRY = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)

KEYS_PER_INDEX = 1 << 16

_MANIFEST = "manifest.json"
_ENTRY_COLUMNS = "doc_id bigint, offset bigint, shard int, length int"
# Must match the seed of Spark's xxhash64.
_FINGERPRINT_SEED = 42
# Documents that start within the same chunk of this many tokens are read together by one task.
_IDS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store created by `write_token_store`.

    Tasks access its files through Arrow, so they can be on HDFS, an object store or a mounted file system.
    """

    uri: str
    id_type: str
    indexes: int
    shard_lengths: list[int]

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open the store at a URI or an absolute path. No Spark session is needed."""
        fs, path = _resolve_path(uri, _MANIFEST)
        if fs.get_file_info(path).type == FileType.NotFound:
            raise MissingInputError(f"There is no complete token store at {uri}.")
        with fs.open_input_file(path) as manifest:
            return cls(uri, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Reads one bounded-size index and one shard range."""
        digest = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _FINGERPRINT_SEED
        )
        fingerprints = np.array([digest], np.uint64).view(np.int64)
        _, entries = self._find(
            self._read_index(int(fingerprints[0]) % self.indexes), fingerprints
        )
        return (
            self._read_ids(entries["shard"][0], entries["offset"], entries["length"])
            if entries.size
            else None
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch the token ids for each row whose ``doc_id`` is in the store.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.
        """

        def lookup_entries(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            index = self._read_index(key[0].as_py())
            for batch in batches:
                matched_rows, entries = self._find(
                    index, batch["fingerprint"].to_numpy()
                )
                locations = {
                    name: entries[name] for name in ("offset", "shard", "length")
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(matched_rows), **locations}
                )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_starts = lengths_to_offsets(self.shard_lengths)
            for batch in batches:
                doc_id, offset, shard, length = (
                    column.to_numpy().astype(np.int64) for column in batch.columns
                )
                chunk_starts = np.flatnonzero(
                    run_start_mask(shard)
                    | run_start_mask(np.cumsum(length) // _IDS_PER_CHUNK)
                )
                for chunk in (
                    slice(*bounds) for bounds in pairwise([*chunk_starts, len(batch)])
                ):
                    ids = self._read_ids(
                        shard[chunk.start], offset[chunk], length[chunk]
                    )
                    start = shard_starts[shard[chunk]] + offset[chunk]
                    columns = [
                        doc_id[chunk],
                        start,
                        length[chunk],
                        binary_array(ids, lengths_to_offsets(length[chunk])),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

        doc_ids = keys.filter("doc_id IS NOT NULL").select(col("doc_id").cast("bigint"))
        matches = (
            doc_ids.withColumns(_hash_columns(self.indexes))
            .groupBy("index")
            .applyInArrow(lookup_entries, _ENTRY_COLUMNS)
        )
        partitioned = matches.repartition("shard", expr(f"offset DIV {_IDS_PER_CHUNK}"))
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            read_tokens, schema
        )

    def _read_index(self, index_id: int) -> tuple[PerfectHash, np.ndarray]:
        fs, path = _resolve_path(self.uri, f"index-{index_id:06d}.bin")
        with fs.open_input_file(path) as file:
            data = file.read()
        perfect_hash, header_size = PerfectHash.from_bytes(data)
        return perfect_hash, np.frombuffer(data, ENTRY, offset=header_size)

    @staticmethod
    def _find(
        index: tuple[PerfectHash, np.ndarray], fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and entries of the fingerprints found in the index."""
        perfect_hash, table = index
        slots = perfect_hash.slots(fingerprints)
        matched_rows = np.flatnonzero(slots >= 0)
        matched_rows = matched_rows[
            table["fingerprint"][slots[matched_rows]] == fingerprints[matched_rows]
        ]
        return matched_rows, table[slots[matched_rows]]

    def _read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        fs, path = _resolve_path(self.uri, f"shard-{shard:06d}.bin")
        # Coalesce contiguous documents into a single read.
        run_starts = np.flatnonzero(offsets != np.append(-1, offsets + lengths)[:-1])
        read_ranges = zip(
            offsets[run_starts].tolist(),
            np.add.reduceat(lengths, run_starts).tolist(),
            strict=True,
        )
        with fs.open_input_file(path) as file:
            data = b"".join(
                file.read_at(length * itemsize, offset * itemsize)
                for offset, length in read_ranges
            )
        if len(data) != lengths.sum() * itemsize:
            raise MissingInputError(f"{path} is shorter than its index says.")
        return np.frombuffer(data, self.id_type).astype(ID_TYPE)


def write_token_store(
    docs: DataFrame,
    output_dir: Location,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new or empty directory.

    A null or empty text is encoded as just ``end_id``. Rows are deduplicated by ``doc_id``, keeping
    the text that sorts first; rows with a null id could never be fetched and are dropped. Other
    columns are ignored, and empty input produces an empty store. Unless ``shards`` is given, Spark
    sizes the shards as it does shuffle partitions.
    """
    if output_dir.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    output_dir.make_folder()
    uri = (output_dir / _MANIFEST).parent.uri
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    id_type = "<u2" if get_encoder().largest_id < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield from _write_shard(
                chain([first_batch], batches), uri, get_encoder(), id_type
            )

    rows = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    partitioned = (
        rows.repartitionByRange(shards, "doc_id")
        if shards
        else rows.repartitionByRange("doc_id")
    )
    entries = materialize(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_shard, _ENTRY_COLUMNS
        )
    )

    shard_stats = (
        entries.groupBy("shard")
        .agg(count("*").alias("docs"), F.sum("length").alias("ids"))
        .collect()
    )
    lengths = [0] * (max((row.shard for row in shard_stats), default=-1) + 1)
    for row in shard_stats:
        lengths[row.shard] = row.ids
    num_indexes = max(
        math.ceil(sum(row.docs for row in shard_stats) / keys_per_index),
        len(shard_stats),
        1,
    )
    _write_indexes(entries, uri, num_indexes)
    (output_dir / _MANIFEST).write_text(
        json.dumps(
            {"id_type": id_type, "indexes": num_indexes, "shard_lengths": lengths}
        )
    )
    return TokenStore(uri, id_type, num_indexes, lengths)


def _hash_columns(num_indexes: int) -> dict[str, Column]:
    return {
        "fingerprint": xxhash64("doc_id"),
        "index": pmod(xxhash64("doc_id"), num_indexes),
    }


def _write_indexes(entries: DataFrame, uri: str, num_indexes: int) -> None:
    def write_index(rows: pa.Table) -> pa.Table:
        fingerprints = rows["fingerprint"].to_numpy()
        perfect_hash = PerfectHash.build(fingerprints)
        table = np.empty(len(rows), ENTRY)
        slots = perfect_hash.slots(fingerprints)
        for name in ENTRY.names:
            table[name][slots] = rows[name].to_numpy()
        with _open_atomic_writer(
            uri, f"index-{rows['index'][0].as_py():06d}.bin"
        ) as file:
            file.write(perfect_hash.to_bytes() + table.tobytes())
        return rows.select(["index"]).slice(0, 1)

    written = (
        entries.withColumns(_hash_columns(num_indexes))
        .groupBy("index")
        .applyInArrow(write_index, "index bigint")
    )
    for empty_index_id in set(range(num_indexes)) - {
        index_id for (index_id,) in written.collect()
    }:
        with _open_atomic_writer(uri, f"index-{empty_index_id:06d}.bin") as file:
            file.write(PerfectHash.build(np.empty(0, np.int64)).to_bytes())


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: Encoder, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted documents to the shard with its partition id, and yield their index entries."""
    shard = TaskContext.get().partitionId()
    offset = 0
    last_key = None
    with _open_atomic_writer(uri, f"shard-{shard:06d}.bin") as file:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            keys = rows["doc_id"].to_numpy()
            is_new_key = run_start_mask(keys)
            is_new_key[0], last_key = keys[0] != last_key, keys[-1]
            ids, bounds = encoder.encode(rows["text"].filter(is_new_key).to_pylist())
            file.write(ids.astype(id_type).tobytes())
            lengths = np.diff(bounds).astype(np.int32)
            locations = {
                "offset": offset + bounds[:-1],
                "shard": np.full_like(lengths, shard),
                "length": lengths,
            }
            yield pa.record_batch({"doc_id": keys[is_new_key], **locations})
            offset += len(ids)


def _resolve_path(uri: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(f"{'file://' * uri.startswith('/')}{uri}/{name}", safe=":/@")
    )


@contextmanager
def _open_atomic_writer(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites it with identical bytes."""
    fs, path = _resolve_path(uri, name)
    _, temp_path = _resolve_path(uri, f"_draft-{uuid4().hex}")
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)
