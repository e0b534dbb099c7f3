"""Exact Jaccard similarity self-join over word shingles, using parity sketches to generate candidates.

1. Sketch every text in a single pass, and keep one representative per distinct shingle set.
2. Count sketch keys across the corpus, and prune documents with too few shared keys to have a match.
3. Group the rest into neighbourhoods by their rarest shared keys. Every matching pair shares at least one.
4. Verify each neighbourhood in tiles of bounded size, emitting only the connected components.

No step materializes all pairs in a group, and no candidate is missed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.arrays import lengths_to_offsets
from shelfmark.llm.batches import (
    list_array,
    text_bytes,
    unique_column_name,
    with_computed_columns,
)
from shelfmark.llm.parity_sketch import BAND_MASK, Similarity, fingerprint
from shelfmark.operators.components import connected_components
from shelfmark.operators.lookups import Lookup
from shelfmark.operators.skew import salted_join
from shelfmark.scratch import materialize, materialize_measured

# Target number of shingles per tile side. A fixed per-document overhead also bounds the number of documents.
TILE_SHINGLES = 250_000
_DOCUMENT_SHINGLES = 200

_PLACEMENT_COLUMNS = ("leader", "tiles", "anchor", "doc_id", "weight")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    The full text is split on whitespace, with A-Z lowercased. Two documents match if their exact
    Jaccard similarity is at least ``threshold``. A text with fewer than ``shingle_words`` words
    forms a single shingle; a text that is null or has no words has no shingles and never matches.

    Rows with the same id form one node with the union of their edges, and all of them are returned. Rows
    with a null id are not compared and get a null component. Other columns are ignored, and empty input
    produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    similarity = Similarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(docs, similarity))

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicate_groups = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    duplicate_groups = Lookup.store(
        duplicate_groups.filter("copies > 1").drop("copies")
    )
    with_original = duplicate_groups.join(
        valid_sketches, ["fingerprint"], spread_by=["doc_id"], how="left"
    )
    deduplicated = with_original.filter("original IS NULL OR original = doc_id")

    members = _build_neighbourhoods(
        _filter_candidates(
            deduplicated.select("doc_id", "fingerprint", "n_shingles", inline("bands"))
        )
    )
    edges = _verify_candidates(members, docs, similarity, tile_shingles)
    components = connected_components(
        edges.union(with_original.selectExpr("doc_id", "original"))
    )
    return sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component from `jaccard_components`, preserving all columns.

    Ties on id are broken by the smallest text in byte order. Rows with a null id are always kept.
    """
    keep_col = unique_column_name(docs, "is_kept")
    keep_flags = (
        jaccard_components(docs, shingle_words, threshold)
        .groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
        .select("doc_id", expr("doc_id = component_id").alias(keep_col))
    )
    keep_lookup = Lookup.store(keep_flags)
    flagged_docs = keep_lookup.attach(
        docs, {"doc_id": col("doc_id")}, spread_by=xxhash64("text")
    )
    deduplicated = flagged_docs.filter(col(keep_col).isNull())
    if not keep_lookup.rows.filter(col(keep_col)).isEmpty():
        first_row = min_by(struct("*"), text_bytes()).alias("row")
        deduplicated = deduplicated.union(
            flagged_docs.filter(col(keep_col))
            .groupBy("doc_id")
            .agg(first_row)
            .select("row.*")
        )
    return deduplicated.drop(keep_col)


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> tuple:
        shingle_sets = similarity.shingle_sets(texts)
        entries_by_doc = [list(similarity.keys(shingles)) for shingles in shingle_sets]
        bands, spare_counts, keys = (
            [entry[field] for entries in entries_by_doc for entry in entries]
            for field in range(3)
        )
        key_lists = list_array(
            np.concatenate([np.empty(0, np.int64), *keys]),
            lengths_to_offsets([len(band_keys) for band_keys in keys]),
        )
        columns = [
            pa.array(bands, pa.int64()),
            pa.array(spare_counts, pa.int32()),
            key_lists,
        ]
        entries = pa.StructArray.from_arrays(columns, ["band", "spare", "keys"])
        sizes = [len(shingles) for shingles in shingle_sets]
        fingerprints = [fingerprint(shingles) for shingles in shingle_sets]
        return (
            sizes,
            fingerprints,
            list_array(
                entries,
                lengths_to_offsets(
                    [len(doc_entries) for doc_entries in entries_by_doc]
                ),
            ),
        )

    schema = "n_shingles bigint, fingerprint binary, bands array<struct<band: bigint, spare: int, keys: array<bigint>>>"
    return with_computed_columns(
        docs, [text_bytes()], schema, lambda: sketch_batch
    ).drop("text")


def _filter_candidates(entries: DataFrame) -> DataFrame:
    """Keep the entries (one per document and band) that share more than ``spare`` keys with other entries."""
    singleton_keys = (
        entries.select("doc_id", explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .selectExpr("doc_id", f"key & {BAND_MASK} AS band", "-1 AS keys", "0 AS spare")
    )
    candidates = (
        singleton_keys.union(
            entries.selectExpr("doc_id", "band", "size(keys)", "spare")
        )
        .groupBy("doc_id", "band")
        .agg(expr("sum(keys) > max(spare) AS shares_enough"))
        .filter("shares_enough")
    )
    return materialize(
        Lookup.store(candidates).join(
            entries, ["doc_id", "band"], spread_by=["fingerprint"], how="semi"
        )
    )


def _build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return the members (``doc_id``, ``weight``) of each neighbourhood, keyed by ``leader``.

    Prefix filtering drops each entry's ``spare`` most frequent keys, such as those from boilerplate,
    which still leaves a shared key for every match. Keys with the same minimum ``doc_id`` form one
    neighbourhood, so near-duplicates are compared only a few times rather than once per shared key.
    """
    doc_keys = entries.select(
        "doc_id",
        "fingerprint",
        "n_shingles",
        "band",
        "spare",
        explode("keys").alias("key"),
    )
    key_stats = doc_keys.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("leader")
    )
    return (
        salted_join(
            doc_keys, key_stats.filter("holders > 1"), ["key"], spread_by=["doc_id"]
        )
        .groupBy("doc_id", "fingerprint", "n_shingles", "band", "spare")
        .agg(
            expr(
                "sort_array(collect_set(struct(holders, key, leader))).leader AS leaders"
            )
        )
        .selectExpr(
            "explode(array_distinct(slice(leaders, 1, greatest(size(leaders) - spare, 0)))) AS leader",
            "doc_id",
            f"n_shingles + {_DOCUMENT_SHINGLES} AS weight",
        )
        .distinct()
    )


def _verify_candidates(
    members: DataFrame, docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that span exactly the connected components within each neighbourhood.

    Large neighbourhoods are partitioned into tiles, and the anchor (the member with the smallest id) is
    replicated to every tile. Members connected to the anchor need no further comparison with each other,
    so a large cluster of near-duplicates takes linear time. Only members not connected to the anchor
    are compared against all other tiles, in a second pass.
    """
    members = materialize(members)
    candidate_ids = Lookup.store(members.select("doc_id").distinct())
    texts = candidate_ids.join(docs, ["doc_id"], spread_by=["text"], how="semi")
    texts = materialize(texts.select("doc_id", text_bytes().alias("text")).distinct())
    tile_count = ceil(F.sum("weight") / tile_shingles)

    sizes = members.groupBy("leader").agg(
        tile_count.alias("tiles"), expr("min(doc_id) anchor"), expr("count(*) n")
    )
    placements = Lookup.store(sizes.filter("n > 1").drop("n")).join(
        members, ["leader"], spread_by=["doc_id"]
    )
    assigned_tiles = when(expr("doc_id = anchor"), _all_buckets("tiles")).otherwise(
        array(_hash_bucket("tiles"))
    )
    tiled_members = placements.withColumns(
        {"tile": explode(assigned_tiles), "probes": lit(True)}
    )
    is_unanchored = expr("tiles > 1 AND root != anchor")
    roots, metrics = materialize_measured(
        _find_tile_components(tiled_members, texts, ["tile"], similarity),
        strays=count_if(is_unanchored),
    )
    edges = roots.select("doc_id", "root")

    if metrics["strays"]:
        unanchored = roots.filter(is_unanchored).drop("root")
        probe_bucket_counts = Lookup.store(
            unanchored.groupBy("leader").agg(tile_count.alias("bunches"))
        )
        probe_side = probe_bucket_counts.join(
            unanchored, ["leader"], spread_by=["doc_id"]
        ).withColumns(
            {
                "bunch": _hash_bucket("bunches"),
                "tile": explode(_all_buckets("tiles")),
                "probes": lit(True),
            }
        )
        target_side = probe_bucket_counts.join(
            placements, ["leader"], spread_by=["doc_id"]
        ).withColumns(
            {
                "bunch": explode(_all_buckets("bunches")),
                "tile": _hash_bucket("tiles"),
                "probes": lit(False),
            }
        )
        cross_tile_roots = _find_tile_components(
            probe_side.unionByName(target_side), texts, ["bunch", "tile"], similarity
        )
        edges = edges.union(
            cross_tile_roots.select("doc_id", "root")
            .filter("doc_id != root")
            .distinct()
        )
    return edges.toDF("a", "b")


def _hash_bucket(bucket_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), bucket_count_col)


def _all_buckets(bucket_count_col: str) -> Column:
    return sequence(lit(0), col(bucket_count_col) - 1)


def _find_tile_components(
    members: DataFrame, texts: DataFrame, tile_cols: list[str], similarity: Similarity
) -> DataFrame:
    """Label each member with its ``root``, the smallest id in its connected component within the tile."""

    def label_components(table: pa.Table) -> pa.Table:
        table = table.sort_by([("probes", "descending"), ("doc_id", "ascending")])
        doc_ids = table["doc_id"].to_numpy()
        probe_count = np.count_nonzero(table["probes"].to_numpy())
        labels = similarity.connect(
            similarity.shingle_sets(table["text"].to_pylist()), probe_count
        )
        roots = np.full(len(doc_ids), doc_ids.max())
        np.minimum.at(roots, labels, doc_ids)
        return table.select(_PLACEMENT_COLUMNS).append_column("root", [roots[labels]])

    members_with_text = members.select(*_PLACEMENT_COLUMNS, *tile_cols, "probes").join(
        texts, "doc_id"
    )
    schema = ", ".join(f"{name} bigint" for name in (*_PLACEMENT_COLUMNS, "root"))
    return members_with_text.groupBy("leader", *tile_cols).applyInArrow(
        label_components, schema
    )
