"""Exact nearest-neighbour search. Each task compares blocks of vectors and emits only its top candidates."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfmark.functions.block_matching import BlockMatcher
from shelfmark.operators.ordering import round_score, top_k
from shelfmark.scratch import materialize


@dataclass(frozen=True)
class VectorSearch:
    """Finds the ``k`` entries nearest to each question. Both sides must have a valid ``embedding``.

    The ``ids`` columns identify an entry and break ties in ascending order. ``distance`` is squared
    Euclidean, or negative cosine similarity if ``cosine`` is set. For each column in ``filters``, an
    entry must match the question's value unless that value is null.
    """

    ids: tuple[str, ...]
    k: int = 5
    cosine: bool = False
    filters: tuple[str, ...] = ()
    # Block sizes in vectors. A task or broadcast holds at most about one block of each side.
    question_block: int = 8_192
    entry_block: int = 32_768

    def search(self, questions: DataFrame, entries: DataFrame) -> DataFrame:
        """Return ``question_id``, the ids, ``distance`` and ``rank``, comparing distances at six decimals."""
        candidates = self.candidates(questions, entries)
        return top_k(
            candidates, ["question_id"], [round_score("distance"), *self.ids], self.k
        )

    def candidates(
        self, questions: DataFrame, entries: DataFrame, within: str | None = None
    ) -> DataFrame:
        """Return unranked candidates that include the top ``k``. ``within`` names a non-null filter column.

        If one side fits in a block, it is broadcast and the other is scanned without a shuffle.
        Otherwise, both sides are split into blocks and cogrouped.
        """
        if _has_at_most(questions, self.question_block):
            return self.candidates_for_block(
                self._questions(questions).toArrow(), entries
            )
        if _has_at_most(entries, self.entry_block):
            return self.candidates_in_block(questions, entries)
        return self.candidates_by_blocks(questions, entries, within)

    def candidates_for_block(
        self, questions: pa.Table, entries: DataFrame
    ) -> DataFrame:
        """Compute `candidates` by broadcasting one block of questions already on the driver."""
        matcher = self._matcher
        schema = self._result_schema(from_arrow_schema(questions.schema), entries)
        return _scan_with_broadcast(
            self._entries(entries),
            questions,
            lambda batch, block: matcher.best(block, batch),
            schema,
        )

    def candidates_in_block(
        self, questions: DataFrame, entries: DataFrame
    ) -> DataFrame:
        """Compute `candidates` by broadcasting the entries, which must fit in one block."""
        schema = self._result_schema(questions.schema, entries)
        return _scan_with_broadcast(
            self._questions(questions),
            self._entries(entries).toArrow(),
            self._matcher.best,
            schema,
        )

    def candidates_by_blocks(
        self, questions: DataFrame, entries: DataFrame, within: str | None = None
    ) -> DataFrame:
        """Compute `candidates` for inputs of any size. Each value of ``within`` gets its own grid of blocks."""
        group = (col(within) if within else lit(0)).alias("_group")

        def count_blocks(df: DataFrame, block_size: int, alias: str) -> DataFrame:
            return df.groupBy(group).agg(ceil(count("*") / block_size).alias(alias))

        grid_rows = count_blocks(questions, self.question_block, "_rows")
        grids = materialize(
            grid_rows.join(
                count_blocks(entries, self.entry_block, "_columns"), "_group"
            )
        )

        def group_by_tile(
            df: DataFrame, id_cols: tuple[str, ...], hash_axis: str, replica_axis: str
        ) -> GroupedData:
            tiles = (
                df.select("*", group)
                .join(grids, "_group")
                .withColumn(hash_axis, pmod(xxhash64(*id_cols), col(hash_axis)))
                .withColumn(
                    replica_axis, expr(f"explode(sequence(0, {replica_axis} - 1))")
                )
            )
            # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
            return tiles.toDF(*tiles.columns).groupBy("_group", "_rows", "_columns")

        question_tiles = group_by_tile(
            self._questions(questions), ("question_id",), "_rows", "_columns"
        )
        entry_tiles = group_by_tile(
            self._entries(entries), self.ids, "_columns", "_rows"
        )
        matcher = self._matcher
        schema = self._result_schema(questions.schema, entries)
        return question_tiles.cogroup(entry_tiles).applyInArrow(
            lambda left, right: matcher.best(left, right), schema
        )

    def _questions(self, questions: DataFrame) -> DataFrame:
        return questions.select("question_id", "embedding", *self.filters)

    def _entries(self, entries: DataFrame) -> DataFrame:
        return entries.select(*self.ids, "embedding", *self.filters)

    def _result_schema(
        self, question_schema: StructType, entries: DataFrame
    ) -> StructType:
        ids = (entries.schema[name] for name in self.ids)
        return StructType(
            [
                question_schema["question_id"],
                *ids,
                StructField("distance", DoubleType()),
            ]
        ).toNullable()

    @property
    def _matcher(self) -> BlockMatcher:
        return BlockMatcher(self.ids, self.k, self.cosine, self.filters)


def _has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Check whether ``df`` has at most ``max_rows`` rows, stopping the scan once the limit is exceeded."""
    return df.select().offset(max_rows).isEmpty()


def _scan_with_broadcast(
    df: DataFrame,
    block: pa.Table,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Compare each batch of ``df`` with a broadcast ``block``. The caller must check the block's size."""
    broadcast_block = df.sparkSession.sparkContext.broadcast(block)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compare(
                pa.Table.from_batches([batch]), broadcast_block.value
            ).to_batches()

    return df.mapInArrow(compare_batches, schema)
