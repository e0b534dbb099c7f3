"""Exact keyword search by Okapi BM25, for a whole table of questions at once.

The plain way joins the questions' terms to the postings and sums per question and passage. On a
large corpus nearly all of those pairs come from a few common words, so a large search prunes
(MaxScore; Turtle and Flood, 1995), with the same results:

1. A trial on each question's rarest terms gives a score that its last result is sure to reach.
2. Its commonest terms, as many as cannot reach that score together, fetch no passages.
3. The others, its ``leads``, do. Each pair is scored in full from the passage's own term counts,
   and dropped on the spot if it falls short, so that only contenders are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    min_by,
    struct,
    xxhash64,
)

from shelfmark.functions.text import has_word
from shelfmark.operators.keyword_index import (
    BROADCAST_BYTES,
    BYTES_PER_TERM,
    KeywordIndex,
    count_terms,
    build_postings,
    tf_saturation,
)
from shelfmark.operators.ordering import round_score, scan_in_order, top_k
from shelfmark.operators.skew import salted_join
from shelfmark.scratch import materialize, materialize_measured

# Scores rank when rounded to six decimals, so anything this close to a bound may still tie with it.
_TIE_MARGIN = 2e-6

# A question is small but meets many passages, so tasks are sized by pairs and not by bytes.
_FEWEST_PAIRS_PER_TASK = 20_000
_MOST_PAIRS_PER_TASK = 50_000_000

# Adds up what a question's terms can reach, commonest first. Once the total gets to the assured
# score, that term and all rarer ones lead.
_MIN_ESSENTIAL_TERMS_SQL = """aggregate(
    reverse(asked.reach),
    struct(0D AS reach, 0 AS leads),
    (rest, reach) -> struct(rest.reach + reach AS reach, rest.leads + int(rest.reach + reach >= assured) AS leads)
).leads"""


@dataclass(frozen=True)
class _WorkloadStats:
    """What a table of questions measures, how many postings it names, and how many terms weigh below zero."""

    question_bytes: int
    pairs: float
    negative_terms: int


@dataclass(frozen=True)
class KeywordSearch:
    """Finds the ``k`` best passages of an index for each question.

    With ``best_per``, leading ids such as the book, only the best passage of each competes.
    """

    index: KeywordIndex
    k: int = 5
    best_per: Sequence[str] = ()
    # Up to this many pairs of question term and posting, scoring them all is cheaper than pruning.
    exhaustive_pairs: int = 2_000_000
    broadcast_bytes: int = BROADCAST_BYTES

    def search(self, questions: DataFrame, pad: bool = False) -> DataFrame:
        """For rows of ``question_id`` and ``question``, the ids of the results with ``score`` and ``rank``.

        With ``pad``, passages that share no token with the question compete too, at score 0.
        """
        asked, workload = self._analyse(questions)
        # Pruning counts on every term to raise a score, which a negative idf floor does not.
        if workload.pairs > self.exhaustive_pairs and not workload.negative_terms:
            scores = self._score_contenders(asked, workload)
        else:
            scores = self._score_all(asked, workload)
        if pad:
            padded = scores.unionByName(self._fillers(questions, asked, workload))
            scores = padded.groupBy("question_id", *self.index.ids).agg(
                F.sum("score").alias("score")
            )
        return self._rank(scores)

    def _analyse(self, questions: DataFrame) -> tuple[DataFrame, _WorkloadStats]:
        """Each question that has a known term, with its ``asked`` terms, rarest first.

        A term's ``boost`` is its idf times its repeats, and its ``reach`` the most that it adds to any score.
        """
        terms = build_postings(
            count_terms(questions, ["question_id"], "question", self.index.lowercase)
        )
        entry = "struct(df, term, tf * idf AS boost, tf * idf * ceiling AS reach)"
        asked, measured = materialize_measured(
            self.index.vocabulary.describe(terms, ["question_id"])
            .groupBy("question_id")
            .agg(expr(f"sort_array(collect_list({entry})) AS asked")),
            question_bytes=expr(
                f"sum(octet_length(array_join(asked.term, '')) + {BYTES_PER_TERM} * size(asked))"
            ),
            pairs=expr("sum(aggregate(asked.df, 0D, (total, df) -> total + df))"),
            negative_terms=expr("sum(size(filter(asked.boost, boost -> boost < 0)))"),
        )
        return asked, _WorkloadStats(**measured)

    def _score_all(self, asked: DataFrame, workload: _WorkloadStats) -> DataFrame:
        """The score of every passage that shares a term with a question."""
        pairs = self._pair_up(
            asked.selectExpr("question_id", "inline(asked)"), workload
        )
        gain = col("boost") * self._saturation(col("tf"))
        return pairs.groupBy("question_id", *self.index.ids).agg(
            F.sum(gain).alias("score")
        )

    def _pair_up(self, terms: DataFrame, workload: _WorkloadStats) -> DataFrame:
        """Each question's ``term`` beside each of its postings."""
        postings = self.index.postings
        posting_bytes = self.index.vocabulary.posting_bytes
        if posting_bytes <= self.broadcast_bytes:
            return _repartition_questions(terms, workload).join(
                broadcast(postings), "term"
            )
        if workload.question_bytes <= self.broadcast_bytes:
            return postings.join(broadcast(terms), "term")
        if workload.question_bytes <= posting_bytes:
            return salted_join(postings, terms, ["term"], spread_by=self.index.ids)
        return salted_join(terms, postings, ["term"], spread_by=["question_id"])

    def _score_contenders(
        self, asked: DataFrame, workload: _WorkloadStats
    ) -> DataFrame:
        """The scores of just those passages that may be among a question's results."""
        # The trial follows the very rare terms and one more, so that it finds enough passages to fill the list.
        trial = asked.withColumn(
            "leads", expr(f"1 + size(filter(asked.df, df -> df < {4 * self.k}))")
        )
        # Any passages give a valid bound, so about the square root of a term's postings are enough.
        tried = (
            xxhash64(*self.index.ids)
            % expr(f"greatest(bigint(sqrt(df / {2 * self.k})), 1)")
            == 0
        )
        bounds = (
            self._rank(self._score_in_full(self._follow_leads(trial, workload, tried)))
            .filter(col("rank") == self.k)
            .select("question_id", (col("score") - _TIE_MARGIN).alias("assured"))
        )
        bounded = asked.join(bounds, "question_id", "left").fillna({"assured": 0.0})
        planned = materialize(
            bounded.withColumn("leads", expr(_MIN_ESSENTIAL_TERMS_SQL))
        )
        scores = self._score_in_full(self._follow_leads(planned, workload, lit(True)))
        return scores.filter("score >= assured").select(
            "question_id", *self.index.ids, "score"
        )

    def _follow_leads(
        self, asked: DataFrame, workload: _WorkloadStats, followed: Column
    ) -> DataFrame:
        """Question beside passage, once for each leading ``term`` that the passage holds and is ``followed``."""
        passages = self.index.passages
        ids = list(self.index.ids)
        questions = asked.withColumn(
            "boosts", map_from_arrays("asked.term", "asked.boost")
        )
        lead = expr("inline(slice(asked, 1, leads))")
        held = explode(map_keys("counts")).alias("term")
        if self.index.vocabulary.posting_bytes <= self.broadcast_bytes:
            met = (
                _repartition_questions(questions, workload)
                .select("*", lead)
                .join(broadcast(passages.select(*ids, held)), "term")
            )
            return met.filter(followed).join(broadcast(passages), ids)
        if workload.question_bytes <= self.broadcast_bytes:
            met = passages.select("*", held).join(
                broadcast(questions.select("question_id", lead)), "term"
            )
            return met.filter(followed).join(broadcast(questions), "question_id")
        # With two large sides, the pairs of leading terms are shuffled: to their question, and then to their passage.
        met = self._pair_up(questions.select("question_id", lead), workload).filter(
            followed
        )
        met = materialize(met.select("question_id", *ids, "term"))
        posed = materialize(
            salted_join(met, questions.drop("asked"), ["question_id"], spread_by=ids)
        )
        return salted_join(posed, passages, ids, spread_by=["question_id"])

    def _score_in_full(self, met: DataFrame) -> DataFrame:
        """Keep each pair of question and passage once, at the first term that they share, and add its ``score``."""

        def add_gain(total: Column, term: Column) -> Column:
            return total + col("boosts")[term] * self._saturation(col("counts")[term])

        # As a one-row generator, the intersection is not computed again for the filter.
        shared = expr(
            "explode(array(array_intersect(map_keys(boosts), map_keys(counts))))"
        )
        pairs = met.withColumn("shared", shared).filter("shared[0] = term")
        return pairs.withColumn("score", aggregate("shared", lit(0.0), add_gain))

    def _saturation(self, tf: Column) -> Column:
        return tf_saturation(
            tf, col("passage_length"), self.index.vocabulary.mean_length
        )

    def _rank(self, scores: DataFrame) -> DataFrame:
        if self.best_per:
            rest = [name for name in self.index.ids if name not in self.best_per]
            best = min_by(struct(*rest, "score"), struct(-round_score("score"), *rest))
            scores = scores.groupBy("question_id", *self.best_per).agg(
                best.alias("best")
            )
            scores = scores.select("question_id", *self.best_per, "best.*")
        return top_k(
            scores,
            ["question_id"],
            [round_score("score").desc(), *self.index.ids],
            self.k,
        )

    def _fillers(
        self, questions: DataFrame, asked: DataFrame, workload: _WorkloadStats
    ) -> DataFrame:
        """Scores of zero for the first passages by id, the only ones that can win a tie at zero."""
        ids = self.index.ids
        passages = self.index.passages.select(*ids)
        posed = questions.filter(has_word(col("question"))).select("question_id")
        if not workload.negative_terms:
            first = (
                passages.orderBy(*ids)
                .limit(self.k)
                .agg(collect_list(struct(*ids)))
                .scalar()
            )
            fillers = posed.withColumn("first", first).select(
                "question_id", inline("first")
            )
        else:
            # Each passage that scores below zero may give its place to one further down the list.
            sinking = "aggregate(asked, 0L, (total, term) -> total + IF(term.boost < 0, term.df, 0))"
            places = posed.join(asked, "question_id", "left").selectExpr(
                "question_id",
                f"explode(sequence(0, coalesce({sinking}, 0) + {self.k - 1})) AS position",
            )
            fillers = places.join(scan_in_order(passages, [], ids), "position")
        return fillers.selectExpr("question_id", *ids, "0D AS score")


def _repartition_questions(questions: DataFrame, workload: _WorkloadStats) -> DataFrame:
    """Deal questions out ahead of a join with a broadcast corpus; their pairs then need no shuffle."""
    cores = questions.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        1,
        workload.pairs / _MOST_PAIRS_PER_TASK,
        min(cores, workload.pairs / _FEWEST_PAIRS_PER_TASK),
    )
    return questions.repartition(math.ceil(tasks), "question_id")
