"""Reports on Bronze records: layer row counts per load, and conflicts between book ids and ISBNs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, struct

from shelfmark.operators.components import connected_components
from shelfmark.operators.layers import get_latest_per_isbn
from shelfmark.operators.merge import compute_group_deltas
from shelfmark.operators.ordering import get_latest_per_key
from shelfmark.operators.skew import salted_join
from shelfmark.schemas import GOLD_GROUP_KEYS, LANDING_ORDER
from shelfmark.scratch import materialize


def layer_sizes_by_load(bronze: DataFrame) -> DataFrame:
    """Compute the Bronze, Silver and Gold row counts after each load, without rebuilding the layers."""
    projected = bronze.select("isbn", "load_no", *LANDING_ORDER, *GOLD_GROUP_KEYS)
    # From here on each ISBN or group has one row per load, so window partitions stay small.
    latest_per_load = get_latest_per_key(projected, ["isbn", "load_no"], LANDING_ORDER)
    latest = F.max(struct(*LANDING_ORDER, *GOLD_GROUP_KEYS)).over(
        Window.partitionBy("isbn").orderBy("load_no")
    )
    history = latest_per_load.select("isbn", "load_no", latest.alias("holder")).select(
        "isbn", "load_no", "holder.*"
    )
    group_counts = compute_group_deltas(history, "isbn", "load_no").withColumn(
        "books",
        F.sum("moved").over(Window.partitionBy(*GOLD_GROUP_KEYS).orderBy("load_no")),
    )
    layer_deltas = group_counts.selectExpr(
        "load_no",
        "0 AS bronze",
        "moved AS silver",
        "int(books > 0) - int(books - moved > 0) AS gold",
    ).unionByName(
        bronze.selectExpr("load_no", "1 AS bronze", "0 AS silver", "0 AS gold")
    )
    layers = ("bronze", "silver", "gold")
    return (
        layer_deltas.groupBy("load_no")
        .agg(*(F.sum(layer).alias(layer) for layer in layers))
        .selectExpr(
            "load_no",
            *(
                f"sum({layer}) OVER (ORDER BY load_no) AS {layer}_count"
                for layer in layers
            ),
        )
        .selectExpr(
            "*", "silver_count <= bronze_count AND gold_count > 0 AS invariants_hold"
        )
    )


def find_isbn_conflicts(bronze: DataFrame) -> DataFrame:
    """Find ISBNs shared by multiple books, and count the books that deduplication by ISBN drops entirely."""
    records = bronze.select("isbn", "book_id", "publisher_name", *LANDING_ORDER)
    latest_per_isbn = materialize(
        get_latest_per_isbn(
            records, count_distinct("publisher_name").alias("publisher_count")
        ).select("isbn", "publisher_count", col("book_id").alias("kept_book_id"))
    )
    pairs = (
        bronze.filter("isbn IS NOT NULL AND book_id IS NOT NULL")
        .select("isbn", "book_id")
        .distinct()
    )
    retained_books = latest_per_isbn.selectExpr(
        "kept_book_id AS book_id", "true AS kept"
    ).distinct()
    conflicts = (
        salted_join(pairs, retained_books, ["book_id"], spread_by=["isbn"], how="left")
        .groupBy("isbn")
        .agg(
            count("*").alias("book_count"), expr("count_if(kept IS NULL) AS books_lost")
        )
        .filter("book_count > 1")
    )
    return conflicts.join(latest_per_isbn, "isbn").select(
        "isbn", "book_count", "publisher_count", "kept_book_id", "books_lost"
    )


def cluster_book_ids(bronze: DataFrame) -> DataFrame:
    """Cluster book ids into connected components linked by shared ISBNs, ignoring placeholder ISBNs."""
    books = bronze.filter("book_id IS NOT NULL")
    pairs = materialize(
        books.filter(~col("isbn").rlike(r"\A( *|0*)\z"))
        .select("isbn", "book_id")
        .distinct()
    )
    # Link each book to the smallest book id for its ISBN (the anchor) to avoid generating all pairwise edges.
    anchors = pairs.groupBy("isbn").agg(
        F.min("book_id").alias("anchor"), count("*").alias("claimants")
    )
    edges = salted_join(
        pairs, anchors.filter("claimants > 1"), ["isbn"], spread_by=["book_id"]
    )
    components = connected_components(edges.selectExpr("anchor AS a", "book_id AS b"))

    # Attribute each ISBN to its anchor so that it is counted only once.
    isbn_counts = books.selectExpr("book_id", "0 AS isbns").union(
        anchors.selectExpr("anchor", "1")
    )
    members = materialize(
        isbn_counts.groupBy("book_id")
        .agg(F.sum("isbns").alias("isbns"))
        .join(components.withColumnRenamed("node", "book_id"), "book_id", "left")
        .withColumn("component", coalesce("component", "book_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("book_id").alias("cluster_id"),
        count("*").alias("cluster_books"),
        F.sum("isbns").alias("cluster_isbns"),
    )
    return salted_join(members, clusters, ["component"], spread_by=["book_id"]).drop(
        "component", "isbns"
    )
