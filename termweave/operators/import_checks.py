"""Dry-run checks on the bulk records, run before a database is stopped for an offline import."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import edge_type
from termweave.model import FROM_VOCABULARY, HAS_ANCESTOR, IN_DOMAIN, Staging
from termweave.operators.bulk import (
    EDGE_DATASETS,
    NODE_DATASETS,
    parse_id_space,
    parse_bulk_records,
)
from termweave.operators.combining import skew_join, union_all, union_with_table_name
from termweave.operators.graph import validate_edges
from termweave.operators.grouping import count_by_condition


def count_shared_id_space_errors(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the records that an importer with a single id space would reject, by dataset and `problem`."""
    records = {name: parse_bulk_records(df) for name, df in datasets.items()}
    nodes = union_with_table_name(
        {name: records[name].select("id", "labels") for name in NODE_DATASETS},
        "dataset",
    )
    edges = union_with_table_name(
        {
            name: records[name].select("src", "dst", "rel_type")
            for name in EDGE_DATASETS
        },
        "dataset",
    )
    id_counts = nodes.groupBy("id").count()
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            id_counts.withColumnRenamed("count", f"{endpoint}_nodes"),
            {endpoint: "id"},
            "left",
        )
    node_checks = {
        "duplicate_id": F.col("count") > 1,
        "empty_label": F.array_contains("labels", ""),
    }
    edge_checks = {
        "empty_type": F.expr("rel_type = ''"),
        "missing_end": F.expr("src_nodes IS NULL OR dst_nodes IS NULL"),
        "ambiguous_end": F.expr("src_nodes > 1 OR dst_nodes > 1"),
    }
    return union_all(
        count_by_condition(df, ["dataset"], checks, "problem", "record_count")
        for df, checks in (
            (skew_join(nodes, id_counts, "id", "left"), node_checks),
            (edges, edge_checks),
        )
    )


def summarize_id_columns(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the records, distinct ids and unresolved node references in each column that declares an id space."""
    node_ids = {
        kind: parse_bulk_records(datasets[name]).select("id").distinct()
        for name, kind in NODE_DATASETS.items()
    }

    def summarize_column(dataset: str, column: str) -> DataFrame:
        id_counts = (
            parse_bulk_records(datasets[dataset].select(f"`{column}`"))
            .toDF("id")
            .groupBy("id")
            .count()
        )
        if dataset in EDGE_DATASETS:
            id_counts = id_counts.join(
                node_ids[parse_id_space(column)].selectExpr("id", "true AS known"),
                "id",
                "left",
            )
        return id_counts.selectExpr(
            f"'{dataset}' AS dataset",
            f"'{column}' AS id_column",
            "coalesce(sum(count), 0) AS record_count",
            "count(*) AS distinct_ids",
            f"{'coalesce(sum(IF(known, 0, count)), 0)' if dataset in EDGE_DATASETS else '0L'} AS unresolved",
        )

    return union_all(
        summarize_column(name, column)
        for name, df in datasets.items()
        for column in df.columns
        if parse_id_space(column)
    )


def compare_load_paths(staging: Staging) -> DataFrame:
    """Count the edges of each type in an online load (with its own naming style), in the bulk files, and in both."""
    counts = (
        validate_edges(staging)
        .groupBy("family", "relationship_id", F.isnull("reason").alias("kept"))
        .count()
    )
    type_by_family = {
        "in_domain": IN_DOMAIN,
        "from_vocabulary": FROM_VOCABULARY,
        "ancestor": HAS_ANCESTOR,
    }
    fixed_type = F.coalesce(
        *(
            F.when(F.col("family") == family, name)
            for family, name in type_by_family.items()
        )
    )

    def derive_edge_type(style: str) -> Column:
        return F.coalesce(fixed_type, edge_type("relationship_id", style)).alias(style)

    path_counts = counts.select(
        "kept", "count", derive_edge_type("online"), derive_edge_type("bulk")
    ).selectExpr(
        "stack(2, online, IF(kept, count, 0L), 0L, 0L, bulk, 0L, count, IF(kept AND online = bulk, count, 0L))"
        " AS (rel_type, online_edges, bulk_edges, common_edges)"
    )
    totals = path_counts.groupBy("rel_type").agg(
        *(F.sum(name).alias(name) for name in path_counts.columns[1:])
    )
    return totals.where("online_edges + bulk_edges > 0")
