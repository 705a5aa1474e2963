"""Build the seven datasets for a graph database's offline importer, and convert them back to graph tables.

A header field is `name:type` for a property, or one of `:ID`, `:START_ID`, `:END_ID`, `:LABEL` and `:TYPE`.
An id field may name an id space, as in `:ID(Domain)`; without one, all ids share a single space.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import (
    edge_type,
    is_standard,
    normalize_labels,
    node_label,
)
from termweave.functions.text import split_list
from termweave.model import (
    EDGE_TABLES,
    FROM_VOCABULARY,
    HAS_ANCESTOR,
    IN_DOMAIN,
    NODE_KINDS,
    Graph,
    Staging,
)
from termweave.operators.combining import listing_join
from termweave.operators.ends import with_endpoint_flags
from termweave.operators.graph import domain_nodes, vocabulary_nodes

# Dataset name -> node kind.
NODE_DATASETS = {
    "nodes_domain": "Domain",
    "nodes_vocabulary": "Vocabulary",
    "nodes_concept": "Concept",
}

# Dataset name -> graph edge table.
EDGE_DATASETS = {
    "rels_in_domain": "in_domain_edges",
    "rels_from_vocabulary": "from_vocabulary_edges",
    "rels_semantic": "semantic_edges",
    "rels_ancestor": "ancestor_edges",
}

LABEL_DELIMITER = ";"

# Staging column -> header field, for the properties of each large dataset in file order.
_CONCEPT_FIELDS = {
    "concept_name": "name:string",
    "concept_code": "concept_code:string",
    "standard_concept": "standard_concept:string",
    "invalid_reason": "invalid_reason:string",
    "valid_start_date": "valid_start_date:date",
    "valid_end_date": "valid_end_date:date",
    "synonyms": "synonyms:string[]",
}
_SEMANTIC_FIELDS = {
    "valid_start_date": "valid_start_date:date",
    "valid_end_date": "valid_end_date:date",
    "invalid_reason": "invalid_reason:string",
}
_ANCESTOR_FIELDS = {
    "min_levels_of_separation": "min_levels:int",
    "max_levels_of_separation": "max_levels:int",
}

# Header keyword -> output column name in `parse_bulk_records`.
_KEYWORD_COLUMNS = {"ID": "id", "START_ID": "src", "END_ID": "dst", "TYPE": "rel_type"}


def build_bulk_datasets(
    staging: Staging, id_spaces: bool = False, label_delimiter: str = LABEL_DELIMITER
) -> dict[str, DataFrame]:
    """Build the importer's datasets, with header fields as column names. Each is a projection without a shuffle.

    Edge endpoints are not validated. `id_spaces` qualifies ids by node kind, so that a domain and a vocabulary
    may share a key.
    """

    def format_id_field(keyword: str, kind: str) -> str:
        return f":{keyword}({kind})" if id_spaces else f":{keyword}"

    def alias_columns(fields: Mapping[str, str]) -> list[Column]:
        return [F.col(column).alias(field) for column, field in fields.items()]

    def build_nodes(df: DataFrame, key: str, kind: str) -> DataFrame:
        return df.withColumnRenamed(key, format_id_field("ID", kind)).withColumn(
            ":LABEL", F.lit(kind)
        )

    def build_edges(
        df: DataFrame,
        src_col: str,
        dst_col: str,
        kind: str,
        fields: Mapping[str, str],
        rel_type: Column,
    ):
        endpoint_fields = {
            src_col: format_id_field("START_ID", "Concept"),
            dst_col: format_id_field("END_ID", kind),
        }
        return df.select(
            *alias_columns({**endpoint_fields, **fields}), rel_type.alias(":TYPE")
        )

    concepts = staging.concepts_optimized
    labels = [
        F.lit("Concept"),
        node_label("domain_id"),
        F.when(is_standard(), "Standard"),
    ]
    return {
        "nodes_domain": build_nodes(staging.domain, "domain_id", "Domain"),
        "nodes_vocabulary": build_nodes(
            staging.vocabulary, "vocabulary_id", "Vocabulary"
        ),
        "nodes_concept": concepts.select(
            *alias_columns(
                {"concept_id": format_id_field("ID", "Concept"), **_CONCEPT_FIELDS}
            ),
            F.concat_ws(label_delimiter, *labels).alias(":LABEL"),
        ),
        "rels_in_domain": build_edges(
            concepts, "concept_id", "domain_id", "Domain", {}, F.lit(IN_DOMAIN)
        ),
        "rels_from_vocabulary": build_edges(
            concepts,
            "concept_id",
            "vocabulary_id",
            "Vocabulary",
            {},
            F.lit(FROM_VOCABULARY),
        ),
        "rels_semantic": build_edges(
            staging.concept_relationship,
            "concept_id_1",
            "concept_id_2",
            "Concept",
            _SEMANTIC_FIELDS,
            edge_type("relationship_id"),
        ),
        "rels_ancestor": build_edges(
            staging.concept_ancestor,
            "descendant_concept_id",
            "ancestor_concept_id",
            "Concept",
            _ANCESTOR_FIELDS,
            F.lit(HAS_ANCESTOR),
        ),
    }


def parse_id_space(field: str) -> str | None:
    """The id space that a header field names, such as 'Domain' for ':END_ID(Domain)'."""
    match = re.fullmatch(r":(?:START_|END_)?ID\((\w+)\)", field)
    return match and match.group(1)


def parse_bulk_records(
    dataset: DataFrame, label_delimiter: str = LABEL_DELIMITER
) -> DataFrame:
    """Rename and cast a dataset's columns according to its header.

    Keyword fields become `id`, `src`, `dst`, `rel_type` and `labels`. The files don't distinguish null from an
    empty string: an empty id or type is read as an empty string, an empty property as null.
    """

    def parse_field(field: str) -> Column:
        name, _, declared_type = field.partition(":")
        keyword = declared_type.partition("(")[0]
        value = F.col(f"`{field}`").cast("string")
        if keyword in _KEYWORD_COLUMNS:
            return F.coalesce(value, F.lit("")).alias(_KEYWORD_COLUMNS[keyword])
        if keyword == "LABEL":
            return F.split(value, re.escape(label_delimiter)).alias("labels")
        if declared_type == "string[]":
            return split_list(value).alias(name)
        return value.cast(declared_type or "string").alias(name)

    return dataset.select(*map(parse_field, dataset.columns))


def build_graph_from_records(records: Mapping[str, DataFrame]) -> Graph:
    """Build the graph tables from the seven datasets parsed by `parse_bulk_records`, keeping dangling edges.

    A concept's domain and vocabulary are recovered from its edge records. Its class is not in the files.
    """

    def cast_concept_ids(df: DataFrame, table: str) -> DataFrame:
        id_cols = ["src", "dst"] if EDGE_TABLES[table] == "Concept" else ["src"]
        return df.withColumns(
            {id_col: F.col(id_col).try_cast("bigint") for id_col in id_cols}
        )

    edges = {
        table: cast_concept_ids(records[dataset], table)
        for dataset, table in EDGE_DATASETS.items()
    }
    concepts = records["nodes_concept"].withColumns(
        {
            "concept_id": F.col("id").try_cast("bigint"),
            "labels": normalize_labels(F.col("labels")),
        }
    )
    for table, key in {
        "in_domain_edges": "domain_id",
        "from_vocabulary_edges": "vocabulary_id",
    }.items():
        key_lookup = (
            edges[table]
            .groupBy(F.col("src").alias("concept_id"))
            .agg(F.min("dst").alias(key))
        )
        concepts = concepts.join(key_lookup, "concept_id", "left")
    return Graph(
        concept_nodes=concepts.selectExpr(
            "concept_id",
            "name",
            "domain_id",
            "vocabulary_id",
            "CAST(NULL AS STRING) AS concept_class_id",
            "standard_concept",
            "concept_code",
            "valid_start_date",
            "valid_end_date",
            "invalid_reason",
            "synonyms",
            "labels",
        ),
        domain_nodes=domain_nodes(
            records["nodes_domain"].withColumnRenamed("id", "domain_id")
        ),
        vocabulary_nodes=vocabulary_nodes(
            records["nodes_vocabulary"].withColumnRenamed("id", "vocabulary_id")
        ),
        in_domain_edges=edges["in_domain_edges"],
        from_vocabulary_edges=edges["from_vocabulary_edges"],
        semantic_edges=edges["semantic_edges"].selectExpr(
            "src",
            "dst",
            "rel_type",
            "valid_start_date AS valid_start",
            "valid_end_date AS valid_end",
            "invalid_reason",
            "CAST(NULL AS STRING) AS relationship_id",
        ),
        ancestor_edges=edges["ancestor_edges"].select(
            "src", "dst", "rel_type", "min_levels", "max_levels"
        ),
    )


def with_resolved_flag(graph: Graph, table: str) -> DataFrame:
    """Return an edge table with a `resolved` column that is true when both endpoints exist as nodes."""
    if EDGE_TABLES[table] == "Concept":
        flagged = with_endpoint_flags(graph[table], graph.concept_nodes)
    else:
        node_table, key = NODE_KINDS[EDGE_TABLES[table]]
        dst_ids = graph[node_table].selectExpr(f"{key} AS dst", "true AS has_dst")
        flagged = listing_join(
            with_endpoint_flags(graph[table], graph.concept_nodes, ["src"]),
            dst_ids,
            "dst",
            "left",
        )
    return flagged.selectExpr(
        *graph[table].columns, "(has_src AND has_dst) IS TRUE AS resolved"
    )
