"""Run a single lookup against the stored graph. The lookup layout minimizes the data scanned."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from termweave.functions.naming import STANDARD_LABEL
from termweave.model import HAS_ANCESTOR
from termweave.operators import lookups
from termweave.schemas import InputError
from termweave.sources.graph_store import GraphStore

# Maps each request type to the regex that its value must match.
REQUEST_PATTERNS = {
    "id": r"-?\d+",
    "code": r"(?s).*",
    "standard": "",
    "out": r"-?\d+",
    "in": r"-?\d+",
}


def run_lookup(
    spark: SparkSession,
    location: str,
    request_type: str,
    value: int | str | None = None,
) -> DataFrame:
    """Return the `concept_id` and `name` of each match, and the `rel_type` of the edge followed, if any.

    'id' and 'code' find concepts by id or code, and 'standard' finds those labeled standard. Given a concept id,
    'out' follows its outgoing edges to other concepts, and 'in' follows its incoming HAS_ANCESTOR edges.
    """
    text = "" if value is None else str(value)
    if request_type not in REQUEST_PATTERNS or not re.fullmatch(
        REQUEST_PATTERNS[request_type], text
    ):
        raise InputError(
            f"Cannot look up {request_type} {text!r}; ask for id N, code TEXT, standard, out N or in N"
        )
    graph = GraphStore(spark, location).read()
    if request_type == "out":
        neighbors = lookups.out_neighbors(graph, int(text)).where(
            "neighbor_kind = 'Concept'"
        )
        return neighbors.selectExpr(
            "CAST(neighbor_id AS BIGINT) AS concept_id",
            "neighbor_name AS name",
            "rel_type",
        )
    if request_type == "in":
        return lookups.find_descendant_edges(graph, int(text)).selectExpr(
            "descendant_id AS concept_id",
            "descendant_name AS name",
            f"'{HAS_ANCESTOR}' AS rel_type",
        )
    if request_type == "id":
        nodes = lookups.find_concepts_by_id(graph.concept_nodes, int(text))
    elif request_type == "code":
        nodes = lookups.find_concepts_by_code(graph.concept_nodes, text)
    else:
        nodes = graph.concepts_labelled(STANDARD_LABEL)
    return nodes.selectExpr("concept_id", "name", "CAST(NULL AS STRING) AS rel_type")
