"""DataFrame operators: parsing, conforming, joins, counts, tokens, graphs, similarity."""

from recordflow.operators.aggregate import count_by, top_by_count
from recordflow.operators.asof import join_as_of
from recordflow.operators.conform import conform
from recordflow.operators.encode import indicator
from recordflow.operators.expand import expand_counts
from recordflow.operators.graph import linked_groups
from recordflow.operators.join import hot_keys, join_on_key, join_small
from recordflow.operators.parse import (
    ACTION_FIELDS,
    PROFILE_FIELDS,
    field,
    line_is_valid,
    line_problem,
    malformed_lines,
    parse_fields,
    with_problem,
)
from recordflow.operators.route import route
from recordflow.operators.similarity import near_duplicate_pairs, word_sets
from recordflow.operators.union import union_all

__all__ = [
    "ACTION_FIELDS",
    "PROFILE_FIELDS",
    "conform",
    "count_by",
    "expand_counts",
    "field",
    "hot_keys",
    "indicator",
    "join_as_of",
    "join_on_key",
    "join_small",
    "line_is_valid",
    "line_problem",
    "linked_groups",
    "malformed_lines",
    "near_duplicate_pairs",
    "parse_fields",
    "route",
    "top_by_count",
    "union_all",
    "with_problem",
    "word_sets",
]
