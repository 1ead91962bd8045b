"""Helpers for inspecting a DataFrame's physical plan."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

_OPERATOR_PATTERN = re.compile(r"([ :+-]*)(?:\*\(\d+\) )?(\w+)")


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `explain` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _parse_plan_tree(df: DataFrame) -> list[tuple[int, str]]:
    matches = map(_OPERATOR_PATTERN.match, get_query_plan(df, "simple").splitlines())
    return [(len(match[1]), match[2]) for match in matches if match]


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the plan's operator names in pre-order, with each operator before its inputs."""
    return [name for _, name in _parse_plan_tree(df)]


def get_downstream_operators(df: DataFrame, operator: str) -> list[str]:
    """Return the operators downstream of the first occurrence of `operator` in the plan."""
    ancestors = []
    for depth, name in _parse_plan_tree(df):
        ancestors = [node for node in ancestors if node[0] < depth]
        if name == operator:
            return [ancestor_name for _, ancestor_name in ancestors]
        ancestors.append((depth, name))
    raise AssertionError(f"the plan has no {operator}")
