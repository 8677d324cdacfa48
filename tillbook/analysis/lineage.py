"""Trace plan switches back to a customer's original subscription."""

from pyspark.sql import DataFrame

from tillbook.functions.sql_text import alias_expressions
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import project, union_all
from tillbook.sources.storage import materialize

_ID_COLUMN = "global_subscription_id"


def subscription_lineage(records: DataFrame) -> DataFrame:
    """Return each subscription with the root of its predecessor chain and the number of switches.

    ``chain_end`` is FIRST if the root has no predecessor, BROKEN if it references an unknown one,
    and LOOP, with a null root, if the chain contains a cycle.

    Uses pointer jumping: each row tracks the chain segment traversed so far, and each iteration
    appends the next subscription's segment, doubling the distance. A chain of n switches therefore
    takes about log2(n) joins. Each iteration resolves at least one chain while acyclic chains
    remain; once none is resolved, all remaining chains contain cycles.
    """
    predecessors = records.selectExpr(
        "previous_subscription_global_id AS named_id"
    ).distinct()
    chains = materialize(
        lookup(records, predecessors, _ID_COLUMN, "named_id").selectExpr(
            _ID_COLUMN,
            *alias_expressions(
                chain_end="if(previous_subscription_global_id IS NULL, 'FIRST', NULL)",
                root_subscription_id=_ID_COLUMN,
                root_start_date="start_date",
                switch_count="0L",
                next_id="previous_subscription_global_id",
                is_predecessor="named_id IS NOT NULL",
            ),
        )
    )
    resolved: list[DataFrame] = []
    previous_unresolved_count = None
    while True:
        resolved.append(chains.filter("chain_end IS NOT NULL"))
        unresolved = chains.filter("chain_end IS NULL")
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_unresolved_count):
            break
        previous_unresolved_count = unresolved_count
        # Most subscriptions have no successor, so they can be excluded from the lookup side of the join.
        chains = materialize(
            _extend_chains(
                unresolved, union_all([*resolved, unresolved]).filter("is_predecessor")
            )
        )

    cyclic_chains = unresolved.selectExpr(_ID_COLUMN, "'LOOP' AS chain_end")
    return union_all([*resolved, cyclic_chains]).drop("next_id", "is_predecessor")


def _extend_chains(chains: DataFrame, predecessor_chains: DataFrame) -> DataFrame:
    next_segments = predecessor_chains.selectExpr(
        f"{_ID_COLUMN} AS onward_id", "struct(*) AS onward"
    )

    def if_matched_sql(when_matched: str, otherwise: str) -> str:
        return f"if(onward_id IS NOT NULL, {when_matched}, {otherwise})"

    return project(
        lookup(chains, next_segments, "next_id", "onward_id"),
        chains.columns,
        chain_end=if_matched_sql("onward.chain_end", "'BROKEN'"),
        root_subscription_id=if_matched_sql(
            "onward.root_subscription_id", "root_subscription_id"
        ),
        root_start_date=if_matched_sql("onward.root_start_date", "root_start_date"),
        switch_count=if_matched_sql(
            "switch_count + 1 + onward.switch_count", "switch_count"
        ),
        next_id="onward.next_id",
    )
