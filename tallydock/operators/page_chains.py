"""Determine where each paginated fetch terminated.

The raw log contains every response, including retries and pages requested after the fetch should have
stopped. A chain is the responses of one fetch in arrival order; any after its terminal response are ignored.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.ordered_groups import OrderedGroups

# A page holds up to 1,000 entries and 600 KB, so a task can handle far fewer pages than ordinary rows.
PAGES_PER_TASK = 200

# The condition fields of ``ChainRules``. Stored as columns, they are enough to classify a response in its chain.
CONDITIONS = ("readable", "last_page", "failure", "recovery", "refusal")


@dataclass(frozen=True)
class ChainRules:
    """An endpoint's pagination termination rules, as SQL conditions on ``http_status`` and the parsed ``page``.

    Attributes:
        keys: columns that identify a chain.
        last_page: matches a readable page that completes the chain.
        refusal: matches a non-retryable response that terminates the chain immediately.
        failure: matches a response that counts towards the failure limit.
        patience: number of failures at which the fetch is aborted.
        recovery: matches a response that resets the failure count.
        refusal_voids: whether a refusal also discards the preceding pages.
        readable: matches a response whose page was parsed successfully.
    """

    keys: tuple[str, ...]
    last_page: str
    failure: str
    patience: int = 1
    recovery: str = "false"
    refusal: str = "false"
    refusal_voids: bool = False
    readable: str = "page IS NOT NULL"

    def recorded_in(self, pages: DataFrame) -> DataFrame:
        """Add the ``CONDITIONS`` as columns, so that chains can be traced later without the page bodies."""
        return pages.withColumns(
            {name: F.expr(getattr(self, name)) for name in CONDITIONS}
        )

    def on_records(self) -> "ChainRules":
        """Return equivalent rules that read the precomputed columns added by ``recorded_in``."""
        return replace(self, **{name: name for name in CONDITIONS})


def trace_chains(
    pages: DataFrame, rules: ChainRules, sized_by: DataFrame | None = None
) -> DataFrame:
    """Deduplicate responses and add the ``ending``, ``used`` and ``kept`` columns.

    ``ending`` is the chain's final status: complete, refused, gave_up or unfinished. ``used`` flags responses
    up to and including the terminal one. ``kept`` flags responses whose entries should be loaded. ``pages``
    must have the chain keys, ``response_id``, ``http_status`` and ``page`` (null for unreadable responses).
    """
    chains = OrderedGroups.of(
        pages,
        rules.keys,
        ["response_id"],
        sized_by=sized_by,
        rows_per_task=PAGES_PER_TASK,
        copies_share=["response_id"],
    )
    retries_exhausted = rules.failure
    if rules.patience > 1:
        chains = chains.with_running_sum(
            "_failures", F.expr(f"if({rules.failure}, 1, 0)")
        )
        chains = chains.with_running_max(
            "_forgiven", F.expr(f"if({rules.recovery}, _failures, 0)")
        )
        retries_exhausted = f"_failures - _forgiven >= {rules.patience}"
    terminal_status = F.expr(
        f"""CASE WHEN {rules.readable} AND ({rules.last_page}) THEN 'complete'
                 WHEN {rules.refusal} THEN 'refused'
                 WHEN {retries_exhausted} THEN 'gave_up' END"""
    )
    terminal_response = F.when(
        terminal_status.isNotNull(),
        F.struct("response_id", terminal_status.alias("ending")),
    )
    is_used = "coalesce(response_id <= _end.response_id, true)"
    is_discarded = "_end.ending <=> 'refused'" if rules.refusal_voids else "false"
    return (
        chains.with_group_min("_end", terminal_response)
        .rows()
        .selectExpr(
            *pages.columns,
            "coalesce(_end.ending, 'unfinished') AS ending",
            f"{is_used} AS used",
            f"{rules.readable} AND {is_used} AND NOT ({is_discarded}) AS kept",
        )
    )
