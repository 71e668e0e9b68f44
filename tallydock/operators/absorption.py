"""Compute absorption probabilities for many small Markov chains in parallel."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def compute_absorption_probabilities(
    transitions: DataFrame, success_state: str, failure_state: str
) -> DataFrame:
    """Compute (chain, state, steps_out, chance) rows from transition counts (chain, state, next state, count).

    ``chance`` is the probability of reaching ``success_state`` before ``failure_state`` under the
    chain's observed transition frequencies. A chain has one row per pair of states rather than one
    per observed transition, so task memory is bounded by the number of distinct states.
    """

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def solve_chain(counts: pa.Table) -> pa.Table:
        sources = counts["state"].to_pylist()
        targets = counts["next_state"].to_pylist()
        state_index = {state: i for i, state in enumerate(sorted({*sources, *targets}))}
        weights = np.zeros((len(state_index), len(state_index)), dtype=np.int64)
        weights[
            [state_index[state] for state in sources],
            [state_index[state] for state in targets],
        ] = counts["count"].to_numpy()
        outgoing_counts = weights.sum(axis=1)

        is_success = np.array([state == success_state for state in state_index])
        is_nonterminal = np.array(
            [state not in (success_state, failure_state) for state in state_index]
        )
        # States with no path to success would make the system singular; their probability is 0.
        can_succeed = np.zeros(len(state_index), dtype=bool)
        while (
            expanded := is_nonterminal
            & weights[:, is_success | can_succeed].any(axis=1)
        ).sum() > can_succeed.sum():
            can_succeed = expanded
        transition_probs = weights[can_succeed] / outgoing_counts[can_succeed, None]
        success_probs = is_success.astype(float)
        success_probs[can_succeed] = np.linalg.solve(
            np.eye(len(transition_probs)) - transition_probs[:, can_succeed],
            transition_probs[:, is_success].sum(axis=1),
        )
        return pa.table(
            {
                "chain": pa.repeat(counts["chain"][0], len(state_index)),
                "state": pa.array(state_index.keys(), counts["state"].type),
                "steps_out": outgoing_counts,
                "chance": success_probs.clip(0.0, 1.0),
            }
        )

    chains = transitions.toDF("chain", "state", "next_state", "count").groupBy("chain")
    return chains.applyInArrow(
        solve_chain, "chain string, state string, steps_out bigint, chance double"
    )
