"""Distributed evaluation of a small state machine over sequences that may be too long for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.runtime import checkpoint

BLOCK_STEPS = 256


def compute_entry_states(
    steps: DataFrame, keys: Sequence[str], place: str
) -> DataFrame:
    """Compute the ``state`` on entry to each step using a parallel prefix scan.

    The non-null ``keys`` identify a sequence, and ``place`` names its zero-based position column. Each
    sequence starts in state 0, and a step transitions from state ``s`` to ``moves[s]``. The transitions in
    a block compose into a single transition, so block entry states are computed recursively on fewer rows.
    """
    sorted_steps = F.sort_array(F.collect_list(F.struct(place, "moves"))).alias("steps")
    blocks = checkpoint(
        steps.groupBy(*keys, F.expr(f"{place} div {BLOCK_STEPS}").alias("block")).agg(
            sorted_steps
        )
    )
    transitions = F.col("steps.moves")
    if blocks.filter(F.col("block") > 0).isEmpty():
        blocks_with_state = blocks.withColumn("state", F.lit(0))
    else:
        block_transition = F.transform(
            transitions[0],
            lambda _, start: F.aggregate(
                transitions, start, lambda state, transition: transition[state]
            ),
        )
        block_states = compute_entry_states(
            blocks.select(
                *keys, F.col("block").alias(place), block_transition.alias("moves")
            ),
            keys,
            place,
        )
        blocks_with_state = blocks.join(
            block_states.withColumnRenamed(place, "block"), [*keys, "block"]
        )

    def append_next_state(states: Column, transition: Column) -> Column:
        return F.array_append(states, transition[F.element_at(states, -1)])

    entry_states = F.slice(
        F.aggregate(transitions, F.array("state"), append_next_state),
        1,
        F.size(transitions),
    )
    scanned = blocks_with_state.select(
        *keys, F.col("steps")[place].alias(place), entry_states.alias("state")
    )
    return scanned.select(*keys, F.inline(F.arrays_zip(place, "state")))
