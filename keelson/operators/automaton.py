"""Run a finite-state machine over each key's ordered rows, in parallel even within a single key.

Each row's state depends on the previous row, but a block of rows can be summarized as a mapping from entry state
to exit state. These mappings are computed for all blocks in parallel and composed per key, and each block is then
replayed from its actual entry state. All three stages are folds over bounded arrays.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.ordered import BLOCK, assign_ordered_blocks
from keelson.operators.shaping import with_costly_column

# Transition function: (state, symbol) -> next state.
Transition = Callable[[Column, Column], Column]

_SYMBOLS_PER_CHUNK = 128


def with_state(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    symbol_col: str,
    transition: Transition,
    n_states: int,
    start: int,
) -> DataFrame:
    """Add `state`, the machine's state before processing each row. States are integers in [0, `n_states`)."""
    blocks = assign_ordered_blocks(df, [*keys, *order_by])
    payload_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    block_rows = blocks.groupBy(*keys, BLOCK).agg(
        _collect_sorted(*order_by, *payload_cols).alias("row")
    )
    block_rows = with_costly_column(block_rows, "symbols", F.col("row")[symbol_col])
    with_entry_states = block_rows.join(
        _compute_entry_states(
            blocks, keys, order_by, symbol_col, transition, n_states, start
        ),
        [*keys, BLOCK],
        "left",
    )
    states = _states_before(
        F.col("symbols"), F.coalesce("_entry", F.lit(start)), transition
    )
    replayed = with_entry_states.select(
        *keys, F.inline(F.arrays_zip("row", states.alias("state")))
    )
    return replayed.select(*keys, "row.*", "state").select(*df.columns, "state")


def _compute_entry_states(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    symbol_col: str,
    transition: Transition,
    n_states: int,
    start: int,
) -> DataFrame:
    """Compute the entry state of every block except the first of each key."""
    next_block = F.lead(BLOCK).over(Window.partitionBy(*keys).orderBy(BLOCK))
    non_final_blocks = (
        blocks.select(*keys, BLOCK)
        .distinct()
        .withColumn("_next", next_block)
        .dropna(subset="_next")
    )
    symbols = blocks.join(non_final_blocks, [*keys, BLOCK]).groupBy(
        *keys, BLOCK, "_next"
    )
    symbols = symbols.agg(
        _collect_sorted(*order_by, symbol_col)[symbol_col].alias("symbols")
    )
    summaries = symbols.withColumn(
        "exits", _compute_exit_states(F.col("symbols"), transition, n_states)
    )
    chains = summaries.groupBy(*keys).agg(
        _collect_sorted("_next", "exits").alias("chain")
    )
    entry_states = _states_after(
        F.col("chain.exits"),
        F.lit(start),
        lambda state, exit_states: exit_states[state % F.size(exit_states)],
    )
    return chains.select(
        *keys,
        F.inline(F.arrays_zip("chain._next", entry_states)).alias(BLOCK, "_entry")
    )


def _compute_exit_states(
    symbols: Column, transition: Transition, n_states: int
) -> Column:
    """Return the exit state for each entry state, or a single state shared by all. Converged paths are evaluated once."""

    def advance(states: Column, chunk: Column) -> Column:
        def build_state_map(active_states: Column) -> Column:
            return F.map_from_arrays(
                active_states,
                F.transform(
                    active_states, lambda state: F.aggregate(chunk, state, transition)
                ),
            )

        def apply_state_map(state_map: Column) -> Column:
            return F.when(F.size(state_map) == 1, F.map_values(state_map)).otherwise(
                F.transform(states, lambda s: state_map[s])
            )

        return F.transform(
            F.transform(F.array(F.array_distinct(states)), build_state_map),
            apply_state_map,
        )[0]

    return F.aggregate(
        _split_into_chunks(symbols), F.sequence(F.lit(0), F.lit(n_states - 1)), advance
    )


def _states_before(
    symbols: Column, entry_state: Column, transition: Transition
) -> Column:
    """Return the state before each symbol. Works in chunks because every append copies the array."""

    def exclusive_scan(items: Column, initial: Column, func: Transition) -> Column:
        return F.slice(_scan_left(items, initial, func), 1, F.size(items))

    chunk_entry_states = exclusive_scan(
        _split_into_chunks(symbols),
        entry_state,
        lambda state, chunk: F.aggregate(chunk, state, transition),
    )
    return F.flatten(
        F.zip_with(
            _split_into_chunks(symbols),
            chunk_entry_states,
            lambda chunk, initial: exclusive_scan(chunk, initial, transition),
        )
    )


def _states_after(items: Column, initial: Column, transition: Transition) -> Column:
    return F.slice(_scan_left(items, initial, transition), 2, F.size(items))


def _scan_left(items: Column, initial: Column, transition: Transition) -> Column:
    def append_next_state(acc: Column, item: Column) -> Column:
        return F.concat(acc, F.array(transition(F.element_at(acc, -1), item)))

    return F.aggregate(items, F.array(initial), append_next_state)


def _split_into_chunks(items: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(items), F.lit(_SYMBOLS_PER_CHUNK))
    return F.transform(starts, lambda start: F.slice(items, start, _SYMBOLS_PER_CHUNK))


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))
