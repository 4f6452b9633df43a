"""Executor-side helpers that fold sorted trips in parallel, even when a window spans partitions or Arrow batches.

A block is the trips of one window within one batch. All blocks in a batch are folded in one vectorized step, assuming
each starts its window. Only the first block can continue an earlier one, and its incoming state is not yet known.
However, a long incoming state can only stop being long after a trip that extends the block's own span, and after a
restart the result depends only on the block. These transitions are stored in the `turns` column, so applying the block
to an incoming state takes a single search.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabtally.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

STATE = ("start", "finish", "total")
HOUR_MICROS = 3_600_000_000

# Sentinel: short trips use MAX_INT64 as their start and -MAX_INT64 as their finish, so they never extend a span.
MAX_INT64 = np.iinfo(np.int64).max


def summarise(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_micros: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: keys, final state assuming it starts its window, first `serial`, and `turns`."""
    for batch in batches:
        start, finish, total = (batch[name].to_numpy() for name in STATE)
        lows, highs = np.where(total > 0, start, MAX_INT64), np.where(
            total > 0, finish, -MAX_INT64
        )
        offsets = np.flatnonzero(_window_start_mask(batch, keys))
        sizes = np.diff(offsets, append=len(batch))
        restart_states = _compute_restart_states(
            start,
            finish,
            lows,
            highs,
            total,
            np.repeat(offsets + sizes, sizes),
            min_micros,
        )
        transitions = _build_transitions(
            *(array[: sizes[0]] for array in (lows, highs, total, restart_states))
        )
        blocks = _with_states(batch.select(keys).take(offsets), restart_states[offsets])
        blocks = blocks.append_column("serial", batch["serial"].take(offsets))
        yield blocks.append_column(
            "turns", pa.array([transitions.tobytes(), *[None] * (len(offsets) - 1)])
        )


def chain(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_micros: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted block summaries and yield each window's final state. Single-block windows pass through."""
    pending_window = None
    for batch in batches:
        blocks = batch.select([*keys, *STATE])
        if pending_window is not None:
            blocks = pa.concat_batches([pending_window.cast(blocks.schema), blocks])
        start_mask = _window_start_mask(blocks, keys)
        states = np.column_stack([blocks[name] for name in STATE])[start_mask]
        window_ids = np.cumsum(start_mask) - 1
        for i in np.flatnonzero(~start_mask):
            transitions = np.frombuffer(
                batch["turns"][i - len(blocks)].as_buffer(), np.int64
            ).reshape(-1, 2, len(STATE))
            states[window_ids[i]] = _apply_block(
                states[window_ids[i]], transitions, min_micros
            )
        folded = _with_states(blocks.select(keys).filter(start_mask), states)
        yield folded[:-1]
        pending_window = folded[-1:]
    if pending_window is not None:
        yield pending_window


def _window_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.append(True, np.any(key_changes, axis=0))


def _with_states(keys: pa.RecordBatch, states: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([*keys.columns, *states.T], [*keys.column_names, *STATE])


def _is_long(span: np.ndarray, min_micros: int) -> np.ndarray:
    return (span > 0) & (span % HOUR_MICROS >= min_micros)


def _build_transitions(
    lows: np.ndarray, highs: np.ndarray, total: np.ndarray, restart_states: np.ndarray
) -> np.ndarray:
    """Return the prefix aggregate and restart state at each transition in a block, and at the end of the block."""
    cumulative = np.column_stack(
        [np.minimum.accumulate(lows), np.maximum.accumulate(highs), np.cumsum(total)]
    )
    prefixes = np.vstack([[MAX_INT64, -MAX_INT64, 0], cumulative])
    is_transition = np.append(True, (prefixes[1:, :2] != prefixes[:-1, :2]).any(axis=1))
    is_transition[-1] = True
    return np.stack(
        [
            prefixes[is_transition],
            restart_states.take(np.flatnonzero(is_transition), axis=0, mode="clip"),
        ],
        axis=1,
    )


def _apply_block(
    state: np.ndarray, transitions: np.ndarray, min_micros: int
) -> np.ndarray:
    (start, finish, total), (lows, highs, prefix_sums) = state, transitions[:, 0].T
    lows = np.minimum(start, lows)
    highs = np.maximum(finish, highs)
    restarts = np.flatnonzero(~_is_long(highs - lows, min_micros)[:-1])
    return (
        transitions[restarts[0], 1]
        if len(restarts)
        else np.array([lows[-1], highs[-1], total + prefix_sums[-1]])
    )


def _compute_restart_states(
    start: np.ndarray,
    finish: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    total: np.ndarray,
    block_ends: np.ndarray,
    min_micros: int,
) -> np.ndarray:
    """For each trip, compute the state at the end of its block if the count restarts at that trip.

    A run extends from one restart to the next. A long span stays long until it reaches its next whole hour, so each
    run advances by binary lifting over a sparse table. Pointer doubling then maps it to the last run in its block.
    """
    indices = np.arange(len(start))
    levels = int((block_ends - indices).max()).bit_length()
    sparse_table = [(1, lows, highs)]
    for _ in range(levels - 1):
        step, low, high = sparse_table[-1]
        sparse_table.append(
            (
                2 * step,
                np.minimum(low[:-step], low[step:]),
                np.maximum(high[:-step], high[step:]),
            )
        )

    start = start.copy()
    finish = finish.copy()
    stop = indices + 1
    runs = indices
    while len(
        runs := runs[
            (stop[runs] < block_ends[runs])
            & _is_long(finish[runs] - start[runs], min_micros)
        ]
    ):
        low = start[runs]
        high = finish[runs]
        pos = stop[runs]
        end = block_ends[runs]
        next_hour = ((high - low) // HOUR_MICROS + 1) * HOUR_MICROS
        for step, range_mins, range_maxes in reversed(sparse_table):
            new_low = np.minimum(low, range_mins.take(pos, mode="clip"))
            new_high = np.maximum(high, range_maxes.take(pos, mode="clip"))
            can_skip = (pos + step < end) & (new_high - new_low < next_hour)
            low = np.where(can_skip, new_low, low)
            high = np.where(can_skip, new_high, high)
            pos = pos + can_skip * step
        start[runs], finish[runs], stop[runs] = (
            np.minimum(low, lows[pos]),
            np.maximum(high, highs[pos]),
            pos + 1,
        )

    last_run = np.where(stop < block_ends, stop, indices)
    for _ in range(levels):
        last_run = last_run[last_run]
    prefix_sums = np.append(0, np.cumsum(total))
    return np.column_stack(
        [
            start[last_run],
            finish[last_run],
            prefix_sums[block_ends] - prefix_sums[last_run],
        ]
    )
