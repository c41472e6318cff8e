"""Find candidate record boundaries in a CSV or JSON file split, independently of earlier splits.

Spark's text reader divides the split into pieces at a separator, and a record can only start at a
piece boundary. Whether it does depends on whether the split starts inside quotes, so both cases are
scanned speculatively. Each scan's summary state is later used to select the correct one.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCAN_STATE_TYPE = (
    "struct<level bigint, count bigint, is_whole boolean, quoted bigint, depth bigint>"
)
SEGMENT_SCHEMA = f"""
    file string, start bigint, place bigint, is_end boolean, text binary,
    from_outside {_SCAN_STATE_TYPE}, from_inside {_SCAN_STATE_TYPE}
"""
# Each split's initial parser state, the count of preceding records in its file, and file metadata.
SPLIT_SCHEMA = """
    file string, start bigint, starts_inside boolean, true_level bigint, before bigint,
    ends_file boolean, opening string, n_records bigint, fault string
"""


class ParserStates(NamedTuple):
    """Quote state (1 inside quotes) and nesting depth before each piece and after the last."""

    quoted: np.ndarray
    depth: np.ndarray
    may_begin: np.ndarray


class Syntax(NamedTuple):
    """Parsing rules for a file format.

    If ``has_opening`` is set, the text before a file's first separator is a prefix, not a record.
    """

    separator: str
    states: Callable[[np.ndarray, np.ndarray, int], ParserStates]
    has_opening: bool


def csv_states(data: np.ndarray, bounds: np.ndarray, quoted: int) -> ParserStates:
    """Track quote state across CSV lines. Only odd-length runs of quotes can change the state.

    At the start of a field, such a run toggles the state. Elsewhere it either closes a quoted field
    or is literal text in an unquoted one, so both speculative scans converge from that point.
    """
    quotes = np.flatnonzero(data == ord('"'))
    is_line_start = bounds[np.searchsorted(bounds, quotes)] == quotes
    run_starts = np.flatnonzero(is_line_start | (np.diff(quotes, prepend=-2) > 1))
    odd_runs = run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]
    is_field_start = is_line_start[odd_runs] | (data[quotes[odd_runs] - 1] == ord(","))
    run_numbers = np.arange(1, len(odd_runs) + 1)
    n_toggles = run_numbers - np.maximum.accumulate(
        np.where(is_field_start, -quoted, run_numbers)
    )
    in_quotes = np.insert(n_toggles % 2, 0, quoted)[
        np.searchsorted(quotes[odd_runs], bounds)
    ]

    line_lengths = np.diff(bounds)
    first_bytes = np.append(data, np.uint8(0))[bounds[:-1]]
    has_fields = line_lengths > (first_bytes == ord("\r"))
    return ParserStates(
        in_quotes, np.zeros(len(bounds), np.int64), has_fields & (in_quotes[:-1] == 0)
    )


def json_states(data: np.ndarray, bounds: np.ndarray, quoted: int) -> ParserStates:
    """Track quote state and nesting depth across JSON pieces that each follow an opening brace."""
    backslashes = np.flatnonzero(data == ord("\\"))
    run_starts = np.maximum.accumulate(
        backslashes * (np.diff(backslashes, prepend=-2) > 1)
    )
    is_quote = np.append(data == ord('"'), False)
    is_quote[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
    quotes = np.flatnonzero(is_quote)
    end_braces = np.flatnonzero(data == ord("}"))

    in_quotes = (np.searchsorted(quotes, bounds) + quoted) % 2
    end_braces = end_braces[(np.searchsorted(quotes, end_braces) + quoted) % 2 == 0]
    n_opened = np.pad(np.cumsum(in_quotes[:-1] == 0), (1, 0))
    return ParserStates(
        in_quotes, n_opened - np.searchsorted(end_braces, bounds), in_quotes[:-1] == 0
    )


CSV = Syntax("\n", csv_states, has_opening=False)
JSON = Syntax("{", json_states, has_opening=True)


def cut_stretches(
    pieces: Iterable[pa.RecordBatch], syntax: Syntax
) -> Iterator[pa.RecordBatch]:
    """Concatenate ``piece`` rows into segments, breaking wherever either scan starts a record.

    Each split, keyed by ``file, start``, ends with an ``is_end`` row holding the final scan states.
    Its ``text`` contains the first few non-whitespace bytes of the file prefix, if any.
    """
    for (file, start), runs in groupby(_group_by_split(pieces), lambda run: run[0]):
        scans = {"from_outside": _SplitScan(0), "from_inside": _SplitScan(1)}
        prefix, offset = None, 0
        for _, texts in runs:
            if syntax.has_opening and start == 0 and prefix is None:
                prefix = b"".join(texts[0].as_py().split())[:3]
                texts = texts[1:]
            if len(texts):
                yield _build_batch(
                    file, start, offset, False, _scan_segments(texts, syntax, scans)
                )
                offset += len(texts)
        final_states = {name: scan.summary() for name, scan in scans.items()}
        yield _build_batch(
            file,
            start,
            offset,
            True,
            {"text": pa.array([prefix], pa.binary()), **final_states},
        )


def true_starts(ends: pa.Table) -> pa.Table:
    """Resolve each split's initial parser state from the ``is_end`` rows of one file.

    The previous split's final state determines which speculative scan to use. ``fault`` describes
    the first error in the file, or is null if none is found.
    """
    ends = ends.sort_by("start")
    start_states = []
    errors = []
    prefix = None
    quoted = 0
    depth = 0
    n_records = 0
    for split in ends.to_pylist():
        start_states.append((bool(quoted), -depth, n_records))
        scan = split["from_inside" if quoted else "from_outside"]
        if scan["level"] < -depth:
            errors.append(f"closes a brace too many after byte {split['start']}")
        n_records += scan["count"] if scan["level"] == -depth else 0
        quoted = scan["quoted"]
        depth = depth + scan["depth"]
        if split["text"] is not None:
            prefix = split["text"].decode(errors="replace")
    if quoted or depth:
        errors.append("ends within a record")
    if prefix not in (None, "", "[" if n_records else "[]"):
        errors.append("is not an array of records")

    split_columns = dict(
        zip(("starts_inside", "true_level", "before"), zip(*start_states))
    )
    file_columns = {
        "ends_file": np.arange(len(ends)) == len(ends) - 1,
        "opening": pa.repeat(pa.scalar(prefix, pa.string()), len(ends)),
        "n_records": np.full(len(ends), n_records),
        "fault": pa.repeat(
            pa.scalar(errors[0] if errors else None, pa.string()), len(ends)
        ),
    }
    return pa.table(
        {"file": ends["file"], "start": ends["start"]} | split_columns | file_columns
    )


class _SplitScan:
    """A speculative scan of a split, assuming it starts either inside or outside quotes.

    Depths are relative to the start of the split. Records start at absolute depth 0, the minimum in
    a valid file, so only record starts at the lowest ``level`` seen so far count as candidates.
    """

    def __init__(self, quoted: int):
        self._last = {
            "level": 0,
            "count": 0,
            "is_whole": False,
            "quoted": quoted,
            "depth": 0,
        }

    def advance(self, syntax: Syntax, data: np.ndarray, bounds: np.ndarray) -> dict:
        """Scan pieces and return the state after each, with a ``begins`` flag for record starts."""
        state = self._last
        quoted, depth, may_begin = syntax.states(data, bounds, state["quoted"])
        depth += state["depth"]
        levels = np.insert(np.where(may_begin, depth[:-1], 0), 0, state["level"])
        levels = np.minimum.accumulate(levels)
        is_record_start = may_begin & (depth[:-1] == levels[1:])
        count = state["count"] + np.cumsum(is_record_start)
        count -= np.maximum.accumulate((count - 1) * (np.diff(levels) < 0))
        states = {
            "level": levels[1:],
            "count": count,
            "quoted": quoted[1:],
            "depth": depth[1:],
        }
        state.update((name, int(values[-1])) for name, values in states.items())
        return states | {"begins": is_record_start}

    def summary(self) -> pa.Array:
        """Return the current scan state as a single-element struct array."""
        return pa.RecordBatch.from_pylist([self._last]).to_struct_array()

    def at_cuts(self, states: dict, segment_bounds: np.ndarray) -> pa.Array:
        """Return the scan state after each segment.

        ``is_whole`` is true when both the segment and the next one start a record.
        """
        is_record_start = np.append(states["begins"], False)[segment_bounds]
        fields = {
            name: values[segment_bounds[1:] - 1] for name, values in states.items()
        }
        fields["is_whole"] = is_record_start[:-1] & is_record_start[1:]
        return pa.record_batch(fields).select(list(self._last)).to_struct_array()


def _scan_segments(
    texts: pa.Array, syntax: Syntax, scans: dict[str, _SplitScan]
) -> dict:
    texts = texts.cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]

    states = {name: scan.advance(syntax, data, bounds) for name, scan in scans.items()}
    is_record_start = np.logical_or(*(state["begins"] for state in states.values()))
    segment_bounds = np.union1d(np.flatnonzero(is_record_start), [0, len(texts)])
    text_buffer = pa.py_buffer(np.insert(data, bounds[:-1], ord(syntax.separator)))
    offset_buffer = pa.array(
        bounds[segment_bounds] + segment_bounds, pa.int32()
    ).buffers()[1]
    segments = pa.Array.from_buffers(
        pa.binary(), len(segment_bounds) - 1, [None, offset_buffer, text_buffer]
    )
    end_states = {
        name: scan.at_cuts(states[name], segment_bounds) for name, scan in scans.items()
    }
    return {"text": segments} | end_states


def _build_batch(
    file: str, start: int, offset: int, is_end: bool, columns: dict
) -> pa.RecordBatch:
    n_rows = len(columns["text"])
    position_columns = {
        "file": pa.repeat(file, n_rows),
        "start": np.full(n_rows, start),
        "place": offset + np.arange(n_rows),
        "is_end": np.full(n_rows, is_end),
    }
    return pa.record_batch(position_columns | columns)


def _group_by_split(
    pieces: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Slice batches at file split boundaries, yielding ``((file, start), pieces)`` pairs."""
    for batch in filter(len, pieces):
        files, starts = batch["file"], batch["start"]
        changes = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        for first, end in pairwise([0, *np.flatnonzero(changes) + 1, batch.num_rows]):
            yield (files[first].as_py(), starts[first].as_py()), batch["piece"][
                first:end
            ]
