"""Executor-side part of a CSV scan: assembles lines into records, one input split at a time.

Spark's text reader gives each task the lines that start within its byte range (a split). At the start of a line, the
parser is either outside or inside a quoted field, and each line is a transition from that state to the next. A task
can't know its split's initial state, so `scout` computes the split's outcome for both, and `chain` resolves the actual
states with a prefix scan from the start of each file. `RecordReader` then parses each split from its resolved state.
"""

from __future__ import annotations

import csv
import hashlib
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, read_csv
from pyspark import cloudpickle

from staffscope.functions.text import MISSING_TOKENS

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTSIDE, INSIDE, BROKEN, TOO_LONG = range(4)

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]|"")*'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^",\r][^,\r]*|)'
_ENDS_OUTSIDE_QUOTES_PATTERN = rf"^(?:{_FIELD_PATTERN},)*{_FIELD_PATTERN}\r?$"
_ENDS_INSIDE_QUOTES_PATTERN = rf"^(?:{_FIELD_PATTERN},)*{_OPEN_QUOTED_FIELD_PATTERN}$"

_SPLIT_OUTCOME_TYPE = pa.struct(
    {
        "state": pa.int32(),
        "first": pa.binary(),
        "rest": pa.binary(),
        "rest_from": pa.int64(),
    }
)
SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "size": pa.int64(),
        "lines": pa.int64(),
        "outcomes": pa.list_(_SPLIT_OUTCOME_TYPE),
    }
)
SPLIT_BOUNDARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.binary(),
        **dict.fromkeys(
            ("start", "place", "state", "lines_before", "header_digest"), pa.int64()
        ),
        "straddler": pa.struct(
            {"place": pa.int64(), "line": pa.int64(), "record": pa.binary()}
        ),
    }
)


class MalformedCsv(ValueError):
    """Raised when a CSV file can't be parsed. The message identifies the file."""


@dataclass(frozen=True)
class CsvOptions:
    """CSV parsing options.

    `multiline` allows quoted fields to span lines. It is never inferred, because a truncated record looks the same and
    would consume the records after it. For the same reason, multiline records are limited to `longest_record` bytes.
    `align_headers` accepts files with different headers and matches their columns by name.
    """

    multiline: bool = False
    align_headers: bool = False
    longest_record: int = 2 << 20

    def fault(self, state: int) -> str:
        """Return the error description for a record that ends in the given parser state."""
        if state == TOO_LONG:
            return f"an unclosed quote, or more bytes than longest_record allows ({self.longest_record})"
        if state == INSIDE:
            return "an unclosed quote"
        return (
            "broken quoting"
            if self.multiline
            else "broken quoting (if fields span lines, say multiline)"
        )


@dataclass(frozen=True)
class Split:
    """An input split: the lines that start within `length` bytes from offset `start`, in a file of `size` bytes."""

    file: str
    start: int
    length: int
    size: int


@dataclass(frozen=True)
class FileOrder:
    """The rank of each scanned file when sorted by name, keyed by a 64-bit hash of the name."""

    digests: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, files: Iterable[str]) -> FileOrder:
        digests = np.array([digest(file.encode()) for file in sorted(files)], np.int64)
        return cls(np.sort(digests), np.argsort(digests))

    def place(self, file: str, start: int, size: int) -> int:
        """Return the 64-bit sort key of a split's first line: file rank, start offset, then bits for a line counter."""
        rank = int(self.ranks[np.searchsorted(self.digests, digest(file.encode()))])
        rank_shift = 63 - len(self.ranks).bit_length()
        return (
            (rank << rank_shift)
            + (start << (rank_shift - size.bit_length()))
            + (start > 0)
        )


def digest(content: bytes) -> int:
    """Return a 64-bit hash that is stable across processes."""
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), signed=True)


def column_names(header: bytes) -> list[str]:
    """Parse a header into column names. As in Spark's reader, blank and duplicate names get a positional suffix."""
    fields = next(csv.reader([header.decode(errors="replace")]))
    name_counts = Counter(field.lower() for field in fields)
    return [
        field if field and name_counts[field.lower()] == 1 else f"{field or '_c'}{i}"
        for i, field in enumerate(fields)
    ]


def _build_malformed_error(
    file: str, reason: str, line_index: int | None, record: bytes
) -> MalformedCsv:
    location = "" if line_index is None else f" on line {line_index + 1}"
    snippet = record[:200].decode(errors="replace").partition("\n")[0].rstrip("\r")
    return MalformedCsv(
        f"{file} is not well-formed CSV: {reason} in the record{location} that begins {snippet}"
    )


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group a task's batches by split, pairing each split with an iterator over its chunks of lines."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in filter(len, batches):
            split_changed = pc.or_(
                *[
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "start")
                ]
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(split_changed) + 1), len(batch)]
            ):
                yield Split(
                    **batch.drop_columns("line")[start : start + 1].to_pylist()[0]
                ), batch["line"][start:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), key=itemgetter(0))
    )


def _match_lines(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _compute_line_end_states(
    lines: pa.Array, state: int, multiline: bool
) -> np.ndarray:
    """Return the parser state after each line. Only lines with a quote or a stray carriage return can change it."""

    def compute_from_outside(chunk: pa.Array) -> list[int]:
        ends_inside = multiline and _match_lines(chunk, _ENDS_INSIDE_QUOTES_PATTERN)
        return np.where(
            _match_lines(chunk, _ENDS_OUTSIDE_QUOTES_PATTERN),
            OUTSIDE,
            np.where(ends_inside, INSIDE, BROKEN),
        ).tolist()

    may_change_state = _match_lines(lines, r'"|\r.')
    candidates = lines.filter(may_change_state)
    # Prepend a quote to simulate starting INSIDE: continuing a quoted field gives the same end state as opening it.
    lines_by_state = (
        [candidates, pc.binary_join_element_wise(b'"', candidates, b"")]
        if multiline
        else [candidates]
    )
    transitions = zip(*map(compute_from_outside, lines_by_state))
    states = accumulate(
        transitions,
        lambda prev, transition: prev if prev == BROKEN else transition[prev],
        initial=state,
    )
    return np.fromiter(states, np.int8)[np.cumsum(may_change_state)]


class _RecordAssembler:
    """Assembles the lines of one split into records, given its initial parser state. Blank lines are skipped.

    If the split starts at the beginning of the file or inside a record, the first completed item is the header or the
    tail of that record, and is stored in `first`. `rest` buffers the lines of the incomplete or malformed record, and
    `rest_from` is their line offset within the split.
    """

    def __init__(self, options: CsvOptions, split: Split, state: int):
        self.options = options
        self.state = state
        self._keeps_first = split.start == 0 or state == INSIDE
        self.first: bytes | None = None
        self.rest = pa.array([], pa.binary())
        self.rest_from = 0

    def feed(self, lines: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Consume `lines` and return the completed records as (line offsets within the split, records)."""
        if self.state >= BROKEN:
            return np.zeros(0, np.int64), lines[:0]
        states = _compute_line_end_states(lines, self.state, self.options.multiline)
        bounds = np.append(0, np.flatnonzero(states == OUTSIDE) + 1 + len(self.rest))
        self.state, lines = int(states[-1]), pa.concat_arrays([self.rest, lines])
        if len(bounds) <= len(lines):
            bounds = self._up_to_oversized(bounds, lines)
        records = pc.binary_join(
            pa.ListArray.from_arrays(bounds.astype(np.int32), lines), b"\n"
        )
        record_indices = np.flatnonzero(_match_lines(records, r"[^ \t\r]"))
        if self._keeps_first and self.first is None and len(record_indices):
            self.first, record_indices = (
                records[record_indices[0]].as_py(),
                record_indices[1:],
            )
        line_offsets = self.rest_from + bounds[record_indices]
        self.rest, self.rest_from = lines[bounds[-1] :], self.rest_from + int(
            bounds[-1]
        )
        return line_offsets, records.take(record_indices)

    def _up_to_oversized(self, bounds: np.ndarray, lines: pa.Array) -> np.ndarray:
        all_bounds = np.append(bounds, len(lines)) if self.state == INSIDE else bounds
        byte_offsets = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy() + 1))
        oversized = np.flatnonzero(
            (np.diff(all_bounds) > 1)
            & (np.diff(byte_offsets[all_bounds]) - 1 > self.options.longest_record)
        )
        if not len(oversized):
            return bounds
        self.state = TOO_LONG
        return bounds[: oversized[0] + 1]

    def outcome(self) -> dict:
        """Return the split's end state and partial records. For a malformed record, only the first line is needed."""
        rest = b"\n".join(
            (self.rest if self.state == INSIDE else self.rest[:1]).to_pylist()
        )
        return {
            "state": self.state,
            "first": self.first,
            "rest": rest,
            "rest_from": self.rest_from,
        }


def scout(
    options: CsvOptions, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per split, with its outcome for each possible initial state.

    If no record can cross a split boundary, only the header is needed and the remaining lines are skipped.
    """
    for split, chunks in _iter_splits(batches):
        initial_states = (
            (OUTSIDE, INSIDE) if split.start and options.multiline else (OUTSIDE,)
        )
        assemblers = [
            _RecordAssembler(options, split, state) for state in initial_states
        ]
        header_only = not options.multiline or split.length == split.size
        line_count = 0
        for lines in chunks:
            line_count += len(lines)
            for assembler in assemblers:
                assembler.feed(lines)
            if header_only and assemblers[0].first is not None:
                outcomes = [{"state": OUTSIDE, "first": assemblers[0].first}]
                break
        else:
            outcomes = [assembler.outcome() for assembler in assemblers]
        yield pa.RecordBatch.from_pylist(
            [{**vars(split), "lines": line_count, "outcomes": outcomes}],
            SPLIT_SUMMARY_SCHEMA,
        )


def chain(
    options: CsvOptions, order: FileOrder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve each split's initial state with a prefix scan over the `scout` rows, which must be in file order.

    A record that spans multiple splits is reassembled here and emitted as the `straddler` of the split where it ends.
    """
    for file, splits in groupby(
        (row for batch in batches for row in batch.to_pylist()), key=itemgetter("file")
    ):
        state = OUTSIDE
        lines_before = 0
        header = None
        pending = None
        for split in splits:
            outcome = split["outcomes"][state]
            sort_key = order.place(file, split["start"], split["size"])
            if not split["start"]:
                header = outcome["first"]
            elif header is None:
                raise MalformedCsv(
                    f"{file} is not well-formed CSV: its first {split['start']} bytes hold no header"
                )
            row = {
                "file": file,
                "header": header,
                "start": split["start"],
                "place": sort_key,
                "state": state,
            }
            row |= {
                "lines_before": lines_before,
                "header_digest": digest(header or b""),
            }
            if pending:
                pending["record"] += b"\n" + (outcome["first"] or outcome["rest"])
                if len(pending["record"]) > options.longest_record:
                    raise _build_malformed_error(
                        file,
                        options.fault(TOO_LONG),
                        pending["line"],
                        pending["record"],
                    )
                if outcome["first"]:
                    row["straddler"], pending = pending, None
            state = outcome["state"]
            if state != OUTSIDE and not pending:
                line_offset = outcome["rest_from"]
                pending = {
                    "place": sort_key + line_offset,
                    "line": lines_before + line_offset,
                    "record": outcome["rest"],
                }
            if state >= BROKEN:
                break
            lines_before += split["lines"]
            yield pa.RecordBatch.from_pylist([row], SPLIT_BOUNDARY_SCHEMA)
        if state != OUTSIDE:
            raise _build_malformed_error(
                file, options.fault(state), pending["line"], pending["record"]
            )


@dataclass(frozen=True)
class SplitEntries:
    """Initial state of every split after a file's first. Uses 32 bytes per split, far below Spark's scheduling overhead.

    `table` has one row per split, sorted by `place`, with the `COLUMNS` computed by `chain`.
    """

    COLUMNS = ("place", "state", "lines_before", "header_digest")

    table: np.ndarray
    headers: Mapping[int, bytes]

    def of(self, file: str, sort_key: int) -> tuple[int, int, bytes | None]:
        """Look up a split's initial state, preceding line count and, if headers may differ, its file's header."""
        row_index = np.searchsorted(self.table[:, 0], sort_key)
        if self.table[row_index : row_index + 1, 0].tolist() != [sort_key]:
            raise RuntimeError(
                f"{file} has changed since its record boundaries were found."
            )
        _, state, lines_before, header_digest = self.table[row_index].tolist()
        return state, lines_before, self.headers.get(header_digest)


@dataclass(frozen=True)
class RecordReader:
    """Parses lines into rows with a `place` sort key and one value per column, raising on malformed input.

    `names` come from the header of `model_file`, or from all headers if `align_headers` is set. Without a boundary
    index in `entries`, every line is treated as a record.
    """

    options: CsvOptions
    order: FileOrder
    names: Sequence[str]
    model_file: str
    entries: SplitEntries | None

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "place": pa.int64(),
                **{f"cell_{i}": pa.binary() for i in range(len(self.names))},
            }
        )

    def read_splits(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Parse the records that are fully contained in a single split."""
        for split, chunks in _iter_splits(batches):
            sort_key = self.order.place(split.file, split.start, split.size)
            state = OUTSIDE
            lines_before = None if split.start else 0
            header = None
            if split.start and self.entries:
                state, lines_before, header = self.entries.of(split.file, sort_key)
            assembler = _RecordAssembler(self.options, split, state)
            for lines in chunks:
                line_offsets, records = assembler.feed(lines)
                file_columns = self._own_names(
                    split.file, header if split.start else assembler.first
                )
                line_indices = (
                    None if lines_before is None else lines_before + line_offsets
                )
                yield from self._rows(
                    split.file,
                    file_columns,
                    records,
                    sort_key + line_offsets,
                    line_indices,
                )
                if assembler.state >= BROKEN:
                    break
            if assembler.state >= BROKEN or (
                assembler.state == INSIDE and split.length == split.size
            ):
                line_index = (
                    None if lines_before is None else lines_before + assembler.rest_from
                )
                raise _build_malformed_error(
                    split.file,
                    self.options.fault(assembler.state),
                    line_index,
                    assembler.rest[0].as_py(),
                )
            if (
                assembler.first is None
                and not split.start
                and split.length < split.size
            ):
                raise MalformedCsv(
                    f"{split.file} is not well-formed CSV: it doesn't begin with a header"
                )

    def read_straddlers(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Parse the records that span split boundaries, as reassembled by `chain`."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            file_columns, (sort_key, line_index, record) = (
                self._own_names(row["file"], row["header"]),
                row["straddler"].values(),
            )
            yield from self._rows(
                row["file"],
                file_columns,
                pa.array([record]),
                np.array([sort_key]),
                np.array([line_index]),
            )

    def _own_names(self, file: str, header: bytes | None) -> list[str]:
        """Return a file's lowercased column names, which must match the table's unless `align_headers` is set."""
        expected = [name.lower() for name in self.names]
        actual = (
            expected
            if header is None
            else [name.lower() for name in column_names(header)]
        )
        if actual != expected and not self.options.align_headers:
            raise MalformedCsv(
                f"{file} can't be read along with {self.model_file}, as its header does not conform: "
                f"{column_names(header)} is not {list(self.names)} (to match columns by name, say align_headers)"
            )
        return actual

    def _rows(
        self,
        file: str,
        file_columns: list[str],
        records: pa.Array,
        sort_keys: np.ndarray,
        line_indices: np.ndarray | None,
    ) -> list[pa.RecordBatch]:
        if not len(records):
            return []
        # Prepend a comma so that every field follows a delimiter and no record is mistaken for an empty line.
        prefixed = pc.binary_join_element_wise(b",", records, b"")
        field_counts = pc.count_substring(
            pc.replace_substring_regex(
                prefixed, f',{_OPEN_QUOTED_FIELD_PATTERN}"', ","
            ),
            ",",
        ).to_numpy()
        if field_counts.max() > len(file_columns):
            bad_index = np.argmax(field_counts > len(file_columns))
            reason = f"{field_counts[bad_index]} fields for {len(file_columns)} columns"
            raise _build_malformed_error(
                file,
                reason,
                None if line_indices is None else line_indices[bad_index],
                records[bad_index].as_py(),
            )
        padded = pc.binary_join_element_wise(
            prefixed,
            pc.binary_repeat(b",", len(file_columns) - field_counts),
            b"\n",
            b"",
        )
        columns_by_name = dict(
            zip(file_columns, _parse_records(padded, 1 + len(file_columns)).columns[1:])
        )
        columns = [
            columns_by_name.get(name.lower(), pa.nulls(len(records), pa.binary()))
            for name in self.names
        ]
        return pa.table([sort_keys, *columns], schema=self.schema).to_batches()


def _parse_records(records: pa.Array, num_fields: int) -> pa.Table:
    """Parse well-formed records of `num_fields` fields each into a table, reading missing-value tokens as null."""
    csv_buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(records)], records), b""
    )[0].as_buffer()
    column_types = {str(i): pa.binary() for i in range(num_fields)}
    return read_csv(
        pa.BufferReader(csv_buffer),
        ReadOptions(
            column_names=list(column_types),
            use_threads=False,
            block_size=len(csv_buffer) + 1,
        ),
        ParseOptions(newlines_in_values=True),
        ConvertOptions(
            column_types=column_types,
            null_values=MISSING_TOKENS,
            strings_can_be_null=True,
        ),
    )
