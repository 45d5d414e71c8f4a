"""Find the split points between JSON documents and checks, one byte range at a time.

No values are parsed here. This module locates brackets and commas outside strings, and the bytes
between them go to Spark's parser unchanged. Together the splits cover every byte of the root
value, so that value is well-formed if and only if all its splits are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from checklake.schemas import CHECKS

# Reads the bytes from a start offset up to an end offset, or fewer if the input ends first.
RangeReader = Callable[[int, int], bytes]

JSON_WHITESPACE = b" \t\r\n"
# Synthetic token symbols, not JSON syntax: before a document, after the last one, and range start.
BEFORE, AFTER, ONWARD = "(", ")", "."

_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1
# Any character of a key may be written as a Unicode escape.
_CHECKS_KEY_PATTERN = re.compile(
    b'"%s"' % b"".join(rb"(?:%c|\\u(?i:%04x))" % (c, c) for c in CHECKS.path.encode())
)
_MAX_KEY_BYTES = 6 * len(CHECKS.path) + 2


class RangeSummary(NamedTuple):
    """A byte range's first non-whitespace byte and its effect on the parser state.

    The depth change is recorded for both cases: starting outside a string and starting inside one.
    """

    lead: int | None
    n_quotes: int
    rise_from_outside: int
    rise_from_string: int


class ParserState(NamedTuple):
    """The state at the start of a range. `root` is the whole text's first non-whitespace byte."""

    root: int
    in_string: bool
    depth: int


class StructuralToken(NamedTuple):
    """A token that delimits a document or appears at its top level.

    `place` is its byte offset, and `commas` holds the offsets of the following commas one level
    deeper. `n_whole` counts the documents skipped between the previous token and this one.
    """

    place: int
    symbol: str
    n_whole: int
    commas: list[int]


class JsonSplit(NamedTuple):
    """Byte spans `[start, end]` of whole documents, or of one's head and a subset of its checks."""

    docs_before: int
    checks_before: int
    spans: list[list[int]]
    checks_span: list[int] | None = None


def summarize_range(read: RangeReader, start: int, end: int) -> RangeSummary:
    """Summarize a byte range without knowing the parser state at its start."""
    text = read(start, end)
    _, symbols, is_quoted = _find_tokens(text, b'"[]{}', _is_escaped(read, start))
    depth_deltas = _DEPTH_DELTAS[symbols]
    return RangeSummary(
        next(iter(text.lstrip(JSON_WHITESPACE)), None),
        int(np.count_nonzero(symbols == ord('"'))),
        int(depth_deltas[~is_quoted].sum()),
        int(depth_deltas[is_quoted].sum()),
    )


def scan_structural_tokens(
    read: RangeReader, start: int, end: int, state: ParserState
) -> Iterator[StructuralToken]:
    """Yield a range's structural tokens in order. Documents entirely inside it are only counted."""
    if state.root not in b"[{":
        return
    text = read(start, end + _MAX_KEY_BYTES)
    offsets, symbols, is_quoted = _find_tokens(
        text[: end - start], b'"[]{},:', _is_escaped(read, start)
    )
    offsets = offsets[is_quoted == state.in_string]
    symbols = symbols[is_quoted == state.in_string]
    depths = _nesting_depths(symbols, state.depth)
    is_comma = symbols == ord(",")
    member_depth = 1 if state.root == ord("{") else 2
    token_mask = depths <= member_depth
    comma_mask = is_comma & (depths == member_depth + 1)
    doc_separators = np.flatnonzero(is_comma & (depths == member_depth - 1))
    skipped_docs = {}
    root_ends = np.flatnonzero((depths <= 0) & (_DEPTH_DELTAS[symbols] < 0))
    if len(root_ends):
        token_mask[root_ends[0] + 1 :] = False
        doc_separators = doc_separators[doc_separators < root_ends[0]]
    if len(doc_separators) > 1:
        token_mask[doc_separators[0] + 1 : doc_separators[-1]] = comma_mask[
            doc_separators[0] : doc_separators[-1]
        ] = False
        skipped_docs[doc_separators[-1]] = len(doc_separators) - 1

    token_indices = np.flatnonzero(token_mask)
    comma_groups = np.split(
        start + offsets[comma_mask],
        np.searchsorted(np.flatnonzero(comma_mask), token_indices),
    )
    yield StructuralToken(start, ONWARD, 0, comma_groups[0].tolist())
    for index, comma_offsets in zip(token_indices, comma_groups[1:], strict=True):
        offset = int(offsets[index])
        symbol = chr(symbols[index])
        if depths[index] <= 0:
            symbol = AFTER if symbol in "]}" else BEFORE
        elif depths[index] < member_depth:
            symbol = BEFORE if symbol == "," else ONWARD
        elif symbol == '"' and not _CHECKS_KEY_PATTERN.match(text, offset):
            symbol = ONWARD
        yield StructuralToken(
            start + offset, symbol, skipped_docs.get(index, 0), comma_offsets.tolist()
        )


def plan_splits(
    tokens: Iterable[StructuralToken], checks_per_split: int
) -> Iterator[JsonSplit]:
    """Yield the splits of one text from its ordered tokens, with up to `checks_per_split` checks each.

    If the root value is unterminated, the last split has no spans and is read as malformed.
    """
    docs_before = n_commas = 0
    doc_start = None
    split_points = []
    recent_symbols = ""
    for offset, symbol, n_skipped, commas in tokens:
        in_checks = recent_symbols == '":['
        if symbol != ONWARD:
            recent_symbols = recent_symbols[-2:] + symbol
            if in_checks or recent_symbols == '":[':
                split_points.append(offset)
            elif recent_symbols.endswith('":'):
                # If the key is duplicated, only its last occurrence is used.
                split_points, n_commas = [], 0
        if recent_symbols == '":[':
            split_points += commas[
                (-n_commas - 1) % checks_per_split :: checks_per_split
            ]
            n_commas += len(commas)
        if symbol in (BEFORE, AFTER):
            if doc_start is not None:
                yield from _split_document(
                    docs_before, doc_start, offset + 1, split_points, checks_per_split
                )
                docs_before += n_skipped or 1
            if symbol == AFTER:
                return
            doc_start, split_points = offset, []
    yield JsonSplit(docs_before, 0, [])


def read_split(
    read: RangeReader, split: JsonSplit, max_bytes: int
) -> tuple[bytes, list[bytes] | None]:
    """Read a split's documents and checks as JSON.

    The checks are returned in a single array, or in one array each if they exceed `max_bytes`.
    """
    documents = (
        _to_json_array(b"".join(read(*span) for span in split.spans))
        if split.spans
        else b"["
    )
    if split.checks_span is None:
        return documents, None
    checks = read(*split.checks_span)
    split_points = []
    if len(checks) > max_bytes:
        offsets, symbols, is_quoted = _find_tokens(checks[1:-1], b'"[]{},', False)
        offsets = offsets[~is_quoted]
        symbols = symbols[~is_quoted]
        split_points = (
            1 + offsets[(symbols == ord(",")) & (_nesting_depths(symbols, 0) == 0)]
        ).tolist()
    bounds = zip([0, *split_points], [*split_points, len(checks) - 1], strict=True)
    return documents, [
        _to_json_array(checks[first : last + 1]) for first, last in bounds
    ]


def split_json_text(
    text: bytes, range_bytes: int, max_bytes: int
) -> Iterator[tuple[bytes, list[bytes] | None]]:
    """Split an in-memory text and apply `read_split` to each split. No document spans two splits."""

    def read(start: int, end: int) -> bytes:
        return text[start:end]

    def iter_tokens() -> Iterator[StructuralToken]:
        state = ParserState(next(iter(text.lstrip(JSON_WHITESPACE)), 0), False, 0)
        for start in range(0, len(text), range_bytes):
            yield from scan_structural_tokens(read, start, start + range_bytes, state)
            _, n_quotes, *depth_deltas = summarize_range(
                read, start, start + range_bytes
            )
            depth = state.depth + depth_deltas[state.in_string]
            state = ParserState(state.root, state.in_string != n_quotes % 2, depth)

    return (
        read_split(read, split, max_bytes)
        for split in plan_splits(iter_tokens(), len(text) + 1)
    )


def _split_document(
    docs_before: int,
    start: int,
    end: int,
    split_points: list[int],
    checks_per_split: int,
) -> Iterator[JsonSplit]:
    if not split_points:
        yield JsonSplit(docs_before, 0, [[start, end]])
    for index in range(len(split_points) - 1):
        head_spans = [[start, split_points[0] + 1], [split_points[-1], end]]
        yield JsonSplit(
            docs_before,
            index * checks_per_split,
            head_spans,
            [split_points[index], split_points[index + 1] + 1],
        )


def _to_json_array(text: bytes) -> bytes:
    """Turn elements with a delimiter at each end into a JSON array. A lone comma stays malformed."""
    inner = text[1:-1]
    if not inner.strip(JSON_WHITESPACE):
        return text
    return text[:1].replace(b",", b"[") + inner + text[-1:].replace(b",", b"]")


def _find_tokens(
    text: bytes, token_bytes: bytes, starts_escaped: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's offset, its byte value, and whether an odd number of quotes precedes it."""
    if starts_escaped:
        text = b"_" + text[1:]
    text = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    is_token = text.translate(bytes(byte in token_bytes for byte in range(256)))
    offsets = np.flatnonzero(np.frombuffer(is_token, bool))
    symbols = np.frombuffer(text, np.uint8)[offsets]
    is_quote = symbols == ord('"')
    return offsets, symbols, np.logical_xor.accumulate(is_quote) ^ is_quote


def _nesting_depths(symbols: np.ndarray, initial_depth: int) -> np.ndarray:
    """Return the nesting depth of each token. A bracket does not count toward its own depth."""
    depth_deltas = _DEPTH_DELTAS[symbols]
    return initial_depth + np.cumsum(depth_deltas, dtype=np.int64) - (depth_deltas > 0)


def _is_escaped(read: RangeReader, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes `offset`."""
    end = offset
    while end:
        block = read(max(end - 256, 0), end)
        n_backslashes = len(block) - len(block.rstrip(b"\\"))
        end -= n_backslashes
        if n_backslashes < len(block):
            break
    return (offset - end) % 2 == 1
