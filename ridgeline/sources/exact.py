"""Lossless JSON parsing on executors, using Python's built-in parser.

Spark's parser rejects very long strings, keys and numbers and very deep nesting, and rounds numbers
to decimal or double precision. This parser has no such limits and keeps numbers as raw tokens.
Parsed values are traversed iteratively, so nesting depth is limited only by memory.
"""

import json
import re
import sys
from collections.abc import Callable, Collection, Iterator, Sequence
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


class RawToken(str):
    """An unquoted JSON token. In a parsed value, it always represents a number."""


JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    RawToken: "number",
    bool: "boolean",
    type(None): "null",
}

# `int` rejects NaN and Infinity, which are not valid in strict JSON.
_LOSSLESS_DECODER_OPTIONS = {
    "parse_int": RawToken,
    "parse_float": RawToken,
    "parse_constant": int,
}
_SURROGATE = re.compile(
    r"(?i)(\\\\|\\ud[89ab]\w\w\\ud[c-f]\w\w)|(?-i:\\u)d[89a-f][0-9a-f]{2}"
)
_CHUNK_BYTES = 2**20


def load_object(content: bytes) -> dict | None:
    """Parse `content` as exactly one strict JSON object, or return None if it is anything else.

    Duplicate keys keep their last value. Unpaired surrogate escapes become "?", as in Spark.
    """
    try:
        text = content.decode()
        if "\\ud" in text or "\\uD" in text:
            text = _SURROGATE.sub(lambda match: match[1] or "?", text)
        value = _decode_json(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def map_json_objects(
    content: Column, func: Callable[[dict], object], return_type: DataType
) -> Column:
    """Apply `func` to each JSON object in `content`, returning null for any other content."""
    arrow_type = to_arrow_type(return_type)

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results, chunk_bytes = [], 0
            for payload in batch.to_pylist():
                if chunk_bytes >= _CHUNK_BYTES:
                    yield pa.array(results, arrow_type)
                    results, chunk_bytes = [], 0
                parsed = load_object(payload) if payload else None
                results.append(None if parsed is None else func(parsed))
                chunk_bytes += len(payload or b"")
            yield pa.array(results, arrow_type)

    return arrow_udf(parse_batches, return_type)(content.cast("binary"))


def value_at(value: object, steps: Sequence[str]) -> object:
    """Return the value at a key path in nested objects, or None if the path does not exist."""
    for key in steps:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def members(value: object) -> list:
    """Return `value` if it is a list, otherwise an empty list."""
    return value if isinstance(value, list) else []


def to_json_pointer(steps: Sequence[str]) -> str:
    """Build a JSON Pointer, such as "/mount/type", from a key path."""
    return "".join(f"/{_escape_pointer_key(key)}" for key in steps)


def parse_json_pointer(pointer: str) -> tuple[str, ...]:
    """Split a JSON Pointer into its unescaped keys."""
    return tuple(
        key.replace("~1", "/").replace("~0", "~") for key in pointer.split("/")[1:]
    )


def iter_leaves(
    value: object, pointer: str = "", stop_pointers: Collection[str] = ()
) -> Iterator[tuple[str, object]]:
    """Flatten nested objects, yielding a (pointer, value) pair for each leaf.

    Leaves are scalars, arrays, empty objects, and objects whose pointers are in `stop_pointers`.
    """
    stack = [(pointer, value)]
    while stack:
        pointer, value = stack.pop()
        if not (value and type(value) is dict) or pointer in stop_pointers:
            yield pointer, value
            continue
        for key, child in value.items():
            child_pointer = f"{pointer}/{_escape_pointer_key(key)}"
            if type(child) is dict:
                stack.append((child_pointer, child))
            else:
                yield child_pointer, child


def as_text(value: object) -> str | None:
    """Return strings, numeric tokens and None unchanged, and serialize other values as JSON."""
    return value if value is None or isinstance(value, str) else _as_json(value)


def _escape_pointer_key(key: str) -> str:
    return key.replace("~", "~0").replace("/", "~1")


def _as_json(value: object) -> str:
    """Serialize to compact JSON with sorted keys, preserving the original numeric tokens."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if value and isinstance(value, (dict, list)):
            is_object = isinstance(value, dict)
            keys = sorted(value) if is_object else range(len(value))
            stack.append(RawToken("}" if is_object else "]"))
            for key in reversed(keys):
                stack += [
                    value[key],
                    *([RawToken(":"), key] if is_object else []),
                    RawToken(","),
                ]
            stack[-1] = RawToken("{" if is_object else "[")
        elif isinstance(value, RawToken):
            parts.append(value)
        else:
            parts.append(json.dumps(value, ensure_ascii=False))
    return "".join(parts)


def _decode_json(text: str) -> object:
    decoder = json.JSONDecoder(**_LOSSLESS_DECODER_OPTIONS)
    try:
        return decoder.decode(text)
    except RecursionError:
        # The C scanner is limited by the C stack; the pure-Python scanner recurses on the heap.
        decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(2**31 - 1)
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)
