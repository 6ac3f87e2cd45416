"""Fallback parser for listing response bodies that the JVM's JSON parser rejects.

The JVM parser limits nesting depth and the length of numbers, keys and strings, and rejects
duplicate keys. One such element must not cause the listing's other entries to be dropped.
"""

from __future__ import annotations

import json
import re

TEXT_KEYS = ("name", "type", "sha", "url", "download_url")

_QUOTE_OR_BRACKET = re.compile(r'["\[\]{}]')
_INT64 = range(-(2**63), 2**63)


def read_listing(body: str) -> dict:
    """Parse ``body`` and return an ``is_json`` flag, plus its ``entries`` if it is a JSON array."""
    try:
        value = _parse_json(body)
    except ValueError:
        return {"is_json": False}
    return {
        "is_json": True,
        "entries": list(map(_parse_entry, value)) if isinstance(value, list) else None,
    }


def _parse_int64(digits: str) -> int | None:
    return int(digits) if len(digits) <= 20 and int(digits) in _INT64 else None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=_parse_int64, parse_constant=_reject_constant)


def _parse_json(body: str) -> object:
    try:
        return _DECODER.decode(body)
    except RecursionError:
        return _DECODER.decode(_strip_nested_values(body))


def _strip_nested_values(body: str) -> str:
    """Validate the arrays and objects nested inside entries, innermost first, and replace each with ``[]``."""
    stack, position = [[]], 0
    while match := _QUOTE_OR_BRACKET.search(body, position):
        stack[-1].append(body[position : match.start()])
        position = (
            _DECODER.raw_decode(body, match.start())[1]
            if match[0] == '"'
            else match.end()
        )
        if match[0] in "[{":
            stack.append([])
        stack[-1].append(body[match.start() : position])
        if match[0] in "]}" and len(stack) > 1:
            container_json = "".join(stack.pop())
            if len(stack) > 2:
                _DECODER.decode(container_json)
                container_json = "[]"
            stack[-1].append(container_json)
    if len(stack) > 1:
        raise ValueError("An array or object is not closed")
    return "".join(stack[0]) + body[position:]


def _parse_entry(element: object) -> dict:
    if not isinstance(element, dict):
        return {"skip_reason": "not_object"}
    # Encoding replaces unpaired surrogates with a question mark, matching the JVM.
    fields = {
        key: element[key].encode(errors="replace")
        for key in TEXT_KEYS
        if isinstance(element.get(key), str)
    }
    skip_reason = (
        None
        if "download_url" in fields
        else "no_url" if "download_url" in element else "no_key"
    )
    return {
        **fields,
        "size": element["size"] if type(element.get("size")) is int else None,
        "skip_reason": skip_reason,
    }
