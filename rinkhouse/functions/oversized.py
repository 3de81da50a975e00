"""Strict fallback parser for JSON that exceeds the length or nesting limits of Spark's parser.

Spark rejects such input the same way it rejects malformed JSON. Only rejected texts large enough to have hit
one of those limits are parsed here, in Python; the UDF receives null for every other row.
"""

import json
import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Limits of Spark's JSON parser.
MAX_DIGITS, MAX_DEPTH, MAX_NAME, MAX_STRING = 1000, 999, 50_000, 20_000_000

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<mark>[][{}:,]) | (?P<word>true|false|null) | (?P<string>"(?:[^"\\]++|\\.)*+") | (?P<end>\Z) |
        (?P<sign>-?)(?P<whole>0|[1-9][0-9]*+)(?:\.(?P<fraction>[0-9]++))?(?:[eE](?P<power>[-+]?[0-9]++))?)""",
    re.VERBOSE,
)
# Replaces an omitted value. It is invalid for every column type, so a record that requires the value is rejected.
_OMITTED_VALUE_PLACEHOLDER = "0.5"
_PARSE_RESULT_TYPE = pa.struct(
    [("canonical", pa.string()), ("abridged", pa.string()), ("records", pa.int32())]
)


def parse_oversized_json(text: Column, records_field: str) -> Column:
    """Parse JSON text into a struct, or return null for null or invalid input.

    `canonical` is the canonical JSON and `records` is the record count of `records_field`. `abridged` is a version
    that Spark can parse, with placeholders only where its limits are exceeded.
    """

    # These helpers are nested so they are pickled by value and executors don't need the library installed.
    # Each value is (canonical, abridged, size); both texts are nested lists of strings until `join_fragments` runs.
    def serialize_string(value: str, max_length: int, placeholder: str) -> tuple:
        literal = (
            json.dumps(value, ensure_ascii=False)
            .encode(errors="backslashreplace")
            .decode()
        )
        within_limit = len(value.encode("utf-16-le", "surrogatepass")) <= 2 * max_length
        return (
            literal,
            (
                literal
                if within_limit
                else placeholder.format(sha256(literal.encode()).hexdigest())
            ),
            len(value),
        )

    def serialize_scalar(token: re.Match) -> tuple:
        if token["string"]:
            return serialize_string(
                json.loads(token["string"]), MAX_STRING, _OMITTED_VALUE_PLACEHOLDER
            )
        if not token["word"] and not token["whole"]:
            raise ValueError
        literal = token[0].strip()
        fraction = token["fraction"] or ""
        exponent = token["power"] or "0"
        if token["whole"] and len(exponent) < MAX_DIGITS:
            digits = (token["whole"] + fraction).lstrip("0")
            exponent = (
                int(exponent) - len(fraction) + len(digits) - len(digits.rstrip("0"))
            )
            literal = (
                f"{token['sign']}{digits.rstrip('0')}e{exponent}".removesuffix("e0")
                if digits
                else "0"
            )
        return (
            literal,
            (
                literal
                if sum(map(str.isdigit, literal)) <= MAX_DIGITS
                else _OMITTED_VALUE_PLACEHOLDER
            ),
            None,
        )

    def serialize_container(members: list | dict, depth: int) -> tuple:
        if isinstance(members, dict):
            pairs = [
                (serialize_string(key, MAX_NAME, '"{}"'), members[key])
                for key in sorted(members)
            ]
            brackets, members = "{}", [
                ([key[0], ":", value[0]], [key[1], ":", value[1]])
                for key, value in pairs
            ]
        else:
            brackets = "[]"
        canonical, abridged = (
            [
                brackets[0],
                *[p for item in members for p in (",", item[form])][1:],
                brackets[1],
            ]
            for form in (0, 1)
        )
        return (
            canonical,
            abridged if depth < MAX_DEPTH else _OMITTED_VALUE_PLACEHOLDER,
            len(members),
        )

    def join_fragments(tree: str | list) -> str:
        fragments, stack = [], [tree]
        while stack:
            if isinstance(node := stack.pop(), str):
                fragments.append(node)
            else:
                stack += reversed(node)
        return "".join(fragments)

    def parse(source: str) -> tuple:
        position, stack, members = 0, [], None

        def consume(
            token_type: str | None = None, delimiter: str | None = None
        ) -> re.Match:
            nonlocal position
            token = _TOKEN.match(source, position)
            if (
                not token
                or (token_type and token[token_type] is None)
                or (delimiter and token["mark"] != delimiter)
            ):
                raise ValueError
            position = token.end()
            return token

        def try_consume(delimiter: str) -> bool:
            return bool(
                (token := _TOKEN.match(source, position))
                and token["mark"] == delimiter
                and consume()
            )

        while True:
            key = None
            if stack and isinstance(stack[-1][0], dict):
                key = json.loads(consume("string")["string"])
                consume(delimiter=":")
            token = consume()
            if token["mark"] in ("[", "{"):
                members, closing_bracket = (
                    ([], "]") if token["mark"] == "[" else ({}, "}")
                )
                if not try_consume(closing_bracket):
                    stack.append((members, closing_bracket, key))
                    continue
                value = serialize_container(members, len(stack))
            else:
                value = serialize_scalar(token)
            while stack:
                members = stack[-1][0]
                if key is None:
                    members.append(value)
                else:
                    members[key] = value
                if try_consume(","):
                    break
                _, closing_bracket, key = stack.pop()
                consume(delimiter=closing_bracket)
                value = serialize_container(members, len(stack))
            else:
                consume("end")
                record_count = (
                    members.get(records_field, (None, None, 0))[2]
                    if isinstance(members, dict)
                    else None
                )
                return join_fragments(value[0]), join_fragments(value[1]), record_count

    def try_parse(source: str | None) -> tuple | None:
        try:
            return None if source is None else parse(source)
        except ValueError:
            return None

    @arrow_udf("canonical string, abridged string, records int")
    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), _PARSE_RESULT_TYPE)
        return pa.array(map(try_parse, texts.to_pylist()), _PARSE_RESULT_TYPE)

    return parse_batch(text)
