"""Finding credentials in text.

Three fixed patterns find assignments to telling names, access keys and long hexadecimal
strings.  Beyond them, text is read as source code or configuration: it is cut into pairs of
a name and what is assigned to it, constants are followed through later assignments, and
a literal is reported when it reaches a name that speaks of a secret and looks like one.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order that breaks ties between spans with the same start.
ASSIGN, ACCESS, HEX, LITERAL = KINDS = ("assign", "access", "hex", "literal")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")

# What each part of a name adds to its score; a name needs 2 to be sensitive.
NAME_SCORES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3,
    "credentials": 3, "token": 2, "apikey": 3, "key": 1, "api": 1, "access": 1, "auth": 1,
    "private": 1, "signing": 1, "encryption": 1, "master": 1, "client": 1, "session": 1,
    "public": -3, "count": -3, "length": -3, "limit": -3, "name": -3, "path": -3, "url": -3,
    "type": -3, "id": -2,
}
SENSITIVE = 2
# A placeholder is known by its beginning and end; words like "changeme" fail for want of digits.
PLACEHOLDER = re.compile(r"(?i)example|your|\$|<.*>$")

# A name, what may close it, and one of the signs of assignment, with a type in between or not.
# Each run of name characters is read once, however long it is.
TARGET = re.compile(
    r"""(?<![\w.\-])[\d.\-]*+([A-Za-z_][\w.\-]*+)["']?\]?[ \t]*"""
    r"""(?::[ \t]*([A-Za-z_][\w.\[\], |]*+)=(?=\s*[(\[]?\s*[bfru]{0,2}["'`])|:=|=>|[:=])(?!=)[ \t]*""",
    re.ASCII)
QUOTE = r"""(?=[bfruBFRU]{0,2}["'`])"""
# One operand: a string in any of five kinds of quotes, a name, or an unquoted configuration
# value.  Such a value may also read like a name.
OPERAND = re.compile(
    r"""[bfruBFRU]{0,2}(?:"{3}((?:[^"\\]|\\[\s\S]|"(?!""))*+)"{3}|'{3}((?:[^'\\]|\\[\s\S]|'(?!''))*+)'{3}"""
    r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\]|\\[\s\S])*+)`)"""
    r"""|([A-Za-z_][\w.]*+)(?![+/=~-])|([\w+/=.~-]+)""", re.ASCII)
NAME = 6
# Strings may begin on a later line or in brackets, where they also follow each other.
OPENING = re.compile(r"(?:\\?\s)*+([(\[]?)\s*+" + QUOTE)
OTHERWISE = r"(?:or\b|\|\||\?\?)(?=\s*[bfruBFRU]{0,2}[\"'`])"
MORE = re.compile(rf"[ \t]*+(?:(\+)|{OTHERWISE})\s*+")
MORE_INSIDE = re.compile(rf"\s*+(?:(\+|{QUOTE})|{OTHERWISE}|,)\s*+")
# A call or an index whose result has a literal to stand in for it.
LOOKED_UP = re.compile(rf"(?:\([^()=\n]*+\)|\[[^\[\]=\n]*+\])(?=[ \t]*+{OTHERWISE})")
# The lines of an indented block, such as a key in armour.
BLOCK = re.compile(r"[|>][+-]?[ \t]*\n((?:[ \t]++(?:-----[^\n]*+|[\w+/.~-]++=*+)[ \t]*+(?:\n|\Z))++)", re.ASCII)
BLOCK_LINE = re.compile(r"^[ \t]+([\w+/.~-]+=*)[ \t]*$", re.ASCII | re.MULTILINE)
# Only a text with such a word in it can have a sensitive name.
HINTS = [word for word, score in NAME_SCORES.items() if score > 0]

Span = tuple[int, int, str]


def name_score(name: str) -> int:
    """How much a variable's name speaks of a secret."""
    words = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return sum(NAME_SCORES.get(word.lower(), 0) for word in words)


@dataclass(slots=True, eq=False)
class Value:
    """What a name stands for: a literal at a place in the text, or a sum of other values.

    Only a summary of its characters is kept, so that sums of sums stay small however
    long the text is that they stand for.
    """

    counts: Counter[str]
    # The first seven characters and the last one.
    head: str
    tail: str
    place: tuple[int, int] | None = None
    parts: Sequence[Value] = ()


def literal(text: str, start: int, end: int) -> Value:
    """The value of the literal at a place in ``text``."""
    return Value(Counter(text[start:end]), text[start:min(start + 7, end)], text[end - 1], (start, end))


def total(parts: list[Value]) -> Value:
    """The value of one or more values joined."""
    if len(parts) == 1:
        return parts[0]
    counts: Counter[str] = Counter()
    head = ""
    for part in parts:
        counts.update(part.counts)
        head = (head + part.head)[:7]
    return Value(counts, head, parts[-1].tail, parts=parts)


def looks_secret(value: Value) -> bool:
    """Whether a value has the length and variety of a credential."""
    size, letters = value.counts.total(), "".join(value.counts)
    if size < 8 or PLACEHOLDER.match(value.head + value.tail) or re.search(r"\s", letters):
        return False
    shares = [n / size for n in value.counts.values()]
    entropy = -sum(share * math.log2(share) for share in shares if share)
    return entropy >= 2.5 and bool(re.search("[0-9]", letters)) and bool(re.search("[A-Za-z]", letters))


def take_places(value: Value) -> Iterator[tuple[int, int]]:
    """Places of the literals in a value, without those that were taken from it before."""
    waiting = [value]
    while waiting:
        part = waiting.pop()
        if part.place:
            yield part.place
        waiting += part.parts
        part.parts = ()


def read_value(text: str, start: int, constants: dict[str, Value | None]) -> tuple[list[Value], int]:
    """What may be assigned at a place in ``text``, and where it ends.

    There is more than one value where a literal stands in for a missing one, and in lists.
    """
    if block := BLOCK.match(text, start):
        lines = [literal(text, *line.span(1)) for line in BLOCK_LINE.finditer(text, *block.span(1))]
        return ([total(lines)] if lines else []), block.end()
    opening = OPENING.match(text, start)
    first = at = opening.end() if opening else start
    joint = MORE_INSIDE if opening and opening[1] else MORE
    choices: list[list[Value]] = [[]]
    while operand := OPERAND.match(text, at):
        kind, at = operand.lastindex or 0, operand.end()
        if kind < NAME and "\n" in text[start:first] and re.match(r"[ \t]*:", text[at:at + 9]):
            return [], start  # the key of the next entry
        if kind == NAME and (looked_up := LOOKED_UP.match(text, at)):
            at = looked_up.end()
        more = joint.match(text, at)
        if kind == NAME and (operand[kind] in constants or operand.start() != first or more
                             or text.startswith(("(", "["), operand.end())):
            part = constants.get(operand[kind])
        else:
            begin, end = operand.span(kind)
            begin += len(operand[kind]) - len(operand[kind].lstrip())
            end = begin + len(operand[kind].strip())
            # What a template leaves open is no secret.
            filled = operand[0][0] in "fF`" and kind < NAME and "{" in operand[kind]
            part = literal(text, begin, end) if begin < end and not filled else None
        if part:
            choices[-1].append(part)
        if not more:
            break
        at = more.end()
        if more[1] is None:
            choices.append([])
    return [total(parts) for parts in choices if parts], at


def assigned_literals(text: str) -> set[tuple[int, int]]:
    """Places of literals that reach a sensitive name, directly or through other names.

    Assignments are followed in the order of the text: a name stands for the literals it
    was last given, and a sum of strings and names for all of its parts.  A name that was
    given nothing is itself the value, as in ``DB_USER=reader``, unless it is called, indexed
    or part of a sum.
    """
    constants: dict[str, Value | None] = {}
    found: set[tuple[int, int]] = set()
    at = 0
    while target := TARGET.search(text, at):
        values, at = read_value(text, target.end(), constants)
        constants[target[1]] = total(values) if values else None
        # In ``settings: auth_key = "..."`` what looks like a type is the name.
        if values and max(map(name_score, target.groups(""))) >= SENSITIVE:
            for value in filter(looks_secret, values):
                found.update(take_places(value))
    return found


def pattern_spans(text: str) -> list[Span]:
    """What the three fixed patterns find."""
    spans = [(m.start(), m.end(), ASSIGN) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), ACCESS) for m in ACCESS_KEY.finditer(text)]
    return spans + [(m.start(), m.end(), HEX) for m in HEX_STRING.finditer(text)]


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and those with the literals added that they miss."""
    order = {kind: k for k, kind in enumerate(KINDS)}
    base = sorted(pattern_spans(text), key=lambda s: (s[0], order[s[2]], s[1]))
    lower = text.lower()
    if not any(word in lower for word in HINTS):
        return base, base
    starts = [start for start, _, _ in base]
    reach = [0, *accumulate((end for _, end, _ in base), max)]
    added = [(start, end, LITERAL) for start, end in assigned_literals(text)
             if reach[bisect_right(starts, start)] < end]
    return base, sorted([*base, *added], key=lambda s: (s[0], order[s[2]], s[1]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


FOUND = [("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
         ("base_sha256", pa.string()), ("spans", pa.string()), ("redacted", pa.string())]


def found_secrets(text: Column, redact: bool = False) -> Column:
    """What ``secret_spans`` finds in each text, as a struct; NULL counts as empty.

    Spans are written ``kind:start:end`` in code points.  With ``redact``, the text is
    returned with ``[kind]`` in place of each secret; otherwise that field is NULL.
    """
    @F.arrow_udf("struct<n_assign:bigint,n_access:bigint,n_hex:bigint,"
                 "base_sha256:string,spans:string,redacted:string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                source = value.as_py()
                base, spans = secret_spans(source)
                kinds = Counter(kind for _, _, kind in base)
                rows.append((kinds[ASSIGN], kinds[ACCESS], kinds[HEX],
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans),
                             redacted(source, spans) if redact else None))
            columns = list(zip(*rows, strict=True)) or [()] * len(FOUND)
            yield pa.StructArray.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, FOUND, strict=True)],
                [name for name, _ in FOUND])

    return scan(F.coalesce(text, F.lit("")))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with the kind of secret in place of each span; overlapping spans are one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_assign, n_access, n_hex, base_sha256, spans."""
    found = docs.select(F.col(id_col).alias("doc_id"), found_secrets(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.*").drop("redacted")


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with secrets cut out of their texts; texts without any stay as they are."""
    found = found_secrets(F.col(text_col), redact=True)["redacted"]
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), found))
