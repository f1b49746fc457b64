"""Secret scanning with a trigram index.

Each rule is a regular expression.  From its syntax tree comes a Boolean query
over three-character strings that every match must contain.  Each batch of
texts is indexed as a segment of its own: the postings of the trigrams that the
queries name are intersected and joined, and only the candidate texts are
searched with the expression.  A rule without mandatory trigrams searches every
text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.llm.texts import boxed, groups, with_fields


def any_case(word: str) -> str:
    """Expression for ``word`` with its ASCII letters in either case."""
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else re.escape(c) for c in word)


@dataclass(frozen=True)
class Rule:
    """``min_length`` characters at least in ``group`` of a match, else it is dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


_NAMES = "|".join([any_case("password"), any_case("passwd"), any_case("secret"), any_case("token"),
                   any_case("api") + "_?" + any_case("key")])

BASE_RULES = (
    Rule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

_KEY_LABEL = r"(?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
_TO_KEY_END = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END " + _KEY_LABEL
# Without an END line the body is what looks like one: header fields, then long
# runs of base64 and lines of nothing else.  Where line breaks are lost, the run
# after a long one is taken for the last line, at the risk of a word of prose.
_GAP = r"(?:\\[nr]|[^\w+/=-])"
_KEY_FIELD = _GAP + r"*+[A-Z][A-Za-z-]*+: (?>.*?(?=\n|\\n|-----| [A-Za-z0-9+/=]{40}))"
_KEY_RUN = _GAP + r"*+(?:[A-Za-z0-9+/=]{20,}+|(?<=\n)[A-Za-z0-9+/=]++(?=\s*?(?:\n|\Z)))"
_OPEN_KEY = (rf"(?:(?:{_KEY_FIELD})*+(?:{_KEY_RUN})++"
             rf"(?:(?<=[A-Za-z0-9+/]{{20}}){_GAP}++[A-Za-z0-9+/=]++)?(?:{_GAP}*+=[A-Za-z0-9+/]{{4}})?)?")

#: Formats with a fixed prefix, so that ordinary prose can't match them.
PREFIX_RULES = (
    Rule("private_key", f"-----BEGIN {_KEY_LABEL}(?:{_TO_KEY_END}|{_OPEN_KEY})"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

RULES = BASE_RULES + PREFIX_RULES

_MOST_STRINGS = 64


def _exact(op, arg) -> set[str] | None:
    """All lower-cased strings that a small piece of syntax matches, or None."""
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN:
        if len(arg) > 8 or any(o is not ops.LITERAL for o, _ in arg):
            return None
        return {chr(a).lower() for _, a in arg}
    if op is ops.SUBPATTERN:
        return _exact_sequence(arg[-1])
    if op is ops.BRANCH:
        found = [_exact_sequence(x) for x in arg[1]]
        return None if None in found else set().union(*found)
    if op is ops.MAX_REPEAT and arg[1] <= 1:
        inner = _exact_sequence(arg[2])
        return None if inner is None else inner | ({""} if arg[0] == 0 else set())
    return None


def _exact_sequence(items) -> set[str] | None:
    out = {""}
    for op, arg in items:
        more = _exact(op, arg)
        if more is None or len(out) * len(more) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> list[frozenset[frozenset[str]]]:
    """What a text must contain to match: each entry of the list must hold, an
    entry holds if any of its sets is contained whole.  Empty: no condition."""
    return _query(parser.parse(pattern))


def _query(items) -> list[frozenset[frozenset[str]]]:
    out, run = [], {""}

    def close():
        if all(len(s) >= 3 for s in run):
            out.append(frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run))

    for op, arg in items:
        more = _exact(op, arg)
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        close()
        run = {""}
        if op is ops.SUBPATTERN:
            out += _query(arg[-1])
        elif op is ops.MAX_REPEAT and arg[0] > 0:
            out += _query(arg[2])
    close()
    return out


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]):
    queries = [trigram_query(r.pattern) for r in rules]
    grams = sorted({g.encode() for q in queries for clause in q for s in clause for g in s
                    if len(g.encode()) == 3})
    codes = np.array([int.from_bytes(g, "big") for g in grams], np.int64)
    wanted = np.zeros(1 << 24, bool)
    wanted[codes] = True
    return [re.compile(r.pattern) for r in rules], queries, {g.decode(): i for i, g in enumerate(grams)}, codes, wanted


def _postings(texts: list[bytes], codes: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """For each wanted trigram the sorted numbers of the texts that hold it."""
    data = np.frombuffer(b"\n\n".join(texts).lower(), np.uint8).astype(np.int32)
    ends = np.cumsum([len(t) + 2 for t in texts])
    if len(data) < 3:
        return [np.zeros(0, np.int64) for _ in codes]
    at = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    hits = np.flatnonzero(wanted[at])
    pairs = np.unique(np.searchsorted(codes, at[hits]) * len(texts) + np.searchsorted(ends, hits, side="right"))
    gram, text = np.divmod(pairs, len(texts))
    return np.split(text, np.searchsorted(gram, np.arange(1, len(codes))))


def _candidates(query, index: dict[str, int], postings: list[np.ndarray], n: int) -> np.ndarray:
    out = np.arange(n)
    for clause in query:
        found = np.zeros(0, np.int64)
        for grams in clause:
            part = np.arange(n)
            for g in grams:
                if g in index:
                    part = np.intersect1d(part, postings[index[g]], assume_unique=True)
            found = np.union1d(found, part)
        out = np.intersect1d(out, found, assume_unique=True)
    return out


def scan(texts: list[bytes], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Per text the (start, number of the rule, end) of every secret, in order."""
    patterns, queries, index, codes, wanted = _compiled(rules)
    postings = _postings(texts, codes, wanted)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    decoded: dict[int, str] = {}
    for k, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
        for i in _candidates(query, index, postings, len(texts)).tolist():
            if i not in decoded:
                decoded[i] = texts[i].decode()
            for m in pattern.finditer(decoded[i]):
                if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                    found[i].append((m.start(), k, m.end()))
    for spans in found:
        spans.sort()
    return found


SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep: tuple[str, ...] = ("doc_id",),
                 redact: str | None = None) -> DataFrame:
    """The ``keep`` columns of each row and ``spans``: kind, start and end (code
    points, end exclusive) of every secret in its text, by start and then by
    the order of the rules.  Null and empty texts have none.

    With ``redact``, a column ``redacted`` holds the text with each secret
    replaced by that string (overlapping ones as one); null stays null.
    """
    schema = with_fields(StructType([docs.schema[c] for c in keep]),
                         f"spans {SPANS}" + ("" if redact is None else ", redacted string"))
    n_keep, names = len(keep), schema.names

    def masked(text: bytes | None, spans) -> str | None:
        if text is None or not spans:
            return text if text is None else text.decode()
        whole, out, at = text.decode(), [], 0
        for start, _, end in spans:
            if start >= at:
                out += [whole[at:start], redact]
            at = max(at, end)
        return "".join(out + [whole[at:]])

    def run(batches):
        for batch in batches:
            raw = batch.column(n_keep).cast(pa.binary()).to_pylist()
            for lo, hi in groups([len(t or b"") for t in raw]):
                found = scan([t or b"" for t in raw[lo:hi]], rules)
                columns = [batch.column(i).slice(lo, hi - lo) for i in range(n_keep)]
                columns.append(pa.array([[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in x]
                                         for x in found], _ARROW_SPANS))
                if redact is not None:
                    columns.append(pa.array([masked(t, x) for t, x in zip(raw[lo:hi], found)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(*[docs[c] for c in keep], docs["text"].alias("__text")).mapInArrow(run, schema)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in their text replaced by ``mask`` and
    ``n_chars``, where there is such a column, counted anew."""
    out = find_secrets(boxed(docs), keep=("document",), redact=mask)
    columns = {c: F.col("document")[c] for c in docs.columns}
    columns["text"] = F.col("redacted")
    if "n_chars" in docs.columns:
        n = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(columns["n_chars"])
        columns["n_chars"] = n.cast(docs.schema["n_chars"].dataType)
    return out.select(*[value.alias(c) for c, value in columns.items()])
