"""Secrets in texts: strings of known shapes, and literals that source code or settings assign to sensitive names."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from beaconlake.llm.common import limit_batches

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind: string, start: int, end: int, name: string, score: double>>"
LEAST_SCORE = 24.0

_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Names that hold secrets, and last words of names that only tell something about one.
_SENSITIVE = {"password", "passwd", "pwd", "passphrase", "secret", "token", "credential", "credentials", "apikey", "authkey",
              "accesskey", "privatekey", "secretkey", "signingkey", "encryptionkey"}
_ABOUT = {"count", "counter", "length", "size", "limit", "type", "kind", "name", "id", "url", "uri", "path", "file", "dir", "hint",
          "label", "field", "prompt", "expiry", "ttl", "policy", "regex", "pattern", "version", "index"}
_STEMS = re.compile("pass|pwd|secret|token|credential|key", re.I)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

_QUOTED = r'''"""(?:[^\\]|\\.)*?"""|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\\n]|\\.)*+`'''
_PAIR = re.compile(rf"""
    (?<![\w$.-]) (?P<name>[A-Za-z_$][\w$.-]*+) ["'`]?\]?          # name, obj.name, "name" or ["name"]
    (?:[ \t]*+:[ \t]*+[A-Za-z][\w.]*+(?=[ \t]*+=))?               # its type, as in  name: str = ...
    (?:[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+|>(?=[^<>\s]++</))    # an assignment, or <name>...</name>
    (?:(?P<quoted>{_QUOTED})|(?P<bare>[^\s"'`,;<>(){{}}\[\]=&?:]++={{0,2}}))""", re.X | re.S)
_MORE = re.compile(rf"\s*+\+?\s*+({_QUOTED})", re.S)
_REFERENCE = re.compile(r"[A-Za-z_$][\w$.]*")
_STAND_IN = re.compile(r"\s|[$%#]?[{]|^[<%$]|(?:^|[^a-z])(?:example|your|changeme|placeholder|redacted)", re.I)


@lru_cache(100_000)
def name_weight(name: str) -> float:
    """1 for names of secrets, such as ``dbPassword``; 0.5 if more follows, as in ``token_value``; else 0."""
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    found = [i + k for k in (1, 2) for i in range(len(words) - k + 1) if "".join(words[i:i + k]) in _SENSITIVE]
    if not found or words[-1] in _ABOUT:
        return 0.0
    return 1.0 if max(found) == len(words) else 0.5


def literal_bits(literal: str) -> float:
    """Bits of information in a literal by how its characters vary; 0 for plain words, sentences and stand-ins."""
    kinds = sum(any(test(c) for c in literal) for test in (str.islower, str.isupper, str.isdigit))
    if len(literal) < 8 or kinds + (not literal.isalnum()) < 2 or _STAND_IN.search(literal):
        return 0.0
    return sum(n * math.log2(len(literal) / n) for n in Counter(literal).values())


def _literals(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, score) of literals that reach a sensitive name, directly or through constants."""
    values, sensitive = defaultdict(list), {}
    at = 0
    while pair := _PAIR.search(text, at):
        at, name = pair.end(), pair["name"].rpartition(".")[2]
        if pair["bare"] is not None:
            values[name].append((pair["bare"], [pair.span("bare")], True))
        else:
            spans = [_inside(text, *pair.span("quoted"))]
            while more := _MORE.match(text, at):  # "a" + "b" is one literal
                spans.append(_inside(text, *more.span(1)))
                at = more.end()
            values[name].append(("".join(text[s:e] for s, e in spans), spans, False))
        if weight := name_weight(name):
            sensitive[name] = weight
    found: dict[tuple[int, int], tuple[str, float]] = {}
    for target, weight in sorted(sensitive.items(), key=lambda item: -item[1]):
        ahead, seen = [target], {target}
        while ahead:
            for literal, spans, bare in values[ahead.pop()]:
                source = literal.rpartition(".")[2]
                if bare and source in values and _REFERENCE.fullmatch(literal):
                    if source not in seen:
                        seen.add(source)
                        ahead.append(source)
                elif (score := weight * literal_bits(literal)) >= LEAST_SCORE:
                    for span in spans:
                        if span[0] < span[1]:
                            found.setdefault(span, (target, round(score, 3)))
    return [(*span, *why) for span, why in found.items()]


def _inside(text: str, start: int, end: int) -> tuple[int, int]:
    """The span of a quoted literal without its quotes."""
    width = 3 if text.startswith('"""', start) and end - start >= 6 else 1
    return start + width, end - width


def scan(text: str | None) -> list[tuple[str, int, int, str | None, float | None]]:
    """(kind, start, end, name, score) of all secrets in a text, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    found = [("access", *m.span(), None, None) for m in _ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), None, None) for m in _HEX.finditer(text)]
    if (":" in text or "=" in text or "</" in text) and _STEMS.search(text):
        found += [("assign", *m.span(), m[1], None) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 12]
        found += [("literal", *span) for span in _literals(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame, text_column: str = "text") -> Column:
    """A column for ``docs``: the secrets in each whole text as (kind, start, end, name, score), in order.

    ``start`` and ``end`` count code points, ``end`` exclusive. Kinds are ``assign`` (a sensitive word with a value
    of 12 or more characters; the span holds both), ``access`` (access key ids), ``hex`` (16 or more hex digits) and
    ``literal``. For literals, names and values of assignments are read from source code, JSON, YAML, XML and
    settings files, and constants are followed: in ``A = "..."; password = A`` the literal belongs to ``password``.
    A literal's ``score`` is its information in bits, less for names that are only partly sensitive.

    Spans of different kinds may overlap. NULL and empty texts have none.
    """
    limit_batches(docs.sparkSession)
    names = ("kind", "start", "end", "name", "score")

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, s, strict=True)) for s in scan(t)] for t in texts], dtype=object)

    return spans(F.col(text_column))
