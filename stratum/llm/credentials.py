"""Secrets in text, found by reading it as source code and configuration.

Assignments such as ``name = "literal"``, ``name: literal`` or ``<name>literal</name>`` become pairs of a name and a
literal. A name assigned to another hands its literal on. Each literal is then scored by the most telling name it
reaches and by its looks. Plain patterns find keys that need no name."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import documents

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "literal"]

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Longest runs of one class of characters: a run that is too short has no longer one inside.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: An assignment's sign and what follows it: a quoted literal, or a bare one up to white space or a delimiter.
_VALUE = re.compile(r"""(?::=|=>|[:=])[ \t]*+(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`|([^\s"'`,;:=<>(){}\[\]]++))""")
_ELEMENT = re.compile(r"<([A-Za-z_][\w.-]{0,60}+)>([^<>\n]{1,500}+)</\1>")
#: The name before an assignment's sign: quotes and brackets may close after it, and a type may follow a colon.
_NAME = re.compile(r"""([A-Za-z_$][\w$-]*)["'`\]]{0,2}[ \t]*$""")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_REFERENCE = re.compile(r"[A-Za-z_$][\w$]*(?:\.[A-Za-z_$][\w$]*)*")

#: How much each word of a name tells; two that belong together count once.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "apikey": 3, "token": 3, "credential": 3,
             "credentials": 3, "bearer": 3, "authorization": 2, "auth": 2, "pass": 2, "signature": 1, "salt": 1, "pin": 1, "key": 1}
KEY_OWNERS = {"api", "access", "private", "encryption", "signing", "master", "account", "auth", "client", "shared"}
#: Names with these words hold facts about a secret, not the secret.
HARMLESS = {"count", "length", "len", "size", "file", "path", "url", "uri", "name", "id", "type", "expiry", "expires", "limit", "max",
            "min", "field", "hint", "policy", "public", "ttl", "label", "format", "version", "index"}
PLACEHOLDERS = re.compile(r"(?i)x{3,}|\*{3,}|\.{3,}|\$\{|\{\{|%\(|<.*>|your[-_ ]|example|placeholder|redacted|changeme|none|null|true|false|undefined|todo")
LEAST = 5


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


@lru_cache(maxsize=20_000)
def name_score(name: str) -> int:
    """How likely a variable or setting of this name holds a secret, from 0 to 3."""
    words = [w.lower() for w in _WORD.findall(name)]
    if not words or HARMLESS & set(words):
        return 0
    if "key" in words and KEY_OWNERS & set(words):
        return 3
    return max(SENSITIVE.get(w, 0) for w in words)


def literal_score(value: str, quoted: bool) -> int:
    """How much a literal looks like a secret: long, of mixed characters, quoted, with no blanks."""
    if len(value) < 6 or " " in value or PLACEHOLDERS.search(value):
        return -LEAST
    classes = sum(any(map(test, value)) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    return (len(value) >= 12) + (classes >= 2) + (classes >= 3) + (len(set(value)) >= 8) + quoted - (2 if value.isalpha() else 0)


def assignments(text: str) -> list[tuple[str, Literal]]:
    """Every name in the text that is given a value, with the place of the value, in order."""
    found, key = [], None
    for m in _VALUE.finditer(text):
        named = _NAME.search(text, max(0, m.start() - 80), m.start())
        if named is None:
            continue
        group = m.lastindex or 0
        literal, name = Literal(*m.span(group), group < 4), named[1]
        if name.lower() in ("key", "name") and literal.quoted:
            key = text[literal.start:literal.end], literal.end  # <add key="name" value="literal"/>
        elif name.lower() == "value" and key and literal.start - key[1] < 20:
            name = key[0]
        found.append((name, literal))
    if "</" in text:
        found += [(m[1], Literal(*m.span(2), True)) for m in _ELEMENT.finditer(text)]
        found.sort(key=lambda pair: pair[1].start)
    return found


def secret_literals(text: str) -> list[tuple[int, int]]:
    """Places of literals that reach a name of a secret, directly or through other names."""
    pairs, holds, best = assignments(text), {}, {}
    later = {}  # a name used before its only assignment stands for that one
    for name, literal in pairs:
        later.setdefault(name, literal)
    for name, literal in pairs:
        value = text[literal.start:literal.end]
        if not literal.quoted and _REFERENCE.fullmatch(value):
            last = value.rsplit(".", 1)[-1]
            literal = holds.get(last) or (later.get(last) if last != name else None) or literal
        holds[name] = literal
        best[literal] = max(best.get(literal, 0), name_score(name))
    return [(literal.start, literal.end) for literal, score in best.items()
            if score and score + literal_score(text[literal.start:literal.end], literal.quoted) >= LEAST]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all secrets in a text, in order."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    spans += [(start, end, "literal") for start, end in secret_literals(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _secrets(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        listed = [(kind, f"{kind}:{start}:{end}") for start, end, kind in find_secrets(text or "")]
        base = ",".join(s for kind, s in listed if kind != "literal")
        rows.append([sum(k == kind for k, _ in listed) for kind in KINDS]
                    + [hashlib.sha256(base.encode()).hexdigest(), ",".join(s for _, s in listed)])
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_literal", "base_sha256", "spans"])


def secrets(text: Column) -> Column:
    """Numbers and places (``kind:start:end`` in code points) of the secrets in a text. A null text has none."""
    return F.pandas_udf(_secrets, "n_assign long, n_access long, n_hex long, n_literal long, base_sha256 string, spans string")(text)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    return documents(spark, sf_dir, "doc_id", "text").select("doc_id", secrets(F.col("text")).alias("s")).select("doc_id", "s.*")
