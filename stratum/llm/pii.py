"""Personal data in text, found by anchor expansion.

An Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, contact schemes such as ``mailto:`` and
cues such as ``iban``. At each anchor a small parser expands to the boundaries of an address, number or
account and validates it. Text without anchors costs one pass of the automaton."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import documents

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "contact", "account"]
SCHEMES = ["mailto:", "tel:", "sip:", "sips:", "xmpp:", "skype:"]
CUES = ["account", "acct", "bic", "iban", "konto", "cuenta", "compte", "passport", "ssn", "swift", "tax id"]
SECRETS = ["api_key", "apikey", "passwd", "password", "secret", "token"]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CONTACT = re.compile(r"""[^\s"'<>()]{3,}""")
_ACCOUNT = re.compile(r"""(?:\s?(?:no|nr|number|is|key)\b\.?)?\s?[:=#]?\s?["']?((?:[A-Za-z]{2}[0-9]{2}(?: [A-Za-z0-9]{4}){3,7}(?: [A-Za-z0-9]{1,3})?|[0-9]{3,}(?:[ -][0-9]{2,}){2,}|[A-Za-z0-9_-]{6,}))(?![A-Za-z0-9_-])""")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


@lru_cache(maxsize=1)
def anchors():
    """The automaton of all anchors; a match gives the kind of anchor and its length."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for c in "0123456789":
        found.add_word(c, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for kind, words in (("scheme", SCHEMES), ("cue", CUES), ("secret", SECRETS)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data in a text; spans of one kind do not overlap."""
    spans: list[tuple[int, int, str]] = []
    done = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended, kept or not
    last_digit = -2
    for at, (anchor, length) in anchors().iter(text):
        start = at - length + 1
        if anchor == "digit":
            if last_digit != at - 1 and at >= done["ip"] and (m := _IP.match(text, at)):
                done["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                    spans.append((at, m.end(), "ip"))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append((at, m.end(), "card"))
            last_digit = at
        elif anchor == "at":
            first = at
            while first > done["email"] and text[first - 1] in _LOCAL:
                first -= 1
            if first < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans.append((first, m.end(), "email"))
        elif anchor == "plus":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((at, m.end(), "phone"))
        elif start and (text[start - 1].isalnum() or text[start - 1] == "_"):
            continue  # the cue is the end of a longer word
        elif anchor == "scheme":
            if start >= done["contact"] and (m := _CONTACT.match(text, at + 1)):
                done["contact"] = m.end()
                spans.append((start, m.end(), "contact"))
        elif start >= done["account"] and (m := _ACCOUNT.match(text, at + 1)) and m.start(1) > at + 1:
            # Ordinary words follow cues too. One digit tells a value that is assigned to a secret, four any other.
            assigned = anchor == "secret" and not {":", "="}.isdisjoint(text[at + 1:m.start(1)])
            if sum("0" <= c <= "9" for c in m[1]) >= (1 if assigned else 4):
                done["account"] = m.end()
                spans.append((m.start(1), m.end(1), "account"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str) -> str:
    """The text with a placeholder such as ``[EMAIL]`` for each span; overlapping spans become one."""
    out, end = [], 0
    for start, stop, kind in find_spans(text):
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def _masked(texts: pd.Series) -> pd.Series:
    """Each text with its personal data replaced; null stays null."""
    return pd.Series([t if t is None else mask(t) for t in texts], dtype=object)


def _personal_data(texts: pd.Series) -> pd.DataFrame:
    """Counts and places (``kind:start:end`` in code points) of personal data. A null text has none."""
    rows = []
    for text in texts:
        spans = find_spans(text or "")
        listed = [(kind, f"{kind}:{start}:{end}") for start, end, kind in spans]
        base = ",".join(s for kind, s in listed if kind in KINDS[:4])
        rows.append([sum(k == kind for k, _ in listed) for kind in KINDS[:4]]
                    + [hashlib.sha256(base.encode()).hexdigest(), ",".join(s for _, s in listed)])
    return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def personal_data(text: Column) -> Column:
    return F.pandas_udf(_personal_data, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")(text)


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents without personal data; ``n_chars`` follows the new text, other columns stay."""
    return docs.withColumn("text", F.pandas_udf(_masked, "string")("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = documents(spark, sf_dir, "doc_id", "text").select("doc_id", personal_data(F.col("text")).alias("p"))
    return found.select("doc_id", "p.*")
