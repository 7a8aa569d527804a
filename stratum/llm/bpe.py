"""Byte-pair encoding and decoding with a deterministic tokenization automaton.

A state of the automaton is the token read last, an arc is the token read next. At first every byte
may follow every byte. Compiling adds the merges in order, and each merge (left, right) puts a gadget
into the automaton: a new arc for the merged token wherever ``left`` then ``right`` could be read, and
no arc for ``right`` after ``left`` any more. The new state leaves as ``right`` does at that moment and
is entered as ``left`` is. What remains are exactly the token sequences that the merges produce, so a
piece has one path. Arcs are worked out from the gadgets when first asked for and kept in a table."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.pieces import PieceEncoder, byte_letters, split_pieces, tokenizer_text
from stratum.llm.texts import documents, portions


class TokenAutomaton:
    """The automaton of one byte-level tokenizer definition (JSON text)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters, ids = byte_letters(), model["model"]["vocab"]
        self.labels = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.gadgets: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        spelled = {label: i for i, label in self.labels.items() if len(label) == 1}
        for order, merge in enumerate(model["model"]["merges"]):
            left, right = (ids[part] for part in (merge if isinstance(merge, list) else merge.split(" ")))
            made = ids["".join(merge) if isinstance(merge, list) else merge.replace(" ", "")]
            if made in self.parts:
                raise ValueError(f"two merges make the token {self.labels[made]!r}")
            if self._trace(left, right):  # else earlier merges keep these two from ever meeting
                spelled[self.labels[made]] = made
            self.gadgets[left, right] = order
            self.parts[made] = (order, left, right)
        #: The token that each text spells, and -1 for texts that only begin one.
        self.spelled = {label[:n]: -1 for label in spelled for n in range(1, len(label))} | spelled
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.read_before: dict[str, bytes] = {}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may be read after ``state``."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) > 4_000_000:
                self.arcs.clear()
            known = self.arcs[state, token] = self._trace(state, token)
        return known

    def _trace(self, state: int, token: int) -> bool:
        """Follow the arc back through the gadgets that copied it, to one that removed it or to two bytes."""
        until = len(self.gadgets)
        while True:
            if self.gadgets.get((state, token), until) < until:
                return False
            made_state, made_token = self.parts.get(state), self.parts.get(token)
            if made_state and (not made_token or made_state[0] >= made_token[0]):
                until, state = made_state[0], made_state[2]  # a merged state leaves as its right part did
            elif made_token:
                until, token = min(until, made_token[0] + 1), made_token[1]  # and is entered as its left part, itself included
            else:
                return True

    def read(self, piece: bytes) -> list[int]:
        """The tokens on the one path that spells ``piece``.

        Longer tokens are tried first. Only one path reaches any position, so none is visited twice."""
        path, open_arcs, ends = [], [self._beginning(piece, 0)], [0]
        while ends[-1] < len(piece):
            arcs = open_arcs[-1]
            while arcs:
                token, end = arcs.pop()
                if not path or self.has_arc(path[-1], token):
                    path.append(token)
                    ends.append(end)
                    open_arcs.append(self._beginning(piece, end))
                    break
            else:
                open_arcs.pop()
                ends.pop()
                path.pop()
        return path

    def _beginning(self, piece: bytes, start: int) -> list[tuple[int, int]]:
        """The tokens that begin at ``start`` and where each ends, longest last."""
        found, spelled = [], self.spelled
        for end in range(start + 1, len(piece) + 1):
            token = spelled.get(piece[start:end])
            if token is None:
                break
            if token >= 0:
                found.append((token, end))
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, special tokens included, as little-endian unsigned 32-bit integers."""
        known, out = self.read_before, []
        if len(known) > 400_000:
            known.clear()
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for piece in split_pieces(part):
                ids = known.get(piece)
                if ids is None:
                    ids = known[piece] = np.array(self.read(piece.encode()), "<u4").tobytes()
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text that the labels of the arcs spell."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(definition: str) -> tuple[TokenAutomaton, PieceEncoder]:
    """The automaton of a definition and its encoder, made once in each Python worker."""
    made = TokenAutomaton(definition)
    return made, PieceEncoder(lambda texts: [made.encode(t) for t in texts], list(made.special))


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, the token ids of ``text`` and the text decoded from them. A null text counts as empty."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def run(batches):
        made, encoder = automaton(definition.value)
        for batch in portions(batches, size=8 << 20):  # new words are remembered for a whole portion
            ids = encoder([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([made.decode(i) for i in ids], pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text they decode to."""
    return encode_and_decode(documents(spark, sf_dir, "doc_id", "text")).selectExpr(
        "doc_id", "octet_length(ids) div 4 AS n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")
