"""Encoding whole texts piece by piece, with each distinct piece encoded once per Python worker.

A byte-level tokenizer never merges across the pieces of its split pattern, and a single space always
begins a piece. A text therefore falls apart at its spaces into chunks that encode on their own. Only a
space inside a longer run of white space, or at its end, and text with a special token are different;
such a text is encoded as one chunk."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import regex

#: A space that white space surrounds, or that ends the text after white space.
INSIDE_RUN = re.compile(r" (?!\S)(?<=\s\s)")


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer definition at ``path`` (default: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


#: The pattern of the pieces, within which alone tokens are merged.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPLIT = regex.compile(PIECES)
#: Letters beyond these were added to Unicode over the years, so tables of different age disagree on them.
_SETTLED = re.compile("[^\x00-Ֆ‐-‧‰-⁞€™]")
#: Chunks of such letters that do not begin with white space: strung together, each behind a space, they split as each does alone.
JOINT_CHUNK = "^[!-~¡-Ֆ‐-‧‰-⁞€™][\x00-Ֆ‐-‧‰-⁞€™]*$"


def settled(text: str) -> bool:
    """Whether all implementations of the pattern split the text alike."""
    return _SETTLED.search(text) is None


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, and its byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def split_pieces(text: str) -> list[str]:
    """The pieces of a text without special tokens, within which alone tokens are merged."""
    if settled(text):
        return _SPLIT.findall(text)
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


class PieceEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    ``encode`` turns a list of strings into a list of such byte strings. At most ``remember`` chunks are
    remembered; then the memory starts anew, so it stays bounded whatever the texts hold."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: list[str], remember: int = 600_000):
        self.encode, self.special, self.remember = encode, special, remember
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split, whole = {}, []
        for i, text in enumerate(texts):
            if any(s in text for s in self.special) or INSIDE_RUN.search(text):
                whole.append(i)
            else:
                split[i] = text.split(" ")
        out = dict(zip(whole, self.encode([texts[i] for i in whole])))
        firsts = dict(zip(split, self.encode([chunks[0] for chunks in split.values()])))
        if len(self.known) > self.remember:
            self.known.clear()
        known = self.known
        new = list({c for chunks in split.values() for c in chunks[1:] if c not in known})
        known.update(zip(new, self.encode([" " + c for c in new])))
        for i, chunks in split.items():
            out[i] = firsts[i] + b"".join(map(known.__getitem__, chunks[1:]))
        return [out[i] for i in range(len(texts))]
