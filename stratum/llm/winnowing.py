"""Document fingerprints by winnowing, in Spark expressions only.

Every run of ``gram`` lower-cased words gets a hash. From each ``window`` consecutive hashes the smallest is
kept, the rightmost if several are equal, with its position. Two texts that share ``gram + window - 1``
consecutive words therefore always share a fingerprint, and moving a passage does not change its own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW = (1 << 32) - 1


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _pairwise(left: Column, right: Column, shift: int, combine) -> Column:
    """``combine(left[i], right[i + shift])`` for every ``i`` that has both."""
    n = F.size(right) - shift
    return F.zip_with(F.slice(left, 1, n), F.slice(right, 1 + shift, n), lambda a, b: combine(a, b))


def _least_over(values: Column, window: int, covered: int = 1) -> Column:
    """The least of each ``window`` consecutive values, in about log2(window) passes."""
    if covered == window:
        return values
    step = min(covered, window - covered)
    return _let(values, lambda v: _least_over(_pairwise(v, v, step, F.least), window, covered + step))


def _grams(words: Column, gram: int) -> Column:
    """The hash of each run of ``gram`` words, rolled up from the hashes of the words."""

    def roll(hashes: Column) -> Column:
        grams = hashes
        for i in range(1, gram):
            grams = _pairwise(grams, hashes, i, F.xxhash64)
        return grams

    whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(words) >= gram, _let(F.transform(words, lambda w: F.xxhash64(w)), roll)).otherwise(whole)


def fingerprint(text: Column, gram: int = 3, window: int = 8) -> Column:
    """The fingerprint of a text: an array of numbers, each a hash (upper half) and a position (lower half).

    A text of fewer than ``gram`` words is one gram, and one with fewer grams than a window is one window.
    A text without words, or a null one, has an empty fingerprint."""

    def least(placed: Column) -> Column:
        few = F.when(F.size(placed) > 0, F.array(F.array_min(placed))).otherwise(placed)
        return F.when(F.size(placed) >= window, _least_over(placed, window)).otherwise(few)

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \t-\r]+"), "")
    # The smallest number of a window has the smallest hash and, among equal ones, the last position.
    placed = F.transform(_let(words, lambda w: _grams(w, gram)),
                         lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 32).bitwiseOR(F.lit(_LOW) - i))
    return F.array_distinct(_let(placed, least))


def readable(marks: Column) -> Column:
    """A fingerprint as text: ``hash:position`` in hexadecimal and decimal, separated by blanks."""
    return F.array_join(F.transform(marks, lambda m: F.concat(
        F.lower(F.hex(F.shiftright(m, 32))), F.lit(":"), (F.lit(_LOW) - m.bitwiseAND(F.lit(_LOW))).cast("string"))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two fingerprints as a part of all their hashes, from 0 to 1; 1 if both are empty."""

    def hashes(marks: Column) -> Column:
        return F.transform(marks, lambda m: F.shiftright(m, 32))

    def compare(pair: Column) -> Column:
        shared = F.size(F.array_intersect(pair["l"], pair["r"]))
        return F.when(F.size(pair["l"]) + F.size(pair["r"]) == 0, 1.0).otherwise(
            _let(shared, lambda n: n / (F.size(pair["l"]) + F.size(pair["r"]) - n)))

    return _let(F.struct(F.array_distinct(hashes(left)).alias("l"), F.array_distinct(hashes(right)).alias("r")), compare)
