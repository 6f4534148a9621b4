"""Whether two texts are a given number of edits apart, fast for texts that share most of their letters."""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tavola.llm.decontamination import letter_masks


def _shared_start(a: str, b: str) -> int:
    """How many letters both texts begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _edits_by_words(a: str, b: str) -> int:
    """Edits that turn one text into the other if words that both have in order stay: never fewer than needed."""
    a_words, b_words = a.split(" "), b.split(" ")
    changes = SequenceMatcher(None, a_words, b_words).get_opcodes()
    return sum(
        max(sum(len(w) + 1 for w in a_words[i:j]), sum(len(w) + 1 for w in b_words[k:m]))
        for kind, i, j, k, m in changes
        if kind != "equal"
    )


def within_edits(a: str, b: str, allowed: int) -> bool:
    """Whether `allowed` edits (a letter put in, taken out or changed) turn one text into the other.

    What both texts begin and end with needs no edits. If replacing the words that differ
    in the rest takes too many, Myers' bit-parallel edit distance decides, as soon as
    more edits are sure to be needed.
    """
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    end = _shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if max(len(a), len(b)) <= allowed:
        return True
    if abs(len(a) - len(b)) > allowed:
        return False
    if _edits_by_words(a, b) <= allowed:
        return True
    masks, full, top = letter_masks(a), (1 << len(a)) - 1, 1 << len(a) >> 1
    plus, minus, score = full, 0, len(a)
    for left, letter in zip(range(len(b) - 1, -1, -1), b):
        same = masks.get(letter, 0) | minus
        diagonal = (((same & plus) + plus) ^ plus) | same
        rises = minus | full & ~(diagonal | plus)
        falls = plus & diagonal
        if rises & top:
            score += 1
            if score - left > allowed:
                return False
        elif falls & top:
            score -= 1
        rises = rises << 1 | 1
        plus = (falls << 1 | ~(diagonal | rises)) & full
        minus = rises & diagonal & full
    return score <= allowed


def are_within_edits(a: Column, b: Column, allowed: Column) -> Column:
    """`within_edits` for each row."""

    @F.pandas_udf("boolean")
    def within(a: pd.Series, b: pd.Series, allowed: pd.Series) -> pd.Series:
        return pd.Series([within_edits(*row) for row in zip(a, b, allowed)], dtype=bool)

    return within(a, b, allowed)
