"""Fast, exact token ids for a lower-casing BPE vocabulary whose words end in `</w>`."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words remembered by one Python worker, about 150 MB.
REMEMBERED = 1_000_000
WORD_END = "</w>"


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves; the others, in order, for U+0100 onwards.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds(dict):
    """Blank-separated chunk of text -> its ids as little-endian 32-bit integers.

    White space only separates words in such a vocabulary, so a text's ids are
    those of its chunks, one after the other. Chunks of plain Latin-1 letters,
    with or without a full stop or comma behind, are encoded by their merge
    ranks; the tokenizer itself encodes all others. A byte that no UTF-8 text
    holds marks the end of the word.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec.get("added_tokens", [])}
        letters = _byte_letters()
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(WORD_END)
                ranks[bytes(letters[c] for c in word) + b"\xff" * (word != token)] = rank
        self.merged = tiktoken.Encoding(
            "words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={}
        )._core_bpe.encode_single_piece
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.marks = {m: self._encoded(m) for m in ".,"}

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        mark = self.marks.get(chunk[-1:])
        word = chunk[:-1] if mark else chunk
        if word.isalpha() and max(word) < "Ā":
            ids = np.array(self.merged(word.lower().encode() + b"\xff"), "<u4").tobytes() + (mark or b"")
        else:
            ids = self._encoded(chunk)
        self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        """All ids of a text."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The encoder for one vocabulary file, loaded once per Python worker."""
    return WordIds(path)
