"""Reading byte-level BPE vocabularies, and the split of texts into pre-tokens.

A vocabulary file has a fixed size (tens of thousands of entries), so the driver reads it
once and ships its tables to the executors.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterable
from typing import Any

import regex

# Byte-level BPE never merges across the pieces that this pattern matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
split = regex.compile(SPLIT_PATTERN).findall


class WordMemory:
    """Adds up over whole texts what is known of their pieces, remembering it word by word.

    A single blank between two characters that aren't white space always starts a piece, so
    the pieces of a word and the blank before it don't depend on the rest of the text.  Words
    are cut at blanks, which is much faster than matching the pattern, and only new ones are
    split.  Texts with other white space beside a blank are split as a whole.
    """

    largest = 500_000  # words remembered

    def __init__(self, learn: Callable[[set[str]], dict[str, Any]], add_up: Callable[[Iterable], Any]):
        self.learn, self.add_up = learn, add_up
        self.words: dict[str, Any] = {}

    def _split_and_add(self, strings: list[str]) -> list:
        pieces = [split(s) for s in strings]
        known = self.learn(set().union(*pieces))
        return [self.add_up(map(known.__getitem__, p)) for p in pieces]

    def __call__(self, texts: list[str]) -> list:
        cut = [t.split(" ") for t in texts]
        firsts = [c.pop(0) for c in cut]
        if len(self.words) > self.largest:
            self.words.clear()
        new = list(set().union(*cut).difference(self.words))
        apart = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        found = self._split_and_add([f" {w}" for w in apart] + firsts)
        self.words.update(dict.fromkeys(new))  # None for what isn't a word of its own
        self.words.update(zip(apart, found))
        out, whole = [], []
        for i, (first, value, rest) in enumerate(zip(firsts, found[len(apart):], cut)):
            try:
                if rest and first[-1:].isspace():
                    raise TypeError
                out.append(self.add_up([value, *map(self.words.__getitem__, rest)]))
            except TypeError:  # None can't be added
                out.append(None)
                whole.append(i)
        for i, value in zip(whole, self._split_and_add([texts[i] for i in whole])):
            out[i] = value
        return out


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and one rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a JSON vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters
    from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def read_merges(path: str) -> tuple[list[int], list[tuple[int, int, int]], list[str]]:
    """From a JSON vocabulary: each byte's id, the merges in order, and the special tokens.

    A merge is ``(left id, right id, id of both together)``.
    """
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    ids = stored["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    return ([ids[c] for c in _byte_letters()], [(ids[a], ids[b], ids[a + b]) for a, b in merges],
            [t["content"] for t in stored["added_tokens"] if t["special"]])
