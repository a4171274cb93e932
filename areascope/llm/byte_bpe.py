"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import os

import numpy as np
import regex
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHOLE = "(?s:.+)"
# White space of this length is split off before a text is split into words.
LONG = 10_000
LONG_SPACE = regex.compile(r"\s{%d,}" % LONG)


def vocabulary_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such files: itself, or one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {chr(b): b for b in plain}
    letters.update((chr(256 + i), b) for i, b in enumerate(b for b in range(256) if b not in plain))
    return letters


def load(path: str | None = None) -> tuple[dict[bytes, int], dict[str, int]]:
    """(ids of the byte strings, ids of the special tokens) of a vocabulary file."""
    with open(vocabulary_path(path), encoding="utf-8") as file:
        stored = json.load(file)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    return {token: i for token, i in ranks.items() if i not in special.values()}, special


def encoder(path: str | None = None, split: str = SPLIT) -> tiktoken.Encoding:
    """An exact and fast encoder of the vocabulary; it travels with the tasks that use it.

    Merging by rank gives the same ids as the tokenizers library, because in
    these files a token's id is its place in the list of merges. ``split`` is the
    pattern of what is merged apart; with ``WHOLE`` that is the whole text.
    """
    ranks, special = load(path)
    return tiktoken.Encoding("byte-level", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes whole texts; long white space, for which ``SPLIT`` runs out of stack, is merged by itself."""

    def __init__(self, path: str | None = None):
        self.words, self.runs = encoder(path), encoder(path, WHOLE)
        self.special = tuple(self.words.special_tokens_set)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; special tokens count as such."""
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
            # The last space before a word belongs to the word.
            stop = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            parts += [self._ordinary(text[at:run.start()]), self.runs.encode_to_numpy(text[run.start():stop])]
            at = stop
        return np.concatenate([*parts, self._ordinary(text[at:])]) if parts else self._ordinary(text)

    def _ordinary(self, text: str) -> np.ndarray:
        return self.words.encode_to_numpy(text, allowed_special="all", disallowed_special=())
