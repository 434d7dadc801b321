"""Token ids of texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# Pieces that merges never cross, as byte-level BPE vocabularies of this kind define them.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space. No piece reaches from another character into white space, so texts may be cut there.
SPACE = "\t-\r \x85\xa0  -     　"
REMEMBERED = 300_000


def vocabulary_path() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _bytes_of_letters() -> dict[str, int]:
    """Vocabulary files write each byte as one printable letter: itself where it
    prints, else the next unused letter from U+0100 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts and remembers the ids of recent words, as most words recur.

    Strings that name the vocabulary's added tokens, such as an end of text, are ordinary
    text for :meth:`encode` and those tokens for :meth:`encode_with_added`.
    """

    def __init__(self, path: str):
        tokenizer, letters = Tokenizer.from_file(path), _bytes_of_letters()
        added = {t.content: number for number, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {k: v for k, v in tokenizer.get_vocab().items() if k not in added}
        ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items()}
        self.size = tokenizer.get_vocab_size()
        self._bpe = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
        self._split = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self._known: dict[str, bytes] = {}
        self._added = {token: np.array([number], dtype="<u4").tobytes() for token, number in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self._split_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        known, parts = self._known, self._split(text)
        if len(known) > REMEMBERED:
            known.clear()
        for part in parts:
            if part not in known:
                known[part] = np.array(self._bpe.encode_ordinary(part), dtype="<u4").tobytes()
        return b"".join([known[part] for part in parts])

    def encode_with_added(self, text: str) -> bytes:
        """As :meth:`encode`, but added tokens named in the text get their own ids."""
        parts = self._split_added(text)
        return b"".join([self._added[part] if i % 2 else self.encode(part) for i, part in enumerate(parts)])

    def decode(self, ids: Iterable[int]) -> str:
        return self._bpe.decode_bytes(list(ids)).decode()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each vocabulary file and process."""
    return TextEncoder(path)
