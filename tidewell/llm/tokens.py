"""Token ids of a published byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache, partial
from pathlib import Path

#: How the vocabulary's tokenizer cuts a text into words before it looks for merges.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of white space in a row from which on they are encoded apart from their text.
LONG = 100_000
#: What ``\s`` stands for in ``WORDS``.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Such white space, without its last character if text follows: that one belongs to the next word.
LONG_SPACE = re.compile(f"(?<![{SPACE}])[{SPACE}]{{{LONG},}}(?![^{SPACE}])")


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte, back to the byte.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Finds the ids of words, and of white space of any length.

    The look-ahead in ``WORDS`` takes stack for each character of white space and
    fails at about a million.  Long white space is one word anyway, so it is cut
    out and encoded by a pattern without look-ahead.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        encoding = partial(tiktoken.Encoding, mergeable_ranks=ranks, special_tokens={})
        self._words = encoding("words", pat_str=WORDS).encode_ordinary
        self._space = encoding("space", pat_str=r"\s+").encode_ordinary

    def encode_ordinary(self, text: str) -> list[int]:
        if len(text) < LONG:
            return self._words(text)
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            ids += self._words(text[at : space.start()])
            ids += self._space(space.group())
            at = space.end()
        return ids + self._words(text[at:])


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """An encoder with the ids of the ``tokenizers`` file whose content is ``vocabulary``.

    In such files an id is also the rank of its merge, so the faster ``tiktoken``
    finds the same ids.  Special tokens are ordinary text.
    """
    letters = byte_letters()
    content = json.loads(vocabulary)
    special = {x["content"] for x in content["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return Encoder(ranks)
