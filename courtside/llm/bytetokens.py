"""Encoding whole texts with a byte-level tokenizer, many times faster than word by word in Python."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import tiktoken

from courtside.llm.bpe import byte_characters
from courtside.llm.wordsplit import WHITE_SPACE

#: How a byte-level tokenizer splits a text in which no word follows several white spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
#: The rule for all texts.  Of several white spaces, the last goes with the word after it.  Looking ahead makes it slower.
FULL_SPLIT = SPLIT.replace(r"|\s+", r"|\s+(?!\S)|\s+")
_SPACES = "".join(map(chr, WHITE_SPACE))
SEVERAL_SPACES = re.compile(f"[{_SPACES}][{_SPACES}]+(?=[^{_SPACES}])")


class ByteTokenizer:
    """A byte-level tokenizer, made once in each process from the text of its ``tokenizer.json``.

    Its ids must ascend in the order of its merges.  A special token's string in a text becomes that token.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in json.loads(self.tokenizer_json)["added_tokens"]}

    def _encoding(self, split: str) -> tiktoken.Encoding:
        to_byte, vocabulary = byte_characters(), json.loads(self.tokenizer_json)["model"]["vocab"]
        ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        return tiktoken.Encoding("byte-level", pat_str=split, mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def quick(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT)

    @cached_property
    def full(self) -> tiktoken.Encoding:
        return self._encoding(FULL_SPLIT)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids start (one more at the end).  A null text has none."""
        found, firsts, size = [np.zeros(0, dtype=np.uint32)], [0], 0
        for text in texts:
            text = text or ""
            if any(s in text for s in self.special):
                parts = [self.full.encode_to_numpy(text, allowed_special="all")]
            else:
                # Cut before the last of several white spaces, where a token starts anyway.
                cuts = [0, *(m.end() - 1 for m in SEVERAL_SPACES.finditer(text)), len(text)]
                parts = [self.quick.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:], strict=False)]
            found += parts
            size += sum(map(len, parts))
            firsts.append(size)
        return np.concatenate(found), np.array(firsts, dtype=np.int64)
