"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import tiktoken

#: How byte-level BPE splits a text before merging: contractions, then runs of
#: letters, digits and other signs with at most one space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_sign() -> dict[str, int]:
    """The printable sign that stands for each byte in such files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """``ranks``: bytes of each token to its ID; ``specials``: strings that are one token wherever they stand."""

    ranks: dict[bytes, int]
    specials: dict[str, int]

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "specials": self.specials}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.specials)

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        return {i: b for b, i in self.ranks.items()} | {i: s.encode() for s, i in self.specials.items()}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file; files with another splitter, a normalizer or dropout are refused."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"] or {}
    if (model["type"] != "BPE" or model.get("dropout") or content.get("normalizer") or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True)):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    specials = {token["content"]: token["id"] for token in content["added_tokens"]}
    signs = _byte_of_sign()
    return Vocabulary({bytes(map(signs.__getitem__, token)): i for token, i in model["vocab"].items() if token not in specials},
                      specials)
