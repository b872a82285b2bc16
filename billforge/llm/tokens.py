"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from array import array

import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers of this family split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_loaded: dict[str, TextTokenizer] = {}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextTokenizer:
    """Encodes texts as the `tokenizers` library does without added special tokens.

    Where the file's merges are numbered in order, as in the usual byte-level
    vocabularies, a faster encoder with the same result is made from it. The
    string of a special token in a text becomes that token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.fast = None
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        split, model = config.get("pre_tokenizer") or {}, config["model"]
        if (
            config.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and model["type"] == "BPE"
        ):
            self.special = {x["content"]: x["id"] for x in config.get("added_tokens", [])}
            merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
            order = [model["vocab"][x] for x in merged]
            if order == sorted(order):
                letters = _byte_letters()
                ranks = {bytes(letters[c] for c in x): i for x, i in model["vocab"].items() if x not in self.special}
                self.fast = tiktoken.Encoding(
                    path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special
                )

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.fast is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif any(x in text for x in self.special):
            ids = self.fast.encode(text, allowed_special="all")
        else:
            ids = self.fast.encode_ordinary(text)
        return array("I", ids).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of ids that `encode` gave."""
        return self.tokenizer.decode(ids, skip_special_tokens=False) if self.fast is None else self.fast.decode(ids)


def text_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = TextTokenizer(path)
    return _loaded[path]
