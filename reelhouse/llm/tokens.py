"""Token ids of texts for a byte-level BPE vocabulary.

The ids are those the ``tokenizers`` library gives for a tokenizer file.
Where the file describes plain byte-level BPE whose merges follow the order
of the ids, the ``tiktoken`` library gives the same ids several times faster
and is used; any other file, and any text that it refuses (such as a run of a
million spaces), goes to ``tokenizers``. Strings of special tokens inside a
text become the special token, which is the default of ``tokenizers``.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np

# The split pattern of byte-level BPE: contractions, letters, digits, other
# signs (each with an optional space before) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_char() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others, in order, as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes to id, or None unless merges follow the ids of a plain byte-level BPE."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space")
        and split.get("use_regex", True)
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and all(t["special"] and not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in spec["added_tokens"])
    )
    if not plain:
        return None
    of_char, special = _byte_of_char(), {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(of_char.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    pairs = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
    merged = [model["vocab"][pair] for pair in pairs]
    return ranks if merged == sorted(merged) else None


class Encoder:
    """Encodes texts by a tokenizer file's content; ``version`` is that content's digest."""

    def __init__(self, content: bytes):
        self.content = content
        self.version = hashlib.sha256(content).hexdigest()
        self._fast = self._full = None

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        with open(path, "rb") as f:
            return cls(f.read())

    def __reduce__(self):
        return Encoder, (self.content,)

    def _tokenizer(self):
        if self._full is None:
            from tokenizers import Tokenizer

            self._full = Tokenizer.from_str(self.content.decode("utf-8"))
            self._full.no_truncation()
            self._full.no_padding()
        return self._full

    def _engine(self):
        if self._fast is None:
            spec = json.loads(self.content)
            ranks = _merge_ranks(spec)
            if ranks is None:
                self._fast = False
            else:
                import tiktoken

                special = {t["content"]: t["id"] for t in spec["added_tokens"]}
                self._fast = tiktoken.Encoding(
                    self.version, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
                )
        return self._fast

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, without begin, end or other added special tokens."""
        fast = self._engine()
        if fast:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # white space too long for its pattern matcher
                pass
        return np.array(self._tokenizer().encode(text, add_special_tokens=False).ids, dtype=np.uint32)
