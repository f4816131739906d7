"""Encoding whole texts with a word-level tokenizer inside a task.

The tokenizer must never let a token span white space, as tokenizers that
drop white space do.  A text's ids are then its words' ids in order, so each
distinct word is encoded once while it is remembered.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, small enough to travel with a task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_SHARED: dict = {}
_END = re.compile(rb"(?<=[a-z])[.,](?=\s|$)")


class WordEncoder:
    """Encodes texts word by word, remembering up to ``remember`` distinct words.

    Words are runs without ASCII white space; any other white space stays
    inside a word and is handled by the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str, remember: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = self._plain_letters()
        self.special = [t.content.lower().encode("utf-8") for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remember = remember
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def shared(cls, tokenizer_json: str) -> WordEncoder:
        """The Python worker's encoder for this tokenizer, kept from task to task."""
        if _SHARED.get("json") != tokenizer_json:
            _SHARED.update(json=tokenizer_json, encoder=cls(tokenizer_json))
        return _SHARED["encoder"]

    def _plain_letters(self) -> dict[int, str]:
        """How the steps before the model write each Latin letter; empty if they do more than fold its case.

        Words of these letters can go straight to the model.
        """
        letters = [c for c in map(chr, range(256)) if c.isalpha()]
        normal, before = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not normal or not before or normal.normalize_str("".join(letters)) != "".join(letters).lower():
            return {}
        written = {ord(c): "".join(piece for piece, _ in before.pre_tokenize_str(c.lower())) for c in letters}
        word = "".join(letters).lower()
        whole = [piece for piece, _ in before.pre_tokenize_str(word + ",")]
        return written if whole == [word.translate(written), ","] else {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian bytes of ``dtype``."""
        plain, rest = [], []
        for word in words:
            (plain if self.letters and word.isalpha() and max(word) <= "\xff" else rest).append(word)
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        ids = {w: [t.id for t in tokenize(w.translate(letters))] for w in plain}
        ids.update(zip(rest, (e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
        code = "H" if self.dtype.itemsize == 2 else "I"
        return [array(code, ids[w]).tobytes() for w in words]

    def _learn(self, words: set[bytes]) -> None:
        """Encode unknown words, sharing the work between ``word``, ``word,`` and ``word.``."""
        known = self.known
        stems = {w[:-1] if self.letters and w[-1:] in (b".", b",") and w[:-1].decode("utf-8").isalpha() else w
                 for w in words}
        new = [w for w in stems | {b".", b","} if w not in known]
        known.update(zip(new, self.encode_words([w.decode("utf-8") for w in new])))
        known.update((w, known[w[:-1]] + known[w[-1:]]) for w in words if w not in known)

    def split(self, text: str) -> list[bytes]:
        """Parts whose ids, in order, are those of the text; as few distinct ones as are easily had.

        Where the tokenizer folds case, so do these, and a lone full stop or
        comma after a word stands apart.  A special token's name must not
        come about by folding.
        """
        raw = text.encode("utf-8")
        if self.letters:
            folded = raw.lower()
            if not any(name in folded for name in self.special):
                raw = _END.sub(rb" \g<0>", folded)
        return raw.split()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; null counts as empty."""
        words = (text or "").encode("utf-8").split()
        ids = list(map(self.known.get, words))
        if None in ids:
            new = {w for w, found in zip(words, ids) if found is None}
            if len(self.known) + 2 * len(new) > self.remember:
                self.known.clear()
                new = set(words)
            self._learn(new)
            ids = map(self.known.get, words)
        return np.frombuffer(b"".join(ids), dtype=self.dtype)
