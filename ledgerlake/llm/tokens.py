"""Token ids of whole texts, remembering the ids of words met before."""

from __future__ import annotations

import os
import re
from struct import pack

import numpy as np

# Characters that str.split() takes for white space and the vocabulary's splitter does not.
ODD_SPACE = re.compile("[\x1c-\x1f]")
# The vocabulary spells bytes as visible characters: printable Latin-1 as itself, the others from U+0100 on.
_VISIBLE = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
SPELLING = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class WordTokenizer:
    """Ids of a vocabulary that drops white space and never joins across it, so words are encoded one by one.

    The memory is emptied when it takes about ``max_bytes``, so a worker's size is bounded.
    """

    # What Python needs for a remembered word besides its letters and ids.
    ENTRY_BYTES = 150

    _loaded: dict[str, "WordTokenizer"] = {}

    def __init__(self, path: str, max_bytes: int = 64 << 20):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.max_bytes, self.held = max_bytes, 0
        self.known: dict[str, bytes] = {}
        self.marks = {mark: self.encode(mark) for mark in ("", ".", ",")}

    @classmethod
    def load(cls, path: str) -> "WordTokenizer":
        """The worker process's tokenizer for a vocabulary file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers, by the tokenizer itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        body, end = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
        # Latin-1 letters alone are one piece for the splitter and in normal form: the model can be asked directly
        if body.isascii() and body.isalpha():
            ids = [t.id for t in self.model.tokenize(body.lower())]
        elif body.isalpha() and max(body) < "\u0100":
            ids = [t.id for t in self.model.tokenize(body.lower().encode().decode("latin-1").translate(SPELLING))]
        else:
            return self.encode(word)
        return pack(f"<{len(ids)}I", *ids) + self.marks[end]

    def ids(self, text: str) -> bytes:
        if ODD_SPACE.search(text):
            return self.encode(text)
        words, known = text.split(), self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if self.held >= self.max_bytes:
                known.clear()
                self.held = 0
            for word in words:
                if word not in known:
                    known[word] = ids = self._word(word)
                    self.held += self.ENTRY_BYTES + len(word) + len(ids)
            return b"".join(map(known.__getitem__, words))

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether it is a mark that ends sentences."""
        out = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for mark in ".!?":
            out[np.frombuffer(self.encode(mark), "<u4")] = True
        return out
