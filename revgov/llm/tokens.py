"""Token ids of texts from a vocabulary that never joins words across white space.

Such a vocabulary splits a text at white space before anything else and keeps
nothing of it, so a text's ids are its words' ids in a row. Each worker keeps
the ids of words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from revgov.llm.text import find_words, slices

#: Words whose ids a worker keeps before it starts afresh.
KEPT_WORDS = 2_000_000
#: New words that are encoded in one call.
TOGETHER = 256


class WordEncoder:
    """Encodes texts in lower case, without adding special tokens."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)  # sorted
        self._low = np.empty(0, np.int64)  # where a word's ids begin in _ids
        self._size = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in turn, and how many each row has; null has none."""
        ids, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for _, part in slices(texts, 1 << 21):
            # A text that may hold a special token's string is encoded as it is.
            marked = pc.fill_null(pc.match_substring(part, "<|"), False)
            if not pc.any(marked).as_py():
                own, count = self._by_word(part)
                ids.append(own)
                sizes.append(count)
                continue
            for text, special in zip(part, marked.to_pylist(), strict=True):
                if special:
                    own = np.array(self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32)
                    count = np.array([len(own)])
                else:
                    own, count = self._by_word(pa.array([text.as_py()], pa.string()))
                ids.append(own)
                sizes.append(count)
        return np.concatenate(ids), np.concatenate(sizes)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(texts)
        if not len(words.hashes):
            return np.empty(0, np.uint32), words.counts
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        fresh = np.append(self._hashes, np.uint64(0))[at] != distinct
        fresh |= at == len(self._hashes)
        if fresh.any():
            data = words.data.tobytes()
            places = zip(words.starts[first[fresh]].tolist(), words.ends[first[fresh]].tolist(), strict=True)
            self._learn(distinct[fresh], at[fresh], [data[a:b].lower().decode() for a, b in places])
            at = np.searchsorted(self._hashes, distinct)
        low, size = self._low[at][inverse], self._size[at][inverse]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.repeat(low - ends[:-1], size) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(words.counts)])])

    def _learn(self, hashes: np.ndarray, at: np.ndarray, words: list[str]) -> None:
        """Add the ids of new words, given in the order of their hashes."""
        letters = np.array([w.isalpha() for w in words])
        low, size = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        end, parts = len(self._ids), [self._ids]
        for group in (np.flatnonzero(letters), np.flatnonzero(~letters)):
            for k in range(0, len(group), TOGETHER):
                chosen = group[k : k + TOGETHER]
                ids, counts = self._spell([words[i] for i in chosen])
                size[chosen] = counts
                low[chosen] = end + np.cumsum(counts) - counts
                end += len(ids)
                parts.append(ids)
        self._ids = np.concatenate(parts)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._low, self._size = np.insert(self._low, at, low), np.insert(self._size, at, size)

    def _spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words encoded with spaces between them, and each word's number of ids."""
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        owner = found.word_ids
        # Words of letters are split no further, so the k-th split is the k-th word.
        if not (owner and owner[-1] == len(words) - 1 and all(map(str.isalpha, words))):
            starts = np.cumsum([0, *(len(w) + 1 for w in words)])
            owner = np.searchsorted(starts, [low for low, _ in found.offsets], side="right") - 1
        return np.array(found.ids, np.uint32), np.bincount(np.asarray(owner, np.int64), minlength=len(words))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This process's encoder for the vocabulary file at ``path``."""
    return WordEncoder(path)
