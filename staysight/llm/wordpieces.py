"""Token ids of whole texts, with every distinct word tokenised once per worker.

The vocabulary's tokenizer never joins characters across white space, so a text's
ids are the ids of its words in a row. Words repeat; remembering their ids saves
most of the tokenizer's work.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Bytes of remembered words per Python worker; the memory starts anew beyond it.
REMEMBERED_BYTES = 192 << 20
#: What Python needs to remember a word besides its letters and ids.
ENTRY_BYTES = 180
#: Words that the tokenizer's own rules cut into one run of letters and one of signs.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def _words(text: str) -> list[str]:
    # str.split() also cuts at these four separators, which the tokenizer reads as signs.
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return re.findall(r"[^ \t-\r]+", text)
    return text.split()


class WordTokenizer:
    """Token ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True
        # The same merges without the text rules, for words already lower-cased and cut.
        self.merges = Tokenizer(self.full.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.ends_word[number] = token.endswith("</w>")
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0

    def _merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of runs of letters or signs, each free of white space."""
        joined = [" ".join(pieces[i:i + 500]) for i in range(0, len(pieces), 500)]
        found: list[bytes] = []
        for encoding in self.merges.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(encoding.ids, "<u4")
            data, start = ids.tobytes(), 0
            for end in (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist():
                found.append(data[start:end])
                start = end
        return found

    def _remember(self, words: Iterable[str], ids: Iterable[bytes]) -> None:
        found = dict(zip(words, ids))
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + ENTRY_BYTES * len(found)
        self.known |= found

    def learn(self, words: set[str]) -> None:
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {"": b""}, 0
        # Parallel lists of text are cheaper than pairs, which the garbage collector would follow.
        plain, letters, signs, other = [], [], [], []
        for word in words:
            if word.isascii() and word.isalpha():
                plain.append(word)
                letters.append(word.lower())
                signs.append("")
            elif match := PLAIN_WORD.fullmatch(word):
                plain.append(word)
                letters.append(match[1].lower())
                signs.append(match[2])
            else:
                other.append(word)
        # A run of letters or signs is a word of its own, so other words with it know its ids.
        pieces = list({*letters, *signs} - self.known.keys())
        self._remember(pieces, self._merge(pieces))
        known = self.known.__getitem__
        self._remember(plain, [a + b for a, b in zip(map(known, letters), map(known, signs))])
        self._remember(other, [np.array(encoding.ids, "<u4").tobytes()
                               for encoding in self.full.encode_batch_fast(other, add_special_tokens=False)])

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_words(text) for text in texts]
        words = set().union(*split)
        if unseen := words - self.known.keys():
            before = self.known
            self.learn(unseen)
            if self.known is not before:  # the memory began anew: these texts need all their words
                self.learn(words - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, shared by the tasks it runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)
