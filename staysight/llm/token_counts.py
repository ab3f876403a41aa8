"""Count the tokens of every text under a unigram segmentation.

A word's best segmentation is the one whose tokens are most probable together.
Its forward scores depend on the letters before a position only, so words that
start alike share them: new words are taken in order, which walks their trie
depth first, and each shared beginning is scored once. The token count at a
word's end is remembered for the next time the word appears.

Token probabilities fall with the rank of a token in its vocabulary (Zipf's law).
Characters outside the vocabulary count as one token per byte.
"""

from __future__ import annotations

import functools
import math
import os

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from staysight.llm.texts import map_texts, read_documents

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: Words remembered per Python worker; the memory starts anew beyond it.
REMEMBERED_WORDS = 1_000_000


class UnigramCounter:
    """Numbers of tokens of words, under log probabilities per token."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Score new words in trie order."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        scores, longest = self.scores, self.longest
        best, count, previous = [0.0], [0], ""
        for word in sorted(words):
            text = WORD_START + word
            shared = len(os.path.commonprefix((previous, text)))
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "replace"))
                top, tokens = best[end - 1] + size * self.unknown, count[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(text[start:end])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
                best.append(top)
                count.append(tokens)
            self.known[word] = count[-1]
            previous = text

    def count(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """(tokens, words) of every text."""
        split = [text.split() for text in texts]
        unseen = set().union(*split) - self.known.keys()
        if unseen:
            self.learn(unseen)
            if missing := set().union(*split) - self.known.keys():  # the memory began anew
                self.learn(missing)
        return [sum(map(self.known.__getitem__, words)) for words in split], [len(words) for words in split]


@functools.cache
def unigram_counter(path: str) -> UnigramCounter:
    """One counter per Python worker, shared by the tasks it runs."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return UnigramCounter({piece: -math.log(rank + 2) for rank, piece in enumerate(pieces)})


def count_tokens(docs: DataFrame, keep: list[str], vocabulary_path: str | None = None) -> DataFrame:
    """Add n_tokens and n_words to the ``keep`` columns; an empty text has none of either."""
    def build():
        counter = unigram_counter(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        return lambda texts: (None, [pa.array(n, pa.int64()) for n in counter.count(texts)])
    return map_texts(docs, keep, [("n_tokens", "long"), ("n_words", "long")], build)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and words of every document."""
    return count_tokens(read_documents(spark, data_dir), ["doc_id", "lang", "source"])
