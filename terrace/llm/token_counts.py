"""Count the tokens that a unigram tokenizer makes of each text, without making them.

Method: count-only Viterbi.  An Aho-Corasick automaton lists every piece of
the vocabulary that ends at each character; dynamic programming keeps, per
character, only the best score and the number of pieces on the way there.
Ties go to the longest last piece, as in the tokenizers themselves.

Pieces mark a blank before a word and never continue across one, so the best
way through a text is the best way through each of its words.  A word is
worked out once per task as long as it fits in the task's memory of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

BLANK = "▁"
# Score of an unknown character below the lowest score of the vocabulary.
UNKNOWN_PENALTY = 10.0
# Words that a task remembers before it starts anew.
REMEMBERED = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; with ``bytes_too``, unknown characters become one piece per UTF-8 byte."""

    pieces: tuple[tuple[str, float], ...]
    bytes_too: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """The pieces of a SentencePiece model file, without control, unknown and byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = (i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        return cls(tuple((model.id_to_piece(i), model.get_score(i)) for i in plain), any(map(model.is_byte, ids)))


class Counter:
    """Counts pieces word by word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.bytes_too = vocabulary.bytes_too
        # Words can be taken one by one only if no piece goes on behind a later blank.
        apart = not any(BLANK in piece.lstrip(BLANK) for piece, _ in vocabulary.pieces)
        self.words = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+" if apart else "(?s:.+)")
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of one word."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        score, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            pieces = sorted(ending[end - 1], reverse=True)
            best = None
            for length, own in pieces:
                total = score[end - length] + own
                if best is None or total > best:
                    best, count[end], unknown[end] = total, count[end - length] + 1, False
            if not pieces or pieces[-1][0] > 1:
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    size = len(word[end - 1].encode()) if self.bytes_too else not unknown[end - 1]
                    best, count[end], unknown[end] = total, count[end - 1] + size, True
            score[end] = best
        return count[n]

    def text(self, text: str | None) -> int:
        """Pieces of a text, which begins with a blank; NULL and empty texts have none."""
        if not text:
            return 0
        total, known = 0, self.known
        for word in self.words.findall(BLANK + text.replace(" ", BLANK)):
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = self.word(word)
            total += n
        return total


def token_counts(df: DataFrame, id_column: str, text: str, vocabulary: Vocabulary) -> DataFrame:
    """``id, n_chars, n_tokens`` for every row of ``df``.

    Texts are taken whole.  NULL and empty texts have no token; rows may repeat and ids may be NULL.
    """
    sent = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(sent.value)
        for batch in batches:
            texts = [x.as_py() for x in batch.column(1)]
            counts = np.fromiter(map(counter.text, texts), np.int64, len(texts))
            chars = np.fromiter((len(x or "") for x in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chars), pa.array(counts)], names=["id", "n_chars", "n_tokens"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(id_column, text).mapInArrow(run, f"id {kind}, n_chars long, n_tokens long")
