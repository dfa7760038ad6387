"""Encode texts to the ids of a SentencePiece BPE model, and decode ids to texts.

Method: merge rounds over flat arrays.

1. A text is cut between two characters that stand side by side in no piece, so that no merge
   crosses a cut.  What lies between two cuts is a *word* here, and equal words are encoded once.
2. All words of a batch lie in one array of symbols.  A round finds each word's pair of neighbouring
   symbols with the best score, merges that pair wherever it stands in the word, from the left, and closes the gaps.
   Words without a pair in the vocabulary leave.  The rounds end when no word is left.
3. Where a merge makes a pair that is as good or better, the word's merges further right wait for the
   next round.  The result is thus the same as with one merge at a time.

Characters without a piece become one piece per UTF-8 byte.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from terrace.llm import tokens

BLANK = "▁"
_POINTS = 0x110000  # number of Unicode code points
_NEIGHBOURS = 1 << 22
# Characters worked on at once, which bounds the arrays of a task.
CHUNK = 1 << 18
# Words of more characters are merged one pair at a time, as each round reads the whole word.
LONG_WORD = 1000
_NO_PAIR = np.iinfo(np.int32).max


def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) * 4093 + right) & (_NEIGHBOURS - 1)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the ranges that begin at ``starts``, one range behind the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class ByteTable:
    """Bytes of each id, to spell out many ids at once."""

    def __init__(self, spellings: list[bytes]) -> None:
        self.lengths = np.array([len(s) for s in spellings], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(spellings), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids``, one behind the other."""
        return self._data[spread(self._starts[ids], self.lengths[ids])]


class PieceModel:
    """The tables of a SentencePiece BPE model with byte pieces.  A symbol is a piece's id, or that of a character without a piece."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.proto = model.serialized_model_proto()
        self._model: sentencepiece.SentencePieceProcessor | None = None
        self.size = n = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        pieces = {model.id_to_piece(i): i for i in range(n) if not special[i]}
        byte_ids = [i for i in range(n) if model.is_byte(i)]
        if len(byte_ids) != 256 or any(map(model.is_unused, range(n))):
            raise ValueError("only BPE models with byte pieces and without unused pieces can be used")
        self.byte_ids = np.array(sorted(byte_ids, key=lambda i: int(model.id_to_piece(i)[3:5], 16)), np.int32)

        scores = np.array([model.get_score(i) for i in range(n)])
        # Equal scores have equal ranks: of those, the leftmost pair comes first.
        self.rank = np.append(np.unique(-scores, return_inverse=True)[1], _NO_PAIR).astype(np.int32)
        self.symbol = np.arange(_POINTS, dtype=np.int64) + n
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.width = n + _POINTS

        def known(part: str) -> int | None:
            return int(self.symbol[ord(part)]) if len(part) == 1 else pieces.get(part)

        pairs = {}
        self.neighbours = np.zeros(_NEIGHBOURS, bool)
        for piece, i in pieces.items():
            points = np.array([ord(c) for c in piece])
            self.neighbours[_slot(points[:-1], points[1:])] = True
            for at in range(1, len(piece)):
                left, right = known(piece[:at]), known(piece[at:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)

        surface = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                   else model.id_to_piece(i).replace(BLANK, " ").encode() for i in range(n)]
        for value, i in enumerate(self.byte_ids):
            surface[i] = bytes([value])
        self.spelling = ByteTable(surface)
        self.blank_first = np.array([i < n and not special[i] and model.id_to_piece(i).startswith(BLANK) for i in range(n)])
        self.silent = self.spelling.lengths == 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_model": None}

    @property
    def model(self) -> sentencepiece.SentencePieceProcessor:
        """The library's own model, for its normalisation rules."""
        if self._model is None:
            self._model = sentencepiece.SentencePieceProcessor(model_proto=self.proto)
        return self._model

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbouring symbols make, or -1."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def _rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words that lie in ``symbols`` one behind the other; returns their symbols and lengths."""
        if not len(lengths):
            return symbols, lengths
        number = np.arange(len(lengths))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ends = np.cumsum(lengths)
        made = np.full(len(symbols), -1, np.int64)
        made[:-1] = self._pair(symbols[:-1], symbols[1:])
        made[ends - 1] = -1
        while len(lengths):
            rank = self.rank[made]
            best = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            open_word = best < _NO_PAIR
            if not open_word.all():
                in_open = np.repeat(open_word, lengths)
                done.append((number[~open_word], lengths[~open_word], symbols[~in_open]))
                number, lengths, best = number[open_word], lengths[open_word], best[open_word]
                symbols, made, rank = symbols[in_open], made[in_open], rank[in_open]
                if not len(lengths):
                    break
            word = np.repeat(np.arange(len(lengths)), lengths)
            at = np.flatnonzero(rank == best[word])
            # Of overlapping pairs, every second one is merged, beginning with the leftmost.
            new_run = np.append(True, np.diff(at) > 1)
            run_start = at[new_run][np.cumsum(new_run) - 1]
            at = at[(at - run_start) % 2 == 0]

            piece, where = made[at], word[at]
            has_left = (at > 0) & (word[at - 1] == where)
            left = symbols[at - 1]
            touching = np.flatnonzero(np.diff(at) == 2) + 1
            touching = touching[has_left[touching]]
            left[touching] = piece[touching - 1]
            right_at = np.minimum(at + 2, len(symbols) - 1)
            has_right = (at + 2 < len(symbols)) & (word[right_at] == where)
            with_left = np.where(has_left, self._pair(left, piece), -1)
            with_right = np.where(has_right, self._pair(piece, symbols[right_at]), -1)
            early = np.minimum(self.rank[with_left], self.rank[with_right]) <= best[where]
            if early.any():
                # Merges behind the first one that makes such a pair wait.
                before = np.cumsum(early) - early
                first = np.append(True, np.diff(where) > 0)
                keep = before == before[first][np.cumsum(first) - 1]
                at, piece, where, has_left, with_left, with_right = (
                    x[keep] for x in (at, piece, where, has_left, with_left, with_right))
            symbols[at] = piece
            made[at] = with_right
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            # The symbol to the left is a merge of this round if it was two places away.
            before = at - 1 - ~stays[at - 1]
            made[before[has_left]] = with_left[has_left]
            symbols, made = symbols[stays], made[stays]
            lengths = lengths - np.bincount(where, minlength=len(lengths))
        number, lengths, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(number)
        return symbols[spread((np.cumsum(lengths) - lengths)[order], lengths[order])], lengths[order]

    def _one_by_one(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one very long word: the best pair of the word is merged, then the next best."""
        here: list[int | None] = symbols.tolist()
        pairs = dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))
        n, ranks = len(here), self.rank
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self._pair(symbols[:-1], symbols[1:])
        queue = [(int(ranks[p]), i, i + 1, here[i], here[i + 1], int(p)) for i, p in enumerate(first) if p >= 0]
        heapq.heapify(queue)
        while queue:
            _, i, j, left, right, piece = heapq.heappop(queue)
            if here[i] != left or here[j] != right or following[i] != j:
                continue
            here[i], here[j] = piece, None
            following[i] = k = following[j]
            if k < n:
                previous[k] = i
            for a, b in ((previous[i], i), (i, k)):
                if a >= 0 and b < n and (found := pairs.get(here[a] * self.width + here[b])) is not None:
                    heapq.heappush(queue, (int(ranks[found]), a, b, here[a], here[b], found))
        return np.array([x for x in here if x is not None], np.int64)

    def _words(self, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that begin at ``starts``, and their number per word."""
        lengths = np.diff(np.append(starts, len(points)))
        hashes = tokens.part_hashes(tokens.prefix_sums(points, _POINT_CODES), starts, starts + lengths)
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        if (lengths[first][same] != lengths).any() or (points[spread(starts[first][same], lengths)] != points).any():
            first = same = np.arange(len(starts))  # two words with one hash
        # Very long words lie behind the others.
        is_long = lengths[first] > LONG_WORD
        order = np.argsort(is_long, kind="stable")
        first, same = first[order], np.argsort(order)[same]
        n_short = len(first) - int(is_long.sum())
        symbols, sizes = self.symbol[points[spread(starts[first], lengths[first])]], lengths[first]
        bounds = np.append(0, np.cumsum(sizes))[n_short:]
        parts = [self._one_by_one(symbols[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        symbols, sizes = self._rounds(symbols[: bounds[0]], sizes[:n_short])
        symbols, sizes = np.concatenate([symbols, *parts]), np.append(sizes, list(map(len, parts))).astype(np.int64)
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            values = [chr(c).encode() for c in (symbols[unknown] - self.size).tolist()]
            width = np.ones(len(symbols), np.int64)
            width[unknown] = list(map(len, values))
            new = np.repeat(symbols, width)
            new[spread((np.cumsum(width) - width)[unknown], width[unknown])] = self.byte_ids[np.frombuffer(b"".join(values), np.uint8)]
            sizes = np.add.reduceat(width, np.cumsum(sizes) - sizes)
            symbols = new
        begins = np.cumsum(sizes) - sizes
        return symbols[spread(begins[same], sizes[same])].astype(np.int32), sizes[same]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one behind the other, and the offsets of the texts in them.  NULL and empty texts have none."""
        plain = [self.model.normalize(t) if t else "" for t in texts]
        bounds = np.cumsum([0, *map(len, plain)])
        points = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32)
        begins = np.ones(len(points), bool)
        for at in range(1, len(points), CHUNK):
            some = points[at - 1 : at + CHUNK]
            begins[at : at + CHUNK] = ~self.neighbours[_slot(some[:-1], some[1:])]
        begins[bounds[:-1][bounds[:-1] < len(points)]] = True
        ids, starts, sizes, at = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while at < len(points):
            end = at + CHUNK
            while end < len(points) and not begins[end]:
                end += 1
            first = np.flatnonzero(begins[at:end])
            some, n = self._words(points[at:end], first)
            ids.append(some)
            starts.append(first + at)
            sizes.append(n)
            at = end
        before = np.append(0, np.cumsum(np.concatenate(sizes)))
        return np.concatenate(ids), before[np.searchsorted(np.concatenate(starts), bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of the ids between each two of ``bounds``."""
        texts = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = ids[start:end]
            data = self.spelling.spell(own).tobytes()
            if len(own) and self.blank_first[own[0]]:
                data = data[1:]  # the blank that encoding puts before a text
            try:
                texts.append(self.model.decode(own.tolist()) if self.silent[own].any() else data.decode())
            except UnicodeDecodeError:  # ids that no text has: the library marks each stray byte
                texts.append(self.model.decode(own.tolist()))
        return texts


_POINT_CODES = tokens.mix(np.arange(_POINTS, dtype=np.uint64))


def row_runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """``(start, number)`` of consecutive rows whose ``sizes`` add up to ``most`` or less; a larger row is alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + most, "right")))
        yield start, end - start
        start = end


def _with_column(df: DataFrame, column: str, kind: T.DataType, source: str, size: Callable, convert: Callable) -> DataFrame:
    """``df`` with ``column`` made by ``convert`` from parts of the Arrow array of ``source``, whose elements have a ``size``."""
    fields = [f for f in df.schema.fields if f.name != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_runs(size(batch.column(source)).fill_null(0).to_numpy(zero_copy_only=False), CHUNK):
                rows = batch.slice(*part)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(f.name) for f in fields), convert(rows.column(source))], names=[*(f.name for f in fields), column])

    return df.mapInArrow(run, T.StructType([*fields, T.StructField(column, kind)]))


def encode_texts(df: DataFrame, text: str, column: str, model: PieceModel) -> DataFrame:
    """Add ``column``, an ``array<int>`` with the ids of ``text`` as the SentencePiece library gives them.

    There are no begin or end ids.  Texts are taken whole; a NULL or empty text has an empty array.
    Other columns are passed on, whatever their names; one named ``column`` is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids, bounds = sent.value.encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

    return _with_column(df, column, T.ArrayType(T.IntegerType()), text, pc.binary_length, encode)


def decode_ids(df: DataFrame, ids: str, column: str, model: PieceModel) -> DataFrame:
    """Add ``column`` with the text of the ids in the array ``ids``; NULL and empty arrays give an empty text."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    def decode(lists: pa.Array) -> pa.Array:
        bounds = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        return pa.array(sent.value.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds), pa.string())

    return _with_column(df, column, T.StringType(), ids, pc.list_value_length, decode)
