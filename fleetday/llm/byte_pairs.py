"""Byte-level byte-pair encoding of texts, and back.

A split pattern cuts a text into pieces, and each piece is encoded by itself: of
all neighbouring parts that the vocabulary knows as one token, those of the
lowest rank are merged first, from the left, until none is left.

Most pieces are short; there the lowest rank is looked for again after each merge.
The parts of a longer piece are a linked list over its bytes, and such pieces not met before are
strung together in one list.  Places where a merge is possible wait in one bucket per rank.  A bitmap of two levels marks the ranks
that have any, so the next rank is the lowest bit set, however many ranks there
are.  A merge changes the pairs beside it; their old entries stay in the buckets
and are skipped when their turn comes.  So a piece of a million bytes takes a
time near its length, not its square.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers and signs with the space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN = np.dtype(np.int32)
#: Bits in each word of the bitmap; its two levels cover the square of this many ranks.
WORD_BITS = 256
#: Pieces that are split off before new ones among them are merged together, and bytes of them at once.
GROUP_PIECES, GROUP_BYTES = 250_000, 1 << 18
#: Characters of a text that are split at once.
STRETCH = 1 << 20
#: Pieces whose tokens a task remembers, and the characters that one may have.
REMEMBERED, SHORT = 1 << 18, 64
#: Bytes of a piece up to which looking through all its pairs is quicker than keeping them in order.
FEW_BYTES = 128


class RankQueue:
    """Places by rank; the lowest rank comes first, and of its places the leftmost."""

    def __init__(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Starts with places in ascending order."""
        self.words_in_use, self.words, self.buckets = 0, {}, {}
        order = np.argsort(ranks, kind="stable")
        kinds, starts = np.unique(ranks[order], return_index=True)
        places, ends = places[order].tolist(), [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(kinds.tolist(), starts.tolist(), ends):
            self._mark(rank)
            self.buckets[rank] = places[start:end]

    def _mark(self, rank: int) -> None:
        word, bit = divmod(rank, WORD_BITS)
        self.words[word] = self.words.get(word, 0) | 1 << bit
        self.words_in_use |= 1 << word

    def put(self, rank: int, place: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], place)
        else:
            self._mark(rank)
            self.buckets[rank] = [place]

    def lowest(self) -> tuple[int, list[int]] | None:
        """The lowest rank with places and its bucket, a heap from which they are to be popped."""
        while self.words_in_use:
            word = _first_set(self.words_in_use)
            rank = word * WORD_BITS + _first_set(self.words[word])
            if bucket := self.buckets[rank]:
                return rank, bucket
            del self.buckets[rank]
            self.words[word] &= self.words[word] - 1
            if not self.words[word]:
                self.words_in_use &= self.words_in_use - 1
        return None


def _first_set(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class Merges:
    """What a vocabulary merges: for two tokens the one that they make together, if any."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.wall = ranks, max(ranks.values()) + 1
        self.of_pair = {ranks[t[:i]] * self.wall + ranks[t[i:]]: rank for t, rank in ranks.items()
                        for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.byte_tokens = [ranks[bytes([b])] for b in range(256)]
        self.of_byte = np.array(self.byte_tokens)

    def tokens_of_few(self, piece: bytes) -> bytes:
        """The tokens of one short piece, as packed ``TOKEN`` numbers."""
        token, wall, of_pair = [self.byte_tokens[b] for b in piece], self.wall, self.of_pair.get
        pair = [of_pair(a * wall + b, wall) for a, b in zip(token, token[1:])]
        while pair and (rank := min(pair)) != wall:
            place = pair.index(rank)
            token[place] = rank
            del token[place + 1], pair[place]
            if place < len(pair):
                pair[place] = of_pair(rank * wall + token[place + 1], wall)
            if place:
                pair[place - 1] = of_pair(token[place - 1] * wall + rank, wall)
        return array("i", token).tobytes()

    def tokens(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece, as packed ``TOKEN`` numbers.

        All pieces share one list and one queue.  A wall stands before and after each, which merges with nothing.
        """
        walls = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        start = self.of_byte[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", dtype=np.uint8)]
        start[walls] = self.wall
        token, wall, of_pair = start.tolist(), self.wall, self.of_pair.get
        pair = [of_pair(a * wall + b, -1) if b != wall else -1 for a, b in zip(token, token[1:])]
        known = np.array(pair)
        places = np.flatnonzero(known >= 0)
        queue = RankQueue(known[places], places)
        # By the place where a part begins: where the next part begins, and the one before.
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        while found := queue.lowest():
            rank, bucket = found
            least = rank
            while bucket and least == rank:
                place = heappop(bucket)
                if pair[place] != rank:
                    continue
                gone = after[place]
                following, previous = after[gone], before[place]
                after[place], before[following] = following, place
                token[place], token[gone], pair[gone] = rank, -1, -1
                pair[place] = made = of_pair(rank * wall + token[following], -1) if token[following] != wall else -1
                if made >= 0:
                    queue.put(made, place)
                    least = min(least, made)
                pair[previous] = made = of_pair(token[previous] * wall + rank, -1)
                if made >= 0:
                    queue.put(made, previous)
                    least = min(least, made)
        left = np.array(token, dtype=TOKEN)
        kept = (left >= 0) & (left != wall)
        ends = (kept.cumsum()[walls] * TOKEN.itemsize).tolist()
        packed = left[kept].tobytes()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]


class Encoder:
    """Encodes texts by a vocabulary and remembers the tokens of short pieces."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.merges, self.split, self.known = Merges(ranks), regex.compile(split), {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        done, waiting, size = [[] for _ in texts], [], 0
        for i, text in enumerate(texts):
            for pieces in self._pieces(text):
                waiting.append((done[i], pieces))
                size += len(pieces)
                if size >= GROUP_PIECES:
                    self._finish(waiting)
                    waiting, size = [], 0
        self._finish(waiting)
        return [np.frombuffer(b"".join(parts), dtype=TOKEN) for parts in done]

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, which leave nothing out, a stretch of it at a time."""
        at, size = 0, STRETCH
        while at < len(text):
            found = self.split.findall(text, at, at + size)
            if at + size < len(text):
                if len(found) == 1:
                    size *= 2
                    continue
                found.pop()  # it may go on behind the stretch
            yield found
            at, size = at + sum(map(len, found)), STRETCH

    def _finish(self, waiting: list[tuple[list[bytes], list[str]]]) -> None:
        """Append the tokens of some pieces to those of their texts."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*(pieces for _, pieces in waiting)) - self.known.keys())
        spelled, first, size = [p.encode() for p in new], 0, 0
        for i, piece in enumerate(spelled):
            size += len(piece)
            if size >= GROUP_BYTES or i == len(new) - 1:
                self.known.update(zip(new[first:i + 1], self._tokens(spelled[first:i + 1])))
                first, size = i + 1, 0
        for parts, pieces in waiting:
            parts.append(b"".join(map(self.known.__getitem__, pieces)))
        for piece in new:
            if len(piece) > SHORT:
                del self.known[piece]

    def _tokens(self, pieces: list[bytes]) -> list[bytes]:
        """A piece that is a token itself is not put together from smaller ones."""
        ranks, of_few = self.merges.ranks, self.merges.tokens_of_few
        found = iter(self.merges.tokens([p for p in pieces if len(p) > FEW_BYTES and p not in ranks]))
        return [array("i", (ranks[p],)).tobytes() if p in ranks else of_few(p) if len(p) <= FEW_BYTES else next(found)
                for p in pieces]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks_path: str, split: str = SPLIT, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty and has no tokens; repeated rows are encoded each.  Names of
    special tokens in a text are ordinary text.  The file is sent along to the executors.
    With ``decode``, column ``decoded`` has the bytes that the token ids stand for.
    """
    def encoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = Encoder(ranks, split), _by_rank(ranks)
        for batch in batches:
            ids = encoder.encode(batch["text"].to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.zeros(0, dtype=TOKEN), *ids])
            columns = [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
            yield _table([*columns, *([_spelled(ids, tokens)] if decode else [])])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _with_ranks(rows, encoded, ranks_path, decode)


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for, to ``doc_id`` and ``token_ids``."""
    def decoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
        tokens = _by_rank(ranks)
        for batch in batches:
            ids = (row.values.to_numpy() for row in batch["token_ids"])
            yield _table([*batch.columns, _spelled(ids, tokens)])

    return _with_ranks(encoded.select("doc_id", "token_ids"), decoded, ranks_path, True)


def _by_rank(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def _spelled(ids: Iterable[np.ndarray], tokens: dict[int, bytes]) -> pa.Array:
    return pa.array([b"".join(map(tokens.__getitem__, row.tolist())) for row in ids], pa.binary())


def _table(columns: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"][:len(columns)])


def _with_ranks(rows: DataFrame, work: Callable, ranks_path: str, decoded: bool) -> DataFrame:
    """Run ``work`` on Arrow batches with the ranks from a file that is sent along."""
    rows.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, token_ids array<int>" + ", decoded binary" * decoded
    return rows.mapInArrow(lambda batches: work(batches, read_ranks(SparkFiles.get(name))), schema)


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them.

    The ranks default to a file in the folder that TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    rows = encode_texts(read_table(spark, data_dir, "documents"), ranks_path, decode=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
