"""Pack documents into training sequences of fixed length by best fit.

Longer documents are cut at the sequence length; full pieces fill a sequence
each.  The rest goes largest first into the open sequence that it fills most
tightly.  Sequences are kept in order of the room left, with a bitmap of the
sources and copies they hold, and the search moves on to the next roomier one
until neither clashes:

* two copies of a text never share a sequence;
* a source never holds more places in a sequence than its share of the
  documents suggests, rounded up and one more, so sequences stay mixed.

Documents are dealt at random to shards of bounded size, each packed in one
task.  Only sizes travel, not texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.llm.simhash import row_key, simhash_groups
from fleetday.llm.words import word_count
from fleetday.session import stored
from fleetday.sources.tables import read_table

#: Documents packed together; larger shards fit slightly tighter.
SHARD_ROWS = 10_000


def best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[tuple[int, int]]:
    """Place pieces of ``(size, bitmap)``; returns each one's ``(bin, offset)``.

    Pieces whose bitmaps share a bit never meet in a bin.
    """
    placed: list[tuple[int, int]] = [(0, 0)] * len(pieces)
    held: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    refused = None  # the last kind of piece that fitted no open bin: its equals need not search again

    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], pieces[i][1])):
        size, bits = pieces[i]
        room = found = None
        if refused != (size, bits):
            for room in rooms[bisect_left(rooms, size):]:
                found = next((b for b in by_room[room] if not held[b] & bits), None)
                if found is not None:
                    break
        if found is None:
            refused = (size, bits)
            room, found = capacity, len(held)
            held.append(0)
        else:
            by_room[room].remove(found)
            if not by_room[room]:
                del by_room[room]
                rooms.remove(room)
        placed[i] = (found, capacity - room)
        held[found] |= bits
        if left := room - size:
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append(found)
    return placed


def bitmaps(sources: list, copies: list, bins: int) -> list[int]:
    """A bit for each text that has copies, and as many bits for a source as it may have places in a bin."""
    bits: dict = {}
    counts, sources_of = Counter(copies), Counter(sources)
    seen: Counter = Counter()
    found = []
    for source, copy in zip(sources, copies):
        places = sources_of[source] // bins + 2
        keys = [("source", source, seen[source] % places)] + [("copy", copy)] * (counts[copy] > 1)
        seen[source] += 1
        found.append(sum(1 << bits.setdefault(k, len(bits)) for k in keys))
    return found


def pack(rows: DataFrame, capacity: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pack documents into sequences of ``capacity``.

    ``rows`` has ``doc_id``, ``source``, ``size`` and ``copy_of``, which is equal
    for copies of a text; other columns are ignored.  Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``piece_start`` (in the document), ``size``,
    ``shard`` and ``bin``, which name the sequence, and ``bin_offset``.  Documents
    of size null or zero have no piece.
    """
    wanted = rows.filter("size > 0").select("doc_id", "source", F.col("size").cast("long").alias("size"), "copy_of")
    shards = -(-wanted.count() // shard_rows) or 1
    id_type = dict(wanted.dtypes)["doc_id"]

    def packed(shard: pa.Table) -> pa.Table:
        # Equal documents keep equal places in any run, whatever order the shuffle brings.
        shard = shard.sort_by([(c, "ascending") for c in ("size", "doc_id", "copy_of", "source")])
        sizes = shard["size"].to_pylist()
        bins = max(1, sum(s % capacity for s in sizes) // capacity)
        bits = bitmaps(shard["source"].to_pylist(), shard["copy_of"].to_pylist(), bins)
        rest = [i for i, s in enumerate(sizes) if s % capacity]
        places = dict(zip(rest, best_fit([(sizes[i] % capacity, bits[i]) for i in rest], capacity)))
        next_bin = 1 + max((b for b, _ in places.values()), default=-1)
        out = []
        for i, size in enumerate(sizes):
            for piece in range(size // capacity):
                out.append((i, piece, piece * capacity, capacity, next_bin, 0))
                next_bin += 1
            if size % capacity:
                out.append((i, size // capacity, size - size % capacity, size % capacity, *places[i]))
        rows, *columns = zip(*out)
        return pa.table([shard["doc_id"].take(pa.array(rows)), *[pa.array(c, pa.int64()) for c in columns],
                         pa.repeat(shard["shard"][0], len(rows))],
                        ["doc_id", "piece", "piece_start", "size", "bin", "bin_offset", "shard"])

    dealt = wanted.withColumn("shard", F.pmod(F.xxhash64("doc_id", "copy_of", "size"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(
        packed, f"doc_id {id_type}, piece long, piece_start long, size long, bin long, bin_offset long, shard long")


def pack_documents(docs: DataFrame, capacity: int) -> DataFrame:
    """Pack texts by their words; texts that differ in case or white space only count as copies."""
    same = F.xxhash64(F.lower(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")))
    return pack(docs.select("doc_id", "source", word_count("text").alias("size"), same.alias("copy_of")), capacity)


def pack_apart(docs: DataFrame, capacity: int) -> DataFrame:
    """Pack texts by their words so that near copies, too, never share a sequence.

    Near copies are documents of one group of ``simhash_groups``.
    """
    groups = simhash_groups(docs).groupBy("row_key").agg(F.first("group").alias("copy_of"))
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"), row_key())
    return pack(stored(sizes.join(groups, "row_key"), "sizes"), capacity)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 words, near copies apart."""
    return pack_apart(read_table(spark, data_dir, "documents"), capacity=2048)
