"""Byte-pair encoding against a tokenizer library; turn repair and Merkle proofs against plain versions of their rules."""

from __future__ import annotations

import hashlib
import os
import random
from heapq import heappop
from itertools import groupby

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from fleetday.llm.byte_pairs import RANKS_FILE, SPLIT, Merges, RankQueue, decode_tokens, encode_texts, read_ranks
from fleetday.llm.merkle import check_received, dataset_proofs
from fleetday.llm.turn_repair import KEPT, NEXT, SOUND_END, Turn, cheapest_edits, repair_conversations


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def test_rank_queue_gives_lowest_rank_then_leftmost_place():
    rng = random.Random(1)
    entries = [(rng.randrange(60_000), place) for place in range(3000)]
    queue = RankQueue(*np.array(entries[:2000]).T)
    for entry in entries[2000:]:
        queue.put(*entry)
    taken = []
    while lowest := queue.lowest():
        taken.append((lowest[0], heappop(lowest[1])))
    assert taken == sorted(entries)


def test_encoding_matches_the_library_and_decodes_to_the_text(spark):
    rng = random.Random(2)
    texts = ["", None, " ", "I'll say: ÄÖ ñandú 漢字 🙂🙂 x² \x85 end  \n\n ", "<|endoftext|>", "a" * 50_000, "ab" * 20_000,
             "".join(rng.choices("aeinorst", k=30_000)), " " * 5000 + "x", "\x00\x01", "word " * 250_000, "same", "same",
             *["".join(chr(rng.choice([*range(32, 127), *range(160, 1300), 0x4E2D, 0x1F600])) for _ in range(200)) for _ in range(200)]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    ranks = read_ranks(ranks_path())
    library = tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = decode_tokens(encode_texts(docs, ranks_path()), ranks_path()).collect()
    assert {r["doc_id"]: r["token_ids"] for r in found} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: bytes(r["decoded"]) for r in found} == {i: (t or "").encode() for i, t in enumerate(texts)}
    at_once = encode_texts(docs, ranks_path(), decode=True).collect()
    assert sorted(map(tuple, at_once)) == sorted(map(tuple, found))
    assert encode_texts(docs.limit(0), ranks_path()).count() == 0


def test_equal_ranks_merge_from_the_left():
    ranks = {**{bytes([b]): b for b in range(256)}, b"aa": 300, b"ab": 301, b"aaab": 302, b"aab": 303, b"aba": 299}
    found = Merges(ranks).tokens([b"aaa", b"aaaab", b"", b"abab"])
    assert [np.frombuffer(t, dtype=np.int32).tolist() for t in found] == [[300, 97], [300, 303], [], [299, 98]]


def test_short_pieces_have_the_tokens_that_long_ones_have():
    rng = random.Random(3)
    for _ in range(30):
        # Made-up vocabularies, in which a merge can make a pair of a lower rank.
        made = {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(25)}
        merges = Merges({**{bytes([b]): b for b in range(256)}, **dict(zip(made, rng.sample(range(256, 999), len(made))))})
        pieces = ["".join(rng.choices("abcd", k=rng.randint(1, 40))).encode() for _ in range(40)]
        assert [merges.tokens_of_few(p) for p in pieces] == merges.tokens(pieces)


def cheapest_by_table(turns, start=0, goal=None):
    """The same answer from a table of the best way to each place, shortest first."""
    best = {start: (0, "")}
    better = lambda ways, state, way: ways.__setitem__(state, min(ways.get(state, way), way))

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                better(ways, NEXT[state], (cost + 2, edits + "I"))
        return ways

    for turn in turns:
        after = {}
        for state, (cost, edits) in with_inserts(best).items():
            better(after, state, (cost + 3, edits + "D"))
            if not turn.must_go:
                if turn.initial in KEPT[state]:
                    better(after, KEPT[state][turn.initial], (cost + turn.truncated, edits + "K"))
                better(after, NEXT[state], (cost + 2 + turn.truncated, edits + "R"))
        best = after
    if goal is not None:
        return best.get(goal)
    return min(way for state, way in with_inserts(best).items() if state in SOUND_END)


def test_search_finds_the_cheapest_edits():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [Turn(rng.choice("ssuuuaaax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(9))]
        assert cheapest_edits(turns) == cheapest_by_table(turns)
        start, goal = rng.randrange(4), rng.randrange(4)
        assert cheapest_edits(turns, start, goal) == cheapest_by_table(turns, start, goal)


def repaired_by_hand(rows):
    """Faults, edits and repaired lines of one conversation, by the rules as they read."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers, seen, turns, faults = {t for t, *_ in rows if t is not None}, set(), [], []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append(Turn(role[:1], faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits = cheapest_by_table(turns)
    lines, state, left = [], 0, list(rows)
    for edit in edits:
        _, role, text = ("", "", "") if edit == "I" else left.pop(0)
        if edit != "D":
            state = KEPT[state][role[0]] if edit == "K" else NEXT[state]
            lines.append(f"{role if edit == 'K' else ['', '', 'user', 'assistant'][state]}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_conversations_are_repaired_like_by_hand(spark):
    # Made-up turns with every fault, and conversations longer than one stretch of the search.
    rng = random.Random(4)
    say = lambda: rng.choice(["Yes.", "No!", "Why?", "cut off", "", " \n", None, "ok。", f"Text {rng.random()}."])
    rows = [(c, rng.choice([None, *range(n + 2)]), rng.choice(["user", "assistant", "assistant", "system", None, "tool", "unit"]), say())
            for c in range(60) for n in [rng.randrange(9)] for _ in range(n)]
    rows += [(c, t, "user" if t % 2 else rng.choice(["assistant", "assistant", "user"]), say()) for c in (100, 101) for t in range(150)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("clash"))
    listed = spark.createDataFrame([(1,), (1,), (500,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(turns, listed).collect()}
    want = {c: repaired_by_hand([r[1:] for r in own]) for c, own in groupby(sorted(rows, key=lambda r: r[0]), lambda r: r[0])}
    assert found == {**{c: repaired_by_hand([]) for c in (1, 500)}, **want}
    assert repair_conversations(turns.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs_by_hand(hashes):
    """Root of some digests in order, and for each its siblings on the way."""
    proofs, level = [[] for _ in hashes], [(h, [i]) for i, h in enumerate(hashes)]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for run in runs:
            for node, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf] += [h for i, (h, _) in enumerate(run) if i != node]
        level = [(digest(*[h for h, _ in run]), [x for _, leaves in run for x in leaves]) for run in runs]
    return level[0][0], proofs


def test_proofs_match_a_tree_built_by_hand(spark):
    sizes = {None: 1, "": 17, "b": 300, "a": 16, "é": 2, **{f"s{i}": 1 for i in range(15)}}
    rows = [(1000 * s - i, source, None if i % 3 else "en", i if i % 5 else None, None if i % 7 == 6 else f"Text {i} Ä")
            for s, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[3], (None, "a", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("leaf", F.lit(1))
    changed = F.col("doc_id") % 4 == 0
    found = check_received(docs.withColumn("got", F.when(changed, F.lower("text")).otherwise(F.col("text"))), "got").collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: digest(*map(field, row))
    by_source = lambda row: (row[1] is not None, (row[1] or "").encode())
    trees = [sorted(own, key=lambda r: (r[0] is not None, r[0] or 0)) for _, own in groupby(sorted(rows, key=by_source), by_source)]
    subtrees = [proofs_by_hand([leaf(r) for r in own]) for own in trees]
    root, above = proofs_by_hand([subroot for subroot, _ in subtrees])
    want = [(row[0], leaf(row), subroot, root, digest(*proof, *upper)) for own, (subroot, proofs), upper in zip(trees, subtrees, above)
            for row, proof in zip(own, proofs)]
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(want, key=key)
    altered = {r[0] for r in rows if r[0] is not None and r[0] % 4 == 0 and r[4]}
    assert {r["doc_id"] for r in found if not r["verified"]} == altered
    assert all((r["folded_root"] == root) == r["verified"] for r in found)


def test_small_datasets_have_roots(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    one = dataset_proofs(spark.createDataFrame([(1, "a", "en", 1, "x")], schema)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert dataset_proofs(spark.createDataFrame([], schema)).count() == 0
