import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeshore.llm.packing import ByteBpe, pack, plan_sequences, token_pieces, tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")
SLOW, FAST = Tokenizer.from_file(PATH), ByteBpe(PATH)
TEXTS = {1: "Some words, and more.", 2: None, 3: "", 4: "long text " * 3000, 5: "a<|endoftext|>b", 6: "größer 漢字   \t\n\n x", 7: " " * 5000, 8: "x" * 20000, 9: "Some words, and more."}


def test_ids_equal_those_of_the_tokenizers_library():
    for text in filter(None, TEXTS.values()):
        assert FAST.ids(text).tolist() == SLOW.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_ids_of_any_text(text):
    assert FAST.ids(text).tolist() == SLOW.encode(text, add_special_tokens=False).ids


def test_pieces_and_sequences_hold_every_token_once(documents):
    limit = 64
    packed = pack(token_pieces(documents(TEXTS), PATH, limit, 2), limit).collect()
    of, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        of[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(of) == set(TEXTS)
    for i, rows in of.items():
        ids = np.array([*SLOW.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2], "<u4")
        rows.sort(key=lambda r: r.piece)
        assert [r.piece for r in rows] == list(range(len(rows)))
        assert [r.start for r in rows] == np.cumsum([0, *(r.length for r in rows)])[:-1].tolist()
        assert sum(r.length for r in rows) == len(ids) and all(r.length == limit for r in rows[1:])
        assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in rows]
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist()
        assert sum(n for _, n in held) <= limit


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=120))
def test_plans_hold_every_piece_and_waste_little(lengths):
    plan = plan_sequences(np.bincount(lengths, minlength=51).astype(np.int64), 50)
    assert sorted(n for times, held in plan for n in held * times) == sorted(lengths)
    assert all(sum(held) <= 50 for _, held in plan)
    # First-fit decreasing, the usual yardstick.
    gaps = []
    for n in sorted(lengths, reverse=True):
        k = next((k for k, gap in enumerate(gaps) if gap >= n), None)
        if k is None:
            gaps.append(50)
            k = len(gaps) - 1
        gaps[k] -= n
    assert sum(times for times, _ in plan) <= len(gaps) * 1.05 + 1


def test_no_documents(documents):
    assert pack(token_pieces(documents([]), PATH)).count() == 0
