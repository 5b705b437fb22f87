import random

import numpy as np
import pytest
import xxhash

from lakeshore.llm import simhash
from lakeshore.llm.simhash import compare_tiles, sections_for, simhash_groups, steps_within
from tests.llm.conftest import by_id


def fingerprint(text, width=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, radius):
    """By comparing all pairs."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(found[j] for j, b in prints.items() if (a ^ b).bit_count() <= radius)
            changed |= low < found[i]
            found[i] = min(low, found[i])
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéZ") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One  two", "one two", "one\ttwo three", "x " * 50000]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        for _ in range(6):
            texts.append(" ".join(base))
            base[rng.randrange(len(base))] = rng.choice(words)
    return dict(enumerate(texts))


@pytest.mark.parametrize("tile", [1024, 1])
def test_groups_match_comparing_all_pairs(documents, corpus, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "FULL_TILE", 4 * tile)
    found = by_id(simhash_groups(documents(corpus)))
    prints = {i: fingerprint(t) for i, t in corpus.items()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == smallest_reachable(prints, 3)


def test_tiles_within_the_radius_are_all_reached():
    for sections in (1, 2, 5):
        steps = set(steps_within(sections, 3))
        assert 0 in steps and 3 in steps and 4 not in steps
        assert len(steps) == {1: 4, 2: 13, 5: 116}[sections]
    assert sections_for(10) == 1 and sections_for(200_000) == 3 and sections_for(10**12) == 8


def test_few_links_connect_a_dense_group():
    base = 0x0123456789ABCDEF
    prints = np.array([base ^ 1 << k for k in range(64)], np.uint64)
    a, b = compare_tiles(prints, prints, 3)
    assert len(a) <= 2 * len(prints)
    reached, before = {int(prints[0])}, 0
    while before != len(reached):
        before = len(reached)
        reached |= {int(y) for x, y in [*zip(a, b), *zip(b, a)] if int(x) in reached}
    assert len(reached) == 64


def test_repeated_rows_missing_ids_and_no_rows(documents):
    rows = [(4, "a b c"), (4, "a b c"), (None, "a b c"), (2, "a b c"), (None, "p q r s")]
    found = sorted((str(r.doc_id), str(r.component_id)) for r in simhash_groups(documents(rows)).collect())
    assert found == [("2", "2"), ("4", "2"), ("4", "2"), ("None", "2"), ("None", "None")]
    assert simhash_groups(documents([])).count() == 0
