import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm.packing import tokenizer_file
from lakeshore.llm.token_counts import pre_tokens, token_counts
from tests.llm.conftest import by_id

PATH = tokenizer_file("piece_bpe_32k.model")
MODEL = sentencepiece.SentencePieceProcessor(model_file=PATH)
TEXTS = {
    1: "Some words, and more.", 2: None, 3: "", 4: "long text " * 30000, 5: " ", 6: "   a  b   ", 7: "größer 漢字\t\n x\n\n y", 8: "a▁ b ▁ c▁▁  d ▁", 9: "<s> </s> <unk>",
    10: "x" * 3000, 11: "Some words, and more.", 12: "the " * 3000, 13: "▁", 14: "\x00 \x00",
}


def expected(text):
    return len(MODEL.encode(text or ""))


def test_counts_equal_those_of_the_library(documents):
    found = by_id(token_counts(documents(TEXTS), PATH, limit=2999))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: expected(t) for i, t in TEXTS.items()}
    assert {i: r["n_bytes"] for i, r in found.items()} == {i: len((t or "").encode()) for i, t in TEXTS.items()}
    assert all(r["over_limit"] == (r["n_tokens"] > 2999) for r in found.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab e▁ \n.é漢"), max_size=30), min_size=1, max_size=4))
def test_pre_tokens_are_independent(texts):
    raw = [t.encode() for t in texts]
    terms, rows = pre_tokens(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    sums = np.zeros(len(texts), int)
    for term, row in zip(terms.to_pylist(), rows):
        sums[row] += len(MODEL.encode(term.decode())) or 1
    assert sums.tolist() == [expected(t) for t in texts]


def test_repeated_rows_missing_ids_and_no_rows(documents):
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (1, "a b c d")]
    assert sorted(r.n_tokens for r in token_counts(documents(rows), PATH).collect()) == sorted(expected(t) for _, t in rows)
    assert token_counts(documents([]), PATH).count() == 0


def test_a_model_with_pieces_across_words_is_refused(documents, tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(open(PATH, "rb").read())
    spec.pieces[500].piece = "a▁b"
    path = tmp_path / "spanning.model"
    path.write_bytes(spec.SerializeToString())
    with pytest.raises(ValueError, match="span words"):
        token_counts(documents(TEXTS), str(path))
