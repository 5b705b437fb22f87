"""Token counts of documents without tokenising any document.

The pieces of a SentencePiece BPE vocabulary hold a blank only at their start, so a
text's tokens are those of its pre-tokens: a word with the blanks before it. Each
distinct pre-token is encoded once, and its number of pieces is then summed over the
documents by how often they have it. Ids are never kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from lakeshore.llm.tables import WorkTables
from lakeshore.llm.terms import count_terms, sum_terms, with_rows

BLANK = "▁"


def check_model(model: bytes) -> None:
    """Refuse a model whose pieces could span two pre-tokens."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    normal = spec.normalizer_spec
    spanning = any(BLANK in p.piece.lstrip(BLANK) for p in spec.pieces)
    plain = normal.add_dummy_prefix and normal.escape_whitespaces and not normal.remove_extra_whitespaces and not normal.precompiled_charsmap
    if spanning or not plain or spec.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("this model's pieces can span words; counting by pre-token would not give its token counts")


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each word with the blanks before it, less one blank, and the row it is in.

    A model puts one blank before every text, so the first word has one to lose as well.
    A blank after the character that stands for blanks belongs to the same run."""
    blank = data == 0x20
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    written = np.flatnonzero(data[2:] == 0x81) + 2
    written = written[(data[written - 1] == 0x96) & (data[written - 2] == 0xE2)]
    starts[written[written + 1 < len(data)] + 1] = False
    first = offsets[:-1][np.diff(offsets) > 0]
    keep = ~starts
    keep[first] = True
    starts[first] = True
    at = np.flatnonzero(starts)
    rows = np.searchsorted(offsets, at, "right") - 1
    begins = np.append(np.cumsum(keep)[at] - keep[at], np.count_nonzero(keep)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(begins), pa.py_buffer(data[keep])]), rows


def count_pieces(terms: DataFrame, model: bytes) -> DataFrame:
    """``terms`` with ``pieces``, the number of tokens of each."""
    shared = terms.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts = [t.decode() for t in batch.column("term").to_pylist()]
            # Nothing left of a pre-token: its one blank is a token of its own.
            pieces = [float(len(ids) or 1) for ids in encoder.encode(texts)] if texts else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.float64())], [*batch.schema.names, "pieces"])

    return terms.mapInArrow(run, "term binary, n long, pieces double")


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts are those of the SentencePiece model at ``model_path`` for the whole text,
    without begin or end tokens. Null text counts as empty: 0 tokens. Repeated rows and
    rows without id are counted like others; other columns are ignored. ``docs`` must be
    read from files, as it is read more than once."""
    with open(model_path, "rb") as fh:
        model = fh.read()
    check_model(model)
    work = WorkTables(docs.sparkSession, "token-counts")
    texts = with_rows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    pieces = work.keep(count_pieces(count_terms(texts, pre_tokens), model), "pieces")
    return sum_terms(texts, pre_tokens, pieces, ["pieces"]).select(
        "doc_id", "n_bytes", F.col("pieces").cast("long").alias("n_tokens"), (F.col("pieces") > limit).alias("over_limit")
    )
