"""Encode and decode whole documents, long unsplit texts in parallel.

A long text is cut into halves, and those again, until the pieces are short
enough to encode side by side. A cut may fall inside a word, so around each
join a growing window is encoded anew until it agrees with the tokens on both
sides; the ids then equal those of the text encoded at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.batches import text_slices, with_columns
from cellpulse.llm.token_files import encoded_lists
from cellpulse.llm.tokens import load_tokenizer, tokenizer_path

PIECE_CHARS = 32_768
WINDOW_CHARS = 64
# Tokens in a row that a window and a side must share to count as agreeing.
AGREEMENT = 4
# Ids decoded at once, which bounds the memory that they take as Python numbers.
DECODE_IDS = 1 << 18


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    return load_tokenizer(path)


@dataclass
class Span:
    """Token ids of ``text[begin:end]``."""

    begin: int
    end: int
    ids: np.ndarray


def placed_tokens(tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """Tokens of ``text[begin:end]``: rows of (first character, last character, id)."""
    found = tokenizer.encode(text[begin:end], add_special_tokens=False)
    places = np.array(found.offsets, np.int64).reshape(-1, 2) + begin
    return np.column_stack([places, np.array(found.ids, np.int64)])


def _common_start(one: np.ndarray, other: np.ndarray) -> int:
    size = min(len(one), len(other))
    differ = np.flatnonzero(one[:size] != other[:size])
    return int(differ[0]) if len(differ) else size


def _shared_runs(one: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Positions in both from which ``AGREEMENT`` tokens are the same, place included."""
    def runs(tokens):
        rows = list(map(tuple, tokens.tolist()))
        return [tuple(rows[i:i + AGREEMENT]) for i in range(len(rows) - AGREEMENT + 1)]

    at = {run: i for i, run in enumerate(runs(one))}
    return [(at[run], k) for k, run in enumerate(runs(other)) if run in at]


def join_spans(tokenizer, text: str, left: Span, right: Span) -> Span:
    """The tokens of two neighbouring spans as if encoded in one piece.

    Spans carry no places. Those of the tokens next to the cut come from
    encoding each side's part of the window alone: as far as its ids equal
    the side's, counted from the cut, they stand for the same characters.
    """
    cut, reach = left.end, WINDOW_CHARS
    while True:
        begin, end = max(left.begin, cut - reach), min(right.end, cut + reach)
        window = placed_tokens(tokenizer, text, begin, end)
        # Where the window spans a whole side, it takes that side's place.
        before, after = (0, 0), (len(right.ids), len(window))
        if begin > left.begin:
            near = placed_tokens(tokenizer, text, begin, cut)
            same = _common_start(near[::-1, 2], left.ids[::-1])
            before = next(((len(left.ids) - same + i, k) for i, k in
                           _shared_runs(near[len(near) - same:], window)), None)
        if end < right.end:
            near = placed_tokens(tokenizer, text, cut, end)
            same = _common_start(near[:, 2], right.ids)
            after = next(reversed(_shared_runs(near[:same], window)), None)
        if before and after and before[1] <= after[1]:
            return Span(left.begin, right.end, np.concatenate(
                [left.ids[:before[0]], window[before[1]:after[1], 2], right.ids[after[0]:]]))
        reach *= 2


def join_all(tokenizer, text: str, spans: list[Span]) -> np.ndarray:
    """Ids of the whole text from its spans, joined two by two."""
    while len(spans) > 1:
        spans = [join_spans(tokenizer, text, *pair) if len(pair) == 2 else pair[0]
                 for pair in (spans[i:i + 2] for i in range(0, len(spans), 2))]
    return spans[0].ids


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                     piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(key, ids): the token ids of every whole text.

    A null text counts as empty and has no ids. Rows that repeat a key or a
    text stay separate. Only texts over ``piece_chars`` characters are
    shuffled, in pieces; one task joins the pieces of one text.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text"))
    size = F.length("text")

    def encode(batches):
        for rows in text_slices(batches):
            yield with_columns(rows, drop=(), ids=encoded_lists(rows.column("text"), tokenizer, None))

    def short(batches):
        for rows in encode(batches):
            yield with_columns(rows)

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        ends = rows["text"].str.len().cumsum().tolist()
        spans = [Span(*place) for place in zip([0, *ends], ends, rows["ids"])]
        ids = join_all(_tokenizer(tokenizer), "".join(rows["text"]), spans)
        return pd.DataFrame({key: rows[key].iloc[:1].astype(object), "ids": [ids.astype(np.int32)]})

    halvings = F.ceil(F.log2(size / F.lit(piece_chars)))
    step = F.ceil(size / F.pow(F.lit(2.0), halvings)).cast("int")
    cut = (docs.where(size > piece_chars).withColumn("row", F.monotonically_increasing_id())
           .withColumn("step", step)
           .select(key, "row", F.posexplode(F.transform(
               F.sequence(F.lit(1), F.length("text"), F.col("step")),
               lambda at: F.substring(F.col("text"), at, F.col("step")))).alias("piece", "text"))
           .repartition("row", "piece"))
    encoded = cut.mapInArrow(encode, f"`{key}` {kind}, row long, piece int, text string, ids array<int>")
    joined = encoded.groupBy("row").applyInPandas(whole, f"`{key}` {kind}, ids array<int>")
    return docs.where(size <= piece_chars).mapInArrow(short, f"`{key}` {kind}, ids array<int>").union(joined)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, the text that the ids stand for, special tokens included."""
    def run(batches):
        for rows in text_slices(batches, "ids", DECODE_IDS):
            texts = _tokenizer(tokenizer).decode_batch(rows.column("ids").to_pylist(),
                                                       skip_special_tokens=False)
            yield with_columns(rows, drop=(), text=pa.array(texts, pa.string()))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kept}, text string")


def token_round_trip(spark, folder: str) -> DataFrame:
    """Encode and decode the documents table: number of ids, and digests of the ids and
    of the decoded text."""
    path = tokenizer_path("word_bpe_49k.json")
    decoded = decode_documents(encode_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), path), path)

    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
