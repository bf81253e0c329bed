"""Corpus encoding and token files against the tokenizers library."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellpulse.llm import tokens
from cellpulse.llm.token_files import read_token_files, with_checksum, write_token_files
from cellpulse.llm.tokens import CorpusEncoder, load_tokenizer, tokenizer_path

PIECES = ["the", "The", "été", "Straße", "naïve,", "x9", "don't", "!?", "\n", "\t", " ", "", "日本", "🙂", "a" * 80, "end.", "<|x|>"]


def made_up_texts(seed, n=300):
    draw = random.Random(seed)
    words = PIECES + ["".join(draw.choices("abcdeéßÄ", k=draw.randint(1, 9))) for _ in range(200)]
    return [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(n)] + [None, "", " ", "  two"]


def library_ids(name, texts):
    found = load_tokenizer(tokenizer_path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in found]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("case", ["usual", "full memo", "equal marks"])
def test_ids_equal_the_library(monkeypatch, name, case):
    if case == "full memo":
        monkeypatch.setattr(tokens, "MEMO_WORDS", 150)
    if case == "equal marks":
        monkeypatch.setattr(tokens.Words, "FACTORS", np.zeros(64, np.uint64))
    encoder = CorpusEncoder(tokenizer_path(name))
    for seed in (1, 2, 1):
        texts = made_up_texts(seed)
        ids, ends = encoder.encode(pa.array(texts, pa.string()))
        assert [p.tolist() for p in np.split(ids, ends)[:-1]] == library_ids(name, texts)


def test_token_files_hold_the_library_ids(spark, scratch):
    texts = made_up_texts(3)
    keys = random.Random(1).sample(range(1000), len(texts))
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").repartition(5)
    write_token_files(docs, f"{scratch}/tokens", tokenizer_path("word_bpe_49k.json"), end_id=2)
    found = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/tokens").collect()}
    sums = {r.doc_id: r.ids_crc32 for r in with_checksum(read_token_files(spark, f"{scratch}/tokens")).collect()}
    start = 0
    for key, ids in sorted(zip(keys, library_ids("word_bpe_49k.json", texts))):
        assert (found[key].ids, found[key].start, found[key].n_tokens) == ([*ids, 2], start, len(ids) + 1)
        assert sums[key] == crc32(np.array([*ids, 2], "<u4").tobytes())
        start += len(ids) + 1


def test_token_files_can_be_read_selectively(spark, scratch):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 20) as text").repartition(3)
    write_token_files(docs, f"{scratch}/tokens", tokenizer_path("word_bpe_49k.json"))
    counts = read_token_files(spark, f"{scratch}/tokens").where("doc_id = 7").select("doc_id", "n_tokens")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan
    files = spark.read.parquet(f"{scratch}/tokens").inputFiles()
    column = pq.ParquetFile(files[0].removeprefix("file://")).metadata.row_group(0).column(4)
    assert column.has_offset_index and column.has_dictionary_page


def test_an_empty_table_gives_empty_token_files(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, f"{scratch}/tokens", tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert with_checksum(read_token_files(spark, f"{scratch}/tokens")).count() == 0
