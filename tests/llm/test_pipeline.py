"""The corpus pipeline on made-up documents whose columns are named like the operators' own."""

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, "
          "lang_pred string, spans string, blob string, toxic string, bits string, `odd name` string")
WORDS = "the quick brown fox jumps over a lazy dog while rain falls on old stone walls near town".split()


def _row(doc_id, text, lang="en"):
    return (doc_id, text, lang, None, None, *"stuvwxyz")


def _text(seed, n=60):
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] for i in range(n))


@pytest.fixture()
def folder(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([(1, 0), (None, 1), (3, None)], "doc_id long, toxic int").write.parquet(
            f"{scratch}/labels.parquet")
        return scratch
    return write


def test_stages_keep_columns_and_clean_documents(spark, folder):
    # Made-up texts; the password is not real.
    rows = [_row(1, _text(1)), _row(2, _text(1)), _row(3, _text(2) + " password=hunter22"), _row(4, None),
            _row(5, ""), _row(6, "12 34 !!"), _row(7, "What an idiot, you pathetic scum"), _row(8, _text(5, 9000), None)]
    path = folder(rows)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == columns
        kept.append({r.doc_id: r for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[1, 2, 3, 7, 8], [1, 2, 3, 8], [1, 3, 8], [1, 3, 8]]
    assert kept[-1][3].text == _text(2) + " <assign>" and kept[-1][3].n_chars == len(_text(2)) + 9
    assert tuple(kept[-1][1])[5:] == tuple("stuvwxyz")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert {r.doc_id for r in packed.collect()} == {1, 3, 8}


def test_empty_table(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0


def test_language_stage_without_named_languages(spark, folder):
    path = folder([_row(1, _text(1), None), _row(2, "12 34 !!", None), _row(3, None, None)])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, path).collect()] == [1]


def test_language_stage_drops_texts_in_no_named_language(spark, folder):
    # Made-up texts; the second is Chinese, which no document names.
    chinese = "\u4eca\u5929\u5929\u6c14\u5f88\u597d"
    path = folder([_row(1, _text(1)), _row(2, chinese * 9, None), _row(3, chinese[-1], None)])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, path).collect()) == [1, 3]
