"""Licence notices against a plain search for phrases, in texts made up for the test."""

import random
import re

from cellpulse.llm.licenses import NOTICES, PHRASES, find_notices, word_rarity

SCHEMA = "doc_id long, text string, notices int"


def plain_search(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(label, i) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def phrases_found(row):
    return row.n_words, sorted((n.label, n.start) for n in row.notices if n.phrase)


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(4)
    words = ["cc", "by", "all", "rights", "reserved", "General", "public", "LICENSE", "été", "x9", "Ç", " "]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", "\n", ", "]) for _ in range(draw.randint(0, 300)))
             for _ in range(150)]
    texts += [None, "", " .;", "cc by", "cc", "by cc", "CC BY " * 20_000, "all rights reserved"]
    frame = spark.createDataFrame([(i % 100, t, 0) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    found = find_notices(frame, word_rarity(frame)).collect()
    assert [phrases_found(r) for r in found] == [plain_search(t) for t in texts]


def test_notices_are_labelled(spark):
    texts = [f"Some text. {notice.capitalize()}. More text." for _, notice, _ in NOTICES]
    texts += ["The general public may license this, all rights are reserved by CC.", "license version 2", "mit license"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [{n.label for n in r.notices} for r in find_notices(frame, word_rarity(frame)).orderBy("doc_id").collect()]
    assert all(label in labels for (label, _, _), labels in zip(NOTICES, found))
    assert found[len(NOTICES):] == [set(), set(), set()]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_notices(empty, word_rarity(empty)).count() == 0
