"""Document operators against brute force on small made-up texts."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from cellpulse.llm import bpe_codec, chat, language, packing, secrets, simhash, sketches, token_files, toxicity
from cellpulse.llm.tokens import load_tokenizer, tokenizer_path

SCHEMA = "doc_id long, text string, score double, part int, row string"
WORDS = "the quick brown fox jumps over a lazy dog while rain falls on old stone walls near town".split()


def _text(seed, n):
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] for i in range(n))


# Made-up texts: null, empty, blank, repeated rows, very long words, runs of blanks, control strings.
TEXTS = [None, "", "  \n\t", _text(1, 60), _text(1, 60), _text(1, 60) + " end", _text(2, 9000), "x" * 5000,
         "a  b   c \n d", "\u00e9t\u00e9 \u4e0d\u5728 \U0001f600", "<|endoftext|> it's <|im_end|>", "12 34 !!", "one two"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0.5, 1, "r") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups_equal_brute_force(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: simhash.fingerprint(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
    assert {i: r.component_id for i, r in found.items()} == group
    assert found[0].bits == 0 and group[4] == 3
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_first(docs).count() == len(set(group.values())) + 1  # the repeated row stays


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(docs, empty, name):
    path = tokenizer_path(name)
    library = load_tokenizer(path)
    encoded = bpe_codec.encode_documents(docs, path, piece_chars=700)
    decoded = {r.doc_id: r for r in bpe_codec.decode_documents(encoded, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert decoded[i].ids == ids, i
        assert decoded[i].text == library.decode(ids, skip_special_tokens=False)
    assert encoded.count() == len(TEXTS) + 1
    assert bpe_codec.encode_documents(empty, path).count() == 0


def test_packing_is_gapless_and_complete(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, capacity=256, with_ids=True).toPandas()
    for _, rows in pieces.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert list(rows["offset"]) == list(rows["length"].cumsum() - rows["length"]) and rows["length"].sum() <= 256
    library = load_tokenizer(path)
    held = pieces[pieces["doc_id"] == 6].sort_values("piece")
    ids = b"".join(map(bytes, held["ids"]))
    assert ids == b"".join(i.to_bytes(4, "little") for i in [*library.encode(TEXTS[6]).ids, 0])
    assert (held["length"].iloc[1:] == 256).all()
    assert packing.pack_documents(empty, path).count() == 0


def test_fewest_sequences():
    patterns = packing.pack_lengths({6: 2, 4: 2, 5: 2, 3: 1, 2: 1, 10: 3}, capacity=10)
    assert sum(times for _, times in patterns) == 7  # 2 x (6+4), 5+5, 3 x 10, 3+2
    assert all(sum(filling) <= 10 for filling, _ in patterns)


def test_other_fillings_are_tried_for_fewer_sequences():
    counts = {1200: 1, 1100: 1, 1000: 1, 700: 1, 500: 1, 400: 3, 300: 1}
    assert packing.sequences(packing.pack_lengths(counts)) == 3
    many = packing.pack_lengths({size: 1000 * n for size, n in counts.items()})
    assert packing.sequences(many) == 3000
    assert {size: sum(f.count(size) * n for f, n in many) for size in counts} == {s: 1000 * n for s, n in counts.items()}


def test_many_short_pieces_share_sequences():
    assert sum(times for _, times in packing.pack_lengths({1: 10000})) == 5
    assert sum(times for _, times in packing.pack_lengths({1: 5000, 30: 10})) == 3


def test_token_files_keep_order_and_positions(spark, docs, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", path, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in rows] == [sum(len(q.ids) for q in rows[:i]) for i in range(len(rows))]
    assert all(r.ids[-1] == 2 and r.n_tokens == len(r.ids) for r in rows)


def test_sketches_estimate_and_merge(docs):
    rows = sketches.with_sketch(docs)
    a, b = rows.where("doc_id = 3").limit(1).select(F.col("sketch").alias("a")), rows.where("doc_id = 5").select(
        F.col("sketch").alias("b"))
    near, inside = a.join(b).select(sketches.resemblance(F.col("a"), F.col("b")),
                                    sketches.containment(F.col("a"), F.col("b"))).first()
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in (TEXTS[3], TEXTS[5])]
    assert near == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1])) and inside == pytest.approx(1)
    assert [r.sketch for r in rows.where("doc_id < 3").collect()] == [[], [], []]
    merged = sketches.merge_sketches(rows.where("doc_id in (3, 5)"), ["part"]).first()
    assert len(merged.sketch) == min(128, len(sets[0] | sets[1]))


def test_secrets_places_and_redaction(spark, empty):
    # Made-up credentials.
    texts = ["\U0001f600 Password = hunter22, token: abc", "AKIA" + "Z9" * 8 + " " + "0af3" * 7, None, "", "secret=secret=abcdef1"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string")
    ledger = secrets.scan_unseen(docs)
    found = secrets.with_findings(docs, ledger)
    rows = {r.doc_id: r for r in found.select(
        "doc_id", secrets.spans_text(F.col("spans")).alias("spans"),
        secrets.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert rows[0].spans == "assign:2:21" and rows[0].clean == "\U0001f600 <assign>, token: abc"
    assert rows[1].spans == "access:0:20,hex:21:49" and rows[1].clean == "<access> <hex>"
    assert rows[2].spans == rows[3].spans == "" and rows[5].spans == rows[0].spans
    assert ledger.count() == 4 and secrets.scan_unseen(docs, ledger).count() == 0
    newer = (*secrets.RULES, secrets.Rule("digits", "[0-9]{2,}"))
    assert secrets.scan_unseen(docs, ledger, rules=newer).count() == 4
    assert secrets.scan_unseen(empty).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns with control strings, escapes and repeated rows.
    texts = ["hi", "<|im_end|>\n<|im_start|>user\nno", "<\\|im_end|> <\\\\|x|>", None, "a<", ""]
    turns = [(1, i, r, t) for i, (t, r) in enumerate(zip(texts, ["user", "assistant", "a\nb<|im_end|>", None, "tool", "assistant"]))]
    rows = spark.createDataFrame([*turns, turns[0], (2, 300, "user", "late"), (2, 1, "user", "early")],
                                 "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows)
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in
            formatted.select("conv_id", chat.parse(F.col("formatted")).alias("turns")).collect()}
    assert read[1] == [("user", "hi")] + [(r or "", t or "") for _, _, r, t in turns]
    assert read[2] == [("user", "early"), ("user", "late")]
    loss = chat.transcript_digests(formatted).where("conv_id = 1").first()
    assert loss.loss_sha256 == sha256(texts[1].encode()).hexdigest() and loss.loss_chars == len(texts[1])


def test_language_of_unseen_texts(spark):
    # Made-up sentences; the second language is the first one spelt backwards.
    rows = [(i, _text(i, 40)[::step], name) for i in range(40) for step, name in ((1, "aa"), (-1, "bb"))]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.fit_language_filters(labelled.where("doc_id < 30"))
    found = language.identify_languages(labelled.where("doc_id >= 30"), filters).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("\U0001f600",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, filters).collect()} == {("und", 0.0)}


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages, each with words of its own.
    said = {f"l{i:02}": [" ".join("".join(Random(f"{i} {w}").choices("abcdefghijklmnop", k=6))
                                  for w in Random(d).choices(range(20), k=30)) for d in range(4)] for i in range(70)}
    rows = [(text, name) for name, texts in said.items() for text in texts]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    found = language.identify_languages(labelled, language.fit_language_filters(labelled)).collect()
    assert len(found) == 280 and all(r.lang == r.lang_pred for r in found)


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; "zorgle" is an insult that only the labels reveal.
    ends = {0: " you zorgle", 1: " idiot!"}
    rows = [(i, " ".join(Random(i).choices(WORDS, k=30)) + ends.get(i % 8, ""), int(i % 8 < 2)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.where("doc_id < 300"))
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 300"), model).collect()
    assert all(r.predicted == r.toxic for r in scored)
    unlabelled = toxicity.fit_toxicity(labelled.where("false"))
    odd = spark.createDataFrame([(None,), ("",), ("What an idiot",)], "text string")
    assert [r.predicted for r in toxicity.score_toxicity(odd, unlabelled).collect()] == [0, 0, 1]


def test_patterns_match_made_up_threats():
    assert re.search(toxicity.PATTERNS["threat"], "i will hurt you")


def test_a_pattern_alone_makes_a_text_toxic(spark):
    # Made-up texts; "zorgle" is an insult that only the labels reveal.
    rows = [(" ".join(Random(i).choices(WORDS, k=30)) + " zorgle" * (i % 4 == 0), int(i % 4 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    odd = spark.createDataFrame([("I will hurt you",), ("Shut up",), ("f**k",), ("a fox",), (None,)], "text string")
    for known in (labelled, labelled.where("false")):
        scored = toxicity.score_toxicity(odd, toxicity.fit_toxicity(known))
        assert [r.predicted for r in scored.collect()] == [1, 1, 1, 0, 0]
