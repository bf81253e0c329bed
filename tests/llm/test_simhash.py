"""Fingerprints and links against versions that compute them one by one."""

import itertools
import random

import xxhash

from cellpulse.llm.simhash import fingerprint, link_fingerprints, near_duplicates, shared_parts


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version():
    draw = random.Random(6)
    words = ["The", "ÉTÉ", "été", "x", "42", "\n", "a\tb", " ", "end."]
    for n in [0, 1, 2, 3, 4, 5, 9, 40, 300]:
        text = " ".join(draw.choices(words, k=n))
        assert fingerprint(text) == plain_fingerprint(text)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_every_planted_link_is_found(spark):
    draw = random.Random(2)
    marks, planted = set(), set()
    for _ in range(1500):
        mark = draw.getrandbits(64)
        near = mark
        for bit in draw.sample(range(64), draw.randint(1, 4)):
            near ^= 1 << bit
        marks |= {mark, near}
        planted.add((mark, near))
    signed = {m: m - (1 << 64) if m >> 63 else m for m in marks}
    found = link_fingerprints(spark.createDataFrame([(s,) for s in signed.values()], "bits long"), 4).collect()
    assert {tuple(sorted((signed[a], signed[b]))) for a, b in planted} <= {(r.a, r.b) for r in found}


def test_links_equal_brute_force_and_come_once(spark):
    draw = random.Random(4)
    marks = set()
    for _ in range(30):
        mark = draw.getrandbits(63)
        marks |= {mark, *(mark ^ sum(1 << b for b in draw.sample(range(63), n)) for n in (1, 1, 2, 3, 4, 5))}
    for most in (0, 1, 4):
        expected = [(a, b) for a, b in itertools.combinations(sorted(marks), 2) if (a ^ b).bit_count() <= most]
        found = link_fingerprints(spark.createDataFrame([(m,) for m in marks], "bits long"), most).collect()
        assert sorted((r.a, r.b) for r in found) == expected


def test_close_fingerprints_share_one_of_a_fixed_number_of_parts():
    draw = random.Random(5)
    parts = shared_parts(4)
    assert len(parts) == 15
    assert all(any(not differ & part for part in parts) for differ in
               (sum(1 << b for b in draw.sample(range(64), 4)) for _ in range(2000)))


def test_many_copies_and_a_column_named_like_a_result(spark):
    rows = [(i, "one text that many share here", 1) for i in range(3000)] + [(i, f"other {i} " * 9, 1) for i in range(3000, 3040)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int")).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == 0 for r in found if r.doc_id < 3000)
