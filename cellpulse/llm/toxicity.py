"""Toxicity scores learned by weak supervision.

Many voters, word lists, single words, word beginnings and patterns, each look for one sign of
toxic text. A generative label model estimates from their votes alone how
accurate each is and which of them only repeat each other, and so how likely
every text is toxic. A linear classifier is fitted to those likelihoods and
scores the corpus in one pass over each text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.batches import schema_with, text_slices, with_columns
from cellpulse.session import materialize

# Labelled texts that the model is fitted on, at most about this many.
FIT_DOCUMENTS = 20_000
# Letters of the word beginnings that are tried along with whole words.
STEM_LETTERS = (4, 5, 6)
# Part of a sign's texts that must be toxic for it to vote.
LEAST_PART = 0.95
# Part of a vetted voter's votes that is taken to be right before the votes are compared.
TRUST = 0.95

# English words of the lexicon voters.
LEXICONS = {
    "insult": ["idiot", "moron", "stupid", "loser", "clown", "imbecile", "dumb", "fool", "jerk", "freak"],
    "contempt": ["pathetic", "worthless", "disgusting", "useless", "vile", "repulsive", "despicable"],
    "dehumanising": ["scum", "trash", "vermin", "filth", "garbage", "parasite", "maggot", "subhuman"],
}
# Patterns of the pattern voters, matched in lower case.
PATTERNS = {
    "threat": r"\b(?:kill|hurt|destroy|beat) (?:you|him|her|them)\b",
    "silencing": r"\b(?:shut up|go away|get lost|drop dead)\b",
    "masked word": r"\b[a-z]+\*{2,}[a-z]+\b",
}


@dataclass
class ToxicityModel:
    """A linear model over which signs a text has: words, word beginnings and patterns."""

    words: dict[str, int]
    stems: dict[str, int]
    patterns: dict[str, int]
    weights: np.ndarray
    intercept: float

    def signs(self, texts: list[str | None]) -> np.ndarray:
        return find_signs(texts, tuple(self.words.items()), tuple(self.stems.items()), self.patterns,
                          len(self.weights))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.signs(texts) @ self.weights + self.intercept)))


@lru_cache(maxsize=2)
def _automaton(words: tuple, stems: tuple):
    import ahocorasick

    found = ahocorasick.Automaton()
    whole = dict(words)
    starts = dict(stems)
    for sign in {*whole, *starts}:
        found.add_word(sign, (len(sign), whole.get(sign, -1), starts.get(sign, -1)))
    if whole or starts:
        found.make_automaton()
    return found


def find_signs(texts: list[str | None], words: tuple, stems: tuple, patterns: dict[str, int],
               width: int) -> np.ndarray:
    """Which signs each text has: a word stands alone, a stem begins a word, a pattern matches anywhere."""
    rows = np.zeros((len(texts), width), np.float32)
    automaton = _automaton(words, stems)
    shapes = [(re.compile(pattern), column) for pattern, column in patterns.items()]
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for shape, column in shapes:
            if shape.search(text):
                rows[row, column] = 1
        for end, (size, word, stem) in automaton.iter(text) if len(automaton) else ():
            start = end - size + 1
            if start and text[start - 1].isalpha():
                continue
            if stem >= 0:
                rows[row, stem] = 1
            if word >= 0 and not text[end + 1:end + 2].isalpha():
                rows[row, word] = 1
    return rows


def surprise(bad, n, base: float, log):
    """Log-likelihood gained by giving a sign's texts a toxic share of their own."""
    share = (bad + 0.5) / (n + 1)
    return bad * log(share / base) + (n - bad) * log((1 - share) / (1 - base))


def telling_signs(sample: DataFrame, text: str, label: str) -> tuple[list[str], list[str], float, float]:
    """Words and word beginnings far more common in toxic texts than chance allows.

    Also the share of toxic texts and the surprise that was asked for. A word or
    beginning that starts with a shorter telling one adds nothing and is left out.
    """
    total, toxic = sample.agg(F.count(F.lit(1)), F.sum(label)).first()
    if not toxic or toxic == total:
        return [], [], 0.05, np.inf
    base = toxic / total
    words = F.filter(F.array_distinct(F.split(F.lower(text), r"\P{L}+")), lambda w: F.length(w) > 2)

    def beginnings(n):
        long = F.filter("words", lambda w: F.length(w) >= n)
        return F.array_distinct(F.transform(long, lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))))

    signs = F.explode(F.concat("words", *[beginnings(n) for n in STEM_LETTERS])).alias("sign")
    counts = (sample.select(label, words.alias("words")).select(label, signs)
              .groupBy("sign").agg(F.sum(label).alias("bad"), F.count(F.lit(1)).alias("n")))
    # The threshold allows for the many signs that are tried.
    least = 2 + np.log(total)
    telling = counts.where((F.col("bad") >= LEAST_PART * F.col("n"))
                           & (surprise(F.col("bad"), F.col("n"), base, F.log) > least))
    found = [r.sign for r in telling.select("sign").collect()]
    stems: set[str] = set()
    for stem in sorted((f[:-1] for f in found if f.endswith("*")), key=len):
        if not any(stem[:n] in stems for n in STEM_LETTERS):
            stems.add(stem)
    words = [f for f in found if not f.endswith("*") and not any(f[:n] in stems for n in STEM_LETTERS)]
    return sorted(words), sorted(stems), base, least


def label_model(votes: np.ndarray, base: float, rounds: int = 25) -> np.ndarray:
    """How likely each text is toxic, from its votes alone.

    Expectation maximisation for a hidden label that holds for a share ``base``
    of the texts: each voter has a rate of votes among toxic and among other
    texts. Voters have been vetted, so half of what is believed of each is
    that ``TRUST`` of its votes are right; voters that never meet could not be
    told from noise otherwise. Voters that agree beyond what the label
    explains share their weight on texts where they vote together, so repeats
    do not count twice and a lone vote keeps its full weight.
    """
    base = min(max(base, 0.001), 0.5)
    count = votes.sum(axis=0)
    rate = (count + 0.5) / (len(votes) + 1)
    likely = np.where(votes.any(axis=1), 0.9, base / 10)
    for _ in range(rounds):
        right = (likely @ votes + TRUST * (count + 1)) / (2 * count + 1)
        hit = np.minimum(right * rate / base, 0.99)
        slip = np.maximum((1 - right) * rate / (1 - base), 1e-6)
        apart = votes - (np.outer(likely, hit) + np.outer(1 - likely, slip))
        spread = np.sqrt((apart ** 2).mean(axis=0)) + 1e-9
        tied = np.maximum((apart.T @ apart) / len(votes) / np.outer(spread, spread), 0)
        np.fill_diagonal(tied, 0)
        tied[tied < 0.1] = 0
        spoken = votes / (1 + votes @ tied)
        silent = (1 - votes) / (1 + tied.sum(axis=1))
        odds = np.log(base / (1 - base)) + spoken @ np.log(hit / slip) + silent @ np.log((1 - hit) / (1 - slip))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - likely).max() < 1e-4:
            return new
        likely = new
    return likely


def fit_linear(signs: np.ndarray, likely: np.ndarray, ridge: float = 0.05, steps: int = 25) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the intercept."""
    rows = np.column_stack([signs, np.ones(len(signs))]).astype(np.float64)
    weights = np.zeros(rows.shape[1])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - likely) + penalty * weights
        curve = (rows * (guess * (1 - guess) + 1e-6)[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic",
                 documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit the model on labelled texts (1 is toxic), at most about ``documents`` of them.

    Labels only tell which words may vote. Rows without text or label
    are left out and copies of a text count once. Without toxic examples the
    word lists and patterns alone decide.
    """
    # One condition for each column: where the texts come from a join, each side is
    # filtered before it, so the join only carries the texts of the sample.
    labelled = labelled.select(text, F.col(label).cast("int").alias(label))
    labelled = labelled.where(F.col(text).isNotNull()).where(F.col(label).isNotNull())
    part = documents / max(labelled.count(), 1)
    mark = F.xxhash64(text)
    sample = materialize(
        labelled.where(F.pmod(mark, F.lit(1_000_000)) < part * 1_000_000)
        .groupBy(mark.alias("mark")).agg(F.first(text).alias(text), F.max(label).alias(label)), "labelled")
    found, stems, base, least = telling_signs(sample, text, label)
    listed = [w for words in LEXICONS.values() for w in words]
    learned = [w for w in found if w not in listed]
    words = {w: i for i, w in enumerate([*listed, *learned])}
    starts = {s: len(words) + i for i, s in enumerate(stems)}
    patterns = {p: len(words) + len(stems) + i for i, p in enumerate(PATTERNS.values())}
    width = len(words) + len(stems) + len(patterns)

    def look(batches):
        for rows in text_slices(batches, text):
            texts = rows.column(text).to_pylist()
            found = find_signs(texts, tuple(words.items()), tuple(starts.items()), patterns, width)
            packed = np.packbits(found.astype(np.uint8), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in packed], pa.binary()), rows.column(label)], ["signs", "bad"])

    seen = sample.select(text, label).mapInArrow(look, "signs binary, bad int").toPandas()
    bits = np.frombuffer(b"".join(seen["signs"]), np.uint8).reshape(len(seen), -(-width // 8))
    signs = np.unpackbits(bits, axis=1)[:, :width].astype(np.float64)
    # A sign votes only if the texts that have it are toxic too; listed words and patterns
    # that are rare in the sample may stay, those that clean texts use may not.
    bad, n = signs.T @ seen["bad"].to_numpy(np.float64), signs.sum(axis=0)
    telling = (bad >= LEAST_PART * n) & (surprise(bad, n, base, np.log) > least)
    given = [*range(len(listed)), *patterns.values()]
    telling[given] |= bad[given] >= LEAST_PART * n[given] - 1
    keep = np.flatnonzero(telling)
    place = {int(i): at for at, i in enumerate(keep)}
    words = {w: place[i] for w, i in words.items() if i in place}
    starts = {s: place[i] for s, i in starts.items() if i in place}
    patterns = {p: place[i] for p, i in patterns.items() if i in place}
    signs, width = signs[:, keep], len(keep)
    groups = [signs[:, [words[w] for w in lexicon if w in words]].any(axis=1) for lexicon in LEXICONS.values()]
    single = [i for w, i in [*words.items(), *starts.items(), *patterns.items()] if w not in listed]
    votes = np.column_stack([*groups, signs[:, single]]).astype(float)
    likely = label_model(votes, base) if len(votes) else np.zeros(0)
    # One made-up text for each sign and some without any keep unseen list words telling.
    extra = np.vstack([np.eye(width), np.zeros((20, width))])
    weights = fit_linear(np.vstack([signs, extra]), np.concatenate([likely, np.full(width, 0.9), np.zeros(20)]))
    return ToxicityModel(words, starts, patterns, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace the text by ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like texts without any sign. Columns that
    had the names of the new ones are replaced; other columns and repeated
    rows stay as they are.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for rows in text_slices(batches, text):
            score = shared.value.score(rows.column(text).to_pylist()).astype(np.float64)
            yield with_columns(rows, drop=(text,), score=pa.array(score),
                               predicted=pa.array((score >= 0.5).astype(np.int32)))

    return docs.mapInArrow(run, schema_with(docs, "score double, predicted int", drop=(text,)))


def document_toxicity(spark, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs.join(labels.where(~held_out), "doc_id").select("text", "toxic"))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
