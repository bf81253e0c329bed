"""Token ids of whole texts by the ``tokenizers`` library, fast enough for a corpus.

Most words of a corpus repeat, so a text is split before its spaces, each
distinct word goes through the library once, and the ids are put together
with array operations. The result equals encoding the text in one piece.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellpulse.llm.batches import ragged

# Distinct words remembered between slices of text, about 40 bytes each. Frequent words come
# early, so a full memo stays as it is and later words are only kept for their slice.
MEMO_WORDS = 1_000_000
# Longer words, in bytes, are not remembered.
MEMO_WORD_BYTES = 63
# A space that follows other white space may belong to a run that the
# tokenizer reads together; texts with such runs are encoded in one piece.
SPACE_RUN = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}"
             r"\x{2028}-\x{202f}\x{205f}\x{2060}\x{3000}\x{feff}] ")


# Characters that end a word without being part of it, and the letters
# (Latin-1, already composed) for which a word is known to be one piece.
TRAILING = ".,;:!?"
LAST_LETTER = "\u00ff"
SAMPLES = ("the", "Stster", "\u00c9tion", "ung\u00f6\u00df", "ci\u00f3n\u00f1", "aux", "X", "s", "anhaaltonerre")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def load_tokenizer(path: str | None = None, content: str | None = None):
    """A tokenizer file (or its content) without truncation and padding.

    Parallelism within the library is off: Spark's tasks are parallel already.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content) if content else Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Words:
    """Words as runs of bytes in one buffer, with a 64-bit mark of each."""

    # Odd factors, one for each place in a word.
    FACTORS = np.cumprod(np.full(MEMO_WORD_BYTES + 1, 0x9E3779B97F4A7C15, np.uint64))

    def __init__(self, entries: pa.Array, index: np.ndarray, spaced: np.ndarray):
        _, offsets, data = entries.buffers()
        self.data = np.frombuffer(data if data is not None else b"", np.uint8)
        ends = np.frombuffer(offsets, np.int64)[entries.offset:entries.offset + len(entries) + 1]
        sizes = np.diff(ends)
        short = np.minimum(sizes, MEMO_WORD_BYTES)
        part = self.data[ragged(ends[:-1], short)].astype(np.uint64) + np.uint64(1)
        part *= self.FACTORS[ragged(np.zeros(len(short), np.int64), short)]
        total = np.append(np.uint64(0), np.cumsum(part))
        upto = np.cumsum(short)
        marks = total[upto] - total[upto - short]
        marks ^= marks >> np.uint64(29)
        self.starts, self.sizes, self.spaced = ends[:-1][index], sizes[index], spaced
        self.marks = marks[index] * np.uint64(2) + spaced


class WordMemo:
    """Known words and their ids in a few arrays, sorted by mark.

    A mark only says where to look: a word counts as known if its bytes are the same.
    """

    def __init__(self):
        self.marks = np.zeros(0, np.uint64)
        self.places, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.uint8)
        self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.uint8)
        self.data, self.ids = np.zeros(0, np.uint8), np.zeros(0, np.uint32)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(places, known): where each word would stand, and whether it does."""
        if not len(self.marks):
            return np.zeros(len(words.marks), np.int64), np.zeros(len(words.marks), bool)
        places = np.minimum(np.searchsorted(self.marks, words.marks), len(self.marks) - 1)
        known = (self.marks[places] == words.marks) & (self.sizes[places] == words.sizes)
        like = np.flatnonzero(known)
        sizes = words.sizes[like]
        apart = (words.data[ragged(words.starts[like], sizes)]
                 != self.data[ragged(self.places[places[like]].astype(np.int64), sizes)])
        if apart.any():
            known[np.repeat(like, sizes)[apart]] = False
        return places, known

    def add(self, words: Words, fresh: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Remember new words; ``ids`` are all ids so far with theirs behind."""
        fits = (words.sizes[fresh] <= MEMO_WORD_BYTES) & (lengths < 256)
        # Of words with the same mark, the first one stays.
        marks, first = np.unique(words.marks[fresh][fits], return_index=True)
        at = np.searchsorted(self.marks, marks)
        if len(self.marks):
            new = self.marks[np.minimum(at, len(self.marks) - 1)] != marks
            marks, first, at = marks[new], first[new], at[new]
        chosen = np.flatnonzero(fits)[first]
        sizes = words.sizes[fresh[chosen]]
        places = len(self.data) + np.cumsum(sizes) - sizes
        self.data = np.append(self.data, words.data[ragged(words.starts[fresh[chosen]], sizes)])
        self.marks = np.insert(self.marks, at, marks)
        self.places, self.sizes = np.insert(self.places, at, places), np.insert(self.sizes, at, sizes)
        self.starts, self.lengths = np.insert(self.starts, at, starts[chosen]), np.insert(self.lengths, at, lengths[chosen])
        self.ids = ids


@lru_cache(maxsize=1)
def corpus_encoder(path: str) -> CorpusEncoder:
    """One encoder for each Python worker, so that its memo outlives a task."""
    return CorpusEncoder(path)


class CorpusEncoder:
    """Encodes arrays of texts through a memo of their words."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.keeps_spaces = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.alphabet = byte_alphabet()
        # Plain words can skip the library's text handling if that gives its ids.
        self.plain = self.lower = False
        for self.lower in (True, False):
            words = [p + w for w in SAMPLES for p in ("", " ")]
            if all(self._plain_ids(w) == self._library_ids([w])[0] for w in words):
                self.plain = True
                break
        self.memo = WordMemo()

    def _library_ids(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _plain_ids(self, word: str) -> list[int]:
        """Ids of one run of letters, perhaps after a space, from the merge model itself."""
        word = word if self.keeps_spaces else word.lstrip(" ")
        word = word.lower() if self.lower else word
        piece = word.encode().decode("latin-1").translate(self.alphabet)
        return [t.id for t in self.tokenizer.model.tokenize(piece)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words; letters and the marks behind them are separate pieces."""
        found: list = [None] * len(words)
        tails, merge = {}, self.tokenizer.model.tokenize
        alphabet, lower, start = self.alphabet, self.lower, int(self.keeps_spaces)
        for i, word in enumerate(words if self.plain else ()):
            stem = word.rstrip(TRAILING)
            letters = stem[1:] if start and stem[:1] == " " else stem
            if letters.isalpha() and (letters.isascii() or max(letters) <= LAST_LETTER):
                piece = stem.lower() if lower else stem
                if start or not piece.isascii():
                    piece = piece.encode().decode("latin-1").translate(alphabet)
                ids = [t.id for t in merge(piece)]
                if len(stem) < len(word):
                    tail = word[len(stem):]
                    if tail not in tails:
                        tails[tail] = self._library_ids([tail])[0]
                    ids += tails[tail]
                found[i] = ids
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self._library_ids([words[i] for i in rest])):
            found[i] = ids
        return found

    def _lookup(self, entries: pa.Array, index: np.ndarray, spaced: np.ndarray) -> tuple[np.ndarray, ...]:
        """(starts, lengths, ids): where the ids are of each entry in ``index``, perhaps after a space."""
        words = Words(entries, index, spaced)
        places, known = self.memo.find(words)
        starts = np.zeros(len(index), np.int64)
        lengths = np.zeros(len(index), np.int64)
        starts[known], lengths[known] = self.memo.starts[places[known]], self.memo.lengths[places[known]]
        fresh = np.flatnonzero(~known)
        if not len(fresh):
            return starts, lengths, self.memo.ids
        texts = entries.take(pa.array(index[fresh])).to_pylist()
        found = self._encode_words([" " + t if s else t for t, s in zip(texts, spaced[fresh].tolist())])
        more = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(more.sum()))
        starts[fresh], lengths[fresh] = len(self.memo.ids) + np.cumsum(more) - more, more
        ids = np.append(self.memo.ids, flat)
        if len(self.memo.marks) + len(fresh) <= MEMO_WORDS:
            self.memo.add(words, fresh, starts[fresh], more, ids)
        return starts, lengths, ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): all ids in a row and where each text's ids end. Null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.split_pattern(texts, " ")
        if self.keeps_spaces:
            odd = pc.match_substring_regex(texts, SPACE_RUN)
            if pc.any(odd).as_py():
                whole = pa.array([[t] if o else None for t, o in zip(texts.to_pylist(), odd.to_pylist())],
                                 words.type)
                words = pc.if_else(odd, whole, words)
        counts = pc.list_value_length(words).to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        index, spaced = np.arange(len(coded.dictionary)), np.zeros(len(coded.dictionary), bool)
        if self.keeps_spaces:
            # All words but a text's first bring the space before them.
            first = np.cumsum(counts) - counts
            later = np.ones(len(codes), bool)
            later[first] = False
            codes = 2 * codes + later
            used, codes = np.unique(codes, return_inverse=True)
            index, spaced = used >> 1, (used & 1).astype(bool)
        starts, lengths, ids = self._lookup(coded.dictionary, index, spaced)
        lengths = lengths[codes]
        ids = ids[ragged(starts[codes], lengths)]
        return ids, np.append(0, np.cumsum(lengths))[np.cumsum(counts)]
