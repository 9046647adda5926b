"""Fast exact encoding of whole texts with a ``tokenizers`` vocabulary.

Both supported kinds of vocabulary split a text before any single space that a solid
character follows, and between an ASCII letter and an ASCII sign other than the apostrophe. So
the parts between such places encode on their own. Each part is encoded by the library once
per worker process and looked up by its 64-bit hash afterwards. A text with a special token, or
with runs of white space that matter to the vocabulary, is encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from voltaplan.llm import words as W

# Parts remembered per worker process (up to 200 bytes each with the library's own memory); all
# are forgotten beyond it. Worker processes outlive a job, so this also bounds what others find used.
REMEMBERED_PARTS = 400_000
# Parts given to the library at once, and those joined to one text where that is as good.
PARTS_AT_ONCE = 4096
PARTS_IN_TEXT = 256
_SPACE = np.arange(256) == 32
_FIRST = np.uint64(0x5851F42D4C957F2D)
_SOLID = (np.arange(256) > 32) & (np.arange(256) < 127)
_LETTER = np.isin(np.arange(256), list(f"{ascii_lowercase}{ascii_uppercase}".encode()))
_SIGN = _SOLID & ~_LETTER & ~np.isin(np.arange(256), list(b"'0123456789"))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where parts end besides at spaces: between letters and signs, and around a single line break."""
    cut = np.zeros(len(data) + 1, bool)
    letter, sign = _LETTER[data], _SIGN[data]
    cut[1:-1] = (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
    lines = np.flatnonzero(data[1:-1] == 10) + 1
    lines = lines[_SOLID[data[lines - 1]] & _SOLID[data[lines + 1]]]
    cut[lines] = cut[lines + 1] = True
    return cut


def _white_after_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of spaces that end their text or stand before other white space."""
    at = np.flatnonzero(data == 32)
    ends = np.zeros(len(data) + 1, bool)
    ends[offsets[1:]] = True
    a, b, c = (np.append(data, [0] * 3)[at + k] for k in (1, 2, 3))
    plain = W.WHITE[a] | ((a >= 28) & (a <= 31))
    wide = ((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | (
        (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))) | (
        (a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    return at[plain | wide | ends[at + 1]]


class TextEncoder:
    """Encodes text columns to token ids with one tokenizer file.

    ``spaced`` says that a part's ids depend on the space before it (byte-level
    vocabularies); otherwise white space is dropped by the vocabulary itself.
    """

    _cuts = staticmethod(_cuts)

    def __init__(self, path: str, spaced: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._spaced = spaced
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # A byte-level token has one character for each of its bytes.
        self._bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        # Other vocabularies may mark the last token of each word.
        self._closes = np.zeros(len(self._bytes), bool)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        for token, number in self._tokenizer.get_vocab().items():
            self._bytes[number] = len(token)
            self._closes[number] = bool(suffix) and token.endswith(suffix)
        upper, lower = (self._tokenizer.encode(" ".join(x), add_special_tokens=False).ids
                        for x in (ascii_uppercase, ascii_lowercase))
        self._folded = not spaced and upper == lower
        self.forget()

    def forget(self) -> None:
        """Drop all remembered parts."""
        self._keys = np.zeros(0, np.uint64)
        self._start = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for low in range(0, len(parts), PARTS_AT_ONCE):  # the library's results are large
            coded = [e.ids for e in self._tokenizer.encode_batch_fast(parts[low:low + PARTS_AT_ONCE],
                                                                      add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, coded), np.int64, len(coded)))
            ids.append(np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode_each`, for parts as they stand in texts.

        Parts that begin with a space have the same ids in a longer text, where the library is
        faster. Their bytes tell which ids belong to which part.
        """
        if not self._spaced:
            return self._encode_words(parts) if self._closes.any() else self._encode_each(parts)
        alone = np.array([p[0] != " " for p in parts], bool)
        if any(s in "".join(parts) for s in self._special):
            alone |= [any(s in p for s in self._special) for p in parts]
        single, joined = np.flatnonzero(alone), np.flatnonzero(~alone)
        texts = ["".join(parts[i] for i in joined[low:low + PARTS_IN_TEXT].tolist())
                 for low in range(0, len(joined), PARTS_IN_TEXT)]
        some, some_lengths = self._encode_each([parts[i] for i in single.tolist()])
        most, _ = self._encode_each(texts)
        ends = np.cumsum([len(parts[i].encode()) for i in joined.tolist()], dtype=np.int64)
        last = np.searchsorted(np.cumsum(self._bytes[most]), ends) + 1
        lengths = np.zeros(len(parts), np.int64)
        lengths[single], lengths[joined] = some_lengths, np.diff(last, prepend=0)
        ids = np.empty(int(lengths.sum()), np.uint32)
        from_single = np.repeat(alone, lengths)
        ids[from_single], ids[~from_single] = some, most
        return ids, lengths

    def _encode_words(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode_each`, with parts of letters joined by spaces.

        Each such part is one word, whose last token is marked. A text with another number of
        marks than parts holds a part that the vocabulary splits, so its parts are encoded alone.
        """
        whole = np.array([p.lower().isalpha() for p in parts], bool)
        words = np.flatnonzero(whole)
        groups = [words[low:low + PARTS_IN_TEXT] for low in range(0, len(words), PARTS_IN_TEXT)]
        ids, sizes = self._encode_each([" ".join(parts[i] for i in g.tolist()) for g in groups])
        marks = W.spread_sums(self._closes[ids], np.cumsum([0, *sizes]))
        good = marks == np.fromiter(map(len, groups), np.int64, len(groups))
        for g in np.flatnonzero(~good):
            whole[groups[g]] = False
        ids = ids[np.repeat(good, sizes)]
        some, some_lengths = self._encode_each([parts[i] for i in np.flatnonzero(~whole).tolist()])
        lengths = np.zeros(len(parts), np.int64)
        lengths[~whole], lengths[whole] = some_lengths, np.diff(np.flatnonzero(self._closes[ids]), prepend=-1)
        out = np.empty(int(lengths.sum()), np.uint32)
        from_words = np.repeat(whole, lengths)
        out[from_words], out[~from_words] = ids, some
        return out, lengths

    def _encode_whole(self, text: str) -> np.ndarray:
        return self._encode_each([text])[0]

    def _odd_places(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Positions of spaces and special tokens that make their text one to encode whole."""
        body, found = data.tobytes(), []
        for token in map(str.encode, self._special):
            at = body.find(token)
            while at >= 0:
                found.append(at)
                at = body.find(token, at + 1)
        odd = np.array(found, np.int64)
        return np.concatenate([odd, _white_after_space(data, offsets)]) if self._spaced else odd

    def _led(self, found: W.Words) -> np.ndarray:
        """Which parts have a space before them that belongs to them."""
        led = found.start > found.offsets[found.doc]
        return led & (found.data[found.start - 1] == 32) if self._spaced else np.zeros(len(led), bool)

    def _learn(self, found: W.Words, keys: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode and remember the parts ``new``, given by their places in ``found``.

        Returns by how many places each remembered part has moved, and where the new ones are.
        """
        body = found.data.tobytes()
        lead = found.start[new] - self._led(found)[new]
        flat, lengths = self._encode_parts(
            [body[a:b].decode() for a, b in zip(lead.tolist(), found.end[new].tolist())])
        start = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, flat])
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._start = np.insert(self._start, at, start)
        self._length = np.insert(self._length, at, lengths)
        return np.cumsum(np.bincount(at, minlength=len(self._keys))), at + np.arange(len(at))

    def _parts(self, column: pa.Array) -> tuple[W.Words, np.ndarray]:
        """The parts of a column, and where each is remembered."""
        if len(self._keys) > REMEMBERED_PARTS:
            self.forget()
        found = W.scan(column, self._folded, _SPACE if self._spaced else W.WHITE, self._cuts)
        keys = np.where(self._led(found), found.hash, found.hash ^ _FIRST)
        at, known = W.look_up(self._keys, keys)
        if not known.all():
            missing = np.flatnonzero(~known)
            new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            moved, places = self._learn(found, new, missing[first])
            at = at + moved[at]
            at[missing] = places[which]
        return found, at

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text. Null is empty."""
        found, at = self._parts(column)
        lengths = self._length[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(self._start[at] - (ends - lengths), lengths) + np.arange(total)]
        counts = W.spread_sums(lengths, np.searchsorted(found.doc, np.arange(len(found.offsets))))
        odd = self._odd_places(found.data, found.offsets)
        if len(odd):
            texts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.unique(np.searchsorted(found.offsets, odd, side="right") - 1):
                texts[i] = self._encode_whole(column[int(i)].as_py())
                counts[i] = len(texts[i])
            ids = np.concatenate(texts)
        return ids, counts


@lru_cache(maxsize=2)
def encoder(path: str, spaced: bool) -> TextEncoder:
    """The encoder of this worker process, kept between tasks."""
    return TextEncoder(path, spaced)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_with_end(path: str, spaced: bool, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As :meth:`TextEncoder.encode`, with ``end_id`` after the ids of each text."""
    ids, lengths = encoder(path, spaced).encode(column)
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
