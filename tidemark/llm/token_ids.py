"""Token ids of whole texts, with every distinct chunk of text encoded only once per worker.

A byte-pair tokenizer never joins characters across the start of a run of white space, so a text can be
cut there and its chunks encoded on their own. Natural text repeats its chunks: a worker keeps the ids
of those it has seen in a table sorted by hash, and only new ones go through the tokenizer. Texts with characters outside the
ranges in ``_PLAIN`` are encoded by the tokenizer directly, as its idea of white space could differ. So are
texts that spell out one of its special tokens, which it gives that token's id.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from .words import SPACE, split_words

#: Characters whose class (letter, digit, space) and lower case are the same in every Unicode version.
_PLAIN = re.compile(r"[\n -~¡-įı-ɏА-я‐-‧ぁ-ゖァ-ヺ一-龥]*")
#: How the two kinds of byte-pair vocabulary, with word ends and with leading spaces, split a text.
_WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: White space of which a byte vocabulary makes tokens of its own.
_WIDE_SPACE = re.compile(r" (?:[ \n]|\Z)")
_BLANK = np.zeros(256, bool)
_BLANK[0x20] = True
#: Sets the hash of a chunk that opens its text apart from that of one behind a space.
_OPENS_TEXT = np.uint64(0x5851F42D4C957F2D)
#: Chunks a worker remembers before it starts afresh, which bounds its memory to about 250 MB.
_MOST_CHUNKS = 4_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class TextEncoder:
    """Ids of texts under one vocabulary file, equal to ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        named = (re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values())
        self._special = re.compile("|".join(named) or r"(?!)", re.IGNORECASE)
        tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self._by_word_end = any(t.endswith("</w>") for t in tokens[:1000])
        edge = (lambda t: t.endswith("</w>")) if self._by_word_end else (lambda t: t.startswith("Ġ"))
        self._edge = np.array([edge(t) for t in tokens])
        self._forget()

    def _forget(self) -> None:
        self._known, self._codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids = np.zeros(1 << 20, np.uint16 if len(self._edge) <= 1 << 16 else np.uint32)
        self._lengths = np.zeros(0, np.int64)
        self._starts = np.zeros(0, np.int64)

    def _direct(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self._ids.dtype) for e in found]

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The code of every chunk of the texts, and where each text's begin."""
        words = split_words(pa.array(texts, pa.large_string()), breaks=SPACE if self._by_word_end else _BLANK)
        hashes, behind_space = words.hashes(), np.ones(len(words.starts), bool)
        if not self._by_word_end:
            opening = words.offsets[:-1][np.diff(words.offsets) > 0]
            behind_space[opening] = [t[0] == " " for t in texts if t]
            hashes[~behind_space] ^= _OPENS_TEXT
        # Looked up in ascending order, neighbours share most of their way through the table.
        order = np.argsort(hashes)
        hashes = hashes[order]
        place = np.searchsorted(self._known, hashes)
        missing = np.append(self._known, np.uint64(0))[place] != hashes
        missing |= place == len(self._known)
        found = np.append(self._codes, 0)[place]
        if missing.any():
            fresh = hashes[missing]
            opens = np.concatenate([[True], fresh[1:] != fresh[:-1]])
            new, first = fresh[opens], order[missing][opens]
            chunks = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[first], words.ends[first])]
            space = "" if self._by_word_end else " "
            codes = np.arange(len(new)) + len(self._lengths)
            self._learn([c.lower() if self._by_word_end else space * behind + c for c, behind in zip(chunks, behind_space[first].tolist())])
            found[missing] = codes[np.cumsum(opens) - 1]
            at = np.searchsorted(self._known, new)
            self._known, self._codes = np.insert(self._known, at, new), np.insert(self._codes, at, codes)
        codes = np.empty_like(found)
        codes[order] = found
        return codes, words.offsets

    def _learn(self, new: list[str]) -> None:
        """Encode chunks many at a time: joined, then cut again where a token opens or ends a chunk."""
        ids, lengths = [], np.zeros(len(new), np.int64)
        joined = np.array([self._by_word_end or c[0] == " " and not c[-1].isspace() for c in new], bool)
        where = np.flatnonzero(joined)
        for at in range(0, len(where), 4096):
            part = [new[i] for i in where[at:at + 4096]]
            found = self._direct([(" " if self._by_word_end else "").join(part)])[0]
            edges = np.flatnonzero(self._edge[found])
            if self._by_word_end:
                pieces = np.cumsum([len(_WORD_PIECES.findall(c)) for c in part])
                size = np.diff(edges[pieces - 1] + 1, prepend=0)
            else:
                size = np.diff(edges, append=len(found))
            lengths[where[at:at + 4096]] = size
            ids.append(found)
        where = np.flatnonzero(~joined)
        found = self._direct([new[i] for i in where])
        lengths[where] = [len(x) for x in found]
        order = np.concatenate([np.flatnonzero(joined), where])
        used = int(self._lengths.sum())
        starts = np.empty(len(new), np.int64)
        starts[order] = used + np.cumsum(lengths[order]) - lengths[order]
        ids = np.concatenate([*ids, *found])
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[used:used + len(ids)] = ids
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, ``end_id`` after each text's own, and how many each text has."""
        if len(self._known) > _MOST_CHUNKS:
            self._forget()
        plain = [_PLAIN.fullmatch(t) is not None and not self._special.search(t)
                 and (self._by_word_end or not _WIDE_SPACE.search(t)) for t in texts]
        codes, offsets = self._look_up([t if ok else "" for t, ok in zip(texts, plain)])
        lengths = self._lengths[codes]
        ids = self._ids[spans(self._starts[codes], lengths)]
        cuts = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        other = iter(self._direct([t for t, ok in zip(texts, plain) if not ok]))
        own = [ids[a:b] if ok else next(other) for a, b, ok in zip(cuts, cuts[1:], plain)]
        end = np.array([end_id], ids.dtype)
        return np.concatenate([ids[:0], *chain.from_iterable((x, end) for x in own)]), np.array([len(x) + 1 for x in own], np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return TextEncoder(path)
