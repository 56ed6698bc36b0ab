"""Token ids of texts, word by word: natural text repeats its words, so most need no tokenizer."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that count as white space besides the space and the line feed, and the null character.
_OTHER_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"] + ["\0"]
#: Words that are given to the tokenizer together.
LEARNED = 64


def single_spaced(text: str) -> bool:
    """Whether single spaces and single line feeds are all the white space in ``text``, and none is at its ends."""
    return not (
        text[0] in " \n"
        or text[-1] in " \n"
        or any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))
        or any(space in text for space in _OTHER_SPACES)
    )


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer.

    Such vocabularies write printable bytes as their own characters, and the others,
    in order, as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    alphabet = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    names = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(map(alphabet.__getitem__, name)) for name in names]


class WordEncoder:
    """Remembers the ids of words for a tokenizer that never merges across single spaces and single line feeds.

    ``tokens`` gives the ids of a text that starts with a space or a line feed, and
    ``table`` the bytes of each id. ``width`` is the ids' numpy type. Once there are
    ``cached`` words, those that have not come back since they were learned are dropped:
    most words of a large corpus are rare, and would fill the memory for nothing.
    """

    def __init__(self, tokens: Callable[[str], list[int]], table: list[bytes], width: str, cached: int):
        self.tokens, self.table, self.width, self.cached = tokens, table, np.dtype(width), cached
        self.starts = np.array([token[:1] in (b" ", b"\n") for token in table])
        self.forget()

    def forget(self) -> None:
        """Start again without words."""
        #: Each word's number. A word that starts with a line feed is kept with it; the others follow a space.
        self.known: dict[str, int] = {}
        #: Ids of all words in the order of their numbers, and where each word's ids begin and end.
        self.ids, self.bounds = np.zeros(0, self.width), np.zeros(1, np.int64)
        #: Whether each word came back after it was learned, or after words were last dropped.
        self.returned = np.zeros(0, bool)

    def drop_rare(self) -> None:
        """Keep only words that came back; none if these alone take more than half of the room."""
        kept, lengths = self.returned, np.diff(self.bounds)
        if 2 * np.count_nonzero(kept) > self.cached:
            return self.forget()
        # Words stand in the order of their numbers.
        self.known = {word: number for number, word in enumerate(compress(self.known, kept.tolist()))}
        self.ids = self.ids[np.repeat(kept, lengths)]
        self.bounds = np.concatenate([[0], np.cumsum(lengths[kept])])
        self.returned = np.zeros(len(self.known), bool)

    def learn(self, words: list[str]) -> bool:
        """Add the ids of ``words``; False if the tokens don't give back these words, each from a token of its own on."""
        marked = [word if word[0] == "\n" else " " + word for word in words]
        texts = ["".join(marked[start : start + LEARNED]) for start in range(0, len(words), LEARNED)]
        found = list(chain.from_iterable(map(self.tokens, texts)))
        ids = np.array(found, self.width)
        first = np.flatnonzero(self.starts[ids])
        if len(first) != len(words) or b"".join(map(self.table.__getitem__, found)) != "".join(texts).encode("utf-8", "replace"):
            return False
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.bounds = np.concatenate([self.bounds[:-1], len(self.ids) + first, [len(self.ids) + len(ids)]])
        self.ids = np.concatenate([self.ids, ids])
        self.returned = np.concatenate([self.returned, np.zeros(len(words), bool)])
        return True

    def encode(self, texts: list[str | None], lead: str) -> list[bytes | None]:
        """Ids of each text after ``lead``, a space or a line feed; None for those that must be encoded whole."""
        if len(self.known) >= self.cached:
            self.drop_rare()
        plain = [(lead + text).replace("\n", " \n")[1:] if text and single_spaced(text) else None for text in texts]
        cut = pc.split_pattern(pa.array(plain, pa.large_string()), " ")
        # Texts repeat their words, so each distinct word is looked up once for all of them.
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new, before = numbers < 0, len(self.known)
        self.returned[numbers[~new]] = True
        if not len(words) or not self.learn(distinct[new].tolist()):
            return [None] * len(texts)
        numbers[new] = np.arange(before, len(self.known))
        buffers = [None, pa.py_buffer(self.bounds * self.width.itemsize), pa.py_buffer(self.ids)]
        known = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.known), buffers)
        ids = known.take(pa.array(numbers[words.indices.to_numpy()]))
        _, places, data = ids.buffers()
        stops = np.frombuffer(places, np.int64)[np.cumsum([0, *pc.list_value_length(cut).fill_null(0).to_pylist()])].tolist()
        raw = data.to_pybytes()
        return [None if text is None else raw[a:b] for text, a, b in zip(plain, stops, stops[1:])]
