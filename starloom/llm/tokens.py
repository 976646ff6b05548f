"""Token ids of whole texts by a byte-level BPE vocabulary, cached by space-delimited piece."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

VOCABULARY = "byte_bpe_50k.json"
CACHED_PIECES = 200_000
_SPACE_RUN = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
BLOCK_CHARS = 4_000_000
SPACE = "\u0120"  # as a byte-level vocabulary writes it
_TOGETHER = 32  # new pieces encoded in one text
_AT_ONCE = 64  # texts the tokenizer gets at a time


def vocabulary_path(folder: str | None = None) -> str:
    """File of the vocabulary in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of the pieces met lately.

    A byte-level BPE never joins bytes across a single space or line feed that
    stands between two other characters. Texts are therefore cut there, and only
    pieces not met before go to the tokenizer. The result equals that of encoding
    the whole text. A piece without a space before it is written with a line feed
    in front. Nor are bytes joined between a letter or digit and the punctuation
    after it, apostrophes aside. Pieces are remembered without the marks at their
    end, so a word is encoded once whatever follows it. Special tokens of the
    vocabulary must hold something besides letters.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        # Words of plain letters need no search for their parts: they go to the model as the vocabulary writes them.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = CharDelimiterSplit(" ")
        # ids that begin with a space
        spaced = (self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size()))
        self.spaced = np.array([t.startswith(SPACE) for t in spaced])
        special = "".join(str(t) for t in self.tokenizer.get_added_tokens_decoder().values())  # may hold marks that belong together
        self.marks = "".join(c for c in string.punctuation if c != "'" and c not in special)
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        """Ids of every text. What the tokenizer returns takes many times their memory, so it gets a few texts at a time."""
        encode = (tokenizer or self.tokenizer).encode_batch_fast
        return [np.array(f.ids, "<u4").tobytes() for i in range(0, len(texts), _AT_ONCE)
                for f in encode(texts[i : i + _AT_ONCE], add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Take in new pieces; those that hold no space share a text, which is cut where an id begins with a space."""
        letters, plain, alone = [], [], []
        for piece in new:
            (letters if piece.isascii() and piece.isalpha() else plain if piece and " " not in piece and piece[0] != "\n" else alone).append(piece)
        self.recent.update(zip(alone, self._encode([p if p[:1] == "\n" else " " + p for p in alone])))
        for pieces, space, tokenizer in ((plain, " ", self.tokenizer), (letters, " " + SPACE, self.letters)):
            groups = [pieces[i : i + _TOGETHER] for i in range(0, len(pieces), _TOGETHER)]
            data = b"".join(self._encode([space + space.join(g) for g in groups], tokenizer))
            starts = (4 * np.flatnonzero(self.spaced[np.frombuffer(data, "<u4")])).tolist()
            self.recent.update(zip(pieces, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])), strict=True))

    def _remember(self, pieces: Iterable[str]) -> None:
        """Put distinct pieces into the table; those not asked for since the last but one full table are forgotten."""
        if len(self.recent) > CACHED_PIECES:
            self.earlier, self.recent = self.recent, {}
        missing = [p for p in pieces if p not in self.recent]
        self.recent.update((p, self.earlier[p]) for p in missing if p in self.earlier)
        self._learn([p for p in missing if p not in self.earlier])

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces, put together from those of the word and of the marks at its end."""
        words = [w if (w := p.rstrip(self.marks))[-1:].isalnum() else p for p in pieces]
        ends = [p[len(w):] for p, w in zip(pieces, words)]
        marks = set(ends)
        self._remember(dict.fromkeys([*words, *("\n" + e for e in marks)]))
        after = {e: self.recent["\n" + e][4:] for e in marks}  # less the line feed's id
        return list(map(add, map(self.recent.__getitem__, words), map(after.__getitem__, ends)))

    def _cut(self, texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of the distinct pieces, the number of each piece of all texts in a row, and where each text begins there.

        No text begins with a space run. The ids of each text begin with that of a line feed.
        """
        spaced = [_SINGLE_SPACE.split("\n" + t) if _SPACE_RUN.search(t) else None for t in texts]
        lists = pc.split_pattern(pa.array(["\n" + t.replace("\n", " \n") for t in texts], pa.large_string()), " ")
        if any(spaced):
            lists = pa.array([s or p for s, p in zip(spaced, lists.to_pylist())], lists.type)
        pieces = lists.flatten().dictionary_encode()
        return self._ids(pieces.dictionary.to_pylist()), pieces.indices.to_numpy(), lists.offsets.to_numpy()

    def _blocks(self, texts: Iterable[str | None]) -> Iterator[tuple[dict[int, bytes], list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of texts: ids of those encoded whole, ids of the distinct pieces, where those of each piece begin
        there, how many ids all pieces up to there have, and the same at the edges of the texts."""
        for block in _by_length(texts):
            whole = {i: self._encode([t])[0] for i, t in enumerate(block) if t[:1].isspace() and _SPACE_RUN.search(t)}
            known, piece, begins = self._cut(["" if i in whole else t for i, t in enumerate(block)])
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
            ends = np.r_[0, np.cumsum(sizes[piece])]
            yield whole, known, (np.cumsum(sizes) - sizes)[piece], ends, ends[begins]

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Number of ids of every text."""
        for whole, _, _, _, edges in self._blocks(texts):
            for i, n in enumerate((np.diff(edges) - 1).tolist()):
                yield len(whole[i]) // 4 if i in whole else n

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; none for null and empty texts."""
        for whole, known, place, ends, edges in self._blocks(texts):
            ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(place - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
            for i, (a, b) in enumerate(zip(edges, edges[1:])):
                yield whole[i] if i in whole else ids[a + 1 : b].tobytes()


def _by_length(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in blocks of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder a process and vocabulary file, so that later batches find its pieces."""
    return PieceEncoder(path)


def token_count(text: Column, path: str) -> Column:
    """Number of ids of a text column; 0 for null and empty texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        # only the texts of one block become Python strings at a time
        return pa.array(encoder(path).count(t.as_py() for t in texts), pa.int64())

    return count.asNondeterministic()(text)
