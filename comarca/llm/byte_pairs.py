"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

Every prefix of a piece of text has exactly one valid BPE encoding, so the
encoding of a whole piece is fixed by one number per prefix: its last token.
The table of last tokens grows by appending (earlier entries never change) and,
after an edit, only entries behind the edit are computed again.

A token may follow another exactly if merging their joint bytes would leave the
border between them alone; that is decided from the two tokens' own merge
history, without merging anything.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame

from .textwise import add_columns

#: How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Recent pieces, and recent pairs of tokens, whose answers a worker remembers.
REMEMBERED = 200_000
#: Pieces that begin with the same so many bytes share that part of their tables.
STEM = 8


def read_ranks(path: str) -> bytes:
    """The content of a rank file: per line a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


def default_rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """The rank file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairCoder:
    """Encodes text by the ranks of a byte-level BPE vocabulary and decodes ids."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.rank_of = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_lines.splitlines() if rank_lines else [])
        }
        self.bytes_of = {rank: token for token, rank in self.rank_of.items()}
        self.longest = max(map(len, self.rank_of), default=1)
        self._pieces = regex.compile(pattern).findall
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._pairs: dict[int, bool] = {}
        self._stems: dict[bytes, array] = {}

    def encode(self, text: str) -> array:
        """Token ids of a text, each piece of the split pattern on its own."""
        ids = bytearray()
        known = self._known
        for piece in self._pieces(text):
            found = known.get(piece)
            if found is None:
                found = self._older.get(piece) or array("i", self.encode_piece(piece.encode())).tobytes()
                if len(piece) < 100:
                    if len(known) >= REMEMBERED:
                        self._older, self._known = known, {}
                        known = self._known
                    known[piece] = found
            ids += found
        return array("i", bytes(ids))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token is that token."""
        whole = self.rank_of.get(piece)
        if whole is not None:
            return [whole]
        stem = piece[:STEM]
        last = self._stems.get(stem)
        if last is None:
            if len(self._stems) >= REMEMBERED:
                self._stems.clear()
            last = self._stems[stem] = array("i", self.extend(stem, []))
        return self.tokens(self.extend(piece, last.tolist()))

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``piece``, from where it ends."""
        rank_of, longest, pairs = self.rank_of.get, self.longest, self._pairs
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = rank_of(piece[start:end])
                if token is None:
                    continue
                pair = (last[start - 1] + 1 if start else 0) << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= 2 * REMEMBERED:
                        pairs.clear()
                    fits = pairs[pair] = (end - start == 1 or self.halves(token) is not None) and (
                        not start or self.may_follow(last[start - 1], token)
                    )
                if fits:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes of this text")
        return last

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix that a table of last tokens covers."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.bytes_of[last[end - 1]])
        return ids[::-1]

    def replace(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """A piece with ``piece[start:end]`` replaced, and its table; entries before ``start`` stay."""
        piece = piece[:start] + new + piece[end:]
        return piece, self.extend(piece, last[:start])

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two neighbouring tokens alone.

        Walks back through the merges that made them, latest first: at no time
        may the two tokens then at the border have had an earlier merge than
        the one that was made.
        """
        rank_of, bytes_of = self.rank_of, self.bytes_of
        before = None
        while True:
            joint = rank_of.get(bytes_of[left] + bytes_of[right])
            if joint is not None and (before is None or joint < before):
                return False
            left_halves, right_halves = self.halves(left), self.halves(right)
            if left_halves and (not right_halves or left > right):
                before, left = left, left_halves[1]
            elif right_halves:  # among equal ranks the leftmost pair merges first
                before, right = right + 1, right_halves[0]
            else:
                return True

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for single bytes and unreachable tokens."""
        if token not in self._halves:
            parts = [bytes([byte]) for byte in self.bytes_of[token]]
            while len(parts) > 2:
                ranks = [self.rank_of.get(a + b) for a, b in zip(parts, parts[1:])]
                best = min((r for r in ranks if r is not None), default=None)
                if best is None:
                    break
                at = ranks.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (
                (self.rank_of[parts[0]], self.rank_of[parts[1]]) if len(parts) == 2 else None
            )
        return self._halves[token]


_coders: dict[tuple[int, str], BytePairCoder] = {}


def _coder(rank_lines: bytes, pattern: str) -> BytePairCoder:
    """This process's coder for a vocabulary, made once."""
    key = (hash(rank_lines), pattern)
    if key not in _coders:
        _coders[key] = BytePairCoder(rank_lines, pattern)
    return _coders[key]


def encode_texts(
    documents: DataFrame,
    rank_lines: bytes,
    *,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    decoded: bool = False,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Every row with ``token_ids`` (array of int) and, if asked for, ``decoded``: the bytes they stand for.

    Whole texts are encoded; NULL counts as empty and gives no ids. Columns of
    the same names are replaced, all others but those in ``drop`` stay, and
    repeated rows stay repeated. Nothing is shuffled.
    """

    def prepare():
        coder = _coder(rank_lines, pattern)

        def encoded(texts: list[str | None]) -> list[list]:
            ids = [coder.encode(text or "") for text in texts]
            back = [[coder.decode(each) for each in ids]] if decoded else []
            return [[np.asarray(each, np.int32) for each in ids], *back]

        return encoded

    new = "token_ids array<int>" + ", decoded binary" * decoded
    return add_columns(documents, text, new, prepare, drop=drop)
