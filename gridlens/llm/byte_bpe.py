"""Byte-level BPE encoding and decoding of whole texts.

The merges of a rank file are compiled into a finite-state transducer over the
bytes of one word.  Its states are worked out only when a text first reaches
them.  A state holds what the rest of the word can still depend on: the bytes
not yet written and, for every place where a later token may start, the token
that ends there.  A token is written as soon as all open readings share it, so
the look-ahead is bounded by the longest token and memory does not grow with
the length of a word.

Decoding is a second small transducer: it maps (bytes of an unfinished
character, token id) to (text, bytes still unfinished), so ids can arrive in
any slices and a character split over tokens comes out whole.

Ids travel as little-endian unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
import gc
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from gridlens.llm.shared import in_small_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: White space as Unicode defines it; Python's own class also holds four control characters.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
#: Words and states remembered by one Python worker; beyond this they are forgotten and worked out again.
#: Words are forgotten by halves, so that those in use stay.
REMEMBERED_WORDS = 300_000
REMEMBERED_STATES = 200_000
#: Longer texts are split word by word instead of all at once.
LONG_TEXT = 1_000_000
NO_MERGE = 1 << 40


def default_ranks() -> str:
    """Path of the rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _ranges(kind: str, stop: int) -> str:
    """Regular-expression ranges of all characters below ``stop`` in a Unicode main category."""
    found, start = [], None
    for code in range(stop + 1):
        inside = code < stop and unicodedata.category(chr(code))[0] == kind
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            found.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(found)


@lru_cache(maxsize=2)
def split_pattern(stop: int = 0x110000) -> re.Pattern:
    """The pattern that splits a text into words before merging.

    Contractions, then letters, digits or other signs with one leading space,
    then white space.  With ``stop`` 0x10000 it is only valid for texts without
    characters beyond it, and matches several times faster.
    """
    letters, digits = _ranges("L", stop), _ranges("N", stop)
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{digits}]+| ?[^{WHITE_SPACE}{letters}{digits}]+"
        f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
    )


BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")


def words(text: str) -> Iterable[str]:
    """The words of a text, in order; joined they give the text back."""
    pattern = split_pattern(0x110000 if BEYOND_BASIC_PLANE.search(text) else 0x10000)
    if len(text) < LONG_TEXT:
        return pattern.findall(text)
    return (match.group() for match in pattern.finditer(text))


class Encoder(dict):
    """Maps a word to its packed ids; unknown words run through the transducer.

    A token's rank must be above the ranks of its parts, as training yields them.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.size_of = {rank: len(token) for token, rank in ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        self.older_words: dict[str, bytes] = {}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.known_edges: dict[int, tuple[list, list]] = {}
        self.forget_states()

    def __missing__(self, word: str) -> bytes:
        packed = self.older_words.get(word)
        if packed is None:
            packed = self.ids_of(word.encode("utf-8", "replace"))
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS // 2:
                self.older_words = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, words(text)))

    def ids_of(self, word: bytes) -> bytes:
        """Run the transducer over one word; returns its packed ids."""
        if word in self.ranks:
            return self.packed[self.ranks[word]]
        state, out = self.start, []
        for byte in word:
            state, written = self.moves.get(state << 8 | byte) or self.add_move(state, byte)
            if written:
                out.append(written)
        _, pending, ends, _ = self.states[state]
        out.append(self.pack(self.path(ends, len(pending))))
        return b"".join(out)

    def pack(self, tokens: Iterable[int]) -> bytes:
        return b"".join([self.packed[token] for token in tokens])

    # A state is (token before, unwritten bytes, for each place in them the token that ends there or None,
    # places from which the bytes so far open a longer token).

    def forget_states(self) -> None:
        self.number: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: dict[int, tuple[int, bytes]] = {}
        self.neighbours: dict[tuple[int | None, int], bool] = {}
        self.start = self.number_of((None, b"", (), ()))

    def number_of(self, state: tuple) -> int:
        number = self.number.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def add_move(self, origin: int, byte: int) -> tuple[int, bytes]:
        """Work out where ``byte`` leads from a state and which tokens it settles."""
        before, pending, ends, opened = self.states[origin]
        pending += bytes((byte,))
        size = len(pending)
        size_of, rank_of, openings, still_open, ended = self.size_of, self.ranks.get, self.openings, [], None
        for at in (*opened, size - 1):
            part = pending[at:]
            if part in openings:
                still_open.append(at)
            # exactly one token ends here that merging would leave beside the token before it
            if ended is None and (token := rank_of(part)) is not None:
                pair = (ends[at - 1] if at else before, token)
                beside = self.neighbours.get(pair)
                if beside is None:
                    beside = self.neighbours[pair] = self.can_follow(*pair)
                if beside:
                    ended = token
        ends += (ended,)
        # A later token starts at the end or where the bytes up to here open some token. Follow the
        # borders (bits of a whole number) back from all these places until they meet.
        borders = 1 << size
        for at in still_open:
            borders |= 1 << at
        live = borders
        while borders & (borders - 1):
            last = borders.bit_length() - 1
            back = 1 << (last - size_of[ends[last - 1]])
            borders = borders ^ (1 << last) | back
            live |= back
        cut = borders.bit_length() - 1
        # The token before matters only to a token that may yet start at the first unwritten byte.
        following = (
            (ends[cut - 1] if cut else before) if cut == size or cut in still_open else None,
            pending[cut:],
            tuple([ends[at - 1] if live >> at & 1 else None for at in range(cut + 1, size + 1)]),
            tuple([at - cut for at in still_open]),
        )
        written = self.pack(self.path(ends, cut)) if cut else b""
        if len(self.states) >= REMEMBERED_STATES:
            self.forget_states()
            return self.number_of(following), written
        self.moves[origin << 8 | byte] = move = (self.number_of(following), written)
        return move

    def path(self, ends: tuple, at: int) -> tuple[int, ...]:
        """Tokens of the first ``at`` unwritten bytes."""
        tokens: list[int] = []
        while at:
            tokens.append(ends[at - 1])
            at -= self.size_of[tokens[-1]]
        return tuple(tokens[::-1])

    def can_follow(self, left: int | None, right: int) -> bool:
        """Whether merging leaves the two tokens as they are when they stand side by side.

        It does unless two parts that meet at the border merge before both have
        gone into larger parts of their own tokens.  Of equal ranks the left one
        merges first.
        """
        if left is None:
            return True
        rank_of = self.ranks.get
        starts = self.edges(right)[0]
        for tail, tail_gone in self.edges(left)[1]:
            for head, head_gone in starts:
                rank = rank_of(tail + head)
                if rank is not None and rank < tail_gone and rank <= head_gone:
                    return False
        return True

    def edges(self, token: int) -> tuple[list, list]:
        """Parts that stand at the start and at the end of a token while it is merged.

        Each comes with the rank of the merge that takes it into a larger part.
        """
        if token not in self.known_edges:
            whole = self.bytes_of[token]
            starts, ends = [(whole, NO_MERGE)], [(whole, NO_MERGE)]
            if len(whole) > 1:
                first, last = self.last_merge(whole)
                starts += [(part, min(gone, token)) for part, gone in self.edges(self.ranks[first])[0]]
                ends += [(part, min(gone, token)) for part, gone in self.edges(self.ranks[last])[1]]
            self.known_edges[token] = (starts, ends)
        return self.known_edges[token]

    def last_merge(self, token: bytes) -> list[bytes]:
        """The two parts whose merge completes a token: lowest rank first, then from the left."""
        parts = [token[at : at + 1] for at in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


def _allowed(lead: int, place: int) -> tuple[int, int]:
    """Lowest and highest byte that may stand at ``place`` after a lead byte in UTF-8."""
    narrow = {0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F), 0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}
    return narrow.get(lead, (0x80, 0xBF)) if place == 1 else (0x80, 0xBF)


def _length(lead: int) -> int:
    """Bytes of the character that a lead byte opens; 0 if it opens none."""
    return 1 if lead < 0x80 else 2 if 0xC2 <= lead < 0xE0 else 3 if 0xE0 <= lead < 0xF0 else 4 if 0xF0 <= lead < 0xF5 else 0


def next_characters(pending: bytes, more: bytes) -> tuple[str, bytes]:
    """Advance the UTF-8 state machine: the text completed by ``more`` and the bytes left open.

    Bytes that cannot belong to a character become U+FFFD.
    """
    out: list[str] = []
    for byte in more:
        if pending:
            low, high = _allowed(pending[0], len(pending))
            if low <= byte <= high:
                pending += bytes([byte])
                if len(pending) == _length(pending[0]):
                    out.append(pending.decode())
                    pending = b""
                continue
            out.append("�")
            pending = b""
        if byte < 0x80:
            out.append(chr(byte))
        elif _length(byte):
            pending = bytes([byte])
        else:
            out.append("�")
    return "".join(out), pending


class Decoder(dict):
    """Maps (unfinished bytes, id) to (text, unfinished bytes), worked out on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def __missing__(self, key: tuple[bytes, int]) -> tuple[str, bytes]:
        pending, token = key
        self[key] = move = next_characters(pending, self.bytes_of[token])
        return move

    def stream(self, slices: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids that arrive in slices."""
        pending = b""
        for packed in slices:
            out = []
            for token in np.frombuffer(packed, "<u4").tolist():
                text, pending = self[pending, token]
                out.append(text)
            yield "".join(out)
        if pending:
            yield "�"


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def token_library(path: str):
    """The tokenizer library's encoder for a rank file, for jobs that only need ids."""
    import tiktoken

    # the split pattern published with the rank file
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(_ranks(path))


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    return Decoder(_ranks(path))


def encoded(texts: pa.Array, path: str) -> pa.Array:
    """Packed ids of each text; null texts have none."""
    turn = encoder(path).encode
    gc.disable()  # encoding leaves no cycles, and each collection would walk all remembered states
    try:
        return pa.array((turn(value.as_py() or "") for value in texts), pa.binary())
    finally:
        gc.enable()


def decoded(packed: pa.Array, path: str) -> pa.Array:
    """Text of each value of packed ids; null ids count as none."""
    stream, step = decoder(path).stream, 4 * 65_536
    values = (value.as_py() or b"" for value in packed)
    return pa.array(("".join(stream(v[at : at + step] for at in range(0, len(v), step))) for v in values), pa.string())


def encode_column(text: Column, ranks_file: str | None = None) -> Column:
    """Packed ids of a text column; null and empty texts have none (an empty binary)."""
    path = ranks_file or default_ranks()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return encoded(texts, path)

    return encode(text)


def decode_column(ids: Column, ranks_file: str | None = None) -> Column:
    """Text of a column of packed ids; null ids count as none."""
    path = ranks_file or default_ranks()

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return decoded(packed, path)

    return decode(ids)


def round_trip_column(text: Column, ranks_file: str | None = None) -> Column:
    """A struct of a text's packed ``ids`` and the text that they decode to (``decoded``).

    Each task does both in one Python worker.  Two columns would take two workers
    a task, and each would come to remember words and states of its own.
    """
    path = ranks_file or default_ranks()

    @F.arrow_udf("ids binary, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoded(texts, path)
        return pa.StructArray.from_arrays([ids, decoded(ids, path)], ["ids", "decoded"])

    return round_trip(text)


def encoding_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the text they decode to.

    Repeated rows give repeated results; an empty table gives none; other columns are ignored.
    """
    both = in_small_batches(docs).select("doc_id", round_trip_column(F.col("text"), ranks_file).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again and report both digests."""
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"))
