"""Byte-pair encoding as a streaming transducer with a bounded lookahead.

How a text is cut into tokens up to some byte depends only on what precedes it
and on a bounded stretch behind it.  ``Codec.lookahead`` computes that bound
from the merge list.  The encoder therefore reads a window, emits the tokens that
end at least ``lookahead`` bytes before the window's end, and goes on behind
them: memory stays constant however long a run without a break is.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level tokenizer files.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A blank before a letter and behind anything but white space always starts a piece.
_BREAK = regex.compile(r"(?<=\P{White_Space}) (?=\p{L})")
_SLICE = 1 << 18
_ROWS = 64
#: Pieces whose tokens a worker remembers.
REMEMBERED = 1 << 19
_NO_MERGE = 1 << 62


def _byte_of_character() -> dict[str, int]:
    """Tokenizer files write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec(dict):
    """Encodes and decodes with a byte-level BPE tokenizer file, given as JSON text.

    As a mapping it holds the packed token ids of the pieces met so far.  Ids
    are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        model = json.loads(tokenizer_json)
        byte_of = _byte_of_character()
        ids = model["model"]["vocab"]
        self.bytes_of = [b""] * (1 + max([*ids.values(), *(t["id"] for t in model["added_tokens"])]))
        for token, i in ids.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.byte_ids = [ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        #: (left id, right id) -> rank, then merged id in the low 32 bits
        self.merges = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((ids[a], ids[b]), rank << 32 | ids[a + b])
        self.longest = max(map(len, self.bytes_of))
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """How many bytes behind a token can still change it.

        A merge of ``a`` and ``b`` is certain once it is certain that ``b`` forms
        and that no earlier merge joins ``b`` with what follows.  Both depend on
        earlier merges only, so one pass in merge order gives the bound.
        """
        forms: dict[int, int] = {}
        taken: dict[int, int] = {}
        for (a, b), found in sorted(self.merges.items(), key=lambda x: x[1]):
            merged = found & 0xFFFFFFFF
            needs = max(forms.get(b, 0), taken.get(b, 0))
            forms[merged] = max(forms.get(merged, 0), needs)
            taken[a] = max(taken.get(a, 0), len(self.bytes_of[b]) + needs)
        return max([0, *forms.values(), *taken.values()])

    def merged(self, data: bytes) -> list[int]:
        """The tokens of one piece, by applying the earliest merge first."""
        ids = [self.byte_ids[b] for b in data]
        find = self.merges.get
        found = [find(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while found:
            first = min(found)
            if first == _NO_MERGE:
                break
            at = found.index(first)
            ids[at : at + 2] = [first & 0xFFFFFFFF]
            del found[at]
            if at:
                found[at - 1] = find((ids[at - 1], ids[at]), _NO_MERGE)
            if at < len(found):
                found[at] = find((ids[at], ids[at + 1]), _NO_MERGE)
        return ids

    def stream(self, data: bytes) -> Iterator[int]:
        """The tokens of one piece of any length, each as soon as it is certain."""
        step, at = max(self.longest, self.lookahead), 0
        while at < len(data):
            window = data[at : at + step + self.lookahead]
            last = at + len(window) == len(data)
            end = 0
            for token in self.merged(window):
                end += len(self.bytes_of[token])
                if end > step and not last:
                    end -= len(self.bytes_of[token])
                    break
                yield token
            at += end

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        if len(data) > self.lookahead + self.longest:
            return np.fromiter(self.stream(data), dtype="<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = np.array(self.merged(data), dtype="<u4").tobytes()
        return found

    def _plain(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            cut = _BREAK.search(text, at + _SLICE) if len(text) - at > _SLICE else None
            end = cut.start() if cut else len(text)
            yield b"".join(map(self.__getitem__, PIECES.findall(text, at, end)))
            at = end

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text.  Special tokens written in it get their own ids."""
        out, at = [], 0
        for found in self._special.finditer(text):
            out += self._plain(text[at : found.start()])
            out.append(np.array([self.special[found[0]]], dtype="<u4").tobytes())
            at = found.end()
        out += self._plain(text[at:] if at else text)
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        ids = np.frombuffer(packed, dtype="<u4")
        to_text = codecs.getincrementaldecoder("utf-8")("replace")
        out = []
        for at in range(0, len(ids), _SLICE):
            some = ids[at : at + _SLICE]
            out.append(to_text.decode(b"".join(map(self.bytes_of.__getitem__, some[some < len(self.bytes_of)].tolist()))))
        return "".join(out) + to_text.decode(b"", final=True)


@cache
def codec_of(tokenizer_json: str) -> Codec:
    """One codec for each worker and tokenizer."""
    return Codec(tokenizer_json)


def _shared(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """The tokenizer file (a few megabytes), read by the driver and sent to the workers."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def byte_pair_round_trip(df: DataFrame, tokenizer_path: str) -> Callable[[Column], Column]:
    """A column function that encodes texts and decodes the result in one pass.

    It gives ``token_ids`` (packed) and ``decoded`` (text).  A null text is
    encoded as an empty one.  Texts are worked on one by one and handed on in
    small slices.
    """
    shared = _shared(df, tokenizer_path)

    @F.arrow_udf("struct<token_ids: binary, decoded: string>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(shared.value)
        for batch in texts:
            for at in range(0, len(batch), _ROWS):
                ids = [codec.encode(text.as_py() or "") for text in batch.slice(at, _ROWS)]
                decoded = [codec.decode(x) for x in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["token_ids", "decoded"])
        codec.clear()  # the worker lives on, and other tasks need the memory

    return both.asNondeterministic()


def byte_pair_codec(df: DataFrame, tokenizer_path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode texts to packed ids, and packed ids to texts.

    A null text is encoded as an empty one, and null ids give an empty text.
    """
    shared = _shared(df, tokenizer_path)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(shared.value)
        for batch in texts:
            yield batch.map(lambda text: codec.encode(text or ""))

    @F.pandas_udf("string")
    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(shared.value)
        for batch in packed:
            yield batch.map(lambda ids: codec.decode(ids or b""))

    # Not repeated for each column that reads the result.
    return encode.asNondeterministic(), decode.asNondeterministic()
