"""Byte-level BPE as a streaming transducer with bounded lookahead, and its inverse.

A text passes through a buffer of bounded size. Tokens leave it once as many bytes have
followed them as the merge list can ever look ahead, since nothing further on can change
them then. Decoding feeds the tokens' bytes to an incremental UTF-8 decoder, which holds
back unfinished characters.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from engagekit.llm.rows import slices, values_of

#: Split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What that pattern splits off as one piece, and the bytes that can start it.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
CONTRACTION_STARTS = frozenset(c[:2] for c in CONTRACTIONS)
#: Characters that the buffer holds beside the lookahead, and ids decoded at a time.
STEP, DECODED = 1 << 12, 1 << 16


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes follow in order
    from U+0100.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that can decide whether the token stands.

    A merge of a and b can only be upset from the right if a piece at the end of b
    merges with what follows, and earlier in the list. That merge can be upset in the
    same way by a still earlier one. The longest such chain bounds the lookahead.
    """
    longest: dict[bytes, int] = {}
    bound = 0
    for left, right in merges:
        reach = len(right) + max(longest.get(right[i:], 0) for i in range(len(right)))
        longest[left] = max(longest.get(left, 0), reach)
        bound = max(bound, reach)
    return bound


class Transducer:
    """Encoder and decoder for one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {bytes(letters[c] for c in token): i
               for token, i in spec["model"]["vocab"].items() if token not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        merges = [tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs]
        made = [ids[left + right] for left, right in merges]
        if made != sorted(made) or not ids.keys() >= {*CONTRACTIONS}:
            raise ValueError(f"{path}: ids don't follow the merge list, or contractions are no tokens")
        self.bytes_of = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in special.items())]:
            self.bytes_of[i] = token
        self.special, self.merges, self.ids = special, merges, ids

    @cached_property
    def tokens(self) -> tuple[tiktoken.Encoding, np.ndarray, int]:
        """What only encoding needs: the merger, the tokens' lengths and the lookahead.

        A special token or a character may be cut off at the buffer's end, so they add to
        what the merges need.
        """
        lookahead = sufficient_lookahead(self.merges) + max([0, *(len(t.encode()) for t in self.special)]) + 4
        merger = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=self.ids, special_tokens=self.special)
        del self.merges, self.ids
        return merger, np.array([len(t) for t in self.bytes_of]), lookahead

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Ids of the text, in arrays of bounded size, as soon as they are settled."""
        merger, lengths, lookahead = self.tokens
        at = 0
        while at < len(text):
            held = text[at:at + STEP + lookahead]
            ids = merger.encode_to_numpy(held, allowed_special="all")
            if at + len(held) == len(text):
                yield ids
                return
            ends, buffer = np.cumsum(lengths[ids]), held.encode()
            settled = int(np.searchsorted(ends, len(buffer) - lookahead, "right"))
            while not self.can_start(buffer, ends[settled - 1]):
                settled -= 1
            yield ids[:settled]
            at += len(buffer[:ends[settled - 1]].decode())

    @staticmethod
    def can_start(buffer: bytes, at: int) -> bool:
        """Whether the rest is split as before if it starts here: not inside a character, nor
        where an apostrophe that closes a run of marks would open a contraction."""
        return buffer[at] & 0xC0 != 0x80 and (
            buffer[at:at + 2] not in CONTRACTION_STARTS or buffer[at - 1:at].isalnum())

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of the ids, piece by piece; bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for at in range(0, len(ids), DECODED):
            yield decoder.decode(b"".join(map(self.bytes_of.__getitem__, ids[at:at + DECODED])))
        yield decoder.decode(b"", final=True)


@cache
def transducer(path: str) -> Transducer:
    """One transducer for each vocabulary file and worker process."""
    return Transducer(path)


def encode_all(machine: Transducer, texts: list[bytes | None]) -> list[np.ndarray]:
    """One id array per text; null is encoded as the empty text."""
    empty = np.zeros(0, np.uint32)
    return [np.concatenate([empty, *machine.encode((text or b"").decode())]) for text in texts]


def id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in place of it.

    The text that the ids decode to goes to ``decoded``, if named. That takes half the
    Python workers of a call to ``decode`` on the result.

    Ids are those of the tokenizers library for the same vocabulary file, with special
    tokens recognised in the text and none added. Null and empty texts have no ids.
    """
    rest = [c for c in docs.columns if c not in (text, ids, decoded)]
    added = [ids, decoded] if decoded else [ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(vocabulary)
        for batch in slices(batches):
            found = encode_all(machine, values_of(batch.column(len(rest))))
            new = [id_lists(found)]
            if decoded:
                new.append(pa.array(["".join(machine.decode(own.tolist())) for own in found], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*rest, *added])

    source = docs.select(*[f"`{c}`" for c in rest], f"`{text}`")
    types = [ArrayType(IntegerType()), StringType()]
    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], *map(StructField, added, types)]))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that the token ids in ``ids`` stand for; null has the empty text."""
    names = [*(c for c in docs.columns if c != text), text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(vocabulary)
        for batch in slices(batches):
            texts = ["".join(machine.decode(row.values.to_pylist() if row.is_valid else ()))
                     for row in batch.column(names.index(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    source = docs.select(*[f"`{c}`" for c in names[:-1]])
    return source.mapInArrow(run, StructType([*source.schema.fields, StructField(text, StringType())]))
