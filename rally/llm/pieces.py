"""SentencePiece encoding that knows which source bytes each piece covers.

A text is first normalised the way the model prescribes: the compiled character map of the model is searched for the
longest entry at each place, and the place each output byte came from is recorded.  The normalised text is then
encoded, and the length of each piece leads back through that record to a span of the original bytes.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rally.llm.tables import documents_of
from rally.llm.text import slices

WORDS_KEPT = 300_000
SPACE_MARK = "▁"
WORD = re.compile(" +[^ ]*").findall


class CharacterMap:
    """A compiled character map: a double-array trie over source bytes, then zero-ended replacements.

    Each 32-bit trie unit holds a label in its low byte, a flag for an entry that ends here in bit 8, and the distance to
    its children from bit 10 on (times 256 if bit 9 is set); the unit after an end holds the replacement's place.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = memoryview(compiled)[4 : 4 + size].cast("I") if size else None
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << (8 if unit & 0x200 else 0)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        if self.units is None:
            return None
        found, place = None, self._children(self.units[0])
        for end in range(at, len(text)):
            place ^= text[end]
            unit = self.units[place]
            if unit & 0x800000FF != text[end]:
                break
            place ^= self._children(unit)
            if unit & 0x100:
                found = end + 1 - at, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        length, where = found
        return length, self.replacements[where : self.replacements.index(b"\0", where)]


class Encoder:
    """Encodes texts with a SentencePiece model; gives ids and the end of each piece in source bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.library = SentencePieceProcessor(model_proto=model)
        kinds = proto.SentencePiece
        # bytes that a piece covers in the normalised text; an unknown piece may cover any number
        self.width = np.array(
            [1 if p.type == kinds.BYTE else -1 if p.type == kinds.UNKNOWN else len(p.piece.replace(SPACE_MARK, " ").encode()) for p in proto.pieces], np.int32
        )
        self.marks = np.array([0 if p.type == kinds.UNKNOWN else p.piece.count(SPACE_MARK) for p in proto.pieces], np.int32)
        # a word can be encoded alone if every space opens a word and the library puts one before it
        inner = any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in proto.pieces)
        self.by_word = self.rules.add_dummy_prefix and not inner and not proto.trainer_spec.treat_whitespace_as_suffix
        self.space = np.array([self.library.piece_to_id(SPACE_MARK)], np.int32).tobytes()
        self.known: dict[str, bytes] = {}

    def normalise(self, text: bytes) -> tuple[str, np.ndarray | None]:
        """The text by the character map and the white-space rules of the model, with plain spaces.

        The second value has the source byte of each byte of the result, and of its end; it is missing if the result
        is the source itself, or the source after one more space.
        """
        if self.map.units is None and not self.rules.remove_extra_whitespaces:
            return " " * bool(self.rules.add_dummy_prefix and text) + text.decode(), None
        out, source, at = bytearray(), [], 0
        squeeze = self.rules.remove_extra_whitespaces
        while at < len(text):
            entry = self.map.longest(text, at)
            if entry is None:
                first = text[at]
                length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                entry = length, text[at : at + length]
            length, new = entry
            for byte in new:
                if squeeze and byte == 0x20 and (not out or out[-1] == 0x20):
                    continue
                out.append(byte)
                source.append(at)
            at += length
        while squeeze and (end := next((x for x in (b" ", SPACE_MARK.encode()) if out.endswith(x)), b"")):
            at = source[-len(end)]
            del out[-len(end) :], source[-len(end) :]
        if self.rules.add_dummy_prefix and out:
            out[:0], source[:0] = b" ", source[:1]
        return out.decode(), np.array([*source, at], np.int64)

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of stretches of normalised text; each begins with the space that the library adds by itself."""
        order = [*words]
        found = self.library.encode([w[1:] if self.by_word else w for w in order], num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        ends = [4 * e for e in accumulate(map(len, found))]
        return dict(zip(order, (ids[a:b] for a, b in zip([0, *ends], ends))))

    def _ends(self, ids: np.ndarray, plain: str) -> np.ndarray:
        """Where each piece ends in the bytes of the normalised text."""
        width = self.width[ids]
        marked = SPACE_MARK in plain
        if marked:  # the library writes spaces as this mark too, so count as if they were as long
            width = width + 2 * self.marks[ids]
        if (width < 0).any():
            pieces = self.library.encode(plain[1:] if self.rules.add_dummy_prefix else plain, out_type="immutable_proto").pieces
            for i in np.flatnonzero(width < 0):
                surface = pieces[int(i)].surface
                width[i] = len((surface.replace(" ", SPACE_MARK) if marked else surface).encode())
        ends = np.cumsum(width)
        if marked:
            longer = np.cumsum(np.where(np.frombuffer(plain.encode(), np.uint8) == 0x20, 3, 1))
            ends = np.searchsorted(longer, ends, side="right")
        return ends

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and where in its bytes each piece ends; a piece begins where the one before it ends."""
        normal = [self.normalise(t) for t in texts]
        # a space mark in the text itself counts as a space, so such texts are encoded whole
        split = [[] if SPACE_MARK in plain else WORD(plain) if self.by_word else [plain] if plain else [] for plain, _ in normal]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self.known |= self._learn(set(chain.from_iterable(split)).difference(self.known))
        if self.by_word:
            self.known[" "] = self.space  # at the end of a text; the library would find nothing after the space it adds
        out = []
        for (plain, source), words in zip(normal, split):
            if SPACE_MARK in plain:
                ids = np.array(self.library.encode(plain[1:] if self.rules.add_dummy_prefix else plain), np.int32)
            else:
                ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
            ends = self._ends(ids, plain)
            if source is None:
                ends = np.maximum(ends - bool(self.rules.add_dummy_prefix), 0)
            else:
                ends = source[ends]
            out.append((ids, ends))
        return out


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text: ``doc_id``, ``ids``, ``ends`` (byte position where each piece ends) and ``decoded``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``model`` holds a SentencePiece model file.
    ``ids`` are those that the library gives without begin or end ids, ``decoded`` is what it makes of them.  A null
    text counts as empty and has no ids; repeated rows come back as often as they came.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in slices(batches, "text"):
            found = encoder.encode([t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()])
            offsets = pa.array(np.r_[0, np.cumsum([len(ids) for ids, _ in found])].astype(np.int32))
            ids, ends = (np.concatenate([f[k] for f in found]).astype(np.int32) for k in (0, 1))
            decoded = encoder.library.decode([i.tolist() for i, _ in found], num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(ends)), pa.array(decoded, pa.string())],
                names=["doc_id", "ids", "ends", "decoded"],
            )

    return documents_of(docs).mapInArrow(run, "doc_id long, ids array<int>, ends array<int>, decoded string")
