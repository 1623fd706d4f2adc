"""Encoding of texts with a SentencePiece model, keeping where each piece comes from.

A text is first normalised with the model's compiled character map, which
replaces the longest known prefix at each place; the source position of every
normalised byte is kept. No piece of the supported models continues over a
space, so each distinct word of a batch is segmented once, and the lengths of
its pieces lead back to byte spans of the original text.
"""

from __future__ import annotations

import itertools
import os
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from tillguard.llm.words import slices, span_hashes
from tillguard.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: The sign that stands for a space inside pieces, U+2581.
SPACE = "▁".encode()
#: Bytes of text whose distinct words are segmented together.
BATCH_BYTES = 1 << 20


class CharacterMap:
    """The character map compiled into a model: a double-array trie and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, np.uint32, size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that begins at this place, if any."""
        if not self.units:
            return None
        found, node = None, 0
        unit = self.units[0]
        node ^= _offset(unit)
        for place in range(at, len(text)):
            node ^= text[place]
            unit = self.units[node]
            if unit & 0x800000FF != text[place]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = (place + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)])
        return found

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text with the longest entries replaced, and for each byte, and the end, its source position.

        The sign for a space becomes one, as the model does not tell them apart.
        """
        if not self.units and SPACE not in text:
            return text, np.arange(len(text) + 1)
        out, source, at = [], [], 0
        while at < len(text):
            size = 1 if text[at] < 0x80 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
            size, new = self.longest_prefix(text, at) or (size, text[at : at + size])
            new = new.replace(SPACE, b" ")
            out.append(new)
            source += [at] * len(new)
            at += size
        return b"".join(out), np.array([*source, len(text)])


def _offset(unit: int) -> int:
    """Where a trie node's children lie, relative to it."""
    return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceModel:
    """A SentencePiece model read from its bytes."""

    def __init__(self, model: bytes):
        self.processor = spm.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if not spec.add_dummy_prefix or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("the model must add a space in front and keep all others")
        self.characters = CharacterMap(spec.precompiled_charsmap)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        surface = []
        for piece in proto.pieces:
            text = piece.piece.encode()
            if SPACE in text.lstrip(SPACE):
                raise ValueError("a piece must not continue over a space")
            if piece.type == kind.BYTE:
                text = bytes([int(piece.piece[3:5], 16)])
            elif piece.type == kind.CONTROL:
                text = b""
            elif piece.type == kind.UNKNOWN:
                text = proto.trainer_spec.unk_surface.encode()
            surface.append(text.replace(SPACE, b" "))
        self.bytes = np.frombuffer(b"".join(surface), np.uint8)
        self.size = np.array([len(text) for text in surface])
        self.start = np.cumsum(self.size) - self.size
        self.begin, self.end = self.processor.bos_id(), self.processor.eos_id()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the source byte at which each begins, and where the ids of each text begin.

        A begin and an end id surround each text.
        """
        raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        normal, sources = zip(*map(self.characters.normalise, raw), strict=True) if raw else ((), ())
        data = np.frombuffer(b"".join(normal), np.uint8)
        edges = np.cumsum([0, *map(len, normal)])

        # A segment is a word with the spaces before it. Its first space is the
        # one that the model puts in front of whatever it segments.
        space = data == 0x20
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        whole = np.unique(edges[:-1][np.diff(edges) > 0])
        opens[whole] = True
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(data)) if len(begin) else begin
        inner = begin + ~np.isin(begin, whole)
        _, one, which = np.unique(span_hashes(data, inner, end), return_index=True, return_inverse=True)
        body = data.tobytes()
        words = [body[a:b].decode() for a, b in zip(inner[one].tolist(), end[one].tolist(), strict=True)]
        lists = self.processor.encode(words, num_threads=1) if words else []
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter(itertools.chain.from_iterable(lists), np.int64, int(sizes.sum()))

        count = sizes[which]
        segment = np.repeat(np.arange(len(begin)), count)
        within = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
        ids = flat[(np.cumsum(sizes) - sizes)[which][segment] + within]
        width = self.size[ids]
        passed = np.cumsum(width) - width
        opening = np.cumsum(count) - count
        place = inner[segment] - 1 + passed - passed[opening[segment]] if len(ids) else passed
        text = np.searchsorted(edges, begin, side="right")[segment] - 1
        place = np.maximum(place, edges[text])

        bases = np.cumsum([0, *map(len, sources)])
        all_sources = np.concatenate(sources) if sources else np.empty(0, np.int64)
        first = np.searchsorted(text, np.arange(len(raw) + 1)) + 2 * np.arange(len(raw) + 1)
        out_ids = np.full(int(first[-1]), self.end, np.uint32)
        starts = np.zeros(len(out_ids), np.uint32)
        out_ids[first[:-1]] = self.begin
        starts[first[1:] - 1] = [len(text) for text in raw]
        at = np.arange(len(ids)) + 2 * text + 1
        out_ids[at] = ids
        starts[at] = all_sources[bases[text] + place - edges[text]]
        return out_ids, starts, first

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The text of each list of ids, without the space that encoding puts in front."""
        size = self.size[ids]
        at = np.repeat(self.start[ids] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
        body = self.bytes[at].tobytes()
        edges = np.append(0, np.cumsum(size))[first].tolist()
        return [body[a + body.startswith(b" ", a, b) : b].decode(errors="replace") for a, b in itertools.pairwise(edges)]


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per text: its numbers as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(first) - 1,
        [None, pa.py_buffer((first * 4).astype(np.int64)), pa.py_buffer(values.astype("<u4"))]).cast(pa.binary())


def encode_texts(docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Every text as ids of a SentencePiece model, with the place each piece comes from.

    ``docs`` needs ``text``; its columns in ``keep`` are returned inside the struct
    ``row``, so they cannot clash. Returns ``row``, ``n_tokens``, ``ids`` and ``starts``:
    the ids, with a begin and an end id, and the byte of the UTF-8 text at which each
    begins; a piece ends where the next begins. Both are packed as little-endian
    unsigned 32-bit integers. A null text counts as empty and has the two ids
    around it only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(shared.value)
        for batch in batches:
            for part in slices(batch, size=BATCH_BYTES):
                ids, starts, first = pieces.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(np.diff(first)), _packed(ids, first), _packed(starts, first)],
                    ["row", "n_tokens", "ids", "starts"])

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    schema = StructType([rows.schema["row"], *StructType.fromDDL("n_tokens long, ids binary, starts binary")])
    return rows.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``row``, ``n_tokens``, ``ids``) with the ``text`` that its ids stand for; null ids give ''."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(shared.value)
        for batch in batches:
            for part in slices(batch, "ids", BATCH_BYTES):
                packed = [ids or b"" for ids in part.column("ids").to_pylist()]
                first = np.cumsum([0, *map(len, packed)]) // 4
                texts = pieces.decode(np.frombuffer(b"".join(packed), "<u4"), first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    rows = encoded.select("row", "n_tokens", "ids")
    return rows.mapInArrow(decode, StructType([*rows.schema, *StructType.fromDDL("text string")]))


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A model's bytes, from the folder of tokenizers; by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` encoded and decoded again: number of ids, and digests of ids and text."""
    model = read_model()
    encoded = encode_texts(read_table(spark, base_dir, "documents"), model)
    return decode_texts(encoded, model).select(
        "row.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
