"""SentencePiece encoding that keeps the source position of every piece.

A text is first normalised by the model's compiled character map: at each
position the longest mapped prefix is replaced, and every resulting character
remembers the source bytes it came from.  The normalised text is cut before
each run of word-start marks that follows another character; where the
vocabulary has no piece across such a cut, the parts can be segmented alone, so
each distinct part is segmented once per task and then looked up.  Piece
boundaries are finally projected through the alignment to source byte spans.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import read_corpus
from .words import utf8_slices

MARK = "▁"
PART = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+$")
MODEL = "piece_bpe_32k.model"
KNOWN_PARTS = 400_000


class CharacterMap:
    """Longest-prefix replacement by a compiled character map.

    The map is a 32-bit length, a double-array trie of that many bytes over
    UTF-8, and the zero-terminated replacements that the trie's values point to.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: bytes, start: int) -> tuple[int, str] | None:
        """Bytes of the longest mapped prefix of ``data[start:]`` and its replacement."""
        node, found = self._children(self.units[0]), None
        for i in range(start, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                text = self.units[node] & 0x7FFFFFFF
                found = i + 1 - start, self.texts[text:self.texts.index(0, text)].decode()
        return found

    def apply(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text and the source byte span of each of its characters."""
        data, at, out, begins, ends = text.encode(), 0, [], [], []
        while at < len(data):
            lead = data[at]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            n, new = self.longest(data, at) or (width, data[at:at + width].decode())
            out.append(new)
            begins += [at] * len(new)
            ends += [at + n] * len(new)
            at += n
        return "".join(out), np.array(begins, np.int32), np.array(ends, np.int32)


class PieceModel:
    """A SentencePiece model with byte fallback that encodes with source spans."""

    def __init__(self, serialized: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto.FromString(serialized)
        if not model.trainer_spec.byte_fallback:
            raise ValueError("the model needs byte fallback")
        rules = model.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.squeeze, self.prefix = rules.remove_extra_whitespaces, rules.add_dummy_prefix
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        # Normalisation happens here, so the segmenter takes its input as it is.
        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())

        self.parts_alone = not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in model.pieces)
        # Characters that a piece moves on; a byte piece does so on a character's first byte.
        self.steps = np.array([
            int(int(p.piece[3:5], 16) & 0xC0 != 0x80) if p.type == p.BYTE else len(p.piece)
            for p in model.pieces], np.int32)
        self.is_byte = np.array([p.type == p.BYTE for p in model.pieces])
        self._forget()

    def _forget(self) -> None:
        self.known, self.sizes = {}, np.zeros(1 << 16, np.int32)
        self.at, self.lengths = (np.zeros(1 << 16, np.int64) for _ in range(2))
        self.ids, self.begins, self.ends = (np.zeros(1 << 18, np.int32) for _ in range(3))
        self.used = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The text as it is segmented, with each character's source byte span."""
        if self.map:
            text, begins, ends = self.map.apply(text)
        else:
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
            ends = np.cumsum(widths, dtype=np.int32)
            begins = ends - widths.astype(np.int32)
        if self.squeeze:
            space = np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32
            keep = ~(space & np.concatenate([[True], space[:-1]])[:len(space)])
            if len(keep) and space[-1]:
                keep[np.flatnonzero(keep)[-1:]] &= ~space[np.flatnonzero(keep)[-1:]]
            text = "".join(c for c, k in zip(text, keep.tolist(), strict=True) if k)
            begins, ends = begins[keep], ends[keep]
        if self.prefix and text:
            text = " " + text
            begins, ends = (np.concatenate([begins[:1], x]) for x in (begins, ends))
            ends[0] = begins[0]
        return text.replace(" ", MARK), begins, ends

    def _find(self, parts: list[str]) -> np.ndarray:
        """Numbers of the known parts, -1 for others."""
        return np.fromiter(map(self.known.get, parts, repeat(-1)), np.int64, len(parts))

    def _learn(self, parts: list[str]) -> None:
        """Segment parts that have not been seen, and keep their pieces."""
        found = self.segmenter.encode([p.replace(MARK, " ") for p in parts])
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        ends = np.cumsum(self.steps[ids], dtype=np.int32)
        begins = ends - np.where(self.is_byte[ids], 1, self.steps[ids])
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        at = np.cumsum(sizes, dtype=np.int64) - sizes
        base = np.repeat(np.concatenate([[0], ends])[at], sizes).astype(np.int32)
        for name, new, start in (("ids", ids, self.used), ("begins", begins - base, self.used),
                                 ("ends", ends - base, self.used), ("sizes", sizes, len(self.known)),
                                 ("lengths", lengths, len(self.known)),
                                 ("at", at + self.used, len(self.known))):
            old = getattr(self, name)
            if start + len(new) > len(old):
                old = np.concatenate([old, np.zeros(start + len(new), old.dtype)])
                setattr(self, name, old)
            old[start:start + len(new)] = new
        self.used += len(ids)
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all texts, first piece of each text, and source byte spans."""
        normal = [self.normalise(t) for t in texts]
        cut = PART.findall if self.parts_alone else (lambda text: [text] if text else [])
        parts = [cut(text) for text, _, _ in normal]
        every = list(chain.from_iterable(parts))
        index = self._find(every)
        missing = np.flatnonzero(index < 0)
        if len(missing):
            unseen = {every[i] for i in missing.tolist()}
            if len(self.known) + len(unseen) > KNOWN_PARTS:
                self._forget()
                unseen, missing = set(every), slice(None)
            self._learn(list(unseen))
            index[missing] = self._find([every[i] for i in missing.tolist()]
                                        if isinstance(missing, np.ndarray) else every)
        sizes = self.sizes[index]
        firsts = np.cumsum(sizes, dtype=np.int64) - sizes
        place = np.repeat(self.at[index] - firsts, sizes) + np.arange(int(sizes.sum()))
        lengths = self.lengths[index]
        shift = np.repeat(np.cumsum(lengths) - lengths, sizes)
        begins, ends = (np.concatenate([*(n[k] for n in normal), np.zeros(0, np.int32)])
                        for k in (1, 2))
        rows = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])
        bounds = np.append(firsts, len(place))[rows]
        return (self.ids[place], bounds, begins[self.begins[place] + shift],
                ends[self.ends[place] + shift - 1])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids."""
        flat = ids.tolist()
        return self.decoder.decode([flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)])


@lru_cache(maxsize=1)
def load_model(name: str) -> PieceModel:
    """The model file that Spark has sent to this executor, loaded once per process."""
    with open(SparkFiles.get(name), "rb") as file:
        return PieceModel(file.read())


def encode(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """``docs`` with ids, begins and ends: its text's pieces and their source byte spans.

    Sampling and begin or end ids are not used.  A null or empty text has no
    pieces.  A piece made of bytes spans its whole source character, and the
    added word start before a text an empty span.  With ``decode`` the column
    decoded holds the text that the ids stand for.  Input columns with the
    added names are replaced.  Each text is encoded whole and alone, so
    repeated rows get equal results.
    """
    docs = docs.drop("ids", "begins", "ends", "decoded")
    docs.sparkSession.sparkContext.addFile(model_path)
    name, text = os.path.basename(model_path), docs.columns.index("text")
    lists = pa.list_(pa.int32())

    def run(batches):
        model = load_model(name)
        for batch in batches:
            for row, data, bounds in utf8_slices(batch.column(text)):
                texts = [data[a:b].tobytes().decode()
                         for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                ids, firsts, begins, ends = model.encode(texts)
                offsets = pa.array(firsts, pa.int32())
                new = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())).cast(lists)
                       for x in (ids, begins, ends)]
                if decode:
                    new.append(pa.array(model.decode(ids, firsts), pa.string()))
                columns = [c.slice(row, len(texts)) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, *new], schema.names)

    added = "ids array<int>, begins array<int>, ends array<int>" + ", decoded string" * decode
    schema = docs.limit(0).select("*", *(F.lit(None).cast(t).alias(n) for n, t in (
        x.split(" ") for x in added.split(", ")))).schema
    return docs.mapInArrow(run, schema)


def encoded_documents(spark, data_dir, model_path=None):
    """Digests of every document's piece ids and of the text decoded from them."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, model_path, decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("ends"), F.lit(0)).cast("long").alias("n_bytes"))


def encode_corpus(spark, docs, data_dir):
    """``docs`` with their piece ids and source spans, ready for training."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
