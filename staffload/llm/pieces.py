"""SentencePiece ids of whole texts, and the texts that ids stand for.

A white-space marker starts a piece and never stands behind other characters in one, so
a text may be cut in front of its markers. Each task keeps a table of the distinct marked
words it has met: the library segments a word once, and the ids of a text are joined from
the table by the positions of its words. No text is ever cut short, and none is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.llm import arrays
from staffload.llm.subwords import Subwords
from staffload.llm.tables import read_table
from staffload.llm.token_files import tokenizer_file

#: Ids decoded at once; a longer text stands alone.
IDS = 1 << 18

_loaded: dict[str, MarkedWords] = {}


def load(path: str) -> MarkedWords:
    """This worker's encoder for a model file, which is installed beside the library on every worker."""
    if path not in _loaded:
        _loaded[path] = MarkedWords(path)
    return _loaded[path]


class MarkedWords(Subwords):
    """Encodes and decodes texts exactly as the model's library does, by a table of distinct marked words.

    The model must keep texts as they are (no normalisation, no white space removed) and put a
    marker before the first word; others are refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(k) for k in range(size)]
        if any("▁" in name.lstrip("▁") for name in names) or self.model.normalize(" ﬁ  a ") != "▁▁ﬁ▁▁a▁":
            raise ValueError(f"the pieces of {path} may cross white space, or its texts are normalised")
        self.marker, self.end = self.model.piece_to_id("▁"), self.model.eos_id()
        written = [self._written(k, name) for k, name in enumerate(names)]
        self.letters = np.frombuffer(b"".join(written), np.uint8)
        self.letters_at = np.concatenate(([0], np.cumsum([len(x) for x in written])))
        self.marked = np.array([name.startswith("▁") for name in names])
        self.reset()

    def _written(self, number: int, name: str) -> bytes:
        if self.model.is_byte(number):
            return bytes([int(name[3:5], 16)])
        if self.model.is_unknown(number):
            return b"\xff"  # no text has this byte, so ``decode`` leaves such ids to the library
        return b"" if self.model.is_control(number) else name.replace("▁", " ").encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start and end. Null and empty texts have none."""
        raw, at = arrays.raw_bytes(texts)
        some = np.diff(at) > 0
        if not some.any():
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        raw = np.insert(raw, at[:-1][some], 32)
        at = at + np.concatenate(([0], np.cumsum(some)))
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = (raw[1:] == 32) & (raw[:-1] != 32)
        # The marker may also be written out in a text; a run of markers and spaces stays together.
        written_out = (raw[:-3] == 0xE2) & (raw[1:-2] == 0x96) & (raw[2:-1] == 0x81)
        cut[3:-1] &= ~written_out
        cut[at] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        begin, length = self.find(raw, start, end)
        upto = np.concatenate(([0], np.cumsum(length, dtype=np.int64)))
        ids = self.pool[np.repeat(begin - upto[:-1], length) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(start, at)]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of marked words; the library adds the first marker itself."""
        made = self.model.encode([x[1:].decode() for x in pieces], num_threads=1)
        made = [ids or [self.marker] for ids in made]
        sizes = np.fromiter(map(len, made), np.int64, len(made))
        return np.fromiter((k for ids in made for k in ids), np.int32), np.cumsum(sizes) - sizes, sizes

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """The text of each range of ``ids``."""
        begin, length = self.letters_at[ids], np.diff(self.letters_at)[ids]
        # The marker before the first word isn't part of the text.
        heard = np.append(np.flatnonzero(length), len(ids))
        first = heard[np.searchsorted(heard, at[:-1])]
        first = first[first < at[1:]]
        first = first[self.marked[ids[first]]]
        begin[first] += 1
        length[first] -= 1
        upto = np.concatenate(([0], np.cumsum(length)))
        letters = self.letters[np.repeat(begin - upto[:-1], length) + np.arange(upto[-1])]
        texts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(upto[at]), pa.py_buffer(letters))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # stray bytes and unknown ids, which encoding never gives, have rules of their own
            return pa.array([self.model.decode(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:])], pa.large_string())
        return texts


def encode_pieces(keyed: DataFrame, model: str) -> DataFrame:
    """``(key, ids)`` for ``keyed(key, text)``: the ids of each whole text and the end id.

    A null or empty text is the end id alone. Every row is encoded by itself, so repeated rows
    and keys all stay; an empty table gives an empty result.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = load(model)
        ids, at = encoder.encode(batch.column(1))
        ids = np.insert(ids, at[1:], encoder.end)
        at = at + np.arange(len(at))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids, pa.int32()))], ["key", "ids"])

    schema = keyed.select("key", F.array(F.lit(0)).alias("ids")).schema
    return keyed.select("key", "text").mapInArrow(arrays.per_tile(work), schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``(key, ids, text)`` for ``encoded(key, ids)``: the text that the ids stand for; null ids give an empty one."""

    def work(batches):
        for batch in batches:
            upto = np.concatenate(([0], np.cumsum(batch.column(1).value_lengths().fill_null(0).to_numpy(False), dtype=np.int64)))
            lo = 0
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(upto, upto[lo] + IDS, "right")) - 1)
                part = batch.slice(lo, hi - lo)
                texts = load(model).decode(part.column(1).flatten().to_numpy(False), upto[lo : hi + 1] - upto[lo])
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())], ["key", "ids", "text"])
                lo = hi

    schema = encoded.select("key", "ids", F.lit("").alias("text")).schema
    return encoded.select("key", "ids").mapInArrow(work, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of its piece ids and checksums of the ids and of the text they give back."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    found = decode_pieces(encode_pieces(docs, model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(
        F.col("key").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
