"""Subword pieces that know where in the original text they came from.

A text is first normalised: from each place on, the longest prefix that the
model's character map lists is replaced, and every byte written remembers the
byte that it stems from. The normalised text is cut into pieces, and each
piece is projected back to the span of original bytes that it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Rows are handed on once they hold about this many bytes of tokens.
BATCH_BYTES = 16 * 1024 * 1024


class Pieces:
    """An encoder from a sentencepiece model whose pieces can spell any text.

    The model file is read once, where the encoder is made, and travels with
    it, so tasks need no access to the path.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.model = file.read()
        self.loaded: sentencepiece.SentencePieceProcessor | None = None
        if not any(self.processor.is_byte(i) for i in range(self.processor.get_piece_size())):
            raise ValueError(f"{path}: characters unknown to the model have no pieces, so spans would be lost")

    def __getstate__(self) -> dict:
        return {"model": self.model, "loaded": None}

    @property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        if self.loaded is None:
            self.loaded = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            self.widths = np.array([self._width(i) for i in range(self.loaded.get_piece_size())], np.int64)
        return self.loaded

    def _width(self, piece: int) -> int:
        """How many bytes of normalised text a piece stands for."""
        if self.loaded.is_control(piece):
            return 0
        return 1 if self.loaded.is_byte(piece) else len(self.loaded.id_to_piece(piece).encode())

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the begin and end ids, and the first byte and the end
        (exclusive) of the part of the text that each piece covers.

        Of a character spelled in bytes, the last piece covers all of it. Spans
        of the begin and end ids are empty.
        """
        ids = self.processor.encode_as_numpy(text, add_bos=True, add_eos=True)
        _, origins = self.processor.normalize(text, with_offsets=True)
        ends = np.cumsum(self.widths[ids])
        origins = np.array(origins or [0], np.int64)
        if ends[-1] != len(origins) - 1:
            raise ValueError("pieces do not add up to the normalised text")
        return ids, origins[ends - self.widths[ids]], origins[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


def packed(numbers: np.ndarray) -> bytes:
    return numbers.astype("<u4").tobytes()


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """Each row's doc_id with its text's ids, and starts and ends of their
    spans in bytes of the text: all three as little-endian 32-bit numbers.

    model: path of the sentencepiece model, read by the driver. A null text is
    empty; an empty text has the begin and end ids alone. Repeated rows are
    encoded each on its own. An empty table gives an empty result. Other
    columns are ignored.
    """
    pieces = Pieces(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, first, size = [], 0, 0
            for i, text in enumerate(batch.column("text")):
                done.append([packed(x) for x in pieces.encode(text.as_py())])
                size += 3 * len(done[-1][0])
                if size >= BATCH_BYTES or i == batch.num_rows - 1:
                    doc_ids = batch.column("doc_id").slice(first, len(done))
                    yield pa.record_batch([doc_ids, *(pa.array(x, pa.binary()) for x in zip(*done))], ["doc_id", "ids", "starts", "ends"])
                    done, first, size = [], i + 1, 0

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, ids binary, starts binary, ends binary")


def decoded(tokens: DataFrame, model: str) -> DataFrame:
    """The rows of tokens, whose column ids is as `encoded` returns it, with
    the text that these ids spell as column text (in place of one there).

    Null ids give a null text. An empty table gives an empty result. Other
    columns stay as they are.
    """
    pieces = Pieces(model)
    kept = tokens.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.as_py() for x in batch.column("ids")]
            texts = [None if x is None else pieces.decode(np.frombuffer(x, "<u4")) for x in ids]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("text", StringType())]))
