"""Byte-level BPE encoding and decoding of whole texts over Arrow batches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.pieces import byte_characters, piece_encoder

_TYPES = {
    "n_tokens": ("long", pa.int64()),
    "token_ids": ("array<int>", pa.list_(pa.int32())),
    "char_starts": ("array<int>", pa.list_(pa.int32())),
    "decoded": ("string", pa.string()),
    "ids_sha256": ("string", pa.string()),
    "decoded_sha256": ("string", pa.string()),
}


class ByteDecoder:
    """Turns ids back into bytes and text by reversing the table of byte characters."""

    def __init__(self, tokenizer):
        values = {c: b for b, c in byte_characters().items()}
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        names = [tokenizer.id_to_token(i) or "" for i in range(size)]
        # A token with a character outside the table (an added token) stands for its own text.
        self.tokens = [bytes(map(values.__getitem__, n)) if all(c in values for c in n) else n.encode() for n in names]
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def to_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def to_text(self, ids: np.ndarray) -> str:
        """Text of any run of ids; a character cut at either end becomes U+FFFD."""
        return self.to_bytes(ids).decode("utf-8", "replace")

    def char_starts(self, ids: np.ndarray, data: bytes) -> np.ndarray:
        """The character in which each token starts, also where tokens share one."""
        starts_char = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        at = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        return (np.cumsum(starts_char)[at] - 1).astype(np.int32) if len(ids) else np.empty(0, np.int32)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, outputs: Sequence[str] = ("n_tokens", "token_ids", "char_starts"),
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The key and the chosen outputs for every row of ``docs``.

    ``tokenizer_path`` names a ``.json`` tokenizer or a file of ranks that every executor can open.
    Outputs: ``n_tokens``; ``token_ids``; ``char_starts``, the character in which each token starts;
    ``decoded``, the text read back from the ids; and hexadecimal digests of the ids, as decimal numbers
    with a blank between, and of the decoded bytes. A null text counts as an empty one and has no
    tokens. Repeated rows stay, and other columns are not read, so their names cannot clash.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        decoder = ByteDecoder(encoder.tokenizer)
        numbers = list(map(str, range(len(decoder.tokens))))

        def values(value: str) -> dict:
            ids = np.frombuffer(encoder(value), "<u4")
            data = decoder.to_bytes(ids) if any(o.startswith(("decoded", "char")) for o in outputs) else b""
            make = {
                "n_tokens": lambda: len(ids),
                "token_ids": lambda: ids.astype(np.int32),
                "char_starts": lambda: decoder.char_starts(ids, data),
                "decoded": lambda: data.decode(),
                "ids_sha256": lambda: hashlib.sha256(" ".join(map(numbers.__getitem__, ids.tolist())).encode()).hexdigest(),
                "decoded_sha256": lambda: hashlib.sha256(data).hexdigest(),
            }
            return {o: make[o]() for o in outputs}

        for batch in batches:
            # Results of some hundred rows at a time, so that long texts do not pile up.
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows = [values(x.as_py() or "") for x in part.column(1)]
                columns = [pa.array([r[o] for r in rows], _TYPES[o][1]) for o in outputs]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[key, *outputs])

    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", *(f"{o} {_TYPES[o][0]}" for o in outputs)])
    return docs.select(key, text).mapInArrow(encode, schema)
