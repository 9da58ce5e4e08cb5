"""BPE encoding and decoding of whole texts with a published tokenizer file.

A text is cut wherever two neighbouring bytes occur inside no vocabulary token and
the tokenizer's own word splitting parts them: no merge can cross such a place, so
the pieces between the cuts can be encoded on their own and their ids concatenated.
Most pieces repeat, so each distinct piece is encoded once per task and looked up
from then on; texts of any length cost memory for one batch only. Where the tokenizer
lower-cases, A-Z are lower-cased first, so that a word has one entry in either case.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridworks.llm.storage import text_rows

#: Distinct pieces whose ids a task keeps at hand before it starts afresh.
KEPT_PIECES = 500_000
#: Byte-level BPE writes the bytes 0x80-0xFF as these characters.
BYTE_SYMBOLS = {b: chr(b) for b in (*range(0xA1, 0xAD), *range(0xAE, 0x100))}
BYTE_SYMBOLS |= {b: chr(0x122 + i) for i, b in enumerate((*range(0x80, 0xA1), 0xAD))}
#: Letters below this are whole characters of Latin alphabets, which composition leaves alone.
LATIN_END = "\u0180"
#: Bytes of ids handed back to Spark at once; those of a longer text go alone.
BATCH_BYTES = 1 << 22
#: Texts decoded at once.
BATCH_TEXTS = 500


def token_texts(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's token strings by id; gaps are empty."""
    by_token = tokenizer.get_vocab(with_added_tokens=True)
    texts = [""] * (max(by_token.values()) + 1)
    for token, i in by_token.items():
        texts[i] = token
    return texts


def certain_cuts(tokenizer: Tokenizer) -> np.ndarray:
    """Table [first byte, second byte]: may a text always be cut between the two?

    True for pairs of ASCII bytes that occur in no vocabulary token, in either case of
    letters, and that the tokenizer's word splitting parts. White space is left out: it
    occurs in no token of a tokenizer that drops it, so ``Encoder`` always cuts there.
    Bytes of non-ASCII characters are never cut from their neighbours, as normalisation
    may join them.
    """
    inside = {pair for token in token_texts(tokenizer) for pair in pairwise(token.removesuffix("</w>"))}
    table = np.zeros((256, 256), bool)
    printable = range(33, 127)
    for a in printable:
        for b in printable:
            pair = chr(a).lower(), chr(b).lower()
            table[a, b] = pair not in inside and len(tokenizer.pre_tokenizer.pre_tokenize_str("".join(pair))) > 1
    return table


@lru_cache(maxsize=1)
def _cuts(definition: str) -> list[list[bool]]:
    """``certain_cuts`` of a tokenizer file; the tasks of a Python worker share the table."""
    return certain_cuts(Tokenizer.from_str(definition)).tolist()


class Encoder(dict):
    """Ids by piece of text, both as bytes; a piece not met before is cut and encoded.

    Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = _cuts(definition)
        self.split_word = self.tokenizer.model.tokenize
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        # Texts that hold one of these keep their case: added tokens are looked for before lower-casing, and
        # some accents (U+0300 to U+036F begin with these bytes) join a small letter only.
        self.cased = [b"\xcc", b"\xcd", *(token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values())]

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        if piece.isalpha() or text.isalpha() and max(text) < LATIN_END and "\u0130" not in text:
            # One word that normalisation only lower-cases: the model alone gives its ids.
            symbols = text.lower() if text.isascii() else text.lower().encode().decode("latin-1").translate(BYTE_SYMBOLS)
            ids = pack_ids([token.id for token in self.split_word(symbols)])
        elif cuts := [i for i, (a, b) in enumerate(pairwise(piece), 1) if self.cuts[a][b]]:
            ids = b"".join([self[piece[a:b]] for a, b in pairwise([0, *cuts, len(piece)])])
        else:
            ids = pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; white space is a cut and has no ids of its own."""
        if len(self) > KEPT_PIECES:
            self.clear()
        data = (text or "").encode()
        lower = data.lower()
        if self.lowers and not any(part in lower for part in self.cased):
            data = lower
        return b"".join(map(self.__getitem__, data.split()))


def pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def read_tokenizer(path: str) -> str:
    """Definition of a tokenizer file, read where the job is planned and sent along to the tasks."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file))


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``ids`` (array of int) of every row's whole text, special tokens not added.

    Null and empty texts, and texts of white space alone, have no ids. Repeated rows
    are encoded alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            held, size, at = [], 0, 0
            for i, text in enumerate(batch[1], 1):
                held.append(encoder.encode(text.as_py()))
                size += len(held[-1])
                if i == len(batch[1]) or size > BATCH_BYTES:
                    offsets = np.cumsum([0, *map(len, held)]) // 4
                    ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                   pa.array(np.frombuffer(b"".join(held), np.int32)))
                    yield pa.RecordBatch.from_arrays([batch[0].slice(at, len(held)), ids], names=["id", "ids"])
                    held, size, at = [], 0, i

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(rows: DataFrame, definition: str, ids_col: str = "ids", to: str = "text") -> DataFrame:
    """``rows`` with the column ``to``: the text of ``ids_col``, special tokens kept.

    A null array gives an empty text. Tokenizers without a decoder of their own join the
    tokens by one space, which is a lookup in the vocabulary; others decode themselves.
    """
    shared = rows.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer.from_str(shared.value)
        if tokenizer.decoder is None:
            token = token_texts(tokenizer).__getitem__
            one = lambda ids: " ".join(map(token, ids.tolist()))
        else:
            one = lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        for ids in batches:
            for at in range(0, len(ids), BATCH_TEXTS):
                yield ids.iloc[at: at + BATCH_TEXTS].map(lambda x: "" if x is None else one(x))

    return rows.withColumn(to, texts(F.col(ids_col)))
