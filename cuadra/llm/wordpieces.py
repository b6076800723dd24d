"""SentencePiece encoding of whole texts that keeps each piece's place in the source.

Texts are normalised through the model's character map, which remembers the source bytes of
every normalised byte; the sentencepiece library cuts the result into pieces; the pieces are
then projected back to source bytes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.llm.charmap import MARK, CharacterMap
from cuadra.llm.texts import add_text_columns
from cuadra.sources.tables import read_table

# A normaliser that changes nothing. Appended to a serialised model it overrides the
# model's own: field 3 with an empty map (2) and its three switches (3 to 5) off.
UNCHANGED = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Distinct words that a task keeps encoded; each takes some 200 bytes.
REMEMBERED_WORDS = 1 << 18
WORDS_PER_CALL = 1_000


class PieceEncoder:
    def __init__(self, model: bytes):
        self.normalize = CharacterMap(model)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model + UNCHANGED)
        names = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.sizes = np.array([1 if self.encoder.is_byte(i) else len(n.encode()) for i, n in enumerate(names)], np.int32)
        # No piece spans the start of a word in most models; then words can be encoded one
        # by one, and each distinct word once.
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", n) for n in names)

    def ids(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """Ids of normalised texts; ``known`` keeps those of words met before."""
        words = [WORD.findall(t) if self.by_word else [t] for t in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list(set(chain.from_iterable(words)) - known.keys())
        # Words between marks stay apart in a longer text, which costs fewer calls. Marks alone
        # would join those of the next word.
        marked = [w for w in new if self.by_word and w[0] == MARK != w[-1]]
        for at in range(0, len(marked), WORDS_PER_CALL):
            some = marked[at:at + WORDS_PER_CALL]
            found = np.array(self.encoder.encode("".join(some)), np.int32)
            last = np.cumsum([len(w.encode()) for w in some])
            place = np.cumsum(self.sizes[found])
            if place[-1] == last[-1]:
                cut = np.searchsorted(place, last) + 1
                known.update((w, found[a:b].tobytes()) for w, a, b in zip(some, [0, *cut.tolist()], cut.tolist()))
        rest = [w for w in new if w not in known]
        known.update((w, np.array(found, np.int32).tobytes())
                     for w, found in zip(rest, self.encoder.encode(rest, num_threads=1) if rest else []))
        return [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]

    def spans(self, ids: np.ndarray, normalized) -> tuple[np.ndarray, np.ndarray]:
        """First and last source byte (exclusive) of every piece."""
        sizes = self.sizes[ids]
        if sizes.sum() != len(normalized.data):      # unknown characters have no length of their own
            text = normalized.data.decode()
            sizes = np.array([1 if self.encoder.is_byte(p.id) else len(p.surface.encode())
                              for p in self.encoder.encode(text, return_type="proto").pieces], np.int32)
        last = np.cumsum(sizes)
        filled = sizes > 0
        first = np.minimum(last - sizes, max(len(normalized.data) - 1, 0))
        begin = normalized.begin[first]
        return begin, np.where(filled, normalized.end[last - 1], begin)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker and model, so that later tasks find it ready."""
    return PieceEncoder(model)


def int_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32, copy=False)))


def add_pieces(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the source bytes ``begins`` to ``ends`` of each piece, and
    ``decoded``, the text that the library makes of the ids.

    A null or empty text has no ids and decodes to ''. The file is read once, here.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def prepare():
        encoder, known = piece_encoder(model), {}

        def encode(texts):
            normal = [encoder.normalize(t) for t in texts]
            ids = encoder.ids([n.data.decode() for n in normal], known)
            spans = [encoder.spans(i, n) if len(i) else (i, i) for i, n in zip(ids, normal)]
            return [int_lists(ids), int_lists([b for b, _ in spans]), int_lists([e for _, e in spans]),
                    encoder.decoder.decode([i.tolist() for i in ids])]
        return encode

    numbers = T.ArrayType(T.IntegerType())
    return add_text_columns(docs, text, [T.StructField("ids", numbers), T.StructField("begins", numbers),
                                         T.StructField("ends", numbers), T.StructField("decoded", T.StringType())],
                            prepare, keep)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Length and digests of every document's ids and decoded text, and the source bytes
    that its pieces cover."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = add_pieces(docs, model_file or tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.coalesce(F.array_max("ends"), F.lit(0)).cast("long").alias("covered_bytes"))
