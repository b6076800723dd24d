"""Language of whole texts by a small convolutional network over bytes.

The UTF-8 bytes of a text are cut into windows of fixed length. Filters of several widths
run over the byte embeddings, the strongest answer of each filter in a window is kept, and
a softmax layer turns these into language probabilities. A text gets the mean of its
windows. Training (Adam, in numpy) needs a bounded sample of labelled texts; every window
of every text is then read.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.llm.quality import fold
from cuadra.llm.texts import add_text_columns, pieces
from cuadra.sources.tables import read_table

WINDOW = 128
WIDTHS = (2, 3, 4)
# Texts to learn from at most, if there are no more languages than that.
MAX_TRAINING_ROWS = 2_000
UNDETERMINED = "und"


def windows(text: str) -> np.ndarray:
    """Bytes of ``text`` as rows of WINDOW bytes, the last one padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    out.reshape(-1)[:len(data)] = data
    return out


@dataclass
class ByteNetwork:
    """``weights``: byte embeddings, filters per width (width x size x filters), filter
    bias, output layer (filters x languages) and its bias."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, languages: list[str], size: int = 8,
            filters: int = 12, steps: int = 1_500, batch: int = 64, rate: float = 0.01,
            seed: int = 7) -> ByteNetwork:
        """Learn from windows and the index of the language of each."""
        rng = np.random.default_rng(seed)
        w = {"bytes": rng.normal(0, 0.5, (256, size))}
        w |= {f"filter{k}": rng.normal(0, (k * size) ** -0.5, (k * size, filters)) for k in WIDTHS}
        w |= {"shift": np.zeros(filters * len(WIDTHS)), "bias": np.zeros(len(languages)),
              "output": rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages)))}
        model = cls(languages, {k: v.astype(np.float32) for k, v in w.items()})
        first = {k: np.zeros_like(v) for k, v in model.weights.items()}
        second = {k: np.zeros_like(v) for k, v in model.weights.items()}
        for step in range(1, steps + 1 if len(rows) else 1):
            chosen = rng.integers(0, len(rows), batch)
            now = rate * (1 - (step - 1) / steps)
            for name, g in model.gradients(rows[chosen], labels[chosen]).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.001 * (g * g - second[name])
                model.weights[name] -= now * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
        return model

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(rows)
        embedded = w["bytes"][rows]
        size = embedded.shape[2]
        pooled, places, patches = [], [], []
        for k in WIDTHS:
            patch = np.concatenate([embedded[:, i:WINDOW - k + 1 + i] for i in range(k)], axis=2)
            answer = patch @ w[f"filter{k}"]
            places.append(answer.argmax(1))
            pooled.append(answer.max(1))
            patches.append(patch)
        hidden = np.concatenate(pooled, axis=1) + w["shift"]
        active = np.maximum(hidden, 0)
        wrong = probabilities(active @ w["output"] + w["bias"])
        wrong[np.arange(n), labels] -= 1
        wrong /= n
        back = (wrong @ w["output"].T) * (hidden > 0)
        out = {"output": active.T @ wrong, "bias": wrong.sum(0), "shift": back.sum(0),
               "bytes": np.zeros_like(w["bytes"])}
        each = np.arange(n)[:, None]
        for k, place, patch, g in zip(WIDTHS, places, patches, np.split(back, len(WIDTHS), axis=1)):
            best = patch[each, place]                       # rows x filters x (k * size)
            out[f"filter{k}"] = np.einsum("nf,nfd->df", g, best)
            to_bytes = (g[:, :, None] * w[f"filter{k}"].T).reshape(n, -1, k, size)
            read = rows[each[:, :, None], place[:, :, None] + np.arange(k)]
            np.add.at(out["bytes"], read, to_bytes)
        return out

    def classifier(self):
        """Function from windows to language probabilities.

        A filter's answer is a sum of one term per byte, so the terms of all 256 bytes are
        multiplied out once and looked up.
        """
        w, filters = self.weights, self.weights["shift"].size // len(WIDTHS)
        size = w["bytes"].shape[1]
        terms = {k: [w["bytes"] @ w[f"filter{k}"][i * size:(i + 1) * size] for i in range(k)] for k in WIDTHS}
        # Two neighbouring bytes are looked up together.
        pairs = {(k, i): (t[i][:, None] + t[i + 1][None]).reshape(-1, filters)
                 for k, t in terms.items() for i in range(0, k - 1, 2)}

        def classify(rows: np.ndarray) -> np.ndarray:
            out = []
            for some in np.array_split(rows, -(-len(rows) // 256)):
                two = some[:, :-1].astype(np.intp) << 8 | some[:, 1:]
                pooled = []
                for k in WIDTHS:
                    n = WINDOW - k + 1
                    answer = pairs[k, 0].take(two[:, :n], axis=0)
                    if k > 2:
                        answer += pairs[k, 2].take(two[:, 2:2 + n], axis=0) if k == 4 else terms[k][2].take(some[:, 2:], axis=0)
                    pooled.append(answer.max(1))
                hidden = np.maximum(np.concatenate(pooled, axis=1) + w["shift"], 0)
                out.append(probabilities(hidden @ w["output"] + w["bias"]))
            return np.concatenate(out)

        return classify


def probabilities(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def language_sample(labels: DataFrame, key: str, language: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``labels`` (key, language), the same number of each language.

    What a rare language leaves of its share goes to the others, and every language has one
    row at least. The rows with the smallest hashes of the key are taken. Rows are first
    counted by the length of their hash in bits, so that few more than needed are sorted.
    """
    hashed = labels.withColumn("__hash", F.shiftrightunsigned(F.xxhash64(key), 1)) \
        .withColumn("__bits", F.length(F.bin("__hash")))
    counts = defaultdict(dict)
    for name, bits, n in hashed.groupBy(language, "__bits").count().collect():
        counts[name][bits] = n
    shares, left = [], limit
    for done, (name, by_bits) in enumerate(sorted(counts.items(), key=lambda x: (sum(x[1].values()), x[0]))):
        share = min(sum(by_bits.values()), max(1, left // (len(counts) - done)))
        left -= share
        most = next(b for b in sorted(by_bits) if sum(n for k, n in by_bits.items() if k <= b) >= share)
        shares.append((name, share, most))
    kind = labels.schema[language].dataType
    wanted = labels.sparkSession.createDataFrame(shares, T.StructType([
        T.StructField(language, kind), T.StructField("__share", T.LongType()), T.StructField("__most", T.IntegerType())]))
    order = Window.partitionBy(language).orderBy("__hash", key)
    return hashed.join(F.broadcast(wanted), language).filter("__bits <= __most") \
        .withColumn("__rank", F.row_number().over(order)).filter("__rank <= __share").select(key, language)


def fit_language(docs: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang",
                 max_rows: int = MAX_TRAINING_ROWS, windows_per_text: int = 24) -> ByteNetwork:
    """Network learned from the texts whose ``language`` is not null.

    About ``max_rows`` texts, shared evenly between the languages, are collected as windows,
    ``windows_per_text`` spread over each.
    """
    known = docs.filter(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    few = language_sample(known.select(key, language), key, language, max_rows)
    # The chosen labels are bounded, so they are broadcast; the texts stay where they are.
    sample = docs.select(key, text).join(F.broadcast(few), key)

    def prepare():
        def cut(texts):
            found = [windows(t) for t in texts]
            return [[w[np.linspace(0, len(w) - 1, min(len(w), windows_per_text)).astype(int)].tobytes() for w in found]]
        return cut

    rows = add_text_columns(sample, text, [T.StructField("windows", T.BinaryType())], prepare,
                            keep=[key, language]).toArrow().to_pandas().sort_values([key, language], kind="stable")
    languages = sorted(rows[language].unique())
    cut = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in rows["windows"]]
    labels = np.repeat([languages.index(x) for x in rows[language]], [len(w) for w in cut]).astype(int)
    return ByteNetwork.fit(np.concatenate(cut) if cut else np.empty((0, WINDOW), np.uint8), labels, languages)


def add_language(docs: DataFrame, model: ByteNetwork, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets 'und' and score 0, and so does every text if
    the model knows no language.
    """
    def prepare():
        classify = model.classifier()

        def predict(texts):
            cut = [(row, windows(piece)) for row, piece in pieces(texts)]
            owner = np.repeat([row for row, _ in cut], [len(w) for _, w in cut])
            found = classify(np.concatenate([w for _, w in cut]))
            total = np.stack([np.bincount(owner, found[:, k], len(texts)) for k in range(found.shape[1])], axis=1)
            mean = total / np.bincount(owner, minlength=len(texts))[:, None]
            return [[model.languages[k] for k in mean.argmax(1)], mean.max(1)]

        return predict if model.languages else lambda texts: [[UNDETERMINED] * len(texts), np.zeros(len(texts))]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    known = F.coalesce(F.col("__letters"), F.lit(False))
    out = add_text_columns(docs.withColumn("__letters", F.col(text).rlike(r"\p{L}")), text, fields, prepare,
                           None if keep is None else keep + ["__letters"])
    return out.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
                            "score": F.when(known, F.col("score")).otherwise(0.0)}).drop("__letters")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language(docs.filter(fold("doc_id", 4) != 2))
    found = add_language(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
