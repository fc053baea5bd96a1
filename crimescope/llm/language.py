"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1; any two codewords differ in half
their bits. One linear classifier per bit, over hashed byte n-grams, predicts
that bit for a text. Decoding weighs each bit's loss by how well its classifier
does on the training rows and takes the language with the least total loss, so
a few wrong bits do not change the answer; two languages with nearly the same
loss are reported as ambiguous.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.llm.grams import text_slices
from crimescope.llm.sampling import per_label_sample

BUCKETS = 4096
TRAINING_ROWS = 1000
SLICE_ROWS = 1024
UNKNOWN = "und"
# Ambiguous: the runner-up has at least this share of the winner's score.
CLOSE = 0.5


def codewords(n: int) -> np.ndarray:
    """n rows of +1 and -1, any two differing in half the bits (Hadamard)."""
    full = np.ones((1, 1))
    while len(full) < n + 1:
        full = np.block([[full, full], [full, -full]])
    codes = full[1 : n + 1, 1:]
    telling = np.abs(codes.sum(axis=0)) < n
    return codes[:, telling] if telling.any() else codes[:, :1]


def _letters() -> np.ndarray:
    """ASCII letters in lower case, other bytes of words as they are, the rest as a space."""
    table = np.arange(256, dtype=np.int64)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


def gram_shares(data: np.ndarray, at: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Share of each hashed two- and three-byte gram in every row's text."""
    rows = len(at) - 1
    total = np.zeros(rows * buckets)
    if len(data):
        b = _letters()[data]
        row = np.repeat(np.arange(rows) * buckets, np.diff(at))
        for size in (2, 3):
            n = len(b) - size + 1
            if n <= 0:
                continue
            gram = b[:n] * 331 + b[1 : n + 1] * 7919
            if size == 3:
                gram = gram + b[2:] * 104729 + 1
            inside = row[:n] == row[size - 1 :]
            total += np.bincount((row[:n] + (gram * 2654435761 >> 15) % buckets)[inside], minlength=len(total))
    total = total.reshape(rows, buckets)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """Probability-like score of every language for every row."""
        bits = shares @ self.weights + self.bias
        loss = np.logaddexp(0, -bits[:, None, :] * self.codes[None]) @ self.trust
        best = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return best / best.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, languages: list[str], steps: int = 200) -> LanguageModel:
    """Fits one logistic classifier per bit by gradient descent with momentum."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    place = np.searchsorted(names, languages)
    truth = codes[place]
    spread = shares.std(axis=0) + 0.1 / shares.shape[1]
    mean = shares.mean(axis=0)
    x = ((shares - mean) / spread / np.sqrt(shares.shape[1])).astype(np.float32)
    # Every language counts alike, however many rows it has.
    share = (1 / np.bincount(place))[place, None] / len(names)
    w, b = np.zeros((x.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1])
    dw, db = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        pull = -truth * share / (1 + np.exp(truth * (x @ w + b)))
        dw = 0.9 * dw - 2.0 * (x.T @ pull.astype(np.float32) + 1e-4 * w)
        db = 0.9 * db - 2.0 * pull.sum(axis=0)
        w, b = w + dw, b + db
    right = (((x @ w + b) * truth > 0) * share).sum(axis=0)
    weights = w / spread[:, None] / np.sqrt(shares.shape[1])
    return LanguageModel(names, codes, weights, b - mean @ weights, np.maximum(2 * right - 1, 0.01))


def train(
    labelled: DataFrame, text_col: str, lang_col: str, rows_per_language: int = TRAINING_ROWS, id_col: str = "doc_id",
) -> LanguageModel | None:
    """Learns from about ``rows_per_language`` whole texts of each language.

    Rows without text or language teach nothing; None if no row is left. Copies
    of a text are chosen one by one, by their ids."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id")).where(F.length("text") > 0)

    def shares(batches):
        for part, data, at in text_slices(batches, "text", max_rows=SLICE_ROWS):
            found = gram_shares(data, at).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found]), part.column(1)], names=["shares", "lang"])

    sample = per_label_sample(rows, "lang", ["id", "text"], rows_per_language).mapInArrow(shares, "shares binary, lang string").toArrow()
    if not sample.num_rows:
        return None
    x = np.frombuffer(b"".join(sample["shares"].to_pylist()), np.float32).reshape(sample.num_rows, -1)
    return fit(x, sample["lang"].to_pylist())


def identify(documents: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns one row per document row: ``id_col``, lang_pred, score (0 to 1),
    ambiguous and runner_up. A text that is null or has no letter is "und" with
    score 0; so is every text if there is no model."""
    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("known"),
    )

    def predict(batches):
        for part, data, at in text_slices(batches, "text", max_rows=SLICE_ROWS):
            known = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
            names, score = np.array([UNKNOWN]), np.ones((len(known), 1))
            if model is not None:
                names, score = np.array(model.languages), model.scores(gram_shares(data, at))
            else:
                known[:] = False
            order = np.argsort(-score, axis=1, kind="stable")
            top, second = order[:, 0], order[:, min(1, score.shape[1] - 1)]
            rows_at = np.arange(len(known))
            best = score[rows_at, top]
            close = known & (top != second) & (score[rows_at, second] >= CLOSE * best)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), pa.array(np.where(known, names[top], UNKNOWN).tolist(), pa.string()),
                    pa.array(np.where(known, best, 0.0)), pa.array(close),
                    pa.array(names[second].tolist(), pa.string(), mask=~close),
                ],
                names=["id", "lang_pred", "score", "ambiguous", "runner_up"],
            )

    schema = f"id {kind}, lang_pred string, score double, ambiguous boolean, runner_up string"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)
