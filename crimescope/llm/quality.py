"""Document quality by attention-based multiple-instance learning.

Only whole documents have labels, yet what makes one bad may fill just some of
its passages. Every passage is encoded; a gated attention layer, learned from
the document labels alone, says how much each passage counts; and the weighted
mean of the passage representations gives the document's score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.llm.grams import WHITE_SPACE, byte_table, text_slices, word_hashes, word_ranges
from crimescope.llm.sampling import per_label_sample

PASSAGE_BYTES = 1024
TRAINING_ROWS = 1500
HIDDEN = 24
GATES = 12
# Byte classes whose neighbourhoods describe layout: control, space, digit,
# upper case, lower case, sentence marks, other signs, non-ASCII.
CLASSES = 8
# Features take some hundred times the memory of the text they are made of.
READ_BYTES = 1 << 20
BYTE_FEATURES = 144
# A passage of so many bytes tells half of what a very long one does.
HALF_TOLD = 48


def _classes() -> np.ndarray:
    table = np.full(256, 6, np.int64)
    table[:32], table[32], table[48:58], table[65:91], table[97:123], table[128:] = 0, 1, 2, 3, 4, 7
    table[[ord(c) for c in ".,;:?'\"-"]] = 5
    return table


def passages(data: np.ndarray, at: np.ndarray, size: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the number of passages of each row.

    A passage is ``size`` bytes of a text, the last one shorter; an empty text
    is one empty passage. Features are the square roots of the shares of each
    byte (non-ASCII bytes by their upper half) and each pair of neighbouring
    byte classes, and of the words that repeat the word before or any earlier
    word of the passage. The last column says how far to trust the others: a
    few bytes tell little."""
    lengths = np.diff(at)
    count = np.maximum(1, -(-lengths // size))
    first = np.cumsum(count) - count
    pairs = BYTE_FEATURES + CLASSES * CLASSES
    width = pairs + 3
    total = np.zeros(count.sum() * width)
    if len(data):
        row = np.repeat(np.arange(len(lengths)), lengths)
        passage = first[row] + (np.arange(len(data)) - at[row]) // size
        place = passage * width
        symbol = np.where(data < 128, data, 128 + (data >> 4))
        total += np.bincount(place + symbol, minlength=len(total))
        kind = _classes()[data]
        inside = place[1:] == place[:-1]
        total += np.bincount((place[1:] + BYTE_FEATURES + kind[:-1] * CLASSES + kind[1:])[inside], minlength=len(total))
    total = total.reshape(-1, width)
    known = total[:, :BYTE_FEATURES].sum(axis=1, keepdims=True)
    share = total / np.maximum(known, 1)
    if len(data):
        words, _ = word_hashes(data, at, byte_table(WHITE_SPACE))
        of = passage[word_ranges(data, at, byte_table(WHITE_SPACE))[0]]
        each = np.maximum(np.bincount(of, minlength=len(total)), 1)
        again = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        share[:, pairs] = np.bincount(of[1:][again], minlength=len(total)) / each
        order = np.lexsort((words, of))
        seen = (words[order][1:] == words[order][:-1]) & (of[order][1:] == of[order][:-1])
        share[:, pairs + 1] = np.bincount(of[order][1:][seen], minlength=len(total)) / each
    share[:, -1] = (known / (known + HALF_TOLD))[:, 0] ** 2
    return np.sqrt(share).astype(np.float32), count


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """``parts``: encoder, its bias, attention's two gates and its weights, output and its bias."""

    mean: np.ndarray
    spread: np.ndarray
    parts: list[np.ndarray]

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return (x[:, :-1] - self.mean) / self.spread * x[:, -1:]

    def forward(self, x: np.ndarray, count: np.ndarray) -> dict:
        encode, bias, gate_t, gate_s, pull, out, shift = self.parts
        first = np.cumsum(count) - count
        h = np.tanh(self.scaled(x) @ encode + bias)
        t, s = np.tanh(h @ gate_t), _sigmoid(h @ gate_s)
        e = (t * s) @ pull
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), count))
        a = e / np.repeat(np.add.reduceat(e, first), count)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "score": _sigmoid(z @ out + shift[0]), "first": first}


def fit(x: np.ndarray, count: np.ndarray, good: np.ndarray, weight: np.ndarray, steps: int = 250, seed: int = 5) -> QualityModel:
    """Learns encoder, attention and output together from document labels (Adam)."""
    rng = np.random.default_rng(seed)
    f = x.shape[1] - 1
    shapes = [(f, HIDDEN), (HIDDEN,), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN,), (1,)]
    parts = [(rng.normal(size=s) / np.sqrt(s[0]) * (len(s) > 1 or s != (HIDDEN,))).astype(np.float32) for s in shapes]
    parts[5] = (rng.normal(size=HIDDEN) / np.sqrt(HIDDEN)).astype(np.float32)
    model = QualityModel(x[:, :-1].mean(axis=0), x[:, :-1].std(axis=0) + 0.02, parts)
    scaled = model.scaled(x)
    slow, fast = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        _, _, gate_t, gate_s, pull, out, _ = model.parts
        v = model.forward(x, count)
        d = (v["score"] - good) * weight
        dz = np.repeat(d, count)[:, None] * out
        # Through the softmax: a passage gains by how far it lies above its document's mean.
        da = (dz * v["h"]).sum(axis=1) * v["a"]
        de = da - v["a"] * np.repeat(np.add.reduceat(da, v["first"]), count)
        dt = de[:, None] * pull * v["s"] * (1 - v["t"] ** 2)
        ds = de[:, None] * pull * v["t"] * v["s"] * (1 - v["s"])
        dh = (dz * v["a"][:, None] + dt @ gate_t.T + ds @ gate_s.T) * (1 - v["h"] ** 2)
        grads = [
            scaled.T @ dh, dh.sum(axis=0), v["h"].T @ dt, v["h"].T @ ds, (v["t"] * v["s"]).T @ de, v["z"].T @ d, np.array([d.sum()]),
        ]
        for k, g in enumerate(grads):
            g = g + 1e-4 * model.parts[k]
            slow[k], fast[k] = 0.9 * slow[k] + 0.1 * g, 0.99 * fast[k] + 0.01 * g * g
            move = 0.01 * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-8)
            model.parts[k] = (model.parts[k] - move).astype(np.float32)
    return model


def train(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    rows_per_label: int = TRAINING_ROWS,
) -> QualityModel | None:
    """Learns from the whole texts of about ``rows_per_label`` documents of each label.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; null teaches
    nothing). The loss is weighted back to how often each label occurs. None if
    no labelled document exists."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where(F.col("good").isin(0, 1))
    seen = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    # The sample is bounded by rows_per_label, so it may be broadcast.
    chosen = F.broadcast(per_label_sample(rows, "good", "id", rows_per_label))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("text", "good")

    def encode(batches):
        for part, data, at in text_slices(batches, "text", READ_BYTES):
            x, count = passages(data, at)
            ends = np.cumsum(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[e - n : e].tobytes() for e, n in zip(ends, count, strict=True)]), pa.array(count), part.column(1)],
                names=["x", "count", "good"],
            )

    sample = texts.mapInArrow(encode, "x binary, count long, good int").toArrow()
    if not sample.num_rows:
        return None
    count, good = sample["count"].to_numpy(), sample["good"].to_numpy()
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float32).reshape(count.sum(), -1)
    weight = np.array([seen.get(k, 0) / max(1, (good == k).sum()) for k in (0, 1)])[good]
    return fit(x, count, good, (weight / weight.sum()).astype(np.float32))


def score(documents: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text.

    Returns one row per document row: ``id_col``, score (0 to 1, higher is
    better), passages and top_passage (the number, from 0, of the passage that
    counts most). A null text counts as empty; an empty text is one empty
    passage. Without a model every score is 0.5."""
    kind = documents.schema[id_col].dataType.simpleString()

    def predict(batches):
        for part, data, at in text_slices(batches, "text", READ_BYTES):
            x, count = passages(data, at)
            result, top = np.full(len(count), 0.5), np.zeros(len(count), np.int64)
            if model is not None:
                v = model.forward(x, count)
                result = v["score"].astype(float)
                row = np.repeat(np.arange(len(count)), count)
                best = np.lexsort((np.arange(len(row)), -v["a"], row))[v["first"]]
                top = best - v["first"]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(result), pa.array(count.astype(np.int64)), pa.array(top)],
                names=["id", "score", "passages", "top_passage"],
            )

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {kind}, score double, passages long, top_passage long").withColumnRenamed("id", id_col)


def keep_good(documents: DataFrame, model: QualityModel | None, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows, all columns, whose text scores ``threshold`` or more; all rows
    if there is no model."""
    if model is None:
        return documents

    def good(batches):
        for part, data, at in text_slices(batches, text_col, READ_BYTES):
            yield part.filter(pa.array(model.forward(*passages(data, at))["score"] >= threshold))

    return documents.mapInArrow(good, documents.schema)
