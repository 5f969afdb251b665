"""Language identification by a convolutional network over bytes, in numpy.

Texts are cut into windows of a fixed number of bytes. Filters of several widths slide over a
window's bytes, the largest response of each filter is kept, and a softmax layer turns these into
language probabilities. A text's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.ids import filled_id, with_null_ids

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"


class ByteConvNet:
    """Filters over one-hot bytes are tables with a row per byte value and place in the filter."""

    def __init__(self, languages: list[str], seed: int = 5):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width, the response of each filter at each place: (window, place, filter)."""
        out = []
        for table in self.tables:
            places = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :places], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(windows[:, k:k + places], axis=0)
            out.append(total)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([np.maximum(r.max(axis=1), 0) for r in self.responses(windows)], axis=1)
        return softmax(pooled @ self.dense + self.bias)

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 6) -> ByteConvNet:
        """Adam on the cross-entropy; only the place of a filter's largest response is moved."""
        draw = np.random.default_rng(seed)
        weights = [*self.tables, self.dense, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        rows = np.arange(batch)[:, None]
        for step in range(1, steps + 1):
            pick = draw.integers(0, len(windows), batch)
            seen, responses = windows[pick], self.responses(windows[pick])
            best = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([np.take_along_axis(r, b[:, None], 1)[:, 0] for r, b in zip(responses, best)], axis=1)
            error = softmax(np.maximum(pooled, 0) @ self.dense + self.bias)
            error[np.arange(batch), labels[pick]] -= 1
            error /= batch
            back = (error @ self.dense.T) * (pooled > 0)
            slopes = []
            for n, (table, place) in enumerate(zip(self.tables, best)):
                slope = np.zeros_like(table)
                for k in range(len(table)):
                    np.add.at(slope[k], (seen[rows, place + k], np.arange(FILTERS)), back[:, n * FILTERS:(n + 1) * FILTERS])
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            pace = rate * (1 - step / (steps + 1))
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def byte_windows(text: str) -> bytes:
    """The text's bytes, A-Z lowered, padded with zeros to whole windows."""
    data = text.encode("utf-8", "surrogatepass").lower()
    return data.ljust(max(1, -(-len(data) // WINDOW)) * WINDOW, b"\0")


def train_language_model(docs: DataFrame, per_language: int = 800, unknown: bool = False) -> ByteConvNet | None:
    """Fit the network on a sample of about ``per_language`` texts of each ``lang``.

    The sample is fixed by a hash of doc_id; a window from a hashed place in each text is used.
    Rows without text or language are left out. None when there is no labelled text. With
    ``unknown`` the network also learns to answer ``und``, from sampled texts with their bytes in
    random order, so that it can refuse letter noise and languages it never saw."""
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    number = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not number:
        return None
    languages = sorted(number)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / number[k])]), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    at = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    sample = labelled.where(draw < share).select("lang", F.col("text").substr(at.cast("int"), F.lit(WINDOW)).alias("text")).toPandas()
    if sample.empty:
        return None
    windows = np.frombuffer(b"".join(byte_windows(t)[:WINDOW] for t in sample.text), np.uint8).reshape(-1, WINDOW)
    labels = sample.lang
    if unknown:
        draw = np.random.default_rng(7)
        mixed = windows[draw.permutation(len(windows))[:per_language]].copy()
        for window in mixed:
            draw.shuffle(window[:np.count_nonzero(window)])
        windows, labels = np.concatenate([windows, mixed]), pd.concat([labels, pd.Series([UNKNOWN] * len(mixed))])
        languages = sorted({*languages, UNKNOWN})
    return ByteConvNet(languages).fit(windows, labels.map(languages.index).to_numpy())


def identify_languages(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) for every row's whole ``text``.

    A null text, or one without any letter, is ``und`` with score 0, and so is every text when
    there is no model."""

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            names, scores = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
            known = np.flatnonzero(rows.has_letter.to_numpy()) if model else []
            for some in np.array_split(known, len(known) // 512 + 1) if len(known) else []:
                cut = [byte_windows(t) for t in rows.text.iloc[some]]
                ends = np.cumsum([len(c) // WINDOW for c in cut])
                windows = np.frombuffer(b"".join(cut), np.uint8).reshape(-1, WINDOW)
                each = np.concatenate([model.probabilities(windows[k:k + 128]) for k in range(0, len(windows), 128)])
                starts = np.concatenate([[0], ends[:-1]])
                mean = np.add.reduceat(each, starts, axis=0, dtype=np.float64) / (ends - starts)[:, None]
                names[some] = np.array(model.languages, object)[mean.argmax(axis=1)]
                scores[some] = np.minimum(mean.max(axis=1), 1)
            yield pd.DataFrame({"doc_id": rows.doc_id, "lang_pred": names, "score": scores})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return with_null_ids(docs.select(filled_id(), "text", has_letter).mapInPandas(predicted, "doc_id long, lang_pred string, score double"))
