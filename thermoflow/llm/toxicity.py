"""Toxicity scores by a support vector machine with a gap-weighted subsequence string kernel.

Two words are alike when they share subsequences of four letters, each weighted down by the
letters it skips, so an insult stays close to its inflected, gapped and padded spellings. The
machine works on Nystroem features: kernel values with a few landmark words. Because every
subsequence has a fixed place in a table, the trained landmarks fold into one table of weights,
and scoring a word sums the weights of its own subsequences.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nlargest
from itertools import combinations, zip_longest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.ids import filled_id, with_null_ids

SPAN, DECAY, LETTERS = 6, 0.5, 32
#: Offsets of the letters after the first, within the span.
OFFSETS = np.array(list(combinations(range(1, SPAN), 3)))
WEIGHTS = (DECAY ** (OFFSETS[:, 2] - 3)).astype(np.float32)
LONGEST = 24
#: The least margin a word or an empty text can have.
FLOOR = -2.0
#: Letters in a row that related spellings share, and how much more frequent toxic ones are in toxic texts.
PIECE, LEAST_RATIO = 5, 4
#: Digits commonly written for letters.
LOOKALIKES = bytes.maketrans(b"013457", b"oieast")
NOT_LETTERS = bytes(b for b in range(33, 128) if not chr(b).isalnum()) + bytes(range(9)) + bytes(range(14, 32))
SPELLED_OUT = re.compile(rb"(?<!\S)(?:[^\s\x80-\xff] ){3,}[^\s\x80-\xff](?!\S)")


def words_of(text: str | None) -> set[bytes]:
    """The distinct words of a text, without punctuation, and words spelled letter by letter.

    Long runs of letters are cut into overlapping words."""
    data = (text or "").encode("utf-8", "surrogatepass").lower().translate(LOOKALIKES, NOT_LETTERS)
    found = set(data.split())
    found.update(m.replace(b" ", b"") for m in SPELLED_OUT.findall(data))
    for word in [w for w in found if len(w) > LONGEST]:
        found.remove(word)
        found.update(word[k:k + LONGEST] for k in range(0, len(word) - LONGEST // 2, LONGEST // 2))
    return found


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table places of every word's subsequences and their weights, normalized per word.

    A start and an end mark count as letters. Places that reach past a word's end have weight 0."""
    width = max(map(len, words)) + 1
    raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width).astype(np.int32)
    codes = np.where(raw >= 128, 27 + raw % 3, np.where(raw >= 97, raw - 96, np.where(raw > 0, 31, 0)))
    codes[np.arange(len(words)), [*map(len, words)]] = 30
    codes = np.concatenate([np.full((len(words), 1), 31), codes, np.zeros((len(words), SPAN), int)], axis=1).astype(np.int32)
    at = [codes[:, k:k + width] for k in range(SPAN)]
    places = np.stack([((at[0] * LETTERS + at[a]) * LETTERS + at[b]) * LETTERS + at[c] for a, b, c in OFFSETS], axis=2)
    weights = np.stack([(at[c] > 0) * w for (_, _, c), w in zip(OFFSETS, WEIGHTS)], axis=2).astype(np.float32)
    places, weights = places.reshape(len(words), -1), weights.reshape(len(words), -1)
    return places, weights / np.maximum(np.sqrt((weights**2).sum(axis=1, keepdims=True)), 1e-6)


class SubsequenceSvm:
    """A linear machine on kernel values with landmark words."""

    def __init__(self, landmarks: list[bytes], ridge: float = 1e-3):
        self.landmarks = landmarks
        inner = self.kernel(landmarks)
        values, vectors = np.linalg.eigh((inner + inner.T) / 2)
        self.whiten = vectors / np.sqrt(np.maximum(values, 0) + ridge)
        self.table, self.slopes, self.level = np.zeros(LETTERS**4, np.float32), np.array([1.0, 0.0]), 0.0

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Kernel values of words with each landmark."""
        order = sorted(range(len(words)), key=lambda n: len(words[n]))
        parts = [order[k:k + 1000] for k in range(0, len(order), 1000)]
        table, out = np.zeros(LETTERS**4, np.float32), np.empty((len(words), len(self.landmarks)), np.float32)
        for part in parts:
            places, weights = subsequences([words[n] for n in part])
            for n, (own, own_weights) in enumerate(zip(*subsequences(self.landmarks))):
                np.add.at(table, own, own_weights)
                out[part, n] = (table[places] * weights).sum(axis=1)
                table[own] = 0
        return out

    def fit(self, words: list[bytes], toxic: np.ndarray, cost: float = 10.0, steps: int = 30) -> SubsequenceSvm:
        """Squared hinge loss by Newton steps; then the landmarks' weights are folded into the
        table of subsequences."""
        x = np.concatenate([self.kernel(words) @ self.whiten, np.ones((len(words), 1), np.float32)], axis=1)
        sign = np.where(toxic, 1, -1).astype(np.float32)
        w, before = np.zeros(x.shape[1]), None
        for _ in range(steps):
            inside = sign * (x @ w) < 1
            if before is not None and (inside == before).all():
                break
            held, before = x[inside], inside
            w = np.linalg.solve(held.T @ held + np.eye(len(w)) / (2 * cost), held.T @ sign[inside])
        self.bias, weights = w[-1], self.whiten @ w[:-1]
        self.table[:] = 0
        for own, own_weights, weight in zip(*subsequences(self.landmarks), weights):
            np.add.at(self.table, own, own_weights * weight)
        return self

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Signed distance from the boundary; over 0 is toxic."""
        places, weights = subsequences(words)
        return (self.table[places] * weights).sum(axis=1) + self.bias

    def probability(self, top: np.ndarray) -> np.ndarray:
        """That texts are toxic, from the ``top_margins`` of each."""
        return 1 / (1 + np.exp(-np.clip(top @ self.slopes + self.level, -30, 30)))


def pieces_of(word: bytes) -> set[bytes]:
    """What a word shares with its inflected forms: every ``PIECE`` letters in a row, marks at both
    ends included, and the whole word."""
    marked = b"^" + word + b"$"
    return {marked, *(marked[k:k + PIECE] for k in range(len(marked) - PIECE + 1))}


def suspicious_words(bags: list[set[bytes]], toxic: np.ndarray) -> list[bytes]:
    """The words that make texts toxic, those of each family of spellings spread over the list.

    Texts are counted per piece of a word, so all forms of an insult add to the same evidence. A
    piece counts as toxic when it is far more frequent among toxic texts than among clean ones,
    by more than chance would do it for any piece."""
    number, places = defaultdict(), {}
    number.default_factory = number.__len__
    for word in sorted(set().union(*bags) - {b""}):
        places[word] = np.array([number[p] for p in sorted(pieces_of(word))])
    seen, words = np.zeros((2, len(number))), (Counter(), Counter())
    for bag, label in zip(bags, toxic.astype(int)):
        own = [places[w] for w in bag if w]
        if own:
            seen[label, np.unique(np.concatenate(own))] += 1
        words[label].update(bag)
    share, texts = toxic.mean(), np.maximum(seen.sum(axis=0), 1)
    part = np.clip(seen[1] / texts, 1e-9, 1 - 1e-9)
    evidence = texts * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
    pure = seen[1] / toxic.sum() > LEAST_RATIO * seen[0] / (~toxic).sum()
    evidence = np.where(pure, evidence, 0)
    families = defaultdict(list)
    for word, _ in words[1].most_common():
        if word and words[1][word] * (1 - share) > LEAST_RATIO * words[0][word] * share:
            best = places[word][evidence[places[word]].argmax()]
            if evidence[best] >= np.log(10 * len(number)):
                families[best].append(word)
    return [w for turn in zip_longest(*families.values()) for w in turn if w]


def train_toxicity_model(
    texts: list[str], toxic: np.ndarray, landmarks: int = 200, rounds: int = 2, seed: int = 3,
    common: int = 1000, usual: int = 6000, mistaken: int = 5000, fallback: int = 20,
) -> SubsequenceSvm | None:
    """Fit on texts that are labelled as a whole.

    What makes a text toxic is some of its words: those of ``suspicious_words``. Clean words are a
    sample of the others in clean texts, the most common ones, and in later rounds those that the
    machine wrongly suspects. None without texts of both kinds.

    ``landmarks`` is the number of landmark words. Of the clean words the machine learns the
    ``common`` most frequent, ``usual`` drawn ones, and in every later round the ``mistaken`` ones that
    come closest to being suspected. Where no word makes texts toxic beyond chance, the ``fallback``
    most frequent words of toxic texts alone stand in. Words beyond these numbers are still scored."""
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        return None
    draw, bags = np.random.default_rng(seed), [words_of(t) for t in texts]
    bad, good = Counter(), Counter()
    for bag, label in zip(bags, toxic):
        (bad if label else good).update(bag)
    suspects = suspicious_words(bags, toxic) or [w for w, _ in bad.most_common() if w and not good[w]][:fallback] or [b"-"]
    for word in suspects:
        good.pop(word, None)
    others = sorted(good)
    clean = [w for w, _ in good.most_common(common)] + [others[k] for k in draw.permutation(len(others))[:usual]]
    for turn in range(rounds):
        chosen = suspects[:landmarks // 2]
        model = SubsequenceSvm([*dict.fromkeys(chosen + clean[-(landmarks - len(chosen)):])])
        words = [*dict.fromkeys(suspects + clean)]
        model.fit(words, np.arange(len(words)) < len(suspects))
        if turn < rounds - 1:
            margin = margins_of(model, others)
            clean += sorted((w for w in others if margin[w] > -0.7), key=margin.get)[-mistaken:]
    known = margins_of(model, [*set().union(*bags)])
    return calibrated(model, np.array([top_margins(known, bag) for bag in bags]), toxic)


def top_margins(margin: dict[bytes, float], bag: set[bytes]) -> list[float]:
    """The largest and the second largest margin in a text: one suspicious word may be a quotation."""
    return (nlargest(2, map(margin.__getitem__, bag)) + [FLOOR, FLOOR])[:2]


def margins_of(model: SubsequenceSvm, words: list[bytes]) -> dict[bytes, float]:
    """Each word's margin, computed some thousand words of similar length at a time."""
    words = sorted(words, key=len)
    parts = [model.margins(words[k:k + 4000]) for k in range(0, len(words), 4000)]
    return dict(zip(words, np.maximum(np.concatenate(parts), FLOOR).tolist())) if parts else {}


def calibrated(model: SubsequenceSvm, top: np.ndarray, toxic: np.ndarray) -> SubsequenceSvm:
    """Fit the logistic curve that turns a text's top margins into a probability."""
    x, w = np.column_stack([top, np.ones(len(top))]), np.array([1.0, 0.0, 0.0])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w).sum() - toxic @ (x @ w) + 0.005 * w @ w

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), x.T @ (p - toxic) + 0.01 * w)
        # a full step may overshoot where few texts lie between the classes
        tries = [np.clip(w - step / 2**n, [0.1, 0, -20], [20, 20, 20]) for n in range(12)]
        w = min([w, *tries], key=loss)
    model.slopes, model.level = w[:2], w[2]
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 4000) -> pd.DataFrame:
    """About ``most`` labelled texts, ``text`` and ``toxic``, with up to half of them toxic.

    Their ids, no more than about ``most``, go to every task, so that texts are not shuffled to find
    them. Every row of ``labels`` may decide which texts are drawn: leave out those held back."""
    known = labels.where("toxic is not null").select("doc_id", "toxic").distinct()
    number = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most / 2 / max(number.get(1, 0), 1)).otherwise(most / 2 / max(number.get(0, 0), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = F.broadcast(known.where(draw < share))
    found = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", "toxic").toPandas()
    # the same model whatever order the rows come in
    return found.sort_values(["toxic", "text"], ignore_index=True)


def score_toxicity(docs: DataFrame, model: SubsequenceSvm | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole ``text``: that of its two most
    toxic words.

    Null and empty texts have the score of a text in which nothing is toxic; without a model
    every score is 0."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            top = np.full((len(rows), 2), FLOOR)
            for at in range(0, len(rows) if model else 0, 1000):
                bags = [words_of(t) for t in rows.text.iloc[at:at + 1000]]
                margin = margins_of(model, [*set().union(*bags)])
                top[at:at + len(bags)] = [top_margins(margin, bag) for bag in bags]
            score = model.probability(top) if model else np.zeros(len(rows))
            yield pd.DataFrame({"doc_id": rows.doc_id, "score": score})

    return with_null_ids(docs.select(filled_id(), "text").mapInPandas(scored, "doc_id long, score double"))
