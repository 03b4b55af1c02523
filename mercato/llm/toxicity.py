"""Toxicity scores from a string-kernel support vector machine with Nyström landmarks.

The kernel compares two words by the subsequences of four and six letters that they share. A
subsequence may skip foreign letters, which halves its weight each time, so ``idxiot`` still
resembles ``idiot``. Punctuation inside a word is dropped, digits and signs that pass for
letters are read as those, and letters spelled out one by one (``i d i o t``) are read as one word.

Training sentences take their document's label. Words that are far more frequent in toxic
sentences, alone or as the beginning of longer words, stand for those sentences; words of clean
sentences are the other class, and those that the machine mistakes are added in further passes.
Spark counts the words of all labelled documents and looks for mistakes among them; only words that
the machine is fitted to reach the driver.
Landmarks give an explicit feature map (Nyström), in which the machine is linear. As the kernel
is a sum over subsequences, the trained machine folds into one table of subsequence weights,
and a text is scored by table look-ups. A logistic curve turns the strength and number of a
document's toxic words, seen against its length, into its score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import labelled_documents
from mercato.session import build_session, materialize

#: Number of subsequence weights; subsequences are hashed to one of them.
BUCKETS = 1 << 22
#: Places of a subsequence's letters after its first, and its weight: four letters with any gaps, or six with one gap at most.
STEPS = [((a, a + b, a + b + c), 0.5 ** (a + b + c - 3)) for a in (1, 2) for b in (1, 2) for c in (1, 2)]
STEPS += [(tuple(at + (at > gap) for at in range(1, 6)), 0.5 ** (gap < 5)) for gap in (5, 4, 3, 2, 1, 0)]
SPACE, START, DROP = 0, 31, 255
#: Longer words are judged in windows of this many letters that overlap by half.
WINDOW = 24
#: Least log-likelihood ratio by which a word or its beginning counts as typical of toxic sentences.
EVIDENT = 15.0
#: A worker remembers the outputs of this many words.
REMEMBERED = 300_000
#: The new words of this many texts are judged in one go.
TOGETHER = 50
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Words that the machine learns from, and the ends of sentences.
LETTERS, SENTENCE_END = r"\p{L}{2,24}", r"[.!?\n]+"
#: Marks that make no difference to a word.
MARKS = ".,;:!?\"'()-"
#: Three or more single characters in a row, set apart by white space.
SPELLED = re.compile(r"(?<!\S)\S(?:\s{1,3}\S){2,}(?!\S)")


def _symbol_table() -> np.ndarray:
    """Symbol of each code point up to 0xFFFF: 1-26 for a-z, 27-30 for other letters."""
    table = np.full(0x10000, DROP, np.uint8)
    for code in range(0x10000):
        char = LOOKALIKES.get(chr(code), chr(code))
        if "a" <= char <= "z":
            table[code] = ord(char) - 96
        elif char.isalpha():
            table[code] = 27 + ord(char) % 4
    table[ord(" ")], table[2] = SPACE, START
    return table


_TABLE = _symbol_table()


def _layout(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words with a start mark each and two blanks between, the marks' positions, and the lengths.

    Subsequences skip one place at a time, so none gets past two blanks.
    """
    text = "".join(f"\x02{word}  " for word in words).lower() + "      "
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    symbols = _TABLE[np.minimum(codes, 0xFFFF)]
    symbols = symbols[symbols != DROP]
    starts = np.flatnonzero(symbols == START)
    return symbols, starts, np.diff(starts, append=len(symbols) - 6) - 2


def _subsequences(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Bucket of the subsequence that begins at each position, per pattern of places; 0 where it leaves the word."""
    n = len(symbols) - 6
    for places, weight in STEPS:
        codes, inside = symbols[:n].astype(np.uint32), symbols[:n] > 0
        for at in places:
            letters = symbols[at:n + at]
            codes = codes << 5 | letters
            inside &= letters > 0
        yield ((codes * np.uint32(2654435761)) >> np.uint32(10) | np.uint32(1)) * inside, weight


def _pieces(word: str) -> list[str]:
    """A word free of marks, or the windows of a long one."""
    word = word.replace("\x02", "").replace(" ", "")
    if len(word) <= WINDOW:
        return [word]
    return [word[at:at + WINDOW] for at in range(0, len(word) - WINDOW // 2, WINDOW // 2)]


def _norms() -> np.ndarray:
    """Length of a word's feature vector by its number of symbols."""
    spans = np.array([places[-1] for places, _ in STEPS])
    weights = np.array([weight for _, weight in STEPS])
    sizes = np.arange(3 * WINDOW)[:, None]
    return np.sqrt(np.maximum((np.maximum(sizes - spans, 0) * weights ** 2).sum(1), 1.0))


_NORMS = _norms()


@dataclass
class ToxicityModel:
    """Weight of each subsequence, and the slopes and offset that turn a document's evidence into a score."""

    weights: np.ndarray
    slopes: np.ndarray = field(default_factory=lambda: np.zeros(4))
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def outputs(self, words: list[str]) -> np.ndarray:
        """Machine output of each word of at most ``WINDOW`` letters."""
        symbols, starts, lengths = _layout(words)
        n = len(symbols) - 6
        found = np.zeros(len(symbols), np.float32)
        for codes, weight in _subsequences(symbols):
            found[:n] += weight * self.weights[codes]
        return np.add.reduceat(found, starts) / _NORMS[np.minimum(lengths, len(_NORMS) - 1)]

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Per text: the highest output of any word, and logarithms of how many are toxic, are clearly so, and exist.

        Words are counted once, whatever their case and marks, each output from 0 to 1. An empty text has four zeros.
        """
        rows = np.zeros((len(texts), 4))
        for at in range(0, len(texts), TOGETHER):
            found = [self._words(text) for text in texts[at:at + TOGETHER]]
            self._remember(set().union(*found))
            for row, words in zip(rows[at:at + TOGETHER], found, strict=True):
                outputs = sorted(min(output, 1.0) for output in map(self.known.__getitem__, words) if output > 0)
                clearly = math.fsum(2 * output - 1 for output in outputs if output > 0.5)
                row[:] = outputs[-1] if outputs else 0.0, math.log1p(math.fsum(outputs)), math.log1p(clearly), math.log1p(len(words))
        return rows

    @staticmethod
    def _words(text: str) -> set[str]:
        text = text.lower()
        for mark in MARKS:
            text = text.replace(mark, "")
        words = set(text.split())
        words.update("".join(run.split()) for run in SPELLED.findall(text))
        return words

    def _remember(self, words: set[str]) -> None:
        """Find the outputs of words that are not known yet."""
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(words)
        for at in range(0, len(new), 5_000):
            part = new[at:at + 5_000]
            pieces = [_pieces(word) for word in part]
            outputs = self.outputs([piece for of in pieces for piece in of])
            first = np.cumsum([0] + [len(of) for of in pieces[:-1]])
            self.known.update(zip(part, np.maximum.reduceat(outputs, first).tolist(), strict=True))

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.slopes + self.offset, -30, 30)))


class _Kernel:
    """Kernel values between words and a fixed list of landmarks."""

    def __init__(self, landmarks: list[str]):
        word, codes, values = self._features(landmarks)
        self.codes, column = np.unique(codes, return_inverse=True)
        self.rows = np.zeros((len(self.codes), len(landmarks)))
        np.add.at(self.rows, (column, word), values)

    @staticmethod
    def _features(words: list[str]) -> tuple[np.ndarray, ...]:
        """(word, subsequence, value) of every subsequence of every word."""
        symbols, starts, lengths = _layout(words)
        owner = np.cumsum(symbols == START) - 1
        norms = _NORMS[np.minimum(lengths, len(_NORMS) - 1)]
        parts = []
        for codes, weight in _subsequences(symbols):
            at = np.flatnonzero(codes)
            parts.append((owner[at], codes[at], weight / norms[owner[at]]))
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def __call__(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), self.rows.shape[1]))
        for at in range(0, len(words), 50):
            word, codes, values = self._features(words[at:at + 50])
            near = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            hit = np.flatnonzero(self.codes[near] == codes)
            hit = hit[np.argsort(word[hit], kind="stable")]
            if len(hit):
                owners, first = np.unique(word[hit], return_index=True)
                out[at + owners] = np.add.reduceat(self.rows[near[hit]] * values[hit][:, None], first)
        return out


def _linear_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Weights that minimise the squared hinge loss, by Newton steps over the rows inside the margin."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        rows = x[inside]
        a = rows * cost[inside][:, None]
        new = np.linalg.solve(a.T @ rows + ridge * cost.sum() * np.eye(x.shape[1]), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, labels: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Slopes of a logistic curve over rows that count so many times, the clean class weighing twice as much."""
    w = np.zeros(x.shape[1])
    weight = times * np.where(labels == 1, 0.5 / max(times @ labels, 1), 1.0 / max(times @ (1 - labels), 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = x.T @ (weight * (p - labels)) + 1e-4 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w)), step)
    return w


def _calibrate(evidence: np.ndarray, labels: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset that turn the documents' evidence into scores.

    Toxic words never lower a score and harmless ones never raise it: evidence that would is left out.
    """
    signs, used = np.array([1, 1, 1, -1]), [0, 1, 2, 3]
    while True:
        w = _logistic(np.column_stack([evidence[:, used], np.ones(len(evidence))]), labels, times)
        right = w[:-1] * signs[used]
        if not used or right.min() >= 0:
            slopes = np.zeros(4)
            slopes[used] = w[:-1]
            return slopes, float(w[-1])
        del used[int(right.argmin())]


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, clean, toxic): how many different words each word follows in each class.

    Copies repeat a word after the same word, so they add nothing.
    """
    sentences = texts.select("label", F.explode(F.split(F.lower("text"), SENTENCE_END)).alias("sentence"))
    words = sentences.select("label", F.regexp_extract_all("sentence", F.lit(LETTERS), F.lit(0)).alias("words"))
    pairs = words.select("label", F.explode(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words").alias("before"))).alias("pair")).where("pair.words IS NOT NULL")
    different = pairs.select("label", F.col("pair.words").alias("word"), F.hash("pair.before").alias("before")).distinct()
    return different.groupBy("word").agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))


def _stems() -> Column:
    """The word and its beginnings of four letters or more."""
    return F.transform(F.sequence(F.lit(4), F.greatest(F.length("word"), F.lit(4))), lambda end: F.left("word", end))


def _witnesses(words: DataFrame) -> DataFrame:
    """(word, toxic) of the words that make sentences toxic.

    A word is a witness if it or its beginning is much more frequent in toxic sentences, by the
    log-likelihood ratio of a Poisson count.
    """
    total = words.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    share = (total["toxic"] or 0) / max(total["clean"] or 0, 1)
    stems = words.withColumn("stem", F.explode(_stems()))
    seen, expected = F.col("seen"), F.col("expected")
    telling = (stems.groupBy("stem").agg(F.sum("toxic").alias("seen"), ((F.sum("clean") + 0.5) * share).alias("expected"))
               .where((seen > 4 * expected) & (seen * F.ln(seen / expected) - seen + expected > EVIDENT)))
    return stems.where("toxic > 0").join(telling, "stem", "left_semi").select("word", "toxic").distinct()


def _mistaken(words: DataFrame, model: ToxicityModel, n: int) -> DataFrame:
    """The ``n`` clean words with the highest outputs."""
    shared = words.sparkSession.sparkContext.broadcast(model.weights)

    @F.pandas_udf("double")
    def output(found: pd.Series) -> pd.Series:
        machine, found = ToxicityModel(shared.value), found.tolist()
        parts = [machine.outputs(found[at:at + 20_000]) for at in range(0, len(found), 20_000)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return words.withColumn("output", output("word")).orderBy(F.desc("output"), "word").limit(n)


def _evidence_cells(texts: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Evidence of all texts, their labels, and how many texts each row stands for.

    Texts of one label whose evidence agrees to a tenth are one row with their mean, so the rows don't grow with the texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def evidence(found: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.evidence(found.tolist())))

    each = texts.select("label", evidence("text").alias("e")).select("label", *[F.col("e")[i].alias(f"e{i}") for i in range(4)])
    cells = each.groupBy("label", *[F.round(f"e{i}", 1).alias(f"cell{i}") for i in range(4)]).agg(
        *[F.avg(f"e{i}").alias(f"e{i}") for i in range(4)], F.count("*").alias("n"))
    rows = np.array([(*(r[f"e{i}"] for i in range(4)), r["label"], r["n"]) for r in cells.orderBy("label", *[f"cell{i}" for i in range(4)]).collect()])
    return rows[:, :4], rows[:, 4], rows[:, 5]


def _word_machine(chosen: list[str], positive: dict[str, int], negative: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Subsequences and their weights that tell positive from negative words (with their counts), by the landmarks ``chosen``."""
    kernel = _Kernel(chosen)
    values, vectors = np.linalg.eigh(kernel(chosen))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    x = kernel([*positive, *negative]) @ root
    y = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
    often, usual = np.sqrt(list(positive.values())), np.sqrt(list(negative.values()))
    cost = np.concatenate([0.5 * often / often.sum(), 0.5 * usual / usual.sum()])
    return kernel.codes, kernel.rows @ (root @ _linear_machine(x, y, cost))


def train_toxicity(texts: DataFrame | list[tuple[int, str, int]], landmarks: int = 300, passes: int = 4) -> ToxicityModel:
    """Learn from (document, text, label) rows; without both classes every text gets the score 0.5."""
    if isinstance(texts, list):
        texts = build_session().createDataFrame(texts, "document long, text string, label int")
    model = ToxicityModel(np.zeros(BUCKETS, np.float32))
    words = materialize(_word_counts(texts), "words")
    bad = {r["word"]: r["toxic"] for r in _witnesses(words).collect()}
    everyday = words.where("clean > 0")
    clean = {r["word"]: r["clean"] for r in everyday.orderBy(F.xxhash64("word"), "word").limit(4000).collect()}
    if not bad or not clean:
        return model
    positive = dict(sorted(bad.items()))
    frequent = sorted(bad, key=lambda word: (-bad[word], word))[:landmarks // 2]
    for step in range(passes):
        if step:
            clean |= {r["word"]: r["clean"] for r in _mistaken(everyday, model, 1000).collect()}
        chosen = frequent + [word for word in list(clean)[-(landmarks - len(frequent)):] if word not in bad]
        codes, weights = _word_machine(chosen, positive, clean)
        model.weights[:] = 0
        model.weights[codes] = weights
    model.slopes, model.offset = _calibrate(*_evidence_cells(texts, model))
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the whole texts of all labelled documents outside the evaluation fold."""
    return train_toxicity(materialize(labelled_documents(documents, labels, "toxic"), "labelled"))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``documents`` with ``toxicity`` from 0 to 1, higher for likelier toxic texts.

    The whole text is scored; an empty or null text has no bad word and gets the lowest score.
    A column named ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.fillna("").tolist()), dtype="float64")

    return documents.withColumn("toxicity", score("text"))
