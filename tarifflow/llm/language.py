"""Language identification with character language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from tarifflow.llm.ngrams import BackoffTable, packed
from tarifflow.sources import read_table

ORDER, BITS = 4, 12
# Labelled text that is learned from, in characters per language; a random choice of whole documents.
SAMPLE_CHARS = 3_000_000
SLICE_CHARS = 1_000_000
# Documents of one language differ by at least this much in cross-entropy per symbol, however long they are.
LEAST_SPREAD = 0.05
UNKNOWN = "und"
VERDICT = StructType().add("lang_pred", StringType()).add("score", DoubleType()).add("rejected", BooleanType())


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """A 12-bit symbol per code point: its lower-case letter, or 0 for all that are no letters."""
    table = np.zeros(0x110000, np.int16)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            lower = ord(char.lower()[0])
            table[point] = (lower ^ lower >> BITS) & 0xFFF or 1
    return table


def letter_grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts: the first text's number, n-grams and, per text, where they begin (with the end).

    Runs of anything but letters count as one blank; a text without letters has no n-grams.
    """
    first, size, part = 0, 0, []
    for i, text in enumerate([*texts, None]):
        if part and (i == len(texts) or size + len(text or "") > SLICE_CHARS):
            points = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
            symbols = _symbols()[points]
            lengths = np.array([len(t) for t in part])
            owner = np.repeat(np.arange(len(part)), lengths)
            keep = symbols != 0
            keep[1:] |= symbols[:-1] != 0
            letters = np.bincount(owner[symbols != 0], minlength=len(part))
            if not letters.all():
                keep &= letters[owner] > 0
            cuts = np.searchsorted(owner[keep], np.arange(len(part) + 1))
            yield first, packed(symbols[keep], cuts[:-1], BITS, ORDER), cuts
            first, size, part = i, 0, []
        size += len(text or "")
        part.append(text or "")


def kneser_ney(counts: pd.DataFrame, models: int) -> BackoffTable:
    """Interpolated Kneser-Ney models from counts of the longest n-grams: ``model``, ``key``, ``n``.

    Shorter n-grams count by how many different symbols come before them. All models share the sorted
    keys, and each n-gram of any model has its full interpolated probability in every one.
    """
    table = BackoffTable(BITS, ORDER, np.zeros(models, np.float32))
    levels = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):
        shorter = levels[n + 1].assign(key=levels[n + 1]["key"] & table.mask(n))
        levels[n] = shorter.groupby(["model", "key"], as_index=False).size().rename(columns={"size": "n"})
    lower = None
    for n in range(1, ORDER + 1):
        keys = np.unique(levels[n]["key"].to_numpy())
        number = np.zeros((len(keys), models))
        number[np.searchsorted(keys, levels[n]["key"]), levels[n]["model"]] = levels[n]["n"]
        once, twice = (number == 1).sum(axis=0), (number == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, place = np.unique(keys >> BITS, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), models))
        np.add.at(total, place, number)
        np.add.at(kinds, place, number > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if n == 1:
            table.unseen = np.log(weight[0] / (1 << BITS)).astype(np.float32)
            below = 1.0 / (1 << BITS)
        else:
            table.contexts[n - 1] = contexts, np.log(weight).astype(np.float32)
            below = lower[1][np.searchsorted(lower[0], keys & table.mask(n - 1))]
        p = np.maximum(number - discount, 0) / np.maximum(total, 1)[place] + weight[place] * below
        table.grams[n] = keys, np.log(p).astype(np.float32)
        lower = keys, p
    return table


@dataclass
class LanguageModel:
    """Character models of some languages, and how sure and how unusual their verdicts are.

    ``steepness`` and ``offset`` turn the lead over the second-best language into the probability of
    being right. ``usual`` is the cross-entropy of labelled text in each language. Texts differ from it by
    ``noise`` over the root of their length, and by ``spread`` however long they are; ``limit`` is how many
    times both together a text may lie above it before it counts as no known language.
    """

    languages: list[str]
    table: BackoffTable
    steepness: float = 1.0
    offset: float = 0.0
    usual: np.ndarray | float = 0.0
    noise: float = 1.0
    spread: float = LEAST_SPREAD
    limit: float = float("inf")

    def losses(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Scored letters and blanks of each text, and its cross-entropy per symbol in each language."""
        number, loss = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.languages)))
        for first, keys, cuts in letter_grams(texts):
            number[first:first + len(cuts) - 1] = np.diff(cuts)
            full = np.flatnonzero(np.diff(cuts))
            if len(full):
                sums = np.add.reduceat(self.table.score(keys), cuts[full], axis=0, dtype=float)
                loss[first + full] = -sums / np.diff(cuts)[full, None]
        return number, loss

    def excess(self, number: np.ndarray, loss: np.ndarray) -> np.ndarray:
        """How far each text lies above the usual cross-entropy of its best language, in usual differences."""
        usual = np.broadcast_to(self.usual, loss.shape[1:])[loss.argmin(axis=1)]
        return (loss.min(axis=1) - usual) / np.sqrt(self.noise ** 2 / np.maximum(number, 1) + self.spread ** 2)

    def verdicts(self, number: np.ndarray, loss: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language (its place), the probability that it is right, and whether the text is rejected."""
        ranked = np.sort(loss, axis=1)
        lead = (ranked[:, 1] - ranked[:, 0] if loss.shape[1] > 1 else np.ones(len(loss))) * np.sqrt(number)
        sure = 1 / (1 + np.exp(-np.clip(self.steepness * lead + self.offset, -30, 30)))
        return loss.argmin(axis=1), sure, (number == 0) | (self.excess(number, loss) > self.limit)

    def calibrate(self, number: np.ndarray, loss: np.ndarray, truth: np.ndarray) -> None:
        """Sets the calibration from labelled texts that the character models have not seen."""
        best = loss.argmin(axis=1)
        ranked = np.sort(loss, axis=1)
        lead = (ranked[:, 1] - ranked[:, 0]) * np.sqrt(number) if loss.shape[1] > 1 else np.ones(len(loss))
        right = best == truth
        # Smoothed targets keep the slope finite when every verdict is right.
        target = np.where(right, (right.sum() + 1) / (right.sum() + 2), 1 / ((~right).sum() + 2))
        x, w = np.column_stack([lead, np.ones(len(lead))]), np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        self.steepness, self.offset = float(max(w[0], 0)), float(w[1])
        overall = np.average(ranked[:, 0], weights=number)
        self.usual = np.array([np.average(ranked[best == i, 0], weights=number[best == i]) if (best == i).any() else overall
                               for i in range(loss.shape[1])])
        apart = ranked[:, 0] - self.usual[best]
        self.noise = float(np.sqrt(np.mean(number * apart ** 2))) or 1.0
        self.spread = max(LEAST_SPREAD, float(np.sqrt(np.average(apart ** 2, weights=number))))
        self.limit = 2 * max(3.0, float(self.excess(number, loss).max()))


def fit_language_model(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModel | None:
    """Learns the languages in ``lang`` from ``text``; None if no row has both a language and letters.

    Of each language about ``sample_chars`` characters are used, drawn as whole documents by a hash of
    their text. Four fifths of the documents train the models and one fifth calibrates them.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    totals = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"))
    draw = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    sample = (labelled.join(totals, "lang").where(draw * F.col("chars") < sample_chars)
              .select("lang", "text", (F.pmod(F.xxhash64("text", F.lit(23)), F.lit(5)) == 0).alias("calibrates")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in dict.fromkeys(names):
                own = batch.filter(pa.array(names == name))
                for _, keys, _ in letter_grams(own.column(1).to_pylist()):
                    key, n = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(key), pa.string()), "key": key, "n": n})

    counts = (sample.where("NOT calibrates").select("lang", "text").mapInArrow(count, "lang string, key long, n long")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    counts["model"] = counts["lang"].map({name: i for i, name in enumerate(languages)})
    model = LanguageModel(languages, kneser_ney(counts[["model", "key", "n"]], len(languages)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, loss = model.losses(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_pydict({"lang": batch.column(0), "n": number, "loss": pa.array(list(loss))})

    rows = (sample.where("calibrates").select("lang", "text")
            .mapInArrow(measure, "lang string, n long, loss array<double>").where("n > 0").toPandas())
    rows = rows[rows["lang"].isin(languages)]
    if len(rows):
        model.calibrate(rows["n"].to_numpy(), np.stack(rows["loss"]), rows["lang"].map(languages.index).to_numpy())
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (by default ``doc_id``) with ``lang_pred``, ``score`` and ``rejected``.

    The whole text is scored, and the language with the lowest cross-entropy per symbol wins. ``score`` is
    the calibrated probability that it is right. A null text, or one without a letter, is ``und`` with
    score 0 and rejected, as is every text without a model. A text unlike all languages keeps its best
    guess but is rejected. Equal cross-entropies go to the first language by name. Repeated rows are judged
    alike; an empty table gives no rows. ``keep`` can't hold columns of the three new names.
    """
    def identify(texts: pd.Series) -> pd.DataFrame:
        texts = texts.tolist()
        if model is None:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
        number, loss = model.losses(texts)
        best, sure, rejected = model.verdicts(number, loss)
        return pd.DataFrame({"lang_pred": [model.languages[i] if n else UNKNOWN for i, n in zip(best, number)],
                             "score": np.where(number > 0, sure, 0.0), "rejected": rejected})

    verdict = F.pandas_udf(identify, VERDICT)(F.col("text").cast("string")).alias("_verdict")
    keep = keep or ["doc_id"]
    return docs.select(*keep, verdict).select(*keep, "_verdict.lang_pred", "_verdict.score", "_verdict.rejected")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that is never learned from: a CRC-32 of the id leaves 1 modulo 3.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
