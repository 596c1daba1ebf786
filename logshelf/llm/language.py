"""Telling a text's language from a high-dimensional profile of its letters.

Every letter has a random vector of ones and minus ones. Three letters in a row are
bound into one vector: the letters' vectors, shifted by their place, are multiplied.
A text's profile is the sum over all its letter triples, a language's that over its
labelled texts. A text speaks the language whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 1024
LETTERS = 4096  # letters have vectors of their own up to this code point; later ones share them
SEED = 13
TEXT_CHARS = 1 << 20  # characters of texts that are worked on at once
BLOCK_TRIPLES, BLOCK_TEXTS = 4096, 256
UNKNOWN = "und"


class Profiles(NamedTuple):
    """Languages and, in the same order, their profiles scaled to length 1, less what all have in common."""

    languages: list[str]
    vectors: np.ndarray
    common: np.ndarray


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of the letters (0 is a gap between words) as first, second and third of a triple."""
    vectors = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTERS + 1, WIDTH))
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Per code point 0 if it isn't a letter, else the number of its vector."""
    codes = np.zeros(0x110000, np.int16)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    codes[letters] = 1 + letters % LETTERS
    return codes


def triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples of all texts in lower case: the different triples, and per occurrence the text and the triple's place.

    Whatever lies between two words counts as one gap, also before the first and after the last. Triples with a gap
    in the middle tell nothing about a word and are left out.
    """
    lowered = [text.lower() for text in texts]
    codes = letter_codes()[np.frombuffer("".join(f" {text} " for text in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    home = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in lowered])
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (home[1:] != home[:-1])  # one gap for many
    codes, home = codes[kept].astype(np.int64), home[kept]
    whole = (codes[1:-1] > 0) & (home[:-2] == home[2:])
    base = LETTERS + 1
    keys = ((codes[:-2] * base + codes[1:-1]) * base + codes[2:])[whole]
    different, place = np.unique(keys, return_inverse=True)
    return different, home[1:-1][whole], place


def bound(keys: np.ndarray) -> np.ndarray:
    """One vector per triple."""
    first, second, third = letter_vectors()
    base = LETTERS + 1
    return first[keys // base // base] * second[keys // base % base] * third[keys % base]


def profiles(texts: list[str]) -> np.ndarray:
    """The sum of the vectors of each text's triples, in whole numbers."""
    different, home, place = triples(texts)
    out = np.zeros((len(texts), WIDTH))
    order = np.argsort(place, kind="stable")
    home, place = home[order], place[order]
    for start in range(0, len(different), BLOCK_TRIPLES):
        part = slice(*np.searchsorted(place, [start, start + BLOCK_TRIPLES]))
        size = min(BLOCK_TRIPLES, len(different) - start)
        counts = np.bincount(home[part] * size + place[part] - start, minlength=len(texts) * size).reshape(len(texts), size)
        # Single precision holds whole numbers up to 2^24; a text with more triples of one block needs double.
        kind = np.float32 if counts.sum(axis=1).max() < 1 << 24 else np.float64
        out += counts.astype(kind) @ bound(different[start:start + size]).astype(kind)
    return out


def _groups(texts: list[str]) -> Iterator[slice]:
    """Neighbouring texts of about ``TEXT_CHARS`` characters together, or one longer text."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and (held + len(text) > TEXT_CHARS or i - start == BLOCK_TEXTS):
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if texts:
        yield slice(start, len(texts))


def learn(docs: DataFrame, labelled: Column) -> Profiles:
    """Profiles of the languages named in ``lang``, from all documents that ``labelled`` picks.

    Each text counts alike, whatever its length. NULL texts, texts without letters and rows without ``lang`` teach
    nothing. Tasks sum their texts first; one row per language reaches the driver.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
            for group in _groups(texts):
                vectors = profiles(texts[group])
                size = np.linalg.norm(vectors, axis=1, keepdims=True)
                # Whole numbers add up to the same in any order.
                steps = np.rint(vectors / np.maximum(size, 1) * 65536).astype(np.int64)
                for language in set(languages[group]):
                    sums[language] = sums.get(language, 0) + steps[languages[group] == language].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))],
                                         ["lang", "sums"])

    parts = docs.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text").mapInArrow(total, "lang string, sums array<bigint>")
    added = parts.groupBy("lang").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(WIDTH)]).alias("sums"))
    rows = sorted(added.collect(), key=lambda row: row["lang"])
    vectors = np.array([row["sums"] for row in rows], float).reshape(-1, WIDTH)
    some = np.linalg.norm(vectors, axis=1) > 0
    unit = vectors[some] / np.linalg.norm(vectors[some], axis=1, keepdims=True)
    common = unit.mean(axis=0) if len(unit) > 1 else np.zeros(WIDTH)
    return Profiles([row["lang"] for row, used in zip(rows, some) if used], unit - common, common)


def identify(text: Column, known: Profiles) -> Column:
    """Struct of ``lang_pred``, the language of a text, and ``score``, the cosine with that language's profile (0 at least).

    A NULL text, one without letters, and every text if no language is known are ``und`` with score 0.
    """
    length = np.maximum(np.linalg.norm(known.vectors, axis=1), 1e-12)

    @F.pandas_udf("lang_pred string, score double")
    def name(column: pd.Series) -> pd.DataFrame:
        texts = [text or "" for text in column]
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for group in _groups(texts) if known.languages else ():
            vectors = profiles(texts[group])
            size = np.linalg.norm(vectors, axis=1)
            rest = vectors / np.maximum(size, 1)[:, None] - known.common
            cosine = rest @ known.vectors.T / length / np.maximum(np.linalg.norm(rest, axis=1), 1e-12)[:, None]
            best = cosine.argmax(axis=1)
            for i in np.flatnonzero(size):
                languages[group.start + i] = known.languages[best[i]]
                scores[group.start + i] = min(1.0, max(0.0, cosine[i, best[i]]))
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return name(text)
