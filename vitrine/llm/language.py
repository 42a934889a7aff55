"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds its
three letters' vectors by multiplication, each rotated by its place; a text's
profile bundles (sums) the vectors of its trigrams, and a language's prototype
bundles the unit profiles of sample texts. A text gets the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import stored

DIMENSIONS = 1024
SAMPLE_ROWS = 2000  # texts per language, in expectation, that a prototype is built from
UNKNOWN = "und"
PIECE = 1 << 20  # letters handled at a time, whatever the length of a text
NGRAMS = 4096  # distinct trigrams whose vectors are held at a time


def letter_vector(code: int) -> np.ndarray:
    """The fixed random +1/-1 vector of a code point; 0 stands for a word's edge."""
    return np.random.default_rng([code, DIMENSIONS]).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _distinct(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and each value's index among them; linear while ``size`` is small."""
    if size > 1 << 24:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[codes] = True
    return np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[codes]


def _add_profiles(pieces: list[str], owners: list[int], out: np.ndarray) -> None:
    """Add the profile of each piece, but for its first and last character, to its owner's row."""
    points = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    present, symbol = _distinct(points, 1 << 21)
    letters = np.array([chr(c).isalpha() for c in present])
    codes = np.where(letters, present, 0)
    symbol = np.where(letters, np.arange(1, len(present) + 1), 0)[symbol]
    base = len(present) + 1
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    middle = np.flatnonzero((symbol[1:-1] > 0) & (owner[:-2] == owner[2:])) + 1
    if not len(middle):
        return
    pair, pairs = _distinct(symbol[middle - 1] * base + symbol[middle], base * base)
    ngram, index = _distinct(pairs.astype(np.int64) * base + symbol[middle + 1], len(pair) * base)
    vectors = np.stack([letter_vector(0), *(letter_vector(int(c)) for c in codes)])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    owner = owner[middle]
    profiles = np.zeros((len(pieces), DIMENSIONS), np.float32)
    for start in range(0, len(ngram), NGRAMS):
        part = ngram[start : start + NGRAMS]
        before, last = np.divmod(part, base)
        bound = first[pair[before] // base] * second[pair[before] % base] * vectors[last]
        here = slice(None) if len(ngram) <= NGRAMS else (index >= start) & (index < start + NGRAMS)
        counts = np.bincount(owner[here] * len(part) + index[here] - start, minlength=len(pieces) * len(part))
        profiles += counts.reshape(len(pieces), -1).astype(np.float32) @ bound
    np.add.at(out, owners, profiles)


def profiles(texts: list[str | None]) -> np.ndarray:
    """Unit profile of each text; all zero for a text without a letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    pieces, owners, held = [], [], 0
    for i, text in enumerate(texts):
        padded = f" {(text or '').lower()} "
        for start in range(0, len(padded) - 2, PIECE):
            pieces.append(padded[start : start + PIECE + 2])
            owners.append(i)
            held += len(pieces[-1])
            if held >= PIECE:
                _add_profiles(pieces, owners, out)
                pieces, owners, held = [], [], 0
    if pieces:
        _add_profiles(pieces, owners, out)
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norm > 0, norm, 1)


def fit_prototypes(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Prototype of each language in ``labelled`` (key, text, lang), rows without a language left out.

    A language with more than ``sample_rows`` rows is represented by a sample
    of about that many, chosen by a hash of the key; whole texts are used. The driver receives one vector per language and task of the sample.
    """
    known = labelled.where(F.col("lang").isNotNull()).select("key", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(float(sample_rows)) / F.count(F.lit(1))).alias("share"))
    share = stored(share, "language-shares")  # of known size, so few languages are broadcast and texts not shuffled
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(share, "lang").where(draw < F.col("share")).select("lang", "text")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = profiles(batch["text"].tolist())
            for lang, rows in batch.groupby("lang").indices.items():
                total[lang] = total.get(lang, 0) + vectors[rows].sum(axis=0, dtype=np.float64)
        if total:
            yield pd.DataFrame({"lang": list(total), "bundle": [v.tolist() for v in total.values()]})

    prototypes: dict[str, np.ndarray] = {}
    for row in sample.repartition(16).mapInPandas(bundle, "lang string, bundle array<double>").collect():
        prototypes[row.lang] = prototypes.get(row.lang, 0) + np.array(row.bundle)
    lengths = {lang: np.linalg.norm(v) for lang, v in prototypes.items()}
    return {lang: (v / lengths[lang]).astype(np.float32) for lang, v in sorted(prototypes.items()) if lengths[lang] > 0}


def language_udf(prototypes: dict[str, np.ndarray]):
    """Column function: text to a struct of ``lang_pred`` and ``score``, the cosine cut to 0..1.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text where no prototype exists. Of equal cosines the first language in
    alphabetical order wins.
    """
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, np.float32)]).T

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        vectors = profiles(texts.tolist())
        cosines = vectors @ matrix
        cosines[:, -1] = -2  # the last column stands for no language
        cosines[~vectors.any(axis=1), -1] = 2
        best = cosines.argmax(axis=1)
        score = np.where(best == len(names) - 1, 0, cosines[np.arange(len(best)), best])
        return pd.DataFrame({"lang_pred": names[best], "score": score.clip(0, 1).astype(float)})

    return identify
