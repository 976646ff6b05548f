"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, words padded
with blanks) of a language in order. A document gets such a list of its own,
and the language whose profile has the n-grams in the most similar places wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.hashing import sorted_counts
from starloom.llm.sampling import key_remainder, labelled_sample

UNDETERMINED = "und"
PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 3000
_BLANK = 32
_COUNTED = 500_000


@cache
def _letters() -> np.ndarray:
    """Lower-case form of every letter's code point; a blank for everything else."""
    table = np.full(0x110000, _BLANK, np.int64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngrams(text: str | None) -> np.ndarray:
    """Codes of all runs of one to three letters of the text, blanks standing for word edges.

    A text that is null or has no letter gives an empty array.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    a = np.r_[_BLANK, _letters()[points], _BLANK]
    a = a[np.r_[True, (a[1:] != _BLANK) | (a[:-1] != _BLANK)]]  # one blank between words
    letter = a != _BLANK
    if not letter.any():
        return np.zeros(0, np.int64)
    pairs = (a[:-1] << 21) | a[1:]
    return np.concatenate([a[letter], pairs, ((pairs[:-1] << 21) | a[2:])[letter[1:-1]]])


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties in code order."""
    values, counts = sorted_counts(grams)
    return values[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class LanguageProfiles:
    """Rank of every n-gram in each language's profile; ``size`` where the profile lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1: how much nearer it lies than the runner-up.

        Equal distances go to the first language in alphabetical order. Texts
        without a letter, or profiles learned from no rows, give ``und`` and 0.
        """
        top = ranked(ngrams(text), self.size)
        if not len(top) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = self.grams[at] == top
        places = np.arange(len(top))[known, None]
        ranks = self.ranks[at[known]]
        moved = np.where(ranks < self.size, np.abs(ranks - places), self.size)
        distance = moved.sum(0) + self.size * np.count_nonzero(~known)
        best = int(np.argmin(distance))
        others = np.delete(distance, best)
        nearest = others.min() if len(others) else self.size * len(top)
        return self.languages[best], float(nearest / max(nearest + distance[best], 1))


def _gram_counts(batches):
    """(label, gram, n), counted over a few hundred thousand n-grams of a label at a time."""
    for batch in batches:
        for label, texts in batch.groupby("label")["text"]:
            pending, held = [], 0
            for i, text in enumerate(texts, 1):
                pending.append(ngrams(text))
                held += len(pending[-1])
                if held > _COUNTED or i == len(texts):
                    grams, n = sorted_counts(np.concatenate(pending))
                    yield pd.DataFrame({"label": label, "gram": grams, "n": n})
                    pending, held = [], 0


def learn_profiles(docs: DataFrame, key: str = "doc_id", size: int = PROFILE_SIZE,
                   per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageProfiles:
    """Profiles of the languages named in ``lang``, from at most ``per_language`` texts each.

    Needs the columns ``key``, ``text`` and ``lang``. What returns to the driver
    is ``size`` n-grams a language.
    """
    sample = labelled_sample(docs, docs, key, "lang", per_language)
    order = Window.partitionBy("label").orderBy(F.desc("n"), "gram")
    rows = (
        sample.mapInPandas(_gram_counts, "label string, gram long, n long")
        .groupBy("label", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
        .select("label", "gram", "place").toPandas()
    )
    languages = sorted(rows["label"].unique())
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    ranks[np.searchsorted(grams, rows["gram"]), np.searchsorted(languages, rows["label"])] = rows["place"]
    return LanguageProfiles(languages, grams, ranks, size)


def predicted_language(profiles: LanguageProfiles, text: Column) -> Column:
    """Struct (lang, score) predicted from a text column."""
    shared = profiles

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.predict(t) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(text)  # evaluated once, however often its fields are used


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document.

    Profiles come from the documents with a known language whose key does not
    fall into the held-out third.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = key_remainder("doc_id", 3) == 1
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       predicted_language(profiles, F.col("text")).alias("_p")).select(
        "doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"))


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told from their text, all columns kept.

    Rejected are null and empty texts and texts without a single letter.
    Profiles are learned from the rows' own ``lang`` column. Where no row has a
    language, every text with a letter stays.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    verdict = "_" + "_".join(docs.columns)  # longer than any column's name, so it clashes with none
    return (docs.withColumn(verdict, predicted_language(profiles, docs["text"]))
            .where(F.col(f"`{verdict}`.lang") != UNDETERMINED).select(*(f"`{c}`" for c in docs.columns)))
