"""Language of a text by compression: the dictionary that shortens it most wins.

Each language has a Zstandard dictionary of plain sample text. A text in that
language repeats the dictionary's words and endings, so it takes fewer bytes.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
# Short matches count, so that short texts differ too; the frame holds nothing but the text.
SETTINGS = {
    "min_match": 3, "strategy": zstandard.STRATEGY_GREEDY, "search_log": 2,
    "write_content_size": False, "write_checksum": False, "write_dict_id": False,
}


def letters_only(text: str) -> str:
    """Lower-case words of letters, one space around each."""
    return NOT_LETTERS.sub(" ", f" {text.lower()} ")


def sample_texts(docs: DataFrame, training: Column, texts: int = 200, characters: int = 262_144) -> dict[str, str]:
    """Sample text by language from labelled rows where ``training`` holds; the commonest language first.

    This fits on a bounded sample: for each ``lang`` at most ``texts`` whole texts of up to
    ``characters / 8`` characters, those with the lowest hash of doc_id, joined
    and cut at ``characters``. The ids are chosen before any text is collected.
    Rows without a ``lang`` or text are not used.
    """
    rows = docs.where(training & F.col("lang").isNotNull() & F.length("text").between(1, characters // 8))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= texts)
    places = {(r["lang"], r["doc_id"]): r["place"] for r in chosen.collect()}
    found = rows.where(F.col("doc_id").isin([doc for _, doc in places])).select("lang", "doc_id", "text").collect()
    found = sorted((places[r["lang"], r["doc_id"]], r["lang"], r["text"]) for r in found if (r["lang"], r["doc_id"]) in places)
    common = docs.where(training & F.col("lang").isNotNull()).groupBy("lang").count()
    order = [r["lang"] for r in common.orderBy(F.desc("count"), "lang").collect()]
    samples = {lang: "\n".join(text for _, other, text in found if other == lang)[:characters] for lang in order}
    return {lang: text for lang, text in samples.items() if text}


class LanguageGuesser:
    """Compresses texts with one dictionary per language."""

    def __init__(self, samples: dict[str, str], part: int = 8192):
        self.part = part
        self.compressors = {}
        settings = zstandard.ZstdCompressionParameters.from_level(3, **SETTINGS)
        for lang, sample in samples.items():
            content = letters_only(sample).encode()
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language, and by which share it beats the next best, from 0 to 1.

        A long text is compressed in parts, all of it, so that it is held against the
        dictionary and not against its own beginning. Equal sizes go to the
        language that comes first among the samples.
        """
        body = letters_only(text or "").encode()
        if not any(map(str.isalpha, text or "")) or not self.compressors:
            return UNKNOWN, 0.0
        parts = [body[i : i + self.part] for i in range(0, len(body), self.part)]
        sizes = {lang: sum(len(c.compress(p)) for p in parts) for lang, c in self.compressors.items()}
        best, *others = sorted(sizes, key=sizes.get)
        return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def detect_language(docs: DataFrame, samples: dict[str, str], margin: float = 0.005) -> DataFrame:
    """Adds ``lang_pred, score`` and ``accepted`` to every row of ``docs``, from its ``text`` alone.

    ``score`` is the share by which the best dictionary beats the second; a text is
    accepted when that is above ``margin``. A text that is null or has no letter is
    ``und`` with score 0 and not accepted. Columns of ``docs`` with these three
    names are replaced; repeated rows stay.
    """
    held: list[LanguageGuesser] = []

    def guess(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(LanguageGuesser(samples))
        return pd.DataFrame([held[0].guess(t) for t in texts], columns=["lang_pred", "score"])

    # Not deterministic in name only: so that Spark runs it once, also below a filter on its result.
    once = F.pandas_udf(guess, "lang_pred string, score double").asNondeterministic()
    kept = docs.drop("lang_pred", "score", "accepted").withColumn("_guess", once("text"))
    return kept.select("*", "_guess.*").drop("_guess").withColumn("accepted", F.col("score") > margin)
