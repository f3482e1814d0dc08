"""Language of texts by compression: a text shrinks most beside texts in its own language.

Each language has a dictionary of raw text for the compressor. A text is
compressed once with each, and the smallest result names the language. Only
letters are compared, in lower case: capitals, digits, markup and punctuation say
more about a text's form than about its language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

PIECE = 16 << 10
LEVEL = 5
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> bytes:
    """The text's words in lower case, without anything that is no letter."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


@dataclass(frozen=True)
class Languages:
    """Raw text by language, those with more documents first: they win ties."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for language, raw in self.dictionaries.items():
            shared = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, dict_size=len(raw), source_size=PIECE, write_content_size=False)
            shared.precompute_compress(compression_params=settings)
            made[language] = zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)
        return made


def classify(letters: bytes, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str | None, float]:
    """The language with the smallest result, and its share of the likelihood if a saved byte is worth one bit.

    Long texts are compressed in pieces, so that the dictionary counts from the
    first to the last. Without letters or languages there is no answer.
    """
    if not letters or not compressors:
        return None, 0.0
    pieces = [letters[i : i + PIECE] for i in range(0, len(letters), PIECE)]
    sizes = {language: sum(len(c.compress(p)) for p in pieces) for language, c in compressors.items()}
    best = min(sizes, key=sizes.get)
    return best, 1 / sum(2.0 ** max(-1000, sizes[best] - size) for size in sizes.values())


def learn_languages(docs: DataFrame, sample: int = 200, longest: int = 20_000, dictionary_bytes: int = 60_000) -> Languages:
    """Dictionaries from about ``sample`` texts in each language of ``docs`` (text, lang).

    The texts are chosen by their hashes, among those of at most ``longest``
    characters, and copies count once; rows without text or language are ignored. Whole
    texts are taken until a dictionary has ``dictionary_bytes``.
    """
    known = docs.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text", F.xxhash64("text").alias("h"))
    short = known.where(F.length("text") <= longest)
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).join(short.groupBy("lang").agg(F.approx_count_distinct("h").alias("texts")), "lang").collect()
    counts.sort(key=lambda r: (-r.n, r.lang))
    chosen = F.lit(False)
    for r in counts:
        share = min(1.0, sample / r.texts)
        chosen = chosen | ((F.col("lang") == r.lang) & (F.pmod("h", F.lit(1 << 30)) < int(share * (1 << 30)) + 1))
    texts: dict[str, list] = {r.lang: [] for r in counts}
    for r in short.where(chosen).groupBy("lang", "h").agg(F.min("text").alias("text")).collect() if counts else []:
        texts[r.lang].append((r.h, letters_of(r.text)))
    dictionaries = {}
    for language, found in texts.items():
        raw = b""
        for _, letters in sorted(found):
            if len(raw) >= dictionary_bytes:
                break
            raw += letters + b" "
        if len(raw) >= 8:  # the compressor takes shorter dictionaries for none
            dictionaries[language] = raw
    return Languages(dictionaries)


def language(text: Column | str, languages: Languages, spark, margin: float = 0.9) -> Column:
    """(lang, score, certain) of each whole text.

    ``lang`` is the likeliest language, NULL for texts that are NULL or have no
    letter. ``certain`` is false where the margin is narrow: the score, from 0 to
    1, is below ``margin``. Equal sizes go to the language with more documents.
    """
    shared = spark.sparkContext.broadcast(languages)

    @pandas_udf("lang string, score double, certain boolean")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = shared.value.compressors()
        for batch in texts:
            found = pd.DataFrame([classify(letters_of(t), compressors) for t in batch], columns=["lang", "score"])
            yield found.assign(certain=found["score"] >= margin)

    return find(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
