"""Language identification by compression.

Text compresses best with a dictionary of its own language. For each language a zstandard
raw-content dictionary is put together from labelled texts; a text is compressed with each, and the
smallest total names its language. Long texts are compressed in pieces, so that the dictionary
counts throughout and not only at the start.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bounds of the training sample: texts for each language, characters taken from each.
TEXTS_PER_LANGUAGE, TEXT_CHARACTERS = 400, 400
#: Bytes of a text compressed at a time.
PIECE_BYTES = 4096
#: Matches from four bytes on: words and endings, not only phrases, count towards a language.
MATCHING = {"window_log": 18, "chain_log": 16, "hash_log": 17, "search_log": 3, "min_match": 4}
#: A byte saved against another language multiplies the odds by e**BYTE_WEIGHT.
BYTE_WEIGHT = 0.35
#: Below this score the margin to the next language is too narrow and the text is rejected.
LEAST_SCORE = 0.55
UNDETERMINED = "und"

#: Letters, and numerals such as fractions, which are told apart one by one.
_MAYBE_LETTER = re.compile(r"[^\W\d_]")

PREDICTIONS = "lang_pred string, score double, rejected boolean"


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """One raw-content dictionary for each language, from a bounded sample of its texts.

    labelled: columns text and lang; rows with a null or a text without content are passed over. The
    sample is the pieces with the smallest hashes, so it is the same however the table is stored. A
    piece counts once for its language, however many texts it comes from.
    """
    spread = F.xxhash64("text")
    start = 1 + F.pmod(spread, F.greatest(F.length("text") - TEXT_CHARACTERS, F.lit(1)))
    pieces = (
        labelled.where("lang is not null and trim(text) != ''")
        .select("lang", spread.alias("_spread"), F.substring("text", start.cast("int"), F.lit(TEXT_CHARACTERS)).alias("piece"))
        .groupBy("lang", "piece")
        .agg(F.min("_spread").alias("_spread"))
        # First within one of 64 shares of a language, so that no task ranks all of a common one.
        .withColumn("_share", F.pmod("_spread", F.lit(64)))
        .withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy("_spread", "piece")))
        .where(F.col("_rank") <= TEXTS_PER_LANGUAGE)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_spread", "piece")))
        .where(F.col("_rank") <= TEXTS_PER_LANGUAGE)
        .select("lang", "_rank", "piece")
        .collect()
    )
    found: dict[str, list[str]] = {}
    for row in sorted(pieces, key=lambda r: (r.lang, -r._rank)):
        found.setdefault(row.lang, []).append(row.piece)
    return {lang: "\n".join(texts).encode().lower() for lang, texts in found.items()}


class Identifier:
    """Scores texts against the dictionaries of all languages."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard

        self.languages = sorted(dictionaries)
        self.compressors = []
        matching = zstandard.ZstdCompressionParameters(write_content_size=0, strategy=zstandard.STRATEGY_GREEDY, **MATCHING)
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=matching)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=matching))

    def sizes(self, text: str) -> list[int]:
        """Compressed bytes of the whole text with each dictionary."""
        data = text.encode().lower()
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        return [sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the text is rejected."""
        if not text or not self.languages or not any(found[0].isalpha() for found in _MAYBE_LETTER.finditer(text)):
            return UNDETERMINED, 0.0, True
        sizes = self.sizes(text)
        best = min(sizes)
        score = 1 / sum(math.exp(-BYTE_WEIGHT * (size - best)) for size in sizes)
        return self.languages[sizes.index(best)], score, score < LEAST_SCORE


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Adds lang_pred, score and rejected to every row, judged by `text` alone.

    A null text or one without a letter gets `und`, score 0, and is rejected; so does every text if
    there are no dictionaries. Between languages that compress a text equally, the first by name is
    given and the low score rejects it. Columns of docs that have one of the new names are replaced.
    """
    added = [part.split()[0] for part in PREDICTIONS.split(", ")]
    kept = docs.drop(*added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(dictionaries)
        for batch in batches:
            found = [identifier.predict(text.as_py()) for text in batch["text"]]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    return kept.mapInArrow(predict, T.StructType([*kept.schema, *T.StructType.fromDDL(PREDICTIONS)]))


def training_rows(docs: DataFrame) -> DataFrame:
    """The labelled rows that dictionaries are learnt from; the others are held out to measure accuracy."""
    return docs.where(~held_out()).select("text", "lang")


def held_out():
    """Whether a document is held out: a quarter of the ids, by a checksum. A null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), language_dictionaries(training_rows(docs)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
