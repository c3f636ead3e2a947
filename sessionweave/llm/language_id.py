"""Language identification by compression.

A text is encoded with Zstandard once per language, each time with a raw-content
dictionary of that language's prose; the language whose dictionary gives the
smallest output wins. Texts are encoded in blocks, so that a long text cannot
become its own dictionary, and all blocks count. A narrow margin between the two
best languages marks the answer as unreliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.llm.tables import broadcast_if_small, checkpointed, limit_python_batches

UNDETERMINED = "und"

#: Whole documents sampled per language, and the size in characters they may have.
SAMPLE_DOCUMENTS = 128
SAMPLE_CHARS = (200, 4_000)
#: Documents sampled at most in all: with very many languages, each is learned from fewer.
MAX_SAMPLED = 50_000

LEVEL = 3
BLOCK_BYTES = 2_048
MIN_MARGIN = 0.004

_NOT_LETTERS = re.compile(r"[\W\d_]+")

RESULT = "lang_pred string, score double, rejected boolean"


def _letters(text: str | None) -> bytes:
    """Lower-case words of letters only, one space between them; nothing without a letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Word characters include signs such as ² and ½.
    return words.encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


def learn_dictionaries(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """One dictionary for every language from a bounded sample of ``text`` and ``lang``.

    Takes up to ``sample_documents`` different whole texts of medium length per
    language (``SAMPLE_CHARS``), chosen by a hash of the text; a language with
    none of that length is learned from its other texts. Rows with a null or
    empty language, or a text without letters, teach nothing.
    """
    size = F.length("text")
    known = labelled.where(F.col("lang").isNotNull() & (F.col("lang") != "") & F.col("text").rlike(r"\p{L}"))
    hashed = known.select("lang", "text", (~size.between(*SAMPLE_CHARS)).alias("odd_size"), F.xxhash64("text").alias("h"))
    # Copies count once, since the hash keeps or drops all copies of a text together.
    different = hashed.distinct()
    counts = (
        different.groupBy("lang")
        .agg(F.count_if(~F.col("odd_size")).alias("usual"), F.count_if("odd_size").alias("odd"))
    )
    counts = checkpointed(counts)
    sample_documents = max(1, min(sample_documents, MAX_SAMPLED // max(1, counts.count())))
    # Thin out by hash before texts move; eight times the sample is left on average.
    texts_alike = F.when(F.col("odd_size"), F.col("odd")).otherwise(F.col("usual"))
    thinned = hashed.join(broadcast_if_small(counts), "lang").where(
        F.pmod("h", F.greatest(F.lit(1), (texts_alike / (8 * sample_documents)).cast("long"))) == 0
    )
    best = Window.partitionBy("lang").orderBy("odd_size", "h")
    texts = thinned.groupBy("lang", "odd_size", "h").agg(F.min(F.left("text", F.lit(4 * SAMPLE_CHARS[1]))).alias("text"))
    rows = texts.withColumn("at", F.row_number().over(best)).where(F.col("at") <= sample_documents).collect()
    found: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], -r["at"])):
        found.setdefault(row["lang"], []).append(_letters(row["text"])[: SAMPLE_CHARS[1]])
    return {lang: b" ".join(parts) for lang, parts in found.items()}


class _Judge:
    """Compressors of all languages; built once per Python worker task."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self.min_margin = min_margin
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)
            )

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        data = _letters(text)
        if not data or not self.languages:
            return UNDETERMINED, 0.0, True
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        if len(sizes) == 1:
            return self.languages[best], 1.0, False
        second = min(s for i, s in enumerate(sizes) if i != best)
        margin = (second - sizes[best]) / second
        return self.languages[best], margin, margin < self.min_margin


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], *, text: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1, the relative margin) and ``rejected`` to ``docs``.

    A null text or one without letters is ``und`` with score 0 and rejected; so is
    every text when nothing was learned. Ties go to the alphabetically first language
    and are rejected for their zero margin. Columns of those names are replaced.
    """
    limit_python_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.pandas_udf(RESULT)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = _Judge(shared.value, min_margin)
        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    keep: list[Column] = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*keep, judged(F.col(text)).alias("_j")).select(*keep, "_j.lang_pred", "_j.score", "_j.rejected")
