"""Language identification by compression.

A text compresses best beside text of its own language. Every language has a raw-content
dictionary of sample text; a text is compressed with each, and the smallest result names the
language. A text whose best two results lie close together is not accepted.
"""

import functools
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNDETERMINED = "und"

#: Bytes of text compressed at a time: with longer blocks a text would match itself, not the dictionary.
BLOCK = 1024

#: Zstandard level.
LEVEL = 7


@dataclass(frozen=True)
class LanguageModel:
    """Sample text per language, and the least margin of an accepted text."""

    samples: tuple[tuple[str, bytes], ...]
    min_margin: float


def learn_languages(
    labelled: DataFrame,
    lang_column: str = "lang",
    text_column: str = "text",
    texts: int = 300,
    excerpt: int = 600,
    min_margin: float = 0.002,
) -> LanguageModel:
    """Build the dictionaries from ``labelled`` rows.

    Each language gives excerpts of at most ``excerpt`` characters from at most ``texts`` different
    texts, picked by a hash of the text: reruns agree, copies count once, and what the driver gets is
    bounded. The hash also sets where in its text an excerpt starts, so that headers shared by many
    texts don't stand for their language. Rows without a language or text teach nothing.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna().withColumn("h", F.xxhash64("text"))
    # Only hashes are sifted, first by groups of each language's texts and then as a whole.
    first = rows.select("lang", "h").distinct().withColumn("group", F.pmod("h", F.lit(64)))
    for keys in (["lang", "group"], ["lang"]):
        first = first.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("h"))).where(F.col("n") <= texts)
    start = 1 + F.pmod("h", F.greatest(F.length("text") - excerpt, F.lit(0)) + 1).cast("int")
    # The hashes are at most ``texts`` for each language.
    taken = rows.join(F.broadcast(first.select("lang", "h", "n")), ["lang", "h"])
    rows = taken.groupBy("lang", "n").agg(F.min(F.substring("text", start, F.lit(excerpt))).alias("text"))
    picked = rows.orderBy("lang", "n").collect()
    return model_of([(row.lang, row.text) for row in picked], min_margin)


def model_of(labelled: list[tuple[str, str]], min_margin: float = 0.002) -> LanguageModel:
    """Dictionaries from pairs of language and text, without texts that seem mislabelled.

    One foreign text in a dictionary attracts others of its language. So each half of the pairs
    is judged by dictionaries of the other half, and only texts that fit their label stay. A
    language that would lose all its texts keeps them.
    """
    halves = [labelled[0::2], labelled[1::2]]
    fitting = []
    for own, other in (halves, halves[::-1]):
        judge = _joined(other, 0.0)
        fitting += [(lang, text) for lang, text in own if identify(text, judge)[0] == lang]
    held = {lang for lang, _ in fitting}
    return _joined(fitting + [x for x in labelled if x[0] not in held], min_margin)


def _joined(labelled: list[tuple[str, str]], min_margin: float) -> LanguageModel:
    samples: dict[str, list[str]] = {}
    for lang, text in labelled:
        samples.setdefault(lang, []).append(text.lower())
    return LanguageModel(tuple((k, "\n".join(v).encode("utf-8", "replace")) for k, v in sorted(samples.items())), min_margin)


@functools.lru_cache(maxsize=2)
def _compressors(model: LanguageModel) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, sample in model.samples:
        held = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        out.append((lang, zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)))
    return out


def identify(text: str | None, model: LanguageModel) -> tuple[str, float, bool]:
    """Language, relative margin between the two smallest results (0 to 1), and acceptance."""
    if not text or not model.samples or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    data = text.lower().encode("utf-8", "replace")
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = sorted((sum([len(c.compress(b)) for b in blocks]), lang) for lang, c in _compressors(model))
    best, lang = sizes[0]
    margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
    return lang, margin, margin >= model.min_margin


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted`` for a text column.

    A null text, or one without a letter, is ``und`` and not accepted. Equal results go to the
    language that sorts first, and have no margin.
    """

    @pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [identify(t, model) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score", "accepted"])

    return predict(text)
