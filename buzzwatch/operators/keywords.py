"""Match keywords of watched products, derived from their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzwatch.functions.text import strip_punctuation
from buzzwatch.operators.lexicon import clean_tokens, name_tokens, remove_stopwords


def product_keywords(products: DataFrame, lexicon: DataFrame, clean: bool = False) -> DataFrame:
    """Distinct ``(product_id, keyword)`` of ``products``.

    By default the name's tokens lose their stop words first and their
    punctuation afterwards, so ``the,`` becomes ``the`` and a lone ``&``
    becomes the empty keyword, which matches any text with a word character.
    With ``clean=True`` punctuation goes first, so no keyword is empty.
    """
    tokens = name_tokens(products)
    if clean:
        words = remove_stopwords(clean_tokens(tokens), lexicon, "any")
        keyword = F.col("_w")
    else:
        words = remove_stopwords(tokens, lexicon, "any")
        keyword = strip_punctuation(F.col("_w"))
    return (words.select("product_id", F.explode("words").alias("_w"))
            .select("product_id", keyword.alias("keyword")).distinct())
