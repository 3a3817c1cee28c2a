"""Korean review text: dictionary-based noun extraction and the word lists of the keyword analysis.

A text is read as runs of Hangul syllables.  Particles and verb endings are
words of the dictionary too, or are skipped, so nouns come out bare:
``채팅방이`` gives ``채팅방``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nouns left out of the analysis as too generic (the app's own name, "update", "use", ...).
EXCLUDED_NOUNS = ["카카오톡", "카톡", "업데이트", "업뎃", "이번", "사용", "기능", "때"]
# Compound nouns the analyzer must keep whole.
USER_COMPOUNDS = ["오픈채팅", "친구탭", "숏폼"]
# Stop words of the keyword counts.
KEYWORD_STOP_WORDS = [
    "때문", "정도", "이거", "저거", "그거", "누구", "무엇", "얘",
    "제발", "그냥", "진짜", "정말", "요즘", "지금", "생각", "사람", "이건", "하나",
]
MIN_TERM_LENGTH = 2

HANGUL_RUN = "[\\uac00-\\ud7a3]+"
NOUN_TAGS = ("NNG", "NNP")


def read_run(run: str, tags: dict[str, str], longest: int) -> list[str]:
    """Nouns of a run of Hangul: from the left the longest known word, or one syllable further where none starts."""
    nouns, at = [], 0
    while at < len(run):
        size = next((n for n in range(min(longest, len(run) - at), 0, -1) if run[at:at + n] in tags), 0)
        if size and tags[run[at:at + size]] in NOUN_TAGS:
            nouns.append(run[at:at + size])
        at += size or 1
    return nouns


def noun_reader(dictionary: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to the array of its nouns, by a dictionary of ``word, tag``.

    The dictionary is that of a language, so it fits into every task.
    """
    tags = {r["word"]: r["tag"] for r in dictionary.select("word", "tag").collect()}
    tags |= dict.fromkeys(USER_COMPOUNDS, "NNG")
    longest, runs = max(map(len, tags)), re.compile("[\uac00-\ud7a3]+")

    @F.pandas_udf("array<string>")
    def nouns(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [n for run in runs.findall(text or "") for n in read_run(run, tags, longest)])

    return nouns


def without_excluded(nouns: Column, excluded: list[str]) -> Column:
    return F.filter(nouns, lambda n: ~n.isin(excluded))


def hangul_terms(text: Column) -> Column:
    """Maximal runs of Hangul syllables (U+AC00..U+D7A3) in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(HANGUL_RUN), 0)


def keep_terms(terms: Column, stop_words: list[str], min_length: int = MIN_TERM_LENGTH) -> Column:
    """Terms of at least ``min_length`` characters that are not stop words."""
    return F.filter(terms, lambda t: (F.length(t) >= min_length) & ~t.isin(stop_words))
