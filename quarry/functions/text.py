"""Text cleaning and tokenizing as native Spark expressions.

Short social-media messages are cleaned with a fixed chain of regular
expressions, split on spaces and stripped of stop words.  Everything is a
JVM-side expression (``regexp_replace``, ``split``, higher-order ``filter``),
so it stays inside whole-stage code generation.

The character classes follow Python's Unicode-aware ``\\w``, ``\\d`` and
``\\s`` for Latin-1 text: Java's ``(?U)`` classes plus the few Latin-1
characters Python also counts (superscript digits and vulgar fractions as
word characters, the information separators U+001C..U+001F as white space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = "[\\w\\u00b2\\u00b3\\u00b9\\u00bc-\\u00be]"
SPACE = "[\\s\\x1c-\\x1f]"
NOT_SPACE = "[^\\s\\x1c-\\x1f]"

# The cleaning chain, applied in this order: pattern, replacement.
CLEANING_STEPS = [
    ("(?U)http" + NOT_SPACE + "+|www\\." + NOT_SPACE + "+", ""),  # links
    ("(?U)@" + WORD + "+", ""),                                    # mentions
    ("#", ""),                                                     # hashtag marks
    ("(?U)\\d+", ""),                                              # digits
    ("(?U)[^a-zA-Z\\s\\x1c-\\x1f]", ""),                            # everything but letters and space
    ("(?U)" + SPACE + "+", " "),                                   # collapse white space
]

# The standard 179-word English stop-word list (as shipped with NLTK), in its own order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've",
    "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself",
    "she", "she's", "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them",
    "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "that'll",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has",
    "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once",
    "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "don't", "should", "should've", "now",
    "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn",
    "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn",
    "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan",
    "shan't", "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't",
    "wouldn", "wouldn't",
]


def clean_text(text: Column) -> Column:
    """Remove links, mentions, '#', digits and non-letters; collapse spaces; lower-case.

    NULL text cleans to the empty string.
    """
    out = F.coalesce(text, F.lit(""))
    for pattern, repl in CLEANING_STEPS:
        out = F.regexp_replace(out, pattern, repl)
    return F.lower(F.trim(out))


def tokenize(clean: Column) -> Column:
    """Split cleaned text on spaces; empty text gives an empty array."""
    return F.array_remove(F.split(clean, " "), "")


def remove_stop_words(tokens: Column, stop_words: list[str] | None = None) -> Column:
    """Drop stop words, keeping order and repeats of the other tokens."""
    words = ENGLISH_STOP_WORDS if stop_words is None else list(stop_words)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))
