"""Text cleaning and tokenization."""

import re
import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from assayer.functions.numbers import ColumnOrName, as_column

# Placeholders that upstream collectors write for missing values.
MISSING_TEXTS = ("", "None")

# Punctuation treated as a word delimiter; other punctuation is removed, joining the adjacent text.
SEPARATORS = "/(){}[]|@#+,;"
JOINERS = "".join(char for char in string.punctuation if char not in SEPARATORS)

# Java regexes match an enumerated character class several times faster than one using ranges.
LETTERS_PATTERN = f"[{string.ascii_lowercase}]+"
WORD_PATTERN = f"[{string.ascii_letters}']+"

# Replacement rules for English contractions and possessives, applied in order.
CONTRACTIONS = (
    (r"(it|he|she|that|this|there|here)'s", "$1 is"),
    (r"(?<=[a-z])'s", ""),
    (r"(?<=s)'s?", ""),
    (r"(?<=[a-z])n't", " not"),
    (r"(?<=[a-z])'d", " would"),
    (r"(?<=[a-z])'ll", " will"),
    (r"(?<=i)'m", " am"),
    (r"(?<=[a-z])'re", " are"),
    (r"(?<=[a-z])'ve", " have"),
)


def is_missing(text: ColumnOrName) -> Column:
    """Check whether a text field is null, empty or the placeholder ``None``."""
    text = as_column(text)
    return text.isNull() | text.isin(*MISSING_TEXTS)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _join_regex_matches(text: ColumnOrName, pattern: str) -> Column:
    return array_join(regexp_extract_all(text, lit(pattern), 0), " ")


def clean_text(text: ColumnOrName) -> Column:
    """Normalize text to space-separated a-z words: ``It's #RAIN19`` becomes ``its rain``."""
    stripped = regexp_replace(lower(text), f"[{re.escape(JOINERS)}]+", "")
    return _join_regex_matches(stripped, LETTERS_PATTERN)


def expand_contractions(text: ColumnOrName) -> Column:
    """Expand contractions and strip possessives: ``it's Ann's`` becomes ``it is ann``."""
    result = extract_words(text)
    for pattern, replacement in CONTRACTIONS:
        result = regexp_replace(result, pattern, replacement)
    return _join_regex_matches(result, LETTERS_PATTERN)


def extract_words(text: ColumnOrName) -> Column:
    """Extract words of ASCII letters and apostrophes as a lowercase, space-separated string."""
    return lower(_join_regex_matches(text, WORD_PATTERN))


def tokenize(
    text: ColumnOrName, drop: Collection[str] = (), min_length: int = 1
) -> Column:
    """Split on spaces, removing words shorter than ``min_length`` and stop words in ``drop``."""
    words = array_remove(split(text, " "), "")
    if min_length > 1:
        words = F.filter(words, lambda word: length(word) >= min_length)
    if drop:
        words = F.filter(words, lambda word: ~word.isin(*drop))
    return words


def ngrams(tokens: ColumnOrName, min_n: int, max_n: int) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` tokens, each as a space-separated string."""
    tokens = as_column(tokens)

    def build_ngrams(n: int) -> Column:
        if n == 1:
            return tokens
        start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
        return transform(
            start_tokens,
            lambda _, i: concat_ws(" ", *[tokens[i + offset] for offset in range(n)]),
        )

    return concat(*[build_ngrams(n) for n in range(min_n, max_n + 1)])


def file_stem(name: ColumnOrName) -> Column:
    """Return a file name without its last extension."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def file_extension(name: ColumnOrName) -> Column:
    """Return the extension after a file name's last dot, or null if there is no dot."""
    name = as_column(name)
    return when(name.contains("."), substring_index(name, ".", -1))
