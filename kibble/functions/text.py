"""Text expressions: keyword taxonomy classification and price cleaning."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kibble.config import DEFAULT_CATEGORY, TAXONOMY

# A word character for keyword boundaries: any Unicode letter, digit or underscore.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"


def _java_quote(word: str) -> str:
    # Quote regex metacharacters one by one so that the pattern also reads in RE2.
    return re.sub(r"([\\.^$|?*+()\[\]{}-])", r"\\\1", word)


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Regex that captures, at every place where a keyword begins as a whole word, the longest
    such keyword in group 1. It consumes nothing, so hits may overlap."""
    words = sorted({k.lower() for k in keywords}, key=lambda k: (-len(k), k))
    alt = "|".join(_java_quote(w) for w in words)
    return rf"(?<!{WORD_CHAR_CLASS})(?=({alt})(?!{WORD_CHAR_CLASS}))"


def _begins_with(text: str, word: str) -> bool:
    """Whether ``text`` begins with ``word`` as a whole word."""
    rest = text[len(word):]
    return text.startswith(word) and not (rest and (rest[0].isalnum() or rest[0] == "_"))


def classify_keywords(
    text: Column | str,
    taxonomy: Sequence[tuple[str, Sequence[str]]] = TAXONOMY,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Category of ``text``: the first taxonomy entry with a whole-word keyword hit.

    The text is lower-cased; position in the text does not matter, only taxonomy order.
    NULL, empty text or no hit gives ``default``. One regex scan per row finds the longest
    keyword at every place; a literal map gives the best rank among it and the shorter
    keywords that it begins with.
    """
    col = F.col(text) if isinstance(text, str) else text
    rank: dict[str, int] = {}
    for i, (_, words) in enumerate(taxonomy):
        for w in words:
            rank.setdefault(w.lower(), i)
    pattern = keyword_pattern(list(rank))
    rank = {kw: min(r for other, r in rank.items() if _begins_with(kw, other)) for kw in rank}
    rank_map = F.create_map(*[x for kw, r in rank.items() for x in (F.lit(kw), F.lit(r))])
    hits = F.regexp_extract_all(F.lower(col), F.lit(pattern), 1)
    best = F.array_min(F.transform(hits, lambda h: F.element_at(rank_map, h)))
    names = F.array(*[F.lit(name) for name, _ in taxonomy])
    # No hit leaves ``best`` NULL; test it explicitly rather than indexing with NULL.
    return F.when(best.isNull(), F.lit(default)).otherwise(F.element_at(names, best + 1))


def clean_price(text: Column | str) -> Column:
    """Keep only ASCII digits and dots, then read a double; unreadable text gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"[^0-9.]", "").try_cast("double")


def trimmed_is_blank(col: Column) -> Column:
    """True for NULL or text made only of white space."""
    return col.isNull() | (F.regexp_replace(col, r"^\s+", "") == F.lit(""))


def taxonomy_case_sql(column: str, taxonomy: Sequence[tuple[str, Sequence[str]]] = TAXONOMY,
                      default: str = DEFAULT_CATEGORY) -> str:
    """The taxonomy rule as a SQL ``CASE`` for engines with RE2 regular expressions (no
    lookarounds): a keyword must be preceded by the start or a non-word character and
    followed by the end or a non-word character."""
    edge = r"[^\p{L}\p{N}_]"
    whens = []
    for name, words in taxonomy:
        alt = "|".join(_java_quote(w.lower()) for w in words)
        pattern = f"(^|{edge})({alt})({edge}|$)"
        whens.append(f"WHEN regexp_matches(lower({column}), '{pattern}') THEN '{name}'")
    return "CASE " + " ".join(whens) + f" ELSE '{default}' END"


PRICE_SQL = "TRY_CAST(regexp_replace({col}, '[^0-9.]', '', 'g') AS DOUBLE)"
