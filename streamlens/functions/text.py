"""Text expressions: hashtags, tracked-term tokens and character n-grams."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag is a '#' that does not follow a letter, digit, '_', '&', '/' or '#',
# followed by a maximal run of letters, combining marks, digits and '_' that
# holds at least one letter. The run (without '#') is the tag.
HASHTAG_PATTERN = r"(?<![\p{L}\p{N}_&/#])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)"

# Characters of a tracked-term token: letters, digits and '_'.
TOKEN_CHARS = r"[\p{L}\p{N}_]"

# Letter runs, the words of the language model.
WORD_PATTERN = r"\p{L}+"


def text_hashtags(text: Column) -> Column:
    """Hashtags found in plain text, in order of appearance, case kept."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1)


def status_hashtags(entities: Column, text: Column) -> Column:
    """Lower-cased hashtags of a status, in order.

    When the status carries an ``entities`` object, its ``hashtags`` texts are
    used as given (an absent or null array gives none); otherwise the tags are
    found in the text.
    """
    from_entities = F.filter(
        F.transform(F.coalesce(entities["hashtags"], F.array()), lambda h: h["text"]),
        lambda t: t.isNotNull(),
    )
    tags = F.when(entities.isNotNull(), from_entities).otherwise(
        F.coalesce(text_hashtags(text), F.array()))
    return F.transform(tags, lambda t: F.lower(t))


def _term_pattern(term: str) -> str | None:
    """Regex for one tracked term on lower-cased text, or None if it can never match.

    Tokens are maximal runs of letters, digits and '_' with the one '#' or '@'
    directly before them. A term with a prefix matches only an equal token; a
    bare term matches the token with or without either prefix.
    """
    term = term.lower()
    prefix, body = (term[0], term[1:]) if term[:1] in ("#", "@") else ("", term)
    if not body or not re.fullmatch(r"\w+", body):
        return None
    quoted = re.escape(body)
    after = f"(?!{TOKEN_CHARS})"
    if prefix:
        return f"{re.escape(prefix)}{quoted}{after}"
    return f"(?<!{TOKEN_CHARS}){quoted}{after}"


def matches_terms(text: Column, terms: Sequence[str]) -> Column:
    """True when the lower-cased text holds a token matching any tracked term."""
    patterns = [p for p in (_term_pattern(t) for t in terms) if p]
    if not patterns:
        return F.lit(False)
    return F.coalesce(F.lower(text).rlike("|".join(f"(?:{p})" for p in patterns)), F.lit(False))


def mentioned_accounts(text: Column) -> Column:
    """Lower-cased account names of the ``@`` tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"@({TOKEN_CHARS}+)"), 1)


def plain_words(text: Column) -> Column:
    """Distinct lower-cased tokens of a text that are neither hashtags nor mentions."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"(?<![#@]|{TOKEN_CHARS}){TOKEN_CHARS}+"), 0))


def percent_decoded(text: Column) -> Column:
    """Text with each ``%`` and two hex digits replaced by the byte they stand for.

    Everything else stays, ``+`` included. Where the bytes aren't UTF-8 the text stays as written.
    """
    escaped = F.regexp_replace(F.replace(text, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.url_decode(escaped)
    # Broken bytes are decoded to replacement characters; any that the text doesn't hold itself give them away.
    meant = F.regexp_count(text, F.lit("(?i)%EF%BF%BD|\ufffd"))
    return F.when(text.contains("%") & (F.regexp_count(decoded, F.lit("\ufffd")) == meant), decoded).otherwise(text)


def letter_runs(text: Column, max_chars: int | None = None) -> Column:
    """The letter runs of a text, or of its first ``max_chars`` code points."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_extract_all(F.substring(text, 1, max_chars) if max_chars else text, F.lit(WORD_PATTERN), 0)


def grams_at(word: Column, place: Column) -> Column:
    """The grams of ``char_grams`` that a letter run has at one place, from 1 to its length + 1.

    Over all places these are the same grams. As rows of plain substrings they are
    much cheaper than nested arrays, where a text has to be cut each time it is met.
    """
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    pair = F.substring(padded, place, F.lit(2))
    return F.when(place <= F.length(word), F.array(F.substring(padded, place + 1, F.lit(1)), pair, F.substring(padded, place, F.lit(3)))
                  ).otherwise(F.array(pair))


def char_grams(words: Column) -> Column:
    """Character 1- to 3-grams of an array of letter runs.

    Each run is padded with one space per side; every substring of length 1-3
    of a padded run is a gram, except a lone space. Repeats are kept. Lengths
    and substrings count code points, so letters outside the basic plane are
    one character.
    """
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    grams = F.flatten(F.transform(padded, lambda w: F.flatten(F.transform(
        F.array(F.lit(1), F.lit(2), F.lit(3)),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(w) - n + 1),
                              lambda i: F.substring(w, i, n))))))
    return F.filter(grams, lambda g: g != F.lit(" "))
