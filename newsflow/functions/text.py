"""Column expressions for the text enrichment of feed items.

Everything here is a Catalyst expression. Spark has no function for Unicode NFKD
decomposition, which the ASCII fold needs; the characters that it changes into ASCII
are listed once by Python and looked up by Spark's string functions.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic rules: tried in order against the lower-cased folded summary, the first
# rule with any pattern occurring anywhere (plain substring, no word boundaries)
# wins. The rule number doubles as the topic key of the topic dimension.
TOPIC_RULES: list[tuple[int, str, tuple[str, ...]]] = [
    (1, "Space Launches and Missions", ("launch", "falcon", "rocket", "mission", "spaceship")),
    (2, "Satellites and Telecommunications", ("satellite", "starlink", "telecom", "gps", "navigation")),
    (3, "Aerospace Development and Technology", ("propulsion", "fuel", "materials", "ai", "robotics")),
    (4, "Astronomy and Space Science", ("black hole", "exoplanet", "big bang", "cosmology")),
    (5, "Space Industry and Economy", ("contract", "funding", "investment", "merger")),
    (6, "Space Phenomena and Controversies", ("ufo", "uap", "alien", "extraterrestrial")),
    (7, "Space Policies and Regulations", ("law", "treaty", "security", "debris")),
]
# The topic every item without a matching rule gets.
DEFAULT_TOPIC: tuple[int, str] = (8, "Others")

NO_KEYWORDS = "No keywords"
NO_ENTITIES = "No entities"
LIST_SEPARATOR = ", "

# Tokens are maximal runs of these characters in lower-cased folded text; runs
# shorter than two characters are not tokens.
TOKEN_PATTERN = "[a-z0-9_]{2,}"
# A gazetteer match may not touch one of these characters on either side.
WORD_CHAR_CLASS = "[A-Za-z0-9_]"
# Entity types that are reported; other types still consume the text they match.
KEPT_ENTITY_TYPES = ("PERSON", "ORGANIZATION", "GPE")


def fold_value(text: str | None) -> str | None:
    """NFKD-decompose ``text`` and delete every character above code point 127."""
    if text is None:
        return None
    if text.isascii():
        return text
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@cache
def _fold_tables() -> tuple[dict[str, str], list[tuple[int, int]]]:
    """Characters outside ASCII that fold to one ASCII character, and ranges of code points
    that hold all those that fold to several. Characters of neither kind are deleted.

    None beyond the second Unicode plane folds to anything."""
    folded = {ch: fold_value(ch) for ch in map(chr, range(0x80, 0x20000)) if unicodedata.decomposition(ch)}
    ranges: list[tuple[int, int]] = []
    for code in (ord(c) for c, f in folded.items() if len(f) > 1):
        near = ranges and code - ranges[-1][1] <= 64
        ranges.append((ranges.pop()[0] if near else code, code))
    return {c: f for c, f in folded.items() if len(f) == 1}, ranges


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.char_length(text)


def _fold_character(char: Column) -> Column:
    """What one character outside ASCII folds to."""
    single, ranges = _fold_tables()
    swapped = F.translate(char, "".join(single), "".join(single.values()))
    # One line for each character of the ranges, so that every search finds its line.
    lines = F.lit("\n".join(f"{chr(c)}\t{fold_value(chr(c))}" for low, high in ranges for c in range(low, high + 1)))
    found = F.call_function("substring_index", lines, F.concat(char, F.lit("\t")), F.lit(-1))
    spelled = "".join(f"\\x{{{low:X}}}-\\x{{{high:X}}}" for low, high in ranges)
    return F.when(char.rlike(f"[{spelled}]"), F.substring_index(found, "\n", 1)).otherwise(
        F.regexp_replace(swapped, r"[^\x00-\x7F]", "")
    )


def fold(col: Column | str) -> Column:
    """ASCII-fold a string column: NFKD, then drop non-ASCII characters.

    Null stays null and the empty string stays empty. Pure-ASCII values pass
    through unchanged, so folding is idempotent.
    """
    text = F.col(col) if isinstance(col, str) else col
    pieces = F.regexp_extract_all(text, F.lit(r"[\x00-\x7F]+|[^\x00-\x7F]"), 0)
    folded = F.transform(pieces, lambda piece: F.when(_is_ascii(piece), piece).otherwise(_fold_character(piece)))
    return F.when(_is_ascii(text), text).otherwise(F.array_join(folded, ""))


def tokens(folded: Column) -> Column:
    """All tokens of a folded text in text order, repeats kept; [] for null."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(folded), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def keyword_array(folded: Column, stop_words: Column) -> Column:
    """Distinct tokens that are not in the array ``stop_words``, sorted by code point."""
    return F.array_sort(F.array_except(tokens(folded), stop_words))


def join_or(values: Column, sentinel: str) -> Column:
    """Join a string array with ', '; an empty or null array gives ``sentinel``."""
    return F.coalesce(F.nullif(F.array_join(values, LIST_SEPARATOR), F.lit("")), F.lit(sentinel))


def split_list(text: Column, sentinel: str) -> Column:
    """Inverse of :func:`join_or`: the list items of a joined string, [] for the sentinel."""
    return F.when(text.isNull() | (text == F.lit(sentinel)), F.array().cast("array<string>")).otherwise(
        F.split(text, LIST_SEPARATOR)
    )


def topic_id(lower_folded: Column, rules=TOPIC_RULES, default=DEFAULT_TOPIC) -> Column:
    """Rule number of the first rule with a pattern inside the text, else the default."""
    expr = None
    for rule_id, _name, patterns in rules:
        cond = None
        for p in patterns:
            c = lower_folded.contains(p)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(rule_id)) if expr is None else expr.when(cond, F.lit(rule_id))
    return expr.otherwise(F.lit(default[0])).cast("int")


def topic_rows(rules=TOPIC_RULES, default=DEFAULT_TOPIC) -> list[tuple[int, str]]:
    """(topic_id, name) rows of the topic dimension, rules first, default last."""
    return [(rid, name) for rid, name, _ in rules] + [default]


def _regex_escape(text: str) -> str:
    """Escape a literal for a Java regular expression, character by character."""
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in text)


def gazetteer_regex(names: list[str]) -> str:
    """One Java regex finding gazetteer names leftmost-longest and whole-word.

    The names are compiled into a trie so the regex engine tries children
    (longer names) before ending a shorter name; each name end checks that no
    word character follows, and the whole match checks that none precedes.
    """
    trie: dict = {}
    end = object()
    for name in set(names):
        if not name:
            continue
        node = trie
        for ch in name:
            node = node.setdefault(ch, {})
        node[end] = True

    def emit(node: dict) -> str:
        alts = []
        for ch in sorted(k for k in node if k is not end):
            child = node[ch]
            literal = ch
            # Collapse chains of single-child, non-terminal nodes into one literal.
            while end not in child and len(child) == 1:
                (nxt,) = child.keys()
                literal += nxt
                child = child[nxt]
            alts.append(_regex_escape(literal) + emit(child))
        if end in node:
            alts.append(f"(?!{WORD_CHAR_CLASS})")
        if len(alts) == 1:
            return alts[0]
        return "(?:" + "|".join(alts) + ")"

    if not trie:
        return "(?!)"
    return f"(?<!{WORD_CHAR_CLASS})" + emit(trie)
