"""Column expressions over RDF terms in N-Triples syntax.

A term is one string that keeps its delimiters: ``<iri>``, ``_:label``,
``"text"``, ``"text"@lang`` or ``"text"^^<type>``.  Keeping the delimiters makes
``<a>`` and ``"a"`` different keys, lets every join use a single string column,
and makes writing a file a concatenation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of the N-Triples line grammar: space, tab, CR, LF, FF and VT.
# Java's \s in Spark's regular expressions is exactly this set.
WS = "\\s"

# Term patterns of the line grammar (Java regular expressions).
IRI = "<[^<>\\s]*>"
BLANK_NODE = "_:[^\\s<#]*[^\\s<#.]"
LANG_TAG = "@[A-Za-z]+(?:-[A-Za-z0-9]+)*"
# Possessive quantifiers keep literals of any length off the regex stack.
LITERAL = '"(?:[^"\\\\]++|\\\\.)*+"(?:' + LANG_TAG + "|\\^\\^" + IRI + ")?"

# One valid line: subject, predicate, object, '.', then an optional comment.
# (?s) lets '.' match any character; \z is the true end of the line.
TRIPLE_LINE = (
    "(?s)^\\s*("
    + IRI
    + "|"
    + BLANK_NODE
    + ")\\s*("
    + IRI
    + ")\\s*("
    + IRI
    + "|"
    + BLANK_NODE
    + "|"
    + LITERAL
    + ")\\s*\\.\\s*(?:#.*)?\\z"
)

# A line with nothing to parse: empty, all white space, or a comment.
IGNORED_LINE = "(?s)^\\s*(?:#.*)?\\z"

# Predicates and datatypes used when ranks are written as triples.
CLASSIC_RANK_PREDICATE = "<http://property/pageRank>"
NORMALIZED_RANK_PREDICATE = "<http://property/graphXPageRank>"
XSD_DOUBLE = "<http://www.w3.org/2001/XMLSchema#double>"
XSD_STRING = "<http://www.w3.org/2001/XMLSchema#string>"


def iri(text: str) -> str:
    """The IRI term for ``text`` given without angle brackets."""
    return f"<{text}>"


def is_literal(term: Column) -> Column:
    return term.startswith('"')


def rank_text(rank: Column) -> Column:
    """Decimal text of a double: plain between 1e-3 and 1e7, else mantissa 'E' exponent."""
    return rank.cast("string")


def rank_literal(rank: Column) -> Column:
    """The rank as an ``xsd:double`` literal term."""
    return F.concat(F.lit('"'), rank_text(rank), F.lit('"^^' + XSD_DOUBLE))


def rank_iri(rank: Column) -> Column:
    """The rank written as an IRI term, such as ``<1.16>``."""
    return F.concat(F.lit("<"), rank_text(rank), F.lit(">"))


def term_number(term: Column) -> Column:
    """The double held by a rank term written by :func:`rank_literal` or :func:`rank_iri`."""
    lexical = F.when(
        term.startswith('"'), F.regexp_extract(term, '^"([^"]*)"', 1)
    ).otherwise(F.regexp_extract(term, "^<([^>]*)>$", 1))
    return lexical.cast("double")


# Escapes that name a character: a pair of surrogates, another four-digit code point,
# and an eight-digit one up to 10FFFF.
_PAIR = r"\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
_SHORT = r"\\u(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}"
_LONG = r"\\U(?!0000[Dd][89A-Fa-f])00(?:0[0-9A-Fa-f]|10)[0-9A-Fa-f]{4}"
# Tokens inside a term: those, any other escape, or a run of characters without a backslash.
_ESCAPE_TOKENS = "|".join((_PAIR, _SHORT, _LONG, r"\\.", r"[^\\]+", r"\\"))


def decode_unicode_escapes(text: Column) -> Column:
    """Replace ``\\uXXXX`` and ``\\UXXXXXXXX`` escapes by the characters they name.

    Two ``\\u`` escapes that form a surrogate pair name one character.  Escapes that
    name none, and all others, stay as written.  Only strings with a backslash are
    split into tokens; all others pass through untouched.
    """
    return _decoded(text, lambda token: token)


def _decoded(text: Column, other: Callable[[Column], Column]) -> Column:
    """The text with its unicode escapes decoded, and ``other`` applied to its other escapes and what lies between."""
    tokens = F.regexp_extract_all(text, F.lit("(?s)" + _ESCAPE_TOKENS), 0)
    decoded = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(f"^{_PAIR}$"), F.decode(F.unhex(F.concat(F.substring(t, 3, 4), F.substring(t, 9, 4))), "UTF-16BE")
        )
        .when(t.rlike(f"^(?:{_SHORT}|{_LONG})$"), F.decode(F.unhex(F.lpad(F.substring(t, 3, 8), 8, "0")), "UTF-32"))
        .otherwise(other(t)),
    )
    return F.when(text.contains("\\"), F.array_join(decoded, "")).otherwise(text)


def _escaped_character(token: Column) -> Column:
    """The character a two-character escape such as ``\\n`` names; others stay as written."""
    names, characters = "tbnrf\"'\\", "\t\b\n\r\f\"'\\"
    named = F.length(token) == 2
    return F.when(named & token.rlike("^\\\\[tbnrf\"'\\\\]$"), F.translate(F.substring(token, 2, 1), names, characters)).otherwise(token)


def literal_text(term: Column) -> Column:
    """The text of a literal term, its escapes replaced by the characters they name; null for other terms."""
    text = F.regexp_extract(term, '(?s)^"(.*)"', 1)
    return F.when(is_literal(term), _decoded(text, _escaped_character))


_LITERAL_PARTS = '(?s)^(".*")(' + LANG_TAG + "|\\^\\^" + IRI + ")?\\z"


def normalize_term(term: Column, scope: Column) -> Column:
    """One canonical spelling per RDF term.

    * ``\\u`` and ``\\U`` escapes in IRIs and literals become characters;
    * ``"x"^^xsd:string`` becomes the plain literal ``"x"``;
    * language tags are lower-cased;
    * a blank node is renamed ``_:s<hex of scope>x<label>`` so labels stay
      equal within one scope (the dump file path) and differ between scopes.

    Nothing else changes: no percent-decoding, Unicode normalization or case
    change of IRIs and lexical forms.
    """
    lexical = F.regexp_extract(term, _LITERAL_PARTS, 1)
    suffix = F.regexp_extract(term, _LITERAL_PARTS, 2)
    datatype = decode_unicode_escapes(F.substring(suffix, 3, 1 << 30))
    canonical_suffix = (
        F.when(suffix == "", F.lit(""))
        .when(suffix.startswith("@"), F.lower(suffix))
        .when(datatype == XSD_STRING, F.lit(""))
        .otherwise(F.concat(F.lit("^^"), datatype))
    )
    literal = F.concat(decode_unicode_escapes(lexical), canonical_suffix)
    blank = F.concat(F.lit("_:s"), F.hex(F.encode(scope, "UTF-8")), F.lit("x"), F.substring(term, 3, 1 << 30))
    return (
        F.when(term.startswith('"'), literal)
        .when(term.startswith("_:"), blank)
        .otherwise(decode_unicode_escapes(term))
    )
