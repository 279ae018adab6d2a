"""Text normalisation for category columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüýÿñç"
PLAIN = "aaaaaaeeeeiiiiooooouuuuyync"


def trimmed(c: Column | str) -> Column:
    """A string column without white space of any kind around it, in lower case."""
    return F.lower(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\x0b\f\r")))


def fold(c: Column | str) -> Column:
    """Trimmed, lower-cased and accent-free form of a string column."""
    return F.translate(trimmed(c), ACCENTED, PLAIN)


def snap_to_vocabulary(c: Column | str, vocabulary: dict[str, str],
                       max_edits: int = 1) -> Column:
    """Map a folded value to the canonical label of the vocabulary word it matches.

    ``vocabulary`` maps folded words to canonical labels. A value matches a word when it
    is within ``max_edits`` insertions, deletions or substitutions of it; the first word
    in the given order wins. Anything else, and null, becomes null.
    """
    v = fold(c)
    out: Column | None = None
    for word, label in vocabulary.items():
        cond = F.levenshtein(v, F.lit(word)) <= max_edits
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
