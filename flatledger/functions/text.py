"""Column expressions for cleaning and normalising strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    java_method,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
)

# All Unicode whitespace characters.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark has no function for Unicode normalisation, but it ships ICU for its collations.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim Unicode whitespace, including non-breaking spaces; null becomes ``''``."""
    return btrim(null_to_empty(text), lit(_WHITESPACE))


def strip_thousands(amount: Column | str) -> Column:
    """Remove all thousands separators (commas) from an amount."""
    return replace(amount, lit(","), lit(""))


def zero_pad(text: Column | str) -> Column:
    """Left-pad with zeros to two characters without truncating; null becomes ``'00'``."""
    filled = null_to_empty(text)
    return lpad(filled, greatest(length(filled), lit(2)), lit("0"))


def name_key(name: Column | str) -> Column:
    """Normalise a name to NFKC, lowercase it and remove whitespace; null becomes ``''``.

    Names that differ only in case, spacing, character width or composition map to the same key.
    """
    use_nfkc = lit(True)
    normalized = java_method(
        lit(_ICU_NORMALIZER), lit("compose"), null_to_empty(name), use_nfkc
    )
    return regexp_replace(lower(normalized), r"(?U)\s+", "")
