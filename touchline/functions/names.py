"""String functions for team and column names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Windows-1252 and Latin-1 differ only in bytes 0x80 to 0x9F; these are each encoding's characters in that range.
_WINDOWS_CHARACTERS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_LATIN_CHARACTERS = _WINDOWS_CHARACTERS.encode("cp1252").decode("latin-1")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_non_ascii(text: str) -> Column:
    """True if any code point is above 127, that is, takes more than one byte."""
    return F.octet_length(text) > F.length(text)


def repair_mojibake(text: str) -> Column:
    """Repair UTF-8 text that was decoded as Windows-1252; null if the text is not mojibake of that kind."""
    is_cp1252 = F.col(text).rlike(rf"\A[\x00-\x7F\xA0-\xFF{_WINDOWS_CHARACTERS}]*\z")
    latin1_text = F.when(
        is_cp1252 & has_non_ascii(text),
        F.translate(text, _WINDOWS_CHARACTERS, _LATIN_CHARACTERS),
    )
    return F.try_validate_utf8(F.encode(latin1_text, "ISO-8859-1").cast("string"))


def fold_case_and_accents(text: str) -> Column:
    """Strip accents and lowercase the text. Uses a pandas UDF because Spark has no Unicode decomposition."""

    def normalise(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        ).lower()

    @F.pandas_udf("string")
    def normalise_batch(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: name.lower() if name.isascii() else normalise(name),
            na_action="ignore",
        )

    return normalise_batch(text)
