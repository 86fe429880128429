"""UTF-8 decoding of message bytes, on the JVM.

Every byte that is not part of a well-formed UTF-8 sequence becomes one U+FFFD; everything
else, a byte-order mark included, is kept. Spark's ``make_valid_utf8`` replaces a whole
truncated sequence with a single U+FFFD instead, so it is not used for the repair.

Valid payloads (nearly all) take the plain ``cast``. Invalid ones are viewed as Latin-1
text, where each character is one byte, cut into well-formed sequences and single stray
bytes with one regular expression, and each stray byte is swapped for the UTF-8 bytes of
U+FFFD before the bytes are read back as UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed UTF-8 (RFC 3629, Unicode Table 3-7) written over Latin-1 characters: an ASCII
# run, then the 2-, 3- and 4-byte forms without overlongs, surrogates or values past U+10FFFF.
_WELL_FORMED = (
    "[\\x00-\\x7F]+"
    "|[\\xC2-\\xDF][\\x80-\\xBF]"
    "|\\xE0[\\xA0-\\xBF][\\x80-\\xBF]"
    "|[\\xE1-\\xEC\\xEE\\xEF][\\x80-\\xBF]{2}"
    "|\\xED[\\x80-\\x9F][\\x80-\\xBF]"
    "|\\xF0[\\x90-\\xBF][\\x80-\\xBF]{2}"
    "|[\\xF1-\\xF3][\\x80-\\xBF]{3}"
    "|\\xF4[\\x80-\\x8F][\\x80-\\xBF]{2}"
)
_PIECES = f"({_WELL_FORMED}|[\\x80-\\xFF])"
_STRAY_BYTE = "^[\\x80-\\xFF]\\z"
# U+FFFD as its three UTF-8 bytes, one Latin-1 character each.
_REPLACEMENT_BYTES = "\xef\xbf\xbd"


def utf8_text(data: Column | str) -> Column:
    """Decode a binary column as UTF-8, one U+FFFD per stray byte; null stays null."""
    b = F.col(data) if isinstance(data, str) else data
    as_text = b.cast("string")
    pieces = F.regexp_extract_all(F.decode(b, "ISO-8859-1"), F.lit(_PIECES), 1)
    repaired_bytes = F.encode(
        F.array_join(
            F.transform(
                pieces,
                lambda p: F.when(p.rlike(_STRAY_BYTE), F.lit(_REPLACEMENT_BYTES)).otherwise(p),
            ),
            "",
        ),
        "ISO-8859-1",
    )
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(repaired_bytes.cast("string"))
