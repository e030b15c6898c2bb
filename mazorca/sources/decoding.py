"""Encoding detection and decoding for source files."""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    decode,
    expr,
    is_valid_utf8,
    lit,
    startswith,
    substr,
    translate,
    when,
)

LATIN_1 = "ISO-8859-1"
WINDOWS_1252 = "windows-1252"

# Spark cannot validate UTF-16, and `decode` raises on invalid input. Latin-1 maps each byte to
# one character, so a regex can check for complete code units and paired surrogates.
_VALID_UTF_16LE = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"
_VALID_UTF_16BE = r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z"


def with_decoded_text(files: DataFrame, fallback: str = LATIN_1) -> DataFrame:
    """Add ``encoding``, ``used_bom`` and ``text``, decoded from ``file_bytes`` without the BOM.

    A byte order mark (BOM) is honoured only if the whole file is valid in the encoding it declares.
    Other files are decoded as UTF-8 if valid, and otherwise with the single-byte ``fallback``,
    which must be ``LATIN_1`` or ``WINDOWS_1252``.
    """
    content = col("file_bytes")
    as_utf_8 = content.cast("string")
    as_latin_1 = decode(content, LATIN_1)
    boms = (codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
    has_utf_8_bom, has_le_bom, has_be_bom = (
        startswith(content, lit(bom)) for bom in boms
    )
    detected_encoding = (
        when(is_valid_utf8(as_utf_8), "UTF-8")
        .when(has_le_bom & as_latin_1.rlike(_VALID_UTF_16LE), "UTF-16LE")
        .when(has_be_bom & as_latin_1.rlike(_VALID_UTF_16BE), "UTF-16BE")
        .otherwise(fallback)
    )
    is_utf_8 = expr("encoding = 'UTF-8'")
    is_utf_16 = expr("encoding LIKE 'UTF-16%'")
    without_bom = substr(content, lit(len(codecs.BOM_UTF8) + 1))
    text = (
        when(
            is_utf_8, when(has_utf_8_bom, without_bom).otherwise(content).cast("string")
        )
        .when(is_utf_16, decode(content, "UTF-16"))
        .otherwise(_decode_single_byte(as_latin_1, fallback))
    )
    return files.withColumn("encoding", detected_encoding).withColumns(
        {"used_bom": is_utf_16 | (is_utf_8 & has_utf_8_bom), "text": text}
    )


def _decode_single_byte(as_latin_1: Column, encoding: str) -> Column:
    if encoding == LATIN_1:
        return as_latin_1
    if encoding != WINDOWS_1252:
        raise ValueError(
            f"the fallback must be {LATIN_1} or {WINDOWS_1252}, not {encoding}"
        )
    # Spark does not support this code page. It differs from Latin-1 only in bytes 0x80 to 0x9F.
    char_map = {
        chr(byte): bytes([byte]).decode(encoding, "ignore")
        for byte in range(0x80, 0xA0)
    }
    replacements = {control: char for control, char in char_map.items() if char}
    return translate(as_latin_1, "".join(replacements), "".join(replacements.values()))
