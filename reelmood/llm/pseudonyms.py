"""Format-preserving pseudonymization of PII.

A pseudonym depends only on the value and the key, so equal values map consistently across documents, tables
and runs without a shuffle or lookup table. Anyone with the key can reverse the mapping.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import from_arrow_type

from reelmood.functions.batches import to_struct_array
from reelmood.llm.chunks import map_texts
from reelmood.llm.feistel import FeistelCipher
from reelmood.llm.personal_formats import PII_FORMATS

MIN_KEY_BYTES = 16
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# A match must not be part of a longer word or dotted number, but a date may be followed by a time.
VALUE_START_PATTERN = r"(?<!\w)(?!(?<=[0-9]\.)[0-9])"
VALUE_END_PATTERN = r"(?:(?!\w|(?<=[0-9])\.[0-9])|(?=T[0-9]{2}:))"
PII_CANDIDATE_PATTERN = re.compile(
    f"{VALUE_START_PATTERN}(?:{'|'.join(pii_format.pattern for pii_format in PII_FORMATS)}){VALUE_END_PATTERN}"
)
FORMAT_MATCHERS = [
    (pii_format, re.compile(f"(?:{pii_format.pattern}){VALUE_END_PATTERN}"))
    for pii_format in PII_FORMATS
]
# Every supported format contains at least one of these characters.
PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonyms(text: Column, key: bytes, reverse: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and its replacement ``spans`` (``kind``, ``start``, ``end``).

    Email addresses, IBANs, card numbers, Social Security numbers, IPv4 addresses, dates and phone numbers
    are each replaced with a different valid value. All other text is preserved, including matches that fail
    validation, such as 31 February. Offsets are in code points and ``end`` is exclusive. Null or empty text is
    returned unchanged with no spans. Set ``reverse`` to restore the original values from their pseudonyms.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes")
    cipher = FeistelCipher(key, reverse)

    def pseudonymize_texts(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(
            texts, PII_PREFILTER_PATTERN
        ).fill_null(False)
        spans = [[] for _ in range(len(texts))]
        new_texts = []
        for row in pc.indices_nonzero(may_contain_pii).to_pylist():
            new_text, spans[row] = replace_pii(texts[row].as_py(), cipher)
            new_texts.append(new_text)
        pseudonymized = pc.replace_with_mask(
            texts, may_contain_pii, pa.array(new_texts, texts.type)
        )
        return to_struct_array(text=pseudonymized, spans=pa.array(spans, SPANS_TYPE))

    return map_texts(
        pseudonymize_texts,
        text,
        from_arrow_type(pa.struct({"text": pa.string(), "spans": SPANS_TYPE})),
    )


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize the ``text`` column and recompute ``n_chars`` if present, keeping all rows and columns."""
    pseudonymized = docs.withColumn("text", pseudonyms(col("text"), key)["text"])
    if "n_chars" in docs.columns:
        return pseudonymized.withColumn("n_chars", length("text").cast("long"))
    return pseudonymized


def replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the ``(kind, start, end)`` span of each replacement within it."""
    parts, spans, prev_end, shift = [], [], 0, 0
    for kind, start, end, pseudonym in _iter_replacements(text, cipher):
        parts += [text[prev_end:start], pseudonym]
        spans.append((kind, start + shift, start + shift + len(pseudonym)))
        prev_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans


def _iter_replacements(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[str, int, int, str]]:
    position = 0
    while candidate := PII_CANDIDATE_PATTERN.search(text, position):
        position = candidate.start() + 1
        for pii_format, pattern in FORMAT_MATCHERS:
            match = pattern.match(text, candidate.start())
            if match and (pseudonym := pii_format.pseudonym(match[0], cipher)):
                yield pii_format.kind, match.start(), match.end(), pseudonym
                position = match.end()
                break
