"""Format-preserving pseudonymisation of personal identifiers (PII).

A keyed Feistel network permutes each identifier within the valid values of its format. The mapping
is one-to-one and deterministic across documents and runs, and needs no lookup table or shuffle.
Anyone with the key can reverse it, so treat the key as being as sensitive as the original texts.
"""

import re
from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import make_arrow_udf
from tillsight.llm.documents import sanitise_text
from tillsight.llm.feistel import KeyedPermutation
from tillsight.llm.identifiers import FORMATS, IdentifierFormat

IDENTIFIER_KINDS = frozenset(fmt.kind for fmt in FORMATS)

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
# Every identifier contains one of these characters, so only the text around them is scanned.
_PREFILTER_CHARS = "[0-9@]"
_PREFILTER_MARGIN = 150
_PREFILTER_PATTERN = re.compile(
    f"{_PREFILTER_CHARS}(?:[^0-9@]{{0,{2 * _PREFILTER_MARGIN}}}{_PREFILTER_CHARS})*"
)


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Collection[str] = IDENTIFIER_KINDS
) -> DataFrame:
    """Replace the identifiers in ``text`` and record the replacements in ``pseudonyms``.

    Supported kinds are card numbers and IBANs with valid check digits, plausible social security
    numbers, phone numbers, IPv4 and public IPv6 addresses, valid dates, email addresses and labelled
    hexadecimal access tokens. Matches that fail validation are left unchanged. ``pseudonyms`` holds
    each replacement's ``kind`` and its ``start`` and ``end`` character offsets in the new text, never
    the original.

    Every row is returned, and texts are scanned in full regardless of length. Null and empty texts
    are unchanged and get an empty list. An existing ``pseudonyms`` column is overwritten; other
    columns pass through.
    """
    return _rewrite_documents(docs, KeyedPermutation(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Collection[str] = IDENTIFIER_KINDS
) -> DataFrame:
    """Reverse :func:`pseudonymise`. Values are restored exactly; formatting occasionally differs.

    A day or month may gain a leading zero, an abbreviated month is spelled out if its pseudonym was
    May, and hexadecimal values are lowercased if their pseudonym contained no letters.
    """
    return _rewrite_documents(docs, KeyedPermutation(key).inverse(), kinds).drop(
        "pseudonyms"
    )


def replace_identifiers(
    text: str,
    permutation: KeyedPermutation,
    formats: Sequence[IdentifierFormat] = FORMATS,
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with identifiers permuted, and each one's (kind, start, end) in the output."""
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(
        _find_identifiers(text, permutation, formats)
    ):
        write_pos += start - read_pos
        parts += [text[read_pos:start], pseudonym]
        spans.append((kind, write_pos, write_pos + len(pseudonym)))
        read_pos = end
        write_pos = write_pos + len(pseudonym)
    return "".join([*parts, text[read_pos:]]), spans


def _find_identifiers(
    text: str, permutation: KeyedPermutation, formats: Sequence[IdentifierFormat]
) -> list[tuple[int, int, str, str]]:
    replacements = []
    matched_mask = bytearray(len(text))
    for candidate in _PREFILTER_PATTERN.finditer(text):
        region = (
            max(candidate.start() - _PREFILTER_MARGIN, 0),
            candidate.end() + _PREFILTER_MARGIN,
        )
        for kind, pattern, permute in formats:
            for match in pattern.finditer(text, *region):
                start, end = match.span("value")
                if not any(matched_mask[start:end]) and (
                    pseudonym := permute(match, permutation)
                ):
                    matched_mask[start:end] = b"\1" * (end - start)
                    replacements.append((start, end, kind, pseudonym))
    return replacements


def _rewrite_documents(
    docs: DataFrame, permutation: KeyedPermutation, kinds: Collection[str]
) -> DataFrame:
    if unknown := set(kinds) - IDENTIFIER_KINDS:
        raise ValueError(f"Unknown kinds of identifier: {', '.join(sorted(unknown))}")
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    replace_udf = make_arrow_udf(
        partial(_replace_in_batch, permutation=permutation, formats=formats),
        f"STRUCT<text: STRING, spans: {_SPANS_TYPE}>",
    )
    changes = docs.select(
        F.struct("*").alias("row"), replace_udf(sanitise_text()).alias("change")
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce("change.text", "row.text"))
        .withField(
            "pseudonyms", F.coalesce("change.spans", F.array().cast(_SPANS_TYPE))
        )
    )
    return changes.select(row.alias("row")).select("row.*")


def _replace_in_batch(
    texts: pa.Array, permutation: KeyedPermutation, formats: Sequence[IdentifierFormat]
) -> list[tuple | None]:
    """Return each row's new text and spans, or null if unchanged to reduce transfer to the JVM."""
    changes = [None] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_CHARS)):
        text, spans = replace_identifiers(texts[row].as_py(), permutation, formats)
        if spans:
            changes[row] = (text, spans)
    return changes
