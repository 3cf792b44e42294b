"""Secret detection using known patterns and a compression-based novelty score.

Identifiers and placeholders compress well because they repeat nearby code or words common in the corpus; real keys do
not. Each candidate string in a sensitive context is appended to its surrounding text and compressed with Zstandard,
using a dictionary of identifiers. Its novelty is the increase in compressed size divided by its own length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from statistics import median

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeconform.llm.batches import select_texts
from lakeconform.llm.spans import SPANS_TYPE, Span, find_matching_rows

# Known secret formats: a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
KINDS = tuple(PATTERNS)
NOVEL = "novel"
MIN_ASSIGNED_LENGTH = 6
MIN_NOVEL_LENGTH = 12

# Keywords that indicate a credential, and the username that precedes a password in a URL.
_KEYWORD_PATTERN = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|key|auth|authorization|bearer|credential|signature)|://[^ /:@]+:"
_MAX_KEYWORD_DISTANCE = 40
# Prefixes that identify access tokens of common services and JSON Web Tokens.
_TOKEN_PREFIX_PATTERN = (
    r"\b(?:gh[oprsu]_|github_pat_|glpat-|hf_|npm_|[rs]k_live_|sk-|xox[abps]-|AIza|eyJ)"
)
# A PEM or PGP private key: header, optional fields, then base64. Inside a quoted string its line breaks are escaped.
_KEY_HEADER = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_SEPARATOR = r"(?:\s|\\[rn])*+"
_KEY_FIELDS = rf"(?:[A-Za-z-]{{1,20}}: [^\n\\]{{0,200}}+{_KEY_SEPARATOR}){{0,5}}+"
_KEY_LINE = r"[A-Za-z0-9+/=]{16,}+"
_KEY_TAIL = rf"(?:{_KEY_SEPARATOR}[A-Za-z0-9+/=]++){{1,2}}(?={_KEY_SEPARATOR}-----END)"
_KEY_BLOCK = rf"{_KEY_HEADER}{_KEY_SEPARATOR}{_KEY_FIELDS}({_KEY_LINE}(?:{_KEY_SEPARATOR}{_KEY_LINE})*+(?:{_KEY_TAIL})?)"
_SYMBOLS = "+/_.~!#$%^&*-"
_CANDIDATE_PATTERN = rf"[A-Za-z0-9{_SYMBOLS}]{{{MIN_NOVEL_LENGTH},}}={{0,2}}"
# Single-case or capitalised letters are treated as a natural-language word unless they directly follow a keyword.
_PLAIN_WORD_PATTERN = r"[^A-Za-z0-9]*(?:[A-Z]?[a-z]{1,23}|[A-Z]{1,24})"
_OPENING_DELIMITERS = r"""[ \t"'`(<\[\\]*+"""
_ASSIGNMENT_OPERATOR = r"""[ \t"'`*\]\\]*+(?:=>|[:=]+|(?i:is|are|was|were)\b:?)"""
_VALUE_PREFIX_PATTERN = rf"(?:(?:{_KEYWORD_PATTERN})s?{_ASSIGNMENT_OPERATOR}|--[a-z-]{{0,20}}(?:{_KEYWORD_PATTERN})|(?i:bearer)|://[^ /:@]+:)"
# A word after a bare keyword is usually prose, as in "key considerations", so its threshold is raised by this margin.
_PROSE_MARGIN = 0.1
_CONTEXT_SIZES = (300, 450, 600)
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9])[A-Za-z][a-z]{2,15}+(?:[A-Z][a-z]{2,15}+){0,3}+(?![\p{L}0-9])"
)
# Words common in configuration code and placeholders, which a prose corpus may lack.
_CODE_WORDS = """
    access account admin api application auth authorization bearer cache certificate change changeme client config
    connection credential credentials database default development dummy encryption environ environment example file
    from generate getenv handler hash header here insert key load local manager name none null options passphrase
    password path placeholder private production provider public read redacted refresh replace request required
    response sample secret server service session settings signature signing storage string test token undefined
    update user username value variable with your
""".split()


def build_identifier_dictionary(
    docs_df: DataFrame, max_identifiers: int = 4_000
) -> bytes:
    """Build a compression dictionary from the identifiers with the highest document frequency and common code words.

    Only plain words and camelCase names are counted. Long words used as credential values are excluded, so that a
    frequently leaked key does not end up in the dictionary.
    """
    value_pattern = rf"({_VALUE_PREFIX_PATTERN}{_OPENING_DELIMITERS})[A-Za-z][a-z]{{{MIN_NOVEL_LENGTH - 1},}}+(?![A-Za-z0-9])"
    identifiers = array_distinct(
        regexp_extract_all(
            regexp_replace("text", value_pattern, "$1"), lit(_IDENTIFIER_PATTERN), 0
        )
    )
    counts_df = (
        docs_df.select(explode(identifiers).alias("name"))
        .groupBy("name")
        .count()
        .where("count > 1")
    )
    top_identifiers = [
        row.name
        for row in counts_df.orderBy(desc("count"), "name")
        .limit(max_identifiers)
        .collect()
    ]
    snake_case = "_".join(_CODE_WORDS)
    case_variants = [
        snake_case.upper(),
        snake_case.title().replace("_", ""),
        snake_case.replace("_", "-"),
        snake_case,
    ]
    # Put the most frequent entries last, since matches near the end of the dictionary are the cheapest to encode.
    return " ".join([*reversed(top_identifiers), *case_variants]).encode()


class NoveltyScorer:
    def __init__(self, dictionary: bytes) -> None:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            16,
            source_size=4 * max(_CONTEXT_SIZES),
            dict_size=len(dictionary),
            min_match=3,
            write_content_size=False,
        )
        compression_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        compression_dict.precompute_compress(compression_params=parameters)
        self._compress = zstandard.ZstdCompressor(
            dict_data=compression_dict, compression_params=parameters
        ).compress

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes added per byte of ``text[start:end]``, ignoring copies of it in the context.

        Compressed size jumps when the compressor switches encoding, so this is the median over three context sizes.
        """
        candidate = text[start:end]

        def count_added_bytes(context_size: int) -> int:
            context = f"{text[end : end + context_size]}\n{text[max(start - context_size, 0) : start]}".replace(
                candidate, ""
            )
            return self._size(context + candidate) - self._size(context)

        return median(map(count_added_bytes, _CONTEXT_SIZES)) / len(candidate)

    def _size(self, text: str) -> int:
        # The prefix avoids penalising unseen characters. The padding is needed as the last bytes are never matched.
        return len(self._compress(f"{string.printable}{text}{' ' * 12}".encode()))


def secret_spans(text: Column, dictionary: bytes, min_novelty: float = 0.7) -> Column:
    """Return the secret spans in ``text``, sorted by start, then kind: all pattern matches plus ``novel`` strings.

    A string is novel if it has 12 or more characters, closely follows a sensitive keyword on the same line or has a
    known token prefix, is not covered by pattern matches, and scores at least ``min_novelty``. A private key body is a
    single novel span if any of its lines meets that threshold. Plain words must directly follow the keyword, and need a
    slightly higher score unless they are assigned as its value. Null or empty text has no spans.
    """
    spans_type = DataType.fromDDL(SPANS_TYPE)
    arrow_type = to_arrow_type(spans_type)
    prefilter_pattern = "|".join(
        [*PATTERNS.values(), _KEYWORD_PATTERN, _TOKEN_PREFIX_PATTERN]
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = NoveltyScorer(dictionary)
        for texts in batches:
            spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
            for row in find_matching_rows(texts, prefilter_pattern):
                spans_by_row[row] = _find_spans(texts[row].as_py(), scorer, min_novelty)
            yield pa.array(spans_by_row, arrow_type)

    return arrow_udf(scan, spans_type)(make_valid_utf8(coalesce(text, lit(""))))


def find_secrets(docs_df: DataFrame, min_novelty: float = 0.7) -> DataFrame:
    """Return each row's ``doc_id`` and ``secret_spans``, using a dictionary built from all of ``docs_df``.

    Null and duplicate ids are passed through, and an empty input gives an empty result.
    """
    texts_df = select_texts(docs_df)
    return texts_df.select(
        "doc_id",
        secret_spans(
            col("text"), build_identifier_dictionary(texts_df), min_novelty
        ).alias("spans"),
    )


def _find_spans(text: str, scorer: NoveltyScorer, min_novelty: float) -> list[Span]:
    spans = [
        Span(kind, *match.span(), True)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if kind != "assign" or len(match[1]) >= MIN_ASSIGNED_LENGTH
    ]
    covered_mask = bytearray(len(text))
    for span in spans:
        covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for block in re.finditer(_KEY_BLOCK, text):
        lines = re.compile(_KEY_LINE).finditer(text, *block.span(1))
        if any(scorer.novelty(text, *line.span()) >= min_novelty for line in lines):
            spans.append(Span(NOVEL, *block.span(1), False))
            covered_mask[block.start() : block.end()] = b"\1" * len(block[0])
    for start, end, margin in _iter_candidates(text):
        if (
            0 in covered_mask[start:end]
            and scorer.novelty(text, start, end) >= min_novelty + margin
        ):
            spans.append(Span(NOVEL, start, end, False))
    return sorted(spans, key=lambda span: span.start)


def _iter_candidates(text: str) -> Iterator[tuple[int, int, float]]:
    """Yield the start and end of each candidate secret, and the margin to add to its novelty threshold."""
    value_prefix_re, bare_keyword_re = (
        re.compile(rf"{pattern}{_OPENING_DELIMITERS}\Z", re.ASCII)
        for pattern in (_VALUE_PREFIX_PATTERN, f"(?:{_KEYWORD_PATTERN})s?")
    )
    keyword_re = re.compile(rf"(?:{_KEYWORD_PATTERN})s?(?![a-z])[^\n]*\Z", re.ASCII)
    # Require a digit and a minimum length to distinguish tokens from identifiers with the same prefix.
    token_re = re.compile(rf"{_TOKEN_PREFIX_PATTERN}(?=[^0-9]*+[0-9]).{{20}}")
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        start = match.start()
        candidate = match[0].rstrip(_SYMBOLS)
        lookbehind = text, max(start - _MAX_KEYWORD_DISTANCE, 0), start
        if len(candidate) < MIN_NOVEL_LENGTH or not (
            keyword_re.search(*lookbehind) or token_re.match(candidate)
        ):
            continue
        if not re.fullmatch(_PLAIN_WORD_PATTERN, candidate) or value_prefix_re.search(
            *lookbehind
        ):
            yield start, start + len(candidate), 0
        elif bare_keyword_re.search(*lookbehind):
            yield start, start + len(candidate), _PROSE_MARGIN
