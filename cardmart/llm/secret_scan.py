"""Detect credentials in documents using known formats and a compression-based novelty score.

Format patterns miss keys in unknown formats, so any token after a sensitive keyword is also a candidate, through
the end of the line and any key-like lines that follow. Every fragment of a line-wrapped key is reported.
Zstandard is primed with the corpus's common identifiers and the text around the candidate; the additional bytes
needed to compress the candidate measure its novelty. Names and placeholders reuse known substrings and compress
well. A random key barely compresses, and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
)

from cardmart.llm.batches import to_object_array, map_batches
from cardmart.llm.corpus import prepare_texts

# Known formats as (pattern, minimum secret length). The pattern's last capture group is the secret.
SECRET_FORMATS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
NOVEL = "novel"
SECRET_KINDS = (*SECRET_FORMATS, NOVEL)

# Text that precedes a credential: one of these keywords, or the username in a URL.
SENSITIVE_KEYWORD = re.compile(
    r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credential|auth(?:orization)?|bearer|signature|cookie)s?(?![a-z])"
    r"|://[^\s:/@]+:(?=[^\s@]{1,1024}@)"
)
CANDIDATE = re.compile(
    r"[A-Za-z0-9+/_~!#$%^*-]+(?:\.[A-Za-z0-9+/_-]+)*(?:=+(?![A-Za-z0-9=]))?"
)
PLAIN_WORD = re.compile(r"[^A-Za-z0-9]*+(?:[A-Z]?[a-z]*|[A-Z]*)[^A-Za-z0-9]*")
# Names in snake_case, kebab-case, dotted.names or camelCase. Digits are excluded, so leaked keys rarely match.
IDENTIFIER = r"\b(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)(?:[_.-][a-z]{2,}+|_[A-Z]{2,}+|[A-Z][a-z]{2,}+){1,7}+\b"
REST_OF_LINE = re.compile(r".*")
# Lines that extend a sensitive context: at most one token (not an identifier), or a PEM or PGP header.
KEY_LINES = re.compile(
    rf"[^\w\n]*+(?:\n[^\w\n]*+(?!{IDENTIFIER}[^\w\n]*+(?!.))"
    rf"(?:(?>{CANDIDATE.pattern})?(?:\\[rn])*+[^\w\n]*+"
    r"|(?:Proc-Type|DEK-Info|Version|Comment|Subject|MessageID|Hash|Charset): .*+)(?!.))++"
)
# A line break, possibly escaped or between string literals, followed by a line of standard or URL-safe Base64.
TOKEN_CONTINUATION = re.compile(
    r"""(?:[ \t\r"',+]|\\r)*+(?:\\n(?:[ \t\r"',+\\]*+\n)?+|\\?\r?\n)[ \t"'#>*]*+(?P<piece>[A-Za-z0-9+/_-]++=*+)"""
    r"""(?=[ \t\r"',;)+]*+(?:\\[rn]|\\?\r?\n|\Z))(?=(?P<closing>(?:[\s"',+#>*]|\\[rn])*+-----END)?)"""
)
# Words used in code and documentation as placeholders for secrets or in references to them.
PLACEHOLDERS = (
    "access account admin api application authentication authorization bearer change changeme client config "
    "configuration connection credentials database default development dummy environ environment example file from "
    "generate goes header here insert manager name none null options password path placeholder private process "
    "production provider public redacted refresh replace request required response sample secret server service "
    "session settings storage string test this token undefined user username value variable with your 0123456789"
)

MIN_NOVELTY = 0.85
MAX_IDENTIFIER_CHARS = 64
MIN_CANDIDATE_CHARS = 12
# A sensitive keyword's context spans at least this many characters, even into later lines of ordinary text.
MIN_REACH_CHARS = 32
CONTEXT_CHARS = 1024
# Long keys over a small alphabet do compress, so report any candidate that adds this many compressed bytes.
KEY_BYTES = 40
COMPRESSION_LEVEL = 6
# Zstandard does not search for matches in the last bytes of a block.
_PADDING = b"\1" + bytes(32)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        dict(
            kind=pa.string(),
            start=pa.int32(),
            end=pa.int32(),
            novelty=pa.float64(),
            match_start=pa.int32(),
        )
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


def scan_secrets(
    docs: DataFrame, min_novelty: float = MIN_NOVELTY, dictionary_size: int = 2000
) -> DataFrame:
    """Return each document's `findings` and its `text` with every secret replaced by `[REDACTED]`.

    A finding has a `kind`, the secret's `start` and exclusive `end` in code points, and its `novelty` in
    compressed bytes per character. `match_start` is the start of the full match, which for an assignment is the
    keyword being assigned to. Findings are sorted by start, then kind. Known-format matches are always reported;
    other candidates are reported as `novel` if they reach `min_novelty`. The compression dictionary holds the
    `dictionary_size` identifiers with the highest document frequency.

    Null or empty texts have no findings. Rows with a null id are dropped, duplicate ids count once, and other
    columns are ignored. The texts are not shuffled.
    """
    texts = prepare_texts(docs)
    scan_batch = partial(
        _scan_batch, find_common_identifiers(texts, dictionary_size), min_novelty
    )
    findings_type = "array<struct<kind: string, start: int, end: int, novelty: double, match_start: int>>"
    return map_batches(
        texts, scan_batch, f"doc_id long, findings {findings_type}, text string"
    )


def find_common_identifiers(texts: DataFrame, limit: int) -> list[str]:
    """Return the top `limit` identifiers found in at least two documents, by descending document frequency."""
    identifiers = texts.select(
        explode(array_distinct(regexp_extract_all("text", lit(IDENTIFIER), 0))).alias(
            "name"
        )
    )
    doc_counts = (
        identifiers.where(length("name") <= MAX_IDENTIFIER_CHARS)
        .groupBy("name")
        .count()
        .where("count > 1")
    )
    return [row.name for row in doc_counts.orderBy(desc("count"), "name").take(limit)]


class SecretScanner:
    def __init__(
        self, identifiers: list[str], min_novelty: float = MIN_NOVELTY
    ) -> None:
        # Put the most common entries last, where back-references are cheapest.
        dictionary_text = " ".join(
            [
                *reversed(identifiers),
                PLACEHOLDERS.upper(),
                PLACEHOLDERS.title(),
                PLACEHOLDERS,
            ]
        )
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        size_hints = {
            "source_size": 2 * CONTEXT_CHARS,
            "dict_size": len(dictionary_text),
        }
        parameters = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL, **size_hints
        )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        self._min_novelty = min_novelty

    def findings(self, text: str) -> list[Finding]:
        findings = [
            Finding(kind, *span, self.novelty(text, *span), match_start)
            for kind, span, match_start in _match_known_formats(text)
        ]
        covered = bytearray(len(text))
        for finding in findings:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
        last_end = 0
        for fragments in _find_candidates(text):
            unreported = [
                (start, end)
                for start, end in fragments
                if end > last_end and 0 in covered[start:end]
            ]
            if unreported and (
                unreported != fragments or self._is_key(text, fragments)
            ):
                findings += [
                    Finding(NOVEL, *span, self.novelty(text, *span), span[0])
                    for span in unreported
                ]
                last_end = fragments[-1][1]
        return sorted(
            findings,
            key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind)),
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context, with copies of the span removed."""
        candidate = text[start:end]
        context = text[max(start - CONTEXT_CHARS, 0) : end + CONTEXT_CHARS].replace(
            candidate, ""
        )
        return (
            self._block_bytes(context, candidate) - self._block_bytes(context, "")
        ) / len(candidate)

    def _is_key(self, text: str, fragments: list[tuple[int, int]]) -> bool:
        """Check whether the full span or any fragment is novel. A short fragment may score low next to the others."""
        return any(
            self.novelty(text, start, end)
            >= min(self._min_novelty, KEY_BYTES / (end - start))
            for start, end in {(fragments[0][0], fragments[-1][1]), *fragments}
            if end - start >= MIN_CANDIDATE_CHARS
        )

    def _block_bytes(self, context: str, candidate: str) -> int:
        """Return the candidate's compressed size. A separate block can reference the context without re-encoding it."""
        stream = self._compressor.compressobj()
        stream.compress(f"{context}\n".encode())
        stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        return len(stream.compress(candidate.encode() + _PADDING) + stream.flush())


def redacted(text: str, findings: list[Finding]) -> str:
    """Replace each finding, or group of overlapping findings, with a single `[REDACTED]` marker."""
    parts, last_end = [], 0
    for finding in findings:
        if finding.start >= last_end:
            parts += [text[last_end : finding.start], "[REDACTED]"]
        last_end = max(last_end, finding.end)
    return "".join([*parts, text[last_end:]])


def _match_known_formats(text: str) -> Iterator[tuple[str, tuple[int, int], int]]:
    """Yield (kind, secret span, match start) for each match of a known format."""
    for kind, (pattern, min_chars) in SECRET_FORMATS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_chars:
                yield kind, match.span(pattern.groups), match.start()


def _find_candidates(text: str) -> Iterator[list[tuple[int, int]]]:
    """Yield the span of each token in a sensitive keyword's context, together with its continuation spans."""
    # Lowercase only ASCII to preserve character offsets.
    keyword_ends = [
        match.end()
        for match in SENSITIVE_KEYWORD.finditer(text.encode().lower().decode())
    ]
    nearby_spans = list(
        _find_token_spans(
            text, ((start, start + MIN_REACH_CHARS) for start in keyword_ends)
        )
    )
    last_end = 0
    for start, end in sorted(
        {
            *nearby_spans,
            *_find_token_spans(
                text,
                _find_context_spans(
                    text, keyword_ends, [end for _, end in nearby_spans]
                ),
            ),
        }
    ):
        fragments = [
            (start, end),
            *(_find_continuations(text, end) if end > last_end else ()),
        ]
        last_end = max(last_end, fragments[-1][1])
        yield fragments


def _find_context_spans(
    text: str, keyword_ends: list[int], token_ends: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield spans for the rest of each keyword's line and any key-like lines after it or after a line-ending token."""
    keyword_end_set, end = set(keyword_ends), 0
    for start in sorted({*keyword_end_set, *token_ends}):
        if start > end:
            end = (
                REST_OF_LINE.match(text, start).end()
                if start in keyword_end_set
                else start
            )
            if key_lines := KEY_LINES.match(text, end):
                end = key_lines.end()
            yield start, end


def _find_token_spans(
    text: str, contexts: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the spans of tokens that start within a context, skipping short tokens and plain words."""
    cursor = 0
    for context_start, context_end in contexts:
        cursor = max(cursor, context_start)
        while prefix_match := CANDIDATE.search(text, cursor, context_end):
            token = CANDIDATE.match(text, prefix_match.start())
            cursor = token.end()
            if len(token[0]) >= MIN_CANDIDATE_CHARS and not PLAIN_WORD.fullmatch(
                token[0]
            ):
                # The "n" of an escaped newline is not part of the token.
                yield token.start() + text.startswith("\\n", token.start() - 1), cursor


def _find_continuations(text: str, end: int) -> Iterator[tuple[int, int]]:
    """Yield a wrapped token's continuation spans. Stop at a word-like fragment unless it is padded or ends a block."""
    while match := TOKEN_CONTINUATION.match(text, end):
        fragment, end = match["piece"], match.end("piece")
        is_word = PLAIN_WORD.fullmatch(fragment) or re.fullmatch(IDENTIFIER, fragment)
        if is_word and not (fragment.endswith("=") or match["closing"]):
            return
        yield match.span("piece")


def _scan_batch(
    identifiers: list[str], min_novelty: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = to_object_array(batch["text"])
    findings = list(map(SecretScanner(identifiers, min_novelty).findings, texts))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "findings": pa.array(findings, _FINDINGS_TYPE),
            "text": pa.array(map(redacted, texts, findings), pa.string()),
        }
    )
