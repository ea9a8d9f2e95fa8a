"""Detect credentials and use their distribution across the corpus to identify likely live ones.

An example key from documentation appears under many owners and needs no action, whereas a leaked
key has a single owner. Candidates are found by regex, and their values leave the scanning task only
as SHA-256 fingerprints.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmroll.llm.corpus import materialize_scan, select_texts
from firmroll.llm.spans import mask_spans
from firmroll.llm.words import slice_batches
from firmroll.operators.skew import splittable

MASK = "[SECRET]"


@dataclass(frozen=True)
class Detector:
    """A regex ``pattern`` whose ``value`` group captures candidates of minimum length ``least``.

    ``clues`` is an optional prefilter: a text is searched only if it contains one of them when
    lowercased. Patterns prone to false positives set ``needs_cue`` to require a credential keyword
    shortly before the match.
    """

    kind: str
    pattern: str
    least: int
    clues: tuple[str, ...] = ()
    needs_cue: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        12,
        (":", "="),
    ),
    Detector("access", r"(?P<value>AKIA[A-Z0-9]+)", 18),
    Detector("hex", r"(?P<value>[0-9a-f][0-9a-f]{15,})", 16, needs_cue=True),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "provider",
        r"\b(?P<value>(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]+)",
        24,
        ("_", "glpat-", "xox", "aiza"),
    ),
    Detector(
        "jwt", r"(?<![\w-])(?P<value>eyJ[\w-]++\.eyJ[\w-]++\.[\w-]+)", 40, (".eyj",)
    ),
    Detector("bearer", r"(?i)\bbearer +(?P<value>[\w+/.=~-]+)", 24, ("bearer ",)),
    Detector("url", r"://[^\s/:@]++:(?P<value>[^\s/@]++)@", 8, ("://",)),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s\\]++)"
        r"(-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        40,
        ("private key",),
    ),
)

# Common placeholders for real credentials.
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxxx|12345678"
)
_MIN_BITS_PER_CHARACTER = 2.0
# Credential keywords, also matched as the suffix of an identifier such as apiKey or AUTH_TOKEN.
_CUE = re.compile(
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    r"(?i:(?:api)?key|auth(?:orization)?|bearer|credential|pass(?:word|wd|phrase)|pwd|secret|token)"
    r"s?(?![A-Za-z])"
)
_MAX_CUE_DISTANCE = 40
_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "owner": pa.string(),
        "repository": pa.string(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "fingerprint": pa.string(),
        "looks_real": pa.bool_(),
        "lacks_cue": pa.bool_(),
    }
)


def scan_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return one classified row per candidate secret, with ``doc_id``, ``kind`` and its span.

    ``owner`` and ``repository`` name columns of ``documents``. A span (``start``, ``end``) covers
    the whole match, in code points, and spans of different kinds may overlap. Equal values share a
    ``fingerprint``, whose distinct ``owners`` and ``repositories`` are counted exactly over the
    whole corpus. The ``verdict`` is ``identifier`` for a decimal or hexadecimal string with no
    preceding credential keyword, such as an order number or a commit hash, ``placeholder`` for an
    obvious dummy value, ``example`` for a value that meets both the owner and repository minimums,
    ``live`` for one with a single owner, and ``shared`` otherwise. The last two are ``sensitive``.

    All null owners count as one, as do an owner's null repositories. A null or empty text has no
    candidates. Null ids, duplicate rows, extra columns and empty tables follow the conventions of
    :mod:`firmroll.llm`.
    """
    texts = select_texts(documents, owner=owner, repository=repository)
    candidates = materialize_scan(
        texts.mapInArrow(_find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA))
    )
    fingerprint_counts = (
        candidates.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    verdict = (
        F.when(F.col("lacks_cue"), "identifier")
        .when(~F.col("looks_real"), "placeholder")
        .when(
            (owners >= min_example_owners) & (repositories >= min_example_repositories),
            "example",
        )
        .when(owners == 1, "live")
        .otherwise("shared")
    )
    return (
        candidates.join(splittable(fingerprint_counts), "fingerprint")
        .withColumns({"verdict": verdict, "sensitive": verdict.isin("live", "shared")})
        .drop("looks_real", "lacks_cue")
    )


def mask_secrets(
    documents: DataFrame, findings: DataFrame, length: str | None = None
) -> DataFrame:
    """Mask only the sensitive findings and update the column named by ``length``, if given."""
    return mask_spans(documents, findings.where("sensitive"), MASK, length)


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = [
        (detector, re.compile(detector.pattern, re.ASCII)) for detector in DETECTORS
    ]
    for batch in slice_batches(batches):
        candidates = []
        for document in batch.to_pylist():
            text = document.pop("text")
            lower_text = text.lower()
            for detector, pattern in patterns:
                if detector.clues and not any(
                    keyword in lower_text for keyword in detector.clues
                ):
                    continue
                candidates += [
                    {**document, **_describe_match(detector, match)}
                    for match in pattern.finditer(text)
                    if len(match["value"]) >= detector.least
                ]
        yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)


def _describe_match(detector: Detector, match: re.Match) -> dict:
    value = match["value"]
    context_span = (max(match.start() - _MAX_CUE_DISTANCE, 0), match.start())
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return {
        "kind": detector.kind,
        "start": match.start(),
        "end": match.end(),
        "fingerprint": hashlib.sha256(value.encode()).hexdigest(),
        "looks_real": entropy >= _MIN_BITS_PER_CHARACTER
        and not _PLACEHOLDER.search(value),
        "lacks_cue": detector.needs_cue
        and not _CUE.search(match.string, *context_span),
    }
