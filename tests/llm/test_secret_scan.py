"""Tests for secret detection, classification and masking. All credentials are synthetic."""

import random

from firmroll.llm.secret_scan import mask_secrets, scan_secrets
from firmroll.llm.spans import mask_spans
from tests.llm import brute_force
from tests.llm.corpora import by_id, documents, prose

RANDOM_PART = "Zq8Lw3Rt6Yp1Nv5Ks9Hm2Gx7Jd4Tb0Wc"


def test_base_spans_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = (
        "token PassWd api_key toKen = : ' \" AKIA Q7ZP3MX 9f3c1ab0 0 é 😀 .".split()
    )
    texts = [
        "".join(rng.choices([*fragments, " ", "token="], k=40)) for _ in range(500)
    ]
    findings = scan_secrets(documents(spark, texts)).select(
        "doc_id", "kind", "start", "end"
    )
    expected = [
        (n, *s)
        for n, text in enumerate(texts)
        for s in brute_force.find_secret_spans(text)
    ]
    assert sorted(map(tuple, findings.collect())) == sorted(expected)
    assert {span[1] for span in expected} == {"assign", "access", "hex"}


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    owners = {
        "manual": [f"owner{n}" for n in range(12)],
        "leaked": ["owner0"] * 40,
        "forked": ["owner1", "owner2"],
        "orphan": [None, None],
        "example": ["owner3"],
    }
    usages = [
        (f"{name}{RANDOM_PART}", owner) for name in owners for owner in owners[name]
    ]
    rows = [
        {"doc_id": doc_id, "text": f"set password={value} now", "source": owner}
        for doc_id, (value, owner) in enumerate(usages)
    ]
    corpus = documents(spark, rows)
    findings = scan_secrets(corpus)
    assert {
        (row.owners, row.repositories, row.verdict) for row in findings.collect()
    } == {
        (12, 12, "example"),
        (1, 40, "live"),
        (2, 2, "shared"),
        (1, 2, "live"),
        (1, 1, "placeholder"),
    }
    assert RANDOM_PART not in str(findings.collect())
    masked = by_id(mask_secrets(corpus, findings))
    for row in rows:
        is_example = "manual" in row["text"] or "example" in row["text"]
        assert masked[row["doc_id"]].text == (
            row["text"] if is_example else "set [SECRET] now"
        )


def test_masks_injected_credentials_but_not_benign_identifiers(spark):
    positives = [
        "token={}",
        "the API key is {}",
        "X-Auth: {}",
        "SECRET_KEY = '{}'",
        "myKey({})",
    ]
    negatives = [
        "order {} has shipped",
        "commit {}",
        "sha256:{}",
        "the monkey {}",
        "author {}",
    ]
    rng = random.Random(0)
    formats = rng.choices(positives + negatives, k=400)
    values = [
        rng.choice([rng.randbytes(20).hex(), rng.getrandbits(70)]) for _ in formats
    ]
    texts = [
        f"{prose(n, 9)} {fmt.format(values[n])} etc." for n, fmt in enumerate(formats)
    ]
    corpus = documents(spark, texts)
    results = by_id(mask_secrets(corpus, scan_secrets(corpus)))
    masked = {n for n, text in enumerate(texts) if results[n].text != text}
    expected = {n for n, fmt in enumerate(formats) if fmt in positives}
    precision, recall = (
        len(masked & expected) / len(ids) for ids in (masked, expected)
    )
    assert (precision, recall) == (1, 1)


def test_owner_and_repository_counts_match_reference(spark):
    rng = random.Random(0)
    usages = [
        (int(30 ** rng.random()), *rng.choices([None, *"abcdef"], k=2))
        for _ in range(500)
    ]
    rows = [
        {
            "doc_id": n,
            "text": f"token={RANDOM_PART}{value} " * 2,
            "source": owner,
            "lang": repo,
        }
        for n, (value, owner, repo) in enumerate(usages)
    ]
    findings = scan_secrets(documents(spark, rows), repository="lang").collect()
    assert len(findings) == 2 * len(rows)
    for row in findings:
        repos = {
            (owner, repo)
            for value, owner, repo in usages
            if value == usages[row.doc_id][0]
        }
        assert (row.owners, row.repositories) == (len(dict(repos)), len(repos))


def test_detects_additional_secret_types(spark):
    texts = {
        "provider": "ghp" + f"_{RANDOM_PART}",
        "jwt": f"eyJhbGciOi.eyJzdWIiOi.{RANDOM_PART}",
        "bearer": f"Bearer {RANDOM_PART}",
        "url": "://deploy:Zq8Lw3Rt6@",
        "pem": f"-----BEGIN PRIVATE KEY-----\n{RANDOM_PART * 2}\n-----END PRIVATE KEY-----",
    }
    findings = scan_secrets(
        documents(spark, [f"see {text} there" for text in texts.values()])
    )
    assert {(row.kind, row.start, row.end) for row in findings.collect()} == {
        (kind, 4, 4 + len(text)) for kind, text in texts.items()
    }


def test_masking_merges_overlapping_nested_and_adjacent_spans(spark):
    first_doc_spans = [
        (0, 0, 1),
        (0, 2, 6),
        (0, 3, 4),
        (0, 5, 7),
        (0, 7, 8),
        (0, 7, 8),
        (0, 9, 10),
    ]
    spans = spark.createDataFrame(
        [*first_doc_spans, (1, 1, 2)], "doc_id long, start int, end int"
    )
    masked = by_id(
        mask_spans(documents(spark, ["0😀234567é9", "😀😀\ufeff", None]), spans, "_")
    )
    assert [masked[doc_id].text for doc_id in range(3)] == ["_😀_é_", "😀_\ufeff", None]


def test_scan_tolerates_invalid_utf8(spark):
    # Deliberately prefix the text with an invalid UTF-8 byte.
    text_expr = f"string(X'FF') || ' token={RANDOM_PART}' AS text"
    corpus = spark.range(1).selectExpr("id AS doc_id", "'a' AS source", text_expr)
    assert mask_secrets(corpus, scan_secrets(corpus)).first().text == "\ufffd [SECRET]"
