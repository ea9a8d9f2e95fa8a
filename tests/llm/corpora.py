"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
from functools import cache

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ly wh ing".split(),
    "de": "sch ei ch ung keit ü ge be ver au tz pf".split(),
    "fr": "é è ou ai eux ment que eau ç oi tre an".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}


@cache
def vocabulary(lang):
    rng = random.Random(lang)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(3000)
    ]


def prose(seed, n_words=80, lang="en"):
    """Generate synthetic text with Zipf-distributed word frequencies."""
    rng = random.Random(f"{lang}{seed}")
    vocab = vocabulary(lang)
    return " ".join(vocab[int(len(vocab) ** rng.random()) - 1] for _ in range(n_words))


def replace_random_words(text, seed, n_replacements):
    """Replace randomly chosen words with tokens unique to the seed and position."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_document_rows(texts, start_id=0, **columns):
    return [
        {"doc_id": i, "text": text, **columns} for i, text in enumerate(texts, start_id)
    ]


def documents(spark, rows):
    """Create a documents DataFrame from dicts, or from texts with ids assigned from 0."""
    rows = (
        rows if all(isinstance(row, dict) for row in rows) else make_document_rows(rows)
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
