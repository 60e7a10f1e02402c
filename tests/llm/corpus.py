"""Synthetic documents and plain Python reference implementations for the corpus operator tests."""

import os
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlehouse.llm.subwords import DEFAULT_TOKENIZER

Document = tuple[int | None, str | None]

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vé",
    "dor",
    "ni",
    "pe",
    "zu",
    "ach",
    "ing",
    "or",
    "ül",
    "ba",
)
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "node",
        "first",
        "count",
        "group",
        "item",
        "family",
        "size",
        "toxic",
        "score",
        "words",
        "ids",
    ),
    *(
        "length",
        "start",
        "offset",
        "part",
        "phase",
        "fingerprint",
        "item_id",
        "level",
        "place",
        "odd.name",
    ),
)


def generate_words(count: int, seed: object) -> list[str]:
    """Generate `count` random words of two or three syllables."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([2, 3]))) for _ in range(count)
    ]


def generate_text(count: int, seed: object) -> str:
    """Generate a text of `count` random words separated by spaces."""
    return " ".join(generate_words(count, seed))


def replace_words(text: str, *positions: int, prefix: str = "other") -> str:
    """Replace the word at each of the given positions with `prefix` followed by that position."""
    return " ".join(
        f"{prefix}{position}" if position in positions else original_word
        for position, original_word in enumerate(text.split(" "))
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "One"),
    (-1, "oNE\n"),
    *2 * [(900, generate_text(40, "repeated row"))],
    (901, generate_text(30, "repeated id")),
    (901, generate_text(30, "another text")),
    (None, generate_text(40, "repeated row")),
    (None, generate_text(20, "no id")),
    (
        902,
        "ÉTÉ Straße ΣΑΣ no\u00a0break e\u0301 \U0001f4c8 \x00\x01\x1c 漢字 it's <|endoftext|>",
    ),
    (903, "x" * 3000),
    (2**63 - 1, generate_text(45_000, "very long")),
]


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns that clash with the operators' own."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({id_column: ids, "text": texts})).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns with names that the operators use internally."""
    return df.withColumns(
        {name: F.lit(name) for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only `columns` if any are given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_retained_documents(
    filtered_df: DataFrame, original_df: DataFrame, expected: Iterable[Document]
) -> None:
    """Assert that a filter retained exactly the expected documents and preserved all their columns."""
    assert filtered_df.dtypes == original_df.dtypes
    assert collect_multiset(filtered_df) == Counter(
        (*row, *_CONFLICTING_COLUMNS) for row in expected
    )


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_shingles(words: Sequence, size: int) -> list[tuple]:
    """Return all shingles of `size` consecutive words. Shorter input gives one shingle, and empty input none."""
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def component_ids_by_brute_force(
    rows: Sequence[Document],
    items: Sequence,
    is_linked: Callable[[object, object], bool],
) -> list[int | None]:
    """Return the smallest document id in each row's connected component, found by comparing all pairs of items."""
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    return [
        min(
            (doc_id for label, doc_id in labelled_ids if label == row_label),
            default=None,
        )
        for row_label in labels
    ]


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a public tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    """Encode the text directly with the tokenizer and append the end-of-text token id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))
