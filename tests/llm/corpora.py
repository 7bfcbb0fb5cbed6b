"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "ri", "sa", "vo"),
    "bb": ("sch", "ung", "ei", "ö", "ter", "ach", "en", "pf"),
    "cc": ("жа", "ло", "ми", "ту", "не", "ри", "са", "во"),
}
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\x0b\x0c\r\n",
        "one",
        "Two words",
        "1 2 3 !!!",
        "a\x00b",
    ),
    *(
        "no\xa0break em\x85next\x1cfile　wide  \n x",
        "İSTANBUL K ÀÉ 😀😀 日本語のテキスト",
    ),
    *(
        "it's we'll I'VE  two   three \n\n\nend  ",
        "<|endoftext|> in a text",
        "cr\r\nlf\r\nlf\r\n",
    ),
]
# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "Kept",
        "row",
        "row_no",
        "ids",
        "length",
        "fingerprint",
        "host",
        "words",
        "line",
    ),
    *(
        "doc",
        "task",
        "text_hash",
        "count",
        "n_words",
        "lang_pred",
        "_salt",
        "_hash",
        "a.b",
        "x y",
    ),
)


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, unusual and very long texts, extreme ids, and duplicate ids and rows."""
    rng = random.Random(1)
    rows = [(i, text, "aa", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + i, generate_text(rng, 40, lang), lang, "fine")
        for i, lang in enumerate(SYLLABLES)
    ]
    duplicate_text = generate_text(rng, 30)
    long_text = "\n".join(generate_text(rng, 2_000) for _ in range(20))
    rows += [
        (None, duplicate_text, None, None),
        (2**63 - 1, duplicate_text, "aa", None),
    ]
    rows += [(-(2**63), duplicate_text, "aa", "")]
    rows += [(None, generate_text(rng, 30), "aa", "fine"), (None, None, None, None)]
    rows += [(200, generate_text(rng, 30), "aa", "fine") for _ in range(2)]
    return [
        *rows,
        *[(201, generate_text(rng, 30), "aa", "fine")] * 3,
        (202, long_text, "aa", "fine"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``DOCUMENT_SCHEMA`` DataFrame plus all conflicting columns, null-padding short rows."""
    padded = [(*row, None, None)[:4] for row in rows]
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    tags = F.create_map(F.lit("unsortable"), F.lit(1)).alias("tags")
    return create_df(spark, DOCUMENT_SCHEMA, *padded).select("*", *extra_columns, tags)
