"""Test licence span detection against a brute-force search and on modified notices."""

import random
import re

import pytest

from courtstar.llm.license_templates import KEY_PHRASES, NOTICES, Template
from courtstar.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import ascii_lower, documents, make_edge_case_rows, generate_text


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_finds_all_phrase_occurrences(either_spark):
    rng = random.Random(8)
    fragments = "CC|by|cc-BY|All rights|reserved.|general\npublic|LICENSE|é|ccé".split(
        "|"
    )
    rows = make_edge_case_rows() + [
        (i, " ".join(rng.choices(fragments, k=30))) for i in range(300, 400)
    ]
    rows += [(400, "ALL RİGHTS RESERVED, cc\xa0by"), (401, "cc by " * 3_000)]
    templates = [*KEY_PHRASES, Template("overlapping", "cc by cc by")]

    def build_expected_row(doc_id, text, *_):
        words = reference_tokenize(text)
        phrases = [template.text.split() for template in templates]
        positions = range(len(words))
        starts = [
            i
            for i in positions
            for phrase in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        return doc_id, len(words), starts

    scanned_df = scan_licenses(documents(either_spark, rows), templates)
    actual_df = scanned_df.select("doc_id", "n_words", "spans.first_word")
    assert_same_rows(actual_df, [build_expected_row(*row) for row in rows])


def test_edited_notices_match_as_one_span_and_scrambled_notices_do_not_match(spark):
    rng = random.Random(9)
    notice = reference_tokenize(
        next(template.text for template in NOTICES if template.label == "mit")
    )
    length = len(notice)
    cases = [
        (notice, [(5, length + 4, 1.0)]),
        (notice * 2, [(5, length + 4, 1.0), (length + 5, 2 * length + 4, 1.0)]),
        (
            [*notice[:12], "two", "more", *notice[12:]],
            [(5, length + 6, length / (length + 2))],
        ),
        (
            notice[:9] + notice[10:18] + notice[19:],
            [(5, length + 2, (length - 2) / length)],
        ),
        (
            [*notice[:14], "other", *notice[15:]],
            [(5, length + 4, (length - 1) / length)],
        ),
        (notice[14:] + notice[:14], []),
        (notice[:14] + generate_text(rng, 30).split() + notice[14:], []),
        (notice[:12], []),
    ]
    texts = [
        f"{generate_text(rng, 5)} {' '.join(words)} {generate_text(rng, 5)}"
        for words, _ in cases
    ]
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        assert [(s.first_word, s.last_word, s.score) for s in row.spans] == cases[
            row.doc_id
        ][1]
        assert all(span.label == "mit" for span in row.spans)


def test_rejects_template_with_too_few_words(spark):
    with pytest.raises(ValueError, match="fewer than 2 words"):
        scan_licenses(documents(spark, []), [Template("short", "copyleft!")])
